import os
import sys
import tempfile

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)
# Python workers import the package from the repository too.
os.environ["PYTHONPATH"] = os.pathsep.join(
    p for p in (ROOT, os.environ.get("PYTHONPATH", "")) if p
)


@pytest.fixture(scope="session")
def spark():
    from zonewise.session import build_session

    scratch = tempfile.mkdtemp(prefix="zonewise-tests-")
    session = build_session(
        "local[4]",
        app="zonewise-tests",
        **{
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
            "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def scratch_dir():
    return tempfile.mkdtemp(prefix="zonewise-scratch-")


def table_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)
