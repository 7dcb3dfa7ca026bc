"""Table writers with the commit guarantees the jobs rely on.

Spark commits a file write as one job: either all its files become visible
(the committer writes ``_SUCCESS`` last) or, on failure, none of them does.
The writers below lean on that for all-or-nothing registry loads and for
replacing the store with a compacted copy.
"""

from __future__ import annotations

import os
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def append_rows(rows: DataFrame, root: str) -> DataFrame:
    """Append ``rows`` to the table at ``root`` in one transaction and return them as stored.

    Each append has a folder of its own, which counts once its write has
    committed (``read_rows``), so a failed write leaves the table as it was.
    """
    target = os.path.join(root, f"load-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}")
    rows.write.mode("errorifexists").parquet(target)
    return rows.sparkSession.read.schema(rows.schema).parquet(target)


def read_rows(spark: SparkSession, root: str) -> DataFrame:
    """All rows that ``append_rows`` has committed to the table at ``root``."""
    loads = committed_folders(spark, os.path.join(root, "load-*"))
    if not loads:
        raise FileNotFoundError(f"nothing was committed below {root}")
    return spark.read.parquet(*loads)


def append_registry_jdbc(rows: DataFrame, url: str, table: str, properties: dict) -> None:
    """Append registry rows over JDBC in a single transaction.

    Spark commits one transaction per partition; one partition makes the
    whole load one transaction, which suits a registry's size. For a very
    large load, write a staging table in parallel and publish it with one
    ``INSERT ... SELECT`` on the database side.
    """
    rows.coalesce(1).write.jdbc(url, table, mode="append", properties=properties)


def read_registry_jdbc(spark: SparkSession, url: str, table: str, properties: dict) -> DataFrame:
    """The registry table over JDBC; read lazily, so each query sees edits."""
    return spark.read.jdbc(url, table, properties=properties).select(
        F.col("device_id").cast("bigint"), "cyclist", F.col("threshold_speed").cast("int")
    )


def committed_folders(spark: SparkSession, pattern: str) -> list[str]:
    """Folders matching ``pattern`` whose write has committed, in name order."""
    marks = spark._jvm.org.apache.hadoop.fs.Path(os.path.join(pattern, "_SUCCESS"))
    found = marks.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(marks)
    return sorted(mark.getPath().getParent().toString() for mark in found or [])


def current_version(spark: SparkSession, root: str) -> int | None:
    """Newest committed version below ``root`` (``v=<n>`` folders), or None."""
    versions = [int(path.rsplit("=", 1)[1]) for path in committed_folders(spark, os.path.join(root, "v=*"))]
    return max(versions, default=None)


def replace_table(df: DataFrame, root: str) -> str:
    """Write ``df`` as the next version of the table at ``root``.

    Readers take the newest committed version (``read_current``), so they
    see the old rows or the new rows, never a mix; older versions stay
    until a retention job removes them.
    """
    latest = current_version(df.sparkSession, root)
    target = os.path.join(root, f"v={0 if latest is None else latest + 1}")
    df.write.mode("errorifexists").parquet(target)
    return target


def read_current(spark: SparkSession, root: str) -> DataFrame:
    """The newest committed version of a table written by ``replace_table``."""
    latest = current_version(spark, root)
    if latest is None:
        raise FileNotFoundError(f"no committed version below {root}")
    return spark.read.parquet(os.path.join(root, f"v={latest}"))


def export_documents(documents: DataFrame, path: str) -> None:
    """Write one JSON document per line of text files into a new folder ``path``."""
    documents.select("document").write.mode("errorifexists").text(path)
