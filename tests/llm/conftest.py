import os

import pytest

DOCS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up documents with NULLs, empty and long texts, ties and repeats."""
    shared = "This very line stands in several documents."
    passage = " ".join(f"bench{i}" for i in range(14))
    texts = [
        None, "", " \t\n ", shared, f"  {shared.upper()}\t\nshort\nOwn line of document four", f"{shared}\n{shared}\nx",
        "short\nshort\nshort", "a b c d e a b c d e a b c d e f", f"Before it. {passage.title()}! After it.",
        f"{passage} {passage} tail", "Tiny, item!", "Released under the MIT License; and under the MIT license.",
        "Apache License, Version 2.0 or CC BY-NC 4.0", "SPDX-License-Identifier: GPL-3.0-only\nCC-BY-SA 4.0 license",
        "Ünïcode ÉCOLE naïve straße # * $ % & | < >", "one", "word " * 30_000, "\n" * 5_000,
        " ".join(f"w{i}" for i in range(20_000)), "line end\r\nline end\r\nline end",
    ]
    rows = [(i, t, "en" if i % 3 else None, None if i % 4 else "src", len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, (100, texts[7], "en", "src", 1), (101, texts[7], "en", "src", 1)], DOCS_SCHEMA)


@pytest.fixture(scope="session")
def empty_docs(spark):
    return spark.createDataFrame([], DOCS_SCHEMA)
