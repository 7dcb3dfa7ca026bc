"""Helpers that compare a Spark job's rows with a DuckDB reference query."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TABLES = (
    "stream_records",
    "sensor_lines",
    "registry_lines",
    "rider_thresholds",
    "zone_items",
    "shard_checkpoints",
    "store_versions",
    "upload_pieces",
    "threshold_edits",
)


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    cols = rel.columns
    types = [str(t) for t in rel.types]
    exprs = []
    for c, t in zip(cols, types):
        q = f'"{c}"'
        if t.startswith("TIMESTAMP"):
            exprs.append(f"epoch_us({q}) AS {q}")
        elif t == "DATE":
            exprs.append(f"CAST({q} AS VARCHAR) AS {q}")
        else:
            exprs.append(q)
    rows = con.sql(f"SELECT {', '.join(exprs)} FROM ({sql})").fetchall()
    return cols, rows


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    exprs = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            exprs.append(F.unix_micros(c.cast("timestamp")).alias(f.name))
        elif isinstance(f.dataType, T.DateType):
            exprs.append(c.cast("string").alias(f.name))
        else:
            exprs.append(c)
    return df.columns, [tuple(r) for r in df.select(*exprs).collect()]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return int(v)
    return v


def as_multiset(rows: list[tuple]) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same_rows(df: DataFrame, folder: str, sql: str, columns: list[str] | None = None):
    """The job's rows equal the reference query's rows, as multisets."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(folder, sql)
    cols = columns or s_cols
    s_idx = [s_cols.index(c) for c in cols]
    d_idx = [d_cols.index(c) for c in cols]
    left = as_multiset([tuple(r[i] for i in s_idx) for r in s_rows])
    right = as_multiset([tuple(r[i] for i in d_idx) for r in d_rows])
    if left != right:
        only_spark = list((left - right).items())[:5]
        only_duck = list((right - left).items())[:5]
        raise AssertionError(
            f"{sum(left.values())} Spark rows vs {sum(right.values())} reference rows\n"
            f"only in Spark: {only_spark}\nonly in reference: {only_duck}"
        )
