"""Publishing sensor uploads to the event stream as keyed JSON envelopes.

Every non-blank data row of a sensor file becomes one message: its cells
keyed by header name under ``data``, stamped with the publish time, keyed by
the first non-blank cell. The partition key is that record key, ':', and the
timestamp text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonewise.constants import (
    BOM,
    ELEVATION_HEADER,
    ID_HEADER,
    POWER_HEADER,
    PUBLISH_NOTICE,
    SPEED_HEADER,
)
from zonewise.functions import utc_text
from zonewise.operators.csv_files import (
    bound_columns,
    first_filled,
    header_lines,
    paired_cells,
    parsed_lines,
)
from zonewise.operators.envelopes import usable_envelopes

SENSOR_CELLS = {
    "device_id_text": ID_HEADER,
    "speed_text": SPEED_HEADER,
    "power_text": POWER_HEADER,
    "elevation_text": ELEVATION_HEADER,
}

PUBLISHED_COLUMNS = (
    "file_key", "line_no", "record_key", "data", "timestamp", "partition_key", "value",
)


def scan_sensor_csv(lines: DataFrame) -> DataFrame:
    """One row of text cells per sensor data line, bound by header name."""
    parsed = parsed_lines(lines)
    return parsed.select("file_key", "line_no", *bound_columns(parsed, SENSOR_CELLS))


def keyed_rows(lines: DataFrame) -> DataFrame:
    """Data lines with their header-paired cells and record key (NULL if blank)."""
    parsed = parsed_lines(lines)
    paired = paired_cells(parsed)
    return parsed.select(
        "file_key", "line_no", "header_cells", paired.alias("paired")
    ).select("*", first_filled(F.col("paired")).alias("record_key"))


def header_map(names: Column, cells: Column) -> Column:
    """Map header names to cells; a name repeated in the header keeps its
    last cell, as a JSON object would, instead of failing the map build."""
    pairs = F.arrays_zip(names.alias("k"), cells.alias("v"))
    last = F.filter(
        pairs,
        lambda p, i: ~F.array_contains(
            F.slice(names, (i + 2).cast("int"), F.size(names)), p["k"]
        ),
    )
    return F.map_from_entries(last)


def encode_envelope(timestamp: Column, data: Column, key: Column) -> Column:
    """JSON envelope text; NULL members are written, not dropped."""
    return F.to_json(
        F.struct(timestamp.alias("timestamp"), data.alias("data"), key.alias("device_id")),
        {"ignoreNullFields": "false"},
    )


def sensor_publish(lines: DataFrame, publish_ts: Column | None = None) -> DataFrame:
    """Messages for every non-blank sensor data row, repeated lines each time.

    ``publish_ts`` is the publish time; it defaults to the query's current
    timestamp, one value per query or streaming micro-batch.
    """
    ts = utc_text(publish_ts if publish_ts is not None else F.current_timestamp())
    rows = keyed_rows(lines).where(F.col("record_key").isNotNull())
    data = header_map(F.col("header_cells"), F.col("paired"))
    return rows.select(
        "file_key", "line_no", "record_key", data.alias("data"), ts.alias("timestamp")
    ).select(
        *PUBLISHED_COLUMNS[:5],
        F.concat(F.col("record_key"), F.lit(":"), F.col("timestamp")).alias("partition_key"),
        encode_envelope(F.col("timestamp"), F.col("data"), F.col("record_key")).alias("value"),
    )


def cells_digest(data: Column) -> Column:
    """A digest that is equal for maps of the same names and cells.

    Order doesn't matter, nor does a byte-order mark before a name; a NULL
    cell is like a missing one.
    """
    filled = F.filter(F.map_entries(data), lambda e: e["value"].isNotNull())
    plain = F.transform(filled, lambda e: F.struct(
        F.regexp_replace(e["key"], "^" + BOM, "").alias("name"), e["value"].alias("cell")
    ))
    return F.unhex(F.sha2(F.to_json(F.array_sort(F.array_distinct(plain))), 256))


def delivery_check(lines: DataFrame, records: DataFrame) -> DataFrame:
    """Per sensor file: rows published, and how many of them no stream record holds.

    A row has arrived when an envelope holds the same names and cells,
    whatever its time and key. Only digests meet, each once.
    """
    sent = sensor_publish(lines).select("file_key", "line_no", cells_digest(F.col("data")).alias("digest"))
    envelopes = usable_envelopes(records).select(cells_digest(F.col("_env.data")).alias("digest")).distinct()
    missing = sent.join(envelopes, "digest", "left_anti").groupBy("file_key").agg(
        F.count(F.lit(1)).alias("missing"), F.min("line_no").alias("first_missing_line")
    )
    published = sent.groupBy("file_key").agg(F.count(F.lit(1)).alias("published"))
    files = lines.select("file_key").distinct()
    return files.join(published, "file_key", "left").join(missing, "file_key", "left").select(
        "file_key", F.coalesce("published", F.lit(0)).cast("bigint").alias("published"),
        F.coalesce("missing", F.lit(0)).cast("bigint").alias("missing"), "first_missing_line",
    )


def stream_records(messages: DataFrame, shards: int = 8) -> DataFrame:
    """Messages as records of a stream: a shard by partition key, and a number of their own."""
    shard = F.pmod(F.xxhash64("partition_key"), F.lit(shards))
    return messages.select(
        F.monotonically_increasing_id().alias("seq_no"),
        F.format_string("shard-%03d", shard).alias("shard_id"),
        "partition_key", F.current_timestamp().alias("arrival_ts"), F.col("value").alias("payload"),
        "file_key", "line_no",
    )


def publish_total(published: DataFrame) -> DataFrame:
    """One row: how many messages a publish run sent, and the notice text."""
    n = F.count(F.lit(1))
    notice_head, notice_tail = PUBLISH_NOTICE.split("{n}")
    return published.agg(n.alias("record_count")).select(
        "record_count",
        F.concat(F.lit(notice_head), F.col("record_count").cast("string"), F.lit(notice_tail)).alias(
            "message"
        ),
    )


def sensor_file_report(lines: DataFrame) -> DataFrame:
    """Per file: header form, data lines, rows published and blank rows."""
    per_line = keyed_rows(lines).groupBy("file_key").agg(
        F.count(F.lit(1)).alias("data_lines"),
        F.count_if(F.col("record_key").isNotNull()).alias("published"),
        F.count_if(F.col("record_key").isNull()).alias("blank_rows"),
    )
    headers = header_lines(lines).select("file_key", "header_has_bom", "header")
    return headers.join(per_line, "file_key", "full").select(
        "file_key", "header_has_bom", "header",
        *(F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
          for c in ("data_lines", "published", "blank_rows")),
    )

