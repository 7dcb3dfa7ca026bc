"""Stream payloads: JSON envelopes in, typed-as-text columns out.

A payload is ``{"timestamp": text, "data": {header: cell}, "device_id": text}``.
It is parsed once with ``from_json`` against a declared schema. Only a whole
JSON object with an object as ``data`` gives an envelope; any other payload
gives NULL, so a bad record is set aside instead of failing its batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zonewise.constants import (
    BOM,
    ELEVATION_HEADER,
    ID_HEADER,
    POWER_HEADER,
    SENSOR_HEADERS,
    SPEED_HEADER,
)

# ``timestamp`` and ``device_id`` are variants so that a JSON string can be
# told apart from a number or object; ``data`` is a map so that the presence
# of a key is visible and other JSON values keep their JSON text. ``end`` is
# not part of an envelope: it marks what is put behind the payload.
ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField("timestamp", T.VariantType()),
        T.StructField("data", T.MapType(T.StringType(), T.StringType())),
        T.StructField("device_id", T.VariantType()),
        T.StructField("end", T.StringType()),
    ]
)

# A sensor cell that is a bare JSON number, as in ``"Power (watts)": 1e2``.
NUMBER_CELL = (
    r'("(?:\uFEFF|\\u[fF][eE][fF][fF])?(?:'
    + "|".join(rf"\Q{header}\E" for header in SENSOR_HEADERS)
    + r')"\s*:\s*)(-?[0-9][0-9.eE+-]*)'
)

DECODED_COLUMNS = (
    "shard_id",
    "seq_no",
    "arrival_ts",
    "ts_text",
    "envelope_key",
    "device_id_text",
    "speed_text",
    "power_text",
    "elevation_text",
)


def _end_mark(payload: Column) -> Column:
    return F.xxhash64(payload).cast("string")


def _before_end_mark(payload: Column) -> Column:
    """A JSON array of the payload and a last element that names the payload's hash.

    Only when the payload is one whole JSON value does the array have two
    elements and end with that hash: brackets, values or text too many in the
    payload close the array early, lengthen it or make it unreadable.
    """
    return F.concat(F.lit("["), payload, F.lit(',{"end":"'), _end_mark(payload), F.lit('"}]'))


def parse_envelope(payload: Column) -> Column:
    """The payload's envelope struct, or NULL unless it is one JSON object with
    an object as ``data``; never fails on bad input. Number cells keep their text."""
    whole = F.regexp_replace(payload, NUMBER_CELL, '$1"$2"')
    parsed = F.from_json(
        _before_end_mark(whole),
        T.ArrayType(ENVELOPE_SCHEMA),
        {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"},
    )
    usable = F.filter(
        F.array(parsed),
        lambda both: (F.size(both) == 2) & (both[1]["end"] == _end_mark(whole)) & both[0]["data"].isNotNull(),
    )
    return F.try_element_at(usable, F.lit(1))[0]


def json_string(value: Column) -> Column:
    """The text of a variant that holds a JSON string, else NULL."""
    return F.when(F.startswith(F.to_json(value), F.lit('"')), value.cast("string"))


def cell(data: Column, header: str) -> Column:
    return F.try_element_at(data, F.lit(header))


def id_cell(data: Column) -> Column:
    """The id cell: under the BOM-prefixed header when present, else plain."""
    marked = BOM + ID_HEADER
    return F.when(F.map_contains_key(data, F.lit(marked)), cell(data, marked)).otherwise(
        cell(data, ID_HEADER)
    )


def envelope_columns(env: Column) -> list[Column]:
    data = env["data"]
    return [
        json_string(env["timestamp"]).alias("ts_text"),
        json_string(env["device_id"]).alias("envelope_key"),
        id_cell(data).alias("device_id_text"),
        cell(data, SPEED_HEADER).alias("speed_text"),
        cell(data, POWER_HEADER).alias("power_text"),
        cell(data, ELEVATION_HEADER).alias("elevation_text"),
    ]


def usable_envelopes(df: DataFrame, *keep: str, payload: str = "payload") -> DataFrame:
    """Rows of ``df`` whose payload is a usable envelope, parsed once as ``_env``.

    The parse sits inside a generator, which Spark does not split: the JSON is
    parsed once per row, and the filter is not pushed below (and re-evaluated
    before) earlier operators.
    """
    env = F.explode(F.filter(F.array(parse_envelope(F.col(payload))), lambda found: found.isNotNull()))
    return df.select(*keep, env.alias("_env"))


def decode_envelopes(records: DataFrame) -> DataFrame:
    """Usable envelopes of stream records, cells lifted to text columns."""
    return usable_envelopes(records, "shard_id", "seq_no", "arrival_ts").select(
        "shard_id", "seq_no", "arrival_ts", *envelope_columns(F.col("_env"))
    )


def rejection_reason(payload: Column, env: Column | None = None) -> Column:
    """Why a payload is not a usable envelope (NULL when it is usable).

    ``env`` is the payload's parsed envelope when already at hand. The
    second, variant parse only runs for rejected rows, which are rare.
    """
    env = parse_envelope(payload) if env is None else env
    both = F.try_parse_json(_before_end_mark(payload))
    whole = F.coalesce(
        (F.try_variant_get(both, "$[1].end", "string") == _end_mark(payload))
        & F.try_variant_get(both, "$[2]", "variant").isNull(),
        F.lit(False),
    )
    data_json = F.to_json(F.try_variant_get(both, "$[0].data", "variant"))
    return (
        F.when(env.isNotNull(), F.lit(None).cast("string"))
        .when(payload.isNull() | (F.trim(payload) == ""), F.lit("empty payload"))
        .when(~whole, F.lit("not JSON text"))
        .when(~F.startswith(F.to_json(F.try_variant_get(both, "$[0]", "variant")), F.lit("{")),
              F.lit("JSON but not an object"))
        .when(data_json.isNull() | (data_json == "null"), F.lit("data member missing or null"))
        .when(~F.startswith(data_json, F.lit("{")), F.lit("data member not an object"))
        .otherwise(F.lit("unreadable envelope"))
    )


def _parsed(records: DataFrame) -> DataFrame:
    """Every record with its envelope as ``_env``, parsed once inside a generator."""
    return records.select(
        "shard_id", "seq_no", "arrival_ts", "payload",
        F.explode(F.array(parse_envelope(F.col("payload")))).alias("_env"),
    )


def sorted_records(records: DataFrame) -> DataFrame:
    """Every record once: decoded where usable, else with its payload and the ``reason``.

    Worth caching where both kinds are needed: usable payloads are gone.
    """
    return _parsed(records).select(
        "shard_id", "seq_no", "arrival_ts", *envelope_columns(F.col("_env")),
        F.when(F.col("_env").isNull(), F.col("payload")).alias("payload"),
        rejection_reason(F.col("payload"), F.col("_env")).alias("reason"),
    )


def quarantine_bad_records(records: DataFrame) -> DataFrame:
    """Stream records whose payload is not a usable envelope, with a reason.

    The cheap usability test filters, and the reason (with its second parse)
    runs for rejects only.
    """
    parsed = _parsed(records)
    return parsed.where(F.col("_env").isNull()).select(
        "shard_id", "seq_no", "arrival_ts", "payload",
        rejection_reason(F.col("payload"), F.col("_env")).alias("reason"),
    )
