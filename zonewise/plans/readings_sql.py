"""Reference SQL (DuckDB dialect) for the reading jobs.

Each constant is one self-contained query over views named after the
tables (``stream_records``, ``rider_thresholds``, ...). They restate the
rules of the Spark jobs in plain SQL so tests can compare the two engines
on the same Parquet files. The shared steps are SQL fragments joined into
each query's ``WITH`` clause.
"""

from __future__ import annotations

from zonewise.constants import BOM


def _cell(path: str) -> str:
    """Text of a JSON member: strings as they are, other values as JSON text."""
    return (
        f"CASE json_type(j, '{path}') WHEN 'VARCHAR' THEN j ->> '{path}' "
        f"WHEN 'NULL' THEN NULL ELSE json_extract(j, '{path}')::VARCHAR END"
    )


def lenient_int_sql(x: str) -> str:
    """Integer part of a decimal text, truncated toward zero, else NULL."""
    return (
        f"(CASE WHEN regexp_full_match({x}, '\\s*[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]*)\\s*') THEN "
        f"CASE WHEN regexp_extract({x}, '^\\s*[+-]?([0-9]*)', 1) = '' THEN 0 "
        f"ELSE TRY_CAST(regexp_extract({x}, '^\\s*([+-]?)', 1) || "
        f"regexp_extract({x}, '^\\s*[+-]?([0-9]*)', 1) AS INTEGER) END END)"
    )


ISO = (
    "([0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]{1,6})?)"
    "(Z|[+-][0-9]{2}(:?[0-9]{2})?)?"
)


def timestamp_sql(x: str) -> str:
    """ISO-8601 text as a UTC timestamp; zone-less text is UTC."""
    return (
        f"(CASE WHEN regexp_full_match({x}, '{ISO}') THEN "
        f"TRY_CAST(regexp_extract({x}, '^{ISO}$', 1) || "
        f"CASE WHEN regexp_extract({x}, '^{ISO}$', 3) IN ('', 'Z') THEN '+00:00' "
        f"ELSE regexp_extract({x}, '^{ISO}$', 3) END AS TIMESTAMPTZ) END)"
    )


_BOM_ID = f'$.data."{BOM}Device ID"'

PARSED_CTE = f"""
checked AS (
  SELECT shard_id, seq_no, arrival_ts, payload,
         CASE WHEN json_valid(payload) THEN payload END AS j
  FROM stream_records
),
parsed AS (
  SELECT shard_id, seq_no, arrival_ts, payload, j,
         coalesce(json_type(j) = 'OBJECT' AND json_type(j, '$.data') = 'OBJECT', false) AS usable
  FROM checked
)"""

DECODED_CTE = f"""
decoded AS (
  SELECT shard_id, seq_no, arrival_ts,
    CASE WHEN json_type(j, '$.timestamp') = 'VARCHAR' THEN j ->> '$.timestamp' END AS ts_text,
    CASE WHEN json_type(j, '$.device_id') = 'VARCHAR' THEN j ->> '$.device_id' END AS envelope_key,
    CASE WHEN json_exists(j, '{_BOM_ID}') THEN {_cell(_BOM_ID)}
         ELSE {_cell('$.data."Device ID"')} END AS device_id_text,
    {_cell('$.data."Speed (km/h)"')} AS speed_text,
    {_cell('$.data."Power (watts)"')} AS power_text,
    {_cell('$.data."Elevation (m)"')} AS elevation_text
  FROM parsed WHERE usable
)"""

CLEAN_CTE = f"""
clean AS (
  SELECT shard_id, seq_no, arrival_ts, {timestamp_sql('ts_text')} AS "timestamp",
    {lenient_int_sql('device_id_text')} AS device_id,
    {lenient_int_sql('speed_text')} AS speed_km_per_h,
    {lenient_int_sql('power_text')} AS power_watts,
    {lenient_int_sql('elevation_text')} AS elevation_m,
    device_id_text, speed_text, power_text, elevation_text, ts_text
  FROM decoded WHERE device_id_text IS NOT NULL AND ts_text IS NOT NULL
)"""

LABELLED_CTE = """
labelled AS (
  SELECT c.shard_id, c.seq_no, c."timestamp", c.device_id, c.speed_km_per_h,
         c.power_watts, c.elevation_m, r.cyclist, r.threshold_speed,
         CASE WHEN c.speed_km_per_h > r.threshold_speed THEN 'Red zone' ELSE 'Safe zone' END AS zone
  FROM clean c JOIN rider_thresholds r ON r.device_id = c.device_id
)"""

ZONED_CTE = """
zoned AS (
  SELECT shard_id, seq_no, "timestamp", device_id, coalesce(speed_km_per_h, 0) AS speed_km_per_h,
         coalesce(power_watts, 0) AS power_watts, coalesce(elevation_m, 0) AS elevation_m,
         cyclist, threshold_speed, zone
  FROM labelled
)"""

ENRICHED_CTE = """
dedup AS (
  SELECT DISTINCT ON (shard_id, seq_no) * FROM clean
),
enriched AS (
  SELECT c.shard_id, c.seq_no, c."timestamp", c.device_id, c.speed_km_per_h,
         c.power_watts, c.elevation_m, r.cyclist, r.threshold_speed,
         CASE WHEN c.speed_km_per_h > r.threshold_speed THEN 'Red zone' ELSE 'Safe zone' END AS zone
  FROM dedup c JOIN rider_thresholds r ON r.device_id = c.device_id
  WHERE c."timestamp" IS NOT NULL
)"""


def with_ctes(*ctes: str) -> str:
    return "WITH " + ",".join(ctes) + "\n"


READING_CTES = with_ctes(PARSED_CTE, DECODED_CTE, CLEAN_CTE, LABELLED_CTE, ZONED_CTE)
ENRICHED_CTES = with_ctes(PARSED_CTE, DECODED_CTE, CLEAN_CTE, ENRICHED_CTE)

DECODED_ENVELOPES_SQL = with_ctes(PARSED_CTE, DECODED_CTE) + "SELECT * FROM decoded"

QUARANTINED_RECORDS_SQL = with_ctes(PARSED_CTE) + """
SELECT shard_id, seq_no, arrival_ts, payload,
  CASE WHEN payload IS NULL OR trim(payload) = '' THEN 'empty payload'
       WHEN j IS NULL THEN 'not JSON text'
       WHEN json_type(j) <> 'OBJECT' THEN 'JSON but not an object'
       WHEN coalesce(json_type(j, '$.data'), 'NULL') = 'NULL' THEN 'data member missing or null'
       ELSE 'data member not an object' END AS reason
FROM parsed WHERE NOT usable
"""

CLEAN_READINGS_SQL = with_ctes(PARSED_CTE, DECODED_CTE, CLEAN_CTE) + (
    'SELECT shard_id, seq_no, "timestamp", device_id, speed_km_per_h, power_watts, '
    "elevation_m FROM clean"
)

ZONED_READINGS_SQL = READING_CTES + "SELECT * FROM zoned"

ENRICHED_READINGS_SQL = ENRICHED_CTES + "SELECT * FROM enriched"

DEDUPLICATED_STREAM_SQL = "SELECT DISTINCT ON (shard_id, seq_no) * FROM stream_records"

DUPLICATE_MESSAGES_SQL = """
WITH d AS (SELECT DISTINCT ON (shard_id, seq_no) * FROM stream_records)
SELECT partition_key, payload, count(*) AS copies, min(seq_no) AS first_seq_no,
       max(seq_no) AS last_seq_no, min(arrival_ts) AS first_arrival, max(arrival_ts) AS last_arrival
FROM d GROUP BY partition_key, payload HAVING count(*) >= 2
"""

MEASURE_PARSE_REPORT_SQL = with_ctes(PARSED_CTE, DECODED_CTE, CLEAN_CTE) + """
SELECT 'device_id' AS field, count(*) FILTER (WHERE device_id_text IS NULL) AS missing,
  count(*) FILTER (WHERE device_id_text IS NOT NULL AND device_id IS NOT NULL) AS parsed,
  count(*) FILTER (WHERE device_id_text IS NOT NULL AND device_id IS NULL) AS unreadable FROM clean
UNION ALL
SELECT 'speed_km_per_h', count(*) FILTER (WHERE speed_text IS NULL),
  count(*) FILTER (WHERE speed_text IS NOT NULL AND speed_km_per_h IS NOT NULL),
  count(*) FILTER (WHERE speed_text IS NOT NULL AND speed_km_per_h IS NULL) FROM clean
UNION ALL
SELECT 'power_watts', count(*) FILTER (WHERE power_text IS NULL),
  count(*) FILTER (WHERE power_text IS NOT NULL AND power_watts IS NOT NULL),
  count(*) FILTER (WHERE power_text IS NOT NULL AND power_watts IS NULL) FROM clean
UNION ALL
SELECT 'elevation_m', count(*) FILTER (WHERE elevation_text IS NULL),
  count(*) FILTER (WHERE elevation_text IS NOT NULL AND elevation_m IS NOT NULL),
  count(*) FILTER (WHERE elevation_text IS NOT NULL AND elevation_m IS NULL) FROM clean
UNION ALL
SELECT 'timestamp', count(*) FILTER (WHERE ts_text IS NULL),
  count(*) FILTER (WHERE ts_text IS NOT NULL AND "timestamp" IS NOT NULL),
  count(*) FILTER (WHERE ts_text IS NOT NULL AND "timestamp" IS NULL) FROM clean
"""

CONSUMER_STAGE_COUNTS_SQL = READING_CTES + """
SELECT (SELECT count(*) FROM stream_records) AS records,
       (SELECT count(*) FROM parsed WHERE NOT usable) AS quarantined,
       (SELECT count(*) FROM decoded) AS decoded,
       (SELECT count(*) FROM clean) AS kept,
       (SELECT count(*) FROM clean c WHERE c.device_id IS NULL OR NOT EXISTS
          (SELECT 1 FROM rider_thresholds r WHERE r.device_id = c.device_id)) AS unregistered,
       (SELECT count(*) FROM zoned) AS zoned,
       (SELECT count(*) FROM zoned WHERE zone = 'Red zone') AS red,
       (SELECT count(*) FROM zoned WHERE "timestamp" IS NULL) AS null_timestamp
"""

UNREGISTERED_READINGS_SQL = READING_CTES + """
SELECT device_id, count(*) AS readings, min("timestamp") AS first_ts, max("timestamp") AS last_ts
FROM clean c
WHERE c.device_id IS NULL OR NOT EXISTS (SELECT 1 FROM rider_thresholds r WHERE r.device_id = c.device_id)
GROUP BY device_id
"""
