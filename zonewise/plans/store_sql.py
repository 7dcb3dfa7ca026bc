"""Reference SQL (DuckDB dialect) for the store and stream-position jobs."""

from __future__ import annotations

from zonewise.plans.readings_sql import READING_CTES

CURRENT_ITEMS_CTE = """
current_items AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY device_id, "timestamp", seq_no
                                 ORDER BY written_at DESC, batch_id DESC) AS rn
    FROM zone_items) WHERE rn = 1
)"""

DERIVED_CTE = """
derived AS (
  SELECT DISTINCT ON (device_id, "timestamp", seq_no)
         CAST(device_id AS BIGINT) AS device_id, "timestamp", seq_no, speed_km_per_h,
         power_watts, elevation_m, cyclist, threshold_speed, zone
  FROM zoned
  ORDER BY device_id, "timestamp", seq_no, threshold_speed DESC NULLS LAST, cyclist DESC NULLS LAST
)"""

STORE_KEYED_VIEW_SQL = "WITH" + CURRENT_ITEMS_CTE + "\nSELECT * FROM current_items"

STORE_REZONE_BACKFILL_SQL = "WITH" + CURRENT_ITEMS_CTE + """
SELECT * FROM (
  SELECT c.device_id, c."timestamp", c.seq_no, c.zone AS old_zone,
         CASE WHEN c.speed_km_per_h > r.threshold_speed THEN 'Red zone' ELSE 'Safe zone' END AS new_zone,
         c.threshold_speed AS old_threshold, r.threshold_speed AS new_threshold
  FROM current_items c JOIN rider_thresholds r ON r.device_id = c.device_id
) WHERE new_zone IS DISTINCT FROM old_zone
"""

STORE_STREAM_RECONCILIATION_SQL = READING_CTES.rstrip("\n") + "," + CURRENT_ITEMS_CTE + "," + DERIVED_CTE + """
SELECT d.device_id, d."timestamp", d.seq_no,
       CASE WHEN c.device_id IS NULL THEN 'missing' ELSE 'differs' END AS status,
       c.speed_km_per_h AS stored_speed, d.speed_km_per_h AS derived_speed
FROM derived d LEFT JOIN current_items c
  ON c.device_id = d.device_id AND c."timestamp" IS NOT DISTINCT FROM d."timestamp" AND c.seq_no = d.seq_no
WHERE c.device_id IS NULL OR c.speed_km_per_h IS DISTINCT FROM d.speed_km_per_h
   OR c.power_watts IS DISTINCT FROM d.power_watts OR c.elevation_m IS DISTINCT FROM d.elevation_m
"""

ZONE_STORE_MERGE_SQL = READING_CTES.rstrip("\n") + "," + CURRENT_ITEMS_CTE + "," + DERIVED_CTE + """
SELECT * EXCLUDE (is_new) FROM (
  SELECT DISTINCT ON (device_id, "timestamp", seq_no) * FROM (
    SELECT device_id, "timestamp", seq_no, speed_km_per_h, power_watts, elevation_m, cyclist,
           threshold_speed, zone, 0 AS is_new FROM current_items
    UNION ALL
    SELECT *, 1 AS is_new FROM derived
  ) ORDER BY device_id, "timestamp", seq_no, is_new DESC
)
"""

_LATEST_COMMITS = """
latest AS (
  SELECT consumer, shard_id, arg_max_null(commit_id, (committed_at, commit_id)) AS commit_id,
         arg_max_null(seq_no, (committed_at, commit_id)) AS position
  FROM shard_checkpoints GROUP BY consumer, shard_id
)"""

CONSUMER_BACKLOG_SQL = "WITH" + _LATEST_COMMITS + """,
consumers AS (SELECT DISTINCT consumer FROM shard_checkpoints),
shards AS (SELECT shard_id FROM stream_records UNION SELECT shard_id FROM shard_checkpoints),
grid AS (
  SELECT c.consumer, s.shard_id, l.commit_id, l.position
  FROM consumers c CROSS JOIN shards s
  LEFT JOIN latest l ON l.consumer = c.consumer AND l.shard_id = s.shard_id
),
rec AS (SELECT DISTINCT ON (shard_id, seq_no) shard_id, seq_no, arrival_ts FROM stream_records)
SELECT g.consumer, g.shard_id, g.commit_id, g.position, count(r.seq_no) AS pending,
       min(r.arrival_ts) AS oldest_pending
FROM grid g LEFT JOIN rec r ON r.shard_id = g.shard_id AND (g.position IS NULL OR r.seq_no > g.position)
GROUP BY g.consumer, g.shard_id, g.commit_id, g.position
"""

STREAM_CONSUMER_RESUME_SQL = (
    "WITH" + _LATEST_COMMITS + """,
pending_records AS (
  SELECT s.* FROM stream_records s
  LEFT JOIN (SELECT * FROM latest WHERE consumer = 'zone-writer') l ON l.shard_id = s.shard_id
  WHERE l.position IS NULL OR s.seq_no > l.position
),"""
    + READING_CTES.replace("WITH ", "", 1).replace("FROM stream_records", "FROM pending_records").rstrip("\n")
    + ","
    + DERIVED_CTE
    + "\nSELECT * FROM derived"
)

OUT_OF_ORDER_RECORDS_SQL = READING_CTES + """
, d AS (SELECT DISTINCT ON (shard_id, seq_no) * FROM clean
        WHERE device_id IS NOT NULL AND "timestamp" IS NOT NULL),
p AS (SELECT *, max("timestamp") OVER (PARTITION BY device_id ORDER BY arrival_ts, seq_no
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior FROM d)
SELECT device_id, count(*) AS records,
       count(*) FILTER (WHERE "timestamp" < prior) AS out_of_order,
       coalesce(max(epoch_us(prior) - epoch_us("timestamp")) FILTER (WHERE "timestamp" < prior), 0) AS max_lag_micros
FROM p GROUP BY device_id
"""

REGISTRY_CONFLICTS_SQL = """
SELECT device_id, count(*) AS registrations, count(DISTINCT threshold_speed) AS thresholds,
       count(*) FILTER (WHERE threshold_speed IS NULL) AS null_thresholds,
       count(DISTINCT cyclist) AS cyclists,
       count(DISTINCT (cyclist, threshold_speed)) > 1 AS conflicting
FROM rider_thresholds GROUP BY device_id HAVING count(*) > 1
"""

RIDER_NAME_VARIANTS_SQL = """
WITH named AS (
  SELECT device_id, cyclist,
         regexp_replace(trim(lower(nfc_normalize(cyclist)), ' \t\n\r\x0b\x0c'), '\\s+', ' ', 'g') AS name_key
  FROM rider_thresholds WHERE cyclist IS NOT NULL
)
SELECT name_key, count(DISTINCT cyclist) AS spellings, count(DISTINCT device_id) AS devices
FROM named GROUP BY name_key HAVING count(DISTINCT cyclist) >= 2
"""

#: Every version compared with every compaction.
STORE_RETENTION_SQL = """
SELECT v.version_id, v.path, v.size_bytes, min(c.committed_at) AS deletable_since
FROM store_versions v JOIN store_versions c
  ON c.kind = 'compaction' AND c.committed_at IS NOT NULL AND c.version_id <> v.version_id
 AND c.started_at > v.committed_at
GROUP BY ALL
"""
