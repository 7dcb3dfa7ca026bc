"""Reference SQL (DuckDB dialect) for the ride metrics and rider reports.

Series are scanned with plain window functions over whole series; the
Spark jobs reach the same rows with bucketed scans.
"""

from __future__ import annotations

from zonewise.plans.readings_sql import (
    CLEAN_CTE,
    DECODED_CTE,
    ENRICHED_CTE,
    PARSED_CTE,
    READING_CTES,
    with_ctes,
)

SERIES_CTE = """
listed AS (
  SELECT device_id, cyclist, threshold_speed, count(*) AS listed
  FROM rider_thresholds GROUP BY ALL
),
series AS (
  SELECT e.*, l.listed,
    lag(e.speed_km_per_h) OVER w AS prev_speed,
    lag(e.elevation_m) OVER w AS prev_elevation,
    lag(e.power_watts) OVER w AS prev_power,
    lag(e.zone) OVER w AS prev_zone,
    lead(e."timestamp") OVER w AS next_ts
  FROM (SELECT DISTINCT * FROM enriched) e
  JOIN listed l ON l.device_id = e.device_id AND l.cyclist IS NOT DISTINCT FROM e.cyclist
       AND l.threshold_speed IS NOT DISTINCT FROM e.threshold_speed
  WINDOW w AS (PARTITION BY e.device_id, e.cyclist, e.threshold_speed
               ORDER BY e."timestamp", e.seq_no, e.shard_id)
),
timed AS (
  SELECT *, CASE WHEN zone = 'Red zone' AND next_ts IS NOT NULL
                 THEN epoch_us(next_ts) - epoch_us("timestamp") ELSE 0 END AS red_us
  FROM series
)"""

SERIES_CTES = with_ctes(PARSED_CTE, DECODED_CTE, CLEAN_CTE, ENRICHED_CTE, SERIES_CTE)


def _change_sql(measure: str, prev: str, change: str) -> str:
    return SERIES_CTES + f"""
SELECT shard_id, seq_no, "timestamp", device_id, cyclist, threshold_speed, {measure},
       CAST({measure} AS BIGINT) - CAST({prev} AS BIGINT) AS {change}
FROM (SELECT *, unnest(range(listed)) AS copy FROM timed)
"""


SPEED_CHANGE_SQL = _change_sql("speed_km_per_h", "prev_speed", "speed_change")
ELEVATION_CHANGE_SQL = _change_sql("elevation_m", "prev_elevation", "elevation_change")
POWER_CHANGE_SQL = _change_sql("power_watts", "prev_power", "power_change")

TIME_IN_RED_ZONE_SQL = SERIES_CTES + """
SELECT device_id, cyclist, threshold_speed, readings, red_micros
FROM (SELECT device_id, cyclist, threshold_speed, listed, count(*) AS readings,
             CAST(sum(red_us) AS BIGINT) AS red_micros
      FROM timed GROUP BY device_id, cyclist, threshold_speed, listed),
     range(listed)
"""

RED_ZONE_EPISODES_SQL = SERIES_CTES + """,
runs AS (
  SELECT *, sum(CASE WHEN zone = 'Red zone' AND prev_zone IS DISTINCT FROM 'Red zone' THEN 1 ELSE 0 END)
           OVER (PARTITION BY device_id, cyclist, threshold_speed
                 ORDER BY "timestamp", seq_no, shard_id ROWS UNBOUNDED PRECEDING) AS run
  FROM timed
),
episodes AS (
  SELECT device_id, cyclist, threshold_speed, listed, min("timestamp") AS start_ts,
         max("timestamp") AS last_red_ts,
         arg_max_null(next_ts, ("timestamp", seq_no, shard_id)) AS end_ts, count(*) AS readings
  FROM runs WHERE zone = 'Red zone'
  GROUP BY device_id, cyclist, threshold_speed, listed, run
)
SELECT device_id, cyclist, threshold_speed, start_ts, last_red_ts, end_ts, readings,
       epoch_us(coalesce(end_ts, last_red_ts)) - epoch_us(start_ts) AS red_micros
FROM episodes, range(listed)
"""

RIDER_METRICS_SUMMARY_SQL = SERIES_CTES + """
SELECT device_id, cyclist, threshold_speed, readings, abs_speed_change, abs_elevation_change,
       abs_power_change, red_micros
FROM (SELECT device_id, cyclist, threshold_speed, listed, count(*) AS readings,
        CAST(coalesce(sum(abs(CAST(speed_km_per_h AS BIGINT) - prev_speed)), 0) AS BIGINT) AS abs_speed_change,
        CAST(coalesce(sum(abs(CAST(elevation_m AS BIGINT) - prev_elevation)), 0) AS BIGINT) AS abs_elevation_change,
        CAST(coalesce(sum(abs(CAST(power_watts AS BIGINT) - prev_power)), 0) AS BIGINT) AS abs_power_change,
        CAST(sum(red_us) AS BIGINT) AS red_micros
      FROM timed GROUP BY device_id, cyclist, threshold_speed, listed), range(listed)
"""

TOP_RED_TIME_RIDERS_SQL = SERIES_CTES + """,
per AS (
  SELECT DISTINCT device_id, cyclist, threshold_speed, CAST(sum(red_us) AS BIGINT) AS red_micros
  FROM timed GROUP BY device_id, cyclist, threshold_speed
)
SELECT * FROM (
  SELECT CAST(rank() OVER (ORDER BY red_micros DESC) AS INTEGER) AS rank,
         device_id, cyclist, threshold_speed, red_micros FROM per
) WHERE rank <= 10
"""

_DISTINCT_ZONED = """,
distinct_zoned AS (
  SELECT DISTINCT shard_id, seq_no, "timestamp", device_id, speed_km_per_h, cyclist,
         threshold_speed, zone
  FROM zoned
)"""

DAILY_ZONE_COUNTS_SQL = READING_CTES.rstrip("\n") + _DISTINCT_ZONED + """
SELECT CAST("timestamp" AS DATE) AS day, device_id, cyclist, threshold_speed,
       count(*) AS readings, count(*) FILTER (WHERE zone = 'Red zone') AS red_readings,
       min("timestamp") AS first_ts, max("timestamp") AS last_ts
FROM distinct_zoned WHERE "timestamp" IS NOT NULL
GROUP BY ALL
"""

RIDER_ZONE_SUMMARY_SQL = READING_CTES.rstrip("\n") + _DISTINCT_ZONED + """
SELECT device_id, cyclist, threshold_speed, count(*) AS readings,
       count(*) FILTER (WHERE zone = 'Red zone') AS red_readings,
       max(speed_km_per_h) AS top_speed, avg(speed_km_per_h)::DOUBLE AS avg_speed
FROM distinct_zoned GROUP BY ALL
"""

LATEST_READING_PER_DEVICE_SQL = READING_CTES + """
SELECT device_id, arg_max_null("timestamp", ("timestamp", seq_no)) AS "timestamp",
       arg_max_null(seq_no, ("timestamp", seq_no)) AS seq_no,
       arg_max_null(speed_km_per_h, ("timestamp", seq_no)) AS speed_km_per_h,
       arg_max_null(power_watts, ("timestamp", seq_no)) AS power_watts,
       arg_max_null(elevation_m, ("timestamp", seq_no)) AS elevation_m
FROM zoned WHERE "timestamp" IS NOT NULL GROUP BY device_id
"""

RIDER_RED_SHARE_BY_DAY_SQL = SERIES_CTES + """,
ridden AS (
  SELECT *, CAST("timestamp" AS DATE) AS day,
         CASE WHEN epoch_us(next_ts) - epoch_us("timestamp") <= 300000000
              THEN epoch_us(next_ts) - epoch_us("timestamp") ELSE 0 END AS step,
         epoch_us(CAST(CAST("timestamp" AS DATE) + 1 AS TIMESTAMP)) - epoch_us("timestamp") AS left_today
  FROM timed
),
parts AS (
  SELECT day, device_id, cyclist, threshold_speed, listed, zone, 1 AS reading, least(step, left_today) AS covered
  FROM ridden
  UNION ALL
  SELECT CAST(day + 1 AS DATE), device_id, cyclist, threshold_speed, listed, zone, 0, step - left_today
  FROM ridden WHERE step > left_today
)
SELECT day, device_id, cyclist, threshold_speed, readings, covered_micros, red_micros,
       CASE WHEN covered_micros > 0 THEN red_micros / covered_micros END AS red_share
FROM (SELECT day, device_id, cyclist, threshold_speed, listed, CAST(sum(reading) AS BIGINT) AS readings,
             CAST(sum(covered) AS BIGINT) AS covered_micros,
             CAST(sum(CASE WHEN zone = 'Red zone' THEN covered ELSE 0 END) AS BIGINT) AS red_micros
      FROM parts GROUP BY ALL), range(listed)
"""

RIDER_RIDES_SQL = with_ctes(PARSED_CTE, DECODED_CTE, CLEAN_CTE, ENRICHED_CTE) + """,
listed AS (
  SELECT device_id, cyclist, threshold_speed, count(*) AS listed FROM rider_thresholds GROUP BY ALL
),
ordered AS (
  SELECT e.*, l.listed,
         lag(e."timestamp") OVER w AS prev_ts, lead(e."timestamp") OVER w AS next_ts
  FROM (SELECT DISTINCT * FROM enriched) e
  JOIN listed l ON l.device_id = e.device_id AND l.cyclist IS NOT DISTINCT FROM e.cyclist
       AND l.threshold_speed IS NOT DISTINCT FROM e.threshold_speed
  WINDOW w AS (PARTITION BY e.device_id, e.cyclist, e.threshold_speed
               ORDER BY e."timestamp", e.seq_no, e.shard_id)
),
numbered AS (
  SELECT *, sum(CASE WHEN prev_ts IS NULL OR epoch_us("timestamp") - epoch_us(prev_ts) > 300000000
                     THEN 1 ELSE 0 END)
             OVER (PARTITION BY device_id, cyclist, threshold_speed
                   ORDER BY "timestamp", seq_no, shard_id ROWS UNBOUNDED PRECEDING) AS ride,
         CASE WHEN zone = 'Red zone' AND next_ts IS NOT NULL
                   AND epoch_us(next_ts) - epoch_us("timestamp") <= 300000000
              THEN epoch_us(next_ts) - epoch_us("timestamp") ELSE 0 END AS red_us
  FROM ordered
)
SELECT device_id, cyclist, threshold_speed, ride_start, ride_end, readings, top_speed, avg_speed,
       red_micros
FROM (SELECT device_id, cyclist, threshold_speed, listed, min("timestamp") AS ride_start,
             max("timestamp") AS ride_end, count(*) AS readings, max(speed_km_per_h) AS top_speed,
             avg(speed_km_per_h)::DOUBLE AS avg_speed, CAST(sum(red_us) AS BIGINT) AS red_micros
      FROM numbered GROUP BY device_id, cyclist, threshold_speed, listed, ride), range(listed)
"""

DEVICE_READINGS_CTES = with_ctes(PARSED_CTE, DECODED_CTE, CLEAN_CTE) + """,
device_readings AS (
  SELECT DISTINCT * FROM clean WHERE device_id IS NOT NULL AND "timestamp" IS NOT NULL
)"""

#: Mean power of every window by comparing it with all readings of its device.
BEST_POWER_SQL = DEVICE_READINGS_CTES + """,
held AS (
  SELECT device_id, epoch_us("timestamp") AS us, power_watts AS watts,
         lead(epoch_us("timestamp")) OVER (PARTITION BY device_id ORDER BY "timestamp", seq_no, shard_id) AS next_us
  FROM device_readings WHERE power_watts IS NOT NULL
),
steps AS (SELECT *, CASE WHEN next_us - us <= 30000000 THEN next_us ELSE us END AS held_until FROM held),
energies AS (
  SELECT w.device_id, d.duration_s, w.us,
         sum(s.watts::HUGEINT * greatest(0, least(s.held_until, w.us + d.duration_s * 1000000) - s.us)) AS energy
  FROM (SELECT DISTINCT device_id, us FROM steps) w
  CROSS JOIN (VALUES (5), (60), (300), (1200)) d(duration_s)
  JOIN steps s ON s.device_id = w.device_id AND s.us >= w.us AND s.us <= w.us + d.duration_s * 1000000
  GROUP BY ALL
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY device_id, duration_s ORDER BY energy DESC, us) AS place FROM energies
)
SELECT device_id, duration_s, energy::DOUBLE / (duration_s * 1000000) AS best_watts,
       make_timestamptz(us) AS start_ts
FROM ranked WHERE place = 1
"""

#: Every stretch of five readings compared with all earlier ones of its device.
REPUBLISHED_READINGS_SQL = DEVICE_READINGS_CTES + """,
placed AS (
  SELECT *, row_number() OVER w AS pos,
         [{'s': speed_km_per_h, 'p': power_watts, 'e': elevation_m}] AS m
  FROM device_readings WINDOW w AS (PARTITION BY device_id ORDER BY "timestamp", seq_no, shard_id)
),
stretches AS (
  SELECT device_id, pos, m || lead(m, 1) OVER w || lead(m, 2) OVER w || lead(m, 3) OVER w || lead(m, 4) OVER w AS content
  FROM placed WINDOW w AS (PARTITION BY device_id ORDER BY pos)
),
moving AS (
  SELECT device_id, pos, content::VARCHAR AS content FROM stretches
  WHERE len(content) = 5 AND len(list_distinct(list_transform(content, lambda x: x::VARCHAR))) > 1
),
again AS (
  SELECT DISTINCT b.device_id, b.pos FROM moving a JOIN moving b
  ON a.device_id = b.device_id AND a.content = b.content AND a.pos + 5 <= b.pos
)
SELECT shard_id, seq_no, "timestamp", device_id FROM placed p
WHERE EXISTS (SELECT 1 FROM again a WHERE a.device_id = p.device_id AND p.pos BETWEEN a.pos AND a.pos + 4)
"""

ZONES_AT_READING_TIME_SQL = DEVICE_READINGS_CTES + """,
in_force AS (
  SELECT r.*, e.cyclist, e.threshold_speed,
         row_number() OVER (PARTITION BY r.shard_id, r.seq_no ORDER BY e.valid_from DESC, e.edit_id DESC) AS place
  FROM device_readings r JOIN threshold_edits e ON e.device_id = r.device_id AND e.valid_from <= r."timestamp"
)
SELECT shard_id, seq_no, "timestamp", device_id, coalesce(speed_km_per_h, 0) AS speed_km_per_h,
       coalesce(power_watts, 0) AS power_watts, coalesce(elevation_m, 0) AS elevation_m, cyclist, threshold_speed,
       CASE WHEN speed_km_per_h > threshold_speed THEN 'Red zone' ELSE 'Safe zone' END AS zone
FROM in_force WHERE place = 1
"""

#: Time held cut at midnight by comparing it with the day's bounds.
DAILY_RIDE_TOTALS_SQL = DEVICE_READINGS_CTES + """,
neighbours AS (
  SELECT *, epoch_us("timestamp") AS us, lead(epoch_us("timestamp")) OVER w AS next_us,
         lead(elevation_m) OVER w AS next_elevation
  FROM device_readings WINDOW w AS (PARTITION BY device_id ORDER BY "timestamp", seq_no, shard_id)
),
held AS (
  SELECT *, CASE WHEN next_us - us <= 30000000 THEN next_us ELSE us END AS held_until,
         CASE WHEN next_us - us <= 30000000 AND next_elevation > elevation_m
              THEN next_elevation::BIGINT - elevation_m END AS ascent
  FROM neighbours
),
days AS (SELECT DISTINCT device_id, us // 86400000000 AS day FROM held),
parts AS (
  SELECT d.device_id, d.day, h.us // 86400000000 = d.day AS own, speed_km_per_h, power_watts,
         greatest(0, least(held_until, (d.day + 1) * 86400000000) - greatest(us, d.day * 86400000000)) AS lasts,
         CASE WHEN held_until // 86400000000 = d.day THEN ascent END AS rise
  FROM days d JOIN held h ON h.device_id = d.device_id
   AND (us // 86400000000 = d.day OR held_until // 86400000000 = d.day)
)
SELECT device_id, DATE '1970-01-01' + day::INT AS day, count(*) FILTER (own) AS readings,
       coalesce(sum(lasts), 0)::BIGINT AS riding_micros,
       coalesce(sum(speed_km_per_h::HUGEINT * lasts), 0)::DOUBLE / 3.6e9 AS distance_km,
       coalesce(sum(power_watts::HUGEINT * lasts), 0)::DOUBLE / 1e9 AS work_kj,
       coalesce(sum(rise), 0)::BIGINT AS ascent_m
FROM parts GROUP BY device_id, day
"""
