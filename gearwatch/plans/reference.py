"""DuckDB reference SQL for the batch jobs, as an independent statement of their results.

Each constant reads the input tables as views of the same names and is
named after the job it describes.  Tests run them with DuckDB and compare
with the Spark jobs.  Shared steps are CTE fragments composed below.
"""

from __future__ import annotations

# Deliveries with topic check, payload check (first failing reason) and typed fields.
_CHECKED = """
msg AS (
  SELECT seq, topic, payload, ingest_ts,
         CASE WHEN coalesce(json_valid(payload), false) THEN payload END AS pj
  FROM device_messages),
checked AS (
  SELECT seq, topic, payload, ingest_ts,
    (len(string_split(topic, '/')) = 5 AND split_part(topic, '/', 1) = 'site'
       AND split_part(topic, '/', 3) = 'asset') AS topic_ok,
    CASE WHEN regexp_full_match(split_part(topic, '/', 2), '[+-]?[0-9]+')
         THEN TRY_CAST(split_part(topic, '/', 2) AS INTEGER) END AS topic_site,
    CASE
      WHEN pj IS NULL OR json_type(pj) <> 'OBJECT' THEN 'malformed_json'
      WHEN coalesce(json_type(pj, '$.event_id'), 'NULL') <> 'VARCHAR'
        OR coalesce(json_type(pj, '$.asset_id'), 'NULL') <> 'VARCHAR'
        OR coalesce(json_type(pj, '$.metric_name'), 'NULL') <> 'VARCHAR'
        OR coalesce(json_type(pj, '$.value'), 'NULL') = 'NULL'
        OR coalesce(json_type(pj, '$.event_ts'), 'NULL') = 'NULL' THEN 'missing_field'
      WHEN json_type(pj, '$.value') NOT IN ('DOUBLE', 'BIGINT', 'UBIGINT')
        OR NOT isfinite(TRY_CAST(json_extract(pj, '$.value') AS DOUBLE)) THEN 'bad_value'
      WHEN json_type(pj, '$.event_ts') NOT IN ('BIGINT', 'UBIGINT') THEN 'bad_time'
    END AS reason,
    json_extract_string(pj, '$.event_id') AS event_id,
    json_extract_string(pj, '$.asset_id') AS asset_id,
    CASE WHEN json_type(pj, '$.device_class') = 'VARCHAR'
         THEN json_extract_string(pj, '$.device_class') END AS device_class,
    json_extract_string(pj, '$.metric_name') AS metric_name,
    TRY_CAST(json_extract(pj, '$.value') AS DOUBLE) AS value,
    TRY_CAST(json_extract(pj, '$.event_ts') AS BIGINT) AS event_ts,
    CASE WHEN json_type(pj, '$.quality_flag') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(json_extract(pj, '$.quality_flag') AS INTEGER) END AS quality_flag
  FROM msg),
deliveries AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY seq) AS copy FROM checked) WHERE copy = 1)"""

_CLEAN = _CHECKED + """,
first_valid AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY seq) AS arrival
    FROM deliveries WHERE topic_ok AND reason IS NULL) WHERE arrival = 1),
clean AS (
  SELECT event_id, seq, topic_site AS topic_site_id, asset_id, device_class, metric_name, value,
         CASE WHEN event_ts < ingest_ts - 300000 THEN ingest_ts - 300000
              WHEN event_ts > ingest_ts + 300000 THEN ingest_ts + 300000 ELSE event_ts END AS event_ts,
         event_ts AS event_ts_raw, quality_flag, ingest_ts
  FROM first_valid)"""

_CHANGES = """
changes AS (
  SELECT lsn, ts_ms, op, asset_id,
         CASE WHEN op = 'd' THEN "before".site_id ELSE "after".site_id END AS site_id,
         CASE WHEN op = 'd' THEN "before".name ELSE "after".name END AS name,
         CASE WHEN op = 'd' THEN "before".device_class ELSE "after".device_class END AS device_class,
         CASE WHEN op = 'd' THEN "before".temp_threshold ELSE "after".temp_threshold END AS temp_threshold,
         CASE WHEN op = 'd' THEN "before".vibration_threshold ELSE "after".vibration_threshold END
           AS vibration_threshold,
         CASE WHEN op = 'd' THEN "before".calibration_constant ELSE "after".calibration_constant END
           AS calibration_constant,
         CASE WHEN op = 'd' THEN "before".created_at ELSE "after".created_at END AS created_at,
         CASE WHEN op = 'd' THEN "before".updated_at ELSE "after".updated_at END AS updated_at
  FROM (SELECT *, row_number() OVER (PARTITION BY lsn ORDER BY change_seq) AS k
        FROM asset_changes WHERE op IS NOT NULL) WHERE k = 1)"""

_VERSIONS = _CHANGES + """,
ordered AS (
  SELECT *, lead(ts_ms) OVER (PARTITION BY asset_id ORDER BY ts_ms, lsn) AS valid_to,
         sum(CASE WHEN op <> 'd' THEN 1 ELSE 0 END) OVER (PARTITION BY asset_id ORDER BY ts_ms, lsn
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS version
  FROM changes),
versions AS (
  SELECT a.id AS asset_id, 0 AS version, CAST(NULL AS BIGINT) AS lsn, CAST(NULL AS BIGINT) AS valid_from,
         (SELECT min(c.ts_ms) FROM changes c WHERE c.asset_id = a.id) AS valid_to,
         a.site_id, a.name, a.temp_threshold, a.vibration_threshold, a.calibration_constant
  FROM assets a
  UNION ALL
  SELECT asset_id, CAST(version AS INTEGER), lsn, ts_ms, valid_to, site_id, name, temp_threshold,
         vibration_threshold, calibration_constant
  FROM ordered WHERE op <> 'd')"""

_ENRICHED = _CLEAN + "," + _VERSIONS + """,
enriched AS (
  SELECT r.event_id, r.seq, r.asset_id, r.device_class, r.metric_name,
         CASE WHEN v.asset_id IS NOT NULL THEN r.value * coalesce(v.calibration_constant, 1.0) ELSE r.value END
           AS value,
         r.value AS raw_value, r.event_ts, r.event_ts_raw, r.quality_flag, r.ingest_ts,
         v.asset_id IS NOT NULL AS registered,
         CASE WHEN v.asset_id IS NOT NULL THEN v.site_id END AS site_id,
         s.name AS site_name, s.location AS site_location,
         CASE WHEN v.asset_id IS NOT NULL THEN coalesce(v.temp_threshold, 85.0) ELSE 85.0 END AS temp_threshold,
         CASE WHEN v.asset_id IS NOT NULL THEN coalesce(v.vibration_threshold, 4.5) ELSE 4.5 END
           AS vibration_threshold,
         CASE WHEN v.asset_id IS NOT NULL THEN coalesce(v.calibration_constant, 1.0) ELSE 1.0 END
           AS calibration_constant,
         v.lsn AS registry_lsn
  FROM clean r
  LEFT JOIN versions v ON v.asset_id = r.asset_id
        AND (v.valid_from IS NULL OR v.valid_from <= r.event_ts) AND (v.valid_to IS NULL OR r.event_ts < v.valid_to)
  LEFT JOIN sites s ON v.asset_id IS NOT NULL AND s.id = v.site_id)"""

_BREACH_ROWS = """
breaches AS (
  SELECT event_id, asset_id,
         CASE WHEN metric_name = 'vibration' THEN 'VIBRATION_HIGH' ELSE 'TEMPERATURE_HIGH' END AS rule_id,
         metric_name, value AS triggered_value,
         CASE WHEN metric_name = 'vibration' THEN vibration_threshold ELSE temp_threshold END AS threshold_value,
         'WARNING' AS severity, event_ts AS "timestamp", seq
  FROM {src}
  WHERE (metric_name = 'vibration' AND value > vibration_threshold)
     OR (metric_name = 'temperature' AND value > temp_threshold))"""

_BREACHES = _ENRICHED + "," + _BREACH_ROWS.format(src="enriched")

_ALERTS = """
amsg AS (
  SELECT seq, payload, ingest_ts, CASE WHEN coalesce(json_valid(payload), false) THEN payload END AS pj
  FROM alert_messages),
alerts AS (
  SELECT seq, json_extract_string(pj, '$.eventId') AS event_id, json_extract_string(pj, '$.assetId') AS asset_id,
         json_extract_string(pj, '$.ruleId') AS rule_id,
         CASE WHEN json_type(pj, '$.metricName') = 'VARCHAR' THEN json_extract_string(pj, '$.metricName') END
           AS metric_name,
         TRY_CAST(json_extract(pj, '$.triggeredValue') AS DOUBLE) AS triggered_value,
         CASE WHEN json_type(pj, '$.thresholdValue') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
              THEN TRY_CAST(json_extract(pj, '$.thresholdValue') AS DOUBLE) END AS threshold_value,
         CASE WHEN json_type(pj, '$.severity') = 'VARCHAR' THEN json_extract_string(pj, '$.severity') END
           AS severity,
         TRY_CAST(json_extract(pj, '$.timestamp') AS BIGINT) AS "timestamp", ingest_ts
  FROM amsg
  WHERE pj IS NOT NULL AND json_type(pj) = 'OBJECT'
    AND json_type(pj, '$.assetId') = 'VARCHAR' AND json_type(pj, '$.ruleId') = 'VARCHAR'
    AND json_type(pj, '$.triggeredValue') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
    AND isfinite(TRY_CAST(json_extract(pj, '$.triggeredValue') AS DOUBLE))
    AND json_type(pj, '$.timestamp') IN ('BIGINT', 'UBIGINT')),
kept_alerts AS (
  SELECT * FROM alerts a WHERE NOT EXISTS (
    SELECT 1 FROM planned_outages o
    WHERE o.asset_id = a.asset_id AND epoch_ms(o.start_time) <= a."timestamp"
      AND a."timestamp" < epoch_ms(o.end_time)))"""

FILTER_TOPIC_SQL = "WITH " + _CHECKED.split("deliveries AS")[0].rstrip().rstrip(",") + """
SELECT seq, topic, payload, ingest_ts, topic_site AS site_id FROM checked WHERE topic_ok"""

PARSE_TELEMETRY_SQL = "WITH " + _CHECKED + """
SELECT seq, event_id, asset_id, device_class, metric_name, value, event_ts, quality_flag, ingest_ts
FROM deliveries WHERE reason IS NULL"""

PARSE_REJECTS_SQL = "WITH " + _CHECKED + """
SELECT seq, topic, payload, ingest_ts, reason FROM deliveries WHERE reason IS NOT NULL"""

DROP_REDELIVERIES_SQL = "WITH " + _CHECKED + """
SELECT seq, event_id, asset_id, device_class, metric_name, value, event_ts, quality_flag, ingest_ts
FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY seq) AS k FROM deliveries
      WHERE reason IS NULL) WHERE k = 1"""

CLAMP_EVENT_TIME_SQL = "WITH " + _CHECKED + """
SELECT seq, event_id, asset_id, device_class, metric_name, value,
       CASE WHEN event_ts < ingest_ts - 300000 THEN ingest_ts - 300000
            WHEN event_ts > ingest_ts + 300000 THEN ingest_ts + 300000 ELSE event_ts END AS event_ts,
       quality_flag, ingest_ts, event_ts AS event_ts_raw
FROM deliveries WHERE reason IS NULL"""

CLEAN_READINGS_SQL = "WITH " + _CLEAN + "\nSELECT * FROM clean"

ROUTE_LATE_EVENTS_SQL = "WITH " + _CLEAN + """
SELECT event_id, asset_id, seq, event_ts,
       coalesce(event_ts < max(event_ts) OVER (PARTITION BY asset_id ORDER BY seq
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 5000, false) AS late
FROM clean"""

MESSAGE_QUALITY_REPORT_SQL = "WITH " + _CLEAN + """,
per_delivery AS (
  SELECT d.seq, CASE WHEN d.topic_ok THEN d.topic_site END AS site_id, d.ingest_ts - d.ingest_ts % 3600000 AS hour,
         d.topic_ok, d.reason, c.event_id IS NOT NULL AS accepted,
         c.event_id IS NOT NULL AND c.event_ts <> c.event_ts_raw AS clamped
  FROM deliveries d LEFT JOIN clean c ON c.seq = d.seq)
SELECT site_id, hour, count(*) AS deliveries,
       count(*) FILTER (WHERE NOT topic_ok) AS bad_topic,
       count(*) FILTER (WHERE topic_ok AND reason = 'malformed_json') AS malformed_json,
       count(*) FILTER (WHERE topic_ok AND reason = 'missing_field') AS missing_field,
       count(*) FILTER (WHERE topic_ok AND reason = 'bad_value') AS bad_value,
       count(*) FILTER (WHERE topic_ok AND reason = 'bad_time') AS bad_time,
       count(*) FILTER (WHERE topic_ok AND reason IS NULL AND NOT accepted) AS redelivered,
       count(*) FILTER (WHERE accepted) AS accepted,
       count(*) FILTER (WHERE clamped) AS clamped
FROM per_delivery GROUP BY site_id, hour"""

CLOCK_SKEW_REPORT_SQL = "WITH " + _CLEAN + """
SELECT asset_id, count(*) AS readings, min(event_ts_raw - ingest_ts) AS min_skew_ms,
       max(event_ts_raw - ingest_ts) AS max_skew_ms,
       CAST(quantile_disc(event_ts_raw - ingest_ts, 0.5) AS BIGINT) AS median_skew_ms,
       count(*) FILTER (WHERE event_ts <> event_ts_raw) AS clamped
FROM clean GROUP BY asset_id"""

READ_REGISTRY_SQL = """
SELECT id, site_id, name, device_class, coalesce(temp_threshold, 85.0) AS temp_threshold,
       coalesce(vibration_threshold, 4.5) AS vibration_threshold,
       coalesce(calibration_constant, 1.0) AS calibration_constant, created_at, updated_at
FROM assets"""

FLATTEN_REGISTRY_SQL = """
SELECT a.id AS asset_id, a.site_id, s.name AS site_name, s.location AS site_location,
       CASE WHEN s.id IS NOT NULL THEN coalesce(s.timezone, 'UTC') END AS site_timezone, s.org_id,
       coalesce(a.temp_threshold, 85.0) AS temp_threshold, coalesce(a.vibration_threshold, 4.5) AS vibration_threshold,
       coalesce(a.calibration_constant, 1.0) AS calibration_constant
FROM assets a LEFT JOIN sites s ON s.id = a.site_id"""

READ_REGISTRY_CHANGES_SQL = "WITH " + _CHANGES + """
SELECT lsn, ts_ms, op, asset_id, site_id, name, device_class, temp_threshold, vibration_threshold,
       calibration_constant FROM changes"""

APPLY_REGISTRY_CHANGES_SQL = "WITH " + _CHANGES + """,
history AS (
  SELECT id AS asset_id, 0 AS k, CAST(NULL AS BIGINT) AS ts_ms, CAST(NULL AS BIGINT) AS lsn, 'r' AS op, site_id, name,
         device_class, temp_threshold, vibration_threshold, calibration_constant, created_at, updated_at FROM assets
  UNION ALL
  SELECT asset_id, 1, ts_ms, lsn, op, site_id, name, device_class, temp_threshold, vibration_threshold,
         calibration_constant, created_at, updated_at FROM changes),
last AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY asset_id ORDER BY k DESC, ts_ms DESC, lsn DESC) AS r
                 FROM history) WHERE r = 1)
SELECT asset_id AS id, site_id, name, device_class, temp_threshold, vibration_threshold, calibration_constant,
       created_at, updated_at
FROM last WHERE op <> 'd'"""

REGISTRY_VERSIONS_SQL = "WITH " + _VERSIONS + "\nSELECT * FROM versions"

REGISTRY_AS_OF_SQL = "WITH " + _VERSIONS + """
SELECT v.asset_id, v.version, v.site_id, s.name AS site_name, s.location AS site_location,
       CASE WHEN s.id IS NOT NULL THEN coalesce(s.timezone, 'UTC') END AS site_timezone, s.org_id,
       coalesce(v.temp_threshold, 85.0) AS temp_threshold, coalesce(v.vibration_threshold, 4.5) AS vibration_threshold,
       coalesce(v.calibration_constant, 1.0) AS calibration_constant
FROM versions v LEFT JOIN sites s ON s.id = v.site_id
WHERE (v.valid_from IS NULL OR v.valid_from <= 1793318400000) AND (v.valid_to IS NULL OR 1793318400000 < v.valid_to)"""

ENRICH_SQL = "WITH " + _CLEAN + """
SELECT r.event_id, r.seq, r.asset_id, r.device_class, r.metric_name,
       CASE WHEN a.id IS NOT NULL THEN r.value * coalesce(a.calibration_constant, 1.0) ELSE r.value END AS value,
       r.value AS raw_value, r.event_ts, r.event_ts_raw, r.quality_flag, r.ingest_ts, a.id IS NOT NULL AS registered,
       a.site_id, s.name AS site_name, s.location AS site_location,
       CASE WHEN a.id IS NOT NULL THEN coalesce(a.temp_threshold, 85.0) ELSE 85.0 END AS temp_threshold,
       CASE WHEN a.id IS NOT NULL THEN coalesce(a.vibration_threshold, 4.5) ELSE 4.5 END AS vibration_threshold,
       CASE WHEN a.id IS NOT NULL THEN coalesce(a.calibration_constant, 1.0) ELSE 1.0 END AS calibration_constant
FROM clean r LEFT JOIN assets a ON a.id = r.asset_id LEFT JOIN sites s ON s.id = a.site_id"""

ENRICH_AS_OF_SQL = "WITH " + _ENRICHED + "\nSELECT * FROM enriched"

UNREGISTERED_ASSETS_SQL = "WITH " + _ENRICHED + """
SELECT asset_id, count(*) FILTER (WHERE NOT registered) AS unregistered_readings,
       min(event_ts) FILTER (WHERE NOT registered) AS first_event_ts,
       max(event_ts) FILTER (WHERE NOT registered) AS last_event_ts, bool_or(registered) AS ever_registered
FROM enriched GROUP BY asset_id HAVING count(*) FILTER (WHERE NOT registered) > 0"""

_WINDOW_STATS = """
minute_stats AS (
  SELECT asset_id, metric_name, event_ts - ((event_ts % 60000) + 60000) % 60000 AS window_start,
         avg(value) AS mean, min(value) AS min, max(value) AS max, count(*) AS count, sum(value) AS sum
  FROM enriched GROUP BY ALL)"""

WINDOW_STATS_SQL = "WITH " + _ENRICHED + "," + _WINDOW_STATS + """
SELECT asset_id, metric_name, window_start, window_start + 60000 AS window_end, mean, min, max, count, sum
FROM minute_stats"""

HOURLY_ROLLUP_SQL = "WITH " + _ENRICHED + "," + _WINDOW_STATS + """
SELECT asset_id, metric_name, window_start - ((window_start % 3600000) + 3600000) % 3600000 AS window_start,
       window_start - ((window_start % 3600000) + 3600000) % 3600000 + 3600000 AS window_end,
       sum(sum) / sum(count) AS mean, min(min) AS min, max(max) AS max, sum(count) AS count, sum(sum) AS sum,
       count(*) AS minutes
FROM minute_stats GROUP BY 1, 2, 3, 4"""

SITE_DAILY_STATS_SQL = "WITH " + _ENRICHED + """
SELECT site_id, metric_name, CAST(make_timestamp(event_ts * 1000) AS DATE) AS day, count(DISTINCT asset_id) AS assets,
       count(*) AS readings, avg(value) AS mean, min(value) AS min, max(value) AS max
FROM enriched GROUP BY ALL"""

_FEATURES = """
features AS (
  SELECT asset_id, event_ts - ((event_ts % 3600000) + 3600000) % 3600000 AS window_start,
         arg_max(value, (event_ts, seq)) FILTER (WHERE metric_name = 'vibration') AS vibration,
         arg_max(value, (event_ts, seq)) FILTER (WHERE metric_name = 'temperature') AS temperature,
         arg_max(value, (event_ts, seq)) FILTER (WHERE metric_name = 'pressure') AS pressure,
         avg(value) FILTER (WHERE metric_name = 'vibration') AS vibration_mean,
         max(value) FILTER (WHERE metric_name = 'vibration') AS vibration_max,
         avg(value) FILTER (WHERE metric_name = 'temperature') AS temperature_mean,
         max(value) FILTER (WHERE metric_name = 'temperature') AS temperature_max,
         avg(value) FILTER (WHERE metric_name = 'pressure') AS pressure_mean,
         max(value) FILTER (WHERE metric_name = 'pressure') AS pressure_max
  FROM enriched WHERE metric_name IN ('vibration', 'temperature', 'pressure') GROUP BY 1, 2)"""

ASSET_FEATURES_SQL = "WITH " + _ENRICHED + "," + _FEATURES + """
SELECT asset_id, window_start, window_start + 3600000 AS window_end, vibration, temperature, pressure,
       vibration_mean, vibration_max, temperature_mean, temperature_max, pressure_mean, pressure_max
FROM features"""

_RISK = """
risk AS (
  SELECT asset_id, window_start + 3600000 AS window_end,
         CASE WHEN vibration IS NULL OR temperature IS NULL OR pressure IS NULL THEN NULL
              WHEN vibration > 4.0 OR temperature > 85.0 THEN 8.5 ELSE 240.0 END AS time_to_failure_hours,
         CASE WHEN vibration IS NULL OR temperature IS NULL OR pressure IS NULL THEN NULL
              WHEN vibration > 4.0 OR temperature > 85.0 THEN 0.94 ELSE 0.02 END AS risk_probability,
         CASE WHEN vibration IS NULL OR temperature IS NULL OR pressure IS NULL THEN NULL
              WHEN vibration > 4.0 OR temperature > 85.0 THEN 'SCHEDULE_MAINTENANCE' ELSE 'OPERATE_NORMAL' END
           AS action
  FROM features)"""

FAILURE_RISK_SQL = "WITH " + _ENRICHED + "," + _FEATURES + "," + _RISK + "\nSELECT * FROM risk"

REMAINING_LIFE_LABELS_SQL = "WITH " + _ENRICHED + "," + _FEATURES + """
SELECT f.asset_id, f.window_start, f.window_start + 3600000 AS window_end, min(epoch_ms(x.failed_at)) AS next_failure_ms,
       (min(epoch_ms(x.failed_at)) - (f.window_start + 3600000)) / 3600000.0 AS label_hours
FROM features f LEFT JOIN asset_failures x
  ON x.asset_id = f.asset_id AND x.failed_at IS NOT NULL AND epoch_ms(x.failed_at) >= f.window_start + 3600000
GROUP BY 1, 2, 3"""

THRESHOLD_BREACHES_SQL = "WITH " + _BREACHES + "\nSELECT * FROM breaches"

_SEQUENCE = """
ranked AS (
  SELECT v.event_id AS vib_id, v.asset_id, v."timestamp" AS vib_ts, t.event_id, t.triggered_value,
         t.threshold_value, t."timestamp", t.seq,
         row_number() OVER (PARTITION BY v.event_id ORDER BY t."timestamp", t.seq) AS k
  FROM breaches v JOIN breaches t ON t.asset_id = v.asset_id AND t.rule_id = 'TEMPERATURE_HIGH'
   AND (t."timestamp" > v."timestamp" OR (t."timestamp" = v."timestamp" AND t.seq > v.seq))
  WHERE v.rule_id = 'VIBRATION_HIGH')
SELECT vib_id || '_then_' || event_id AS event_id, asset_id, 'VIBRATION_THEN_TEMPERATURE' AS rule_id,
       'temperature' AS metric_name, triggered_value, threshold_value, 'CRITICAL' AS severity, "timestamp", seq,
       vib_id AS vibration_event_id
FROM ranked WHERE k = 1 AND "timestamp" - vib_ts < 30000"""

DETECT_SEQUENCE_SQL = "WITH " + _BREACHES + "," + _SEQUENCE

READ_ALERTS_SQL = "WITH " + _ALERTS + "\nSELECT * FROM alerts"

EXCLUDE_PLANNED_OUTAGES_SQL = "WITH " + _ALERTS + "\nSELECT * FROM kept_alerts"

_SUPPRESS = """
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY asset_id, rule_id ORDER BY "timestamp", seq, event_id) AS n
  FROM {src}),
decided AS (
  SELECT asset_id, rule_id, n, seq, true AS paged, "timestamp" AS last_page FROM numbered WHERE n = 1
  UNION ALL
  SELECT x.asset_id, x.rule_id, x.n, x.seq, x."timestamp" >= d.last_page + 300000,
         CASE WHEN x."timestamp" >= d.last_page + 300000 THEN x."timestamp" ELSE d.last_page END
  FROM decided d JOIN numbered x ON x.asset_id = d.asset_id AND x.rule_id = d.rule_id AND x.n = d.n + 1)"""

SUPPRESS_ALERT_STORMS_SQL = "WITH RECURSIVE " + _ALERTS + "," + _SUPPRESS.format(src="alerts") + """
SELECT a.*, d.paged FROM alerts a JOIN decided d ON d.seq = a.seq"""

SUPPRESSED_COUNTS_SQL = "WITH RECURSIVE " + _ALERTS + "," + _SUPPRESS.format(src="kept_alerts") + """
SELECT asset_id, rule_id, count(*) AS suppressed_count FROM decided WHERE NOT paged GROUP BY 1, 2"""

ALERT_STORM_REPORT_SQL = "WITH RECURSIVE " + _ALERTS + "," + _SUPPRESS.format(src="kept_alerts") + """
SELECT a.asset_id, a.rule_id, a."timestamp" - ((a."timestamp" % 3600000) + 3600000) % 3600000 AS hour,
       count(*) AS alerts, count(*) FILTER (WHERE d.paged) AS paged, count(*) FILTER (WHERE NOT d.paged) AS suppressed
FROM kept_alerts a JOIN decided d ON d.seq = a.seq GROUP BY 1, 2, 3"""

_EWMA = """
series AS (
  SELECT *, row_number() OVER (PARTITION BY asset_id, metric_name ORDER BY event_ts, seq) AS n FROM enriched),
ewma AS (
  SELECT event_id, asset_id, metric_name, event_ts, seq, value, n, CAST(NULL AS DOUBLE) AS prior_mean,
         CAST(NULL AS DOUBLE) AS prior_var, value AS ewma_mean, CAST(0.0 AS DOUBLE) AS ewma_var
  FROM series WHERE n = 1
  UNION ALL
  SELECT s.event_id, s.asset_id, s.metric_name, s.event_ts, s.seq, s.value, s.n, e.ewma_mean, e.ewma_var,
         CAST(0.05 AS DOUBLE) * s.value + CAST(0.95 AS DOUBLE) * e.ewma_mean,
         CAST(0.9 AS DOUBLE) * e.ewma_var + CAST(0.1 AS DOUBLE) * (s.value - e.ewma_mean) * (s.value - e.ewma_mean)
  FROM ewma e JOIN series s ON s.asset_id = e.asset_id AND s.metric_name = e.metric_name AND s.n = e.n + 1)"""

EWMA_SQL = "WITH RECURSIVE " + _ENRICHED + "," + _EWMA + "\nSELECT * FROM ewma"

EWMA_FINAL_STATE_SQL = "WITH RECURSIVE " + _ENRICHED + "," + _EWMA + """
SELECT asset_id, metric_name, max(n) AS n, arg_max(ewma_mean, n) AS mean, arg_max(ewma_var, n) AS var,
       arg_max(event_ts, n) AS last_event_ts, arg_max(seq, n) AS last_seq
FROM ewma GROUP BY 1, 2"""

WEAR_SCORE_SQL = "WITH " + _ENRICHED + """
SELECT event_id, asset_id, metric_name, value, event_ts, CAST(make_timestamp(event_ts * 1000) AS DATE) AS event_date,
       CASE WHEN metric_name = 'vibration' AND value > 4.2 THEN 0.98
            WHEN metric_name = 'vibration' AND value > 3.0 THEN 0.85 ELSE 0.05 END AS predictive_wear_score
FROM enriched"""

_LATE = """,
flagged AS (
  SELECT e.*, coalesce(e.event_ts < max(e.event_ts) OVER (PARTITION BY e.asset_id ORDER BY e.seq
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 5000, false) AS late
  FROM enriched e),
on_time AS (SELECT * EXCLUDE (late) FROM flagged WHERE NOT late)"""

_LAKE_COLUMNS = """event_id, seq, asset_id, device_class, metric_name, value, raw_value, event_ts, event_ts_raw,
       quality_flag, ingest_ts, registered, site_id, site_name, site_location, temp_threshold, vibration_threshold,
       calibration_constant, registry_lsn, CAST(make_timestamp(event_ts * 1000) AS DATE) AS event_date"""

APPEND_LAKE_SQL = "WITH " + _ENRICHED + "\nSELECT " + _LAKE_COLUMNS + " FROM enriched"

TELEMETRY_INGEST_STREAM_SQL = "WITH " + _ENRICHED + _LATE + "\nSELECT " + _LAKE_COLUMNS + ", late FROM flagged"

SCAN_LAKE_SQL = "WITH " + _ENRICHED + "\nSELECT " + _LAKE_COLUMNS + """ FROM enriched
WHERE event_ts >= 1793145600000 AND event_ts < 1793318400000"""

_WEAR = """CASE WHEN metric_name = 'vibration' AND value > 4.2 THEN 0.98
            WHEN metric_name = 'vibration' AND value > 3.0 THEN 0.85 ELSE 0.05 END AS predictive_wear_score"""

WRITE_SCORES_SQL = "WITH " + _ENRICHED + "\nSELECT " + _LAKE_COLUMNS + ", " + _WEAR + """ FROM enriched
WHERE event_ts >= 1793145600000 AND event_ts < 1793318400000"""

HOURLY_WEAR_SCORING_SQL = "WITH " + _ENRICHED + "\nSELECT " + _LAKE_COLUMNS + ", " + _WEAR + " FROM enriched"

FAILURE_RISK_BATCH_SQL = FAILURE_RISK_SQL

THRESHOLD_ALERT_STREAM_SQL = THRESHOLD_BREACHES_SQL

REGISTRY_SYNC_STREAM_SQL = APPLY_REGISTRY_CHANGES_SQL

ALERT_SERVICE_STREAM_SQL = "WITH RECURSIVE " + _ALERTS + "," + _SUPPRESS.format(src="kept_alerts") + """
SELECT a.*, d.paged FROM kept_alerts a JOIN decided d ON d.seq = a.seq"""

MINUTE_STATS_STREAM_SQL = ("WITH " + _ENRICHED + _LATE + "," + _WINDOW_STATS.replace("FROM enriched", "FROM on_time")
                           + """
SELECT asset_id, metric_name, window_start, window_start + 60000 AS window_end, mean, min, max, count, sum
FROM minute_stats""")

LATE_WINDOW_REPAIR_SQL = "WITH " + _ENRICHED + _LATE + """
SELECT asset_id, metric_name, event_ts - ((event_ts % 60000) + 60000) % 60000 AS window_start,
       event_ts - ((event_ts % 60000) + 60000) % 60000 + 60000 AS window_end, avg(value) AS mean, min(value) AS min,
       max(value) AS max, count(*) AS count, sum(value) AS sum, count(*) FILTER (WHERE late) AS late_count
FROM flagged GROUP BY 1, 2, 3, 4 HAVING count(*) FILTER (WHERE late) > 0"""

_EWMA_ALERT_SELECT = """
SELECT event_id || '_ewma_alert' AS event_id, asset_id, 'EWMA_3SIGMA_BREACH' AS rule_id, metric_name,
       value AS triggered_value, {mean} + 3.0 * sqrt({var}) AS threshold_value, 'CRITICAL' AS severity,
       event_ts AS "timestamp", seq
FROM ewma WHERE n >= 2 AND sqrt({var}) > 0.01 AND abs(value - {mean}) > 3.0 * sqrt({var})"""

EWMA_ALERTS_SQL = ("WITH RECURSIVE " + _ENRICHED + "," + _EWMA
                   + _EWMA_ALERT_SELECT.format(mean="ewma_mean", var="ewma_var"))

EWMA_ALERTS_PRIOR_SQL = ("WITH RECURSIVE " + _ENRICHED + "," + _EWMA
                         + _EWMA_ALERT_SELECT.format(mean="prior_mean", var="prior_var"))

EWMA_ALERT_STREAM_SQL = ("WITH RECURSIVE " + _ENRICHED + _LATE + ","
                         + _EWMA.replace("FROM enriched", "FROM on_time")
                         + _EWMA_ALERT_SELECT.format(mean="ewma_mean", var="ewma_var"))

FAILURE_RISK_STREAM_SQL = ("WITH " + _ENRICHED + _LATE + "," + _FEATURES.replace("FROM enriched", "FROM on_time")
                           + "," + _RISK + "\nSELECT * FROM risk")

_DETECTOR = _BREACHES + "," + _EWMA + """,
ewma_alert_rows AS (""" + _EWMA_ALERT_SELECT.format(mean="ewma_mean", var="ewma_var") + """),
ranked_pairs AS (
  SELECT v.event_id AS vib_id, v.asset_id, v."timestamp" AS vib_ts, t.event_id, t.triggered_value,
         t.threshold_value, t."timestamp", t.seq,
         row_number() OVER (PARTITION BY v.event_id ORDER BY t."timestamp", t.seq) AS k
  FROM breaches v JOIN breaches t ON t.asset_id = v.asset_id AND t.rule_id = 'TEMPERATURE_HIGH'
   AND (t."timestamp" > v."timestamp" OR (t."timestamp" = v."timestamp" AND t.seq > v.seq))
  WHERE v.rule_id = 'VIBRATION_HIGH'),
sequence_rows AS (
  SELECT vib_id || '_then_' || event_id AS event_id, asset_id, 'VIBRATION_THEN_TEMPERATURE' AS rule_id,
         'temperature' AS metric_name, triggered_value, threshold_value, 'CRITICAL' AS severity, "timestamp", seq
  FROM ranked_pairs WHERE k = 1 AND "timestamp" - vib_ts < 30000),
detector AS (
  SELECT * FROM ewma_alert_rows UNION ALL SELECT * FROM breaches UNION ALL SELECT * FROM sequence_rows)"""

DETECTOR_ALERTS_SQL = "WITH RECURSIVE " + _DETECTOR + "\nSELECT * FROM detector"

DETECTOR_ALERT_DECISIONS_SQL = "WITH RECURSIVE " + _DETECTOR + """,
kept_detector AS (
  SELECT * FROM detector a WHERE NOT EXISTS (
    SELECT 1 FROM planned_outages o
    WHERE o.asset_id = a.asset_id AND epoch_ms(o.start_time) <= a."timestamp"
      AND a."timestamp" < epoch_ms(o.end_time))),
dnumbered AS (
  SELECT *, row_number() OVER (PARTITION BY asset_id, rule_id ORDER BY "timestamp", seq, event_id) AS n
  FROM kept_detector),
ddecided AS (
  SELECT asset_id, rule_id, n, event_id, true AS paged, "timestamp" AS last_page FROM dnumbered WHERE n = 1
  UNION ALL
  SELECT x.asset_id, x.rule_id, x.n, x.event_id, x."timestamp" >= d.last_page + 300000,
         CASE WHEN x."timestamp" >= d.last_page + 300000 THEN x."timestamp" ELSE d.last_page END
  FROM ddecided d JOIN dnumbered x ON x.asset_id = d.asset_id AND x.rule_id = d.rule_id AND x.n = d.n + 1)
SELECT a.*, d.paged FROM kept_detector a JOIN ddecided d ON d.event_id = a.event_id AND d.rule_id = a.rule_id"""

_POINTS = """,
points AS (
  SELECT event_id, 'device_telemetry' AS measurement,
         map_from_entries(list_filter([('site_id', CAST(site_id AS VARCHAR)), ('asset_id', asset_id),
                                       ('metric_name', metric_name), ('device_class', device_class)],
                                      lambda x: x[2] IS NOT NULL)) AS tags,
         {'value': value, 'quality': quality_flag, 'site_location': coalesce(site_location, 'UNKNOWN')} AS fields,
         event_ts AS time
  FROM (SELECT *, row_number() OVER (PARTITION BY site_id, asset_id, metric_name, device_class, event_ts
                                     ORDER BY seq DESC) AS k FROM enriched) WHERE k = 1)"""

TO_POINTS_SQL = "WITH " + _ENRICHED + _POINTS + "\nSELECT * FROM points"

HOT_STORE_STREAM_SQL = TO_POINTS_SQL

WRITE_POINTS_SQL = TO_POINTS_SQL

APPLY_RETENTION_SQL = "WITH " + _ENRICHED + _POINTS + "\nSELECT * FROM points WHERE time >= 1793664000000 - 604800000"

QUERY_SERIES_SQL = "WITH " + _ENRICHED + _POINTS + """
SELECT time, tags['metric_name'] AS metric_name, 'value' AS field, fields.value AS value FROM points
WHERE tags['asset_id'] = 's003-tur-h00001' AND time >= 1793232000000 AND time < 1793253600000
  AND fields.value IS NOT NULL
UNION ALL
SELECT time, tags['metric_name'], 'quality', CAST(fields.quality AS DOUBLE) FROM points
WHERE tags['asset_id'] = 's003-tur-h00001' AND time >= 1793232000000 AND time < 1793253600000
  AND fields.quality IS NOT NULL"""

SEQUENCE_ALERT_STREAM_SQL = "WITH " + _ENRICHED + _LATE + "," + _BREACH_ROWS.format(src="on_time") + "," + _SEQUENCE

ALERT_STORMS_SQL = "WITH RECURSIVE " + _ALERTS + "," + _SUPPRESS.format(src="kept_alerts") + """,
decided_alerts AS (SELECT a.*, d.paged FROM kept_alerts a JOIN decided d ON d.seq = a.seq),
gaps AS (
  SELECT *, lag("timestamp") OVER (PARTITION BY asset_id, rule_id ORDER BY "timestamp", seq, event_id) AS prev
  FROM decided_alerts),
storms AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR "timestamp" - prev >= 300000 THEN 1 ELSE 0 END)
              OVER (PARTITION BY asset_id, rule_id ORDER BY "timestamp", seq, event_id
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS storm
  FROM gaps)
SELECT asset_id, rule_id, min("timestamp") AS storm_start, max("timestamp") AS storm_end, count(*) AS alerts,
       count(*) FILTER (WHERE paged) AS paged
FROM storms GROUP BY asset_id, rule_id, storm"""

ORG_USAGE_DAILY_SQL = "WITH " + _ENRICHED + """,
sizes AS (SELECT seq, max(strlen(payload)) AS bytes FROM device_messages GROUP BY seq),
zones AS (SELECT s.id, s.org_id, coalesce(z.name, 'UTC') AS zone
          FROM sites s LEFT JOIN (SELECT DISTINCT name FROM pg_timezone_names()) z ON z.name = s.timezone)
SELECT z.org_id, CAST(timezone(coalesce(z.zone, 'UTC'), to_timestamp(e.ingest_ts / 1000)) AS DATE) AS day,
       any_value(o.name) AS org_name, count(DISTINCT e.asset_id) AS assets, count(*) AS readings,
       CAST(sum(b.bytes) AS BIGINT) AS bytes
FROM enriched e JOIN sizes b ON b.seq = e.seq LEFT JOIN zones z ON z.id = e.site_id
LEFT JOIN organizations o ON o.id = z.org_id GROUP BY 1, 2"""

LIMIT_FORECAST_SQL = "WITH hourly AS (" + HOURLY_ROLLUP_SQL + "),\nregistry AS (" + APPLY_REGISTRY_CHANGES_SQL + """),
timed AS (
  SELECT *, max(window_start) OVER (PARTITION BY asset_id, metric_name) AS last_hour
  FROM hourly WHERE metric_name IN ('vibration', 'temperature')),
sums AS (
  SELECT asset_id, metric_name, last_hour, count(*) AS n, avg(mean) AS y, avg((window_start - last_hour) / 3600000) AS x
  FROM timed WHERE window_start > last_hour - 172800000 GROUP BY ALL),
slopes AS (
  SELECT s.*, sum(((t.window_start - t.last_hour) / 3600000 - x) * (t.mean - y))
              / nullif(sum(pow((t.window_start - t.last_hour) / 3600000 - x, 2)), 0) AS slope
  FROM sums s JOIN timed t ON t.asset_id = s.asset_id AND t.metric_name = s.metric_name
                              AND t.window_start > s.last_hour - 172800000 GROUP BY ALL),
levels AS (
  SELECT s.*, coalesce(y - slope * x, y) AS level,
         CASE metric_name WHEN 'vibration' THEN coalesce(vibration_threshold, 4.5)
                          ELSE coalesce(temp_threshold, 85.0) END AS limit_value
  FROM slopes s JOIN registry r ON r.id = s.asset_id)
SELECT asset_id, metric_name, last_hour, n AS hours, level, slope, limit_value,
       CASE WHEN level >= limit_value THEN 0.0
            WHEN slope > 0 AND (limit_value - level) / slope <= 720 THEN (limit_value - level) / slope END AS hours_to_limit
FROM levels"""

QUERIES = {
    "filter_topic": FILTER_TOPIC_SQL,
    "parse_telemetry": PARSE_TELEMETRY_SQL,
    "parse_rejects": PARSE_REJECTS_SQL,
    "drop_redeliveries": DROP_REDELIVERIES_SQL,
    "clamp_event_time": CLAMP_EVENT_TIME_SQL,
    "clean_readings": CLEAN_READINGS_SQL,
    "route_late_events": ROUTE_LATE_EVENTS_SQL,
    "message_quality_report": MESSAGE_QUALITY_REPORT_SQL,
    "clock_skew_report": CLOCK_SKEW_REPORT_SQL,
    "read_registry": READ_REGISTRY_SQL,
    "flatten_registry": FLATTEN_REGISTRY_SQL,
    "read_registry_changes": READ_REGISTRY_CHANGES_SQL,
    "apply_registry_changes": APPLY_REGISTRY_CHANGES_SQL,
    "registry_versions": REGISTRY_VERSIONS_SQL,
    "registry_as_of": REGISTRY_AS_OF_SQL,
    "enrich": ENRICH_SQL,
    "enrich_as_of": ENRICH_AS_OF_SQL,
    "unregistered_assets": UNREGISTERED_ASSETS_SQL,
    "window_stats": WINDOW_STATS_SQL,
    "hourly_rollup": HOURLY_ROLLUP_SQL,
    "site_daily_stats": SITE_DAILY_STATS_SQL,
    "asset_features": ASSET_FEATURES_SQL,
    "failure_risk": FAILURE_RISK_SQL,
    "remaining_life_labels": REMAINING_LIFE_LABELS_SQL,
    "threshold_breaches": THRESHOLD_BREACHES_SQL,
    "detect_sequence": DETECT_SEQUENCE_SQL,
    "read_alerts": READ_ALERTS_SQL,
    "exclude_planned_outages": EXCLUDE_PLANNED_OUTAGES_SQL,
    "suppress_alert_storms": SUPPRESS_ALERT_STORMS_SQL,
    "suppressed_counts": SUPPRESSED_COUNTS_SQL,
    "alert_storm_report": ALERT_STORM_REPORT_SQL,
    "ewma": EWMA_SQL,
    "ewma_final_state": EWMA_FINAL_STATE_SQL,
    "wear_score": WEAR_SCORE_SQL,
    "ewma_alerts": EWMA_ALERTS_SQL,
    "ewma_alerts_prior": EWMA_ALERTS_PRIOR_SQL,
    "append_lake": APPEND_LAKE_SQL,
    "telemetry_ingest_stream": TELEMETRY_INGEST_STREAM_SQL,
    "scan_lake": SCAN_LAKE_SQL,
    "write_scores": WRITE_SCORES_SQL,
    "hourly_wear_scoring": HOURLY_WEAR_SCORING_SQL,
    "failure_risk_batch": FAILURE_RISK_BATCH_SQL,
    "late_window_repair": LATE_WINDOW_REPAIR_SQL,
    "threshold_alert_stream": THRESHOLD_ALERT_STREAM_SQL,
    "registry_sync_stream": REGISTRY_SYNC_STREAM_SQL,
    "alert_service_stream": ALERT_SERVICE_STREAM_SQL,
    "minute_stats_stream": MINUTE_STATS_STREAM_SQL,
    "ewma_alert_stream": EWMA_ALERT_STREAM_SQL,
    "failure_risk_stream": FAILURE_RISK_STREAM_SQL,
    "detector_alerts": DETECTOR_ALERTS_SQL,
    "detector_alert_decisions": DETECTOR_ALERT_DECISIONS_SQL,
    "to_points": TO_POINTS_SQL,
    "hot_store_stream": HOT_STORE_STREAM_SQL,
    "write_points": WRITE_POINTS_SQL,
    "apply_retention": APPLY_RETENTION_SQL,
    "query_series": QUERY_SERIES_SQL,
    "sequence_alert_stream": SEQUENCE_ALERT_STREAM_SQL,
    "alert_storms": ALERT_STORMS_SQL,
    "org_usage_daily": ORG_USAGE_DAILY_SQL,
    "limit_forecast": LIMIT_FORECAST_SQL,
}
