"""Window statistics, detectors, alert decisions and scoring jobs over a folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gearwatch.operators import alerts as alert_ops
from gearwatch.operators import ewma as ewma_ops
from gearwatch.operators import points as point_ops
from gearwatch.operators import rules, scoring, windows
from gearwatch.plans.readings import enrich_as_of
from gearwatch.session import new_work_dir
from gearwatch.sinks import topics
from gearwatch.sources import alerts as alert_source
from gearwatch.sources import tables

# Parameters of the scheduled reports (UTC instants in epoch ms).
SERIES_ASSET = "s003-tur-h00001"
SERIES_START_MS = 1_793_232_000_000   # 2026-10-29T00:00Z
SERIES_STOP_MS = 1_793_253_600_000    # 2026-10-29T06:00Z
RETENTION_AS_OF_MS = 1_793_664_000_000  # 2026-11-03T00:00Z
REMAINING_LIFE_CUTOFF_MS = 1_793_491_200_000  # 2026-11-01T00:00Z


def window_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return windows.window_stats(enrich_as_of(spark, tables_dir))


def hourly_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return windows.merge_window_stats(window_stats(spark, tables_dir))


def site_daily_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return windows.site_daily_stats(enrich_as_of(spark, tables_dir))


def asset_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return windows.asset_features(enrich_as_of(spark, tables_dir))


def ewma(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ewma_ops.ewma(enrich_as_of(spark, tables_dir))


def ewma_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ewma_ops.ewma_alerts(ewma(spark, tables_dir))


def ewma_alerts_prior(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ewma_ops.ewma_alerts(ewma(spark, tables_dir), baseline="prior")


def ewma_final_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ewma_ops.ewma_final_state(ewma(spark, tables_dir))


def threshold_breaches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rules.threshold_breaches(enrich_as_of(spark, tables_dir))


def detect_sequence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rules.detect_sequence(threshold_breaches(spark, tables_dir))


def detector_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """EWMA, threshold and sequence alerts together.  The enriched readings feed three
    detectors, so they are checkpointed once instead of being parsed three times."""
    enriched = enrich_as_of(spark, tables_dir).checkpoint(eager=True)
    breaches = rules.threshold_breaches(enriched).checkpoint(eager=True)
    return rules.detector_alerts(ewma_ops.ewma_alerts(ewma_ops.ewma(enriched)), breaches,
                                 rules.detect_sequence(breaches))


def detector_alert_decisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What would be paged.  Storm suppression reads the alerts several times, so the detectors' scan is stored first."""
    remaining = alert_ops.exclude_planned_outages(detector_alerts(spark, tables_dir).checkpoint(eager=True),
                                                  tables.planned_outages(spark, tables_dir))
    return alert_ops.suppress_alert_storms(remaining)


def _published(spark: SparkSession, records: DataFrame, name: str) -> DataFrame:
    """Write keyed records to a topic folder and read them back."""
    path = os.path.join(new_work_dir(spark, name), name)
    topics.write_records(records, path)
    return spark.read.parquet(path)


def publish_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _published(spark, topics.publish_alerts(detector_alerts(spark, tables_dir)), "alert_topic")


def read_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return alert_source.read_alerts(tables.alert_messages(spark, tables_dir))


def read_alerts_with_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid alerts; invalid messages are written, with payload and reason, to a quarantine table."""
    messages = tables.alert_messages(spark, tables_dir)
    path = os.path.join(new_work_dir(spark, "alert-quarantine"), "quarantine")
    alert_source.alert_rejects(messages).write.parquet(path)
    return alert_source.read_alerts(messages)


def exclude_planned_outages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return alert_ops.exclude_planned_outages(read_alerts(spark, tables_dir), tables.planned_outages(spark, tables_dir))


def suppress_alert_storms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return alert_ops.suppress_alert_storms(read_alerts(spark, tables_dir))


def alert_decisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The alert service's decisions: valid alerts outside planned outages, with the paged flag."""
    return alert_ops.suppress_alert_storms(exclude_planned_outages(spark, tables_dir))


def suppressed_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return alert_ops.suppressed_counts(alert_decisions(spark, tables_dir))


def alert_storms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Storms of the alert service's decisions: start, end, alerts and pages per storm."""
    return alert_ops.alert_storms(alert_decisions(spark, tables_dir))


def alert_storm_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return alert_ops.alert_storm_report(alert_decisions(spark, tables_dir))


def wear_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    from gearwatch.functions.epoch import utc_date
    lake_rows = enrich_as_of(spark, tables_dir).withColumn("event_date", utc_date(F.col("event_ts")))
    return scoring.wear_score(lake_rows)


def failure_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scoring.failure_risk(asset_features(spark, tables_dir))


def remaining_life_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scoring.remaining_life_labels(asset_features(spark, tables_dir), tables.asset_failures(spark, tables_dir))


def remaining_life(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours of life left per asset and hour.  Labels, training and prediction all read the features, so these are
    computed from the device log once."""
    features = asset_features(spark, tables_dir).checkpoint(eager=True)
    labels = scoring.remaining_life_labels(features, tables.asset_failures(spark, tables_dir))
    model_path = os.path.join(new_work_dir(spark, "remaining-life"), "model")
    return scoring.remaining_life(features, labels, REMAINING_LIFE_CUTOFF_MS, model_path=model_path)


def to_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return point_ops.to_points(enrich_as_of(spark, tables_dir))


def export_line_protocol(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line-protocol text of the hot points, written as text files and read back."""
    path = os.path.join(new_work_dir(spark, "line-protocol"), "lines")
    point_ops.export_line_protocol(to_points(spark, tables_dir)).write.text(path)
    return spark.read.text(path).withColumnRenamed("value", "line")


def query_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return point_ops.query_series(to_points(spark, tables_dir), SERIES_START_MS, SERIES_STOP_MS,
                                  asset_id=SERIES_ASSET)


def apply_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hot points written to a day-partitioned hot table; expired days are dropped, and
    rows of the partly expired day are filtered on read."""
    from gearwatch.sinks import hot
    path = os.path.join(new_work_dir(spark, "hot"), "points")
    points = point_ops.to_points(enrich_as_of(spark, tables_dir), keep_seq=True)
    hot.write_points_batch(points, path, 0)
    days = {r["day"] for r in spark.read.parquet(path).select("day").distinct().collect()}
    hot.drop_expired_days(spark, path, RETENTION_AS_OF_MS, point_ops.RETENTION_MS, days)
    return point_ops.apply_retention(hot.read_points(spark, path), RETENTION_AS_OF_MS)


def publish_telemetry(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _published(spark, topics.publish_telemetry(tables.device_messages(spark, tables_dir)), "raw_topic")


def publish_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete predictions to the predictions topic folder and, as points, to the hot store."""
    from gearwatch.sinks import hot
    predictions = failure_risk(spark, tables_dir).checkpoint(eager=True)
    complete = predictions.where(F.col("action").isNotNull())
    hot_path = os.path.join(new_work_dir(spark, "prediction-points"), "points")
    hot.write_points_batch(point_ops.prediction_points(complete).withColumn("_seq", F.lit(0).cast("bigint")),
                           hot_path, 0)
    return _published(spark, topics.publish_predictions(predictions), "prediction_topic")
