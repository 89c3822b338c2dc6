"""Batch jobs over the cold lake: range scans, scoring, compaction, repair and predictions.

``backfill_lake`` writes the lake in one batch job (the same rows the ingest
stream appends, with their late flag); the other jobs run on it as they
would on the stream-written lake.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gearwatch.functions.epoch import DAY_MS, HOUR_MS, MINUTE_MS, floor_ms
from gearwatch.operators import ingest, scoring, windows
from gearwatch.operators import points as point_ops
from gearwatch.operators.registry import enrich_as_of, registry_versions
from gearwatch.session import new_work_dir
from gearwatch.sinks import folding, hot, lake, topics
from gearwatch.sources import tables

# Range of the scheduled scan and score jobs (2026-10-28T00:00Z to 2026-10-30T00:00Z).
SCAN_START_MS = 1_793_145_600_000
SCAN_STOP_MS = 1_793_318_400_000


def enriched_with_late(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriched readings with their per-device late flag, as the ingest stream produces them."""
    messages = tables.device_messages(spark, tables_dir)
    flagged = ingest.route_late_events(ingest.clean_readings(messages), seq_range=ingest.seq_bounds(messages))
    versions = registry_versions(tables.assets(spark, tables_dir), tables.asset_changes(spark, tables_dir))
    return enrich_as_of(flagged, versions, tables.sites(spark, tables_dir), carry=("late",))


def backfill_lake(spark: SparkSession, tables_dir: str, lake_path: str) -> str:
    lake.append_lake_batch(enriched_with_late(spark, tables_dir), lake_path, 0)
    return lake_path


def _lake(spark: SparkSession, tables_dir: str) -> str:
    return backfill_lake(spark, tables_dir, os.path.join(new_work_dir(spark, "lake"), "lake"))


def scan_lake(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lake.scan_lake(spark, _lake(spark, tables_dir), SCAN_START_MS, SCAN_STOP_MS).drop("late")


def write_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores for the scan range, written twice; the second run replaces the same partitions."""
    lake_path = _lake(spark, tables_dir)
    scores = os.path.join(os.path.dirname(lake_path), "scores")
    for _ in range(2):
        scored = scoring.wear_score(lake.scan_lake(spark, lake_path, SCAN_START_MS, SCAN_STOP_MS).drop("late"),
                                    keep_all=True)
        lake.write_scores(scored, scores)
    return spark.read.parquet(scores)


def hourly_lake(spark: SparkSession, tables_dir: str) -> tuple[str, int, int]:
    """A lake appended to once per hour of ingest time; its path, first and last batch.

    Rows are dealt out by hour first.  Otherwise each task would write a file for each hour."""
    lake_path = os.path.join(new_work_dir(spark, "hourly-lake"), "lake")
    rows = lake.with_event_date(enriched_with_late(spark, tables_dir).drop("late"))
    rows = rows.withColumn(lake.BATCH_COLUMN, floor_ms(F.col("ingest_ts"), HOUR_MS)).hint("rebalance", lake.BATCH_COLUMN)
    lake.write_partitions(rows, lake_path, ["event_date", lake.BATCH_COLUMN])
    bounds = spark.read.parquet(lake_path).agg(F.min(lake.BATCH_COLUMN), F.max(lake.BATCH_COLUMN)).first()
    return lake_path, *bounds


def compact_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and files per date of an hourly written lake, before and after its small files are folded."""
    lake_path, _, last = hourly_lake(spark, tables_dir)
    before = lake.lake_files(spark, lake_path)
    lake.compact_files(spark, lake_path, last_batch=last)
    return folding.fold_report(before, lake.lake_files(spark, lake_path), "event_date")


def score_new_rows(spark: SparkSession, lake_path: str, scores_path: str, first_batch: int, last_batch: int) -> None:
    """One scheduled run: fold the lake's closed dates, then score the dates that these batches added rows to.

    The dates are found by partition alone, and whole dates are replaced in the score table, so a repeated run changes
    nothing.  Batches are numbered by ingest time in ms; a date is closed when it ended before the first of them."""
    batches = spark.read.parquet(lake_path).where(F.col(lake.BATCH_COLUMN).between(first_batch, last_batch))
    days = [row.event_date for row in batches.select("event_date").distinct().collect()]
    today = dt.datetime.fromtimestamp(first_batch / 1000, dt.timezone.utc).date()
    lake.compact_files(spark, lake_path, last_batch=last_batch, closed_before=today)
    if days:
        rows = lake.read_lake(spark, lake_path).where(F.col("event_date").isin(days))
        lake.write_scores(scoring.wear_score(rows, keep_all=True), scores_path)


def hourly_wear_scoring(spark: SparkSession, tables_dir: str, run_ms: int = DAY_MS) -> DataFrame:
    """The score table after the scheduled scoring job has run over the whole period in order.

    A run that covers ``run_ms`` of ingest time gives the same table as the hourly runs that it stands for, because
    each run replaces whole dates."""
    lake_path, first, last = hourly_lake(spark, tables_dir)
    scores = os.path.join(os.path.dirname(lake_path), "scores")
    for start in range(first - first % run_ms, last + 1, run_ms):
        score_new_rows(spark, lake_path, scores, start, start + run_ms - 1)
    return spark.read.parquet(scores)


def failure_risk_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly features from the lake, rule-based risk, predictions published to the topic
    folder and the hot store."""
    lake_path = _lake(spark, tables_dir)
    features = windows.asset_features(lake.read_lake(spark, lake_path))
    predictions = scoring.failure_risk(features).checkpoint(eager=True)
    out = os.path.dirname(lake_path)
    topics.write_records(topics.publish_predictions(predictions), os.path.join(out, "prediction_topic"))
    complete = predictions.where(F.col("action").isNotNull())
    hot.write_points_batch(point_ops.prediction_points(complete).withColumn("_seq", F.lit(0).cast("bigint")),
                           os.path.join(out, "hot"), 0)
    return predictions


def late_window_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minute windows holding late readings, recomputed over all their readings, merged by key
    into a stats table that holds the on-time statistics."""
    lake_path = _lake(spark, tables_dir)
    rows = lake.read_lake(spark, lake_path)
    stats_path = os.path.join(os.path.dirname(lake_path), "stats")
    windows.window_stats(rows.where(~F.col("late"))).write.parquet(stats_path)
    repaired = repair_windows(rows)
    merged = merge_stats(spark.read.parquet(stats_path), repaired.drop("late_count"))
    merged.write.parquet(stats_path + "-repaired")
    return repaired


def repair_windows(lake_rows: DataFrame, size_ms: int = MINUTE_MS) -> DataFrame:
    """Statistics over all readings of every window that holds at least one late reading."""
    start = floor_ms(F.col("event_ts"), size_ms)
    return (lake_rows.groupBy("asset_id", "metric_name", start.alias("window_start"))
            .agg(F.avg("value").alias("mean"), F.min("value").alias("min"), F.max("value").alias("max"),
                 F.count("value").alias("count"), F.sum("value").alias("sum"),
                 F.count(F.when(F.col("late"), 1)).alias("late_count"))
            .where(F.col("late_count") > 0)
            .select("asset_id", "metric_name", "window_start", (F.col("window_start") + F.lit(size_ms))
                    .alias("window_end"), "mean", "min", "max", "count", "sum", "late_count"))


def merge_stats(stats: DataFrame, repaired: DataFrame) -> DataFrame:
    """Upsert by (asset_id, metric_name, window_start): repaired rows replace stream rows."""
    keys = ["asset_id", "metric_name", "window_start"]
    return stats.join(repaired.select(*keys), keys, "left_anti").unionByName(repaired.select(*stats.columns))
