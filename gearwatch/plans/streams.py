"""Streaming jobs over a folder of tables.

Each job reads its input table as a stream until it has no more files, flushes what the branches still hold at the end
of input, and returns the output table read back."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gearwatch.session import new_work_dir
from gearwatch.sinks import folding, hot, lake
from gearwatch.sinks.history import read_alert_history
from gearwatch.sources import tables
from gearwatch.streaming import sources
from gearwatch.streaming.alert_service import DECISIONS, AlertService
from gearwatch.streaming.live_pages import LivePager
from gearwatch.streaming.pipeline import TelemetryPipeline, read_batches
from gearwatch.streaming.registry_sync import RegistrySync


def run_pipeline(spark: SparkSession, tables_dir: str, branches: tuple = (), messages: DataFrame | None = None) -> TelemetryPipeline:
    """The pipeline after it has read all messages, by default those of the folder's device log."""
    work = new_work_dir(spark, "pipeline")
    pipeline = TelemetryPipeline(os.path.join(work, "out"), tables_dir, branches)
    if messages is None:
        messages = sources.read_stream(spark, tables_dir, "device_messages")
    pipeline.run(messages, os.path.join(work, "checkpoint")).awaitTermination()
    pipeline.flush(spark)
    return pipeline


def telemetry_ingest_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lake after the whole device stream, with each reading's late flag."""
    return lake.read_lake(spark, run_pipeline(spark, tables_dir).lake)


def ingest_log(records: DataFrame, tables_dir: str) -> DataFrame:
    """The lake after a stream of raw log records, which are keyed by asset and carry no device topic."""
    spark = records.sparkSession
    return lake.read_lake(spark, run_pipeline(spark, tables_dir, messages=sources.log_messages(records)).lake)


def append_lake(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriched readings appended to the date-partitioned lake by the stream, read back."""
    return telemetry_ingest_stream(spark, tables_dir).drop("late")


def minute_stats_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    pipeline = run_pipeline(spark, tables_dir, ("minute_stats",))
    branch = pipeline.branch("minute_stats")
    return read_batches(spark, branch.out, branch.schema)


def ewma_alert_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    pipeline = run_pipeline(spark, tables_dir, ("ewma_alerts",))
    branch = pipeline.branch("ewma_alerts")
    return read_batches(spark, branch.out, branch.schema)


def sequence_alert_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    pipeline = run_pipeline(spark, tables_dir, ("sequence_alerts",))
    branch = pipeline.branch("sequence_alerts")
    return read_batches(spark, branch.out, branch.schema)


def threshold_alert_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    pipeline = run_pipeline(spark, tables_dir, ("threshold_alerts",))
    branch = pipeline.branch("threshold_alerts")
    return read_batches(spark, branch.out, branch.schema)


def hot_store_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    pipeline = run_pipeline(spark, tables_dir, ("hot_store",))
    return hot.read_points(spark, pipeline.branch("hot_store").out)


#: End of the last closed day when hot files are folded (2026-11-03T00:00Z).
FOLD_AS_OF_MS = 1_793_664_000_000


def fold_hot_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Points and files per day of the stream's hot table, before and after closed days are folded."""
    pipeline = run_pipeline(spark, tables_dir, ("hot_store",))
    path = pipeline.branch("hot_store").out
    before = hot.hot_files(spark, path)
    hot.fold_hot_days(spark, path, FOLD_AS_OF_MS, last_batch=pipeline.last_batch)
    points = hot.with_day(hot.read_points(spark, path)).groupBy("day").agg(F.count(F.lit(1)).alias("points"))
    files = folding.fold_report(before, hot.hot_files(spark, path), "day")
    return points.join(files, "day").select("day", "points", "files_before", "files_after")


def failure_risk_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    pipeline = run_pipeline(spark, tables_dir, ("failure_risk",))
    branch = pipeline.branch("failure_risk")
    return read_batches(spark, branch.out, branch.schema)


def run_alert_service(spark: SparkSession, tables_dir: str) -> AlertService:
    work = new_work_dir(spark, "alert-service")
    service = AlertService(os.path.join(work, "out"), tables_dir)
    messages = sources.read_stream(spark, tables_dir, "alert_messages")
    service.run(messages, os.path.join(work, "checkpoint")).awaitTermination()
    service.flush(spark)
    return service


def alert_service_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The alert service's decisions after the whole alert stream."""
    return read_batches(spark, run_alert_service(spark, tables_dir).decisions, DECISIONS)


def suppressed_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lifetime suppressed counts the alert service keeps, updated per micro-batch."""
    service = run_alert_service(spark, tables_dir)
    return service.counts.newest(spark).where("suppressed_count > 0")


def append_alert_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The alert history table written by the alert service, read back."""
    return read_alert_history(spark, run_alert_service(spark, tables_dir).history)


def registry_sync_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = new_work_dir(spark, "registry-sync")
    sync = RegistrySync(os.path.join(work, "out"), tables.assets(spark, tables_dir))

    changes = sources.read_stream(spark, tables_dir, "asset_changes")
    sync.run(changes, os.path.join(work, "checkpoint")).awaitTermination()
    return sync.registry(spark)


def live_pages_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page sent while the alert stream arrived."""
    work = new_work_dir(spark, "live-pages")
    pager = LivePager(os.path.join(work, "out"), tables_dir)
    messages = sources.read_stream(spark, tables_dir, "alert_messages")
    pager.run(messages, os.path.join(work, "checkpoint")).awaitTermination()
    return pager.pages(spark)
