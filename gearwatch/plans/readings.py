"""Ingest, registry and enrichment jobs over a folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gearwatch.operators import ingest, registry, reports
from gearwatch.session import new_work_dir
from gearwatch.sources import registry as registry_source
from gearwatch.sources import tables

# Instant at which the registry snapshot job looks at the registry (2026-10-30T00:00Z).
REGISTRY_AS_OF_MS = 1_793_318_400_000


def filter_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.filter_topic(tables.device_messages(spark, tables_dir))


def parse_telemetry(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.parse_telemetry(tables.device_messages(spark, tables_dir))


def parse_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected deliveries, written to a quarantine table and read back."""
    path = os.path.join(new_work_dir(spark, "quarantine"), "quarantine")
    ingest.parse_rejects(tables.device_messages(spark, tables_dir)).write.partitionBy("reason").parquet(path)
    schema = "seq bigint, topic string, payload string, ingest_ts bigint, reason string"
    return spark.read.schema(schema).parquet(path)


def drop_redeliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.drop_redeliveries(ingest.parse_telemetry(tables.device_messages(spark, tables_dir),
                                                           distinct_seq=False))


def clamp_event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.clamp_event_time(parse_telemetry(spark, tables_dir))


def clean_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.clean_readings(tables.device_messages(spark, tables_dir))


def route_late_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    messages = tables.device_messages(spark, tables_dir)
    flagged = ingest.route_late_events(ingest.clean_readings(messages), seq_range=ingest.seq_bounds(messages)).select(
        "event_id", "asset_id", "seq", "event_ts", "late").checkpoint(eager=True)
    audit = os.path.join(new_work_dir(spark, "late-audit"), "late_events")
    flagged.where(F.col("late")).write.parquet(audit)
    return flagged


def message_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    messages = tables.device_messages(spark, tables_dir)
    return reports.message_quality_report(messages, ingest.clean_readings(messages))


def clock_skew_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.clock_skew_report(clean_readings(spark, tables_dir))


def read_registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    return registry_source.read_registry(tables.assets(spark, tables_dir))


def flatten_registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    return registry.flatten_registry(tables.assets(spark, tables_dir), tables.sites(spark, tables_dir))


def read_registry_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return registry_source.read_registry_changes(tables.asset_changes(spark, tables_dir))


def apply_registry_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return registry.apply_registry_changes(tables.assets(spark, tables_dir), tables.asset_changes(spark, tables_dir))


def registry_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return registry.registry_versions(tables.assets(spark, tables_dir), tables.asset_changes(spark, tables_dir))


def registry_as_of(spark: SparkSession, tables_dir: str, as_of_ms: int = REGISTRY_AS_OF_MS) -> DataFrame:
    return registry.registry_as_of(registry_versions(spark, tables_dir), tables.sites(spark, tables_dir), as_of_ms)


def enrich(spark: SparkSession, tables_dir: str) -> DataFrame:
    return registry.enrich(clean_readings(spark, tables_dir), flatten_registry(spark, tables_dir))


def enrich_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriched readings: cleaned readings calibrated by the registry version in force."""
    return registry.enrich_as_of(clean_readings(spark, tables_dir), registry_versions(spark, tables_dir),
                                 tables.sites(spark, tables_dir))


def unregistered_assets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return registry.unregistered_assets(enrich_as_of(spark, tables_dir))
