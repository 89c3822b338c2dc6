"""Fleet report jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gearwatch.operators import alerts as alert_ops
from gearwatch.operators import ewma as ewma_ops
from gearwatch.operators import fleet, rules, scoring, windows
from gearwatch.plans import lakejobs, readings, streams
from gearwatch.plans.analytics import detector_alert_decisions, hourly_rollup
from gearwatch.sinks import hot, lake
from gearwatch.sources import tables
from gearwatch.streaming.pipeline import read_batches

#: Instant that the status board looks at (2026-11-03T00:00Z).
STATUS_AS_OF_MS = 1_793_664_000_000


def asset_health_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings, breaches, alerts, pages and wear per asset and day, from one pass over the device log."""
    enriched = readings.enrich_as_of(spark, tables_dir).checkpoint(eager=True)
    breaches = rules.threshold_breaches(enriched).checkpoint(eager=True)
    unusual = ewma_ops.ewma_alerts(ewma_ops.ewma(enriched)).checkpoint(eager=True)
    alerts = rules.detector_alerts(unusual, breaches, rules.detect_sequence(breaches))
    remaining = alert_ops.exclude_planned_outages(alerts, tables.planned_outages(spark, tables_dir))
    return fleet.asset_health_daily(enriched, breaches, unusual, alert_ops.suppress_alert_storms(remaining))


def maintenance_worklist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The maintenance crew's work list from the newest failure predictions."""
    features = windows.asset_features(readings.enrich_as_of(spark, tables_dir))
    return fleet.maintenance_worklist(scoring.failure_risk(features), tables.planned_outages(spark, tables_dir),
                                      readings.apply_registry_changes(spark, tables_dir))


def prediction_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The failure predictions against the failures that followed, per device class."""
    features = windows.asset_features(readings.enrich_as_of(spark, tables_dir)).checkpoint(eager=True)
    labels = scoring.remaining_life_labels(features, tables.asset_failures(spark, tables_dir))
    classes = fleet.latest_device_class(tables.assets(spark, tables_dir),
                                        readings.read_registry_changes(spark, tables_dir))
    return fleet.prediction_backtest(scoring.failure_risk(features), labels, classes)


def alert_lead_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How early each alert rule's pages warn of failures."""
    pages = detector_alert_decisions(spark, tables_dir).where("paged").checkpoint(eager=True)
    return fleet.alert_lead_times(pages, tables.asset_failures(spark, tables_dir))


def fleet_status_board(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest readings of every registered asset, from the hot table that the stream stores."""
    store = streams.run_pipeline(spark, tables_dir, ("hot_store",)).branch("hot_store").out
    return fleet.fleet_status_board(hot.read_points(spark, store), readings.apply_registry_changes(spark, tables_dir),
                                    STATUS_AS_OF_MS)


def stream_batch_repair_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What late readings change in the live stream's minute statistics, once these are repaired from the lake."""
    pipeline = streams.run_pipeline(spark, tables_dir, ("minute_stats",))
    branch = pipeline.branch("minute_stats")
    live = read_batches(spark, branch.out, branch.schema)
    repaired = lakejobs.repair_windows(lake.read_lake(spark, pipeline.lake)).drop("late_count")
    return fleet.late_data_cost(live, lakejobs.merge_stats(live, repaired))


def org_usage_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each customer organization used per local day, for billing."""
    return fleet.org_usage_daily(readings.enrich_as_of(spark, tables_dir), tables.device_messages(spark, tables_dir),
                                 tables.sites(spark, tables_dir), tables.organizations(spark, tables_dir))


def limit_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When machines reach their vibration and temperature limits, to plan maintenance before they do."""
    return fleet.limit_forecast(hourly_rollup(spark, tables_dir), readings.apply_registry_changes(spark, tables_dir))
