"""Batch jobs against their DuckDB reference SQL, on the smallest tables and on the odd tables."""

import os

import pytest

from gearwatch.plans import analytics, fleet, lakejobs, readings, reference
from tests.support import diff, duck, duck_rows, same_rows, spark_rows

BATCH_QUERIES = [
    "filter_topic", "parse_telemetry", "parse_rejects", "drop_redeliveries", "clamp_event_time", "clean_readings",
    "route_late_events", "message_quality_report", "clock_skew_report", "read_registry", "flatten_registry",
    "read_registry_changes", "apply_registry_changes", "registry_versions", "registry_as_of", "enrich",
    "enrich_as_of", "unregistered_assets", "window_stats", "hourly_rollup", "site_daily_stats", "asset_features",
    "failure_risk", "remaining_life_labels", "threshold_breaches", "detect_sequence", "read_alerts",
    "exclude_planned_outages", "suppress_alert_storms", "suppressed_counts", "alert_storm_report", "ewma",
    "ewma_final_state", "ewma_alerts", "ewma_alerts_prior", "wear_score", "scan_lake", "write_scores",
    "late_window_repair", "failure_risk_batch", "detector_alerts", "detector_alert_decisions", "to_points",
    "apply_retention", "query_series", "alert_storms", "org_usage_daily", "limit_forecast",
]


def _job(name):
    for module in (readings, analytics, lakejobs, fleet):
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", BATCH_QUERIES)
def test_matches_reference_sql(spark, data_dir, folder, name):
    tables_dir = os.path.join(data_dir, folder)
    df = _job(name)(spark, tables_dir)
    left = spark_rows(df)
    right = duck_rows(duck(tables_dir), reference.QUERIES[name], df.columns)
    assert same_rows(left, right), diff(left, right)
