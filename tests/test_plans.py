"""Physical plan shape: broadcast lookups, partition pruning, pushed filters, no row-wise Python."""

import contextlib
import io
import os
import tempfile

from gearwatch.operators import scoring
from gearwatch.plans import analytics, lakejobs, readings
from gearwatch.session import new_work_dir
from gearwatch.sinks import lake
from gearwatch.sources import tables
from gearwatch.streaming.pipeline import TelemetryPipeline


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_enrich_broadcasts_registry(spark, data_dir):
    text = plan_text(readings.enrich_as_of(spark, os.path.join(data_dir, "sf0.001")))
    assert "BroadcastHashJoin" in text and "BatchEvalPython" not in text
    assert "PushedFilters: [IsNotNull(topic)]" in text


def test_scan_lake_prunes_date_partitions(spark, data_dir):
    path = os.path.join(tempfile.mkdtemp(prefix="gearwatch-plan-"), "lake")
    lakejobs.backfill_lake(spark, os.path.join(data_dir, "sf0.001"), path)
    text = plan_text(lake.scan_lake(spark, path, lakejobs.SCAN_START_MS, lakejobs.SCAN_STOP_MS))
    assert "PartitionFilters: [isnotnull(event_date" in text and "event_date#" in text


def test_window_stats_has_partial_aggregation_and_no_python(spark, data_dir):
    text = plan_text(analytics.window_stats(spark, os.path.join(data_dir, "sf0.001")))
    assert text.count("HashAggregate") >= 2 and "Python" not in text


def test_remaining_life_reads_the_device_log_once(spark, data_dir, monkeypatch):
    given = []
    monkeypatch.setattr(scoring, "remaining_life", lambda features, labels, *_, **__: given.extend([features, labels]))
    analytics.remaining_life(spark, os.path.join(data_dir, "sf0.001"))
    assert len(given) == 2 and not any("device_messages" in plan_text(table) for table in given)


def test_hourly_lake_has_one_file_per_date_and_hour(spark, data_dir):
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")  # as with much data, several tasks write
    try:
        path, _, _ = lakejobs.hourly_lake(spark, os.path.join(data_dir, "sf0.001"))
    finally:
        spark.conf.set(setting, before)
    table = spark.read.parquet(path)
    assert table.select("_metadata.file_path").distinct().count() == table.select("event_date", "ingest_batch").distinct().count()


def test_stream_branches_read_only_the_columns_that_they_need(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    pipeline = TelemetryPipeline(new_work_dir(spark, "plan"), folder, ("hot_store",))
    given = []
    pipeline.branches[0].process = lambda enriched, marks, batch_id: given.append(enriched)
    pipeline.process(pipeline.checked(tables.device_messages(spark, folder)), 0)
    text = plan_text(given[0].select("asset_id"))
    assert "Scan parquet" in text and "ReadSchema: struct<asset_id:string>" in text and given[0].count() > 0
