"""Stream jobs equal their reference results, however the input is split and wherever the job restarts."""

import os

import pytest

from gearwatch.plans import reference, streams
from gearwatch.session import new_work_dir
from gearwatch.sinks import lake
from gearwatch.sources import tables
from gearwatch.streaming.pipeline import TelemetryPipeline
from gearwatch.streaming.registry_sync import RegistrySync
from tests.support import diff, duck, duck_rows, same_rows, spark_rows


@pytest.mark.parametrize("name", ["telemetry_ingest_stream", "alert_service_stream", "registry_sync_stream",
                                  "threshold_alert_stream", "ewma_alert_stream"])
def test_stream_matches_reference_sql(spark, data_dir, name):
    tables_dir = os.path.join(data_dir, "sf0.001")
    df = getattr(streams, name)(spark, tables_dir)
    left = spark_rows(df)
    right = duck_rows(duck(tables_dir), reference.QUERIES[name], df.columns)
    assert same_rows(left, right), diff(left, right)


@pytest.mark.parametrize("files", [1, 4, 16])
def test_kept_delivery_does_not_depend_on_files(spark, data_dir, files):
    """One micro-batch whose rows are dealt over several files at random keeps the smallest seq of each event."""
    tables_dir = os.path.join(data_dir, "sf0.001")
    pipeline = TelemetryPipeline(new_work_dir(spark, "split"), tables_dir)
    messages = tables.device_messages(spark, tables_dir).repartition(files)
    pipeline.process(pipeline.checked(messages), 0)
    expected = duck_rows(duck(tables_dir), reference.QUERIES["telemetry_ingest_stream"], ["event_id", "seq"])
    assert same_rows(spark_rows(lake.read_lake(spark, pipeline.lake).select("event_id", "seq")), expected)


def test_redelivery_in_a_later_batch_is_dropped_by_a_new_process(spark, data_dir):
    tables_dir = os.path.join(data_dir, "sf0.001")
    root = new_work_dir(spark, "again")
    messages = tables.device_messages(spark, tables_dir)
    for batch in range(2):
        pipeline = TelemetryPipeline(root, tables_dir)
        pipeline.process(pipeline.checked(messages), batch)
    found = lake.read_lake(spark, pipeline.lake)
    assert found.count() == found.select("event_id").distinct().count() > 0


def test_registry_sync_is_read_by_a_new_process(spark, data_dir):
    tables_dir = os.path.join(data_dir, "sf0.001")
    root = new_work_dir(spark, "sync")
    RegistrySync(root, tables.assets(spark, tables_dir)).process(tables.asset_changes(spark, tables_dir), 0)
    assert RegistrySync(root, tables.assets(spark, tables_dir)).registry(spark).count() > 0
