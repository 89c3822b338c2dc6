"""Round trips and laws of the sinks and publishers."""

import json
import os
import tempfile

from gearwatch.functions.epoch import HOUR_MS
from gearwatch.operators import windows
from gearwatch.plans import lakejobs, readings
from gearwatch.sinks import lake, topics
from gearwatch.sources import tables
from tests.support import same_rows, spark_rows


def _dir(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_published_telemetry_carries_seven_fields(spark, data_dir):
    records = topics.publish_telemetry(tables.device_messages(spark, _dir(data_dir))).collect()
    fields = {"event_id", "asset_id", "device_class", "metric_name", "value", "event_ts", "quality_flag"}
    for r in records[:200]:
        assert set(json.loads(r.value.replace("NaN", "null").replace("Infinity", "null"))) == fields


def test_score_rewrites_add_nothing(spark, data_dir):
    df = lakejobs.write_scores(spark, _dir(data_dir))
    assert df.count() == df.select("event_id").distinct().count() > 0


def test_hourly_rollup_equals_direct_aggregation(spark, data_dir):
    enriched = readings.enrich_as_of(spark, _dir(data_dir)).checkpoint(eager=True)
    rolled = windows.merge_window_stats(windows.window_stats(enriched)).drop("minutes")
    direct = windows.window_stats(enriched, size_ms=HOUR_MS)
    assert same_rows(spark_rows(rolled.select(*direct.columns)), spark_rows(direct))
