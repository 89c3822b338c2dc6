"""Fleet reports, live pages and the log reader on small inputs with results worked out by hand."""

import datetime as dt

from pyspark.sql import functions as F
from gearwatch.plans import readings
from gearwatch.session import new_work_dir
from gearwatch.sources import tables
from gearwatch.streaming import sources

ALERT = "asset_id string, rule_id string, timestamp long"


def failures_at(spark, *rows):
    """Failure reports from (failure_id, asset_id, epoch ms or None)."""
    return spark.createDataFrame(list(rows), "failure_id long, asset_id string, ms long").withColumn(
        "failed_at", F.timestamp_millis("ms"))


def test_log_records_get_distinct_growing_numbers(spark):
    # Records made up for this test.
    records = spark.createDataFrame([(b"a", b"{}", 0, 0, 5), (b"a", b"{}", 0, 1, 6), (b"b", b"{}", 1, 0, 7)],
                                    "key binary, value binary, partition int, offset long, ms long")
    rows = sources.log_messages(records.withColumn("timestamp", F.timestamp_millis("ms"))).orderBy("ingest_ts").collect()
    assert len({row.seq for row in rows}) == 3 and rows[0].seq < rows[1].seq
    assert [(row.topic, row.payload, row.ingest_ts) for row in rows] == [(None, "{}", ms) for ms in (5, 6, 7)]


def test_pipeline_accepts_records_without_a_topic(spark, data_dir):
    from gearwatch.streaming.pipeline import TelemetryPipeline

    folder = f"{data_dir}/sf0.001"
    from gearwatch.operators.ingest import filter_topic
    messages = filter_topic(tables.device_messages(spark, folder)).drop("site_id")
    pipeline = TelemetryPipeline(new_work_dir(spark, "log"), folder)
    found = pipeline.checked(messages.withColumn("topic", F.lit(None).cast("string"))).where("reason is null")
    assert found.select("event_id").distinct().count() == readings.clean_readings(spark, folder).count() > 0
