"""Pages the crew in the micro-batch in which an alert arrives.

The alert service judges storms by alert time and so waits for stragglers.  A page can't wait: here the clock is the
time of arrival, alerts count in order of arrival, and a page is never withdrawn.  The last page of each asset and rule
is kept in a state table, so a restart neither repeats nor loses a page."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gearwatch.operators import alerts as alert_ops
from gearwatch.session import checkpoint_root, ship_package
from gearwatch.sources import alerts as alert_source
from gearwatch.sources import tables
from gearwatch.streaming.alert_service import ALERT
from gearwatch.streaming.pipeline import _write_batch, read_batches
from gearwatch.streaming.state import SlotState

LAST_PAGE = "asset_id string, rule_id string, ingest_ts bigint"


class LivePager:
    def __init__(self, root: str, registry_dir: str, ttl_ms: int = alert_ops.SUPPRESS_TTL_MS):
        self.registry_dir = registry_dir
        self.ttl_ms = ttl_ms
        self.paging = os.path.join(root, "paging")
        self.last_page = SlotState(os.path.join(root, "last_page"), LAST_PAGE)

    def process(self, messages: DataFrame, batch_id: int) -> None:
        spark = messages.sparkSession
        kept = alert_ops.exclude_planned_outages(alert_source.read_alerts(messages),
                                                 tables.planned_outages(spark, self.registry_dir))
        last = self.last_page.load(spark, batch_id)
        # A key's last page comes first and is paged again, which starts its interval where it was.
        decided = alert_ops.suppress_in_order(kept.unionByName(last, allowMissingColumns=True), self.ttl_ms,
                                              "ingest_ts", F.col("seq").asc_nulls_first())
        pages = decided.where("paged").drop("paged").checkpoint(eager=True)
        _write_batch(pages.where("seq is not null"), self.paging, batch_id)
        self.last_page.save(pages.groupBy("asset_id", "rule_id").agg(F.max("ingest_ts").alias("ingest_ts")), batch_id)

    def run(self, messages: DataFrame, checkpoint: str, available_now: bool = True):
        spark = messages.sparkSession
        checkpoint_root(spark)
        ship_package(spark)
        writer = messages.writeStream.foreachBatch(self.process).option("checkpointLocation", checkpoint)
        return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")).start()

    def pages(self, spark: SparkSession) -> DataFrame:
        return read_batches(spark, self.paging, ALERT)
