"""Keep a registry table in step with the change log, as a streaming query.

Each micro-batch merges its changes into the registry state: per asset the
latest of (current row, changes) by (ts_ms, lsn) wins, so out-of-order
arrivals, redeliveries (same lsn) and replays have no further effect.  Deleted
assets stay in the state as delete markers with their (ts_ms, lsn), so an
older update arriving late cannot bring them back; readers see live rows only.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gearwatch.session import checkpoint_root
from gearwatch.sources.registry import ASSET_COLUMNS, read_registry_changes
from gearwatch.streaming.state import SlotState

REGISTRY_STATE = ("asset_id string, k int, ts_ms bigint, lsn bigint, op string, site_id int, name string, "
                  "device_class string, temp_threshold double, vibration_threshold double, "
                  "calibration_constant double, created_at timestamp, updated_at timestamp")


class RegistrySync:
    def __init__(self, root: str, start: DataFrame):
        self.state = SlotState(os.path.join(root, "registry"), REGISTRY_STATE)
        self.start = start

    def _start_rows(self) -> DataFrame:
        return self.start.select(F.col("id").alias("asset_id"), F.lit(0).alias("k"),
                                 F.lit(None).cast("bigint").alias("ts_ms"), F.lit(None).cast("bigint").alias("lsn"),
                                 F.lit("r").alias("op"), *ASSET_COLUMNS[1:])

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        current = self.state.load(spark, batch_id)
        if batch_id == 0 or current.isEmpty():
            current = self._start_rows()
        changes = read_registry_changes(batch, keep_timestamps=True).select(
            "asset_id", F.lit(1).alias("k"), "ts_ms", "lsn", "op", *ASSET_COLUMNS[1:])
        rows = current.unionByName(changes)
        order = F.struct("k", "ts_ms", "lsn")
        merged = (rows.groupBy("asset_id").agg(F.max_by(F.struct(*[c for c in rows.columns if c != "asset_id"]),
                                                         order).alias("_s"))
                  .select("asset_id", *[F.col("_s")[c].alias(c) for c in rows.columns if c != "asset_id"]))
        self.state.save(merged.checkpoint(eager=True), batch_id)

    def run(self, changes: DataFrame, checkpoint: str, available_now: bool = True):
        checkpoint_root(changes.sparkSession)
        writer = changes.writeStream.foreachBatch(self.process).option("checkpointLocation", checkpoint)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
        return writer.start()

    def registry(self, spark: SparkSession) -> DataFrame:
        """The live registry rows after the newest applied micro-batch."""
        state = self.state.newest(spark)
        return state.where(F.col("op") != "d").select(F.col("asset_id").alias("id"), *ASSET_COLUMNS[1:])
