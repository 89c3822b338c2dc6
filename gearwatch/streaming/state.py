"""Keyed state tables for ``foreachBatch`` steps, safe under retried micro-batches.

A state table has two slots.  Saving the state after micro-batch N writes the
slot that does not hold the newest earlier state, then a small owner marker
naming N; the marker is the commit record.  Loading for micro-batch N reads
the slot with the newest committed owner before N.  A retried batch therefore
starts from the same state and rewrites the same slot, and a batch never
overwrites the slot it reads.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from gearwatch.session import read_if_exists


class SlotState:
    def __init__(self, root: str, schema: str):
        self.root = root
        self.schema = schema

    def _slot(self, index: int) -> str:
        return os.path.join(self.root, f"slot={index}")

    def _owners(self, spark: SparkSession) -> dict:
        owners = {}
        for index in (0, 1):
            marker = read_if_exists(spark, os.path.join(self._slot(index), "_owner"))
            if marker is not None:
                row = marker.first()
                owners[index] = row["batch"] if row else None
        return owners

    def _newest_before(self, spark: SparkSession, batch_id: int):
        owners = self._owners(spark)
        valid = [(owner, index) for index, owner in owners.items() if owner is not None and owner < batch_id]
        return max(valid) if valid else None

    def last_batch(self, spark: SparkSession) -> int:
        """The newest committed micro-batch, or -1; read from storage, so that a new process knows it too."""
        return max((owner for owner in self._owners(spark).values() if owner is not None), default=-1)

    def newest(self, spark: SparkSession) -> DataFrame:
        """State after the newest committed micro-batch (empty if none)."""
        return self.load(spark, self.last_batch(spark) + 1)

    def load(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """State as of the newest micro-batch before ``batch_id`` (empty if none)."""
        newest = self._newest_before(spark, batch_id)
        if newest is None:
            return spark.createDataFrame([], self.schema)
        return spark.read.schema(self.schema).parquet(self._slot(newest[1]))

    def save(self, df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        newest = self._newest_before(spark, batch_id)
        target = 0 if newest is None else 1 - newest[1]
        path = self._slot(target)
        df.write.mode("overwrite").parquet(path)
        spark.createDataFrame([(batch_id,)], "batch bigint").write.mode("overwrite").parquet(
            os.path.join(path, "_owner"))
