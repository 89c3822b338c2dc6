"""The telemetry pipeline as one checkpointed streaming query.

Device messages -> topic filter and payload check (stateless) -> first
arrival per event id (keyed state in the state store for the redelivery
horizon) -> ``foreachBatch``:
clamp, per-device lateness, as-of enrichment against the registry as it is
now (re-read every micro-batch, so registry changes apply while running),
then the lake, the quarantine and the late audit table, and the enabled
branches: minute statistics, EWMA alerts, sequence alerts, threshold alerts,
hot points and hourly failure risk.

Every write of micro-batch N replaces partition ``ingest_batch=N`` of its
table, and every state table is a two-slot ``SlotState``, so a restart from
the checkpoint re-runs the unfinished batch without loss or duplicates.

Event time is judged per device: a branch releases a device's rows only once
that device's own watermark (its largest event time minus the delay) has
passed them, so a device with a fast clock never makes other devices' rows
late.  ``flush`` releases what is still held when the input ends.
"""

from __future__ import annotations

import os

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gearwatch.functions.epoch import HOUR_MS, MINUTE_MS, floor_ms
from gearwatch.operators import ewma as ewma_ops
from gearwatch.operators import ingest, rules, scoring
from gearwatch.operators import points as point_ops
from gearwatch.operators.registry import enrich_as_of, registry_versions
from gearwatch.operators.windows import FEATURE_COLUMNS, FEATURE_METRICS
from gearwatch.session import checkpoint_root, new_work_dir, read_if_exists, ship_package
from gearwatch.sinks import hot, lake, topics
from gearwatch.sources import tables
from gearwatch.streaming.state import SlotState

BATCH = lake.BATCH_COLUMN


def _write_batch(df: DataFrame, path: str, batch_id: int, extra_partitions: tuple = ()) -> None:
    lake.write_partitions(df.withColumn(BATCH, F.lit(batch_id).cast("bigint")), path,
                          [*extra_partitions, BATCH])


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A table written per micro-batch, without its batch column; empty when nothing was written."""
    return spark.read.schema(f"{schema}, {BATCH} bigint").parquet(path).drop(BATCH)


def _stored(df: DataFrame) -> DataFrame:
    """``df`` written to a new folder below ``spark.checkpoint.dir`` and read back.

    Unlike a checkpoint its files are compressed, and each later step reads only the columns that it needs."""
    path = new_work_dir(df.sparkSession, "batch")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


STATS = ("asset_id string, metric_name string, window_start bigint, window_end bigint, mean double, min double, "
         "max double, count bigint, sum double")
ALERTS = ("event_id string, asset_id string, rule_id string, metric_name string, triggered_value double, "
          "threshold_value double, severity string, timestamp bigint, seq bigint")
SEQUENCE_ALERTS = ALERTS + ", vibration_event_id string"
PREDICTIONS = ("asset_id string, window_end bigint, time_to_failure_hours double, risk_probability double, "
               "action string")


def _release(rows: DataFrame, marks: DataFrame, delay_ms: int, time_col: str = "event_ts"):
    """Split rows into (released, held) by their device's watermark."""
    joined = rows.join(marks.select("asset_id", "max_event_ts"), "asset_id", "left")
    ready = F.coalesce(F.col(time_col) <= F.col("max_event_ts") - F.lit(delay_ms), F.lit(False))
    return joined.where(ready).drop("max_event_ts"), joined.where(~ready).drop("max_event_ts")


class MinuteStatsBranch:
    """Per-minute statistics of on-time readings, each window emitted once when its device's
    watermark passes the window end."""

    name = "minute_stats"
    schema = STATS
    OPEN = "asset_id string, metric_name string, window_start bigint, sum double, count bigint, min double, max double"

    def __init__(self, root: str, delay_ms: int = ingest.LATE_DELAY_MS, size_ms: int = MINUTE_MS):
        self.out = os.path.join(root, "stats")
        self.state = SlotState(os.path.join(root, "open_windows"), self.OPEN)
        self.delay_ms = delay_ms
        self.size_ms = size_ms

    def _emit(self, closed: DataFrame, batch_id: int) -> None:
        stats = closed.select("asset_id", "metric_name", "window_start",
                              (F.col("window_start") + F.lit(self.size_ms)).alias("window_end"),
                              (F.col("sum") / F.col("count")).alias("mean"), "min", "max", "count", "sum")
        _write_batch(stats, self.out, batch_id)

    def process(self, enriched: DataFrame, marks: DataFrame, batch_id: int) -> None:
        spark = enriched.sparkSession
        on_time = enriched.where(~F.col("late"))
        partial = (on_time.groupBy("asset_id", "metric_name", floor_ms(F.col("event_ts"), self.size_ms)
                                   .alias("window_start"))
                   .agg(F.sum("value").alias("sum"), F.count("value").alias("count"), F.min("value").alias("min"),
                        F.max("value").alias("max")))
        merged = (self.state.load(spark, batch_id).unionByName(partial)
                  .groupBy("asset_id", "metric_name", "window_start")
                  .agg(F.sum("sum").alias("sum"), F.sum("count").alias("count"), F.min("min").alias("min"),
                       F.max("max").alias("max"))).checkpoint(eager=True)
        closed, held = _release(merged.withColumn("_end", F.col("window_start") + F.lit(self.size_ms)), marks,
                                self.delay_ms, "_end")
        self._emit(closed.drop("_end"), batch_id)
        self.state.save(held.drop("_end"), batch_id)

    def flush(self, spark: SparkSession, batch_id: int) -> None:
        self._emit(self.state.load(spark, batch_id), batch_id)
        self.state.save(spark.createDataFrame([], self.OPEN), batch_id)


ROW_COLUMNS = "event_id string, asset_id string, metric_name string, event_ts bigint, seq bigint, value double"


class EwmaBranch:
    """EWMA 3-sigma alerts over on-time readings, in (event_ts, seq) order per series."""

    name = "ewma_alerts"
    schema = ALERTS
    SERIES = "asset_id string, metric_name string, n bigint, mean double, var double"

    def __init__(self, root: str, delay_ms: int = ingest.LATE_DELAY_MS, baseline: str = "updated"):
        self.out = os.path.join(root, "alerts")
        self.records = os.path.join(root, "alert_topic")
        self.series = SlotState(os.path.join(root, "series"), self.SERIES)
        self.pending = SlotState(os.path.join(root, "pending"), ROW_COLUMNS)
        self.delay_ms = delay_ms
        self.baseline = baseline

    def _run(self, spark: SparkSession, released: DataFrame, batch_id: int) -> None:
        state = self.series.load(spark, batch_id)
        scored = ewma_ops.ewma(released, initial=state).checkpoint(eager=True)
        alerts = ewma_ops.ewma_alerts(scored, baseline=self.baseline)
        _write_batch(alerts, self.out, batch_id)
        _write_batch(topics.publish_alerts(alerts), self.records, batch_id)
        final = ewma_ops.ewma_final_state(scored).select("asset_id", "metric_name", "n", "mean", "var")
        kept = state.join(final.select("asset_id", "metric_name"), ["asset_id", "metric_name"], "left_anti")
        self.series.save(kept.unionByName(final), batch_id)

    def process(self, enriched: DataFrame, marks: DataFrame, batch_id: int) -> None:
        spark = enriched.sparkSession
        rows = enriched.where(~F.col("late")).select(*[c.split()[0] for c in ROW_COLUMNS.split(", ")])
        pool = self.pending.load(spark, batch_id).unionByName(rows).checkpoint(eager=True)
        released, held = _release(pool, marks, self.delay_ms)
        self._run(spark, released, batch_id)
        self.pending.save(held, batch_id)

    def flush(self, spark: SparkSession, batch_id: int) -> None:
        self._run(spark, self.pending.load(spark, batch_id), batch_id)
        self.pending.save(spark.createDataFrame([], ROW_COLUMNS), batch_id)


ALERT_ROW = ("event_id string, asset_id string, rule_id string, metric_name string, triggered_value double, "
             "threshold_value double, severity string, timestamp bigint, seq bigint")


class SequenceBranch:
    """Vibration-then-temperature alerts over on-time breaches; unresolved starts wait in state
    until a later temperature breach is released or 30 s of their device's time pass."""

    name = "sequence_alerts"
    schema = SEQUENCE_ALERTS

    def __init__(self, root: str, delay_ms: int = ingest.LATE_DELAY_MS, within_ms: int = rules.SEQUENCE_WITHIN_MS):
        self.out = os.path.join(root, "alerts")
        self.records = os.path.join(root, "alert_topic")
        self.pending = SlotState(os.path.join(root, "pending"), ALERT_ROW)
        self.starts = SlotState(os.path.join(root, "starts"), ALERT_ROW)
        self.delay_ms = delay_ms
        self.within_ms = within_ms

    def _run(self, spark: SparkSession, released: DataFrame, marks: DataFrame | None, batch_id: int) -> None:
        starts = self.starts.load(spark, batch_id)
        pool = starts.unionByName(released)
        cands = rules.sequence_candidates(pool, self.within_ms).checkpoint(eager=True)
        alerts = rules.sequence_alerts(cands, self.within_ms)
        _write_batch(alerts, self.out, batch_id)
        _write_batch(topics.publish_alerts(alerts), self.records, batch_id)
        if marks is None:
            self.starts.save(spark.createDataFrame([], ALERT_ROW), batch_id)
            return
        open_ids = cands.where(F.col("_next").isNull()).join(
            marks.select("asset_id", "max_event_ts"), "asset_id", "left").where(
            F.col("timestamp") + F.lit(self.within_ms) > F.col("max_event_ts") - F.lit(self.delay_ms)).select(
            F.col("_start_id").alias("event_id"))
        waiting = pool.where(F.col("rule_id") == rules.VIBRATION_RULE).join(open_ids, "event_id", "left_semi")
        self.starts.save(waiting, batch_id)

    def process(self, enriched: DataFrame, marks: DataFrame, batch_id: int) -> None:
        spark = enriched.sparkSession
        breaches = rules.threshold_breaches(enriched.where(~F.col("late")))
        pool = self.pending.load(spark, batch_id).unionByName(breaches).checkpoint(eager=True)
        released, held = _release(pool, marks, self.delay_ms, "timestamp")
        self._run(spark, released, marks, batch_id)
        self.pending.save(held, batch_id)

    def flush(self, spark: SparkSession, batch_id: int) -> None:
        self._run(spark, self.pending.load(spark, batch_id), None, batch_id)
        self.pending.save(spark.createDataFrame([], ALERT_ROW), batch_id)


class ThresholdBranch:
    """Limit breaches from every enriched reading, late ones included; no state needed."""

    name = "threshold_alerts"
    schema = ALERTS

    def __init__(self, root: str):
        self.out = os.path.join(root, "alerts")
        self.records = os.path.join(root, "alert_topic")

    def process(self, enriched: DataFrame, marks: DataFrame, batch_id: int) -> None:
        alerts = rules.threshold_breaches(enriched)
        _write_batch(alerts, self.out, batch_id)
        _write_batch(topics.publish_alerts(alerts), self.records, batch_id)

    def flush(self, spark: SparkSession, batch_id: int) -> None:
        pass


class HotStoreBranch:
    """Hot points: one per series and time, the largest seq winning across micro-batches."""

    name = "hot_store"

    def __init__(self, root: str):
        self.out = os.path.join(root, "points")

    def process(self, enriched: DataFrame, marks: DataFrame, batch_id: int) -> None:
        hot.write_points_batch(point_ops.to_points(enriched, keep_seq=True), self.out, batch_id)

    def flush(self, spark: SparkSession, batch_id: int) -> None:
        pass


class FailureRiskBranch:
    """Hourly features of on-time readings become a failure-risk prediction when the device's
    watermark passes the hour's end."""

    name = "failure_risk"
    schema = PREDICTIONS
    OPEN = ("asset_id string, window_start bigint, metric_name string, last struct<event_ts:bigint,seq:bigint,"
            "value:double>, sum double, count bigint, max double")

    def __init__(self, root: str, delay_ms: int = ingest.LATE_DELAY_MS):
        self.out = os.path.join(root, "predictions")
        self.records = os.path.join(root, "prediction_topic")
        self.points = os.path.join(root, "prediction_points")
        self.state = SlotState(os.path.join(root, "open_hours"), self.OPEN)
        self.delay_ms = delay_ms

    def _emit(self, closed: DataFrame, batch_id: int) -> None:
        aggs = []
        for m in FEATURE_METRICS:
            hit = F.col("metric_name") == m
            aggs += [F.max(F.when(hit, F.col("last.value"))).alias(m),
                     F.max(F.when(hit, F.col("sum") / F.col("count"))).alias(f"{m}_mean"),
                     F.max(F.when(hit, F.col("max"))).alias(f"{m}_max")]
        features = (closed.groupBy("asset_id", "window_start").agg(*aggs)
                    .withColumn("window_end", F.col("window_start") + F.lit(HOUR_MS))
                    .select("asset_id", "window_start", "window_end", *FEATURE_COLUMNS))
        predictions = scoring.failure_risk(features)
        _write_batch(predictions, self.out, batch_id)
        _write_batch(topics.publish_predictions(predictions), self.records, batch_id)
        complete = predictions.where(F.col("action").isNotNull())
        _write_batch(point_ops.prediction_points(complete), self.points, batch_id)

    def process(self, enriched: DataFrame, marks: DataFrame, batch_id: int) -> None:
        spark = enriched.sparkSession
        rows = enriched.where(~F.col("late") & F.col("metric_name").isin(*FEATURE_METRICS))
        partial = (rows.groupBy("asset_id", floor_ms(F.col("event_ts"), HOUR_MS).alias("window_start"), "metric_name")
                   .agg(F.max(F.struct("event_ts", "seq", "value")).alias("last"), F.sum("value").alias("sum"),
                        F.count("value").alias("count"), F.max("value").alias("max")))
        merged = (self.state.load(spark, batch_id).unionByName(partial)
                  .groupBy("asset_id", "window_start", "metric_name")
                  .agg(F.max("last").alias("last"), F.sum("sum").alias("sum"), F.sum("count").alias("count"),
                       F.max("max").alias("max"))).checkpoint(eager=True)
        closed, held = _release(merged.withColumn("_end", F.col("window_start") + F.lit(HOUR_MS)), marks,
                                self.delay_ms, "_end")
        self._emit(closed.drop("_end"), batch_id)
        self.state.save(held.drop("_end"), batch_id)

    def flush(self, spark: SparkSession, batch_id: int) -> None:
        self._emit(self.state.load(spark, batch_id), batch_id)
        self.state.save(spark.createDataFrame([], self.OPEN), batch_id)


BRANCHES = {
    "minute_stats": MinuteStatsBranch,
    "ewma_alerts": EwmaBranch,
    "sequence_alerts": SequenceBranch,
    "threshold_alerts": ThresholdBranch,
    "hot_store": HotStoreBranch,
    "failure_risk": FailureRiskBranch,
}

MARKS = "asset_id string, max_event_ts bigint"


class TelemetryPipeline:
    """Ingest plus the chosen branches, writing under ``root``; the registry tables are read
    from ``registry_dir`` at every micro-batch."""

    def __init__(self, root: str, registry_dir: str, branches: tuple = (), delay_ms: int = ingest.LATE_DELAY_MS,
                 max_skew_ms: int = ingest.MAX_SKEW_MS):
        self.root = root
        self.registry_dir = registry_dir
        self.lake = os.path.join(root, "lake")
        self.quarantine = os.path.join(root, "quarantine")
        self.seen = os.path.join(root, "seen_events")
        self.late_audit = os.path.join(root, "late_events")
        self.marks = SlotState(os.path.join(root, "device_marks"), MARKS)
        self.delay_ms = delay_ms
        self.max_skew_ms = max_skew_ms
        self.branches = [BRANCHES[name](os.path.join(root, name)) for name in branches]
        self.last_batch = -1

    def branch(self, name: str):
        return next(b for b in self.branches if b.name == name)

    def checked(self, messages: DataFrame) -> DataFrame:
        """Matching deliveries with their reject reason and what identifies them: the event id, or seq for rejects.

        Messages without a topic come from the telemetry log and count as matching."""
        checked = ingest.with_payload_check(messages.where(F.col("topic").isNull() | ingest.topic_matches(F.col("topic")))
                                            .withColumn("topic_site_id", ingest.topic_site_id(F.col("topic"))))
        return (checked.withColumn("payload", F.when(F.col("reason").isNotNull(), F.col("payload")))
                .withColumn("_key", F.when(F.col("reason").isNull(), F.concat(F.lit("e:"), F.col("event_id")))
                            .otherwise(F.concat(F.lit("s:"), F.col("seq").cast("string")))))

    def first_arrivals(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """The smallest ``seq`` of each event in this micro-batch, without events that earlier ones held.

        Log partitions number their records on their own, so records of a log compare by time first.

        The result doesn't depend on how the input is split into files, and no event is ever too old: the table of
        seen events keeps all of them, one partition for each micro-batch."""
        log_time = F.when(F.col("topic").isNull(), F.col("ingest_ts"))
        rows = ingest.drop_redeliveries(batch, key="_key", order=F.struct(log_time, "seq"))
        seen = read_if_exists(batch.sparkSession, self.seen, f"_key string, {BATCH} bigint")
        if seen is not None:
            rows = rows.join(seen.where(F.col(BATCH) < batch_id), "_key", "leftanti")
        rows = _stored(rows)
        _write_batch(rows.select("_key"), self.seen, batch_id)
        return rows.drop("_key")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = self.first_arrivals(batch, batch_id)
        if rows.isEmpty():
            # Timer-only micro-batches carry no rows; state tables resolve to the newest earlier batch.
            return
        rejects = rows.where(F.col("reason").isNotNull()).select("seq", "topic", "payload", "ingest_ts", "reason")
        _write_batch(rejects, self.quarantine, batch_id)
        valid = ingest.clamp_event_time(
            rows.where(F.col("reason").isNull()).select("seq", "topic_site_id", *ingest.READING_COLUMNS[1:]),
            self.max_skew_ms)
        prior = self.marks.load(spark, batch_id)
        flagged = ingest.route_late_events(valid, self.delay_ms, prior=prior)
        versions = registry_versions(tables.assets(spark, self.registry_dir),
                                     tables.asset_changes(spark, self.registry_dir))
        enriched = _stored(enrich_as_of(flagged, versions, tables.sites(spark, self.registry_dir), carry=("late",)))
        lake.append_lake_batch(enriched, self.lake, batch_id)
        _write_batch(enriched.where(F.col("late")), self.late_audit, batch_id)
        marks = (prior.unionByName(valid.groupBy("asset_id").agg(F.max("event_ts").alias("max_event_ts")))
                 .groupBy("asset_id").agg(F.max("max_event_ts").alias("max_event_ts"))).checkpoint(eager=True)
        for branch in self.branches:
            branch.process(enriched, marks, batch_id)
        self.marks.save(marks, batch_id)
        self.last_batch = max(self.last_batch, batch_id)

    def run(self, messages: DataFrame, checkpoint: str, available_now: bool = True):
        spark = messages.sparkSession
        checkpoint_root(spark)
        ship_package(spark)
        writer = (self.checked(messages).writeStream.foreachBatch(self.process)
                  .option("checkpointLocation", checkpoint))
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="60 seconds")
        return writer.start()

    def flush(self, spark: SparkSession) -> None:
        """Release everything the branches still hold, as when the input has ended."""
        batch_id = self._next_batch(spark)
        for branch in self.branches:
            branch.flush(spark, batch_id)

    def _next_batch(self, spark: SparkSession) -> int:
        try:
            seen = spark.read.parquet(self.lake).agg(F.max(BATCH)).first()[0]
        except Exception:
            seen = None
        return max(self.last_batch, seen if seen is not None else -1) + 1
