"""Rule detectors: limit breaches and the vibration-then-temperature pattern."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from gearwatch.schemas import ALERT_COLUMNS

VIBRATION_RULE = "VIBRATION_HIGH"
TEMPERATURE_RULE = "TEMPERATURE_HIGH"
SEQUENCE_RULE = "VIBRATION_THEN_TEMPERATURE"
BREACH_SEVERITY = "WARNING"
SEQUENCE_SEVERITY = "CRITICAL"
SEQUENCE_WITHIN_MS = 30_000


def threshold_breaches(enriched: DataFrame) -> DataFrame:
    """Calibrated vibration or temperature strictly above the asset's limit; other metrics never breach."""
    vib = (F.col("metric_name") == "vibration") & (F.col("value") > F.col("vibration_threshold"))
    temp = (F.col("metric_name") == "temperature") & (F.col("value") > F.col("temp_threshold"))
    rule = F.when(vib, F.lit(VIBRATION_RULE)).when(temp, F.lit(TEMPERATURE_RULE))
    limit = F.when(vib, F.col("vibration_threshold")).when(temp, F.col("temp_threshold"))
    return enriched.where(vib | temp).select(
        "event_id", "asset_id", rule.alias("rule_id"), "metric_name", F.col("value").alias("triggered_value"),
        limit.alias("threshold_value"), F.lit(BREACH_SEVERITY).alias("severity"),
        F.col("event_ts").alias("timestamp"), "seq")


def sequence_candidates(breaches: DataFrame, within_ms: int = SEQUENCE_WITHIN_MS,
                        first_rule: str = VIBRATION_RULE, then_rule: str = TEMPERATURE_RULE) -> DataFrame:
    """Every ``first_rule`` breach with ``_next``: the first later ``then_rule`` breach of the
    same asset if it lies within reach (null when none does), plus the start's own
    ``_start_id``, ``asset_id``, ``timestamp`` and ``seq``."""
    starts = breaches.where(F.col("rule_id") == first_rule)
    thens = breaches.where(F.col("rule_id") == then_rule)
    bucket = F.floor(F.col("timestamp") / F.lit(within_ms)).cast("bigint")
    start_rows = starts.select("asset_id", bucket.alias("_bucket"), "timestamp", "seq",
                               F.lit(0).alias("_kind"), F.col("event_id").alias("_start_id"),
                               F.lit(None).cast("struct<event_id:string,triggered_value:double,"
                                                "threshold_value:double,timestamp:bigint,seq:bigint>")
                               .alias("_then"))
    then_struct = F.struct("event_id", "triggered_value", "threshold_value", "timestamp", "seq")
    then_rows = thens.select("asset_id", bucket.alias("_own"), "timestamp", "seq", then_struct.alias("_then"))
    then_copies = then_rows.select("asset_id", F.explode(F.array(F.col("_own"), F.col("_own") - 1)).alias("_bucket"),
                                   "timestamp", "seq", F.lit(1).alias("_kind"),
                                   F.lit(None).cast("string").alias("_start_id"), "_then")
    # Newest first, so that what comes later lies in a growing frame: each row is then read once.
    later = (Window.partitionBy("asset_id", "_bucket").orderBy(F.desc("timestamp"), F.desc("seq"), F.desc("_kind"))
             .rowsBetween(Window.unboundedPreceding, -1))
    rows = start_rows.unionByName(then_copies)
    return (rows.withColumn("_next", F.last("_then", ignorenulls=True).over(later))
            .where(F.col("_kind") == 0).select("_start_id", "asset_id", "timestamp", "seq", "_next"))


def sequence_alerts(candidates: DataFrame, within_ms: int = SEQUENCE_WITHIN_MS) -> DataFrame:
    """Alerts from candidates whose next breach came less than ``within_ms`` after the start."""
    matched = candidates.where(F.col("_next").isNotNull()
                               & (F.col("_next.timestamp") - F.col("timestamp") < F.lit(within_ms)))
    return matched.select(
        F.concat(F.col("_start_id"), F.lit("_then_"), F.col("_next.event_id")).alias("event_id"),
        "asset_id", F.lit(SEQUENCE_RULE).alias("rule_id"), F.lit("temperature").alias("metric_name"),
        F.col("_next.triggered_value").alias("triggered_value"),
        F.col("_next.threshold_value").alias("threshold_value"), F.lit(SEQUENCE_SEVERITY).alias("severity"),
        F.col("_next.timestamp").alias("timestamp"), F.col("_next.seq").alias("seq"),
        F.col("_start_id").alias("vibration_event_id"))


def detect_sequence(breaches: DataFrame, within_ms: int = SEQUENCE_WITHIN_MS,
                    first_rule: str = VIBRATION_RULE, then_rule: str = TEMPERATURE_RULE) -> DataFrame:
    """Pair each ``first_rule`` breach with the first later ``then_rule`` breach of the same
    asset, in (timestamp, seq) order, when it comes less than ``within_ms`` later.

    Exact without a per-asset window or an all-pairs join: time is cut into
    buckets of ``within_ms``; every ``then_rule`` breach is also copied into the
    bucket before its own.  A start in bucket b then finds, in its own
    (asset, bucket) window, every candidate that can lie within reach (buckets
    b and b+1).  Windows are bounded by time, so a busy asset is spread over
    many tasks."""
    return sequence_alerts(sequence_candidates(breaches, within_ms, first_rule, then_rule), within_ms)


def detector_alerts(*alert_frames: DataFrame) -> DataFrame:
    """Union of detector outputs on the common alert columns; rows sharing a reading all stay."""
    return reduce(lambda a, b: a.unionByName(b), [df.select(*ALERT_COLUMNS) for df in alert_frames])
