"""Data-quality reports over the device log and the cleaned readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gearwatch.functions.epoch import HOUR_MS, floor_ms
from gearwatch.operators.ingest import REJECT_REASONS, topic_matches, topic_site_id, with_payload_check


def message_quality_report(messages: DataFrame, clean: DataFrame) -> DataFrame:
    """Hourly (by ingest time) delivery counts per topic site: bad topics, rejects by reason,
    redeliveries, accepted and clamped readings.

    Copies of one delivery (equal ``seq``) count once.  Redeliveries are the
    valid deliveries that cleaning did not keep, so they follow from two
    grouped counts without joining deliveries to readings:
    ``redelivered = valid - accepted`` per (site, hour), because a kept
    reading is a valid delivery of the same site and hour."""
    matches = topic_matches(F.col("topic"))
    deliveries = (with_payload_check(messages.withColumn("_match", matches)
                                     .withColumn("_site", topic_site_id(F.col("topic"))))
                  .select("seq", F.when(F.col("_match"), F.col("_site")).alias("site_id"),
                          floor_ms(F.col("ingest_ts"), HOUR_MS).alias("hour"), "_match", "reason")
                  .dropDuplicates(["seq"]))
    counts = [F.count(F.lit(1)).alias("deliveries"), F.count(F.when(~F.col("_match"), 1)).alias("bad_topic")]
    counts += [F.count(F.when(F.col("_match") & (F.col("reason") == r), 1)).alias(r) for r in REJECT_REASONS]
    counts.append(F.count(F.when(F.col("_match") & F.col("reason").isNull(), 1)).alias("_valid"))
    per_group = deliveries.groupBy("site_id", "hour").agg(*counts)
    kept = (clean.groupBy(F.col("topic_site_id").alias("site_id"), floor_ms(F.col("ingest_ts"), HOUR_MS).alias("hour"))
            .agg(F.count(F.lit(1)).alias("accepted"),
                 F.count(F.when(F.col("event_ts") != F.col("event_ts_raw"), 1)).alias("clamped")))
    joined = per_group.join(kept, per_group["site_id"].eqNullSafe(kept["site_id"]) & (per_group["hour"] == kept["hour"]),
                            "left").drop(kept["site_id"]).drop(kept["hour"])
    accepted = F.coalesce(F.col("accepted"), F.lit(0).cast("bigint"))
    return joined.select("site_id", "hour", "deliveries", "bad_topic", *REJECT_REASONS,
                         (F.col("_valid") - accepted).alias("redelivered"), accepted.alias("accepted"),
                         F.coalesce(F.col("clamped"), F.lit(0).cast("bigint")).alias("clamped"))


def clock_skew_report(clean: DataFrame) -> DataFrame:
    """Per device: readings, min, max and lower-median clock skew (device minus broker time, ms),
    and clamped readings.  The exact lower median is ``percentile_disc(0.5)``, whose
    partial aggregates hold value counts, not rows."""
    skew = (F.col("event_ts_raw") - F.col("ingest_ts")).alias("skew")
    rows = clean.select("asset_id", skew, (F.col("event_ts") != F.col("event_ts_raw")).alias("_clamped"))
    return (rows.groupBy("asset_id")
            .agg(F.count(F.lit(1)).alias("readings"), F.min("skew").alias("min_skew_ms"),
                 F.max("skew").alias("max_skew_ms"),
                 F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY skew)").cast("bigint").alias("median_skew_ms"),
                 F.count(F.when(F.col("_clamped"), 1)).alias("clamped")))
