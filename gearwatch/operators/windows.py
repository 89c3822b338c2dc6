"""Event-time window statistics, roll-ups and wide feature rows.

All are single grouped aggregations with built-in functions, so Spark
combines partial aggregates before the shuffle; a device that sends a large
share of the rows only adds rows to its own (device, window) groups, which
are pre-aggregated map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gearwatch.functions.epoch import HOUR_MS, MINUTE_MS, floor_ms, utc_date

STATS_COLUMNS = ["asset_id", "metric_name", "window_start", "window_end", "mean", "min", "max", "count", "sum"]


def window_stats(enriched: DataFrame, size_ms: int = MINUTE_MS, keys: tuple = ("asset_id", "metric_name"),
                 time_col: str = "event_ts") -> DataFrame:
    """Tumbling, epoch-aligned ``[start, start + size)`` windows of calibrated values per key.

    Empty windows give no row; ``max`` is the true maximum."""
    start = floor_ms(F.col(time_col), size_ms)
    return (enriched.groupBy(*keys, start.alias("window_start"))
            .agg(F.avg("value").alias("mean"), F.min("value").alias("min"), F.max("value").alias("max"),
                 F.count("value").alias("count"), F.sum("value").alias("sum"))
            .withColumn("window_end", F.col("window_start") + F.lit(size_ms))
            .select(*keys, "window_start", "window_end", "mean", "min", "max", "count", "sum"))


def merge_window_stats(stats: DataFrame, size_ms: int = HOUR_MS, keys: tuple = ("asset_id", "metric_name")) -> DataFrame:
    """Merge partial window statistics into larger windows without rereading readings:
    sums and counts add, extremes combine, mean = total sum / total count."""
    start = floor_ms(F.col("window_start"), size_ms)
    return (stats.groupBy(*keys, start.alias("window_start"))
            .agg(F.sum("sum").alias("sum"), F.sum("count").alias("count"), F.min("min").alias("min"),
                 F.max("max").alias("max"), F.count(F.lit(1)).alias("minutes"))
            .select(*keys, "window_start", (F.col("window_start") + F.lit(size_ms)).alias("window_end"),
                    F.try_divide(F.col("sum"), F.col("count")).alias("mean"), "min", "max", "count", "sum",
                    "minutes"))


def site_daily_stats(enriched: DataFrame) -> DataFrame:
    """Daily fleet overview per registry site (null site is its own group) and metric."""
    return (enriched.groupBy("site_id", "metric_name", utc_date(F.col("event_ts")).alias("day"))
            .agg(F.count_distinct("asset_id").alias("assets"), F.count(F.lit(1)).alias("readings"),
                 F.avg("value").alias("mean"), F.min("value").alias("min"), F.max("value").alias("max")))


FEATURE_METRICS = ("vibration", "temperature", "pressure")
FEATURE_COLUMNS = ["vibration", "temperature", "pressure", "vibration_mean", "vibration_max", "temperature_mean",
                   "temperature_max", "pressure_mean", "pressure_max"]


def asset_features(enriched: DataFrame, size_ms: int = HOUR_MS, metrics: tuple = FEATURE_METRICS) -> DataFrame:
    """Long readings to one wide row per asset and period: for each metric its last value in
    (event_ts, seq) order, mean and max.

    Conditional aggregates over a fixed metric list stand in for ``pivot``, so
    the same plan runs on a stream and needs no extra pass to find the pivot
    values."""
    rows = enriched.where(F.col("metric_name").isin(*metrics))
    aggs = []
    for m in metrics:
        hit = F.col("metric_name") == m
        aggs.append(F.max_by(F.when(hit, F.col("value")),
                             F.when(hit, F.struct(F.col("event_ts"), F.col("seq")))).alias(m))
        aggs.append(F.avg(F.when(hit, F.col("value"))).alias(f"{m}_mean"))
        aggs.append(F.max(F.when(hit, F.col("value"))).alias(f"{m}_max"))
    start = floor_ms(F.col("event_ts"), size_ms)
    return (rows.groupBy("asset_id", start.alias("window_start")).agg(*aggs)
            .withColumn("window_end", F.col("window_start") + F.lit(size_ms))
            .select("asset_id", "window_start", "window_end", *FEATURE_COLUMNS))

