"""Device-message ingest: topic filter, payload validation, redeliveries, clock bounds, lateness.

All steps are built-in column expressions, so they run inside whole-stage
code generation and work on streaming DataFrames too, except where noted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from gearwatch.functions import jsontypes as J
from gearwatch.schemas import READING_PAYLOAD

MAX_SKEW_MS = 300_000
LATE_DELAY_MS = 5_000

READING_COLUMNS = ["seq", "event_id", "asset_id", "device_class", "metric_name", "value", "event_ts",
                   "quality_flag", "ingest_ts"]

# Reject reasons, in the order the checks apply.
MALFORMED_JSON = "malformed_json"
MISSING_FIELD = "missing_field"
BAD_VALUE = "bad_value"
BAD_TIME = "bad_time"
REJECT_REASONS = (MALFORMED_JSON, MISSING_FIELD, BAD_VALUE, BAD_TIME)


def topic_matches(topic: Column) -> Column:
    """``site/+/asset/+/+``: exactly five levels, 'site' first and 'asset' third, case-sensitive."""
    levels = F.split(topic, "/", -1)
    return ((F.size(levels) == 5) & (F.try_element_at(levels, F.lit(1)) == "site")
            & (F.try_element_at(levels, F.lit(3)) == "asset"))


def topic_site_id(topic: Column) -> Column:
    """Second topic level read as a decimal integer; null when it is not one."""
    level = F.try_element_at(F.split(topic, "/", -1), F.lit(2))
    return F.when(level.rlike(r"^[+-]?[0-9]+$"), level.try_cast("int"))


def filter_topic(messages: DataFrame) -> DataFrame:
    """Keep messages whose topic is ``site/+/asset/+/+`` and expose the site level as ``site_id``."""
    return (messages.where(topic_matches(F.col("topic")))
            .withColumn("site_id", topic_site_id(F.col("topic"))))


def with_payload_check(messages: DataFrame) -> DataFrame:
    """Parse ``payload`` with the fixed reading schema and add ``reason`` (null when valid)
    and the typed reading columns."""
    parsed = J.with_parsed(messages, READING_PAYLOAD, "_p")
    f = {name: F.col("_p")[name] for name in READING_PAYLOAD.fieldNames()}
    missing = (J.is_absent_or_null(f["event_id"]) | J.is_absent_or_null(f["asset_id"])
               | J.is_absent_or_null(f["metric_name"]) | J.is_absent_or_null(f["value"])
               | J.is_absent_or_null(f["event_ts"])
               | ~J.is_string(f["event_id"]) | ~J.is_string(f["asset_id"]) | ~J.is_string(f["metric_name"]))
    reason = (F.when(J.is_malformed(F.col("_p")), F.lit(MALFORMED_JSON))
              .when(missing, F.lit(MISSING_FIELD))
              .when(~J.is_finite_number(f["value"]), F.lit(BAD_VALUE))
              .when(~J.is_integer(f["event_ts"]), F.lit(BAD_TIME)))
    return parsed.select(
        *[c for c in messages.columns],
        reason.alias("reason"),
        J.string_or_null(f["event_id"]).alias("event_id"),
        J.string_or_null(f["asset_id"]).alias("asset_id"),
        J.string_or_null(f["device_class"]).alias("device_class"),
        J.string_or_null(f["metric_name"]).alias("metric_name"),
        J.number_or_null(f["value"]).alias("value"),
        J.integer_or_null(f["event_ts"]).alias("event_ts"),
        J.integer_or_null(f["quality_flag"], "int").alias("quality_flag"),
    )


def parse_telemetry(messages: DataFrame, distinct_seq: bool = True) -> DataFrame:
    """Typed readings from valid payloads, one per delivery (distinct ``seq``)."""
    checked = with_payload_check(messages).where(F.col("reason").isNull()).select(*READING_COLUMNS)
    return checked.dropDuplicates(["seq"]) if distinct_seq else checked


def parse_rejects(messages: DataFrame, distinct_seq: bool = True) -> DataFrame:
    """Deliveries whose payload is not a valid reading, each with the first failing check as ``reason``."""
    rejected = (with_payload_check(messages).where(F.col("reason").isNotNull())
                .select("seq", "topic", "payload", "ingest_ts", "reason"))
    return rejected.dropDuplicates(["seq"]) if distinct_seq else rejected


def drop_redeliveries(readings: DataFrame, key: str = "event_id", order: str | Column = "seq") -> DataFrame:
    """Keep the first arrival (smallest ``order``) of each event id.

    A grouped ``min_by`` aggregates partially before the shuffle, so a burst of
    copies of one id never reaches a single task whole."""
    others = [c for c in readings.columns if c != key]
    best = F.min_by(F.struct(*[F.col(c) for c in others]), order).alias("_first")
    return readings.groupBy(key).agg(best).select(key, *[F.col("_first")[c].alias(c) for c in others]) \
        .select(*readings.columns)


def clamp_event_time(readings: DataFrame, max_skew_ms: int = MAX_SKEW_MS) -> DataFrame:
    """Bound device time to ingest time +/- ``max_skew_ms`` (inclusive); the original stays in ``event_ts_raw``."""
    raw = F.col("event_ts")
    lo = F.col("ingest_ts") - F.lit(max_skew_ms)
    hi = F.col("ingest_ts") + F.lit(max_skew_ms)
    clamped = F.when(raw < lo, lo).when(raw > hi, hi).otherwise(raw)
    return readings.withColumn("event_ts_raw", raw).withColumn("event_ts", clamped)


CLEAN_COLUMNS = ["event_id", "seq", "topic_site_id", "asset_id", "device_class", "metric_name", "value", "event_ts",
                 "event_ts_raw", "quality_flag", "ingest_ts"]


def clean_readings(messages: DataFrame, max_skew_ms: int = MAX_SKEW_MS) -> DataFrame:
    """Topic filter, payload validation, first arrival per event id, clamped device time.

    Invalid rows are removed before choosing the first arrival, so a bad
    redelivery never replaces a good first arrival.  Exact copies (equal
    ``seq``) collapse in the same aggregation, so no separate pass is needed."""
    valid = (with_payload_check(filter_topic(messages).withColumnRenamed("site_id", "topic_site_id"))
             .where(F.col("reason").isNull())
             .select("seq", "topic_site_id", *READING_COLUMNS[1:]))
    first = drop_redeliveries(valid)
    return clamp_event_time(first, max_skew_ms).select(*CLEAN_COLUMNS)


def seq_bounds(messages: DataFrame) -> tuple:
    """(min, max) of ``seq``: a one-column scan of the raw log."""
    row = messages.agg(F.min("seq").alias("lo"), F.max("seq").alias("hi")).first()
    return row["lo"], row["hi"]


def route_late_events(readings: DataFrame, delay_ms: int = LATE_DELAY_MS, key: str = "asset_id",
                      chunks: int = 512, prior: DataFrame | None = None,
                      seq_range: tuple | None = None) -> DataFrame:
    """Flag rows behind their own device's watermark: ``event_ts`` below the largest
    ``event_ts`` of the same device's earlier arrivals minus ``delay_ms``.

    The running maximum is split in two levels so that a device holding a large
    share of all rows is spread over many tasks: arrivals are cut into ``chunks``
    equal ranges of ``seq``; a window inside each (device, range) gives the
    local running maximum, and a running maximum over the small per-range
    summary table carries in what came before.  Only the two ``seq`` bounds
    reach the driver.  ``prior`` (``key``, ``max_event_ts``) carries in each
    device's largest time from earlier input, as a stream does between
    micro-batches.  ``seq_range`` (low, high) may be given from a cheaper
    source, such as the raw log's ``seq`` column; it only sets the range
    width, so any bounds that cover the rows give the same flags."""
    if seq_range is None:
        bounds = readings.agg(F.min("seq").alias("lo"), F.max("seq").alias("hi")).first()
        seq_range = (bounds["lo"], bounds["hi"])
    lo = seq_range[0] if seq_range[0] is not None else 0
    hi = seq_range[1] if seq_range[1] is not None else 0
    width = max(1, (hi - lo) // chunks + 1)
    chunked = readings.withColumn("_chunk", F.floor((F.col("seq") - F.lit(lo)) / F.lit(width)).cast("bigint"))
    before = Window.partitionBy(key, "_chunk").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    local = chunked.withColumn("_local_prev", F.max("event_ts").over(before))
    chunk_max = chunked.groupBy(key, "_chunk").agg(F.max("event_ts").alias("_chunk_max"))
    earlier = Window.partitionBy(key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = chunk_max.select(key, "_chunk", F.max("_chunk_max").over(earlier).alias("_carry"))
    if prior is not None:
        carried = (carried.join(prior.select(key, F.col("max_event_ts").alias("_prior")), key, "left")
                   .select(key, "_chunk", F.greatest("_carry", "_prior").alias("_carry")))
    joined = local.join(carried, [key, "_chunk"], "left")
    prev_max = F.greatest(F.col("_local_prev"), F.col("_carry"))
    late = F.coalesce(F.col("event_ts") < prev_max - F.lit(delay_ms), F.lit(False))
    return joined.withColumn("late", late).drop("_chunk", "_local_prev", "_carry")


def with_event_time(readings: DataFrame, delay: str = "5 seconds", time_col: str = "event_ts",
                    out_col: str = "event_time") -> DataFrame:
    """Event time as a TIMESTAMP with a watermark tolerating ``delay`` of disorder.

    Spark's watermark is global: the largest event time of all devices minus
    the delay.  Branches that must judge lateness per device use
    ``route_late_events`` instead."""
    return readings.withColumn(out_col, F.timestamp_millis(F.col(time_col))).withWatermark(out_col, delay)
