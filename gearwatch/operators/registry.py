"""Registry upkeep and enrichment: flatten, apply changes, version intervals, lookups.

The registry is small next to the readings: one row per asset, or per asset
version.  Joins against it are broadcast only behind a size check
(``broadcast_if_small``); larger registries fall back to a shuffled join that
adaptive execution can still turn into a broadcast at run time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from gearwatch.sources.registry import (
    ASSET_COLUMNS, DEFAULT_CALIBRATION, DEFAULT_TEMP_THRESHOLD, DEFAULT_TIMEZONE, DEFAULT_VIBRATION_THRESHOLD,
    read_registry, read_registry_changes, with_registry_defaults,
)

BROADCAST_ROW_LIMIT = 2_000_000

FLAT_COLUMNS = ["asset_id", "site_id", "site_name", "site_location", "site_timezone", "org_id", "temp_threshold",
                "vibration_threshold", "calibration_constant"]


def broadcast_if_small(df: DataFrame, row_limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Hint a broadcast only when the side is proven small.

    The rows are counted up to ``row_limit + 1`` (a cheap bounded job: the
    registry has one row per asset or asset version).  Beyond the limit the
    side is left to a shuffled hash join."""
    if df.limit(row_limit + 1).count() <= row_limit:
        return F.broadcast(df)
    return df


def site_lookup(sites: DataFrame) -> DataFrame:
    return sites.select(F.col("id").alias("site_id"), F.col("name").alias("site_name"),
                        F.col("location").alias("site_location"), F.col("timezone").alias("_tz"),
                        "org_id")


def _flatten(registry_rows: DataFrame, sites: DataFrame, key_cols: list[str]) -> DataFrame:
    joined = registry_rows.join(broadcast_if_small(site_lookup(sites)), "site_id", "left")
    # Sites always have a name, so a matched site is recognised by it.
    tz = F.when(F.col("site_name").isNotNull(), F.coalesce(F.col("_tz"), F.lit(DEFAULT_TIMEZONE)))
    return joined.withColumn("site_timezone", tz).select(*key_cols, *FLAT_COLUMNS[1:])


def flatten_registry(assets: DataFrame, sites: DataFrame) -> DataFrame:
    """One lookup row per asset spanning the asset and its site."""
    reg = read_registry(assets).withColumnRenamed("id", "asset_id")
    return _flatten(reg, sites, ["asset_id"])


def apply_registry_changes(assets: DataFrame, changes: DataFrame) -> DataFrame:
    """The registry after every change: per asset the last of (start row, changes in
    (ts_ms, lsn) order) wins, and a delete removes the asset.

    A grouped ``max_by`` keeps this one partial aggregation per asset, so an
    asset with many changes never gathers its history in one place."""
    start = assets.select(
        F.col("id").alias("asset_id"), F.lit(None).cast("bigint").alias("ts_ms"),
        F.lit(None).cast("bigint").alias("lsn"), F.lit("r").alias("op"),
        *[F.col(c) for c in ASSET_COLUMNS[1:]])
    typed = read_registry_changes(changes, keep_timestamps=True).select(
        "asset_id", "ts_ms", "lsn", "op", *ASSET_COLUMNS[1:])
    events = start.unionByName(typed)
    # Start rows order first: (0, -, -) before (1, ts_ms, lsn).
    order = F.struct(F.when(F.col("op") == "r", 0).otherwise(1).alias("k"), F.col("ts_ms"), F.col("lsn"))
    last = events.groupBy("asset_id").agg(F.max_by(F.struct(*[c for c in events.columns if c != "asset_id"]),
                                                    order).alias("_s"))
    return (last.where(F.col("_s.op") != "d")
            .select(F.col("asset_id").alias("id"), *[F.col("_s")[c].alias(c) for c in ASSET_COLUMNS[1:]]))


VERSION_COLUMNS = ["asset_id", "version", "lsn", "valid_from", "valid_to", "site_id", "name", "temp_threshold",
                   "vibration_threshold", "calibration_constant"]


def registry_versions(assets: DataFrame, changes: DataFrame) -> DataFrame:
    """Validity interval ``[valid_from, valid_to)`` of every registry version per asset.

    Version 0 is the start-of-period row (open start).  Each insert or update
    opens a version numbered in (ts_ms, lsn) order; any next change closes it.
    The window runs over change rows only, which grow with the change log and
    not with the readings."""
    typed = read_registry_changes(changes)
    by_time = Window.partitionBy("asset_id").orderBy("ts_ms", "lsn")
    ordered = (typed.withColumn("valid_to", F.lead("ts_ms").over(by_time))
               .withColumn("version", F.sum(F.when(F.col("op") != "d", 1).otherwise(0)).over(
                   by_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast("int")))
    opened = ordered.where(F.col("op") != "d").select(
        "asset_id", "version", "lsn", F.col("ts_ms").alias("valid_from"), "valid_to", "site_id", "name",
        "temp_threshold", "vibration_threshold", "calibration_constant")
    first_change = typed.groupBy("asset_id").agg(F.min("ts_ms").alias("first_ts"))
    base = (assets.select(F.col("id").alias("asset_id"), "site_id", "name", "temp_threshold",
                          "vibration_threshold", "calibration_constant")
            .join(first_change, "asset_id", "left")
            .select("asset_id", F.lit(0).alias("version"), F.lit(None).cast("bigint").alias("lsn"),
                    F.lit(None).cast("bigint").alias("valid_from"), F.col("first_ts").alias("valid_to"),
                    "site_id", "name", "temp_threshold", "vibration_threshold", "calibration_constant"))
    return base.unionByName(opened).select(*VERSION_COLUMNS)


ENRICHED_TAIL = ["registered", "site_id", "site_name", "site_location", "temp_threshold", "vibration_threshold",
                 "calibration_constant"]


def _calibrated(readings: DataFrame) -> list[Column]:
    """Known asset: value times calibration, registry limits.  Unknown: defaults, value unchanged."""
    known = F.col("_matched")
    return [
        F.when(known, F.col("value") * F.col("_cal")).otherwise(F.col("value")).alias("value"),
        F.col("value").alias("raw_value"),
        F.coalesce(known, F.lit(False)).alias("registered"),
        F.when(known, F.col("_site_id")).alias("site_id"),
        F.when(known, F.col("_site_name")).alias("site_name"),
        F.when(known, F.col("_site_location")).alias("site_location"),
        F.when(known, F.col("_temp")).otherwise(F.lit(DEFAULT_TEMP_THRESHOLD)).alias("temp_threshold"),
        F.when(known, F.col("_vib")).otherwise(F.lit(DEFAULT_VIBRATION_THRESHOLD)).alias("vibration_threshold"),
        F.when(known, F.col("_cal")).otherwise(F.lit(DEFAULT_CALIBRATION)).alias("calibration_constant"),
    ]


READING_HEAD = ["event_id", "seq", "asset_id", "device_class", "metric_name"]
READING_TIMES = ["event_ts", "event_ts_raw", "quality_flag", "ingest_ts"]


def _lookup_columns(flat: DataFrame) -> DataFrame:
    return flat.select(
        F.col("asset_id").alias("_asset_id"), F.col("site_id").alias("_site_id"),
        F.col("site_name").alias("_site_name"), F.col("site_location").alias("_site_location"),
        F.col("temp_threshold").alias("_temp"), F.col("vibration_threshold").alias("_vib"),
        F.col("calibration_constant").alias("_cal"), F.lit(True).alias("_matched"))


def enrich(readings: DataFrame, registry: DataFrame) -> DataFrame:
    """Left-join each reading to the flattened registry on ``asset_id`` and calibrate.

    One row out per row in.  The registry side is broadcast when small, so the
    readings are never shuffled; the same plan works on a stream."""
    lookup = broadcast_if_small(_lookup_columns(registry))
    joined = readings.join(lookup, readings["asset_id"] == lookup["_asset_id"], "left")
    cal = _calibrated(joined)
    return joined.select(*READING_HEAD, cal[0], cal[1], *READING_TIMES, *cal[2:])


def versions_with_sites(versions: DataFrame, sites: DataFrame) -> DataFrame:
    """Registry versions with defaults and site fields, ready for lookups."""
    return _flatten(with_registry_defaults(versions), sites,
                    ["asset_id", "version", "lsn", "valid_from", "valid_to"])


def enrich_as_of(readings: DataFrame, versions: DataFrame, sites: DataFrame, carry: tuple = ()) -> DataFrame:
    """Calibrate each reading with the registry version in force at its (clamped) event time.

    An as-of join: equality on ``asset_id`` plus the range
    ``valid_from <= event_ts < valid_to`` (open ends allowed).  The version
    table grows with the change log, not the readings, and is broadcast when
    its size is proven small; the equality keeps it a hash join either way.
    At most one version holds at any time, so the row count is kept."""
    flat = versions_with_sites(versions, sites)
    lookup = broadcast_if_small(flat.select(
        F.col("asset_id").alias("_asset_id"), F.col("lsn").alias("_lsn"), F.col("valid_from").alias("_from"),
        F.col("valid_to").alias("_to"), F.col("site_id").alias("_site_id"), F.col("site_name").alias("_site_name"),
        F.col("site_location").alias("_site_location"), F.col("temp_threshold").alias("_temp"),
        F.col("vibration_threshold").alias("_vib"), F.col("calibration_constant").alias("_cal"),
        F.lit(True).alias("_matched")))
    ts = readings["event_ts"]
    cond = ((readings["asset_id"] == lookup["_asset_id"])
            & (lookup["_from"].isNull() | (lookup["_from"] <= ts))
            & (lookup["_to"].isNull() | (ts < lookup["_to"])))
    joined = readings.join(lookup, cond, "left")
    cal = _calibrated(joined)
    return joined.select(*READING_HEAD, cal[0], cal[1], *READING_TIMES, *cal[2:],
                         F.when(F.col("_matched"), F.col("_lsn")).alias("registry_lsn"), *carry)


def registry_as_of(versions: DataFrame, sites: DataFrame, as_of_ms: int) -> DataFrame:
    """The flattened registry in force at ``as_of_ms``: one row per asset with a version then."""
    flat = versions_with_sites(versions, sites)
    t = F.lit(as_of_ms).cast("bigint")
    live = flat.where((F.col("valid_from").isNull() | (F.col("valid_from") <= t))
                      & (F.col("valid_to").isNull() | (t < F.col("valid_to"))))
    return live.select("asset_id", "version", *FLAT_COLUMNS[1:])


def unregistered_assets(enriched: DataFrame) -> DataFrame:
    """Devices reporting while no registry version covers them."""
    unreg = ~F.col("registered")
    return (enriched.groupBy("asset_id")
            .agg(F.count(F.when(unreg, 1)).alias("unregistered_readings"),
                 F.min(F.when(unreg, F.col("event_ts"))).alias("first_event_ts"),
                 F.max(F.when(unreg, F.col("event_ts"))).alias("last_event_ts"),
                 F.max(F.col("registered").cast("int")).cast("boolean").alias("ever_registered"))
            .where(F.col("unregistered_readings") > 0))
