"""Device registry readers: assets with documented defaults and the typed change log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Documented registry defaults for missing limits and calibration.
DEFAULT_TEMP_THRESHOLD = 85.0
DEFAULT_VIBRATION_THRESHOLD = 4.5
DEFAULT_CALIBRATION = 1.0
DEFAULT_TIMEZONE = "UTC"

ASSET_COLUMNS = ["id", "site_id", "name", "device_class", "temp_threshold", "vibration_threshold",
                 "calibration_constant", "created_at", "updated_at"]


def with_registry_defaults(df: DataFrame) -> DataFrame:
    """Null limits and calibration take the documented defaults; other values are unchanged."""
    return (df.withColumn("temp_threshold", F.coalesce("temp_threshold", F.lit(DEFAULT_TEMP_THRESHOLD)))
            .withColumn("vibration_threshold", F.coalesce("vibration_threshold", F.lit(DEFAULT_VIBRATION_THRESHOLD)))
            .withColumn("calibration_constant", F.coalesce("calibration_constant", F.lit(DEFAULT_CALIBRATION))))


def read_registry(assets: DataFrame) -> DataFrame:
    """The asset registry with defaults applied, one row per asset row."""
    return with_registry_defaults(assets.select(*ASSET_COLUMNS))


CHANGE_COLUMNS = ["lsn", "ts_ms", "op", "asset_id", "site_id", "name", "device_class", "temp_threshold",
                  "vibration_threshold", "calibration_constant"]


def read_registry_changes(changes: DataFrame, keep_timestamps: bool = False) -> DataFrame:
    """Typed insert, update and delete rows, once per change.

    Tombstones (null ``op``) are dropped; redeliveries share an ``lsn`` and the
    one with the smallest ``change_seq`` is kept.  Inserts and updates carry the
    ``after`` image, deletes the ``before`` image.  With ``keep_timestamps`` the
    image's ``created_at`` and ``updated_at`` are kept too."""
    deleted = F.col("op") == "d"
    fields = ["site_id", "name", "device_class", "temp_threshold", "vibration_threshold", "calibration_constant"]
    if keep_timestamps:
        fields += ["created_at", "updated_at"]
    typed = changes.where(F.col("op").isNotNull()).select(
        "lsn", "change_seq", "ts_ms", "op", "asset_id",
        # Field by field, so that only the used struct fields are read from Parquet.
        *[F.when(deleted, F.col("before")[f]).otherwise(F.col("after")[f]).alias(f) for f in fields])
    others = [c for c in typed.columns if c not in ("lsn", "change_seq")]
    first = (typed.groupBy("lsn")
             .agg(F.min_by(F.struct(*others), F.col("change_seq")).alias("_c"))
             .select("lsn", *[F.col("_c")[c].alias(c) for c in others]))
    return first.select(*(CHANGE_COLUMNS + (["created_at", "updated_at"] if keep_timestamps else [])))
