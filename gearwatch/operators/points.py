"""Hot time-series points: building, line-protocol export, the dashboard query, retention."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gearwatch.functions.epoch import DAY_MS, utc_date

MEASUREMENT = "device_telemetry"
PREDICTION_MEASUREMENT = "asset_predictions"
# Attributes that may become indexed tags; every other attribute is a field.
ALLOWED_TAGS = ("site_id", "asset_id", "metric_name", "device_class")
UNKNOWN_LOCATION = "UNKNOWN"
RETENTION_MS = 7 * DAY_MS

POINT_COLUMNS = ["event_id", "measurement", "tags", "fields", "time"]


def tag_map(tags: dict[str, Column], allowed=ALLOWED_TAGS) -> Column:
    """A tag map holding only allowed keys with non-null values."""
    pairs = []
    for key, value in tags.items():
        if key in allowed:
            pairs += [F.lit(key), value.cast("string")]
    return F.map_filter(F.create_map(*pairs), lambda k, v: v.isNotNull())


def to_points(enriched: DataFrame, measurement: str = MEASUREMENT, keep_seq: bool = False) -> DataFrame:
    """One point per distinct (measurement, tags, time); the reading with the largest seq wins,
    as a later write to the same series and time overwrites the earlier one."""
    tag_cols = {"site_id": F.col("site_id").cast("string"), "asset_id": F.col("asset_id"),
                "metric_name": F.col("metric_name"), "device_class": F.col("device_class")}
    fields = F.struct(F.col("value").alias("value"), F.col("quality_flag").alias("quality"),
                      F.coalesce(F.col("site_location"), F.lit(UNKNOWN_LOCATION)).alias("site_location"))
    rows = enriched.select(*[v.alias(f"_t_{k}") for k, v in tag_cols.items()], F.col("event_ts").alias("time"),
                           "seq", "event_id", fields.alias("fields"))
    group = [f"_t_{k}" for k in tag_cols] + ["time"]
    winner = rows.groupBy(*group).agg(F.max_by(F.struct("event_id", "fields", "seq"), F.col("seq")).alias("_w"))
    out = winner.select(F.col("_w.event_id").alias("event_id"), F.lit(measurement).alias("measurement"),
                        tag_map({k: F.col(f"_t_{k}") for k in tag_cols}).alias("tags"),
                        F.col("_w.fields").alias("fields"), "time", F.col("_w.seq").alias("_seq"))
    return out if keep_seq else out.drop("_seq")


def _escape_tag(text: Column) -> Column:
    return F.regexp_replace(text, r"([,= ])", r"\\$1")


def _escape_string_field(text: Column) -> Column:
    return F.concat(F.lit('"'), F.regexp_replace(text, r'(["\\])', r"\\$1"), F.lit('"'))


def line_protocol(points: DataFrame) -> Column:
    """Line-protocol text of a point: tags and fields in ascending name order, null
    fields omitted, integers suffixed with ``i``, time in ms."""
    tags = F.array_join(F.transform(F.array_sort(F.map_entries(F.col("tags"))),
                                    lambda e: F.concat(F.lit(","), _escape_tag(e["key"]), F.lit("="),
                                                       _escape_tag(e["value"]))), "")
    field_names = sorted(points.schema["fields"].dataType.fieldNames())
    parts = []
    for name in field_names:
        col = F.col("fields")[name]
        dtype = points.schema["fields"].dataType[name].dataType.simpleString()
        if dtype in ("int", "bigint", "smallint", "tinyint"):
            text = F.concat(col.cast("string"), F.lit("i"))
        elif dtype == "string":
            text = _escape_string_field(col)
        elif dtype == "boolean":
            text = F.when(col, F.lit("true")).otherwise(F.lit("false"))
        else:
            text = col.cast("string")
        parts.append(F.when(col.isNotNull(), F.concat(F.lit(f"{name}="), text)))
    fields = F.concat_ws(",", *parts)
    return F.concat(_escape_tag(F.col("measurement")), tags, F.lit(" "), fields, F.lit(" "),
                    F.col("time").cast("string"))


def export_line_protocol(points: DataFrame) -> DataFrame:
    return points.select(line_protocol(points).alias("line"))


def query_series(points: DataFrame, start_ms: int, stop_ms: int, measurement: str = MEASUREMENT,
                 **tags: str) -> DataFrame:
    """One asset's points in ``[start_ms, stop_ms)``, one row per numeric field and time.

    The time range is applied first, on a plain column, so it reaches the scan
    (and prunes ``day`` partitions of a stored hot table)."""
    rows = points.where((F.col("time") >= F.lit(start_ms)) & (F.col("time") < F.lit(stop_ms)))
    if "day" in points.columns:
        rows = rows.where((F.col("day") >= utc_date(F.lit(start_ms))) & (F.col("day") <= utc_date(F.lit(stop_ms))))
    rows = rows.where(F.col("measurement") == measurement)
    for key, value in tags.items():
        rows = rows.where(F.col("tags")[key] == F.lit(value))
    numeric = [(name, f.dataType) for f in points.schema["fields"].dataType.fields
               for name in [f.name] if f.dataType.simpleString() in ("double", "int", "bigint", "float")]
    cells = F.explode(F.array(*[F.struct(F.lit(name).alias("field"),
                                         F.col("fields")[name].cast("double").alias("value"))
                                for name, _ in numeric]))
    return (rows.select("time", F.col("tags")["metric_name"].alias("metric_name"), cells.alias("_c"))
            .select("time", "metric_name", "_c.field", "_c.value").where(F.col("value").isNotNull()))


def apply_retention(points: DataFrame, as_of_ms: int, keep_ms: int = RETENTION_MS) -> DataFrame:
    """Points with ``time >= as_of_ms - keep_ms``; later points are kept."""
    return points.where(F.col("time") >= F.lit(as_of_ms - keep_ms))


def prediction_points(predictions: DataFrame) -> DataFrame:
    """Hot-store points of failure predictions, tagged by asset."""
    fields = F.struct(F.col("time_to_failure_hours"), F.col("risk_probability"), F.col("action"))
    return predictions.select(
        F.concat_ws("_", F.col("asset_id"), F.col("window_end").cast("string")).alias("event_id"),
        F.lit(PREDICTION_MEASUREMENT).alias("measurement"),
        tag_map({"asset_id": F.col("asset_id")}).alias("tags"), fields.alias("fields"),
        F.col("window_end").alias("time"))
