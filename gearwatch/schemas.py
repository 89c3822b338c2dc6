"""Fixed schemas of the input tables and of the main intermediate tables."""

from pyspark.sql.types import (
    DoubleType, IntegerType, LongType, MapType, StringType, StructField, StructType, TimestampType, VariantType,
)


def _struct(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


DEVICE_MESSAGES = _struct(("seq", LongType()), ("topic", StringType()), ("payload", StringType()),
                          ("ingest_ts", LongType()))

ALERT_MESSAGES = _struct(("seq", LongType()), ("payload", StringType()), ("ingest_ts", LongType()))

ORGANIZATIONS = _struct(("id", IntegerType()), ("name", StringType()), ("created_at", TimestampType()))

SITES = _struct(("id", IntegerType()), ("org_id", IntegerType()), ("name", StringType()),
                ("location", StringType()), ("timezone", StringType()), ("created_at", TimestampType()))

ASSETS = _struct(("id", StringType()), ("site_id", IntegerType()), ("name", StringType()),
                 ("device_class", StringType()), ("temp_threshold", DoubleType()),
                 ("vibration_threshold", DoubleType()), ("calibration_constant", DoubleType()),
                 ("created_at", TimestampType()), ("updated_at", TimestampType()))

ASSET_CHANGES = _struct(("change_seq", LongType()), ("asset_id", StringType()), ("op", StringType()),
                        ("before", ASSETS), ("after", ASSETS), ("ts_ms", LongType()), ("lsn", LongType()))

PLANNED_OUTAGES = _struct(("id", LongType()), ("asset_id", StringType()), ("start_time", TimestampType()),
                          ("end_time", TimestampType()), ("description", StringType()),
                          ("created_at", TimestampType()))

ASSET_FAILURES = _struct(("failure_id", LongType()), ("asset_id", StringType()), ("failed_at", TimestampType()),
                         ("failure_mode", StringType()), ("reported_at", TimestampType()), ("notes", StringType()))

TABLES = {
    "device_messages": DEVICE_MESSAGES,
    "alert_messages": ALERT_MESSAGES,
    "organizations": ORGANIZATIONS,
    "sites": SITES,
    "assets": ASSETS,
    "asset_changes": ASSET_CHANGES,
    "planned_outages": PLANNED_OUTAGES,
    "asset_failures": ASSET_FAILURES,
}

# Reading payload: every field is kept as a VARIANT so that its JSON type
# (string, integer, other number, null) stays visible for validation.
READING_FIELDS = ("event_id", "asset_id", "device_class", "metric_name", "value", "event_ts", "quality_flag")
CORRUPT = "_corrupt_record"
READING_PAYLOAD = StructType([StructField(f, VariantType(), True) for f in READING_FIELDS]
                             + [StructField(CORRUPT, StringType(), True)])

ALERT_FIELDS = ("eventId", "assetId", "ruleId", "metricName", "triggeredValue", "thresholdValue", "severity",
                "timestamp")
ALERT_PAYLOAD = StructType([StructField(f, VariantType(), True) for f in ALERT_FIELDS]
                           + [StructField(CORRUPT, StringType(), True)])

READINGS = _struct(("seq", LongType()), ("event_id", StringType()), ("asset_id", StringType()),
                   ("device_class", StringType()), ("metric_name", StringType()), ("value", DoubleType()),
                   ("event_ts", LongType()), ("quality_flag", IntegerType()), ("ingest_ts", LongType()))

ALERT_COLUMNS = ("event_id", "asset_id", "rule_id", "metric_name", "triggered_value", "threshold_value",
                 "severity", "timestamp", "seq")

ALERTS = _struct(("event_id", StringType()), ("asset_id", StringType()), ("rule_id", StringType()),
                 ("metric_name", StringType()), ("triggered_value", DoubleType()), ("threshold_value", DoubleType()),
                 ("severity", StringType()), ("timestamp", LongType()), ("seq", LongType()))

POINT_FIELDS = _struct(("value", DoubleType()), ("quality", IntegerType()), ("site_location", StringType()))
POINTS = _struct(("event_id", StringType()), ("measurement", StringType()),
                 ("tags", MapType(StringType(), StringType())), ("fields", POINT_FIELDS), ("time", LongType()))

ENRICHED_COLUMNS = ("event_id", "seq", "asset_id", "device_class", "metric_name", "value", "raw_value", "event_ts",
                    "event_ts_raw", "quality_flag", "ingest_ts", "registered", "site_id", "site_name",
                    "site_location", "temp_threshold", "vibration_threshold", "calibration_constant",
                    "registry_lsn")

LAKE_COLUMNS = ENRICHED_COLUMNS + ("event_date",)
