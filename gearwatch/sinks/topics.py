"""Keyed JSON records for the log topics: raw telemetry, alerts and predictions.

Each publisher returns ``(key, value)`` rows plus identifying columns;
``write_records`` sends them to a Kafka topic when that connector is on the
class path, or to a folder of Parquet files otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gearwatch.functions import jsontypes as J
from gearwatch.operators.ingest import topic_matches
from gearwatch.schemas import READING_FIELDS, READING_PAYLOAD

RAW_TOPIC = "telemetry.raw"
ALERT_TOPIC = "alerts.raw"
PREDICTION_TOPIC = "predictions.ml"

_KEEP_NULLS = {"ignoreNullFields": "false"}


def publish_telemetry(messages: DataFrame) -> DataFrame:
    """Bridge matching, well-formed device messages to seven-field records keyed by asset.

    Fields keep their JSON values as sent (absent ones become null); extra
    payload fields are not carried.  Copies of one delivery count once."""
    parsed = (J.with_parsed(messages.where(topic_matches(F.col("topic"))), READING_PAYLOAD, "_p")
              .where(~J.is_malformed(F.col("_p"))))
    record = F.struct(*[F.col("_p")[f].alias(f) for f in READING_FIELDS])
    key = F.when(~F.is_variant_null(F.col("_p.asset_id")), F.try_variant_get(F.col("_p.asset_id"), "$", "string"))
    return parsed.select("seq", key.alias("key"), F.to_json(record, _KEEP_NULLS).alias("value")).dropDuplicates(["seq"])


ALERT_WIRE_NAMES = (("event_id", "eventId"), ("asset_id", "assetId"), ("rule_id", "ruleId"),
                    ("metric_name", "metricName"), ("triggered_value", "triggeredValue"),
                    ("threshold_value", "thresholdValue"), ("severity", "severity"), ("timestamp", "timestamp"))


def alert_record(alerts: DataFrame):
    return F.to_json(F.struct(*[F.col(col).alias(wire) for col, wire in ALERT_WIRE_NAMES]), _KEEP_NULLS)


def publish_alerts(alerts: DataFrame) -> DataFrame:
    """Alerts as camelCase JSON records keyed by asset, the form the alert service reads."""
    return alerts.select("event_id", "rule_id", F.col("asset_id").alias("key"), alert_record(alerts).alias("value"))


PREDICTION_FIELDS = ("asset_id", "window_end", "time_to_failure_hours", "risk_probability", "action")


def publish_predictions(predictions: DataFrame) -> DataFrame:
    """Complete predictions as JSON records keyed by asset."""
    complete = predictions.where(F.col("time_to_failure_hours").isNotNull() & F.col("risk_probability").isNotNull()
                                 & F.col("action").isNotNull())
    return complete.select("asset_id", "window_end", F.col("asset_id").alias("key"),
                           F.to_json(F.struct(*PREDICTION_FIELDS), _KEEP_NULLS).alias("value"))


def write_records(records: DataFrame, target: str, topic: str | None = None, mode: str = "append") -> None:
    """Write ``(key, value)`` records: to a Kafka topic when ``target`` is ``kafka://host:port``,
    else as Parquet files in the folder ``target``."""
    if target.startswith("kafka://"):
        (records.select("key", "value").write.format("kafka")
         .option("kafka.bootstrap.servers", target[len("kafka://"):]).option("topic", topic).save())
        return
    records.write.mode(mode).parquet(target)
