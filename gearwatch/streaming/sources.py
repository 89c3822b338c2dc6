"""Streaming sources with fixed schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gearwatch import schemas
from gearwatch.sources.tables import table_path


def read_stream(spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int = 1000) -> DataFrame:
    """A table of the folder as a stream, with its fixed schema; new files of the table are new input.

    The braces make the path a pattern, which lets the table be a single file as well as a folder."""
    pattern = table_path(tables_dir, "{" + name + "}")
    return (spark.readStream.schema(schemas.TABLES[name]).option("maxFilesPerTrigger", max_files_per_trigger)
            .parquet(pattern))


#: Columns of a log's records that ``log_messages`` reads, as a log connector names them.
LOG_RECORDS = "key string, value string, partition int, offset bigint, timestamp timestamp"

#: Partitions that a log may have; a record's ``seq`` is its offset times this, plus its partition.
MOST_PARTITIONS = 65_536


def log_messages(records: DataFrame) -> DataFrame:
    """Device messages from the records of a telemetry log, which are keyed by asset and carry no device topic.

    ``topic`` is null, as the bridge that writes the log has already checked it.  ``seq`` differs between all records
    and grows with arrival within a partition, and so within an asset.  ``ingest_ts`` is the record's time."""
    seq = F.col("offset") * F.lit(MOST_PARTITIONS) + F.col("partition")
    return records.select(seq.cast("bigint").alias("seq"), F.lit(None).cast("string").alias("topic"),
                          F.col("value").cast("string").alias("payload"),
                          F.unix_millis(F.col("timestamp")).alias("ingest_ts"))


def read_kafka_messages(spark: SparkSession, servers: str, topic: str) -> DataFrame:
    """Device messages from a Kafka topic, from its first record on."""
    return log_messages(spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
                        .option("subscribe", topic).option("startingOffsets", "earliest").load())
