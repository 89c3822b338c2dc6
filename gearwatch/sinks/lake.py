"""The cold lake: date-partitioned Parquet of enriched readings, range scans, score
tables with partition overwrite, and compaction of small files.

Writes that may be retried (stream micro-batches, scheduled runs) replace the
partitions they own with dynamic partition overwrite, so a retry never adds
rows twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gearwatch.functions.epoch import utc_date
from gearwatch.sinks import folding
from gearwatch.sinks.folding import BATCH_COLUMN, write_partitions


#: Rows of a folded file; more would need gigabytes of a task's memory to sort.
FOLDED_ROWS = 2_000_000


def with_event_date(enriched: DataFrame) -> DataFrame:
    return enriched.withColumn("event_date", utc_date(F.col("event_ts")))


def append_lake_batch(enriched: DataFrame, lake_path: str, batch_id: int) -> None:
    """Write one micro-batch of enriched readings into the lake.

    Partitions are (event_date, ingest_batch): a retried micro-batch rewrites
    only its own partitions, so restarts neither lose nor repeat rows."""
    rows = with_event_date(enriched).withColumn(BATCH_COLUMN, F.lit(batch_id).cast("bigint"))
    write_partitions(rows, lake_path, ["event_date", BATCH_COLUMN])


def read_lake(spark: SparkSession, lake_path: str, within: Column | None = None) -> DataFrame:
    """The lake table, or its rows ``within`` a condition, without its bookkeeping column."""
    return folding.read_current(spark, lake_path, "event_date", within).drop(BATCH_COLUMN)


def scan_lake(spark: SparkSession, lake_path: str, start_ms: int, stop_ms: int) -> DataFrame:
    """Lake rows with clamped ``event_ts`` in ``[start_ms, stop_ms)``.

    The matching ``event_date`` range is added as a partition filter, so only
    those date folders are listed and read."""
    first_day = utc_date(F.lit(start_ms))
    last_day = utc_date(F.lit(stop_ms - 1))
    return read_lake(spark, lake_path, (F.col("event_date") >= first_day) & (F.col("event_date") <= last_day)
                     & (F.col("event_ts") >= F.lit(start_ms)) & (F.col("event_ts") < F.lit(stop_ms)))


def write_scores(scored: DataFrame, scores_path: str) -> None:
    """Store scored rows partitioned by event_date, replacing only the dates written."""
    write_partitions(scored, scores_path, ["event_date"])


def compact_files(spark: SparkSession, lake_path: str, last_batch: int | None = None, closed_before: dt.date | None = None,
                  max_bytes: int = folding.MAX_FILE_BYTES, max_rows: int = FOLDED_ROWS) -> None:
    """Fold the small files of each date into files of at most ``max_bytes`` and about ``max_rows``, without changing any row.

    All readers of the lake switch to the new files at once; rows that arrive later are folded in by the next run."""
    folding.fold_days(spark, lake_path, "event_date", [F.col("asset_id"), F.col("event_ts"), F.col("seq")],
                      last_batch=last_batch, closed_before=closed_before, max_bytes=max_bytes, max_rows=max_rows)


def lake_files(spark: SparkSession, lake_path: str) -> DataFrame:
    """Per date: rows, data files that readers use, and bytes."""
    return folding.files_by_day(folding.read_current(spark, lake_path, "event_date"), "event_date")
