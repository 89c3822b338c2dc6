"""The hot time-series store: an append-only, day-partitioned points table written in bounded batches."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gearwatch.functions.epoch import utc_date
from gearwatch.sinks import folding
from gearwatch.sinks.folding import BATCH_COLUMN as BATCH
from gearwatch.sinks.folding import write_partitions

HOT_BATCH_POINTS = 1000


def with_day(points: DataFrame) -> DataFrame:
    return points.withColumn("day", utc_date(F.col("time")))


def write_points_batch(points: DataFrame, hot_path: str, batch_id: int,
                       batch_points: int = HOT_BATCH_POINTS) -> None:
    """Append one batch of points (with their ``_seq``) to the hot table.

    Each batch owns partition ``(day, ingest_batch)`` and replaces it on a
    retry, so a restart neither loses nor repeats points.  Points are written
    in row groups of at most ``batch_points``, and closing a file writes the
    rest.  Row groups share files, as millions of points would otherwise make
    thousands of tiny ones.  Nothing already written is read or
    rewritten: a later point of the same series and time wins when read."""
    rows = with_day(points).withColumn(BATCH, F.lit(batch_id).cast("bigint"))
    write_partitions(rows, hot_path, ["day", BATCH], options={"parquet.block.row.count.limit": batch_points})


def latest_points(rows: DataFrame) -> DataFrame:
    """Stored rows without those that a later write of the same measurement, tags and time replaces."""
    # Tag maps are built with a fixed key order, so their JSON text identifies the tag set.
    key = [F.col("measurement"), F.to_json(F.col("tags")).alias("_tags"), F.col("time")]
    latest = rows.groupBy(*key).agg(F.max_by(F.struct("event_id", "tags", "fields", "_seq", "day"),
                                             F.struct("_seq", BATCH)).alias("_p"))
    return latest.select("_p.event_id", "measurement", "_p.tags", "_p.fields", "time", "_p._seq", "_p.day")


def read_points(spark: SparkSession, hot_path: str) -> DataFrame:
    """The hot table: one point per (measurement, tags, time), the largest seq winning."""
    return latest_points(folding.read_current(spark, hot_path, "day")).drop("_seq", "day")


def fold_hot_days(spark: SparkSession, hot_path: str, as_of_ms: int, last_batch: int | None = None) -> None:
    """Merge the small files of each day that ended by ``as_of_ms``, so that dashboard queries open few files.

    Replaced points are dropped on the way.  Rows are sorted by asset and time, so that a panel's query skips most row
    groups.  Points that arrive later for a folded day show at once; the next run folds them in."""
    today = dt.datetime.fromtimestamp(as_of_ms / 1000, dt.timezone.utc).date()
    folding.fold_days(spark, hot_path, "day", [F.col("tags")["asset_id"], F.col("time")], last_batch=last_batch,
                      closed_before=today, merge=latest_points)


def hot_files(spark: SparkSession, hot_path: str) -> DataFrame:
    """Per day: stored rows, data files that readers use, and bytes."""
    return folding.files_by_day(folding.read_current(spark, hot_path, "day"), "day")


def drop_expired_days(spark: SparkSession, hot_path: str, as_of_ms: int, keep_ms: int, own_days: set) -> list:
    """Remove whole day partitions that lie entirely before ``as_of_ms - keep_ms``.

    Only day folders this job wrote itself (``own_days``) are removed; rows of
    a partly expired day are filtered by readers (``points.apply_retention``)."""
    cutoff = dt.datetime.fromtimestamp((as_of_ms - keep_ms) / 1000, dt.timezone.utc).date()
    removed = []
    for day in sorted(own_days):
        if day < cutoff:
            folder = spark._jvm.org.apache.hadoop.fs.Path(f"{hot_path}/day={day.isoformat()}")
            if folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True):
                removed.append(day)
    return removed
