"""Folds the many small files of a table's closed days into few, for all readers at once.

Such a table is partitioned by day and ``ingest_batch``.  A fold writes a day's rows again as partition
``ingest_batch=-n``, which no reader looks at yet.  Then it appends one file to the table of folds beside the data,
which names the new partition and the last batch that it holds.  Readers take the newest fold of each day and the
batches after it, so they see a day before or after the fold, never in between, and rows that arrive later appear at
once.  Replaced files stay for readers that started earlier.  Run one fold of a table at a time."""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from gearwatch.session import read_if_exists

MAX_FILE_BYTES = 536_870_912
BATCH_COLUMN = "ingest_batch"
FOLDS = "day date, fold bigint, last_batch bigint"


def write_partitions(df: DataFrame, path: str, partition_cols: list[str], max_records_per_file: int | None = None,
                     fmt: str = "parquet", options: dict | None = None) -> None:
    """Replace exactly the partitions present in ``df`` (dynamic overwrite); others stay."""
    writer = (df.write.mode("overwrite").options(**(options or {})).option("partitionOverwriteMode", "dynamic")
              .partitionBy(*partition_cols))
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    writer.format(fmt).save(path)


def newest_folds(spark: SparkSession, path: str) -> list[Row]:
    """The newest fold of each folded day."""
    folds = read_if_exists(spark, f"{path}_folds", FOLDS)
    if folds is None:
        return []
    return folds.groupBy("day").agg(F.max(F.struct("fold", "last_batch")).alias("_newest")).select("day", "_newest.*").collect()


def is_current(day: str, folds: list[Row]) -> Column:
    """Whether a row's partition belongs to the table as readers see it.

    The condition uses partition columns only, so replaced files are not opened.  Folds are looked up by the number of
    days since the first folded one."""
    batch = F.col(BATCH_COLUMN)
    if not folds:
        return batch >= 0
    by_day = {row.day: row for row in folds}
    first = min(by_day)
    days = [by_day.get(first + dt.timedelta(n)) for n in range((max(by_day) - first).days + 1)]

    def of_day(name: str) -> Column:
        values = ",".join(str(row[name]) if row else "" for row in days)
        return F.get(F.split(F.lit(values), ","), F.datediff(day, F.lit(first))).try_cast("bigint")

    return (batch > F.coalesce(of_day("last_batch"), F.lit(-1))) | F.coalesce(batch == -of_day("fold"), F.lit(False))


def read_current(spark: SparkSession, path: str, day: str, within: Column | None = None) -> DataFrame:
    """The table as of its newest folds, with its batch column; ``within`` may choose days and rows first."""
    folds = newest_folds(spark, path)  # before the files are listed, so that all files of these folds are there
    table = spark.read.parquet(path)
    return (table if within is None else table.where(within)).where(is_current(day, folds))


def files_by_day(table: DataFrame, day: str) -> DataFrame:
    """Per day: rows, data files and bytes."""
    per_file = (table.select(day, F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_size").alias("size"))
                .groupBy(day, "path").agg(F.count(F.lit(1)).alias("rows"), F.max("size").alias("size")))
    return per_file.groupBy(day).agg(F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("files"), F.sum("size").alias("bytes"))


def fold_days(spark: SparkSession, path: str, day: str, order: list[Column], last_batch: int | None = None,
              closed_before: dt.date | None = None, max_bytes: int = MAX_FILE_BYTES, max_rows: int | None = None,
              merge: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> None:
    """Fold each day that has batches since its last fold into files of at most ``max_bytes``, sorted by ``order``.

    Batches after ``last_batch`` may still be written and wait for the next run; by default that is the newest batch
    alone.  Days from ``closed_before`` on are left alone, as are days that have few enough files already.  A task
    sorts the rows of a file; ``max_rows`` bounds their usual number, and so its memory.  ``merge`` may drop rows that
    others of the same day replace."""
    folds = newest_folds(spark, path)
    table = spark.read.parquet(path)
    current = table.where(is_current(day, folds))
    added = current.where((F.col(BATCH_COLUMN) >= 0) & F.col(day).isNotNull())
    batches = added.groupBy(day).agg(F.min(BATCH_COLUMN).alias("first"), F.max(BATCH_COLUMN).alias("last")).collect()
    if not batches:
        return
    newest = max(row["last"] for row in batches)
    last_batch = newest - 1 if last_batch is None else min(last_batch, newest)
    changed = [row[day] for row in batches if row["first"] <= last_batch and (closed_before is None or row[day] < closed_before)]
    settled = current.where(F.col(day).isin(changed) & (F.col(BATCH_COLUMN) <= last_batch))
    # Large files compress better than small ones, so the bytes of the small ones are an upper bound.
    sizes = {row[day]: (row, max(1, math.ceil(1.1 * row["bytes"] / max_bytes), math.ceil(row["rows"] / (max_rows or row["rows"]))))
             for row in files_by_day(settled, day).collect()}
    sizes = {date: (row, files) for date, (row, files) in sizes.items() if row["files"] > files}
    if not sizes:
        return
    fold = max((row.fold for row in folds), default=0) + 1
    plan, total = [], 0
    for date, (_, files) in sorted(sizes.items()):
        plan.append((date, total, files))
        total += files
    plan = spark.createDataFrame(plan, f"{day} date, _first int, _files int")
    rows = merge(settled.where(F.col(day).isin(list(sizes)))).join(F.broadcast(plan), day)
    rows = (rows.withColumn("_file", F.col("_first") + F.pmod(F.xxhash64(*order), "_files").cast("int"))
            .repartitionByRange(total, "_file").sortWithinPartitions(day, "_file", *order)
            .drop("_first", "_files", "_file").withColumn(BATCH_COLUMN, F.lit(-fold).cast("bigint")))
    most_rows = max(math.ceil(1.5 * row["rows"] / files) for row, files in sizes.values())
    write_partitions(rows, path, [day, BATCH_COLUMN], max_records_per_file=most_rows)
    named = spark.createDataFrame([(date, fold, last_batch) for date in sizes], FOLDS)
    named.coalesce(1).write.mode("append").parquet(f"{path}_folds")  # one file, so the switch is one step


def fold_report(before: DataFrame, after: DataFrame, day: str) -> DataFrame:
    """Per day: rows, and data files before and after a fold; both come from ``files_by_day``."""
    return before.select(day, "rows", F.col("files").alias("files_before")).join(after.select(day, F.col("files").alias("files_after")), day)
