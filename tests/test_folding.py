"""Folding of small files: readers keep their rows, late rows are folded in, and a second run changes nothing."""

import datetime as dt
import os
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from gearwatch.functions.epoch import DAY_MS
from gearwatch.plans import lakejobs, reference, streams
from gearwatch.session import new_work_dir
from gearwatch.sinks import folding, hot, lake
from tests.support import diff, duck, duck_rows, same_rows, spark_rows

READINGS = "event_id string, asset_id string, event_ts long, seq long"


def add(spark, path, batch, readings):
    rows = [(f"{batch}-{n}", asset, time, n) for n, (asset, time) in enumerate(readings)]
    lake.append_lake_batch(spark.createDataFrame(rows, READINGS).repartition(2), path, batch)


def files(spark, path):
    return {row.event_date.day: row.files for row in lake.lake_files(spark, path).collect()}


def test_lake_keeps_rows_and_takes_late_ones(spark):
    path = os.path.join(new_work_dir(spark, "fold"), "lake")
    for batch in range(3):
        add(spark, path, batch, [("a", 1), ("b", 2), (None, 3), ("a", DAY_MS + 1), ("a", 3 * DAY_MS)])
    rows = spark_rows(lake.read_lake(spark, path))
    lake.compact_files(spark, path)  # the newest batch may still be written and stays as it is
    assert spark_rows(lake.read_lake(spark, path)) == rows
    assert files(spark, path)[1] == 1 + spark.read.parquet(path).where("ingest_batch = 2 and event_date = '1970-01-01'").select("_metadata.file_path").distinct().count()
    lake.compact_files(spark, path, last_batch=2, closed_before=dt.date(1970, 1, 4))
    assert spark_rows(lake.read_lake(spark, path)) == rows
    assert files(spark, path)[1] == files(spark, path)[2] == 1 < files(spark, path)[4]

    add(spark, path, 3, [("late", 5), ("late", 6)])
    rows = spark_rows(lake.read_lake(spark, path))
    assert sum(rows.values()) == 17
    for _ in range(2):
        lake.compact_files(spark, path, last_batch=3)
        folds = folding.newest_folds(spark, path)
        assert spark_rows(lake.read_lake(spark, path)) == rows and set(files(spark, path).values()) == {1}
    assert folding.newest_folds(spark, path) == folds
    assert spark_rows(lake.scan_lake(spark, path, 0, 6)) == spark_rows(lake.read_lake(spark, path).where("event_ts < 6"))


def test_a_fold_that_failed_is_not_read(spark):
    """A fold that wrote its files but did not name them leaves the table as it was, and the next run succeeds."""
    path = os.path.join(new_work_dir(spark, "fold"), "lake")
    add(spark, path, 0, [("a", 1), ("b", 2)])
    add(spark, path, 1, [("a", 3)])
    rows = spark_rows(lake.read_lake(spark, path))
    unfinished = spark.read.parquet(path).where("event_id = '0-0'").withColumn("ingest_batch", F.lit(-1))
    lake.write_partitions(unfinished.checkpoint(), path, ["event_date", "ingest_batch"])
    assert spark_rows(lake.read_lake(spark, path)) == rows
    lake.compact_files(spark, path, last_batch=1)
    assert spark_rows(lake.read_lake(spark, path)) == rows and files(spark, path) == {1: 1}


def test_large_days_get_several_files(spark):
    path = os.path.join(new_work_dir(spark, "fold"), "lake")
    for batch in range(12):
        add(spark, path, batch, [(f"a{n}", batch * 1000 + n) for n in range(500)])
    rows = spark_rows(lake.read_lake(spark, path))
    lake.compact_files(spark, path, last_batch=11, max_bytes=30_000)
    sizes = folding.read_current(spark, path, "event_date").select("_metadata.file_path", "_metadata.file_size").distinct().collect()
    assert spark_rows(lake.read_lake(spark, path)) == rows
    assert 1 < len(sizes) < 24 and max(row.file_size for row in sizes) <= 30_000


def test_files_hold_no_more_rows_than_a_task_can_sort(spark):
    path = os.path.join(new_work_dir(spark, "fold"), "lake")
    for batch in range(12):
        add(spark, path, batch, [(f"a{n}", batch * 1000 + n) for n in range(500)])
    rows = spark_rows(lake.read_lake(spark, path))
    for _ in range(2):
        lake.compact_files(spark, path, last_batch=11, max_rows=1000)
        per_file = folding.read_current(spark, path, "event_date").groupBy("_metadata.file_path").count().collect()
        assert spark_rows(lake.read_lake(spark, path)) == rows
        assert len(per_file) == 6 and max(row["count"] for row in per_file) <= 1500


def test_hot_points_are_written_in_bounded_groups_of_one_file(spark):
    path = os.path.join(new_work_dir(spark, "groups"), "hot")
    points = spark.range(2500).coalesce(1).selectExpr("string(id) as event_id", "'m' as measurement", "map('asset_id', 'a') as tags",
                                                      "named_struct('value', 1.0D) as fields", "id as time", "id as _seq")
    hot.write_points_batch(points, path, 0)
    files = [pq.ParquetFile(file) for file in Path(path).rglob("*.parquet")]
    assert [[file.metadata.row_group(n).num_rows for n in range(file.num_row_groups)] for file in files] == [[1000, 1000, 500]]
    assert hot.read_points(spark, path).count() == 2500


def test_later_points_win_before_and_after_a_fold(spark):
    path = os.path.join(new_work_dir(spark, "fold"), "hot")
    schema = "event_id string, measurement string, tags map<string,string>, fields struct<value:double>, time long, _seq long"
    point = lambda name, time, seq: (name, "m", {"asset_id": "a"}, (1.0,), time, seq)
    kept = lambda: Counter(row.event_id for row in hot.read_points(spark, path).collect())
    for batch, points in enumerate([[point("old", 1, 1), point("other", 2, 2)], [point("new", 1, 3)], [point("tie", 2, 2)]]):
        hot.write_points_batch(spark.createDataFrame(points, schema), path, batch)
    assert kept() == {"new": 1, "tie": 1}
    hot.fold_hot_days(spark, path, DAY_MS - 1, last_batch=2)
    assert hot.hot_files(spark, path).first().files > 1  # the day is still open
    hot.fold_hot_days(spark, path, DAY_MS, last_batch=2)
    assert kept() == {"new": 1, "tie": 1} and hot.hot_files(spark, path).first().files == 1
    hot.write_points_batch(spark.createDataFrame([point("newest", 1, 4), point("stale", 2, 0)], schema), path, 3)
    assert kept() == {"newest": 1, "tie": 1}
    hot.fold_hot_days(spark, path, DAY_MS, last_batch=3)
    assert kept() == {"newest": 1, "tie": 1} and hot.hot_files(spark, path).first().files == 1


def test_compaction_report(spark, data_dir):
    found = lakejobs.compact_files(spark, os.path.join(data_dir, "sf0.001")).collect()
    assert found and all(row.files_after == 1 <= row.files_before for row in found)
    assert any(row.files_before > 1 for row in found)


def test_hot_fold_report_counts_all_points(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    found = streams.fold_hot_days(spark, folder).collect()
    points = duck_rows(duck(folder), reference.QUERIES["to_points"], ["event_id"])
    assert sum(row.points for row in found) == sum(points.values())
    assert all(row.files_after <= row.files_before for row in found)


def test_scheduled_scoring_scores_each_lake_row_once(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    scores = lakejobs.hourly_wear_scoring(spark, folder)
    expected = duck_rows(duck(folder), reference.QUERIES["wear_score"], ["event_id", "predictive_wear_score"])
    found = spark_rows(scores.where("predictive_wear_score is not null").select("event_id", "predictive_wear_score"))
    assert scores.count() == scores.select("event_id").distinct().count()
    assert same_rows(found, expected), diff(found, expected)
