"""Intermediate tables in the shared folder of the session."""

from __future__ import annotations

import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame

from gearwatch.session import checkpoint_root

#: Makes Spark delete a query's shuffle files as soon as it ends, not when the driver next collects garbage.
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` to a new folder below ``spark.checkpoint.dir`` and read it back.

    This cuts the lineage like ``checkpoint()``, but Spark then knows the table's true size.  A checkpoint keeps the
    estimate of the plan that made it, and those estimates multiply from round to round of a loop.  The shuffle files of
    the write are deleted at once, since nothing reads them again."""
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/table-{uuid.uuid4().hex}"
    before = spark.conf.get(CLEANUP)
    spark.conf.set(CLEANUP, "true")
    try:
        # A DataFrame keeps the setting that it was made under, so the write needs a new one.
        df.select("*").write.parquet(path)
    finally:
        spark.conf.set(CLEANUP, before)
    table = spark.read.schema(df.schema).parquet(path)
    _paths[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Delete the folders that ``stored`` wrote for these tables, once no result needs them."""
    for table in tables:
        path = table.sparkSession._jvm.org.apache.hadoop.fs.Path(_paths.pop(table))
        path.getFileSystem(table.sparkSession._jsc.hadoopConfiguration()).delete(path, True)
