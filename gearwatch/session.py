"""Spark session defaults and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "gearwatch",
                  extra: dict | None = None) -> SparkSession:
    """Session with UTC time, adaptive execution and no web UI."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session.

    A cluster must name a shared folder in ``spark.checkpoint.dir``.  In local
    mode, where every executor shares one machine, a fresh temporary folder is
    used when the setting is absent.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running gearwatch jobs")
        current = tempfile.mkdtemp(prefix="gearwatch-ckpt-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(current)
    return sc.getCheckpointDir() or current


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one job's tables."""
    root = checkpoint_root(spark)
    if root.startswith("file:"):
        root = root[len("file:"):]
    path = os.path.join(root, "gearwatch-work", f"{name}-{uuid.uuid4().hex[:12]}")
    return path


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on executors (``addPyFile`` of a zip built once per context).

    Arrow-batched operators run module functions in Python workers; on a
    cluster the workers need the package just as they would with
    ``spark-submit --py-files``."""
    import zipfile

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    out_dir = tempfile.mkdtemp(prefix="gearwatch-pkg-")
    archive = os.path.join(out_dir, "gearwatch.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _dirs, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.join("gearwatch", os.path.relpath(full, package_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(app)


def read_if_exists(spark: SparkSession, path: str, schema: str | None = None):
    """The Parquet table at ``path``, or None when nothing readable is there.

    Works on any file system Spark can read, unlike local file checks."""
    from pyspark.errors import AnalysisException

    reader = spark.read.schema(schema) if schema else spark.read
    try:
        df = reader.parquet(path)
        if schema is None:
            df.schema
        return df
    except AnalysisException:
        return None
