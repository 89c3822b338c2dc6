"""Read the telemetry tables of one folder with fixed schemas; nothing is inferred."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from gearwatch import schemas


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of the folder, read as Parquet with its fixed schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(tables_dir, name))


def device_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "device_messages")


def alert_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "alert_messages")


def assets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "assets")


def sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "sites")


def organizations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "organizations")


def asset_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "asset_changes")


def planned_outages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "planned_outages")


def asset_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "asset_failures")
