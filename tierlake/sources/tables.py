"""Named Parquet tables under one root folder.

A landed table `name` lives at `<root>/<name>.parquet` (a file or a folder
of part files). Reads are lazy, so Catalyst prunes columns and pushes
filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed table."""
    return spark.read.parquet(table_path(root, name))


def snapshots(spark: SparkSession, root: str) -> DataFrame:
    return load_table(spark, root, "brewery_snapshots")


def feed_pages(spark: SparkSession, root: str) -> DataFrame:
    return load_table(spark, root, "feed_pages")


def fetch_runs(spark: SparkSession, root: str) -> DataFrame:
    return load_table(spark, root, "fetch_runs")


def bronze_files(spark: SparkSession, root: str) -> DataFrame:
    return load_table(spark, root, "bronze_files")


def brewery_types(spark: SparkSession, root: str) -> DataFrame:
    return load_table(spark, root, "brewery_types")


def location_aliases(spark: SparkSession, root: str) -> DataFrame:
    return load_table(spark, root, "location_aliases")
