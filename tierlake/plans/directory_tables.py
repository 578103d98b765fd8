"""Jobs that publish the directory as tables, each replaced whole and kept as
it was when a run brings no rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tierlake.operators import directory
from tierlake.sources import tables
from tierlake.sources.storage import replace_table
from tierlake.sources.workspace import new_area


def shard_directory(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """The directory as its feeds' latest complete fetches give it."""
    found = directory.latest_directory(tables.feed_pages(spark, root), tables.fetch_runs(spark, root))
    return replace_table(found, path or new_area(spark, "directory"))


def counts_by_day(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """How many breweries of each type each place had on every day."""
    found = directory.daily_counts(tables.feed_pages(spark, root), tables.fetch_runs(spark, root))
    return replace_table(found, path or new_area(spark, "daily_counts"))


def master_table(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """One clean row per brewery ever listed."""
    found = directory.master_records(tables.snapshots(spark, root), tables.brewery_types(spark, root))
    return replace_table(found, path or new_area(spark, "master"))
