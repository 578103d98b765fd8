"""Fetches of whole sets of feeds, answered from a table of prepared replies
(`feed_replay`) that stands in for the live feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tierlake.sources.feeds import fetch_feeds, replayed
from tierlake.sources.tables import load_table
from tierlake.sources.workspace import new_area


def fetched_pages(spark: SparkSession, root: str, wave: int = 64, land_path: str | None = None) -> DataFrame:
    """Every source's pages up to the first that gives no records, in one attempt."""
    replies = load_table(spark, root, "feed_replay")
    path = land_path or new_area(spark, "fetched")
    return fetch_feeds(spark, replayed(replies), replies, path, wave).pages.drop("attempt")


def resumed_fetches(
    spark: SparkSession, root: str, wave: int = 64, attempts: int = 4, land_path: str | None = None
) -> DataFrame:
    """Every source's pages, each broken fetch going on where it broke off."""
    replies = load_table(spark, root, "feed_replay")
    path = land_path or new_area(spark, "fetched")
    return fetch_feeds(spark, replayed(replies), replies, path, wave, attempts).pages
