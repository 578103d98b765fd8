"""Sketch estimates stay within their stated bounds."""

from pyspark.sql import functions as F

from tierlake.operators.aggregates import with_location_keys
from tierlake.operators.sketches import approx_distinct, approx_quantiles
from tierlake.plans import directory_reports, feed_reports
from tierlake.sources import tables


def test_distinct_cities_exact_when_small(spark, sf001):
    got = {r.country: r.approx_cities for r in directory_reports.approx_cities_per_country(spark, sf001).collect()}
    df = with_location_keys(tables.snapshots(spark, sf001).select("country", "city"), ["country", "city"])
    exact = {r.country: r[1] for r in df.groupBy("country").agg(F.countDistinct("city")).collect()}
    for k, n in exact.items():
        assert got[k] == n if n < 100 else abs(got[k] - n) <= 0.1 * n


def test_distinct_within_five_percent(spark):
    df = spark.range(200_000).select((F.col("id") % 50_000).cast("string").alias("v"), (F.col("id") % 3).alias("g"))
    for r in approx_distinct(df, ["g"], "v", "n").collect():
        assert abs(r.n - 50_000) <= 0.05 * 50_000


def test_weekly_breweries(spark, sf001):
    got = {r.snapshot_date: r.approx_breweries for r in directory_reports.approx_breweries_per_week(spark, sf001).collect()}
    exact = tables.snapshots(spark, sf001).groupBy("snapshot_date").agg(F.countDistinct("brewery_id")).collect()
    for d, n in exact:
        assert abs(got[d] - n) <= 0.05 * n


def test_page_size_quantile_ranks(spark, sf001):
    got = {r.quantile: r.value for r in feed_reports.page_size_quantiles(spark, sf001).collect()}
    values = sorted(r.record_count for r in feed_reports.kept_page_counts(spark, sf001).collect())
    n = len(values)
    for q, v in got.items():
        ranks = [i + 1 for i, x in enumerate(values) if x == v]
        assert any(abs(rk - q * n) <= 0.01 * n + 1 for rk in ranks)


def test_quantiles_of_a_known_column(spark):
    df = spark.range(1, 10_001).withColumnRenamed("id", "x")
    got = {r.quantile: r.value for r in approx_quantiles(df, "x").collect()}
    for q, v in got.items():
        assert abs(v - q * 10_000) <= 100
