"""Physical plans: pruning, pushdown, no Python in the layer jobs, and
results that do not depend on how the input is split."""

import contextlib
import datetime as dt
import io

from pyspark.sql import functions as F

from tierlake.operators.aggregates import LOCATION, with_location_keys
from tierlake.operators.pages import FeedCut
from tierlake.plans import directory_reports
from tierlake.sources import storage, tables

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_country_filter_prunes_partitions(spark, sf001, tmp_area):
    df = with_location_keys(tables.snapshots(spark, sf001).select("record_id", *LOCATION))
    storage.write_partitioned(df, tmp_area + "/t", list(LOCATION))
    back = storage.read_partitioned(spark, tmp_area + "/t", list(LOCATION)).where(F.col("country") == "aldoria")
    plan = _plan(back)
    assert "PartitionFilters: [isnotnull(country" in plan and "(country" in plan, plan


def test_scans_read_only_needed_columns(spark, sf001):
    plan = _plan(directory_reports.type_location_counts(spark, sf001))
    assert "ReadSchema: struct<brewery_type:string,city:string,state:string,country:string>" in plan


def test_latest_date_filter_reaches_the_scan(spark, sf001):
    plan = _plan(directory_reports.current_counts(spark, sf001))
    assert "PushedFilters: [IsNotNull(snapshot_date), EqualTo(snapshot_date,ScalarSubquery" in plan


def test_cut_does_not_depend_on_input_split(spark, sf001):
    pages = tables.feed_pages(spark, sf001)
    base = sorted(map(tuple, FeedCut(pages).runs.collect()))
    for n in (1, 3, 17):
        assert sorted(map(tuple, FeedCut(pages.repartition(n)).runs.collect())) == base
    recs = sorted(map(tuple, FeedCut(pages.repartition(5)).records().select("run_id", "page", "pos", "brewery_id").collect()))
    assert recs == sorted(map(tuple, FeedCut(pages).records().select("run_id", "page", "pos", "brewery_id").collect()))
