"""The directory put together from feeds, on small feeds made up for the test."""

import datetime as dt
import json
import re

import pytest

from tierlake.operators import directory


@pytest.fixture()
def feeds(spark):
    def page(*ids, **fields):
        return json.dumps([{"id": i, **fields} for i in ids])

    def day(n):
        return dt.date(2026, 1, n)

    start = dt.datetime(2026, 1, 9, tzinfo=dt.timezone.utc)
    runs = [(1, "north", day(1)), (2, "north", day(4)), (3, "north", day(5)), (4, "south", day(2)), (5, "east", day(3))]
    bodies = {
        1: [page("a", "b", brewery_type="micro", latitude="1.5"), "[]"],
        2: [page("a", brewery_type="bar", latitude=2), page("a", "c", brewery_type="late"), "{}"],
        # Cut off by an error reply, so run 2 stays.
        3: [page("x"), None],
        # A newer run also has brewery a.
        4: [page("a", "d", brewery_type="micro", latitude="north"), "null"],
        # An empty feed is no complete one.
        5: ["[]"],
    }
    pages = [
        (run * 10 + n, run, 1, n + 1, 200 if body else 429, start, body or '{"error": "limit"}')
        for run, replies in bodies.items()
        for n, body in enumerate(replies)
    ]
    return (
        spark.createDataFrame(pages, "response_id long, run_id long, attempt int, page int, status int, fetched_at timestamp, body string"),
        spark.createDataFrame([(*r, start) for r in runs], "run_id long, feed string, logical_date date, started_at timestamp"),
    )


def test_latest_complete_runs_make_the_directory(feeds):
    got = directory.latest_directory(*feeds).select("brewery_id", "run_id", "brewery_type", "latitude").collect()
    assert sorted(map(tuple, got)) == [("a", 2, "bar", 2.0), ("c", 2, "late", None), ("d", 4, "micro", None)]


def test_days_without_a_fetch_keep_the_counts_before(feeds):
    rows = directory.daily_counts(*feeds).select("day", "brewery_type", "brewery_count").collect()
    got = sorted((r[0].day, r[1], r[2]) for r in rows)
    assert got == [(1, "micro", 2), (2, "micro", 3), (3, "micro", 3), (4, "bar", 1), (4, "late", 1), (4, "micro", 1)]


def test_no_complete_run_gives_no_rows(spark, feeds):
    pages, runs = feeds
    broken = pages.where("run_id in (3, 5)")
    assert directory.latest_directory(broken, runs).count() == 0
    assert directory.daily_counts(broken, runs).count() == 0


def test_a_record_shown_again_after_a_newer_one_is_gone(spark, feeds):
    pages, runs = feeds
    day, start = (lambda n: dt.date(2026, 1, n)), dt.datetime(2026, 1, 9, tzinfo=dt.timezone.utc)
    runs = spark.createDataFrame([(1, "north", day(1), start), (2, "south", day(3), start), (3, "south", day(5), start)], runs.schema)
    bodies = {1: '[{"id": "a", "brewery_type": "micro"}]', 2: '[{"id": "a", "brewery_type": "bar"}]', 3: '[{"id": "b", "brewery_type": "new"}]'}
    rows = [(run * 10 + n, run, 1, n + 1, 200, start, body) for run, kept in bodies.items() for n, body in enumerate((kept, "[]"))]
    counts = directory.daily_counts(spark.createDataFrame(rows, pages.schema), runs)
    got = sorted((r.day.day, r.brewery_type, r.brewery_count) for r in counts.collect())
    assert got == [(1, "micro", 1), (2, "micro", 1), (3, "bar", 1), (4, "bar", 1), (5, "micro", 1), (5, "new", 1)]
    # Records are not shuffled once for every day that shows them.
    assert not re.search(r"hashpartitioning\(day#\d+, brewery_id", counts._jdf.queryExecution().executedPlan().toString())
