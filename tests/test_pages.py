"""The bronze rule on small feeds built here, including dirty replies."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tierlake.operators.pages import FeedCut

SCHEMA = "response_id bigint, run_id bigint, attempt int, page int, status int, fetched_at timestamp, body string"
T0 = dt.datetime(2026, 1, 5, tzinfo=dt.timezone.utc)


def records(n, start=0):
    return json.dumps([{"id": f"b{start + i}", "name": f"Brewery {start + i}", "city": None} for i in range(n)])


def feed(spark, pages, run_id=1):
    """pages: list of (status, body) for pages 1.. of one attempt, or
    (attempt, page, status, body) tuples."""
    rows = []
    for i, p in enumerate(pages):
        attempt, page, status, body = p if len(p) == 4 else (1, i + 1, *p)
        rows.append((run_id * 1000 + i, run_id, attempt, page, status, T0 + dt.timedelta(seconds=i), body))
    return spark.createDataFrame(rows, SCHEMA)


def outcome(spark, pages):
    cut = FeedCut(feed(spark, pages))
    run = cut.runs.first()
    return run.outcome, cut.records().count()


@pytest.mark.parametrize(
    "pages, want",
    [
        ([(200, records(50)), (200, records(50, 50)), (200, records(7, 100)), (200, "[]")], ("complete", 107)),
        ([(200, records(50)), (200, records(7, 50)), (200, records(50, 57)), (200, "[]")], ("complete", 107)),
        ([(200, records(50)), (200, "[]"), (200, records(50, 50))], ("complete", 50)),
        ([(200, records(50)), (200, "[]"), (500, "<html>error</html>")], ("complete", 50)),
        ([(200, records(50)), (200, records(50, 50)), (429, '{"error": "slow down"}'), (200, records(50, 100))],
         ("truncated", 100)),
        ([(200, records(50)), (502, "<html><body>Bad Gateway</body></html>")], ("failed", 0)),
        ([(200, "[]")], ("complete", 0)),
        ([(200, records(3)), (200, "{}")], ("complete", 3)),
        ([(200, records(3)), (200, "null")], ("complete", 3)),
        ([(200, records(3)), (200, '{"data": []}')], ("failed", 0)),
        ([(200, records(3)), (None, None)], ("failed", 0)),
        ([(200, records(3)), (200, '[{"id": "x"')], ("failed", 0)),
        ([(200, records(3)), (1, 3, 200, "[]")], ("failed", 0)),
        ([(200, records(3))], ("failed", 0)),
        ([(1, 1, 200, records(3)), (1, 2, 500, "[]"), (2, 2, 200, records(2, 3)), (2, 3, 200, "[]")], ("complete", 5)),
        ([(200, records(3)), (200, ' [ ] ')], ("complete", 3)),
    ],
)
def test_cut(spark, pages, want):
    assert outcome(spark, pages) == want


def test_record_served_twice_is_kept_and_ordered(spark):
    body1 = json.dumps([{"id": "a", "n": None}, {"id": "b"}])
    body2 = json.dumps([{"id": "b"}, {"x": 1}, 7])
    cut = FeedCut(feed(spark, [(200, body1), (200, body2), (200, "[]")]))
    rows = [(r.page, r.pos, r.brewery_id, json.loads(r.record)) for r in cut.records().orderBy("page", "pos").collect()]
    assert rows == [
        (1, 0, "a", {"id": "a", "n": None}),
        (1, 1, "b", {"id": "b"}),
        (2, 0, "b", {"id": "b"}),
        (2, 1, None, {"x": 1}),
        (2, 2, None, 7),
    ]
    counts = sorted(tuple(r) for r in cut.page_counts().collect())
    assert counts == [(1, 1, 2), (1, 2, 3)]


def test_repeated_landing_counts_once(spark):
    df = feed(spark, [(200, records(2)), (200, "[]")])
    cut = FeedCut(df.unionByName(df))
    assert cut.records().count() == 2


def test_ingest_can_refuse_truncated_feeds(spark, tmp_area):
    from tierlake.plans.jobs import TruncatedFeedError, ingest_bronze

    pages = feed(spark, [(200, records(2)), (429, '{"error": "slow down"}')])
    with pytest.raises(TruncatedFeedError):
        ingest_bronze(pages, tmp_area + "/b", on_truncated="raise")
    assert ingest_bronze(pages, tmp_area + "/b").records.count() == 2


from hypothesis import given, settings
from hypothesis import strategies as st


@settings(max_examples=8, deadline=None)
@given(
    st.integers(min_value=0, max_value=40),
    st.lists(st.integers(min_value=1, max_value=9), min_size=1, max_size=12),
)
def test_records_do_not_depend_on_page_size(spark, n, sizes):
    # Records made up for the test, cut into pages of the drawn sizes.
    items = [{"id": f"b{i}", "v": i % 3 or None} for i in range(n)]
    pages, at = [], 0
    for size in sizes * (n + 1):
        if at >= n:
            break
        pages.append((200, json.dumps(items[at : at + size])))
        at += size
    pages.append((200, "[]"))
    cut = FeedCut(feed(spark, pages))
    got = [json.loads(r.record) for r in cut.records().orderBy("page", "pos").collect()]
    assert got == items


def test_a_restarted_run_without_records_drops_its_old_ones(spark, tmp_area):
    import datetime as dt

    from tierlake.plans.jobs import ingest_bronze, read_bronze

    at = dt.datetime(2026, 1, 1)
    schema = "response_id long, run_id long, attempt int, page int, status int, body string, fetched_at timestamp"
    first = [(1, 5, 1, 1, 200, '[{"id":"a"}]', at), (2, 5, 1, 2, 200, "[]", at), (3, 6, 1, 1, 200, '[{"id":"b"}]', at), (4, 6, 1, 2, 200, "[]", at)]
    ingest_bronze(spark.createDataFrame(first, schema), tmp_area + "/b")
    ingest_bronze(spark.createDataFrame([*first[:2], (5, 5, 2, 1, 429, "{}", at)], schema), tmp_area + "/b")
    assert [(r.run_id, r.record) for r in read_bronze(spark, tmp_area + "/b").collect()] == [(6, '{"id":"b"}')]


def test_an_ingest_is_one_folder_and_leaves_other_runs_alone(spark, tmp_area):
    from pathlib import Path

    from tierlake.plans.jobs import ingest_bronze, read_bronze

    # Records made up for the test.
    first = feed(spark, [(200, '[{"id": "a,b", "record": null}, "x, y"]'), (200, "[]")])
    others = first.withColumns({"run_id": F.col("run_id") + 1, "response_id": F.col("response_id") + 1000})
    ingest_bronze(first.unionByName(others), tmp_area + "/b")
    before = {p: p.stat().st_mtime_ns for p in Path(tmp_area, "b").rglob("part-*")}
    ingest_bronze(feed(spark, [(200, '[{"id": "c"}]'), (200, "[]")]), tmp_area + "/b")
    assert len(list(Path(tmp_area, "b").glob("*=*"))) == 2
    assert before == {p: p.stat().st_mtime_ns for p in before}
    got = sorted((r.run_id, json.loads(r.record)) for r in read_bronze(spark, tmp_area + "/b").where("record like '{%'").collect())
    assert got == [(1, {"id": "c"}), (2, {"id": "a,b", "record": None})]
