"""Fetching a replayed feed in parallel waves, then cutting it as bronze."""

import json

from pyspark.sql import functions as F

from tierlake.operators.pages import FeedCut
from tierlake.sources import paged


def write_feed(folder, pages):
    folder.mkdir()
    for n, (status, body) in enumerate(pages, start=1):
        if body is not None:
            (folder / f"{n}.json").write_text(body)
        if status != 200:
            (folder / f"{n}.status").write_text(str(status))


def test_fetch_replayed_feed(spark, tmp_path):
    # Records made up for the test; page 3 is short, page 5 ends the feed.
    pages = [
        (200, json.dumps([{"id": f"b{i}"} for i in range(p * 50, p * 50 + (7 if p == 2 else 50))]))
        for p in range(4)
    ] + [(200, "[]"), (500, "[]")]
    write_feed(tmp_path / "feed", pages)
    landed = paged.fetch_feed(spark, f"file://{tmp_path}/feed", str(tmp_path / "landed"), run_id=7, wave=2, parallelism=2)
    assert sorted(r.page for r in landed.collect()) == [1, 2, 3, 4, 5, 6]
    cut = FeedCut(landed)
    run = cut.runs.first()
    assert (run.outcome, run.end_page) == ("complete", 5)
    assert cut.records().count() == 157
    assert cut.records().where(F.col("brewery_id") == "b100").count() == 1


def test_error_reply_stops_and_truncates(spark, tmp_path):
    pages = [(200, json.dumps([{"id": "a"}])), (429, '{"error": "rate"}'), (200, json.dumps([{"id": "b"}]))]
    write_feed(tmp_path / "feed", pages)
    landed = paged.fetch_feed(spark, f"file://{tmp_path}/feed", str(tmp_path / "landed"), run_id=1, wave=1)
    assert landed.count() == 2
    run = FeedCut(landed).runs.first()
    assert (run.outcome, run.end_page) == ("truncated", 2)


def test_wave_partitions_bound_parallelism(spark, tmp_path):
    write_feed(tmp_path / "feed", [(200, "[]")] * 9)
    paged.register(spark)
    wave = paged.read_wave(spark, f"file://{tmp_path}/feed", 1, 9, parallelism=3)
    assert wave.rdd.getNumPartitions() == 3
    assert sorted(r.page for r in wave.collect()) == list(range(1, 10))
