"""Feed record reports against plain Python over the same responses."""

import json
from collections import Counter, defaultdict

from tierlake.plans import directory_reports, feed_reports


def kept_records(spark, root):
    """(run_id, page, pos, element) of kept pages, recomputed in Python from
    the Spark cut's kept pages and the landed bodies."""
    kept = {(r.run_id, r.page) for r in feed_reports.kept_page_counts(spark, root).collect()}
    best = {}
    rows = spark.read.parquet(f"{root}/feed_pages.parquet").collect()
    for r in rows:
        key = (r.run_id, r.page)
        rank = (r.attempt, r.fetched_at, r.response_id)
        if key in kept and (key not in best or rank > best[key][0]):
            best[key] = (rank, r.body)
    return [(k[0], k[1], pos, el) for k, (_, body) in best.items() for pos, el in enumerate(json.loads(body))]


def kind(v):
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "bool"
    if isinstance(v, (int, float)):
        return "number"
    if isinstance(v, str):
        return "string"
    return "nested"


def test_schema_drift(spark, sf001):
    recs = kept_records(spark, sf001)
    per_run = Counter(r[0] for r in recs)
    counts = defaultdict(Counter)
    for run_id, _, _, el in recs:
        if isinstance(el, dict):
            for k, v in el.items():
                counts[(run_id, k)][kind(v)] += 1
    want = {
        key: (c["string"], c["number"], c["bool"], c["null"], c["nested"], per_run[key[0]] - sum(c.values()))
        for key, c in counts.items()
    }
    got = {(r.run_id, r.field): tuple(r)[2:] for r in feed_reports.schema_drift(spark, sf001).collect()}
    assert got == want


def test_raw_lines_equal_records(spark, sf001, tmp_area):
    want = Counter((r[0], json.dumps(r[3], sort_keys=True)) for r in kept_records(spark, sf001))
    back = feed_reports.raw_lines_roundtrip(spark, sf001, tmp_area + "/raw")
    got = Counter((r.run_id, json.dumps(json.loads(r.record), sort_keys=True)) for r in back.collect())
    assert got == want


def test_resumed_runs_equal_one_fetch(spark, sf001, tmp_area):
    pages = spark.read.parquet(f"{sf001}/feed_pages.parquet")
    restarted = {r.run_id for r in pages.groupBy("run_id").agg({"attempt": "max"}).collect() if r[1] > 1}
    multi = {r.run_id for r in pages.select("run_id", "attempt").distinct().groupBy("run_id").count().collect() if r[1] > 1}
    got = feed_reports.resumed_runs(spark, sf001, tmp_area + "/bronze")
    want = [(r[0], r[1], r[2], json.dumps(r[3], sort_keys=True)) for r in kept_records(spark, sf001) if r[0] in multi]
    assert sorted((r.run_id, r.page, r.pos, json.dumps(json.loads(r.record), sort_keys=True)) for r in got.collect()) == sorted(want)
    assert multi <= restarted


def test_accent_folded_slugs(spark, sf001):
    import re
    import unicodedata

    def fold(v):
        d = "".join(ch for ch in unicodedata.normalize("NFKD", v) if unicodedata.category(ch) != "Mn")
        return re.sub("[^a-z0-9]+", "_", d.strip(" ").lower())

    got = {r.raw: r.folded_slug for r in directory_reports.accent_folded_slugs(spark, sf001).collect()}
    assert got == {raw: fold(raw) for raw in got}
    assert len(got) == len(directory_reports.slug_values(spark, sf001).collect())


def test_schema_listing(spark, sf001):
    rows = directory_reports.snapshot_schema(spark, sf001).collect()
    assert [r.position for r in rows] == list(range(1, 20))
    assert rows[0].column_name == "record_id" and rows[-1].column_name == "landed_at"
    assert {r.data_type for r in rows} == {"bigint", "date", "string", "double", "timestamp"}
    assert all(r.nullable for r in rows)


def test_bodies_of_runs_never_restarted_are_not_shuffled(spark, tmp_area, monkeypatch):
    # Responses made up for the test; only run 7 has a second attempt.
    pages = spark.range(4000).selectExpr(
        "id AS response_id", "id % 500 AS run_id", "if(id % 500 = 7 AND id > 2000, 2, 1) AS attempt", "int(id / 500) + 1 AS page",
        "200 AS status", "timestamp '2026-01-05 10:00:00' AS fetched_at", """concat('["', sha2(string(id), 512), '"]') AS body""",
    )
    pages.write.parquet(tmp_area + "/feed_pages.parquet")
    plans, ingest = [], feed_reports.ingest_bronze

    def watched(pages, path):
        plans.append(pages._jdf.queryExecution().executedPlan().toString())
        return ingest(pages, path)

    monkeypatch.setattr(feed_reports, "ingest_bronze", watched)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20000")
    try:
        feed_reports.resumed_runs(spark, tmp_area)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in plans[0] and "SortMergeJoin" not in plans[0]
