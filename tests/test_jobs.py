"""Stage jobs on the landed tables: results, reconciliation and restarts."""

import datetime as dt
import json
from dataclasses import replace
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import functions as F

from tierlake.operators.aggregates import LOCATION, with_location_keys
from tierlake.plans import directory_reports, feed_reports, history, jobs, layer_reports
from tierlake.plans.jobs import LakeConfig, publish_gold, publish_silver, reconcile
from tierlake.sources import storage, tables

T = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)


def test_bronze_records_equal_kept_elements(spark, sf001, tmp_area):
    got = feed_reports.bronze_records(spark, sf001, tmp_area + "/bronze")
    spark_rows = sorted((r.run_id, r.page, r.pos, json.dumps(json.loads(r.record), sort_keys=True)) for r in got.collect())
    kept = {(r.run_id, r.page) for r in feed_reports.kept_page_counts(spark, sf001).collect()}
    con = duckdb.connect()
    pages = con.execute(
        f"SELECT DISTINCT ON (response_id) run_id, page, attempt, fetched_at, response_id, body "
        f"FROM read_parquet('{sf001}/feed_pages.parquet')"
    ).fetchall()
    best = {}
    for run_id, page, attempt, fetched_at, rid, body in pages:
        key = (run_id, page)
        if key in kept and (key not in best or (attempt, fetched_at, rid) > best[key][0]):
            best[key] = ((attempt, fetched_at, rid), body)
    want = sorted(
        (run_id, page, pos, json.dumps(el, sort_keys=True))
        for (run_id, page), (_, body) in best.items()
        for pos, el in enumerate(json.loads(body))
    )
    assert spark_rows == want
    lines = spark.read.text(tmp_area + "/bronze").count()
    assert lines == len(want)


def test_gold_tables_reconcile(spark, sf001, tmp_area):
    source = with_location_keys(tables.snapshots(spark, sf001).select("snapshot_date", "brewery_type", *LOCATION))
    config = LakeConfig(root=tmp_area)
    out = publish_gold(spark, source, config, T, extra_keys=["snapshot_date"])
    check = reconcile(source, out, "brewery_count", ["snapshot_date"])
    assert check.where(~F.col("matches")).count() == 0
    assert check.count() == 3 * source.select("snapshot_date").distinct().count()
    for name in config.gold_tables:
        assert {r[0] for r in out[name].select("created_at").distinct().collect()} == {T.replace(tzinfo=None)} or \
            out[name].select("created_at").distinct().count() == 1
        assert spark.read.parquet(config.gold(name)).inputFiles().__len__() == 1


def test_medallion_refresh_counts_bronze_records(spark, sf001, tmp_area):
    gold = layer_reports.medallion_refresh(spark, sf001, T, tmp_area + "/lake")
    per_run = {r.run_id: r.n for r in gold.groupBy("run_id").agg(F.sum("brewery_count").alias("n")).collect()}
    kept = feed_reports.kept_page_counts(spark, sf001).groupBy("run_id").agg(F.sum("record_count").alias("n"))
    assert per_run == {r.run_id: r.n for r in kept.collect()}


def test_silver_refine_keeps_corrupt_files(spark, sf001, tmp_area):
    silver = layer_reports.silver_refine(spark, sf001, T, tmp_area + "/silver")
    counts = {r.file_id: (r.parsed_rows, r.is_corrupt) for r in layer_reports.document_corruption(spark, sf001, tmp_area + "/q").collect()}
    assert silver.count() == sum(n for n, _ in counts.values())
    corrupt = {r.file_id for r in silver.where(F.col("corrupt_record").isNotNull()).collect()}
    assert corrupt == {f for f, (_, bad) in counts.items() if bad}
    assert silver.select("processed_at").distinct().count() == 1


def test_incremental_refresh_restarts_without_doubling(spark, sf001, tmp_area):
    cols = ["record_id", "snapshot_date", "brewery_id", "brewery_type", *LOCATION]
    source = tables.snapshots(spark, sf001).select(*cols)
    path = tmp_area + "/silver"
    for steps in (1, 1, None):
        out = history.refine_by_date(spark, source, path, T, dates_per_step=5, stop_after_steps=steps)
    out = history.refine_by_date(spark, source, path, T, redo=[dt.date(2026, 1, 5)])
    assert out.count() == source.count()
    assert out.select("record_id").distinct().count() == source.count()
    want = with_location_keys(source)
    assert out.select(*cols).exceptAll(want).count() == 0


def test_current_merge_equals_latest_snapshot(spark, sf001, tmp_area):
    got = layer_reports.current_merge(spark, sf001, tmp_area + "/current")
    con = duckdb.connect()
    want = con.execute(f"""
        WITH s AS (SELECT * FROM read_parquet('{sf001}/brewery_snapshots.parquet')),
        f AS (SELECT brewery_id, min(snapshot_date) AS first_seen FROM s GROUP BY ALL),
        c AS (SELECT * FROM s WHERE snapshot_date = (SELECT max(snapshot_date) FROM s)
              QUALIFY row_number() OVER (PARTITION BY brewery_id ORDER BY landed_at DESC, record_id DESC) = 1)
        SELECT c.brewery_id, c.record_id, c.name, c.brewery_type, c.city, c.state, c.country, c.phone, c.website_url, f.first_seen
        FROM c JOIN f USING (brewery_id)""").fetchall()
    assert sorted(tuple(r) for r in got.collect()) == sorted(want)


def test_layer_readback_counts(spark, sf001):
    counts = {r.layer: r.row_count for r in layer_reports.layer_counts(spark, sf001, T).collect()}
    assert counts["bronze"] == counts["silver"]
    assert counts["gold_by_type_location"] >= counts["gold_by_location"]


SLUG = "nullif(regexp_replace(lower(replace(trim({c}, ' '), 'İ', 'i' || chr(775))), '[^a-z0-9]+', '_', 'g'), '')"


def _gold_counts(root, keys):
    con = duckdb.connect()
    cols = ", ".join(keys)
    sel = ", ".join(SLUG.format(c=k) if k in LOCATION else k for k in keys)
    return con.execute(
        f"SELECT {cols}, count(*) FROM (SELECT {sel.replace(', ', ', ')} FROM read_parquet('{root}/brewery_snapshots.parquet')) t({cols}) GROUP BY ALL"
    ).fetchall()


def test_gold_publish_matches_counts(spark, sf001, tmp_area):
    got = layer_reports.gold_publish(spark, sf001, T, tmp_area + "/lake")
    rows = got.collect()
    assert len({r.created_at for r in rows}) == 1
    want = _gold_counts(sf001, ["snapshot_date", "brewery_type", "country", "state", "city"])
    assert sorted((tuple(r)[:-1] for r in rows), key=repr) == sorted(want, key=repr)


def test_layer_readback_equals_table_sizes(spark, sf001):
    counts = {r.layer: r.row_count for r in layer_reports.layer_counts(spark, sf001, T).collect()}
    n_silver = layer_reports.document_scan(spark, sf001).count()
    assert counts["bronze"] == counts["silver"] == n_silver
    assert counts["gold_by_type_location"] == len(_gold_counts(sf001, ["snapshot_date", "brewery_type", "country", "state", "city"]))
    assert counts["gold_by_location"] == len(_gold_counts(sf001, ["snapshot_date", "country", "state", "city"]))
    assert counts["gold_by_type"] == len(_gold_counts(sf001, ["snapshot_date", "brewery_type"]))


def test_history_merge_is_independent_of_steps(spark, sf001, tmp_area):
    from tierlake.operators import snapshots as snap

    df = tables.snapshots(spark, sf001).select("brewery_id", "snapshot_date", "landed_at", "record_id", *snap.TRACKED)
    cols = ["brewery_id", "version", "valid_from", "valid_to", "is_current", *snap.TRACKED]
    want = sorted(map(tuple, snap.version_history(df).select(*cols).collect()), key=repr)
    for per_step, stops in ((3, (1, 2, None)), (26, (None,))):
        path = f"{tmp_area}/h{per_step}"
        for stop in stops:
            out = history.merge_history(spark, df, path, snap.TRACKED, dates_per_step=per_step, stop_after_steps=stop)
        assert sorted(map(tuple, out.select(*cols).collect()), key=repr) == want


def test_rerun_with_same_run_time_gives_same_rows(spark, sf001, tmp_area):
    a = layer_reports.gold_publish(spark, sf001, T, tmp_area + "/a").collect()
    b = layer_reports.gold_publish(spark, sf001, T, tmp_area + "/b").collect()
    assert sorted(map(tuple, a), key=repr) == sorted(map(tuple, b), key=repr)


def test_redone_date_drops_locations_that_left_it(spark, sf001, tmp_area):
    cols = ["record_id", "snapshot_date", "brewery_id", "brewery_type", *LOCATION]
    source = tables.snapshots(spark, sf001).select(*cols)
    day = source.agg(F.min("snapshot_date")).first()[0]
    # A first refine sees the date's rows under a made-up country.
    moved = source.withColumn("country", F.when(F.col("snapshot_date") == day, F.lit("Elsewhere")).otherwise(F.col("country")))
    path = tmp_area + "/silver"
    history.refine_by_date(spark, moved, path, T)
    out = history.refine_by_date(spark, source, path, T, redo=[day])
    assert out.where(F.col("country") == "elsewhere").count() == 0
    assert out.count() == source.count()
    assert out.select(*cols).exceptAll(with_location_keys(source)).count() == 0


def test_later_history_steps_leave_closed_versions_in_place(spark, tmp_area):
    dates = [dt.date(2026, 1, 5) + dt.timedelta(weeks=i) for i in range(3)]
    names = [("a", "x", "y", "y"), ("b", "z", "z", "z")]
    rows = [(n[0], d, dt.datetime(2026, 2, 1), i * 10 + j, n[i + 1]) for i, d in enumerate(dates) for j, n in enumerate(names)]
    df = spark.createDataFrame(rows, "brewery_id string, snapshot_date date, landed_at timestamp, record_id long, name string")
    found = history.merge_history(spark, df, tmp_area, ["name"], dates_per_step=2, stop_after_steps=1)
    closed = {f for f in found.where("valid_to is not null").inputFiles() if "open=0" in f}
    found = history.merge_history(spark, df, tmp_area, ["name"], dates_per_step=2)
    assert closed and closed <= set(found.inputFiles())
    assert {(r.brewery_id, r.version, r.name, r.valid_from, r.valid_to) for r in found.collect()} == {
        ("a", 1, "x", dates[0], dates[1]), ("a", 2, "y", dates[1], None), ("b", 1, "z", dates[0], None),
    }


def test_stamps_hold_the_run_time(spark, sf0001):
    for report, column in ((directory_reports.processed_stamp, "processed_at"), (directory_reports.created_stamp, "created_at")):
        got = report(spark, sf0001, T)
        assert got.where(F.col(column) == F.lit(T)).count() == got.count() > 0


def test_gold_tables_stay_if_the_counts_are_wrong(spark, tmp_area, monkeypatch):
    config = LakeConfig(tmp_area)
    fields = ", ".join(f"{c} string" for c in (config.type_col, *config.location_cols))
    source = spark.createDataFrame([("micro",) + ("a",) * len(config.location_cols)] * 3, fields)
    publish_gold(spark, source, config, T)
    count = jobs.count_tables
    monkeypatch.setattr(jobs, "count_tables", lambda df, *a: count(df.limit(2), *a))
    with pytest.raises(jobs.ReconciliationError):
        publish_gold(spark, source, config, T)
    assert spark.read.parquet(config.gold("by_type")).first()[config.count_col] == 3


def test_gold_is_published_past_damaged_silver_files(spark, tmp_area):
    rows = [("micro", "x", "a", "p"), ("micro", "x", "a", "q"), ("nano", "x", "b", "r"), ("nano", "x", "c", "r")]
    silver = spark.createDataFrame(rows, "brewery_type string, country string, state string, city string")
    config = LakeConfig(root=tmp_area)
    storage.write_partitioned(silver, config.silver, list(config.location_cols))
    # Files are damaged on purpose, one place at a time, so each is tried as the first.
    left = {"p": 1, "q": 1, "r": 2}
    for city in ("p", "q"):
        for file in Path(config.silver).glob(f"*/*/city={city}/*.parquet"):
            file.write_bytes(b"no table")
        del left[city]
        got = publish_silver(spark, config)["by_location"].groupBy("city").agg(F.sum("brewery_count")).collect()
        assert dict(map(tuple, got)) == left
    with pytest.raises(Exception, match="FAILED_READ_FILE|CANNOT_READ|not a Parquet|Checksum"):
        publish_silver(spark, replace(config, skip_unreadable=False))
