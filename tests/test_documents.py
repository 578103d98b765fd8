"""Whole-document JSON parsing and schema inference, on documents built here."""

import json

import pytest

from tierlake.functions.json import json_kind


def docs(spark, contents):
    return spark.createDataFrame(list(enumerate(contents)), "file_id long, content string")


def test_only_whole_json_texts_are_valid(spark):
    cases = {
        '[{"id":"a"}]<html>': None, "[][]": None, "1,2": None, '{"a":1}}': None, '[{"id":"a"': None, "": None, "nul": None,
        "{'a':1}": None, "NaN": None, '"a","b"': None,
        '[{"id":"a","id":"b"}]': "array", " [] ": "array", '{"a":{}}': "object", "null": "null", '"x"': "string", "-1.5e3": "number",
        "true": "bool",
    }
    rows = spark.createDataFrame([(t,) for t in cases], "t string").select("t", json_kind("t").alias("kind"))
    assert {r.t: r.kind for r in rows.collect()} == cases


def _py_text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def _py_scan(file_id, content, fields):
    try:
        doc = json.loads(content)
    except ValueError:
        return [(file_id, *[None] * len(fields))], (1, True)
    items = doc if isinstance(doc, list) else [doc] if isinstance(doc, dict) else []
    rows = [(file_id, *[_py_text(it.get(f)) if isinstance(it, dict) else None for f in fields]) for it in items]
    return rows, (len(items), False)


def test_scan_and_corruption_match_python_json(spark, data_dir):
    from tierlake.plans import layer_reports

    for folder in ("sf0.01", "odd"):
        root = str(data_dir / folder)
        files = spark.read.parquet(root + "/bronze_files.parquet").select("file_id", "content").collect()
        want_rows, want_counts = [], {}
        for f in files:
            rows, counts = _py_scan(f.file_id, f.content, layer_reports.SCAN_FIELDS)
            want_rows += rows
            want_counts[f.file_id] = counts
        got = sorted(map(tuple, layer_reports.document_scan(spark, root).collect()), key=repr)
        assert got == sorted(want_rows, key=repr)
        counts = {r.file_id: (r.parsed_rows, r.is_corrupt) for r in layer_reports.document_corruption(spark, root).collect()}
        assert counts == want_counts


def test_silver_refine_matches_python(spark, data_dir, tmp_area):
    import datetime as dt
    import re

    from tierlake.plans import layer_reports

    def key(v):
        if not isinstance(v, str):
            v = None if v is None else _py_text(v)
        if v is None:
            return None
        s = re.sub("[^a-z0-9]+", "_", v.strip(" ").lower())
        return s or None

    t = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)
    for folder in ("sf0.01", "odd"):
        root = str(data_dir / folder)
        want = []
        for f in spark.read.parquet(root + "/bronze_files.parquet").collect():
            try:
                doc = json.loads(f.content)
            except ValueError:
                want.append((f.file_id, None, None, None, None, None, None, f.content))
                continue
            items = doc if isinstance(doc, list) else [doc]
            for it in items:
                g = it.get if isinstance(it, dict) else (lambda _k: None)
                want.append((
                    f.file_id, _py_text(g("id")), _py_text(g("name")), _py_text(g("brewery_type")),
                    key(g("country")), key(g("state")), key(g("city")), None,
                ))
        got = layer_reports.silver_refine(spark, root, t, f"{tmp_area}/{folder}")
        rows = got.collect()
        assert {r.processed_at for r in rows} == {t.astimezone().replace(tzinfo=None)} or len({r.processed_at for r in rows}) == 1
        assert sorted((tuple(r)[:-1] for r in rows), key=repr) == sorted(want, key=repr)


def test_silver_keeps_values_whatever_their_types(spark, tmp_area):
    import datetime as dt

    from tierlake.plans.jobs import refine_silver, refine_silver_files

    ts = dt.datetime(2026, 7, 1)
    cases = {
        "mixed": (['[{"id": 3}, {"id": 2.5}, {"id": 40.0}]'], [("2.5", None), ("3", None), ("40.0", None)]),
        "corrupt": (["junk"], [(None, "junk")]),
        "case": (['[{"id": "a", "City": "X", "city": "Y", "run_id": 7}]'], [("a", None)]),
    }
    for name, (contents, want) in cases.items():
        got = refine_silver(spark, docs(spark, contents), f"{tmp_area}/{name}", ts).select("id", "corrupt_record")
        assert sorted(map(tuple, got.collect()), key=repr) == sorted(want, key=repr)
    spark.createDataFrame([('[{"id": 1, "state": "New  York"}]',)], "v string").write.text(tmp_area + "/files")
    row = refine_silver_files(spark, tmp_area + "/files", tmp_area + "/from-files", run_ts=ts).first()
    assert (row.id, row.state, row.city, row.record) == ("1", "new_york", None, '{"id":1,"state":"New  York"}')
