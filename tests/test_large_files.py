"""Merging small files and reading one large JSON array. All records are made
up for the tests."""

import json

import pytest
from pyspark.sql import functions as F

from tierlake.sources import compaction, storage
from tierlake.sources.json_array import read_array

ELEMENTS = [
    {"id": "a,b", "n": 'x\\" ] , [ "'}, {"id": None, "deep": [{"k": [1, 2, {"z": "}"}]}, []]}, [], {}, [1, [2, 3]], "a, \\", 1.5, None,
    {"id": "é ", "t": "\\\\"}, {"id": "a,b", "n": 'x\\" ] , [ "'}, "", {"": ","}, True,
]


@pytest.mark.parametrize("indent", [None, 2])
def test_array_cut_anywhere_gives_the_same_elements(spark, tmp_path, indent):
    text = json.dumps(ELEMENTS, indent=indent)
    path = tmp_path / "array.json"
    path.write_text(text)
    conf = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        spark.conf.set("spark.sql.files.openCostInBytes", "1")
        for size in (7, 31, len(text) // 2, 10_000):
            spark.conf.set("spark.sql.files.maxPartitionBytes", str(size))
            got = read_array(spark, str(path)).orderBy("pos").collect()
            assert [(r.pos, json.loads(r.record)) for r in got] == list(enumerate(ELEMENTS))
    finally:
        for k, v in conf.items():
            spark.conf.set(k, v)


def test_empty_array_has_no_elements(spark, tmp_path):
    (tmp_path / "empty.json").write_text(" [ ]\n")
    assert read_array(spark, str(tmp_path / "empty.json")).count() == 0


def test_only_two_passes_over_the_file(spark, tmp_path):
    (tmp_path / "array.json").write_text(json.dumps(ELEMENTS))
    plan = read_array(spark, str(tmp_path / "array.json"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan text") == 2


KEYS = ["country", "city"]


def _appended(spark, path):
    rows = spark.range(3000).select(
        F.when(F.col("id") % 5 > 0, F.concat(F.lit("00"), (F.col("id") % 5).cast("string"))).alias("country"),
        F.when(F.col("id") % 2 > 0, "x").alias("city"), "id", F.sha2(F.col("id").cast("string"), 256).alias("text"),
    )
    rows = rows.unionByName(rows.where("id % 100 = 7"))
    for part in range(3):
        rows.where(f"id % 3 = {part}").coalesce(1).write.mode("append").partitionBy(*KEYS).parquet(path)
    rows.where("id < 0").write.mode("append").partitionBy(*KEYS).parquet(path)
    return sorted(map(str, rows.collect()))


def _rows(spark, path):
    return sorted(map(str, storage.read_partitioned(spark, path, KEYS).select(*KEYS, "id", "text").collect()))


def _files(spark, path):
    return {r.data_files for r in compaction.partition_files(storage.read_partitioned(spark, path, KEYS), KEYS).collect()}


def test_small_files_are_merged_once(spark, tmp_path):
    path = str(tmp_path / "table")
    want = _appended(spark, path)
    assert _files(spark, path) == {3}
    compaction.compact_partitions(spark, path, KEYS)
    assert _rows(spark, path) == want and _files(spark, path) == {1}
    before = sorted(p.name for p in tmp_path.rglob("*.parquet") if "table/" in str(p))
    compaction.compact_partitions(spark, path, KEYS)
    assert sorted(p.name for p in tmp_path.rglob("*.parquet") if "table/" in str(p)) == before


def test_large_partitions_keep_several_files(spark, tmp_path):
    path = str(tmp_path / "table")
    want = _appended(spark, path)
    compaction.compact_partitions(spark, path, KEYS, target_bytes=14_000)
    assert _rows(spark, path) == want and max(_files(spark, path)) == 2


def test_each_piece_of_a_large_partition_is_a_file(spark, tmp_path):
    path = str(tmp_path / "table")
    rows = spark.range(8000).select((F.col("id") % 2).cast("string").alias("country"), F.sha2(F.col("id").cast("string"), 256).alias("text"))
    rows.repartition(16).write.partitionBy("country").parquet(path)
    sizes = compaction.partition_files(storage.read_partitioned(spark, path, ["country"]), ["country"]).collect()
    target = max(r.bytes for r in sizes) // 7
    table = compaction.compact_partitions(spark, path, ["country"], target_bytes=target)
    got = {r.country: r.data_files for r in compaction.partition_files(table, ["country"]).collect()}
    assert got == {r.country: -(-r.bytes // target) for r in sizes}


@pytest.mark.parametrize("step", ["_replace", "staged", "done", "half"])
def test_stop_at_any_step_loses_nothing(spark, tmp_path, monkeypatch, step):
    path = str(tmp_path / "table")
    want = _appended(spark, path)
    note, replace = compaction._note, compaction._replace

    def stopping_note(spark, path, staged, done):
        if staged and done == step:
            raise KeyboardInterrupt
        note(spark, path, staged, done)

    def stopping_replace(spark, staged, path, keys):
        if step == "half":
            # Some partitions are gone and their new files not yet in place.
            for country in ("001", "002"):
                (tmp_path / "table" / f"country={country}").rename(tmp_path / country)
        if step in ("half", "_replace"):
            raise KeyboardInterrupt
        replace(spark, staged, path, keys)

    with monkeypatch.context() as patch:
        patch.setattr(compaction, "_note", stopping_note)
        patch.setattr(compaction, "_replace", stopping_replace)
        with pytest.raises(KeyboardInterrupt):
            compaction.compact_partitions(spark, path, KEYS)
    compaction.compact_partitions(spark, path, KEYS)
    assert _rows(spark, path) == want and _files(spark, path) == {1}
