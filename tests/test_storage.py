"""Layer storage: partition keys, overwrite modes, one-file tables, guards."""

import pytest
from pyspark.sql import functions as F

from tierlake.operators.checks import EmptyInputError, require_rows
from tierlake.sources import storage


def test_partition_keys_read_back_as_strings(spark, tmp_area):
    rows = [(1, ""), (2, None), (3, "_"), (4, "_x"), (5, "007"), (6, "7")]
    df = spark.createDataFrame(rows, "id int, k string").withColumn("k", F.when(F.col("k") != "", F.col("k")))
    storage.write_partitioned(df, tmp_area + "/t", ["k"])
    back = storage.read_partitioned(spark, tmp_area + "/t", ["k"])
    assert dict(back.dtypes)["k"] == "string"
    assert sorted((r.id, r.k) for r in back.collect()) == [
        (1, None), (2, None), (3, "_"), (4, "_x"), (5, "007"), (6, "7"),
    ]


def test_static_overwrite_drops_stale_partitions(spark, tmp_area):
    a = spark.createDataFrame([(1, "a"), (2, "b")], "id int, k string")
    b = spark.createDataFrame([(3, "b")], "id int, k string")
    storage.write_partitioned(a, tmp_area + "/t", ["k"])
    storage.write_partitioned(b, tmp_area + "/t", ["k"])
    assert [tuple(r) for r in storage.read_partitioned(spark, tmp_area + "/t", ["k"]).collect()] == [(3, "b")]


def test_dynamic_overwrite_keeps_other_partitions(spark, tmp_area):
    a = spark.createDataFrame([(1, "a"), (2, "b")], "id int, k string")
    b = spark.createDataFrame([(3, "b")], "id int, k string")
    storage.write_partitioned(a, tmp_area + "/t", ["k"])
    storage.write_partitioned(b, tmp_area + "/t", ["k"], mode="dynamic")
    got = sorted(tuple(r) for r in storage.read_partitioned(spark, tmp_area + "/t", ["k"]).collect())
    assert got == [(1, "a"), (3, "b")]


def test_single_file_table(spark, tmp_area):
    df = spark.range(1000).repartition(8).groupBy((F.col("id") % 7).alias("k")).count()
    storage.write_single_file(df, tmp_area + "/t")
    storage.write_single_file(df, tmp_area + "/t")
    assert storage.data_files(spark, tmp_area + "/t") == 1
    assert spark.read.parquet(tmp_area + "/t").count() == 7


def test_json_lines_keep_nulls_and_replace_per_partition(spark, tmp_area):
    df = spark.createDataFrame([(1, '{"a":null,"b":1}'), (2, '{"c":[]}')], "run_id bigint, record string")
    storage.write_json_lines(df, tmp_area + "/raw", "record", ["run_id"])
    storage.write_json_lines(df.where("run_id = 2"), tmp_area + "/raw", "record", ["run_id"])
    back = storage.read_json_lines(spark, tmp_area + "/raw", "record", {"run_id": "bigint"})
    assert sorted(tuple(r) for r in back.collect()) == [(1, '{"a":null,"b":1}'), (2, '{"c":[]}')]


def test_require_input_and_rows(spark, tmp_area):
    with pytest.raises(FileNotFoundError):
        storage.require_input(spark, tmp_area + "/nothing")
    with pytest.raises(EmptyInputError):
        require_rows(spark.range(0))
    assert require_rows(spark.range(1)).count() == 1


def test_corrupt_files_skipped(spark, tmp_area):
    df = spark.range(10)
    df.write.parquet(tmp_area + "/l")
    spark.createDataFrame([("junk",)], "v string").write.mode("append").text(tmp_area + "/l")
    with pytest.raises(Exception):
        storage.read_layer(spark, tmp_area + "/l", "parquet", schema=df.schema).count()
    assert storage.read_layer(spark, tmp_area + "/l", "parquet", True, df.schema).count() == 10


def test_layer_jobs_need_their_input(spark, tmp_area):
    from tierlake.plans import layer_reports

    with pytest.raises(FileNotFoundError):
        layer_reports.silver_refine(spark, tmp_area + "/no-such-root")
    with pytest.raises(FileNotFoundError):
        layer_reports.gold_publish(spark, tmp_area + "/no-such-root")


def test_table_is_replaced_whole_but_not_by_nothing(spark, tmp_area):
    path = f"{tmp_area}/table"
    assert storage.replace_table(spark.range(0), path).count() == 0
    assert storage.replace_table(spark.range(5), path).count() == 5
    assert storage.replace_table(spark.read.parquet(path).where("id > 2"), path).count() == 2
    assert storage.replace_table(spark.range(0), path).count() == 2
