"""Merging the small files that repeated appends leave in a partitioned table.

The rows of partitions with files to merge are first written to the work
folder and counted. Only then do they replace these partitions. A journal
beside the table tells a restart that a replacement was begun, so it is done
again from the written rows; replacing a partition twice gives the same rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierlake.sources.storage import read_partitioned
from tierlake.sources.workspace import new_area, shared_root

TARGET_BYTES = 128 * 1024 * 1024


class LostRowsError(RuntimeError):
    """The merged rows of a partition do not match those it holds."""


def _journal(path: str) -> str:
    return f"{path.rstrip('/')}_compactions"


def partition_files(table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per partition of a table read from files: record_count, data_files and bytes."""
    files = table.groupBy(*keys, F.col("_metadata.file_path").alias("file")).agg(
        F.count(F.lit(1)).alias("rows"), F.max("_metadata.file_size").alias("size")
    )
    return files.groupBy(*keys).agg(
        F.sum("rows").alias("record_count"), F.count(F.lit(1)).alias("data_files"), F.sum("size").alias("bytes")
    )


def _on_keys(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str) -> DataFrame:
    """Join on the keys, null equal to null; the right side's keys are dropped."""
    other = right.withColumnsRenamed({k: f"_{k}" for k in keys})
    joined = left.join(other, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys], how)
    return joined.drop(*[f"_{k}" for k in keys])


def _replace(spark: SparkSession, staged: str, path: str, keys: Sequence[str]) -> None:
    """Replace the partitions whose rows are staged, each by the files it should have."""
    types = {f.name: f.dataType for f in spark.read.parquet(staged).schema.fields}
    rows = spark.read.parquet(staged)
    large = rows.where("_files > 1")
    parts = large.groupBy(*keys).agg(F.max("_files").alias("_n"))
    number = parts.agg(F.sum("_n")).first()[0]
    # A partition that should have one file is never split over tasks.
    laid_out = rows.where("_files = 1").repartition(*keys)
    if number:
        # Each piece has a task of its own. The window holds a row per large partition.
        first = F.sum("_n").over(Window.orderBy(*keys)) - F.col("_n")
        placed = _on_keys(large, F.broadcast(parts.select(*keys, first.alias("_first"))), keys, "inner")
        laid_out = laid_out.unionByName(placed.repartitionById(number, (F.col("_first") + F.col("_piece")).cast("int")).drop("_first"))
    writer = laid_out.select(*[c for c in types if c not in ("_files", "_piece")]).write.mode("overwrite")
    writer.option("partitionOverwriteMode", "dynamic").partitionBy(*keys).parquet(path)


def _note(spark: SparkSession, path: str, staged: str, step: str) -> None:
    spark.createDataFrame([(staged, step)], "staged string, step string").coalesce(1).write.mode("append").parquet(_journal(path))


def finish_compaction(spark: SparkSession, path: str, keys: Sequence[str]) -> None:
    """Do again the replacements that were begun and not finished."""
    _note(spark, path, "", "done")
    steps = spark.read.parquet(_journal(path)).groupBy("staged").agg(F.bool_or(F.col("step") == "done").alias("done"))
    for row in steps.where("not done").collect():
        _replace(spark, row.staged, path, keys)
        _note(spark, path, row.staged, "done")


def compact_partitions(
    spark: SparkSession,
    path: str,
    keys: Sequence[str],
    target_bytes: int = TARGET_BYTES,
    key_types: dict[str, str] | None = None,
) -> DataFrame:
    """Merge the files of each partition into one, or into several of about
    target_bytes where it is larger. Partitions without files to merge are not
    touched, so a second run changes nothing. Returns the table.

    Raises LostRowsError, before anything is replaced, if the merged rows do
    not match. Nothing else may write to the table meanwhile, nor between a
    stop and the next run, which finishes what was begun.
    """
    shared_root(spark)
    finish_compaction(spark, path, keys)
    table = read_partitioned(spark, path, keys, key_types)
    wanted = F.greatest(F.ceil(F.col("bytes") / target_bytes), F.lit(1)).cast("int")
    sizes = partition_files(table, keys).withColumn("_files", wanted)
    merged = sizes.where(F.col("data_files") > F.col("_files")).checkpoint()
    if merged.isEmpty():
        return table
    staged = new_area(spark, "compaction")
    place = F.xxhash64("_metadata.file_path", "_metadata.row_index")
    rows = table.select("*", place.alias("_place"))
    # Broadcast, since there is one row per partition; else Spark would gather
    # the table's rows in the few tasks that hold these.
    wanted = F.broadcast(merged.select(*keys, "_files"))
    picked = _on_keys(rows, wanted, keys, "inner").withColumn("_piece", F.pmod("_place", "_files"))
    picked.drop("_place").write.parquet(staged)
    counted = spark.read.parquet(staged).groupBy(*keys).agg(F.count(F.lit(1)).alias("found"))
    if not _on_keys(merged, counted, keys, "left").where(~F.col("found").eqNullSafe(F.col("record_count"))).isEmpty():
        raise LostRowsError(f"merged rows do not match those of {path}")
    _note(spark, path, staged, "staged")
    _replace(spark, staged, path, keys)
    _note(spark, path, staged, "done")
    return read_partitioned(spark, path, keys, key_types)
