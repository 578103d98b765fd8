"""Layer storage: JSON Lines, location-partitioned Parquet and one-file tables.

Writers replace what they own: a whole table (static overwrite, so stale
partitions vanish) or only the partitions they write (dynamic overwrite,
for per-run and per-date refreshes). Readers take explicit types for
partition keys, so '007' is never re-read as the number 7.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierlake.sources.workspace import new_area


def require_input(spark: SparkSession, path: str, fmt: str = "parquet") -> None:
    """Raise FileNotFoundError when path does not exist, on any Hadoop file system."""
    try:
        spark.read.format(fmt).load(path).schema
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            raise FileNotFoundError(f"input layer not found: {path}") from e
        raise


def write_json_lines(df: DataFrame, path: str, text_col: str, partition_by: Sequence[str] = ()) -> None:
    """Write one text line per row (text_col holds the JSON), replacing the
    partitions written (or the whole folder when unpartitioned).

    Rows are rebalanced by the partition columns first, so each partition
    folder gets few files while AQE still splits one that holds many rows.
    """
    rows = df.select(*partition_by, F.col(text_col).alias("value"))
    if partition_by:
        rows = rows.hint("rebalance", *partition_by)
    w = rows.write.mode("overwrite")
    if partition_by:
        w = w.option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by)
    w.text(path)


def read_json_lines(
    spark: SparkSession, path: str, text_col: str = "record", partition_types: dict[str, str] | None = None
) -> DataFrame:
    """Read JSON Lines text back as rows: the partition columns and text_col."""
    partition_types = partition_types or {}
    ddl = ", ".join(["value string", *[f"{k} {t}" for k, t in partition_types.items()]])
    df = spark.read.schema(ddl).text(path)
    return df.select(*partition_types, F.col("value").alias(text_col))


# Types a partition key may be read back as.
_KEY_TYPES = {
    "string": T.StringType(),
    "date": T.DateType(),
    "bigint": T.LongType(),
    "int": T.IntegerType(),
}


def write_partitioned(
    df: DataFrame, path: str, keys: Sequence[str], mode: str = "static", rebalance: bool = True
) -> None:
    """Write Parquet with one folder per key combination.

    mode 'static' replaces the whole table; 'dynamic' replaces only the key
    folders written. Rows are first rebalanced by the keys, so each folder
    gets few files while AQE still splits a key that holds many rows.
    """
    if rebalance:
        df = df.hint("rebalance", *keys)
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", mode)
        .partitionBy(*keys)
        .parquet(path)
    )


def read_partitioned(
    spark: SparkSession,
    path: str,
    keys: Sequence[str],
    key_types: dict[str, str] | None = None,
    skip_unreadable: bool = False,
    schema: T.StructType | None = None,
) -> DataFrame:
    """Read a partitioned table with its keys typed as given (strings by
    default) instead of inferred from the folder names.

    With skip_unreadable, files that cannot be read are left out. The columns
    then come from all readable files, since any one may be damaged; pass the
    table's schema to save that look at every file.
    """
    key_types = key_types or {}
    skip = str(skip_unreadable).lower()
    reader = spark.read.option("ignoreCorruptFiles", skip)
    inferred = schema or reader.option("mergeSchema", skip).parquet(path).schema
    fields = [
        T.StructField(f.name, _KEY_TYPES[key_types.get(f.name, "string")], True)
        if f.name in keys
        else f
        for f in inferred.fields
    ]
    return reader.option("mergeSchema", "false").schema(T.StructType(fields)).parquet(path)


def write_single_file(df: DataFrame, path: str) -> None:
    """Replace a small table with exactly one data file.

    repartition(1) adds an exchange, so the work before it stays parallel;
    only the final write runs in one task.
    """
    df.repartition(1).write.mode("overwrite").parquet(path)


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Replace a table whole, or keep the old one if df has no rows.

    The rows are complete in the work folder before the old table goes, so a
    job that fails while computing them leaves it as it was, and df may read it.
    """
    spark = df.sparkSession
    staged = new_area(spark, "staged")
    df.write.parquet(staged)
    rows = spark.read.parquet(staged)
    if rows.isEmpty():
        try:
            return spark.read.parquet(path)
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
    rows.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def data_files(spark: SparkSession, path: str, fmt: str = "parquet") -> int:
    """Number of data files a table's reader finds."""
    return len(spark.read.format(fmt).load(path).inputFiles())


def read_layer(
    spark: SparkSession,
    path: str,
    fmt: str,
    ignore_corrupt: bool = False,
    schema: T.StructType | str | None = None,
) -> DataFrame:
    """Open a layer by format: 'parquet', 'json' (JSON Lines) or 'text'.

    With ignore_corrupt, files that cannot be read are skipped and the rest
    are read. Pass the layer's schema then, so inference never depends on
    which file it samples.
    """
    reader = spark.read.option("ignoreCorruptFiles", str(ignore_corrupt).lower())
    if schema is not None:
        reader = reader.schema(schema)
    return reader.format(fmt).load(path)
