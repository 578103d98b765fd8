"""Guards and inspection: row presence, previews, schemas and row counts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class EmptyInputError(ValueError):
    """A stage's input holds no rows."""


def require_rows(df: DataFrame, what: str = "input") -> DataFrame:
    """Raise EmptyInputError when df has no rows; return df otherwise.

    Runs before any write, so an empty input never replaces older output.
    `isEmpty` stops at the first row found.
    """
    if df.isEmpty():
        raise EmptyInputError(f"{what} has no rows")
    return df


def preview(df: DataFrame, n: int = 5, order_by: Sequence[str] | None = None) -> DataFrame:
    """The first n rows in a repeatable order (a top-n, not a full sort)."""
    if order_by:
        df = df.orderBy(*order_by)
    return df.limit(n)


def describe_schema(spark: SparkSession, df: DataFrame) -> DataFrame:
    """One row per column: position (from 1), column_name, data_type, nullable."""
    rows = [
        (i, f.name, f.dataType.simpleString(), f.nullable)
        for i, f in enumerate(df.schema.fields, start=1)
    ]
    schema = T.StructType(
        [
            T.StructField("position", T.IntegerType()),
            T.StructField("column_name", T.StringType()),
            T.StructField("data_type", T.StringType()),
            T.StructField("nullable", T.BooleanType()),
        ]
    )
    return spark.createDataFrame(rows, schema)


def row_counts(tables: Mapping[str, DataFrame], name_col: str = "table_name", count_col: str = "row_count") -> DataFrame:
    """One row per named table with its number of rows."""
    parts = [
        df.agg(F.count(F.lit(1)).alias(count_col)).select(F.lit(name).alias(name_col), count_col)
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)
