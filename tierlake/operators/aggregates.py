"""Row counts by keys: the gold tables and their roll-ups.

All counts are partial + final hash aggregates, so a hot key (one city
holding a large share of rows) is absorbed by the map-side partial counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierlake.functions.text import location_key

LOCATION = ("country", "state", "city")


def with_location_keys(df: DataFrame, cols: Sequence[str] = LOCATION) -> DataFrame:
    """Replace each location column by its key: the slug, with '' as NULL."""
    return df.withColumns({c: location_key(c) for c in cols})


def count_by(df: DataFrame, keys: Sequence[str], count_col: str = "record_count") -> DataFrame:
    """Rows per key combination; a NULL key is a group of its own."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_col))


def count_tables(
    df: DataFrame,
    type_col: str,
    location_cols: Sequence[str] = LOCATION,
    count_col: str = "record_count",
    extra_keys: Sequence[str] = (),
) -> dict[str, DataFrame]:
    """The three gold tables from one aggregation.

    The finest table (type and location) is counted from the rows; the
    by-location and by-type tables sum it, so the input is read once when
    the finest table is materialised first.
    """
    fine_keys = [*extra_keys, type_col, *location_cols]
    fine = count_by(df, fine_keys, count_col)
    def rollup(keys):
        return fine.groupBy(*keys).agg(F.sum(count_col).cast("long").alias(count_col))
    return {
        "by_location": rollup([*extra_keys, *location_cols]),
        "by_type": rollup([*extra_keys, type_col]),
        "by_type_location": fine,
    }


def rollup_counts(df: DataFrame, cols: Sequence[str] = LOCATION, count_col: str = "record_count") -> DataFrame:
    """Counts at every level of a hierarchy in one pass (ROLLUP).

    `level` names the finest column kept ('total' for the grand total), so a
    NULL key is told apart from a rolled-up column.
    """
    gid = F.grouping_id(*cols)
    levels = ["total", *cols]
    n = len(cols)
    level = F.lit(None).cast("string")
    for kept in range(n + 1):
        # kept columns are the first `kept`; the rest are rolled up (bits set)
        mask = (1 << (n - kept)) - 1
        level = F.when(F.col("_gid") == mask, F.lit(levels[kept])).otherwise(level)
    return (
        df.rollup(*cols)
        .agg(F.count(F.lit(1)).alias(count_col), gid.alias("_gid"))
        .select(level.alias("level"), *cols, count_col)
    )
