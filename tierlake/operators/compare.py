"""Comparing two copies of a partitioned table.

Each copy is summed up per partition: rows, and two independent sums of row
hashes, which depend neither on the rows' order nor on their files. Only the
partitions whose sums differ are compared row by row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Up to this many differing partitions are named in the scan's filter, so that
# no other partition is read; beyond it they are joined.
NAMED_PARTITIONS = 200


def partition_digests(table: DataFrame, keys: Sequence[str], ignore: Sequence[str] = ()) -> DataFrame:
    """Per partition: its keys and a digest of its rows, without the columns in `ignore`."""
    cols = [c for c in table.columns if c not in ignore]
    # A null among the columns does not change a hash, so which are null is hashed as well.
    nulls = F.concat(*[F.when(F.col(c).isNull(), "1").otherwise("0") for c in cols])
    first, second = F.xxhash64(*cols, nulls), F.xxhash64(nulls, F.lit(1), *reversed(cols))
    sums = [F.sum(h.cast("decimal(38,0)")).alias(f"h{i}") for i, h in enumerate((first, second))]
    return table.groupBy(*keys).agg(F.struct(F.count(F.lit(1)).alias("rows"), *sums).alias("digest")).select(
        *keys, F.struct("digest.rows", "digest.h0", "digest.h1").alias("digest")
    )


def differing_partitions(a: DataFrame, b: DataFrame, keys: Sequence[str], ignore: Sequence[str] = ()) -> DataFrame:
    """The keys of partitions whose rows differ between the two copies."""
    both = partition_digests(a, keys, ignore).unionByName(partition_digests(b, keys, ignore))
    found = both.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.min("digest").alias("low"), F.max("digest").alias("high"))
    return found.where((F.col("n") < 2) | (F.col("low") != F.col("high"))).select(*keys)


def _only(table: DataFrame, partitions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The table's rows in the given partitions, which are named in the filter if they are few."""
    few = partitions.limit(NAMED_PARTITIONS + 1).collect()
    if len(few) > NAMED_PARTITIONS:
        other = partitions.withColumnsRenamed({k: f"_{k}" for k in keys})
        return table.join(other, [table[k].eqNullSafe(other[f"_{k}"]) for k in keys], "left_semi")
    named = F.lit(False)
    for row in few:
        same = F.lit(True)
        for k in keys:
            same = same & (F.col(k).isNull() if row[k] is None else F.col(k) == row[k])
        named = named | same
    return table.where(named)


def differing_rows(a: DataFrame, b: DataFrame, keys: Sequence[str], ignore: Sequence[str] = ()) -> DataFrame:
    """Distinct rows that the copies hold unequally often, with copies_a and
    copies_b. Nulls equal each other; columns in `ignore` are left out. Both
    tables must have the same columns of types that can be grouped."""
    partitions = differing_partitions(a, b, keys, ignore).checkpoint()
    cols = [c for c in a.columns if c not in ignore]
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    rows = _only(a, partitions, keys).select(*cols, one.alias("copies_a"), none.alias("copies_b")).unionByName(
        _only(b, partitions, keys).select(*cols, none.alias("copies_a"), one.alias("copies_b"))
    )
    counted = rows.groupBy(*cols).agg(F.sum("copies_a").alias("copies_a"), F.sum("copies_b").alias("copies_b"))
    return counted.where(F.col("copies_a") != F.col("copies_b"))
