"""Shared steps of the similarity operators: hot-group splitting and link
forests. Neither gathers a group or its links in one task or on the Spark driver.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def free_name(df: DataFrame, name: str) -> str:
    """name, lengthened until df has no column of that name in any case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def pair_blocks(rows: DataFrame, keys: Sequence[str], spread: Column, block_rows: int) -> DataFrame:
    """Deal each group of rows into tasks of bounded size that together hold
    every pair of the group.

    A group of n rows gets ceil(n / block_rows) blocks by a hash of `spread`;
    each row goes to every task (block_a, block_b) that includes its own
    `block`. Groups of one row are dropped, since they hold no pair. The keys
    must not be null.
    """
    sizes = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows")).where("_rows > 1")
    blocks = F.ceil(F.col("_rows") / block_rows)
    return (
        rows.join(sizes, list(keys))
        .withColumn("_blocks", blocks)
        .withColumn("block", F.pmod(F.xxhash64(spread), F.col("_blocks")))
        .withColumn("_other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_blocks") - 1)))
        .withColumn("block_a", F.least("block", "_other"))
        .withColumn("block_b", F.greatest("block", "_other"))
        .drop("_rows", "_blocks", "_other")
    )


def forest(
    items: np.ndarray, linked: Callable[[np.ndarray, np.ndarray], np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Spanning forest of the links among items (indices), as two arrays.

    linked(some, others) tells which pairs are linked, as a boolean matrix.
    The forest has fewer edges than there are items, however many links they
    have. Leave out items without links: each costs a step of its own.
    """
    left = items
    parents: list[np.ndarray] = []
    children: list[np.ndarray] = []
    while len(left):
        frontier, left = left[:1], left[1:]
        while len(frontier) and len(left):
            wave = frontier[:256]
            frontier = frontier[256:]
            hit = linked(wave, left)
            found = hit.any(axis=0)
            if found.any():
                parents.append(wave[hit[:, found].argmax(axis=0)])
                children.append(left[found])
                frontier = np.concatenate([frontier, left[found]])
                left = left[~found]
    empty = np.empty(0, dtype=np.int64)
    return np.concatenate([empty, *parents]), np.concatenate([empty, *children])
