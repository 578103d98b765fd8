"""Embedding near-duplicates: an exact metric range join over pivot cells.

Vectors are scaled to length 1, where a cosine of at least c means a distance
of at most r = sqrt(2 - 2c). A bounded sample of pivots cuts space into cells,
and every vector lies at home in the cell of its nearest pivot. It is also a
guest wherever a partner could be at home: by the triangle inequality only
where d(x, pivot) <= d(x, home pivot) + 2r, and only where the plane halfway
between the two pivots is within r. So all partners of a vector meet it in its
home cell, and the cells are joined independently.

Vectors that point in all directions alike are guests nearly everywhere. How
often they are is measured on the sample, and where most cells would get a copy
of most vectors, one pivot is used: as many pairs are compared then, but no
vector is copied for further cells.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierlake.llm.groups import forest, pair_blocks
from tierlake.operators.components import connected_components
from tierlake.sources.workspace import landed

# Rounding in the distances may reach this; it only adds guests.
SLACK = 1e-6


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: not null or empty, all components
    finite, at least one not zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _unit(vectors: pd.Series) -> np.ndarray:
    rows = np.stack([np.asarray(v, dtype=np.float64) for v in vectors])
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def sample_pivots(vectors: DataFrame, count: int) -> list[np.ndarray]:
    """At most `count` vectors of column `vector`, drawn by hash; they decide
    how work is split, never which links are found."""
    drawn = vectors.select("vector").orderBy(F.xxhash64("vector"), "vector").limit(count).collect()
    return [np.asarray(r["vector"], np.float64) for r in drawn]


def _members(x: np.ndarray, centres: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray]:
    """The cells that each vector is in, as a boolean matrix, and its home cell."""
    d2 = np.maximum(0, 2 - 2 * x @ centres.T)
    every, home = np.arange(len(x)), d2.argmin(axis=1)
    near = d2[every, home]
    apart = np.sqrt(np.maximum(0, 2 - 2 * centres @ centres.T))[home]
    inside = np.sqrt(d2) <= np.sqrt(near)[:, None] + 2 * reach
    inside &= d2 - near[:, None] <= 2 * apart * reach + SLACK
    inside[every, home] = True
    return inside, home


def useful_pivots(sample: list[np.ndarray], count: int, reach: float) -> np.ndarray:
    """The first `count` vectors of the sample, scaled to length 1, or only the
    first one if the others of the sample would be in over half of the cells."""
    units = _unit(pd.Series(sample))
    centres, others = units[:count], units[count:]
    if len(others) and _members(others, centres, reach)[0].mean() > 0.5:
        return centres[:1]
    return centres


def similar_vectors(
    vectors: DataFrame,
    min_cosine: float = 0.93,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    pivots: int = 64,
    block_rows: int = 4096,
) -> DataFrame:
    """One row per vector: its id, n_links (other vectors of its label with a
    cosine of at least min_cosine), component_id (the smallest id reachable
    through links, itself included) and kept (whether it has that id).

    A vector links with nothing if it is null, empty, zero or holds null or
    non-finite components, or if its label is null; vectors of different
    lengths never link. Every row counts as a vector of its own, also where
    rows or ids repeat. Equal vectors are compared once. At most four
    times `pivots` vectors reach the Spark driver. Other columns are ignored.
    """
    rows = vectors.select(
        F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector")
    ).withColumn("usable", usable(F.col("vector")) & F.col("label").isNotNull())
    kinds = landed(
        rows.where("usable")
        .groupBy("label", "vector")
        .agg(F.count(F.lit(1)).alias("copies"), F.min("id").alias("first"))
        .withColumn("node", F.monotonically_increasing_id()),
        "vector-kinds",
    )

    reach = float(np.sqrt(max(0.0, 2 - 2 * min_cosine))) + SLACK
    by_size: dict[int, list[np.ndarray]] = {}
    for p in sample_pivots(kinds, 4 * pivots):
        by_size.setdefault(len(p), []).append(p)
    centres = {size: useful_pivots(sample, pivots, reach) for size, sample in by_size.items()}

    @F.pandas_udf("array<struct<cell: int, home: boolean>>")
    def cells(vectors: pd.Series) -> pd.Series:
        out: list[list[dict]] = [[{"cell": 0, "home": True}]] * len(vectors)
        sizes = vectors.map(len).to_numpy()
        for size in np.unique(sizes):
            if size not in centres:
                continue
            at = np.flatnonzero(sizes == size)
            inside, home = _members(_unit(vectors.iloc[at]), centres[size], reach)
            for i, row, own in zip(at, inside, home):
                out[i] = [{"cell": int(c), "home": bool(c == own)} for c in np.flatnonzero(row)]
        return pd.Series(out)

    dealt = pair_blocks(
        kinds.select("label", F.size("vector").alias("size"), "node", "copies", "vector", F.explode(cells("vector")).alias("c"))
        .select("label", "size", "c.cell", "c.home", "node", "copies", "vector"),
        ["label", "size", "cell"],
        F.col("node"),
        block_rows,
    )

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        x, node = _unit(group["vector"]), group["node"].to_numpy()
        copies, home, block = (group[c].to_numpy() for c in ("copies", "home", "block"))
        one_block = group["block_a"].iloc[0] == group["block_b"].iloc[0]

        def linked(some: np.ndarray, others: np.ndarray) -> np.ndarray:
            hit = x[some] @ x[others].T >= min_cosine
            hit &= some[:, None] != others[None, :]
            hit &= home[some][:, None] | home[others][None, :]
            return hit if one_block else hit & (block[some][:, None] != block[others][None, :])

        every, at_home = np.arange(len(x)), np.flatnonzero(home)
        links, active = np.zeros(len(x)), np.zeros(len(x), bool)
        for at in range(0, len(at_home), 512):
            wave = at_home[at : at + 512]
            hit = linked(wave, every)
            active |= hit.any(axis=0)
            links[wave] = hit @ copies.astype(np.float64)
        links = links.astype(np.int64)
        a, b = forest(np.flatnonzero(active | (links > 0)), linked)
        counted = links > 0
        return pd.DataFrame(
            {
                "a": np.concatenate([node[counted], node[a]]),
                "b": np.concatenate([node[counted], node[b]]),
                "links": np.concatenate([links[counted], np.zeros(len(a), np.int64)]),
            }
        )

    found = landed(
        dealt.groupBy("label", "size", "cell", "block_a", "block_b").applyInPandas(compare, "a long, b long, links long"),
        "vector-links",
    )
    counts = found.where("links > 0").groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    parts = connected_components(found.where("links = 0").select("a", "b")).withColumnRenamed("id", "node")
    grouped = kinds.join(parts, "node", "left").withColumn("component", F.coalesce("component", "node"))
    names = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    known = (
        grouped.join(names, "component")
        .join(counts, "node", "left")
        .select("label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    )
    # Rows that link with nothing have no partner in `known`.
    met = rows.where("usable").join(known, ["label", "vector"]).select("id", "n_links", "component_id")
    alone = rows.where("not usable").select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return met.unionByName(alone).select(
        F.col("id").alias(id_col), "n_links", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept")
    )
