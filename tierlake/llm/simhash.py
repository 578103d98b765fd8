"""SimHash near-duplicates by covering locality-sensitive hashing.

Every text gets a 64-bit fingerprint. Fingerprints at most `radius` bits
apart are linked, and linked documents form groups. Candidates come from
2^(radius+1) - 1 hash tables, each comparing the fingerprints under one bit
mask. Each bit position has a vector of radius+1 bits, and mask v keeps the
positions whose vector has an odd inner product with v. At most `radius`
differing positions leave some v orthogonal to all their vectors, so every
pair within the radius agrees under at least one mask: no pair is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierlake.llm.groups import forest, free_name, pair_blocks
from tierlake.operators.components import connected_components
from tierlake.sources.workspace import landed

BITS = 64


def simhash(text: bytes | None, shingle: int = 4) -> int:
    """Fingerprint of one UTF-8 text, as a signed 64-bit number.

    Words are runs of non-white-space with A-Z lower-cased. A bit is set if
    it is set in more than half of the shingles' XXH64 hashes (seed 42),
    repeats included. Fewer words than a shingle count as one shingle; a text
    without words has fingerprint 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    k = min(shingle, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = np.array(
        [digest(line[i:j], 42) for i, j in zip(starts[: len(words) - k + 1].tolist(), ends[k - 1 :].tolist())],
        dtype="<u8",
    )
    counts = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 65_536):
        part = hashes[at : at + 65_536].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle: int = 4) -> Column:
    """The simhash of a text column; null text counts as empty."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle) for t in texts], dtype="int64")

    return of(text.cast("binary"))


def covering_masks(radius: int) -> list[int]:
    """The bit masks, as signed 64-bit numbers, under one of which any two
    fingerprints within the radius agree."""
    count = 2 ** (radius + 1) - 1
    vectors = [i % count + 1 for i in range(BITS)]
    masks = [sum(1 << i for i, m in enumerate(vectors) if (m & v).bit_count() % 2) for v in range(1, count + 1)]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


def near_links(prints: DataFrame, radius: int, block_rows: int = 2048) -> DataFrame:
    """Links (a, b) that connect the distinct values of column `fp` exactly as
    all pairs within the radius would; each bucket gives a spanning forest."""
    tables = F.array(
        *[
            F.struct(F.lit(n).cast("short").alias("n"), F.col("fp").bitwiseAND(F.lit(mask)).alias("key"))
            for n, mask in enumerate(covering_masks(radius))
        ]
    )
    rows = prints.select("fp", F.explode(tables).alias("t")).select("fp", F.col("t.n").alias("n"), F.col("t.key").alias("key"))
    # Spark takes the rows for as small as the file they come from, and would
    # gather this many copies of each fingerprint on its driver to broadcast them.
    rows = rows.hint("merge")
    buckets = (
        pair_blocks(rows, ["n", "key"], F.col("fp"), block_rows)
        .groupBy("n", "key", "block_a", "block_b")
        .agg(F.collect_list("fp").alias("fps"))
        .select("fps")
    )

    def links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            a, b = [], []
            for fps in batch["fps"]:
                v = np.asarray(fps, dtype=np.int64).view(np.uint64)

                def linked(some: np.ndarray, others: np.ndarray) -> np.ndarray:
                    return np.bitwise_count(v[some][:, None] ^ v[others][None, :]) <= radius

                every = np.arange(len(v))
                # Each value is near itself, so a second one makes a link.
                waves = [linked(every[at : at + 256], every).sum(axis=1) > 1 for at in range(0, len(v), 256)]
                i, j = forest(np.flatnonzero(np.concatenate(waves)), linked)
                a.append(v[i].view(np.int64))
                b.append(v[j].view(np.int64))
            if a:
                yield pd.DataFrame({"a": np.concatenate(a), "b": np.concatenate(b)})

    return buckets.mapInPandas(links, "a long, b long").distinct()


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4, radius: int = 4
) -> DataFrame:
    """One row per document: its id, fp (fingerprint), component_id, the
    smallest id of the documents reachable through links, itself included,
    and group_fp, a fingerprint that tells groups apart where ids repeat.

    Ids may repeat or be null: every row is a document. Null ids never name a
    group that has another id; a group of null ids only has a null
    component_id. Other columns are ignored.
    """
    prints = landed(docs.select(F.col(id_col).alias("id"), fingerprint(F.col(text_col), shingle).alias("fp")), "fingerprints")
    firsts = landed(prints.groupBy("fp").agg(F.min("id").alias("first")), "fingerprint-firsts")
    parts = connected_components(near_links(firsts.select("fp"), radius)).withColumnRenamed("id", "fp")
    grouped = firsts.join(parts.hint("merge"), "fp", "left").withColumn("component", F.coalesce("component", "fp"))
    names = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    return prints.join(grouped.join(names.hint("merge"), "component").hint("merge"), "fp").select(
        F.col("id").alias(id_col), "fp", "component_id", F.col("component").alias("group_fp")
    )


def keep_one_per_group(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4, radius: int = 4
) -> DataFrame:
    """The documents with all their columns, one of each near-duplicate group:
    the one with the smallest id. Of rows repeating its id and fingerprint,
    one stays."""
    groups = near_duplicate_groups(docs, id_col, text_col, shingle, radius)
    keep = (
        groups.where(F.col(id_col).eqNullSafe(F.col("component_id")))
        .groupBy("group_fp")
        .agg(F.min("fp").alias("fp"), F.first("component_id").alias("id"))
    )
    # As one column, in which null ids equal each other, the key shuffles texts
    # once for both the join and the removal of repeated rows.
    key = free_name(docs, "key")
    marked = docs.withColumn(key, F.struct(F.col(id_col).alias("id"), fingerprint(F.col(text_col), shingle).alias("fp")))
    return marked.join(keep.select(F.struct("id", "fp").alias(key)).hint("merge"), key, "left_semi").dropDuplicates([key]).drop(key)
