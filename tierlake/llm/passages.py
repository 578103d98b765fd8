"""Removal of passages that repeat across documents, by fingerprints of windows.

A run of `window` words that two documents share is a repeated passage. Windows
are compared in two steps, so that few of them are shuffled:

1. Anchors: every window has one anchor, the word sequence of length `prefix`
   with the least hash in it, so equal windows have equal anchors. A window
   whose anchor one document alone has cannot repeat and is left out.
2. Windows: the others are named by fingerprints (two polynomials of their word
   hashes) and grouped by them, which merges a hot passage inside each task
   before the shuffle.

A passage belongs to the smallest document that has it. In every other document
its words are removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierlake.sources.workspace import landed

# Odd multipliers of the two polynomial fingerprints.
BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def path_prints(hashes: np.ndarray, size: int, base: int) -> np.ndarray:
    """Fingerprint of each run of `size` consecutive hashes, modulo 2^64."""
    n = len(hashes)
    up, down = np.full(n, base, np.uint64), np.full(n, pow(base, -1, 2**64), np.uint64)
    up[0] = down[0] = 1
    up, down = np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * down, dtype=np.uint64)])
    return (sums[size:] - sums[:-size]) * up[: n - size + 1]


def anchors(hashes: np.ndarray, window: int, prefix: int) -> np.ndarray:
    """For each window of the hashes, the print of its anchor."""
    prints = path_prints(hashes, prefix, BASES[0])
    mixed = (prints ^ (prints >> np.uint64(32))) * np.uint64(BASES[1])
    mixed ^= mixed >> np.uint64(29)
    return np.lib.stride_tricks.sliding_window_view(mixed, window - prefix + 1).min(axis=1)


def remove_repeats(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 50, prefix: int = 8
) -> DataFrame:
    """One row per document: its id, n_words, n_removed and kept_text, the
    words left, joined by one space.

    Words are runs of non-white-space. A word goes if a run of `window` words
    of its document covers it and also starts in a document with a smaller
    id. Null text has no words. A document with a null id loses nothing and
    removes nothing; rows that share an id are judged alike. Other columns are
    ignored.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))

    @F.pandas_udf("array<long>")
    def prefixes(texts: pd.Series) -> pd.Series:
        def of(text: bytes) -> np.ndarray:
            words = text.split()
            if len(words) < window:
                return np.empty(0, np.int64)
            return np.unique(anchors(word_hashes(words), window, prefix)).view(np.int64)

        return pd.Series([of(t) for t in texts])

    known = texts.where("id is not null and text is not null")
    starts = landed(known.select("id", F.explode(prefixes("text")).alias("prefix")), "prefixes")
    shared = starts.groupBy("prefix").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high")
    inner = starts.join(shared.select("prefix"), "prefix").groupBy("id").agg(F.collect_set("prefix").alias("shared"))
    inner = landed(inner, "shared-prefixes")

    def below_shared(hashes: np.ndarray, prefixes: np.ndarray) -> np.ndarray:
        return np.isin(anchors(hashes, window, prefix), np.asarray(prefixes, np.int64).view(np.uint64))

    @F.pandas_udf("array<struct<path: long, check: int>>")
    def paths(texts: pd.Series, shared: pd.Series) -> pd.Series:
        def of(text: bytes, prefixes: np.ndarray) -> list[dict]:
            words = text.split()
            if len(words) < window:
                return []
            hashes = word_hashes(words)
            own = below_shared(hashes, prefixes)
            path, first = np.unique(path_prints(hashes, window, BASES[0])[own].view(np.int64), return_index=True)
            check = (path_prints(hashes, window, BASES[1])[own][first] >> np.uint64(32)).astype(np.uint32).view(np.int32)
            return [{"path": p, "check": c} for p, c in zip(path.tolist(), check.tolist())]

        return pd.Series([of(t, p) for t, p in zip(texts, shared)])

    leaves = known.join(inner, "id").select("id", F.explode(paths("text", "shared")).alias("at"))
    nodes = leaves.groupBy("at.path", "at.check").agg(F.min("id").alias("id"))
    owned = nodes.groupBy("id").agg(F.collect_set("path").alias("owned"))

    @F.pandas_udf("struct<n_words: long, n_removed: long, kept_text: string>")
    def cleaned(texts: pd.Series, shared: pd.Series, owned: pd.Series) -> pd.DataFrame:
        def of(text: bytes | None, prefixes: np.ndarray | None, own: np.ndarray | None) -> tuple[int, int, str]:
            words = (text or b"").split()
            kept = words
            if prefixes is not None and len(words) >= window:
                hashes = word_hashes(words)
                gone = below_shared(hashes, prefixes)
                if own is not None:
                    gone &= ~np.isin(path_prints(hashes, window, BASES[0]).view(np.int64), np.asarray(own, np.int64))
                edges = np.zeros(len(words) + 1, np.int64)
                edges[:-window] += gone
                edges[window:] -= gone
                kept = [w for w, covered in zip(words, np.cumsum(edges).tolist()) if not covered]
            return len(words), len(words) - len(kept), b" ".join(kept).decode("utf-8", "replace")

        return pd.DataFrame([of(*row) for row in zip(texts, shared, owned)], columns=["n_words", "n_removed", "kept_text"])

    done = texts.join(inner, "id", "left").join(owned, "id", "left")
    return done.select(F.col("id").alias(id_col), cleaned("text", "shared", "owned").alias("out")).select(id_col, "out.*")
