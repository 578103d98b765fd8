"""Product codes: vectors compressed to one byte per part.

Vectors are cut into equal parts, and each part is replaced by the index of
the nearest entry in its position's codebook, which a few rounds of k-means
fit over all vectors. All arithmetic is in integers, so the result does not
depend on how the rows are split over tasks.

Most entries are too far from a part to be its nearest. Which ones is worked
out once per grid cell: an entry is left out if it is farther from the whole
cell than another entry is at most. Only the others are compared exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierlake.sources.workspace import landed

# Components in steps of 1/scale are kept within this bound, so that squared
# distances fit 64 bits.
LARGEST = 1 << 26


class Codebook:
    """The entries of one part position, with the grid cells met so far."""

    def __init__(self, entries: np.ndarray, cell: int, most_cells: int = 1 << 16):
        self.entries, self.cell = entries, cell
        self._slots: dict[bytes, int] = {}
        self._kept = np.zeros((most_cells, len(entries)), bool)

    def _candidates(self, parts: np.ndarray) -> np.ndarray:
        """Which entries can be nearest to each part, as a boolean matrix."""
        cells = np.ascontiguousarray(parts // self.cell)
        keys = cells.view(f"V{cells.shape[1] * cells.itemsize}").ravel().tolist()
        new = {key: row for row, key in enumerate(keys) if key not in self._slots}
        if len(self._slots) + len(new) > len(self._kept):
            self._slots.clear()
            new = {key: row for row, key in enumerate(keys)}
        if new:
            low = cells[list(new.values()), None] * self.cell
            below, above = low - self.entries, self.entries - (low + self.cell - 1)
            least = (np.maximum(0, np.maximum(below, above)) ** 2).sum(axis=2)
            most = (np.minimum(below, above) ** 2).sum(axis=2)
            at = np.arange(len(self._slots), len(self._slots) + len(new))
            self._kept[at] = least <= most.min(axis=1, keepdims=True)
            self._slots.update(zip(new, at.tolist()))
        return self._kept[[self._slots[key] for key in keys]]

    def nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of each part's nearest entry, the lowest of equal ones, and
        the squared distance to it."""
        index = np.zeros(len(parts), np.int64)
        distance = np.full(len(parts), np.iinfo(np.int64).max)
        for low in range(0, len(parts), 4096):
            some = slice(low, low + 4096)
            kept = self._candidates(parts[some])
            for e, entry in enumerate(self.entries):
                rows = low + np.flatnonzero(kept[:, e])
                found = ((parts[rows] - entry) ** 2).sum(axis=1)
                closer = found < distance[rows]
                index[rows[closer]], distance[rows[closer]] = e, found[closer]
        return index, distance


def _rows(batch: pa.RecordBatch, size: int) -> np.ndarray:
    return batch.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(-1, size).astype(np.int64)


def whole_steps(vector: Column, scale: int) -> Column:
    """The vector's components as whole numbers of 1/scale, rounded down; null
    if it is null or holds a null or non-finite component."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    bounded = F.transform(
        vector,
        lambda x: F.floor(F.greatest(F.least(x.cast("double") * scale, F.lit(float(LARGEST))), F.lit(-float(LARGEST)))).cast("int"),
    )
    return F.when(F.coalesce(finite, F.lit(False)), bounded)


def fit_codebooks(vectors: DataFrame, first: np.ndarray, parts: int, rounds: int, cell: int) -> np.ndarray:
    """Codebook entries, one row per index with the parts side by side, after
    some rounds of k-means over column `vector`. They start as `first`.

    Each task sums up its vectors per entry; only these sums are shuffled, and
    one value per entry and component reaches the Spark driver.
    """
    entries, size = first, first.shape[1]
    cuts = [size * p // parts for p in range(parts + 1)]
    for _ in range(rounds):

        def sums(batches: Iterator[pa.RecordBatch], entries: np.ndarray = entries) -> Iterator[pa.RecordBatch]:
            books = [Codebook(entries[:, a:b], cell) for a, b in zip(cuts, cuts[1:])]
            totals, counts = np.zeros_like(entries), np.zeros_like(entries)
            for batch in batches:
                rows = _rows(batch, size)
                for book, a, b in zip(books, cuts, cuts[1:]):
                    index, _ = book.nearest(rows[:, a:b])
                    np.add.at(totals[:, a:b], index, rows[:, a:b])
                    counts[:, a:b] += np.bincount(index, minlength=len(entries))[:, None]
            entry, at = np.nonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c) for c in (entry, at, totals[entry, at], counts[entry, at])], ["entry", "at", "total", "n"]
            )

        found = vectors.select("vector").mapInArrow(sums, "entry long, at long, total long, n long")
        entries = entries.copy()
        for r in found.groupBy("entry", "at").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).collect():
            entries[r.entry, r.at] = r.total // r.n
    return entries


def codebook_digest(entries: np.ndarray, parts: int) -> str:
    """SHA-256 of all components as text, by part, entry and position."""
    size = entries.shape[1]
    cuts = [size * p // parts for p in range(parts + 1)]
    listed = [str(x) for a, b in zip(cuts, cuts[1:]) for x in entries[:, a:b].ravel().tolist()]
    return hashlib.sha256(",".join(listed).encode()).hexdigest()


def compress_vectors(
    vectors: DataFrame,
    parts: int = 8,
    entries: int = 16,
    rounds: int = 6,
    scale: int = 4096,
    cell: int = 256,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """One row per vector: its id, code (two hex digits per part), error (the
    squared distance to what the code stands for, in steps of 1/scale),
    label_error (the errors of all vectors with this label; null is a label)
    and codebooks_sha256, which tells codes of different codebooks apart.

    Vectors that are null or hold null or non-finite components are left out.
    The codebooks start as the `entries` vectors (256 at most) of smallest id,
    fewer if there are fewer. Vectors that are empty or of another length than
    the first of these have a null code and error. Repeated rows and ids count
    as vectors of their own. Components beyond 2^26 steps count as that. Other
    columns are ignored.
    """
    if not 1 <= entries <= 256:
        raise ValueError("a code has two hex digits, so 1 to 256 entries")
    kept = landed(
        vectors.select(
            F.col(id_col).alias("id"), F.col(label_col).alias("label"), whole_steps(F.col(vector_col), scale).alias("vector")
        ).where(F.col("vector").isNotNull()),
        "vectors",
    )
    order = [F.col("id").asc_nulls_last(), F.col("vector")]
    smallest = kept.where(F.size("vector") > 0).orderBy(*order).select("vector").limit(1).collect()
    size = len(smallest[0].vector) if smallest else 0
    alike = kept.where((F.size("vector") == size) & (F.size("vector") > 0))
    first = np.array([r.vector for r in alike.orderBy(*order).select("vector").limit(entries).collect()], np.int64)
    books = fit_codebooks(alike, first, parts, rounds, cell) if size else np.zeros((0, 0), np.int64)
    cuts = [size * p // parts for p in range(parts + 1)]

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_part = [Codebook(books[:, a:b], cell) for a, b in zip(cuts, cuts[1:])]
        for batch in batches:
            rows = _rows(batch, size)
            found = [book.nearest(rows[:, a:b]) for book, a, b in zip(by_part, cuts, cuts[1:])]
            code = np.column_stack([index for index, _ in found]).astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id"),
                    batch.column("label"),
                    pa.array([c.tobytes().hex() for c in code], pa.string()),
                    pa.array(sum(distance for _, distance in found)),
                ],
                ["id", "label", "code", "error"],
            )

    types = {f.name: f.dataType.simpleString() for f in kept.schema.fields}
    codes = alike.mapInArrow(coded, f"id {types['id']}, label {types['label']}, code string, error long")
    others = kept.where((F.size("vector") != size) | (F.size("vector") == 0))
    none = others.select("id", "label", F.lit(None).cast("string").alias("code"), F.lit(None).cast("long").alias("error"))
    every = landed(codes.unionByName(none), "vector-codes")
    # Written, so that Spark knows its size and broadcasts it only while small.
    by_label = landed(
        every.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")), "label-errors"
    )
    return every.join(by_label, F.col("label").eqNullSafe(F.col("of")), "left").select(
        F.col("id").alias(id_col),
        "code",
        "error",
        "label_error",
        F.lit(codebook_digest(books, parts)).alias("codebooks_sha256"),
    )
