"""One JSON array in one file, read by many tasks however large it is.

Spark cuts the file at commas into pieces, a block of the file per task. A
piece alone does not tell whether its comma parts two elements: that depends on
whether a string is open and how deep the nesting is. So the file is read twice.
First each block reports its quotes, its brackets and its commas by depth, both
for a start outside and inside a string; sums over the blocks before it then
give its starting state. With that, each task puts its pieces together again
and only elements, not pieces, are shuffled.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_SEEN = "struct<change: bigint, commas: map<bigint, bigint>>"


def _tasks() -> tuple[Callable, Callable]:
    """What tasks do with the pieces of a block: measure it, and put its
    elements together.

    Built inside a function so the task code is shipped by value and executors
    need no copy of this package.
    """
    kinds = np.zeros(256, np.int8)
    kinds[list(b"[{")], kinds[list(b"]}")], kinds[list(b'"')] = 1, -1, 2

    def by_block(batches):
        def parts():
            for batch in batches:
                blocks = batch["block"].to_numpy()
                cuts = [0, *(np.flatnonzero(np.diff(blocks)) + 1).tolist(), len(blocks)]
                yield from ((int(blocks[a]), batch.slice(a, b - a)) for a, b in zip(cuts, cuts[1:]) if a < b)

        return groupby(parts(), key=lambda part: part[0])

    def joined(pieces, bounds):
        return pc.binary_join(pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pieces), ",")

    def scan(pieces):
        """Up to the end of each piece: its quotes, and the brackets opened less
        those closed if the text starts outside (0) or inside (1) a string."""
        text = joined(pieces, [0, len(pieces)])[0].as_buffer().to_pybytes()
        text = text.replace(rb"\\", b"  ").replace(rb"\"", b"  ")
        marks = kinds[np.frombuffer(text, np.uint8)]
        at = np.flatnonzero(marks)
        quote = marks[at] == 2
        quotes = np.cumsum(quote)
        ends = np.cumsum(pc.binary_length(pieces).to_numpy().astype(np.int64) + 1) - 1
        upto = np.searchsorted(at, ends)

        def total(amounts):
            return np.concatenate([[0], np.cumsum(amounts, dtype=np.int64)])[upto]

        steps = np.where(quote, 0, marks[at])
        return total(quote), [total(steps * (quotes % 2 == odd)) for odd in (0, 1)]

    def measure(batches):
        for block, parts in by_block(batches):
            before, change, commas = 0, [0, 0], [Counter(), Counter()]
            for _, batch in parts:
                quotes, depths = scan(batch["value"])
                for start in (0, 1):
                    inside = (before + start) % 2
                    deep = change[start] + depths[inside]
                    found = np.unique(deep[(quotes + inside) % 2 == 0], return_counts=True)
                    commas[start].update(dict(zip(*(x.tolist() for x in found))))
                    change[start] = int(deep[-1])
                before += int(quotes[-1])
            seen = [[{"change": c, "commas": list(n.items())}] for c, n in zip(change, commas)]
            kind = pa.struct([("change", pa.int64()), ("commas", pa.map_(pa.int64(), pa.int64()))])
            columns = [pa.array([block]), pa.array([before]), *(pa.array(s, kind) for s in seen)]
            yield pa.RecordBatch.from_arrays(columns, ["block", "quotes", "if_outside", "if_inside"])

    def elements(batches):
        for block, parts in by_block(batches):
            state = None
            for n, (_, batch) in enumerate(parts):
                inside, depth, pos = state or (batch[c][0].as_py() for c in ("inside", "depth", "pos"))
                quotes, depths = scan(batch["value"])
                deep = depth + depths[inside]
                cuts = np.flatnonzero(((quotes + inside) % 2 == 0) & (deep == 1)) + 1
                bounds = np.unique([0, *cuts, len(deep)])
                texts = joined(batch["value"], bounds)
                columns = [pos + np.arange(len(texts)), np.full(len(texts), block), np.full(len(texts), n), deep[bounds[1:] - 1]]
                yield pa.RecordBatch.from_arrays([*map(pa.array, columns), texts], ["pos", "block", "part", "depth", "value"])
                state = (inside + int(quotes[-1])) % 2, int(deep[-1]), pos + len(cuts)

    return measure, elements


def _starts(blocks: DataFrame) -> DataFrame:
    """The state each block starts in: whether inside a string (1) or not (0),
    how deep, and in which element."""
    # One row per block of the file, so this window and its broadcast stay small.
    earlier = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)

    def before(amount: str | Column) -> Column:
        return F.coalesce(F.sum(amount).over(earlier), F.lit(0))

    opened = blocks.withColumn("inside", (before("quotes") % 2).cast("int"))
    seen = opened.withColumn("seen", F.when(F.col("inside") == 1, F.col("if_inside")).otherwise(F.col("if_outside")))
    nested = seen.withColumn("depth", before("seen.change"))
    parting = nested.withColumn("parting", F.coalesce(F.try_element_at("seen.commas", 1 - F.col("depth")), F.lit(0)))
    return parting.select("block", "inside", "depth", before("parting").alias("pos"))


def read_array(spark: SparkSession, path: str) -> DataFrame:
    """The elements of the one JSON array in the file: pos, from 0, and record,
    the element's JSON text as written. Equal elements stay separate rows.

    A task reads one block of the file (`spark.sql.files.maxPartitionBytes`), a
    batch of pieces at a time, and where blocks end never changes the result.
    """
    measure, elements = _tasks()
    pieces = spark.read.option("lineSep", ",").text(path).select("value", F.col("_metadata.file_block_start").alias("block"))
    starts = _starts(pieces.mapInArrow(measure, f"block bigint, quotes bigint, if_outside {_SEEN}, if_inside {_SEEN}"))
    found = pieces.join(F.broadcast(starts), "block").mapInArrow(
        elements, "pos bigint, block bigint, part bigint, depth bigint, value string"
    )
    # Only elements that go on in the next batch or block have several parts.
    whole = found.groupBy("pos").agg(
        F.sort_array(F.collect_list(F.struct("block", "part", "value"))).alias("parts"), F.min("depth").alias("depth")
    )
    text = F.array_join("parts.value", ",")
    text = F.when(F.col("pos") == 0, F.regexp_replace(text, r"^\s*\[", "")).otherwise(text)
    text = F.when(F.col("depth") == 0, F.regexp_replace(text, r"\]\s*$", "")).otherwise(text)
    return whole.select("pos", F.trim(text, F.lit(" \t\r\n")).alias("record")).where("record <> ''")
