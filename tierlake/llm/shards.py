"""Sharding: documents spread over shards of equal row counts, moving as few
bytes as possible.

Documents are first written as they arrive, each writer to one shard, which
needs no shuffle but leaves the shards uneven. Each shard is then seen as a
few blocks of rows. A minimum-cost flow from the blocks to the new shards
decides how many rows of each block go where: staying costs nothing, leaving
costs the row's bytes. Only files that lose rows are rewritten.

Row numbers within a shard come from counts per writer, so no shard is ever
sorted or held in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierlake.llm.groups import free_name
from tierlake.sources.workspace import landed, new_area

# monotonically_increasing_id holds the writer above this many bits of row number.
ROW_BITS = 33


def cheapest_flow(supply: Sequence[int], capacity: Sequence[int], cost: np.ndarray) -> np.ndarray:
    """How much of each supply goes to each place at the least total cost, as a
    matrix of whole numbers. cost[i, j] is that of one unit from i to j; the
    capacities must hold all supplies.

    Takes the cheapest path that the flow so far leaves open, until all is
    dealt. The work depends on the numbers of supplies and places only.
    """
    left, room = np.array(supply, np.int64), np.array(capacity, np.int64)
    flow = np.zeros(cost.shape, np.int64)
    far = np.iinfo(np.int64).max // 4
    rows, columns = np.arange(len(left)), np.arange(len(room))
    while left.any():
        # Cheapest ways out of the supplies, also by taking earlier flow back.
        out, came_from = np.where(left > 0, 0, far), np.full(len(left), -1)
        reached, via = np.full(len(room), far), np.full(len(room), -1)
        better = left > 0
        while better.any():
            onward = out[:, None] + cost
            at = onward.argmin(axis=0)
            nearer = onward[at, columns] < reached
            reached[nearer], via[nearer] = onward[at, columns][nearer], at[nearer]
            back = np.where(flow > 0, reached[None, :] - cost, far)
            at = back.argmin(axis=1)
            better = back[rows, at] < out
            out[better], came_from[better] = back[rows, at][better], at[better]
        end = int(np.where(room > 0, reached, far).argmin())
        path, j = [], end
        while True:
            i = int(via[j])
            path.append((i, j))
            if came_from[i] < 0:
                break
            j = int(came_from[i])
        undone = [(i, int(came_from[i])) for i, _ in path[:-1]]
        amount = min(int(left[path[-1][0]]), int(room[end]), *[int(flow[u]) for u in undone])
        for step in path:
            flow[step] += amount
        for step in undone:
            flow[step] -= amount
        left[path[-1][0]] -= amount
        room[end] -= amount
    return flow


def even_capacities(rows: Sequence[int]) -> list[int]:
    """Row counts at most one apart with the same sum; the fullest shards get
    the odd rows, so that fewest have to leave."""
    each, odd = divmod(sum(rows), len(rows))
    fullest = sorted(range(len(rows)), key=lambda s: (-rows[s], s))[:odd]
    return [each + (s in fullest) for s in range(len(rows))]


def plan_transfers(blocks: Sequence[tuple[int, int, int, int]], shards: int) -> list[tuple[int, int, int, int, int, int]]:
    """Where the rows of each block (shard, first row, rows, bytes) go, so that
    all shards get even row counts: pieces (shard, first row, end, new shard,
    slot of the first row, whether they move)."""
    sizes = [0] * shards
    for shard, _, rows, _ in blocks:
        sizes[shard] += rows
    home = np.array([b[0] for b in blocks], np.int64)
    weight = np.array([max(1, b[3] // b[2]) for b in blocks], np.int64)
    cost = np.where(home[:, None] == np.arange(shards), 0, weight[:, None])
    flow = cheapest_flow([b[2] for b in blocks], even_capacities(sizes), cost)
    slots, pieces = [0] * shards, []
    for (shard, first, _, _), row in zip(blocks, flow.tolist()):
        for new in sorted(np.flatnonzero(row).tolist(), key=lambda s: (s != shard, s)):
            pieces.append((shard, first, first + row[new], new, slots[new], new != shard))
            first, slots[new] = first + row[new], slots[new] + row[new]
    return pieces


def text_bytes(text: Column) -> Column:
    """Bytes of a text in UTF-8 and 16 for the row; null text has none."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 16).cast("long")


def even_shards(docs: DataFrame, shards: int = 40, blocks: int = 16, text_col: str = "text") -> DataFrame:
    """The documents with two more columns: shard, from 0 to shards - 1, and
    slot, the row's number in its shard, from 0 without gaps. Shards differ by
    one row at most. Names that are taken get a trailing underscore.

    Every row counts for itself, also where texts, ids or whole rows repeat or
    are null. With fewer documents than shards, some shards are empty. Blocks
    are the parts into which each shard is cut to choose what moves.
    """
    spark = docs.sparkSession
    arrived = landed(
        docs.select(
            F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"),
            text_bytes(F.col(text_col)).alias("bytes"),
            F.monotonically_increasing_id().alias("arrival"),
        ),
        "arrivals",
    ).select(
        "doc",
        "bytes",
        F.shiftright("arrival", ROW_BITS).alias("writer"),
        F.col("arrival").bitwiseAND((1 << ROW_BITS) - 1).alias("row"),
    )

    # Each writer's rows follow those of the writers before it in its shard.
    in_home = Window.partitionBy("home")
    writers = landed(
        arrived.groupBy("writer")
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("home", (F.col("writer") % shards).cast("int"))
        .withColumn("before", F.sum("rows").over(in_home.orderBy("writer")) - F.col("rows"))
        .withColumn("of", F.sum("rows").over(in_home)),
        "writers",
    )
    position = F.col("before") + F.col("row")
    sizes = (
        arrived.drop("doc")
        .join(writers, "writer")
        .groupBy("home", F.floor(position * blocks / F.col("of")).alias("block"))
        .agg(F.min(position).alias("first"), F.count(F.lit(1)).alias("rows"), F.sum("bytes").alias("bytes"))
        .orderBy("home", "first")
    )
    plan = plan_transfers([(r.home, r.first, r.rows, r.bytes) for r in sizes.collect()], shards)
    pieces = F.broadcast(
        spark.createDataFrame(plan, "home int, first long, end long, shard int, first_slot long, moves boolean")
    )

    # Files that lose no row stay as they are; the others are written again.
    # Only the rows that move are shuffled.
    overlaps = F.col("moves") & (F.col("first") < F.col("before") + F.col("rows")) & (F.col("end") > F.col("before"))
    files = landed(
        writers.join(pieces, "home").groupBy("writer", "home", "before").agg(F.bool_or(overlaps).alias("loses")), "writers"
    )
    inside = [F.col("home") == F.col("at"), position >= F.col("first"), position < F.col("end")]
    dealt = (
        arrived.join(files, "writer")
        .join(pieces.withColumnRenamed("home", "at"), inside)
        .select("doc", "shard", (F.col("first_slot") + position - F.col("first")).alias("slot"), "loses", "moves")
    )
    path = new_area(spark, "shards")
    kept, lost = dealt.where("not loses"), dealt.where("loses")
    rewritten = lost.where("not moves").unionByName(lost.where("moves").hint("rebalance", "shard")).drop("loses", "moves")
    rewritten.write.partitionBy("shard").parquet(path)
    both = kept.drop("loses", "moves").unionByName(spark.read.schema(rewritten.schema).parquet(path))
    return both.select("doc.*", F.col("shard").alias(free_name(docs, "shard")), F.col("slot").alias(free_name(docs, "slot")))
