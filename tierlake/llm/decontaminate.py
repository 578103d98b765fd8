"""Benchmark decontamination: an exact, prefix-filtered containment join.

A benchmark window counts as found in a document where all its words stand in
order. Its overlapping word shingles say so as well: the window starts at word
s exactly if each of its shingles stands at its own place after s. So:

1. Keep the documents' shingles that some window has, with their positions.
2. Order shingles by rarity in the documents. A contained window brings all
   its shingles along, so a prefix of one, the rarest, is enough to find it.
3. Each occurrence of a rarest shingle proposes a start. Starts that leave no
   room for the window go (length and position bounds), and the rest are
   verified shingle by shingle.

Everything runs as built-in functions. Hits depend on the text alone, so they
are joined to documents by a digest of the text; ids may repeat or be null.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierlake.llm.groups import free_name
from tierlake.sources.workspace import landed

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Everything in ASCII but digits and lower-case letters.
GAPS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Wanted shingles are broadcast up to this many bytes; more are shuffled.
BROADCAST_BYTES = 64 << 20


def words(text: Column) -> Column:
    """Words of a text: runs of digits, letters and non-ASCII characters, with
    A-Z lower-cased. Null text has none."""
    parts = F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), GAPS)
    return F.filter(parts, lambda w: w != "")


def shingles(words: Column, size: int) -> Column:
    """Array of (at, shingle): each run of `size` words with its position."""
    starts = F.when(F.size(words) >= size, F.sequence(F.lit(0), F.size(words) - size)).otherwise(F.array().cast("array<int>"))
    return F.transform(
        starts, lambda i: F.struct(i.alias("at"), F.array_join(F.slice(words, i + 1, size), " ").alias("shingle"))
    )


def item_windows(items: DataFrame, id_col: str, text_col: str, window: int) -> DataFrame:
    """Each item's windows: columns item, words (array) and length. An item of
    fewer words is one window; one without words has none."""
    listed = items.select(F.col(id_col).alias("item"), words(F.col(text_col)).alias("all")).where("size(all) > 0")
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("all") - window + 1))
    return (
        listed.select("item", "all", F.explode(starts).alias("start"))
        .select("item", F.slice("all", F.col("start"), window).alias("words"))
        .distinct()
        .withColumn("length", F.size("words"))
    )


def contained_windows(
    docs: DataFrame, items: DataFrame, text_col: str, item_id_col: str, item_text_col: str, window: int, shingle: int
) -> DataFrame:
    """Per distinct text with hits: its digest `text_key`, n_words, n_hit
    (words inside a window) and item_ids (ids as sorted strings)."""
    listed = landed(item_windows(items, item_id_col, item_text_col, window), "benchmark-windows")
    windows = listed.select("words", "length").distinct().withColumn("window", F.array_join("words", " "))
    sizes = [r[0] for r in windows.select(F.least("length", F.lit(shingle))).distinct().collect()]  # at most `shingle` rows
    texts = docs.select(F.unhex(F.md5(text_col)).alias("text_key"), words(F.col(text_col)).alias("words")).withColumn(
        "n_words", F.size("words")
    )

    def union(frames: list[DataFrame]) -> DataFrame:
        return reduce(DataFrame.unionByName, frames)

    if not sizes:
        return texts.where("false").select(
            "text_key", "n_words", F.lit(0).cast("long").alias("n_hit"), F.array().cast("array<string>").alias("item_ids")
        )
    parts = union(
        [
            windows.where(F.least("length", F.lit(shingle)) == k)
            .select("window", "length", F.explode(shingles(F.col("words"), k)).alias("s"))
            .select("window", "length", "s.at", "s.shingle")
            for k in sizes
        ]
    )
    parts = landed(parts, "benchmark-shingles")
    wanted = parts.select("shingle").distinct()
    if (wanted.agg(F.sum(F.octet_length("shingle") + 64)).first()[0] or 0) <= BROADCAST_BYTES:
        wanted = F.broadcast(wanted)
    met = union(
        [
            texts.select("text_key", "n_words", F.explode(shingles(F.col("words"), k)).alias("s")).select(
                "text_key", "n_words", "s.at", "s.shingle"
            )
            for k in sizes
        ]
    ).join(wanted, "shingle")
    met = landed(met, "met-shingles")

    rarity = met.groupBy("shingle").agg(F.count(F.lit(1)).alias("met"))
    met = met.distinct()  # copies of a text count for rarity, but are searched once
    needed = parts.groupBy("window").agg(F.count(F.lit(1)).alias("parts"))
    rarest = (
        parts.join(rarity, "shingle")
        .groupBy("window", "length")
        .agg(F.min(F.struct("met", "at", "shingle")).alias("s"), F.count(F.lit(1)).alias("found"))
        .join(needed, "window")
        .where("found = parts")
        .select("window", "length", F.col("parts"), F.col("s.at").alias("offset"), F.col("s.shingle").alias("shingle"))
    )
    proposed = (
        met.join(rarest, "shingle")
        .withColumn("start", F.col("at") - F.col("offset"))
        .where("start >= 0 and start + length <= n_words")
        .select("text_key", "n_words", "window", "length", "parts", "start")
    )
    places = proposed.join(parts.select("window", F.col("at").alias("offset"), "shingle"), "window").withColumn(
        "at", F.col("start") + F.col("offset")
    )
    hits = (
        places.join(met.select("text_key", "at", "shingle"), ["text_key", "at", "shingle"])
        .groupBy("text_key", "n_words", "window", "length", "parts", "start")
        .agg(F.count(F.lit(1)).alias("verified"))
        .where("verified = parts")
    )
    hits = landed(hits.select("text_key", "n_words", "window", "length", "start"), "benchmark-hits")
    covered = (
        hits.select("text_key", "n_words", F.explode(F.sequence(F.col("start"), F.col("start") + F.col("length") - 1)).alias("at"))
        .groupBy("text_key", "n_words")
        .agg(F.countDistinct("at").alias("n_hit"))
    )
    names = listed.select(F.col("item").cast("string").alias("item"), F.array_join("words", " ").alias("window"))
    found = (
        hits.select("text_key", "window").distinct().join(names, "window").groupBy("text_key").agg(F.sort_array(F.collect_set("item")).alias("item_ids"))
    )
    return covered.join(found, "text_key")


def is_contaminated(n_hit: Column, n_words: Column) -> Column:
    """At least one word in twenty lies inside a benchmark window."""
    return (n_hit > 0) & (20 * n_hit >= n_words)


def contamination(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    window: int = 13,
    shingle: int = 5,
) -> DataFrame:
    """One row per document: its id, n_words, n_hit, item_ids and contaminated.

    Null and empty texts have no words and no hits; items without words match
    nothing, and a null item id is not listed. Other columns are ignored.
    """
    hits = contained_windows(docs, items, text_col, item_id_col, item_text_col, window, shingle).drop("n_words")
    counted = docs.select(
        F.col(id_col).alias("_id"), F.unhex(F.md5(text_col)).alias("text_key"), F.size(words(F.col(text_col))).cast("long").alias("n_words")
    )
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    return counted.join(hits, "text_key", "left").select(
        F.col("_id").alias(id_col),
        "n_words",
        n_hit.alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
        is_contaminated(n_hit, F.col("n_words")).alias("contaminated"),
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    window: int = 13,
    shingle: int = 5,
) -> DataFrame:
    """The documents that are not contaminated, with all their columns."""
    hits = contained_windows(docs, items, text_col, item_id_col, item_text_col, window, shingle)
    key = free_name(docs, "text_key")
    bad = hits.where(is_contaminated(F.col("n_hit"), F.col("n_words"))).select(F.col("text_key").alias(key))
    return docs.withColumn(key, F.unhex(F.md5(text_col))).join(bad, key, "left_anti").drop(key)
