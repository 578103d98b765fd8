"""The language-model data jobs as named queries of (spark, root), where root
holds the landed tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlake.llm import (
    codes,
    decontaminate,
    fill_middle,
    licences,
    passages,
    personal_data,
    pieces,
    quality,
    shards,
    simhash,
    toxicity,
    vectors,
    warc,
)
from tierlake.sources.tables import load_table
from tierlake.sources.workspace import landed, new_area


def simhash_groups(spark: SparkSession, root: str) -> DataFrame:
    """Each document's fingerprint and near-duplicate group (4-word shingles, 4 bits)."""
    groups = simhash.near_duplicate_groups(load_table(spark, root, "documents"), shingle=4, radius=4)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Per document, how many words repeat passages of earlier documents, and
    a digest of the text without them."""
    kept = passages.remove_repeats(load_table(spark, root, "documents"), window=50)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def embedding_groups(spark: SparkSession, root: str) -> DataFrame:
    """Each vector's links of cosine 0.93 or more within its label, and its group."""
    return vectors.similar_vectors(load_table(spark, root, "embeddings"), min_cosine=0.93)


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Each document's words inside 13-word benchmark windows, and the items they come from."""
    found = decontaminate.contamination(
        load_table(spark, root, "documents"), load_table(spark, root, "benchmark"), window=13
    )
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Each document's spans of personal data, with counts of the basic kinds."""
    found = personal_data.find_personal_data(load_table(spark, root, "documents"))
    basic = F.filter("spans", lambda s: s["kind"].isin(*personal_data.BASE))
    counts = [personal_data.count_kind(F.col("spans"), kind).alias(f"n_{kind}") for kind in personal_data.BASE]
    return found.select(
        "doc_id",
        *counts,
        F.sha2(personal_data.span_list(basic), 256).alias("base_sha256"),
        personal_data.span_list(F.col("spans")).alias("spans"),
    )


def _held_out(parts: int, part: int) -> Column:
    """Rows set aside for measuring a classifier, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part, F.lit(False))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Each document's toxicity; a fifth of the labels is held out."""
    docs, held_out = load_table(spark, root, "documents"), _held_out(5, 0)
    model = toxicity.fit(docs, load_table(spark, root, "labels").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Each document's quality; a quarter of the labels is held out."""
    docs, held_out = load_table(spark, root, "documents"), _held_out(4, 2)
    model = quality.fit(docs, load_table(spark, root, "labels").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Each document's SentencePiece ids, and whether decoding gives the text back."""
    docs = load_table(spark, root, "documents").select("doc_id", "text")
    return pieces.tokenize(docs, pieces.read_pieces(), restored_col="restored").drop("text")


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive all web pages as WARC packages and read every record back."""
    pages = load_table(spark, root, "pages")
    packages = landed(warc.write_packages(pages, new_area(spark, "web-archive"), min_revisit_bytes=0), "packages")
    return warc.read_records(spark, packages).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def licensed_documents(spark: SparkSession, root: str) -> DataFrame:
    """The licences that each document's sentences state."""
    return licences.scan_licences(load_table(spark, root, "documents"))


def infilling_texts(spark: SparkSession, root: str) -> DataFrame:
    """Each document rearranged for fill-in-the-middle training, by digest, with
    the digest of the text rebuilt from it."""
    made = fill_middle.fill_in_middle(load_table(spark, root, "documents"), plain_percent=10, spm_percent=20)
    return made.select(
        "doc_id",
        F.col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("fim_text", 256).alias("output_sha256"),
        F.sha2(fill_middle.restored(F.col("fim_text"), F.col("form")), 256).alias("restored_sha256"),
    )


def sharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 40 shards whose row counts differ by one at most."""
    dealt = shards.even_shards(load_table(spark, root, "documents").select("doc_id", "text"), shards=40)
    text = F.coalesce("text", F.lit(""))
    return dealt.select(
        "doc_id",
        shards.text_bytes(F.col("text")).alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def vector_codes(spark: SparkSession, root: str) -> DataFrame:
    """Every usable vector in 8 bytes, with the error that this makes."""
    return codes.compress_vectors(load_table(spark, root, "embeddings"), parts=8, entries=16, rounds=6, scale=4096)
