"""From raw documents to training tokens: the corpus pipeline.

Each stage takes (spark, docs, sf_dir), where sf_dir holds the landed tables,
and works on what its predecessor kept. All but the last return documents with
their columns. `run` writes each stage's result to the shared work folder and
reads it back for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlake.llm import decontaminate, personal_data, pieces, quality, simhash
from tierlake.llm.groups import free_name
from tierlake.sources.workspace import landed
from tierlake.sources.tables import load_table


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality model, fitted on their labels, scores 0.7 or more."""
    model = quality.fit(docs, load_table(spark, sf_dir, "labels"))
    score = free_name(docs, "score")
    return docs.withColumn(score, model.score(F.col("text"))).where(F.col(score) >= 0.7).drop(score)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each SimHash group: 4-word shingles, at most 4 bits apart."""
    return simhash.keep_one_per_group(docs, shingle=4, radius=4)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which less than a twentieth lies in 13-word benchmark windows."""
    return decontaminate.drop_contaminated(docs, load_table(spark, sf_dir, "benchmark"), window=13)


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, personal data in their text masked."""
    return personal_data.mask_personal_data(docs)


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with the SentencePiece ids of their text."""
    return pieces.tokenize(docs, pieces.read_pieces())


STAGES = [
    ("quality classifier", good_quality),
    ("SimHash near-dedup", without_near_copies),
    ("benchmark decontamination", without_benchmarks),
    ("personal data", without_personal_data),
    ("SentencePiece encoding", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents table after all stages."""
    docs = load_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = landed(stage(spark, docs, sf_dir), name.lower().replace(" ", "-"))
    return docs
