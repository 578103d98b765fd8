"""Reports over landed page responses (`feed_pages`) and fetch runs.

All of them share the bronze rule of tierlake.operators.pages: repeated
landings of a response count once, each page comes from its highest
attempt, and a run's feed ends at its first terminal page.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlake.functions.json import object_entries, variant_kind
from tierlake.operators import sketches
from tierlake.operators.pages import FeedCut, classify_bodies, distinct_responses, explode_records
from tierlake.plans.jobs import ingest_bronze, read_bronze
from tierlake.sources import tables
from tierlake.sources.workspace import landed, new_area

RESPONSE_COLS = ("response_id", "run_id", "attempt", "page", "status")


def _pages(spark: SparkSession, root: str) -> DataFrame:
    return tables.feed_pages(spark, root)


def page_responses(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct landed response with its record count (array length, else NULL)."""
    df = classify_bodies(distinct_responses(_pages(spark, root).select(*RESPONSE_COLS, "body")))
    n = F.when(F.col("body_kind") == "array", F.col("body_size"))
    return df.select(*RESPONSE_COLS, n.cast("int").alias("n_records"))


def page_cutoff(spark: SparkSession, root: str) -> DataFrame:
    return FeedCut(_pages(spark, root)).runs.select("run_id", "kept_pages", "end_page", "outcome")


def flattened_pages(spark: SparkSession, root: str) -> DataFrame:
    """One row per element of every array body, whatever its status or place."""
    df = distinct_responses(_pages(spark, root).select("response_id", "run_id", "page", "body"))
    return explode_records(df).select("response_id", "run_id", "page", "pos", "brewery_id")


def kept_page_counts(spark: SparkSession, root: str) -> DataFrame:
    return FeedCut(_pages(spark, root)).page_counts()


def bronze_records(spark: SparkSession, root: str, bronze_path: str | None = None) -> DataFrame:
    """Ingest every run into a raw snapshot folder; the records it wrote."""
    result = ingest_bronze(_pages(spark, root), bronze_path or new_area(spark, "bronze"))
    return result.records.select("run_id", "page", "pos", "brewery_id", "record")


def resumed_runs(spark: SparkSession, root: str, bronze_path: str | None = None) -> DataFrame:
    """Rebuild the raw snapshots of runs fetched in more than one attempt.

    Only those runs are ingested, replacing just their snapshots. Since each page is
    taken from its highest attempt, a restart that resumed after the last
    landed page equals one that refetched from page 1.
    """
    pages = _pages(spark, root)
    path = bronze_path or new_area(spark, "bronze")
    restarted = (
        distinct_responses(pages.select("response_id", "run_id", "attempt"))
        .groupBy("run_id")
        .agg(F.countDistinct("attempt").alias("n"))
        .where(F.col("n") > 1)
        .select("run_id")
    )
    # Once written, Spark knows how few runs these are and sends them to the
    # pages, so that other runs' bodies are never shuffled.
    restarted = landed(restarted, "restarted")
    again = ingest_bronze(pages.join(restarted, "run_id", "left_semi"), path)
    return again.records.select("run_id", "page", "pos", "brewery_id", "record")


def _run_outcomes(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    cut = FeedCut(_pages(spark, root))
    kept = cut.page_counts().groupBy("run_id").agg(F.sum("record_count").cast("long").alias("records"))
    return cut.runs, kept, cut.records()


def run_summary(spark: SparkSession, root: str) -> DataFrame:
    runs = tables.fetch_runs(spark, root).select("run_id", "feed", "logical_date", "state")
    landed = distinct_responses(_pages(spark, root).select("response_id", "run_id", "attempt")).groupBy(
        "run_id"
    ).agg(F.count(F.lit(1)).alias("responses"), F.max("attempt").alias("max_attempt"))
    cuts, kept, records = _run_outcomes(spark, root)
    ids = records.groupBy("run_id").agg(F.countDistinct("brewery_id").alias("ids"))
    j = runs.join(landed, "run_id", "left").join(cuts, "run_id", "left").join(kept, "run_id", "left").join(
        ids, "run_id", "left"
    )
    n = F.coalesce("records", F.lit(0)).cast("long")
    return j.select(
        "run_id", "feed", "logical_date", "state",
        F.coalesce("responses", F.lit(0)).cast("long").alias("responses"),
        F.col("max_attempt").cast("int"),
        F.coalesce("outcome", F.lit("failed")).alias("outcome"),
        n.alias("records"),
        (n - F.coalesce("ids", F.lit(0))).cast("long").alias("repeated_records"),
    )


def silent_truncations(spark: SparkSession, root: str) -> DataFrame:
    runs = tables.fetch_runs(spark, root).where(F.col("state") == "success").select("run_id", "feed", "logical_date")
    cuts, kept, _ = _run_outcomes(spark, root)
    j = runs.join(cuts, "run_id", "left").join(kept, "run_id", "left")
    outcome = F.coalesce("outcome", F.lit("failed"))
    return j.where(outcome != "complete").select(
        "run_id", "feed", "logical_date", outcome.alias("outcome"),
        F.col("end_page").cast("int"), F.col("end_status").cast("int"),
        F.coalesce("records", F.lit(0)).cast("long").alias("records_kept"),
    )


def non_json_quarantine(spark: SparkSession, root: str, quarantine_path: str | None = None) -> DataFrame:
    """Responses whose body is not a JSON array, with the reason, written to a side table."""
    df = classify_bodies(distinct_responses(_pages(spark, root).select(*RESPONSE_COLS, "body")))
    kind = F.col("body_kind")
    reason = F.when(kind.isin("string", "number", "bool"), F.lit("scalar")).otherwise(kind)
    bad = df.where(kind != "array").select(*RESPONSE_COLS, reason.alias("reason"))
    path = quarantine_path or new_area(spark, "response_quarantine")
    bad.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def schema_drift(spark: SparkSession, root: str) -> DataFrame:
    """Per run and top-level field of its raw records: counts by JSON value kind."""
    records = FeedCut(_pages(spark, root)).records().select("run_id", F.col("record").alias("r"))
    per_run = records.groupBy("run_id").agg(F.count(F.lit(1)).alias("_records"))
    entries = records.select("run_id", F.explode(object_entries("r")).alias("field", "v"))
    kind = variant_kind(F.col("v"))
    def n(*kinds):
        return F.sum(kind.isin(*kinds).cast("long"))
    counts = entries.groupBy("run_id", "field").agg(
        n("string").alias("n_string"), n("number").alias("n_number"), n("bool").alias("n_bool"),
        n("null").alias("n_null"), n("object", "array").alias("n_nested"),
        F.count(F.lit(1)).alias("_with"),
    )
    return counts.join(per_run, "run_id").select(
        "run_id", "field", "n_string", "n_number", "n_bool", "n_null", "n_nested",
        (F.col("_records") - F.col("_with")).alias("n_missing"),
    )


def duplicate_records(spark: SparkSession, root: str) -> DataFrame:
    records = FeedCut(_pages(spark, root)).records().where(F.col("brewery_id").isNotNull())
    return records.groupBy("run_id", "brewery_id").agg(
        F.count(F.lit(1)).alias("occurrences"), F.sort_array(F.collect_set("page")).alias("pages")
    ).where(F.col("occurrences") >= 2)


def status_by_day(spark: SparkSession, root: str) -> DataFrame:
    df = distinct_responses(_pages(spark, root).select("response_id", "run_id", "status", "fetched_at"))
    day = F.date_from_unix_date(F.floor(F.unix_micros("fetched_at") / 86_400_000_000).cast("int"))
    return df.groupBy(day.alias("day"), "status").agg(
        F.count(F.lit(1)).alias("responses"), F.countDistinct("run_id").alias("runs")
    )


def run_health(spark: SparkSession, root: str) -> DataFrame:
    r = tables.fetch_runs(spark, root)
    state = F.col("state")
    def n(cond):
        return F.sum(cond.cast("long"))
    secs = F.unix_micros("ended_at") - F.unix_micros("started_at")
    return r.groupBy("feed").agg(
        F.count(F.lit(1)).alias("runs"),
        n(state == "success").alias("success_runs"),
        n(state == "failed").alias("failed_runs"),
        n(state == "running").alias("running_runs"),
        n(state.isNull()).alias("unknown_runs"),
        (F.max(secs) / 1_000_000).alias("max_duration_seconds"),
        F.max(F.when(state == "success", F.col("logical_date"))).alias("last_success_date"),
    )


def feed_archive_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Brewery ids served by the feed but not archived, or the reverse."""
    feed = FeedCut(_pages(spark, root)).records().where(F.col("brewery_id").isNotNull()).select(
        "brewery_id"
    ).distinct().withColumn("in_feed", F.lit(True))
    archive = tables.snapshots(spark, root).select("brewery_id").distinct().withColumn("in_archive", F.lit(True))
    j = feed.join(archive, "brewery_id", "full")
    return j.select(
        "brewery_id", F.coalesce("in_feed", F.lit(False)).alias("in_feed"),
        F.coalesce("in_archive", F.lit(False)).alias("in_archive"),
    ).where(F.col("in_feed") != F.col("in_archive"))


def raw_lines_roundtrip(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Write every run's records as JSON Lines and read the lines back: run_id, record."""
    path = path or new_area(spark, "raw_lines")
    ingest_bronze(_pages(spark, root), path)
    return read_bronze(spark, path)


def page_size_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return sketches.approx_quantiles(FeedCut(_pages(spark, root)).page_counts(), "record_count")


def short_pages(spark: SparkSession, root: str) -> DataFrame:
    """Kept pages holding fewer records than the run asked for, other than
    the run's last kept page: mid-feed short pages, which do not end a feed
    but hint at records the API skipped."""
    counts = FeedCut(_pages(spark, root)).page_counts()
    last = counts.groupBy("run_id").agg(F.max("page").alias("_last"))
    runs = tables.fetch_runs(spark, root).select("run_id", "feed", "per_page")
    j = counts.join(last, "run_id").join(runs, "run_id")
    return j.where((F.col("record_count") < F.col("per_page")) & (F.col("page") < F.col("_last"))).select(
        "run_id", "feed", "page", "record_count", "per_page"
    )


def run_type_mix(spark: SparkSession, root: str) -> DataFrame:
    """Per run and normalised brewery type of its raw records: records and
    their share of the run, to see a feed's type mix drift run by run."""
    from tierlake.functions.json import field_text
    from tierlake.functions.text import type_key

    records = FeedCut(_pages(spark, root)).records().select(
        "run_id", type_key(field_text("record", "brewery_type")).alias("brewery_type")
    )
    per_type = records.groupBy("run_id", "brewery_type").agg(F.count(F.lit(1)).alias("records"))
    per_run = per_type.groupBy("run_id").agg(F.sum("records").alias("_n"))
    return per_type.join(per_run, "run_id").select(
        "run_id", "brewery_type", "records", (F.col("records") / F.col("_n")).alias("share")
    )
