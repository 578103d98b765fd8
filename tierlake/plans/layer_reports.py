"""Reports that run the lake's layers end to end: raw snapshot documents,
silver and gold tables, restartable refreshes, and storage round trips.

Each writes into a new folder under the session's checkpoint folder unless
the caller passes paths, and returns what it wrote as read back.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierlake.operators.aggregates import LOCATION, count_by, with_location_keys
from tierlake.operators.checks import EmptyInputError, require_rows, row_counts
from tierlake.operators.pages import FeedCut
from tierlake.plans import history
from tierlake.plans.directory_reports import DEFAULT_RUN_TS
from tierlake.plans.jobs import LakeConfig, open_layer, publish_gold, reconcile, refine_silver, refresh
from tierlake.sources import documents, storage, tables
from tierlake.sources.workspace import new_area

# Record fields read from raw snapshot documents as text.
SCAN_FIELDS = ("id", "name", "brewery_type", "city", "state", "country", "latitude", "longitude")


def _docs(spark: SparkSession, root: str) -> DataFrame:
    storage.require_input(spark, tables.table_path(root, "bronze_files"))
    return tables.bronze_files(spark, root).select("file_id", "content")


# --- raw snapshot documents ------------------------------------------------------


def document_scan(spark: SparkSession, root: str) -> DataFrame:
    records = documents.document_records(_docs(spark, root), keep=["file_id"])
    return documents.text_fields(records, SCAN_FIELDS).select("file_id", *SCAN_FIELDS)


def document_schema(spark: SparkSession, root: str) -> DataFrame:
    records = documents.document_records(_docs(spark, root), keep=["file_id"])
    return documents.infer_schema(records)


def document_corruption(spark: SparkSession, root: str, quarantine_path: str | None = None) -> DataFrame:
    """Rows each document gave, and its text when malformed; malformed
    documents also go to a quarantine table."""
    counts = documents.document_row_counts(_docs(spark, root), keep=["file_id"]).checkpoint()
    path = quarantine_path or new_area(spark, "document_quarantine")
    counts.where(F.col("is_corrupt")).write.mode("overwrite").parquet(path)
    return counts


# --- silver ------------------------------------------------------------------------


def silver_refine(
    spark: SparkSession, root: str, run_ts: datetime = DEFAULT_RUN_TS, silver_path: str | None = None
) -> DataFrame:
    silver = refine_silver(
        spark, _docs(spark, root), silver_path or new_area(spark, "silver"), run_ts, keep=["file_id"]
    )
    return silver.select(
        "file_id",
        *[F.col(c).cast("string").alias(c) for c in ("id", "name", "brewery_type")],
        *LOCATION,
        "corrupt_record",
        "processed_at",
    )


def incremental_silver(
    spark: SparkSession, root: str, run_ts: datetime = DEFAULT_RUN_TS, silver_path: str | None = None
) -> DataFrame:
    """Refine the archive by snapshot date: a first run stopped after one
    step, then a restart that finishes the rest."""
    cols = ["record_id", "snapshot_date", "brewery_id", "brewery_type", *LOCATION]
    source = tables.snapshots(spark, root).select(*cols)
    path = silver_path or new_area(spark, "silver_by_date")
    history.refine_by_date(spark, source, path, run_ts, stop_after_steps=1)
    out = history.refine_by_date(spark, source, path, run_ts)
    return out.select(*cols, "processed_at")


# Columns of the current brewery table besides its key.
CURRENT_COLS = ("record_id", "name", "brewery_type", "city", "state", "country", "phone", "website_url")


def current_merge(spark: SparkSession, root: str, state_path: str | None = None) -> DataFrame:
    """Apply the archive's snapshots in date order into a current table: a
    first run stopped after one step, then a restart that resumes."""
    source = tables.snapshots(spark, root)
    path = state_path or new_area(spark, "current")
    history.merge_current(spark, source, path, CURRENT_COLS, stop_after_steps=1)
    out = history.merge_current(spark, source, path, CURRENT_COLS)
    return out.select("brewery_id", *CURRENT_COLS, "first_seen")


# --- gold ----------------------------------------------------------------------------


def _gold_source(spark: SparkSession, root: str) -> DataFrame:
    storage.require_input(spark, tables.table_path(root, "brewery_snapshots"))
    df = tables.snapshots(spark, root).select("snapshot_date", "brewery_type", *LOCATION)
    return with_location_keys(df)


def gold_publish(spark: SparkSession, root: str, run_ts: datetime = DEFAULT_RUN_TS, lake: str | None = None) -> DataFrame:
    config = LakeConfig(root=lake or new_area(spark, "lake"))
    out = publish_gold(spark, _gold_source(spark, root), config, run_ts, extra_keys=["snapshot_date"])
    return out["by_type_location"].select(
        "snapshot_date", "brewery_type", *LOCATION, "brewery_count", "created_at"
    )


def gold_reconciliation(spark: SparkSession, root: str, run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    source = _gold_source(spark, root)
    config = LakeConfig(root=new_area(spark, "lake"))
    out = publish_gold(spark, source, config, run_ts, extra_keys=["snapshot_date"])
    return reconcile(source, out, config.count_col, ["snapshot_date"])


def medallion_refresh(spark: SparkSession, root: str, run_ts: datetime = DEFAULT_RUN_TS, lake: str | None = None) -> DataFrame:
    config = LakeConfig(root=lake or new_area(spark, "lake"))
    out = refresh(spark, tables.feed_pages(spark, root), config, run_ts)
    return out["by_type_location"].select(
        "run_id", "brewery_type", *LOCATION, "brewery_count", "created_at"
    )


def layer_counts(spark: SparkSession, root: str, run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Row counts of every layer after a refresh, each opened by its name
    with its own format: bronze holds the raw snapshot records as JSON
    (a malformed document as its escaped text), silver and gold are Parquet."""
    lake = LakeConfig(root=new_area(spark, "lake"), bronze_format="json")
    records = documents.document_records(_docs(spark, root), keep=["file_id"])
    records.select("file_id", F.col("record_text").alias("record"), "corrupt_record").write.json(lake.bronze)
    refine_silver(spark, _docs(spark, root), lake.silver, run_ts, keep=["file_id"])
    publish_gold(spark, _gold_source(spark, root), lake, run_ts, extra_keys=["snapshot_date"])
    return row_counts({name: open_layer(spark, lake, name) for name in lake.layers()}, "layer", "row_count")


# --- storage round trips ---------------------------------------------------------------


def partitioned_scan(spark: SparkSession, root: str, country: str = "aldoria", path: str | None = None) -> DataFrame:
    """Write the archive partitioned by location keys, then read one
    country's rows; the country filter prunes partitions."""
    path = path or new_area(spark, "by_location")
    df = with_location_keys(tables.snapshots(spark, root).select("record_id", *LOCATION))
    storage.write_partitioned(df, path, list(LOCATION))
    back = storage.read_partitioned(spark, path, list(LOCATION))
    return back.where(F.col("country") == country).select("record_id", "state", "city")


def single_file_counts(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Count by type, replace a one-file table with it twice, read it back
    with its number of data files."""
    path = path or new_area(spark, "type_counts")
    counts = count_by(tables.snapshots(spark, root).select("brewery_type"), ["brewery_type"])
    storage.write_single_file(counts, path)
    storage.write_single_file(counts, path)
    n = storage.data_files(spark, path)
    return spark.read.parquet(path).withColumn("data_files", F.lit(n).cast("int"))


def input_guard(spark: SparkSession, root: str) -> DataFrame:
    """Check each layer of a fresh lake before its stage runs: the bronze
    layer written from the raw files exists, the later ones do not yet."""
    lake = LakeConfig(root=new_area(spark, "lake"))
    _docs(spark, root).write.parquet(lake.bronze)
    rows = []
    for layer, path in [("bronze", lake.bronze), ("silver", lake.silver), ("gold", lake.gold("by_type"))]:
        try:
            storage.require_input(spark, path)
            rows.append((layer, True, None))
        except FileNotFoundError as e:
            rows.append((layer, False, str(e)))
    schema = T.StructType([
        T.StructField("layer", T.StringType()),
        T.StructField("present", T.BooleanType()),
        T.StructField("error", T.StringType()),
    ])
    return spark.createDataFrame(rows, schema)


def rows_guard(spark: SparkSession, root: str) -> DataFrame:
    """Run the empty-input guard on the raw files and on each fetch run's
    raw snapshot; a run whose snapshot holds no records would stop its
    refine stage before anything is overwritten."""
    rows = []
    try:
        require_rows(_docs(spark, root), "bronze_files")
        rows.append(("bronze_files", True))
    except EmptyInputError:
        rows.append(("bronze_files", False))
    with_rows = FeedCut(tables.feed_pages(spark, root)).page_counts().select("run_id").distinct()
    runs = tables.fetch_runs(spark, root).select("run_id")
    per_run = runs.join(with_rows.withColumn("ok", F.lit(True)), "run_id", "left").select(
        F.concat(F.lit("run "), F.col("run_id").cast("string")).alias("input"),
        F.coalesce("ok", F.lit(False)).alias("has_rows"),
    )
    head = spark.createDataFrame(rows, "input string, has_rows boolean")
    return head.unionByName(per_run)
