"""The lake's stage jobs: ingest (bronze), refine (silver), publish (gold),
and a refresh that runs them in order.

Transforms are pure DataFrame functions; each job only reads, calls them,
checks its guards and writes. Paths and column names are parameters, and
one run time is stamped on everything a run writes, so tables written by
one run can be told apart from those of another.
"""

from __future__ import annotations

import time
from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tierlake.functions.json import field_text, record_fields
from tierlake.operators.aggregates import LOCATION, count_tables, with_location_keys
from tierlake.operators.checks import require_rows
from tierlake.operators.pages import FeedCut
from tierlake.sources import storage
from tierlake.sources.documents import document_records, read_document_files
from tierlake.sources.workspace import new_area


def now_utc() -> datetime:
    return datetime.now(timezone.utc)


@dataclass(frozen=True)
class LakeConfig:
    """Where the layers live and which columns carry the keys.

    With skip_unreadable, gold tables are published from the silver files that
    can be read, rather than not at all.
    """

    root: str
    location_cols: tuple[str, ...] = LOCATION
    type_col: str = "brewery_type"
    count_col: str = "brewery_count"
    gold_prefix: str = "breweries"
    gold_tables: tuple[str, ...] = field(default=("by_location", "by_type", "by_type_location"))
    bronze_format: str = "text"
    skip_unreadable: bool = True

    @property
    def bronze(self) -> str:
        return f"{self.root}/bronze"

    @property
    def silver(self) -> str:
        return f"{self.root}/silver"

    def gold(self, table: str) -> str:
        return f"{self.root}/gold/{self.gold_prefix}_{table}"

    def layers(self) -> dict[str, tuple[str, str]]:
        """Each layer's name with its path and storage format."""
        out = {"bronze": (self.bronze, self.bronze_format), "silver": (self.silver, "parquet")}
        out.update({f"gold_{t}": (self.gold(t), "parquet") for t in self.gold_tables})
        return out


def open_layer(spark: SparkSession, config: LakeConfig, name: str) -> DataFrame:
    """Open a layer of the lake by its name, with its own format."""
    path, fmt = config.layers()[name]
    storage.require_input(spark, path, fmt)
    return storage.read_layer(spark, path, fmt)


# --- bronze -----------------------------------------------------------------


@dataclass
class IngestResult:
    """What one ingest wrote and found."""

    records: DataFrame
    page_counts: DataFrame
    runs: DataFrame

    @property
    def failed_runs(self) -> DataFrame:
        return self.runs.where(F.col("outcome") == "failed")


class TruncatedFeedError(RuntimeError):
    """A run's feed ended on an error reply, so its snapshot is partial."""


def ledger_path(bronze_path: str) -> str:
    """Where the outcome of each run's ingests is kept, beside the snapshots."""
    return f"{bronze_path.rstrip('/')}_runs"


def _snapshot_lines(records: DataFrame) -> DataFrame:
    """Each record as a line of JSON that also says where it was served."""
    place = [F.lit('{"run_id":'), "run_id", F.lit(',"page":'), "page", F.lit(',"pos":'), "pos"]
    return records.select(F.concat(*place, F.lit(',"record":'), F.coalesce("record", F.lit("null")), F.lit("}")).alias("line"))


def _snapshot_records(lines: DataFrame) -> DataFrame:
    """The records of such lines, their text as it was written."""
    parts = F.split("line", ",", 4)

    def after(name: str, part: int) -> Column:
        return F.substring(parts[part], len(name) + 1, 2**31 - 1)

    text = after('"record":', 3)
    found = lines.select(
        *[c for c in lines.columns if c != "line"],
        after('{"run_id":', 0).cast("bigint").alias("run_id"),
        after('"page":', 1).cast("int").alias("page"),
        after('"pos":', 2).cast("int").alias("pos"),
        F.left(text, F.length(text) - 1).alias("record"),
    )
    return found.withColumn("brewery_id", field_text("record", "id"))


def read_bronze(spark: SparkSession, bronze_path: str) -> DataFrame:
    """Raw records (run_id, record) of every run as its latest ingest left it."""
    latest = spark.read.parquet(ledger_path(bronze_path)).groupBy("run_id").agg(
        F.max("ingest").alias("ingest"), F.max_by("kept_pages", "ingest").alias("kept")
    )
    lines = storage.read_json_lines(spark, bronze_path, "line", {"ingest": "bigint"})
    current = latest.where("kept > 0").select("run_id", "ingest")
    return _snapshot_records(lines).join(current, ["run_id", "ingest"], "left_semi").select("run_id", "record")


def ingest_bronze(pages: DataFrame, bronze_path: str, on_truncated: str = "keep") -> IngestResult:
    """Cut every run's landed responses at its end page and write the runs' raw
    snapshots as JSON Lines (one record per line, every field and null kept).
    They replace those runs' previous snapshots. Failed runs write nothing.

    Each ingest has one folder, however many runs it holds, and a ledger names
    each run's latest ingest. So other runs' snapshots stay untouched, and
    readers skip the replaced ones, which stay on disk.

    The returned records are read back from the snapshots.

    on_truncated='raise' refuses to write when any run ended on an error
    reply (such as a rate-limit reply with a JSON body); the default keeps
    the pages before it, as the feed itself does.
    """
    spark = pages.sparkSession
    cut = FeedCut(pages)
    if on_truncated == "raise" and not cut.runs.where(F.col("outcome") == "truncated").isEmpty():
        raise TruncatedFeedError("a run's feed ended on an error reply")
    ingest = time.time_ns()
    path = f"{bronze_path.rstrip('/')}/ingest={ingest}"
    storage.write_json_lines(_snapshot_lines(cut.records()), path, "line")
    # Written last: only this entry makes the new snapshots count, also that of
    # a run that now keeps no page and so wrote no records.
    ingested = cut.runs.select("run_id", "kept_pages", F.lit(ingest).alias("ingest"))
    ingested.write.mode("append").parquet(ledger_path(bronze_path))
    records = _snapshot_records(storage.read_json_lines(spark, path, "line"))
    return IngestResult(records=records, page_counts=cut.page_counts(), runs=cut.runs)


# --- silver -----------------------------------------------------------------


# Record fields that silver holds as columns of their own, besides the location.
RECORD_FIELDS = ("id", "name", "brewery_type")


def refine_records(
    records: DataFrame,
    run_ts: datetime,
    location_cols: Sequence[str] = LOCATION,
    keep: Sequence[str] = (),
    fields: Sequence[str] = RECORD_FIELDS,
) -> DataFrame:
    """Record fields as text, location keys (slug, '' as NULL), processed_at,
    and `record`, the whole record as JSON text.

    No column's type depends on the data: numbers keep the form they were
    written in, and every field of the record stays readable in `record`.
    """
    found = record_fields("record_text", [*fields, *location_cols])
    cols = [found[c].alias(c) for c in (*fields, *location_cols)]
    refined = records.select(*keep, *cols, F.col("record_text").alias("record"), "corrupt_record")
    return with_location_keys(refined, location_cols).withColumn("processed_at", F.lit(run_ts))


def refine_silver(
    spark: SparkSession,
    docs: DataFrame,
    silver_path: str,
    run_ts: datetime | None = None,
    location_cols: Sequence[str] = LOCATION,
    keep: Sequence[str] = (),
    partition_depth: int | None = None,
) -> DataFrame:
    """Parse raw snapshot documents (rows of `content`), keep malformed ones
    as corrupt rows, key locations and replace the silver table, partitioned
    by the location keys (or by the first partition_depth of them).

    Fails before writing when no rows were read (the check stops at the first
    row). Returns the table as read back, keys typed as strings.
    """
    records = document_records(docs, keep=keep)
    require_rows(records, "bronze layer")
    refined = refine_records(records, run_ts or now_utc(), location_cols, keep)
    keys = list(location_cols[: partition_depth or len(location_cols)])
    storage.write_partitioned(refined, silver_path, keys)
    return storage.read_partitioned(spark, silver_path, keys)


def refine_silver_files(
    spark: SparkSession, bronze_path: str, silver_path: str, skip_unreadable: bool = True, **kw
) -> DataFrame:
    """refine_silver over a folder of raw snapshot files, by default without
    the files that cannot be read."""
    storage.require_input(spark, bronze_path, "text")
    return refine_silver(spark, read_document_files(spark, bronze_path, skip_unreadable), silver_path, **kw)


# --- gold -------------------------------------------------------------------


class ReconciliationError(RuntimeError):
    """A published count table does not sum to its input's row count."""


def reconcile(
    source: DataFrame, tables: dict[str, DataFrame], count_col: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Per table (and key, such as a snapshot date): source_rows, counted_rows, matches."""
    on = list(keys) or ["_all"]
    src = source.withColumn("_all", F.lit(0)).groupBy(*on).agg(F.count(F.lit(1)).alias("source_rows"))
    parts = []
    for name, t in tables.items():
        counted = t.withColumn("_all", F.lit(0)).groupBy(*on).agg(
            F.sum(count_col).cast("long").alias("counted_rows")
        )
        j = src.join(counted, on, "full")
        parts.append(j.select(F.lit(name).alias("table_name"), *keys, "source_rows", "counted_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("matches", F.col("source_rows").eqNullSafe(F.col("counted_rows")))


def publish_gold(
    spark: SparkSession,
    source: DataFrame,
    config: LakeConfig,
    run_ts: datetime | None = None,
    extra_keys: Sequence[str] = (),
) -> dict[str, DataFrame]:
    """Count the source by type and location (and extra keys) and replace the
    three gold tables, one data file each, all stamped with one created_at.

    The finest counts go to the work folder first and all three tables are
    written from there, so the source is aggregated once. Raises
    ReconciliationError, before any table is replaced, if the counts do not
    sum to the source's rows per extra key.
    """
    run_ts = run_ts or now_utc()
    require_rows(source, "silver layer")
    stamp = F.lit(run_ts).alias("created_at")
    tables = count_tables(source, config.type_col, config.location_cols, config.count_col, extra_keys)
    staged = new_area(spark, "gold-counts")
    tables["by_type_location"].write.parquet(staged)
    fine = spark.read.parquet(staged)
    check = reconcile(source, {"by_type_location": fine}, config.count_col, extra_keys)
    if not check.where(~F.col("matches")).isEmpty():
        raise ReconciliationError("the gold counts do not sum to the silver row count")
    keys_of = {
        "by_type_location": [*extra_keys, config.type_col, *config.location_cols],
        "by_location": [*extra_keys, *config.location_cols],
        "by_type": [*extra_keys, config.type_col],
    }
    out = {}
    for name, keys in keys_of.items():
        t = fine.groupBy(*keys).agg(F.sum(config.count_col).cast("long").alias(config.count_col))
        storage.write_single_file(t.select("*", stamp), config.gold(name))
        out[name] = spark.read.parquet(config.gold(name))
    return out


# --- all stages ----------------------------------------------------------------


def refresh(spark: SparkSession, pages: DataFrame, config: LakeConfig, run_ts: datetime | None = None) -> dict[str, DataFrame]:
    """Ingest, refine and publish in order, stopping at the first failure.

    Bronze holds each run's raw snapshot; silver the refined records with
    run_id, partitioned by location; gold the three count tables per run.
    """
    run_ts = run_ts or now_utc()
    ingest_bronze(pages, config.bronze)
    records = read_bronze(spark, config.bronze).select(
        "run_id", F.col("record").alias("record_text"), F.lit(None).cast("string").alias("corrupt_record")
    )
    require_rows(records, "bronze layer")
    refined = refine_records(records, run_ts, config.location_cols, keep=["run_id"])
    storage.write_partitioned(refined, config.silver, list(config.location_cols))
    return publish_silver(spark, config, run_ts, extra_keys=["run_id"], schema=refined.schema)


def publish_silver(
    spark: SparkSession,
    config: LakeConfig,
    run_ts: datetime | None = None,
    extra_keys: Sequence[str] = (),
    schema: StructType | None = None,
) -> dict[str, DataFrame]:
    """Publish the gold tables from the silver table as it is stored. Its
    schema, if known, saves a look at its files."""
    silver = storage.read_partitioned(
        spark, config.silver, list(config.location_cols), skip_unreadable=config.skip_unreadable, schema=schema
    )
    return publish_gold(spark, silver, config, run_ts, extra_keys)
