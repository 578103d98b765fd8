"""Restartable jobs that apply weekly snapshots in date order.

Both jobs keep a ledger of what they applied next to their output, write
data before the ledger, and make every write idempotent (partition
overwrite or a new versioned folder), so a job stopped at any point
resumes without losing or doubling rows.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlake.operators.aggregates import LOCATION, with_location_keys
from tierlake.operators.snapshots import BREWERY, DATE, chosen_rows
from tierlake.sources import storage


def _ledger(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return spark.createDataFrame([], schema)
        raise


def pending_dates(source: DataFrame, ledger: DataFrame, redo: Sequence = ()) -> list:
    """Snapshot dates in the source that the ledger does not hold, plus any
    dates asked to be redone, in order. Dates are few (one per week), so
    they are listed on the driver."""
    todo = source.select(DATE).distinct().join(ledger.select(DATE), DATE, "left_anti")
    dates = {r[0] for r in todo.collect()} | set(redo)
    return sorted(dates)


# Ledger of the date-partitioned silver table: the current refresh of each date.
LEDGER_SCHEMA = f"{DATE} date, refresh string"


def refine_by_date(
    spark: SparkSession,
    source: DataFrame,
    silver_path: str,
    run_ts: datetime,
    redo: Sequence = (),
    dates_per_step: int = 8,
    location_cols: Sequence[str] = LOCATION,
    stop_after_steps: int | None = None,
    location_depth: int = 1,
) -> DataFrame:
    """Refine only snapshot dates not yet refined (and any in `redo`),
    replacing just those dates, and record each step's dates in a ledger.
    Returns the silver table as read back.

    The table is partitioned by snapshot date, a refresh folder, then the
    first location_depth location keys (country by default, which keeps the
    folder count proportional to dates times countries). Each step appends
    its dates under a new refresh folder and then records, per date, which
    refresh is current; readers take only the current refresh of each date
    (read_refined). So a re-refined date is replaced whole, locations that
    left it included, late rows are taken in, and a step stopped before its
    ledger entry leaves nothing visible.
    """
    ledger_path = f"{silver_path}/_refined_dates"
    table_path = f"{silver_path}/table"
    ledger = _ledger(spark, ledger_path, LEDGER_SCHEMA)
    todo = pending_dates(source, ledger, redo)
    keys = [DATE, "refresh", *location_cols[:location_depth]]
    for step, start in enumerate(range(0, len(todo), dates_per_step)):
        if stop_after_steps is not None and step >= stop_after_steps:
            break
        chunk = todo[start : start + dates_per_step]
        refresh = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        rows = source.where(F.col(DATE).isin(chunk))
        refined = with_location_keys(rows, location_cols).withColumns(
            {"processed_at": F.lit(run_ts), "refresh": F.lit(refresh)}
        )
        refined.hint("rebalance", *keys).write.mode("append").partitionBy(*keys).parquet(table_path)
        done = spark.createDataFrame([(d, refresh) for d in chunk], LEDGER_SCHEMA)
        done.write.mode("append").parquet(ledger_path)
    return read_refined(spark, silver_path, location_cols[:location_depth])


def read_refined(spark: SparkSession, silver_path: str, location_keys: Sequence[str] = LOCATION[:1]) -> DataFrame:
    """The date-partitioned silver table: each date's current refresh only."""
    current = (
        spark.read.schema(LEDGER_SCHEMA)
        .parquet(f"{silver_path}/_refined_dates")
        .groupBy(DATE)
        .agg(F.max("refresh").alias("refresh"))
    )
    keys = [DATE, "refresh", *location_keys]
    table = storage.read_partitioned(spark, f"{silver_path}/table", keys, {DATE: "date"})
    # A step adds one name; as plain values they keep the scan out of older folders.
    names = [r[0] for r in current.select("refresh").distinct().collect()]
    return table.where(F.col("refresh").isin(names)).join(current, [DATE, "refresh"], "left_semi").drop("refresh")


def merge_current(
    spark: SparkSession,
    source: DataFrame,
    state_path: str,
    cols: Sequence[str],
    dates_per_step: int = 8,
    stop_after_steps: int | None = None,
) -> DataFrame:
    """Keep a current table by applying snapshots in date order as upserts,
    deleting breweries a newer snapshot no longer lists.

    A step applies the next dates after the ledger's last applied date. Since
    each snapshot lists the whole directory, the table after a step is the
    chosen rows of its newest date; first_seen comes from a table of every
    id ever seen, so a brewery that leaves and returns keeps its first date.
    Each step writes new versioned folders, then appends its last date to
    the ledger; readers follow the ledger, so a stopped step is invisible.
    """
    ledger_path = f"{state_path}/_applied"
    ledger = _ledger(spark, ledger_path, f"{DATE} date, version bigint")
    last = ledger.agg(F.max(DATE).alias("d"), F.max("version").alias("v")).first()
    dates = source.select(DATE).distinct()
    if last.d is not None:
        dates = dates.where(F.col(DATE) > F.lit(last.d))
    todo = sorted(r[0] for r in dates.collect())
    version = last.v or 0
    for step, start in enumerate(range(0, len(todo), dates_per_step)):
        if stop_after_steps is not None and step >= stop_after_steps:
            break
        chunk = todo[start : start + dates_per_step]
        newest = chunk[-1]
        seen_new = source.where(F.col(DATE).isin(chunk)).groupBy(BREWERY).agg(F.min(DATE).alias("first_seen"))
        if version:
            old_seen = spark.read.parquet(f"{state_path}/seen/v={version}")
            seen_new = old_seen.unionByName(seen_new).groupBy(BREWERY).agg(F.min("first_seen").alias("first_seen"))
        pick = [c for c in ("landed_at", "record_id") if c not in cols]
        rows = source.where(F.col(DATE) == F.lit(newest)).select(BREWERY, DATE, *pick, *cols)
        current = chosen_rows(rows).select(BREWERY, *cols)
        version += 1
        seen_new.write.mode("overwrite").parquet(f"{state_path}/seen/v={version}")
        seen = spark.read.parquet(f"{state_path}/seen/v={version}")
        current.join(seen, BREWERY).write.mode("overwrite").parquet(f"{state_path}/current/v={version}")
        spark.createDataFrame([(newest, version)], f"{DATE} date, version bigint").write.mode("append").parquet(
            ledger_path
        )
    if not version:
        return spark.createDataFrame([], source.select(BREWERY, *cols).schema).withColumn(
            "first_seen", F.lit(None).cast("date")
        )
    return spark.read.parquet(f"{state_path}/current/v={version}")


def _history(spark: SparkSession, state_path: str, step: int) -> DataFrame:
    """The history after a step: its open versions, and those closed up to then."""
    steps = spark.read.parquet(f"{state_path}/history")
    counts = (F.col("step") == step) | ((F.col("step") < step) & (F.col("open") == 0))
    return steps.where(counts).drop("step", "open")


def merge_history(
    spark: SparkSession,
    source: DataFrame,
    state_path: str,
    tracked: Sequence[str],
    dates_per_step: int = 8,
    stop_after_steps: int | None = None,
) -> DataFrame:
    """Keep a type-2 history by merging snapshots in date order.

    A version is a run of consecutive snapshot dates on which a brewery is
    present with equal tracked attributes. Each step takes the next dates
    after the ledger's last applied date and seeds every open version as a
    row on that date; the gaps-and-islands window of the one-shot history
    then extends open versions, closes those that changed or vanished
    (valid_to is the next snapshot date), and numbers new versions after the
    brewery's highest (the open version is always the highest). Steps write
    a new folder, with the versions they closed and all open ones, and then the
    ledger, so a stopped step leaves no trace and a restart resumes. Versions
    closed earlier stay where they are.
    """
    from pyspark.sql import Window

    ledger_path = f"{state_path}/_applied"
    ledger = _ledger(spark, ledger_path, f"{DATE} date, version bigint")
    last = ledger.agg(F.max(DATE).alias("d"), F.max("version").alias("v")).first()
    dates = source.select(DATE).distinct()
    if last.d is not None:
        dates = dates.where(F.col(DATE) > F.lit(last.d))
    todo = sorted(r[0] for r in dates.collect())
    version, prev_date = last.v or 0, last.d
    attrs = list(tracked)
    cols = [BREWERY, "version", "valid_from", "valid_to", "last_date", *attrs]
    w = Window.partitionBy(BREWERY).orderBy("idx")
    same = F.lit(True)
    for c in attrs:
        same = same & F.col(c).eqNullSafe(F.col(f"p_{c}"))
    for step, start in enumerate(range(0, len(todo), dates_per_step)):
        if stop_after_steps is not None and step >= stop_after_steps:
            break
        chunk = todo[start : start + dates_per_step]
        step_dates = ([prev_date] if prev_date is not None else []) + chunk
        idx = spark.createDataFrame(list(enumerate(step_dates)), f"idx int, {DATE} date")
        rows = chosen_rows(
            source.where(F.col(DATE).isin(chunk)).select(BREWERY, DATE, "landed_at", "record_id", *attrs)
        ).select(BREWERY, DATE, *attrs, F.lit(False).alias("seed"), F.lit(None).cast("date").alias("seed_from"))
        if version:
            state = _history(spark, state_path, version)
            seeds = state.where(F.col("valid_to").isNull()).select(
                BREWERY, F.col("last_date").alias(DATE), *attrs, F.lit(True).alias("seed"),
                F.col("valid_from").alias("seed_from"),
            )
            top = state.groupBy(BREWERY).agg(F.max("version").alias("top"))
            rows = rows.unionByName(seeds).join(top, BREWERY, "left")
        else:
            rows = rows.withColumn("top", F.lit(None).cast("int"))
        rows = rows.join(idx, DATE).withColumns({f"p_{c}": F.lag(c).over(w) for c in [*attrs, "idx"]})
        starts = F.when(F.col("seed"), F.lit(0)).otherwise(
            F.coalesce((~((F.col("p_idx") == F.col("idx") - 1) & same)).cast("int"), F.lit(1))
        )
        numbered = rows.withColumn("starts", starts).withColumn(
            "version",
            F.coalesce("top", F.lit(0)) + F.sum("starts").over(w.rowsBetween(Window.unboundedPreceding, 0)),
        )
        grouped = numbered.groupBy(BREWERY, "version").agg(
            F.coalesce(F.min("seed_from"), F.min(DATE)).alias("valid_from"),
            F.max("idx").alias("last_idx"),
            F.max(DATE).alias("last_date"),
            F.min_by(F.struct(*attrs), F.col("idx")).alias("a"),
        )
        nxt = idx.select((F.col("idx") - 1).alias("last_idx"), F.col(DATE).alias("valid_to"))
        touched = grouped.join(nxt, "last_idx", "left").select(
            BREWERY, F.col("version").cast("int").alias("version"), "valid_from", "valid_to", "last_date", "a.*"
        )
        version += 1
        touched.select(*cols, F.col("valid_to").isNull().cast("int").alias("open")).write.mode("overwrite").partitionBy(
            "open"
        ).parquet(f"{state_path}/history/step={version}")
        spark.createDataFrame([(chunk[-1], version)], f"{DATE} date, version bigint").write.mode("append").parquet(
            ledger_path
        )
        prev_date = chunk[-1]
    if not version:
        raise ValueError("no snapshots to merge")
    out = _history(spark, state_path, version)
    return out.withColumn("is_current", F.col("valid_to").isNull())
