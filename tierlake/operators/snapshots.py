"""Weekly snapshots of a directory: current rows, history and changes.

A brewery may be served twice within one snapshot; its chosen row for a
date is the one that landed last (greatest landed_at, then record_id).
Choosing is a max_by aggregate, so it combines map-side. History windows
are partitioned by brewery, whose rows are bounded by the number of
snapshot dates. Joins with the list of dates carry no broadcast hint: AQE
broadcasts it once its measured size is known to be small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BREWERY = "brewery_id"
DATE = "snapshot_date"

# Attributes whose change makes a new version of a brewery.
TRACKED = (
    "name",
    "brewery_type",
    "address_1",
    "city",
    "state",
    "country",
    "postal_code",
    "phone",
    "website_url",
    "latitude",
    "longitude",
)


def latest_rows(df: DataFrame, date_col: str = DATE) -> DataFrame:
    """Rows of the greatest snapshot date (a scalar subquery on the date)."""
    latest = df.select(F.max(date_col)).scalar()
    return df.where(F.col(date_col) == latest)


def chosen_rows(df: DataFrame, keys: Sequence[str] = (BREWERY, DATE)) -> DataFrame:
    """One row per key: the row with the greatest (landed_at, record_id)."""
    others = [c for c in df.columns if c not in keys]
    pick = F.max_by(F.struct(*others), F.struct("landed_at", "record_id"))
    return df.groupBy(*keys).agg(pick.alias("_r")).select(*keys, "_r.*")


def date_index(df: DataFrame, date_col: str = DATE) -> DataFrame:
    """Distinct snapshot dates numbered from 0 in order: date_col, idx."""
    dates = df.select(date_col).distinct()
    return dates.withColumn("idx", F.row_number().over(Window.orderBy(date_col)) - 1)


def _same(cols: Sequence[str], prefix: str) -> F.Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).eqNullSafe(F.col(f"{prefix}{c}"))
    return cond


def lifetime(df: DataFrame) -> DataFrame:
    """Per brewery: first_seen, last_seen, snapshots, records, still_listed."""
    latest = df.select(F.max(DATE)).scalar()
    return df.groupBy(BREWERY).agg(
        F.min(DATE).alias("first_seen"),
        F.max(DATE).alias("last_seen"),
        F.countDistinct(DATE).alias("snapshots"),
        F.count(F.lit(1)).alias("records"),
    ).withColumn("still_listed", F.col("last_seen") == latest)


def _indexed_chosen(df: DataFrame, tracked: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    dates = date_index(df)
    chosen = chosen_rows(df.select(BREWERY, DATE, "landed_at", "record_id", *tracked))
    return chosen.join(dates, DATE), dates


def version_history(df: DataFrame, tracked: Sequence[str] = TRACKED) -> DataFrame:
    """Type-2 history: one row per maximal run of consecutive snapshot dates
    on which a brewery is present with equal tracked attributes."""
    rows, dates = _indexed_chosen(df, tracked)
    w = Window.partitionBy(BREWERY).orderBy("idx")
    prev = {f"p_{c}": F.lag(c).over(w) for c in [*tracked, "idx"]}
    flagged = rows.withColumns(prev)
    starts = ~((F.col("p_idx") == F.col("idx") - 1) & _same(tracked, "p_"))
    flagged = flagged.withColumn("starts", F.coalesce(starts, F.lit(True)).cast("int"))
    flagged = flagged.withColumn(
        "version", F.sum("starts").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    versions = flagged.groupBy(BREWERY, "version").agg(
        F.min(DATE).alias("valid_from"),
        F.max("idx").alias("last_idx"),
        F.min_by(F.struct(*tracked), F.col("idx")).alias("a"),
    )
    nxt = dates.select(F.col(DATE).alias("valid_to"), (F.col("idx") - 1).alias("last_idx"))
    out = versions.join(nxt, "last_idx", "left")
    return out.select(
        BREWERY,
        F.col("version").cast("int").alias("version"),
        "valid_from",
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
        "a.*",
    )


def snapshot_changes(df: DataFrame, tracked: Sequence[str] = TRACKED) -> DataFrame:
    """Breweries added, removed or changed between neighbouring snapshot dates."""
    rows, dates = _indexed_chosen(df, tracked)
    max_idx = dates.select(F.max("idx")).scalar()
    w = Window.partitionBy(BREWERY).orderBy("idx")
    prev = {f"p_{c}": F.lag(c).over(w) for c in [*tracked, "idx"]}
    rows = rows.withColumns(prev).withColumn("n_idx", F.lead("idx").over(w))
    present_before = F.col("p_idx") == F.col("idx") - 1
    added = rows.where((F.col("idx") > 0) & ~F.coalesce(present_before, F.lit(False))).select(
        BREWERY, "idx", F.lit("added").alias("change")
    )
    changed = rows.where(present_before & ~_same(tracked, "p_")).select(
        BREWERY, "idx", F.lit("changed").alias("change")
    )
    gone_next = F.col("n_idx").isNull() | (F.col("n_idx") != F.col("idx") + 1)
    removed = rows.where(gone_next & (F.col("idx") < max_idx)).select(
        BREWERY, (F.col("idx") + 1).alias("idx"), F.lit("removed").alias("change")
    )
    out = added.unionByName(changed).unionByName(removed)
    return out.join(dates, "idx").select(DATE, BREWERY, "change")


def first_listing(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per brewery: its first snapshot date and the given columns of its
    chosen row on that date."""
    chosen = chosen_rows(df.select(BREWERY, DATE, "landed_at", "record_id", *cols))
    return chosen.groupBy(BREWERY).agg(
        F.min_by(F.struct(DATE, *cols), F.col(DATE)).alias("f")
    ).select(BREWERY, "f.*")
