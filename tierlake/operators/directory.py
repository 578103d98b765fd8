"""The whole directory put together from the fetches of its feeds.

Only complete fetch runs count: pages 1, 2, ... with records, then an empty
page. So a fetch that failed, or was cut off by an error reply, never replaces
what an earlier one brought. Where several runs hold a brewery, the newest run
decides.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierlake.functions.geo import valid_coordinates
from tierlake.functions.json import record_fields
from tierlake.functions.text import strip_white, type_key
from tierlake.operators.aggregates import LOCATION, with_location_keys
from tierlake.operators.pages import FeedCut
from tierlake.sources.workspace import landed

_JSON_NUMBER = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
#: Greatest is newest.
RUN_ORDER = ("logical_date", "started_at", "run_id")


def complete_runs(cut: FeedCut, fetch_runs: DataFrame) -> DataFrame:
    """Runs whose feed was read to an empty page, one or more pages with records
    before it: run_id, feed, logical_date and started_at."""
    empty = cut.chosen.where(F.col("body_kind").isin("array", "object", "null")).select("run_id", F.col("page").alias("end_page"))
    whole = cut.runs.where("outcome = 'complete' and kept_pages > 0").join(empty, ["run_id", "end_page"], "left_semi")
    return fetch_runs.select("run_id", "feed", "logical_date", "started_at").join(whole.select("run_id"), "run_id", "left_semi")


def _newest(fields: Sequence[str]) -> Column:
    """Of a brewery's records, the one of the newest run, there the first served."""
    return F.max_by(F.struct(*fields), F.struct(*RUN_ORDER, -F.col("page"), -F.col("pos"))).alias("newest")


def _records(cut: FeedCut, runs: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Records with an id of the given runs, their fields as text."""
    found = cut.records(runs).where("brewery_id is not null")
    read = found.select("run_id", "page", "pos", "brewery_id", record_fields("record", list(fields)).alias("r"))
    return read.select("run_id", "page", "pos", "brewery_id", "r.*").join(runs, "run_id")


def latest_directory(pages: DataFrame, fetch_runs: DataFrame) -> DataFrame:
    """One row per brewery of the feeds' latest complete runs, with the feed and
    run it comes from. Coordinates are numbers also where the feed sends text."""
    cut = FeedCut(pages)
    last = F.max_by(F.struct(*RUN_ORDER), F.struct(*RUN_ORDER)).alias("last")
    runs = landed(complete_runs(cut, fetch_runs).groupBy("feed").agg(last).select("feed", "last.*"), "latest-runs")
    fields = ["name", "brewery_type", "city", "state", "country"]
    records = _records(cut, runs, [*fields, "latitude", "longitude"])
    newest = records.groupBy("brewery_id").agg(_newest(["feed", "run_id", *fields, "latitude", "longitude"]))
    return newest.select("brewery_id", "newest.*").withColumns(
        {c: F.when(F.col(c).rlike(_JSON_NUMBER), F.trim(c).try_cast("double")) for c in ("latitude", "longitude")}
    )


def daily_counts(pages: DataFrame, fetch_runs: DataFrame, count_col: str = "brewery_count") -> DataFrame:
    """Breweries per day, type and location keys, from the first to the last day
    of a complete run. A feed shows its latest complete run until the next one,
    so days without one leave no hole.

    A brewery is counted by the span of days its record is shown, not day by
    day. Only where the runs of several feeds show it at once do single days
    decide which record is the newest.
    """
    cut = FeedCut(pages)
    runs = complete_runs(cut, fetch_runs)
    last = F.max_by(F.struct("run_id", "started_at"), F.struct("started_at", "run_id")).alias("last")
    shown = runs.groupBy("feed", "logical_date").agg(last).select("feed", "logical_date", "last.*")
    following = F.lead("logical_date").over(Window.partitionBy("feed").orderBy("logical_date"))
    # The end of the series is one value, which Spark works out once.
    end = runs.select(F.max("logical_date")).scalar()
    until = shown.withColumn("until", F.coalesce(F.date_sub(following, 1), end)).drop("feed").where("logical_date is not null")
    until = landed(until, "shown-runs")
    fields = ["brewery_type", *LOCATION]
    keyed = with_location_keys(_records(cut, until, fields))
    once = keyed.groupBy("brewery_id", *RUN_ORDER, "until").agg(_newest(fields))

    by_run = Window.partitionBy("brewery_id").orderBy(*RUN_ORDER)
    shown_before = F.max("until").over(by_run.rowsBetween(Window.unboundedPreceding, -1)) >= F.col("logical_date")
    shown_after = F.lead("logical_date").over(by_run) <= F.col("until")
    days = F.transform(F.sequence("logical_date", "until"), lambda day: F.struct(day.alias("first"), day.alias("last")))
    span = F.array(F.struct(F.col("logical_date").alias("first"), F.col("until").alias("last")))
    shared = F.coalesce(shown_before, F.lit(False)) | F.coalesce(shown_after, F.lit(False))
    spans = once.withColumn("shared", shared).select(
        "brewery_id", *RUN_ORDER, "newest", F.inline(F.when(F.col("shared"), days).otherwise(span))
    )
    listed = spans.groupBy("brewery_id", "first", "last").agg(F.max_by("newest", F.struct(*RUN_ORDER)).alias("newest"))
    return _by_day(listed.select("first", "last", "newest.*"), fields, count_col)


def _by_day(spans: DataFrame, keys: Sequence[str], count_col: str) -> DataFrame:
    """Spans of days (first, last) counted per day and keys, from where each begins and ends."""
    ends = F.array(
        F.struct(F.col("first").alias("day"), F.lit(1).alias("change")),
        F.struct(F.date_add("last", 1).alias("day"), F.lit(-1).alias("change")),
    )
    changes = spans.select(*keys, F.inline(ends)).groupBy(*keys, "day").agg(F.sum("change").alias("change"))
    by_day = Window.partitionBy(*keys).orderBy("day")
    counts = changes.select(
        *keys, "day", F.date_sub(F.lead("day").over(by_day), 1).alias("last"), F.sum("change").over(by_day).alias(count_col)
    )
    return counts.where(F.col(count_col) > 0).select(F.explode(F.sequence("day", "last")).alias("day"), *keys, count_col)


def master_records(records: DataFrame, types: DataFrame) -> DataFrame:
    """One clean row per brewery, each field from its newest record with a
    usable value: text that is not blank, a known type, valid coordinates and
    the location with the most keys. One aggregation, so breweries with very
    many records are combined before the shuffle."""
    order = ("snapshot_date", "landed_at", "record_id")
    known = types.select(F.col("brewery_type").alias("type_key")).distinct().withColumn("is_known", F.lit(True))
    rows = with_location_keys(records).withColumn("type_key", type_key("brewery_type")).join(known, "type_key", "left")

    def newest(value: str | Column, usable: Column) -> Column:
        return F.max_by(value, F.when(usable, F.struct(*order)))

    texts = [newest(c, strip_white(c) != "").alias(c) for c in ("name", "phone", "website_url")]
    keys = sum((F.col(c).isNotNull().cast("int") for c in LOCATION), F.lit(0))
    return (
        rows.groupBy("brewery_id")
        .agg(
            *texts,
            newest("type_key", F.col("is_known")).alias("brewery_type"),
            newest(F.struct("latitude", "longitude"), valid_coordinates()).alias("point"),
            F.max_by(F.struct(*LOCATION), F.struct(keys, *order)).alias("place"),
            F.max("snapshot_date").alias("last_seen"),
        )
        .select(
            "brewery_id", "name", "brewery_type", "place.*", "point.latitude", "point.longitude", "phone", "website_url", "last_seen"
        )
    )
