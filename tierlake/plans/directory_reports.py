"""Reports over the weekly snapshot archive (`brewery_snapshots`).

Each function takes a session and the folder holding the landed tables and
returns a lazy DataFrame. Only the columns a report needs are read, so the
Parquet scan prunes the rest; "current" reports filter on the greatest
snapshot date, which Spark evaluates once as a scalar subquery.
"""

from __future__ import annotations

import logging
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierlake.functions.geo import valid_coordinates
from tierlake.functions.text import (
    fold_accents,
    location_key,
    nfc,
    replace_runs,
    slug,
    strip_white,
    trim_spaces,
    type_key,
    unicode_lower,
)
from tierlake.functions.web import url_host
from tierlake.operators import geo, matching, quality, sketches, snapshots as snap
from tierlake.operators.aggregates import LOCATION, count_by, rollup_counts, with_location_keys
from tierlake.operators.checks import describe_schema, preview, row_counts
from tierlake.operators.nearest import nearest_neighbours
from tierlake.operators.spelling import similar_names
from tierlake.sources import tables
from tierlake.sources.workspace import new_area

log = logging.getLogger(__name__)

# Run time stamped by the stamping reports unless the caller passes one.
DEFAULT_RUN_TS = datetime(2026, 7, 1, tzinfo=timezone.utc)


def _snap(spark: SparkSession, root: str) -> DataFrame:
    return tables.snapshots(spark, root)


# --- slugs and string functions ----------------------------------------------


def slug_values(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct raw location name with its slug."""
    return quality.slug_table(_snap(spark, root))


def trimmed_cities(spark: SparkSession, root: str) -> DataFrame:
    return _snap(spark, root).select("record_id", trim_spaces("city").alias("city_trimmed"))


def lowered_cities(spark: SparkSession, root: str) -> DataFrame:
    return _snap(spark, root).select("record_id", unicode_lower("city").alias("city_lower"))


def replaced_cities(spark: SparkSession, root: str) -> DataFrame:
    return _snap(spark, root).select("record_id", replace_runs("city").alias("city_replaced"))


def normalized_locations(spark: SparkSession, root: str, cols=LOCATION) -> DataFrame:
    """Location columns replaced by their slugs, other columns unchanged."""
    df = _snap(spark, root).select("record_id", "brewery_id", "name", *LOCATION)
    return df.withColumns({c: slug(c) for c in cols})


def accent_folded_slugs(spark: SparkSession, root: str) -> DataFrame:
    """Slugs of accent-folded names, so composed, decomposed and unaccented
    spellings meet. Folding runs on distinct names only."""
    raw = quality.raw_values(_snap(spark, root)).select("raw").distinct()
    return raw.withColumn("folded_slug", slug(fold_accents("raw")))


# --- counts ---------------------------------------------------------------------


def location_counts(spark: SparkSession, root: str) -> DataFrame:
    df = with_location_keys(_snap(spark, root).select(*LOCATION))
    return count_by(df, LOCATION)


def type_counts(spark: SparkSession, root: str) -> DataFrame:
    return count_by(_snap(spark, root).select("brewery_type"), ["brewery_type"])


def type_location_counts(spark: SparkSession, root: str) -> DataFrame:
    df = with_location_keys(_snap(spark, root).select("brewery_type", *LOCATION))
    return count_by(df, ["brewery_type", *LOCATION])


def location_rollup(spark: SparkSession, root: str) -> DataFrame:
    return rollup_counts(with_location_keys(_snap(spark, root).select(*LOCATION)))


def landed_row_counts(spark: SparkSession, root: str) -> DataFrame:
    names = ["fetch_runs", "feed_pages", "bronze_files", "brewery_snapshots"]
    return row_counts({n: tables.load_table(spark, root, n) for n in names})


def processed_stamp(spark: SparkSession, root: str, run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    return _snap(spark, root).select("record_id", F.lit(run_ts).alias("processed_at"))


def created_stamp(spark: SparkSession, root: str, run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    return type_counts(spark, root).withColumn("created_at", F.lit(run_ts))


def first_rows(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    df = _snap(spark, root).select("record_id", "brewery_id", "name", "city")
    return preview(df, n, ["record_id"])


def snapshot_schema(spark: SparkSession, root: str) -> DataFrame:
    return describe_schema(spark, _snap(spark, root))


# --- the latest snapshot --------------------------------------------------------


def _current(spark: SparkSession, root: str, *cols: str) -> DataFrame:
    return snap.latest_rows(_snap(spark, root).select("snapshot_date", *cols))


def current_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct breweries of the latest snapshot by type key and location."""
    df = _current(spark, root, "brewery_id", "brewery_type", *LOCATION)
    df = with_location_keys(df).withColumn("brewery_type", type_key("brewery_type"))
    return df.groupBy("brewery_type", *LOCATION).agg(F.countDistinct("brewery_id").alias("brewery_count"))


def top_cities(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """Per country, the k cities (state, city keys) with most breweries."""
    df = with_location_keys(_current(spark, root, "brewery_id", *LOCATION))
    df = df.where(F.col("country").isNotNull() & F.col("city").isNotNull())
    counts = df.groupBy(*LOCATION).agg(F.countDistinct("brewery_id").alias("brewery_count"))
    w = Window.partitionBy("country").orderBy(
        F.desc("brewery_count"), F.asc_nulls_first("state"), F.asc_nulls_first("city")
    )
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("country", F.col("rank").cast("int"), "state", "city", "brewery_count")


def type_shares(spark: SparkSession, root: str) -> DataFrame:
    """Share of each type key among a state's distinct breweries."""
    df = _current(spark, root, "brewery_id", "brewery_type", "country", "state")
    df = with_location_keys(df, ["country", "state"]).withColumn("brewery_type", type_key("brewery_type"))
    per_type = df.groupBy("country", "state", "brewery_type").agg(
        F.countDistinct("brewery_id").alias("brewery_count")
    )
    per_state = df.groupBy(F.col("country").alias("_c"), F.col("state").alias("_s")).agg(
        F.countDistinct("brewery_id").alias("_n")
    )
    j = per_type.join(
        per_state, per_type.country.eqNullSafe(per_state._c) & per_type.state.eqNullSafe(per_state._s)
    )
    return j.select("country", "state", "brewery_type", "brewery_count",
                    (F.col("brewery_count") / F.col("_n")).alias("share"))


def partition_skew(spark: SparkSession, root: str, top: int = 10) -> DataFrame:
    """The largest location partitions with their share of all rows."""
    df = with_location_keys(_snap(spark, root).select(*LOCATION))
    total = df.select(F.count(F.lit(1))).scalar()
    counts = count_by(df, LOCATION)
    order = [F.desc("record_count"), *[F.asc_nulls_first(c) for c in LOCATION]]
    best = counts.orderBy(*order).limit(top)
    ranked = best.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", *LOCATION, "record_count", (F.col("record_count") / total).alias("share"))


def website_hosts(spark: SparkSession, root: str) -> DataFrame:
    df = _current(spark, root, "brewery_id", "website_url").withColumn("host", url_host("website_url"))
    df = df.where(F.col("host").isNotNull() & (F.col("host") != ""))
    return df.groupBy("host").agg(F.countDistinct("brewery_id").alias("brewery_count"))


def open_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Per country key: distinct open breweries and the others."""
    df = _current(spark, root, "brewery_id", "brewery_type", "country")
    df = df.select("brewery_id", location_key("country").alias("country"), type_key("brewery_type").alias("t"))
    types = (tables.brewery_types(spark, root).where(F.col("is_open")).select(
        F.col("brewery_type").alias("t"), F.lit(1).alias("open")
    ))
    flagged = df.join(types, "t", "left")
    per = flagged.groupBy("country", "brewery_id").agg(F.max(F.coalesce("open", F.lit(0))).alias("o"))
    return per.groupBy("country").agg(
        F.sum("o").cast("long").alias("open_breweries"),
        F.sum(1 - F.col("o")).cast("long").alias("other_breweries"),
    )


def alias_resolved(spark: SparkSession, root: str) -> DataFrame:
    """Distinct breweries per country and state after resolving aliases."""
    df = _current(spark, root, "brewery_id", "country", "state")
    aliases = tables.location_aliases(spark, root)
    out = df
    for col in ("country", "state"):
        clean = strip_white(nfc(col))
        lookup = (aliases.where(F.col("kind") == col).select(
            F.col("alias").alias(f"_a_{col}"), F.col("canonical").alias(f"_k_{col}")
        ))
        out = out.withColumn(f"_v_{col}", clean).join(lookup, F.col(f"_v_{col}") == F.col(f"_a_{col}"), "left")
        out = out.withColumn(col, location_key(F.coalesce(f"_k_{col}", f"_v_{col}")))
    return out.groupBy("country", "state").agg(F.countDistinct("brewery_id").alias("brewery_count"))


# --- quality ---------------------------------------------------------------------


def slug_collision_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.slug_collisions(_snap(spark, root).select("city"))


def destroyed_names(spark: SparkSession, root: str) -> DataFrame:
    return quality.destroyed_names(_snap(spark, root).select(*LOCATION))


def type_variant_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.type_variants(_snap(spark, root).select("brewery_type"), tables.brewery_types(spark, root))


def type_quarantine(spark: SparkSession, root: str, quarantine_path: str | None = None) -> DataFrame:
    """Records with a missing or unknown type, written to a side table and read back."""
    df = _snap(spark, root).select("record_id", "brewery_id", "brewery_type")
    bad, _passed = quality.type_quarantine(df, tables.brewery_types(spark, root))
    path = quarantine_path or new_area(spark, "type_quarantine")
    bad.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def completeness(spark: SparkSession, root: str) -> DataFrame:
    return quality.field_completeness(_snap(spark, root))


def coordinate_quarantine(spark: SparkSession, root: str, quarantine_path: str | None = None) -> DataFrame:
    df = _snap(spark, root).select("record_id", "brewery_id", "latitude", "longitude")
    bad = quality.invalid_coordinates(df)
    path = quarantine_path or new_area(spark, "coordinate_quarantine")
    bad.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# --- history ----------------------------------------------------------------------


def lifetimes(spark: SparkSession, root: str) -> DataFrame:
    return snap.lifetime(_snap(spark, root).select("brewery_id", "snapshot_date"))


def new_per_week(spark: SparkSession, root: str) -> DataFrame:
    df = _snap(spark, root).select("brewery_id", "snapshot_date", "landed_at", "record_id", "country")
    first = snap.first_listing(df, ["country"])
    start = df.select(F.min("snapshot_date")).scalar()
    first = first.where(F.col("snapshot_date") != start).withColumn("country", location_key("country"))
    return first.groupBy("snapshot_date", "country").agg(F.count(F.lit(1)).alias("new_breweries"))


def type_trend(spark: SparkSession, root: str) -> DataFrame:
    """Distinct breweries per date and type key, with the change from the previous date."""
    df = _snap(spark, root).select("snapshot_date", "brewery_id", type_key("brewery_type").alias("brewery_type"))
    counts = df.groupBy("snapshot_date", "brewery_type").agg(F.countDistinct("brewery_id").alias("brewery_count"))
    dates = snap.date_index(df)
    cur = counts.join(dates, "snapshot_date")
    prev = cur.select(
        (F.col("idx") + 1).alias("idx"), F.col("brewery_type").alias("_t"), F.col("brewery_count").alias("_p")
    )
    j = cur.join(prev, (cur.idx == prev.idx) & cur.brewery_type.eqNullSafe(prev._t), "left")
    change = F.when(cur.idx == 0, F.lit(None)).otherwise(F.col("brewery_count") - F.coalesce("_p", F.lit(0)))
    return j.select("snapshot_date", "brewery_type", "brewery_count", change.cast("long").alias("change"))


def market_moves(spark: SparkSession, root: str) -> DataFrame:
    """Per date after the first, country and state key: open breweries, and
    those that opened or closed there since the date before.

    Each open brewery counts on its date and once more, as the one before, on
    the next, so one grouping compares both dates without a self-join.
    """
    df = _snap(spark, root).select("brewery_id", "snapshot_date", "landed_at", "record_id", "brewery_type", "country", "state")
    open_types = tables.brewery_types(spark, root).where("is_open").select(F.col("brewery_type").alias("type"))
    dates = snap.date_index(df)
    places = (
        snap.chosen_rows(df)
        .withColumn("type", type_key("brewery_type"))
        .join(open_types, "type", "left_semi")
        .join(dates, "snapshot_date")
        .select("brewery_id", location_key("country").alias("country"), location_key("state").alias("state"), "idx")
    )
    now, before = F.lit(1).alias("now"), F.lit(0).alias("before")
    both = places.select("*", now, before).unionByName(
        places.withColumn("idx", F.col("idx") + 1).select("*", F.lit(0).alias("now"), F.lit(1).alias("before"))
    )
    moves = both.groupBy("brewery_id", "country", "state", "idx").agg(F.max("now").alias("now"), F.max("before").alias("before"))
    counts = moves.where("idx > 0").groupBy("idx", "country", "state").agg(
        F.sum("now").alias("open_count"),
        F.sum(F.greatest(F.col("now") - F.col("before"), F.lit(0))).alias("opened"),
        F.sum(F.greatest(F.col("before") - F.col("now"), F.lit(0))).alias("closed"),
    )
    return counts.join(dates, "idx").select("snapshot_date", "country", "state", "open_count", "opened", "closed")


def late_landings(spark: SparkSession, root: str) -> DataFrame:
    df = _snap(spark, root).select("snapshot_date", "landed_at")
    delay_us = F.unix_micros("landed_at") - F.unix_date("snapshot_date").cast("long") * 86_400_000_000
    return df.groupBy("snapshot_date").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum((delay_us > 86_400_000_000).cast("long")).alias("late_records"),
        (F.max(delay_us) / 3_600_000_000).alias("max_delay_hours"),
    )


def version_history(spark: SparkSession, root: str, state_path: str | None = None) -> DataFrame:
    """Type-2 history merged snapshot by snapshot: a first run stopped
    after one step, then a restart that merges the rest."""
    from tierlake.plans.history import merge_history

    df = _snap(spark, root).select("brewery_id", "snapshot_date", "landed_at", "record_id", *snap.TRACKED)
    path = state_path or new_area(spark, "history")
    merge_history(spark, df, path, snap.TRACKED, stop_after_steps=1)
    h = merge_history(spark, df, path, snap.TRACKED)
    return h.select("brewery_id", "version", "valid_from", "valid_to", "is_current",
                    "name", "brewery_type", "phone", "website_url")


def snapshot_diff(spark: SparkSession, root: str) -> DataFrame:
    df = _snap(spark, root).select("brewery_id", "snapshot_date", "landed_at", "record_id", *snap.TRACKED)
    return snap.snapshot_changes(df)


# --- geography -----------------------------------------------------------------------


def grid_density(spark: SparkSession, root: str) -> DataFrame:
    return geo.grid_cells(_current(spark, root, "brewery_id", "latitude", "longitude"))


def coordinate_outliers(spark: SparkSession, root: str) -> DataFrame:
    df = with_location_keys(_current(spark, root, "record_id", "brewery_id", "latitude", "longitude", *LOCATION))
    return geo.coordinate_outliers(df).select("record_id", "brewery_id", "distance_km")


def filled_coordinates(spark: SparkSession, root: str) -> DataFrame:
    df = with_location_keys(_current(spark, root, "record_id", "latitude", "longitude", *LOCATION))
    return geo.fill_coordinates(df).select("record_id", "latitude", "longitude", "filled")


def co_located(spark: SparkSession, root: str, max_km: float = 0.1) -> DataFrame:
    df = _current(spark, root, "brewery_id", "landed_at", "record_id", "latitude", "longitude")
    chosen = snap.chosen_rows(df)
    return geo.near_pairs(chosen, max_km)


# --- duplicates -----------------------------------------------------------------------


def name_duplicates(spark: SparkSession, root: str) -> DataFrame:
    df = with_location_keys(_current(spark, root, "brewery_id", "name", *LOCATION))
    return matching.exact_name_duplicates(df).select(
        "name_key", *LOCATION, "n_breweries", "brewery_ids"
    )


def fuzzy_clusters(spark: SparkSession, root: str) -> DataFrame:
    df = _current(spark, root, "brewery_id", "landed_at", "record_id", "name", *LOCATION)
    chosen = with_location_keys(snap.chosen_rows(df)).where(F.col("city").isNotNull())
    return matching.fuzzy_clusters(chosen)


# --- sketches ---------------------------------------------------------------------------


def approx_cities_per_country(spark: SparkSession, root: str) -> DataFrame:
    df = with_location_keys(_snap(spark, root).select("country", "city"), ["country", "city"])
    return sketches.approx_distinct(df, ["country"], "city", "approx_cities")


def approx_breweries_per_week(spark: SparkSession, root: str) -> DataFrame:
    df = _snap(spark, root).select("snapshot_date", "brewery_id")
    return sketches.approx_distinct(df, ["snapshot_date"], "brewery_id", "approx_breweries")


# --- brewery type classifier ---------------------------------------------------------------


def predicted_types(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Predict the type of the latest snapshot's rows whose type is missing
    or unknown. The model trains on labelled rows of breweries outside a
    held-out fifth, is saved, and its accuracy on the held-out breweries'
    labelled latest rows is logged."""
    from tierlake.operators import classify

    df = _snap(spark, root)
    known = (tables.brewery_types(spark, root).select(F.col("brewery_type").alias("label_type")))
    labelled = df.withColumn("label_type", type_key("brewery_type")).join(known, "label_type", "left_semi")
    model = classify.train(labelled.where(~classify.held_out()))
    path = model_path or new_area(spark, "type_model")
    model.write().overwrite().save(path)
    latest_day = df.agg(F.max("snapshot_date")).first()[0]
    test = labelled.where(classify.held_out() & (F.col("snapshot_date") == F.lit(latest_day)))
    acc = classify.accuracy(classify.predict(model, test))
    log.info("held-out accuracy of the type model: %.3f", acc)
    spark.createDataFrame([(latest_day, acc)], "snapshot_date date, held_out_accuracy double").write.mode(
        "overwrite"
    ).json(f"{path}_metrics")
    unlabelled = snap.latest_rows(df).withColumn("_t", type_key("brewery_type")).join(
        known.withColumnRenamed("label_type", "_t"), "_t", "left_anti"
    )
    return classify.predict(model, unlabelled).select("record_id", "predicted_type")


def nearest_open(spark: SparkSession, root: str, count: int = 5) -> DataFrame:
    """For every current brewery, the nearest others that are open."""
    df = snap.chosen_rows(_current(spark, root, "brewery_id", "snapshot_date", "landed_at", "record_id", "brewery_type", "latitude", "longitude"))
    points = df.where(valid_coordinates()).select("brewery_id", "latitude", "longitude", type_key("brewery_type").alias("t")).checkpoint()
    types = tables.brewery_types(spark, root).where("is_open").select(F.col("brewery_type").alias("t"))
    return nearest_neighbours(points, points.join(types, "t", "left_semi"), count, id_col="brewery_id")


def misspelled_places(spark: SparkSession, root: str) -> DataFrame:
    """Location keys one typing slip away from another key of the same level."""
    levels = F.explode(F.create_map(*[x for c in ("country", "state", "city") for x in (F.lit(c), location_key(c))]))
    keys = tables.snapshots(spark, root).select(levels.alias("level", "key")).where("key is not null")
    counted = keys.groupBy("level", "key").agg(F.count(F.lit(1)).alias("records"))
    return similar_names(counted, "key", "records", "level")
