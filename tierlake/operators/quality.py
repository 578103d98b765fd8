"""Data-quality reports and quarantines over directory records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierlake.functions.text import slug, strip_white, type_key
from tierlake.operators.aggregates import LOCATION


def raw_values(df: DataFrame, cols: Sequence[str] = LOCATION) -> DataFrame:
    """Non-null raw values of the columns, tagged: column_name, raw."""
    tagged = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw")) for c in cols])
    )
    return df.select(tagged.alias("v")).select("v.*").where(F.col("raw").isNotNull())


def slug_table(df: DataFrame, cols: Sequence[str] = LOCATION) -> DataFrame:
    """Each distinct raw location name with its slug."""
    return raw_values(df, cols).select("raw").distinct().withColumn("slug", slug("raw"))


def slug_collisions(df: DataFrame, col: str = "city") -> DataFrame:
    """Slugs reached from two or more distinct raw spellings."""
    per_raw = (
        df.where(F.col(col).isNotNull())
        .groupBy(F.col(col).alias("raw"))
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("city_slug", slug("raw"))
    )
    return (
        per_raw.groupBy("city_slug")
        .agg(
            F.count(F.lit(1)).alias("n_raw"),
            F.sort_array(F.collect_list("raw")).alias("raw_values"),
            F.sum("n").cast("long").alias("records"),
        )
        .where(F.col("n_raw") >= 2)
    )


def destroyed_names(df: DataFrame, cols: Sequence[str] = LOCATION) -> DataFrame:
    """Raw names holding a letter whose slug keeps no a-z or 0-9."""
    return (
        raw_values(df, cols)
        .groupBy("column_name", "raw")
        .agg(F.count(F.lit(1)).alias("records"))
        .withColumn("slug", slug("raw"))
        .where(F.col("raw").rlike(r"\p{L}") & ~F.col("slug").rlike("[a-z0-9]"))
        .select("column_name", "raw", "slug", "records")
    )


def known_types(types: DataFrame) -> DataFrame:
    return types.select(F.col("brewery_type").alias("_known"), F.col("is_open").alias("_is_open"))


def type_variants(df: DataFrame, types: DataFrame) -> DataFrame:
    """Every raw type spelling, its normal form, and whether that is known."""
    counts = df.groupBy(F.col("brewery_type").alias("raw_type")).agg(F.count(F.lit(1)).alias("record_count"))
    counts = counts.withColumn("normalized", type_key("raw_type"))
    known = (known_types(types))
    j = counts.join(known, counts.normalized == known._known, "left")
    return j.select("raw_type", "normalized", F.col("_known").isNotNull().alias("is_known"), "record_count")


def type_quarantine(df: DataFrame, types: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split records into (quarantined, passed) by their type's normal form.

    Quarantined rows carry reason 'missing' (NULL or empty) or 'unknown'.
    Passed rows are the input rows unchanged.
    """
    known = (known_types(types).select("_known"))
    norm = type_key("brewery_type")
    j = df.withColumn("_norm", norm).join(known, F.col("_norm") == F.col("_known"), "left")
    reason = (
        F.when(F.col("_norm").isNull() | (F.col("_norm") == ""), F.lit("missing"))
        .when(F.col("_known").isNull(), F.lit("unknown"))
    )
    j = j.withColumn("reason", reason)
    quarantined = j.where(F.col("reason").isNotNull()).drop("_norm", "_known")
    passed = j.where(F.col("reason").isNull()).drop("_norm", "_known", "reason")
    return quarantined, passed


# Record fields profiled for completeness, in table order.
PROFILED = (
    "name",
    "brewery_type",
    "address_1",
    "address_2",
    "address_3",
    "street",
    "city",
    "state_province",
    "state",
    "postal_code",
    "country",
    "longitude",
    "latitude",
    "phone",
    "website_url",
)


def field_completeness(df: DataFrame, cols: Sequence[str] = PROFILED, by: str = "snapshot_date") -> DataFrame:
    """Per date and field: rows, missing (NULL, or blank text) and missing_share.

    One aggregation pass computes every field's count, then the wide row is
    unpivoted; no per-field scan.
    """
    types = dict(df.dtypes)

    def missing(c):
        if types[c] == "string":
            return (F.col(c).isNull() | (strip_white(c) == "")).cast("long")
        return F.col(c).isNull().cast("long")

    wide = df.groupBy(by).agg(
        F.count(F.lit(1)).alias("rows"), *[F.sum(missing(c)).alias(c) for c in cols]
    )
    long = wide.unpivot([by, "rows"], list(cols), "column_name", "missing")
    return long.select(
        by, "column_name", "rows", F.col("missing").cast("long").alias("missing"),
        (F.col("missing") / F.col("rows")).alias("missing_share"),
    )


def invalid_coordinates(df: DataFrame) -> DataFrame:
    """Records with impossible, placeholder or half-present coordinates,
    tagged with the first reason that applies."""
    lat, lon = F.col("latitude"), F.col("longitude")
    reason = (
        F.when(lat.isNull() != lon.isNull(), F.lit("half_missing"))
        .when(~lat.between(-90.0, 90.0), F.lit("lat_out_of_range"))
        .when(~lon.between(-180.0, 180.0), F.lit("lon_out_of_range"))
        .when((lat == 0.0) & (lon == 0.0), F.lit("zero_zero"))
    )
    return df.withColumn("reason", reason).where(F.col("reason").isNotNull())


__all__ = [
    "destroyed_names",
    "field_completeness",
    "invalid_coordinates",
    "raw_values",
    "slug_collisions",
    "slug_table",
    "type_quarantine",
    "type_variants",
]
