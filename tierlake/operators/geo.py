"""Spatial operators on current records: grid counts, city centres,
outliers, gap filling and near pairs.

City centres are one aggregate per city key; joining them back uses a
null-safe equi-join, so a NULL key is a city of its own. Near pairs use an
exact grid join in 3-D (see near_pairs), never a cross join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierlake.functions.geo import EARTH_RADIUS_KM, haversine_km, valid_coordinates
from tierlake.operators.aggregates import LOCATION


def grid_cells(df: DataFrame, step_deg: float = 0.1, id_col: str = "brewery_id") -> DataFrame:
    """Distinct ids per grid cell of valid coordinates: cell_lat, cell_lon, brewery_count."""
    scale = 1.0 / step_deg
    cells = df.where(valid_coordinates()).select(
        F.floor(F.col("latitude") * scale).cast("int").alias("cell_lat"),
        F.floor(F.col("longitude") * scale).cast("int").alias("cell_lon"),
        id_col,
    )
    return cells.groupBy("cell_lat", "cell_lon").agg(F.countDistinct(id_col).alias("brewery_count"))


def _key_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    cond = [left[k].eqNullSafe(right[f"_c_{k}"]) for k in keys]
    return left.join(right, cond, "left")


def city_centres(df: DataFrame, keys: Sequence[str] = LOCATION) -> DataFrame:
    """Mean latitude and longitude of valid rows per key; columns prefixed _c_."""
    return (
        df.where(valid_coordinates())
        .groupBy(*[F.col(k).alias(f"_c_{k}") for k in keys])
        .agg(F.avg("latitude").alias("_c_lat"), F.avg("longitude").alias("_c_lon"))
    )


def coordinate_outliers(df: DataFrame, max_km: float = 50.0, keys: Sequence[str] = LOCATION) -> DataFrame:
    """Valid rows farther than max_km from their city's centre, with distance_km."""
    valid = df.where(valid_coordinates())
    j = _key_join(valid, city_centres(valid, keys), keys)
    dist = haversine_km(F.col("latitude"), F.col("longitude"), F.col("_c_lat"), F.col("_c_lon"))
    return j.withColumn("distance_km", dist).where(F.col("distance_km") > max_km)


def fill_coordinates(df: DataFrame, keys: Sequence[str] = LOCATION) -> DataFrame:
    """Replace invalid coordinates by the city's centre; filled marks the rows replaced."""
    j = _key_join(df, city_centres(df, keys), keys)
    ok = valid_coordinates()
    return j.select(
        *df.columns,
        F.when(ok, F.col("latitude")).otherwise(F.col("_c_lat")).alias("_lat"),
        F.when(ok, F.col("longitude")).otherwise(F.col("_c_lon")).alias("_lon"),
        (~ok).alias("filled"),
    ).drop("latitude", "longitude").withColumnsRenamed({"_lat": "latitude", "_lon": "longitude"})


def near_pairs(df: DataFrame, max_km: float = 0.1, id_col: str = "brewery_id") -> DataFrame:
    """Pairs (a < b) of points at most max_km apart: brewery_a, brewery_b, distance_km.

    Points are placed on a 3-D grid of cubes max_km wide around the Earth's
    centre. The straight-line (chord) distance never exceeds the great-circle
    distance, so two points within max_km lie in the same or adjacent cubes:
    each point is matched against the 27 cubes around it, an exact equi-join
    whose candidates are bounded by local density, not by group size.
    """
    cube = max_km * (1 + 1e-9)
    lat, lon = F.radians("latitude"), F.radians("longitude")
    pts = df.where(valid_coordinates()).select(
        F.col(id_col).alias("id"),
        "latitude",
        "longitude",
        F.floor(F.lit(EARTH_RADIUS_KM) * F.cos(lat) * F.cos(lon) / cube).alias("cx"),
        F.floor(F.lit(EARTH_RADIUS_KM) * F.cos(lat) * F.sin(lon) / cube).alias("cy"),
        F.floor(F.lit(EARTH_RADIUS_KM) * F.sin(lat) / cube).alias("cz"),
    )
    offsets = F.array(*[F.lit(d) for d in (-1, 0, 1)])
    probe = (
        pts.withColumn("dx", F.explode(offsets))
        .withColumn("dy", F.explode(offsets))
        .withColumn("dz", F.explode(offsets))
        .select(
            F.col("id").alias("b_id"),
            F.col("latitude").alias("b_lat"),
            F.col("longitude").alias("b_lon"),
            (F.col("cx") + F.col("dx")).alias("cx"),
            (F.col("cy") + F.col("dy")).alias("cy"),
            (F.col("cz") + F.col("dz")).alias("cz"),
        )
    )
    cand = pts.join(probe, ["cx", "cy", "cz"]).where(F.col("id") < F.col("b_id"))
    dist = haversine_km(F.col("latitude"), F.col("longitude"), F.col("b_lat"), F.col("b_lon"))
    return cand.select(
        F.col("id").alias("brewery_a"), F.col("b_id").alias("brewery_b"), dist.alias("distance_km")
    ).where(F.col("distance_km") <= max_km)
