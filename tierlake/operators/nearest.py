"""The k nearest points on the globe, as equi-joins of cubes.

The Earth lies in one cube, which is halved along each axis again and again.
Each place takes the smallest cube around it that holds more points than asked
for. Its neighbours are then no farther off than that cube's diagonal, so they
lie in the 27 cubes of twice the width around it. Crowded places thus look at
small cubes and lonely ones at wide cubes, and the pairs compared grow with the
points, not with their square. Points at one place are searched for once.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierlake.functions.geo import EARTH_RADIUS_KM, haversine_km
from tierlake.sources.workspace import landed

PLACE = ("latitude", "longitude")
AXES = ("cx", "cy", "cz")


def _in_cubes(points: DataFrame, halvings: int) -> DataFrame:
    """Add each point's smallest cube. `n` halvings fewer give the cube
    numbers shifted right by n bits."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    axes = (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
    # The whole cube is a little wider than the Earth, so none of it is left out.
    return points.withColumns({c: F.floor((x + 1.001) / 2.002 * 2**halvings) for c, x in zip(AXES, axes)})


def _wider(steps: Column | str) -> dict[str, Column]:
    """The cube that many doublings wider."""
    return {c: F.call_function("shiftright", F.col(c), F.col(steps) if isinstance(steps, str) else steps) for c in AXES}


def _candidates(places: DataFrame, targets: DataFrame, count: int, halvings: int) -> DataFrame:
    """For each place the targets, with their distance, among which its
    nearest count + 1 are."""
    every = F.explode(F.sequence(F.lit(0), F.lit(halvings))).alias("wider")
    cube = ["wider", *AXES]
    filled = (
        targets.select(*AXES, every).withColumns(_wider("wider")).groupBy(*cube).agg(F.count(F.lit(1)).alias("held"))
        .where((F.col("held") > count) | (F.col("wider") == halvings))
    )
    own = places.select(*PLACE, *AXES, every).withColumns(_wider("wider")).join(filled.hint("merge"), cube, "left_semi")
    smallest = own.groupBy(*PLACE).agg(F.min(F.struct(*cube)).alias("cube")).select(*PLACE, "cube.*")

    # A cube's diagonal, as an arc along the surface; at most half the globe.
    half = F.lit(math.sqrt(3) * 1.001 / 2**halvings) * F.pow(F.lit(2.0), F.col("wider"))
    reach = 2 * EARTH_RADIUS_KM * F.asin(F.least(half, F.lit(1.0))) + 1e-6
    asked = smallest.withColumn("reach", reach).withColumns(_wider(F.lit(1))).withColumn("wider", F.col("wider") + 1)
    around = F.array(*[F.lit(d) for d in (-1, 0, 1)])
    for c in AXES:
        asked = asked.withColumn("_d", F.explode(around)).withColumn(c, F.col(c) + F.col("_d")).drop("_d")
    there = targets.select("id", F.col("latitude").alias("_lat"), F.col("longitude").alias("_lon"), *AXES, every)
    there = there.withColumn("wider", F.col("wider") + 1).withColumns(_wider("wider"))
    distance = haversine_km(F.col("latitude"), F.col("longitude"), F.col("_lat"), F.col("_lon"))
    met = asked.join(there.hint("merge"), cube).select(*PLACE, "id", "reach", distance.alias("distance_km"))
    return met.where("distance_km <= reach").drop("reach")


def nearest_neighbours(points: DataFrame, among: DataFrame, count: int = 5, halvings: int = 22, id_col: str = "id") -> DataFrame:
    """For each point, the `count` nearest others of `among`: id, neighbour_rank
    from 1, neighbour_id and distance_km; fewer if there are fewer.

    Both inputs hold an id, latitude and longitude in degrees, neither null.
    Equal distances are ranked by id. A point is no neighbour of itself.
    halvings, which sets the width of the smallest cubes (3 metres by default),
    changes the speed but not the result.
    """
    # One more than asked for, since a point may find itself.
    by_place = Window.partitionBy(*PLACE).orderBy("id")
    targets = (
        among.select(F.col(id_col).alias("id"), *PLACE)
        .withColumn("_n", F.row_number().over(by_place))
        .where(F.col("_n") <= count + 1)
        .drop("_n")
    )
    targets = landed(_in_cubes(targets, halvings), "nearest-targets")
    places = landed(_in_cubes(points.select(*PLACE).distinct(), halvings), "nearest-places")

    met = _candidates(places, targets, count, halvings)
    order = Window.partitionBy(*PLACE).orderBy("distance_km", "id")
    nearest = met.withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= count + 1)
    found = nearest.groupBy(*PLACE).agg(F.sort_array(F.collect_list(F.struct("distance_km", "id"))).alias("found"))

    others = F.slice(F.filter("found", lambda n: n["id"] != F.col("_self")), 1, count)
    each = points.select(F.col(id_col).alias("_self"), *PLACE).join(found, list(PLACE))
    return each.select("_self", F.posexplode(others).alias("n", "near")).select(
        F.col("_self").alias(id_col),
        (F.col("n") + 1).alias("neighbour_rank"),
        F.col("near.id").alias("neighbour_id"),
        F.col("near.distance_km").alias("distance_km"),
    )
