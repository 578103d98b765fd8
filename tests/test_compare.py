"""Names one slip apart, nearest points and differing rows. All names and
places are made up for the tests."""

import itertools
import math
import random

import pytest
from pyspark.sql import functions as F

from tierlake.operators import compare, nearest
from tierlake.operators.nearest import nearest_neighbours
from tierlake.operators.spelling import similar_names
from tierlake.sources import storage


def _slip(a, b):
    if len(a) == len(b):
        at = [i for i in range(len(a)) if a[i] != b[i]]
        swapped = len(at) == 2 and at[1] == at[0] + 1 and a[at[0]] == b[at[1]] and a[at[1]] == b[at[0]]
        return len(at) == 1 or swapped
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_all_names_one_slip_apart(spark):
    rng = random.Random(1)
    names = {"".join(rng.choice("ab_") for _ in range(rng.randrange(1, 7))) for _ in range(150)}
    rows = [(level, n, rng.randrange(1, 4)) for level in "xy" for n in sorted(names)]
    got = similar_names(spark.createDataFrame(rows, "level string, key string, n int"), "key", "n", "level").collect()
    want = [
        (la, a, b, n, m)
        for (la, a, n), (lb, b, m) in itertools.permutations(rows, 2)
        if la == lb and _slip(a, b) and (n < m or (n == m and a > b))
    ]
    assert sorted(map(tuple, got)) == sorted(want)


def _km(a, b):
    la, lo, lb, lp = map(math.radians, (*a, *b))
    h = math.sin((lb - la) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((lp - lo) / 2) ** 2
    return 2 * 6371.0088 * math.asin(min(1, math.sqrt(h)))


@pytest.mark.parametrize("open_share", [1.0, 0.01])
def test_nearest_points_equal_brute_force(spark, open_share):
    rng = random.Random(2)
    crowd = [(50 + rng.gauss(0, 0.01), 179.999 + rng.gauss(0, 0.0005)) for _ in range(60)]
    places = crowd + [(50.0, -179.999)] * 12 + [(89.9, 10.0), (89.9, -170.0), (-90.0, 0.0), (0.0, 100.0), (-50.0, -0.001)]
    points = [(f"p{i:03}", lat, lon, rng.random() < open_share) for i, (lat, lon) in enumerate(places)]
    df = spark.createDataFrame(points, "id string, latitude double, longitude double, is_open boolean")
    got = {}
    for r in nearest_neighbours(df, df.where("is_open"), count=3).orderBy("id", "neighbour_rank").collect():
        got.setdefault(r.id, []).append((r.neighbour_id, round(r.distance_km, 6)))
    for i, lat, lon, _ in points:
        near = sorted((_km((lat, lon), (b, c)), j) for j, b, c, o in points if o and j != i)[:3]
        assert [d for _, d in got.get(i, [])] == pytest.approx([d for d, _ in near], abs=1e-5)
        if len({round(d, 6) for d, _ in near}) == len(near) or near[-1][0] == 0:
            assert [j for j, _ in got.get(i, [])] == [j for _, j in near]


def test_crowded_places_meet_few_points(spark):
    def met(number):
        rng = random.Random(4)
        rows = [(i, 50 + rng.random() / 100, 10 + rng.random() / 100) for i in range(number)]
        points = nearest._in_cubes(spark.createDataFrame(rows, "id long, latitude double, longitude double"), 22)
        return nearest._candidates(points, points, 5, 22).count()

    assert met(2000) < 6 * met(500)


def test_differing_rows_read_one_partition(spark, tmp_area):
    a = spark.range(1000).select(
        F.when(F.col("id") % 10 > 0, (F.col("id") % 10).cast("string")).alias("place"), "id",
        F.when(F.col("id") % 3 > 0, F.lit("n")).alias("name"), F.lit(1).alias("run"),
    )
    b = a.withColumn("run", F.lit(2)).withColumn("name", F.when(F.col("id") == 17, "other").otherwise(F.col("name")))
    b = b.where("id <> 27").unionByName(b.where("id = 37"))
    for name, df in {"a": a, "b": b.repartition(5)}.items():
        storage.write_partitioned(df, f"{tmp_area}/{name}", ["place"])
    read = [storage.read_partitioned(spark, f"{tmp_area}/{n}", ["place"]) for n in "ab"]
    assert [r.place for r in compare.differing_partitions(*read, ["place"], ["run"]).collect()] == ["7"]
    got = compare.differing_rows(*read, ["place"], ignore=["run"])
    assert sorted((r.id, r.name, r.copies_a, r.copies_b) for r in got.collect()) == [
        (17, "n", 1, 0), (17, "other", 0, 1), (27, None, 1, 0), (37, "n", 1, 2),
    ]
    assert all("place=7" in f for f in compare._only(read[0], spark.createDataFrame([("7",)], "place string"), ["place"]).select(
        F.col("_metadata.file_path").alias("f")).distinct().toPandas()["f"])
    same = compare.differing_rows(read[0], read[0].repartition(3), ["place"])
    assert same.count() == 0
