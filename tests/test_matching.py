"""Near pairs and fuzzy clusters against brute force over small inputs."""

import itertools
import math
import re

from pyspark.sql import functions as F

from tierlake.functions.geo import EARTH_RADIUS_KM
from tierlake.operators.geo import near_pairs
from tierlake.operators.components import connected_components
from tierlake.operators.matching import fuzzy_clusters
from tierlake.plans import directory_reports


def hav(a, b):
    p1, p2 = math.radians(a[0]), math.radians(b[0])
    dp, dl = p2 - p1, math.radians(b[1] - a[1])
    h = math.sin(dp / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
    return 2 * EARTH_RADIUS_KM * math.asin(math.sqrt(min(1.0, h)))


def test_near_pairs_brute_force(spark):
    pts = [("a", 10.0, 10.0), ("b", 10.0005, 10.0005), ("c", 10.0009, 10.0), ("d", 89.99995, 0.0),
           ("e", 89.99995, 180.0), ("f", 0.0, 179.99995), ("g", 0.0, -179.99995), ("h", None, 1.0),
           ("i", 0.0, 0.0), ("j", 10.0, 10.0)]
    df = spark.createDataFrame(pts, "brewery_id string, latitude double, longitude double")
    got = {(r.brewery_a, r.brewery_b) for r in near_pairs(df, 0.1).collect()}
    valid = [p for p in pts if p[1] is not None and not (p[1] == 0 and p[2] == 0)]
    want = {(a[0], b[0]) for a, b in itertools.combinations(sorted(valid), 2) if hav(a[1:], b[1:]) <= 0.1}
    assert got == want and ("d", "e") in got and ("f", "g") in got


def test_components_follow_chains(spark):
    edges = spark.createDataFrame([("a", "b"), ("b", "c"), ("d", "e"), ("c", "f")], "a string, b string")
    comps = {r.id: r.component for r in connected_components(edges).collect()}
    assert comps == {"a": "a", "b": "a", "c": "a", "f": "a", "d": "d", "e": "d"}


def tokens(name):
    return set(re.findall(r"[^\W_]+", name.lower()))


def brute_clusters(rows):
    links = {}
    for a, b in itertools.combinations(rows, 2):
        if a[1:4] == b[1:4] and a[3] is not None:
            ta, tb = tokens(a[4]), tokens(b[4])
            if ta and tb and len(ta & tb) * 5 >= len(ta | tb) * 4:
                links.setdefault(a[0], set()).add(b[0])
                links.setdefault(b[0], set()).add(a[0])
    out, seen = {}, set()
    for v in links:
        if v in seen:
            continue
        comp, todo = set(), [v]
        while todo:
            x = todo.pop()
            if x not in comp:
                comp.add(x)
                todo.extend(links[x])
        seen |= comp
        for x in comp:
            out[x] = (min(comp), len(comp))
    return out


def test_fuzzy_clusters_brute_force(spark):
    rows = [
        ("1", "c", "s", "x", "Ard Ale Works"), ("2", "c", "s", "x", "ard ale  works!"),
        ("3", "c", "s", "x", "Ard Ale Works Two"), ("4", "c", "s", "x", "Ard Ale Works Two Three"),
        ("5", "c", "s", "y", "Ard Ale Works"), ("6", "c", "s", None, "Ard Ale Works"),
        ("7", "c", "s", None, "Ard Ale Works"), ("8", "c", "s", "x", "Brew"), ("9", "c", "s", "x", "brew"),
        ("10", "c", "s", "x", "***"), ("11", "c", "s", "x", "***"),
    ]
    df = spark.createDataFrame(rows, "brewery_id string, country string, state string, city string, name string")
    got = {r.brewery_id: (r.cluster_id, r.cluster_size) for r in fuzzy_clusters(df.where(F.col("city").isNotNull())).collect()}
    assert got == brute_clusters(rows)


def test_fuzzy_clusters_on_current_listings(spark, sf001):
    got = {r.brewery_id: (r.cluster_id, r.cluster_size) for r in directory_reports.fuzzy_clusters(spark, sf001).collect()}
    from tierlake.operators import snapshots as snap
    from tierlake.operators.aggregates import with_location_keys
    from tierlake.sources import tables

    df = snap.latest_rows(tables.snapshots(spark, sf001))
    chosen = with_location_keys(snap.chosen_rows(df)).where(F.col("city").isNotNull())
    rows = [(r.brewery_id, r.country, r.state, r.city, r.name) for r in chosen.collect()]
    assert got == brute_clusters(rows)


def test_equal_names_and_null_states_link_without_all_pairs(spark):
    names = spark.range(3000).select(
        F.format_string("%05d", "id").alias("brewery_id"), F.lit(None).cast("string").alias("state"),
        F.lit("c").alias("country"), F.lit("x").alias("city"), F.lit("Ard Ale").alias("name"),
    )
    clusters = fuzzy_clusters(names)
    assert [tuple(r) for r in clusters.groupBy("cluster_id", "cluster_size").count().collect()] == [("00000", 3000, 3000)]
