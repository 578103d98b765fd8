"""Duplicate listings: exact name matches and fuzzy name clusters.

Fuzzy matching is an exact set-similarity join: candidate pairs must share
a token in their prefix filter (tokens ordered rarest first), then each
candidate is verified. Clusters are the connected components of the pairs, so
no group is ever gathered into one task or onto the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierlake.functions.text import name_key
from tierlake.operators.aggregates import LOCATION
from tierlake.operators.components import connected_components


def exact_name_duplicates(df: DataFrame, keys: Sequence[str] = LOCATION, id_col: str = "brewery_id") -> DataFrame:
    """Groups of a name key and location shared by two or more distinct ids."""
    return (
        df.withColumn("name_key", name_key("name"))
        .groupBy("name_key", *keys)
        .agg(
            F.countDistinct(id_col).alias("n_breweries"),
            F.sort_array(F.collect_set(id_col)).alias("brewery_ids"),
        )
        .where(F.col("n_breweries") >= 2)
    )


def name_tokens(c: str = "name") -> F.Column:
    """The set of maximal runs of Unicode letters and digits of the lower-cased name."""
    return F.array_distinct(F.regexp_extract_all(F.lower(F.col(c)), F.lit(r"[\p{L}\p{N}]+"), 0))


def similar_pairs(
    sets: DataFrame, threshold_num: int = 4, threshold_den: int = 5, block: Sequence[str] = LOCATION, id_col: str = "brewery_id"
) -> DataFrame:
    """Pairs (a < b) in the same block whose `tokens` have Jaccard similarity
    at least threshold_num / threshold_den. Null block columns equal each other."""
    tokens = sets.select(id_col, *block, "tokens", F.explode("tokens").alias("token"))
    freq = tokens.groupBy("token").agg(F.count(F.lit(1)).alias("df"))
    n = F.size("tokens")
    # A pair reaching the threshold shares a token among the first
    # |A| - ceil(t * |A|) + 1 tokens of each set in the global order.
    prefix_len = n - F.floor((n * threshold_num + threshold_den - 1) / threshold_den) + 1
    w = Window.partitionBy(id_col).orderBy("df", "token")
    pref = tokens.join(freq, "token").withColumn("rk", F.row_number().over(w)).where(F.col("rk") <= prefix_len)
    a = pref.select(F.col(id_col).alias("a"), *block, "token", F.col("tokens").alias("ta"))
    b = pref.select(F.col(id_col).alias("b"), *[F.col(k).alias(f"_b_{k}") for k in block], "token", F.col("tokens").alias("tb"))
    cond = [a.token == b.token] + [a[k].eqNullSafe(b[f"_b_{k}"]) for k in block]
    cand = a.join(b, cond).where(F.col("a") < F.col("b")).select("a", "b", "ta", "tb").dropDuplicates(["a", "b"])
    inter = F.size(F.array_intersect("ta", "tb"))
    union = F.size(F.array_union("ta", "tb"))
    return cand.where(inter * threshold_den >= union * threshold_num).select("a", "b")


def fuzzy_clusters(df: DataFrame, id_col: str = "brewery_id") -> DataFrame:
    """Clusters of two or more ids linked through similar names in one place
    (a null city is none, a null state or country is like any other):
    brewery_id, cluster_id (smallest id of the cluster), cluster_size."""
    sets = df.where(F.col(LOCATION[-1]).isNotNull()).select(id_col, *LOCATION, F.sort_array(name_tokens()).alias("tokens"))
    # Equal word sets of a place are linked to the smallest id among them, and
    # only distinct sets are compared, so n equal names make n - 1 links.
    first = sets.where(F.size("tokens") > 0).groupBy(*LOCATION, "tokens").agg(F.min(id_col).alias("_first"))
    kinds = first.select(F.col("_first").alias("a"), *[F.col(c).alias(f"_{c}") for c in (*LOCATION, "tokens")])
    same = [sets[c].eqNullSafe(kinds[f"_{c}"]) for c in (*LOCATION, "tokens")]
    equal = sets.join(kinds, same).select("a", F.col(id_col).alias("b")).where("a <> b")
    similar = similar_pairs(first.withColumnRenamed("_first", id_col), id_col=id_col)
    comps = connected_components(equal.unionByName(similar))
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return comps.join(sizes, "component").select(
        F.col("id").alias(id_col), F.col("component").alias("cluster_id"), "cluster_size"
    )
