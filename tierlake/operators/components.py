"""Connected components of links between rows of any number, such as listings
or texts that resemble each other."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierlake.sources.workspace import landed


def connected_components(links: DataFrame) -> DataFrame:
    """Components of the undirected links (a, b): columns id and component,
    the smallest id of the component. Ids without a link are left out.

    Alternates large-star and small-star steps, which need about log(n)
    rounds also on long chains. Each round's links are written to the shared
    work folder, and only their count and checksum reach the driver: joins are
    merged, since links take far more memory there than in their files.
    """

    def stamp(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    edges = landed(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        "links",
    )
    seen = stamp(edges)
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least.hint("merge"), "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        roots = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (
            large.join(roots.hint("merge"), "a")
            .where("b <> m")
            .select(F.col("b").alias("a"), F.col("m").alias("b"))
            .unionByName(roots.withColumnRenamed("m", "b"))
            .distinct()
        )
        edges = landed(small, "links")
        now = stamp(edges)
        if now == seen:
            break
        seen = now
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    )
