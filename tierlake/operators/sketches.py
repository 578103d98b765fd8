"""Approximate distinct counts and quantiles with mergeable sketches.

Distinct counts use Spark's HLL sketches (Apache DataSketches): state per
group is a few KB whatever the data size, sketches merge map-side, and for
small cardinalities the sketch keeps exact coupons, so small counts come
out exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# log2 of HLL buckets: 2^14 buckets give about 0.8% relative standard error.
DEFAULT_LG_K = 14


def approx_distinct(
    df: DataFrame, keys: Sequence[str], value: str | F.Column, out: str, lg_k: int = DEFAULT_LG_K
) -> DataFrame:
    """Estimated number of distinct non-null values per key group."""
    v = F.col(value) if isinstance(value, str) else value
    return df.groupBy(*keys).agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(v, lg_k)), F.lit(0)).cast("long").alias(out)
    )


def approx_quantiles(
    df: DataFrame, value: str, quantiles: Sequence[float] = (0.5, 0.9, 0.99), accuracy: int = 10_000
) -> DataFrame:
    """One row per quantile: quantile and value, a member of the column whose
    rank is within about 1/accuracy of q * N."""
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    est = df.agg(F.percentile_approx(value, qs, accuracy).alias("values"))
    return est.select(
        F.posexplode("values").alias("i", "value")
    ).select(
        qs[F.col("i")].alias("quantile"), F.col("value").cast("long").alias("value")
    )
