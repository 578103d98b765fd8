"""Names one typing slip apart.

Two names are one slip apart if one becomes the other by inserting, removing or
replacing a character, or by swapping two neighbours. Then they have a form in
common among themselves and their versions with one character removed, so an
equi-join on these forms finds every such pair without comparing all names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _shortened(name: Column) -> Column:
    """The name, and the name without each of its characters."""
    at = F.sequence(F.lit(1), F.greatest(F.length(name), F.lit(1)))
    cut = F.transform(at, lambda i: F.concat(F.substr(name, F.lit(1), i - 1), F.substr(name, i + 1)))
    return F.array_distinct(F.concat(F.array(name), cut))


def one_slip_apart(a: Column, b: Column) -> Column:
    """Whether two names differ by exactly one typing slip."""
    at = F.sequence(F.lit(1), F.greatest(F.length(a) - 1, F.lit(1)))
    swapped = F.exists(
        at, lambda i: F.concat(F.substr(a, F.lit(1), i - 1), F.substr(a, i + 1, F.lit(1)), F.substr(a, i, F.lit(1)), F.substr(a, i + 2)) == b
    )
    steps = F.levenshtein(a, b)
    return (steps == 1) | ((steps == 2) & (F.length(a) == F.length(b)) & swapped)


def similar_names(names: DataFrame, name: str, records: str, within: str) -> DataFrame:
    """Pairs of names one slip apart with the same value of column `within`:
    that column, name and records of the rarer one, and similar_name and
    similar_records of the other. Of equally frequent names the greater one
    counts as rarer. Names must be distinct within `within`."""
    forms = names.select(within, F.col(name).alias("a"), F.col(records).alias("n"), F.explode(_shortened(F.col(name))).alias("form"))
    others = forms.withColumnsRenamed({"a": "b", "n": "m"})
    rarer = (F.col("n") < F.col("m")) | ((F.col("n") == F.col("m")) & (F.col("a") > F.col("b")))
    pairs = forms.join(others, [within, "form"]).where((F.col("a") != F.col("b")) & rarer).drop("form").distinct()
    return pairs.where(one_slip_apart(F.col("a"), F.col("b"))).select(
        within,
        F.col("a").alias(name),
        F.col("b").alias(f"similar_{name}"),
        F.col("n").alias(records),
        F.col("m").alias(f"similar_{records}"),
    )
