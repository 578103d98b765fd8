"""Slugs and other text keys, on edge values and as laws."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tierlake.functions.text import fold_accents, location_key, name_key, slug, type_key

SLUG_CASES = [
    ("United States", "united_states"),
    ("  San Diego ", "san_diego"),
    ("St. Louis", "st_louis"),
    ("a__b", "a_b"),
    ("Washington, D.C.", "washington_d_c_"),
    ("São Paulo", "s_o_paulo"),
    ("Sa\u0303o Paulo", "sa_o_paulo"),
    ("Île-de-France", "_le_de_france"),
    ("서울", "_"),
    ("\tAustin", "_austin"),
    ("Austin\u00a0", "austin_"),
    ("İzmir", "i_zmir"),
    ("CA", "ca"),
    ("   ", ""),
    (None, None),
]


def _one(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[0] for r in df.orderBy("i").select(expr).collect()]


def test_slug_edge_cases(spark):
    got = _one(spark, [v for v, _ in SLUG_CASES], slug("v"))
    assert got == [s for _, s in SLUG_CASES]


def test_location_key_turns_blank_into_null(spark):
    assert _one(spark, ["   ", "", None, "_", "x"], location_key("v")) == [None, None, None, "_", "x"]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.text(max_size=12), min_size=1, max_size=20))
def test_slug_laws(spark, values):
    once = _one(spark, values, slug("v"))
    assert all(re.fullmatch(r"[a-z0-9_]*", s) for s in once)
    assert _one(spark, once, slug("v")) == once


def test_type_key_strips_unicode_space(spark):
    assert _one(spark, [" Micro\u00a0", "micro ", None, "BrewPub"], type_key("v")) == ["micro", "micro", None, "brewpub"]


def test_name_key(spark):
    assert _one(spark, ["  Ard  Ale\tWorks ", "ARD ALE WORKS"], name_key("v")) == ["ard ale works", "ard ale works"]


def test_accent_folding(spark):
    got = _one(spark, ["São", "Sa\u0303o", "Sao", "İzmir", "Ørsted", "ﬁne"], slug(fold_accents("v")))
    assert got == ["sao", "sao", "sao", "izmir", "_rsted", "fine"]


def test_spark_lower_follows_unicode_full_mapping(spark):
    values = ["İ", "ΟΔΟΣ", "Straße", "ǅ"]
    assert _one(spark, values, F.lower("v")) == [v.lower() for v in values]
