"""Fill-in-the-middle texts, even shards and vector codes against plain Python
versions. All texts and vectors are made up for the tests."""

import hashlib
import itertools
import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tierlake.llm import codes, fill_middle, shards

TEXTS = [
    "def add(a, b):\n    return a + b", "naïve café — 東京 is 🚀 fast", "🚀🚀", "é", "", None, " ", "\n\n",
    "has <P> a mark", "ends with <", "><S", "abc" * 20_000 + "é" + "x y " * 30_000, "abc", "abc",
]


def _draws(seed, doc_id):
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    return [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]


def _expected(doc_id, text, unit, seed, plain_percent, spm_percent):
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text) if unit == "word" else list(text)
    h = _draws(seed, doc_id)
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(part) for part in (units[:a], units[a:b], units[b:]))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 100 - plain_percent:
        return doc_id, text, "plain", len(units), None, None
    if h[3] % 100 < spm_percent:
        return doc_id, f"<S>{suffix}<P>{prefix}<M>{middle}", "spm", len(units), len(prefix), len(middle)
    return doc_id, f"<P>{prefix}<S>{suffix}<M>{middle}", "psm", len(units), len(prefix), len(middle)


@pytest.mark.parametrize("unit", ["word", "character"])
def test_texts_are_cut_and_restored(spark, unit):
    rows = [(i, t, "other") for i, t in enumerate(TEXTS * 4)] + [(None, "no id", None), (1, TEXTS[1], "other")]
    df = spark.createDataFrame(rows, "doc_id int, text string, form string")
    made = fill_middle.fill_in_middle(df, unit=unit, plain_percent=20, spm_percent=50, seed=7)
    got = made.withColumn("back", fill_middle.restored(F.col("fim_text"), F.col("form"))).collect()
    want = [_expected(i, t, unit, 7, 20, 50) for i, t, _ in rows]
    assert Counter(tuple(r)[:6] for r in got) == Counter(want)
    assert Counter(r.back for r in got) == Counter(t or "" for _, t, _ in rows)
    assert fill_middle.fill_in_middle(df.limit(0)).count() == 0


def test_positions_convert_both_ways():
    text = "aé東🚀z" * 3 + "plain"
    index = fill_middle.WideCharacters(np.frombuffer(text.encode(), np.uint8))
    at = np.array([len(text[:i].encode()) for i in range(len(text) + 1)])
    assert index.characters(at).tolist() == list(range(len(text) + 1))
    assert index.bytes(np.arange(len(text) + 1)).tolist() == at.tolist()


def test_flow_is_the_cheapest():
    rng = np.random.default_rng(5)
    for _ in range(60):
        supply, room = rng.integers(0, 4, 3), rng.integers(1, 5, 3)
        room[0] += max(0, supply.sum() - room.sum())
        cost = rng.integers(0, 9, (3, 3))
        flow = shards.cheapest_flow(supply, room, cost)
        assert (flow >= 0).all() and (flow.sum(axis=1) == supply).all() and (flow.sum(axis=0) <= room).all()
        ways = [[w for w in itertools.product(range(5), repeat=3) if sum(w) == s] for s in supply]
        least = min(int((np.array(w) * cost).sum()) for w in itertools.product(*ways) if (np.sum(w, axis=0) <= room).all())
        assert int((flow * cost).sum()) == least


@pytest.mark.parametrize("rows, parts, count", [(0, 1, 3), (2, 1, 5), (101, 1, 4), (203, 7, 5), (64, 4, 4)])
def test_shards_are_even(spark, rows, parts, count):
    df = spark.range(0, rows, 1, parts).select(
        F.when(F.col("id") % 9 > 0, F.col("id") % 50).alias("doc_id"),
        F.when(F.col("id") % 7 > 0, F.repeat(F.lit("é"), (F.col("id") % 40).cast("int"))).alias("text"),
        F.lit("taken").alias("SHARD"), F.lit("taken").alias("row"),
    )
    got = shards.even_shards(df, shards=count, blocks=4)
    assert got.columns == ["doc_id", "text", "SHARD", "row", "shard_", "slot"]
    found = got.collect()
    assert Counter(tuple(r)[:4] for r in found) == Counter(map(tuple, df.collect()))
    slots = defaultdict(list)
    for r in found:
        slots[r.shard_].append(r.slot)
    sizes = [len(slots.pop(s, [])) for s in range(count)]
    assert not slots and max(sizes) - min(sizes) <= 1
    for s in range(count):
        assert sorted(r.slot for r in found if r.shard_ == s) == list(range(sizes[s]))


def test_rows_stay_where_shards_are_even():
    blocks = [(s, i * 10, 10, 500) for s in range(3) for i in range(2)]
    assert not any(moves for *_, moves in shards.plan_transfers(blocks, 3))
    heavy = [(0, 0, 10, 9000), (0, 10, 10, 100), (1, 0, 10, 100)]
    assert [p[:4] for p in shards.plan_transfers(heavy, 2) if p[5]] == [(0, 15, 20, 1)]


def _codes(rows, parts, entries, rounds, scale):
    kept = sorted((i, [math.floor(scale * x) for x in v], label) for i, v, label in rows)
    size = len(kept[0][1])
    cuts = [size * p // parts for p in range(parts + 1)]
    vectors = [[v[a:b] for a, b in zip(cuts, cuts[1:])] for _, v, _ in kept]
    books = [[v[p] for v in vectors[:entries]] for p in range(parts)]

    def nearest(x, book):
        return min((sum((a - b) ** 2 for a, b in zip(x, e)), k) for k, e in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            of = defaultdict(list)
            for v in vectors:
                of[nearest(v[p], book)[1]].append(v[p])
            for k, members in of.items():
                book[k] = [sum(c) // len(members) for c in zip(*members)]
    found = [[nearest(v[p], books[p]) for p in range(parts)] for v in vectors]
    errors = [sum(d for d, _ in f) for f in found]
    by_label = Counter()
    for (_, _, label), e in zip(kept, errors):
        by_label[label] += e
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    return [
        (i, "".join(f"{k:02x}" for _, k in f), e, by_label[label], digest)
        for (i, _, label), f, e in zip(kept, found, errors)
    ]


@pytest.mark.parametrize("count, cell", [(5, 64), (400, 64), (400, 4096)])
def test_vector_codes(spark, count, cell):
    rng = np.random.default_rng(count)
    rows = [(i, rng.normal(0, 0.2, 11).astype(np.float32).tolist(), [None, 1, 2][i % 3]) for i in range(count)]
    rows += [(1000 + i, rows[i % 2][1], 2) for i in range(40)]
    unusable = [(2000, None, 1), (2001, [0.5, None], 1), (2002, [float("nan")] * 11, None), (2003, [float("inf")] * 11, 3)]
    df = spark.createDataFrame(rows + unusable, "vec_id long, embedding array<float>, label int").withColumn("code", F.lit(0))
    got = codes.compress_vectors(df.repartition(3), parts=4, entries=6, rounds=3, scale=1024, cell=cell)
    assert sorted(map(tuple, got.collect())) == _codes(rows, 4, 6, 3, 1024)


def test_odd_vectors_have_no_code(spark):
    rows = [(1, [], 1), (2, [1.0, 2.0], 1), (3, [1.0], 2), (None, [1e30, 2.0], None), (2, [1.0, 2.0], 1)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = {(r.vec_id, r.label_error): (r.code, r.error) for r in codes.compress_vectors(df, parts=2).collect()}
    assert got == {(1, 0): (None, None), (2, 0): ("0000", 0), (3, None): (None, None), (None, 0): ("0200", 0)}
    assert codes.compress_vectors(df.limit(0)).count() == 0
