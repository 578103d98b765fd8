"""Near-duplicates, repeated passages and vector groups against brute force.
All texts and vectors are made up for the tests."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tierlake.llm import passages, simhash, vectors
from tierlake.operators.components import connected_components

DOCS = "doc_id long, text string, fp string, id int"


def documents(seed=3):
    rng = random.Random(seed)
    vocabulary = [f"w{i}é" for i in range(40)]
    base = [" ".join(rng.choices(vocabulary, k=rng.choice([0, 2, 5, 30, 200]))) for _ in range(30)]
    texts = base + base[:8]
    for text in base[8:20]:
        words = text.split()
        if words:
            words[rng.randrange(len(words))] = "Changed"
        texts.append("  ".join(words))
    rows = [(i, t, "clash", i) for i, t in enumerate(texts)]
    return [*rows, (3, "another text of id three", None, None), rows[5], (None, None, "x", 1), (None, base[3], None, None)]


def least_reachable(linked, names):
    """Smallest name reachable from each row, by plain relabelling."""
    labels = list(range(len(names)))
    changed = True
    while changed:
        changed = False
        for i, row in enumerate(linked):
            least = min([labels[i], *(labels[j] for j in np.flatnonzero(row))])
            changed |= least != labels[i]
            labels[i] = least
    out = []
    for label in labels:
        known = [n for n, other in zip(names, labels) if other == label and n is not None]
        out.append(min(known) if known else None)
    return out


def test_masks_cover_every_pair_within_the_radius():
    rng = random.Random(1)
    for radius in (1, 3, 4):
        masks = simhash.covering_masks(radius)
        for _ in range(2000):
            bits = sum(1 << b for b in rng.sample(range(64), radius))
            assert any(bits & m & (2**64 - 1) == 0 for m in masks)


def test_simhash_groups(spark):
    rows = documents()
    prints = np.array([simhash.simhash(r[1].encode() if r[1] is not None else None) for r in rows], np.int64)
    near = np.bitwise_count((prints[:, None] ^ prints[None, :]).view(np.uint64)) <= 4
    want = sorted(zip([r[0] for r in rows], prints.tolist(), least_reachable(near, [r[0] for r in rows])), key=repr)
    df = spark.createDataFrame(rows, DOCS)
    got = simhash.near_duplicate_groups(df).select("doc_id", "fp", "component_id").collect()
    assert sorted(map(tuple, got), key=repr) == want
    kept = simhash.keep_one_per_group(df)
    assert kept.columns == df.columns
    assert kept.count() == len({tuple(row) for row in np.unique(near @ near @ near @ near @ near, axis=0)})
    assert simhash.near_duplicate_groups(df.limit(0)).count() == 0


def test_hot_buckets_are_split_without_losing_links(spark):
    prints = spark.createDataFrame([((1 << i) | (1 << j),) for i in range(20) for j in range(i)], "fp long")
    links = simhash.near_links(prints, 4, block_rows=16)
    assert connected_components(links).select("component").distinct().count() == 1


def test_fingerprints_are_never_gathered_on_the_driver(spark, tmp_area, capsys):
    spark.range(1000).select(F.xxhash64("id").alias("fp")).write.parquet(f"{tmp_area}/prints")
    simhash.near_links(spark.read.parquet(f"{tmp_area}/prints"), 4).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def removed_by_hand(rows, window):
    first = {}
    split = [(i, (t or "").split()) for i, t in rows]
    for i, words in split:
        for k in range(len(words) - window + 1):
            if i is not None:
                key = tuple(words[k : k + window])
                first[key] = min(first.get(key, i), i)
    for i, words in split:
        gone = set()
        for k in range(len(words) - window + 1):
            if i is not None and first[tuple(words[k : k + window])] < i:
                gone.update(range(k, k + window))
        yield i, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)


@pytest.mark.parametrize("window,prefix", [(10, 4), (10, 10), (50, 8)])
def test_repeated_passages(spark, window, prefix):
    rows = documents()
    got = passages.remove_repeats(spark.createDataFrame(rows, DOCS), window=window, prefix=prefix).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(removed_by_hand([r[:2] for r in rows], window), key=repr)


def test_vector_groups(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(12, 6))
    rows = [(i, (centres[i % 12] + rng.normal(size=6) * 0.35).tolist(), i % 3) for i in range(300)]
    rows += [(300, rows[0][1], 0), (301, rows[0][1], 1), (5, rows[5][1], 2), (None, rows[7][1], 1)]
    rows += [(400, None, 0), (401, [0.0] * 6, 0), (402, [1.0, None, 0.0, 0.0, 0.0, 0.0], 0), (403, [float("nan")] * 6, 0), (404, rows[1][1], None), (405, [1.0], 0), (406, [], 0)]
    usable = [r[2] is not None and bool(r[1]) and None not in r[1] and np.isfinite(r[1]).all() and any(r[1]) for r in rows]
    near = np.zeros((len(rows), len(rows)), bool)
    for i, a in enumerate(rows):
        for j, b in enumerate(rows):
            if i != j and usable[i] and usable[j] and a[2] == b[2] and len(a[1]) == len(b[1]):
                x, y = np.array(a[1]), np.array(b[1])
                near[i, j] = x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= 0.93
    want = zip([r[0] for r in rows], near.sum(axis=1).tolist(), least_reachable(near, [r[0] for r in rows]))
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    for block_rows in (7, 4096):
        got = vectors.similar_vectors(df, pivots=9, block_rows=block_rows).select("vec_id", "n_links", "component_id").collect()
        assert sorted(map(tuple, got), key=repr) == sorted(want := list(want), key=repr)
    assert vectors.similar_vectors(df.limit(0)).count() == 0


def test_pivots_are_used_only_where_they_spare_comparisons(spark):
    rng = np.random.default_rng(6)
    spread = rng.normal(size=(300, 64))
    groups = rng.normal(size=(40, 64))[rng.integers(0, 40, 300)] + rng.normal(size=(300, 64)) * 0.01
    assert len(vectors.useful_pivots(list(spread), 64, 0.37)) == 1
    assert len(vectors.useful_pivots(list(groups), 64, 0.1)) == 64
    # Each spread vector with a near copy.
    rows = [(n, (spread[n // 2] + (n % 2) * 0.01).tolist(), 1) for n in range(600)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = vectors.similar_vectors(df, block_rows=100).collect()
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in got) == [(n, 1, n - n % 2) for n in range(600)]
