"""Toxicity scores from subword-bag embeddings and a linear softmax.

A word's vector is the mean of the vectors of its byte n-grams and of the word
itself, so a misspelling never seen in training shares most of its vector with
the word it comes from. Words are averaged over short runs, since a few words
make a long text toxic, and each run goes through a linear softmax. A text's
log-odds pool those of all its runs by log-sum-exp, less a share for their
number, in training as in scoring. Embeddings and softmax are
trained jointly by gradient descent in numpy, on a bounded sample.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierlake.sources.workspace import landed

# Words whose scores a Python worker remembers before it starts afresh.
REMEMBERED = 500_000
# Training texts that a subword must be met in to be learned, however many there
# are; one met in fewer could only memorise them.
LEAST_TEXTS = 5
# Bytes of a word; longer ones, as in scripts without spaces, are cut into
# overlapping parts of that length, which count as words.
LONGEST = 32
# Passages that a long text is taught by.
PASSAGES = 10
# Power of a text's number of runs that its pooled odds are divided by, so that length alone hardly adds up to toxicity.
LENGTH_POWER = 0.5


def subwords(word: bytes, buckets: int) -> list[int]:
    """Hash buckets of a word and its n-grams of 3 to 5 bytes."""
    marked = b"<" + word + b">"
    grams = [marked[i : i + n] for n in (3, 4, 5) for i in range(len(marked) - n + 1)]
    return [zlib.crc32(g) % buckets for g in (word, *grams)]


def text_words(text: bytes | str | None) -> list[bytes]:
    """Lower-case words of a text, long ones in parts that overlap by half."""
    text = text or b""
    words = (text.encode("utf-8") if isinstance(text, str) else text).lower().split()
    if len(max(words, key=len, default=b"")) <= LONGEST:
        return words
    half = LONGEST // 2
    return [w[i : i + LONGEST] for w in words for i in range(0, max(1, len(w) - half), half if len(w) > LONGEST else LONGEST)]


class WordScores(dict):
    """Each word's share of the log-odds, worked out when it is first asked for."""

    def __init__(self, weights: np.ndarray) -> None:
        self.weights = weights
        self.listed = weights.tolist()  # a list is faster than an array for a few numbers

    def __missing__(self, word: bytes) -> float:
        grams = subwords(word, len(self.listed))
        score = self[word] = sum(map(self.listed.__getitem__, grams)) / len(grams)
        return score

    def __reduce__(self) -> tuple:
        return WordScores, (self.weights,)


@dataclass(frozen=True)
class ToxicityModel:
    """Each bucket's share of the log-odds, and the bias."""

    weights: np.ndarray
    bias: float
    run: int

    def score(self, text: Column) -> Column:
        """Probability that a text is toxic; that of no words for null or empty text."""
        bias, run, seen = self.bias, self.run, WordScores(self.weights)

        def of(text: bytes | None) -> float:
            words = text_words(text)
            if not words:
                return float(1 / (1 + np.exp(-bias)))
            if len(seen) > REMEMBERED:
                seen.clear()
            scores = np.fromiter(map(seen.__getitem__, words), np.float64, len(words))
            starts = np.arange(0, len(words), run)
            sizes = np.diff(np.append(starts, len(words)))
            odds = np.add.reduceat(scores, starts) / np.maximum(sizes, run) + bias
            top = odds.max()
            pooled = top + np.log(np.exp(odds - top).sum()) - LENGTH_POWER * np.log(len(odds))
            return float(1 / (1 + np.exp(-np.clip(pooled, -50, 50))))

        @F.pandas_udf("double")
        def scored(texts: pd.Series) -> pd.Series:
            return pd.Series([of(t) for t in texts], dtype="float64")

        return scored(text.cast("binary"))


def train(
    texts: list[str], toxic: np.ndarray, buckets: int = 1 << 17, size: int = 4, run: int = 8, steps: int = 160, seed: int = 7
) -> ToxicityModel:
    """Fit the model on texts in memory; toxic holds 0 or 1 for each. Without
    any word to learn from, every text scores low."""
    if not any(text_words(t) for t in texts):
        return ToxicityModel(np.zeros(1, np.float32), -5.0, run)
    rng = np.random.default_rng(seed)
    number: dict[bytes, int] = {}
    ids, starts, owner = [], [], []
    at = 0
    for i, text in enumerate(texts):
        words = text_words(text)
        ids.extend(number.setdefault(w, len(number)) for w in words)
        for j in range(0, len(words), run):
            starts.append(at + j)
            owner.append(i)
        at += len(words)
    ids, starts, owner = np.array(ids, np.int64), np.array(starts, np.int64), np.array(owner, np.int64)
    grams = [np.array(subwords(w, buckets), np.int32) for w in number]
    lengths = np.array([len(g) for g in grams])
    grams = np.concatenate(grams)
    gram_at = np.concatenate([[0], np.cumsum(lengths)[:-1]])
    gram_word = np.repeat(np.arange(len(lengths)), lengths)
    word_run = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, at)))
    first_run = np.flatnonzero(np.diff(owner, prepend=-1))
    docs = owner[first_run]
    y = np.asarray(toxic, np.float64)[docs]
    doc_runs = np.diff(np.append(first_run, len(owner)))
    doc_run = np.repeat(np.arange(len(docs)), doc_runs)
    # Buckets met in few texts could only memorise those texts; they stay zero.
    met, ends = np.zeros(buckets, np.int64), np.append(gram_at, len(grams))
    for words in np.split(ids, starts[first_run[1:]]):
        met[np.unique(np.concatenate([grams[ends[w] : ends[w + 1]] for w in np.unique(words)]))] += 1
    common = met >= LEAST_TEXTS
    used = common[grams]
    grams, gram_word = grams[used], gram_word[used]

    table = rng.normal(0, 0.1, (buckets, size)).astype(np.float32)
    table[~common] = 0
    softmax = rng.normal(0, 0.5, size).astype(np.float32)
    bias = np.array([-5.0], np.float32)
    moments = [np.zeros_like(p) for p in (table, softmax, bias)]

    for step in range(1, steps + 1):
        # The two classes' softmax is a logistic function of one difference. All
        # is linear up to there, so each subword's share of it is added up.
        word_odds = np.bincount(gram_word, (table @ softmax)[grams], len(lengths)) / lengths
        odds = np.add.reduceat(word_odds[ids], starts) / run + bias
        top = np.maximum.reduceat(odds, first_run)
        pulls = np.exp(odds - top[doc_run])
        total = np.add.reduceat(pulls, first_run)
        p = 1 / (1 + np.exp(-(top + np.log(total) - LENGTH_POWER * np.log(doc_runs))))
        d_odds = ((p - y) / len(y))[doc_run] * pulls / total[doc_run]
        d_word_odds = np.bincount(ids, d_odds[word_run], len(lengths)) / run
        d_gram = np.bincount(grams, (d_word_odds / lengths)[gram_word], buckets)
        grads = (d_gram[:, None] * softmax, d_gram @ table, np.array([d_odds.sum()]))
        # One step size for all embeddings: what tells many texts apart moves
        # far, what tells a few apart hardly moves. Steps shrink towards the end,
        # or all odds would keep swinging around the best ones.
        for param, grad, m, rate in zip((table, softmax, bias), grads, moments, (2.0, 0.05, 0.1)):
            m += 0.2 * (grad - m)
            param -= rate * (1 - (step - 1) / steps) * m / (np.abs(m).max() + 1e-12)
    return ToxicityModel((table @ softmax).astype(np.float32), float(bias[0]), run)


def fit(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    max_texts: int = 4000,
    max_chars: int = 20_000,
) -> ToxicityModel:
    """Train on about max_texts labelled documents, drawn by a hash of the id.
    Longer texts than max_chars characters are taught by passages from all over
    the text, max_chars in all. That bounds what reaches the Spark driver;
    scoring covers whole texts of any length.

    Rows with a null id, text or label teach nothing.
    """
    known = labels.where(F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("toxic"))
    share = min(1.0, max_texts / max(1, known.count()))
    drawn = landed(known.where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < int(share * (1 << 20))), "drawn-labels")
    text = F.col(text_col)
    apart = (F.length(text) - max_chars // PASSAGES) / (PASSAGES - 1)
    passages = F.transform(
        F.sequence(F.lit(0), F.lit(PASSAGES - 1)),
        lambda i: F.substr(text, F.floor(i * apart).cast("int") + 1, F.lit(max_chars // PASSAGES)),
    )
    taught = F.when(F.length(text) <= max_chars, text).otherwise(F.array_join(passages, " "))
    rows = (
        docs.where(text.isNotNull())
        .select(F.col(id_col).alias("id"), taught.alias("text"))
        .join(drawn, "id")
        .orderBy("id", "text")
        .limit(2 * max_texts)
        .toPandas()
    )
    return train(rows["text"].tolist(), rows["toxic"].to_numpy())
