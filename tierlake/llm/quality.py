"""Quality scores: a Gaussian-kernel ridge model over document statistics.

Each text becomes a few statistics that do not depend on its language. Random
Fourier features turn the Gaussian kernel into a plain inner product, so the
ridge model follows from normal equations, which every partition sums up for
itself. Isotonic regression on rows kept out of that fit turns its output into
a probability.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierlake.sources.workspace import landed

STATISTICS = (
    "log_words",
    "word_length",
    "distinct_words",
    "top_word",
    "distinct_lines",
    "words_per_line",
    "upper",
    "digits",
    "stops",
    "commas",
    "bars",
    "symbols",
    "capital_words",
    "not_ascii",
)


def statistics(text: bytes | None) -> list[float]:
    """The STATISTICS of one UTF-8 text; all zero without words."""
    words = (text or b"").split()
    if not words:
        return [0.0] * len(STATISTICS)
    n = len(words)
    seen = Counter(words)
    lines = [line for line in text.split(b"\n") if line.strip()]
    bytes_of = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    upper, lower = bytes_of[65:91].sum(), bytes_of[97:123].sum()
    stops, commas, bars = bytes_of[[33, 46, 63]].sum(), bytes_of[44], bytes_of[124]
    printed = bytes_of[33:].sum()
    signs = bytes_of[33:48].sum() + bytes_of[58:65].sum() + bytes_of[91:97].sum() + bytes_of[123:127].sum()
    return [
        float(np.log1p(n)),
        printed / n,
        len(seen) / n**0.8,
        max(seen.values()) / n,
        len(set(lines)) / len(lines),
        float(np.log1p(n / len(lines))),
        upper / max(1, upper + lower),
        bytes_of[48:58].sum() / printed,
        stops / n,
        commas / n,
        bars / n,
        (signs - commas - bars - bytes_of[46]) / n,
        sum(c for w, c in seen.items() if w[:1].isupper()) / n,
        bytes_of[128:].sum() / printed,
    ]


@dataclass(frozen=True)
class QualityModel:
    """Scaling, Fourier features, ridge weights and the calibration steps."""

    mean: np.ndarray
    scale: np.ndarray
    waves: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    steps: tuple[np.ndarray, np.ndarray]

    def features(self, rows: np.ndarray) -> np.ndarray:
        x = np.clip((rows - self.mean) / self.scale, -6, 6)
        z = np.cos(x @ self.waves + self.phases) * np.sqrt(2 / len(self.phases))
        return np.column_stack([z, np.ones(len(x))])

    def score_statistics(self, rows: np.ndarray) -> np.ndarray:
        return np.interp(self.features(rows) @ self.weights, *self.steps)

    def score(self, text: Column) -> Column:
        """Probability that a text is of good quality, also for empty and null text."""

        @F.pandas_udf("double")
        def scored(texts: pd.Series) -> pd.Series:
            return pd.Series(self.score_statistics(np.array([statistics(t) for t in texts]).reshape(-1, len(STATISTICS))))

        return scored(text.cast("binary"))


def isotonic(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Points of the non-decreasing step function nearest to y, by pooling
    adjacent violators; one point for each step's middle."""
    blocks: list[list[float]] = []
    for a, b in sorted(zip(x.tolist(), y.tolist())):
        blocks.append([b, 1.0, a])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            total, n, at = blocks.pop()
            blocks[-1] = [blocks[-1][0] + total, blocks[-1][1] + n, blocks[-1][2] + at]
    # A step counts as one row more of the average label, so no score is certain.
    middle = float(np.mean(y))
    return np.array([at / n for _, n, at in blocks]), np.array([(s + middle) / (n + 1) for s, n, _ in blocks])


def fit(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    max_texts: int = 20_000,
    waves: int = 192,
    ridge: float = 1e-3,
    seed: int = 11,
) -> QualityModel:
    """Fit on about max_texts labelled documents, drawn by a hash of the id.

    Four fifths give the ridge weights, the rest the calibration. Rows with a
    null id or label teach nothing; without any, every text scores 0.5.
    """
    known = labels.where(F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("y"))
    share = min(1.0, max_texts / max(1, known.count()))
    drawn = landed(known.where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < int(share * (1 << 20))), "drawn-labels")

    @F.pandas_udf("array<double>")
    def measured(texts: pd.Series) -> pd.Series:
        return pd.Series([statistics(t) for t in texts])

    # Statistics are taken before the join, so texts are never shuffled.
    rows = docs.select(F.col(id_col).alias("id"), measured(F.col(text_col).cast("binary")).alias("x"))
    rows = landed(rows.join(drawn, "id").select("x", "y", (F.pmod(F.xxhash64("id", F.lit(1)), F.lit(5)) == 0).alias("aside")), "statistics")

    size = len(STATISTICS)
    moments = rows.agg(
        F.count(F.lit(1)),
        *[f(F.col("x")[i]) for i in range(size) for f in (F.avg, F.stddev_pop)],
    ).first()
    rng = np.random.default_rng(seed)
    waves_, phases = rng.normal(0, 1 / np.sqrt(size), (size, waves)), rng.uniform(0, 2 * np.pi, waves)
    if moments[0] == 0:
        flat = (np.array([0.0]), np.array([0.5]))
        return QualityModel(np.zeros(size), np.ones(size), waves_, phases, np.zeros(waves + 1), flat)
    mean, scale = np.array(moments[1::2], float), np.maximum(np.array(moments[2::2], float), 1e-6)
    blank = QualityModel(mean, scale, waves_, phases, np.zeros(waves + 1), (np.zeros(1), np.zeros(1)))

    def equations(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((waves + 1, waves + 2))
        for batch in batches:
            if len(batch):
                z = blank.features(np.stack(batch["x"]))
                total += z.T @ np.column_stack([z, batch["y"]])
        yield pd.DataFrame({"sums": [total.ravel()]})

    parts = rows.where("not aside").select("x", "y").coalesce(8).mapInPandas(equations, "sums array<double>").toPandas()["sums"]
    total = np.sum(np.stack(parts), axis=0).reshape(waves + 1, waves + 2)
    gram, target = total[:, :-1], total[:, -1]
    weights = np.linalg.solve(gram + ridge * max(1.0, gram[-1, -1]) * np.eye(waves + 1), target)
    aside = rows.where("aside").select("x", "y").toPandas()
    if not len(aside):
        aside = rows.select("x", "y").toPandas()
    raw = blank.features(np.stack(aside["x"])) @ weights
    return QualityModel(mean, scale, waves_, phases, weights, isotonic(raw, aside["y"].to_numpy()))
