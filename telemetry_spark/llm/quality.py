"""Quality scores of texts by learning from positive and unlabelled examples.

Only texts known to be good are trusted; all other text is unlabelled and
holds good and bad.  First the share of good texts among the unlabelled ones
(the class prior) is estimated.  Then a linear model over the shapes and
repetitions of a text minimises the unbiased risk that follows from the prior; where the estimated
risk of the bad class falls below zero, which only overfitting can cause, the
step goes the other way.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Hash buckets for strings of one to three character shapes.
BUCKETS = 512
# The shape of each byte: letters stand for their case, digits for any digit, other ASCII characters for themselves.
SHAPES = bytes(
    ord("A") if 65 <= b <= 90 else ord("0") if 48 <= b <= 57 else ord("a") if b >= 128 or 97 <= b <= 122 else b
    for b in range(256)
)
# How much repeats: words like the one before, words met before, lines met before.
REPETITIONS = 3
WIDTH = BUCKETS + REPETITIONS
# The driver fits the model on about so many trusted and so many unlabelled texts, up to this length each.
SAMPLE_TEXTS = 4000
SAMPLE_CHARS = 50_000
# Texts and bytes worked on at once, which bounds the memory of a task.
BLOCK_TEXTS = 256
BLOCK_BYTES = 1_000_000
STEPS = 400
STEP_SIZE = 0.02
WEIGHT_DECAY = 1e-3


def _repetitions(text: str) -> tuple[float, float, float]:
    """How much of a text repeats: words like the one before, words met before, lines met before."""
    words, lines = text.split(), text.split("\n")
    if not words:
        return 0.0, 0.0, 0.0
    again = sum(map(str.__eq__, words[1:], words)) / len(words)
    return 5 * again, 5 * (1 - len(set(words)) / len(words)), 5 * (1 - len(set(lines)) / len(lines))


def features(texts: list[str]) -> np.ndarray:
    """For each whole text, the frequencies of its shapes on a logarithmic scale, and how much repeats."""
    rows = np.zeros((len(texts), WIDTH), np.float32)
    rows[:, BUCKETS:] = np.array([_repetitions(t) for t in texts]).reshape(-1, REPETITIONS)
    for first in range(0, len(texts), BLOCK_TEXTS):
        parts = [b"\n\n" + t.encode().translate(SHAPES) for t in texts[first : first + BLOCK_TEXTS]]
        data = np.frombuffer(b"".join(parts), np.uint8)
        ends = np.cumsum([len(p) for p in parts])
        starts = ends - [len(p) for p in parts]
        gap = np.zeros(len(data), bool)  # line feeds between texts, which would count the end of the one before
        gap[starts] = gap[starts + 1] = True
        counts = np.zeros(len(parts) * BUCKETS)
        for a in range(2, len(data), BLOCK_BYTES):
            b = min(a + BLOCK_BYTES, len(data))
            own = a + np.flatnonzero(~gap[a:b])
            at = np.searchsorted(ends, own, side="right") * BUCKETS
            key = np.zeros(len(own), np.uint32)
            for back in range(3):
                key = key | data[own - back].astype(np.uint32) << np.uint32(8 * back)
                mixed = (key + np.uint32(back << 24)) * np.uint32(2654435761) >> np.uint32(16)
                counts += np.bincount(at + mixed % BUCKETS, minlength=len(counts))
        sizes = np.maximum([len(p) - 2 for p in parts], 1)
        rows[first : first + len(parts), :BUCKETS] = np.log1p(counts.reshape(-1, BUCKETS) * (1000 / sizes[:, None]))
    return rows


class QualityModel(NamedTuple):
    """A linear model; ``prior`` is the estimated share of good texts among unlabelled ones."""

    weights: np.ndarray
    bias: float
    prior: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        """The probability that each row of features is a good text."""
        return 1 / (1 + np.exp(-np.clip(rows @ self.weights + self.bias, -500, 500)))


def _minimise(good: np.ndarray, unlabelled: np.ndarray, prior: float | None) -> QualityModel:
    """Fit by Adam: the non-negative risk for a known ``prior``, else plainly good against unlabelled texts."""
    x = np.concatenate([good, unlabelled]).astype(np.float64)
    x = np.column_stack([x, np.ones(len(x))])
    n = len(good)
    weights, first, second = np.zeros((3, x.shape[1]))
    for step in range(1, STEPS + 1):
        margin = np.clip(x @ weights, -500, 500)
        chance = 1 / (1 + np.exp(-margin))
        as_good = (chance[:n] - 1) / n  # slopes of the mean logistic losses
        as_bad_good, as_bad = chance[:n] / n, chance[n:] / len(unlabelled)
        if prior is None:
            slope = np.concatenate([as_good, as_bad])
        else:
            loss = np.logaddexp(0, margin)
            if loss[n:].mean() - prior * loss[:n].mean() >= 0:
                slope = np.concatenate([prior * (as_good - as_bad_good), as_bad])
            else:
                slope = np.concatenate([prior * as_bad_good, -as_bad])
        gradient = slope @ x + WEIGHT_DECAY * np.append(weights[:-1], 0)
        first = 0.9 * first + 0.1 * gradient
        second = 0.999 * second + 0.001 * gradient**2
        weights -= STEP_SIZE * first / (1 - 0.9**step) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return QualityModel(weights[:-1], float(weights[-1]), prior or 0.0)


def estimate_prior(good: np.ndarray, unlabelled: np.ndarray) -> float:
    """The share of good texts among the unlabelled ones.

    A model that tells both samples apart is fitted on one half of each.  On the
    other half, above any threshold, unlabelled texts are at least as frequent
    as their good share makes them; the lowest such ratio is the estimate.
    Thresholds keep most good texts, so that the ratio rests on many.
    """
    mixed = np.random.default_rng(0)  # rows may come in a regular order
    good, unlabelled = mixed.permutation(good), mixed.permutation(unlabelled)
    model = _minimise(good[::2], unlabelled[::2], None)
    a, b = np.sort(model.score(good[1::2])), np.sort(model.score(unlabelled[1::2]))
    if not len(a) or not len(b):
        return 0.5
    cuts = np.quantile(a, np.linspace(0, 0.3, 31))
    ratio = (1 - np.searchsorted(b, cuts) / len(b)) / (1 - np.searchsorted(a, cuts) / len(a))
    return float(np.clip(ratio.min(), 0.01, 0.99))


def _sample(df: DataFrame, text: str, sample_texts: int) -> np.ndarray:
    """Features of about ``sample_texts`` texts, chosen evenly by a hash of the text."""
    known = df.select(F.col(text).alias("text")).filter(F.length("text") <= SAMPLE_CHARS)
    share = min(1.0, sample_texts / max(1, known.count()))

    @F.arrow_udf("array<float>")
    def featured(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            rows = features(texts.to_pylist())
            yield pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * WIDTH, pa.array(rows.ravel()))

    chosen = known.filter(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < F.lit(share * (1 << 20)))
    rows = chosen.select(featured("text").alias("row")).toArrow()["row"].combine_chunks()
    return rows.flatten().to_numpy(zero_copy_only=False).reshape(-1, WIDTH)


def train(good: DataFrame, unlabelled: DataFrame, text: str = "text", sample_texts: int = SAMPLE_TEXTS) -> QualityModel:
    """Fit a model on texts known to be good and on unlabelled ones.

    Without any text in one of the tables, every text later scores 0.5.
    """
    positive, mixed = _sample(good, text, sample_texts), _sample(unlabelled, text, sample_texts)
    if not len(positive) or not len(mixed):
        return QualityModel(np.zeros(WIDTH), 0.0, 0.5)
    return _minimise(positive, mixed, estimate_prior(positive, mixed))


def add_score(df: DataFrame, model: QualityModel, text: str = "text", name: str = "score") -> DataFrame:
    """Add the probability that each whole text is good; a null text counts as empty."""
    shared = df.sparkSession.sparkContext.broadcast(tuple(model))

    @F.arrow_udf("double")
    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = QualityModel(*shared.value)
        for batch in batches:
            texts = [t or "" for t in batch.to_pylist()]
            parts = [known.score(features(texts[i : i + BLOCK_TEXTS])) for i in range(0, len(texts), BLOCK_TEXTS)]
            yield pa.array(np.concatenate([*parts, np.zeros(0)]))

    return df.withColumn(name, scored(F.col(text)))
