"""Language of texts by prediction by partial matching over bytes.

For each language a context tree counts which byte follows which contexts of
up to ``ORDER`` bytes.  A text's code length under a tree is exact: a byte that
is new to a context costs the context's escape probability and is then coded in
the next shorter one.  The statistics are frozen after training.  The language
with the shortest code wins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ORDER = 4
# Training takes about so many texts of each language.  This bounds the statistics,
# which the driver gathers and every worker gets.
SAMPLE_TEXTS = 400
UNDETERMINED = "und"
# Costs worked on at once (bytes times languages) and characters read at once, which bound the memory of a task.
BLOCK_COSTS = 500_000
BLOCK_CHARS = 500_000


def _contexts(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All texts' lower-cased bytes with ``ORDER`` line feeds before each; where each text starts and ends."""
    parts = [t.lower().encode() for t in texts]
    gap = b"\n" * ORDER
    sizes = np.array([len(p) + ORDER for p in parts], np.int64)
    ends = np.cumsum(sizes)
    return np.frombuffer(b"".join(gap + p for p in parts), np.uint8), ends - sizes + ORDER, ends


def _grams(data: np.ndarray, first: int, last: int, length: int) -> np.ndarray:
    """The ``length`` bytes up to each position from ``first`` to ``last``, as one number."""
    key = np.zeros(last - first, np.int64)
    for back in range(length - 1, -1, -1):
        key = key << 8 | data[first - back : last - back]
    return key


def _blocks(texts: pa.Array) -> Iterator[tuple[int, list[str]]]:
    """Texts a few at a time, with the place of the first; nulls become empty."""
    first, some, size = 0, [], 0
    for text in texts:
        some.append(text.as_py() or "")
        size += len(some[-1])
        if size > BLOCK_CHARS:
            yield first, some
            first, some, size = first + len(some), [], 0
    if some:
        yield first, some


class LanguageModel:
    """Frozen code lengths in bits, for the byte strings met in training."""

    def __init__(self, languages: list[str], counts: list[np.ndarray], grams: list[np.ndarray]):
        """``counts[k]`` has a row for each of the sorted ``grams[k]`` of ``k + 1`` bytes and a column per language."""
        self.languages = languages
        self.grams, self.costs, self.escapes = grams, [], []
        shorter = np.full((1, len(languages)), 8.0, np.float32)  # any byte
        for k, (keys, n) in enumerate(zip(grams, counts)):
            context, of = np.unique(keys >> 8, return_inverse=True)
            total, kinds = np.zeros((2, len(context), len(languages)))
            np.add.at(total, of, n)
            np.add.at(kinds, of, n > 0)
            with np.errstate(divide="ignore", invalid="ignore"):
                escape = np.where(total > 0, -np.log2(kinds / (total + kinds)), 0)
                seen = -np.log2(n / (total + kinds)[of])
            below = shorter[np.searchsorted(grams[k - 1], keys & (1 << 8 * k) - 1)] if k else shorter
            shorter = np.where(n > 0, seen, escape[of] + below).astype(np.float32)
            self.costs.append(shorter)
            self.escapes.append((context, escape.astype(np.float32)))

    def __getstate__(self):
        return {k: v for k, v in self.__dict__.items() if k != "indexes"}

    def _found(self) -> tuple[list[pd.Index], list[pd.Index]]:
        """Hash indexes of byte strings and contexts, built once in each worker."""
        if "indexes" not in self.__dict__:
            self.indexes = [pd.Index(g) for g in self.grams], [pd.Index(c) for c, _ in self.escapes]
        return self.indexes

    def code_lengths(self, texts: list[str]) -> np.ndarray:
        """Bits of each text (rows) under each language (columns)."""
        data, starts, ends = _contexts(texts)
        bits = np.zeros((len(texts), len(self.languages)))
        step = max(1, BLOCK_COSTS // len(self.languages))
        for a in range(ORDER, len(data), step):
            b = min(a + step, len(data))
            costs = self._costs(data, a, b)
            inside = np.flatnonzero((starts < b) & (ends > a) & (ends > starts))
            if len(inside):
                edges = np.stack([np.maximum(starts[inside], a), np.minimum(ends[inside], b)], 1).ravel() - a
                padded = np.concatenate([costs, np.zeros((1, costs.shape[1]), np.float32)])
                bits[inside] += np.add.reduceat(padded, edges, axis=0, dtype=np.float64)[::2]
        return bits

    def _costs(self, data: np.ndarray, a: int, b: int) -> np.ndarray:
        grams, contexts = self._found()
        costs = np.zeros((b - a, len(self.languages)), np.float32)
        open_at = np.arange(b - a)
        key = _grams(data, a, b, ORDER + 1)
        for k in range(ORDER, -1, -1):
            row = grams[k].get_indexer(key)
            hit = row >= 0
            if hit.all() and k == ORDER:
                return self.costs[k][row]
            costs[open_at[hit]] += self.costs[k][row[hit]]
            open_at, key = open_at[~hit], key[~hit]
            context = contexts[k].get_indexer(key >> 8)
            costs[open_at[context >= 0]] += self.escapes[k][1][context[context >= 0]]
            key = key & (1 << 8 * k) - 1
        costs[open_at] += 8
        return costs


def train(df: DataFrame, text: str = "text", label: str = "lang", sample_texts: int = SAMPLE_TEXTS) -> LanguageModel:
    """Learn one context tree for each non-null value of ``label``.

    Counting runs on the executors, over an even sample of about
    ``sample_texts`` whole texts of each language (all, if it has fewer).
    """
    known = df.select(F.col(label).cast("string").alias("lang"), F.col(text).alias("text")).filter(
        F.col("lang").isNotNull() & (F.length("text") > 0)
    )
    totals = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    languages = sorted(totals)
    if not languages:
        return LanguageModel([], [np.zeros((0, 0))] * (ORDER + 1), [np.zeros(0, np.int64)] * (ORDER + 1))
    wanted = F.create_map(*(F.lit(x) for lang in languages for x in (lang, sample_texts / totals[lang])))
    chance = F.pmod(F.xxhash64("text"), F.lit(1 << 20)) / F.lit(float(1 << 20))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch["lang"].unique():
                for _, some in _blocks(batch["text"].filter(pc.equal(batch["lang"], lang))):
                    # A long text is counted in parts.
                    parts = [t[a : a + BLOCK_CHARS] for t in some for a in range(0, len(t), BLOCK_CHARS)]
                    for a in range(0, len(parts), 100):
                        yield from counts_of(lang.as_py(), parts[a : a + 100])

    def counts_of(lang: str, parts: list[str]) -> Iterator[pa.RecordBatch]:
        data, starts, ends = _contexts(parts)
        is_text = np.zeros(len(data) + 1, np.int8)
        np.add.at(is_text, starts, 1)
        np.add.at(is_text, ends, -1)
        for k in range(ORDER + 1):
            keys, n = np.unique(_grams(data, ORDER, len(data), k + 1)[np.cumsum(is_text)[ORDER:-1] > 0], return_counts=True)
            columns = [pa.array([lang] * len(keys)), pa.array(np.full(len(keys), k, np.int32)), pa.array(keys), pa.array(n)]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "k", "gram", "n"])

    counted = (
        known.filter(chance < wanted[F.col("lang")]).mapInArrow(count, "lang string, k int, gram bigint, n bigint")
        .groupBy("k", "gram", "lang").agg(F.sum("n").alias("n")).toPandas()
    )
    grams, counts = [], []
    for k in range(ORDER + 1):
        some = counted[counted.k == k]
        keys, of = np.unique(some.gram.to_numpy(np.int64), return_inverse=True)
        table = np.zeros((len(keys), len(languages)))
        table[of, np.searchsorted(languages, some.lang.to_numpy(str))] = some.n
        grams.append(keys)
        counts.append(table)
    return LanguageModel(languages, counts, grams)


def language_of(text: Column, model: LanguageModel, spark: SparkSession) -> Column:
    """``lang_pred``, ``score`` and ``bits_per_byte`` of a text, as one struct.

    ``score`` is the probability of the language against the others that the
    model knows, and ``bits_per_byte`` is how well it codes the text.  A null
    text, or one without a letter, is ``und`` with a score of 0.  Of languages that
    code a text equally well, the first by name is taken.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang_pred: string, score: double, bits_per_byte: double>")
    def predicted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = shared.value
        for batch in batches:
            languages, score, rate = [UNDETERMINED] * len(batch), [0.0] * len(batch), [None] * len(batch)
            for first, texts in _blocks(batch) if known.languages else ():
                bits = known.code_lengths(texts)
                shortest = bits.min(axis=1)
                chance = 1 / np.exp2(shortest[:, None] - bits).sum(axis=1)
                for i, text in enumerate(texts):
                    if any(map(str.isalpha, text)):
                        languages[first + i] = known.languages[bits[i].argmin()]
                        score[first + i] = float(chance[i])
                        rate[first + i] = float(shortest[i]) / len(text.lower().encode())
            yield pa.StructArray.from_arrays(
                [pa.array(languages, pa.string()), pa.array(score, pa.float64()), pa.array(rate, pa.float64())],
                ["lang_pred", "score", "bits_per_byte"],
            )

    return predicted(text)


def predict(df: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add the fields of ``language_of`` to each row, replacing columns of these names."""
    names = ("lang_pred", "score", "bits_per_byte")
    kept = [F.col(f"`{c}`") for c in df.columns if c.lower() not in names]
    found = language_of(F.col(text), model, df.sparkSession)
    return df.select(*kept, found.alias("_predicted")).select(*kept, *(F.col("_predicted")[n].alias(n) for n in names))
