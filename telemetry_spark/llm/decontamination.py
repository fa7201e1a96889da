"""Find benchmark items in documents, also with small changes.

A random walk turns a run of words into a longer row of words: at each step it
writes down the current word and then, as a random function of step and word
says, stays or moves on.  Runs that differ by few insertions, deletions and
replacements give rows that agree in most places, so edit distance becomes
Hamming distance.  Hashes of a few sampled places then find rows that nearly
agree.  Rows of items start at every word, with lengths up to that of the item.
Short rows of documents also start at every word and longer ones at every few
words, so that any copy meets several of them.  Changed letters spoil many words, so further walks see only the first
and last letter of each.  What meets is checked by its exact edit distance.
"""

from __future__ import annotations

import math
from collections.abc import Collection, Iterable, Iterator
from itertools import chain, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A copy may differ from the item by this share of its characters.
MIN_SIMILARITY = 0.8
# Shorter items are only found as exact copies.
MIN_WORDS = 8
# Rows of documents start at every so many words, those of the shortest walk at every word.
STRIDE = 4
# Steps of a walk, and the words that an item needs for it (a step moves on half the time).
WALKS = {8: 5, 16: 10, 32: 20, 64: 38}
# A walk of so many steps hardly ever meets other text.
LONG_ENOUGH = 32
# Places that one hash samples.
SAMPLED = 4
# Hashes are repeated until copies whose rows agree in this share of places are found this surely,
# given how many rows of a copy meet: up to so many, as far as they fit into the item side by side.  Rows that
# overlap share their changed words, so they count once.
AGREEMENT, RECALL, MEETINGS = 0.7, 0.99, 3
REPEATS = {n: math.ceil(math.log(1 - RECALL) / math.log(1 - AGREEMENT**SAMPLED) / n) for n in range(1, MEETINGS + 1)}
# Random functions of the walk; the repetitions sample the rows of each in turn.
FUNCTIONS = 2
# Rows that met by their samples must agree in this share of all places, and the document must have this
# share of the item's words there, before the edit distance is computed.
LEAST_AGREEMENT, LEAST_SHARED = 0.6, 0.6
# Changed letters spoil many words.  Further walks therefore see only the first and the last letter of each word.  They
# have so many steps, need so many words of an item, start at every so many words of a document and are repeated so often.
LETTER_STEPS, LETTER_ROOM, LETTER_STRIDE, LETTER_REPEATS = 9, 5, 2, 12
# So many of an item's words must then have those letters, at most so many words away from their place.
LETTER_AGREEMENT, LETTER_SHIFT = 0.5, 1
# Items searched for in one pass over the documents, which bounds what is sent to each worker.
ITEMS_AT_ONCE = 5000
BLOCK_BYTES = 1_000_000
# A table's filter has 2 to this power of places for each of its hashes.
FILTER_BITS = 5

# Scripts without spaces, of which each character is a word: first bytes of Chinese and Japanese characters, and first
# two bytes of Thai, Lao, Burmese, Khmer and rare Chinese ones.
ALONE = np.zeros(1 << 16, bool)
for _first, _last in ((0xE300, 0xE9FF), (0xE0B8, 0xE0BB), (0xE180, 0xE182), (0xE19E, 0xE19F), (0xF0A0, 0xF0B3)):
    ALONE[_first : _last + 1] = True
IS_WORD = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
BASE = 0x9E3779B97F4A7C15
POWERS = np.cumprod(np.append(np.uint64(1), np.full(1 << 16, BASE, np.uint64)))
_random = np.random.default_rng(7)
STEP_MIX = _random.integers(1, 1 << 63, (FUNCTIONS, max(WALKS)), np.uint64) | np.uint64(1)
PLACE_MIX = _random.integers(1, 1 << 63, SAMPLED, np.uint64) | np.uint64(1)
PLACES = {(r, steps): sorted(_random.choice(steps, SAMPLED, replace=False)) for r in range(max(REPEATS.values())) for steps in WALKS}
# Places side by side often hold one word, which says little by two letters, so each is followed by one that is not sampled.
_free = LETTER_STEPS - SAMPLED + 1
LETTER_PLACES = {
    (r, LETTER_STEPS): [place + k for k, place in enumerate(sorted(_random.choice(_free, SAMPLED, replace=False)))] for r in range(LETTER_REPEATS)
}
PLACES_OF = PLACES | LETTER_PLACES


class Words(NamedTuple):
    """The words of joined texts: their bytes, where each starts and ends, and a hash of each."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray

    def letters(self) -> np.ndarray:
        """A hash of the first and the last byte of each word."""
        values = np.frombuffer(self.data, np.uint8)
        ends = values[self.starts].astype(np.uint64) << np.uint64(8) | values[self.ends - 1]
        mixed = ends * np.uint64(BASE)
        return (mixed ^ mixed >> np.uint64(29)) * np.uint64(BASE)

    def text(self, first: int, last: int) -> str:
        """Words ``first`` to ``last``, joined by spaces where anything parts them."""
        starts, ends = self.starts[first:last].tolist(), self.ends[first:last].tolist()
        return b"".join(self.data[a:b] if a == end else b" " + self.data[a:b] for a, b, end in zip(starts, ends, starts[:1] + ends)).decode()


def find_words(data: bytes) -> Words:
    """Runs of letters and digits in lower-cased UTF-8; single characters in scripts without spaces."""
    values = np.frombuffer(data, np.uint8)
    inside = np.concatenate([[False], IS_WORD[values], [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    alone = np.flatnonzero(ALONE[values[:-1].astype(np.uint16) << 8 | values[1:]])
    if len(alone):
        cuts = np.unique(np.concatenate([alone, alone + np.where(values[alone] >= 0xF0, 4, 3)]))
        cuts = cuts[inside[cuts] & inside[cuts + 1]]
        starts, ends = np.sort(np.append(starts, cuts)), np.sort(np.append(ends, cuts))
    if not len(starts):
        return Words(data, starts, ends, np.zeros(0, np.uint64))
    place = np.arange(len(values)) - np.repeat(np.append(0, starts), np.diff(np.concatenate([[0], starts, [len(values)]])))
    sums = values * POWERS[place & 0xFFFF] * IS_WORD[values]
    hashes = np.add.reduceat(sums, starts)
    return Words(data, starts, ends, (hashes ^ hashes >> np.uint64(29)) * np.uint64(BASE))


def _walk(words: np.ndarray, starts: np.ndarray, function: int, steps: int) -> Iterator[np.ndarray]:
    """The rows that begin at ``starts``, place by place; ``words`` go on for ``steps`` after the last start."""
    at = starts.copy()
    for mix in STEP_MIX[function, :steps]:
        word = words[at]
        yield word
        at += (word * mix >> np.uint64(63)).view(np.int64)


def row_hashes(words: np.ndarray, starts: np.ndarray, rows: Collection[tuple[int, int]]) -> Iterator[tuple[int, int, np.ndarray]]:
    """For each of some repetitions with a length of walk, a hash of the sampled places of the rows from ``starts``."""
    for function in range(FUNCTIONS):
        wanted = [(r, steps) for r, steps in rows if r % FUNCTIONS == function]
        totals = {which: np.zeros(len(starts), np.uint64) for which in wanted}
        for step, word in enumerate(_walk(words, starts, function, max((steps for _, steps in wanted), default=0))):
            sampling = [which for which in wanted if step in PLACES_OF[which]]
            if sampling:
                mixed = word ^ word >> np.uint64(31)
            for which in sampling:
                totals[which] += mixed * PLACE_MIX[PLACES_OF[which].index(step)]
        for (r, steps), total in totals.items():
            yield r, steps, total


def infix_distance(item: str, text: str) -> int:
    """The lowest edit distance between ``item`` and any part of ``text``; the bits of a number hold a column."""
    size = len(item)
    everywhere, last = (1 << size) - 1, 1 << size - 1
    places: dict[str, int] = {}
    for i, c in enumerate(item):
        places[c] = places.get(c, 0) | 1 << i
    up, down, now = everywhere, 0, size
    best = now
    for c in text:
        equal = places.get(c, 0)
        vertical = equal | down
        horizontal = ((equal & up) + up ^ up) | equal
        more = down | ~(horizontal | up) & everywhere
        less = up & horizontal
        now += bool(more & last) - bool(less & last)
        best = min(best, now)
        more, less = more << 1, less << 1
        up = (less | ~(vertical | more)) & everywhere
        down = more & vertical
    return best


def _runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of each run of ``length`` words."""
    return sum(hashes[k : len(hashes) - length + k + 1] * POWERS[k + 1] for k in range(length))


def _distinct(rows: Iterable[np.ndarray]) -> np.ndarray:
    """The distinct rows of some tables of two columns; the first column isn't negative."""
    pairs = np.concatenate([np.zeros((0, 2), np.int64), *rows])
    keys = np.unique((pairs[:, 0] << 32) + pairs[:, 1] + (1 << 31))
    return np.column_stack([keys >> 32, (keys & 0xFFFFFFFF) - (1 << 31)])


class ItemIndex:
    """Row hashes of some items."""

    def __init__(self, items: list[tuple[int, str]]):
        """``items`` are keys with texts."""
        texts = [(key, find_words((text or "").lower().encode())) for key, text in items]
        self.short: dict[int, dict[int, list[tuple[int, str]]]] = {}
        for key, words in texts:
            if 0 < (n := len(words.starts)) < MIN_WORDS:
                same = self.short.setdefault(n, {}).setdefault(int(_runs(words.hashes, n)[0]), [])
                same.append((key, words.text(0, n)))
        texts = [(key, words) for key, words in texts if len(words.starts) >= MIN_WORDS]
        self.items = [(key, words.text(0, len(words.starts)), len(words.starts)) for key, words in texts]
        gap = np.zeros(max(WALKS) + 1, np.uint64)
        self.words = np.concatenate([gap, *(x for _, words in texts for x in (words.hashes, gap))])
        self.letters = np.concatenate([gap, *(x for _, words in texts for x in (words.letters(), gap))])
        self.distinct = [set(words.hashes.tolist()) for _, words in texts]
        self.sizes = sizes = np.array([n for *_, n in self.items], np.int64)
        self.bases = len(gap) + np.cumsum(sizes + len(gap)) - sizes - len(gap)
        item = np.repeat(np.arange(len(sizes)), sizes)
        offset = np.arange(len(item)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        # Each word starts a row of the longest walk that the rest of the item has room for.  Short walks meet
        # other text too often, so they are only for items in which longer ones are not sure of enough meetings.
        length, least = np.zeros(len(item), np.int64), np.full(len(sizes), min(WALKS))
        for steps, room in WALKS.items():
            if steps <= LONG_ENOUGH:
                least[sizes >= room + MEETINGS * STRIDE - 1] = steps
            length[(sizes[item] - offset >= room) & (steps >= least[item])] = steps
        repeats = np.array([REPEATS[min(n // WALKS[min(WALKS)], MEETINGS)] for n in sizes], np.int64)[item]
        rows = [(r, steps) for r, steps in PLACES if ((length == steps) & (repeats > r)).any()]
        starts, room = self.bases[item] + offset, sizes[item] - offset >= LETTER_ROOM
        self.tables = {}
        for r, steps, hashes in chain(row_hashes(self.words, starts, rows), row_hashes(self.letters, starts, LETTER_PLACES)):
            own = np.flatnonzero(room if steps == LETTER_STEPS else (length == steps) & (repeats > r))
            own = own[np.argsort(hashes[own], kind="stable")]
            bits = len(own).bit_length() + FILTER_BITS
            seen = np.zeros(1 << bits, bool)
            seen[hashes[own] >> np.uint64(64 - bits)] = True
            self.tables[r, steps] = np.uint64(64 - bits), seen, hashes[own], item[own], offset[own]

    def candidates(self, words: Words) -> np.ndarray:
        """Distinct rows of item and the word at which a copy of it would start, in steps of ``STRIDE``."""
        everywhere, shortest = np.arange(len(words.starts)), min(WALKS)
        whole = [x for x in self.tables if x in PLACES]
        short = self._met(words.hashes, self.words, everywhere, [x for x in whole if x[1] == shortest])
        long = self._met(words.hashes, self.words, everywhere[::STRIDE], [x for x in whole if x[1] > shortest])
        letters = words.letters()
        changed = _distinct(self._met(letters, self.letters, everywhere[::LETTER_STRIDE], LETTER_PLACES))
        found = np.concatenate([self._sharing(words.hashes, _distinct(chain(short, long))), self._alike(letters, changed)])
        found[:, 1] = found[:, 1] // STRIDE * STRIDE
        return _distinct([found])

    def _sharing(self, hashes: np.ndarray, met: np.ndarray) -> np.ndarray:
        """Those candidates that hold enough of the item's words, in any order."""
        kept = []
        for number, begin in met.tolist():
            known, n = self.distinct[number], self.items[number][2]
            there = hashes[max(begin - n // 2, 0) : max(begin + n + n // 2, 0)]
            kept.append(len(known.intersection(there.tolist())) >= LEAST_SHARED * len(known))
        return met[np.array(kept, bool)]

    def _alike(self, letters: np.ndarray, met: np.ndarray) -> np.ndarray:
        """Those candidates of which enough words have the letters of a word near the same place of the item."""
        if not len(met):
            return met
        sizes = self.sizes[met[:, 0]]
        firsts = np.cumsum(sizes) - sizes
        # Copies may seem to begin before the text or to end after it.
        around = np.zeros(self.sizes.max() + LETTER_SHIFT, np.uint64)
        padded = np.concatenate([around, letters, around])
        place = np.arange(sizes.sum())
        own = self.letters[place + np.repeat(self.bases[met[:, 0]] - firsts, sizes)]
        place += np.repeat(met[:, 1] - firsts + len(around) - LETTER_SHIFT, sizes)
        same = own == padded[place]
        for _ in range(2 * LETTER_SHIFT):
            place += 1
            same |= own == padded[place]
        return met[np.add.reduceat(same, firsts, dtype=np.int64) >= LETTER_AGREEMENT * sizes]

    def _met(
        self, hashes: np.ndarray, known_hashes: np.ndarray, starts: np.ndarray, kinds: Collection[tuple[int, int]]
    ) -> Iterator[np.ndarray]:
        """The candidates that some kinds of rows from ``starts`` lead to."""
        words = np.append(hashes, np.zeros(max(WALKS) + 1, np.uint64))
        for r, steps, rows in row_hashes(words, starts, kinds):
            shift, seen, known, item, offset = self.tables[r, steps]
            at = np.flatnonzero(seen[rows >> shift])
            low, high = (np.searchsorted(known, rows[at], side) for side in ("left", "right"))
            n = high - low
            entry = np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())
            start, item, offset = np.repeat(starts[at], n), item[entry], offset[entry]
            both = zip(*(_walk(w, s, r % FUNCTIONS, steps) for w, s in ((words, start), (known_hashes, self.bases[item] + offset))))
            near = sum((a == b).view(np.int8) for a, b in both) >= LEAST_AGREEMENT * steps
            yield np.column_stack([item, start - offset])[near]

    def search(self, texts: list[str], min_similarity: float) -> list[dict[int, float]]:
        """For each text, the items found in it with the similarity of the best copy."""
        parts = [t.lower().encode() for t in texts]
        words = find_words(b"\n".join(parts))
        edges = np.searchsorted(words.starts, np.cumsum([0, *(len(p) + 1 for p in parts)]))
        found: list[dict[int, float]] = [{} for _ in texts]
        for n, known in self.short.items():
            if len(words.starts) < n:
                continue
            runs = _runs(words.hashes, n)
            for first in np.flatnonzero(np.isin(runs, np.array(list(known), np.uint64))).tolist():
                text = int(np.searchsorted(edges, first, "right")) - 1
                if first + n <= edges[text + 1]:
                    copy = words.text(first, first + n)
                    found[text].update((key, 1.0) for key, item in known[int(runs[first])] if item == copy)
        for number, begin in self.candidates(words).tolist():
            key, item, n = self.items[number]
            slack = STRIDE + math.ceil((1 - min_similarity) * n)
            middle = min(max(begin + n // 2, 0), len(words.starts) - 1)
            for text in {int(np.searchsorted(edges, w, "right")) - 1 for w in (middle, max(begin, 0))}:
                if found[text].get(key) == 1.0:
                    continue
                first, last = max(begin - slack, edges[text]), min(begin + n + slack, edges[text + 1])
                similarity = 1 - infix_distance(item, words.text(first, last)) / len(item)
                if similarity >= min_similarity:
                    found[text][key] = max(similarity, found[text].get(key, 0.0))
        return found


def _searched(df: DataFrame, index: ItemIndex, min_similarity: float) -> DataFrame:
    shared = df.sparkSession.sparkContext.broadcast(index)

    @F.arrow_udf("array<struct<item: bigint, similarity: double>>")
    def leaks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("item", pa.int64()), ("similarity", pa.float64())]))
        for batch in batches:
            out, block, size = [], [], 0
            for text in [*batch.to_pylist(), None]:
                block.append(text or "")
                size += len(block[-1])
                if size > BLOCK_BYTES or len(out) + len(block) > len(batch):
                    out += [[{"item": k, "similarity": s} for k, s in f.items()] for f in shared.value.search(block, min_similarity)]
                    block, size = [], 0
            yield pa.array(out[: len(batch)], kind)

    return df.select("key", F.explode(leaks("text")).alias("leak")).select("key", "leak.item", "leak.similarity")


def find_leaks(
    df: DataFrame,
    items: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    item_key: str = "item_id",
    item_text: str = "text",
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """One row for each document and item found in it: ``key``, ``item_key`` and ``similarity``.

    ``similarity`` is one minus the edit distance between the item and the most
    similar part of the document, divided by the item's length; letters are
    compared in lower case and all else counts as one space between words.  Null
    and empty texts hold nothing, and items of fewer than ``MIN_WORDS`` words are
    found only as exact copies of whole words.  In scripts without spaces each
    character counts as a word.  Many items take several passes over the documents.
    """
    docs = df.select(F.col(key).alias("key"), F.col(text).alias("text"))
    rest = ((r[0], r[1]) for r in items.select(F.col(item_key).cast("bigint"), item_text).toLocalIterator())
    found = None
    while some := list(islice(rest, ITEMS_AT_ONCE)):
        more = _searched(docs, ItemIndex(some), min_similarity)
        found = more if found is None else found.union(more)
    if found is None:
        found = _searched(docs.limit(0), ItemIndex([]), min_similarity)
    return found.select(F.col("key").alias(key), F.col("item").alias(item_key), "similarity")
