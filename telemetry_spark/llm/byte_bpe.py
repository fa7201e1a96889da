"""Byte-level BPE encoding and decoding of whole texts.

Encoding runs in three steps over blocks of many texts at once:

1. **Pre-tokenisation without a regular expression.**  An array gives every
   code point its class.  The split pattern of the rank files is a small
   automaton over these classes; since composing transition functions is
   associative, its states at all positions come from a scan over chunks.
2. **Cached pair merging** of each slice, by the ranks of the vocabulary.
3. **Offsets.**  The byte offset at which each token ends is kept beside the
   ids, so that any run of tokens can be decoded and placed on its own.

Null and empty texts give empty arrays, which decode to no bytes.  Columns
named like the outputs are replaced; all others pass through.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Characters worked on at once, which bounds the memory of a task.
BLOCK_CHARS = 500_000
# Distinct slices whose ids a worker remembers (and as many older ones), and the longest of them.
CACHE_SLICES = 120_000
CACHE_CHARS = 64
# Stands for pairs that the vocabulary does not merge.
NO_RANK = 1 << 40

# Character classes.
OTHER, LETTER, NUMBER, SPACE, BLANK = range(5)
# What the automaton reads: classes, refined by the characters that follow.
# SHORT and LONG are apostrophes followed by one or two letters of an English
# contraction; INNER is white space before white space or the end; LAST_BLANK
# and LAST_SPACE precede a visible character; BREAK parts two texts.
SYMBOLS = S_OTHER, S_LETTER, S_NUMBER, SHORT, LONG, INNER, LAST_BLANK, LAST_SPACE, BREAK = range(9)
# What the open slice is: none, a run of one class, a blank that a visible run
# may join, inner white space, or a contraction with so many letters to come.
STATES = NONE, LETTERS, NUMBERS, OTHERS, PREFIX, SPACES, TWO_LEFT, ONE_LEFT = range(8)


def _automaton() -> tuple[np.ndarray, np.ndarray]:
    """The next state, and whether a slice starts, for each state and symbol."""
    fresh = {
        S_OTHER: OTHERS, S_LETTER: LETTERS, S_NUMBER: NUMBERS, SHORT: ONE_LEFT, LONG: TWO_LEFT,
        INNER: SPACES, LAST_BLANK: PREFIX, LAST_SPACE: NONE, BREAK: NONE,
    }
    joined = {
        (LETTERS, S_LETTER): LETTERS, (NUMBERS, S_NUMBER): NUMBERS, (SPACES, INNER): SPACES,
        (PREFIX, S_LETTER): LETTERS, (PREFIX, S_NUMBER): NUMBERS,
        (TWO_LEFT, S_LETTER): ONE_LEFT, (ONE_LEFT, S_LETTER): NONE,
    } | {(state, symbol): OTHERS for state in (OTHERS, PREFIX) for symbol in (S_OTHER, SHORT, LONG)}
    step = np.empty((len(STATES), len(SYMBOLS)), np.uint8)
    starts = np.empty(step.shape, bool)
    for state in STATES:
        for symbol in SYMBOLS:
            starts[state, symbol] = (state, symbol) not in joined
            step[state, symbol] = joined.get((state, symbol), fresh[symbol])
    return step, starts


STEP, STARTS = _automaton()


def character_classes() -> np.ndarray:
    """The class of every code point, by the Unicode version that tiktoken follows."""
    single = {bytes([i]): i for i in range(256)}
    points = "".join(map(chr, (c for c in range(0x110000) if not 0xD800 <= c < 0xE000)))
    classes = np.zeros(0x110000, np.uint8)
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\s+")):
        found = tiktoken.Encoding("class", pat_str=pattern, mergeable_ranks=single, special_tokens={})
        members = bytes(found.encode_ordinary(points)).decode()
        classes[np.frombuffer(members.encode("utf-32-le"), np.uint32)] = kind
    classes[ord(" ")] = BLANK
    return classes


def _monoid() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All functions that sequences of symbols can make of the states, by number.

    Returns the number of each symbol's function, the number of "first one,
    then the other" for each two functions, and where each takes ``NONE``.
    """
    symbols = [tuple(STEP[:, s].tolist()) for s in SYMBOLS]
    known = {f: i for i, f in enumerate(dict.fromkeys(symbols))}
    for f in (pending := list(known)):
        for g in symbols:
            both = tuple(g[state] for state in f)
            if both not in known:
                known[both] = len(known)
                pending.append(both)
    then = np.array([[known[tuple(g[state] for state in f)] for g in known] for f in known], np.uint8)
    return np.array([known[f] for f in symbols], np.uint8), then, np.array([f[NONE] for f in known], np.uint8)


OF_SYMBOL, THEN, FROM_NONE = _monoid()


def _states(symbols: np.ndarray) -> np.ndarray:
    """The automaton's state before each symbol: a scan over composed functions, in two passes over chunks."""
    width = max(1, int(np.sqrt(len(symbols)) / 2))
    rows = -(-len(symbols) // width)
    padded = np.full(rows * width, BREAK, np.uint8)
    padded[: len(symbols)] = symbols
    columns = np.ascontiguousarray(OF_SYMBOL[padded].reshape(rows, width).T)
    then, k = THEN.ravel(), np.int32(len(THEN))
    chunk = columns[0]
    for column in columns[1:]:
        chunk = then.take(chunk * k + column)
    before = np.empty_like(columns)
    before[0, 0] = OF_SYMBOL[BREAK]
    for i, function in enumerate(chunk[:-1].tolist()):
        before[0, i + 1] = THEN[before[0, i], function]
    for i, column in enumerate(columns[:-1]):
        before[i + 1] = then.take(before[i] * k + column)
    return FROM_NONE[before.T.ravel()[: len(symbols)]]


def slice_starts(points: np.ndarray, breaks: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Where slices start in code points of texts parted by one character at each of ``breaks``."""
    kind = classes[points]
    white = kind >= SPACE
    white[breaks] = True
    last = ~np.append(white[1:], True)
    symbols = kind.copy()
    symbols[white] = INNER
    symbols[last & (kind == SPACE)] = LAST_SPACE
    symbols[last & (kind == BLANK)] = LAST_BLANK
    quotes = np.flatnonzero(points == ord("'"))
    if len(quotes):
        ahead = np.append(points, [0, 0]).astype(np.int64)
        one, two = ahead[quotes + 1], ahead[quotes + 2]
        symbols[quotes[np.isin(one, [ord(c) for c in "stmd"])]] = SHORT
        pair = one << 32 | two
        symbols[quotes[np.isin(pair, [ord(a) << 32 | ord(b) for a, b in ("re", "ve", "ll")])]] = LONG
    symbols[breaks] = BREAK
    return np.flatnonzero(STARTS[_states(symbols), symbols])


class Vocabulary:
    """Ranks of byte strings, which are also their ids, and the packed ids of slices met before."""

    def __init__(self, ranks: dict[bytes, int], classes: np.ndarray):
        self.ranks, self.classes = ranks, classes
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        words = sorted(ranks, key=ranks.get)
        ids = [ranks[w] for w in words]
        self.lengths = np.zeros(max(ids, default=0) + 1, np.int64)
        self.lengths[ids] = [len(w) for w in words]
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.joined = np.frombuffer(b"".join(words), np.uint8)
        self.single = np.array([ranks.get(bytes([i]), 0) for i in range(256)], np.int64)
        splits = [(ranks[x] << 32 | ranks[y], i) for w, i in ranks.items() for k in range(1, len(w)) if (x := w[:k]) in ranks and (y := w[k:]) in ranks]
        keys, merged = np.array(splits, np.int64).reshape(-1, 2).T
        self.pairs, self.merged = pd.Index(keys), np.append(merged, NO_RANK)

    def __reduce__(self):
        return Vocabulary, (self.ranks, self.classes)

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The id that each two tokens merge into; ``NO_RANK`` if the vocabulary has none."""
        return self.merged[self.pairs.get_indexer(left << 32 | right)]

    def merge_short(self, pieces: list[bytes]) -> list[bytes]:
        """Packed ids of many short slices, merging one pair in each of them at a time."""
        tokens = self.single[np.frombuffer(b"".join(pieces), np.uint8)]
        owner = np.repeat(np.arange(len(pieces)), [len(p) for p in pieces])
        ranks = np.append(np.where(owner[1:] == owner[:-1], self.pair_ranks(tokens[:-1], tokens[1:]), NO_RANK), NO_RANK)
        done = []
        while len(tokens):
            starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            lowest = np.repeat(np.minimum.reduceat(ranks, starts), np.diff(np.append(starts, len(owner))))
            ended = lowest == NO_RANK
            done.append((owner[ended], tokens[ended]))
            at = np.flatnonzero((ranks == lowest) & ~ended)
            at = at[np.append(True, owner[at[1:]] != owner[at[:-1]])[: len(at)]]  # the leftmost of each slice
            tokens[at] = ranks[at]
            kept = ~ended
            kept[at + 1] = False
            at = (np.cumsum(kept) - 1)[at]
            tokens, owner, ranks = tokens[kept], owner[kept], ranks[kept]
            for i in (at, at[at > 0] - 1):
                follows = i + 1 < len(tokens)
                i, j = i[follows], i[follows] + 1
                ranks[i] = np.where(owner[i] == owner[j], self.pair_ranks(tokens[i], tokens[j]), NO_RANK)
            if len(tokens):
                ranks[-1] = NO_RANK
        owner, tokens = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(owner, kind="stable")
        packed = tokens[order].astype(np.int32).tobytes()
        ends = (4 * np.cumsum(np.bincount(owner, minlength=len(pieces)))).tolist()
        return [packed[a:b] for a, b in zip([0, *ends], ends)]

    def merge(self, piece: bytes) -> list[int]:
        """Ids of one long slice: of all adjacent pairs that of lowest rank is merged, the leftmost first.

        A heap holds the pairs, so long slices take n log n steps.
        """
        rank, n = self.ranks.get, len(piece)
        end = list(range(1, n + 1))  # of the part that starts here; 0 once it is merged away
        previous = list(range(-1, n))
        heap = [(r, i, i + 2) for i in range(n - 1) if (r := rank(piece[i : i + 2])) is not None]
        heapq.heapify(heap)
        while heap:
            _, i, stop = heapq.heappop(heap)
            middle = end[i]
            if not middle or middle >= stop or end[middle] != stop:
                continue
            end[i], end[middle] = stop, 0
            if stop < n:
                previous[stop] = i
                if (r := rank(piece[i : end[stop]])) is not None:
                    heapq.heappush(heap, (r, i, end[stop]))
            if (left := previous[i]) >= 0 and (r := rank(piece[left:stop])) is not None:
                heapq.heappush(heap, (r, left, stop))
        ids, i = [], 0
        while i < n:
            ids.append(self.ranks[piece[i : end[i]]])
            i = end[i]
        return ids

    def learn(self, pieces: set[str]) -> dict[str, bytes]:
        """Packed ids of slices that ``known`` lacks."""
        found = {p: self.older[p] for p in pieces if p in self.older}
        short = [p for p in pieces if p not in found and len(p) <= CACHE_CHARS]
        if short:
            found |= zip(short, self.merge_short([p.encode() for p in short]))
        if len(self.known) > CACHE_SLICES:
            self.known, self.older = {}, self.known
        self.known |= found
        return found | {p: np.array(self.merge(p.encode()), np.int32).tobytes() for p in pieces if len(p) > CACHE_CHARS}

    def encode(self, texts: list[str]) -> list[bytes]:
        """The packed 32-bit ids of each text."""
        joined = "\0".join(texts) + "\0"
        breaks = np.cumsum([len(t) + 1 for t in texts]) - 1
        starts = slice_starts(np.frombuffer(joined.encode("utf-32-le"), np.uint32), breaks, self.classes)
        ends = np.searchsorted(starts, breaks).tolist()
        at = starts.tolist()
        pieces = [joined[a:b] for a, b in zip(at, [*at[1:], len(joined)])]
        packed = list(map(self.known.get, pieces))
        missing = [i for i, p in enumerate(packed) if p is None]
        learned = self.learn({pieces[i] for i in missing})
        for i in missing:
            packed[i] = learned[pieces[i]]
        return [b"".join(packed[a:b]) for a, b in zip([0, *(e + 1 for e in ends)], ends)]


def load_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file: on each line a base64 byte string and its rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(word): int(rank) for word, rank in map(bytes.split, lines)}


def _blocks(texts: pa.Array) -> Iterator[list[str]]:
    block, size = [], 0
    for text in texts:
        value = text.as_py() or ""
        if block and size + len(value) > BLOCK_CHARS:
            yield block
            block, size = [], 0
        block.append(value)
        size += len(value)
    if block:
        yield block


def _encoded(texts: pa.Array, vocabulary: Vocabulary) -> Iterator[pa.Array]:
    """Ids and end offsets of each text, block by block."""
    for block in _blocks(texts):
        packed = vocabulary.encode(block)
        offsets = np.cumsum([0, *(len(p) // 4 for p in packed)])
        ids = np.frombuffer(b"".join(packed), np.int32)
        ends = np.append(0, np.cumsum(vocabulary.lengths[ids]))
        ends = ends[1:] - np.repeat(ends[offsets[:-1]], np.diff(offsets))
        bounds = pa.array(offsets, pa.int32())
        yield pa.StructArray.from_arrays(
            [pa.ListArray.from_arrays(bounds, pa.array(ids)), pa.ListArray.from_arrays(bounds, pa.array(ends.astype(np.int32)))],
            ["ids", "ends"],
        )


def _decoded(ids: pa.ListArray, ends: pa.ListArray, vocabulary: Vocabulary) -> Iterator[pa.Array]:
    """The bytes of each list of tokens, a few lists at a time."""
    counts = np.cumsum(ids.value_lengths().fill_null(0).to_numpy())
    start = 0
    while start < len(ids):
        before = counts[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(counts, before + BLOCK_CHARS // 4, "right")))
        yield _joined_tokens(ids[start:stop], ends[start:stop], vocabulary)
        start = stop


def _joined_tokens(ids: pa.ListArray, ends: pa.ListArray, vocabulary: Vocabulary) -> pa.Array:
    """The bytes of each list of tokens, each placed where its end offset says."""
    tokens, stops = ids.flatten().to_numpy(), ends.flatten().to_numpy().astype(np.int64)
    counts = ids.value_lengths().fill_null(0).to_numpy()
    last = np.cumsum(counts)
    sizes = np.where(counts > 0, np.append(stops, 0)[last - 1], 0)
    base = np.cumsum(sizes) - sizes
    stops = stops + np.repeat(base, counts)
    out = np.empty(int(sizes.sum()), np.uint8)
    for a in range(0, len(tokens), BLOCK_CHARS // 4):
        some = tokens[a : a + BLOCK_CHARS // 4]
        lengths = vocabulary.lengths[some]
        begin = stops[a : a + len(some)] - lengths
        source = np.repeat(vocabulary.starts[some] - begin, lengths)
        target = np.arange(begin[0], begin[0] + len(source))
        out[target] = vocabulary.joined[source + target]
    offsets = pa.py_buffer(np.append(base, sizes.sum()).astype(np.int64))
    whole = pa.Array.from_buffers(pa.large_binary(), len(ids), [None, offsets, pa.py_buffer(out)])
    return whole.cast(pa.binary())


def encode(df: DataFrame, ranks_file: str, text: str = "text") -> DataFrame:
    """Add ``ids`` (array of int) and ``ends`` (the byte offset at which each token ends).

    ``ranks_file`` is read on the driver; its vocabulary, of a fixed size, is
    sent to each worker once.
    """
    shared = df.sparkSession.sparkContext.broadcast(Vocabulary(load_ranks(ranks_file), character_classes()))

    @F.arrow_udf("struct<ids: array<int>, ends: array<int>>")
    def encoded(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            yield from _encoded(batch, shared.value)

    new = encoded(F.col(text))
    kept = [F.col(f"`{c}`") for c in df.columns if c.lower() not in ("ids", "ends")]
    return df.select(*kept, new.alias("_encoded")).select(*kept, "_encoded.ids", "_encoded.ends")


def decode(df: DataFrame, ranks_file: str, ids: str = "ids", ends: str = "ends") -> DataFrame:
    """Add ``decoded``: the bytes that the tokens of each row stand for."""
    shared = df.sparkSession.sparkContext.broadcast(Vocabulary(load_ranks(ranks_file), np.zeros(0, np.uint8)))

    @F.arrow_udf("binary")
    def decoded(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for tokens, stops in batches:
            yield from _decoded(tokens, stops, shared.value)

    return df.withColumn("decoded", decoded(F.col(ids), F.col(ends)))
