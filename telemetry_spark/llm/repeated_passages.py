"""Remove passages that already stand earlier in the corpus.

A byte is removed if it lies in a string of ``LENGTH`` bytes that also starts
earlier: in a document with a smaller key, in an earlier row with the same key, or
further up in the same text.

Sorting every suffix of a corpus takes many times its size.  As in the
difference-cover construction, only sampled positions are named and sorted, and
the others follow from them.  The sample is chosen by content: of all
``NAMED`` byte strings in a window, the one with the smallest hash names it.
Equal windows then always share a sampled place, at the same offset.

1. Neighbouring windows with one name form a stretch.  Stretches are sorted by
   name and whole content, and each is compared with the one before: equal
   stretches only repeat windows of the first, and a name with a single content
   has nothing else to repeat.
2. What is left are first stretches whose name has several contents.  Their
   windows are sorted one by one and compared with their neighbours.

Strings are compared by 64-bit hashes of their whole content.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetry_spark.llm.columns import free_name
from telemetry_spark.sources.files import rows_apart, run_folder, session_conf

LENGTH = 100
NAMED = 48
# Named strings in a window.
INSIDE = LENGTH - NAMED + 1
# Bytes of long texts worked on at once, which bounds the memory of a task.
BLOCK_BYTES = 1 << 20
# Stretches and cut texts returned at once, for the same reason.
BLOCK_STRETCHES = 100_000
BLOCK_TEXTS = 500

BASE = 0x9E3779B97F4A7C15
BYTES = np.random.default_rng(5).integers(1, 1 << 63, 256, np.uint64)
# Columns that ``remove_repeated`` adds.
OUTPUTS = ("n_bytes", "n_removed", "n_spans", "kept")
NAMED_COLUMNS = ["key", "row", "name", "content", "first", "last", "again"]
# Shuffle files of a finished step are not needed by the next one.
TIDY = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}


@lru_cache
def _powers(base: int) -> np.ndarray:
    return np.cumprod(np.append(np.uint64(1), np.full(BLOCK_BYTES + 2 * LENGTH, base, np.uint64)))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ x >> np.uint64(32)


class Hashes:
    """Hashes of any substrings of some bytes, from one pass over them."""

    def __init__(self, data: np.ndarray):
        self.sums = np.append(np.uint64(0), np.cumsum(BYTES[data] * _powers(BASE)[: len(data)]))
        self.back = _powers(pow(BASE, -1, 1 << 64))

    def between(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        return _mixed((self.sums[last] - self.sums[first]) * self.back[first] + (last - first).astype(np.uint64))

    def all(self, length: int) -> np.ndarray:
        n = len(self.sums) - length
        return _mixed((self.sums[length:] - self.sums[:n]) * self.back[:n] + np.uint64(length))


def stretches(data: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of windows with one name: name, hash of the content, first and last start, and whether it may repeat itself."""
    hashes = Hashes(data)
    named = hashes.all(NAMED)
    lowest, width = named, 1
    while 2 * width <= INSIDE:
        lowest = np.minimum(lowest[:-width], lowest[width:])
        width *= 2
    windows = len(data) - LENGTH + 1
    lowest = np.minimum(lowest[:windows], lowest[INSIDE - width : INSIDE - width + windows])
    first = np.flatnonzero(np.append(True, lowest[1:] != lowest[:-1]))
    last = np.append(first[1:], windows) - 1
    name = lowest[first]
    # Windows of a stretch can only be equal to one another if its name stands in it twice.
    places = np.minimum(first[:, None] + np.arange(2 * INSIDE), (last + INSIDE - 1)[:, None])
    found = named[places] == name[:, None]
    found[:, 1:] &= places[:, 1:] != places[:, :-1]
    return name, hashes.between(first, last + LENGTH), first, last, (found.sum(axis=1) > 1) | (last - first >= INSIDE)


def _pieces(data: np.ndarray, first: int = 0, last: int | None = None) -> Iterator[tuple[int, np.ndarray]]:
    """Parts of a long text that share ``LENGTH - 1`` bytes, so that each window lies in one."""
    stop = len(data) if last is None else last + LENGTH
    for start in range(first, stop - LENGTH + 1, BLOCK_BYTES):
        yield start, data[start : min(stop, start + BLOCK_BYTES + LENGTH - 1)]


def _named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stretches of whole texts.  A stretch that a piece of a long text cuts may repeat windows in its other part."""

    def block(parts: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*parts)], NAMED_COLUMNS)

    for batch in batches:
        out, size = [], 0
        for key, row, text in zip(batch["key"].to_pylist(), batch["row"].to_pylist(), batch["text"]):
            data = np.frombuffer((text.as_py() or "").encode(), np.uint8)
            for start, piece in _pieces(data):
                name, content, first, last, again = stretches(piece)
                out.append((np.full(len(name), key), np.full(len(name), row), name.view(np.int64), content.view(np.int64), first + start, last + start, again))
                size += len(name)
                if size >= BLOCK_STRETCHES:
                    yield block(out)
                    out, size = [], 0
        if out:
            yield block(out)


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of sorted stretches, those that repeat an earlier one, and those whose windows are still ``open``.

    Batches are judged alone.  What stands at the edge of one counts as open,
    which costs a few look-ups and changes no result.
    """
    for batch in batches:
        name, content = batch["name"].to_numpy(), batch["content"].to_numpy()
        if not len(name):
            continue
        new_name = np.append(True, name[1:] != name[:-1])
        new_content = np.append(True, content[1:] != content[:-1]) | new_name
        group = np.cumsum(new_name) - 1
        several = np.bincount(group, new_content) > 1
        several[[0, -1]] = True
        is_open = new_content & (several[group] | batch["again"].to_numpy(zero_copy_only=False))
        kept = pa.array(~new_content | is_open)
        out = batch.select(["row", "first", "last"]).append_column("open", pa.array(is_open))
        yield out.filter(kept)


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hash of each window of open stretches."""
    for batch in batches:
        for key, row, text, spans in zip(*(batch[c].to_pylist() for c in ("key", "row")), batch["text"], batch["spans"].to_pylist()):
            data = np.frombuffer(text.as_py().encode(), np.uint8)
            for span in spans:
                for start, piece in _pieces(data, span["first"], span["last"]):
                    found = Hashes(piece).all(LENGTH).view(np.int64)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(x) for x in (found, np.full(len(found), key), np.full(len(found), row), start + np.arange(len(found)))],
                        ["window", "key", "row", "first"],
                    )


def _later(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of sorted windows, those equal to the one before, as ``later``.

    The ``head`` and the ``tail`` of each task are returned too, since their
    neighbours are in other tasks.
    """
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        window = batch["window"].to_numpy()
        same = np.append(last is not None and last["window"][0].as_py() == window[0], window[1:] == window[:-1])
        found = [(batch.filter(pa.array(same)), "later")]
        if last is None:
            found.append((batch.slice(0, 1), "head"))
        last = batch.slice(batch.num_rows - 1)
        yield from (part.append_column("place", pa.array([place] * part.num_rows, pa.string())) for part, place in found)
    if last is not None:
        yield last.append_column("place", pa.array(["tail"]))


def _stored(df: DataFrame, path: str) -> DataFrame:
    """``df`` written to ``path`` and read again."""
    with session_conf(df.sparkSession, TIDY):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _removed(spark: SparkSession, path: str) -> None:
    """Remove a table that ``_stored`` wrote in this run and that no later step reads."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def _sorted(df: DataFrame, *order: str) -> DataFrame:
    """``df`` in one order over all its tasks; what is equal may span several of them."""
    return df.repartitionByRange(*order).sortWithinPartitions(*order)


def repeated_spans(df: DataFrame, key: str, text: str, row: str) -> DataFrame:
    """``row`` and ``spans``: first and last start of windows that also start earlier, for rows that have any.

    ``row`` numbers the rows.  Those without a key come first.
    """
    order = F.coalesce(F.col(key).cast("bigint"), F.lit(-(1 << 63))).alias("key")
    docs = df.select(order, F.col(row).alias("row"), F.col(text).alias("text")).filter(F.octet_length("text") >= LENGTH)
    spark, folder = df.sparkSession, run_folder(df.sparkSession, "repeated_passages")
    # Stored first, as Spark reads what it sorts twice: for the bounds of the tasks and for the rows.
    named = _stored(
        docs.mapInArrow(_named, "key bigint, row bigint, name bigint, content bigint, first bigint, last bigint, again boolean"),
        f"{folder}/named",
    )
    judged = _stored(
        _sorted(named, "name", "content", "key", "row", "first").mapInArrow(_compared, "row bigint, first bigint, last bigint, open boolean"),
        f"{folder}/judged",
    )
    _removed(spark, f"{folder}/named")
    spans = F.collect_list(F.struct("first", "last")).alias("spans")
    opened = judged.filter("open").groupBy("row").agg(spans)
    windows = _stored(docs.join(opened, "row").select("key", "row", "text", "spans").mapInArrow(_windows, "window bigint, key bigint, row bigint, first bigint"), f"{folder}/windows")
    found = _stored(
        _sorted(windows, "window", "key", "row", "first").mapInArrow(_later, "window bigint, key bigint, row bigint, first bigint, place string"),
        f"{folder}/later",
    )
    _removed(spark, f"{folder}/windows")
    # One head and one tail for each task: a head is later if a task before it ends with the same window.
    tails = found.filter("place = 'tail'").select("window", F.struct("key", "row", "first").alias("tail"))
    heads = found.filter("place = 'head'").join(tails, "window").filter(F.col("tail") < F.struct("key", "row", "first"))
    later = found.filter("place = 'later'").union(heads.select(found.columns)).select("row", "first", F.col("first").alias("last"))
    return judged.filter("not open").select("row", "first", "last").union(later).groupBy("row").agg(spans).withColumnRenamed("row", row)


def _cut(text: str | None, firsts: np.ndarray, lasts: np.ndarray) -> tuple[int, int, int, bytes]:
    """Bytes in all, bytes removed, runs removed, and what is kept."""
    data = (text or "").encode()
    if not len(firsts):
        return len(data), 0, 0, data
    edges = np.zeros(len(data) + 1, np.int32)
    np.add.at(edges, firsts, 1)
    np.add.at(edges, lasts + LENGTH, -1)
    gone = np.cumsum(edges[:-1]) > 0
    runs = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
    return len(data), int(gone.sum()), runs, np.frombuffer(data, np.uint8)[~gone].tobytes()


def remove_repeated(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Add ``n_bytes``, ``n_removed``, ``n_spans`` (runs removed) and ``kept`` (the bytes left) to each document.

    Strings are judged on the input, not on what is left, and never reach across
    documents.  Null, empty and short texts lose nothing.  ``key`` is a whole number.
    Of rows that share one, or have none, any may count as the earlier.  Columns named like the outputs are replaced.
    Rows are told apart by their keys; only if these repeat or are missing, all rows are stored once with numbers.
    """

    @F.arrow_udf("struct<n_bytes: bigint, n_removed: bigint, n_spans: bigint, kept: binary>")
    def cut(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, spans in batches:
            for start in range(0, len(texts), BLOCK_TEXTS):
                yield cut_some(texts[start : start + BLOCK_TEXTS], spans[start : start + BLOCK_TEXTS])

    def cut_some(texts: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        for text, some in zip(texts, spans):
            found = some.values.flatten() if some.is_valid else [pa.array([], pa.int64())] * 2
            out.append(_cut(text.as_py(), *(x.to_numpy() for x in found)))
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
        return pa.StructArray.from_arrays([pa.array(x, k) for x, k in zip(zip(*out), kinds)], ["n_bytes", "n_removed", "n_spans", "kept"])

    kept = [F.col(f"`{c}`") for c in df.columns if c.lower() not in OUTPUTS]
    row, spans, found = (free_name(df, name) for name in ("row", "spans", "cut"))
    rows = rows_apart(df.select(*kept), key, row)
    joined = rows.join(repeated_spans(rows, key, text, row).withColumnRenamed("spans", spans), row, "left")
    return joined.select(*kept, cut(F.col(text), F.col(spans)).alias(found)).select(*kept, *(F.col(found)[n].alias(n) for n in OUTPUTS))
