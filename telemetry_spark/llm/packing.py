"""Packing documents into training sequences, similar documents side by side.

Each document is a vector of hashed token weights, projected to ``DIMENSIONS``
coordinates.  A Hilbert curve through that space gives it a key: documents that are close
on the curve are close in space.  Documents are sorted by key and their tokens laid end to
end, so a sequence holds neighbours on the curve.  All sequences are full but those of the
last remainder, which is cut into powers of two, so that nothing is padded.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telemetry_spark.llm.byte_bpe import load_ranks
from telemetry_spark.sources.files import run_folder

SEQUENCE_TOKENS = 2048
# The id that ends each document.
END_ID = 1
# Buckets of hashed token ids, coordinates that they are projected to, and bits of a coordinate.
BUCKETS = 4096
DIMENSIONS = 4
BITS = 15
SEED = 11
# Characters encoded at once, and ids of a document stored in one row.
BLOCK_CHARS = 200_000
BLOCK_IDS = 1_000_000
# Encoded texts of so many bytes are passed on together.
BATCH_BYTES = 8_000_000

# Each match of this pattern is encoded by itself.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# A single blank between other characters always begins a token.
_CUT = re.compile(r" (?<=\S )(?=\S)")


def hilbert_keys(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """The place of each point on the Hilbert curve through a grid of ``2**bits`` steps a side.

    ``points`` has a row for each point and a column for each coordinate; at most 63 bits in all.
    """
    x = points.astype(np.int64).T.copy()
    # Undo the turns and reflections of the curve's parts, from the largest to the smallest.
    for level in range(bits - 1, 0, -1):
        high, low = 1 << level, (1 << level) - 1
        for i in range(len(x)):
            turned = (x[i] & high) == 0
            swap = np.where(turned, (x[0] ^ x[i]) & low, 0)
            x[0] ^= np.where(turned, swap, low)
            x[i] ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        flip ^= np.where(x[-1] & (1 << level), (1 << level) - 1, 0)
    x ^= flip
    keys = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for row in x:
            keys = keys << 1 | (row >> level) & 1
    return keys


def _projection() -> np.ndarray:
    return np.random.default_rng(SEED).normal(size=(BUCKETS, DIMENSIONS))


def coordinates(counts: np.ndarray, projection: np.ndarray) -> np.ndarray:
    """The grid point of a document, from the number of tokens in each bucket."""
    weights = np.log1p(counts)
    placed = weights @ projection / max(1e-9, np.linalg.norm(weights))
    return ((1 + np.tanh(placed)) / 2 * (2**BITS - 1)).astype(np.int64)


def _blocks(text: str) -> Iterator[str]:
    """A long text in parts that have the same tokens apart as together."""
    start = 0
    while len(text) - start > BLOCK_CHARS:
        cut = _CUT.search(text, start + BLOCK_CHARS)
        if cut is None:
            break
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


def load_encoding(ranks_file: str) -> tiktoken.Encoding:
    """The byte-level encoding of a rank file, which has a token in base64 and its id in each line."""
    return tiktoken.Encoding("packing", pat_str=PATTERN, mergeable_ranks=load_ranks(ranks_file), special_tokens={})


def encode_documents(df: DataFrame, ranks_file: str, key: str = "doc_id", text: str = "text", kind: str = "<u4") -> DataFrame:
    """``key``, ``start``, ``ids``, ``doc_tokens`` and ``place``: the tokens of each document and its place on the curve.

    ``ids`` are numbers of the numpy ``kind``, with ``END_ID`` last.  A very long document has a
    row for each ``BLOCK_IDS`` of them, and ``start`` counts those before.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(ranks_file)
        projection = np.random.default_rng(SEED).normal(size=(BUCKETS, DIMENSIONS))
        for batch in batches:
            rows, size = [], 0
            for name, value in zip(*batch.columns):
                parts = [np.array(encoding.encode_ordinary(block), kind) for block in _blocks(value.as_py() or "")]
                ids = np.concatenate([*parts, np.array([END_ID], kind)])
                point = coordinates(np.bincount(ids % BUCKETS, minlength=BUCKETS), projection)
                for start in range(0, len(ids), BLOCK_IDS):
                    rows.append((name, start, ids[start : start + BLOCK_IDS].tobytes(), len(ids), point))
                    size += len(rows[-1][2])
                    if size > BATCH_BYTES:
                        yield batch_of(rows, batch.schema.field(0).type)
                        rows, size = [], 0
            if rows:
                yield batch_of(rows, batch.schema.field(0).type)

    def batch_of(rows: list[tuple], key_type: pa.DataType) -> pa.RecordBatch:
        names, start, ids, total, points = zip(*rows)
        columns = [pa.array([n.as_py() for n in names], key_type), start, pa.array(ids, "binary"), total, hilbert_keys(np.array(points))]
        return pa.record_batch([pa.array(c) for c in columns], ["key", "start", "ids", "doc_tokens", "place"])

    kind_of_key = df.schema[key].dataType.simpleString()
    schema = f"key {kind_of_key}, start bigint, ids binary, doc_tokens bigint, place bigint"
    return df.select(key, text).mapInArrow(encode, schema).withColumnRenamed("key", key)


def _laid_out(kind: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Turn ``ids`` into 32-bit numbers and add the number of those before them in the partition."""

    def lay_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = 0
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                some = batch.slice(first, 256)
                ids = [np.frombuffer(row.as_buffer(), kind).astype("<u4") for row in some["ids"]]
                ends = before + np.cumsum([len(row) for row in ids])
                starts = np.append(before, ends[:-1])
                at = some.schema.get_field_index("ids")
                wide = some.set_column(at, "ids", pa.array([row.tobytes() for row in ids], "binary"))
                yield wide.append_column("before", pa.array(starts, "int64"))
                before = int(ends[-1])

    return lay_out


def pack(
    df: DataFrame, ranks_file: str, key: str = "doc_id", text: str = "text", sequence_tokens: int = SEQUENCE_TOKENS
) -> DataFrame:
    """``key``, ``start``, ``ids``, ``doc_tokens``, ``sequence_id`` and ``offset``: the pieces of all documents.

    A piece is a run of a document's ``ids``: ``start`` of them are before it in the document, and it lies
    at ``offset`` in its sequence.  Each sequence has ``sequence_tokens`` ids, except for the last few, whose
    lengths are powers of two.  Null and empty texts consist of the end id alone; rows that repeat a key are documents
    of their own, other columns are ignored, and an empty table gives no piece.
    """
    spark, folder = df.sparkSession, run_folder(df.sparkSession, "packing")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.option("compression", "zstd").parquet(f"{folder}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{folder}/{name}")

    # Half as much is sorted if ids fit 16 bits.
    kind = "<u2" if load_encoding(ranks_file).n_vocab <= 1 << 16 else "<u4"
    encoded = encode_documents(df, ranks_file, key, text, kind).withColumnRenamed(key, "key")
    encoded = stored(encoded.withColumn("number", F.monotonically_increasing_id()), "encoded")
    # Copies have one place on the curve; the other columns part them.
    order = ["place", "key", "number"]
    along = encoded.repartitionByRange(*order).sortWithinPartitions(*order).drop("place", "number")
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in along.schema)
    along = along.mapInArrow(_laid_out(kind), f"{fields}, before bigint").withColumn("part", F.spark_partition_id())
    along = stored(along, "sorted").withColumn("n", F.call_function("div", F.octet_length("ids"), F.lit(4)))

    # One row for each partition of the sorted table.
    parts = along.groupBy("part").agg(F.sum("n").alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"), "n")
    total = parts.agg(F.sum("n")).first()[0] or 0
    full, rest = divmod(total, sequence_tokens)
    last, at = [], full * sequence_tokens
    for power in reversed(range(rest.bit_length())):
        if rest >> power & 1:
            last.append((full + len(last), at, at + 2**power))
            at += 2**power

    def sequence(number, begin, end) -> F.Column:
        return F.struct(*(F.lit(v).cast("bigint").alias(c) for v, c in ((number, "number"), (begin, "begin"), (end, "end"))))

    whole = lambda s: F.array(sequence(s, s * sequence_tokens, (s + 1) * sequence_tokens))
    short = F.array(*(sequence(*s) for s in last or [(full, at, at)]))
    begin, end = F.col("begin"), F.col("begin") + F.col("n")
    touched = F.sequence(F.call_function("div", begin, F.lit(sequence_tokens)), F.call_function("div", end - 1, F.lit(sequence_tokens)))
    sequences = F.flatten(F.transform(touched, lambda s: F.when(s < full, whole(s)).otherwise(short)))
    sequences = F.filter(sequences, lambda s: (s["begin"] < end) & (s["end"] > begin))

    def piece(s) -> F.Column:
        a, b = F.greatest(s["begin"], begin), F.least(s["end"], end)
        ids = F.substring("ids", (4 * (a - begin) + 1).cast("int"), (4 * (b - a)).cast("int"))
        return F.struct((F.col("start") + a - begin).alias("start"), ids.alias("ids"), s["number"].alias("sequence_id"), (a - s["begin"]).alias("offset"))

    placed = along.join(F.broadcast(parts.drop("n")), "part").withColumn("begin", F.col("offset") + F.col("before"))
    pieces = placed.select("key", "doc_tokens", F.explode(F.transform(sequences, piece)).alias("piece"))
    return pieces.select(F.col("key").alias(key), "piece.start", "piece.ids", "doc_tokens", "piece.sequence_id", "piece.offset")
