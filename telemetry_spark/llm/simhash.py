"""Near-duplicate documents by SimHash fingerprints, found by ball hashing.

A fingerprint has 64 bits; a bit is set if it is set in over half the hashes
of a text's word shingles.  Two fingerprints at most ``2 r`` bits apart have
a point at most ``r`` bits away from both.  So each distinct fingerprint is
sent to all points of its ball of radius ``r``, and those that meet at a
point are compared there.  The work grows with the number of distinct
fingerprints, never with the pairs of a group.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetry_spark.llm.components import connected_components
from telemetry_spark.sources.files import checkpointed

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
# The seed of the shingles' XXH64 hashes.
SEED = 42
# Shingles whose bits are counted at once, which bounds the memory of a task.
BLOCK_SHINGLES = 100_000


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """The unsigned fingerprint of one whole text; zero if it has no word.

    Words are parted by ASCII white space and A-Z are lower-cased.  A text of
    fewer than ``words`` words is one shingle.
    """
    parts = (text or "").encode().lower().split()
    if not parts:
        return 0
    total, bits = max(1, len(parts) - words + 1), np.zeros(64, np.int64)
    for a in range(0, total, BLOCK_SHINGLES):
        stop = min(total, a + BLOCK_SHINGLES)
        shingles = map(b" ".join, zip(*(parts[a + k : stop + k] for k in range(words)))) if len(parts) >= words else [b" ".join(parts)]
        hashes = np.array([xxhash.xxh64_intdigest(s, SEED) for s in shingles], "<u8")
        bits += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * bits > total, bitorder="little").view("<u8")[0])


def add_fingerprint(df: DataFrame, text: str = "text", name: str = "fingerprint", words: int = SHINGLE_WORDS) -> DataFrame:
    """Add the fingerprint of ``text`` as a signed 64-bit number; null texts count as empty."""

    @F.arrow_udf("bigint")
    def fingerprints(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = np.fromiter((fingerprint(t.as_py(), words) for t in texts), np.uint64, len(texts))
            yield pa.array(found.view(np.int64))

    return df.withColumn(name, fingerprints(F.col(text)))


def _ball(radius: int) -> list[int]:
    """All 64-bit patterns, as signed numbers, with at most ``radius`` bits set."""
    bits = [1 << i for i in range(63)] + [-(1 << 63)]
    return [sum(chosen) for k in range(radius + 1) for chosen in combinations(bits, k)]


def close_links(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links (``a``, ``b``) that join all distinct ``fingerprint`` values at most ``max_distance`` bits apart.

    ``max_distance`` is even here: all that meet at a point are then within
    the distance of one another, so a link from each to the smallest of them
    states every pair.  For an odd distance the ball is one bit wider and
    each point's fingerprints are compared pair by pair; these are bounded
    by the ball, not by the data.
    """
    radius = (max_distance + 1) // 2
    ball = F.array(*map(F.lit, _ball(radius)))
    sent = prints.select("fingerprint", F.explode(ball).alias("flip")).select(
        "fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("point")
    )
    met = sent.groupBy("point").agg(F.collect_set("fingerprint").alias("found")).filter(F.size("found") > 1)
    if max_distance % 2 == 0:
        pairs = met.select(F.array_min("found").alias("a"), F.explode("found").alias("b"))
    else:
        pairs = met.select(F.explode("found").alias("a"), "found").select("a", F.explode("found").alias("b"))
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance
    return pairs.filter(F.col("a") < F.col("b")).filter(near).distinct()


def near_duplicates(
    df: DataFrame, key: str = "doc_id", text: str = "text", words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """``key``, ``fingerprint`` (signed) and ``component_id`` of every document.

    ``component_id`` is the smallest key that can be reached over links of at
    most ``max_distance`` differing bits, the document's own included.
    Documents without words have the fingerprint zero, which links like any
    other.  ``key`` is a whole number; rows that repeat a key are kept.
    """
    prints = checkpointed(add_fingerprint(df.select(F.col(key).alias("key"), F.col(text).alias("text")), "text", words=words).drop("text"))
    distinct = checkpointed(prints.groupBy("fingerprint").agg(F.min("key").alias("first")))
    parts = connected_components(close_links(distinct, max_distance))
    labelled = distinct.join(parts, distinct.fingerprint == parts.node, "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component")
    )
    smallest = checkpointed(labelled.groupBy("component").agg(F.min("first").alias("component_id")))
    found = checkpointed(labelled.join(smallest, "component").select("fingerprint", "component_id"))
    return prints.join(found, "fingerprint").select(F.col("key").alias(key), "fingerprint", "component_id")
