"""The tree of all beginnings that conversations share.

A node stands for one beginning: a number of turns with their roles and texts.  Its
members are the conversations that begin so, and it is named by the smallest of
them and its depth.  What its members share has to be worked on once only, which
tells how much a cache of beginnings, or a training batch that shares them, saves.

Beginnings are told apart by 128 bits that each turn adds to.  Totals over subtrees are
taken in bands of ``BAND`` depths: a node is added to its ancestors in its own band
alone.  The topmost nodes of the bands then form a lower tree, which is totalled in
the same way, and their totals are added to the band above.  So the number of rounds
grows with the logarithm of the longest conversation, and a row is repeated at most
``BAND`` times in each.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from telemetry_spark.sources.files import run_folder

BAND = 16
# A long conversation is put in order in parts of so many turn numbers.
PART_TURNS = 1024
# Ids of a group are joined to texts for ranges of so many ids.
RANGE_IDS = 1024


def _stored(df: DataFrame) -> DataFrame:
    path = run_folder(df.sparkSession, "conversation_trie")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _running(rows: DataFrame, total: Callable[[str], Column], add: Callable[[Column, Column], Column], columns: list[str]) -> DataFrame:
    """Replace ``columns`` by their running totals over each conversation, part by part."""
    first, key = Window.unboundedPreceding, ["conv", "part"]
    in_part = Window.partitionBy(*key).orderBy("turn", "a", "b").rowsBetween(first, Window.currentRow)
    earlier = Window.partitionBy("conv").orderBy("part").rowsBetween(first, -1)
    parts = rows.groupBy(*key).agg(*(total(c).alias(c) for c in columns))
    before = parts.select(*key, *(F.coalesce(total(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in columns))
    local = rows.withColumns({f"{c}_here": total(c).over(in_part) for c in columns}).join(before, key)
    return local.withColumns({c: add(F.col(f"{c}_here"), F.col(f"{c}_before")) for c in columns}).select(rows.columns)


def shared_beginnings(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    conversation: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
) -> DataFrame:
    """``conv``, ``depth``, ``node``, ``members`` and ``bytes``: every beginning of every conversation.

    ``node`` is the smallest conversation with the same first ``depth`` turns, ``members``
    counts all of them and ``bytes`` is the length of the last of these turns in UTF-8.
    Turns are ordered by their number, null first, and equal numbers by a digest of role and
    text; repeated rows are turns of their own.  Null roles and texts count as empty.  Each
    conversation has the empty beginning at depth 0; ``conversations`` may name those without
    any turn.  Rows without a conversation are left out, and other columns are ignored.
    """
    conv = F.col(conversation).cast("bigint").alias("conv")
    said = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role, text)]
    rows = turns.filter(F.col(conversation).isNotNull()).select(
        conv,
        F.col(turn).cast("bigint").alias("turn"),
        F.coalesce(F.floor(F.col(turn) / PART_TURNS), F.lit(-(2**62))).alias("part"),
        F.xxhash64(F.lit(1), *said).alias("a"),
        F.xxhash64(F.lit(2), *said).alias("b"),
        F.octet_length(said[1]).cast("bigint").alias("bytes"),
        F.lit(1).cast("bigint").alias("depth"),
    )
    placed = _stored(_running(rows, F.sum, lambda x, y: x + y, ["depth"]))
    tagged = placed.withColumns({"turn": F.col("depth"), "x": F.xxhash64("depth", "a"), "y": F.xxhash64("depth", "b")})
    begun = _running(tagged, F.bit_xor, lambda x, y: x.bitwiseXOR(y), ["x", "y"]).select("conv", "depth", "x", "y", "bytes")
    known = placed.select("conv")
    if conversations is not None:
        known = known.union(conversations.filter(F.col(conversation).isNotNull()).select(conv))
    empty = [F.lit(0).cast("bigint").alias(c) for c in ("depth", "x", "y", "bytes")]
    begun = _stored(begun.union(known.distinct().select("conv", *empty)))
    same = ["depth", "x", "y"]
    nodes = _stored(begun.groupBy(*same).agg(F.min("conv").alias("node"), F.count("*").alias("members")))
    return _stored(begun.join(nodes, same).select("conv", "depth", "node", "members", "bytes"))


def _to_ancestors(values: DataFrame, members: DataFrame, height: int) -> DataFrame:
    """Add what is given for (``conv``, ``band``, ``deepest``) to the conversation's nodes in that band, down to ``deepest``."""
    banded = members.withColumn("band", F.call_function("div", "depth", F.lit(height)))
    return values.join(banded, ["conv", "band"]).filter("depth <= deepest").drop("conv", "band", "deepest")


def subtree_totals(members: DataFrame, values: DataFrame, deepest: int, height: int = BAND) -> DataFrame:
    """``node``, ``depth`` and the other columns of ``values`` summed over each node's subtree, itself included.

    ``members`` holds the ``node`` of each ``conv`` at each ``depth``, and ``deepest`` is the largest depth.
    """
    columns = [c for c in values.columns if c not in ("node", "depth")]
    members = members.select("conv", "depth", "node")
    sums = [F.sum(c).alias(c) for c in columns]
    band = F.call_function("div", "depth", F.lit(height))
    own = values.select(F.col("node").alias("conv"), band.alias("band"), F.col("depth").alias("deepest"), *columns)
    in_band = _to_ancestors(own, members, height).groupBy("node", "depth").agg(*sums)
    if deepest < height:
        return in_band
    in_band = _stored(in_band)
    tops = [rows.filter(F.col("depth") % height == 0).withColumn("depth", band) for rows in (members, in_band)]
    complete = subtree_totals(*tops, deepest // height, height).filter("depth > 0")
    above = (F.col("depth") - 1).alias("band")
    lower = complete.select(F.col("node").alias("conv"), above, (F.col("depth") * height).alias("deepest"), *columns)
    whole = in_band.unionByName(_to_ancestors(lower, members, height))
    return whole.groupBy("node", "depth").agg(*sums)


def prefix_trie(members: DataFrame, height: int = BAND) -> DataFrame:
    """One row for each node of the ``shared_beginnings`` of some conversations.

    ``conv_id`` and ``depth`` name the node, ``parent_conv_id`` and the depth above its
    parent (null for the root).  ``n_convs`` counts its members, ``n_children`` its children
    and ``n_leaves`` the childless nodes of its subtree.  ``saved_bytes`` is the text that need
    not be worked on again in its subtree.  Without conversations there is no node.
    """
    parents = members.select("conv", (F.col("depth") + 1).alias("depth"), F.col("node").alias("parent"))
    nodes = _stored(members.filter("conv = node").join(parents, ["conv", "depth"], "left"))
    children = nodes.filter("depth > 0").groupBy(F.col("parent").alias("node"), (F.col("depth") - 1).alias("depth"))
    nodes = nodes.join(children.agg(F.count("*").alias("n_children")), ["node", "depth"], "left").fillna(0, ["n_children"])
    nodes = _stored(nodes)
    own = nodes.select(
        "node",
        "depth",
        (F.col("n_children") == 0).cast("bigint").alias("n_leaves"),
        ((F.col("members") - 1) * F.col("bytes")).alias("saved_bytes"),
    )
    deepest = nodes.agg(F.max("depth")).first()[0] or 0
    return nodes.join(subtree_totals(members, own, deepest, height), ["node", "depth"]).select(
        F.col("node").alias("conv_id"),
        "depth",
        F.col("parent").alias("parent_conv_id"),
        F.col("members").alias("n_convs"),
        "n_children",
        "n_leaves",
        "saved_bytes",
    )


def ended_conversations(members: DataFrame) -> DataFrame:
    """Each ``conv`` with the ``node`` and ``depth`` at which it ends."""
    return members.groupBy("conv").agg(F.max_by("node", "depth").alias("node"), F.max("depth").alias("depth"))


def id_digests(df: DataFrame, by: list[str], key: str, name: str = "ids_sha256") -> DataFrame:
    """The SHA-256 of the ``key``s of each group: decimal, in ascending order and joined by commas.

    Ids are joined for ranges of ids first.  A group's texts then pass through one task in order,
    a few at a time, so a group of any size takes little memory.
    """
    ranges = df.groupBy(*by, F.floor(F.col(key) / RANGE_IDS).alias("range")).agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(key)), lambda i: i.cast("string")), ",").alias("text")
    )
    fields = [df.schema[c] for c in by]

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, state = None, None
        for batch in batches:
            done = []
            for *at, text in zip(*(batch[c].to_pylist() for c in (*by, "text"))):
                if at == group:
                    state.update(b"," + text.encode())
                    continue
                if state:
                    done.append({**dict(zip(by, group)), name: state.hexdigest()})
                group, state = at, hashlib.sha256(text.encode())
            if done:
                yield pa.RecordBatch.from_pylist(done)
        if state:
            yield pa.RecordBatch.from_pylist([{**dict(zip(by, group)), name: state.hexdigest()}])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields) + f", {name} string"
    return ranges.repartition(*by).sortWithinPartitions(*by, "range").select(*by, "text").mapInArrow(digest, schema)
