"""The tree of shared beginnings against one built in plain Python."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from telemetry_spark.llm import conversation_trie as trie

SCHEMA = "conv_id long, turn int, role string, text string, node string"


def plain_tree(conversations):
    """(conv_id, depth, parent, members, children, leaves, saved bytes) of each node."""
    members, children = defaultdict(list), defaultdict(int)
    for conv, said in conversations.items():
        for depth in range(len(said) + 1):
            members[tuple(said[:depth])].append(conv)
    for node in members:
        if node:
            children[node[:-1]] += 1
    leaves, saved = defaultdict(int), defaultdict(int)
    for node, its in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += children[node] == 0
            saved[node[:depth]] += (len(its) - 1) * len(node[-1][1].encode()) if node else 0
    parent = lambda node: min(members[node[:-1]]) if node else None
    return {(min(m), len(n)): (parent(n), len(m), children[n], leaves[n], saved[n]) for n, m in members.items()}


def made_up_conversations():
    """Made-up turns: many copies, shared beginnings, long threads and one that says nothing new."""
    rng = random.Random(2)
    base = [[(rng.choice(["user", "assistant"]), f"füllwort {rng.randrange(4)}") for _ in range(40)] for _ in range(3)]
    said = {}
    for conv in range(60):
        kept = rng.randrange(41)
        said[conv * 3] = rng.choice(base)[:kept] + [("user", f"new {rng.randrange(3)}")] * rng.randrange(4)
    said |= {1000 + i: base[0][:2] for i in range(40)}
    said[7] = [("", ""), ("", "")]
    return said


@pytest.mark.parametrize("height", [2, 5, 16, 100])
def test_tree_equals_plain_python(spark, monkeypatch, height):
    monkeypatch.setattr(trie, "PART_TURNS", 6)
    said = made_up_conversations()
    rows = [(c, None if i == 0 else 2 * i, r or None, t or None, "x") for c, turns in said.items() for i, (r, t) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    rows += [(None, 1, "user", "nobody's", "x")]
    said |= {5: [], **{c: t for c, t in said.items()}}
    everyone = spark.createDataFrame([(c,) for c in said], "conv_id long")
    members = trie.shared_beginnings(spark.createDataFrame(rows, SCHEMA), everyone)
    got = {(r[0], r[1]): tuple(r)[2:] for r in trie.prefix_trie(members, height).collect()}
    assert got == plain_tree(said)


def test_ends_and_their_digests(spark, monkeypatch):
    monkeypatch.setattr(trie, "RANGE_IDS", 4)
    rows = [(c, 1, "user", "hi" if c % 3 else "ho", "") for c in range(40)]
    ends = trie.ended_conversations(trie.shared_beginnings(spark.createDataFrame(rows, SCHEMA)))
    got = {(r.node, r.depth): r.ids_sha256 for r in trie.id_digests(ends, ["node", "depth"], "conv").collect()}
    digest = lambda ids: hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
    assert got == {(0, 1): digest(range(0, 40, 3)), (1, 1): digest(c for c in range(40) if c % 3)}


def test_repeated_and_missing_turns(spark):
    rows = [(1, 1, "user", "hi", ""), (1, 1, "user", "hi", ""), (2, 1, "user", "hi", "")]
    nodes = trie.prefix_trie(trie.shared_beginnings(spark.createDataFrame(rows, SCHEMA))).collect()
    assert sorted((r.conv_id, r.depth, r.n_convs, r.saved_bytes) for r in nodes) == [(1, 0, 2, 2), (1, 1, 2, 2), (1, 2, 1, 0)]
    assert trie.prefix_trie(trie.shared_beginnings(spark.createDataFrame([], SCHEMA))).collect() == []
