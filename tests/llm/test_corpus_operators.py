"""Operators on whole corpora, against brute force over small made-up tables."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from telemetry_spark.llm import decontamination, embedding_dedup, repeated_passages, simhash
from telemetry_spark.llm.components import connected_components

WORDS = [a + b + c for a in "bdkm" for b in "aeiou" for c in ("", "n", "st")]


def components(nodes, linked):
    """The smallest node that each one reaches."""
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def test_components_of_paths_stars_and_repeated_links(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (200, 201), (201, 200)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    want = components({x for link in links for x in link}, links)
    assert {r.node: r.component for r in found} == {n: c for n, c in want.items() if n != c}


def test_simhash_groups_match_all_pairs(spark):
    rng = random.Random(3)
    base = [rng.choices(WORDS, k=200) for _ in range(20)]
    rows = []
    for i in range(200):
        words = list(rng.choice(base))
        for _ in range(rng.randrange(4)):
            words[rng.randrange(200)] = rng.choice(WORDS)
        rows.append((i, " ".join(words)))
    rows += [(300, None), (301, " \n"), (302, "one"), (303, "ONE"), (304, rows[0][1])]
    got = {r.doc_id: r for r in simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    prints = {i: simhash.fingerprint(t) for i, t in rows}
    assert {i: r.fingerprint % 2**64 for i, r in got.items()} == prints
    near = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 2]
    assert {i: r.component_id for i, r in got.items()} == components(prints, near)


def test_embedding_groups_match_all_pairs_in_cells_and_blocks(spark, monkeypatch):
    for name, value in (("CELL_VECTORS", 40), ("BLOCK", 15)):
        monkeypatch.setattr(embedding_dedup, name, value)
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(30, 16))
    rows = [(i, (centres[i % 30] + rng.normal(size=16) * 0.12).tolist(), i % 2) for i in range(240)]
    rows += [(300, rows[0][1], 0), (301, rows[0][1], None), (302, None, 0), (303, [0.0] * 16, 0), (304, [None] + [1.0] * 15, 0)]
    rows += [(305, [float("nan")] * 16, 0), (306, [], 0), (307, [2 * x for x in rows[0][1]], 0), (308, [1.0], 0)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: r for r in embedding_dedup.near_duplicates(table).collect()}
    good = {i: np.array(v) for i, v, k in rows if k is not None and (i < 301 or i == 307)}
    label = {i: k for i, _, k in rows}
    cosine = lambda a, b: good[a] @ good[b] / np.linalg.norm(good[a]) / np.linalg.norm(good[b])
    near = [(a, b) for a in good for b in good if a < b and label[a] == label[b] and cosine(a, b) >= 0.93]
    assert len(near) > 300
    assert {i: r.component_id for i, r in got.items()} == components(label, near)
    assert {i: r.n_links for i, r in got.items()} == {i: sum(i in pair for pair in near) for i in label}


def test_links_across_borders_of_cells_are_found(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "fit_centres", lambda rows, cells: np.eye(16))
    rows = []
    for i, j in itertools.combinations(range(16), 2):
        for degrees in (34.5, 55.5):  # 21 degrees apart, evenly about the border
            vector = np.zeros(16)
            vector[[i, j]] = np.cos(np.radians(degrees)), np.sin(np.radians(degrees))
            rows.append((len(rows), vector.tolist(), 0))
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: (r.n_links, r.component_id) for r in embedding_dedup.near_duplicates(table).collect()}
    assert got == {i: (1, i - i % 2) for i in range(len(rows))}


def test_benchmark_items_are_found_with_changes(spark):
    rng = random.Random(5)
    vocabulary = [a + b for a in WORDS for b in WORDS]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.randrange(15, 60)))) for i in range(40)]
    docs, want = [], set()
    for i, text in items:
        words = text.split()
        for _ in range(len(words) // 12):
            words[rng.randrange(len(words))] = rng.choice(vocabulary)
        around = [" ".join(rng.choices(vocabulary, k=rng.randrange(200))) for _ in range(3)]
        docs += [(i, f"{around[0]}\n{' '.join(words).upper()}! {around[1]}"), (100 + i, around[2])]
        want.add((i, i))
    docs += [(900, None), (901, "")]
    tables = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame([*items, (99, None)], "item_id long, text string")
    got = decontamination.find_leaks(*tables).collect()
    assert {(r.doc_id, r.item_id) for r in got} == want
    assert all(0.8 <= r.similarity <= 1 for r in got)
    assert decontamination.find_leaks(tables[0], tables[1].limit(0)).isEmpty()


def test_copies_near_the_limit_are_found_at_any_length():
    rng = random.Random(4)
    vocabulary = ["".join(rng.choices("abcdefghijklmnop", k=rng.randrange(2, 9))) for _ in range(5000)]
    for n in (8, 11, 14, 17, 25):
        items, texts = [], []
        for i in range(300):
            item = copy = rng.choices(vocabulary, k=n)
            for _ in range(n):  # as many words replaced as the limit allows
                at = rng.randrange(n)
                changed = [*copy[:at], rng.choice(vocabulary), *copy[at + 1 :]]
                if decontamination.infix_distance(" ".join(item), " ".join(changed)) <= 0.2 * len(" ".join(item)):
                    copy = changed
            items.append((i, " ".join(item)))
            texts.append(" ".join([*rng.choices(vocabulary, k=rng.randrange(20, 60)), *copy, *rng.choices(vocabulary, k=30)]))
        found = decontamination.ItemIndex(items).search(texts, 0.8)
        assert sum(i in leaks for i, leaks in enumerate(found)) >= 0.98 * len(items), n


@pytest.mark.parametrize("n, least", [(11, 0.85), (16, 0.93), (25, 0.97), (60, 0.97)])
def test_copies_with_changed_letters_are_found(n, least):
    """About every eighth letter of the copies is replaced, added to or left out at random."""
    rng = random.Random(n)
    letters = "abcdefghijklmnopqrst"
    vocabulary = ["".join(rng.choices(letters, k=rng.randrange(2, 10))) for _ in range(5000)]
    items, texts = [], []
    while len(items) < 300:
        item = " ".join(rng.choices(vocabulary, k=n))
        copy = "".join(rng.choice([rng.choice(letters), c + rng.choice(letters), ""]) if c != " " and rng.random() < 0.12 else c for c in item)
        if decontamination.infix_distance(item, " ".join(copy.split())) <= 0.2 * len(item):
            items.append((len(items), item))
            texts.append(" ".join([*rng.choices(vocabulary, k=rng.randrange(20, 60)), copy, *rng.choices(vocabulary, k=30)]))
    found = decontamination.ItemIndex(items).search(texts, 0.8)
    assert sum(i in leaks for i, leaks in enumerate(found)) >= least * len(items)


def test_short_items_and_scripts_without_spaces():
    chinese = "春天的早晨他沿着河边慢慢走向学校看见许多白色的鸟"
    items = [(1, chinese), (2, "Blue whale song"), (3, "水の音"), (4, "สวัสดีครับ"), (5, "..."), (6, "whale")]
    texts = [f"昨天{chinese[:9]}又{chinese[10:]}。", "a blue\nwhale song!", "blue whale songs", "古池や水の音がする", "พูดว่าสวัสดีครับแล้ว", "blue", "whale song", ""]
    found = decontamination.ItemIndex(items).search(texts, 0.8)
    assert [set(f) for f in found] == [{1}, {2, 6}, {6}, {3}, {4}, set(), {6}, set()]
    assert 0.9 < found[0][1] < 1


def test_edit_distance_to_the_best_part():
    assert decontamination.infix_distance("abcd", "xxabcdxx") == 0
    assert decontamination.infix_distance("abcd", "xxabxdxx") == 1
    assert decontamination.infix_distance("abcd", "") == 4


def check_repeated(rows, got):
    """Compare what was removed with a look at every window of 100 bytes."""
    seen = set()
    for key, text in rows:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 99):
            if data[i : i + 100] in seen:
                gone[i : i + 100] = b"\1" * 100
            seen.add(data[i : i + 100])
        runs = sum(part != b"" for part in bytes(gone).split(b"\0"))
        row = got[key]
        assert (row.n_bytes, row.n_removed, row.n_spans) == (len(data), sum(gone), runs)
        assert bytes(row.kept) == bytes(b for b, g in zip(data, gone) if not g)


def test_named_stretches_come_in_bounded_blocks():
    rng = random.Random(4)
    texts = [" ".join(rng.choices(WORDS, k=20_000)) for _ in range(60)]
    batch = pa.RecordBatch.from_pydict({"key": list(range(60)), "row": list(range(60)), "text": texts})
    blocks = list(repeated_passages._named(iter([batch])))
    longest = max(len(repeated_passages.stretches(np.frombuffer(t.encode(), np.uint8))[0]) for t in texts)
    assert len(blocks) > 1
    assert max(b.num_rows for b in blocks) < repeated_passages.BLOCK_STRETCHES + longest
    assert pa.Table.from_batches(blocks)["row"].unique().to_pylist() == list(range(60))


def test_repeated_passages_match_all_windows(spark):
    rng = random.Random(2)
    passage, rows = "".join(rng.choices("abc é", k=3000)), []
    for i in range(60):
        text = "".join(rng.choices("abcdef ü", k=rng.randrange(300)))
        for _ in range(rng.randrange(3)):
            start = rng.randrange(2800)
            text += passage[start : start + rng.randrange(60, 260)] + rng.choice(["", "x", "yz"])
        rows.append((3 * i, text + "ab" * rng.randrange(120) * (i % 9 == 0) + "q" * rng.randrange(220) * (i % 11 == 0)))
    rows += [(1000, None), (1001, ""), (1002, rows[5][1])]
    docs = spark.createDataFrame([(*r, "old") for r in rows], "doc_id long, text string, kept string")
    got = {r.doc_id: r for r in repeated_passages.remove_repeated(docs).collect()}
    check_repeated(rows, got)


def test_repeated_rows_lose_their_text_but_once(spark):
    text = "".join(random.Random(9).choices("abcdefgh ", k=400))
    rows = [(1, text), (1, text), (None, text[::-1]), (None, text[::-1]), (3, text)]
    got = repeated_passages.remove_repeated(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((str(r.doc_id), r.n_removed) for r in got) == [("1", 0), ("1", 400), ("3", 400), ("None", 0), ("None", 400)]


def test_windows_that_fill_several_tasks_are_found_in_each(spark):
    # One passage in many documents: its windows are one group that sorting splits over all tasks.
    rng = random.Random(8)
    passage = "".join(rng.choices("abcdefgh", k=130))
    rows = [(i, "".join(rng.choices("xyz ", k=60)) + passage + "".join(rng.choices("uvw ", k=60))) for i in range(400)]
    got = {r.doc_id: r for r in repeated_passages.remove_repeated(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    check_repeated(rows, got)
