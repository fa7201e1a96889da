"""Packed sequences against plain tokenising, and the curve that orders documents."""

from __future__ import annotations

import itertools
import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from telemetry_spark.llm import packing


@pytest.fixture(scope="module")
def ranks_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.mark.parametrize("sides, bits", [(2, 5), (3, 3), (4, 3)])
def test_curve_visits_every_cell_by_single_steps(sides, bits):
    cells = np.array(list(itertools.product(range(2**bits), repeat=sides)))
    keys = packing.hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_every_id_lies_in_one_piece_without_padding(spark, monkeypatch, ranks_file):
    monkeypatch.setattr(packing, "BLOCK_CHARS", 300)
    monkeypatch.setattr(packing, "BLOCK_IDS", 90)
    rng = random.Random(4)
    words = ["river", "flood", "Pegel", "  ", "l'eau", "水位", "3.5", "\n\n", "don't", "<|endoftext|>", "\x1c"]
    texts = [" ".join(rng.choices(words, k=rng.randrange(400))) for _ in range(60)]
    texts += [None, "", " ", "a" * 2000, texts[0], texts[0]]
    rows = [(None if i == 3 else i % 64, t, "extra", i) for i, t in enumerate(texts)]
    table = spark.createDataFrame(rows, "doc_id int, text string, ids string, offset int")
    got = packing.pack(table.repartition(5), ranks_file, sequence_tokens=64).collect()

    # The same vocabulary, as another library encodes it.
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    want = sorted((str(k), *tokenizer.encode(t or "", add_special_tokens=False).ids, packing.END_ID) for k, t, *_ in rows)
    sequences = defaultdict(dict)
    for r in got:
        sequences[r.sequence_id][r.offset] = r
    stream = []
    for number in sorted(sequences):
        at = 0
        for offset, r in sorted(sequences[number].items()):
            assert offset == at
            at += len(r.ids) // 4
            stream.append((r.doc_id, r.start, np.frombuffer(r.ids, "<u4").tolist(), r.doc_tokens))
        assert at == 64 or (number > max(sequences) - 7 and at.bit_count() == 1)
    documents, ids = [], []
    for key, start, part, total in stream:
        assert start == len(ids)
        ids += part
        if len(ids) == total:
            documents.append((str(key), *ids))
            ids = []
    assert sorted(documents) == want and not ids


def test_similar_documents_are_packed_side_by_side(spark, ranks_file):
    rng = random.Random(9)
    topics = ["river flood gauge level water flow dam bank".split(), "bread flour oven yeast salt dough crust bake".split()]
    rows = [(i, " ".join(rng.choices(topics[i % 2], k=200))) for i in range(80)]
    got = packing.pack(spark.createDataFrame(rows, "doc_id int, text string"), ranks_file).filter("start = 0")
    order = [r.doc_id % 2 for r in got.orderBy("sequence_id", "offset").collect()]
    assert sum(a != b for a, b in itertools.pairwise(order)) <= 3


def test_empty_table_gives_no_pieces(spark, ranks_file):
    assert packing.pack(spark.createDataFrame([], "doc_id int, text string"), ranks_file).collect() == []
