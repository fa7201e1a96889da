"""The audit of sources against a plain loop over all terms, and its odd cases."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from telemetry_spark.llm import source_divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_audit(rows, min_documents, top):
    """(lang, source, part, item, value, rank) of rows of (lang, source, text), by pricing every term of every source."""
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        terms = [t.translate(LOWER) for t in TERM.findall(text or "")]
        counts[lang or "", source or ""].update(terms)
        docs[lang or ""].update(set(terms))
    gap = lambda p, q: (p - q) * (p - q) // (p + q)
    out = []
    for lang in docs:
        kept = [t for t, n in docs[lang].items() if n >= min_documents]
        sources = {s: c for (its, s), c in counts.items() if its == lang}

        def prices(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 2) // (total + 2 * len(kept)) for t in kept}

        priced = {s: prices(c) for s, c in sources.items()}
        whole = prices(sum(sources.values(), Counter()))
        for s, p in priced.items():
            pairs = [(-sum(gap(p[t], q[t]) for t in kept), o.encode(), o) for o, q in priced.items() if o != s]
            terms = [(-gap(p[t], whole[t]), t.encode(), t) for t in kept if sources[s][t] and p[t] > whole[t]]
            out += [(lang, s, "pair", item, -v, i + 1) for i, (v, _, item) in enumerate(sorted(pairs))]
            out += [(lang, s, "term", item, -v, i + 1) for i, (v, _, item) in enumerate(sorted(terms)[:top])]
    return sorted(out)


def made_up_rows():
    """Made-up documents of skewed sources, with nulls, repeats, odd letters and a language without common terms."""
    rng = random.Random(5)
    words = ["Flood", "flood", "RIVER", "gauge", "Éau", "éau", "ß", "l'eau", "x1y", "水位", "a_b"] + [f"w{chr(97 + i)}" for i in range(20)]
    rows = []
    for i in range(160):
        source = f"s{min(rng.randrange(20), 11)}"
        rows.append((rng.choice(["en", "en", "fr", None]), source, " ".join(rng.choices(words[i % 7 :], k=rng.randrange(40)))))
    rows += [("en", "s1", None), ("en", None, "flood\x00river\x7f"), ("en", "silent", "12 34"), ("de", "only", "Pegel"), ("it", "a", "uno"), ("it", "b", "")]
    return rows + rows[:5]


def test_audit_equals_pricing_every_term(spark, monkeypatch):
    monkeypatch.setattr(source_divergence, "BLOCK_TERMS", 5)
    monkeypatch.setattr(source_divergence, "TILE_SOURCES", 3)
    rows = made_up_rows()
    table = spark.createDataFrame([(*r, i) for i, r in enumerate(rows)], "lang string, source string, text string, term int")
    got = source_divergence.audit_sources(table, min_documents=4, top_terms=3)
    assert got.columns == ["lang", "source", "part", "item", "value", "rank"]
    want = plain_audit(rows, 4, 3)
    assert sorted(map(tuple, got.collect())) == want
    assert {r[2] for r in want} == {"pair", "term"} and ("it", "a", "pair", "b", 0, 1) in want


def test_long_texts_are_counted_in_blocks(monkeypatch):
    monkeypatch.setattr(source_divergence, "BLOCK_BYTES", 7)
    text = "Flood of the RIVER éau 12 gauge" * 3
    blocks = list(source_divergence._terms(text.encode()))
    assert len(blocks) > 5
    assert [t.decode() for block in blocks for t in block] == [t.translate(LOWER) for t in TERM.findall(text)]


def test_prices_stay_exact_for_huge_counts():
    import numpy as np

    counts = [0, 1, 10**12, 7 * 10**14]
    whole = 8 * 10**14 + 13
    assert source_divergence._prices(np.array(counts), whole).tolist() == [1 + 10**9 * (n + 2) // whole for n in counts]


def test_empty_table_has_no_sources(spark):
    empty = spark.createDataFrame([], "lang string, source string, text string")
    assert source_divergence.audit_sources(empty).collect() == []
