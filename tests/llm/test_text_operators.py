"""Operators on single texts, pages and URLs, against other implementations and by hand."""

from __future__ import annotations

import os
import random
import textwrap

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from telemetry_spark.llm import byte_bpe, html_text, language_id, licenses, quality, url_filter

RANKS_FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def test_ids_are_those_of_tiktoken_and_decode_to_the_text(spark):
    rng = random.Random(4)
    texts = ["".join(rng.choices("aab1  \n\t'''srtvelmd.,é日½\0", k=rng.randrange(60))) for _ in range(3000)]
    texts += [None, "", "a" * 5000, "'" * 999, "x " * 9000, "<|endoftext|>"]
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    got = byte_bpe.decode(byte_bpe.encode(docs, RANKS_FILE), RANKS_FILE).orderBy("doc_id").collect()
    known = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=byte_bpe.load_ranks(RANKS_FILE), special_tokens={})
    for row, text in zip(got, texts, strict=True):
        assert row.ids == known.encode_ordinary(text or "")
        assert bytes(row.decoded) == (text or "").encode()


def test_a_batch_of_texts_is_never_held_whole(monkeypatch):
    monkeypatch.setattr(byte_bpe, "BLOCK_CHARS", 400)
    vocabulary = byte_bpe.Vocabulary(byte_bpe.load_ranks(RANKS_FILE), byte_bpe.character_classes())
    texts = pa.array(["one two three " * (i % 7) for i in range(99)] + [None])
    encoded = list(byte_bpe._encoded(texts, vocabulary))
    whole = pa.concat_arrays(encoded)
    decoded = list(byte_bpe._decoded(whole.field("ids"), whole.field("ends"), vocabulary))
    assert b"".join(b for part in decoded for b in part.to_pylist()).decode() == "".join(t or "" for t in texts.to_pylist())
    for parts in (encoded, decoded):
        assert len(parts) > 5 and sum(map(len, parts)) == len(texts)


@pytest.mark.parametrize(
    "html,text",
    [
        (None, ""),
        ("", ""),
        ("plain &amp; simple", "plain & simple"),
        ("<nav><a href=a>Home</a></nav><article><h1>T</h1><p><b>One,<br> two<p>Three</article><footer>F</footer>", "T\n\nOne, two\n\nThree"),
        ("<div id=menu>m</div><div><h2>T</h2><div><p>Long, long text</p></div><div class='user-comments'><p>Nice, a, b, c</p></div></div>", "T\n\nLong, long text"),
        ("<body><form><main><p>Inside</p></main></form><script>var a='<p>x</p>'</script>", "Inside"),
        ("<p>a" + "<i>" * 3000, "a"),
        ("<div class='layout has-sidebar'><article><p>Inside</p></article><div class=sidebar><p>Other</p></div></div>", "Inside"),
        ("<div class=with-comments><article><p>Text</p></article><div id=comments><article>A longer comment</article></div></div>", "Text"),
        ("<div class='page has-sidebar'><div class=with-comments><p>One, two, three</p><p>Four</p></div></div>", "One, two, three\n\nFour"),
        ("<article><p>Text</p></article><div class=related><article>Another, longer text</article></div>", "Text"),
    ],
)
def test_main_text(html, text):
    assert html_text.main_text(html) == text


PROSE = "The share of rain that reaches the river, as measured at the gauge, grew in wet years."


@pytest.mark.parametrize(
    "html,text",
    [
        ("<![foo[x]]><p>b is kept</p>", "b is kept"),
        (f"<article><p>{PROSE}</p><div class='market-share'><p>{PROSE}</p></div><div class='share'>Share this</div></article>", f"{PROSE}\n\n{PROSE}"),
        (f"<body><div>A short lead says what follows here.</div><div><p>{PROSE}</p><p>{PROSE}</p></div></body>", f"A short lead says what follows here.\n\n{PROSE}\n\n{PROSE}"),
        (f"<main><section><h2>One</h2><p>{PROSE}</p></section><section><h2>Two</h2><p>{PROSE}</p></section></main>", f"One\n\n{PROSE}\n\nTwo\n\n{PROSE}"),
        (f"<table><tr><td><a href=x>Home</a></td><td><p>{PROSE}</p></td></tr></table>", PROSE),
    ],
)
def test_article_text_of_other_layouts(html, text):
    assert html_text.main_text(html) == text


def test_random_markup_never_fails():
    rng = random.Random(3)
    parts = ["<", ">", "</", "<!", "<![", "]]>", "<!--", "-->", "<?", "&#", "&amp", ";", "p", "div", "article", "a href='", "'", '"', "=", " ", "\n", "text.", "<p>", "</p>", "<script>", "</div>", "<!doctype", "[x", "\x00"]
    for _ in range(4000):
        assert isinstance(html_text.main_text("".join(rng.choices(parts, k=rng.randrange(30)))), str)


def test_pages_keep_their_other_columns(spark):
    pages = spark.createDataFrame([(1, "<p>a", "old"), (2, None, "old")], "page_id long, html string, text string")
    assert [tuple(r) for r in html_text.extract_text(pages).orderBy("page_id").collect()] == [(1, "<p>a", "a"), (2, None, "")]


def test_urls_are_judged_by_the_longest_rule_then_by_their_words(spark):
    rules = [url_filter.Rule("com", "/", "allow"), url_filter.Rule("a.com", "/x/", "block")]
    urls = {
        "http://A.com/x/1?q#f": ("a.com", "/x/1", "a.com/x/", "block"),
        "http://b.a.com/y": ("b.a.com", "/y", "com/", "allow"),
        "http://com": ("com", "", None, "allow"),
        "http://ba.org/porn/1": ("ba.org", "/porn/1", None, "block"),
        "http://essex.org/cheap": ("essex.org", "/cheap", None, "allow"),
        "http://cheap-pills.org/": ("cheap-pills.org", "/", None, "block"),
        "a.com/x/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = spark.createDataFrame([(u, "old") for u in urls], "url string, host string")
    got = {r.url: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(rows, rules=rules).collect()}
    assert got == urls


def test_languages_are_told_apart(spark):
    rng = random.Random(1)
    words = {"aa": ["la", "lo", "lu"], "bb": ["kra", "kri", "la"]}  # made-up languages
    rows = [(i, " ".join(rng.choices(words[w], k=40)), w) for i, w in enumerate(["aa", "bb"] * 60)]
    docs = spark.createDataFrame([*rows, (900, None, "aa"), (901, "12 34", None)], "doc_id long, text string, lang string")
    got = language_id.predict(docs, language_id.train(docs.filter("doc_id % 3 > 0"))).collect()
    assert all(r.lang_pred == r.lang and r.score > 0.9 for r in got if r.doc_id < 900)
    assert {(r.lang_pred, r.score) for r in got if r.doc_id >= 900} == {("und", 0.0)}
    assert language_id.predict(docs, language_id.train(docs.limit(0))).first().lang_pred == "und"


def test_languages_are_learned_from_long_texts(spark):
    docs = spark.createDataFrame([("la lo lu " * 5000, "aa"), ("kra kri " * 20, "bb")], "text string, lang string")
    assert language_id.train(docs).languages == ["aa", "bb"]


def test_code_lengths_do_not_depend_on_blocks(spark, monkeypatch):
    docs = spark.createDataFrame([("abc abd", "a"), ("xyz", "b")], "text string, lang string")
    model, texts = language_id.train(docs), ["abc" * 50, "", "xyz abd", "é"]
    whole = model.code_lengths(texts)
    monkeypatch.setattr(language_id, "BLOCK_COSTS", 14)
    np.testing.assert_allclose(model.code_lengths(texts), whole)


def test_quality_is_learned_without_bad_examples(spark):
    rng = random.Random(2)
    fine = lambda: " ".join("".join(rng.choices("abcdef", k=rng.randrange(2, 7))) for _ in range(30)) + "."
    rows = [(i, fine() if i % 4 else fine().upper().replace(" ", "!! ")) for i in range(4000)]
    docs = spark.createDataFrame([*rows, (9000, None), (9001, "")], "doc_id long, text string")
    model = quality.train(docs.filter("doc_id % 4 > 0 and doc_id < 1500"), docs.filter("doc_id < 3000"))
    assert 0.6 < model.prior < 0.9
    got = quality.add_score(docs.filter("doc_id >= 3000"), model).collect()
    assert all((r.score > 0.5) == (r.doc_id % 4 > 0) for r in got if r.doc_id < 9000)
    assert all(0 <= r.score <= 1 for r in got)
    assert quality.add_score(docs, quality.train(docs.limit(0), docs)).first().score == 0.5


def test_features_of_a_text_do_not_depend_on_others():
    texts = ["Some text, 12.", "", "OTHER!", "x" * 50]
    np.testing.assert_array_equal(quality.features(texts), np.concatenate([quality.features([t]) for t in texts]))


def test_licenses_are_found_in_any_spelling(spark):
    whole = "MIT Licence\n\nCopyright (c) 2020 Someone\n\n" + licenses.MIT_GRANT.upper().replace("\n", "\r\n  ")
    rows = [(1, whole), (2, "Text.\nreleased under the  MIT licence"), (3, "Not released under the MIT License."), (4, None), (5, "")]
    docs = spark.createDataFrame([(*r, "old") for r in rows], "doc_id long, text string, license string")
    got = licenses.find_licenses(docs, licenses.known_licenses(spark)).orderBy("doc_id").collect()
    assert [tuple(r) for r in got] == [(1, "MIT", True, 0), (2, "MIT", False, 1)]
    assert licenses.find_licenses(docs.limit(0), licenses.known_licenses(spark)).isEmpty()


def test_full_licenses_are_found_alone_and_inside_other_text(spark):
    rows, want = [], set()
    for path in sorted(licenses.TEXTS.glob("*.txt")):
        name, text = path.stem.partition("_")[0], path.read_text()
        terms = licenses.TERMS.search(text)
        inner = textwrap.fill(terms[0] if terms else text, 61) if name != "LGPL-3.0" else text
        commented = "int x;\n/*\n" + "".join(f" * {line}\n" for line in inner.splitlines()) + " */\nint main();"
        rows += [(len(rows), text), (len(rows) + 1, commented)]
        want |= {(len(rows) - 2, name, True), (len(rows) - 1, name, False)}
    rows.append((len(rows), "# " + textwrap.fill(licenses.MIT_GRANT, 50).replace("\n", "\n# ") + "\n\nimport os"))
    want.add((len(rows) - 1, "MIT", False))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {(r.doc_id, r.license, r.is_whole) for r in licenses.find_licenses(docs, licenses.known_licenses(spark)).collect()}
    assert want <= got
