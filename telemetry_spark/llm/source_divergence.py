"""How far the word use of each source lies from that of the other sources of its language.

A source is a group of documents with one language and one source name.  It
prices each term by its smoothed share of the source's words, and two sources
differ by ``(p - q)**2 / (p + q)`` summed over all terms that the language keeps.

Most sources lack most terms.  So each source keeps a sorted array of (term id,
count), and a pair is compared by looking up the shorter array in the longer one:
terms that both have, that one has and that neither has are priced apart.  Arrays
are cut into blocks of terms and sources are dealt into tiles, so that a task holds
the arrays of two tiles in one block, however many words or sources there are.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from telemetry_spark.sources.files import run_folder

# Terms in fewer documents of a language are left out.
MIN_DOCUMENTS = 10
# Terms to report for each source.
TOP_TERMS = 10
# Prices are parts of this number; each count is raised by the prior first.
SCALE = 10**9
PRIOR = 2
# Kept terms of a language in one block, and sources in one tile, on average.
BLOCK_TERMS = 4096
TILE_SOURCES = 8
# Bytes of a text that are cut into terms at once, and distinct terms counted before they are passed on.
BLOCK_BYTES = 1_000_000
MAX_COUNTED = 300_000

# Bytes that part terms become blanks and A-Z become a-z; letters outside ASCII stay as they are.
_TERM_BYTES = bytes(b | 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def _terms(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a text, block by block."""
    start = 0
    while start < len(text):
        stop = start + BLOCK_BYTES
        while stop < len(text) and _TERM_BYTES[text[stop]] != 32:
            stop += 1
        yield text[start:stop].translate(_TERM_BYTES).split()
        start = stop


def term_counts(df: DataFrame, lang: str = "lang", source: str = "source", text: str = "text") -> DataFrame:
    """``lang``, ``source``, ``term``, its ``n`` occurrences and the ``docs`` that hold it.

    Terms are runs of letters, where every character outside ASCII counts as a
    letter; only A-Z are lower-cased.  Nulls count as empty.  Each source also has a
    row with an empty term, so that one without any term is known.
    """
    schema = pa.schema([("lang", "string"), ("source", "string"), ("term", "string"), ("n", "int64"), ("docs", "int64")])

    def rows(counted: dict) -> Iterator[pa.RecordBatch]:
        for (lang_, source_), (n, docs) in counted.items():
            terms = [b"", *n]
            columns = [[lang_] * len(terms), [source_] * len(terms), pa.array(terms, "binary").cast("string")]
            yield pa.record_batch([*columns, [0, *n.values()], [0, *(docs[t] for t in n)]], schema=schema)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counted, held = {}, 0
        for batch in batches:
            for lang_, source_, text_ in zip(*(column for column in batch.columns)):
                n, docs = counted.setdefault((lang_.as_py(), source_.as_py()), (Counter(), Counter()))
                held -= len(n)
                found = set()
                for terms in _terms(text_.as_py()):
                    n.update(terms)
                    found.update(terms)
                docs.update(found)
                held += len(n)
                if held > MAX_COUNTED:
                    yield from rows(counted)
                    counted, held = {}, 0
        yield from rows(counted)

    filled = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in (lang, source, text)]
    texts = df.select(*filled).withColumn(text, F.col(text).cast("binary"))
    counted = texts.mapInArrow(count, "lang string, source string, term string, n bigint, docs bigint")
    return counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def price(n: Column, total: Column, kept: Column) -> Column:
    """The price of a term that occurs ``n`` times among ``total`` words of ``kept`` different terms."""
    share = F.call_function("div", (n + PRIOR).cast("decimal(20, 0)") * F.lit(SCALE), total + PRIOR * kept)
    return F.lit(1) + share


def _prices(n: np.ndarray, whole: int) -> np.ndarray:
    """``price`` for whole arrays, by long division: no step leaves 64 bits."""
    rest, out = n + PRIOR, np.zeros(len(n), np.int64)
    for _ in range(3):
        rest = rest * 1000
        out = out * 1000 + rest // whole
        rest = rest % whole
    return out + 1


def _gap(p, q):
    return (p - q) * (p - q) // (p + q)


def pair_gap(a: tuple[np.ndarray, np.ndarray, int], b: tuple[np.ndarray, np.ndarray, int], terms: int) -> int:
    """The summed gap of two sources over a block of ``terms`` terms.

    Each source is given by its sorted term ids, their prices and the price of a term it lacks.
    """
    (few, few_prices, few_none), (many, many_prices, many_none) = sorted((a, b), key=lambda s: len(s[0]))
    at = np.searchsorted(many, few)
    both = np.zeros(len(few), bool)
    both[at < len(many)] = many[at[at < len(many)]] == few[at < len(many)]
    shared = many_prices[at[both]]
    neither = terms - len(few) - len(many) + int(both.sum())
    return int(
        _gap(few_prices[both], shared).sum()
        + _gap(few_prices[~both], many_none).sum()
        + _gap(many_prices, few_none).sum()
        - _gap(shared, few_none).sum()
        + neither * _gap(few_none, many_none)
    )


def _compare_tiles(left: pa.Table, right: pa.Table) -> pa.Table:
    """The gap of every source of one tile to every source of another, or to those after it in its own."""

    def sources(tile: pa.Table) -> list:
        found = []
        for row in range(len(tile)):
            r = {name: tile[name][row] for name in ("source", "ids", "counts", "whole", "terms")}
            whole = r["whole"].as_py()
            ids, n = (r[c].values.to_numpy() if len(r[c]) else np.zeros(0, np.int64) for c in ("ids", "counts"))
            prices = _prices(np.append(n, 0).astype(np.int64), whole)
            found.append((r["source"].as_py(), (ids, prices[:-1], int(prices[-1])), r["terms"].as_py()))
        return found

    out = []
    if len(left) and len(right):
        same = left["tile"][0].as_py() == right["tile"][0].as_py()
        others = sources(right)
        for a, mine, terms in sources(left):
            out += [(a, b, pair_gap(mine, its, terms)) for b, its, _ in others if not same or a < b]
        lang = left["lang"][0].as_py()
    else:
        lang = None
    a, b, gaps = zip(*out) if out else ((), (), ())
    return pa.table({"lang": pa.array([lang] * len(a), "string"), "a": pa.array(a, "string"), "b": pa.array(b, "string"), "gap": pa.array(gaps, "int64")})


def _ranked(rows: DataFrame, part: str, top: int | None = None) -> DataFrame:
    """The ``item``s of each source with their rank, the largest ``value`` first and equal ones by name."""
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = rows.withColumn("rank", F.row_number().over(order))
    if top is not None:
        ranked = ranked.filter(F.col("rank") <= top)
    return ranked.select("lang", "source", F.lit(part).alias("part"), "item", "value", "rank")


def audit_sources(
    df: DataFrame,
    lang: str = "lang",
    source: str = "source",
    text: str = "text",
    min_documents: int = MIN_DOCUMENTS,
    top_terms: int = TOP_TERMS,
) -> DataFrame:
    """``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``: what sets each source apart.

    Part ``pair`` lists every other source of the language by its gap; part ``term``
    lists up to ``top_terms`` terms that the source uses more than its language does.
    A term counts if it is in ``min_documents`` documents of the language or more.
    Null languages, sources and texts count as empty.  A source without kept terms is
    compared like any other; in a language without kept terms all gaps are zero.  Repeated
    documents count each time, other columns are ignored and an empty table gives no rows.
    """
    spark, folder = df.sparkSession, run_folder(df.sparkSession, "source_divergence")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{folder}/{name}")

    counts = stored(term_counts(df, lang, source, text), "counts")
    kept = counts.filter("term != ''").groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("docs"))
    kept = kept.filter(F.col("docs") >= min_documents).drop("docs")
    sources = counts.select("lang", "source").distinct()
    sizes = kept.groupBy("lang").agg(F.count("*").alias("kept"), F.sum("lang_n").alias("lang_total"))
    langs = sources.groupBy("lang").agg(F.count("*").alias("sources")).join(sizes, "lang", "left").fillna(0)
    blocks, tiles = (F.greatest(F.lit(1), F.ceil(F.col(c) / n)) for c, n in (("kept", BLOCK_TERMS), ("sources", TILE_SOURCES)))
    langs = stored(langs.withColumns({"blocks": blocks, "tiles": tiles}), "langs")

    in_block = Window.partitionBy("lang", "block").orderBy("term")
    numbered = kept.join(langs, "lang").withColumn("block", F.pmod(F.xxhash64("term"), "blocks"))
    numbered = numbered.withColumn("id", F.row_number().over(in_block).cast("bigint"))
    uses = stored(counts.drop("docs").join(numbered, ["lang", "term"]), "uses")
    totals = stored(
        sources.join(uses.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left").fillna(0), "totals"
    )

    p = price(F.col("n"), F.col("total"), F.col("kept"))
    q = price(F.col("lang_n"), F.col("lang_total"), F.col("kept"))
    priced = uses.join(totals, ["lang", "source"]).withColumns({"p": p, "q": q}).filter("p > q")
    terms = priced.select("lang", "source", F.col("term").alias("item"), F.expr("(p - q) * (p - q) div (p + q)").alias("value"))

    arrays = uses.groupBy("lang", "source", "block").agg(F.sort_array(F.collect_list(F.struct("id", "n"))).alias("found"))
    # Every source has a row in every block of its language, be it an empty one.
    in_blocks = numbered.groupBy("lang", "block").agg(F.count("*").alias("terms"))
    each_block = langs.select("lang", "kept", "tiles", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    each_block = each_block.join(in_blocks, ["lang", "block"], "left").fillna(0, ["terms"])
    held = totals.join(each_block, "lang").join(arrays, ["lang", "source", "block"], "left").select(
        "lang",
        "source",
        "block",
        "terms",
        "tiles",
        F.pmod(F.xxhash64("source"), "tiles").alias("tile"),
        F.greatest(F.lit(1), F.col("total") + PRIOR * F.col("kept")).alias("whole"),
        F.coalesce("found.id", F.array().cast("array<bigint>")).alias("ids"),
        F.coalesce("found.n", F.array().cast("array<bigint>")).alias("counts"),
    )
    held = stored(held, "arrays")
    left = held.withColumns({"a": F.col("tile"), "b": F.explode(F.sequence("tile", F.col("tiles") - 1))})
    right = held.withColumns({"b": F.col("tile"), "a": F.explode(F.sequence(F.lit(0).cast("bigint"), "tile"))})
    task = ["lang", "block", "a", "b"]
    gaps = left.groupBy(*task).cogroup(right.groupBy(*task)).applyInArrow(_compare_tiles, "lang string, a string, b string, gap bigint")
    both_ways = F.explode(F.array(*(F.struct(F.col(x).alias("source"), F.col(y).alias("item")) for x, y in ("ab", "ba"))))
    pairs = gaps.groupBy("lang", "a", "b").agg(F.sum("gap").alias("value")).select("lang", both_ways.alias("pair"), "value")
    pairs = pairs.select("lang", "pair.source", "pair.item", "value")
    return _ranked(pairs, "pair").union(_ranked(terms, "term", top_terms))
