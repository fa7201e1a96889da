"""Find known licences by the digests of their whole texts.

Texts are brought into one canonical form first: case, punctuation, line
breaks, copyright lines and equivalent spellings do not matter.  What then has
the digest of a known text is that licence.  Whole documents are looked up, and
so is each line, since a licence notice is mostly a line of its own.  Longer
texts are also found inside documents, however their lines are broken: where the
opening words of a known text stand, as much text as it has is looked up.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetry_spark.operators.joins import bounded_broadcast

# Spellings that licence texts use for the same thing, after lower-casing and without punctuation.
SPELLINGS = {
    "©": " copyright ",
    "licence": "license",
    "sub license": "sublicense",
    "non commercial": "noncommercial",
    "whilst": "while",
    "favour": "favor",
    "https": "http",
}
# Lines of a licence may also begin with the word copyright, depending on where they are broken.
COPYRIGHT_LINE = (
    "^(copyright(?! ("
    "also|and|are|as|by|disclaimer|doctrines|for|holder|holders|if|interest|interests|is|law|"
    "laws|license|like|line|notice|notices|on|owner|owners|ownership|patent|permission|rights|"
    "statement|those|to|treaty"
    ")( |$)) |c [0-9]{4}( |$)|all rights reserved( |$))"
)
# Full licences and standard headers, in files named by licence; what follows an underscore tells variants apart.
TEXTS = Path(__file__).with_name("license_texts")
# The numbered part of a licence, which is often copied without what stands around it.
TERMS = re.compile(r"^\s*TERMS AND CONDITIONS.*?END OF TERMS AND CONDITIONS", re.MULTILINE | re.DOTALL)
# Known texts longer than this are found inside documents by their first so many characters.
OPENING = 80

PERMISSION = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted{}."""
ISC_WARRANTY = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL,
DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS,
WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE."""
MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

# Known texts: full licences and the notices that stand for them.
KNOWN = (
    ("MIT", MIT_GRANT),
    ("MIT", "MIT License\n" + MIT_GRANT),
    ("MIT", "The MIT License (MIT)\n" + MIT_GRANT),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "SPDX-License-Identifier: MIT"),
    ("ISC", PERMISSION.format(", provided that the above copyright notice and this permission notice appear in all copies") + "\n" + ISC_WARRANTY),
    ("0BSD", PERMISSION.format("") + "\n" + ISC_WARRANTY),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "Licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "SPDX-License-Identifier: GPL-3.0-only"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "SPDX-License-Identifier: CC-BY-NC-4.0"),
)


def canonical_lines(text: Column) -> Column:
    """The canonical lines of a text, without those that only state a copyright."""
    plain = F.lower(text)
    plain = F.replace(plain, F.lit("©"), F.lit(SPELLINGS["©"]))
    plain = F.regexp_replace(plain, r"[^\p{L}\p{N}\n]+", " ")
    for other, spelling in SPELLINGS.items():
        plain = F.replace(plain, F.lit(other), F.lit(spelling))
    lines = F.transform(F.split(plain, "\n"), lambda line: F.trim(line))
    return F.filter(lines, lambda line: (line != "") & ~line.rlike(COPYRIGHT_LINE))


def stored_texts() -> Iterator[tuple[str, str]]:
    """Licences with their full texts and headers, and the forms in which these are copied."""
    for path in sorted(TEXTS.glob("*.txt")):
        name, text = path.stem.partition("_")[0], path.read_text(encoding="utf-8")
        yield name, text
        if terms := TERMS.search(text):
            yield name, terms[0]
            yield name, text[: terms.end()]
        if name.startswith("BSD"):
            yield name, re.sub(r"^\s*[0-9]\. ", "* ", text, flags=re.MULTILINE)


def known_licenses(spark: SparkSession, texts: tuple[tuple[str, str], ...] | None = None) -> DataFrame:
    """``license``, ``digest``, ``opening`` and ``n_chars`` of each known text."""
    known = spark.createDataFrame([*KNOWN, *stored_texts()] if texts is None else texts, "license string, text string")
    whole = known.select("license", F.concat_ws(" ", canonical_lines(F.col("text"))).alias("whole"))
    return whole.select(
        "license", F.sha2("whole", 256).alias("digest"), F.left("whole", F.lit(OPENING)).alias("opening"), F.length("whole").alias("n_chars")
    ).distinct()


def _inside(whole: Column, opening: str, sizes: list[int]) -> Column:
    """The parts of a text that begin with ``opening`` at the start of a word and have one of some sizes."""
    pieces = F.split(F.concat(F.lit(" "), whole), re.escape(" " + opening))
    after = F.transform(
        F.sequence(F.lit(2), F.size(pieces)),
        lambda k: F.concat(F.lit(opening), F.array_join(F.slice(pieces, k, F.size(pieces)), " " + opening)),
    )
    parts = F.flatten(F.transform(after, lambda rest: F.array(*(F.left(rest, F.lit(n)) for n in sizes))))
    return F.when(F.contains(whole, F.lit(opening)) & (F.size(pieces) > 1), parts).otherwise(F.array().cast("array<string>"))


def find_licenses(df: DataFrame, known: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each document and licence found in it, with ``key``, ``license``, ``is_whole`` and ``n_lines``.

    ``known`` is a table as ``known_licenses`` makes it.  ``is_whole`` tells that
    the document is nothing but the licence, and ``n_lines`` counts the lines
    that are known texts; a longer text among others has neither.  Null and empty documents, and those without a known
    text, have no row.  Rows that repeat a key count together.
    """
    lines = df.select(F.col(key).alias("key"), canonical_lines(F.col(text)).alias("lines")).filter(F.size("lines") > 0)
    lines = lines.withColumn("whole", F.concat_ws(" ", "lines"))
    openings = known.filter(F.col("n_chars") > OPENING).groupBy("opening").agg(F.collect_set("n_chars").alias("sizes")).collect()
    part = lambda text, is_whole, is_line: F.struct(text.alias("part"), F.lit(is_whole).alias("is_whole"), F.lit(is_line).alias("is_line"))
    each = F.transform("lines", lambda line: part(line, False, True))
    inside = [F.transform(_inside(F.col("whole"), r["opening"], r["sizes"]), lambda text: part(text, False, False)) for r in openings]
    parts = lines.select("key", F.inline(F.concat(F.array(part(F.col("whole"), True, False)), each, *inside)))
    digests = parts.select("key", "is_whole", "is_line", F.sha2("part", 256).alias("digest"))
    names = known.select("license", "digest").distinct()
    small = bounded_broadcast(names)
    found = digests.join(names if small is None else small, "digest")
    return found.groupBy(F.col("key").alias(key), "license").agg(
        F.max("is_whole").alias("is_whole"), F.count_if("is_line").alias("n_lines")
    )
