"""Judge pages by their URL: host rules first, then a weighted vocabulary.

One Aho-Corasick automaton finds all terms of the vocabulary in a single pass
over the URL.  A hit counts only if no letter or digit touches it, so that
``essex`` does not hold ``sex``.  One strict term rejects a URL, and so do
``SOFT_LIMIT`` different soft terms, each of which is harmless alone.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STRICT_TERMS = (
    "bestiality", "camgirl", "camgirls", "cialis", "escorts", "hentai", "malware", "milf", "phishing", "porn",
    "porno", "pornography", "spam", "spammer", "viagra", "warez", "xxx",
)
SOFT_TERMS = (
    "ads", "adult", "bet", "bets", "betting", "bonus", "casino", "cheap", "crack", "dating", "discount", "erotic",
    "farm", "free", "gambling", "hot", "jackpot", "keygen", "loan", "loans", "lottery", "nude", "payday", "pharmacy",
    "pills", "poker", "replica", "serial", "sex", "sexy", "slots", "torrent", "track", "tracker", "webcam", "win", "x",
)
# So many different soft terms reject a URL.
SOFT_LIMIT = 2

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
RESULT = pa.struct([(name, pa.string()) for name in ("host", "path", "rule", "verdict")])


class Rule(NamedTuple):
    """Allow or block a host with all its subdomains, for paths that start with ``path``."""

    host: str
    path: str
    verdict: str


def split_url(url: str | None) -> tuple[str, str]:
    """Host (A-Z lower-cased) and path; both empty for a null URL or one without ``://``."""
    scheme, found, rest = (url or "").partition("://")
    if not found:
        return "", ""
    rest = rest.partition("#")[0].partition("?")[0]
    host, slash, path = rest.partition("/")
    return host.translate(LOWER), slash + path


class UrlJudge:
    """Decides single URLs; built once for each task."""

    def __init__(self, rules: Iterable[Rule], strict: Iterable[str], soft: Iterable[str], soft_limit: int):
        self.rules: dict[str, list[Rule]] = {}
        for rule in rules:
            self.rules.setdefault(rule.host, []).append(rule)
        self.labels = max((host.count(".") + 1 for host in self.rules), default=0)
        self.soft_limit = soft_limit
        self.terms = ahocorasick.Automaton()
        for terms, is_strict in ((soft, False), (strict, True)):
            for term in terms:
                self.terms.add_word(term, (term, is_strict))
        self.terms.make_automaton()

    def rule(self, host: str, path: str) -> Rule | None:
        """The longest rule that fits."""
        labels = host.rsplit(".", self.labels)[-self.labels :] if self.labels else []
        ends = (".".join(labels[i:]) for i in range(len(labels)))
        fitting = [r for end in ends for r in self.rules.get(end, ()) if path.startswith(r.path)]
        return max(fitting, key=lambda r: len(r.host + r.path), default=None)

    def is_rejected(self, url: str) -> bool:
        """Whether the vocabulary speaks against the URL."""
        text, soft = url.lower(), set()
        if not len(self.terms):
            return False
        for last, (term, is_strict) in self.terms.iter(text):
            first = last - len(term) + 1
            if text[first - 1 : first].isalnum() or text[last + 1 : last + 2].isalnum():
                continue
            if is_strict:
                return True
            soft.add(term)
        return len(soft) >= self.soft_limit

    def judge(self, url: str | None) -> dict[str, str | None]:
        host, path = split_url(url)
        if rule := self.rule(host, path):
            return {"host": host, "path": path, "rule": rule.host + rule.path, "verdict": rule.verdict}
        verdict = "block" if self.is_rejected(url or "") else "allow"
        return {"host": host, "path": path, "rule": None, "verdict": verdict}


def judge_urls(
    df: DataFrame,
    url: str = "url",
    rules: Iterable[Rule] = (),
    strict: Iterable[str] = STRICT_TERMS,
    soft: Iterable[str] = SOFT_TERMS,
    soft_limit: int = SOFT_LIMIT,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` (null if none fits) and ``verdict`` (allow or block) to each row.

    The longest fitting rule decides; without one, the vocabulary does.  A
    null or empty URL has an empty host and path and is allowed.  Columns named
    like the outputs are replaced.
    """
    rules, strict, soft = list(rules), list(strict), list(soft)

    @F.arrow_udf("struct<host: string, path: string, rule: string, verdict: string>")
    def judged(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        judge = UrlJudge(rules, strict, soft, soft_limit)
        for urls in batches:
            yield pa.array([judge.judge(u) for u in urls.to_pylist()], RESULT)

    names = RESULT.names
    kept = [F.col(f"`{c}`") for c in df.columns if c.lower() not in names]
    return df.select(*kept, judged(F.col(url)).alias("_judged")).select(*kept, *(f"_judged.{n}" for n in names))
