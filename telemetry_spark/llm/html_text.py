"""Main text of web pages by scoring the containers of a page.

Every block of text earns points for its length and its commas.  The points go
to its ancestors, less with each level, and count less the more of an
ancestor's text lies in links.  The best container is kept with those of its
siblings that read like text.  What is known not to be the article (menus,
forms, adverts, reader comments and the like) is left out before.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that a new one of the same group ends, and the elements within which that holds.
ENDED_BY = {
    "li": ({"li"}, {"ul", "ol"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "option": ({"option"}, {"select"}),
}
# Elements that never hold article text.
NOT_TEXT = frozenset(
    "aside audio button canvas datalist dialog embed footer form head iframe input menu nav noscript object script "
    "select style svg template textarea title video".split()
)
# Words in a class, id or role that mark other things than the article.
NOT_ARTICLE = frozenset(
    "ad ads adsense advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent contentinfo "
    "cookie cookies copyright disqus footer login masthead menu modal nav navbar navigation newsletter notice notices "
    "notification pager pagination popup promo promotion recommended related replies share sharing sidebar signup "
    "social sponsor sponsored subscribe toolbar widget".split()
)
# These of them also occur in the names of article parts (as in "market-share").
HINTS = frozenset("menu share sharing social".split())
# A part of an article named so, among other words, is kept if it has so much text and few links.
PROSE_CHARS = 60
# Both belong to an article when they are inside it.
PAGE_HEADER = "header"
ARTICLES = frozenset(("article", "main"))
WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# A sibling of the best container needs this share of its score.
SIBLING_SHARE = 0.2
# A wrapper named after other things is kept if this share of the page's text, without links, is its own.
MOST_TEXT = 0.8
# A short text before the best container is a lead if it has so many words and ends a sentence.
LEAD_WORDS = 6
SENTENCE_ENDS = ".!?…。！？"
# Above this share of text in links, a sibling is a list of links.
MOST_LINKS = 0.5


class Node:
    """An element; ``parts`` holds its texts and elements in page order."""

    __slots__ = ("tag", "parent", "parts", "dropped", "named", "hinted", "size", "linked", "score")

    def __init__(self, tag: str, parent: Node | None, dropped: bool):
        self.tag, self.parent, self.dropped = tag, parent, dropped
        self.named = False  # dropped only for a word in its class, id or role
        self.hinted = False  # and that word, inside an article, is one of HINTS among others
        self.parts: list[str | Node] = []
        self.size = self.linked = 0
        self.score = 0.0

    @property
    def link_density(self) -> float:
        return self.linked / self.size if self.size else 0.0


class TreeBuilder(HTMLParser):
    """Builds the tree of a page, closing what authors leave open."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = self.open = Node("html", None, False)
        self.nodes = [self.root]
        self.counts = Counter()

    def _close(self, until: Node) -> None:
        while self.open is not until:
            self.counts[self.open.tag] -= 1
            self.open = self.open.parent
        self.counts[until.tag] -= 1
        self.open = until.parent

    def _close_last(self, tags: set[str], within: set[str]) -> None:
        """Close the innermost of ``tags`` unless one of ``within`` is open inside it."""
        if not any(self.counts[t] for t in tags):
            return
        node = self.open
        while node is not self.root and node.tag not in within:
            if node.tag in tags:
                self._close(node)
                return
            node = node.parent

    def _is_dropped(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        in_article = any(self.counts[t] for t in ARTICLES)
        if tag in NOT_TEXT or tag == PAGE_HEADER and not in_article:
            return True
        if tag in ARTICLES or tag == "body":
            return False
        named = dict(attrs)
        if "hidden" in named or "display:none" in (named.get("style") or "").replace(" ", "").lower():
            return True
        return False

    def _is_named(self, attrs: list[tuple[str, str | None]]) -> bool:
        """Whether a class, id or role marks something else than the article."""
        in_article = any(self.counts[t] for t in ARTICLES)
        named = dict(attrs)
        names = " ".join(named.get(k) or "" for k in ("class", "id", "role"))
        words = {w.lower() for w in WORDS.findall(names)}
        self.hint = in_article and words & NOT_ARTICLE <= HINTS and not words <= NOT_ARTICLE
        return not words.isdisjoint(NOT_ARTICLE) or PAGE_HEADER in words and not in_article

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self._close_last({"p"}, {"table", "button", "object"})
        if tag in ENDED_BY:
            self._close_last(*ENDED_BY[tag])
        if tag == "html":
            return
        if tag in VOID:
            self.open.parts.append(Node(tag, self.open, True) if tag == "hr" else " " if tag == "br" else "")
            return
        node = Node(tag, self.open, self._is_dropped(tag, attrs))
        if not node.dropped and tag not in ARTICLES and tag != "body":
            node.dropped = node.named = self._is_named(attrs)
            node.hinted = node.named and self.hint
        self.open.parts.append(node)
        self.nodes.append(node)
        self.counts[tag] += 1
        self.open = node

    def handle_endtag(self, tag: str) -> None:
        if self.counts[tag] > 0:
            node = self.open
            while node.tag != tag:
                node = node.parent
            self._close(node)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """What begins with ``<![`` is a comment up to the next ``>``, as in browsers."""
        return self.parse_bogus_comment(i, report)

    def handle_data(self, data: str) -> None:
        self.open.parts.append(data)


def _keep_wrapped_articles(nodes: list[Node]) -> None:
    """An element that wraps the whole article, as some page-wide forms do, is kept."""
    for node in nodes:
        if node.tag in ARTICLES:
            while (node := node.parent) is not None and node.tag not in ARTICLES:
                if node.tag == "form":
                    node.dropped = False


def _text_of(node: Node, linked: bool = False) -> Iterator[tuple[str, bool]]:
    """The texts in an element that are not dropped further in, and whether each is part of a link."""
    stack = [(part, linked) for part in reversed(node.parts)]
    while stack:
        part, linked = stack.pop()
        if isinstance(part, str):
            yield part, linked
        elif not part.dropped:
            stack += [(p, linked or part.tag == "a") for p in reversed(part.parts)]


def _keep_hinted_prose(nodes: list[Node]) -> None:
    """Parts of an article whose name merely hints at other things are kept if they read like text."""
    for node in reversed(nodes):
        if node.hinted:
            sizes = [(len(text.strip()), linked) for text, linked in _text_of(node)]
            size, links = sum(n for n, _ in sizes), sum(n for n, linked in sizes if linked)
            if size >= PROSE_CHARS and links < MOST_LINKS * size / 2:
                node.dropped = node.named = False


def _keep_named_wrappers(nodes: list[Node]) -> None:
    """A wrapper that merely mentions a sidebar or the like is kept if it holds the article.

    That is the article or main element inside the fewest such wrappers, or else
    most of the page's text.  What lies in a wrapper further in does not count.
    """
    if not any(n.named for n in nodes):
        return
    gone, depth = set(), {}
    for node in nodes:
        up = node.parent
        depth[node] = (depth[up] if up else 0) + node.named
        if node.dropped and not node.named or node.tag == "a" or up in gone:
            gone.add(node)
    for node in reversed(nodes):
        inner = [p for p in node.parts if isinstance(p, str) or p in depth and p not in gone and not p.named]
        node.size = sum(len(p.strip()) if isinstance(p, str) else p.size for p in inner)
    there = [n for n in nodes if n not in gone]
    if articles := [n for n in there if n.tag in ARTICLES and n.size]:
        kept = max(articles, key=lambda n: (-depth[n], n.size))
    else:
        own = [n for n in there if n.named or n.parent is None]
        kept = max(own, key=lambda n: n.size)
        if kept.size < MOST_TEXT * sum(n.size for n in own):
            return
    while kept is not None:
        if kept.named:
            kept.dropped = False
        kept = kept.parent


def _score(nodes: list[Node]) -> None:
    """Sizes, text in links and points of all elements; children come after parents in ``nodes``."""
    for node in reversed(nodes):
        if node.dropped:
            continue
        text = [p for p in node.parts if isinstance(p, str)]
        own = sum(len(t.strip()) for t in text)
        inner = [p for p in node.parts if not isinstance(p, str) and not p.dropped]
        node.size = own + sum(p.size for p in inner)
        node.linked = node.size if node.tag == "a" else sum(p.linked for p in inner)
        inline = [p for p in inner if p.tag not in BLOCKS]
        if node.tag in BLOCKS and (own or any(p.size for p in inline)):
            length = own + sum(p.size for p in inline)
            points = (1 + sum(t.count(",") for t in text) + min(length / 100, 3)) * (1 - node.link_density)
            share, up = 1.0, node.parent
            for level in range(1, 4):
                if up is None:
                    break
                up.score += points * share
                share, up = 1 / (2 * level), up.parent


def _chosen(nodes: list[Node]) -> list[Node]:
    """The best container, or the article around it, and the siblings that belong to it."""
    best = max((n for n in nodes if not n.dropped), key=lambda n: (n.score * (1 - n.link_density), n.size))
    around = best
    while around is not None and around.tag not in ARTICLES:
        around = around.parent
    if around is not None:
        return [around]
    if best.parent is None or best.tag == "body":
        return [best]
    least = SIBLING_SHARE * best.score
    before = best.parent.parts[: best.parent.parts.index(best)]

    def is_lead(node: Node) -> bool:
        """Whole sentences before the best container, such as an article's summary."""
        text = "".join(t for t, _ in _text_of(node)).strip()
        return node in before and node.linked == 0 and len(text.split()) >= LEAD_WORDS and text[-1] in SENTENCE_ENDS

    def belongs(node: str | Node) -> bool:
        if isinstance(node, str) or node.dropped:
            return False
        good = node.tag in HEADINGS or node.tag == "p" or node.score * (1 - node.link_density) >= least or is_lead(node)
        return node is best or good and node.link_density < MOST_LINKS

    return [n for n in best.parent.parts if belongs(n)]


def _blocks(chosen: list[Node]) -> Iterator[str]:
    """The texts of blocks in page order, white space turned into single spaces."""
    words: list[str] = []
    edge = object()
    stack: list = [part for node in reversed(chosen) for part in (edge, node)]
    while stack:
        part = stack.pop()
        if part is edge:
            if text := " ".join("".join(words).split()):
                yield text
            words = []
        elif isinstance(part, str):
            words.append(part)
        elif part.tag in BLOCKS:
            stack += [edge, *([] if part.dropped else reversed(part.parts)), edge]
        elif not part.dropped:
            stack += reversed(part.parts)
    if text := " ".join("".join(words).split()):
        yield text


def main_text(html: str | None) -> str:
    """The article of one page, its blocks parted by an empty line; empty if there is none."""
    builder = TreeBuilder()
    builder.feed(html or "")
    builder.close()
    _keep_wrapped_articles(builder.nodes)
    _keep_hinted_prose(builder.nodes)
    _keep_named_wrappers(builder.nodes)
    for node in builder.nodes:  # what lies in a dropped element is dropped
        if node.parent is not None and node.parent.dropped:
            node.dropped = True
    _score(builder.nodes)
    return "\n\n".join(_blocks(_chosen(builder.nodes)))


def extract_text(df: DataFrame, html: str = "html", name: str = "text") -> DataFrame:
    """Add the main text of each page as ``name``, replacing a column of that name; null pages give an empty text."""

    @F.arrow_udf("string")
    def texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for pages in batches:
            yield pa.array([main_text(page.as_py()) for page in pages], pa.string())

    return df.withColumn(name, texts(F.col(html)))
