"""Main text of web pages, found by scoring the tree of their elements."""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_TOKEN = re.compile(r"""<!--|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^>"'])*+)>|<[!?/][^>]*>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>""")
_NAMES = re.compile(r"""(?i)\b(?:class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""")
_CUT_OFF = re.compile(r"<[/!?a-zA-Z][^<]*\Z")
_PART = re.compile(r"[a-z]+|[A-Z][a-z]*")

#: Elements without content, and those whose content is no markup.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style title textarea noscript template iframe svg object select".split())
#: Elements within a line of text. All others begin and end a block.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp "
                   "small span strike strong sub sup time tt u var wbr img math mi mn mo mrow msub msup mtext".split())
#: Elements that an opening tag of the same group ends, and the elements where that stops.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
        "option": {"option"}}
SCOPE = frozenset("ul ol dl table article section div main body html".split())
#: Elements whose points go to the one around them.
PARAGRAPHS = frozenset("p h1 h2 h3 h4 h5 h6 li pre blockquote td th dt dd".split())
#: Elements that hold no main text, and words in a class, id or role that mark such parts.
ASIDE = frozenset("head nav footer aside form button menu dialog fieldset".split())
ASIDE_WORDS = frozenset("ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary "
                        "consent cookie cookies disqus footer masthead menu modal nav navbar navigation newsletter notice pagination "
                        "popup promo promoted related replies search share sharing sidebar social sponsor sponsored subscribe "
                        "toolbar widget".split())
#: Wrappers and words that an article or main element can stand in all the same.
WRAPPERS = frozenset("form dialog fieldset".split())
WRAPPER_WORDS = frozenset("banner masthead modal notice popup search sidebar social toolbar widget".split())
#: Words that say nothing about what a part holds; next to them, a word above still marks it.
PLAIN_WORDS = frozenset("area articles bar block body bottom box buttons container form group inline inner item links list outer posts "
                        "section signup slot top unit wrap wrapper".split())
#: Elements and words that name the main part, and the points that this is worth.
MAIN, MAIN_WORDS, MAIN_POINTS = frozenset(["article", "main"]), frozenset("article main".split()), 25.0


def _names(attributes: str) -> list[set[str]]:
    """The words of each class, id or role."""
    if "=" not in attributes:
        return []
    return [{part.lower() for part in _PART.findall(name)} for value in _NAMES.findall(attributes) for name in value.split()]


class Node:
    """An element: its points, the characters of its text, and those inside links."""

    __slots__ = ("tag", "parent", "main", "aside", "wrapped", "inside", "points", "chars", "linked", "chosen")

    def __init__(self, tag: str, attributes: str = "", parent: Node | None = None):
        names = _names(attributes)
        words = set().union(*names)
        self.tag, self.parent = tag, parent
        self.main = tag in MAIN or bool(words & MAIN_WORDS)
        within = bool(parent and parent.inside)
        self.inside = self.main or within
        # Inside an article, a section on related work is text, but a box of related links isn't.
        marks = set().union(*(n for n in names if n <= ASIDE_WORDS | PLAIN_WORDS)) if within else words
        marks = marks & ASIDE_WORDS if tag not in ("html", "body") and not self.main else set()
        own = bool(marks) or tag in ASIDE or (tag == "header" and not self.inside)
        # Whether only wrappers set the text aside, so that an article in them counts.
        wrapper = not own or (tag in WRAPPERS or tag not in ASIDE | {"header"}) and marks <= WRAPPER_WORDS
        self.wrapped = wrapper and (parent is None or parent.wrapped)
        self.aside = own or bool(parent and parent.aside) and not (tag in MAIN and self.wrapped)
        self.points, self.chars, self.linked, self.chosen = 0.0, 0, 0, False


#: Words that mark an advert, also within a line of text.
ADS = frozenset("ad ads advert adverts advertisement advertising promo promoted sponsored".split())


class Page:
    """The elements of a page, parents first, and its blocks of text in order.

    A block is the element it stands in, its text with character references decoded and
    white space joined, and the number of its characters inside links.
    """

    def __init__(self, page: str):
        self.nodes = [Node("")]
        self.blocks: list[tuple[Node, str, int]] = []
        self._stack, self._open = [self.nodes[0]], Counter()
        self._parts: list[str] = []
        self._links: list[str] = []
        linked, at, last = False, 0, page.rfind(">") + 1
        while True:
            token = _TOKEN.search(page, at, last)
            self._add(page[at : token.start()] if token else _CUT_OFF.sub("", page[at:]), linked)
            if not token:
                break
            at = token.end()
            if token[0] == "<!--":
                end = page.find("-->", at - 2)
                at = len(page) if end < 0 else end + 3
                continue
            closing, tag, attributes = token.group(1, 2, 3) if token[2] else token.group(4, 5, 6)
            tag = (tag or "").lower()
            if tag == "a" and not any(n & ADS for n in _names(attributes)):
                linked = not closing
            elif tag == "br":
                self._add(" ", linked)
            elif tag in RAW:
                if not closing and not attributes.endswith("/"):
                    end = re.compile(f"</{re.escape(tag)}[^>]*>", re.IGNORECASE).search(page, at, last)
                    at = end.end() if end else len(page)
            elif tag in INLINE and tag not in VOID and not closing and "=" in attributes and any(n & ADS for n in _names(attributes)):
                at = self._end_of(tag, page, at, last)
            elif tag and tag not in INLINE:
                self._end_block()
                linked = False
                if closing:
                    self._close({tag})
                elif tag not in VOID:
                    self._close({"p"}, within=1)
                    self._close(ENDS.get(tag, set()), stop=SCOPE)
                    self.nodes.append(Node(tag, attributes, self._stack[-1]))
                    self._stack.append(self.nodes[-1])
                    self._open[tag] += 1
        self._end_block()

    @staticmethod
    def _end_of(tag: str, page: str, at: int, last: int) -> int:
        """Where the inline element ``tag`` that was opened before ``at`` ends."""
        depth = 1
        for edge in re.compile(rf"<(/?){tag}\b[^>]*>", re.IGNORECASE).finditer(page, at, last):
            depth += -1 if edge[1] else 1
            if not depth:
                return edge.end()
        return at

    def _add(self, text: str, linked: bool) -> None:
        if not self._stack[-1].aside:
            self._parts.append(text)
            if linked:
                self._links.append(text)

    def _end_block(self) -> None:
        text = " ".join(html.unescape("".join(self._parts)).split())
        if text:
            self.blocks.append((self._stack[-1], text, len(" ".join(html.unescape("".join(self._links)).split()))))
        self._parts, self._links = [], []

    def _close(self, tags: set[str], stop: frozenset = frozenset(), within: int | None = None) -> None:
        """Close the nearest open element of ``tags`` and all inside it, if there is one."""
        if not any(self._open[tag] for tag in tags):
            return
        for back, node in enumerate(reversed(self._stack[1:] if within is None else self._stack[1:][-within:]), 1):
            if node.tag in tags:
                for gone in self._stack[-back:]:
                    self._open[gone.tag] -= 1
                del self._stack[-back:]
                return
            if node.tag in stop:
                return


def main_text(page: str | None) -> str:
    """The text of a page's main part, its blocks joined by one space.

    Each paragraph gives points for its length and commas to the element around it, and
    half as many to each further out; links in an element lower its points. The element
    with most points is taken, or the article it is part of, with those beside it that have
    at least a fifth as many. Menus, page headers, footers, sidebars, notices, adverts,
    forms and comments never count.
    """
    tree = Page(page or "")
    for node, text, linked in tree.blocks:
        node.chars += len(text)
        node.linked += linked
        above = node.parent if node.tag in PARAGRAPHS else node
        points = 1 + text.count(",") + min(len(text) / 100, 10)
        while above and points > 0.1:
            above.points += points
            above, points = above.parent, points / 2
    for node in reversed(tree.nodes[1:]):
        node.parent.chars += node.chars
        node.parent.linked += node.linked
    worth = lambda n: (n.points + MAIN_POINTS * (n.main and n.chars > 0)) * (1 - n.linked / max(1, n.chars))
    best = above = max(tree.nodes, key=worth)
    while above:
        best, above = (above, None) if above.main else (best, above.parent)
    least = worth(best) / 5
    for node in tree.nodes:
        beside = node.parent is best.parent and node.chars > 0 and worth(node) >= least
        node.chosen = node is best or beside or bool(node.parent and node.parent.chosen)
    return " ".join(text for node, text, _ in tree.blocks if node.chosen)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = pa.array([main_text(page) for page in batch.column("html").to_pylist()], pa.string())
        yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("url"), texts], ["id", "url", "text"])


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``text`` and its length ``n_chars`` for each row of ``pages``, with id and address.

    Pages that are null or empty, or hold no main text, give the empty text. Repeated rows
    are kept, other columns ignored. Damaged markup is read as browsers do: open elements
    end with their surroundings, and a tag cut off at the end of a page is dropped.
    """
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"))
    kinds = [rows.schema[c].dataType.simpleString() for c in ("id", "url")]
    texts = rows.mapInArrow(_extract, f"id {kinds[0]}, url {kinds[1]}, text string")
    return texts.select(F.col("id").alias(id_col), F.col("url").alias(url_col), "text", F.length("text").cast("long").alias("n_chars"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(spark.read.parquet(f"{data_dir}/pages.parquet"))
