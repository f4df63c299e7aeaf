"""Main-text extraction from web pages.

A page is cut into flat text blocks. Each block is described by its word count
and link density, those of its neighbours, and whether its containers are
named as content or as page furniture. A decision tree trained on a small
labelled table of blocks tells main text from the rest.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterable
from typing import NamedTuple

import pyarrow as pa
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.page_samples import SAMPLE_PAGES

_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)
    |<(?P<raw>script|style|noscript|template|iframe|object|svg|math|textarea|select|title)\b.*?(?:</(?P=raw)\s*>|\Z)
    |<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attrs>(?:[^>"']|"[^"]*"|'[^']*')*+|[^>]*)>
    |<[/!?][^>]*(?:>|\Z)
    |<[a-z][^>]*\Z""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|/|$)|display\s*:\s*none|aria-hidden\s*=\s*["']?true""", re.IGNORECASE)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# Tags that run inside a line of text; every other tag starts a new block.
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that close an open element of the same name.
SELF_CLOSING = frozenset("p li dt dd tr td th option".split())
FURNITURE_TAGS = frozenset("nav aside footer form button menu dialog".split())
CONTENT_TAGS = frozenset("article main".split())
# Words in class, id or role that name page furniture, and those that name content.
FURNITURE_NAMES = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs consent cookie cookies copyright footer header login "
    "masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo related search share "
    "sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
# Last words of compound names that leave the meaning to the first: "social-links" is furniture, "social-history" is not.
CONTAINER_WORDS = frozenset(
    "area bar block box button buttons container content form group icons inner item items left link links list message "
    "panel posts right section signup slot text top unit wrap wrapper".split()
)
COMMENT_NAMES = frozenset("comment comments disqus respond reply replies".split())
CONTENT_NAMES = frozenset("article content entry main post story".split())


class Block(NamedTuple):
    text: str
    words: int
    link_density: float
    content: bool
    furniture: bool
    keep: bool


class _Element(NamedTuple):
    tag: str
    content: bool
    furniture: bool
    fixed: bool  # furniture that no article inside it can undo
    keep: bool


def _is_furniture(value: str) -> bool:
    """Whether one of the names in an attribute value means page furniture, by its last telling word."""
    for name in value.strip("\"'").split():
        words = [w.lower() for w in _WORD.findall(name)]
        while len(words) > 1 and words[-1] in CONTAINER_WORDS:
            words.pop()
        if words and words[-1] in FURNITURE_NAMES:
            return True
    return False


def _opened(tag: str, attrs: str, parent: _Element) -> _Element:
    names = {w.lower() for value in _NAMES.findall(attrs) for w in _WORD.findall(value)} if attrs else set()
    fixed = parent.fixed or tag in FURNITURE_TAGS or bool(names & COMMENT_NAMES)
    fixed = fixed or bool(attrs and _HIDDEN.search(attrs))
    named = bool(attrs) and any(map(_is_furniture, _NAMES.findall(attrs)))
    if tag in CONTENT_TAGS:
        furniture = fixed
    else:
        furniture = fixed or parent.furniture or named or (tag == "header" and not parent.content)
    content = not furniture and (parent.content or tag in CONTENT_TAGS or bool(names & CONTENT_NAMES))
    return _Element(tag, content, furniture, fixed, parent.keep or "data-keep" in attrs)


def blocks(page: str) -> list[Block]:
    """The flat text blocks of a page, in page order.

    Scripts, styles, comments and markup are gone, character references are
    decoded and white space is one space. Broken pages are read as far as
    they go: open elements end with the page, a cut-off tag is dropped.
    """
    found: list[Block] = []
    stack = [_Element("", False, False, False, False)]
    parts: list[str] = []
    linked: list[str] = []
    in_link = False

    def flush() -> None:
        words = html.unescape("".join(parts)).split()
        if words:
            n_linked = len(html.unescape("".join(linked)).split())
            top = stack[-1]
            density = min(1.0, n_linked / len(words))
            found.append(Block(" ".join(words), len(words), density, top.content, top.furniture, top.keep))
        parts.clear()
        linked.clear()

    def add(text: str) -> None:
        parts.append(text)
        if in_link:
            linked.append(text)

    at = 0
    for token in _TOKEN.finditer(page):
        if token.start() > at:
            add(page[at : token.start()])
        at = token.end()
        tag = (token["tag"] or "").lower()
        if not tag:
            continue
        if tag == "br":
            add(" ")
        elif tag in INLINE_TAGS:
            if tag == "a":
                in_link = not token["end"]
                linked.append(" ")
        else:
            flush()
            in_link = False
            if token["end"]:
                depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == tag), 0)
                if depth:
                    del stack[depth:]
            elif tag not in VOID_TAGS and not token["attrs"].endswith("/"):
                if tag in SELF_CLOSING and stack[-1].tag == tag:
                    stack.pop()
                stack.append(_opened(tag, token["attrs"], stack[-1]))
    if at < len(page):
        add(page[at:])
    flush()
    return found


def features(found: list[Block]) -> list[tuple[float, ...]]:
    """One row per block: words and link density of it, its predecessor and its successor; named containers."""
    edge = Block("", 0, 0.0, False, False, False)
    around = [edge, *found, edge]
    return [
        (
            float(b.words),
            b.link_density,
            float(before.words),
            before.link_density,
            float(after.words),
            after.link_density,
            float(b.content),
            float(b.furniture),
        )
        for before, b, after in zip(around, around[1:], around[2:])
    ]


# A leaf is its class; a branch is (feature, threshold, tree if at most, tree if above).
Tree = float | tuple


def train_tree(spark: SparkSession, pages: Iterable[str] = SAMPLE_PAGES, max_depth: int = 6) -> Tree:
    """Fit the block classifier on marked pages and return it as nested tuples."""
    rows = []
    for page in pages:
        found = blocks(page)
        rows += [(float(b.keep), Vectors.dense(x)) for b, x in zip(found, features(found))]
    table = spark.createDataFrame(rows, ["label", "features"]).coalesce(1)
    model = DecisionTreeClassifier(maxDepth=max_depth, seed=7).fit(table)

    def branch(node) -> Tree:
        if node.subtreeDepth() == 0:
            return node.prediction()
        split = node.split()
        return (split.featureIndex(), split.threshold(), branch(node.leftChild()), branch(node.rightChild()))

    return branch(model._java_obj.rootNode())


def is_main(tree: Tree, row: tuple[float, ...]) -> bool:
    while isinstance(tree, tuple):
        feature, threshold, below, above = tree
        tree = below if row[feature] <= threshold else above
    return tree > 0.5


def page_text(page: str | None, tree: Tree) -> str:
    if not page:
        return ""
    found = blocks(page)
    return " ".join(b.text for b, row in zip(found, features(found)) if is_main(tree, row))


def main_text(page: Column, tree: Tree) -> Column:
    """The main text of each whole page, blocks joined by one space; empty for null, blank or text-free pages."""

    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array((page_text(p.as_py(), tree) for p in pages), pa.string(), size=len(pages))

    return extract(page)


def with_main_text(df: DataFrame, html_column: str = "html", text: str = "text") -> DataFrame:
    """``df`` with the main text of its pages in column ``text`` (replaced if it exists)."""
    return df.withColumn(text, main_text(F.col(html_column), train_tree(df.sparkSession)))
