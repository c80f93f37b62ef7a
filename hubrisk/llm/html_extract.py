"""Extract the main text of web pages with the help of a style tree per site.

The pages of one host are laid over each other: elements with the same path of
tags and classes become one node. A node whose content and layout hardly change
from page to page has low entropy and is furniture (menus, notices, footers);
one that differs on every page carries text. Nodes of low importance are cut
from each page, together with elements that are no article text by their tag or
class. A class or a form never cuts an element that wraps an article or most of
the page's text.

Repetition alone cuts nothing from an article: headings belong to what they
stand in, and inside ``article`` and ``main`` only elements with a class of their
own are nodes. What is then left of those elements is the text if it makes up at
least half of the page. All sites go by the same rules, whatever their size.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

#: Elements that never hold article text.
DROPPED = set(
    "head script style noscript template iframe object svg canvas nav header footer aside button select textarea dialog menu".split()
)
#: Words in an element's class, id or role that mark page furniture, unless it wraps the article.
FURNITURE = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|cookies?|consent|notice|popup|modal|newsletter|subscribe|nav\w*|menu"
    r"|breadcrumbs?|sidebar|footer|masthead|share|social|related|comments?|disqus|respond|login|search|pagination)(?:$|[\s_-])",
    re.IGNORECASE,
)
HEADINGS = set("h1 h2 h3 h4 h5 h6 hgroup".split())
VOID = set("area base br col embed hr img input link meta source track wbr".split())
INLINE = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
MAIN = {"article", "main"}
#: Elements that are never nodes of their own.
UNPLACED = INLINE | HEADINGS
#: A paragraph outside one of these does not end with what is inside.
HOLDS_P = MAIN | set("body div section td li blockquote".split())
NEVER_FURNITURE = MAIN | {"html", "body"}
#: How many times a character in one of these counts when elements are compared, so that a long advert does not outweigh a short article.
MAIN_WEIGHT = 4
#: Importance that a node has before any page is seen, as entropy: a few equal pages prove little.
FIRST_ENTROPY = 0.4
#: Pages of one site are spread over this many groups when they meet their site's nodes.
SPREAD = 32
#: Opening one of these closes an open paragraph.
CLOSES_P = set("address article aside blockquote div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split())


@dataclass
class Block:
    """One stretch of text between block elements."""

    path: tuple[str, ...]
    tag: str  # the element it stands in
    cut: bool
    main: bool
    doubtful: tuple[int, ...]  # elements above it that are cut unless they wrap the article
    text: list[str] = field(default_factory=list)


class _Page(HTMLParser):
    """Reads a page into blocks; missing and stray end tags are tolerated as browsers do."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, str, bool, int]] = []  # tag, label, whether the element is cut, its number if that is in doubt
        self.blocks: list[Block] = []
        self.doubts = 0
        self.wrappers: set[int] = set()  # doubtful elements that hold an article or main element
        self._start_block()

    def _start_block(self) -> None:
        path = []
        main = False
        for tag, label, _, _ in self.open:
            if tag not in UNPLACED and (not main or label != tag):
                path.append(label)
            main = main or tag in MAIN
        doubtful = tuple(number for *_, number in self.open if number)
        self.blocks.append(Block(tuple(path), self.open[-1][0] if self.open else "", any(cut for _, _, cut, _ in self.open), main, doubtful))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.blocks[-1].text.append(" ")
        if tag in VOID:
            if tag not in INLINE:
                self._start_block()
            return
        if tag in CLOSES_P:
            self._close("p", HOLDS_P)
        elif tag in ("li", "tr", "td", "th", "dt", "dd", "option"):
            self._close(tag, {"ul", "ol", "table", "dl", "select"})
        known = dict(attrs)
        marks = " ".join(known.get(name) or "" for name in ("class", "id", "role")) if known else ""
        # A header inside an article is the article's own heading.
        inside = any(name in MAIN for name, *_ in self.open)
        own = tag == "header" and inside
        hidden = "hidden" in known or known.get("aria-hidden") == "true"
        cut = (tag in DROPPED and not own) or hidden
        doubtful = tag == "form" or (marks != "" and tag not in NEVER_FURNITURE and bool(FURNITURE.search(marks)))
        if tag in MAIN and not inside and not cut and not any(above for _, _, above, _ in self.open):
            self.wrappers.update(number for *_, number in self.open if number)
        self.doubts += doubtful
        self.open.append((tag, f"{tag}.{known['class']}" if known.get("class") else tag, cut, self.doubts if doubtful else 0))
        if tag not in INLINE or cut or doubtful:
            self._start_block()

    def _close(self, tag: str, within: set[str]) -> None:
        """Close the innermost open ``tag``, unless one of ``within`` was opened after it."""
        for place in range(len(self.open) - 1, -1, -1):
            if self.open[place][0] == tag:
                closed = self.open[place:]
                # Formatting that was left open does not end with the paragraph's neighbour.
                del self.open[place:]
                if any(name not in INLINE or cut or number for name, _, cut, number in closed):
                    self._start_block()
                return
            if self.open[place][0] in within:
                return

    def handle_endtag(self, tag: str) -> None:
        self._close(tag, MAIN if tag in INLINE | {"p"} else set())

    def handle_data(self, data: str) -> None:
        self.blocks[-1].text.append(data)


def read_blocks(html: str | None) -> list[Block]:
    """The page's blocks in order, those without text left out."""
    page = _Page()
    page.feed(html or "")
    page.close()
    for block in page.blocks:
        block.text = " ".join("".join(block.text).split())
    blocks = [block for block in page.blocks if block.text]
    held: Counter[int] = Counter()
    for block in blocks:
        if not block.cut:
            size = len(block.text) * (MAIN_WEIGHT if block.main else 1)
            held.update(dict.fromkeys((0, *block.doubtful), size))  # 0 stands for the page
    wrappers = page.wrappers | {number for number, size in held.items() if 2 * size > held[0]}
    for block in blocks:
        block.cut = block.cut or not wrappers.issuperset(block.doubtful)
    return blocks


def _nodes(block: Block) -> list[str]:
    """The path of every node above a block."""
    return ["/".join(block.path[:depth]) for depth in range(1, len(block.path) + 1)]


def _branches(blocks: list[Block]) -> dict[str, str]:
    """The layout and text below each node of the page: its blocks in order, each with its tag."""
    texts: dict[str, list[str]] = {}
    for block in blocks:
        for path in () if block.cut else _nodes(block):
            texts.setdefault(path, []).append(f"{block.tag}\t{block.text}")
    return {path: "\n".join(parts) for path, parts in texts.items()}


def main_text(html: str | None, unimportant: set[str]) -> str:
    """The article's blocks without those below an unimportant node, two line feeds between them."""
    blocks = [block for block in read_blocks(html) if not block.cut and unimportant.isdisjoint(_nodes(block))]
    own = [block for block in blocks if block.main]
    if 2 * sum(len(block.text) for block in own) >= sum(len(block.text) for block in blocks):
        blocks = own
    return "\n\n".join(block.text for block in blocks)


def node_importance(pages: DataFrame, host: Column, html: str) -> DataFrame:
    """Rows ``(host, path, importance)``: the entropy of each node's content and layout over the site's pages, from 0 to 1.

    Copies of a page count once. Counts are summed before they are moved, so a
    site may hold any share of all pages.
    """

    @F.pandas_udf("array<struct<path: string, content: long>>")
    def nodes(pages_html: pd.Series) -> pd.Series:
        return pd.Series(
            [
                [
                    {"path": path, "content": xxh3_64_intdigest(text) >> 1}
                    for path, text in _branches(read_blocks(value)).items()
                ]
                for value in pages_html
            ]
        )

    rows = pages.select(host.alias("host"), F.xxhash64(html).alias("page"), F.explode(nodes(F.col(html))).alias("node")).distinct()
    contents = rows.groupBy("host", "node").agg(F.count("*").alias("n")).select("host", "node.path", "n")
    total = F.sum("n")
    entropy = F.log(total) - F.sum(F.col("n") * F.log("n")) / total
    importance = (entropy + FIRST_ENTROPY) / (F.log(total) + FIRST_ENTROPY)
    return contents.groupBy("host", "path").agg(importance.alias("importance"))


def extract_main_text(
    pages: DataFrame, url: str = "url", html: str = "html", out: str = "main_text", least: float = 0.2
) -> DataFrame:
    """Add ``out``, the main text of each page; empty if it has none or ``html`` is NULL.

    Nodes below the importance ``least`` are cut. Pages without a URL form one
    site. An input column named ``out`` is replaced; an empty table stays empty.
    """
    host = F.coalesce(F.lower(F.regexp_extract(F.col(url), r"^(?:\w+:)?//([^/?#]*)", 1)), F.lit(""))
    low = node_importance(pages, host, html).where(F.col("importance") < least)
    sites = low.groupBy("host").agg(F.collect_set("path").alias("unimportant"))
    # A site may hold any share of all pages, so its short list of nodes is repeated and its pages are dealt out.
    groups = F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1)))
    sites = sites.select("host", "unimportant", groups.alias("part")).select(F.struct("*").alias("site"))
    part = F.pmod(F.xxhash64(F.col(url), F.col(html)), F.lit(SPREAD))

    @F.pandas_udf("string")
    def text(pages_html: pd.Series, unimportant: pd.Series) -> pd.Series:
        rows = zip(pages_html, unimportant, strict=True)
        return pd.Series([main_text(value, set() if paths is None else set(paths)) for value, paths in rows], dtype=object)

    found = pages.join(sites, (host == sites["site.host"]) & (part == sites["site.part"]), "left")
    kept = [pages[f"`{name}`"] for name in pages.columns if name != out]
    return found.select(*kept, text(pages[html], sites["site.unimportant"]).alias(out))
