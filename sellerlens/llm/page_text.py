"""Main text of web pages, without what a site's template repeats.

Elements that are never article text (menus, footers, forms, scripts and the like) go by
their name or by a whole class, id or role, unless they hold the article. A site's own
boilerplate has no fixed names, but it recurs: every element's subtree is hashed, Spark
counts each hash per host over different articles, and subtrees that recur in enough of
them are deleted from all pages of that host. Copies of one article share its headline and
count once, and paragraphs of a marked article never count, so shared passages stay.

Menus and adverts change their words from page to page, so subtrees also have a shape: the
hash of their elements and classes without the text. Shapes count only where they can't be
the story: outside a marked article, or for subtrees that are mostly links.
"""

from __future__ import annotations

import re
from collections import defaultdict
from functools import lru_cache
from html import unescape
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sellerlens.llm.staging import staged
from sellerlens.session import ship_package

#: A subtree is boilerplate in so many different articles of a host, however large the host is.
MIN_ARTICLES = 8

_RAW = "script|style|noscript|template|textarea|svg|iframe|title"
#: A tag that nothing closes takes the rest of the page, so every position is read once.
_TAGS = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({_RAW})\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^>\"'])*+|[^>]*)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)", re.S | re.I)
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup "
                    "time tt u var".split())
_DROPPED = frozenset("head nav footer aside form button select dialog menu object audio video canvas".split())
_PROSE = frozenset("p h1 h2 h3 h4 h5 h6 pre blockquote table tbody thead tr td th figure figcaption ul ol li dl dt dd".split()) | _INLINE
_BLOCK_PROSE = _PROSE - _INLINE
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_BOILERPLATE = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo banner sidebar side complementary nav navbar navigation "
    "menu breadcrumb breadcrumbs footer contentinfo masthead cookie cookies consent notice notices popup modal newsletter subscribe signup "
    "comment comments commentlist disqus reply replies share sharing social related recommended pagination pager search login".split())
#: Parts of compound names ("comments-area", "site-footer") that mark boilerplate too.
_PARTS = frozenset("comment comments footer cookie cookies".split())
_CLOSES = {"li": ("li", "ul ol"), "dt": ("dt dd", "dl"), "dd": ("dt dd", "dl"), "tr": ("tr", "table"), "td": ("td th", "tr table"),
           "th": ("td th", "tr table"), "option": ("option", "select")}


@lru_cache(maxsize=10_000)
def _traits(name: str, names: str) -> tuple[bool, bool, str]:
    """Whether an element of these classes, ids and roles is boilerplate, whether it marks the
    article, and its part of a shape."""
    words = set(names.split())
    parts = [re.split("[-_]+", w) for w in words]
    remark = name == "article" and any(x[0] == "comment" for x in parts)
    named = not words.isdisjoint(_BOILERPLATE) or any(x[0] not in ("has", "no", "with") and not _PARTS.isdisjoint(x) for x in parts)
    dropped = remark or name in _DROPPED or (named and name not in ("html", "body", "main", "article"))
    return dropped, name in ("article", "main") and not remark, " ".join([name, *sorted(re.sub("[0-9]+", "", w) for w in words)])


class _Element:
    """An open element: ``first`` is the number of blocks before it."""

    __slots__ = ("name", "dropped", "article", "parts", "shape", "first")

    def __init__(self, name: str, dropped: bool, article: bool, shape: str, first: int):
        self.name, self.dropped, self.article, self.first = name, dropped, article, first
        self.parts, self.shape = [name], [shape]


class Page:
    """Text blocks of one page and the subtrees that hold them, in time linear in the page.

    ``blocks``: the texts. ``subtrees``: (hash, first block, end block) of contents and shapes,
    without those that hold the article or belong to its prose. With ``by_name`` false, only
    templates delete anything.
    """

    def __init__(self, html: str, by_name: bool = True):
        import xxhash

        self._hash = xxhash.xxh64_intdigest
        self.blocks, self.subtrees, self.headline, self._title = [], [], "", ""
        self._heading, self._marked = None, False  # block of the headline, and whether an article element holds it
        self._text, self._linked = [], 0
        self._links, self._menus = [], []  # characters of links per block, ranges of bare links
        self._open, self._where, self._prose = [_Element("", False, False, "", 0)], defaultdict(list), 0
        self._named, self._shapes, at = [], [], 0
        for m in _TAGS.finditer(html):
            self._add(html[at:m.start()])
            at = m.end()
            if m[1] and m[1].lower() == "title":
                self._title = self._title or m[0]
            name = (m[3] or "").lower()
            if not name:
                continue
            if m[2]:
                self._end(name)
            else:
                self._start(name, m[4] or "")
        self._add(html[at:])
        self._block()
        while len(self._open) > 1:
            self._pop()
        self._lengths = list(accumulate(map(len, self.blocks), initial=0))
        self._links = list(accumulate(self._links, initial=0))
        self._dropped = self._menus + [x for x in self._named if not self._holds_article(*x)] if by_name else []
        self.subtrees = [x for x in self.subtrees if not self._holds_article(*x[1:])] + [x for x in self._shapes if self._beside_article(*x[1:])]

    def article(self) -> str:
        """What copies of one article share: its headline, else the title and the longest block."""
        return self.headline or self._title + max(self.blocks, key=len, default="")

    def _share(self, sums: list[int], first: int, end: int) -> int:
        return sums[end] - sums[first]

    def _holds_article(self, first: int, end: int) -> bool:
        """Whether the blocks are the headline with text below it, or without one most of the page."""
        if self._heading is not None:
            return first <= self._heading < end - 1
        return 2 * self._share(self._lengths, first, end) > self._lengths[-1]

    def _beside_article(self, first: int, end: int) -> bool:
        """Whether the blocks, which lie in no article element, can't be the story whatever they say."""
        length = self._share(self._lengths, first, end)
        if self._holds_article(first, end) or self._heading is not None and first <= self._heading < end:
            return False
        return 2 * self._share(self._links, first, end) > length or self._marked and 2 * length <= self._lengths[-1]

    def _add(self, raw: str) -> None:
        if raw:
            text = unescape(raw)
            self._text.append(text)
            if self._where["a"]:
                self._linked += len(text.strip())

    def _block(self) -> None:
        text = " ".join("".join(self._text).split())
        if text:
            if 2 * self._linked > len(text) and not self._prose:  # bare links outside prose are a menu
                self._menus.append((len(self.blocks), len(self.blocks) + 1))
            self.blocks.append(text)
            self._links.append(self._linked)
            self._open[-1].parts.append(text)
            if not self.headline and self._where["h1"]:
                self.headline, self._heading, self._marked = text, len(self.blocks) - 1, self._open[-1].article
        self._text, self._linked = [], 0

    def _start(self, name: str, attributes: str) -> None:
        if name == "br":
            self._text.append("\n")
        if name in _VOID:
            if name == "hr":
                self._block()
            return
        if name not in _INLINE:
            self._block()
            self._close_implied(name)
        names = " ".join(m[1] or m[2] or m[3] or "" for m in _NAMES.finditer(attributes)) if attributes else ""
        dropped, marks, shape = _traits(name, names.lower())
        article = self._open[-1].article or marks
        dropped = dropped or (name == "header" and not article)
        self._where[name].append(len(self._open))
        self._prose += article or name in _BLOCK_PROSE
        self._open.append(_Element(name, dropped, article, shape, len(self.blocks)))

    def _innermost(self, names: str) -> int:
        return max((self._where[n][-1] for n in names.split() if self._where[n]), default=0)

    def _close_implied(self, name: str) -> None:
        closed, within = _CLOSES.get(name, ("p", "body article section div td li blockquote"))
        at = self._innermost(closed)
        if at and at > self._innermost(within):
            while len(self._open) > at:
                self._pop()

    def _end(self, name: str) -> None:
        if name not in _INLINE:
            self._block()
        if self._where[name]:
            at = self._where[name][-1]
            while len(self._open) > at:
                self._pop()

    def _pop(self) -> None:
        x, end = self._open.pop(), len(self.blocks)
        self._where[x.name].pop()
        self._prose -= x.article or x.name in _BLOCK_PROSE
        digest = self._hash("\x00".join(x.parts))
        self._open[-1].parts.append(str(digest))
        if x.dropped and end > x.first:
            self._named.append((x.first, end))
        listed = end > x.first and x.name not in ("html", "body", "main", "article")
        if listed and not (x.article and x.name in _PROSE):
            self.subtrees.append((digest - (digest >> 63 << 64), x.first, end))
        if not x.article:
            shape = self._hash("\x01".join(x.shape))
            self._open[-1].shape.append(str(shape))
            if listed:
                self._shapes.append((shape - (shape >> 63 << 64), x.first, end))

    def text(self, template: set[int]) -> str:
        """The blocks that neither their element's name nor ``template`` drops."""
        steps = [0] * (len(self.blocks) + 1)
        for first, end in self._dropped + [x[1:] for x in self.subtrees if x[0] in template]:
            steps[first] += 1
            steps[end] -= 1
        return "\n".join(b for b, drops in zip(self.blocks, accumulate(steps)) if not drops)


def url_host(url: Column) -> Column:
    """From the first ``://`` to the next ``/``, ``?`` or ``#``, A-Z in lower case; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _page_key() -> Column:
    return F.xxhash64(url_host(F.col("url")), F.col("html").cast("string"))


def page_subtrees(pages: DataFrame) -> DataFrame:
    """(host, page, subtree, article): the subtrees of every page, which a hash of its content names."""
    ship_package(pages.sparkSession)

    def subtrees(batches):
        import pyarrow as pa
        import xxhash

        for batch in batches:
            rows = []
            for host, key, html in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                page = Page(html.as_py() or "")
                article = xxhash.xxh32_intdigest(page.article())
                rows += [(host, key, h, article) for h in {s[0] for s in page.subtrees}]
            columns = list(zip(*rows)) or [[], [], [], []]
            yield pa.record_batch({"host": pa.array(columns[0], pa.string()), **{
                name: pa.array(values, pa.int64()) for name, values in zip(("page", "subtree", "article"), columns[1:])}})

    seen = pages.select(url_host(F.col("url")).alias("host"), _page_key().alias("page"), F.col("html").cast("string"))
    return staged(seen.mapInArrow(subtrees, "host string, page long, subtree long, article long"), "subtrees")


def template_subtrees(subtrees: DataFrame) -> DataFrame:
    """(host, subtree): those of ``page_subtrees`` that recur in different articles of their host."""
    seen = subtrees.select("host", "subtree", "article").distinct()
    return staged(seen.groupBy("host", "subtree").count().filter(F.col("count") >= MIN_ARTICLES).select("host", "subtree"), "templates")


def main_text(pages: DataFrame, templates: DataFrame | None = None, by_name: bool = True) -> DataFrame:
    """``pages`` (url, html and any other columns) with a column ``text``, which replaces one of
    that name.

    Blocks are joined by a line feed, white space inside one is a single space. A null or
    empty page gives an empty text; pages without a host form a host of their own; repeated
    rows stay; an empty table gives an empty result. ``templates`` defaults to those of the same
    pages. Without ``by_name`` only they decide what goes.
    """
    subtrees = page_subtrees(pages)
    templates = template_subtrees(subtrees) if templates is None else templates
    repeated = subtrees.join(templates, ["host", "subtree"]).groupBy("page").agg(F.collect_set("subtree").alias("_template"))

    @F.pandas_udf("string")
    def extract(html, template):
        return html.combine(template, lambda h, t: Page(h or "", by_name).text(set() if t is None else set(t)))

    ready = pages.withColumn("_page", _page_key()).join(repeated.withColumnRenamed("page", "_page"), "_page", "left")
    return ready.withColumn("text", extract(F.col("html").cast("string"), "_template")).drop("_page", "_template")
