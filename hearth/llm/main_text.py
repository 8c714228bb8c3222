"""The main text of web pages, by differencing with a neighbour and by markup.

A page is parsed into lines, one for each block of text.  It is paired with the
nearest page by address on the same host, both pages' lines are aligned by their
longest common subsequence, and lines that both have are deleted: menus, notices
and the like repeat from page to page.

Articles repeat passages too, and some menus and adverts differ on every page.
So markup has a say: what it names as menu, advert, form and the like is left out
before, headings and prose inside an article stay though a neighbour has them,
and of a page with an article, nothing outside it is kept.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Sequence
from html.parser import HTMLParser
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from hearth.llm.common import batches, stored
from hearth.llm.url_rules import url_host, url_path

PROSE = 100  # characters that a line of a menu hardly ever has
OUTSIDE, OPEN, KEPT = range(3)  # what markup says of a line

# Elements that take no content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose text never belongs to the article.
ASIDE = frozenset("nav header footer aside form script style noscript template iframe object svg canvas button select textarea dialog menu head title".split())
# Elements that continue the block around them.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
# Words in class and id attributes, and values of role, that mark what is not the article.
LABELS = frozenset("""ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies
disqus footer masthead menu modal nav navbar navigation newsletter notice pagination popup promo promoted related respond
share sharing sidebar signup social sponsor sponsored subscribe toolbar widget""".split())
ROLES = frozenset("alert banner complementary contentinfo dialog form menu navigation search".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that hold anything, so their own text may be a notice inside an article.
BOXES = frozenset("div section".split())


class Blocks(HTMLParser):
    """Collects the lines of one page, and what markup says of each."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[str] = []
        self.marks: list[int] = []
        self.parts: list[str] = []
        self.stack: list[tuple[str, bool]] = []  # open elements, and whether each starts something to leave out
        self.left_out = self.inside = 0
        self.has_article = False

    def flush(self) -> None:
        text = " ".join("".join(self.parts).split())
        self.parts.clear()
        if text:
            around = next((tag for tag, _ in reversed(self.stack) if tag not in INLINE), "")
            self.lines.append(text)
            self.marks.append(OUTSIDE if not self.inside else OPEN if around in BOXES else KEPT)

    def _aside(self, tag: str, attrs: list) -> bool:
        if tag in ("html", "body", "main"):
            return False
        own = dict(attrs)
        words = set(re.split(r"[^a-z0-9]+", f"{own.get('class') or ''} {own.get('id') or ''}".lower()))
        if tag == "article":
            return bool(words & {"ad", "ads", "advert", "comment", "comments", "related", "sponsored"})
        if tag == "header" and self.inside and not self.left_out:
            return False  # an article's own heading; its other text is left out in handle_data
        return tag in ASIDE or bool(words & LABELS) or own.get("role") in ROLES or "hidden" in own or own.get("aria-hidden") == "true"

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag not in INLINE:
            self.flush()
        if tag == "br":
            self.parts.append(" ")
        if tag in VOID:
            return
        aside = self._aside(tag, attrs)
        self.stack.append((tag, aside))
        self.left_out += aside
        if tag in ("article", "main") and not self.left_out:
            self.inside += 1
            self.has_article = True

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.flush()
        if not any(t == tag for t, _ in reversed(self.stack)):
            return
        while self.stack:
            name, aside = self.stack.pop()
            if name in ("article", "main") and not self.left_out:
                self.inside -= 1
            self.left_out -= aside
            if name == tag:
                break

    def handle_data(self, data: str) -> None:
        if self.left_out:
            return
        if self.inside and any(t == "header" for t, _ in self.stack) and not any(t in HEADINGS for t, _ in self.stack):
            return
        self.parts.append(data)


def page_lines(html: str | None) -> tuple[list[str], list[int]]:
    """A page's lines and their marks; without an article, markup leaves all of them open."""
    parser = Blocks()
    parser.feed(html or "")
    parser.close()
    parser.flush()
    return parser.lines, parser.marks if parser.has_article else [OPEN] * len(parser.lines)


def shared_places(lines: Sequence[int], other: Sequence[int]) -> set[int]:
    """Places in ``lines`` of their longest common subsequence with ``other``.

    A repeated line is matched with its twin of the same occurrence, which
    makes the subsequence the longest rising run of matched places.
    """
    seen: Counter = Counter()
    place = {}
    for i, line in enumerate(other):
        place[line, seen[line]] = i
        seen[line] += 1
    seen.clear()
    tails: list[int] = []
    ends: list[int] = []
    before: dict[int, int | None] = {}
    for i, line in enumerate(lines):
        at = place.get((line, seen[line]))
        seen[line] += 1
        if at is not None:
            k = bisect_left(tails, at)
            before[i] = ends[k - 1] if k else None
            tails[k:k + 1], ends[k:k + 1] = [at], [i]
    shared, i = set(), ends[-1] if ends else None
    while i is not None:
        shared.add(i)
        i = before[i]
    return shared


def main_lines(page: dict) -> list[str]:
    """The lines of a page that its neighbour doesn't have, and those that markup keeps.

    Of the neighbours before and after, the one whose address begins alike for
    longer is taken.  One that has most of the page's prose is another version
    of it, such as for print, and tells nothing of what surrounds the text.
    """
    lines, shared = page["lines"], set()
    near = [n for n in (page["before"], page["after"]) if n]
    for other in sorted(near, key=lambda n: -len(commonprefix([n["address"], page["address"]]))):
        found = shared_places(page["hashes"], other["hashes"])
        if 2 * sum(len(lines[i]) for i in found if len(lines[i]) >= PROSE) <= sum(map(len, lines)):
            shared = found
            break
    return [line for i, (line, mark) in enumerate(zip(lines, page["marks"], strict=True)) if mark == KEPT or mark == OPEN and i not in shared]


def _parse(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches(rows, 256):
        found = [page_lines(h) for h in batch.column("html").to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch.column("page_id"), batch.column("url"), pa.array([n for n, _ in found], pa.list_(pa.string())), pa.array([m for _, m in found], pa.list_(pa.int8()))],
            names=["page_id", "url", "lines", "marks"])


def _difference(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches(rows, 256):
        text = ["\n\n".join(main_lines(page)) for page in batch.drop_columns(["page_id", "url"]).to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(text, pa.string())], names=["page_id", "url", "text"])


def neighbours(parsed: DataFrame) -> DataFrame:
    """``host, content, before, after``: for the pages of a host with the same lines, the nearest others by address.

    Copies of a page count as one, at the lowest of their addresses.  Addresses
    are sorted in ranges over the whole cluster, however many a host has, and
    each range also gets the last page of the range before and the first of the
    one after.
    """
    pages = parsed.where("host <> '' and size(hashes) > 0").groupBy("host", "content").agg(F.min("address").alias("address"), F.first("hashes").alias("hashes"))
    order = ["host", "address", "content"]
    pages = stored(pages.repartitionByRange(*order).withColumn("part", F.spark_partition_id()), "page-outlines")
    page = F.struct(*order, "hashes")
    parts = W.orderBy("part")  # over one row a range
    edges = pages.groupBy("part").agg(F.min(page).alias("first"), F.max(page).alias("last"))
    edges = edges.select("part", F.lag("last").over(parts).alias("left"), F.lead("first").over(parts).alias("right"))
    within = W.partitionBy("part").orderBy(*order)
    found = pages.join(F.broadcast(edges), "part").select(
        "host", "content", F.coalesce(F.lag(page).over(within), "left").alias("before"), F.coalesce(F.lead(page).over(within), "right").alias("after"))
    same_host = lambda n: F.when(F.col(n)["host"] == F.col("host"), F.struct(F.col(n)["address"].alias("address"), F.col(n)["hashes"].alias("hashes"))).alias(n)
    return found.select("host", "content", same_host("before"), same_host("after"))


def main_texts(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for every row of ``pages (page_id, url, html)``.

    White space inside a line becomes one space; lines are joined by an empty
    line.  Null or empty markup gives an empty text.  Every page with an address
    is compared with another page of its host, if there is one.  Pages are
    parsed twice, since to store all their lines would take more disk.
    """
    kinds = pages.select("page_id", "url").schema
    shape = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in kinds)
    parsed = pages.select("page_id", "url", "html").mapInArrow(_parse, shape + ", lines array<string>, marks array<tinyint>")
    query = F.regexp_extract(F.coalesce("url", F.lit("")), r"(?s)^[^?#]*(\?[^#]*)", 1)
    parsed = parsed.withColumns({"host": url_host(F.col("url")), "address": F.concat(url_path(F.col("url")), query),
                                 "hashes": F.transform("lines", lambda line: F.xxhash64(line))})
    parsed = parsed.withColumn("content", F.xxhash64("hashes"))
    texts = parsed.join(neighbours(parsed), ["host", "content"], "left").select("page_id", "url", "address", "lines", "marks", "hashes", "before", "after")
    return texts.mapInArrow(_difference, shape + ", text string").withColumn("n_chars", F.char_length("text").cast("long"))
