"""The main text of web pages, by comparing each page with its neighbour on the same site.

Pages are ordered by host and URL path, so the page before is the one nearest by URL. Lines that
both have, aligned by their longest common subsequence, belong to the site and not to the page.
Markup settles what a comparison cannot: menus that differ from page to page, and articles that
two pages share.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Elements whose text is never shown, and those that hold a site's own text.
UNSEEN = {"script", "style", "template", "noscript", "head", "svg", "iframe", "object"}
SITE = {"nav", "footer", "aside", "form", "button", "select", "textarea", "dialog", "menu"}
MAIN = {"article", "main"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "mark", "q",
          "s", "samp", "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Words in class, id or role that name a part of the site rather than of the article.
SITE_NAMES = re.compile(r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|cookies?|consent|footer|menu|nav\w*|newsletter|"
                        r"notice|popup|promo|related|share|sidebar|social|sponsored|subscribe|complementary|contentinfo|search)(?:$|[\s_-])", re.I)

Line = tuple[str, str]  # zone (site, main or plain), text


class _Lines(HTMLParser):
    """Collects the visible blocks of a page as lines with their zone."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, str]] = []  # element, zone inside
        self.lines: list[Line] = []
        self.parts: list[str] = []

    def zone(self) -> str:
        return self.open[-1][1] if self.open else "plain"

    def end_line(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.lines.append((self.zone(), text))
        self.parts = []

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag not in INLINE:
            self.end_line()
        if tag in EMPTY:
            return
        zone, names = self.zone(), " ".join(v or "" for k, v in attrs if k in ("class", "id", "role"))
        hidden = any(k == "hidden" for k, _ in attrs)
        if tag in UNSEEN or hidden or zone == "unseen":
            zone = "unseen"
        elif tag in SITE or tag not in MAIN | {"body", "html"} and SITE_NAMES.search(names) or tag == "header" and zone != "main":
            zone = "site"
        elif tag in MAIN and zone == "plain":
            zone = "main"
        if zone != self.zone():
            self.end_line()
        self.open.append((tag, zone))

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_line()
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                self.end_line() if self.open[i][1] != (self.open[i - 1][1] if i else "plain") else None
                del self.open[i:]
                break

    def handle_data(self, data: str) -> None:
        if self.zone() != "unseen":
            self.parts.append(data)


def page_lines(html: str) -> list[Line]:
    parser = _Lines()
    parser.feed(html)
    parser.close()
    parser.end_line()
    return parser.lines


def shared_lines(lines: list[str], other: list[str]) -> set[int]:
    """Positions in ``lines`` of a longest common subsequence with ``other``."""
    places = defaultdict(list)
    for j, line in enumerate(other):
        places[line].append(j)
    ends: list[int] = []  # smallest end in ``other`` of a common subsequence of each length
    chains: list[tuple[int, tuple | None]] = []
    for i, line in enumerate(lines):
        for j in reversed(places.get(line, ())):
            at = bisect_left(ends, j)
            path = (i, chains[at - 1] if at else None)
            ends[at:at + 1], chains[at:at + 1] = [j], [path]
    found, path = set(), chains[-1] if chains else None
    while path:
        found.add(path[0])
        path = path[1]
    return found


def main_text(lines: list[Line], neighbour: list[Line] | None) -> str:
    """The page's own text. Lines shared with the neighbour go, except inside an article."""
    shared = shared_lines([t for _, t in lines], [t for _, t in neighbour or ()])
    has_main = any(zone == "main" for zone, _ in lines)
    return " ".join(text for i, (zone, text) in enumerate(lines)
                    if zone == "main" or zone == "plain" and not has_main and i not in shared)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add ``text``, the main text of each page, to page_id and url.

    ``pages`` needs page_id, url and html; a null html is empty, and its text too. Character
    references are decoded, white space inside a block is one space, and blocks are joined in page
    order by one space. A page whose lines all equal its neighbour's is a copy and is compared
    with the page before that one. Other columns are left out.
    """
    address = r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)([^?#]*)"
    near = pages.select("page_id", "url", "html").repartitionByRange(
        F.lower(F.regexp_extract("url", address, 1)), F.regexp_extract("url", address, 2), "page_id").sortWithinPartitions(
        F.lower(F.regexp_extract("url", address, 1)), F.regexp_extract("url", address, 2), "page_id")

    def host(url: str | None) -> str:
        return (re.match(address, url or "") or [""] * 2)[1].lower()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        site: str | None = None
        lines: list[Line] = []  # the last page, and its nearest page that is no copy of it
        neighbour: list[Line] | None = None
        waiting: list[tuple] = []  # a site's first page and its copies, until another page comes

        def settled() -> list[tuple]:
            text = main_text(lines, neighbour) if waiting else ""
            done = [(*page, text) for page in waiting]
            waiting.clear()
            return done

        def rows_of(batch: pa.RecordBatch | None) -> Iterator[tuple]:
            nonlocal site, lines, neighbour
            for page_id, url, html in zip(*(c.to_pylist() for c in batch.columns)) if batch else ():
                here, new = host(url), page_lines(html or "")
                if here != site:
                    yield from settled()
                    site, lines, neighbour = here, new, None
                elif new != lines:
                    if neighbour is None:
                        neighbour = new
                        yield from settled()
                    lines, neighbour = new, lines
                waiting.append((page_id, url))
                if neighbour is not None:
                    yield from settled()
            if batch is None:
                yield from settled()

        for batch in chain(batches, [None]):
            columns = list(zip(*rows_of(batch))) or [()] * 3
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.string(), pa.string()))],
                                             ["page_id", "url", "text"])

    return near.select(F.col("page_id").cast("long"), "url", "html").mapInArrow(run, "page_id long, url string, text string")


def pages_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page and its length in code points."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet")
    return extract_main_text(pages).withColumn("n_chars", F.char_length("text").cast("long"))
