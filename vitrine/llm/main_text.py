"""Main text of web pages by text-to-tag ratio.

One pass of the standard library's streaming parser turns a page into lines,
one per block element. Each line has a ratio of text to tags (links count as
tags); the ratios are smoothed with a Gaussian along the page, and the lines
split into content and boilerplate at the threshold between the two clusters
of ratios. The innermost region around all content, or the article it lies
in, is taken whole, short lines included, except for elements that say what
they are: menus, headers of the site, footers, sidebars, notices, adverts,
forms, comments, scripts and styles.

A form or a telling class or id may also belong to a wrapper of the whole
page. Such an element is left out only if the main content lies elsewhere.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Container, Iterable, Sequence
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from vitrine.session import ship_package

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i",
          "img", "ins", "kbd", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong",
          "sub", "sup", "time", "tt", "u", "var", "wbr", "br",
          "math", "semantics", "menclose", "mfrac", "mi", "mn", "mo", "mover", "mpadded", "mroot", "mrow", "ms", "mspace",
          "msqrt", "mstyle", "msub", "msubsup", "msup", "mtable", "mtd", "mtext", "mtr", "munder", "munderover"}
SILENT = {"script", "style", "noscript", "template", "head", "title", "svg", "iframe", "object", "canvas", "audio", "video",
          "annotation", "annotation-xml"}
HEAD = {"base", "link", "meta", "noscript", "script", "style", "template", "title"}  # anything else ends an open head
FURNITURE = {"nav", "footer", "aside", "button", "select", "textarea", "dialog", "menu"}
ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "dialog", "alertdialog", "menu"}
LABELS = re.compile(
    r"(^|[-_\s])(ads?|advert\w*|banner|breadcrumbs?|comments?|cookies?|consent|disqus|footer|menu|modal|nav|navbar|navigation"
    r"|newsletter|notice|popup|promo\w*|related|replies|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget)([-_\s]|$)", re.I)
LAYOUT = re.compile(r"(?<!\S)(has|no|with|without)[-_]\S+", re.I)  # what stands beside the element, not what it is
TEXT_BLOCKS = {"h1", "h2", "h3", "h4", "h5", "h6", "p"}  # their ids are link targets made from the wording
REGIONS = {"article", "main", "section", "div", "table", "td", "body"}
CLOSED_BY_BLOCK = {"address", "article", "aside", "blockquote", "center", "details", "dialog", "div", "dl", "fieldset",
                   "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "main",
                   "menu", "nav", "ol", "p", "pre", "section", "table", "ul"}
SAME_KIND = {"li": {"ul", "ol", "menu"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"}, "td": {"tr", "table"},
             "th": {"tr", "table"}, "option": {"select"}}
ALIKE = {"td": "th", "th": "td", "dt": "dd", "dd": "dt"}

FULL = 80  # characters a tag from which on a line counts as nothing but text
PROSE = 25  # characters a tag that are content however long other lines are


def labelled(tag: str, named: dict[str, str | None]) -> bool:
    """Whether class, id or role call the element something beside the content."""
    names = f"{named.get('class') or ''} {'' if tag in TEXT_BLOCKS or tag in INLINE else named.get('id') or ''}"
    return (named.get("role") or "").lower() == "form" or bool(LABELS.search(names) and LABELS.search(LAYOUT.sub("", names)))


class Open(NamedTuple):
    """An open element and what it lies in."""

    tag: str = ""
    skip: bool = False  # furniture or silent
    region: int = 0
    article: bool = False
    code: bool = False


class Lines(HTMLParser):
    """Lines of a page: text, tags, characters in links, innermost region, and
    whether it is the title. Regions have a tag, the region around them, and an
    id; ``doubtful`` are those that may be furniture."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[Open] = []
        self.count: Counter[str] = Counter()  # of open elements by tag
        self.regions: list[tuple[str, int, str]] = [("", -1, "")]
        self.doubtful: set[int] = set()
        self.lines: list[tuple[str, int, int, int, bool]] = []
        self.text: list[str] = []
        self.tags = self.linked = 0

    def updatepos(self, i, j):
        """Line numbers are not needed."""
        return j

    def flush(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            title = any(o.tag == "h1" for o in self.open[-4:])
            self.lines.append((text, self.tags, self.linked, self.open[-1].region if self.open else 0, title))
        self.text, self.tags, self.linked = [], 0, 0

    def close_to(self, depth: int) -> None:
        self.flush()
        self.count.subtract(o.tag for o in self.open[depth:])
        del self.open[depth:]

    def handle_starttag(self, tag, attrs):
        if self.open and self.open[-1].tag == "head" and tag not in HEAD:
            self.close_to(len(self.open) - 1)
        self.tags += 1
        if tag in INLINE:
            if tag == "br":
                self.text.append(" ")
                return
        else:
            self.flush()
            if tag in CLOSED_BY_BLOCK:
                for k in range(len(self.open) - 1, -1, -1):
                    if self.open[k].tag == "p":
                        self.close_to(k)
                        break
                    if self.open[k].tag not in INLINE:
                        break
            alike = (tag, ALIKE.get(tag, tag))
            for k in range(len(self.open) - 1, -1, -1) if tag in SAME_KIND and any(map(self.count.get, alike)) else ():
                if self.open[k].tag in SAME_KIND[tag]:
                    break
                if self.open[k].tag in alike:
                    self.close_to(k)
                    break
        if tag in VOID:
            return
        around = self.open[-1] if self.open else Open()
        skip = around.skip or tag in SILENT or tag in FURNITURE or tag == "header" and not around.article
        named = dict(attrs)
        skip = skip or "hidden" in named or (named.get("role") or "").lower() in ROLES
        region = around.region
        doubtful = not skip and (tag == "form" or bool(attrs) and tag not in ("html", "body", "article", "main") and labelled(tag, named))
        if doubtful and tag in INLINE:  # a part of a line, which in code may be a comment
            doubtful, skip = False, not around.code
        if doubtful or tag in REGIONS and not skip:
            region = len(self.regions)
            self.regions.append((tag, around.region, named.get("id") or ""))
            if doubtful:
                self.doubtful.add(region)
        self.open.append(Open(tag, skip, region, around.article or tag in ("article", "main"), around.code or tag in ("pre", "code")))
        self.count[tag] += 1

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID and self.open and self.open[-1].tag == tag and tag not in INLINE:
            self.close_to(len(self.open) - 1)

    def handle_endtag(self, tag):
        self.tags += 1
        for k in range(len(self.open) - 1, -1, -1) if self.count[tag] > 0 else ():
            if self.open[k].tag == tag:
                if tag in INLINE:
                    del self.open[k]
                    self.count[tag] -= 1
                else:
                    self.close_to(k)
                return
            if tag in INLINE and self.open[k].tag not in INLINE:
                return

    def handle_data(self, data):
        if self.open and self.open[-1].tag == "head" and data.strip():
            self.close_to(len(self.open) - 1)
        if self.open and self.open[-1].skip:
            return
        self.text.append(data)
        if any(o.tag == "a" for o in self.open[-3:]):
            self.linked += len(data)


def smoothed(values: list[float], sigma: float) -> list[float]:
    """Gaussian smoothing along the page, with weights that end at 3 sigma."""
    reach = math.ceil(3 * sigma)
    kernel = [math.exp(-k * k / (2 * sigma * sigma)) for k in range(-reach, reach + 1)]
    out = []
    for i in range(len(values)):
        near = [(kernel[k - i + reach], values[k]) for k in range(max(0, i - reach), min(len(values), i + reach + 1))]
        out.append(sum(w * v for w, v in near) / sum(w for w, _ in near))
    return out


def threshold(values: list[float]) -> float:
    """Middle between the centres of two clusters of ratios."""
    low, high = min(values), max(values)
    for _ in range(20):
        middle = (low + high) / 2
        under, over = [v for v in values if v <= middle], [v for v in values if v > middle]
        if not over:
            return low
        now = sum(under) / len(under), sum(over) / len(over)
        if now == (low, high):
            break
        low, high = now
    return (low + high) / 2


def summed(page: Lines, own: Iterable[tuple[int, int]]) -> list[int]:
    """Values by region, each added to all regions around it. A region's number
    is larger than that of the one around it."""
    total = [0] * len(page.regions)
    for region, value in own:
        total[region] += value
    for region in range(len(total) - 1, 0, -1):
        total[page.regions[region][1]] += total[region]
    return total


def within(page: Lines, chosen: Container[int]) -> list[bool]:
    """By region, whether it is one of ``chosen`` or lies in one."""
    out = []
    for region, (_, around, _) in enumerate(page.regions):
        out.append(region in chosen or around >= 0 and out[around])
    return out


def furniture(page: Lines, content: list[bool]) -> set[int]:
    """The doubtful regions that the main content is not in. ``content`` says
    which lines are content."""
    left_out = set(page.doubtful)
    if not left_out:
        return left_out
    sizes = [(line[3], len(line[0]) * good) for line, good in zip(page.lines, content, strict=True)]
    held = summed(page, sizes)
    first: dict[int, str] = {}  # the first line in each region
    for text, _, _, region, _ in page.lines:
        while region >= 0 and region not in first:
            first[region] = text
            region = page.regions[region][1]
    # A section named after its own heading, as in "related-work", is text.
    for region in page.doubtful:
        tag, _, name = page.regions[region]
        if tag in ("section", "div") and "-" in name and held[region]:
            if re.sub(r"\W+", "-", first[region].lower()).strip("-") == name.lower():
                left_out.discard(region)
    # The main content begins at the title, or else at the first article.
    articles = within(page, {k for k, (tag, _, _) in enumerate(page.regions) if tag in ("main", "article")})
    region = next((line[3] for line in page.lines if line[4]), next((line[3] for line in page.lines if articles[line[3]]), -1))
    start = set()
    while region >= 0:
        start.add(region)
        region = page.regions[region][1]
    while True:
        out = within(page, left_out)
        outer = [r for r in left_out if held[r] and not (page.regions[r][1] >= 0 and out[page.regions[r][1]])]
        free = sum(size for region, size in sizes if not out[region])
        wrapper = max(outer, key=lambda r: (r in start, held[r]), default=None)
        if wrapper is None or free * (1 if wrapper in start else 10) > held[wrapper]:
            return left_out
        left_out.discard(wrapper)


def main_text(html: str, sigma: float = 1.0) -> str:
    """Blocks of the main content, joined by line breaks; "" if there are none."""
    page = Lines()
    page.feed(html)
    page.close()
    page.flush()
    lines = page.lines
    if not lines:
        return ""
    own = [min(FULL, max(0, len(text) - linked) / max(1, tags)) for text, tags, linked, *_ in lines]
    ratios = smoothed(own, sigma)
    limit = min(PROSE, threshold(ratios))
    content = [min(pair) >= limit for pair in zip(own, ratios, strict=True)]
    out = within(page, furniture(page, content))
    # The innermost region around all content and the title, but no part of an article.
    core = [(line[3], 1) for line, good in zip(lines, content, strict=True) if (good or line[4] and not line[2]) and not out[line[3]]]
    common = [region for region, n in enumerate(summed(page, core)) if n == len(core)] if core else [0]
    region = next((r for r in common if page.regions[r][0] in ("article", "main")), common[-1])
    inside = within(page, {region})
    return "\n".join(line[0] for line in lines if inside[line[3]] and not out[line[3]])


def _extract(batches):
    for batch in batches:
        texts = [main_text(html.as_py() or "") for html in batch.column(1)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string()), *batch.columns[2:]], ["id", "text", *batch.schema.names[2:]])


def extract_main_text(pages: DataFrame, id_col: str = "page_id", html_col: str = "html", keep: Sequence[str] = ()) -> DataFrame:
    """``id, text`` with one row per input row, and the columns ``keep`` as the
    struct ``row``.

    White space inside a block is one space and blocks stand in page order.
    Null or empty html, and a page without content, give an empty text. Pages
    are read whole; ids may repeat or be null.
    """
    ship_package(pages.sparkSession)
    row = [F.struct(*keep).alias("row")] if keep else []
    rows = pages.select(F.col(id_col).alias("id"), F.col(html_col).alias("html"), *row)
    schema = StructType([rows.schema["id"], StructField("text", StringType()), *rows.schema.fields[2:]])
    return rows.mapInArrow(_extract, schema)
