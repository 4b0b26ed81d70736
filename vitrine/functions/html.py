"""Per-page HTML helper used inside the extraction tasks.

Spark's XML functions reject real-world HTML (unclosed ``<br>``, ``</p>``
inside scripts, cut-off documents), so each task parses its pages with the
standard library's ``html.parser`` into a light element tree and answers CSS
selectors of the forms the extraction specs use: tag, ``.class``, ``#id``,
``[attr]``, descendant, ``>``, ``+``, ``~``, ``:nth-child(n)`` and
``:nth-of-type(n)``. Nothing here touches Spark; it is called once per page.

Tree building follows the browser rules that matter for listing pages: void
elements never hold children, a new block element closes an open ``p``, list
items and table cells close their open siblings, an end tag closes every
element opened after its match, and a stray end tag is ignored.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser
from urllib.parse import urljoin

VOID = frozenset("area base br col embed hr img input link meta param source track wbr keygen".split())
# Start tags that close an open <p> element.
CLOSES_P = frozenset(
    "address article aside blockquote details div dl fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hgroup hr main menu nav ol p pre section table ul li dd dt".split())
# Elements that stop the search for an open <p> to close.
P_SCOPE = frozenset("html table td th button caption object template".split())
RAW_TEXT = frozenset(("script", "style"))
_ASCII_WS = re.compile(r"[ \t\n\f\r]+")


class Element:
    __slots__ = ("tag", "attrs", "children", "parent", "_elems")

    def __init__(self, tag: str, attrs: dict[str, str], parent: Element | None):
        self.tag = tag
        self.attrs = attrs
        self.children: list = []
        self.parent = parent
        self._elems: list[Element] | None = None

    def elements(self) -> list[Element]:
        if self._elems is None:
            self._elems = [c for c in self.children if isinstance(c, Element)]
        return self._elems

    def classes(self) -> list[str]:
        v = self.attrs.get("class")
        return [t for t in _ASCII_WS.split(v) if t] if v else []

    def text(self) -> str:
        """Text content without script and style bodies, whitespace squished."""
        out: list[str] = []
        stack = [self]
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                out.append(node)
            elif node.tag not in RAW_TEXT:
                stack.extend(reversed(node.children))
        return " ".join("".join(out).split())

    def iter_descendants(self):
        """Descendant elements in document order."""
        stack = list(reversed(self.elements()))
        while stack:
            node = stack.pop()
            yield node
            stack.extend(reversed(node.elements()))


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("#document", {}, None)
        self.stack = [self.root]

    def _close_to(self, index: int) -> None:
        del self.stack[index:]

    def _find_open(self, tags, scope=frozenset()) -> int:
        for i in range(len(self.stack) - 1, 0, -1):
            t = self.stack[i].tag
            if t in tags:
                return i
            if t in scope:
                return -1
        return -1

    def handle_starttag(self, tag, attrs):
        if tag in CLOSES_P:
            i = self._find_open(("p",), P_SCOPE)
            if i > 0:
                self._close_to(i)
        if tag == "li":
            i = self._find_open(("li",), frozenset(("ul", "ol")))
            if i > 0:
                self._close_to(i)
        elif tag in ("td", "th"):
            i = self._find_open(("td", "th"), frozenset(("tr", "table")))
            if i > 0:
                self._close_to(i)
        elif tag == "tr":
            i = self._find_open(("tr",), frozenset(("table",)))
            if i > 0:
                self._close_to(i)
        parent = self.stack[-1]
        el = Element(tag, {k: (v if v is not None else "") for k, v in attrs}, parent)
        parent.children.append(el)
        if tag not in VOID:
            self.stack.append(el)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID and self.stack[-1].tag == tag:
            self.stack.pop()

    def handle_endtag(self, tag):
        i = self._find_open((tag,))
        if i > 0:
            self._close_to(i)

    def handle_data(self, data):
        self.stack[-1].children.append(data)


def parse(html: str | None) -> Element:
    """Element tree of a document; malformed or cut-off input never raises."""
    b = _TreeBuilder()
    if html:
        try:
            b.feed(html)
            b.close()
        except Exception:
            pass
    return b.root


# ---------------------------------------------------------------------------
# Selectors

_TOKEN = re.compile(r"\s*([>+~])\s*|(\s+)|([^\s>+~]+)")
_SIMPLE = re.compile(r"([#.]?[-\w]+|\*|\[[^\]]+\]|:[-\w]+\([^)]*\))")


class Compound:
    __slots__ = ("tag", "id", "classes", "attrs", "nth")

    def __init__(self, text: str):
        self.tag = None
        self.id = None
        self.classes: list[str] = []
        self.attrs: list[tuple[str, str | None]] = []
        self.nth: list[tuple[str, int]] = []
        for part in _SIMPLE.findall(text):
            if part.startswith("#"):
                self.id = part[1:]
            elif part.startswith("."):
                self.classes.append(part[1:])
            elif part.startswith("["):
                body = part[1:-1]
                if "=" in body:
                    k, v = body.split("=", 1)
                    self.attrs.append((k.strip().lower(), v.strip().strip("\"'")))
                else:
                    self.attrs.append((body.strip().lower(), None))
            elif part.startswith(":"):
                name, arg = part[1:].split("(", 1)
                self.nth.append((name, int(arg.rstrip(")").strip())))
            elif part != "*":
                self.tag = part.lower()

    def matches(self, el: Element) -> bool:
        if self.tag and el.tag != self.tag:
            return False
        if self.id is not None and el.attrs.get("id") != self.id:
            return False
        if self.classes:
            have = el.classes()
            if any(c not in have for c in self.classes):
                return False
        for k, v in self.attrs:
            if k not in el.attrs or (v is not None and el.attrs[k] != v):
                return False
        for kind, n in self.nth:
            parent = el.parent
            if parent is None:
                return False
            sibs = parent.elements()
            if kind == "nth-of-type":
                sibs = [s for s in sibs if s.tag == el.tag]
            elif kind != "nth-child":
                return False
            if n < 1 or n > len(sibs) or sibs[n - 1] is not el:
                return False
        return True


class Selector:
    """A parsed selector: compounds joined by combinators (' ', '>', '+', '~')."""

    def __init__(self, text: str):
        self.text = text
        self.parts: list[tuple[str, Compound]] = []
        comb = " "
        for m in _TOKEN.finditer(text.strip()):
            if m.group(1):
                comb = m.group(1)
            elif m.group(2):
                comb = " " if comb in (" ", None) else comb
            else:
                self.parts.append((comb, Compound(m.group(3))))
                comb = " "

    def _match_at(self, el: Element, i: int) -> bool:
        comb, comp = self.parts[i]
        if not comp.matches(el):
            return False
        if i == 0:
            return True
        if comb == ">":
            return el.parent is not None and self._match_at(el.parent, i - 1)
        if comb == " ":
            a = el.parent
            while a is not None and a.tag != "#document":
                if self._match_at(a, i - 1):
                    return True
                a = a.parent
            return False
        if el.parent is None:
            return False
        sibs = el.parent.elements()
        idx = next(k for k, s in enumerate(sibs) if s is el)
        if comb == "+":
            return idx > 0 and self._match_at(sibs[idx - 1], i - 1)
        return any(self._match_at(s, i - 1) for s in sibs[:idx])

    def matches(self, el: Element) -> bool:
        return bool(self.parts) and self._match_at(el, len(self.parts) - 1)

    def all(self, scope: Element) -> list[Element]:
        return [e for e in scope.iter_descendants() if self.matches(e)]

    def first(self, scope: Element) -> Element | None:
        for e in scope.iter_descendants():
            if self.matches(e):
                return e
        return None


_cache: dict[str, Selector] = {}


def css(text: str) -> Selector:
    sel = _cache.get(text)
    if sel is None:
        sel = _cache[text] = Selector(text)
    return sel


def first_text(scope: Element, selector: str) -> str:
    el = css(selector).first(scope)
    return el.text() if el is not None else ""


def first_attr(scope: Element, selector: str, attr: str) -> str | None:
    el = css(selector).first(scope)
    return el.attrs.get(attr) if el is not None else None


def absolute_url(base: str | None, href: str | None) -> str:
    """A link resolved against its page URL as a browser does; '' if no href."""
    if href is None:
        return ""
    href = href.strip(" \t\n\f\r").replace("\t", "").replace("\n", "").replace("\r", "")
    try:
        return urljoin(base or "", href)
    except ValueError:
        return href


# ---------------------------------------------------------------------------
# Page readers used by the extraction jobs.

AD_CARD = "div.ad-specification"
BOOK_CARD = "article.product_pod"
RATING_WORDS = ("One", "Two", "Three", "Four", "Five")

# Ad fields: (name, selector), read as the first match's text.
AD_TEXT_FIELDS = [
    ("region", "div.location"),
    ("price", ".ad-vehicle-price .price"),
    ("mileage", ".ad-vehicle-mileage .value"),
    ("gearbox", ".transmission span"),
    ("fuel", ".engine-capacity"),
    ("posted", ".ad-post-date span"),
]


def ad_cards(root: Element) -> list[dict[str, str]]:
    """One dict of the seven raw text fields per ad card, in document order."""
    out = []
    for card in css(AD_CARD).all(root):
        h4 = css("h4").first(card)
        title = ""
        if h4 is not None:
            title = h4.attrs.get("title") or h4.text()
        row = {"title": title}
        for name, sel in AD_TEXT_FIELDS:
            row[name] = first_text(card, sel)
        out.append(row)
    return out


def book_cards(root: Element, page_url: str | None) -> list[dict[str, str]]:
    """One dict per book card: title, url, price, availability, rating."""
    out = []
    for card in css(BOOK_CARD).all(root):
        link = css("h3 a").first(card)
        title = link.attrs.get("title", "") if link is not None else ""
        url = absolute_url(page_url, link.attrs.get("href")) if link is not None else ""
        rating = ""
        star = css("p.star-rating").first(card)
        if star is not None:
            rating = next((t for t in star.classes() if t in RATING_WORDS), "")
        out.append({
            "title": title,
            "price": first_text(card, "p.price_color"),
            "availability": first_text(card, "p.instock.availability"),
            "rating": rating,
            "url": url,
        })
    return out


def attribute_table(root: Element) -> list[tuple[str, str]] | None:
    """(header, value) pairs of the first ``table.table-striped``, later
    duplicates winning, rows without a non-empty th or without a td skipped;
    None when the page has no such table."""
    table = css("table.table-striped").first(root)
    if table is None:
        return None
    pairs: dict[str, str] = {}
    for tr in css("tr").all(table):
        th = css("th").first(tr)
        td = css("td").first(tr)
        if th is None or td is None:
            continue
        key = th.text()
        if key == "":
            continue
        pairs.pop(key, None)
        pairs[key] = td.text()
    return list(pairs.items())


def book_detail(root: Element) -> dict[str, str] | None:
    """Review count, tax, category and description of a detail page, or
    None when the page has no attribute table."""
    pairs = attribute_table(root)
    if pairs is None:
        return None
    attrs = dict(pairs)
    return {
        "review_count": attrs.get("Number of reviews", ""),
        "tax": attrs.get("Tax", ""),
        "category": first_text(root, "ul.breadcrumb li:nth-child(3) a"),
        "description": first_text(root, "div#product_description ~ p"),
    }


def count_cards(root: Element, selector: str) -> int:
    return len(css(selector).all(root))
