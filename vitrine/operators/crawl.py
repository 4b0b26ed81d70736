"""Crawl jobs over stored pages: page frontier, stop rule, card and detail
extraction, and the raw tables a crawl produces.

Stored pages are parsed inside ``mapInArrow`` tasks (the only Python stage of
the pipeline); everything before (filtering the page table, joining crawl
requests) and after (deduplication, stop rule, joins with detail pages,
cleaning) is planned by Spark. Jobs that read parsed list pages twice write
them to the shared checkpoint folder, so each page is parsed once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions import html as H
from vitrine.functions.text import has_text
from vitrine.session import SMALL_BATCHES, checkpoint_root, settings, ship_package

BOOKS, VEHICLES = "livres", "vehicules"

AD_FIELDS = ["title", "region", "price", "mileage", "gearbox", "fuel", "posted"]
BOOK_FIELDS = ["title", "price", "availability", "rating", "url"]
DETAIL_FIELDS = ["review_count", "tax", "category", "description"]

VEHICLE_CARD_COLUMNS = ["crawl_id", "page", "position"] + AD_FIELDS
BOOK_CARD_COLUMNS = ["crawl_id", "page", "position", "title", "price", "availability", "rating",
                     "url", "items_on_page"]
RAW_BOOK_COLUMNS = ["crawl_id", "page", "position", "title", "price", "availability", "rating",
                    "review_count", "description", "category", "tax", "url", "items_on_page"]


# ---------------------------------------------------------------------------
# Frontier and page selection


def frontier(requests: DataFrame) -> DataFrame:
    """One row per crawl request and page number: crawl_id, page, url.

    A template with '{}' asks for pages 1..pages_requested; a template with a
    range '[a-b]' asks for pages a..b, the bracketed range being replaced by
    the page number.
    """
    rng = r"\[([0-9]+)-([0-9]+)\]"
    has_range = F.col("url_template").rlike(rng)
    first = F.when(has_range, F.regexp_extract("url_template", rng, 1).cast("long")).otherwise(F.lit(1))
    last = F.when(has_range, F.regexp_extract("url_template", rng, 2).cast("long")) \
        .otherwise(F.col("pages_requested"))
    pages = requests.select("crawl_id", "source", "url_template", has_range.alias("_r"),
                            F.explode(F.sequence(first, F.greatest(first, last))).alias("page"))
    url = F.when(F.col("_r"), F.regexp_replace("url_template", rng, F.col("page").cast("string"))) \
        .otherwise(F.replace("url_template", F.lit("{}"), F.col("page").cast("string")))
    return pages.select("crawl_id", "page", url.alias("url"), "source")


# Text every page that can hold what a parse looks for must contain: the card
# class of list pages, the attribute-table class of detail pages. Pages
# without it (error pages, empty pages) skip the Python parse; they hold no
# card and no table either way.
PAGE_MARKERS = {("list", VEHICLES): "ad-specification", ("list", BOOKS): "product_pod",
                ("detail", BOOKS): "table-striped"}


def pages_of(pages: DataFrame, requests: DataFrame, source: str, kind: str) -> DataFrame:
    """Stored pages of ``kind`` ('list' or 'detail') with a body, for crawls
    of ``source``."""
    crawls = requests.where(F.col("source") == source).select("crawl_id")
    return (pages.where((F.col("kind") == kind) & F.col("html").isNotNull())
            .join(crawls, "crawl_id", "left_semi")
            .select("page_id", "crawl_id", "page_no", "url", "html"))


def parse_candidates(pages: DataFrame, requests: DataFrame, source: str, kind: str) -> DataFrame:
    """``pages_of`` narrowed, in the JVM, to pages whose body can match."""
    marker = PAGE_MARKERS[(kind, source)]
    return pages_of(pages, requests, source, kind).where(F.col("html").contains(marker))


# ---------------------------------------------------------------------------
# Parsing tasks (run in Python workers, one page at a time)

_AD_STRUCT = "struct<" + ",".join(f"{f}:string" for f in AD_FIELDS) + ">"
_BOOK_STRUCT = "struct<" + ",".join(f"{f}:string" for f in BOOK_FIELDS) + ">"
LIST_SCHEMA = {
    VEHICLES: f"page_id long, crawl_id long, page long, url string, cards array<{_AD_STRUCT}>",
    BOOKS: f"page_id long, crawl_id long, page long, url string, cards array<{_BOOK_STRUCT}>",
}
DETAIL_SCHEMA = ("page_id long, crawl_id long, url string, "
                 "attributes array<struct<key:string,value:string>>, "
                 + ", ".join(f"{f} string" for f in DETAIL_FIELDS))


def _arrow_list_type(fields):
    import pyarrow as pa
    return pa.list_(pa.struct([pa.field(f, pa.string()) for f in fields]))


# Pages whose text and parsed fields a task holds as Python objects at once.
PAGES_AT_ONCE = 50


def few_at_once(batches):
    """The rows of Arrow batches as column dicts of a few rows each. Thousands
    of pages make one batch; as Python objects they take many times its size."""
    for batch in batches:
        for at in range(0, batch.num_rows, PAGES_AT_ONCE):
            yield batch.slice(at, PAGES_AT_ONCE).to_pydict()


def parse_list_batches(batches, source: str):
    """mapInArrow body: card dicts of each list page."""
    import pyarrow as pa
    fields = AD_FIELDS if source == VEHICLES else BOOK_FIELDS
    schema = pa.schema([("page_id", pa.int64()), ("crawl_id", pa.int64()), ("page", pa.int64()),
                        ("url", pa.string()), ("cards", _arrow_list_type(fields))])
    for d in few_at_once(batches):
        cards = []
        for body, url in zip(d["html"], d["url"]):
            root = H.parse(body)
            cards.append(H.ad_cards(root) if source == VEHICLES else H.book_cards(root, url))
        yield pa.RecordBatch.from_pydict(
            {"page_id": d["page_id"], "crawl_id": d["crawl_id"], "page": d["page_no"],
             "url": d["url"], "cards": cards}, schema=schema)


def parse_detail_batches(batches):
    """mapInArrow body: attribute table and detail fields of each detail
    page; pages without an attribute table yield no row."""
    import pyarrow as pa
    schema = pa.schema([("page_id", pa.int64()), ("crawl_id", pa.int64()), ("url", pa.string()),
                        ("attributes", _arrow_list_type(["key", "value"]))]
                       + [(f, pa.string()) for f in DETAIL_FIELDS])
    for d in few_at_once(batches):
        cols = {k: [] for k in schema.names}
        for pid, cid, url, body in zip(d["page_id"], d["crawl_id"], d["url"], d["html"]):
            root = H.parse(body)
            pairs = H.attribute_table(root)
            if pairs is None:
                continue
            detail = H.book_detail(root)
            cols["page_id"].append(pid)
            cols["crawl_id"].append(cid)
            cols["url"].append(url)
            cols["attributes"].append([{"key": k, "value": v} for k, v in pairs])
            for f in DETAIL_FIELDS:
                cols[f].append(detail[f])
        yield pa.RecordBatch.from_pydict(cols, schema=schema)


def parsed_list_pages(pages: DataFrame, requests: DataFrame, source: str) -> DataFrame:
    """Each stored list page of ``source`` once, with its parsed cards.

    Identical re-stored rows share a page_id; they are removed after parsing,
    so the shuffle carries parsed cards rather than page bodies.
    """
    ship_package(pages.sparkSession)
    src = parse_candidates(pages, requests, source, "list")
    parsed = src.mapInArrow(lambda it: parse_list_batches(it, source), LIST_SCHEMA[source])
    return parsed.dropDuplicates(["page_id"])


def parsed_once(parsed: DataFrame) -> DataFrame:
    """Parsed pages, written to the shared checkpoint folder. Page bodies go to
    Python in small batches, so its memory does not grow with the page table."""
    checkpoint_root(parsed.sparkSession)
    with settings(parsed.sparkSession, SMALL_BATCHES):
        return parsed.checkpoint()


def parsed_detail_pages(pages: DataFrame, requests: DataFrame) -> DataFrame:
    """Each stored book detail page holding an attribute table, once."""
    ship_package(pages.sparkSession)
    src = parse_candidates(pages, requests, BOOKS, "detail")
    return src.mapInArrow(parse_detail_batches, DETAIL_SCHEMA).dropDuplicates(["page_id"])


# ---------------------------------------------------------------------------
# Card and detail tables


def card_rows(parsed: DataFrame, source: str) -> DataFrame:
    """One row per card with its 1-based position on the page."""
    fields = AD_FIELDS if source == VEHICLES else BOOK_FIELDS
    rows = parsed.select("crawl_id", "page", F.size("cards").cast("long").alias("items_on_page"),
                         F.posexplode("cards").alias("_pos", "_c"))
    cols = ["crawl_id", "page", (F.col("_pos") + 1).cast("long").alias("position")]
    cols += [F.col(f"_c.{f}").alias(f) for f in fields]
    if source == BOOKS:
        cols.append("items_on_page")
    return rows.select(*cols)


def vehicle_cards(pages: DataFrame, requests: DataFrame) -> DataFrame:
    return card_rows(parsed_list_pages(pages, requests, VEHICLES), VEHICLES).select(*VEHICLE_CARD_COLUMNS)


def book_cards(pages: DataFrame, requests: DataFrame) -> DataFrame:
    return card_rows(parsed_list_pages(pages, requests, BOOKS), BOOKS).select(*BOOK_CARD_COLUMNS)


def book_details(pages: DataFrame, requests: DataFrame) -> DataFrame:
    """crawl_id, url, attributes (map) and the four detail fields per page."""
    d = parsed_detail_pages(pages, requests)
    return d.select("crawl_id", "url", F.map_from_entries("attributes").alias("attributes"),
                    *DETAIL_FIELDS)


def complete_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Exactly ``columns``, in that order; a field absent from every row is
    added as ''."""
    return df.select([F.col(c) if c in df.columns else F.lit("").alias(c) for c in columns])


# ---------------------------------------------------------------------------
# Stop rule and crawl outputs


def kept_pages(requests: DataFrame, parsed: dict[str, DataFrame]) -> DataFrame:
    """Per crawl, the requested list pages before the first empty one.

    A page is empty when it was not stored, has no body or holds no card.
    ``parsed`` maps a source to its parsed list pages. Output: crawl_id,
    page, url, cards.
    """
    front = frontier(requests)
    counts = None
    for source, p in parsed.items():
        c = p.select("crawl_id", "url", F.size("cards").cast("long").alias("cards"))
        counts = c if counts is None else counts.unionByName(c)
    sized = (front.join(counts, ["crawl_id", "url"], "left")
             .withColumn("cards", F.coalesce("cards", F.lit(0)).cast("long")))
    first_empty = sized.groupBy("crawl_id").agg(
        F.min(F.when(F.col("cards") == 0, F.col("page"))).alias("_stop"))
    return (sized.join(first_empty, "crawl_id")
            .where(F.col("_stop").isNull() | (F.col("page") < F.col("_stop")))
            .select("crawl_id", "page", "url", "cards"))


def collect_vehicles(pages: DataFrame, requests: DataFrame) -> DataFrame:
    """Raw ad rows of the pages each ad crawl keeps."""
    veh_requests = requests.where(F.col("source") == VEHICLES)
    parsed = parsed_once(parsed_list_pages(pages, veh_requests, VEHICLES))
    kept = kept_pages(veh_requests, {VEHICLES: parsed}).select("crawl_id", "page")
    cards = card_rows(parsed, VEHICLES).join(kept, ["crawl_id", "page"], "left_semi")
    return complete_columns(cards, VEHICLE_CARD_COLUMNS)


def collect_books(pages: DataFrame, requests: DataFrame, parsed: DataFrame | None = None) -> DataFrame:
    """Raw book rows of the pages each book crawl keeps, with the detail
    fields of the book's detail page when the request asked for details.
    ``parsed`` takes list pages that the caller has parsed already."""
    book_requests = requests.where(F.col("source") == BOOKS)
    if parsed is None:
        parsed = parsed_once(parsed_list_pages(pages, book_requests, BOOKS))
    kept = kept_pages(book_requests, {BOOKS: parsed}).select("crawl_id", "page")
    cards = card_rows(parsed, BOOKS).join(kept, ["crawl_id", "page"], "left_semi")
    wanted = book_requests.where(F.col("with_details")).select("crawl_id")
    details = (book_details(pages, book_requests).join(wanted, "crawl_id", "left_semi")
               .select("crawl_id", "url", *DETAIL_FIELDS))
    # A card without a link has no detail page; a NULL key keeps all of them
    # from meeting in one task.
    details = details.select(F.col("crawl_id").alias("_crawl"), F.col("url").alias("_url"), *DETAIL_FIELDS)
    same = (F.nullif("url", F.lit("")) == F.col("_url")) & (F.col("crawl_id") == F.col("_crawl"))
    return complete_columns(cards.join(details, same, "left"), RAW_BOOK_COLUMNS)


def detail_gaps(pages: DataFrame, requests: DataFrame) -> DataFrame:
    """Cards of book crawls that asked for details but got none: the card
    has no link, its detail page was never stored, came back without a body,
    or holds no attribute table. One row per card with the reason."""
    book_requests = requests.where((F.col("source") == BOOKS) & F.col("with_details"))
    parsed = parsed_once(parsed_list_pages(pages, book_requests, BOOKS))
    kept = kept_pages(book_requests, {BOOKS: parsed}).select("crawl_id", "page")
    cards = (card_rows(parsed, BOOKS).join(kept, ["crawl_id", "page"], "left_semi")
             .select("crawl_id", "page", "position", "url"))
    stored = (pages.where(F.col("kind") == "detail")
              .groupBy("crawl_id", "url")
              .agg(F.max(F.col("html").isNotNull()).alias("_has_body"),
                   F.max("status").alias("status")))
    found = book_details(pages, book_requests).select("crawl_id", "url", F.lit(True).alias("_ok"))
    j = cards.join(stored, ["crawl_id", "url"], "left").join(found, ["crawl_id", "url"], "left")
    reason = (F.when(F.col("url") == "", F.lit("no_link"))
              .when(F.col("_has_body").isNull(), F.lit("not_stored"))
              .when(~F.col("_has_body"), F.lit("no_body"))
              .when(F.col("_ok").isNull(), F.lit("no_table")))
    return (j.select("crawl_id", "page", "position", "url", "status", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def crawl_spans(pages: DataFrame) -> DataFrame:
    """Seconds between a crawl's first and last stored fetch, to 0.1 s."""
    span = F.col("_last").cast("double") - F.col("_first").cast("double")
    return (pages.groupBy("crawl_id")
            .agg(F.min("fetched_at").alias("_first"), F.max("fetched_at").alias("_last"))
            .select("crawl_id", F.round(span, 1).alias("duration_s")))


def coverage(requests: DataFrame, kept: DataFrame, books_raw: DataFrame) -> DataFrame:
    """Per request: pages requested, pages kept, cards on them and, for book
    crawls with details, the rows that received details."""
    k = kept.groupBy("crawl_id").agg(F.count(F.lit(1)).alias("pages_kept"),
                                     F.sum("cards").alias("cards"))
    d = (books_raw.where(F.col("review_count").isNotNull()).groupBy("crawl_id")
         .agg(F.count(F.lit(1)).alias("details")))
    return (requests.select("crawl_id", "source", "pages_requested", "with_details")
            .join(k, "crawl_id", "left").join(d, "crawl_id", "left")
            .select("crawl_id", "source", "pages_requested",
                    F.coalesce("pages_kept", F.lit(0)).cast("long").alias("pages_kept"),
                    F.coalesce("cards", F.lit(0)).cast("long").alias("cards"),
                    F.when((F.col("source") == BOOKS) & F.col("with_details"),
                           F.coalesce("details", F.lit(0))).otherwise(F.lit(0))
                    .cast("long").alias("details")))



def field_health(requests: DataFrame, cards: DataFrame, fields: list[str]) -> DataFrame:
    """Per crawl request and field: its cards, those that filled the field and
    those whose value cleaning could read; zeros for a crawl without cards.

    A card has its raw fields and, as ``typed``, a struct of the parsed ones.
    """
    counts = [F.count(F.lit(1)).alias("cards")]
    for f in fields:
        counts += [F.count_if(has_text(f)).alias(f"{f}_filled"),
                   F.count_if(has_text(f) & F.col("typed")[f].isNotNull()).alias(f"{f}_readable")]
    per_field = F.array(*(F.struct(
        F.lit(f).alias("field"), *(F.coalesce(c, F.lit(0)).alias(name) for c, name in (
            ("cards", "cards"), (f"{f}_filled", "filled"), (f"{f}_readable", "readable")))) for f in fields))
    return (requests.select("crawl_id", "source").join(cards.groupBy("crawl_id").agg(*counts), "crawl_id", "left")
            .select("crawl_id", "source", F.inline(per_field)))


def refetch_plan(pages: DataFrame, requests: DataFrame) -> DataFrame:
    """Pages that crawls still lack: crawl_id, kind ('list' or 'detail'), url,
    page, reason ('failed' or 'missing').

    A page is there when it was stored with a body and no server error. List
    pages are wanted up to the crawl's end, its first stored page without cards;
    detail pages where a book card before the end links to them and the request
    asked for details. ``page`` is the first list page that leads there.
    """
    stored = pages.groupBy("crawl_id", "kind", "url").agg(
        F.max(F.col("html").isNotNull() & (F.col("status") < 500)).alias("there"))
    parsed = {s: parsed_once(parsed_list_pages(pages, requests, s)) for s in (BOOKS, VEHICLES)}
    counts = reduce(DataFrame.unionByName, (p.select("crawl_id", "url", F.size("cards").alias("cards")) for p in parsed.values()))
    lists = (frontier(requests).join(stored.where("kind = 'list'").drop("kind"), ["crawl_id", "url"], "left")
             .join(counts, ["crawl_id", "url"], "left"))
    end = F.min(F.when(F.col("there") & (F.coalesce("cards", F.lit(0)) == 0), F.col("page")))
    wanted = (lists.join(lists.groupBy("crawl_id").agg(end.alias("end")), "crawl_id")
              .where("end is null or page < end").select("crawl_id", "url", "page", "there"))
    links = (parsed[BOOKS].select("crawl_id", "url", F.explode("cards.url").alias("target")).where("target <> ''")
             .join(wanted.where("there"), ["crawl_id", "url"])
             .join(requests.where((F.col("source") == BOOKS) & F.col("with_details")).select("crawl_id"), "crawl_id", "left_semi")
             .groupBy("crawl_id", F.col("target").alias("url")).agg(F.min("page").alias("page")))
    details = links.join(stored.where("kind = 'detail'").drop("kind"), ["crawl_id", "url"], "left")
    both = wanted.withColumn("kind", F.lit("list")).unionByName(details.withColumn("kind", F.lit("detail")))
    return both.where("not coalesce(there, false)").select(
        "crawl_id", "kind", "url", "page", F.when(F.col("there").isNull(), "missing").otherwise("failed").alias("reason"))
