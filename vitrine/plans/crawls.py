"""Crawl jobs over crawl requests and stored pages.

Each public function takes ``(spark, folder)`` and returns a lazy DataFrame.
Parsing runs once per stored page in Python workers; the rest is planned by
Spark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.text import GEARBOX_UNKNOWN
from vitrine.operators import clean as C
from vitrine.operators import crawl as X
from vitrine.operators import spec
from vitrine.session import new_work_dir
from vitrine.sinks.store import Store
from vitrine.sources import tables
from vitrine.sources.tables import table_stream
from vitrine.streaming import crawls as STREAM


def _inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return tables.listing_pages(spark, folder), tables.crawl_requests(spark, folder)


def page_frontier(spark: SparkSession, folder: str) -> DataFrame:
    return X.frontier(tables.crawl_requests(spark, folder)).select("crawl_id", "page", "url")


def until_empty_page(spark: SparkSession, folder: str) -> DataFrame:
    pages, requests = _inputs(spark, folder)
    parsed = {s: X.parsed_list_pages(pages, requests, s) for s in (X.BOOKS, X.VEHICLES)}
    return X.kept_pages(requests, parsed)


def extract_vehicle_cards(spark: SparkSession, folder: str) -> DataFrame:
    return X.vehicle_cards(*_inputs(spark, folder))


def extract_book_cards(spark: SparkSession, folder: str) -> DataFrame:
    return X.book_cards(*_inputs(spark, folder))


def extract_book_links(spark: SparkSession, folder: str) -> DataFrame:
    return X.book_cards(*_inputs(spark, folder)).select("crawl_id", "page", "position", "url")


def extract_attribute_table(spark: SparkSession, folder: str) -> DataFrame:
    return X.book_details(*_inputs(spark, folder)).select("crawl_id", "url", "attributes")


def extract_book_details(spark: SparkSession, folder: str) -> DataFrame:
    return X.book_details(*_inputs(spark, folder)).select(
        "crawl_id", "url", "review_count", "tax", "category", "description")


def collect_vehicles(spark: SparkSession, folder: str) -> DataFrame:
    return X.collect_vehicles(*_inputs(spark, folder))


def collect_books(spark: SparkSession, folder: str) -> DataFrame:
    return X.collect_books(*_inputs(spark, folder))


def crawl_page_coverage(spark: SparkSession, folder: str) -> DataFrame:
    pages, requests = _inputs(spark, folder)
    parsed = {X.BOOKS: X.parsed_once(X.parsed_list_pages(pages, requests, X.BOOKS)),
              X.VEHICLES: X.parsed_list_pages(pages, requests, X.VEHICLES)}
    kept = X.kept_pages(requests, parsed)
    return X.coverage(requests, kept, X.collect_books(pages, requests, parsed[X.BOOKS]))


def detail_fetch_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Book cards of detail-enabled crawls that received no details, with
    the reason (no link, page not stored, no body, no attribute table)."""
    return X.detail_gaps(*_inputs(spark, folder))


def crawl_field_health(spark: SparkSession, folder: str) -> DataFrame:
    """How well each crawl's cards filled their fields and could be read. A
    field that stops being filled tells that the site's markup changed."""
    pages, requests = _inputs(spark, folder)
    ads = C.with_typed(X.collect_vehicles(pages, requests), C.parsed_vehicles, X.AD_FIELDS)
    gearbox = F.nullif(F.col("typed.gearbox"), F.lit(GEARBOX_UNKNOWN))
    ads = ads.withColumn("typed", F.col("typed").withField("gearbox", gearbox))
    fields = X.BOOK_FIELDS + X.DETAIL_FIELDS
    cards = C.with_typed(X.collect_books(pages, requests), C.typed_books, fields)
    return X.field_health(requests.where(F.col("source") == X.VEHICLES), ads, X.AD_FIELDS).unionByName(
        X.field_health(requests.where(F.col("source") == X.BOOKS), cards, fields))


def plan_refetch(spark: SparkSession, folder: str) -> DataFrame:
    """Every page to fetch so that interrupted or partly failed crawls are complete."""
    return X.refetch_plan(*_inputs(spark, folder))


def track_book_prices(spark: SparkSession, folder: str) -> DataFrame:
    """When each price and stock state of every book held, over all crawls."""
    pages, requests = _inputs(spark, folder)
    books = C.clean_books(X.collect_books(pages, requests))
    return C.price_periods(books.join(requests.select("crawl_id", "requested_at"), "crawl_id"))


def run_rows(pages: DataFrame, requests: DataFrame) -> DataFrame:
    """Per crawl: the number of rows left after cleaning its collected rows."""
    veh = C.clean_vehicles(X.collect_vehicles(pages, requests))
    bks = C.clean_books(X.collect_books(pages, requests))
    counted = veh.select("crawl_id").unionByName(bks.select("crawl_id"))
    return counted.groupBy("crawl_id").agg(F.count(F.lit(1)).alias("rows_written"))


def log_entries(pages: DataFrame, requests: DataFrame, executed_at=None) -> DataFrame:
    """One load-log entry per crawl request: source, pages requested, rows
    kept after cleaning, duration (span of the crawl's stored fetches) and
    the time the entry is written."""
    stamp = executed_at if executed_at is not None else F.current_timestamp()
    return (requests.select("crawl_id", "source", "pages_requested")
            .join(run_rows(pages, requests), "crawl_id", "left")
            .join(X.crawl_spans(pages), "crawl_id", "left")
            .select("crawl_id", "source", "pages_requested",
                    F.coalesce("rows_written", F.lit(0)).cast("long").alias("rows_written"),
                    F.coalesce("duration_s", F.lit(0.0)).alias("duration_s"),
                    stamp.alias("executed_at")))


def log_runs(spark: SparkSession, folder: str) -> DataFrame:
    return log_entries(*_inputs(spark, folder))


def extract_by_spec(spark: SparkSession, folder: str) -> DataFrame:
    """Uncleaned records of stored pages, driven by every stored selector spec."""
    return spec.extract_by_spec(tables.scrape_specs(spark, folder), tables.listing_pages(spark, folder))


def run_scrape_specs(spark: SparkSession, folder: str) -> DataFrame:
    """Run every stored spec from the list pages on, follow its links to detail
    pages, save each spec's records as a raw export and return all values."""
    specs, pages = tables.scrape_specs(spark, folder), tables.listing_pages(spark, folder)
    rows = spec.walk_specs(specs, pages.where("kind = 'list'"), pages.where("kind = 'detail'"))
    rows = rows.checkpoint()  # exported and returned
    spec.write_raw_exports(specs, rows, new_work_dir(spark, "raw-exports"))
    return rows


def monitor_crawls_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Read the stored pages as a stream until caught up; returns fetches,
    failures and cards per source and hour."""
    work = new_work_dir(spark, "crawl-hours")
    pages = table_stream(spark, folder, "listing_pages")
    store = Store(spark, f"{work}/store")
    watching = STREAM.watch(STREAM.crawl_hours(pages, tables.crawl_requests(spark, folder)), store, f"{work}/checkpoint")
    watching.awaitTermination()
    return store.read("crawl_hours")
