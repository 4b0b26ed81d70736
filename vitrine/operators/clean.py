"""Cleaning jobs: raw scraped text rows to typed, deduplicated tables.

Scrape order is carried explicitly as ``(page, position)`` within a crawl, so
"keep the first of each duplicate group" is well defined on any partitioning.
Deduplication is a ``row_number() == 1`` window: Spark trims every map
partition to one row per key before the shuffle (``WindowGroupLimit``), so a
key repeated millions of times costs one row per partition in the exchange.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions import text as T
from vitrine.operators.skew import lookup_join

ORDER = ["page", "position"]

VEHICLE_COLUMNS = ["crawl_id", "page", "position", "brand", "model", "year", "price",
                   "mileage", "gearbox", "region", "fuel", "posted", "title"]
VEHICLE_DEDUPE_KEYS = ["crawl_id", "title", "price", "mileage"]

BOOK_COLUMNS = ["crawl_id", "page", "position", "title", "price", "availability", "in_stock",
                "items_on_page", "rating", "review_count", "description", "category", "tax", "url"]
BOOK_DEDUPE_KEYS = ["crawl_id", "title", "url"]

YEAR_MIN, YEAR_MAX = 1950, 2030


def keep_first(df: DataFrame, keys: list[str], order: list[str] = ORDER) -> DataFrame:
    """First row of each key group by ``order``; NULL keys compare equal."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def parsed_vehicles(raw: DataFrame, keys: tuple[str, ...] = ("crawl_id", *ORDER)) -> DataFrame:
    """Parse every raw ad field; a price of 0 is none. ``keys`` are carried along."""
    typed = raw.select(
        *keys,
        T.parse_integer("price").alias("price"),
        T.parse_integer("mileage").alias("mileage"),
        T.gearbox_label("gearbox").alias("gearbox"),
        T.blank_to_null(T.strip("region")).alias("region"),
        T.fuel_type("fuel").alias("fuel"),
        "posted", "title",
    )
    return T.with_title_parts(typed).select(
        *keys, "brand", "model", "year",
        F.nullif("price", F.lit(0)).alias("price"),
        "mileage", "gearbox", "region", "fuel", "posted", "title",
    )


def typed_vehicles(raw: DataFrame, keys: tuple[str, ...] = ("crawl_id", *ORDER)) -> DataFrame:
    """Parsed ads within the year range, or without a year, before
    deduplication."""
    return parsed_vehicles(raw, keys).where(F.coalesce(F.col("year").between(YEAR_MIN, YEAR_MAX), F.lit(True)))


def clean_vehicles(raw: DataFrame) -> DataFrame:
    """Typed, year-filtered ads; within a crawl, one ad per (title, price,
    mileage), the first in scrape order."""
    return keep_first(typed_vehicles(raw), VEHICLE_DEDUPE_KEYS).select(*VEHICLE_COLUMNS)


def typed_books(raw: DataFrame, keys: tuple[str, ...] = ("crawl_id", *ORDER)) -> DataFrame:
    """Parse every raw book field, before deduplication. ``keys`` are carried
    along."""
    stock = T.stock_flag("availability")
    return raw.select(
        *keys,
        T.strip("title").alias("title"),
        T.parse_decimal("price").alias("price"),
        T.stock_label(stock).alias("availability"),
        stock.alias("in_stock"),
        "items_on_page",
        T.rating_value("rating").alias("rating"),
        T.parse_integer("review_count").alias("review_count"),
        T.blank_to_null(T.squish("description")).alias("description"),
        T.strip("category").alias("category"),
        T.parse_decimal("tax").alias("tax"),
        "url",
    )


def with_typed(raw: DataFrame, parse, fields: list[str]) -> DataFrame:
    """Raw rows with what ``parse`` makes of their ``fields`` in a struct
    ``typed``. The raw fields pass through the parsing under other names."""
    kept = {f: f"raw_{f}" for f in fields}
    both = parse(raw.withColumns({new: F.col(f) for f, new in kept.items()}), ("crawl_id", *kept.values()))
    return both.select("crawl_id", F.struct(*fields).alias("typed"), *(F.col(new).alias(f) for f, new in kept.items()))


def clean_books(raw: DataFrame) -> DataFrame:
    """Typed books; within a crawl, one book per (stripped title, url), the
    first in scrape order. No other row is dropped."""
    return keep_first(typed_books(raw), BOOK_DEDUPE_KEYS).select(*BOOK_COLUMNS)


def merge_crawls(clean: DataFrame) -> DataFrame:
    """All crawls' clean books as one table, one row per url.

    Each field by itself takes its value from the latest crawl that has one,
    within it from the first row in scrape order, so a crawl without details
    loses none. NULL and '' are no values; rows without a url are left out.
    An ordered maximum per field needs no sorted group, so a url that every
    crawl shows costs one row per map task.
    """
    place = F.struct("crawl_id", (-F.col("page")).alias("page"), (-F.col("position")).alias("position"))

    def latest(field: str) -> Column:
        known = F.col(field).isNotNull() & (F.col(field).cast("string") != "")
        return F.max(F.when(known, F.struct(place.alias("place"), F.col(field).alias("value")))).value.alias(field)

    fields = [latest(c) for c in ("title", "price", "availability", "in_stock", "rating", "review_count",
                                  "description", "category", "tax")]
    return clean.where("url <> ''").groupBy("url").agg(
        *fields, F.min("crawl_id").alias("first_crawl"), F.max("crawl_id").alias("last_crawl"),
        F.count_distinct("crawl_id").alias("crawls"))


def price_periods(sightings: DataFrame) -> DataFrame:
    """Runs of successive sightings of a book with one price and stock state.

    ``sightings`` are clean book rows with their crawl's ``requested_at``. Rows
    without url or price are left out; of several rows of a url in a crawl the
    first counts. Returns url, period (1, 2, 3 ...), price, in_stock, first_seen,
    last_seen, crawls, and change, the difference to the price before.
    """
    seen = keep_first(sightings.where("url <> '' and price is not null"), ["crawl_id", "url"])
    in_time = Window.partitionBy("url").orderBy("requested_at", "crawl_id")
    state, before = F.struct("price", "in_stock"), F.lag(F.struct("price", "in_stock")).over(in_time)
    marked = seen.withColumn("starts", F.when(state.eqNullSafe(before), 0).otherwise(1))
    periods = (marked.withColumn("period", F.sum("starts").over(in_time)).groupBy("url", "period")
               .agg(F.first("price").alias("price"), F.first("in_stock").alias("in_stock"), F.min("requested_at").alias("first_seen"),
                    F.max("requested_at").alias("last_seen"), F.count(F.lit(1)).alias("crawls")))
    return periods.withColumn("change", F.col("price") - F.lag("price").over(Window.partitionBy("url").orderBy("period")))


def duplicate_audit(typed: DataFrame, keys: list[str]) -> DataFrame:
    """Rows removed by keep-first deduplication, each with the (page, position)
    of the row kept in its place.

    The kept position per key is a partially aggregated ``min``; pairing every
    removed row with it is a salted join so a hot key is split across tasks.
    Identical repeated rows (same crawl, page, position) are reported once.
    """
    rows = typed.select(*keys, *[c for c in ORDER if c not in keys])
    if "crawl_id" not in keys:
        raise ValueError("deduplication keys must include crawl_id")
    kept = (rows.groupBy(*keys)
            .agg(F.min(F.struct(*ORDER)).alias("_kept"), F.count(F.lit(1)).alias("_n")))
    joined = lookup_join(rows, kept, keys, weight="_n", salt_cols=ORDER)
    removed = joined.where(F.struct(*ORDER) != F.col("_kept"))
    return (removed.select("crawl_id", "page", "position",
                           F.col("_kept.page").alias("kept_page"),
                           F.col("_kept.position").alias("kept_position"))
            .dropDuplicates(["crawl_id", "page", "position"]))


def duplicate_vehicle_ads(raw: DataFrame) -> DataFrame:
    return duplicate_audit(typed_vehicles(raw), VEHICLE_DEDUPE_KEYS)


def duplicate_book_cards(raw: DataFrame) -> DataFrame:
    return duplicate_audit(typed_books(raw), BOOK_DEDUPE_KEYS)


def vehicle_titles(raw: DataFrame) -> DataFrame:
    """Each distinct non-NULL raw title with its year, brand and model."""
    titles = raw.select("title").where(F.col("title").isNotNull()).distinct()
    return T.with_title_parts(titles).select("title", "year", "brand", "model")
