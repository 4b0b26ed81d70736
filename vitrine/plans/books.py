"""Book-catalogue jobs over the raw book table: cleaning, audit and dashboard.

Each public function takes ``(spark, folder)`` and returns a lazy DataFrame;
the ``*_SQL`` constants restate the results in DuckDB SQL for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators import clean as C
from vitrine.operators import stats as S
from vitrine.plans.sqlparts import decimal_sql, digits_long_sql, squish_sql, strip_sql
from vitrine.session import checkpoint_root
from vitrine.sources import tables

# Facet choice used by the category-filtered dashboard queries.
DEFAULT_CATEGORIES = ["Mystery", "Travel"]


def _clean(spark: SparkSession, folder: str) -> DataFrame:
    return C.clean_books(tables.book_raw(spark, folder))


def clean_books(spark: SparkSession, folder: str) -> DataFrame:
    return _clean(spark, folder)


def duplicate_book_cards(spark: SparkSession, folder: str) -> DataFrame:
    return C.duplicate_book_cards(tables.book_raw(spark, folder))


def merge_book_crawls(spark: SparkSession, folder: str) -> DataFrame:
    """Every book of all crawls with the latest known value of each field."""
    return C.merge_crawls(_clean(spark, folder))


def kpis(clean: DataFrame) -> DataFrame:
    """Book count, mean price, mean rating and books in stock."""
    return clean.agg(
        F.count(F.lit(1)).alias("books"),
        F.avg("price").alias("mean_price"),
        F.avg("rating").cast("double").alias("mean_rating"),
        F.count_if(F.col("in_stock")).alias("in_stock"),
    )


def book_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return kpis(_clean(spark, folder))


def book_kpis_for_categories(spark: SparkSession, folder: str,
                             categories: list[str] | None = None) -> DataFrame:
    chosen = DEFAULT_CATEGORIES if categories is None else categories
    return kpis(S.facet_filter(_clean(spark, folder), "category", chosen))


def book_categories(spark: SparkSession, folder: str) -> DataFrame:
    return S.facet_values(_clean(spark, folder), "category")


def top_categories(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    return S.top_n(_clean(spark, folder), "category", n, "books", exclude=("",))


def ratings(clean: DataFrame) -> DataFrame:
    return (clean.where(F.col("rating").isNotNull()).groupBy("rating")
            .agg(F.count(F.lit(1)).alias("books")))


def count_by_rating(spark: SparkSession, folder: str) -> DataFrame:
    return ratings(_clean(spark, folder))


def box_stats(spark: SparkSession, folder: str) -> DataFrame:
    return S.box_stats(_clean(spark, folder), "rating", "price")


def box_stats_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Box statistics within 1 % of the exact ones. A slightly wrong quartile
    can move a whisker to a far price, so this takes exact quartiles too."""
    return box_stats(spark, folder)


def box_outliers(spark: SparkSession, folder: str) -> DataFrame:
    return S.box_outliers(_clean(spark, folder), "rating", "price",
                          ["crawl_id", "page", "position"])


def book_price_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return S.histogram(_clean(spark, folder), "price", "books")


def book_price_density(spark: SparkSession, folder: str) -> DataFrame:
    return S.kernel_density(_clean(spark, folder), "price")


def report_tables(clean: DataFrame, categories: list[str] | None = None) -> dict[str, DataFrame]:
    """The book dashboard: one facet filter, then headline numbers and the
    chart tables (price distribution, ratings, price by rating, top
    categories)."""
    rows = S.facet_filter(clean, "category", categories)
    box = S.box_stats(rows, "rating", "price")
    return {
        "kpis": kpis(rows),
        "price_histogram": S.histogram(rows, "price", "books"),
        "price_density": S.kernel_density(rows, "price"),
        "count_by_rating": ratings(rows),
        "box_stats": box,
        "box_outliers": S.box_outliers(rows, "rating", "price", ["crawl_id", "page", "position"], box),
        "top_categories": S.top_n(rows, "category", 10, "books", exclude=("",)),
    }


def book_report(spark: SparkSession, folder: str, categories: list[str] | None = None) -> DataFrame:
    """All book dashboard tables in one long table (chart, row, label, measure, value),
    over all books or those of the chosen categories."""
    from vitrine.plans.report import long_report
    # Every chart reads the filtered rows: materialise them once in the
    # shared checkpoint folder instead of re-running the cleaning per chart.
    checkpoint_root(spark)
    rows = S.facet_filter(_clean(spark, folder), "category", categories).checkpoint(eager=True)
    t = report_tables(rows)
    return long_report({
        "kpis": (t["kpis"], None, None, ["books", "mean_price", "mean_rating", "in_stock"]),
        "price_histogram": (t["price_histogram"], "bin", None, ["lower", "upper", "books"]),
        "price_density": (t["price_density"], "point", None, ["x", "density", "curve"]),
        "count_by_rating": (t["count_by_rating"], "rating", None, ["books"]),
        "box_stats": (t["box_stats"], "rating", None,
                      ["books", "q1", "median", "q3", "whisker_low", "whisker_high"]),
        "box_outliers": (t["box_outliers"], "rating", None, ["price"]),
        "top_categories": (t["top_categories"], "rank", "category", ["books"]),
    })


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the input tables.

CLEAN_BOOKS_SQL = f"""
WITH p AS (
  SELECT crawl_id, page, position,
    {strip_sql('title')} AS title,
    {decimal_sql('price')} AS price,
    coalesce(contains(lower(availability), 'in stock'), false) AS in_stock,
    items_on_page,
    CASE rating WHEN 'One' THEN 1 WHEN 'Two' THEN 2 WHEN 'Three' THEN 3 WHEN 'Four' THEN 4
                WHEN 'Five' THEN 5 END::BIGINT AS rating,
    {digits_long_sql('review_count')} AS review_count,
    CASE WHEN {squish_sql('description')} IN ('', 'nan') THEN NULL
         ELSE {squish_sql('description')} END AS description,
    {strip_sql('category')} AS category,
    {decimal_sql('tax')} AS tax,
    url
  FROM book_raw
)
SELECT crawl_id, page, position, title, price,
       CASE WHEN in_stock THEN 'En stock' ELSE 'Rupture de stock' END AS availability,
       in_stock, items_on_page, rating, review_count, description, category, tax, url
FROM p
QUALIFY row_number() OVER (PARTITION BY crawl_id, title, url ORDER BY page, position) = 1
"""

_CB = f"WITH clean_books AS ({CLEAN_BOOKS_SQL})"

DUPLICATE_BOOK_CARDS_SQL = f"""
WITH f AS ({CLEAN_BOOKS_SQL.replace(
    "QUALIFY row_number() OVER (PARTITION BY crawl_id, title, url ORDER BY page, position) = 1", "")}),
d AS (SELECT DISTINCT crawl_id, page, position, title, url FROM f),
k AS (SELECT *, first_value(page) OVER w AS kept_page, first_value(position) OVER w AS kept_position,
             row_number() OVER w AS rn
      FROM d WINDOW w AS (PARTITION BY crawl_id, title, url ORDER BY page, position))
SELECT crawl_id, page, position, kept_page, kept_position FROM k WHERE rn > 1
"""

BOOK_KPIS_SQL = f"""{_CB}
SELECT count(*) AS books, avg(price) AS mean_price, avg(rating)::DOUBLE AS mean_rating,
       count(*) FILTER (WHERE in_stock) AS in_stock
FROM clean_books
"""

BOOK_KPIS_FOR_CATEGORIES_SQL = f"""{_CB}
SELECT count(*) AS books, avg(price) AS mean_price, avg(rating)::DOUBLE AS mean_rating,
       count(*) FILTER (WHERE in_stock) AS in_stock
FROM clean_books WHERE category IN ('Mystery', 'Travel')
"""

BOOK_CATEGORIES_SQL = f"""{_CB}
SELECT DISTINCT category FROM clean_books WHERE category IS NOT NULL AND category <> ''
ORDER BY category
"""

TOP_CATEGORIES_SQL = f"""{_CB}
SELECT row_number() OVER (ORDER BY count(*) DESC, category) AS rank, category, count(*) AS books
FROM clean_books WHERE category IS NOT NULL AND category <> '' GROUP BY category
ORDER BY rank LIMIT 10
"""

COUNT_BY_RATING_SQL = f"""{_CB}
SELECT rating, count(*) AS books FROM clean_books WHERE rating IS NOT NULL GROUP BY rating
"""

BOX_STATS_SQL = f"""{_CB},
r AS (SELECT rating, price FROM clean_books WHERE rating IS NOT NULL AND price IS NOT NULL),
q AS (SELECT rating, count(*) AS books, quantile_cont(price, 0.25) AS q1,
             quantile_cont(price, 0.5) AS median, quantile_cont(price, 0.75) AS q3
      FROM r GROUP BY rating)
SELECT q.rating, books, q1, median, q3,
       least(min(price) FILTER (WHERE price >= q1 - 1.5 * (q3 - q1)), q1) AS whisker_low,
       greatest(max(price) FILTER (WHERE price <= q3 + 1.5 * (q3 - q1)), q3) AS whisker_high
FROM q JOIN r ON r.rating = q.rating
GROUP BY q.rating, books, q1, median, q3
"""

BOX_OUTLIERS_SQL = f"""{_CB},
r AS (SELECT crawl_id, page, position, rating, price FROM clean_books
      WHERE rating IS NOT NULL AND price IS NOT NULL),
q AS (SELECT rating, quantile_cont(price, 0.25) AS q1, quantile_cont(price, 0.75) AS q3
      FROM r GROUP BY rating),
w AS (SELECT q.rating,
             least(min(price) FILTER (WHERE price >= q1 - 1.5 * (q3 - q1)), q1) AS wl,
             greatest(max(price) FILTER (WHERE price <= q3 + 1.5 * (q3 - q1)), q3) AS wh
      FROM q JOIN r ON r.rating = q.rating GROUP BY q.rating, q1, q3)
SELECT crawl_id, page, position, r.rating, price FROM r JOIN w ON r.rating = w.rating
WHERE price < wl OR price > wh
"""

_PRICE_VALUES = f"""{_CB},
v AS (SELECT price AS x FROM clean_books WHERE price IS NOT NULL)"""

BOOK_PRICE_HISTOGRAM_SQL = f"""{_PRICE_VALUES},
s AS (SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
             CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi, count(*) AS n FROM v),
b AS (SELECT CAST(least(floor((x - lo) * 30 / (hi - lo)), 29) AS BIGINT) AS bin, count(*) AS c
      FROM v, s GROUP BY 1)
SELECT g.bin, lo + g.bin * ((hi - lo) / 30) AS lower, lo + (g.bin + 1) * ((hi - lo) / 30) AS upper,
       coalesce(c, 0) AS books
FROM s CROSS JOIN range(30) g(bin) LEFT JOIN b ON b.bin = g.bin WHERE n > 0
"""

BOOK_PRICE_DENSITY_SQL = f"""{_PRICE_VALUES},
s AS (SELECT min(x) AS lo, max(x) AS hi, count(*) AS n, stddev_samp(x) AS sd,
             stddev_samp(x) * pow(count(*), -0.2) AS h FROM v),
g AS (SELECT i AS point, lo + i * ((hi - lo) / 199) AS gx FROM s CROSS JOIN range(200) t(i)),
k AS (SELECT point, gx, sum(exp(-0.5 * pow((gx - x) / h, 2))) AS ks FROM g, v, s GROUP BY point, gx)
SELECT point, gx AS x, ks / (n * h * sqrt(2 * pi())) AS density,
       ks / (n * h * sqrt(2 * pi())) * n * (hi - lo) / 30 AS curve
FROM k, s WHERE n >= 2 AND sd > 0
"""

_LATEST_FIELDS = ",\n       ".join(
    f"first({c} ORDER BY crawl_id DESC, page, position) FILTER (WHERE {c}::VARCHAR <> '') AS {c}"
    for c in ("title", "price", "availability", "in_stock", "rating", "review_count", "description", "category", "tax"))

MERGE_BOOK_CRAWLS_SQL = f"""
WITH clean_books AS ({CLEAN_BOOKS_SQL})
SELECT url, {_LATEST_FIELDS},
       min(crawl_id) AS first_crawl, max(crawl_id) AS last_crawl, count(DISTINCT crawl_id) AS crawls
FROM clean_books WHERE url <> '' GROUP BY url
"""
