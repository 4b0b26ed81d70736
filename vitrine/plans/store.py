"""Store overview jobs: table shapes, latest runs and the store page.

Each public function takes ``(spark, folder)`` and returns a lazy DataFrame.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.operators import clean as C
from vitrine.plans import books as _books
from vitrine.plans import vehicles as _veh
from vitrine.sources import tables

# Input tables whose shape the store and raw-data pages show.
SHAPE_TABLES = ["vehicle_raw", "book_raw", "crawl_requests", "listing_pages", "run_log",
                "feedback_responses", "export_files"]
RECENT_RUNS = 10


def shapes(named: dict[str, DataFrame]) -> DataFrame:
    """One row per table: table_name, rows (every row counted), columns."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(name).alias("table_name"), "rows",
                     F.lit(len(df.columns)).cast("long").alias("columns"))
             for name, df in named.items()]
    return reduce(DataFrame.unionByName, parts)


def table_shape(spark: SparkSession, folder: str) -> DataFrame:
    return shapes({t: tables.read_table(spark, folder, t) for t in SHAPE_TABLES})


def latest_runs(log: DataFrame, n: int = RECENT_RUNS) -> DataFrame:
    """The ``n`` log rows with the largest id, newest first, id replaced by a
    1-based rank. Latest means largest id whatever the timestamps say."""
    top = log.orderBy(F.desc("id")).limit(n)
    rank = F.row_number().over(Window.orderBy(F.desc("id"))).cast("long")
    return top.select(rank.alias("rank"), "source", "pages_requested", "rows_written",
                      "duration_s", "executed_at")


def recent_runs(spark: SparkSession, folder: str) -> DataFrame:
    return latest_runs(tables.run_log(spark, folder))


def duplicate_rates(raw: DataFrame, clean: DataFrame, source: str) -> DataFrame:
    """Per crawl: raw rows (identical copies once), rows kept by the cleaning
    and the share removed, in percent with one decimal."""
    raw_n = (raw.select("crawl_id", "page", "position").distinct()
             .groupBy("crawl_id").agg(F.count(F.lit(1)).alias("raw_rows")))
    kept = clean.groupBy("crawl_id").agg(F.count(F.lit(1)).alias("clean_rows"))
    return (raw_n.join(kept, "crawl_id", "left")
            .select(F.lit(source).alias("source"), "crawl_id", "raw_rows",
                    F.coalesce("clean_rows", F.lit(0)).alias("clean_rows"))
            .withColumn("removed_pct",
                        F.round((F.col("raw_rows") - F.col("clean_rows")) * 100.0 / F.col("raw_rows"), 1)))


def crawl_duplicate_rate(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each crawl's raw ad and book rows the cleaning removes
    (duplicates, and for ads out-of-range years): a high rate flags sellers
    re-posting the same ad or a crawl that walked the same pages twice."""
    vr, br = tables.vehicle_raw(spark, folder), tables.book_raw(spark, folder)
    return duplicate_rates(vr, C.clean_vehicles(vr), "vehicules").unionByName(
        duplicate_rates(br, C.clean_books(br), "livres"))


def overview(books: DataFrame, vehicles: DataFrame, log: DataFrame) -> DataFrame:
    """Store page as one table: a 'table_rows' row per stored table and a
    'recent_runs' row per latest run (other columns NULL)."""
    counts = shapes({"books": books, "vehicles": vehicles, "run_log": log}).select(
        F.lit("table_rows").alias("section"), "table_name", "rows")
    runs = latest_runs(log).withColumn("section", F.lit("recent_runs"))
    return counts.unionByName(runs, allowMissingColumns=True).select(
        "section", "table_name", "rows", "rank", "source", "pages_requested", "rows_written",
        "duration_s", "executed_at")


def store_report(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of the cleaned book and ad tables and of the load log,
    plus the latest runs."""
    books = C.clean_books(tables.book_raw(spark, folder))
    vehicles = C.clean_vehicles(tables.vehicle_raw(spark, folder))
    return overview(books, vehicles, tables.run_log(spark, folder))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the input tables.

TABLE_SHAPE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows, "
    f"(SELECT count(*) FROM (DESCRIBE {t})) AS columns FROM {t}"
    for t in SHAPE_TABLES)

RECENT_RUNS_SQL = """
SELECT row_number() OVER (ORDER BY id DESC) AS rank, source, pages_requested, rows_written,
       duration_s, executed_at
FROM run_log ORDER BY id DESC LIMIT 10
"""

CRAWL_DUPLICATE_RATE_SQL = f"""
WITH cv AS ({_veh.CLEAN_VEHICLES_SQL}), cb AS ({_books.CLEAN_BOOKS_SQL}),
rv AS (SELECT crawl_id, count(*) AS raw_rows FROM (SELECT DISTINCT crawl_id, page, position
       FROM vehicle_raw) GROUP BY crawl_id),
rb AS (SELECT crawl_id, count(*) AS raw_rows FROM (SELECT DISTINCT crawl_id, page, position
       FROM book_raw) GROUP BY crawl_id),
kv AS (SELECT crawl_id, count(*) AS n FROM cv GROUP BY crawl_id),
kb AS (SELECT crawl_id, count(*) AS n FROM cb GROUP BY crawl_id)
SELECT 'vehicules' AS source, rv.crawl_id, raw_rows, coalesce(n, 0) AS clean_rows,
       round((raw_rows - coalesce(n, 0)) * 100.0 / raw_rows, 1) AS removed_pct
FROM rv LEFT JOIN kv ON kv.crawl_id = rv.crawl_id
UNION ALL
SELECT 'livres', rb.crawl_id, raw_rows, coalesce(n, 0),
       round((raw_rows - coalesce(n, 0)) * 100.0 / raw_rows, 1)
FROM rb LEFT JOIN kb ON kb.crawl_id = rb.crawl_id
"""
