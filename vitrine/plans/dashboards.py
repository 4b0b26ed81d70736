"""Dashboards over the store: load a source's crawls, then compute every chart
from what is stored.

A dashboard is one long table, a row per number drawn: ``chart``, ``item`` (the
bar, bin, point, category or row that the number belongs to; '' for headline
numbers), ``measure`` and ``value``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.text import GEARBOX_UNKNOWN
from vitrine.operators import crawl as X
from vitrine.operators import stats as S
from vitrine.plans import books, exports, vehicles
from vitrine.plans.ingest import fresh_store
from vitrine.sinks.store import Store

NEGLIGIBLE = 1e-12  # density values below this are rounding noise


def chart(name: str, df: DataFrame, item: str | None, measures: list[str], series: str | None = None) -> DataFrame:
    """One row per result row and measure. Measures of one result row stand in
    one array, so the chart is computed once."""
    def number(measure: str) -> Column:
        value = F.col(measure).cast("double")
        return F.when(value < NEGLIGIBLE, F.lit(0.0)).otherwise(value) if measure in ("density", "curve") else value

    numbers = F.array(*(F.struct(F.lit(m).alias("measure"), number(m).alias("value")) for m in measures))
    return df.select(F.lit(name).alias("chart"), (F.col(item).cast("string") if item else F.lit("")).alias("item"),
                     (F.col(series) if series else F.lit(None).cast("string")).alias("series"), F.inline(numbers))


def vehicle_rows(store: Store, csv_rows: DataFrame) -> DataFrame:
    """Ads to draw, each with a name in ``ad``: the stored ones, else those of
    cleaned CSV exports. Both have the columns of a clean ad."""
    columns = exports.VEHICLE_EXPORT_COLUMNS
    stored = store.read("vehicles")
    if not stored.isEmpty():
        return stored.select(F.col("id").cast("string").alias("ad"), *columns)
    return csv_rows.select(F.concat_ws("#", "path", F.col("record").cast("string")).alias("ad"), *columns)


def vehicle_dashboard(ads: DataFrame) -> DataFrame:
    """The whole ad dashboard. Without ads it has no rows."""
    miles = vehicles._mileage_values(ads)
    parts = [
        chart("vehicle_kpis", vehicles.kpis(ads).where("ads > 0"), None,
              ["ads", "median_price", "median_mileage", "brands"]),
        chart("top_brands", S.top_n(ads, "brand", 10, "ads"), "brand", ["rank", "ads"]),
        chart("median_price_top_brands", vehicles.median_price_by_top_brands(ads), "brand",
              ["rank", "ads", "median_price_m"]),
        chart("price_by_year", ads.where("year IS NOT NULL AND price IS NOT NULL"), "ad", ["year", "price"], "gearbox"),
        chart("gearbox_share", S.share_by(ads, "gearbox", GEARBOX_UNKNOWN, "ads"), "gearbox", ["ads", "share"]),
        chart("mileage_histogram", S.histogram(miles, "mileage", "ads"), "bin", ["lower", "upper", "ads"]),
        chart("mileage_density", S.kernel_density(miles, "mileage"), "point", ["x", "density", "curve"]),
        chart("top_regions", S.top_n(ads, "region", 10, "ads"), "region", ["rank", "ads"]),
    ]
    return reduce(DataFrame.unionByName, parts).select("chart", "item", "measure", "series", "value")


def book_dashboard(rows: DataFrame) -> DataFrame:
    """The whole book dashboard over stored books. Without books it has no rows."""
    box = S.box_stats(rows, "rating", "price")
    parts = [
        chart("book_kpis", books.kpis(rows).where("books > 0"), None, ["books", "mean_price", "mean_rating", "in_stock"]),
        chart("book_price_histogram", S.histogram(rows, "price", "books"), "bin", ["lower", "upper", "books"]),
        chart("book_price_density", S.kernel_density(rows, "price"), "point", ["x", "density", "curve"]),
        chart("count_by_rating", books.ratings(rows), "rating", ["books"]),
        chart("top_categories", S.top_n(rows, "category", 10, "books", exclude=("",)), "category", ["rank", "books"]),
        chart("box_stats", box, "rating", ["books", "q1", "median", "q3", "whisker_low", "whisker_high"]),
        chart("box_outliers", S.box_outliers(rows, "rating", "price", ["id"], box), "id", ["rating", "price"]),
    ]
    return reduce(DataFrame.unionByName, parts).select("chart", "item", "measure", "value")


def store_vehicle_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """Load every ad crawl into a fresh store and compute the ad dashboard from
    the stored rows, or from the cleaned CSV exports if the load stored none."""
    store = fresh_store(spark, folder, X.VEHICLES)
    return vehicle_dashboard(vehicle_rows(store, exports.read_clean_csv(spark, folder)))


def store_book_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """Load every book crawl into a fresh store and compute the book dashboard
    from the stored rows."""
    return book_dashboard(fresh_store(spark, folder, X.BOOKS).read("books"))
