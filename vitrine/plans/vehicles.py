"""Ad-site jobs over the raw ad table: cleaning, audits and dashboard tables.

Each public function takes ``(spark, folder)`` where ``folder`` holds the
input tables, and returns a lazy DataFrame. The ``*_SQL`` constants restate
the same results in DuckDB SQL over the input tables, as an independent
check used by the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.functions.text import GEARBOX_UNKNOWN
from vitrine.operators import clean as C
from vitrine.operators import stats as S
from vitrine.operators.ids import stamp_ids
from vitrine.operators.market import estimate_prices
from vitrine.operators.quantiles import bucket_quantiles, exact_quantiles
from vitrine.plans.sqlparts import digits_long_sql, squish_sql, strip_sql
from vitrine.session import checkpoint_root
from vitrine.sources import tables

# Facet choice used by the brand-filtered dashboard queries.
DEFAULT_BRANDS = ["Peugeot", "Ford"]
MILEAGE_MAX = 600_000


def _clean(spark: SparkSession, folder: str) -> DataFrame:
    return C.clean_vehicles(tables.vehicle_raw(spark, folder))


def split_vehicle_titles(spark: SparkSession, folder: str) -> DataFrame:
    return C.vehicle_titles(tables.vehicle_raw(spark, folder))


def clean_vehicles(spark: SparkSession, folder: str) -> DataFrame:
    return _clean(spark, folder)


def duplicate_vehicle_ads(spark: SparkSession, folder: str) -> DataFrame:
    return C.duplicate_vehicle_ads(tables.vehicle_raw(spark, folder))


def stamp_vehicle_ids(spark: SparkSession, folder: str) -> DataFrame:
    clean = _clean(spark, folder).select("crawl_id", "page", "position")
    return stamp_ids(clean, ["crawl_id", "page", "position"])


def kpis(clean: DataFrame, approx: bool = False) -> DataFrame:
    """Ad count, median price, median mileage (no range filter) and the
    number of distinct brands ('' counts as a brand).

    The medians of both columns come from one pass over the two stacked
    columns. The counts and the medians are one-row tables folded together by
    a union and one aggregation (no join).
    """
    counts = [F.count(F.lit(1)).alias("ads"), F.count_distinct("brand").alias("brands")]
    quantiles = bucket_quantiles if approx else exact_quantiles
    stacked = clean.select(F.inline(F.array(
        F.struct(F.lit("price").alias("_m"), F.col("price").cast("double").alias("_x")),
        F.struct(F.lit("mileage").alias("_m"), F.col("mileage").cast("double").alias("_x")))))
    med = quantiles(stacked, ["_m"], "_x", [0.5], ["_med"])
    meds = med.agg(F.max(F.when(F.col("_m") == "price", F.col("_med"))).alias("median_price"),
                   F.max(F.when(F.col("_m") == "mileage", F.col("_med"))).alias("median_mileage"))
    both = clean.agg(*counts).unionByName(meds, allowMissingColumns=True)
    return both.agg(*(F.max(c).alias(c) for c in ("ads", "median_price", "median_mileage", "brands")))


def vehicle_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return kpis(_clean(spark, folder))


def vehicle_kpis_approx(spark: SparkSession, folder: str) -> DataFrame:
    return kpis(_clean(spark, folder), approx=True)


def vehicle_kpis_for_brands(spark: SparkSession, folder: str,
                            brands: list[str] | None = None) -> DataFrame:
    chosen = DEFAULT_BRANDS if brands is None else brands
    return kpis(S.facet_filter(_clean(spark, folder), "brand", chosen))


def vehicle_brands(spark: SparkSession, folder: str) -> DataFrame:
    return S.facet_values(_clean(spark, folder), "brand")


def top_brands(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    return S.top_n(_clean(spark, folder), "brand", n, "ads")


def top_regions(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    return S.top_n(_clean(spark, folder), "region", n, "ads")


def median_price_by_top_brands(clean: DataFrame, n: int = 10, approx: bool = False) -> DataFrame:
    """Median price in millions of the ``n`` brands with most priced ads.

    Exact: the top-``n`` list is tiny by construction, so it is broadcast into
    a semi join that keeps only those brands' rows before the median shuffle.
    Approximate: one aggregation gives every brand's count and median.
    """
    priced = clean.where(F.col("brand").isNotNull() & F.col("price").isNotNull())
    if approx:
        med = (bucket_quantiles(priced, ["brand"], "price", [0.5], ["_m"], count_name="ads")
               .orderBy(F.desc("ads"), F.asc("brand")).limit(n))
    else:
        top = S.top_n(priced, "brand", n, "ads").select("brand")
        rows = priced.join(F.broadcast(top), "brand", "left_semi")
        med = exact_quantiles(rows, ["brand"], "price", [0.5], ["_m"], count_name="ads")
    med = med.select("brand", "ads", (F.col("_m") / 1_000_000).alias("median_price_m"))
    rank = F.row_number().over(Window.orderBy(F.desc("median_price_m"), F.asc("brand")))
    return med.select(rank.cast("long").alias("rank"), "brand", "ads", "median_price_m")


def median_price_top_brands(spark: SparkSession, folder: str) -> DataFrame:
    return median_price_by_top_brands(_clean(spark, folder))


def median_price_top_brands_approx(spark: SparkSession, folder: str) -> DataFrame:
    return median_price_by_top_brands(_clean(spark, folder), approx=True).select(
        "brand", "ads", "median_price_m", "rank")


def gearbox_share(spark: SparkSession, folder: str) -> DataFrame:
    return S.share_by(_clean(spark, folder), "gearbox", GEARBOX_UNKNOWN, "ads")


def scatter_price_year(clean: DataFrame) -> DataFrame:
    return (clean.where(F.col("year").isNotNull() & F.col("price").isNotNull())
            .select("crawl_id", "page", "position", "year", "price", "gearbox"))


def price_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return scatter_price_year(_clean(spark, folder))


def _mileage_values(clean: DataFrame) -> DataFrame:
    return clean.where(F.col("mileage").between(0, MILEAGE_MAX)).select("mileage")


def mileage_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return S.histogram(_mileage_values(_clean(spark, folder)), "mileage", "ads")


def mileage_density(spark: SparkSession, folder: str) -> DataFrame:
    return S.kernel_density(_mileage_values(_clean(spark, folder)), "mileage")


def brand_year_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Median ad price per brand and model year (clean ads having brand,
    year and price): the price-by-year chart summarised per brand, so price
    trends stay readable on very large ad tables."""
    clean = _clean(spark, folder)
    rows = clean.where(F.col("brand").isNotNull() & F.col("year").isNotNull()
                       & F.col("price").isNotNull())
    return exact_quantiles(rows, ["brand", "year"], "price", [0.5], ["median_price"],
                           count_name="ads")


def estimate_ad_prices(spark: SparkSession, folder: str) -> DataFrame:
    """A market price for every clean ad, priced or not."""
    checkpoint_root(spark)
    return estimate_prices(_clean(spark, folder).checkpoint())  # read once per group


def report_tables(clean: DataFrame, brands: list[str] | None = None) -> dict[str, DataFrame]:
    """The ad dashboard: one facet filter, then headline numbers and six
    chart tables. The filtered rows feed every table, so callers running
    all of them should persist ``clean`` first."""
    rows = S.facet_filter(clean, "brand", brands)
    miles = _mileage_values(rows)
    return {
        "kpis": kpis(rows),
        "top_brands": S.top_n(rows, "brand", 10, "ads"),
        "median_price_top_brands": median_price_by_top_brands(rows),
        "price_by_year": scatter_price_year(rows),
        "gearbox_share": S.share_by(rows, "gearbox", GEARBOX_UNKNOWN, "ads"),
        "mileage_histogram": S.histogram(miles, "mileage", "ads"),
        "mileage_density": S.kernel_density(miles, "mileage"),
        "top_regions": S.top_n(rows, "region", 10, "ads"),
    }


def vehicle_report(spark: SparkSession, folder: str, brands: list[str] | None = None) -> DataFrame:
    """All dashboard tables in one long table (chart, row, label, measure, value),
    over all ads or those of the chosen brands."""
    from vitrine.plans.report import long_report
    # Every chart reads the filtered rows: materialise them once in the
    # shared checkpoint folder instead of re-running the cleaning per chart.
    checkpoint_root(spark)
    rows = S.facet_filter(_clean(spark, folder), "brand", brands).checkpoint(eager=True)
    t = report_tables(rows)
    # A point's measures share its label: the ad's place in the crawl and its gearbox.
    points = t["price_by_year"].withColumn("point", F.concat_ws("/", "crawl_id", "page", "position", "gearbox"))
    return long_report({
        "kpis": (t["kpis"], None, None, ["ads", "median_price", "median_mileage", "brands"]),
        "top_brands": (t["top_brands"], "rank", "brand", ["ads"]),
        "median_price_top_brands": (t["median_price_top_brands"], "rank", "brand",
                                    ["ads", "median_price_m"]),
        "price_by_year": (points, None, "point", ["year", "price"]),
        "gearbox_share": (t["gearbox_share"], None, "gearbox", ["ads", "share"]),
        "mileage_histogram": (t["mileage_histogram"], "bin", None, ["lower", "upper", "ads"]),
        "mileage_density": (t["mileage_density"], "point", None, ["x", "density", "curve"]),
        "top_regions": (t["top_regions"], "rank", "region", ["ads"]),
    })


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the input tables.

CLEAN_VEHICLES_SQL = f"""
WITH t AS (
  SELECT *, {squish_sql('title')} AS sq FROM vehicle_raw
), y AS (
  SELECT *, regexp_extract(sq, '^((?:19|20)[0-9]{{2}})(?:[^\\p{{L}}\\p{{N}}_]|$)', 1) AS ytxt FROM t
), r AS (
  SELECT *, CASE WHEN ytxt <> '' THEN regexp_replace(substr(sq, 5), '^ ', '') ELSE sq END AS rest FROM y
), c AS (
  SELECT *, CASE
      WHEN starts_with(lower(rest), 'land rover') THEN 'Land Rover'
      WHEN starts_with(lower(rest), 'alfa romeo') THEN 'Alfa Romeo'
      WHEN starts_with(lower(rest), 'aston martin') THEN 'Aston Martin'
      WHEN starts_with(lower(rest), 'great wall') THEN 'Great Wall'
      WHEN starts_with(lower(rest), 'mercedes benz') THEN 'Mercedes Benz'
      WHEN starts_with(lower(rest), 'mercedes-benz') THEN 'Mercedes-Benz'
      WHEN starts_with(lower(rest), 'range rover') THEN 'Range Rover'
      WHEN starts_with(lower(rest), 'rolls royce') THEN 'Rolls Royce'
    END AS cb FROM r
), p AS (
  SELECT crawl_id, page, position, title, posted,
    CASE WHEN coalesce(sq, '') = '' THEN NULL WHEN ytxt <> '' THEN CAST(ytxt AS BIGINT) END AS year,
    CASE WHEN coalesce(sq, '') = '' THEN NULL WHEN cb IS NOT NULL THEN cb
         ELSE split_part(rest, ' ', 1) END AS brand,
    CASE WHEN coalesce(sq, '') = '' THEN NULL
         WHEN cb IS NOT NULL THEN NULLIF({strip_sql('substr(rest, length(cb) + 1)')}, '')
         WHEN strpos(rest, ' ') > 0 THEN substr(rest, strpos(rest, ' ') + 1) END AS model,
    NULLIF({digits_long_sql('price')}, 0) AS price,
    {digits_long_sql('mileage')} AS mileage,
    CASE lower({strip_sql('gearbox')}) WHEN 'manuelle' THEN 'Manuelle'
         WHEN 'automatique' THEN 'Automatique' WHEN 'semi-automatique' THEN 'Semi-automatique'
         ELSE 'Non renseignée' END AS gearbox,
    CASE WHEN {strip_sql('region')} IN ('', 'nan') THEN NULL ELSE {strip_sql('region')} END AS region,
    {strip_sql("NULLIF(regexp_extract(fuel, '\\(([^)]+)\\)', 1), '')")} AS fuel
  FROM c
)
SELECT crawl_id, page, position, brand, model, year, price, mileage, gearbox, region, fuel,
       posted, title
FROM p
WHERE year IS NULL OR year BETWEEN 1950 AND 2030
QUALIFY row_number() OVER (PARTITION BY crawl_id, title, price, mileage ORDER BY page, position) = 1
"""

SPLIT_VEHICLE_TITLES_SQL = f"""
WITH t AS (SELECT DISTINCT title, {squish_sql('title')} AS sq FROM vehicle_raw WHERE title IS NOT NULL),
y AS (SELECT *, regexp_extract(sq, '^((?:19|20)[0-9]{{2}})(?:[^\\p{{L}}\\p{{N}}_]|$)', 1) AS ytxt FROM t),
r AS (SELECT *, CASE WHEN ytxt <> '' THEN regexp_replace(substr(sq, 5), '^ ', '') ELSE sq END AS rest FROM y),
c AS (SELECT *, CASE
      WHEN starts_with(lower(rest), 'land rover') THEN 'Land Rover'
      WHEN starts_with(lower(rest), 'alfa romeo') THEN 'Alfa Romeo'
      WHEN starts_with(lower(rest), 'aston martin') THEN 'Aston Martin'
      WHEN starts_with(lower(rest), 'great wall') THEN 'Great Wall'
      WHEN starts_with(lower(rest), 'mercedes benz') THEN 'Mercedes Benz'
      WHEN starts_with(lower(rest), 'mercedes-benz') THEN 'Mercedes-Benz'
      WHEN starts_with(lower(rest), 'range rover') THEN 'Range Rover'
      WHEN starts_with(lower(rest), 'rolls royce') THEN 'Rolls Royce'
    END AS cb FROM r)
SELECT title,
  CASE WHEN sq = '' THEN NULL WHEN ytxt <> '' THEN CAST(ytxt AS BIGINT) END AS year,
  CASE WHEN sq = '' THEN NULL WHEN cb IS NOT NULL THEN cb ELSE split_part(rest, ' ', 1) END AS brand,
  CASE WHEN sq = '' THEN NULL
       WHEN cb IS NOT NULL THEN NULLIF({strip_sql('substr(rest, length(cb) + 1)')}, '')
       WHEN strpos(rest, ' ') > 0 THEN substr(rest, strpos(rest, ' ') + 1) END AS model
FROM c
"""

_CV = f"WITH clean_vehicles AS ({CLEAN_VEHICLES_SQL})"

DUPLICATE_VEHICLE_ADS_SQL = CLEAN_VEHICLES_SQL.replace(
    "QUALIFY row_number() OVER (PARTITION BY crawl_id, title, price, mileage ORDER BY page, position) = 1",
    "")
DUPLICATE_VEHICLE_ADS_SQL = f"""
WITH f AS ({DUPLICATE_VEHICLE_ADS_SQL}),
d AS (SELECT DISTINCT crawl_id, page, position, title, price, mileage FROM f),
k AS (SELECT *, first_value(page) OVER w AS kept_page, first_value(position) OVER w AS kept_position,
             row_number() OVER w AS rn
      FROM d WINDOW w AS (PARTITION BY crawl_id, title, price, mileage ORDER BY page, position))
SELECT crawl_id, page, position, kept_page, kept_position FROM k WHERE rn > 1
"""

STAMP_VEHICLE_IDS_SQL = f"""{_CV}
SELECT crawl_id, page, position, row_number() OVER (ORDER BY crawl_id, page, position) AS id
FROM clean_vehicles
"""

VEHICLE_KPIS_SQL = f"""{_CV}
SELECT count(*) AS ads, median(price::DOUBLE) AS median_price,
       median(mileage::DOUBLE) AS median_mileage, count(DISTINCT brand) AS brands
FROM clean_vehicles
"""

VEHICLE_KPIS_FOR_BRANDS_SQL = f"""{_CV}
SELECT count(*) AS ads, median(price::DOUBLE) AS median_price,
       median(mileage::DOUBLE) AS median_mileage, count(DISTINCT brand) AS brands
FROM clean_vehicles WHERE brand IN ('Peugeot', 'Ford')
"""

VEHICLE_BRANDS_SQL = f"""{_CV}
SELECT DISTINCT brand FROM clean_vehicles WHERE brand IS NOT NULL AND brand <> '' ORDER BY brand
"""

TOP_BRANDS_SQL = f"""{_CV}
SELECT row_number() OVER (ORDER BY count(*) DESC, brand) AS rank, brand, count(*) AS ads
FROM clean_vehicles WHERE brand IS NOT NULL GROUP BY brand ORDER BY rank LIMIT 10
"""

TOP_REGIONS_SQL = f"""{_CV}
SELECT row_number() OVER (ORDER BY count(*) DESC, region) AS rank, region, count(*) AS ads
FROM clean_vehicles WHERE region IS NOT NULL GROUP BY region ORDER BY rank LIMIT 10
"""

MEDIAN_PRICE_TOP_BRANDS_SQL = f"""{_CV},
p AS (SELECT brand, price FROM clean_vehicles WHERE brand IS NOT NULL AND price IS NOT NULL),
t AS (SELECT brand, count(*) AS ads FROM p GROUP BY brand ORDER BY ads DESC, brand LIMIT 10),
m AS (SELECT brand, t.ads, median(price::DOUBLE) / 1000000 AS median_price_m
      FROM p JOIN t USING (brand) GROUP BY brand, t.ads)
SELECT row_number() OVER (ORDER BY median_price_m DESC, brand) AS rank, brand, ads, median_price_m
FROM m
"""

GEARBOX_SHARE_SQL = f"""{_CV}
SELECT coalesce(gearbox, 'Non renseignée') AS gearbox, count(*) AS ads,
       round(count(*) * 100.0 / (SELECT count(*) FROM clean_vehicles), 1) AS share
FROM clean_vehicles GROUP BY 1
"""

PRICE_BY_YEAR_SQL = f"""{_CV}
SELECT crawl_id, page, position, year, price, gearbox FROM clean_vehicles
WHERE year IS NOT NULL AND price IS NOT NULL
"""

_MILEAGE_VALUES = f"""{_CV},
v AS (SELECT CAST(mileage AS DOUBLE) AS x FROM clean_vehicles WHERE mileage BETWEEN 0 AND 600000)"""

MILEAGE_HISTOGRAM_SQL = f"""{_MILEAGE_VALUES},
s AS (SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
             CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi, count(*) AS n FROM v),
b AS (SELECT CAST(least(floor((x - lo) * 30 / (hi - lo)), 29) AS BIGINT) AS bin, count(*) AS c
      FROM v, s GROUP BY 1)
SELECT g.bin, lo + g.bin * ((hi - lo) / 30) AS lower, lo + (g.bin + 1) * ((hi - lo) / 30) AS upper,
       coalesce(c, 0) AS ads
FROM s CROSS JOIN range(30) g(bin) LEFT JOIN b ON b.bin = g.bin WHERE n > 0
"""

MILEAGE_DENSITY_SQL = f"""{_MILEAGE_VALUES},
s AS (SELECT min(x) AS lo, max(x) AS hi, count(*) AS n, stddev_samp(x) AS sd,
             stddev_samp(x) * pow(count(*), -0.2) AS h FROM v),
g AS (SELECT i AS point, lo + i * ((hi - lo) / 199) AS gx FROM s CROSS JOIN range(200) t(i)),
k AS (SELECT point, gx, sum(exp(-0.5 * pow((gx - x) / h, 2))) AS ks FROM g, v, s GROUP BY point, gx)
SELECT point, gx AS x, ks / (n * h * sqrt(2 * pi())) AS density,
       ks / (n * h * sqrt(2 * pi())) * n * (hi - lo) / 30 AS curve
FROM k, s WHERE n >= 2 AND sd > 0
"""

BRAND_YEAR_PRICES_SQL = f"""{_CV}
SELECT brand, year, count(*) AS ads, median(price::DOUBLE) AS median_price
FROM clean_vehicles WHERE brand IS NOT NULL AND year IS NOT NULL AND price IS NOT NULL
GROUP BY brand, year
"""
