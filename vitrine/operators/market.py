"""Market prices of ads, learned from the other ads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SCALE = 1_000_000  # logarithms are summed as whole numbers, so that sums are exact
# How many ads' worth of doubt a group mean meets: small groups stay near what
# is known without them.
GROUP_DOUBT, CELL_DOUBT = 10, 4


def estimate_prices(clean: DataFrame) -> DataFrame:
    """crawl_id, page, position, price, estimate for every clean ad.

    The logarithm of a price is taken as the overall mean plus what the ad's
    brand, its year and both together add to it. Every mean leaves out the ad's
    own price, which therefore never moves its estimate. Ads without brand or
    year form a group of their own. NULL where no other ad has a price.

    The groups are counted first and joined back as small tables, so no brand's
    ads are gathered.
    """
    ads = clean.select("crawl_id", "page", "position", "price",
                       F.coalesce("brand", F.lit("")).alias("brand"), F.coalesce("year", F.lit(0)).alias("year"),
                       F.round(F.ln("price") * SCALE).cast("long").alias("log"))
    own, counted = F.coalesce("log", F.lit(0)), F.when(F.col("log").isNull(), 0).otherwise(1)

    def others(keys: list[str], name: str) -> DataFrame:
        return ads.groupBy(*keys).agg(F.coalesce(F.sum("log"), F.lit(0)).alias(f"{name}_sum"), F.count("log").alias(f"{name}_n"))

    joined = (ads.crossJoin(F.broadcast(others([], "all"))).join(others(["brand"], "brand"), "brand")
              .join(others(["year"], "year"), "year").join(others(["brand", "year"], "cell"), ["brand", "year"]))
    for name in ("all", "brand", "year", "cell"):
        joined = joined.withColumns({f"{name}_sum": F.col(f"{name}_sum") - own, f"{name}_n": F.col(f"{name}_n") - counted})

    def added(name: str, known: Column, doubt: int) -> Column:
        return (F.col(f"{name}_sum") - F.col(f"{name}_n") * known) / (F.col(f"{name}_n") + doubt)

    joined = joined.withColumn("mean", F.when(F.col("all_n") > 0, F.col("all_sum") / F.col("all_n")))
    joined = joined.withColumn("known", F.col("mean") + added("brand", F.col("mean"), GROUP_DOUBT) + added("year", F.col("mean"), GROUP_DOUBT))
    estimate = F.exp((F.col("known") + added("cell", F.col("known"), CELL_DOUBT)) / SCALE)
    return joined.select("crawl_id", "page", "position", "price", estimate.alias("estimate"))
