"""Skew-aware building blocks shared by the jobs.

A single key (one ad title re-posted many times, one brand, one crawl) may hold
a large share of all rows. Aggregations are safe because Spark combines
partial results before the shuffle; what needs care is a join that sends every
row of a hot key to one task. ``lookup_join`` spreads such keys over several
tasks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Keys holding more than total / HOT_KEY_LIMIT rows are treated as hot, so at
# most HOT_KEY_LIMIT keys can ever be hot: the broadcast list of hot keys has
# a proven size bound whatever the data size.
HOT_KEY_LIMIT = 1000
# A hot key is split into ceil(rows / ROWS_PER_SALT) salts (at least 2, at
# most MAX_SALTS), so each task of the join gets about ROWS_PER_SALT of its rows.
ROWS_PER_SALT = 2_000_000
MAX_SALTS = 100_000


def null_safe_on(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    """Join condition where NULL key values match each other."""
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


def lookup_join(big: DataFrame, small: DataFrame, keys: list[str], *,
                weight: str, salt_cols: list[str], rows_per_salt: int = ROWS_PER_SALT) -> DataFrame:
    """Inner-join ``big`` to ``small`` (one row per key) with NULL-safe keys.

    ``small[weight]`` must be the number of ``big`` rows carrying the key (the
    caller computes it in the aggregation that built ``small``). Keys above
    ``total / HOT_KEY_LIMIT`` rows are salted: their ``big`` rows are spread
    over salts by a hash of ``salt_cols`` (one salt per ``rows_per_salt``
    rows, at least two) and their ``small`` row is replicated once per salt,
    so no task receives a whole hot key. Output: the columns of ``big`` plus
    those of ``small`` not in ``keys``.
    """
    total = small.agg(F.sum(weight)).scalar()
    salts = F.least(F.greatest(F.ceil(F.col(weight) / F.lit(rows_per_salt)), F.lit(2)),
                    F.lit(MAX_SALTS)).cast("int")
    hot = (small.where(F.col(weight) * F.lit(HOT_KEY_LIMIT) > total)
           .select(*keys, salts.alias("_salts")))
    hot_b = F.broadcast(hot)

    b = big.alias("_b").join(hot_b.alias("_h"), null_safe_on(big.alias("_b"), hot.alias("_h"), keys), "left")
    b = b.select([F.col(f"_b.{c}") for c in big.columns] + [F.col("_h._salts")])
    b = b.withColumn("_salt", F.when(F.col("_salts").isNotNull(),
                                     F.pmod(F.xxhash64(*salt_cols), F.col("_salts")))
                     .otherwise(F.lit(0)).cast("int")).drop("_salts")

    s = small.alias("_s").join(hot_b.alias("_h"), null_safe_on(small.alias("_s"), hot.alias("_h"), keys), "left")
    s = s.select([F.col(f"_s.{c}") for c in small.columns] + [F.col("_h._salts")])
    s = s.withColumn("_salt", F.explode(F.when(F.col("_salts").isNotNull(),
                                               F.sequence(F.lit(0), F.col("_salts") - 1))
                                        .otherwise(F.array(F.lit(0))))).drop("_salts")

    cond = null_safe_on(b.alias("_l"), s.alias("_r"), keys) & (F.col("_l._salt") == F.col("_r._salt"))
    out = b.alias("_l").join(s.alias("_r"), cond, "inner")
    extra = [c for c in small.columns if c not in keys]
    return out.select([F.col(f"_l.{c}") for c in big.columns] + [F.col(f"_r.{c}") for c in extra])
