"""Percentiles per group without holding a group in one task.

Spark's ``percentile`` / ``median`` aggregates merge each group's value map in
a single task, so one hot group (a brand holding a third of all ads) puts all
of its distinct values on one executor. Here values are counted first, in
buckets so narrow that the values of one differ by less than 0.4 %:

1. Running counts over a group's buckets tell which of them hold the wanted
   ranks. A group has some thousand buckets, however many rows it has.
2. ``bucket_quantiles`` answers from those counts, within the bucket width.
3. ``exact_quantiles`` goes on to rank the distinct values inside the few
   buckets that hold a wanted rank.

Every step is a function of the data alone, so a recomputed or lost partition
cannot change the answer. Interpolation follows Spark's ``percentile``:
position p * (n - 1) between its floor and ceiling ranks. Values are finite.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKETS_PER_E = 256
# Above the bucket number of the smallest positive double, so that numbers of
# positive values are positive.
BUCKET_SHIFT = 200_000


def _bucket(value: Column) -> Column:
    """Number of the value's bucket; a larger value never has a smaller one."""
    size = F.floor(F.log(F.abs(value)) * BUCKETS_PER_E) + BUCKET_SHIFT
    return F.when(value == 0, F.lit(0)).otherwise(F.signum(value) * size).cast("long")


def _counted(df: DataFrame, groups: list[str], value: str) -> tuple[DataFrame, list[str]]:
    """Rows with a value as (keys, _v, _b, _c = 1), and the names of the keys."""
    rows = df.select(*groups, F.col(value).cast("double").alias("_v")).where("_v IS NOT NULL")
    if not groups:
        rows = rows.withColumn("_g", F.lit(0))
    return rows.withColumn("_b", _bucket(F.col("_v"))).withColumn("_c", F.lit(1)), groups or ["_g"]


def _buckets(counts: DataFrame, keys: list[str]) -> DataFrame:
    """Per bucket: its rows ``_in``, least and largest value, the group's rows
    up to its end ``_end`` and the rows of the whole group ``_n``."""
    group = Window.partitionBy(*keys)
    return (counts.groupBy(*keys, "_b")
            .agg(F.sum("_c").alias("_in"), F.min("_v").alias("_min"), F.max("_v").alias("_max"))
            .withColumn("_end", F.sum("_in").over(group.orderBy("_b")))
            .withColumn("_n", F.sum("_in").over(group)))


def _position(p: float) -> tuple[Column, Column, Column]:
    """Where the percentile lies among 0-based ranks, and the ranks around it."""
    at = F.lit(float(p)) * (F.col("_n") - 1)
    return at, F.floor(at), F.ceil(at)


def _picked(table: DataFrame, groups: list[str], keys: list[str], probs: list[float], names: list[str],
            count_name: str | None, value: Callable[[Column], Column]) -> DataFrame:
    """Percentiles from rows in order of ``_end``: rank k belongs to the first
    row whose ``_end`` exceeds k, which has the least ``value(k)`` of those."""
    found = []
    for i, p in enumerate(probs):
        for side, rank in zip(("_low", "_high"), _position(p)[1:]):
            found.append(F.min(F.when(F.col("_end") > rank, value(rank))).alias(f"{side}{i}"))
    out = [F.col(g) for g in groups] + ([F.col("_n").cast("long").alias(count_name)] if count_name else [])
    for i, (p, name) in enumerate(zip(probs, names)):
        at, below, above = _position(p)
        low, high = F.col(f"_low{i}"), F.col(f"_high{i}")
        out.append(F.when(below == above, low).otherwise((above - at) * low + (at - below) * high).alias(name))
    return table.groupBy(*keys, "_n").agg(*found).select(*out)


def bucket_quantiles(df: DataFrame, groups: list[str], value: str, probs: list[float],
                     names: list[str], count_name: str | None = None) -> DataFrame:
    """As ``exact_quantiles`` but within 0.4 % of the exact values of one sign,
    from a single aggregation. Buckets with one or two rows are exact."""
    rows, keys = _counted(df, groups, value)
    return _picked(_buckets(rows, keys), groups, keys, probs, names, count_name,
                   lambda rank: F.when(rank == F.col("_end") - 1, F.col("_max")).otherwise(F.col("_min")))


def exact_quantiles(df: DataFrame, groups: list[str], value: str, probs: list[float],
                    names: list[str], count_name: str | None = None) -> DataFrame:
    """One row per group having a non-NULL ``value``: the group columns, the
    optional row count ``count_name`` and one double column per probability.
    With no ``groups`` the result is a single row over all values (or none
    when there are no values)."""
    rows, keys = _counted(df, groups, value)
    counts = rows.groupBy(*keys, "_v", "_b").agg(F.sum("_c").alias("_c"))
    ranks = [rank for p in probs for rank in _position(p)[1:]]
    before = F.col("_end") - F.col("_in")
    wanted = (_buckets(counts, keys)
              .where(reduce(or_, [(before <= rank) & (rank < F.col("_end")) for rank in ranks]))
              .select(*(F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)),
                      F.col("_b").alias("_wanted"), before.alias("_before"), "_n"))
    same = [counts[k].eqNullSafe(wanted[f"_k{i}"]) for i, k in enumerate(keys)]
    running = F.sum("_c").over(Window.partitionBy(*keys, "_b").orderBy("_v"))
    inside = (counts.join(wanted, [counts["_b"] == wanted["_wanted"], *same])
              .select(*keys, "_b", "_v", "_c", "_before", "_n")
              .withColumn("_end", F.col("_before") + running))
    return _picked(inside, groups, keys, probs, names, count_name, lambda _: F.col("_v"))
