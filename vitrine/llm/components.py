"""Connected components of an edge table by alternating star contractions.

Every step groups edges by vertex for its smallest neighbour and joins that
back; no component or neighbour list is ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.shared import Scratch


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Re-hang neighbours (u, v) on u's smallest neighbour: the larger ones,
    or the smaller ones together with u itself."""
    both = edges if not large else edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m"))
    hung = both.join(least, "u")
    if large:
        return hung.where("v > u").select(F.col("v").alias("u"), F.least("u", "m").alias("v"))
    moved = hung.where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(least.select("u", F.col("m").alias("v")))


def components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """(u, v) links in any direction -> (node, component), the component being
    its smallest node. Nodes without a link to another node are left out."""
    now = scratch.keep(edges.where("u <> v").select(
        F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct())
    seen = None
    while True:
        # A star forest is reached once both contractions leave the edges alone.
        state = now.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            break
        seen = state
        after = scratch.keep(_star(_star(now, True).distinct(), False).distinct())
        scratch.drop(now)
        now = after
    roots = now.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return now.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)
