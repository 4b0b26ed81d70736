"""Mixing sources to target weights by balanced sampling.

Every source gets a target number of words. A document is repeated as often
as its source's target goes into the source's size, and the remaining
fraction is its chance of one more copy. Drawing those copies independently
would miss the targets; the cube method moves the fractions to 0 or 1 while
the expected numbers of words and of documents stand still.

The moves run in blocks of one source, each leaving at most two undecided
documents. Those meet in new blocks until a source has one block left; its
last documents are the small landing problem, solved by trying every outcome.
"""

from __future__ import annotations

import itertools
import random
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.shared import Scratch
from vitrine.session import ship_package

BLOCK = 20_000
WEIGHTS = (3, 1, 2)
EPSILON = 1e-9


def targets(sizes: Sequence[int], weights: Sequence[float], total: float, most: float) -> list[float]:
    """Shares of ``total`` by weight, none above ``most`` times its size: what
    a full source cannot take goes to the others by weight."""
    out = [0.0] * len(sizes)
    open_ = [i for i, s in enumerate(sizes) if s > 0]
    while open_:
        rest = total - sum(out)
        scale = rest / sum(weights[i] for i in open_)
        full = [i for i in open_ if scale * weights[i] > most * sizes[i]]
        for i in full or open_:
            out[i] = most * sizes[i] if full else scale * weights[i]
        open_ = [i for i in open_ if i not in full] if full else []
    return out


def flight(chances: list[float], sizes: list[int], draw: random.Random) -> None:
    """Move chances to 0 or 1 in place, three documents at a time, along the
    direction that keeps their sums of chances and of expected words."""
    group: list[int] = []
    for k in range(len(chances)):
        if not EPSILON < chances[k] < 1 - EPSILON:
            chances[k] = float(round(chances[k]))
            continue
        group.append(k)
        if len(group) < 3:
            continue
        a, b, c = group
        way = (sizes[c] - sizes[b], sizes[a] - sizes[c], sizes[b] - sizes[a])
        if not any(way):
            way = (1, -1, 0)
        up = min(((1 - chances[i]) / w if w > 0 else chances[i] / -w) for i, w in zip(group, way, strict=True) if w)
        down = min((chances[i] / w if w > 0 else (1 - chances[i]) / -w) for i, w in zip(group, way, strict=True) if w)
        step = up if draw.random() * (up + down) < down else -down
        for i, w in zip(group, way, strict=True):
            moved = chances[i] + step * w
            chances[i] = float(round(moved)) if min(abs(moved), abs(1 - moved)) <= EPSILON else moved
        group = [i for i in group if 0 < chances[i] < 1]


def land(chances: list[float], sizes: list[int]) -> None:
    """Decide the last documents: the outcome whose words come nearest to the
    expected words, then whose number of documents does."""
    left = [i for i, c in enumerate(chances) if 0 < c < 1]
    words, count = sum(chances[i] * sizes[i] for i in left), sum(chances[i] for i in left)
    best = min(itertools.product((0.0, 1.0), repeat=len(left)), key=lambda take: (
        abs(sum(t * sizes[i] for t, i in zip(take, left, strict=True)) - words), abs(sum(take) - count), take))
    for i, t in zip(left, best, strict=True):
        chances[i] = t


def _decide(last: bool):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        # Long documents first, so that those left undecided are short.
        rows = rows.sort_values(["size", "spin", "id"], ascending=[False, True, True], kind="stable")
        chances, sizes = rows["chance"].tolist(), rows["size"].tolist()
        flight(chances, sizes, random.Random(int(rows["spin"].iloc[0])))
        if last:
            land(chances, sizes)
        return rows.assign(chance=chances)
    return run


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: Sequence[float] = WEIGHTS, share: float = 1.5, most: float = 2.0, block: int = BLOCK,
                keep: Sequence[str] = ()) -> DataFrame:
    """How many words of each document a weighted mix takes.

    Sources in code-point order, a null source last, take ``weights`` in turn
    and share ``share`` times the words of all documents; no source and no
    document is taken more than ``most`` times (a whole number). Returns ``id,
    source, size, source_size, target, copies, taken`` with one row per input
    row, and the columns ``keep``, whose names are none of these. A null text or one without words has size 0 and is taken 0 times.
    The result depends only on the rows, so reruns agree. Ids may repeat.

    The table of sources passes through the driver: it is as long as the list
    of weights that a mix has to state.
    """
    spark = docs.sparkSession
    ship_package(spark)
    scratch = Scratch(spark, "mix")
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(source_col).alias("source"),
                       F.coalesce(F.regexp_count(text_col, F.lit("[^\\x20\\x09-\\x0D]+")), F.lit(0)).cast("long").alias("size"), *keep)
    rows = scratch.keep(rows)
    found = rows.groupBy("source").agg(F.sum("size").alias("size"), F.count_if(F.col("size") > 0).alias("n")).collect()
    found.sort(key=lambda r: (r["source"] is None, (r["source"] or "").encode()))
    sizes = [r["size"] for r in found]
    wanted = targets(sizes, [weights[i % len(weights)] for i in range(len(found))], share * sum(sizes), most)
    plan = spark.createDataFrame(
        [(r["source"], r["size"], t, t / r["size"] if r["size"] else 0.0, r["n"]) for r, t in zip(found, wanted, strict=True)],
        "source string, source_size long, target double, rate double, n long")
    placed = (rows.join(F.broadcast(plan), rows["source"].eqNullSafe(plan["source"])).drop(plan["source"])
              .withColumn("whole", F.floor(F.col("rate") + EPSILON)).withColumn("chance", F.greatest(F.lit(0.0), F.expr("rate - whole"))))
    columns = ["id", "source", "size", "source_size", "target", "whole", "chance", *keep]
    sure = placed.where(f"size = 0 or chance <= {EPSILON}").withColumn("chance", F.lit(0.0)).select(columns)
    undecided = placed.where(f"size > 0 and chance > {EPSILON}").select(*columns, "n")
    most_docs, done, level = max([0, *(r["n"] for r in found)]), [sure], 0
    while True:
        last = most_docs <= block
        spread = undecided.withColumn("spin", F.abs(F.xxhash64("id", F.lit(level)) % 1_000_000_007)).withColumn(
            "block", F.lit(0).cast("long") if last else F.expr(f"spin % (1 + n div {block})"))
        step = scratch.keep(spread.groupBy("source", "block").applyInPandas(_decide(last), spread.schema))
        done.append(step.where("chance = 0 or chance = 1").select(columns))
        if last:
            break
        undecided = step.where("chance > 0 and chance < 1").withColumn("n", F.expr(f"2 * (1 + n div {block})")).drop("spin", "block")
        most_docs, level = 2 * (1 + most_docs // block), level + 1
    decided = done[0]
    for part in done[1:]:
        decided = decided.unionByName(part)
    copies = F.when(F.col("size") > 0, F.col("whole") + F.col("chance").cast("long")).otherwise(0).cast("long")
    return scratch.result(decided.withColumn("copies", copies).select(
        "id", "source", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"), *keep))
