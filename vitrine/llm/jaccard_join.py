"""Similarity join of texts on their sets of word n-grams.

Texts are linked when the Jaccard similarity of their n-gram sets reaches a
threshold. The join is exact and never lists the pairs inside a group:

1. Texts with equal sets collapse to one representative.
2. Each set's n-grams are put in one global order, rare ones first. Two sets
   that reach the threshold share an n-gram of their short prefixes, so only
   prefix n-grams are joined.
3. Candidates pass length and positional filters and a suffix filter (the
   counts of n-grams by hash range bound the overlap), then each pair is
   verified once on the whole sets.
4. The texts that share a prefix n-gram are first compared with their hub only:
   the text in which the n-gram stands earliest, as it has the fewest rare ones
   of its own. That connects nearly all near copies at one comparison each.
   Only texts that are still not connected are compared with each other.

Rarity comes from a fixed-size table of counters over all documents. It only
ranks the n-grams: a shared counter can cost time but never a link.

N-grams are compared by 64-bit hashes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.components import components
from vitrine.llm.shared import WHILE_WRITING, Scratch
from vitrine.llm.words import few_rows, shingle_sets
from vitrine.session import settings, ship_package

COUNTER_BITS = 20
SLICES = 64
RANGES = 64
HUB_ROUNDS = 2
MAX_BROADCAST_IDS = 1_000_000

SIGNATURE = ("id long, n_shingles long, digest binary, prefix array<long>, ranges array<int>")


def _slots(found: np.ndarray) -> np.ndarray:
    return (found >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)


def _count_shingles(size: int):
    def run(batches):
        counts = np.zeros(1 << COUNTER_BITS, np.int64)
        waiting, n = [], 0
        for batch in batches:
            for found in shingle_sets(batch.column(0), size):
                waiting.append(_slots(found))
                n += len(found)
                if n > len(counts):
                    counts += np.bincount(np.concatenate(waiting), minlength=len(counts))
                    waiting, n = [], 0
        if waiting:
            counts += np.bincount(np.concatenate(waiting), minlength=len(counts))
        parts = counts.reshape(SLICES, -1)
        yield pa.record_batch({"slice": pa.array(range(SLICES), pa.int32()),
                               "counts": pa.array([p.tobytes() for p in parts], pa.binary())})
    return run


def _add_counts(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total, part = 0, None
    for batch in tables:
        part = batch.column("slice")[0].as_py()
        for counts in batch.column("counts"):
            total = total + np.frombuffer(counts.as_buffer(), np.int64)
    yield pa.record_batch({"slice": pa.array([part], pa.int32()), "counts": pa.array([total.tobytes()], pa.binary())})


def rarity_classes(docs: DataFrame, size: int) -> np.ndarray:
    """Log2 class of the number of documents that hold an n-gram, by the
    leading bits of its hash: 2**COUNTER_BITS bytes, whatever the input."""
    schema = "slice int, counts binary"
    counted = docs.select("text").mapInArrow(_count_shingles(size), schema).groupBy("slice").applyInArrow(_add_counts, schema)
    with settings(docs.sparkSession, WHILE_WRITING):
        parts = counted.collect()
    counts = np.zeros((SLICES, (1 << COUNTER_BITS) // SLICES), np.int64)
    for row in parts:
        counts[row["slice"]] = np.frombuffer(row["counts"], np.int64)
    return np.log2(counts.reshape(-1) + 1).astype(np.uint8)


def _signatures(size: int, percent: int, rarity):
    def run(batches):
        classes = rarity.value
        for batch in few_rows(batches):
            ids, n, digests, prefixes, ranges = batch.column(0), [], [], [], []
            for found in shingle_sets(batch.column(1), size):
                n.append(len(found))
                digests.append(hashlib.blake2b(found.tobytes(), digest_size=16).digest())
                ranges.append(np.bincount((found >> np.uint64(58)).astype(np.int64), minlength=RANGES).astype(np.int32))
                order = np.argsort(classes[_slots(found)], kind="stable")
                length = len(found) - -(-percent * len(found) // 100) + 1 if len(found) else 0
                prefixes.append(found[order[:length]].view(np.int64))
            yield pa.record_batch({
                "id": ids, "n_shingles": pa.array(n, pa.int64()), "digest": pa.array(digests, pa.binary()),
                "prefix": pa.array(prefixes, pa.list_(pa.int64())), "ranges": pa.array(ranges, pa.list_(pa.int32()))})
    return run


def _sets(size: int):
    def run(batches):
        for batch in few_rows(batches):
            sets = [found.view(np.int64) for found in shingle_sets(batch.column(1), size)]
            yield pa.record_batch({"id": batch.column(0), "shingles": pa.array(sets, pa.list_(pa.int64()))})
    return run


def with_ids(table: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows of ``table`` whose id is in ``ids``. Up to MAX_BROADCAST_IDS ids
    (8 MB) go to every executor; a longer list is joined by a shuffle."""
    few = ids.limit(MAX_BROADCAST_IDS + 1).count() <= MAX_BROADCAST_IDS
    return table.join(F.broadcast(ids) if few else ids, "id", "left_semi")


def _filtered(pairs: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, n_a, at_a, b, n_b, at_b) that the length filter and the
    positional filter leave. Two sets have nothing in common before their first
    shared n-gram, so what stands after it bounds their overlap; that n-gram is
    in the shorter prefix of the smaller set, which counts on a partner at least
    as large."""
    bound = 1 + F.least(F.expr("n_a - at_a - 1"), F.expr("n_b - at_b - 1"))
    small, at = F.least("n_a", "n_b"), F.expr("case when n_a < n_b then at_a when n_b < n_a then at_b else least(at_a, at_b) end")
    return (pairs.where(F.expr(f"100 * least(n_a, n_b) >= {percent} * greatest(n_a, n_b)"))
            .where((small - at) * (100 + percent) >= 2 * percent * small)
            .where(bound * (100 + percent) >= percent * F.expr("n_a + n_b"))
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())


def _side(pairs: DataFrame, table: DataFrame, k: str) -> DataFrame:
    return pairs.join(table.select(F.col("id").alias(k), *(F.col(c).alias(f"{c}_{k}") for c in table.columns if c != "id")), k)


def _plausible(pairs: DataFrame, signatures: DataFrame, percent: int) -> DataFrame:
    """Pairs that the suffix filter leaves."""
    common = F.aggregate(F.zip_with("ranges_a", "ranges_b", lambda x, y: F.least(x, y)), F.lit(0), lambda s, x: s + x)
    narrow = signatures.select("id", "n_shingles", "ranges")
    return (_side(_side(pairs, narrow, "a"), narrow, "b").withColumn("common", common)
            .where(f"{100 + percent} * common >= {percent} * (n_shingles_a + n_shingles_b)").select("a", "b"))


def _verified(pairs: DataFrame, docs: DataFrame, size: int, percent: int, scratch: Scratch) -> DataFrame:
    """Pairs whose whole sets reach the threshold. Only texts that stand in a
    pair are read."""
    ids = scratch.keep(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct())
    sets = scratch.keep(with_ids(docs, ids).mapInArrow(_sets(size), "id long, shingles array<long>"))
    links = scratch.keep(
        _side(_side(pairs, sets, "a"), sets, "b").withColumn("common", F.size(F.array_intersect("shingles_a", "shingles_b")))
        .where(f"{100 + percent} * common >= {percent} * (size(shingles_a) + size(shingles_b))")
        .select(F.col("a").alias("u"), F.col("b").alias("v")))
    scratch.drop(ids, sets)
    return links


def similar_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  size: int = 3, percent: int = 90) -> DataFrame:
    """Component of every document under the similarity join.

    Returns ``id, n_shingles, representative, component_id`` with one row per
    input row: the size of its n-gram set, the smallest id with the same set,
    and the smallest id that links lead to. Only components are returned, not
    the links or their number: texts that are already connected are not
    compared with each other. A text with fewer than ``size``
    words counts as one n-gram. A null text and one without words have an
    empty set and are linked with nothing. Ids are unique and not null; other
    columns are ignored. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    ship_package(spark)
    scratch = Scratch(spark, "similar-texts")
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    rarity = spark.sparkContext.broadcast(rarity_classes(docs, size))
    signed = scratch.keep(docs.mapInArrow(_signatures(size, percent, rarity), SIGNATURE))

    # One representative of each distinct set.
    members = signed.where("n_shingles > 0").groupBy("digest").agg(F.min("id").alias("representative"))
    membership = scratch.keep(signed.select("id", "n_shingles", "digest").join(members, "digest", "left")
                              .select("id", "n_shingles", F.coalesce("representative", "id").alias("representative")))
    distinct = scratch.keep(signed.where("n_shingles > 0").join(
        membership.where("id = representative").select("id"), "id", "left_semi").drop("digest"))
    scratch.drop(signed)

    # Prefix n-grams that two or more sets share.
    entries = distinct.select("id", F.col("n_shingles").alias("n"), F.posexplode("prefix").alias("at", "token"))
    common = (entries.groupBy("token").agg(F.min("id").alias("first"), F.max("id").alias("last"))
              .where("first < last").select("token"))
    shared = scratch.keep(entries.join(common, "token"))

    joined, compared = None, None
    for round_ in range(HUB_ROUNDS + 1):
        placed = shared.withColumn("component", F.col("id"))
        if joined is not None:
            placed = (shared.join(joined.withColumnRenamed("node", "id"), "id", "left")
                      .withColumn("component", F.coalesce("component", "id")))
        placed = scratch.keep(placed)
        hub = F.min(F.struct("at", F.xxhash64("id", F.lit(round_)), F.col("id").alias("b"), F.col("n").alias("n_b"),
                             F.col("component").alias("c_b")))
        apart = (placed.groupBy("token").agg(F.min("component").alias("c"), F.max("component").alias("d"), hub.alias("hub"))
                 .where("c < d").select("token", F.col("hub.at").alias("at_b"), "hub.b", "hub.n_b", "hub.c_b"))
        open_ = placed.select("token", F.col("id").alias("a"), F.col("n").alias("n_a"), F.col("at").alias("at_a"),
                              F.col("component").alias("c_a")).join(apart, "token")
        if round_ < HUB_ROUNDS:
            pairs = open_.where("c_a <> c_b")
        else:
            # One text of each pair lies outside the hub's component, which nearly all belong to.
            each = open_.select("token", "a", "n_a", "at_a", "c_a")
            outside = open_.where("c_a <> c_b").select("token", "a", "n_a", "at_a", "c_a", F.col("c_b").alias("hub"))
            pairs = (outside.join(each.toDF("token", "b", "n_b", "at_b", "c_b"), "token")
                     .where("c_a <> c_b and (c_b = hub or c_a < c_b)"))
        pairs = _filtered(pairs, percent)
        if compared is not None:
            pairs = pairs.join(compared, ["a", "b"], "left_anti")
        pairs = scratch.keep(_plausible(pairs, distinct, percent))
        links = _verified(pairs, docs, size, percent, scratch)
        edges = links if joined is None else links.unionByName(joined.selectExpr("node u", "component v"))
        joined = scratch.keep(components(edges, scratch))
        compared = pairs if compared is None else compared.unionByName(pairs)
        scratch.drop(placed)
    return scratch.result(
        membership.join(joined.withColumnRenamed("node", "representative"), "representative", "left")
        .select("id", "n_shingles", "representative", F.coalesce("component", "representative").alias("component_id")))
