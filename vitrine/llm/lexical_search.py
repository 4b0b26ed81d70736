"""Ranks all documents for each item of a query set by shared terms.

Documents keep only the terms that some item has, most frequent first, and
stand in the order of these lists: a frequency-pattern tree whose nodes are
runs of documents with the same first terms. Each node knows the highest count
of every term and the lowest length factor below it, which bounds the score of
all its documents. Every item searches the tree depth first and leaves out the
nodes whose bound is below its worst hit so far.

Each task builds trees over blocks of its documents and returns its own best
hits, so no group of documents is gathered. The items are a stated query set:
they are taken in blocks of bounded size, and each block sees all documents.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from vitrine.llm.shared import Scratch
from vitrine.session import ship_package

TERM_BYTES = frozenset([*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)])
# Every byte outside terms as a space, A-Z in lower case.
FOLD = bytes(b + 32 if 0x41 <= b <= 0x5A else b if b in TERM_BYTES else 0x20 for b in range(256))
CHARACTERS_PER_BLOCK = 1_000_000  # of the items searched in one pass
CELLS = 16 << 20  # documents times terms of one tree
LEAF = 512  # documents that are scored together


def terms_of(text: str | None) -> list[bytes]:
    """Runs of letters, digits and characters beyond ASCII, with A-Z lower-cased."""
    return (text or "").encode("utf-8", "surrogatepass").translate(FOLD).split()


def share(count: np.ndarray, factor: np.ndarray | int) -> np.ndarray:
    """How much of a term's weight a document gets, in millionths: more with
    the term's count, less with the document's length factor."""
    return (1_000_000_000 * count) // np.maximum(1000 * count + 20 * factor, 1)


def term_vectors(batches: Iterator[pa.RecordBatch], numbers: dict[bytes, int]) -> Iterator[pa.RecordBatch]:
    """Each document's number of terms, and its counts of the terms in ``numbers``."""
    for batch in batches:
        sizes, terms, counts = [], [], []
        for text in batch.column("text"):
            words = terms_of(text.as_py())
            found = Counter(words)
            known = sorted((numbers[w], found[w]) for w in found.keys() & numbers.keys())
            sizes.append(len(words))
            terms.append([t for t, _ in known])
            counts.append([n for _, n in known])
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(sizes, pa.int64()), pa.array(terms, pa.list_(pa.int32())),
             pa.array(counts, pa.list_(pa.int32()))], ["id", "size", "terms", "counts"])


@dataclass
class Queries:
    """A block of items with the weights of their terms; terms are numbered
    from the most frequent one."""

    ids: list
    terms: list[np.ndarray]
    weights: np.ndarray
    documents: int
    words: int
    best: int


class Tree:
    """Documents in the order of their term lists, and the nodes over them."""

    def __init__(self, ids: list, sizes: np.ndarray, vectors: list[tuple[np.ndarray, np.ndarray]], queries: Queries):
        order = sorted(range(len(ids)), key=lambda i: vectors[i][0].astype(">u4").tobytes())
        self.ids = [ids[i] for i in order]
        ranked = sorted(range(len(order)), key=lambda i: (self.ids[i] is not None, self.ids[i]))
        self.place = np.empty(len(order), np.int64)  # in the order of the ids
        self.place[ranked] = np.arange(len(order))
        factor = 50 + 50 * sizes[order] * queries.documents // max(queries.words, 1)
        self.lengths = np.array([len(vectors[i][0]) for i in order])
        self.starts = np.r_[0, np.cumsum(self.lengths)]
        self.terms = np.concatenate([vectors[i][0] for i in order])
        counts = np.concatenate([vectors[i][1] for i in order]).astype(np.int64)
        owner = np.repeat(np.arange(len(order)), self.lengths)
        self.shares = np.zeros((len(queries.weights), len(order)), np.int32)
        self.shares[self.terms, owner] = share(counts, factor[owner])
        self._grow()
        leaf = np.repeat(np.flatnonzero(self.is_leaf), (self.last - self.first)[self.is_leaf])
        most = np.zeros((len(queries.weights), len(self.first)), np.int64)
        np.maximum.at(most, (self.terms, leaf[owner]), counts)
        least = np.full(len(self.first), np.iinfo(np.int64).max // 40)
        np.minimum.at(least, leaf, factor)
        for node in np.flatnonzero(~self.is_leaf):
            below = slice(node + 1, self.after[node])
            most[:, node], least[node] = most[:, below].max(1), least[below].min()
        self.bounds = share(most, least)

    def _grow(self) -> None:
        """Nodes in depth-first order, each with its first and last document.
        ``after`` is the node to go on with when what lies below one is left
        out. Small neighbours under one node share a leaf."""
        nodes, todo = [], [(0, len(self.ids), 0)]
        while todo:
            first, last, depth = todo.pop()
            cuts = np.zeros(0, np.int64)
            deepest = self.lengths[first:last].max()
            while last - first > LEAF and not len(cuts) and depth < deepest:
                here = self.starts[first:last] + depth
                at = np.where(self.lengths[first:last] > depth, self.terms[np.minimum(here, len(self.terms) - 1)], -1)
                cuts = first + 1 + np.flatnonzero(at[1:] != at[:-1])
                depth += 1
            nodes.append((first, last, not len(cuts)))
            if len(cuts):
                parts, start, before = [], first, first
                for edge in (*cuts.tolist(), last):
                    if before > start and edge - start > LEAF:
                        parts.append((start, before, depth))
                        start = before
                    before = edge
                todo += reversed([*parts, (start, last, depth)])
        self.first, self.last, leaf = np.array(nodes, np.int64).T
        self.is_leaf, self.after = leaf.astype(bool), np.searchsorted(self.first, self.last)

    def search(self, terms: np.ndarray, weights: np.ndarray, best: list[tuple], limit: int) -> list[tuple]:
        """The ``limit`` best of ``best`` and this tree's documents."""
        bounds = (weights[:, None] * self.bounds[terms]).sum(0)
        node = 0
        while node < len(bounds):
            worst = -best[-1][0] if len(best) == limit else 1
            if bounds[node] < worst:
                node = self.after[node]
                continue
            if self.is_leaf[node]:
                first = self.first[node]
                scores = (weights[:, None] * self.shares[terms, first:self.last[node]]).sum(0)
                good = np.flatnonzero(scores >= worst)
                good = good[np.lexsort((self.place[first + good], -scores[good]))[:limit]]
                found = [(-int(scores[g]), self.ids[first + g] is not None, self.ids[first + g]) for g in good]
                best = sorted(best + found)[:limit] if found else best
            node += 1
        return best


def best_hits(batches: Iterator[pa.RecordBatch], queries: Queries, place: np.ndarray, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """The best documents of this task for every item. ``place`` numbers the
    terms of the vectors from the most frequent one."""
    best: list[list[tuple]] = [[] for _ in queries.ids]
    block = max(LEAF, CELLS // max(len(queries.weights), 1))
    held: list[tuple] = []

    def search() -> None:
        tree = Tree([h[0] for h in held], np.array([h[1] for h in held], np.int64), [h[2:] for h in held], queries)
        for k, terms in enumerate(queries.terms):
            if len(terms):
                best[k] = tree.search(terms, queries.weights[terms], best[k], queries.best)
        held.clear()

    for batch in batches:
        for doc_id, size, terms, counts in zip(*map(batch.column, ("id", "size", "terms", "counts")), strict=True):
            if len(terms):
                placed = place[terms.values.to_numpy()]
                order = np.argsort(placed)
                held.append((doc_id.as_py(), size.as_py(), placed[order], counts.values.to_numpy()[order]))
            if len(held) == block:
                search()
    if held:
        search()
    rows = [(item, doc, -score) for item, hits in zip(queries.ids, best, strict=True) for score, _, doc in hits]
    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows) if rows else [[]] * 3, schema, strict=True)], schema=schema)


def _search_block(vectors_of: DataFrame, items: dict, best: int, item_type, scratch: Scratch) -> DataFrame:
    """Best documents for a block of items, given as id to set of terms."""
    id_type = vectors_of.schema["id"].dataType
    names = sorted(set().union(*items.values()))
    numbers = {t: k for k, t in enumerate(names)}
    vectors = scratch.keep(vectors_of.mapInArrow(
        lambda batches: term_vectors(batches, numbers),
        f"id {id_type.simpleString()}, size long, terms array<int>, counts array<int>"))
    documents, words = vectors.where("size > 0").agg(F.count(F.lit(1)), F.coalesce(F.sum("size"), F.lit(0))).first()
    # At most one row for each term of the block.
    holding = dict(map(tuple, vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect()))
    order = sorted(holding, key=lambda t: (-holding[t], t))
    place = np.full(len(names), -1, np.int64)
    place[order] = np.arange(len(order))
    held = [place[[numbers[t] for t in terms]] if terms else place[:0] for terms in items.values()]
    weights = [math.floor(1000 * math.log((2 * documents + 2) / (2 * holding[t] + 1))) for t in order]
    queries = Queries(list(items), [p[p >= 0] for p in held], np.array(weights, np.int64), documents, words, best)
    schema = pa.schema([("item_id", to_arrow_type(item_type)), ("id", to_arrow_type(id_type)), ("score", pa.int64())])
    return vectors.mapInArrow(lambda batches: best_hits(batches, queries, place, schema),
                              f"item_id {item_type.simpleString()}, id {id_type.simpleString()}, score long")


def rank_documents(docs: DataFrame, items: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                   item_id_col: str = "item_id", item_text_col: str = "text", best: int = 50) -> DataFrame:
    """The ``best`` documents for every item: item_id, rank (from 1), id, score.

    A document's score adds up, over the item's distinct terms, the term's
    weight (the rarer, the higher) times a share that grows with its count in
    the document and falls with the document's length. Equal scores go by id,
    null ids first. Scores of 0 are left out, so an item may have fewer rows or
    none; so may items and documents without terms or text. Rows with one
    item_id are one item with the terms of all; each row of ``docs`` is a
    document. Other columns are not read.
    """
    spark = docs.sparkSession
    ship_package(spark)
    scratch = Scratch(spark, "ranked")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    asked = items.select(F.col(item_id_col).alias("item_id"), F.col(item_text_col).alias("text"))
    blocks = 1 + (asked.agg(F.sum(F.length("text"))).first()[0] or 0) // CHARACTERS_PER_BLOCK
    hits = []
    for block in range(blocks):
        found: dict = {}
        for item_id, text in asked.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).toLocalIterator():
            found.setdefault(item_id, set()).update(terms_of(text))
        if found:
            hits.append(_search_block(texts, found, best, asked.schema["item_id"].dataType, scratch))
    if not hits:
        return spark.createDataFrame([], f"item_id {asked.schema['item_id'].dataType.simpleString()}, rank int, "
                                         f"id {texts.schema['id'].dataType.simpleString()}, score long")
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "id"))
    return reduce(DataFrame.unionByName, hits).select("item_id", rank.alias("rank"), "id", "score").where(F.col("rank") <= best)
