"""Benchmark passages inside documents.

A passage counts when a document holds a window of so many consecutive words
of a benchmark item. Containing a window means containing all of its
shingles, so its rarest shingle alone is a sufficient prefix: only that one
is joined, at its known place in the window. The place and the lengths bound
where the window would begin and end, and what remains is checked word for
word through shingles that together cover the window.

Documents are read once, for shingles that occur in the benchmark. That table
is small, gives the rarities and serves all later steps. Everything is built
from DataFrame functions. Shingles are compared by 64-bit hashes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.shared import Scratch

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
SHINGLE = 5
DOCUMENT = 0  # in place of a hash: the row that stands for the whole document


def words_of(text: Column) -> Column:
    """Words in order, A-Z as a-z. A text of one-byte characters may use the
    faster function, which changes nothing else there."""
    text = F.coalesce(text, F.lit(""))
    low = F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(F.translate(text, CAPITALS, SMALL))
    return F.array_remove(F.split(low, BETWEEN_WORDS), "")


def _shingles(words: str, size: int) -> Column:
    """Hashes of all runs of ``size`` words of the array column ``words``."""
    return F.when(F.size(words) >= size, F.transform(
        F.sequence(F.lit(0), F.size(words) - size),
        lambda i: F.xxhash64(F.lit(size), *(F.get(words, i + k) for k in range(size))))
    ).otherwise(F.array().cast("array<bigint>"))


def item_windows(items: DataFrame, item_col: str, text_col: str, window: int) -> DataFrame:
    """(item, content, length, shingles) of every window; an item with fewer
    words is one window, one without words has none."""
    words = items.select(F.col(item_col).cast("string").alias("item"), words_of(F.col(text_col)).alias("words")).where("size(words) > 0")
    each = words.select("item", F.explode_outer(F.transform(
        F.sequence(F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1))),
        lambda i: F.slice("words", i, window))).alias("words"))
    short = F.coalesce(*(F.when(F.size("words") == k, _shingles("words", k)) for k in range(1, SHINGLE)), _shingles("words", SHINGLE))
    return each.select("item", F.xxhash64("words").alias("content"), F.size("words").alias("length"), short.alias("shingles"))


def benchmark_overlap(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      item_col: str = "item_id", item_text_col: str = "text", window: int = 13) -> DataFrame:
    """``id, n_words, n_hit, items`` with one row per input row.

    ``n_hit`` counts the words that lie in any occurrence of any window,
    ``items`` names the items with such a window, sorted as strings. A null
    text has no words. Items without an id still count for ``n_hit``. Repeated
    items count once. Document ids may repeat or be null.
    """
    scratch = Scratch(docs.sparkSession, "benchmark-overlap")
    windows = scratch.keep(item_windows(items, item_col, item_text_col, window).distinct())
    looked_for = scratch.keep(windows.select(F.explode("shingles").alias("shingle")).distinct()
                              .unionByName(docs.sparkSession.range(1).select(F.lit(DOCUMENT).cast("long").alias("shingle"))))
    short_sizes = [r["length"] for r in windows.where(F.col("length") < SHINGLE).select("length").distinct().collect()]

    # Shingles of the benchmark in documents, and one row for each document.
    # Rows with the same id and text share a key, as they share the result.
    key = F.xxhash64(F.col(id_col).isNull(), F.col(id_col), F.col(text_col))
    split = docs.select(F.col(id_col).alias("id"), key.alias("doc"), words_of(F.col(text_col)).alias("words"))
    hits = None
    for size in [SHINGLE, *sorted(short_sizes)]:
        first = F.array(F.lit(DOCUMENT).cast("long")) if size == SHINGLE else F.array().cast("array<bigint>")
        some = (split.select("id", "doc", F.size("words").cast("long").alias("n_words"), F.concat(first, _shingles("words", size)).alias("all"))
                # The outer form keeps Spark from testing the array's size below the split.
                .select("id", "doc", "n_words", F.posexplode_outer("all").alias("at", "shingle"))
                .withColumn("at", F.col("at") - (1 if size == SHINGLE else 0)).join(looked_for, "shingle"))
        hits = some if hits is None else hits.unionByName(some)
    hits = scratch.keep(hits)
    documents = hits.where(F.col("shingle") == DOCUMENT)
    hits = scratch.keep(hits.where(F.col("shingle") != DOCUMENT).select("doc", "n_words", "at", "shingle").distinct())

    # The rarest shingle of each window; one that no document holds rules the window out.
    contents = windows.dropDuplicates(["content"]).drop("item")
    rarity = hits.groupBy("shingle").agg(F.count("*").alias("n"))
    prefixes = (contents.select("content", "length", "shingles", F.posexplode("shingles").alias("offset", "shingle"))
                .join(rarity, "shingle", "left").groupBy("content", "length", "shingles")
                .agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "shingle", "offset")).alias("rarest"))
                .where("rarest.n > 0").select("content", "length", "shingles", "rarest.shingle", "rarest.offset"))
    begun = (hits.join(prefixes, "shingle").withColumn("start", F.expr("at - offset"))
             .where("start >= 0 and start + length <= n_words"))

    # Shingles that touch or overlap each other cover all words of the window.
    last = F.size("shingles") - 1
    cover = F.array_distinct(F.transform(F.sequence(F.lit(0), F.expr(f"(size(shingles) + {SHINGLE - 2}) div {SHINGLE}")),
                                         lambda k: F.least(k * SHINGLE, last)))
    expected = begun.select("doc", "start", "content", "length", F.size(cover).alias("parts"),
                            F.inline(F.transform(cover, lambda k: F.struct(
                                (F.col("start") + k).alias("at"), F.get("shingles", k).alias("shingle")))))
    found = scratch.keep(
        expected.join(hits.select("doc", "at", "shingle"), ["doc", "at", "shingle"])
        .groupBy("doc", "start", "content", "length", "parts").agg(F.count("*").alias("n")).where("n = parts")
        .select("doc", "start", "content", (F.col("start") + F.col("length")).alias("end")))

    before = "max(end) over (partition by doc order by start, end rows between unbounded preceding and 1 preceding)"
    hit = (found.select("doc", "start", "end").distinct()
           .withColumn("fresh", F.expr(f"greatest(0, end - greatest(start, coalesce({before}, 0)))"))
           .groupBy("doc").agg(F.sum("fresh").cast("long").alias("n_hit")))
    named = (found.select("doc", "content").distinct().join(windows.select("content", "item").distinct(), "content")
             .groupBy("doc").agg(F.sort_array(F.collect_set("item")).alias("items")))
    return scratch.result(documents.select("id", "doc", "n_words").join(hit, "doc", "left").join(named, "doc", "left").select(
        "id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items")))
