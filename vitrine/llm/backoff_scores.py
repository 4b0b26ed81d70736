"""Fluency scores of texts from the corpus's own n-gram counts (stupid backoff).

A word scores the share of its context's occurrences that it follows; if the
n-gram was never seen elsewhere, the shorter one counts with a factor. Counts
cover all documents, less what the scored document itself adds.

Whatever decides how a word scores after its context holds the word before it,
and what a word scores without context depends on it and the pair that it ends.
So every word of the corpus is sent once, with its neighbours, to the task that
has all occurrences of that word. There the n-grams around it are counted and
scored at once, and only sums by document go on. Words too frequent for one task
are dealt by the word before and by the word after, each for its part of the
score. The words of a large corpus are taken in several parts, one after another,
which bounds what is on disk at a time. Words and n-grams are 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.shared import Scratch
from vitrine.llm.words import hashed_blocks, mix
from vitrine.session import ship_package

FREQUENT = 500_000
TASK_WORDS = 500_000
PARTS = 5  # at most; each reads all texts again
PART_WORDS = 4_000_000
RUN = 4096  # texts
WHOLE, BY_PREVIOUS, BY_NEXT = range(3)  # how the occurrences of a word are dealt


def _count_words(batches):
    for batch in batches:
        for _, words, _ in hashed_blocks(batch.column(0)):
            found, counts = np.unique(words, return_counts=True)
            yield pa.record_batch({"word": found.view(np.int64), "total": counts})


def _times(keys: np.ndarray) -> np.ndarray:
    """How often each key stands among the keys."""
    _, at, counts = np.unique(keys, return_inverse=True, return_counts=True)
    return counts[at]


def _look_up(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Values of the wanted keys, 0 for unknown ones. Keys are sorted."""
    if not len(keys):
        return np.zeros(wanted.shape, np.int64)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], 0)


def _neighbours(order: int) -> range:
    """Places, from a word, of the words that go with it."""
    return range(-max(1, order - 2), 2)


def _occurrences(order: int, part: int, parts: int, frequent):
    """Every occurrence of the part's words with its neighbours, 0 where the
    text has none, and the length of its context. For frequent words,
    ``elsewhere`` counts their occurrences in other texts."""
    def run(batches):
        for batch in batches:
            keys = batch.column(0).to_numpy()
            for first, words, cuts in hashed_blocks(batch.column(1)):
                at = np.flatnonzero(words % np.uint64(parts) == part)
                row = np.repeat(np.arange(len(cuts) - 1), np.diff(cuts))[at]
                total = _look_up(*frequent.value, words[at])
                often = np.flatnonzero(total)
                total[often] -= _times(mix(words[at[often]] ^ mix(row[often].astype(np.uint64))))
                found = {"row": keys[first + row], "context": np.minimum(at - cuts[row], order - 1), "elsewhere": total}
                for k in _neighbours(order):
                    inside = (at + k >= cuts[row]) & (at + k < cuts[row + 1])
                    found[f"w{k}"] = np.where(inside, words[np.clip(at + k, 0, len(words) - 1)], np.uint64(0)).view(np.int64)
                dealt = np.full(len(at), WHOLE)
                dealt[often] = BY_PREVIOUS
                yield pa.record_batch(found | {"dealt": dealt})
                if len(often):
                    yield pa.record_batch({name: x[often] for name, x in found.items()} | {"dealt": np.full(len(often), BY_NEXT)})
    return run


def _elsewhere(ngrams: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """How often each n-gram stands in other texts than its own."""
    seen = _times(ngrams)
    often = np.flatnonzero(seen > 1)
    seen[seen == 1] = 0
    seen[often] -= _times(mix(ngrams[often] ^ texts[often]))
    return seen


def _score(order: int, factor: float):
    """Sums by text: words, those that no context helps, and logarithms of the
    scores, for the latter without the division by the size of the corpus. The
    sums of a run of texts share a row."""
    def run(batches):
        batches = list(batches)
        if not batches:
            return
        held = pa.Table.from_batches(batches)
        column = {name: held[name].to_numpy() for name in held.column_names}
        row, dealt, length = column["row"], column["dealt"], column["context"]
        texts, own = mix(row.view(np.uint64)), dealt != BY_NEXT

        def elsewhere(first: int, last: int, among: np.ndarray) -> np.ndarray:
            """How often other texts have the n-gram between two places, 0 outside ``among``."""
            among = np.flatnonzero(among & (column[f"w{first}"] != 0) & (column[f"w{last}"] != 0))
            ngrams = dealt[among].astype(np.uint64)
            for k in range(first, last + 1):
                ngrams = mix(ngrams + column[f"w{k}"].view(np.uint64)[among])
            seen = np.zeros(len(row), np.int64)
            seen[among] = _elsewhere(ngrams, texts[among])
            return seen

        word = np.where(dealt == WHOLE, elsewhere(0, 0, dealt == WHOLE), column["elsewhere"])
        pair = elsewhere(-1, 0, own & (word > 0)) if order > 1 else np.zeros(len(row), np.int64)
        # The next word, by the longest n-gram that other texts have. They have its shorter ones, too.
        score, found, context = np.zeros(len(row)), word > 0, word
        for size in range(2, order + 1):
            if size > 2:
                context = pair if size == 3 else elsewhere(2 - size, 0, own & (context > 0))
            seen = elsewhere(2 - size, 1, found)
            found = seen > 0
            score[found] = 0
            here = np.flatnonzero(found & (dealt != (BY_PREVIOUS if size == 2 else BY_NEXT)))
            unused = np.minimum(length[here] + 1, order - 1) - (size - 1)
            score[here] = np.log(seen[here] / context[here]) + unused * np.log(factor)
        # The word itself, if no other text has it after the same word. One seen nowhere else counts half.
        alone = own & (pair == 0)
        score[alone] += np.log(np.maximum(word[alone], 0.5)) + length[alone] * np.log(factor)

        text, at = np.unique(row, return_inverse=True)
        runs, starts = np.unique(text // RUN, return_index=True)
        sums = {"at": (text % RUN).astype(np.int32), "n_words": np.bincount(at, own).astype(np.int32),
                "alone": np.bincount(at, alone).astype(np.int32), "score": np.bincount(at, score)}
        ends = pa.array(np.r_[starts, len(text)], pa.int32())
        yield pa.record_batch({"run": runs} | {name: pa.ListArray.from_arrays(ends, pa.array(x)) for name, x in sums.items()})
    return run


def _add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of each text of a run."""
    total, first = np.zeros((3, RUN)), 0
    for batch in batches:
        first = batch.column("run")[0].as_py() * RUN
        at = batch.column("at").flatten().to_numpy()
        for into, name in zip(total, ("n_words", "alone", "score"), strict=True):
            into += np.bincount(at, batch.column(name).flatten().to_numpy(), RUN)
    known = np.flatnonzero(total[0])
    yield pa.record_batch({"row": first + known, "n_words": total[0, known].astype(np.int64),
                           "alone": total[1, known].astype(np.int64), "score": total[2, known]})


def score_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", order: int = 3, factor: float = 0.4,
                frequent: int = FREQUENT) -> DataFrame:
    """``id, n_words, log_score, word_score`` with one row per input row.

    A word is scored by the ``order`` - 1 words before it, or by as many as the
    text has. ``log_score`` sums the natural logarithms of the words' scores, and
    ``word_score`` is its mean (null without words). Words are runs of other
    than white space, A-Z as a-z. Higher means more like the rest of the
    corpus. Null and empty texts have no words and score 0. Ids may repeat or
    be null.

    Words with more than ``frequent`` occurrences are spread over several tasks.
    This changes the plan, not the scores.
    """
    spark = docs.sparkSession
    ship_package(spark)
    scratch = Scratch(spark, "backoff")
    rows = scratch.keep(docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).cast("long").alias("id"),
                                    F.coalesce(F.col(text_col), F.lit("")).alias("text")))
    counts = scratch.keep(rows.select("text").mapInArrow(_count_words, "word long, total long")
                          .groupBy("word").agg(F.sum("total").alias("total")))
    words = counts.agg(F.sum("total")).first()[0] or 0
    top = counts.where(F.col("total") > frequent).toArrow()
    hashes = top.column(0).to_numpy().view(np.uint64)
    by_hash = np.argsort(hashes)
    known = spark.sparkContext.broadcast((hashes[by_hash], top.column(1).to_numpy()[by_hash]))

    parts = min(PARTS, 1 + words // PART_WORDS)
    places = ", ".join(f"`w{k}` long" for k in _neighbours(order))
    sums = [F.sum(c).alias(c) for c in ("n_words", "alone", "score")]
    scored = [scratch.keep(
        rows.select("row", "text")
        .mapInArrow(_occurrences(order, part, parts, known), f"row long, context long, elsewhere long, {places}, dealt long")
        .repartition(1 + words // (parts * TASK_WORDS), F.col("w0"), F.when(F.col("dealt") == BY_PREVIOUS, F.col("`w-1`")),
                     F.when(F.col("dealt") == BY_NEXT, F.col("w1")))
        .mapInArrow(_score(order, factor), "run long, at array<int>, n_words array<int>, alone array<int>, score array<double>")
        .groupBy("run").applyInArrow(_add, "row long, n_words long, alone long, score double")) for part in range(parts)]
    by_text = reduce(DataFrame.unionByName, scored).groupBy("row").agg(*sums)
    others = F.greatest(F.lit(1), F.lit(words) - F.col("n_words"))
    return scratch.result(
        rows.select("row", "id").join(by_text, "row", "left")
        .select("id", F.coalesce("n_words", F.lit(0)).cast("long").alias("n_words"),
                F.coalesce(F.col("score") - F.col("alone") * F.ln(others), F.lit(0.0)).alias("log_score"))
        .withColumn("word_score", F.expr("log_score / nullif(n_words, 0)")))
