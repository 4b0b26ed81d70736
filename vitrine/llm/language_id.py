"""Language of a text from piece probabilities, summed over all segmentations.

A language is a distribution over the pieces of a fixed public vocabulary. The
probability of a word is the sum over every way to cut it into pieces, found
by the forward algorithm; a text's score is the product over its words. So no
single segmentation has to be right.

Piece probabilities are fitted by expectation maximization on the most
frequent words of a bounded sample of labelled documents.
"""

from __future__ import annotations

import itertools
import os
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from vitrine.llm.words import BASE, ROWS_AT_ONCE, mix
from vitrine.session import ship_package

LETTERS = regex.compile(r"\p{L}+")
START = "▁"  # begins a word in the vocabulary
LONGEST = 12  # characters of a piece
WORD_PART = 48  # longer words are scored in parts of so many characters
CACHED_WORDS = 250_000
FLOOR = 1e-7  # chance of a character that is no piece


def read_pieces(path: str | None = None) -> list[str]:
    """Pieces made of letters from a sentencepiece model file; by default the
    one in the folder TOKENIZER_DIR."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(
        model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    found = {model.id_to_piece(i).lower() for i in range(model.get_piece_size())}
    return sorted(p for p in found if len(p) <= LONGEST and (p == START or LETTERS.fullmatch(p.removeprefix(START))))


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)


class Pieces:
    """Vocabulary that finds many strings at once by rolling hash."""

    def __init__(self, pieces: Sequence[str]):
        hashes = np.zeros(len(pieces), np.uint64)
        for i, p in enumerate(pieces):
            h = 0
            for c in p:
                h = (h * int(BASE) + ord(c)) % (1 << 64)
            hashes[i] = h
        self.order = np.argsort(hashes)
        self.hashes = hashes[self.order]
        self.unknown = len(pieces)
        self.seen = np.zeros(1 << 20, bool)  # leaves few misses to the binary search
        self.seen[(mix(self.hashes) >> np.uint64(44)).astype(np.int64)] = True

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Number of the piece with each hash, or -1."""
        out = np.full(len(hashes), -1, np.int32)
        maybe = np.flatnonzero(self.seen[(mix(hashes) >> np.uint64(44)).astype(np.int64)])
        at = np.minimum(np.searchsorted(self.hashes, hashes[maybe]), len(self.hashes) - 1)
        hit = self.hashes[at] == hashes[maybe]
        out[maybe[hit]] = self.order[at[hit]]
        return out


class Lattice:
    """All pieces in a list of words, as arrays by end, then word. Every
    position of a word ends one at least: a character may stand alone."""

    def __init__(self, words: Sequence[str], pieces: Pieces):
        codes = _code_points("".join([START + w for w in words]))
        self.lengths = np.array([len(w) + 1 for w in words], np.int32)
        owner = np.repeat(np.arange(len(words), dtype=np.int32), self.lengths)
        place = np.arange(len(codes), dtype=np.int32) - np.repeat(np.cumsum(self.lengths) - self.lengths, self.lengths).astype(np.int32)
        left = self.lengths[owner] - place
        found, rolled, open_ = [], np.zeros(len(codes), np.uint64), np.arange(len(codes))
        for size in range(1, LONGEST + 1):
            open_ = open_[left[open_] >= size]
            rolled[open_] = rolled[open_] * BASE + codes[open_ + size - 1]
            piece = pieces.find(rolled[open_])
            if size == 1:
                piece[piece < 0] = pieces.unknown
            hit = piece >= 0
            at = open_[hit]
            found.append((owner[at], place[at], place[at] + size, piece[hit]))
        word, start, end, piece = (np.concatenate(x) for x in zip(*found, strict=True))
        order = np.lexsort((word, end))
        self.word, self.start, self.end, self.piece = word[order], start[order], end[order], piece[order]
        self.cuts = np.searchsorted(self.end, np.arange(1, int(self.lengths.max(initial=0)) + 2))

    def forward(self, chances: np.ndarray) -> np.ndarray:
        """[position, word, language]: summed probability of all segmentations
        so far, for piece chances [piece, language]."""
        alpha = np.zeros((int(self.lengths.max(initial=0)) + 1, len(self.lengths), chances.shape[1]))
        alpha[0] = 1
        for i in range(1, len(alpha)):
            at = slice(self.cuts[i - 1], self.cuts[i])
            word = self.word[at]
            first = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            alpha[i, word[first]] = np.add.reduceat(alpha[self.start[at], word] * chances[self.piece[at]], first)
        return alpha

    def whole(self, alpha: np.ndarray) -> np.ndarray:
        return np.maximum(alpha[self.lengths, np.arange(len(self.lengths))], 1e-300)

    def expected(self, chances: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Expected number of uses of each piece, words taken ``counts`` times."""
        alpha = self.forward(chances[:, None])
        weight = counts / self.whole(alpha)[:, 0]
        beta = np.zeros(alpha.shape[:2])
        beta[self.lengths, np.arange(len(self.lengths))] = 1
        uses = np.zeros(len(self.word))
        for i in range(len(alpha) - 1, 0, -1):
            at = slice(self.cuts[i - 1], self.cuts[i])
            word, start = self.word[at], self.start[at]
            through = chances[self.piece[at]] * beta[i, word]
            np.add.at(beta, (start, word), through)
            uses[at] = alpha[start, word, 0] * through * weight[word]
        return np.bincount(self.piece, uses, minlength=len(chances))


def fit(words: dict[str, dict[str, int]], pieces: Sequence[str], steps: int = 4) -> tuple[list[str], np.ndarray]:
    """Languages in order and their piece chances, one column each; the last
    row is the chance of a character that is no piece."""
    index = Pieces(pieces)
    languages, rows = sorted(words), []
    for language in languages:
        counts = words[language]
        lattice = Lattice([w[:WORD_PART] for w in counts], index)
        chances = np.full(len(pieces) + 1, 1 / (len(pieces) + 1))
        for _ in range(steps):
            uses = lattice.expected(chances, np.array(list(counts.values()), float)) + 0.01
            chances = uses / uses.sum()
            chances[-1] = FLOOR
        rows.append(chances)
    return languages, np.array(rows).reshape(len(rows), len(pieces) + 1).T.copy()


def _words(batches):
    for batch in batches:
        counts: dict[tuple[str, str], int] = {}
        for text, language in zip(batch.column(0), batch.column(1).to_pylist(), strict=True):
            for w in LETTERS.findall(text.as_py().lower()):
                counts[language, w] = counts.get((language, w), 0) + 1
        keys = list(counts)
        yield pa.record_batch({"language": pa.array([k[0] for k in keys], pa.string()),
                               "word": pa.array([k[1] for k in keys], pa.string()),
                               "n": pa.array(counts.values(), pa.int64())})


def train(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id",
          pieces: Sequence[str] | None = None, sample_docs: int = 1000, sample_words: int = 10_000):
    """Fit a model on at most ``sample_docs`` documents of each language (those
    whose ids have the smallest hashes) and their ``sample_words`` most
    frequent words. Rows with a null text or language are left out."""
    from pyspark.sql import Window

    ship_package(labelled.sparkSession)
    pieces = read_pieces() if pieces is None else pieces
    language = Window.partitionBy(lang_col)
    usable = labelled.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull()).select(id_col, lang_col)
    # Only hashes in the lowest part of the range can be among the smallest, so
    # a language's task ranks about 2 * sample_docs ids, however many it has.
    share = F.xxhash64(id_col) / float(1 << 64) + 0.5
    # One row a language, as the model has one column a language.
    sizes = usable.groupBy(lang_col).agg(F.count("*").alias("of_language"))
    ranked = (usable.join(F.broadcast(sizes), lang_col).where(share * F.col("of_language") <= 2 * sample_docs)
              .withColumn("rank", F.row_number().over(language.orderBy(F.xxhash64(id_col), id_col)))
              .where(F.col("rank") <= sample_docs))
    chosen = F.broadcast(ranked.select(id_col))  # at most sample_docs ids a language
    counted = (labelled.join(chosen, id_col, "left_semi").where(F.col(text_col).isNotNull()).select(text_col, lang_col)
               .mapInArrow(_words, "language string, word string, n long").groupBy("language", "word").agg(F.sum("n").alias("n")))
    top = Window.partitionBy("language").orderBy(F.desc("n"), "word")
    words: dict[str, dict[str, int]] = {}
    for r in counted.withColumn("rank", F.row_number().over(top)).where(F.col("rank") <= sample_words).collect():
        words.setdefault(r["language"], {})[r["word"]] = r["n"]
    return pieces, *fit(words, pieces)


class Scorer:
    """Scores texts; keeps the scores of words it has seen, up to a bound."""

    def __init__(self, pieces: Sequence[str], languages: Sequence[str], chances: np.ndarray):
        self.pieces = Pieces(pieces)
        self.languages, self.chances = languages, chances
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = defaultdict(itertools.count().__next__)  # numbers new words
        self.scores = np.zeros((1024, len(self.languages)))

    def score(self, texts: Sequence[str | None]) -> list[tuple[str, float]]:
        """(language, its posterior) for each text; und without letters."""
        if len(self.known) > CACHED_WORDS:
            self.forget()
        before, rows = len(self.known), []
        for text in texts:
            found = LETTERS.findall((text or "").lower())
            rows.append(np.fromiter(map(self.known.__getitem__, found), np.int32, len(found)))
        self._learn(list(itertools.islice(self.known, before, None)))
        out = []
        for ids in rows:
            if not len(ids) or not self.languages:
                out.append(("und", 0.0))
                continue
            total = self.scores[ids].sum(axis=0)
            best = int(np.argmax(total))
            out.append((self.languages[best], float(1 / np.exp(total - total[best]).sum())))
        return out

    def _learn(self, words: list[str]) -> None:
        parts = [(w[at:at + WORD_PART], k) for k, w in enumerate(words) for at in range(0, len(w), WORD_PART)]
        parts.sort(key=lambda p: len(p[0]))  # words of one length share the width of the arrays
        fresh = np.zeros((len(words), len(self.languages)))
        for at in range(0, len(parts), 4000):
            some = parts[at:at + 4000]
            lattice = Lattice([w for w, _ in some], self.pieces)
            np.add.at(fresh, [k for _, k in some], np.log(lattice.whole(lattice.forward(self.chances))))
        while len(self.scores) < len(self.known):
            self.scores = np.vstack([self.scores, np.zeros_like(self.scores)])
        self.scores[len(self.known) - len(words):len(self.known)] = fresh


_scorers: dict[int, Scorer] = {}


LANGUAGE = StructType([StructField("language", StringType()), StructField("score", DoubleType())])


def _predict(model):
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # A worker keeps what it has learned about words for its next task.
        scorer = _scorers.get(model.id)
        if scorer is None:
            _scorers.clear()
            scorer = _scorers[model.id] = Scorer(*model.value)
        for texts in batches:
            found = []
            for at in range(0, len(texts), ROWS_AT_ONCE):
                found += scorer.score(texts.slice(at, ROWS_AT_ONCE).to_pylist())
            yield pa.StructArray.from_arrays(
                [pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())], LANGUAGE.names)
    return run


class SharedModel:
    """A fitted model on its way to the executors."""

    def __init__(self, spark, model):
        self.id = hash(model[2].tobytes())
        self.held = spark.sparkContext.broadcast(model)

    @property
    def value(self):
        return self.held.value


def identify_languages(docs: DataFrame, model, id_col: str = "doc_id", text_col: str = "text",
                       keep: Sequence[str] = ()) -> DataFrame:
    """``id, language, score`` with one row per input row, and the columns
    ``keep`` as the struct ``row``: the most probable language of the model and its posterior. Null texts and texts without a
    letter are ``und`` with score 0. Equal scores go to the first language in
    order. Only the text is looked at."""
    ship_package(docs.sparkSession)
    # Only the text goes to Python: whole rows would be copied there and back,
    # outside the memory that Spark manages. Not deterministic, so that a filter
    # by language does not have every text scored twice.
    predict = F.arrow_udf(_predict(SharedModel(docs.sparkSession, model)), LANGUAGE).asNondeterministic()
    row = [F.struct(*keep).alias("row")] if keep else []
    found = docs.select(F.col(id_col).alias("id"), predict(F.col(text_col)).alias("found"), *row)
    return found.select("id", "found.language", "found.score", *(["row"] if keep else []))
