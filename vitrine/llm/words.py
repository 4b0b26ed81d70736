"""Words of a whole Arrow batch as 64-bit hashes, computed with numpy.

A word is a run of bytes other than white space (space and 0x09-0x0D); A-Z
count as a-z where ``fold`` is set. Prefix sums of a polynomial over the
bytes give every word's hash without a Python loop over words or characters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
MIX_1, MIX_2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
BLOCK_BYTES = 256 << 10  # the arrays of a block stay in the processor's cache
ROWS_AT_ONCE = 500

WORD_BYTE = np.ones(256, bool)
WORD_BYTE[[0x20, *range(0x09, 0x0E)]] = False
FOLDED = np.arange(256, dtype=np.uint8)
FOLDED[65:91] += 32
BYTE_VALUE = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
FOLDED_VALUE = BYTE_VALUE[FOLDED]


def mix(x: np.ndarray) -> np.ndarray:
    """Finalizer that spreads every input bit over the 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * MIX_1
    x = (x ^ (x >> np.uint64(27))) * MIX_2
    return x ^ (x >> np.uint64(31))


class Powers:
    """BASE**i and its inverse, grown to the longest block seen."""

    def __init__(self):
        self.up = self.down = np.ones(1, np.uint64)

    def reach(self, n: int) -> None:
        if len(self.up) < n:
            size = 1 << (n - 1).bit_length()
            self.up = np.cumprod(np.r_[np.uint64(1), np.full(size - 1, BASE)], dtype=np.uint64)
            self.down = np.cumprod(np.r_[np.uint64(1), np.full(size - 1, INVERSE)], dtype=np.uint64)


_powers = Powers()


def few_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in small batches, so that what a task makes of them stays small."""
    for batch in batches:
        for at in range(0, len(batch), ROWS_AT_ONCE):
            yield batch.slice(at, ROWS_AT_ONCE)


def text_blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, last row, bytes, row offsets) of runs of rows of about
    ``limit`` bytes; one longer text is a block of its own. Nulls are empty."""
    texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(ends, ends[at] + limit, "right")) - 1)
        yield at, to, raw[ends[at]:ends[to]], ends[at:to + 1] - ends[at]
        at = to


def word_spans(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte start and end of every word; a word never crosses a row."""
    inside = np.zeros(len(raw) + 1, bool)
    inside[:-1] = WORD_BYTE[raw]
    cut = np.zeros(len(raw) + 1, bool)
    cut[offsets] = True
    before = np.r_[False, inside[:-1]]
    starts = np.flatnonzero(inside & (~before | cut))
    ends = np.flatnonzero(before & (~inside | cut))
    return starts, ends


def word_hashes(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold: bool = True) -> np.ndarray:
    if not len(starts):
        return np.zeros(0, np.uint64)
    _powers.reach(len(raw))
    sums = np.zeros(len(raw) + 1, np.uint64)
    values = (FOLDED_VALUE if fold else BYTE_VALUE)[raw]
    values *= _powers.up[:len(raw)]
    np.cumsum(values, out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _powers.down[starts] + (ends - starts).astype(np.uint64))


def hashed_blocks(texts: pa.Array, fold: bool = True) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, word hashes, row boundaries among the words) by block."""
    for first, _, raw, offsets in text_blocks(texts):
        starts, ends = word_spans(raw, offsets)
        yield first, word_hashes(raw, starts, ends, fold), np.searchsorted(starts, offsets)


def run_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of exactly ``size`` words."""
    n = max(0, len(words) - size + 1)
    out = np.full(n, np.uint64(size))
    for k in range(size):
        out += words[k:n + k] * np.uint64(pow(int(MIX_2), k + 1, 1 << 64))
    return mix(out)


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Each row's set of word n-grams as sorted distinct hashes. A row with
    fewer than ``size`` words has its whole sequence as its only n-gram; one
    without words has none."""
    for _, words, cuts in hashed_blocks(texts):
        runs = run_hashes(words, size)
        for start, end in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
            if end - start < size:
                yield run_hashes(words[start:end], end - start) if end > start else words[:0]
                continue
            found = np.sort(runs[start:end - size + 1])
            if len(found) > 1:
                fresh = np.empty(len(found), bool)
                fresh[0] = True
                np.not_equal(found[1:], found[:-1], out=fresh[1:])
                if not fresh.all():
                    found = found[fresh]
            yield found
