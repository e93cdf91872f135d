"""Hashes of all words and word shingles of an Arrow string column, without a Python loop over words.

The UTF-8 bytes of a batch lie end to end in one buffer. A word's hash is a
difference of two running sums over that buffer, scaled back by the word's
offset, so that equal words hash alike wherever they stand. Words are runs of
bytes other than space and ``\\t\\n\\v\\f\\r``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

BASE = 0x9E3779B97F4A7C13
WINDOW = 1 << 18
SLICE_BYTES = 8 << 20
CACHED_WORDS = 250_000

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
#: Everything in ASCII but letters and digits.
_PUNCTUATION = np.array([i < 128 and not chr(i).isalnum() for i in range(256)])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_values(fold: bool) -> np.ndarray:
    codes = np.arange(256, dtype=np.uint64)
    if fold:
        codes[65:91] += np.uint64(32)
    return mix(codes + np.uint64(1)) | np.uint64(1)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_VALUES = {fold: _byte_values(fold) for fold in (False, True)}
_tables: dict[str, np.ndarray] = {}


def _scales(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, kept between batches."""
    if len(_tables.get("up", ())) < n:
        size = max(n, WINDOW + 1)
        _tables["up"], _tables["down"] = _powers(BASE, size), _powers(pow(BASE, -1, 1 << 64), size)
    return _tables["up"], _tables["down"]


def string_buffers(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes and the n + 1 row offsets of a string column; null rows are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
    if data is None or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def _word_bounds(solid: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of solid bytes in a buffer in which rows begin at ``cuts``."""
    opens = solid.copy()
    opens[1:] &= ~solid[:-1]
    closes = solid.copy()
    closes[:-1] &= ~solid[1:]
    cuts = cuts[(cuts > 0) & (cuts < len(solid))]
    opens[cuts] = solid[cuts]
    closes[cuts - 1] = solid[cuts - 1]
    return np.flatnonzero(opens), np.flatnonzero(closes) + 1


class Words(NamedTuple):
    """All words of a batch in order: hashes, byte ranges, and the n + 1 offsets of the rows in them."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray


def find_words(data: np.ndarray, offsets: np.ndarray, fold: bool = True, bare: bool = False) -> Words:
    """The words of a batch, hashed with A-Z lower-cased if ``fold``, cut at punctuation too if ``bare``.

    The buffer is worked through in windows that end between words, so the
    working memory does not grow with the length of a text.
    """
    breaks = _PUNCTUATION if bare else _SPACE
    found, at = [], 0
    while at < len(data):
        end = min(len(data), at + WINDOW)
        if end < len(data):
            gap = np.flatnonzero(breaks[data[at:end]])
            rows = offsets[np.searchsorted(offsets, at, "right") : np.searchsorted(offsets, end, "right")]
            cut = max(at + gap[-1] + 1 if len(gap) else at, rows[-1] if len(rows) else at)
            if cut == at:  # one word fills the window: take it whole
                row = int(offsets[np.searchsorted(offsets, end, "left")])
                later = np.flatnonzero(breaks[data[end:row]])
                cut = end + later[0] + 1 if len(later) else row
            end = int(cut)
        part = data[at:end]
        lo, hi = np.searchsorted(offsets, [at, end])
        opens, closes = _word_bounds(~breaks[part], offsets[lo:hi] - at)
        up, down = _scales(len(part))
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_VALUES[fold][part] * up[: len(part)], out=sums[1:])
        hashes = mix((sums[closes] - sums[opens]) * down[opens] + (closes - opens).astype(np.uint64))
        found.append((hashes, opens + at, closes + at))
        at = end
    if not found:
        empty = np.zeros(0, np.int64)
        return Words(np.zeros(0, np.uint64), empty, empty, np.zeros(len(offsets), np.int64))
    hashes, starts, ends = (np.concatenate(x) for x in zip(*found, strict=True))
    return Words(hashes, starts, ends, np.searchsorted(starts, offsets))


def text_slices(batch: pa.RecordBatch, column: str, size: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Parts of a batch of about ``size`` bytes of text (one row at least), with their string buffers."""
    data, offsets = string_buffers(batch.column(column))
    at = 0
    while at < batch.num_rows:
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, "right")) - 1)
        lo, hi = offsets[at], offsets[end]
        yield batch.slice(at, end - at), data[lo:hi], offsets[at : end + 1] - lo
        at = end


class WordMemo:
    """What ``compute`` returns for distinct words, kept from batch to batch up to a bound.

    Natural text repeats its words, so per-word work is done once per distinct
    word and spread over the occurrences by index.
    """

    def __init__(self, compute: Callable[[list[str]], list], fold: bool = True):
        self.compute, self.fold, self.known = compute, fold, {}

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, list, np.ndarray]:
        """Per word the index of its distinct word; per distinct word the result; the rows' offsets."""
        words = find_words(data, offsets, self.fold)
        codes, distinct = pd.factorize(words.hashes)
        if len(self.known) > CACHED_WORDS:
            self.known = {}
        keys, known = distinct.tolist(), self.known
        new = np.array([i for i, key in enumerate(keys) if key not in known], np.int64)
        if len(new):
            first = np.flatnonzero(np.diff(np.maximum.accumulate(codes), prepend=-1))[new]
            raw = data.tobytes()
            spans = zip(words.starts[first].tolist(), words.ends[first].tolist(), strict=True)
            texts = [raw[lo:hi].decode("utf-8", "replace") for lo, hi in spans]
            known.update(zip([keys[i] for i in new.tolist()], self.compute(texts), strict=True))
        return codes, [known[key] for key in keys], words.rows


def ragged_take(offsets: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indexes that gather the given rows of a ragged array one after another, and their new offsets."""
    lengths = np.diff(offsets)[rows]
    bounds = np.concatenate([[0], np.cumsum(lengths)])
    return np.repeat(offsets[:-1][rows] - bounds[:-1], lengths) + np.arange(bounds[-1]), bounds


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sums of ``values`` over each row's range, zero for empty rows."""
    total = np.concatenate([np.zeros((1, *values.shape[1:]), values.dtype), np.cumsum(values, axis=0)])
    return total[offsets[1:]] - total[offsets[:-1]]


def shingle_hashes(words: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each row's runs of ``width`` words; a shorter row is one run of all its words."""
    counts = np.diff(offsets)
    n_out = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    bounds = np.concatenate([[0], np.cumsum(n_out)])
    first = np.repeat(offsets[:-1] - bounds[:-1], n_out) + np.arange(bounds[-1])
    length = np.repeat(np.minimum(counts, width), n_out)
    padded = np.concatenate([words, np.zeros(width, np.uint64)])
    total = length.astype(np.uint64)
    for k in range(width):
        total = mix(total + np.where(k < length, padded[first + k], np.uint64(0)))
    return total, bounds


def distinct_rows(values: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
    """The sorted distinct values of each row."""
    for lo, hi in zip(offsets[:-1], offsets[1:], strict=True):
        yield np.unique(values[lo:hi])
