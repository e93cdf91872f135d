"""Find benchmark passages in a corpus, also when they are reworded.

Passages of the corpus and benchmark items are TF-IDF vectors over the
benchmark's words. A randomised singular value decomposition, computed over all
passages, gives a latent space in which cosine similarity picks candidates among
all pairs of a passage and an item. A candidate counts when a weighted longest
common subsequence covers the item and one of its telling words is present.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from qpulse.llm.hashing import Words, find_words, ragged_take, string_buffers, text_slices

PASSAGE = 64
STEP = PASSAGE // 2
SLICE = 2 << 20
ITEMS_AT_ONCE = 20_000
COMPARED = 256
TELLING = 8


def _passages(words: Words, terms: np.ndarray, size: int, shift: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Entries of the passage by term count matrix: passage, term, and each passage's first word.

    Passages are runs of ``size`` words of one row; another starts every ``shift`` words.
    """
    counts = np.diff(words.rows)
    n = np.maximum(-(-(counts - size) // shift), 0) + (counts > 0)
    starts = np.repeat(words.rows[:-1], n) + shift * (np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n))
    ends = np.minimum(starts + size, np.repeat(words.rows[1:], n))
    at = np.minimum(np.searchsorted(terms, words.hashes), len(terms) - 1)
    place = np.flatnonzero(terms[at] == words.hashes)
    lo, hi = np.searchsorted(place, starts), np.searchsorted(place, ends)
    sizes = hi - lo
    entry = np.repeat(lo - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
    return np.repeat(np.arange(len(starts)), sizes), at[place[entry]], starts


def _project(passage: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums of ``values`` by passage, for the passages that have any (sorted)."""
    if not len(passage):
        return passage, values
    opens = np.flatnonzero(np.concatenate([[True], passage[1:] != passage[:-1]]))
    return passage[opens], np.add.reduceat(values, opens, axis=0)


def _passage_sums(passage: np.ndarray, term: np.ndarray, n: int, size: int, values: np.ndarray) -> np.ndarray:
    """Sums of the terms' ``values`` for each of ``n`` passages of up to ``size`` words, word by word for all at once."""
    places = np.full((size, n), len(values))
    places[np.arange(len(passage)) - np.searchsorted(passage, passage), passage] = term
    values = np.vstack([values, np.zeros_like(values[:1])])
    total = np.zeros((n, values.shape[1]), values.dtype)
    for terms in places:
        total += values[terms]
    return total


def common_weight(item: np.ndarray, text: np.ndarray, weights: np.ndarray) -> float:
    """Share of an item's weight in the heaviest common subsequence with a text."""
    best = np.zeros(len(text) + 1)
    for word, weight in zip(item, weights, strict=True):
        taken = np.where(text == word, best[:-1] + weight, 0.0)
        best[1:] = np.maximum.accumulate(np.maximum(best[1:], taken))
    return float(best[-1] / max(weights.sum(), 1e-12))


class _Items:
    """A bounded set of benchmark items with the corpus's word weights."""

    def __init__(self, ids: list, texts: pa.Array):
        words = find_words(*string_buffers(texts), bare=True)
        self.ids, self.words = ids, [words.hashes[a:b] for a, b in zip(words.rows[:-1], words.rows[1:], strict=True)]
        self.terms = np.unique(words.hashes)
        self.numbers = [np.searchsorted(self.terms, w) for w in self.words]

    def weigh(self, n_passages: int, holding: np.ndarray) -> None:
        self.idf = np.log((1 + n_passages) / (1 + holding))
        # A word that the corpus lacks tells nothing about it.
        rarity = np.where(holding > 0, self.idf, 0.0)
        self.telling = [np.unique(n)[np.argsort(-rarity[np.unique(n)], kind="stable")[:TELLING]] for n in self.numbers]

    def answered(self, item: int, text: np.ndarray) -> bool:
        """Whether a telling word of the item is anywhere in a stretch of text."""
        return bool(np.isin(self.terms[self.telling[item]], text).any())

    def vectors(self, basis: np.ndarray) -> np.ndarray:
        rows = np.array([(basis[n] * self.idf[n, None]).sum(axis=0) for n in self.numbers])
        return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def _count_terms(terms: np.ndarray):
    """Arrow function: in how many passages each term stands; term -1 counts the passages."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holding, n = np.zeros(len(terms), np.int64), 0
        for batch in batches:
            for _, data, offsets in text_slices(batch, "text", SLICE):
                passage, term, starts = _passages(find_words(data, offsets, bare=True), terms, PASSAGE, PASSAGE)
                pairs = np.unique(passage * len(terms) + term)
                holding += np.bincount(pairs % len(terms), minlength=len(terms))
                n += len(starts)
        used = np.flatnonzero(holding)
        yield pa.RecordBatch.from_arrays([pa.array([-1, *used], pa.int32()), pa.array([n, *holding[used]])], ["term", "n"])

    return run


def _sketch_covariance(terms: np.ndarray, idf: np.ndarray, test: np.ndarray):
    """Arrow function: this task's part of A'(A T), for TF-IDF passages A and test vectors T."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, weighted = np.zeros(test.shape), (test * idf[:, None]).astype(np.float32)
        for batch in batches:
            for _, data, offsets in text_slices(batch, "text", SLICE):
                passage, term, starts = _passages(find_words(data, offsets, bare=True), terms, PASSAGE, PASSAGE)
                sums = _passage_sums(passage, term, len(starts), PASSAGE, weighted)
                order = np.argsort(term, kind="stable")
                used, back = _project(term[order], sums[passage[order]])
                total[used] += back * idf[used, None]
        used = np.flatnonzero(total.any(axis=1))
        rows = pa.FixedSizeListArray.from_arrays(pa.array(total[used].ravel()), test.shape[1]).cast(pa.list_(pa.float64()))
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), rows], ["term", "row"])

    return run


def latent_basis(texts: DataFrame, items: _Items, rank: int, seed: int = 7) -> np.ndarray:
    """Orthonormal directions (terms by rank) that hold most of the passages' variance.

    One step of subspace iteration from random test vectors, summed over all
    passages by Spark; only a row per benchmark term comes to the driver. The
    items themselves are passages too.
    """
    test = np.random.default_rng(seed).standard_normal((len(items.terms), rank))
    parts = texts.mapInArrow(_sketch_covariance(items.terms, items.idf, test), "term int, row array<double>")
    sums = [F.sum(F.col("row")[k]).alias(f"c{k}") for k in range(rank)]
    rows = parts.groupBy("term").agg(*sums).toPandas()
    total = np.zeros(test.shape)
    total[rows["term"].to_numpy(np.int64)] = rows.drop(columns="term").to_numpy(float)
    own = np.zeros(test.shape)
    for n in items.numbers:
        np.add.at(own, n, items.idf[n, None] * (test[n] * items.idf[n, None]).sum(axis=0))
    # Both parts get the same weight, or a large corpus would crowd the few items out.
    total = total / max(np.linalg.norm(total), 1e-12) + own / max(np.linalg.norm(own), 1e-12)
    return np.linalg.svd(total, full_matrices=False)[0]


class _Reach:
    """Rules out places where some items cannot have ``min_common`` of their weight, and no others.

    An item's heaviest words hold all but a third of ``min_common``. Wherever the
    common subsequence is heavy enough, they must bring the other two thirds.
    """

    def __init__(self, items: _Items, chosen: range, min_common: float):
        terms, weights, owners = [], [], []
        self.least = np.zeros(len(chosen))
        for i, item in enumerate(chosen):
            term, count = np.unique(items.numbers[item], return_counts=True)
            order = np.argsort(-items.idf[term], kind="stable")
            weight = (count * items.idf[term])[order]
            held, total = np.cumsum(weight), weight.sum()
            n = int(np.searchsorted(held, (1 - min_common / 3) * total)) + 1
            self.least[i] = min_common * total - weight[n:].sum() - 1e-6 * total
            terms.append(term[order][:n])
            weights.append(weight[:n])
            owners.append(np.full(len(terms[-1]), i))
        flat = np.concatenate(terms)
        order = np.argsort(flat, kind="stable")
        self.owners, self.weights = np.concatenate(owners)[order], np.concatenate(weights)[order]
        self.bounds = np.searchsorted(flat[order], np.arange(len(items.terms) + 1))
        self.around = np.array([-(-len(items.words[i]) // STEP) for i in chosen])

    def __call__(self, block: np.ndarray, term: np.ndarray, n_blocks: int) -> np.ndarray:
        """Which passages (rows) and items (columns) can match, given the distinct terms of each block of words."""
        take, bounds = ragged_take(self.bounds, term)
        cell = np.repeat(block, np.diff(bounds)) * len(self.least) + self.owners[take]
        held = np.bincount(cell, self.weights[take], n_blocks * len(self.least)).reshape(n_blocks, -1)
        held = np.concatenate([np.zeros((1, len(self.least))), np.cumsum(held, axis=0)])
        able, at = np.empty((n_blocks, len(self.least)), bool), np.arange(n_blocks)
        for around in np.unique(self.around):
            own = np.flatnonzero(self.around == around)
            first, last = np.maximum(at - around, 0), np.minimum(at + around + PASSAGE // STEP, n_blocks)
            sums = held[:, own]
            able[:, own] = sums[last] - sums[first] >= self.least[own]
        return able


def _search(items: _Items, basis: np.ndarray, min_cosine: float, min_common: float):
    """Arrow function: rows and items that match, with cosine and common weight."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vectors, weighted = items.vectors(basis).astype(np.float32), (basis * items.idf[:, None]).astype(np.float32)
        groups = [range(i, min(i + COMPARED, len(items.ids))) for i in range(0, len(items.ids), COMPARED)]
        reaches = [_Reach(items, group, min_common) for group in groups]
        for batch in batches:
            for part, data, offsets in text_slices(batch, "text", SLICE):
                words = find_words(data, offsets, bare=True)
                block, term, starts = _passages(words, items.terms, STEP, STEP)
                if not len(block):
                    continue
                passages = _passage_sums(block, term, len(starts), STEP, weighted)
                # A passage is a block and the next one of the same row.
                row_of = np.searchsorted(words.rows, starts, "right") - 1
                passages[:-1] += passages[1:] * (row_of[1:] == row_of[:-1])[:, None]
                passages /= np.maximum(np.linalg.norm(passages, axis=1, keepdims=True), 1e-12)
                pairs = pd.unique(block * len(items.terms) + term)
                block, term = pairs // len(items.terms), pairs % len(items.terms)
                best: dict[tuple[int, int], tuple[float, float]] = {}
                for group, reach in zip(groups, reaches, strict=True):
                    cosines = passages @ vectors[group.start : group.stop].T
                    for at, i in np.argwhere((cosines >= min_cosine) & reach(block, term, len(starts))).tolist():
                        start, row, item = starts[at], int(row_of[at]), group[i]
                        size = len(items.words[item])
                        text = words.hashes[max(words.rows[row], start - size) : min(words.rows[row + 1], start + PASSAGE + size)]
                        if not items.answered(item, text):
                            continue
                        share = common_weight(items.words[item], text, items.idf[items.numbers[item]])
                        if share >= min_common and (share, cosines[at, i]) > best.get((row, item), (0.0, 0.0))[::-1]:
                            best[row, item] = (float(cosines[at, i]), share)
                if best:
                    rows, found = zip(*best, strict=True)
                    columns = [part.column("id").take(pa.array(rows)), pa.array([items.ids[i] for i in found])]
                    columns += [pa.array(x) for x in zip(*best.values(), strict=True)]
                    yield pa.RecordBatch.from_arrays(columns, ["id", "item_id", "cosine", "common"])

    return run


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    rank: int = 64,
    min_cosine: float = 0.1,
    min_common: float = 0.6,
) -> DataFrame:
    """Documents that hold a benchmark item, word for word or reworded.

    Returns one row per document row and item found: ``id_col``, ``item_id``,
    ``cosine`` (of the best passage in the latent space) and ``common`` (share of
    the item's word weight found in order). One of the item's eight rarest words must be
    in the matched stretch too, which stand for its answer; the others may be reworded.
    Case and ASCII punctuation do not count. Null or empty texts hold nothing, and null or empty items are never found; repeated rows give repeated
    results. Other columns are ignored.

    All documents are read three times: for word weights, for the decomposition
    and for the search. Items are searched in blocks of ``ITEMS_AT_ONCE``, so
    what is sent to tasks stays bounded however large the benchmark is; nothing
    of the corpus is shuffled but one row per term and task.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.lower(F.col(text_col)).alias("text"))
    wanted = benchmark.select(F.col(item_col).alias("item_id"), F.lower(F.col(text_col)).alias("text"))
    wanted = wanted.where(r"text rlike '[^\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]'")
    schema = T.StructType([texts.schema["id"], wanted.schema["item_id"]]).add("cosine", "double").add("common", "double")
    n_blocks = -(-wanted.count() // ITEMS_AT_ONCE)
    found = []
    for block in range(n_blocks):
        rows = wanted.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block).toArrow()
        if not rows.num_rows:
            continue
        items = _Items(rows["item_id"].to_pylist(), rows["text"])
        counted = texts.select("text").mapInArrow(_count_terms(items.terms), "term int, n long").groupBy("term").agg(F.sum("n").alias("n")).toPandas()
        holding = np.zeros(len(items.terms), np.int64)
        real = counted[counted["term"] >= 0]
        holding[real["term"]] = real["n"]
        items.weigh(int(counted.loc[counted["term"] < 0, "n"].sum()), holding)
        basis = latent_basis(texts.select("text"), items, min(rank, len(items.terms)))
        found.append(texts.mapInArrow(_search(items, basis, min_cosine, min_common), schema))
    none = texts.sparkSession.createDataFrame([], schema)
    return reduce(DataFrame.unionByName, found, none).withColumnRenamed("id", id_col)
