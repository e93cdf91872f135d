"""Toxicity scores from a classifier that must not react to who is mentioned.

A logistic model over word and word-stem features is fitted to labelled texts.
For texts that name a group of people, the same text with another group of the
same kind in its place is made too, and the fit is charged for every difference
between the two scores. Neutral mentions then carry no weight of their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from qpulse.llm.hashing import WordMemo, text_slices
from qpulse.llm.language import letters_of
from qpulse.session import ensure_checkpoint_dir

#: Words that name groups of people; those on one line can stand for each other.
IDENTITY_TERMS = (
    ("women", "men", "girls", "boys"),
    ("woman", "man", "girl", "boy"),
    ("christian", "muslim", "jewish", "hindu", "buddhist", "atheist"),
    ("christians", "muslims", "jews", "hindus", "buddhists", "atheists"),
    ("black", "white", "asian", "latino", "african", "european"),
    ("gay", "lesbian", "bisexual", "transgender", "straight"),
    ("disabled", "blind", "deaf"),
    ("frauen", "männer"),
    ("femmes", "hommes"),
    ("mujeres", "hombres"),
)
STEMS = (4, 5, 6, 8)
#: Bytes of text whose features are held at once; a word has up to five.
SLICE = 1 << 20
SURPRISE = 5.0
SHRINK = 2e-5
_OTHER = {x: group[(i + 1) % len(group)] for group in IDENTITY_TERMS for i, x in enumerate(group)}


def features_of(word: str) -> list[str]:
    """A word's features: itself, and its stems, marked as such."""
    return [word, *(word[:n] + "*" for n in STEMS if len(word) >= n)] if word else []


@dataclass(frozen=True)
class ToxicityModel:
    """Weight of each feature when it is present, and the score without any."""

    weights: dict[str, float]
    bias: float


def _present(memo: WordMemo, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows and feature numbers, each pair once, for a memo of feature numbers per word."""
    codes, ids, rows = memo(data, offsets)
    sizes = np.array([len(x) for x in ids], np.int64)
    used = np.flatnonzero(sizes[codes]) if len(codes) else np.zeros(0, np.int64)
    row = np.repeat(np.arange(len(rows) - 1), np.diff(rows))[used]
    flat = np.array([i for x in ids for i in x], np.int64)
    starts = np.concatenate([[0], np.cumsum(sizes)])
    reps = sizes[codes[used]]
    inner = np.arange(reps.sum()) - np.repeat(np.cumsum(reps) - reps, reps)
    pairs = np.repeat(row, reps) << 32 | flat[np.repeat(starts[codes[used]], reps) + inner]
    pairs = pd.unique(pairs)
    return pairs >> 32, pairs & 0xFFFFFFFF


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Arrow function: in how many texts, and toxic texts, each feature stands; the null feature stands in all."""
    numbers: dict[str, int] = {}
    texts, toxic_texts = 0, 0
    memo = WordMemo(lambda words: [[numbers.setdefault(f, len(numbers)) for f in features_of(letters_of(w))] for w in words])
    total, toxic = np.zeros(0), np.zeros(0)
    for batch in batches:
        for part, data, offsets in text_slices(batch, "text", SLICE):
            row, feature = _present(memo, data, offsets)
            label = part.column("label").to_numpy(zero_copy_only=False)
            grow = len(numbers) - len(total)
            total, toxic = np.pad(total, (0, grow)), np.pad(toxic, (0, grow))
            total += np.bincount(feature, minlength=len(total))
            toxic += np.bincount(feature, label[row], len(total))
            texts, toxic_texts = texts + len(label), toxic_texts + int(label.sum())
    columns = [pa.array([None, *numbers], pa.string()), pa.array([texts, *total], pa.float64()), pa.array([toxic_texts, *toxic], pa.float64())]
    yield pa.RecordBatch.from_arrays(columns, ["feature", "n", "toxic"])


def _feature_rows(features: list[str]):
    """Arrow function: the chosen features of each text, as it is and with identity terms swapped."""
    number = {x: i for i, x in enumerate(features)}

    def numbers(words: list[str]) -> list[list[int]]:
        return [[number[f] for f in features_of(letters_of(word)) if f in number] for word in words]

    def swapped(words: list[str]) -> list[list[int]]:
        return numbers([_OTHER.get(letters_of(word), word) for word in words])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plain, other = WordMemo(numbers), WordMemo(swapped)
        for batch in batches:
            for part, data, offsets in text_slices(batch, "text", SLICE):
                lists = []
                for memo in (plain, other):
                    row, feature = _present(memo, data, offsets)
                    order = np.argsort(row, kind="stable")
                    ends = np.searchsorted(row[order], np.arange(part.num_rows + 1))
                    lists.append(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(feature[order], pa.int32())))
                yield pa.RecordBatch.from_arrays([part.column("label"), *lists], ["label", "own", "swapped"])

    return run


def fit_weights(
    labels: np.ndarray, own: list[np.ndarray], swapped: list[np.ndarray], n: int, fairness: float, steps: int = 400
) -> tuple[np.ndarray, float]:
    """Logistic weights over ``n`` binary features, charged for score changes under swaps."""
    flat = lambda rows: (np.repeat(np.arange(len(rows)), [len(x) for x in rows]), np.concatenate([*rows, np.zeros(0, np.int64)]).astype(np.int64))
    (row, col), pairs = flat(own), [(np.setdiff1d(a, b), np.setdiff1d(b, a)) for a, b in zip(own, swapped, strict=True)]
    pairs = [x for x in pairs if len(x[0]) or len(x[1])]
    (gone_row, gone), (came_row, came) = flat([a for a, _ in pairs]), flat([b for _, b in pairs])
    toxic = labels > 0
    weights, bias = np.zeros(n), 0.0
    speed, bias_speed = np.full(n, 1e-8), 1e-8
    for _ in range(steps):
        logits = np.bincount(row, weights[col], len(labels)) + bias
        error = (1 / (1 + np.exp(-np.clip(logits, -30, 30))) - toxic) / len(labels)
        grad = np.bincount(col, error[row], n) + SHRINK * weights
        if pairs:
            change = np.bincount(gone_row, weights[gone], len(pairs)) - np.bincount(came_row, weights[came], len(pairs))
            push = 2 * fairness * change / len(pairs)
            grad += np.bincount(gone, push[gone_row], n) - np.bincount(came, push[came_row], n)
        speed += grad**2
        bias_speed += error.sum() ** 2
        weights -= 0.3 * grad / np.sqrt(speed)
        bias -= 0.3 * error.sum() / np.sqrt(bias_speed)
    return weights, float(bias)


def train_toxicity(
    docs: DataFrame, text_col: str = "text", label_col: str = "toxic", max_rows: int = 20_000, max_features: int = 5_000, fairness: float = 10.0
) -> ToxicityModel:
    """Fit the classifier on labelled texts.

    Rows with a null label teach nothing; a null text counts as empty. About
    ``max_rows`` labelled rows are used, chosen by a hash of the text, and the
    ``max_features`` features that best tell the labels apart (and do so by more
    than ``SURPRISE`` standard deviations, lest single texts be learned by heart),
    so the data that reaches the driver has a fixed bound. Copies of a text count once, for the
    features as for the share of toxic texts they are held against. With one label only, or
    when the hash chooses no text at all, the model is a constant: the share of toxic texts.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    labelled = docs.select(F.coalesce(F.col(text_col), F.lit("")).alias("text"), F.col(label_col).cast("int").alias("label")).where("label is not null")
    total, toxic = labelled.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first()
    if not 0 < toxic < total:
        return ToxicityModel({}, 5.0 if toxic else -5.0)
    share = int(min(1.0, max_rows / total) * (1 << 20))
    sample = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share).dropDuplicates(["text", "label"])
    counts = sample.mapInArrow(_count_features, "feature string, n double, toxic double")
    counts = counts.groupBy("feature").agg(F.sum("n").alias("n"), F.sum("toxic").alias("toxic")).checkpoint()
    texts = counts.where("feature is null").first()
    base = texts.toxic / texts.n if texts and texts.n else toxic / total
    surprise = F.abs(F.col("toxic") - F.col("n") * base) / F.sqrt(F.col("n") * base * (1 - base) + 1)
    best = counts.where("feature is not null").where(surprise >= SURPRISE)
    chosen = {r.feature for r in best.orderBy(F.desc(surprise), "feature").limit(max_features).select("feature").collect()}
    features = sorted(chosen | {f for group in IDENTITY_TERMS for word in group for f in features_of(word)})
    rows = sample.mapInArrow(_feature_rows(features), "label int, own array<int>, swapped array<int>").toPandas()
    if rows.empty:
        return ToxicityModel({}, float(np.log(toxic / (total - toxic))))
    weights, bias = fit_weights(rows["label"].to_numpy(), list(rows["own"]), list(rows["swapped"]), len(features), fairness)
    return ToxicityModel({f: float(w) for f, w in zip(features, weights, strict=True) if w}, bias)


def _scorer(model: ToxicityModel):
    """Function from a batch's string buffers to scores."""
    number = {x: i for i, x in enumerate(model.weights)}
    weights = np.array([*model.weights.values(), 0.0])
    memo = WordMemo(lambda words: [[number[f] for f in features_of(letters_of(w)) if f in number] for w in words])

    def score(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        row, feature = _present(memo, data, offsets)
        logits = np.bincount(row, weights[feature], len(offsets) - 1) + model.bias
        return 1 / (1 + np.exp(-np.clip(logits, -30, 30)))

    return score


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Chance that each whole text is toxic.

    Returns one row per input row: ``id_col``, ``score`` (0 to 1) and
    ``predicted`` (1 from a score of 0.5). A null or empty text gets the score of
    a text without known features. Other columns are ignored. Nothing is
    shuffled.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = _scorer(model)
        for batch in batches:
            for part, data, offsets in text_slices(batch, "text", SLICE):
                scores = scorer(data, offsets)
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(scores), pa.array(scores >= 0.5).cast(pa.int32())], ["id", "score", "predicted"]
                )

    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    schema = T.StructType([docs.schema["id"]]).add("score", "double").add("predicted", T.IntegerType())
    return docs.mapInArrow(run, schema).withColumnRenamed("id", id_col)


def drop_toxic(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """The rows whose text scores below 0.5, with all their columns and without a shuffle."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = _scorer(model)
        for batch in batches:
            for part, data, offsets in text_slices(batch, text_col, SLICE):
                yield part.filter(pa.array(scorer(data, offsets) < 0.5))

    return docs.mapInArrow(run, docs.schema)
