"""Language identification by unigram piece models summed over all segmentations.

Each language has a probability for every piece of one fixed public vocabulary.
The probability of a word is the sum over all ways to cut it into pieces, found
by the forward algorithm; a text's score is the product over its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from qpulse.llm.hashing import WordMemo, mix, row_sums, text_slices

UNKNOWN = "und"
#: Longest words that the model learns from; longer runs of letters are hardly words, and are scored like all others.
LEARNED_LETTERS = 40
#: Letters of words, padded to the longest, that are scored at once.
AT_ONCE = 480_000
SMOOTHING = 0.1
RARE_LETTER = 1e-7


def letters_of(word: str) -> str:
    """The letters of a word in lower case."""
    return word.lower() if word.isalpha() else "".join(filter(str.isalpha, word.lower()))


def vocabulary_pieces(path: str) -> list[str]:
    """Lower-case letter pieces of a sentencepiece model, with its mark for word starts."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = {model.id_to_piece(i).lower() for i in range(model.get_piece_size())}
    return sorted(x for x in pieces if x.lstrip("▁").isalpha() or x == "▁")


class PieceLattice:
    """Finds all pieces of the vocabulary at all places of many words at once."""

    def __init__(self, pieces: list[str]):
        self.size, self.longest = len(pieces), max(map(len, pieces))
        keys = np.array([self._key(x) for x in pieces], np.uint64)
        self.order = np.argsort(keys)
        self.keys = keys[self.order]

    @staticmethod
    def _key(piece: str) -> int:
        key = np.zeros(1, np.uint64)
        for c in piece:
            key = mix(key + np.uint64(ord(c)))
        return int(key[0])

    def __call__(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Per word its length; per (length - 1, start, word) the piece there.

        ``size`` stands for no piece, ``size + 1`` for a letter that is none.
        """
        lengths = np.array([len(x) for x in words])
        width = int(lengths.max())
        text = np.frombuffer("".join(x.ljust(width, "\0") for x in words).encode("utf-32-le", "surrogatepass"), np.uint32)
        letters = np.ascontiguousarray(text.reshape(len(words), width).T).astype(np.uint64)
        found = np.full((self.longest, width, len(words)), self.size, np.int32)
        keys = np.zeros_like(letters)
        for n in range(min(self.longest, width)):
            keys = mix(keys[: width - n] + letters[n:])
            inside = np.nonzero(letters[n:])
            wanted = keys[inside]
            at = np.minimum(np.searchsorted(self.keys, wanted), self.size - 1)
            found[n][: width - n][inside] = np.where(self.keys[at] == wanted, self.order[at], self.size + (n == 0))
        return lengths, found


def forward(lengths: np.ndarray, found: np.ndarray, chances: np.ndarray) -> np.ndarray:
    """Chance of the letters before each place, summed over segmentations: (place, word, language)."""
    longest, width, n = found.shape
    total = np.zeros((width + 1, n, chances.shape[1]))
    total[0] = 1
    for end in range(1, width + 1):
        for size in range(1, min(longest, end) + 1):
            total[end] += total[end - size] * chances[found[size - 1, end - size]]
    return total


def log_chances(lengths: np.ndarray, found: np.ndarray, chances: np.ndarray) -> np.ndarray:
    """Logarithm of each word's chance per language, summed over all its segmentations.

    The same sums as in ``forward``, of which only the latest are kept; they are
    scaled up again on the way, so that long words don't vanish.
    """
    longest, width, n = found.shape
    recent, scale = [np.ones((n, chances.shape[1]))], np.zeros((n, chances.shape[1]))
    out = np.zeros_like(scale)
    for end in range(1, width + 1):
        total = sum(recent[-size] * chances[found[size - 1, end - size]] for size in range(1, min(longest, end) + 1))
        recent = [*recent[-longest + 1 :], total] if longest > 1 else [total]
        done = lengths == end
        out[done] = np.log(total[done] + 1e-300) + scale[done]
        if end % 16 == 0:
            top = np.max(recent, axis=0)
            top = np.where(top > 0, top, 1.0)
            recent, scale = [x / top for x in recent], scale + np.log(top)
    return out


def word_scores(lattice: PieceLattice, chances: np.ndarray, words: list[str]) -> np.ndarray:
    """Log-probability of each word in each language; zero for words without letters."""
    scores = np.zeros((len(words), chances.shape[1]))
    order = sorted((i for i, word in enumerate(words) if word), key=lambda i: len(words[i]), reverse=True)
    at = 0
    while at < len(order):
        part = order[at : at + max(1, AT_ONCE // (len(words[order[at]]) + 1))]
        scores[part] = log_chances(*lattice(["▁" + words[i] for i in part]), chances)
        at += len(part)
    return scores


@dataclass(frozen=True)
class LanguageModel:
    """Languages in order, the vocabulary's pieces and a chance for each piece and language."""

    languages: list[str]
    pieces: list[str]
    chances: np.ndarray

    def scorer(self) -> WordMemo:
        lattice = PieceLattice(self.pieces)

        def compute(words: list[str]) -> list[tuple]:
            plain = [letters_of(word) for word in words]
            scores = word_scores(lattice, self.chances, plain)
            return [(bool(word), *row) for word, row in zip(plain, scores.tolist(), strict=True)]

        return WordMemo(compute)


def _sampled(docs: DataFrame, max_rows: int) -> DataFrame:
    """About ``max_rows`` rows, as many of each language, chosen by a hash of the text so that reruns agree."""
    sizes = docs.groupBy("lang").count().collect()
    shares = [F.lit(x) for r in sizes for x in (r.lang, int(min(1.0, max_rows / len(sizes) / r["count"]) * (1 << 20)))]
    return docs.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < F.create_map(*shares)[F.col("lang")]) if sizes else docs


def train_languages(
    docs: DataFrame, vocabulary_path: str, text_col: str = "text", lang_col: str = "lang", max_rows: int = 20_000, rounds: int = 2
) -> LanguageModel:
    """Estimate piece probabilities per language by expectation maximisation.

    Rows with a null language or text teach nothing. About ``max_rows`` of the
    others are used, shared evenly among the languages, so that rare ones are learned
    too. Words are counted per language by Spark; each round sums the
    expected piece counts over tasks, so only a row per language and piece comes
    to the driver. Without labelled rows the model knows no language.
    """
    labelled = docs.select(F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang")).dropna()
    sample = _sampled(labelled, max_rows)
    word = F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("word")
    counts = sample.select("lang", word).where(F.length("word").between(1, LEARNED_LETTERS)).groupBy("lang", "word").count().checkpoint()
    languages = sorted(r.lang for r in counts.select("lang").distinct().collect())
    pieces = vocabulary_pieces(vocabulary_path)
    # Start: longer pieces are rarer by a factor per letter.
    start = np.array([8.0 ** -len(x) for x in pieces] + [0.0, RARE_LETTER])
    chances = np.repeat(start[:, None], max(len(languages), 1), axis=1)
    for _ in range(rounds if languages else 0):
        sums = counts.mapInArrow(_expected_counts(languages, pieces, chances), "lang int, piece int, n double")
        rows = sums.groupBy("lang", "piece").agg(F.sum("n").alias("n")).toPandas()
        weights = np.full((len(pieces), len(languages)), SMOOTHING)
        np.add.at(weights, (rows["piece"].to_numpy(), rows["lang"].to_numpy()), rows["n"].to_numpy())
        chances = np.vstack([weights / weights.sum(axis=0), np.zeros(len(languages)), np.full(len(languages), RARE_LETTER)])
    return LanguageModel(languages, pieces, chances)


def _expected_counts(languages: list[str], pieces: list[str], chances: np.ndarray):
    """Arrow function: how often each piece is expected in the counted words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice, sums = PieceLattice(pieces), np.zeros((len(pieces) + 2, len(languages)))
        slices = (batch.slice(at, 5_000) for batch in batches for at in range(0, batch.num_rows, 5_000))
        for batch in slices:
            for lang, own in batch.to_pandas().groupby("lang"):
                column = languages.index(lang)
                lengths, found = lattice(["▁" + word for word in own["word"]])
                chance = chances[:, [column]]
                ahead = forward(lengths, found, chance)[:, :, 0]
                words = np.arange(len(own))
                weight = own["count"].to_numpy() / (ahead[lengths, words] + 1e-300)
                behind = np.zeros_like(ahead)
                behind[lengths, words] = weight
                for place in range(ahead.shape[0] - 2, -1, -1):
                    for size in range(1, min(lattice.longest, ahead.shape[0] - 1 - place) + 1):
                        ids = found[size - 1, place]
                        use = chance[ids, 0] * behind[place + size]
                        behind[place] += use
                        sums[:, column] += np.bincount(ids, ahead[place] * use, len(sums))
        piece, lang = np.nonzero(sums[: len(pieces)] > 0)
        yield pa.RecordBatch.from_arrays(
            [pa.array(lang, pa.int32()), pa.array(piece, pa.int32()), pa.array(sums[piece, lang])], ["lang", "piece", "n"]
        )

    return run


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Most likely language of every whole text.

    Returns one row per input row: ``id_col``, ``lang_pred`` (a language of the
    model, the first in order on a tie) and ``score`` (its posterior probability
    with equal priors). A text that is null or has no letters is ``und`` with
    score 0, as are all texts if the model knows no language. Other columns are
    ignored. Nothing is shuffled.
    """
    names = np.array([UNKNOWN, *model.languages], object)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo = model.scorer()
        for batch in batches:
            for part, data, offsets in text_slices(batch, "text"):
                codes, scores, rows = memo(data, offsets)
                table = np.array(scores, float).reshape(len(scores), -1)
                sums = row_sums(table[codes], rows) if len(codes) else np.zeros((part.num_rows, len(names)))
                logs = sums[:, 1:] - sums[:, 1:].max(axis=1, keepdims=True)
                known = sums[:, 0] > 0
                best = np.where(known, logs.argmax(axis=1) + 1, 0)
                score = np.where(known, 1 / np.exp(logs).sum(axis=1), 0.0)
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(names[best], pa.string()), pa.array(score)], ["id", "lang_pred", "score"]
                )

    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    if not model.languages:
        return docs.select(F.col("id").alias(id_col), F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    schema = T.StructType([docs.schema["id"]]).add("lang_pred", "string").add("score", "double")
    return docs.mapInArrow(run, schema).withColumnRenamed("id", id_col)
