"""Byte-pair encoding of whole texts by splitting at certain boundaries, and decoding.

Two neighbouring bytes that stand side by side in no vocabulary token can never
be merged, so a word may be cut between them before any merge is tried. The
fragments are encoded one by one and their ids joined; short fragments recur,
so most of them are looked up rather than encoded again.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from qpulse.llm.hashing import WordMemo, ragged_take, row_sums, text_slices

CACHED_FRAGMENTS = 150_000
#: Bytes of text whose ids and decoded texts are held at once.
SLICE = 1 << 20
SHORT = 40
#: Printable ASCII and Latin-1 letters, whose lower case and normal form need no library.
_LATIN = re.compile(r"[!-~À-ÖØ-öø-ÿ]+")


class BoundaryEncoder:
    """Encodes words with the vocabulary and merges of a tokenizer file.

    The file must hold a BPE model over byte-level characters whose text is
    split at white space, as its normalizer and pre-tokenizer then treat every
    word alone. These two steps are run by the tokenizers library itself.
    """

    def __init__(self, definition: str):
        parsed = json.loads(definition)
        model = parsed["model"]
        if model["type"] != "BPE" or model.get("dropout") or model.get("continuing_subword_prefix"):
            raise ValueError("only plain BPE vocabularies are supported")
        library = Tokenizer.from_str(definition)
        self.normalize, self.split = library.normalizer.normalize_str, library.pre_tokenizer.pre_tokenize_str
        self.vocab, self.suffix = model["vocab"], model.get("end_of_word_suffix") or ""
        pairs = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        self.ranks = {pair: rank for rank, pair in enumerate(pairs)}
        self.special = {x["content"]: x["id"] for x in parsed["added_tokens"]}
        self.special_parts = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        plain = [x.removesuffix(self.suffix) if self.suffix else x for x in self.vocab]
        self.joined = {x[i : i + 2] for x in plain for i in range(len(x) - 1)}
        self.tokens = {i: x for x, i in self.vocab.items()} | {i: x for x, i in self.special.items()}
        self.fragments: dict[tuple[str, bool], list[int]] = {}
        self.letters = {chr(x): self.split(chr(x))[0][0] for x in range(0xDF, 0x100) if chr(x).isalpha()}
        self.wide = str.maketrans(self.letters)

    def latin_word(self, word: str) -> str | None:
        """The one pre-token of a word of Latin letters only; null for any other word."""
        if word.isalpha() and _LATIN.fullmatch(word):
            return word.lower().translate(self.wide) if not word.isascii() else word.lower()
        return None

    def cut(self, piece: str) -> list[str]:
        """Parts of a pre-token between which no merge is possible."""
        cuts = [i for i in range(1, len(piece)) if piece[i - 1 : i + 1] not in self.joined]
        return [piece[a:b] for a, b in zip([0, *cuts], [*cuts, len(piece)], strict=True)] if cuts else [piece]

    def encode_piece(self, piece: str) -> list[int]:
        """Ids of one pre-token."""
        if (ids := self.fragments.get((piece, True))) is not None:
            return ids
        out, parts = [], self.cut(piece)
        for i, part in enumerate(parts):
            key = (part, i == len(parts) - 1)
            if (ids := self.fragments.get(key)) is None:
                if len(self.fragments) > CACHED_FRAGMENTS:
                    self.fragments.clear()
                symbols = list(part)
                if key[1]:
                    symbols[-1] += self.suffix
                merged = self._merge(symbols) if len(symbols) <= SHORT else self._merge_long(symbols)
                ids = self.fragments[key] = [self.vocab[x] for x in merged if x in self.vocab]
            out += ids
        return out

    def _merge(self, symbols: list[str]) -> list[str]:
        rank, none = self.ranks.get, len(self.ranks)
        scores = [rank(pair, none) for pair in zip(symbols, symbols[1:], strict=False)]
        while scores and (best := min(scores)) < none:
            i = scores.index(best)
            symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
            del scores[i]
            if i:
                scores[i - 1] = rank((symbols[i - 1], symbols[i]), none)
            if i < len(scores):
                scores[i] = rank((symbols[i], symbols[i + 1]), none)
        return symbols

    def _merge_long(self, symbols: list[str]) -> list[str]:
        """The same merges in n log n steps: a heap of pairs over a linked list of symbols."""
        n, rank = len(symbols), self.ranks.get
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(r, i, a, b) for i, (a, b) in enumerate(zip(symbols, symbols[1:], strict=False)) if (r := rank((a, b))) is not None]
        heapq.heapify(heap)
        while heap:
            _, i, a, b = heapq.heappop(heap)
            j = after[i]
            if symbols[i] != a or j >= n or symbols[j] != b:
                continue
            symbols[i], symbols[j] = a + b, ""
            after[i] = k = after[j]
            if k < n:
                before[k] = i
            for left in (before[i], i):
                right = after[left] if left >= 0 else n
                if right < n and (r := rank((symbols[left], symbols[right]))) is not None:
                    heapq.heappush(heap, (r, left, symbols[left], symbols[right]))
        return [x for x in symbols if x]

    def encode_word(self, word: str) -> list[int]:
        """Ids of a text without ASCII white space; special tokens named in it count as such."""
        if (whole := self.latin_word(word)) is not None:
            return self.encode_piece(whole)
        if (head := self.latin_word(word[:-1])) is not None and word[-1] in ".,;:!?":
            return self.encode_piece(head) + self.encode_piece(word[-1])
        out = []
        for part in self.special_parts.split(word) if self.special_parts and "<" in word else [word]:
            if part in self.special:
                out.append(self.special[part])
            elif part:
                for piece, _ in self.split(self.normalize(part)):
                    out += self.encode_piece(piece)
        return out

    def encode_words(self, words: list[str]) -> list[bytes]:
        """For each word its ids as little-endian unsigned 32-bit integers."""
        return [np.array(self.encode_word(word), "<u4").tobytes() for word in words]

    def decode(self, ids: list[int]) -> str:
        """The tokens of ``ids``, separated by spaces, as a file without a decoder asks for."""
        return " ".join(map(self.tokens.__getitem__, ids))


@lru_cache(maxsize=2)
def _encoder(definition: str) -> tuple[BoundaryEncoder, WordMemo]:
    """One encoder and memo for all tasks of a Python worker."""
    encoder = BoundaryEncoder(definition)
    return encoder, WordMemo(encoder.encode_words, fold=False)


def encode_batch(definition: str, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all rows end to end, and the n + 1 offsets of the rows in them."""
    codes, encoded, rows = _encoder(definition)[1](data, offsets)
    ids = np.frombuffer(b"".join(encoded), "<u4")
    bounds = np.concatenate([[0], np.cumsum([len(x) // 4 for x in encoded], dtype=np.int64)])
    take, ends = ragged_take(bounds, codes)
    return ids[take], ends[rows]


def _definition(path: str) -> str:
    """Text of a tokenizer file on this machine; its size is fixed, so it travels with the tasks."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def _texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))


def encode_documents(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every whole text and the text they decode to.

    Returns one row per input row: ``id_col``, ``ids`` (array of long) and
    ``decoded`` (string). A null or empty text has no ids and decodes to an empty
    text. Repeated rows and null ids are kept; other columns are ignored. Work is
    per row: nothing is shuffled, and memory is bounded by a slice of rows and
    the longest text.
    """
    definition = _definition(tokenizer_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(definition)[0]
        for batch in batches:
            for part, data, offsets in text_slices(batch, "text", SLICE):
                ids, rows = encode_batch(definition, data, offsets)
                lists = pa.ListArray.from_arrays(pa.array(rows, pa.int32()), pa.array(ids, pa.int64()))
                texts = [encoder.decode(ids[a:b].tolist()) for a, b in zip(rows[:-1], rows[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([part.column("id"), lists, pa.array(texts, pa.string())], ["id", "ids", "decoded"])

    docs = _texts(docs, id_col, text_col)
    schema = T.StructType([docs.schema["id"], T.StructField("ids", T.ArrayType(T.LongType())), T.StructField("decoded", T.StringType())])
    return docs.mapInArrow(run, schema).withColumnRenamed("id", id_col)


def encoding_digests(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Checksums of ``encode_documents``, for comparing encodings without moving them.

    Returns ``id_col``, ``n_tokens``, ``ids_sha256`` (of the ids as little-endian
    unsigned 32-bit integers) and ``decoded_sha256`` (of the decoded UTF-8 text).
    The digests are taken where the ids are made, so that neither ids nor texts
    leave their task. Odd rows are treated as in ``encode_documents``.
    """
    definition = _definition(tokenizer_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(definition)[0]
        for batch in batches:
            for part, data, offsets in text_slices(batch, "text"):
                ids, rows = encode_batch(definition, data, offsets)
                each = [ids[a:b] for a, b in zip(rows[:-1], rows[1:], strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("id"),
                        pa.array(np.diff(rows), pa.int64()),
                        pa.array([hashlib.sha256(x.tobytes()).hexdigest() for x in each]),
                        pa.array([hashlib.sha256(encoder.decode(x.tolist()).encode()).hexdigest() for x in each]),
                    ],
                    ["id", "n_tokens", "ids_sha256", "decoded_sha256"],
                )

    docs = _texts(docs, id_col, text_col)
    schema = T.StructType([docs.schema["id"], T.StructField("n_tokens", T.LongType())])
    schema = schema.add("ids_sha256", "string").add("decoded_sha256", "string")
    return docs.mapInArrow(run, schema).withColumnRenamed("id", id_col)


def encoded_lengths(docs: DataFrame, tokenizer_path: str, text_col: str = "text") -> DataFrame:
    """Number of tokens of every text (column ``n_tokens``); null and empty texts have none."""
    definition = _definition(tokenizer_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in text_slices(batch, "text"):
                codes, encoded, rows = _encoder(definition)[1](data, offsets)
                sizes = np.array([len(x) // 4 for x in encoded], np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(row_sums(sizes[codes], rows))], ["n_tokens"])

    return docs.select(F.col(text_col).cast("string").alias("text")).mapInArrow(run, "n_tokens long")
