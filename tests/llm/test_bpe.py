"""Encoding and length totals against the tokenizers library and plain sums."""

import os
import random

import pytest
from tokenizers import Tokenizer

from qpulse.llm.bpe import BoundaryEncoder, encode_documents
from qpulse.llm.lengths import context_totals, length_histogram

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(PATH)


def _odd_texts():
    """Made-up and deliberately corrupted text: control characters, marks, rare spaces, long runs."""
    rng = random.Random(5)
    pool = "aabcdeeinthr  \n\t\x0b\x1c\x85  ​'’.,!?<|>0123456789éÉßİıΣσς가漢字ȩ́😀👩‍💻\x00"
    texts = ["".join(rng.choice(pool) for _ in range(rng.randint(1, 60))) for _ in range(400)]
    texts += ["<|endoftext|>", "a<|startoftext|>b", "<|ENDOFTEXT|>", "<|endoftext", "I'll don't we've 'S", " ", "!!!!????"]
    return texts + ["ab" * 9000, "!" * 5000, "the " * 4000, "ΑΣ ΑΣΑ", "́a", "in" * 30 + "é" * 30]


def test_ids_and_decoded_text_match_the_library(spark, library):
    texts = [*_odd_texts(), None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "doc_id as id", "1 as ids")
    for row in encode_documents(docs, PATH).collect():
        ids = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert row.ids == ids, repr(texts[row.doc_id])
        assert row.decoded == library.decode(ids, skip_special_tokens=False)
    assert encode_documents(docs.limit(0), PATH).count() == 0


def test_short_and_long_merges_agree():
    encoder = BoundaryEncoder(open(PATH, encoding="utf-8").read())
    rng = random.Random(8)
    for _ in range(300):
        symbols = [rng.choice("thinaerso") for _ in range(rng.randint(1, 60))]
        assert encoder._merge(list(symbols)) == encoder._merge_long(list(symbols))


def test_context_totals_match_plain_sums(spark, library):
    rng = random.Random(2)
    texts = ["the " * rng.choice([0, 1, 2, 5, 900, 1030, 2500]) for _ in range(60)] + [None]
    rows = context_totals(length_histogram(spark.createDataFrame([(t,) for t in texts], "text string"), PATH)).collect()
    lengths = [len(library.encode(t or "", add_special_tokens=False).ids) for t in texts]
    assert sorted(r.n_tokens for r in rows) == sorted(set(lengths))
    for r in rows:
        assert r.n_docs == lengths.count(r.n_tokens)
        assert r.docs_over == sum(x > r.n_tokens for x in lengths)
        assert r.tokens_within == sum(x for x in lengths if x <= r.n_tokens)
        assert r.truncated_total == sum(min(x, r.n_tokens) for x in lengths)
        assert r["quantile"] == pytest.approx(r.docs_within / len(lengths))
    assert context_totals(length_histogram(spark.createDataFrame([], "text string"), PATH)).count() == 0
