"""Near words and their forms against a comparison of all pairs."""

import random
import re

import pytest

from qpulse.llm.spelling import letter_runs, spelling_variants


def _near(a, b):
    """Whether one insertion, deletion or replacement turns ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def _expected(counts, times):
    out = {}
    for word, n in counts.items():
        near = sorted((-m, other) for other, m in counts.items() if _near(word, other))
        fits = near and -near[0][0] >= times * max(n, 1)
        out[word] = [near[0][1] if fits else None, n, len(near), -near[0][0] if fits else None]
    for word, row in out.items():
        root = word
        while out[root][0]:
            root = out[root][0]
        row.insert(1, root)
    return {w: tuple(x) for w, x in out.items()}


def test_variants_match_a_comparison_of_all_pairs(spark):
    rng = random.Random(8)
    counts = {}
    for size in range(1, 7):
        for _ in range(60):
            counts["".join(rng.choices("abé", k=size))] = rng.choice([0, 1, 2, 3, 9, 10, 30, 100, 1000, 10**5])
    counts |= {"letter": 10**4, "leter": 10**2, "lettter": 10, "leeter": 1, "x" * 3000: 5, "x" * 3001: 50}
    rows = [(w, n) for w, n in counts.items()] + [(None, 3), ("", 3), ("alone", None), ("halves", 2), ("halves", 3)]
    words = spark.createDataFrame(rows, "word string, n long").selectExpr("*", "'mine' as form", "1 as prefix")
    got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling_variants(words, times=10).collect()}
    assert got == _expected(counts | {"alone": 0, "halves": 5}, 10)
    assert got["leeter"][1] == "letter"


def test_letter_runs(spark):
    text = "Héllo WORLD1x ÀÉ_ß ŒUVRE"
    runs = spark.createDataFrame([(text,), (None,), ("12",)], "t string").select(letter_runs("t").alias("r")).collect()
    want = ["".join(c.lower() if c.isascii() else c for c in x) for x in re.findall("[A-Za-zÀ-ÿ]+", text)]
    assert [r.r for r in runs] == [want, None, []]


def test_empty_tables_and_wrong_limits(spark):
    words = spark.createDataFrame([], "word string, n long")
    assert spelling_variants(words).count() == 0
    with pytest.raises(ValueError, match="times"):
        spelling_variants(words, times=1)
