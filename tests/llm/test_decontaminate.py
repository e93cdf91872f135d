"""Planted benchmark passages, whole and reworded, among made-up texts and odd rows."""

import random

from qpulse.llm.decontaminate import common_weight, find_benchmark_passages


def test_planted_passages_are_found_and_clean_texts_left(spark):
    rng = random.Random(6)
    usual = ["".join(rng.choice("aeinrst") for _ in range(3)) for _ in range(60)]
    word = lambda: rng.choice(usual) if rng.random() < 0.6 else "".join(rng.choice("abcdefgh") for _ in range(8))
    text = lambda n: [word() for _ in range(n)]
    items = {i: text(rng.randint(12, 90)) for i in range(30)}
    rows, want = [(1, None), (2, ""), (3, "  \n"), (4, " ".join(text(9000)))], set()
    for i in range(150):
        own = text(rng.choice([5, 80, 400, 1500]))
        if i % 3 == 0:
            item = rng.randrange(30)
            copy = [w if i % 2 else w if rng.random() < 0.9 else word() for w in items[item]]
            at = rng.randrange(len(own))
            own[at:at] = copy
            want.add((100 + i, item))
        rows.append((100 + i, " ".join(own)))
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as id", "'x' as item_id")
    bench = spark.createDataFrame([*[(i, " ".join(t)) for i, t in items.items()], (98, None), (99, " ")], "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in find_benchmark_passages(docs, bench).collect()}
    missed = want - got
    assert not got - want and len(missed) <= 0.05 * len(want)
    assert all(doc % 2 == 0 for doc, _ in missed), "a passage copied word for word was missed"
    assert find_benchmark_passages(docs.limit(0), bench).count() == 0
    assert find_benchmark_passages(docs, bench.limit(0)).count() == 0


def test_rare_words_may_be_reworded_or_far_apart(spark):
    """Made-up words: an item loses seven of its eight rarest ones, another spreads them over 1,600 words."""
    rng = random.Random(8)
    usual = ["".join(rng.choice("bdfgklmnprst") + rng.choice("aeiou") for _ in range(3)) for _ in range(900)]
    rare = [f"rare{c}" for c in "abcdefgh"]
    short = [w for i in range(8) for w in (*rng.sample(usual, 5), rare[i])]
    far = [w for i in range(8) for w in (*rng.choices(usual, k=199), f"far{i}")]
    reworded = [f"new{w}" if w in rare[1:] else w for w in short]
    text = lambda n: rng.choices(usual, k=n)
    docs = [(i, text(300)) for i in range(200)] + [(500, text(90) + reworded + text(90)), (501, text(70) + far + text(70)), (502, rare)]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in docs], "doc_id long, text string")
    bench = spark.createDataFrame([(1, " ".join(short)), (2, " ".join(far))], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in find_benchmark_passages(docs, bench).collect()} == {(500, 1), (501, 2)}


def test_common_weight_is_a_weighted_common_subsequence():
    import numpy as np

    item, weights = np.array([1, 2, 3, 4]), np.array([1.0, 5.0, 1.0, 3.0])
    assert common_weight(item, np.array([9, 1, 3, 2, 4]), weights) == 0.9
    assert common_weight(item, np.array([4, 3, 1]), weights) == 0.3
    assert common_weight(item, np.zeros(0, int), weights) == 0.0
