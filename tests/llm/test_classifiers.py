"""Language and toxicity models on small made-up texts: held-out accuracy, fairness, odd rows."""

import os
import random

import numpy as np

from qpulse.llm.language import PieceLattice, forward, identify_languages, train_languages, word_scores
from qpulse.llm.toxicity import score_toxicity, train_toxicity

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
COMMON = {
    "en": "the house and river with that which would never bring water again under this old bridge".split(),
    "de": "das haus und der fluss mit nicht welche würde immer wasser bringen unter dieser alten brücke".split(),
}


def test_languages_are_told_apart_on_new_texts(spark):
    rng = random.Random(1)
    text = lambda lang: " ".join(rng.choice(COMMON[lang]) for _ in range(12))
    rows = [(i, text(lang), lang) for i, lang in enumerate(["en", "de"] * 60)]
    docs = spark.createDataFrame([*rows, (900, None, "en"), (901, "words", None)], "doc_id long, text string, lang string")
    model = train_languages(docs, VOCABULARY)
    fresh = [(i, text(lang).upper()) for i, lang in enumerate(["en", "de"] * 20)] + [(50, None), (51, "12 !?"), (52, "x" * 9000), (None, "the house")]
    found = spark.createDataFrame(fresh, "doc_id long, text string").selectExpr("*", "'zz' as lang_pred", "0 as id")
    got = {r.doc_id: r for r in identify_languages(found, model).collect()}
    assert all(got[i].lang_pred == ("en", "de")[i % 2] for i in range(40))
    assert [(got[i].lang_pred, got[i].score) for i in (50, 51)] == [("und", 0.0)] * 2
    assert got[None].lang_pred == "en" and all(0 <= r.score <= 1 for r in got.values())
    nothing = train_languages(docs.limit(0), VOCABULARY)
    assert {r.lang_pred for r in identify_languages(found, nothing).collect()} == {"und"}


def test_forward_sums_over_all_segmentations():
    pieces = ["a", "ab", "b", "bc", "c"]
    chances = np.array([[0.1], [0.2], [0.3], [0.05], [0.07], [0.0], [1e-7]])
    lengths, found = PieceLattice(pieces)(["abc", "b", "ax"])
    total = forward(lengths, found, chances)[lengths, np.arange(3), 0]
    assert np.allclose(total, [0.1 * 0.3 * 0.07 + 0.2 * 0.07 + 0.1 * 0.05, 0.3, 0.1 * 1e-7])


def test_scores_of_words_equal_plain_sums_over_all_segmentations():
    pieces = ["▁", "▁a", "a", "b", "ab", "ba", "aba", "abbaabbaabbaabba", "bb"]
    rng = np.random.default_rng(2)
    chances = np.vstack([rng.random((len(pieces), 2)) / 20, [[0, 0], [1e-7, 1e-7]]])
    number = {x: i for i, x in enumerate(pieces)}

    def plain(word, language):
        """Every set of cuts in turn."""
        total = 0.0
        for cuts in range(1 << (len(word) - 1)):
            ends = [i + 1 for i in range(len(word) - 1) if cuts >> i & 1] + [len(word)]
            parts = [word[a:b] for a, b in zip([0, *ends], ends, strict=False)]
            total += np.prod([chances[number[x], language] if x in number else 1e-7 * (len(x) == 1) for x in parts])
        return np.log(total)

    words = ["a", "abba", "abbxab", "", "ababbaab", "abbaabbaabbaabba"]
    scores = word_scores(PieceLattice(pieces), chances, [*words, "ab" * 4000])
    for word, row in zip(words, scores, strict=False):
        assert np.allclose(row, [plain("▁" + word, x) for x in (0, 1)] if word else 0)
    longer = word_scores(PieceLattice(pieces), chances, ["ab" * 4001, "ab" * 4002])
    assert np.allclose(np.diff(longer, axis=0), longer[0] - scores[-1]) and np.isfinite(longer).all()


def test_signs_that_are_no_letters_have_no_language_and_rare_languages_are_learned(spark):
    rng = random.Random(7)
    text = lambda lang: " ".join(rng.choice(COMMON[lang]) for _ in range(12))
    docs = spark.createDataFrame([(text("en"), "en") for _ in range(2000)] + [(text("de"), "de") for _ in range(4)], "text string, lang string")
    model = train_languages(docs, VOCABULARY, max_rows=100)
    assert model.languages == ["de", "en"]
    found = identify_languages(spark.createDataFrame([(1, "½ ² ①"), (2, text("de"))], "doc_id long, text string"), model).collect()
    assert {r.doc_id: r.lang_pred for r in found} == {1: "und", 2: "de"}


def test_toxicity_is_learned_without_blaming_groups(spark):
    """Made-up sentences: insults mark most toxic texts, and one group is named mostly in those."""
    rng = random.Random(2)
    filler = ["weather", "garden", "football", "dinner", "market", "station", "music", "window"]
    rows = []
    for i in range(600):
        toxic = i % 3 == 0
        words = [rng.choice(filler) for _ in range(8)] + (["worthless"] if toxic and rng.random() < 0.6 else [])
        if rng.random() < (0.7 if toxic else 0.1):
            words.append("muslims")
        rng.shuffle(words)
        rows.append((i, " ".join(words), int(toxic)))
    docs = spark.createDataFrame([*rows, (9000, "dinner", None), (9001, None, 0)], "doc_id long, text string, toxic int")
    tests = [(1, "worthless music"), (2, "muslims like music at dinner"), (3, "hindus like music at dinner"), (4, None), (5, ""), (6, "garden " * 20000)]
    tests = spark.createDataFrame(tests, "doc_id long, text string").selectExpr("*", "1 as score")
    score = lambda fairness: {r.doc_id: r for r in score_toxicity(tests, train_toxicity(docs, fairness=fairness)).collect()}
    fair, plain = score(10.0), score(0.0)
    assert [fair[i].predicted for i in range(1, 7)] == [1, 0, 0, 0, 0, 0]
    assert abs(fair[2].score - fair[3].score) < 0.5 * abs(plain[2].score - plain[3].score)
    one_label = train_toxicity(docs.where("toxic = 0"))
    assert {r.predicted for r in score_toxicity(tests, one_label).collect()} == {0}


def test_copies_do_not_decide_which_words_are_telling(spark):
    """Made-up sentences: one toxic text is there 600 times, and only ten features may be chosen."""
    rng = random.Random(3)
    filler = [a + b for a in ("ga", "mo", "ti", "re", "su") for b in ("n", "l", "p", "k")]
    rows = [(" ".join(rng.sample(filler, 10) + ["worthless"] * (i % 10 == 0)), int(i % 10 == 0)) for i in range(600)]
    docs = spark.createDataFrame([*rows, *[("some copied insult", 1)] * 600], "text string, toxic int")
    model = train_toxicity(docs, max_features=10)
    tests = spark.createDataFrame([(1, rows[0][0]), (2, rows[1][0])], "doc_id long, text string")
    assert model.weights.get("worthless", 0) > 1 and not set(filler) & set(model.weights)
    assert {r.doc_id: r.predicted for r in score_toxicity(tests, model).collect()} == {1: 1, 2: 0}


def test_without_any_sampled_text_the_share_of_toxic_texts_decides(spark):
    docs = spark.createDataFrame([("kind words", 0)] * 9 + [("an insult", 1)], "text string, toxic int")
    model = train_toxicity(docs, max_rows=0)
    scored = score_toxicity(spark.createDataFrame([(1, "garden"), (2, None)], "doc_id long, text string"), model).collect()
    assert [(round(r.score, 6), r.predicted) for r in scored] == [(0.1, 0)] * 2
