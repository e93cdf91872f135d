"""Shingle-set groups against a comparison of all pairs."""

import random
import re

from qpulse.llm import jaccard


def _shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def _expected(rows):
    sets = [_shingles(t) for _, t in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b) and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    first = {}
    for (i, _), g in zip(rows, group):
        first[g] = min(i, first.get(g, i))
    return sorted((i, len(s), first[g]) for (i, _), s, g in zip(rows, sets, group))


def _rows(seed):
    """Texts of made-up words: copies, copies with more and more edits, shared passages and odd rows."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(2, 7)))
    passage = " ".join(word() for _ in range(60))
    texts = [None, "", " \t\n", "One", "one", "one two", "ONE  two", "x" * 5000, "É", "é", "a b c d e f"]
    for _ in range(12):
        base = [word() for _ in range(rng.choice([4, 6, 30, 45, 70, 300]))]
        texts.append(" ".join(base) + (" " + passage if rng.random() < 0.6 else ""))
        for _ in range(rng.randint(0, 12)):
            copy = list(base)
            for _ in range(int(len(base) * rng.random() * 0.06)):
                copy[rng.randrange(len(copy))] = word()
            texts.append("\n".join(copy) + (" " + passage if rng.random() < 0.6 else ""))
    rng.shuffle(texts)
    return [(i * 3, t) for i, t in enumerate(texts)]


def test_groups_match_all_pairs(spark, monkeypatch):
    for seed, block in ((1, 2_000_000), (2, 1_500)):
        monkeypatch.setattr(jaccard, "BLOCK_SHINGLES", block)
        rows = _rows(seed)
        docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' as shingles", "1 as id")
        got = jaccard.near_duplicate_groups(docs).collect()
        assert sorted(map(tuple, got)) == _expected(rows)


def test_null_ids_repeated_rows_and_empty_tables(spark):
    rows = [(5, "a b c d e f"), (5, "a b c d e f"), (None, "a b c d e f"), (7, "A b c d e f"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(map(str, jaccard.near_duplicate_groups(docs).collect()))
    assert [x.split("component_id=")[1] for x in got] == ["5)", "5)", "5)", "None)", "None)"]
    assert jaccard.near_duplicate_groups(docs.limit(0)).count() == 0


def test_bitmap_keeps_every_wanted_row(spark):
    rows = spark.range(20_000).selectExpr("nullif(id, 7) as id", "'x' as text")
    wanted = rows.where("id % 10 = 0 or id is null").select("id")
    kept = jaccard._maybe_among(rows, wanted)
    assert wanted.exceptAll(kept.select("id")).count() == 0
    assert kept.count() < 2_100
    assert jaccard._maybe_among(rows, wanted.limit(0)).count() == 0
