"""Vector links against all pairs, with odd vectors among them."""

import numpy as np

from qpulse.llm import forest


def _expected(rows):
    units = []
    for _, v in rows:
        ok = v and None not in v and np.isfinite(v).all() and any(v)
        units.append(np.array(v, float) / np.linalg.norm(np.array(v, float) / max(map(abs, v))) / max(map(abs, v)) if ok else None)
    linked = lambda a, b: a is not None and b is not None and len(a) == len(b) and a @ b >= 0.9
    return {i: sum(linked(a, b) for j, b in enumerate(units) if j != k) for k, ((i, _), a) in enumerate(zip(rows, units))}


def test_links_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(forest, "LEAF", 150)
    monkeypatch.setattr(forest, "BLOCK", 60)
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((150, 32))
    points = [c + rng.standard_normal(32) * rng.choice([0.05, 0.2, 0.3]) for c in centres for _ in range(rng.integers(1, 9))]
    points += [points[0]] * 30
    odd = [None, [], [0.0] * 32, [1.0, None] * 16, [float("nan")] * 32, [float("inf")] * 32, [1.0, 2.0], [2.0, 4.0], [1e200] * 32, [1e201] * 32]
    rows = [(i * 2 + 1, v) for i, v in enumerate([*odd, *[p.tolist() for p in points]])]
    data = spark.createDataFrame(rows, "vec_id long, embedding array<double>").selectExpr("*", "vec_id as id", "'x' as vector")
    got = {r.vec_id: r for r in forest.near_duplicate_vectors(data).collect()}
    want = _expected(rows)
    assert set(got) == set(want)
    assert all(got[i].n_links <= n for i, n in want.items())
    assert sum(r.n_links for r in got.values()) >= 0.98 * sum(want.values())
    assert got[13].n_links == got[15].n_links == 1 and got[15].component_id == 13
    assert got[17].n_links == 1 and got[1].n_links == 0 and got[1].kept
    assert all(r.kept == (r.component_id == r.vec_id) for r in got.values())


def test_tables_without_usable_vectors(spark):
    data = spark.createDataFrame([(3, None), (4, [0.0])], "vec_id long, embedding array<float>")
    assert {tuple(r) for r in forest.near_duplicate_vectors(data).collect()} == {(3, 0, 3, True), (4, 0, 4, True)}
    assert forest.near_duplicate_vectors(data.limit(0)).count() == 0


def test_copies_stay_level_and_near_pairs_meet_in_trees_of_any_depth():
    rng = np.random.default_rng(7)
    unit = lambda x: x / np.linalg.norm(x, axis=1, keepdims=True)
    points = unit(rng.standard_normal((20_000, 64)))
    aside = unit(rng.standard_normal((20_000, 64)))
    aside = unit(aside - (aside * points).sum(axis=1, keepdims=True) * points)
    partners = 0.9001 * points + np.sqrt(1 - 0.9001**2) * aside
    for n_vectors in (10_000, 200_000, 20_000_000):
        grown = forest.grow_forest(points[10_000:], n_vectors)
        (rows, leaves), (others, same) = grown.leaves(points[:5_000]), grown.leaves(partners[:5_000])
        assert len(rows) / 5_000 / len(grown.directions) < 2.2
        met = set(zip(rows.tolist(), leaves.tolist(), strict=True)) & set(zip(others.tolist(), same.tolist(), strict=True))
        assert len({row for row, _ in met}) >= 0.98 * 5_000
