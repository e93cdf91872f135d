"""Search jobs against reference SQL, recall of the approximate search, the
embedding laws and canonical-text golden cases."""

import math
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from qpulse.operators import search
from qpulse.plans import search as jobs
from tests.oracle import compare, duck

CASES = [
    ("similar_experiments", ["query_id", "rank"]),
    ("index_coverage", ["experiment_id"]),
    ("prune_embeddings", ["experiment_id"]),
    ("filtered_vector_search", ["rank"]),
    ("duplicate_recall", ["source_id", "duplicate_id"]),
    ("neighbours_of_runs", ["query_id", "rank"]),
]


@pytest.mark.parametrize("name,key", CASES)
def test_job_matches_sql(spark, data_dir, name, key):
    root = os.path.join(data_dir, "sf0.01")
    problems = compare(getattr(jobs, name)(spark, root), duck(root), getattr(jobs, name.upper() + "_SQL"), key, tol=1e-9)
    assert not problems, problems[:5]


@pytest.mark.parametrize("sf", ["sf0.01", "sf0.1"])
def test_approximate_recall(spark, data_dir, sf):
    root = os.path.join(data_dir, sf)
    exact = {(r.query_id, r.experiment_id): r.similarity for r in jobs.similar_experiments(spark, root).collect()}
    approx = jobs.similar_experiments_approx(spark, root).collect()
    got = {(r.query_id, r.experiment_id): r.similarity for r in approx}
    for key, sim in got.items():
        if key in exact:
            assert abs(exact[key] - sim) < 1e-9
    per_query = {}
    for r in approx:
        per_query.setdefault(r.query_id, []).append(r)
    assert all(len(v) <= 10 for v in per_query.values())
    recall = sum(1 for k in exact if k in got) / max(1, len(exact))
    assert recall >= 0.9, recall


def test_coarse_index_compares_fewer_pairs_and_finds_the_neighbours(spark, data_dir):
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((60, 16))
    made_up = [(f"r{i:04d}", "vqe", None, "", (centres[i % 60] + rng.standard_normal(16) * 0.5).tolist(), "m") for i in range(1500)]
    schema = "experiment_id string, algorithm string, molecule string, content string, embedding array<float>, embedding_model string"
    for idx, share in ((spark.createDataFrame(made_up, schema), 0.5), (jobs.index(spark, os.path.join(data_dir, "sf0.1")), 1.0)):
        vectors = idx.selectExpr("experiment_id as id", "embedding as vec", "embedding_model", "algorithm as _alg")
        keys = ["embedding_model", "_alg"]
        lists, queries = search.coarse_lists(vectors, keys, 10)
        assert lists.count() == vectors.count()
        pairs = lists.groupBy(*keys, "_list").count().join(queries.groupBy(*keys, "_list").agg(F.count("*").alias("q")), [*keys, "_list"])
        compared = pairs.agg(F.sum(F.col("count") * F.col("q"))).first()[0]
        assert compared < share * sum(r["count"] ** 2 for r in vectors.groupBy(*keys).count().collect())
    found = {(r.query_id, r.experiment_id) for r in search.similar_experiments_approx(spark.createDataFrame(made_up, schema)).collect()}
    exact = {(r.query_id, r.experiment_id) for r in search.similar_experiments(spark.createDataFrame(made_up, schema)).collect()}
    assert len(found & exact) >= 0.9 * len(exact)


def test_blocked_search_matches_single_block(spark, data_dir):
    idx = jobs.index(spark, os.path.join(data_dir, "sf0.01"))
    a = {(r.query_id, r.rank): r.experiment_id for r in search.similar_experiments(idx, block_rows=4).collect()}
    b = {(r.query_id, r.rank): r.experiment_id for r in search.similar_experiments(idx, block_rows=10_000).collect()}
    assert a == b


def test_equal_vectors_rank_by_id(spark):
    rng = np.random.default_rng(3)
    vectors = [rng.standard_normal(384).astype("float32").tolist() for _ in range(3)]
    rows = [(f"r{i:02d}", "vqe", None, "", vectors[i % 3], "m") for i in range(40)] + [("alone", "qpe", None, "", vectors[0], "m")]
    idx = spark.createDataFrame(rows, "experiment_id string, algorithm string, molecule string, content string, embedding array<float>, embedding_model string")
    for block_rows in (4, 1000):
        found = search.similar_experiments(idx, k=9, block_rows=block_rows).where("query_id = 'r00'").orderBy("rank").collect()
        assert [r.experiment_id for r in found] == [f"r{i:02d}" for i in range(3, 30, 3)]
    asked = spark.createDataFrame([("r00",), ("r00",), ("alone",), ("gone",)], "experiment_id string")
    got = [(r.query_id, r["rank"], r.coverage) for r in search.neighbours_of(idx, asked, k=2).orderBy("query_id", "rank").collect()]
    assert got == [("alone", 0, "no_neighbours"), ("gone", 0, "not_indexed"), ("r00", 1, "indexed"), ("r00", 2, "indexed")]


def test_embedding_laws(spark):
    df = spark.createDataFrame([("a", "Algorithm: vqe\nShots: 10"), ("b", "Algorithm: vqe\nShots: 10"), ("c", "")], "experiment_id string, content string")
    rows = {r.experiment_id: r for r in search.embed_text(df).collect()}
    for r in rows.values():
        assert abs(math.sqrt(sum(x * x for x in r.embedding)) - 1.0) < 1e-6
        assert any(x != 0 for x in r.embedding)
        assert r.dimension == 384 and len(r.embedding) == 384
    assert rows["a"].embedding == rows["b"].embedding


def test_canonical_text_keeps_numbers_and_sorts_keys(spark):
    """Runs made up for the test, with numbers and strings that are easily reprinted differently."""
    runs = [
        ("v", "vqe", "completed", '{"shots": 1E3, "molecule": ""}', '{"converged": true, "energy": 1.10, "history": [{"energy": -2.50}, {}, {"energy": -10.0}, {"energy": null}]}', ""),
        ("g", "sat_grover", "completed", '{"expression": "a, 1 & \\"b\\""}', '{"counts": {"11": 2, "00": 30}}', None),
        ("x", "annealing", "failed", '{"z": "é", "a": [1, false]}', None, "no such solver"),
    ]
    data = spark.createDataFrame(runs, "id string, algorithm string, status string, parameters string, result string, error string")
    got = {r.experiment_id: r.content.split("\n") for r in search.canonical_text(data).collect()}
    assert got["v"] == [
        "Algorithm: vqe", "Status: completed", "Molecule: h2", "Shots: 1E3", "Energy (Ha): 1.10", "Converged: True",
        "Initial energy (Ha): -2.50", "Best energy (Ha): -10.0", "Energy trajectory (Ha): [-2.50,-10.0]",
    ]
    assert got["g"][2:] == ['Boolean expression: a, 1 & "b"', 'Measurement counts: {"00":30,"11":2}']
    assert got["x"][2:] == ['Parameters: {"a":[1,false],"z":"\\u00e9"}', "Result: {}", "Error: no such solver"]


def test_upsert_embeddings_keeps_created_at(spark):
    import datetime as dt

    t0 = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)
    t1 = dt.datetime(2026, 6, 2, tzinfo=dt.timezone.utc)
    schema = (
        "experiment_id string, algorithm string, molecule string, content string, embedding array<float>, "
        "embedding_model string, created_at timestamp, updated_at timestamp"
    )
    index = spark.createDataFrame(
        [("a", "vqe", "h2", "old", [1.0, 0.0], "m", t0, t0), ("b", "qpe", None, "keep", [0.0, 1.0], "m", t0, t0)], schema
    )
    rows = spark.createDataFrame(
        [("a", "vqe", "lih", "new", [0.0, 1.0], "m2"), ("c", "grover", None, "fresh", [1.0, 0.0], "m2")],
        "experiment_id string, algorithm string, molecule string, content string, embedding array<float>, embedding_model string",
    )
    got = {r.experiment_id: r for r in search.upsert_embeddings(index, rows, F.lit(t1)).collect()}
    assert set(got) == {"a", "b", "c"}
    assert got["a"].content == "new" and got["a"].molecule == "lih" and got["a"].embedding_model == "m2"
    assert got["a"].created_at.replace(tzinfo=None) == t0.replace(tzinfo=None)
    assert got["a"].updated_at.replace(tzinfo=None) == t1.replace(tzinfo=None)
    assert got["b"].content == "keep" and got["b"].updated_at.replace(tzinfo=None) == t0.replace(tzinfo=None)
    assert got["c"].created_at.replace(tzinfo=None) == t1.replace(tzinfo=None)


def _sizes_of_pairs(spark, n_vectors, n_queries, block_rows):
    """Rows of queries and vectors in each pair of blocks that a task is given."""
    rows = lambda n: spark.range(n).selectExpr("cast(id as string) as id", "array(1.0f, cast(id as float)) as vec", "'m' as model")
    pairs = search.block_pairs(rows(n_vectors), ["model"], block_rows, rows(n_queries))
    sizes = lambda key, q, c: pd.DataFrame({"q": [len(q)], "c": [len(c)]})
    return [tuple(r) for r in search.compare_blocks(*pairs, ["model"], sizes, "q long, c long").collect()]


def test_a_task_holds_one_pair_of_blocks_at_a_time(spark):
    sizes = _sizes_of_pairs(spark, 1000, 1000, 100)
    assert len(sizes) == 100 and sum(q * c for q, c in sizes) == 1000 * 1000
    assert max(max(s) for s in sizes) < 200


def test_many_queries_for_a_short_list_are_cut_into_blocks_too(spark):
    sizes = _sizes_of_pairs(spark, 50, 1000, 100)
    assert len(sizes) == 10 and sum(q * c for q, c in sizes) == 50 * 1000
    assert max(q for q, _ in sizes) < 200


def test_slices_of_a_block_give_the_same_best_candidates(monkeypatch):
    rng = np.random.default_rng(5)
    vectors = rng.standard_normal((15, 3))[rng.integers(0, 15, 60)]  # several equal ones, which tie
    block = pd.DataFrame({"id": [f"r{i:02d}" for i in range(60)], "vec": list(vectors)})
    monkeypatch.setattr(search, "SCORED_ROWS", 7)
    found = search._best_of_block(4, True)(("m", 0, 0), block, block).groupby("query_id")["experiment_id"].agg(list)
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    for i in range(60):
        scores = np.round(unit @ unit[i], 12)
        assert found[f"r{i:02d}"] == [f"r{j:02d}" for j in sorted(set(range(60)) - {i}, key=lambda j: (-scores[j], j))[:4]]


def test_few_queries_need_every_vector_only_once(spark):
    vectors = spark.range(1000).selectExpr("cast(id as string) as id", "array(1.0f) as vec", "'m' as model")
    _, sent = search.block_pairs(vectors, ["model"], 100, vectors.where("id < '10'"))
    assert sent.count() == 1000


def test_vectors_of_one_large_group_stay_spread_over_tasks(spark):
    vectors = spark.range(0, 1000, 1, 6).selectExpr("cast(id as string) as id", "array(1.0f) as vec", "if(id % 10 = 0, 'qpe', 'vqe') as alg")
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, -1)  # as with tables too large to be broadcast by themselves
    try:
        for sent in search.block_pairs(vectors, ["alg"], 5000):
            held = sent.where("alg = 'vqe'").groupBy(F.spark_partition_id()).count().collect()
            assert sum(r["count"] for r in held) == 900 and max(r["count"] for r in held) < 200
    finally:
        spark.conf.set(limit, before)
