"""Similarity-search jobs over the ledger and the vector index, with reference
SQL (DuckDB) for the exact searches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qpulse.operators import search
from qpulse.sources.tables import read_table


def index(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "run_vectors")


def experiments(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "experiments")


def canonical_text(spark: SparkSession, root: str) -> DataFrame:
    return search.canonical_text(experiments(spark, root))


def embed_text(spark: SparkSession, root: str) -> DataFrame:
    return search.embed_text(search.canonical_text(experiments(spark, root)))


def similar_experiments(spark: SparkSession, root: str) -> DataFrame:
    return search.similar_experiments(index(spark, root))


def similar_experiments_approx(spark: SparkSession, root: str) -> DataFrame:
    return search.similar_experiments_approx(index(spark, root))


def index_coverage(spark: SparkSession, root: str) -> DataFrame:
    return search.index_coverage(experiments(spark, root), index(spark, root))


def prune_embeddings(spark: SparkSession, root: str) -> DataFrame:
    return search.prune_embeddings(index(spark, root), experiments(spark, root))


def duplicate_recall(spark: SparkSession, root: str) -> DataFrame:
    return search.duplicate_recall(experiments(spark, root), index(spark, root))


def neighbours_of_runs(spark: SparkSession, root: str) -> DataFrame:
    """Neighbours of every run that a result message names, as a consumer looks them up."""
    return search.neighbours_of(index(spark, root), read_table(spark, root, "result_messages"))


def review_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near-duplicate runs, of which people need to review only one."""
    return search.review_groups(index(spark, root))


def filtered_vector_search(spark: SparkSession, root: str) -> DataFrame:
    idx = index(spark, root)
    first = idx.join(idx.agg(F.min("experiment_id").alias("experiment_id")), "experiment_id", "left_semi")
    query = first.select(F.col("embedding").alias("vector"), "embedding_model")
    return search.filtered_vector_search(idx, query)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect).

_COSINE = """list_dot_product(CAST(a.embedding AS DOUBLE[]), CAST(b.embedding AS DOUBLE[]))
  / (sqrt(list_dot_product(CAST(a.embedding AS DOUBLE[]), CAST(a.embedding AS DOUBLE[])))
     * sqrt(list_dot_product(CAST(b.embedding AS DOUBLE[]), CAST(b.embedding AS DOUBLE[]))))"""

SIMILAR_EXPERIMENTS_SQL = f"""
WITH p AS (
  SELECT a.experiment_id AS query_id, b.experiment_id, b.algorithm, b.molecule, b.content, {_COSINE} AS similarity
  FROM run_vectors a JOIN run_vectors b
    ON a.embedding_model = b.embedding_model AND a.algorithm = b.algorithm AND a.experiment_id <> b.experiment_id),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY query_id ORDER BY similarity DESC, experiment_id COLLATE C) AS INTEGER) AS rank FROM p)
SELECT query_id, rank, experiment_id, algorithm, molecule, similarity, content FROM r WHERE rank <= 10
"""

NEIGHBOURS_OF_RUNS_SQL = f"""
WITH asked AS (SELECT DISTINCT experiment_id AS query_id FROM result_messages),
sim AS ({SIMILAR_EXPERIMENTS_SQL})
SELECT asked.query_id, coalesce(sim.rank, 0) AS rank,
       CASE WHEN sim.rank IS NOT NULL THEN 'indexed' WHEN v.experiment_id IS NOT NULL THEN 'no_neighbours' ELSE 'not_indexed' END
         AS coverage,
       sim.experiment_id, sim.algorithm, sim.molecule, sim.similarity, sim.content
FROM asked LEFT JOIN sim USING (query_id) LEFT JOIN run_vectors v ON v.experiment_id = asked.query_id
"""

INDEX_COVERAGE_SQL = """
WITH g AS (SELECT embedding_model, algorithm, count(*) - 1 AS c FROM run_vectors GROUP BY ALL),
i AS (SELECT v.experiment_id, g.c FROM run_vectors v JOIN g USING (embedding_model, algorithm))
SELECT e.id AS experiment_id,
       CASE WHEN i.c IS NULL THEN 'not_indexed' WHEN i.c = 0 THEN 'no_neighbours' ELSE 'indexed' END AS coverage,
       CAST(coalesce(i.c, 0) AS BIGINT) AS candidate_count
FROM experiments e LEFT JOIN i ON i.experiment_id = e.id
"""

PRUNE_EMBEDDINGS_SQL = "SELECT * FROM run_vectors WHERE experiment_id IN (SELECT id FROM experiments)"

FILTERED_VECTOR_SEARCH_SQL = f"""
WITH a AS (SELECT embedding, embedding_model FROM run_vectors ORDER BY experiment_id COLLATE C LIMIT 1),
s AS (SELECT b.experiment_id, b.algorithm, b.molecule, {_COSINE} AS similarity
      FROM run_vectors b JOIN a ON a.embedding_model = b.embedding_model
      WHERE b.algorithm = 'vqe' AND b.molecule = 'h2')
SELECT CAST(row_number() OVER (ORDER BY similarity DESC, experiment_id COLLATE C) AS INTEGER) AS rank,
       experiment_id, algorithm, molecule, similarity
FROM s ORDER BY similarity DESC, experiment_id COLLATE C LIMIT 10
"""

DUPLICATE_RECALL_SQL = f"""
WITH d AS (SELECT id, algorithm, submitted_at, CAST(CAST(parameters AS JSON) AS VARCHAR) AS p FROM experiments
           WHERE parameters IS NOT NULL AND json_valid(parameters)),
src AS (SELECT algorithm, p, arg_min(id, (submitted_at, id)) AS source_id FROM d GROUP BY ALL HAVING count(*) > 1),
pairs AS (SELECT src.source_id, d.id AS duplicate_id, d.algorithm FROM d JOIN src USING (algorithm, p) WHERE d.id <> src.source_id),
sim AS ({SIMILAR_EXPERIMENTS_SQL}),
j AS (SELECT pairs.*, sim.rank,
             CASE WHEN a.embedding_model = b.embedding_model THEN {_COSINE} END AS similarity,
             CASE WHEN pairs.algorithm = 'vqe' THEN 0.75 ELSE 0.90 END AS floor
      FROM pairs LEFT JOIN sim ON sim.query_id = pairs.source_id AND sim.experiment_id = pairs.duplicate_id
      LEFT JOIN run_vectors a ON a.experiment_id = pairs.source_id
      LEFT JOIN run_vectors b ON b.experiment_id = pairs.duplicate_id)
SELECT source_id, duplicate_id, algorithm, rank, similarity, floor,
       rank IS NOT NULL AND coalesce(similarity >= floor, false) AS passes
FROM j
"""
