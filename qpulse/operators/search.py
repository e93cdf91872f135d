"""Similarity search over past runs: canonical text, embeddings, exact and
approximate cosine top-k, and index maintenance.

Exact top-k for every indexed run is a blocked similarity join: runs of one
(embedding model, algorithm) group are split into blocks of at most
``block_rows`` vectors; each pair of blocks is scored with one matrix product
inside a task and only the best ``k`` candidates per query and block pair leave
it. No row-level pairs are materialised. The approximate variant runs the same
scoring within the lists of a coarse index: runs are listed by their nearest
centre, and a query looks into the few lists nearest to it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from qpulse.operators.components import connected_components, matrix_groups
from qpulse.operators.ledger import molecule_of

DEFAULT_DIMENSION = 384
HASH_MODEL = "qpulse-token-hash-384"


# --- canonical text -------------------------------------------------------------

#: Lines of the text per algorithm: label, stored JSON column and field.
TEXT_FIELDS = {
    "vqe": [
        ("Shots", "parameters", "shots"),
        ("Maximum optimizer iterations", "parameters", "max_iterations"),
        ("Energy (Ha)", "result", "energy"),
        ("Optimizer iterations", "result", "iterations"),
        ("Converged", "result", "converged"),
    ],
    "grover": [
        ("Shots", "parameters", "shots"),
        ("Marked states", "parameters", "marked_states"),
        ("Boolean expression", "parameters", "expression"),
        ("Measurement counts", "result", "counts"),
    ],
    "qpe": [
        ("True phase", "parameters", "phi"),
        ("Counting qubits", "parameters", "num_counting_qubits"),
        ("Shots", "parameters", "shots"),
        ("Estimated phase", "result", "estimated_phase"),
        ("Measurement counts", "result", "counts"),
    ],
}
#: Marks text that was a number; a private-use character, so that no stored text has it.
_NUMBER = "\ue000"


def _parsed(text: Column) -> Column:
    """JSON with its numbers turned into marked text, so that they keep the form they were written in."""
    outside = r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)(-?[0-9][0-9.eE+-]*+)'
    return F.try_parse_json(F.regexp_replace(text, outside, f'$1"{_NUMBER}$2"'))


def _ascii(text: Column) -> Column:
    """Text with every character beyond ASCII as a JSON escape."""
    unit = lambda code: F.concat(F.lit("\\u"), F.lpad(F.lower(F.hex(code)), 4, "0"))

    def escape(c: Column) -> Column:
        code = F.ascii(c)
        high, low = F.lit(0xD800) + F.shiftright(code - 65536, 10), F.lit(0xDC00) + (code - 65536).bitwiseAND(1023)
        return F.when(code < 128, c).when(code < 65536, unit(code)).otherwise(F.concat(unit(high), unit(low)))

    return F.when(text.rlike(r"[^\x00-\x7F]"), F.array_join(F.transform(F.split(text, ""), escape), "")).otherwise(text)


def _printed(value: Column) -> Column:
    """A JSON value as text: strings raw, truth values capitalised, lists and objects with sorted keys."""
    kind, text = F.schema_of_variant(value), value.cast("string")
    nested = _ascii(F.regexp_replace(text, f'"{_NUMBER}([^"]*)"', "$1"))
    return (
        F.when(kind == "VOID", F.lit(None))
        .when(kind == "BOOLEAN", F.initcap(text))
        .when(kind.rlike("^(ARRAY|OBJECT)"), nested)
        .otherwise(F.ltrim(text, F.lit(_NUMBER)))
    )


def _line(label: str, text: Column) -> Column:
    return F.concat(F.lit(f"{label}: "), text)


def _phase_outcomes(result: Column) -> tuple[Column, Column]:
    """From the outcomes of a phase estimation: the estimate of the most frequent bitstring, and all counts as JSON."""
    outcomes = F.map_entries(F.try_variant_get(result, "$.results", "map<string,variant>"))
    part = lambda name: lambda x: _printed(F.try_variant_get(x["value"], f"$.{name}", "variant"))
    ranked = F.transform(outcomes, lambda x: F.struct((-part("count")(x).try_cast("double")).alias("less"), x["key"].alias("bits"), part("phi_estimate")(x).alias("phase")))
    known = F.filter(ranked, lambda x: x["less"].isNotNull())
    counts = F.transform(F.array_sort(F.transform(outcomes, lambda x: F.struct(x["key"].alias("bits"), part("count")(x).alias("n")))), lambda x: F.format_string('"%s":%s', x["bits"], x["n"]))
    return F.array_min(known)["phase"], F.when(F.size(counts) > 0, F.concat(F.lit("{"), F.array_join(counts, ","), F.lit("}")))


#: Where stored results have what a text line asks for, if not under the line's own name.
STORED_FIELDS = {"Energy (Ha)": "total_energy", "Optimizer iterations": "iterations_run"}


def canonical_text(experiments: DataFrame, stored_results: bool = False) -> DataFrame:
    """``experiment_id, content``: stable 'Label: value' lines per run, without ids or times.

    Fields that are null or absent have no line, so equal requests with equal
    outcomes give equal texts whatever the key order of the stored JSON. With
    ``stored_results``, lines that would be missing are filled from the fields that
    the ledger's results really have.
    """
    docs = experiments.select(
        "id", "algorithm", "status", "error", _parsed(F.col("parameters")).alias("parameters"), _parsed(F.col("result")).alias("result")
    )
    field = lambda source, name: _printed(F.try_variant_get(F.col(source), f"$.{name}", "variant"))
    whole = lambda source: F.when(F.schema_of_variant(source).startswith("OBJECT"), _printed(F.col(source))).otherwise("{}")
    history = F.try_variant_get("result", "$.history", "array<variant>")
    energies = F.filter(F.transform(history, lambda h: _printed(F.try_variant_get(h, "$.energy", "variant"))), lambda e: e.isNotNull())
    lowest = F.array_min(F.transform(energies, lambda e: F.struct(e.try_cast("double").alias("value"), e.alias("text"))))["text"]
    molecule = F.coalesce(*[F.nullif(field(source, "molecule"), F.lit("")) for source in ("parameters", "result")], F.lit("h2"))
    phase, counts = _phase_outcomes(F.col("result"))
    outcomes = {("qpe", "Estimated phase"): phase, ("qpe", "Measurement counts"): counts}

    def value(name: str, label: str, source: str, key: str) -> Column:
        if not stored_results:
            return field(source, key)
        other = field("result", STORED_FIELDS[label]) if label in STORED_FIELDS else outcomes.get((name, label), F.lit(None).cast("string"))
        return F.coalesce(field(source, key), other)

    lines = {name: [_line(label, value(name, label, source, key)) for label, source, key in fields] for name, fields in TEXT_FIELDS.items()}
    lines["vqe"] = [
        _line("Molecule", molecule),
        *lines["vqe"],
        _line("Initial energy (Ha)", F.get(energies, F.lit(0))),
        _line("Best energy (Ha)", lowest),
        _line("Energy trajectory (Ha)", F.when(F.size(energies) > 0, F.concat(F.lit("["), F.array_join(energies, ","), F.lit("]")))),
    ]
    joined = {name: F.concat_ws("\n", *own) for name, own in lines.items()}
    body = (
        F.when(F.col("algorithm") == "vqe", joined["vqe"])
        .when(F.col("algorithm").isin("grover", "sat_grover"), joined["grover"])
        .when(F.col("algorithm") == "qpe", joined["qpe"])
        .otherwise(F.concat_ws("\n", _line("Parameters", whole("parameters")), _line("Result", whole("result"))))
    )
    parts = [_line("Algorithm", F.col("algorithm")), _line("Status", F.col("status")), F.nullif(body, F.lit(""))]
    content = F.concat_ws("\n", *parts, _line("Error", F.nullif(F.col("error"), F.lit(""))))
    return docs.select(F.col("id").alias("experiment_id"), content.alias("content"))


# --- embeddings -------------------------------------------------------------------

def hashing_embeddings(df: DataFrame, id_col: str, text_col: str, dimension: int = DEFAULT_DIMENSION) -> DataFrame:
    """Unit-length signed token-hashing vectors of a text column, computed JVM-side.

    Lower-cased word tokens are hashed to one of ``dimension`` slots with a hash
    sign and summed per slot (explode, then two grouped aggregations, so the
    work is linear in the tokens); an empty text maps to the first unit vector,
    so no vector is zero. Returns ``id_col, embedding``.
    """
    tokens = F.filter(F.split(F.lower(F.col(text_col)), r"[^\p{L}\p{N}_.\-]+"), lambda t: t != "")
    tok = df.select(F.col(id_col).alias("_id"), F.explode(tokens).alias("_t"))
    slots = tok.select(
        "_id",
        F.pmod(F.xxhash64("_t"), F.lit(dimension)).cast("int").alias("_i"),
        F.when(F.xxhash64("_t", F.lit("sign")) % 2 == 0, 1.0).otherwise(-1.0).alias("_s"),
    )
    per_slot = slots.groupBy("_id", "_i").agg(F.sum("_s").alias("_v"))
    sparse = per_slot.groupBy("_id").agg(F.map_from_entries(F.collect_list(F.struct("_i", "_v"))).alias("_m"))
    dense = F.transform(F.sequence(F.lit(0), F.lit(dimension - 1)), lambda i: F.coalesce(F.col("_m")[i], F.lit(0.0)))
    vec = sparse.select("_id", dense.alias("_raw"))
    vec = vec.withColumn("_norm", F.sqrt(F.aggregate("_raw", F.lit(0.0), lambda acc, x: acc + x * x)))
    unit0 = F.transform(F.sequence(F.lit(0), F.lit(dimension - 1)), lambda i: F.when(i == 0, 1.0).otherwise(0.0))
    out = df.select(F.col(id_col).alias("_id")).join(vec, "_id", "left")
    embedding = F.when(F.col("_norm") > 0, F.transform("_raw", lambda x: F.try_divide(x, F.col("_norm")))).otherwise(unit0)
    return out.select(F.col("_id").alias(id_col), embedding.cast("array<float>").alias("embedding"))


class TextEncoder:
    """A pretrained text encoder: a name, a dimension and a batch ``encode``.

    Subclasses load their model lazily inside ``encode`` (it runs on executors).
    """

    name: str = "encoder"
    dimension: int = DEFAULT_DIMENSION

    def encode(self, texts: list[str]) -> np.ndarray:
        raise NotImplementedError


def embed_text(canonical: DataFrame, encoder: TextEncoder | None = None, dimension: int = DEFAULT_DIMENSION) -> DataFrame:
    """Embed each canonical text as a unit vector tagged with the encoder name.

    Without an encoder, the built-in token-hashing encoder runs in the JVM. A
    supplied encoder runs in an iterator pandas UDF, one model load per task.
    """
    if encoder is None:
        return hashing_embeddings(canonical, "experiment_id", "content", dimension).select(
            "experiment_id",
            F.lit(HASH_MODEL).alias("embedding_model"),
            F.lit(dimension).alias("dimension"),
            "embedding",
        )

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            vecs = np.asarray(encoder.encode([t or "" for t in texts]), dtype=np.float64)
            norms = np.linalg.norm(vecs, axis=1, keepdims=True)
            vecs = np.where(norms > 0, vecs / np.where(norms > 0, norms, 1), np.eye(1, vecs.shape[1]))
            yield pd.Series([v.astype(np.float32) for v in vecs])

    udf = pandas_udf(run, "array<float>")
    return canonical.select(
        "experiment_id",
        F.lit(encoder.name).alias("embedding_model"),
        F.lit(encoder.dimension).alias("dimension"),
        udf(F.col("content")).alias("embedding"),
    )


INDEX_COLUMNS = ["experiment_id", "algorithm", "molecule", "content", "embedding", "embedding_model", "created_at", "updated_at"]


def upsert_embeddings(index: DataFrame, rows: DataFrame, now: Column) -> DataFrame:
    """Replace index rows by experiment id, keeping ``created_at`` and moving
    ``updated_at`` to ``now``; untouched rows stay as they are."""
    old = index.select(*INDEX_COLUMNS)
    kept = old.join(rows.select("experiment_id"), "experiment_id", "left_anti")
    created = old.select("experiment_id", F.col("created_at").alias("_created"))
    new = rows.join(created, "experiment_id", "left").select(
        "experiment_id",
        "algorithm",
        "molecule",
        "content",
        "embedding",
        "embedding_model",
        F.coalesce(F.col("_created"), now).alias("created_at"),
        now.alias("updated_at"),
    )
    return kept.unionByName(new)


def index_rows(experiments: DataFrame, embedded: DataFrame, canonical: DataFrame) -> DataFrame:
    """Index rows for ledger experiments: molecule from parameters, else result."""
    meta = experiments.select(F.col("id").alias("experiment_id"), "algorithm", molecule_of().alias("molecule"))
    return meta.join(canonical, "experiment_id").join(embedded.select("experiment_id", "embedding", "embedding_model"), "experiment_id")


# --- blocked exact top-k ------------------------------------------------------------

_PAIR_SCHEMA = "query_id string, experiment_id string, similarity double"
#: Vectors of a block, and how many of them are scored against another block at a time.
BLOCK_ROWS, SCORED_ROWS = 4096, 256

#: Takes the key of a pair of blocks (group columns and block numbers) and the rows of both.
BlockFunction = Callable[[tuple, pd.DataFrame, pd.DataFrame], pd.DataFrame]


def _units(vectors: Sequence) -> np.ndarray:
    """Vectors as rows of length 1; a zero vector stays zero."""
    rows = np.stack(list(vectors)).astype(np.float64)
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-300)


def _best_of_block(k: int, exclude_self: bool) -> BlockFunction:
    """The ``k`` best candidates of a block for each query, ties to the smaller id."""

    def run(key: tuple, queries: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        found = [np.empty((0, 2), dtype=int)]
        scores = [np.empty(0)]
        if len(queries) and len(candidates):
            q, c = _units(queries["vec"]), _units(candidates["vec"])
            # Equal vectors share one column, so that they tie exactly.
            distinct, column = np.unique(c, axis=0, return_inverse=True)
            names, ids = np.unique(np.concatenate([queries["id"], candidates["id"]]).astype(str), return_inverse=True)
            q_ids, c_ids = ids[: len(q)], ids[len(q) :]
            for start in range(0, len(q), SCORED_ROWS):
                part = slice(start, start + SCORED_ROWS)
                cost = -(q[part] @ distinct.T)[:, column.ravel()]
                barred = (q_ids[part, None] == c_ids) & exclude_self
                cost[barred] = np.inf
                bound = np.partition(cost, min(k, len(c)) - 1, axis=1)[:, min(k, len(c)) - 1]
                near = ~(cost > bound[:, None]) & ~barred
                for r, row in enumerate(near):
                    columns = np.flatnonzero(row)
                    best = columns[np.lexsort((c_ids[columns], cost[r, columns]))][:k]
                    found.append(np.column_stack([np.full(len(best), start + r), best]))
                    # Summed in a fixed order: equal vectors of different blocks tie too.
                    scores.append((q[start + r] * c[best]).sum(axis=1))
        at = np.concatenate(found)
        pairs = {"query_id": queries["id"].to_numpy()[at[:, 0]], "experiment_id": candidates["id"].to_numpy()[at[:, 1]]}
        return pd.DataFrame(pairs | {"similarity": np.concatenate(scores)})

    return run


def block_pairs(
    vectors: DataFrame, group_cols: Sequence[str], block_rows: int = BLOCK_ROWS, queries: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Rows of queries and of vectors, each once per pair of blocks it belongs to (``_qb``, ``_cb``).

    ``vectors`` has ``id`` and ``vec`` plus the group columns; ``queries`` (the same
    shape) defaults to the vectors themselves. Every pair has a key of its own, so
    the pairs of one large group spread over tasks.
    """

    def blocks(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy(*group_cols).agg(F.ceil(F.count(F.lit(1)) / F.lit(block_rows)).cast("long").alias(name))

    queries = vectors if queries is None else queries
    # One short row per group. A shuffle join on so few values would gather most vectors in one task.
    sizes = F.broadcast(blocks(queries, "_q").join(blocks(vectors, "_c"), list(group_cols)))

    def dealt(df: DataFrame, own: str, n: str, other: str, others: str) -> DataFrame:
        d = df.where("id is not null and vec is not null").join(sizes, list(group_cols))
        numbers = F.sequence(F.lit(0).cast("long"), F.col(others) - 1)
        kept = [F.col(c).alias(c) for c in (*group_cols, "id", "vec")]  # columns of their own: both sides come from one table
        return d.select(*kept, F.pmod(F.xxhash64("id"), F.col(n)).alias(own), F.explode(numbers).alias(other))

    return dealt(queries, "_qb", "_q", "_cb", "_c"), dealt(vectors, "_cb", "_c", "_qb", "_q")


def compare_blocks(queries: DataFrame, vectors: DataFrame, group_cols: Sequence[str], compare: BlockFunction, schema: str) -> DataFrame:
    """Apply ``compare`` to each pair of blocks (see ``block_pairs``).

    Vectors travel as single rows and a task holds one pair at a time, so its memory
    depends neither on the size of a group nor on how many pairs the task is given.
    """
    keys = [*group_cols, "_qb", "_cb"]
    return queries.groupBy(*keys).cogroup(vectors.groupBy(*keys)).applyInPandas(compare, schema)


def blocked_top_k(
    vectors: DataFrame,
    group_cols: Sequence[str],
    k: int,
    exclude_self: bool = True,
    block_rows: int = BLOCK_ROWS,
    queries: DataFrame | None = None,
) -> DataFrame:
    """Top-``k`` cosine neighbours of every query among the vectors of its group.

    Returns ``query_id, experiment_id, similarity`` with at most ``k`` rows per query
    and block, best first; the caller ranks across blocks (see ``block_pairs``).
    """
    pairs = block_pairs(vectors, group_cols, block_rows, queries)
    return compare_blocks(*pairs, group_cols, _best_of_block(k, exclude_self), _PAIR_SCHEMA)


def _link_block(floors: dict[str, float], floor: float) -> BlockFunction:
    """Joins the members of each group of similar vectors within a pair of blocks to one of them."""

    def run(key: tuple, q: pd.DataFrame, c: pd.DataFrame) -> pd.DataFrame:
        if q.empty or c.empty:
            return pd.DataFrame({"src": [], "dst": []}, dtype=object)
        rows, columns = matrix_groups(_units(q["vec"]) @ _units(c["vec"]).T >= floors.get(key[1], floor))
        linked = columns >= 0
        q_ids, c_ids = q["id"].to_numpy(), c["id"].to_numpy()
        members = np.concatenate([q_ids, c_ids[linked]])
        roots = q_ids[np.concatenate([rows, columns[linked]])]
        return pd.DataFrame({"src": members, "dst": roots})[members != roots]

    return run


def review_groups(index: DataFrame, vqe_floor: float = 0.75, floor: float = 0.90, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Group near-duplicate runs, directly alike or through others, so that people review one result per group.

    Runs are linked within their algorithm and embedding model when their cosine is
    at least the floor. Blocks of vectors are compared pairwise in separate tasks,
    and each block pair hands on one edge per linked run, not one per link, so a
    large group of equal runs stays small. Returns ``experiment_id``, ``group_id``
    (smallest id of the group) and ``group_size``.
    """
    keys = ["embedding_model", "_alg"]
    once = [side.where("_qb <= _cb") for side in block_pairs(_vectors(index, True), keys, block_rows)]
    groups = connected_components(compare_blocks(*once, keys, _link_block({"vqe": vqe_floor}, floor), "src string, dst string"))
    named = index.select(F.col("experiment_id").alias("node")).join(groups, "node", "left")
    named = named.select(F.col("node").alias("experiment_id"), F.coalesce("component", "node").alias("group_id"))
    return named.join(named.groupBy("group_id").agg(F.count("*").alias("group_size")), "group_id").select("experiment_id", "group_id", "group_size")


def _rank(pairs: DataFrame, k: int) -> DataFrame:
    w = Window.partitionBy("query_id").orderBy(F.col("similarity").desc(), F.col("experiment_id").asc())
    return pairs.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)


def _vectors(index: DataFrame, same_algorithm: bool) -> DataFrame:
    return index.select(
        F.col("experiment_id").alias("id"),
        F.col("embedding").alias("vec"),
        "embedding_model",
        (F.col("algorithm") if same_algorithm else F.lit("*")).alias("_alg"),
    )


def _with_candidate(ranked: DataFrame, index: DataFrame) -> DataFrame:
    cand = index.select("experiment_id", "algorithm", "molecule", "content")
    return ranked.join(cand, "experiment_id").select(
        "query_id", "rank", "experiment_id", "algorithm", "molecule", "similarity", "content"
    )


def similar_experiments(
    index: DataFrame, k: int = 10, same_algorithm: bool = True, block_rows: int = BLOCK_ROWS, ids: DataFrame | None = None
) -> DataFrame:
    """Exact cosine top-k for every indexed run within its model (and algorithm).

    Ties go to the smaller experiment id. With ``ids`` (column ``experiment_id``)
    only those runs are searched for, still among all runs of the index.
    """
    if not 1 <= k <= 50:
        raise ValueError("k must be between 1 and 50")
    wanted = index if ids is None else index.join(ids.select("experiment_id"), "experiment_id", "left_semi")
    vectors, queries = _vectors(index, same_algorithm), _vectors(wanted, same_algorithm)
    pairs = blocked_top_k(vectors, ["embedding_model", "_alg"], k, True, block_rows, queries)
    return _with_candidate(_rank(pairs, k), index)


def neighbours_of(index: DataFrame, ids: DataFrame, k: int = 10, same_algorithm: bool = True) -> DataFrame:
    """Neighbours of the runs asked for, with a row also for those that have none.

    ``coverage`` is ``indexed`` for a neighbour. A run that is not in the index
    (``not_indexed``) or is alone in its group (``no_neighbours``) has one row of rank 0.
    """
    asked = ids.select(F.col("experiment_id").alias("query_id")).where("query_id is not null").distinct()
    found = similar_experiments(index, k, same_algorithm, ids=asked.select(F.col("query_id").alias("experiment_id")))
    indexed = index.select(F.col("experiment_id").alias("query_id"), F.lit(True).alias("_indexed"))
    coverage = F.when(F.col("rank").isNotNull(), "indexed").when(F.col("_indexed"), "no_neighbours").otherwise("not_indexed")
    return (
        asked.join(indexed, "query_id", "left")
        .join(found, "query_id", "left")
        .select(
            "query_id",
            F.coalesce("rank", F.lit(0)).alias("rank"),
            coverage.alias("coverage"),
            "experiment_id",
            "algorithm",
            "molecule",
            "similarity",
            "content",
        )
    )


#: Bounds of the coarse index: lists per group of runs, and sampled vectors that their centres are fitted to.
MOST_LISTS, SAMPLED = 4_096, 20_000


def fit_centres(sample: np.ndarray, n_lists: int, k: int, recall: float, rounds: int = 8) -> tuple[np.ndarray, int]:
    """Centres of ``n_lists`` lists of unit vectors, and how many lists a query must look into.

    That number is measured: up to 500 sampled vectors look for their ``k`` nearest
    among the sample, and must find the share ``recall`` of them.
    """
    centres = sample[:n_lists]
    for _ in range(rounds):
        nearest = np.argmax(sample @ centres.T, axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, sample)
        lengths = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(lengths > 0, sums / np.maximum(lengths, 1e-300), centres)
    nearest = np.argmax(sample @ centres.T, axis=1)
    queries = sample[:500]
    scores = queries @ sample.T
    np.fill_diagonal(scores, -np.inf)
    wanted = nearest[np.argsort(-scores, axis=1)[:, : min(k, len(sample) - 1)]]
    place = np.argsort(np.argsort(-(queries @ centres.T), axis=1), axis=1)
    needed = np.sort(np.take_along_axis(place, wanted, axis=1), axis=None)
    return centres, int(needed[int(np.ceil(recall * len(needed))) - 1]) + 1 if len(needed) else 1


def coarse_lists(vectors: DataFrame, group_cols: Sequence[str], k: int, recall: float = 0.95) -> tuple[DataFrame, DataFrame]:
    """``vectors`` (``id``, ``vec`` and group columns) with the ``_list`` each belongs to, and once per list it must be looked for in.

    Every group is cut into about as many lists as the root of its size. Centres come
    from a bounded sample of the group; every vector is put into a list.
    """
    by_hash = Window.partitionBy(*group_cols).orderBy(F.xxhash64("id"))
    sampled = vectors.withColumn("_place", F.row_number().over(by_hash)).where(F.col("_place") <= SAMPLED)
    sizes = {tuple(r)[:-1]: r["count"] for r in vectors.groupBy(*group_cols).count().collect()}
    fitted = {}
    for group, n in sizes.items():  # one round per embedding model and algorithm
        own = sampled.where(F.struct(*group_cols) == F.struct(*map(F.lit, group))).select("vec").toPandas()["vec"]
        unit = _units(own)
        fitted[group] = fit_centres(unit, min(MOST_LISTS, int(np.ceil(np.sqrt(n)))), k, recall)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for group, part in frame.groupby(list(group_cols)):
                centres, n_probes = fitted[tuple(group)]
                for start in range(0, len(part), SCORED_ROWS):
                    some = part.iloc[start : start + SCORED_ROWS]
                    order = np.argsort(-(_units(some["vec"]) @ centres.T), axis=1, kind="stable")[:, :n_probes]
                    yield some.assign(_lists=list(order))

    placed = vectors.mapInPandas(run, T.StructType([*vectors.schema.fields, T.StructField("_lists", T.ArrayType(T.LongType()))]))
    own = placed.withColumn("_list", F.get("_lists", F.lit(0))).drop("_lists")
    return own, placed.withColumn("_list", F.explode("_lists")).drop("_lists")


def similar_experiments_approx(
    index: DataFrame, k: int = 10, same_algorithm: bool = True, recall: float = 0.95, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Approximate top-k through a coarse index: every run is compared only with the
    runs in the lists nearest to it (``coarse_lists``), and those are scored exactly.

    ``recall`` is the share of true neighbours to find, as measured on a sample; it
    decides how many lists are looked into.
    """
    groups = ["embedding_model", "_alg"]
    lists, queries = coarse_lists(_vectors(index, same_algorithm), groups, k, recall)
    pairs = blocked_top_k(lists, [*groups, "_list"], k, True, block_rows, queries)
    return _with_candidate(_rank(pairs, k), index)


def index_coverage(experiments: DataFrame, index: DataFrame) -> DataFrame:
    """'not_indexed', 'no_neighbours' or 'indexed' per ledger experiment, with
    the candidate count (group size minus itself; no pairs are formed)."""
    sizes = index.groupBy("embedding_model", "algorithm").agg(F.count(F.lit(1)).alias("_n"))
    idx = index.join(sizes, ["embedding_model", "algorithm"]).select(
        F.col("experiment_id").alias("id"), (F.col("_n") - 1).alias("_cands")
    )
    j = experiments.select("id").join(idx, "id", "left")
    cov = F.when(F.col("_cands").isNull(), F.lit("not_indexed")).when(F.col("_cands") == 0, F.lit("no_neighbours")).otherwise(F.lit("indexed"))
    return j.select(F.col("id").alias("experiment_id"), cov.alias("coverage"), F.coalesce("_cands", F.lit(0)).cast("long").alias("candidate_count"))


def prune_embeddings(index: DataFrame, experiments: DataFrame) -> DataFrame:
    """Drop index rows whose experiment is gone (a cascading delete)."""
    return index.join(experiments.select(F.col("id").alias("experiment_id")), "experiment_id", "left_semi")


def _cosine(a: Column, b: Column) -> Column:
    dot = F.aggregate(F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double")), F.lit(0.0), lambda s, v: s + v)
    na = F.sqrt(F.aggregate(a, F.lit(0.0), lambda s, v: s + v.cast("double") * v.cast("double")))
    nb = F.sqrt(F.aggregate(b, F.lit(0.0), lambda s, v: s + v.cast("double") * v.cast("double")))
    return F.try_divide(dot, na * nb)


def duplicate_recall(experiments: DataFrame, index: DataFrame, k: int = 10, vqe_floor: float = 0.75, floor: float = 0.90) -> DataFrame:
    """For each repeated submission, its rank among the earliest twin's ``k``
    neighbours and their similarity, against the pass mark. Only the earliest
    twins are searched for."""
    canon = F.to_json(F.try_parse_json("parameters"))
    d = experiments.filter(F.col("parameters").isNotNull() & F.try_parse_json("parameters").isNotNull()).select(
        "id", "algorithm", "submitted_at", canon.alias("_p")
    )
    src = d.groupBy("algorithm", "_p").agg(F.min(F.struct("submitted_at", "id")).alias("_s"), F.count(F.lit(1)).alias("_n"))
    src = src.filter(F.col("_n") > 1).select("algorithm", "_p", F.col("_s.id").alias("source_id"))
    pairs = d.join(src, ["algorithm", "_p"]).filter(F.col("id") != F.col("source_id")).select(
        "source_id", F.col("id").alias("duplicate_id"), "algorithm"
    )
    similar = similar_experiments(index, k, ids=src.select(F.col("source_id").alias("experiment_id")))
    ranks = similar.select(F.col("query_id").alias("source_id"), F.col("experiment_id").alias("duplicate_id"), "rank")
    vs = index.select(F.col("experiment_id").alias("source_id"), F.col("embedding").alias("_vs"), F.col("embedding_model").alias("_ms"))
    vd = index.select(F.col("experiment_id").alias("duplicate_id"), F.col("embedding").alias("_vd"), F.col("embedding_model").alias("_md"))
    j = pairs.join(ranks, ["source_id", "duplicate_id"], "left").join(vs, "source_id", "left").join(vd, "duplicate_id", "left")
    sim = F.when(F.col("_ms") == F.col("_md"), _cosine(F.col("_vs"), F.col("_vd")))
    fl = F.when(F.col("algorithm") == "vqe", F.lit(vqe_floor)).otherwise(F.lit(floor))
    return j.select(
        "source_id",
        "duplicate_id",
        "algorithm",
        "rank",
        sim.alias("similarity"),
        fl.alias("floor"),
        (F.col("rank").isNotNull() & F.coalesce(sim >= fl, F.lit(False))).alias("passes"),
    )


def filtered_vector_search(
    index: DataFrame,
    query: DataFrame,
    algorithm: str | None = "vqe",
    molecule: str | None = "h2",
    k: int = 10,
) -> DataFrame:
    """Top-k rows most similar to a supplied vector under structured filters.

    ``query`` is one row with ``vector`` and ``embedding_model``; it joins the
    candidates on the model (an equi-join), and the top-k is a bounded sort.
    """
    c = index
    if algorithm is not None:
        c = c.filter(F.col("algorithm") == algorithm)
    if molecule is not None:
        c = c.filter(F.col("molecule") == molecule)
    j = c.join(query.select("embedding_model", "vector"), "embedding_model")
    scored = j.select("experiment_id", "algorithm", "molecule", _cosine(F.col("embedding"), F.col("vector")).alias("similarity"))
    order = [F.col("similarity").desc(), F.col("experiment_id").asc()]
    top = scored.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "experiment_id", "algorithm", "molecule", "similarity")
