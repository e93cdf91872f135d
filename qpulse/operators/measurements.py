"""Measurement analytics: histograms reduced to expectations, energies,
phases and search outcomes.

Bitstrings stay strings; the rightmost character is qubit 0. Histograms are
``map<string, bigint>``; reductions over one histogram use higher-order
functions inside the row, so they stay JVM-side and need no shuffle.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from qpulse.functions.columns import json_field
from qpulse.functions.joins import small_dimension
from qpulse.operators.ledger import molecule_of

IMAG_TOLERANCE = 1e-10
PHASE_TOLERANCE = 1e-9
COUNTS_SCHEMA = "map<string,bigint>"


def hamiltonian_terms(terms: DataFrame) -> DataFrame:
    """Pauli labels to qubit-operator maps and bit masks.

    The character at 0-based position ``i`` of a label of length ``L`` acts on
    qubit ``L - 1 - i``. A term is valid when every character is I, X, Y or Z
    and its imaginary part is at most 1e-10 in size.
    """
    label = F.col("label")
    n = F.length(label)
    positions = F.sequence(F.lit(0), n - 1)
    entries = F.filter(
        F.transform(positions, lambda i: F.struct((n - 1 - i).cast("int").alias("q"), F.substring(label, i + 1, 1).alias("op"))),
        lambda e: e["op"] != "I",
    )
    entries = F.when(n > 0, entries).otherwise(F.array().cast("array<struct<q:int,op:string>>"))
    valid = label.rlike(r"^[IXYZ]*\z") & (F.abs("coeff_imag") <= IMAG_TOLERANCE)
    qubits = F.map_from_entries(entries)
    mask = F.aggregate(entries, F.lit(0).cast("long"), lambda acc, e: acc + F.pow(F.lit(2.0), e["q"]).cast("long"))
    return terms.select(
        "molecule",
        "term_id",
        n.cast("int").alias("label_length"),
        F.when(valid, qubits).alias("qubits"),
        F.when(valid, mask).alias("mask"),
        F.col("coeff_real").alias("coefficient"),
        (F.size(entries) == 0).alias("identity"),
        valid.alias("valid"),
    )


def validate_hamiltonians(molecules: DataFrame, terms_h: DataFrame) -> DataFrame:
    """Flag molecules whose Hamiltonian is unusable."""
    per = terms_h.groupBy("molecule").agg(
        F.count(F.lit(1)).alias("term_count"),
        F.max((~F.col("valid")).cast("int")).alias("_bad"),
        F.max(F.when(F.col("valid"), F.array_max(F.map_keys("qubits")))).alias("_maxq"),
    )
    j = molecules.join(per, molecules["name"] == per["molecule"], "left")
    term_count = F.coalesce(F.col("term_count"), F.lit(0)).cast("int")
    bad_op = F.coalesce(F.col("_bad") == 1, F.lit(False))
    out_of_range = F.coalesce(F.col("_maxq") >= F.col("num_qubits"), F.lit(False))
    no_terms = term_count == 0
    no_qubits = F.coalesce(F.col("num_qubits") < 1, F.lit(True))
    bad_init = F.coalesce((F.size("initial_state") > 0) & (F.size("initial_state") != F.col("num_qubits")), F.lit(False))
    return j.select(
        "name",
        term_count.alias("term_count"),
        bad_op.alias("bad_operator"),
        out_of_range.alias("qubit_out_of_range"),
        no_terms.alias("no_terms"),
        no_qubits.alias("no_qubits"),
        bad_init.alias("bad_initial_state"),
        (~(bad_op | out_of_range | no_terms | no_qubits | bad_init)).alias("valid"),
    )


def run_molecules(experiments: DataFrame) -> DataFrame:
    return experiments.select(F.col("id").alias("experiment_id"), molecule_of().alias("molecule"))


def _parity_sign_sum(counts, mask):
    """sum(sign * count) over a histogram, sign -1 when ``bits & mask`` has odd parity."""
    return F.aggregate(
        F.map_entries(counts),
        F.lit(0).cast("long"),
        lambda acc, e: acc
        + F.when(F.bit_count(F.conv(e["key"], 2, 10).cast("long").bitwiseAND(mask)) % 2 == 1, -e["value"]).otherwise(e["value"]),
    )


def pauli_expectation(measurements: DataFrame, terms_h: DataFrame, experiments: DataFrame) -> DataFrame:
    """Count-weighted mean sign of each measured term; -1 on odd parity."""
    m = measurements.join(run_molecules(experiments), "experiment_id", "left")
    t = small_dimension(terms_h.select("molecule", "term_id", "mask", "valid"))
    j = m.join(t, ["molecule", "term_id"], "left")
    counts = F.col("counts")
    total = F.coalesce(F.aggregate(F.map_values(counts), F.lit(0).cast("long"), lambda a, v: a + v), F.lit(0))
    empty = counts.isNull() | (F.size(counts) == 0)
    error = F.when(empty, F.lit("empty_counts")).when(~F.coalesce(F.col("valid"), F.lit(False)), F.lit("unknown_term"))
    return j.select(
        "experiment_id",
        "iteration",
        "term_id",
        total.cast("long").alias("shots"),
        F.when(error.isNull(), F.try_divide(_parity_sign_sum(counts, F.col("mask")), total)).alias("expectation"),
        error.alias("error"),
    )


def energy_from_counts(expectations: DataFrame, terms_h: DataFrame, measurements: DataFrame, experiments: DataFrame) -> DataFrame:
    """Energy per run and iteration: identity coefficients plus coefficient x
    expectation over the other valid terms; null when a term is missing."""
    pairs = measurements.select("experiment_id", "iteration").distinct().join(run_molecules(experiments), "experiment_id", "left")
    valid_terms = small_dimension(terms_h.filter("valid").select("molecule", "term_id", "coefficient", "identity"))
    e = expectations.select("experiment_id", "iteration", "term_id", "expectation")
    j = pairs.join(valid_terms, "molecule", "left").join(e, ["experiment_id", "iteration", "term_id"], "left")
    missing = (~F.col("identity")) & F.col("expectation").isNull()
    contrib = F.when(F.col("identity"), F.col("coefficient")).otherwise(F.col("coefficient") * F.col("expectation"))
    g = j.groupBy("experiment_id", "iteration", "molecule").agg(
        F.count("term_id").alias("_n"),
        F.coalesce(F.sum(missing.cast("int")), F.lit(0)).cast("int").alias("missing_terms"),
        F.sum(contrib).alias("_e"),
    )
    return g.select(
        "experiment_id",
        "iteration",
        "molecule",
        F.when((F.col("missing_terms") == 0) & (F.col("_n") > 0), F.col("_e")).alias("energy"),
        "missing_terms",
    )


def _is_object(doc):
    return F.coalesce(F.schema_of_variant(F.try_parse_json(doc)).startswith("OBJECT"), F.lit(False))


def run_summary(experiments: DataFrame, molecules: DataFrame) -> DataFrame:
    """Per vqe run: active, electronic and total energy, iterations and error
    against the molecule's reference energy."""
    hist = F.from_json(F.get_json_object("result", "$.history"), "array<struct<energy: double>>")
    v = experiments.filter((F.col("algorithm") == "vqe") & _is_object(F.col("result"))).select(
        F.col("id").alias("experiment_id"),
        F.coalesce(
            F.nullif(F.get_json_object("result", "$.molecule"), F.lit("")), F.nullif(F.get_json_object("parameters", "$.molecule"), F.lit(""))
        ).alias("molecule"),
        F.coalesce(
            json_field("result", "$.active_space_energy", "double"),
            F.array_min(F.filter(F.transform(hist, lambda h: h["energy"]), lambda x: x.isNotNull())),
        ).alias("active_energy"),
        F.coalesce(F.size(hist), F.lit(0)).cast("int").alias("iterations_run"),
    ).withColumn("iterations_run", F.when(F.col("iterations_run") < 0, 0).otherwise(F.col("iterations_run")))
    mol = molecules.select(
        F.col("name").alias("molecule"), "inactive_energy", "nuclear_repulsion", "reference_ground_energy", F.lit(True).alias("_known")
    )
    j = v.join(small_dimension(mol), "molecule", "left")
    electronic = F.when(F.col("_known"), F.col("active_energy") + F.coalesce(F.col("inactive_energy"), F.lit(0.0)))
    total = electronic + F.col("nuclear_repulsion")
    return j.select(
        "experiment_id",
        "molecule",
        "active_energy",
        electronic.alias("electronic_energy"),
        total.alias("total_energy"),
        "iterations_run",
        F.abs(total - F.col("reference_ground_energy")).alias("abs_error"),
    )


def phase_estimates(experiments: DataFrame) -> DataFrame:
    """Each phase-estimation outcome read as a binary fraction k / 2^t."""
    q = experiments.filter((F.col("algorithm") == "qpe") & _is_object(F.col("result")))
    t = F.coalesce(json_field("parameters", "$.num_counting_qubits", "int"), F.lit(3))
    results = F.from_json(F.get_json_object("result", "$.results"), "map<string, struct<count: bigint>>")
    d = q.select(
        F.col("id").alias("experiment_id"),
        t.alias("_t"),
        json_field("result", "$.true_phi", "double").alias("_true"),
        F.explode_outer(results).alias("bitstring", "_v"),
    )
    phi = F.conv("bitstring", 2, 10).cast("double") / F.pow(F.lit(2.0), F.col("_t"))
    return d.select(
        "experiment_id",
        "bitstring",
        F.col("_v.count").alias("count"),
        phi.alias("phi_estimate"),
        (F.lit(1.0) / F.pow(F.lit(2.0), F.col("_t"))).alias("resolution"),
        (F.abs(phi - F.col("_true")) <= PHASE_TOLERANCE).alias("exact_match"),
    )


# --- satisfiability search -----------------------------------------------------

_TOKEN_OPS = {"~": "not", "not": "not", "&": "and", "and": "and", "^": "xor", "|": "or", "or": "or"}


SLICE_BITS = 16


def truth_table(expression: str, variables: list[str], part: int = 0) -> list[int] | None:
    """Assignments (as integers, variable i = bit i) that make ``expression`` true.

    Only those of one slice: their bits from ``SLICE_BITS`` on are ``part``.

    Operators by binding strength: ``~``/``not``, ``&``/``and``, ``^``, ``|``/``or``;
    parentheses group. Every variable is evaluated over all assignments of the
    slice at once as a bit-parallel integer. Returns None when the text does not parse or
    names an unknown variable.
    """
    import re

    size = 1 << min(len(variables), SLICE_BITS)
    full = (1 << size) - 1
    columns = {}
    for i, name in enumerate(variables):
        if i < SLICE_BITS:  # runs of 2^i assignments without and with the variable
            columns[name] = full // ((1 << (1 << i)) + 1) << (1 << i)
        else:
            columns[name] = full if part >> (i - SLICE_BITS) & 1 else 0
    tokens = re.findall(r"\(|\)|~|&|\^|\||[A-Za-z_][A-Za-z_0-9]*|\S", expression or "")
    pos = 0

    def peek():
        return tokens[pos] if pos < len(tokens) else None

    def take():
        nonlocal pos
        pos += 1
        return tokens[pos - 1]

    def op_of(tok):
        return _TOKEN_OPS.get(tok.lower() if tok and tok.isalpha() and tok.lower() in ("not", "and", "or") else tok)

    def atom():
        tok = peek()
        if tok is None:
            raise ValueError("unexpected end")
        if op_of(tok) == "not":
            take()
            return full & ~atom()
        if tok == "(":
            take()
            v = disj()
            if take() != ")":
                raise ValueError("missing )")
            return v
        take()
        if tok not in columns:
            raise ValueError(f"unknown variable {tok}")
        return columns[tok]

    def binary(next_level, op):
        def parse():
            v = next_level()
            while peek() is not None and op_of(peek()) == op:
                take()
                w = next_level()
                v = v & w if op == "and" else v ^ w if op == "xor" else v | w
            return v

        return parse

    conj = binary(atom, "and")
    xor = binary(conj, "xor")
    disj = binary(xor, "or")
    try:
        value = disj()
        if pos != len(tokens):
            return None
    except (ValueError, IndexError):
        return None
    held = np.unpackbits(np.frombuffer(value.to_bytes((size + 7) // 8, "little"), np.uint8), bitorder="little")
    return (np.flatnonzero(held) + (part << SLICE_BITS)).tolist()


def _satisfying_batch(expressions: pd.Series, variables: pd.Series, parts: pd.Series) -> pd.Series:
    return pd.Series([truth_table(e, list(names), part) for e, names, part in zip(expressions, variables, parts, strict=True)], dtype=object)


def satisfying_assignments(experiments: DataFrame) -> DataFrame:
    """The bitstrings that satisfy each satisfiability-search expression.

    The assignments are dealt out in slices of 2^16, so an expression with many
    variables is worked on by many tasks, each with bounded memory. A small
    Arrow-batched helper evaluates the truth table of a slice.
    """
    s = experiments.filter(F.col("algorithm") == "sat_grover").select(
        F.col("id").alias("experiment_id"),
        F.from_json(F.get_json_object("parameters", "$.variables"), "array<string>").alias("_vars"),
        json_field("parameters", "$.expression", "string").alias("_expr"),
    )
    n = F.size("_vars")
    s = s.filter((n > 0) & F.col("_expr").isNotNull())
    last = F.expr(f"shiftleft(1L, greatest(size(_vars) - {SLICE_BITS}, 0)) - 1")
    s = s.withColumn("_part", F.explode(F.sequence(F.lit(0).cast("long"), last))).repartition("experiment_id", "_part")
    s = s.withColumn("_ks", pandas_udf(_satisfying_batch, "array<long>")("_expr", "_vars", "_part"))
    return s.select("experiment_id", n.cast("int").alias("variable_count"), F.explode("_ks").alias("_k")).select(
        "experiment_id",
        F.lpad(F.bin("_k"), F.col("variable_count"), "0").alias("bitstring"),
        "variable_count",
    )


def search_solutions(experiments: DataFrame, assignments: DataFrame) -> DataFrame:
    """Solutions and bit count per grover and sat_grover run."""
    g = experiments.filter(F.col("algorithm") == "grover").select(
        F.col("id").alias("experiment_id"),
        F.coalesce(F.from_json(F.get_json_object("parameters", "$.marked_states"), "array<string>"), F.array().cast("array<string>")).alias(
            "solutions"
        ),
    ).withColumn("n_bits", F.length(F.get(F.col("solutions"), 0)))
    sat = experiments.filter(F.col("algorithm") == "sat_grover").select(
        F.col("id").alias("experiment_id"),
        F.size(F.from_json(F.get_json_object("parameters", "$.variables"), "array<string>")).alias("n_bits"),
    )
    sols = assignments.groupBy("experiment_id").agg(F.collect_list("bitstring").alias("solutions"))
    sat = sat.join(sols, "experiment_id", "left").select(
        "experiment_id", F.coalesce("solutions", F.array().cast("array<string>")).alias("solutions"), "n_bits"
    )
    return g.unionByName(sat)


def _top_key(counts):
    """Key with the largest count, ties to the smallest key; null when empty."""
    best = F.aggregate(
        F.map_entries(counts),
        F.struct(F.lit(None).cast("bigint").alias("c"), F.lit(None).cast("string").alias("k")),
        lambda acc, e: F.when(
            acc["c"].isNull() | (e["value"] > acc["c"]) | ((e["value"] == acc["c"]) & (e["key"] < acc["k"])),
            F.struct(e["value"].alias("c"), e["key"].alias("k")),
        ).otherwise(acc),
    )
    return best["k"]


def verify_search_runs(experiments: DataFrame, solutions: DataFrame) -> DataFrame:
    """Top outcome of each search run, whether it is a solution, and the
    expected number of search rounds for its solution count."""
    runs = experiments.filter(F.col("algorithm").isin("grover", "sat_grover") & _is_object(F.col("result"))).select(
        F.col("id").alias("experiment_id"), "algorithm", F.from_json(F.get_json_object("result", "$.counts"), COUNTS_SCHEMA).alias("_c")
    )
    j = runs.join(solutions, "experiment_id", "left")
    m = F.coalesce(F.size("solutions"), F.lit(0))
    top = _top_key(F.col("_c"))
    rounds = F.when(m == 0, F.lit(0)).otherwise(
        F.greatest(F.lit(1), F.floor(F.lit(math.pi / 4) * F.sqrt(F.try_divide(F.pow(F.lit(2.0), F.col("n_bits")), m))))
    )
    return j.select(
        "experiment_id",
        "algorithm",
        m.cast("int").alias("solution_count"),
        top.alias("top_outcome"),
        F.when(top.isNotNull(), F.coalesce(F.array_contains("solutions", top), F.lit(False))).alias("valid"),
        rounds.cast("int").alias("expected_rounds"),
    )


def top_outcomes(experiments: DataFrame, solutions: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent outcomes per search run, flagged when solutions."""
    runs = experiments.filter(F.col("algorithm").isin("grover", "sat_grover") & _is_object(F.col("result"))).select(
        F.col("id").alias("experiment_id"), F.from_json(F.get_json_object("result", "$.counts"), COUNTS_SCHEMA).alias("_c")
    ).filter(F.size("_c") > 0)
    d = runs.select("experiment_id", F.explode("_c").alias("bitstring", "count"), F.aggregate(F.map_values("_c"), F.lit(0).cast("long"), lambda a, v: a + v).alias("_tot"))
    w = Window.partitionBy("experiment_id").orderBy(F.col("count").desc(), F.col("bitstring").asc())
    d = d.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)
    d = d.join(solutions.select("experiment_id", "solutions"), "experiment_id", "left")
    return d.select(
        "experiment_id",
        "rank",
        "bitstring",
        "count",
        F.try_divide(F.col("count"), F.col("_tot")).alias("share"),
        F.coalesce(F.array_contains("solutions", F.col("bitstring")), F.lit(False)).alias("is_solution"),
    )


def check_results(experiments: DataFrame) -> DataFrame:
    """Checks finished runs the way the demo validation does."""
    d = experiments.filter((F.col("status") == "completed") & F.col("algorithm").isin("grover", "qpe", "vqe"))
    counts = F.from_json(F.get_json_object("result", "$.counts"), COUNTS_SCHEMA)
    targets = F.from_json(F.get_json_object("parameters", "$.marked_states"), "array<string>")
    results = F.from_json(F.get_json_object("result", "$.results"), "map<string, struct<count: bigint, phi_estimate: double>>")
    qpe_counts = F.transform_values(results, lambda k, v: v["count"])
    qpe_top = _top_key(qpe_counts)
    grover_top = _top_key(counts)
    top = F.when(F.col("algorithm") == "grover", grover_top).when(F.col("algorithm") == "qpe", qpe_top)
    true_phi = json_field("result", "$.true_phi", "double")
    resolution = json_field("result", "$.resolution", "double")
    phi_top = F.try_element_at(results, qpe_top)["phi_estimate"]
    requested = F.coalesce(F.get_json_object("parameters", "$.molecule"), F.lit("h2"))
    hist_kind = F.schema_of_variant(F.try_variant_get(F.try_parse_json("result"), "$.history", "variant"))
    hist_len = F.json_array_length(F.get_json_object("result", "$.history"))
    vqe_ok = (F.get_json_object("result", "$.molecule") == requested) & hist_kind.startswith("ARRAY") & (hist_len > 0)
    passed = (
        F.when(F.col("algorithm") == "grover", F.coalesce(F.array_contains(targets, grover_top), F.lit(False)))
        .when(F.col("algorithm") == "qpe", F.coalesce(F.abs(phi_top - true_phi) <= resolution, F.lit(False)))
        .otherwise(F.coalesce(vqe_ok, F.lit(False)))
    )
    return d.select(F.col("id").alias("experiment_id"), "algorithm", top.alias("top_outcome"), passed.alias("passed"))
