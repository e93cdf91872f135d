"""Training-text pipeline: drop toxic texts and near copies, remove benchmark leaks, redact, encode.

Each stage takes what the one before it kept. ``run`` writes every stage's result
to the shared work folder and reads it back, so a lost executor never costs more
than one stage. The first result gives every row a key of its own, by which later
stages find it again: document ids may be null or repeated. That column is called
``_pipeline_row``, a name that documents must not use themselves. Columns other
than ``doc_id`` and ``text`` may be missing or have any names, and empty tables stay empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from qpulse.llm import bpe, decontaminate, jaccard, pii, queries, toxicity
from qpulse.llm.spans import in_order
from qpulse.session import ensure_checkpoint_dir, work_dir
from qpulse.sources.tables import read_table

ROW = "_pipeline_row"
SPANS = "_pipeline_spans"


def _keyed(docs: DataFrame) -> DataFrame:
    """The documents with row keys; keys made here are stored at once, as they would change when computed again."""
    if ROW in docs.columns:
        return docs
    ensure_checkpoint_dir(docs.sparkSession)
    return docs.withColumn(ROW, F.monotonically_increasing_id()).checkpoint()


def drop_toxic_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that the toxicity classifier scores below 0.5."""
    kept = toxicity.drop_toxic(docs, queries.toxicity_model(docs, read_table(spark, sf_dir, "labels")))
    return kept.withColumn(ROW, F.monotonically_increasing_id())


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id of each group of near-duplicates; a null id comes last, of equal ids one row stays."""
    docs = _keyed(docs)
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", ROW)
    groups = jaccard.near_duplicate_groups(docs.select(place.alias("place"), "text"), "place")
    copies = groups.where(F.col(f"place.{ROW}") != F.col(f"component_id.{ROW}")).select(f"place.{ROW}")
    return docs.join(copies, ROW, "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that hold no benchmark item."""
    docs = _keyed(docs)
    leaks = decontaminate.find_benchmark_passages(docs, read_table(spark, sf_dir, "benchmark"), ROW)
    return docs.join(leaks.select(ROW).distinct(), ROW, "left_anti").select(docs.columns)


def _redacted(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind; spans that overlap count as one."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))

    def step(state: Column, span: Column) -> Column:
        between = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        mark = F.concat(state["text"], between, F.lit("["), F.upper(span["kind"]), F.lit("]"))
        fresh = span["start"] >= state["at"]
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), F.when(fresh, mark).otherwise(state["text"]).alias("text"))

    return F.aggregate(spans, start, step, lambda s: F.concat(s["text"], F.substring(text, s["at"] + 1, F.length(text))))


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by marks such as ``[EMAIL]``; every document stays."""
    docs = _keyed(docs)
    found = pii.find_personal_data(docs, ROW).select(ROW, in_order(F.col("base"), F.col("added")).alias(SPANS))
    marked = docs.join(found.where(F.size(SPANS) > 0), ROW, "left")
    clean = F.col(SPANS).isNull()
    redacted = marked.withColumn("text", F.when(clean, F.col("text")).otherwise(_redacted(F.col("text"), F.col(SPANS))))
    if "n_chars" in docs.columns:
        redacted = redacted.withColumn("n_chars", F.when(clean, F.col("n_chars")).otherwise(F.length("text").cast("long")))
    return redacted.select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document."""
    return bpe.encode_documents(docs, queries.tokenizer_file()).select("doc_id", F.size("ids").alias("n_tokens"), "ids")


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("personal_data", redact_personal_data),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables; returns the encoded documents."""
    docs, folder = read_table(spark, sf_dir, "documents"), work_dir(spark, "corpus_pipeline")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
