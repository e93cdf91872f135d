"""Text-preparation jobs over a folder of tables: (spark, root) -> DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qpulse.llm import archive, bpe, decontaminate, forest, jaccard, language, lengths, maintext, pii, secrets, toxicity
from qpulse.session import work_dir
from qpulse.sources.tables import read_table


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """Path of a public vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_counts(spark: SparkSession, root: str) -> DataFrame:
    """How many documents and tokens fit each context limit, and what cutting leaves."""
    return lengths.context_totals(lengths.length_histogram(read_table(spark, root, "documents"), tokenizer_file()))


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Token count and checksums of the encoded and decoded text of every document."""
    return bpe.encoding_digests(read_table(spark, root, "documents"), tokenizer_file())


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return jaccard.near_duplicate_groups(read_table(spark, root, "documents"))


def _remainder(divisor: int):
    """Which of ``divisor`` folds a document belongs to, by its id."""
    return F.crc32(F.col("doc_id").cast("string")) % divisor


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from two of three folds of the labelled ones."""
    docs = read_table(spark, root, "documents")
    model = language.train_languages(docs.where(_remainder(3) != 1), tokenizer_file("piece_bpe_32k.model"))
    found = language.identify_languages(docs, model)
    return found.select("doc_id", (_remainder(3) == 1).alias("held_out"), "lang_pred", "score")


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """The classifier learned from labelled documents outside the held-out fold."""
    labelled = labels.where(_remainder(5) != 0).select("doc_id", "toxic").join(docs.select("doc_id", "text"), "doc_id")
    return toxicity.train_toxicity(labelled)


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document."""
    docs = read_table(spark, root, "documents")
    scored = toxicity.score_toxicity(docs, toxicity_model(docs, read_table(spark, root, "labels")))
    return scored.select("doc_id", (_remainder(5) == 0).alias("held_out"), "score", "predicted")


def benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold a benchmark item, word for word or reworded."""
    return decontaminate.find_benchmark_passages(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The group of near-identical embeddings that each vector belongs to."""
    return forest.near_duplicate_vectors(read_table(spark, root, "embeddings"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to web archives and report the records read back from them."""
    pages = read_table(spark, root, "pages")
    found = archive.read_archives(archive.write_archives(pages, work_dir(spark, "archives")))
    refers_to = F.col("refers_to").cast("long").alias("refers_to")
    return found.select(F.col("id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type", refers_to)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The article of every page, without menus, notices, forms and comments."""
    return maintext.extract_main_text(read_table(spark, root, "pages"))


def secrets_in_documents(spark: SparkSession, root: str) -> DataFrame:
    """Counts and places of secrets in every document."""
    return secrets.secret_report(secrets.find_secrets(read_table(spark, root, "documents")))


def personal_data_in_documents(spark: SparkSession, root: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    return pii.personal_data_report(pii.find_personal_data(read_table(spark, root, "documents")))
