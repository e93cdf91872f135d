"""Token counts of a corpus as an exact histogram of encoded lengths.

The histogram is small next to the corpus and answers, for every context limit,
how many documents fit, how many tokens they hold and how many tokens remain
when longer documents are cut.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from qpulse.llm.bpe import encoded_lengths
from qpulse.session import ensure_checkpoint_dir

BLOCK = 1024


def length_histogram(docs: DataFrame, tokenizer_path: str, text_col: str = "text") -> DataFrame:
    """One row per encoded length that occurs: ``n_tokens`` and ``n_docs``.

    The histogram is written to the checkpoint folder, so that totals which read
    it several times encode the corpus once.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    lengths = encoded_lengths(docs, tokenizer_path, text_col)
    return lengths.groupBy("n_tokens").agg(F.count("*").alias("n_docs")).checkpoint()


def context_totals(histogram: DataFrame) -> DataFrame:
    """Totals for each length in the histogram, taken as the context limit.

    Adds to ``n_tokens`` (the limit) and ``n_docs``: ``docs_over`` and
    ``tokens_over`` of longer documents, ``docs_within`` and ``tokens_within`` of
    the others, ``truncated_total`` (tokens left when longer documents are cut to
    the limit) and ``quantile`` (share of documents within it). Between two
    lengths that occur, a limit L has the counts of the lower one and
    ``tokens_within + L * docs_over`` tokens left. An empty histogram gives no
    rows. Suffix sums run inside blocks of lengths; only one row per block is
    summed across blocks.
    """
    rows = histogram.withColumn("block", F.floor(F.col("n_tokens") / BLOCK)).withColumn(
        "tokens", F.col("n_tokens") * F.col("n_docs")
    )
    later = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy()
    blocks = (
        rows.groupBy("block")
        .agg(F.sum("n_docs").alias("docs"), F.sum("tokens").alias("sum"))
        .select(
            "block",
            F.coalesce(F.sum("docs").over(later), F.lit(0)).alias("later_docs"),
            F.coalesce(F.sum("sum").over(later), F.lit(0)).alias("later_tokens"),
            F.sum("docs").over(whole).alias("all_docs"),
            F.sum("sum").over(whole).alias("all_tokens"),
        )
    )
    inside = Window.partitionBy("block").orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    over = rows.join(blocks, "block").select(
        "n_tokens",
        "n_docs",
        "all_docs",
        "all_tokens",
        (F.col("later_docs") + F.coalesce(F.sum("n_docs").over(inside), F.lit(0))).alias("docs_over"),
        (F.col("later_tokens") + F.coalesce(F.sum("tokens").over(inside), F.lit(0))).alias("tokens_over"),
    )
    within = F.col("all_tokens") - F.col("tokens_over")
    return over.select(
        "n_tokens",
        "n_docs",
        "docs_over",
        "tokens_over",
        (F.col("all_docs") - F.col("docs_over")).alias("docs_within"),
        within.alias("tokens_within"),
        (within + F.col("n_tokens") * F.col("docs_over")).alias("truncated_total"),
        ((F.col("all_docs") - F.col("docs_over")) / F.col("all_docs")).alias("quantile"),
    )
