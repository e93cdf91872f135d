"""Generic table reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_rows(table: DataFrame, time_col: str, n: int = 10, tie_col: str | None = None) -> DataFrame:
    """The ``n`` newest rows of a table with their 1-based rank, newest first.

    A bounded top-k (each task keeps ``n`` rows), not a full sort; ties in time
    go to the larger ``tie_col``.
    """
    order = [F.col(time_col).desc()] + ([F.col(tie_col).desc()] if tie_col else [])
    top = table.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
