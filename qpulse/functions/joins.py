"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DIMENSION_BYTES = 64 << 20


def small_dimension(df: DataFrame, max_bytes: int = DIMENSION_BYTES) -> DataFrame:
    """Mark a dimension table for broadcast once its size is checked.

    Dimension tables here (molecules, Pauli terms) key on a handful of values, so
    a shuffle join on them would send each value's fact rows to one task. The
    table is measured first, as text; above ``max_bytes`` the plain join is kept
    and adaptive execution decides.
    """
    size = df.select(F.sum(F.octet_length(F.to_json(F.struct(*df.columns))))).first()[0] or 0
    return F.broadcast(df) if size <= max_bytes else df
