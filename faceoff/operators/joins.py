"""Joins against small dimension tables.

A dimension is broadcast only after its row count has been checked against a
bound; beyond the bound the join is left to Spark, which shuffles both sides
(and, with adaptive execution on, still broadcasts when the runtime size
allows).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_ROW_LIMIT = 1_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``df`` marked for broadcast when it holds at most ``max_rows`` rows.

    Counting a dimension table is one cheap job over a small file; the count
    stops as soon as the bound is exceeded.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
