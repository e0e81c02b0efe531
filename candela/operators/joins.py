"""Joins of large tables to small dimension tables, broadcast only within a proven size.

Watchlists, sector lists, market facts and an index's daily series are small,
but they are user data, so their size is checked before Spark is told to
broadcast them: the dimension's rows are counted (a cheap job over a small
table) and the broadcast hint is given only when the count is within
``max_rows``. Beyond it the join is left to Spark's shuffle join, whose skew
handling (adaptive execution) splits hot keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension, in rows, that is shipped whole to every task.
BROADCAST_ROW_LIMIT = 200_000


def broadcast_if_small(dim: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``dim`` with a broadcast hint when it has at most ``max_rows`` rows, else unchanged."""
    return F.broadcast(dim) if dim.count() <= max_rows else dim


def join_dimension(facts: DataFrame, dim: DataFrame, on, how: str = "inner",
                   max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Join ``facts`` to a dimension table, broadcasting it only when it is small."""
    return facts.join(broadcast_if_small(dim, max_rows), on, how)
