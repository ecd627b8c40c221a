"""Join helpers for small lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def broadcast_if_small(lookup: DataFrame, max_rows: int) -> DataFrame:
    """Mark ``lookup`` for broadcast only when it holds at most ``max_rows`` rows.

    The bound is proven by counting at most ``max_rows + 1`` rows of the
    lookup (the limit stops the scan early).  A larger lookup is left to
    Spark's own choice of a shuffled join, where adaptive execution can still
    split skewed keys.
    """
    seen = lookup.limit(max_rows + 1).count()
    return F.broadcast(lookup) if seen <= max_rows else lookup
