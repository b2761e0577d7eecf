"""Join helpers that broadcast a side only behind a checked size bound."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup table (rows) that is ever shipped to every executor.
MAX_BROADCAST_ROWS = 100_000


def bounded_broadcast(lookup: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark `lookup` for broadcast when it has at most `max_rows` rows.

    Counting is one cheap action over a small reference table. Above the bound the table
    is returned unmarked and the planner falls back to a shuffle join.
    """
    if lookup.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(lookup)
    return lookup
