"""Mergeable distinct-count sketches."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Theta sketch size: 2^14 retained hashes. Counts up to 16,384 distinct values are exact;
# above that the relative standard error is about 0.8%.
THETA_LG_NOM_ENTRIES = 14


def approx_distinct(column: str, lg_nom_entries: int = THETA_LG_NOM_ENTRIES) -> Column:
    """Distinct count from a mergeable Theta sketch (exact while the sketch is not full)."""
    return F.theta_sketch_estimate(F.theta_sketch_agg(F.col(column), lg_nom_entries))
