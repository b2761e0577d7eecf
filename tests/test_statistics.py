"""Normal tail, Wilson intervals, z-tests and false-discovery control against known values."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickpath.functions.stats import two_sided_normal_p, wilson_bounds_pct


def test_normal_tail_matches_erfc(spark):
    zs = [0.0, 0.1, 0.5, 1.0, 1.96, 2.5, 2.999, 3.0, 3.2, 4.0, 6.0, 10.0, 20.0, 30.0, -2.2]
    rows = spark.createDataFrame([(z,) for z in zs], "z double").select(
        "z", two_sided_normal_p(F.col("z")).alias("p")
    ).collect()
    for r in rows:
        exact = math.erfc(abs(r["z"]) / math.sqrt(2.0))
        assert r["p"] == pytest.approx(exact, rel=1e-11, abs=1e-300)


# Published device and source intervals (sessions, purchases, lower %, upper %).
PUBLISHED_INTERVALS = [
    (30501, 1172, 3.63, 4.06),
    (44819, 1601, 3.40, 3.75),
    (1700, 61, 2.80, 4.58),
    (17678, 643, 3.37, 3.92),
    (23663, 736, 2.90, 3.34),
    (3167, 91, 2.35, 3.51),
    (6634, 342, 4.65, 5.71),
]


def test_wilson_intervals_match_published_values(spark):
    frame = spark.createDataFrame([(n, k) for n, k, _, _ in PUBLISHED_INTERVALS], "n long, k long")
    lower, upper = wilson_bounds_pct(F.col("k"), F.col("n"))
    got = frame.select(lower.alias("lo"), upper.alias("hi")).collect()
    for (_, _, lo, hi), row in zip(PUBLISHED_INTERVALS, got):
        assert (row["lo"], row["hi"]) == (lo, hi)


def test_wilson_interval_is_null_without_trials(spark):
    frame = spark.createDataFrame([(0, 0)], "n long, k long")
    lower, upper = wilson_bounds_pct(F.col("k"), F.col("n"))
    row = frame.select(lower.alias("lo"), upper.alias("hi")).first()
    assert row["lo"] is None and row["hi"] is None


def _units(spark, groups):
    rows = []
    for label, n, k in groups:
        rows += [(label, 1)] * k + [(label, 0)] * (n - k)
    return spark.createDataFrame(rows, "label string, purchased long")


def _bh_reference(p):
    p = np.asarray(p, dtype=float)
    order = np.argsort(p, kind="stable")
    m = len(p)
    ranked = p[order] * m / np.arange(1, m + 1)
    q = np.minimum.accumulate(ranked[::-1])[::-1]
    out = np.empty(m)
    out[order] = np.minimum(q, 1.0)
    return out
