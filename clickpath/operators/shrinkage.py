"""Conversion of segments too small to report, drawn towards what is usual (empirical Bayes)."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SUMS = ("likelihood", "da", "db", "daa", "dab", "dbb")
SHIFT = 10.0  # the series for the gamma function are exact to about 1e-13 from here on
FIRST_LOGITS = (-2.0, -1.0, -0.5, 0.0, 0.5, 1.0, 2.0)
FIRST_LOG_STRENGTHS = range(-7, 21)
STEP_LENGTHS = (1.0, 0.5, 0.2, 0.05, 0.01)
MAX_PASSES = 60


def log_gamma_rise(x: float, count: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """How much the logarithm of the gamma function, and its first and second derivative, change from x to x + count.

    The large parts that both ends share are left out, so that the change is exact for large x too.
    """
    y = x + SHIFT
    z = y + count
    value = (y - 0.5) * np.log1p(count / y) + count * (np.log(z) - 1) + _value_tail(z) - _value_tail(y)
    first = np.log1p(count / y) + count / (2 * y * z) - _first_tail(z) + _first_tail(y)
    second = -count / (y * z) + _second_tail(z) - _second_tail(y)
    for i in range(int(SHIFT)):
        low, high = x + i, x + i + count
        value, first, second = value - np.log1p(count / low), first + count / (low * high), second - count * (low + high) / (low * high) ** 2
    return value, first, second


def _value_tail(y):
    r = 1 / (y * y)
    return (1 / 12 - r * (1 / 360 - r * (1 / 1260 - r / 1680))) / y


def _first_tail(y):
    r = 1 / (y * y)
    return r * (1 / 12 - r * (1 / 120 - r * (1 / 252 - r * (1 / 240 - r / 132))))


def _second_tail(y):
    r = 1 / (y * y)
    return r / 2 + r * (1 / 6 - r * (1 / 30 - r * (1 / 42 - r * (1 / 30 - r * 5 / 66)))) / y


def likelihood_sums(n: np.ndarray, k: np.ndarray, copies: np.ndarray, a: float, b: float) -> list[float]:
    """Beta-binomial log-likelihood of the counts, without its constant, and its derivatives by a and b."""
    hits, misses, trials = log_gamma_rise(a, k), log_gamma_rise(b, n - k), log_gamma_rise(a + b, n)
    terms = (hits[0] + misses[0] - trials[0], hits[1] - trials[1], misses[1] - trials[1], hits[2] - trials[2], -trials[2], misses[2] - trials[2])
    return [float(copies @ term) for term in terms]


def _evaluate(counts: DataFrame, points: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """The sums at all points (log a, log b) of each segment type, in one pass over the counts."""

    def partial(batches):
        for batch in batches:
            for kind, rows in batch.groupby("segment_type"):
                n, k, copies = (rows[name].to_numpy(float) for name in ("n", "k", "copies"))
                sums = [likelihood_sums(n, k, copies, *np.exp(point)) for point in points.get(kind, ())]
                yield pd.DataFrame([(kind, i, *row) for i, row in enumerate(sums)], columns=["segment_type", "point", *SUMS])

    schema = "segment_type string, point int, " + ", ".join(f"{name} double" for name in SUMS)
    rows = counts.mapInPandas(partial, schema).groupBy("segment_type", "point").agg(*[F.sum(name) for name in SUMS]).orderBy("point").collect()
    return {kind: np.array([row[2:] for row in rows if row[0] == kind]) for kind in points}


def _step(at: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Newton's step in (log a, log b), turned uphill where the likelihood isn't concave."""
    a, b = np.exp(at)
    _, da, db, daa, dab, dbb = sums
    slope = np.array([a * da, b * db])
    curvature, axes = np.linalg.eigh([[a * a * daa + a * da, a * b * dab], [a * b * dab, b * b * dbb + b * db]])
    step = axes @ (axes.T @ slope / np.maximum(np.abs(curvature), 1e-300))
    return step * min(1.0, 3.0 / max(np.abs(step).max(), 1e-300))


def fit_beta(counts: DataFrame) -> dict[str, tuple[float | None, float | None]]:
    """Mean and strength (a / (a + b) and a + b) of the rates' distribution for each segment type.

    `counts` tells how many segments (copies) have n sessions and k purchases. Where no finite
    distribution is likeliest, the strength is infinite (rates differ no more than by chance) or
    0 (every segment buys always or never). Segments of one session each can't tell: nulls.
    """
    n, k, copies = F.col("n").cast("double"), F.col("k").cast("double"), F.col("copies")
    totals = counts.groupBy("segment_type").agg(
        F.sum(n * copies).alias("n"),
        F.sum(k * copies).alias("k"),
        F.max("n").alias("largest"),
        F.max((F.col("k") > 0) & (F.col("k") < F.col("n"))).alias("mixed"),
        F.sum(k * (k - 1) * copies).alias("hit_pairs"),
        F.sum((n - k) * (n - k - 1) * copies).alias("miss_pairs"),
        F.sum(n * (n - 1) * copies).alias("pairs"),
    )
    fits, points, bounds = {}, {}, {}
    for row in totals.collect():
        kind, p = row["segment_type"], row["k"] / row["n"]
        if p in (0.0, 1.0):
            fits[kind] = (p, math.inf)
        elif row["largest"] == 1:
            fits[kind] = (None, None)
        elif not row["mixed"]:
            fits[kind] = (p, 0.0)
        else:
            logit = math.log(p / (1 - p))
            rates = [1 / (1 + math.exp(-logit - x)) for x in FIRST_LOGITS]
            points[kind] = np.array([[math.log(r) + s, math.log1p(-r) + s] for r in rates for s in FIRST_LOG_STRENGTHS])
            one_rate = row["k"] * math.log(p) + (row["n"] - row["k"]) * math.log1p(-p)
            varied = row["hit_pairs"] / p + row["miss_pairs"] / (1 - p) > row["pairs"] * (1 + 1e-12)
            bounds[kind] = (p, one_rate, varied)
    found = {}
    for _ in range(MAX_PASSES):
        if not points:
            break
        for kind, sums in _evaluate(counts, points).items():
            best = int(sums[:, 0].argmax()) if len(sums) > 1 else 0
            at = points.pop(kind)[best]
            p, one_rate, varied = bounds[kind]
            if kind not in found and not varied and sums[best, 0] <= one_rate + 1e-12 * abs(one_rate):
                fits[kind] = (p, math.inf)
                continue
            step = _step(at, sums[best])
            size = np.abs(step).max()
            found[kind] = at + step
            if size > 1e-8:
                # Close to the top, rounding hides which point is higher, and whole steps are right.
                points[kind] = at + np.outer(STEP_LENGTHS if size > 1e-3 else (1.0,), step)
    for kind, at in found.items():
        a, b = np.exp(at)
        fits[kind] = (float(a / (a + b)), float(a + b))
    return fits


def small_segment_estimates(segment_counts: DataFrame) -> DataFrame:
    """Purchase conversion of every segment, however small, given how the rates of its type spread.

    The estimate is the mean of a segment's rate given its counts: its own rate if it has many
    sessions, close to the usual one if it has few.
    """
    segments = segment_counts.select("segment_type", "segment_value", F.col("product_view_sessions").cast("long").alias("n"), F.col("purchase_sessions").cast("long").alias("k")).persist()
    counts = segments.groupBy("segment_type", "n", "k").agg(F.count("*").cast("double").alias("copies")).persist()
    fits = fit_beta(counts)
    counts.unpersist()
    fitted = segments.sparkSession.createDataFrame([(kind, *fit) for kind, fit in fits.items()], "segment_type string, mean double, strength double")
    n, k, mean, strength = (F.col(name) for name in ("n", "k", "mean", "strength"))
    estimate = F.when(strength == math.inf, mean).otherwise((k + strength * mean) / (n + strength))
    return segments.join(F.broadcast(fitted), "segment_type").select(
        "segment_type", "segment_value", n.alias("product_view_sessions"), k.alias("purchase_sessions"), (100.0 * k / n).alias("observed_pct"), (100 * estimate).alias("estimated_pct")
    )
