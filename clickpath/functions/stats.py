"""Statistical column expressions: normal tail, Wilson interval, pooled z-test.

Spark has no normal CDF, so the two-sided normal tail is built from two classical
expansions (Abramowitz and Stegun 26.2.11 and 26.2.14), each a fold over a short integer
sequence. Relative error is below 1e-12 over the range of interest.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickpath import config

_SERIES_TERMS = 41  # power-series terms for |z| < 3
_FRACTION_DEPTH = 60  # continued-fraction depth for |z| >= 3
_SWITCH = 3.0


def _normal_density(a: Column) -> Column:
    return F.exp(-(a * a) / F.lit(2.0)) / F.lit(math.sqrt(2.0 * math.pi))


def _series_tail(a: Column) -> Column:
    # 2(1 - Phi(a)) = 1 - 2 phi(a) * sum_n a^(2n+1) / (1*3*...*(2n+1)), folded term by term
    a2 = a * a
    start = F.struct(a.alias("term"), a.alias("total"))
    folded = F.aggregate(
        F.sequence(F.lit(1), F.lit(_SERIES_TERMS - 1)),
        start,
        lambda acc, n: F.struct(
            (acc["term"] * a2 / (F.lit(2.0) * n + F.lit(1.0))).alias("term"),
            (acc["total"] + acc["term"] * a2 / (F.lit(2.0) * n + F.lit(1.0))).alias("total"),
        ),
        lambda acc: acc["total"],
    )
    return F.lit(1.0) - F.lit(2.0) * _normal_density(a) * folded


def _fraction_tail(a: Column) -> Column:
    # 1 - Phi(a) = phi(a) / (a + 1/(a + 2/(a + 3/(a + ...)))), evaluated from the deepest level
    denom = F.aggregate(
        F.sequence(F.lit(_FRACTION_DEPTH), F.lit(1), F.lit(-1)),
        a,
        lambda d, k: a + k.cast("double") / d,
    )
    return F.lit(2.0) * _normal_density(a) / denom


def two_sided_normal_p(z: Column) -> Column:
    """p = 2(1 - Phi(|z|)); null when z is null."""
    a = F.abs(z)
    p = F.when(a < F.lit(_SWITCH), _series_tail(a)).otherwise(_fraction_tail(F.greatest(a, F.lit(_SWITCH))))
    return F.when(z.isNotNull(), F.least(F.greatest(p, F.lit(0.0)), F.lit(1.0)))


def wilson_bounds_pct(successes: Column, trials: Column, z: float = config.WILSON_Z, places: int = 2):
    """Wilson score interval in percent, clamped to [0, 100]; null when trials is 0 or null."""
    n = trials.cast("double")
    p = F.try_divide(successes.cast("double"), n)
    z2 = z * z
    centre = p + F.try_divide(F.lit(z2 / 2.0), n)
    half = F.lit(z) * F.sqrt(F.try_divide(p * (F.lit(1.0) - p), n) + F.try_divide(F.lit(z2 / 4.0), n * n))
    scale = F.lit(1.0) + F.try_divide(F.lit(z2), n)
    defined = trials > 0
    lower = F.when(defined, F.round(F.lit(100.0) * F.greatest(F.lit(0.0), (centre - half) / scale), places))
    upper = F.when(defined, F.round(F.lit(100.0) * F.least(F.lit(1.0), (centre + half) / scale), places))
    return lower, upper


def pooled_z(k_a: Column, n_a: Column, k_b: Column, n_b: Column) -> Column:
    """Pooled two-proportion z statistic without continuity correction.

    Null when either group is empty or the pooled variance is 0.
    """
    na = n_a.cast("double")
    nb = n_b.cast("double")
    pa = F.try_divide(k_a.cast("double"), na)
    pb = F.try_divide(k_b.cast("double"), nb)
    pooled = F.try_divide((k_a + k_b).cast("double"), na + nb)
    variance = pooled * (F.lit(1.0) - pooled) * (F.try_divide(F.lit(1.0), na) + F.try_divide(F.lit(1.0), nb))
    return F.when((n_a > 0) & (n_b > 0) & (variance > 0), F.try_divide(pa - pb, F.sqrt(variance)))


def format_p(p: Column) -> Column:
    """'<0.0001' below 0.0001, else the value rounded to four places with four decimals."""
    return F.when(p.isNull(), F.lit(None).cast("string")).when(p < F.lit(0.0001), F.lit("<0.0001")).otherwise(
        F.format_string("%.4f", F.bround(p, 4))
    )


def chi_square_p(x: Column, freedom: Column) -> Column:
    """Chance that a chi-square variable with `freedom` (a whole number) degrees of freedom exceeds x."""
    half, odd = x / 2.0, freedom % 2 == 1
    first = F.when(odd, 0.5).otherwise(0.0)
    n_terms = F.floor(freedom / 2)
    terms = F.when(n_terms > 0, F.sequence(F.lit(1).cast("long"), n_terms)).otherwise(F.array().cast("array<bigint>"))
    start = F.struct(F.when(odd, 2.0 * F.sqrt(half / math.pi)).otherwise(1.0).alias("term"), F.lit(0.0).alias("total"))
    total = F.aggregate(
        terms,
        start,
        lambda acc, n: F.struct((acc["term"] * half / (first + n)).alias("term"), (acc["total"] + acc["term"]).alias("total")),
        lambda acc: acc["total"],
    )
    return F.when(odd, two_sided_normal_p(F.sqrt(x))).otherwise(0.0) + F.exp(-half) * total


def chi_square_tail(x: float, freedom: int) -> float:
    """Chance that a chi-square variable with a whole number of degrees of freedom exceeds x."""
    half = x / 2.0
    tail, first = (math.erfc(math.sqrt(half)), 0.5) if freedom % 2 else (0.0, 0.0)
    return tail + math.exp(-half) * sum(half ** (first + n) / math.gamma(first + n + 1.0) for n in range(freedom // 2))
