"""Logistic model of in-order purchase on device and traffic group, with user-clustered
standard errors (Liang and Zeger, 1986).

Spark reduces the sessions to their sufficient statistics: the model has only categorical
main effects, so the likelihood depends on the data only through (device, group) cell
counts. The fit therefore runs on at most |devices| x |groups| cells, whatever the data
size, and the clustered "meat" matrix comes from one per-user aggregate followed by one
global aggregate. Only K x K sums ever reach the driver.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpath import config
from clickpath.functions.columns import source_medium_label, traffic_group
from clickpath.functions.stats import format_p, two_sided_normal_p

DEVICE_BASELINE = "desktop"
GROUP_BASELINE = "Direct"
DEVICE_TERMS = ("mobile", "tablet")
GROUP_TERMS = ("Search organic", "Search paid", "Store referral", "Other identified")
TERMS = ("Intercept",) + tuple(f"device:{d}" for d in DEVICE_TERMS) + tuple(f"source:{g}" for g in GROUP_TERMS)

# Readable comparison label of each non-intercept term, in term order.
TERM_COMPARISONS = (
    ("device:mobile", "Mobile vs desktop"),
    ("device:tablet", "Tablet vs desktop"),
    ("source:Search organic", "Search organic vs direct"),
    ("source:Search paid", "Search paid vs direct"),
    ("source:Store referral", "Store referral vs direct"),
    ("source:Other identified", "Other identified vs direct"),
)

MAX_ITERATIONS = 100
TOLERANCE = 1e-10  # change of any cell's log-odds in the last step
MAX_STEP = 4.0
HOLDOUT_START = "2021-01-01"  # first session day that the holdout check doesn't fit on
AT_LIMIT = 1e-9  # expected sessions with the outcome that a cell never shows


def traffic_group_sessions(funnel: DataFrame) -> DataFrame:
    """The regression sample: identified traffic on a listed device, with its group."""
    label = source_medium_label()
    sample = funnel.where(
        (label != F.lit(config.OBFUSCATED_LABEL)) & F.col("device_category").isin(*config.DEVICE_LEVELS)
    )
    return sample.select(
        "session_id",
        "user_pseudo_id",
        "device_category",
        label.alias("source_medium"),
        traffic_group(label).alias("traffic_group"),
        "purchased",
    )


def logit_factor_cells(sample: DataFrame) -> DataFrame:
    """Sessions and distinct users per (device, traffic group, outcome)."""
    return sample.groupBy(
        "device_category", F.col("traffic_group").alias("source_group"), "purchased"
    ).agg(F.count(F.lit(1)).alias("sessions"), F.countDistinct("user_pseudo_id").alias("users"))


def design_columns(device: Column, group: Column) -> list:
    """Treatment-coded design row (intercept first) as 0/1 double columns."""
    return [F.lit(1.0)] + [(device == d).cast("double") for d in DEVICE_TERMS] + [
        (group == g).cast("double") for g in GROUP_TERMS
    ]


def _design_row(device: str, group: str) -> np.ndarray:
    return np.array(
        [1.0] + [float(device == d) for d in DEVICE_TERMS] + [float(group == g) for g in GROUP_TERMS]
    )


@dataclass
class LogitFit:
    coefficients: np.ndarray  # NaN for terms without a finite estimate
    estimable: np.ndarray  # bool per term
    probabilities: dict  # (device, group) -> fitted probability; 0 or 1 in separated cells
    n_sessions: int
    bread: np.ndarray  # H = sum mu(1-mu) x x' over sessions, from the cells


def separated_cells(x: np.ndarray, n: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Cells of a device or group, baselines included, whose sessions all share one outcome."""
    found = np.zeros(len(n), dtype=bool)
    baselines = [x[:, 1 : 1 + len(DEVICE_TERMS)].sum(axis=1) == 0, x[:, 1 + len(DEVICE_TERMS) :].sum(axis=1) == 0]
    for level in [*baselines, *(x[:, 1:] == 1).T]:
        if y[level].sum() in (0, n[level].sum()):
            found |= level
    return found


def newton(x: np.ndarray, n: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Coefficients, and the cells whose probability runs to 0 or 1 (then the first are not final)."""
    beta = np.zeros(x.shape[1])
    for _ in range(MAX_ITERATIONS):
        mu = 1.0 / (1.0 + np.exp(-(x @ beta)))
        at_limit = (y == 0) & (n * mu < AT_LIMIT) | (y == n) & (n * (1.0 - mu) < AT_LIMIT)
        if at_limit.any():
            return beta, at_limit
        weight = n * mu * (1.0 - mu)
        step = np.linalg.pinv((x * weight[:, None]).T @ x, rcond=1e-12, hermitian=True) @ (x.T @ (y - n * mu))
        largest = np.max(np.abs(x @ step))
        beta = beta + step / max(1.0, largest / MAX_STEP)
        if largest < TOLERANCE:
            return beta, at_limit
    raise ArithmeticError(f"the purchase model did not converge in {MAX_ITERATIONS} steps")


def fit_cells(cells: list) -> LogitFit:
    """Maximum-likelihood logit on (device, group, trials, successes) cells by Newton's method.

    Where the data separate the outcomes, the likelihood has its maximum at infinity: some
    cells' probabilities run to 0 or 1. Those cells take that limit and leave the fit, which
    may separate others, until the rest has a finite maximum. A term is estimable if the
    cells that are left determine its contrast.
    """
    k_terms = len(TERMS)
    cells = [cell for cell in cells if cell[2]]
    x = np.array([_design_row(d, g) for d, g, _, _ in cells]).reshape(-1, k_terms)
    n = np.array([t for _, _, t, _ in cells], dtype=float)
    y = np.array([s for _, _, _, s in cells], dtype=float)
    mu = np.where(y > 0, 1.0, 0.0)
    left = np.arange(len(cells))
    beta = np.zeros(k_terms)
    while len(left):
        leaving = separated_cells(x[left], n[left], y[left])
        if not leaving.any():
            beta, leaving = newton(x[left], n[left], y[left])
        if not leaving.any():
            mu[left] = 1.0 / (1.0 + np.exp(-(x[left] @ beta)))
            break
        left = left[~leaving]
    determined = np.linalg.pinv(x[left]) @ x[left] if len(left) else np.zeros((k_terms, k_terms))
    estimable = np.abs(determined - np.eye(k_terms)).max(axis=0) < 1e-8
    bread = (x * (n * mu * (1.0 - mu))[:, None]).T @ x
    probabilities = {(d, g): float(p) for (d, g, _, _), p in zip(cells, mu)}
    return LogitFit(np.where(estimable, beta, np.nan), estimable, probabilities, int(n.sum()), bread)


def fitted_probability(fit: LogitFit, device: Column, group: Column) -> Column:
    """Fitted purchase probability of a session's device and traffic group."""
    probability = F.lit(None).cast("double")
    for (d, g), p in fit.probabilities.items():
        probability = F.when((device == d) & (group == g), F.lit(p)).otherwise(probability)
    return probability


def fit_logit(sample: DataFrame) -> LogitFit:
    """Fit on the (device, group) cells that Spark reduces the sample to."""
    cells = (
        sample.groupBy("device_category", "traffic_group")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("purchased").alias("k"))
        .collect()
    )
    return fit_cells([(r["device_category"], r["traffic_group"], int(r["n"]), int(r["k"] or 0)) for r in cells])


def clustered_covariance(sample: DataFrame, fit: LogitFit) -> np.ndarray:
    """Cluster-robust covariance c H^-1 M H^-1 with users as clusters.

    H = sum mu(1-mu) x x' over sessions, M = sum over users of s s' with s the user's
    summed score x (y - mu), c = G/(G-1) (N-1)/(N-K). Rows of separated cells have
    mu = y at the limit and contribute nothing to H or M.
    """
    k_terms = len(TERMS)
    device, group = F.col("device_category"), F.col("traffic_group")
    mu = fitted_probability(fit, device, group)
    x = design_columns(device, group)
    resid = F.col("purchased").cast("double") - mu
    scores = sample.select("user_pseudo_id", *[(x[j] * resid).alias(f"s{j}") for j in range(k_terms)])
    idx = [(a, b) for a in range(k_terms) for b in range(a, k_terms)]
    per_user = scores.groupBy("user_pseudo_id").agg(*[F.sum(f"s{j}").alias(f"s{j}") for j in range(k_terms)])
    meat_row = per_user.agg(
        *[F.sum(F.col(f"s{a}") * F.col(f"s{b}")).alias(f"m{a}_{b}") for a, b in idx],
        F.count(F.lit(1)).alias("g"),
    ).first()
    h = fit.bread
    m = np.zeros((k_terms, k_terms))
    for a, b in idx:
        m[a, b] = m[b, a] = meat_row[f"m{a}_{b}"] or 0.0
    n_rows, n_groups = fit.n_sessions, int(meat_row["g"])
    cols = np.flatnonzero(fit.estimable)
    cov = np.full((k_terms, k_terms), np.nan)
    if len(cols) == 0 or n_groups < 2 or n_rows <= k_terms:
        return cov
    h_inv = np.linalg.pinv(h, rcond=1e-12, hermitian=True)
    correction = n_groups / (n_groups - 1) * (n_rows - 1) / (n_rows - k_terms)
    cov[np.ix_(cols, cols)] = (correction * h_inv @ m @ h_inv)[np.ix_(cols, cols)]
    return cov


def odds_ratios(spark, fit: LogitFit, cov: np.ndarray, alpha: float = config.FDR_ALPHA) -> DataFrame:
    """One row per term: coefficient, odds ratio, Wald interval, p-value, significance."""
    rows = []
    for j, term in enumerate(TERMS):
        b = float(fit.coefficients[j])
        var = float(cov[j, j]) if cov.size else float("nan")
        ok = fit.estimable[j] and math.isfinite(b) and math.isfinite(var) and var > 0
        rows.append((j, term, b if ok else None, math.sqrt(var) if ok else None))
    frame = spark.createDataFrame(rows, "term_index int, term string, coefficient double, se double")
    b, se = F.col("coefficient"), F.col("se")
    z = F.lit(config.NORMAL_Z_975)
    p = two_sided_normal_p(F.try_divide(b, se))
    return frame.orderBy("term_index").select(
        "term",
        b.alias("coefficient"),
        F.exp(b).alias("odds_ratio"),
        F.exp(b - z * se).alias("odds_ratio_ci_lower"),
        F.exp(b + z * se).alias("odds_ratio_ci_upper"),
        p.alias("p_value"),
        F.when(p.isNotNull(), p < F.lit(alpha)).alias("statistically_significant"),
    )


def clustered_purchase_logit(sample: DataFrame) -> DataFrame:
    """Fitted terms with user-clustered inference, one row per term."""
    fit = fit_logit(sample)
    cov = clustered_covariance(sample, fit)
    return odds_ratios(sample.sparkSession, fit, cov)


def purchase_propensity_scores(sample: DataFrame) -> DataFrame:
    """Each sample session with its fitted purchase probability."""
    fit = fit_logit(sample)
    return sample.select(
        "session_id",
        "user_pseudo_id",
        "device_category",
        F.col("traffic_group").alias("source_group"),
        "purchased",
        fitted_probability(fit, F.col("device_category"), F.col("traffic_group")).alias("purchase_probability"),
    )


def odds_report(terms: DataFrame) -> DataFrame:
    """Non-intercept terms with readable labels, four-place rounding and formatted p."""
    labels = F.create_map(*[F.lit(x) for pair in TERM_COMPARISONS for x in pair])
    order = F.create_map(*[F.lit(x) for i, (t, _) in enumerate(TERM_COMPARISONS) for x in (t, i)])
    return (
        terms.where(F.col("term") != F.lit("Intercept"))
        .withColumn("_pos", F.try_element_at(order, F.col("term")))
        .orderBy("_pos")
        .select(
            F.try_element_at(labels, F.col("term")).alias("comparison"),
            F.bround("odds_ratio", 4).alias("odds_ratio"),
            F.bround("odds_ratio_ci_lower", 4).alias("odds_ratio_ci_lower"),
            F.bround("odds_ratio_ci_upper", 4).alias("odds_ratio_ci_upper"),
            format_p(F.col("p_value")).alias("p_value"),
            "statistically_significant",
        )
    )


def odds_error_bars(terms: DataFrame) -> DataFrame:
    """Plot position and interval lengths of each non-intercept odds ratio."""
    labels = F.create_map(*[F.lit(x) for pair in TERM_COMPARISONS for x in pair])
    order = F.create_map(*[F.lit(x) for i, (t, _) in enumerate(TERM_COMPARISONS) for x in (t, i)])
    return (
        terms.where(F.col("term") != F.lit("Intercept"))
        .select(
            F.try_element_at(order, F.col("term")).cast("long").alias("position"),
            F.try_element_at(labels, F.col("term")).alias("comparison"),
            "odds_ratio",
            (F.col("odds_ratio") - F.col("odds_ratio_ci_lower")).alias("lower_error"),
            (F.col("odds_ratio_ci_upper") - F.col("odds_ratio")).alias("upper_error"),
        )
        .orderBy("position")
    )


def log_odds_table(fit: LogitFit) -> np.ndarray:
    """Fitted log-odds of every device (row) and group (column); NaN where the fit leaves them open.

    With main effects only, a cell's log-odds are those of its neighbours in any rectangle of
    cells: left + below - opposite. This also holds in the limit, where some are infinite,
    unless infinities cancel. Cells without sessions in the fit are filled in this way.
    """
    devices, groups = (DEVICE_BASELINE, *DEVICE_TERMS), (GROUP_BASELINE, *GROUP_TERMS)
    p = np.array([[fit.probabilities.get((d, g), np.nan) for g in groups] for d in devices])
    with np.errstate(divide="ignore", invalid="ignore"):
        table = np.log(p) - np.log1p(-p)
        while True:
            # [d, g, d2, g2]: table[d, g2] + table[d2, g] - table[d2, g2]
            implied = table[:, None, None, :] + table.T[None, :, :, None] - table[None, None, :, :]
            open_cells = [(d, g) for d, g in np.argwhere(np.isnan(table)) if not np.isnan(implied[d, g]).all()]
            if not open_cells:
                return table
            for d, g in open_cells:
                table[d, g] = implied[d, g][~np.isnan(implied[d, g])][0]


HOLDOUT_METRICS = ("training_sessions", "holdout_sessions", "unscored_sessions", "observed_rate", "predicted_rate", "auc", "log_loss")


def holdout_metrics(fit: LogitFit, holdout: list) -> dict:
    """Quality of a fit on other sessions, given as (device, group, sessions, purchases) cells."""
    devices, groups = (DEVICE_BASELINE, *DEVICE_TERMS), (GROUP_BASELINE, *GROUP_TERMS)
    table = log_odds_table(fit)
    odds = np.array([table[devices.index(d), groups.index(g)] for d, g, _, _ in holdout])
    n, y = (np.array([cell[i] for cell in holdout], dtype=float) for i in (2, 3))
    scored = ~np.isnan(odds)
    result = dict.fromkeys(HOLDOUT_METRICS)
    result |= {"training_sessions": fit.n_sessions, "holdout_sessions": n.sum(), "unscored_sessions": n[~scored].sum()}
    odds, n, y = odds[scored], n[scored], y[scored]
    if not n.sum():
        return result
    p = 1.0 / (1.0 + np.exp(-odds))
    result |= {"observed_rate": y.sum() / n.sum(), "predicted_rate": (n * p).sum() / n.sum()}
    others = n - y
    if y.sum() and others.sum():
        above = (p[:, None] > p[None, :]) + 0.5 * (p[:, None] == p[None, :])
        result["auc"] = y @ above @ others / (y.sum() * others.sum())
    if not (y[p == 0].any() or others[p == 1].any()):
        bought, left = y > 0, others > 0
        result["log_loss"] = -(y[bought] @ np.log(p[bought]) + others[left] @ np.log1p(-p[left])) / n.sum()
    return result


def purchase_model_holdout(funnel: DataFrame, split: str = HOLDOUT_START) -> DataFrame:
    """Fit the purchase model on sessions before `split` and measure it on the others.

    Scores depend on device and traffic group alone, so both parts are reduced to one row for
    each of these cells before anything reaches the driver.
    """
    training = F.col("session_date") < F.lit(split).cast("date")
    parts = funnel.withColumn("training", F.coalesce(training, F.lit(False)))
    cells = {
        part: traffic_group_sessions(parts.where(F.col("training") == part))
        .groupBy("device_category", "traffic_group")
        .agg(F.count(F.lit(1)), F.sum("purchased"))
        for part in (True, False)
    }
    fit = fit_cells([tuple(cell) for cell in cells[True].collect()])
    metrics = holdout_metrics(fit, [tuple(cell) for cell in cells[False].collect()])
    rows = [(name, None if value is None else float(value)) for name, value in metrics.items()]
    return funnel.sparkSession.createDataFrame(rows, "metric string, value double")
