"""Clustered logit against a row-level NumPy fit of the same model."""

from __future__ import annotations

import numpy as np
import pytest

from clickpath.operators import regression as rg

DEVICES = ("desktop", "mobile", "tablet")
GROUPS = ("Direct", "Search organic", "Search paid", "Store referral", "Other identified")


def _design(device, group):
    return np.array([1.0] + [float(device == d) for d in rg.DEVICE_TERMS] + [float(group == g) for g in rg.GROUP_TERMS])


def _numpy_fit(rows):
    x = np.array([_design(d, g) for _, d, g, _ in rows])
    y = np.array([float(v) for *_, v in rows])
    beta = np.zeros(x.shape[1])
    for _ in range(100):
        mu = 1 / (1 + np.exp(-x @ beta))
        step = np.linalg.solve((x * (mu * (1 - mu))[:, None]).T @ x, x.T @ (y - mu))
        beta += step
        if np.abs(step).max() < 1e-13:
            break
    mu = 1 / (1 + np.exp(-x @ beta))
    bread = np.linalg.inv((x * (mu * (1 - mu))[:, None]).T @ x)
    users = sorted({u for u, *_ in rows})
    meat = np.zeros((x.shape[1], x.shape[1]))
    for u in users:
        idx = [i for i, r in enumerate(rows) if r[0] == u]
        s = (x[idx] * (y[idx] - mu[idx])[:, None]).sum(axis=0)
        meat += np.outer(s, s)
    n, g, k = len(rows), len(users), x.shape[1]
    cov = g / (g - 1) * (n - 1) / (n - k) * bread @ meat @ bread
    return beta, np.sqrt(np.diag(cov))


def _sample(seed, n_users=120, separate_tablet=False):
    rng = np.random.default_rng(seed)
    rows = []
    for u in range(n_users):
        for _ in range(rng.integers(1, 5)):
            d = DEVICES[rng.integers(0, 3)]
            g = GROUPS[rng.integers(0, 5)]
            p = 0.2 + 0.1 * (d == "mobile") + 0.15 * (g == "Store referral")
            y = int(rng.random() < p)
            if separate_tablet and d == "tablet":
                y = 0
            rows.append((f"user{u}", d, g, y))
    return rows


def _frame(spark, rows):
    return spark.createDataFrame(
        [(f"s{i}", u, d, g, y) for i, (u, d, g, y) in enumerate(rows)],
        "session_id string, user_pseudo_id string, device_category string, traffic_group string, purchased long",
    )


def test_clustered_logit_matches_row_level_fit(spark):
    rows = _sample(7)
    terms = {r["term"]: r for r in rg.clustered_purchase_logit(_frame(spark, rows)).collect()}
    beta, se = _numpy_fit(rows)
    for j, term in enumerate(rg.TERMS):
        assert terms[term]["coefficient"] == pytest.approx(beta[j], abs=1e-8)
        expected_lower = np.exp(beta[j] - 1.959964 * se[j])
        assert terms[term]["odds_ratio_ci_lower"] == pytest.approx(expected_lower, rel=1e-7)


def test_separated_level_has_no_estimate(spark):
    rows = _sample(11, separate_tablet=True)
    terms = {r["term"]: r for r in rg.clustered_purchase_logit(_frame(spark, rows)).collect()}
    assert terms["device:tablet"]["coefficient"] is None
    assert terms["device:tablet"]["p_value"] is None
    assert terms["device:mobile"]["coefficient"] is not None


def test_propensity_scores_reproduce_purchase_totals(spark):
    rows = _sample(3)
    scores = rg.purchase_propensity_scores(_frame(spark, rows)).toPandas()
    assert scores["purchase_probability"].sum() == pytest.approx(scores["purchased"].sum(), rel=1e-9)
    for _, part in scores.groupby("device_category"):
        assert part["purchase_probability"].sum() == pytest.approx(part["purchased"].sum(), rel=1e-8)


def test_error_bars_are_non_negative(spark):
    terms = rg.clustered_purchase_logit(_frame(spark, _sample(5)))
    bars = rg.odds_error_bars(terms).collect()
    assert [b["position"] for b in bars] == list(range(6))
    assert all(b["lower_error"] >= 0 and b["upper_error"] >= 0 for b in bars)
    report = rg.odds_report(terms).collect()
    assert [r["comparison"] for r in report][0] == "Mobile vs desktop"


def _check_totals(cells):
    """Fitted purchases equal the observed ones overall, per device and per group."""
    fit = rg.fit_cells(cells)
    for level in (None, *DEVICES, *GROUPS):
        chosen = [c for c in cells if level is None or level in c[:2]]
        assert sum(n * fit.probabilities[d, g] for d, g, n, _ in chosen) == pytest.approx(sum(c[3] for c in chosen), abs=1e-5)
    return dict(zip(rg.TERMS, fit.coefficients))


def test_separated_baseline_keeps_the_other_terms():
    cells = [(d, g, 50 + 7 * i, 0 if g == "Direct" else 3 + i + j) for i, d in enumerate(DEVICES) for j, g in enumerate(GROUPS)]
    terms = _check_totals(cells)
    assert np.isfinite(terms["device:mobile"]) and np.isfinite(terms["device:tablet"])
    assert all(np.isnan(terms[t]) for t in rg.TERMS if t == "Intercept" or t.startswith("source:"))


def test_level_separated_after_another_leaves():
    # Tablet buys only from Direct; once Direct leaves (all its sessions bought), tablet has no purchase left.
    cells = [(d, g, 40, 40 if g == "Direct" else 0 if d == "tablet" else 5 + j) for d in DEVICES for j, g in enumerate(GROUPS)]
    terms = _check_totals(cells)
    assert np.isfinite(terms["device:mobile"]) and np.isnan(terms["device:tablet"])


def test_single_purchase_is_not_spread_over_all_sessions():
    cells = [(d, g, 10, int((d, g) == ("mobile", "Direct"))) for d in DEVICES for g in GROUPS]
    _check_totals(cells)
