"""Consent erasure, the dashboard table, adjusted experiment readouts and the purchase model on later sessions."""

from __future__ import annotations

import math
from datetime import date, datetime, timedelta
from itertools import product

import numpy as np
import pytest

from clickpath.operators import experiments as ex
from clickpath.operators import regression as rg
from clickpath.operators import users as us
from clickpath.plans import dashboard, jobs
from clickpath.sources.export import read_export, read_table
from clickpath.sources.tables import VersionedTable


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_erasure_removes_denying_users_only(spark, test_data_dir, fresh_tables, folder):
    data_dir = f"{test_data_dir}/{folder}"
    kept = jobs.consent_erasure(spark, data_dir)
    events = read_export(spark, data_dir)
    profiles = us.user_profile_current(read_table(spark, data_dir, "user_profiles")).collect()
    denied = {row["user_pseudo_id"] for row in profiles if row["analytics_consent"] == "denied"}
    expected = events.where(~events.user_pseudo_id.isin(*denied) | events.user_pseudo_id.isNull())
    assert denied and kept.exceptAll(expected).isEmpty() and expected.exceptAll(kept).isEmpty()
    removed = VersionedTable(spark, "consent_erasures").read().collect()
    assert {row["user_pseudo_id"] for row in removed} <= denied
    assert kept.count() + sum(row["removed_rows"] for row in removed) == events.count()


def test_dashboard_holds_the_figures_of_its_sources(spark, small_dir, fresh_tables):
    rows = dashboard.dashboard_dataset(spark, small_dir).collect()
    figures = {(r["panel"], r["series"], r["point"], r["metric"]): r["value"] for r in rows}
    assert len(figures) == len(rows)
    for stage in jobs.funnel_summary(spark, small_dir).collect():
        assert figures["funnel", "all", stage["stage_name"], "sessions"] == stage["sessions"]
    for test in jobs.experiment_readout(spark, small_dir).collect():
        assert figures["experiments", str(test["experiment_id"]), test["metric"], "treatment_value"] == test["treatment_value"]
    days = jobs.kpi_summary(spark, small_dir).collect()
    assert sum(panel == "kpis" for panel, *_ in figures) == 5 * len(days)
    for day in days:
        assert figures["kpis", f"{day['dimension']}: {day['dimension_value']}", str(day["session_date"]), "users"] == day["users"]


def test_adjusted_readout(spark):
    start, last = datetime(2020, 12, 2, 12), date(2020, 12, 10)
    spent = {"c1": (2.0, 3.0), "c2": (0.0, 1.0), "c3": (5.0, 4.0), "t1": (1.0, 4.0), "t2": (4.0, 9.0), "t3": (0.0, 0.0)}  # before, after
    clean = [(1, user, "control" if user[0] == "c" else "treatment", start, False) for user in spent] + [(1, "s", "control", start, True)]
    sessions = [(user, start + timedelta(hours=side), date(2020, 12, 2), usd) for user, both in spent.items() for side, usd in zip((-1, 0), both)]
    sessions.append(("c1", start + timedelta(days=20), date(2020, 12, 22), 100.0))  # after the experiment
    clean = spark.createDataFrame(clean, "experiment_id long, user_pseudo_id string, variant string, first_assigned_timestamp timestamp, switched boolean")
    experiments = spark.createDataFrame([(1, last), (2, last)], "experiment_id long, end_date date")
    sessions = spark.createDataFrame(sessions, "user_pseudo_id string, session_start_timestamp timestamp, session_date date, purchase_revenue_usd double")
    got = {r["experiment_id"]: r for r in ex.experiment_adjusted_readout(clean, experiments, sessions).collect()}
    x, y = np.array(list(spent.values())).T
    adjusted = y - np.cov(x, y)[0, 1] / x.var(ddof=1) * (x - x.mean())
    error = lambda v: math.sqrt(v[:3].var(ddof=1) / 3 + v[3:].var(ddof=1) / 3)
    difference = adjusted[3:].mean() - adjusted[:3].mean()
    expected = [3, 3, y[:3].mean(), y[3:].mean(), difference, error(adjusted), error(y), math.erfc(abs(difference / error(adjusted)) / math.sqrt(2))]
    assert list(got[1])[1:] == pytest.approx(expected)
    assert tuple(got[2])[1:] == (0, 0, *[None] * 6)


def test_holdout_metrics_match_single_sessions():
    fit = rg.fit_cells([("desktop", "Direct", 50, 10), ("mobile", "Direct", 40, 4), ("desktop", "Search paid", 30, 9)])
    # Mobile with paid search had no sessions in the fit, but its log-odds follow from the others; tablets stay open.
    odds = lambda p: math.log(p / (1 - p))
    p = {("desktop", "Direct"): 0.2, ("mobile", "Search paid"): 1 / (1 + math.exp(-(odds(0.1) + odds(0.3) - odds(0.2))))}
    cells = [("desktop", "Direct", 6, 2), ("mobile", "Search paid", 5, 1), ("tablet", "Direct", 3, 1)]
    sessions = [(p[d, g], i < k) for d, g, n, k in cells[:2] for i in range(n)]
    pairs = [(a > b) + 0.5 * (a == b) for (a, bought), (b, other) in product(sessions, sessions) if bought and not other]
    got = rg.holdout_metrics(fit, cells)
    assert (got["training_sessions"], got["holdout_sessions"], got["unscored_sessions"]) == (120, 14, 3)
    assert got["observed_rate"] == pytest.approx(3 / 11)
    assert got["predicted_rate"] == pytest.approx(sum(x for x, _ in sessions) / 11)
    assert got["auc"] == pytest.approx(sum(pairs) / len(pairs))
    assert got["log_loss"] == pytest.approx(-sum(math.log(x if bought else 1 - x) for x, bought in sessions) / 11)


def test_scores_in_the_limit():
    # No mobile session buys, so a mobile one of any group seen on desktops has probability 0.
    fit = rg.fit_cells([("desktop", "Direct", 50, 10), ("mobile", "Direct", 40, 0), ("desktop", "Search paid", 30, 9), ("desktop", "Search organic", 5, 5)])
    got = rg.holdout_metrics(fit, [("mobile", "Search paid", 4, 0), ("desktop", "Direct", 4, 1)])
    assert got["unscored_sessions"] == 0 and got["predicted_rate"] == pytest.approx(0.1) and got["log_loss"] is not None
    assert rg.holdout_metrics(fit, [("mobile", "Search paid", 4, 1)])["log_loss"] is None
    # A group that always buys on a device that never does: either may win.
    assert rg.holdout_metrics(fit, [("mobile", "Search organic", 4, 1)])["unscored_sessions"] == 4


def test_holdout_of_nothing():
    got = rg.holdout_metrics(rg.fit_cells([]), [])
    assert got["training_sessions"] == got["holdout_sessions"] == got["unscored_sessions"] == 0
    assert got["auc"] is got["log_loss"] is got["observed_rate"] is None
