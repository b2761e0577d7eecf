"""Early stopping, effects by segment and the calibration of the experiment tests."""

from __future__ import annotations

import hashlib
import math
from collections import defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickpath.functions.sequential import MAX_BOUNDARY, alpha_spent, stopping_boundaries
from clickpath.functions.stats import chi_square_p, chi_square_tail
from clickpath.operators import experiment_checks as checks

STAGES = "user_pseudo_id string, in_funnel long, added_to_cart long, began_checkout long, purchased long, purchase_revenue_usd double"


def boundaries(information, alpha=0.05):
    return stopping_boundaries(information, [alpha_spent(t, alpha) for t in information])


def test_boundaries_of_five_even_looks():
    # Published values of this spending function at 5% on both sides.
    assert boundaries([0.2, 0.4, 0.6, 0.8, 1.0]) == pytest.approx([4.8769, 3.3570, 2.6803, 2.2898, 2.0310], abs=1e-4)


def test_a_look_without_new_information_changes_nothing():
    once, twice = boundaries([0.0, 0.3, 0.7, 1.0]), boundaries([0.0, 0.3, 0.3, 0.7, 0.7, 1.0, 1.0])
    assert once[0] == MAX_BOUNDARY
    assert [twice[i] for i in (0, 1, 3, 5)] == pytest.approx(once)
    assert [twice[i] for i in (2, 4, 6)] == [MAX_BOUNDARY] * 3


def test_false_alarms_over_all_looks_stay_at_alpha():
    information = np.array([0.1, 0.35, 0.36, 0.8, 0.801, 1.0])
    limits = np.array(boundaries(information.tolist(), 0.1))
    steps = np.random.default_rng(5).normal(size=(400_000, 6)) * np.sqrt(np.diff(information, prepend=0))
    crossed = np.abs(steps.cumsum(axis=1) / np.sqrt(information)) >= limits
    by_look = np.maximum.accumulate(crossed, axis=1).mean(axis=0)
    assert by_look == pytest.approx([alpha_spent(t, 0.1) for t in information], abs=0.002)


def test_chi_square_p(spark):
    cases = [(x, n) for x in (0.0, 0.3, 2.0, 7.5, 40.0) for n in range(1, 9)]
    got = spark.createDataFrame(cases, "x double, n long").select(chi_square_p(F.col("x"), F.col("n"))).collect()
    assert [row[0] for row in got] == pytest.approx([chi_square_tail(x, n) for x, n in cases], rel=1e-9, abs=1e-15)
    assert chi_square_tail(5.991464547, 2) == pytest.approx(0.05)


def test_monitoring_stops_once_the_boundary_is_reached(spark):
    start = date(2020, 12, 1)
    experiments = [(1, start, start + timedelta(15), "view_to_cart", 0.05), (2, start, start + timedelta(6), "view_to_cart", 0.05)]
    experiments = spark.createDataFrame(experiments, "experiment_id long, start_date date, end_date date, primary_metric string, alpha double")
    # Treatment is far better in the first week; afterwards both arms are alike.
    units = []
    for day, n, better in ((-3, 20, 10), (5, 80, 50), (9, 100, 0), (15, 100, 0)):
        for arm, cart in (("control", n // 4), ("treatment", n // 4 + better)):
            units += [(1, arm, start + timedelta(day), start, 0.0, 1, int(i < cart), 0, 0) for i in range(n)]
    units = spark.createDataFrame(units, "experiment_id long, variant string, session_date date, start_date date, purchase_revenue_usd double, in_funnel long, added_to_cart long, began_checkout long, purchased long")
    got = checks.experiment_sequential_monitoring(units, experiments).orderBy("experiment_id", "day").collect()
    first, other = got[:3], got[3:]
    assert [row["day"] for row in first] == [start + timedelta(n) for n in (6, 13, 15)]
    assert [row["information"] for row in first] == pytest.approx([1 / 3, 2 / 3, 1])
    p = (25 + 85) / 200
    assert first[0]["z_statistic"] == pytest.approx((0.85 - 0.25) / math.sqrt(p * (1 - p) * 2 / 100))
    assert [row["boundary"] for row in first] == pytest.approx(boundaries([1 / 3, 2 / 3, 1]))
    assert all(row["stop"] for row in first)
    assert [tuple(row)[3:] for row in other] == [(None, None, None, None, False)]


def test_segment_effects_and_their_difference(spark):
    context = lambda device, source: (device, source, "(none)")
    rng = np.random.default_rng(2)
    units = []
    for device, effect, n in (("desktop", 0.3, 300), ("mobile", 0.0, 400), (None, 0.0, 5)):
        for arm in ("control", "treatment"):
            p = 0.2 + effect * (arm == "treatment")
            units += [(1, arm, 1, int(rng.random() < p), 0, 0, 1.0, context(device, "(direct)")) for _ in range(n)]
    units.append((1, "control", 0, 0, 0, 0, 0.0, context("tv", "(direct)")))  # no product view: not in the metric
    units += [(2, arm, 0, 0, 0, 0, usd, context("desktop", source)) for arm, usd, source in (("control", 1.0, "a"), ("control", 4.0, "a"), ("treatment", 2.5, "a"))]
    units = spark.createDataFrame(
        units,
        "experiment_id long, variant string, in_funnel long, added_to_cart long, began_checkout long, purchased long, purchase_revenue_usd double, first_event struct<device_category: string, traffic_source: string, traffic_medium: string>",
    )
    experiments = spark.createDataFrame([(1, "view_to_cart"), (2, "revenue_per_session")], "experiment_id long, primary_metric string")
    rows = {tuple(row[:3]): row for row in checks.experiment_segment_effects(units, experiments).collect()}
    assert set(rows) == {(1, "device", "desktop"), (1, "device", "mobile"), (1, "device", "unknown"), (1, "traffic_group", "Direct"), (2, "device", "desktop"), (2, "traffic_group", "Other identified")}

    carts = defaultdict(list)
    for row in units.where("experiment_id = 1 and in_funnel = 1").collect():
        carts[row["first_event"]["device_category"], row["variant"]].append(row["added_to_cart"])
    effects = []
    for device in ("desktop", "mobile"):
        c, t = (np.array(carts[device, arm]) for arm in ("control", "treatment"))
        error = math.sqrt(c.var() / len(c) + t.var() / len(t))
        row = rows[1, "device", device]
        assert (row["control_units"], row["treatment_units"]) == (len(c), len(t))
        assert (row["difference"], row["standard_error"]) == pytest.approx((t.mean() - c.mean(), error))
        effects.append((t.mean() - c.mean(), error))
    (d1, e1), (d2, e2) = effects  # for two segments, Q is the square of the z between them
    p_value = math.erfc(abs(d1 - d2) / math.sqrt(2 * (e1**2 + e2**2)))
    assert [row["heterogeneity_p_value"] for key, row in rows.items() if key[:2] == (1, "device")] == pytest.approx([p_value] * 3)
    assert rows[1, "traffic_group", "Direct"]["heterogeneity_p_value"] is None
    revenue = rows[2, "device", "desktop"]
    assert tuple(revenue[4:]) == (2, 1, 2.5, 2.5, 0.0, None, None)


def test_calibration_matches_single_splits(spark):
    rng = np.random.default_rng(8)
    sessions = [(None, 1, 1, 1, 1, 9.0)]
    for user in range(60):
        likes = rng.random()
        for _ in range(rng.integers(1, 6)):
            viewed, cart, checkout, bought = np.cumprod(rng.random(4) < (0.9, likes, 0.8, 0.6)).tolist()
            sessions.append((f"u{user}é", viewed, cart, checkout, bought, bought * float(rng.integers(5, 50))))
    got = {(r["metric"], r["method"]): r for r in checks.experiment_aa_calibration(spark.createDataFrame(sessions, STAGES).repartition(3)).collect()}

    metrics = {"view_to_cart": (1, 2), "view_to_purchase": (1, 4), "checkout_to_purchase": (3, 4), "revenue_per_session": (None, 5)}
    for metric, (denominator, numerator) in metrics.items():
        z = {"session": [], "user": []}
        for bit in range(512):
            arms = []
            for arm in (0, 1):
                users = defaultdict(list)
                for row in sessions[1:]:
                    treated = int.from_bytes(hashlib.sha512(row[0].encode()).digest()) >> (511 - bit) & 1
                    if treated == arm and (denominator is None or row[denominator]):
                        users[row[0]].append(row[numerator])
                values = np.array([v for x in users.values() for v in x], float)
                x, y = np.array([(len(v), sum(v)) for v in users.values()], float).T
                spread = len(x) / (len(x) - 1) * ((y - values.mean() * x) ** 2).sum() / x.sum() ** 2
                arms.append((values, spread))
            (c, c_spread), (t, t_spread) = arms
            p = np.concatenate([c, t]).mean()
            by_session = c.var(ddof=1) / len(c) + t.var(ddof=1) / len(t) if denominator is None else p * (1 - p) * (1 / len(c) + 1 / len(t))
            z["session"].append((t.mean() - c.mean()) / math.sqrt(by_session))
            z["user"].append((t.mean() - c.mean()) / math.sqrt(c_spread + t_spread))
        for method, values in z.items():
            alarms = sum(math.erfc(abs(v) / math.sqrt(2)) <= 0.05 for v in values)
            assert tuple(got[metric, method])[2:] == (512, alarms, pytest.approx(100 * alarms / 512), pytest.approx(np.std(values, ddof=1)))


def test_calibration_without_sessions(spark):
    rows = checks.experiment_aa_calibration(spark.createDataFrame([], STAGES)).collect()
    assert len(rows) == 8 and {tuple(row)[2:] for row in rows} == {(0, 0, None, None)}
