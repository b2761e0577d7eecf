"""Experiment readouts by day and by funnel stage against brute-force counts."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from clickpath.operators.experiments import experiment_daily_cumulative, experiment_funnel_by_arm

D = dt.date
UNIT_SCHEMA = (
    "experiment_id string, variant string, session_date date, start_date date, in_funnel int, "
    "added_to_cart int, began_checkout int, purchased int, purchase_revenue_usd double"
)
EXPERIMENT_SCHEMA = "experiment_id string, start_date date, end_date date, primary_metric string"

# Units: (experiment, arm, session day, viewed in order, cart, checkout, purchase, revenue).
# e1 has a session dated before its window (counted on the first day) and a day with no
# sessions; e2 has no treatment sessions at all; e3 has no sessions.
UNITS = [
    ("e1", "control", D(2020, 12, 30), 1, 1, 1, 1, 20.0),
    ("e1", "control", D(2021, 1, 1), 1, 0, 0, 0, 0.0),
    ("e1", "control", D(2021, 1, 1), 0, 0, 0, 0, 0.0),
    ("e1", "treatment", D(2021, 1, 1), 1, 1, 0, 0, 0.0),
    ("e1", "treatment", D(2021, 1, 3), 1, 1, 1, 1, 35.5),
    ("e1", "treatment", D(2021, 1, 3), 1, 1, 1, 1, 12.25),
    ("e1", "control", D(2021, 1, 3), 1, 1, 0, 0, 0.0),
    ("e2", "control", D(2021, 1, 2), 1, 1, 1, 1, 9.0),
    ("e2", "control", D(2021, 1, 2), 0, 0, 0, 0, 0.0),
]
EXPERIMENTS = [
    ("e1", D(2021, 1, 1), D(2021, 1, 4), "view_to_purchase"),
    ("e2", D(2021, 1, 2), D(2021, 1, 2), "revenue_per_session"),
    ("e3", D(2021, 1, 5), D(2021, 1, 6), "view_to_cart"),
]


@pytest.fixture(scope="module")
def frames(spark):
    units = spark.createDataFrame(
        [(e, a, day, next(s for x, s, _, _ in EXPERIMENTS if x == e), *rest) for e, a, day, *rest in UNITS],
        UNIT_SCHEMA,
    )
    experiments = spark.createDataFrame(EXPERIMENTS, EXPERIMENT_SCHEMA)
    return units, experiments


def _pooled_p(k_t, n_t, k_c, n_c):
    if n_t == 0 or n_c == 0:
        return None
    pooled = (k_t + k_c) / (n_t + n_c)
    variance = pooled * (1 - pooled) * (1 / n_t + 1 / n_c)
    if variance <= 0:
        return None
    z = (k_t / n_t - k_c / n_c) / math.sqrt(variance)
    return math.erfc(abs(z) / math.sqrt(2))


def test_funnel_by_arm_counts_every_arm_and_stage(frames):
    units, experiments = frames
    got = {
        (r["experiment_id"], r["variant"], r["stage_order"]): (r["stage_name"], r["sessions"], r["conversion_from_product_view_pct"])
        for r in experiment_funnel_by_arm(units, experiments).collect()
    }
    assert len(got) == 3 * 2 * 4
    names = {1: "Product view", 2: "Add to cart", 3: "Begin checkout", 4: "Purchase"}
    for e, _, _, _ in EXPERIMENTS:
        for arm in ("control", "treatment"):
            rows = [u for u in UNITS if u[0] == e and u[1] == arm and u[3] == 1]
            counts = [len(rows)] + [sum(1 for u in rows if u[3 + k] == 1) for k in (1, 2, 3)]
            for stage in range(1, 5):
                name, sessions, pct = got[(e, arm, stage)]
                assert name == names[stage]
                assert sessions == counts[stage - 1]
                expected_pct = round(100.0 * counts[stage - 1] / counts[0], 2) if counts[0] else None
                assert pct == expected_pct


def test_daily_cumulative_matches_running_totals(frames):
    units, experiments = frames
    got = {
        (r["experiment_id"], r["day"], r["variant"]): r
        for r in experiment_daily_cumulative(units, experiments).collect()
    }
    expected_keys = set()
    for e, start, end, metric in EXPERIMENTS:
        day = start
        while day <= end:
            totals = {}
            for arm in ("control", "treatment"):
                rows = [u for u in UNITS if u[0] == e and u[1] == arm and max(u[2], start) <= day]
                views = [u for u in rows if u[3] == 1]
                if metric == "view_to_purchase":
                    totals[arm] = (len(views), sum(u[6] for u in views))
                elif metric == "view_to_cart":
                    totals[arm] = (len(views), sum(u[4] for u in views))
                else:
                    totals[arm] = (len(rows), sum(u[7] for u in rows))
            for arm in ("control", "treatment"):
                expected_keys.add((e, day, arm))
                row = got[(e, day, arm)]
                n, k = totals[arm]
                assert row["metric"] == metric
                assert row["units"] == n
                if n == 0:
                    assert row["metric_value"] is None
                else:
                    assert row["metric_value"] == pytest.approx(k / n)
                if metric != "revenue_per_session":
                    p = _pooled_p(totals["treatment"][1], totals["treatment"][0], totals["control"][1], totals["control"][0])
                    if p is None:
                        assert row["p_value"] is None
                    else:
                        assert row["p_value"] == pytest.approx(p, rel=1e-6, abs=1e-12)
            day += dt.timedelta(days=1)
    assert set(got) == expected_keys
    # e2 has no treatment sessions, so no test is possible.
    assert got[("e2", D(2021, 1, 2), "control")]["p_value"] is None


READOUT_EXPERIMENTS = "experiment_id string, experiment_name string, alpha double, primary_metric string, guardrail_metrics array<string>"


def _arm(experiment, arm, views, carts, purchases):
    """`views` viewing sessions of one arm, the first `carts` with a cart and the first
    `purchases` of those with a purchase of 10 USD."""
    return [
        (experiment, arm, D(2021, 1, 1), D(2021, 1, 1), 1, int(i < carts), int(i < purchases), int(i < purchases), 10.0 * (i < purchases))
        for i in range(views)
    ]


def test_guardrail_alerts_flag_only_harmful_significant_guardrails(spark):
    from clickpath.operators.experiments import experiment_guardrail_alerts, experiment_readout

    rows = (
        # g1: cart rate falls sharply under treatment (alert); purchase rate is the primary
        _arm("g1", "control", 200, 100, 10) + _arm("g1", "treatment", 200, 20, 10)
        # g2: cart rate rises sharply under treatment (significant, but not against treatment)
        + _arm("g2", "control", 200, 20, 5) + _arm("g2", "treatment", 200, 100, 5)
        # g3: the primary falls, the guardrail repeats the primary and is read once as primary
        + _arm("g3", "control", 200, 100, 100) + _arm("g3", "treatment", 200, 100, 10)
    )
    units = spark.createDataFrame(rows, UNIT_SCHEMA)
    experiments = spark.createDataFrame(
        [
            ("g1", "Checkout copy", 0.05, "view_to_purchase", ["view_to_cart"]),
            ("g2", "Cart button", 0.05, "view_to_purchase", ["view_to_cart", "view_to_cart"]),
            ("g3", "Price test", 0.05, "view_to_purchase", ["view_to_purchase"]),
        ],
        READOUT_EXPERIMENTS,
    )
    readout = experiment_readout(units, experiments)
    roles = sorted((r["experiment_id"], r["metric"], r["metric_role"]) for r in readout.collect())
    assert roles == [
        ("g1", "view_to_cart", "guardrail"),
        ("g1", "view_to_purchase", "primary"),
        ("g2", "view_to_cart", "guardrail"),
        ("g2", "view_to_purchase", "primary"),
        ("g3", "view_to_purchase", "primary"),
    ]
    alerts = experiment_guardrail_alerts(readout, experiments).collect()
    assert [(a["experiment_id"], a["experiment_name"], a["metric"]) for a in alerts] == [
        ("g1", "Checkout copy", "view_to_cart")
    ]
    alert = alerts[0]
    assert alert["control_value"] == 0.5 and alert["treatment_value"] == 0.1
    assert alert["relative_change_pct"] == -80.0
    assert alert["adjusted_p_value_bh"] <= alert["alpha"]
