"""Results worked out by hand on a few made-up rows."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from clickpath.operators import experiments as ex
from clickpath.operators import funnel as fu
from clickpath.operators import kpis
from clickpath.operators import segments as sg

EXPERIMENTS = "experiment_id long, start_date date, end_date date, control_variant string, primary_metric string, alpha double"
CLEAN = "experiment_id long, user_pseudo_id string, variant string, first_assigned_timestamp timestamp, switched boolean"


@pytest.fixture()
def experiments(spark):
    return spark.createDataFrame([(1, date(2020, 12, 1), date(2020, 12, 10), "control", "view_to_cart", 0.05)], EXPERIMENTS)


def test_sample_ratio(spark, experiments):
    noon = datetime(2020, 12, 2, 12)
    users = [(1, f"c{n}", "control", noon, False) for n in range(40)] + [(1, f"t{n}", "treatment", noon, False) for n in range(60)]
    row = ex.experiment_sample_ratio_check(spark.createDataFrame([*users, (1, "s", "control", noon, True)], CLEAN), experiments).first()
    assert (row["control_users"], row["treatment_users"], row["switched_users"]) == (40, 60, 1)
    assert row["chi_square"] == pytest.approx(4.0)  # (10^2 + 10^2) / 50
    assert row["p_value"] == pytest.approx(0.0455, abs=1e-4)


def test_units_lie_between_assignment_and_end(spark, experiments):
    noon = datetime(2020, 12, 2, 12)
    clean = spark.createDataFrame([(1, "a", "control", noon, False), (1, "b", "treatment", noon, True)], CLEAN)
    sessions = [
        ("a", "before", datetime(2020, 12, 2, 11), date(2020, 12, 2)),
        ("a", "at once", noon, date(2020, 12, 2)),
        ("a", "last day", datetime(2020, 12, 10, 20), date(2020, 12, 10)),
        ("a", "after", datetime(2020, 12, 11, 9), date(2020, 12, 11)),
        ("b", "switched", datetime(2020, 12, 3), date(2020, 12, 3)),
        ("c", "not enrolled", datetime(2020, 12, 3), date(2020, 12, 3)),
    ]
    stages = spark.createDataFrame(sessions, "user_pseudo_id string, name string, session_start_timestamp timestamp, session_date date")
    assert {r["name"] for r in ex.experiment_units(clean, experiments, stages).collect()} == {"at once", "last day"}


def test_channel_leaderboard_ranks_without_deleted_labels(spark):
    device, source = "Device category", "First-user source / medium"
    rows = [(device, "mobile", 9.0), (source, "b / x", 2.0), (source, "a / x", 2.0), (source, "c / x", 3.0), (source, "(data deleted) / (data deleted)", 8.0)]
    frame = spark.createDataFrame(rows, "segment_type string, segment_value string, view_to_purchase_conversion_pct double")
    for name in sg.LEADERBOARD_COLUMNS:
        if name not in frame.columns:
            frame = frame.selectExpr("*", f"0 as {name}")
    assert [r["segment_value"] for r in sg.channel_leaderboard(frame).collect()] == ["c / x", "a / x", "b / x"]


def test_segment_checks_count_each_fault(spark):
    columns = ["segment_type", "segment_value", "product_view_sessions", "cart_sessions", "checkout_sessions", "purchase_sessions"]
    rates = ["view_to_cart_conversion_pct", "cart_to_checkout_conversion_pct", "checkout_to_purchase_conversion_pct", "view_to_purchase_conversion_pct", "view_to_cart_dropoff_pct"]
    good, rising, high = ("d", "a", 9, 5, 3, 1, *[50.0] * 5), ("d", "b", 9, 5, 6, 1, *[50.0] * 5), ("d", "c", 9, 5, 3, 1, *[50.0] * 4, 101.0)
    found = kpis.segment_checks(spark.createDataFrame([good, good, rising, high], columns + rates)).collect()
    assert [r[1] for r in found] == [1, 1, 1]


def test_time_quantiles(spark):
    at = lambda second: datetime(2020, 12, 1, 10, 0, second)
    rows = [(at(0), at(n), None, None) for n in (1, 2, 3, 4, 50)] + [(at(0), None, None, None)]
    funnel = spark.createDataFrame(rows, "view_item_timestamp timestamp, add_to_cart_timestamp timestamp, begin_checkout_timestamp timestamp, purchase_timestamp timestamp")
    got = {r["transition"]: tuple(r)[1:] for r in fu.stage_time_quantiles(funnel).collect()}
    assert got == {"view_to_cart": (5, 3.0, 50.0), "cart_to_checkout": (0, None, None), "checkout_to_purchase": (0, None, None)}
