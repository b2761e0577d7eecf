"""Event profile, segment statistics and consistency checks, worked out by hand on made-up rows."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from clickpath import config
from clickpath.operators import events as ev
from clickpath.operators import funnel as fu
from clickpath.operators import kpis
from clickpath.operators import segments as sg

DEVICE, SOURCE = config.DEVICE_SEGMENT, config.SOURCE_SEGMENT


def test_event_profile(spark):
    rows = [
        ("view", "a", "20201203"), ("view", "a", "20201201"), ("view", None, "20201202"), ("view", "b", ""),
        ("cart", None, "2020-12-0"), ("cart", None, "2020-12-0"),
        ("buy", "a", "20201205"), ("buy", "a", "20201205"),
    ]
    found = ev.event_profile(spark.createDataFrame(rows, "event_name string, user_pseudo_id string, event_date string"))
    assert [tuple(r) for r in found.collect()] == [
        ("view", 4, 2, date(2020, 12, 1), date(2020, 12, 3)),
        ("buy", 2, 1, date(2020, 12, 5), date(2020, 12, 5)),
        ("cart", 2, 0, None, None),
    ]


def test_sketched_users_lie_within_the_stated_error(spark):
    users = spark.range(200_000).select(
        F.lit("view").alias("event_name"), F.col("id").cast("string").alias("user_pseudo_id"), F.lit("20201201").alias("event_date"),
        F.lit(date(2020, 12, 1)).alias("session_date"), F.when(F.col("id") < 9000, "mobile").otherwise("desktop").alias("device_category"),
    )
    few = users.limit(5).withColumn("event_name", F.lit("buy"))
    profile = {r["event_name"]: r for r in ev.approx_event_profile(users.unionByName(users).unionByName(few)).collect()}
    assert (profile["view"]["event_count"], profile["buy"]["unique_users"]) == (400_000, 5)
    assert profile["view"]["unique_users"] == pytest.approx(200_000, rel=0.03)  # 0.8% is one standard error
    daily = {r["device_category"]: r for r in kpis.approx_daily_active_users(users.unionByName(users)).collect()}
    assert (daily["mobile"]["active_users"], daily["mobile"]["sessions"]) == (9000, 18_000)
    assert daily["all"]["active_users"] == pytest.approx(200_000, rel=0.03)


def segment_rows(spark):
    counts = "segment_type string, segment_value string, product_view_sessions long, cart_sessions long, checkout_sessions long, purchase_sessions long, revenue_sum double"
    rows = [(DEVICE, "mobile", 100, 40, 30, 20, 50.0), (DEVICE, "desktop", 50, 10, 0, 5, 0.0), (DEVICE, "tablet", 49, 40, 30, 20, 50.0), (SOURCE, "a / b", 100, 40, 30, 20, 1.0)]
    return spark.createDataFrame(rows, counts)


def test_segment_statistics(spark):
    funnel = spark.range(200).select((F.col("id") < 40).cast("long").alias("purchased"))  # 20% of all sessions buy
    statistics = sg.segment_statistics(segment_rows(spark), funnel, min_sessions=50)
    found = {r["segment_value"]: r for r in statistics.collect()}
    assert found.keys() == {"mobile", "desktop", "a / b"}  # fifty sessions are enough, 49 are not
    columns = ["view_to_purchase_ci_lower_pct", "view_to_purchase_ci_upper_pct", "difference_vs_overall_percentage_points", "relative_lift_vs_overall_pct", "revenue_per_product_view_session_usd"]
    # Wilson's 95% intervals of 20 in 100 and 5 in 50
    assert [found["mobile"][name] for name in columns] == [13.34, 28.88, 0.0, 0.0, 0.5]
    assert [found["desktop"][name] for name in columns] == [4.35, 21.36, -10.0, -50.0, 0.0]
    assert found["desktop"]["checkout_to_purchase_conversion_pct"] is None
    ranked = [tuple(r)[:4] for r in sg.device_leaderboard(statistics).collect()]
    assert ranked == [("mobile", 100, 20, 20.0), ("desktop", 50, 5, 10.0)]
    nobody = sg.segment_statistics(segment_rows(spark), funnel.select(F.lit(0).cast("long").alias("purchased")), min_sessions=50)
    assert {r["relative_lift_vs_overall_pct"] for r in nobody.collect()} == {None}


def test_equal_devices_are_ranked_by_name(spark):
    rows = [(DEVICE, name, 100, 40, 30, 20, 0.0) for name in ("tablet", "desktop", "mobile")]
    statistics = sg.segment_statistics(spark.createDataFrame(rows, segment_rows(spark).schema), spark.createDataFrame([(1,)], "purchased long"), min_sessions=1)
    assert [r["segment_value"] for r in sg.device_leaderboard(statistics).collect()] == ["desktop", "mobile", "tablet"]


def test_session_totals_and_checks(spark):
    schema = "session_id string, user_pseudo_id string, viewed_item long, added_to_cart long, began_checkout long, purchased long, purchase_revenue_usd double, session_duration_seconds long"
    rows = [("a-1", "a", 1, 1, 1, 1, 9.5, 10), ("a-2", "a", 1, 1, 0, 0, 0.0, 0), ("b-1", "b", 1, 0, 0, 0, None, -1), ("b-1", "b", 0, 0, 0, 0, -2.0, 5), (None, None, 0, 0, 1, 0, 0.0, 5)]
    sessions = spark.createDataFrame(rows, schema)
    assert [r["value"] for r in kpis.session_totals(sessions).collect()] == [5, 3, 2, 3, 2, 2, 1, 7.5]
    assert {r["metric"]: r["value"] for r in kpis.session_checks(sessions).collect()} == {"duplicate_session_ids": 1, "missing_user": 1, "missing_session_id": 1, "negative_durations": 1}
    assert [r["value"] for r in kpis.session_totals(sessions.limit(0)).collect()] == [0] * 8


def test_funnel_checks(spark):
    at = lambda second: None if second is None else datetime(2020, 12, 1, 10, 0, second)
    times = [("ok", 1, 1, 2, 3), ("ok", 1, None, None, None), ("early cart", 2, 1, None, None), ("no cart", 1, None, 2, None), ("late cart", 1, 3, 2, None), ("no checkout", 1, 2, None, 3), ("late checkout", 1, 2, 4, 3)]
    funnel = spark.createDataFrame([(name, *map(at, x)) for name, *x in times], "session_id string, " + ", ".join(f"{name} timestamp" for name in config.STAGE_TIME_COLUMNS))
    found = {r["metric"]: r["value"] for r in kpis.funnel_checks(funnel).collect()}
    assert found == {"duplicate_session_ids": 1, "cart_before_view": 1, "checkout_without_prior_cart": 2, "purchase_without_prior_checkout": 2}


def test_quarantine_takes_rows_without_a_day(spark):
    params = "array<struct<key string, value struct<string_value string, int_value long, float_value double, double_value double>>>"
    rows = [(None, 1, "view", "a"), ("20201201", 2, "view", "a")]
    events = spark.createDataFrame(rows, "event_date string, event_timestamp long, event_name string, user_pseudo_id string")
    events = events.withColumn("event_params", F.expr(f"cast(array(struct('ga_session_id', struct(null, 5, null, null))) as {params})"))
    assert [(r["event_timestamp"], r["reason"]) for r in ev.event_quarantine(events).collect()] == [(1, "malformed_date")]


def test_no_funnels_give_no_rows(spark):
    events = spark.createDataFrame([("a", 1, "view_item", 5)], "user_pseudo_id string, ga_session_id long, event_name string, event_timestamp long")
    steps = spark.createDataFrame([], "funnel_id long, funnel_name string, step_order long, step_label string, event_name string")
    assert fu.funnel_steps_summary(events, steps).collect() == []
