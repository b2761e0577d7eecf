"""Weekly KPI rollup: Monday-starting weeks and users counted distinct per week."""

from __future__ import annotations

import datetime as dt

from clickpath.operators.kpis import kpi_summary, weekly_kpi_summary

D = dt.date
SCHEMA = (
    "session_date date, user_pseudo_id string, viewed_item int, purchased int, purchase_revenue_usd double, "
    "device_category string, traffic_source string, traffic_medium string"
)
# 2021-01-04 is a Monday and 2021-01-10 the Sunday of the same week.
SESSIONS = [
    (D(2021, 1, 4), "u1", 1, 0, 0.0, "mobile", "google", "organic"),
    (D(2021, 1, 10), "u1", 1, 1, 30.0, "mobile", "google", "organic"),
    (D(2021, 1, 10), "u2", 0, 0, 0.0, None, "(direct)", "(none)"),
    (D(2021, 1, 11), "u1", 1, 1, 10.0, "desktop", "google", "organic"),
    (D(2021, 1, 11), None, 0, 0, 0.0, "desktop", "google", "organic"),
]


def test_weeks_start_on_monday_and_count_users_once(spark):
    sessions = spark.createDataFrame(SESSIONS, SCHEMA)
    weekly = {(r["week_start"], r["dimension"], r["dimension_value"]): r for r in weekly_kpi_summary(sessions).collect()}
    first = weekly[(D(2021, 1, 4), "all", "all")]
    assert (first["sessions"], first["users"], first["view_sessions"], first["purchase_sessions"]) == (3, 2, 2, 1)
    assert first["purchase_revenue_usd"] == 30.0 and first["revenue_per_session"] == 10.0
    second = weekly[(D(2021, 1, 11), "all", "all")]
    assert (second["sessions"], second["users"]) == (2, 1)
    assert weekly[(D(2021, 1, 4), "device", "unknown")]["sessions"] == 1
    assert weekly[(D(2021, 1, 4), "source_medium", "google / organic")]["users"] == 1
    daily_users = sum(
        r["users"] for r in kpi_summary(sessions).collect() if r["dimension"] == "all" and r["session_date"] < D(2021, 1, 11)
    )
    assert daily_users == 3 and first["users"] == 2
    assert len(weekly) == 8  # week one: all, 2 devices, 2 labels; week two: one of each
