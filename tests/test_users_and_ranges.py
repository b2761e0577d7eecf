"""User-clustered tests, log-rank tests, conversion drivers and trailing quantiles against plain Python."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickpath.functions.stats import chi_square_tail
from clickpath.operators import quantiles
from clickpath.operators import segments as sg
from clickpath.operators import users as us

# Weeks to relapse of leukaemia patients (Freireich et al., 1963), and whether they relapsed.
TREATED = [(6, 1), (6, 1), (6, 1), (6, 0), (7, 1), (9, 0), (10, 1), (10, 0), (11, 0), (13, 1), (16, 1), (17, 0), (19, 0), (20, 0), (22, 1), (23, 1), (25, 0), (32, 0), (32, 0), (34, 0), (35, 0)]
PLACEBO = [(n, 1) for n in (1, 1, 2, 2, 3, 4, 4, 5, 5, 8, 8, 8, 8, 11, 11, 12, 12, 15, 17, 22, 23)]


def test_log_rank_textbook_example():
    users, buyers = np.zeros((2, 2, 36), int)
    for group, patients in enumerate((TREATED, PLACEBO)):
        for week, relapsed in patients:
            users[group, week] += 1
            buyers[group, week] += relapsed
    expected, chi_square, p_value = us.log_rank_test(users, buyers)
    assert expected == pytest.approx([19.25, 10.75], abs=0.005)
    assert chi_square == pytest.approx(16.79, abs=0.005)
    assert p_value == pytest.approx(math.erfc(math.sqrt(chi_square / 2)))
    assert us.log_rank_test(users[:1], buyers[:1])[1:] == (None, None)
    assert us.log_rank_test(users, buyers * 0)[1:] == (None, None)


def test_chi_square_tail():
    # Five-percent points of the printed table
    for freedom, x in enumerate((3.841, 5.991, 7.815, 9.488, 11.070), start=1):
        assert chi_square_tail(x, freedom) == pytest.approx(0.05, abs=5e-5)


def test_first_purchase_segments(spark):
    day = lambda n: date(2021, 1, n)
    rows = [
        ("a", 1, day(1), "desktop", "seekr", "organic", 0), ("a", 2, day(4), "mobile", "seekr", "cpc", 1), ("a", 3, day(6), "mobile", "seekr", "cpc", 1),
        ("b", 1, day(30), "mobile", "(data deleted)", "(data deleted)", 0), ("c", 1, day(2), "smart tv", "(direct)", "(none)", 1), (None, 9, day(2), "mobile", "x", "y", 1),
    ]
    sessions = spark.createDataFrame(rows, "user_pseudo_id string, ga_session_id long, session_date date, device_category string, traffic_source string, traffic_medium string, purchased long")
    sessions = sessions.withColumn("session_start_timestamp", F.col("session_date").cast("timestamp"))
    found = {(r["segment_type"], r["segment_value"]): (r["users"], r["buyers"], r["expected_buyers"]) for r in us.first_purchase_segment_tests(spark, sessions).collect()}
    assert found == {("device", "desktop"): (1, 1, 1.0), ("device", "mobile"): (1, 0, 0.0), ("traffic_group", "Direct"): (1, 1, 0.5), ("traffic_group", "Search organic"): (1, 1, 1.5)}
    assert us.first_purchase_segment_tests(spark, sessions.limit(0)).collect() == []


def test_conversion_drivers_add_up(spark):
    groups = [(11, "mobile", 60, 6), (11, "desktop", 40, 8), (12, "mobile", 50, 5), (12, "desktop", 100, 30), (12, None, 10, 0), (1, "mobile", 20, 1)]
    rows = [(date(2021 if month == 1 else 2020, month, 1 + n % 28), device, "a", "b", int(n < bought)) for month, device, size, bought in groups for n in range(size)]
    funnel = spark.createDataFrame(rows, "session_date date, device_category string, traffic_source string, traffic_medium string, purchased long")
    found = {(r["month"].month, r["device_category"]): r for r in sg.conversion_change_drivers(funnel).collect()}
    assert found.keys() == {(12, "mobile"), (12, "desktop"), (12, "unknown"), (1, "mobile"), (1, "desktop"), (1, "unknown")}
    for month, change in ((12, 35 / 160 - 14 / 100), (1, 1 / 20 - 35 / 160)):
        assert sum(r["mix_effect_pp"] + r["rate_effect_pp"] for (m, _), r in found.items() if m == month) == pytest.approx(100 * change)
    # Desktop in December: its share rises from 40% to 62.5%, its conversion from 20% to 30%
    desktop = found[12, "desktop"]
    assert desktop["mix_effect_pp"] == pytest.approx(100 * 0.225 * (0.25 - (0.14 + 0.21875) / 2))
    assert desktop["rate_effect_pp"] == pytest.approx(100 * 0.1 * 0.5125)
    assert (found[1, "desktop"]["sessions"], found[1, "desktop"]["rate_effect_pp"]) == (0, 0.0)


def test_trailing_quantiles(spark):
    draw = np.random.default_rng(4)
    start = date(2020, 11, 1)
    rows = []
    for n in range(12_000):
        day = start + timedelta(days=int(draw.integers(0, 30 if n % 4 else 92)))
        rows.append((day, [None, "mobile", "desktop"][n % 50 and 1 + n % 2], float(draw.integers(0, 3000)), int(n % 60 == 0), float(draw.integers(1, 90))))
    sessions = spark.createDataFrame(rows, "session_date date, device_category string, session_duration_seconds double, purchased long, purchase_revenue_usd double")
    found = quantiles.trailing_quantiles(quantiles.daily_summaries(sessions)).collect()

    values = defaultdict(list)
    for day, device, seconds, purchased, revenue in rows:
        for days in (7, 28):
            for last in (day + timedelta(days=k) for k in range(days)):
                if last <= date(2021, 1, 31) and last - timedelta(days=days - 1) >= start:
                    for name in (device or "unknown", "all"):
                        values["session_duration_seconds", days, last, name].append(seconds)
                        if purchased:
                            values["purchase_revenue_usd", days, last, name].append(revenue)
    assert {tuple(r)[:4]: r["sessions"] for r in found} == {key: len(x) for key, x in values.items()}
    sizes = Counter()
    for r in found:
        ordered = np.sort(values[tuple(r)[:4]])
        n = len(ordered)
        for value, rank in ((r["median"], (n + 1) // 2), (r["p90"], (9 * n + 9) // 10)):
            low, high = np.searchsorted(ordered, value, "left") + 1, np.searchsorted(ordered, value, "right")
            assert low <= high and max(low - rank, rank - high, 0) <= (0.01 * n if n >= 100 else 0)
        sizes[n > 2000] += 1
    assert len(sizes) == 2
