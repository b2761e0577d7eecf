"""Hand-written sessions covering the session and ordered-funnel rules."""

from __future__ import annotations

import datetime

import pytest
from clickpath.operators import funnel as fu
from clickpath.operators import kpis
from clickpath.operators import segments as sg
from clickpath.plans import core
from tests.export_rows import event, write_export

V, C, K, P = "view_item", "add_to_cart", "begin_checkout", "purchase"


def edge_rows():
    return [
        # full path
        event(0, "page_view"), event(10, V), event(20, C), event(30, K),
        event(35, "add_shipping_info"), event(38, "add_payment_info"), event(40, P, revenue=50.0),
        # cart only before the view
        event(100, C, session=2), event(110, V, session=2),
        # cart before and after the view
        event(0, C, user="u2"), event(10, V, user="u2"), event(20, C, user="u2"),
        # equal timestamps, listed in reverse stage order
        event(5, P, user="u3", revenue=10.0), event(5, K, user="u3"), event(5, C, user="u3"), event(5, V, user="u3"),
        # skipped cart
        event(0, V, user="u4"), event(10, K, user="u4"), event(20, P, user="u4", revenue=30.0),
        # no view
        event(0, P, user="u5", revenue=20.0),
        # early and late purchase
        event(0, P, user="u6", revenue=5.0), event(10, V, user="u6"), event(20, C, user="u6"),
        event(30, K, user="u6"), event(40, P, user="u6", revenue=7.0),
        # purchase with a null revenue
        event(0, V, user="u7"), event(1, C, user="u7"), event(2, K, user="u7"), event(3, P, user="u7"),
        # crosses midnight
        event(86390, V, user="u8"), event(86410, C, user="u8", day="20201102"),
        # revenue on a non-purchase event
        event(0, V, user="u9"), event(1, C, user="u9"), event(2, K, user="u9", revenue=99.0),
        # first event without device or traffic
        event(0, "page_view", user="u10", device=None, os_name=None),
        event(1, V, user="u10", source="seekr", medium="organic"),
        # no user
        event(0, V, user=None),
        # no session id
        event(0, V, user="u11", session=None),
        # before the period
        event(-10, V, user="u12", day="20201031"),
    ]


@pytest.fixture(scope="module")
def edge_dir(spark, tmp_path_factory):
    return write_export(spark, edge_rows(), str(tmp_path_factory.mktemp("edge")), partitions=3)


@pytest.fixture(scope="module")
def tables(spark, edge_dir):
    sessions, funnel = core.sessions_and_funnel(spark, edge_dir, with_revenue=True)
    return sessions.collect(), funnel.collect(), sessions, funnel


def by_user(rows):
    return {(r["user_pseudo_id"], r.asDict().get("ga_session_id")): r for r in rows}


def test_session_rows(tables):
    sessions, _, _, _ = tables
    assert len(sessions) == 12
    s = by_user(sessions)
    assert s[("u1", 1)]["session_duration_seconds"] == 40.0
    assert s[("u1", 1)]["purchase_revenue_usd"] == 50.0
    assert s[("u1", 1)]["event_count"] == 7 and s[("u1", 1)]["page_views"] == 1
    assert s[("u1", 1)]["added_shipping_info"] == 1 and s[("u1", 1)]["added_payment_info"] == 1
    assert s[("u6", 1)]["purchase_revenue_usd"] == 12.0
    assert s[("u7", 1)]["purchase_revenue_usd"] == 0.0
    assert s[("u9", 1)]["purchase_revenue_usd"] == 0.0
    assert s[("u8", 1)]["session_date"] == datetime.date(2020, 11, 1)
    assert s[("u8", 1)]["session_duration_seconds"] == 20.0
    assert s[("u10", 1)]["device_category"] is None
    assert s[("u10", 1)]["traffic_source"] == "(direct)"
    assert s[(None, 1)]["session_id"] is None
    assert ("u11", None) not in s and ("u12", 1) not in s
    assert sum(r["purchase_revenue_usd"] for r in sessions) == pytest.approx(122.0)


def test_funnel_times(tables):
    _, funnel, _, _ = tables
    assert len(funnel) == 10
    base = datetime.datetime(2020, 11, 1)

    def times(row):
        return tuple(
            None if row[c] is None else (row[c] - base).total_seconds()
            for c in ("view_item_timestamp", "add_to_cart_timestamp", "begin_checkout_timestamp", "purchase_timestamp")
        )

    f = {r["session_id"]: r for r in funnel}
    assert times(f["u1-1"]) == (10, 20, 30, 40)
    assert times(f["u1-2"]) == (110, None, None, None)
    assert times(f["u2-1"]) == (10, 20, None, None)
    assert times(f["u3-1"]) == (5, 5, 5, 5)
    assert times(f["u4-1"]) == (0, None, None, None)
    assert times(f["u6-1"]) == (10, 20, 30, 40)
    assert times(f["u7-1"]) == (0, 1, 2, 3)
    assert times(f["u8-1"]) == (86390, 86410, None, None)
    assert times(f["u9-1"]) == (0, 1, 2, None)
    assert times(f["u10-1"]) == (1, None, None, None)
    assert "u5-1" not in f


def test_funnel_summary_and_segments(tables):
    _, _, _, funnel = tables
    summary = {r["stage_order"]: r for r in fu.funnel_summary(funnel).collect()}
    assert [summary[i]["sessions"] for i in range(1, 5)] == [10, 7, 5, 4]
    assert summary[1]["conversion_from_previous_stage_pct"] == 100.0
    assert summary[4]["dropoff_to_next_stage"] is None and summary[4]["dropoff_to_next_stage_pct"] is None
    assert summary[2]["conversion_from_previous_stage_pct"] == 70.0
    counts = sg.segment_counts(funnel)
    rows = sg.segment_summary(counts, min_sessions=1).collect()
    for segment_type in ("Device category", "First-user source / medium"):
        revenue = sum(r["purchase_revenue_usd"] for r in rows if r["segment_type"] == segment_type)
        assert revenue == pytest.approx(72.0)
    devices = {r["segment_value"] for r in rows if r["segment_type"] == "Device category"}
    assert "unknown" in devices


def test_minimum_segment_size_is_inclusive(spark, tmp_path):
    rows = [event(0, V, user=f"a{i}", device="mobile") for i in range(500)]
    rows += [event(0, V, user=f"b{i}", device="tablet") for i in range(499)]
    folder = write_export(spark, rows, str(tmp_path / "seg"))
    funnel = core.funnel_table(spark, folder, with_revenue=True)
    values = {r["segment_value"] for r in sg.segment_summary(sg.segment_counts(funnel)).collect()}
    assert "mobile" in values and "tablet" not in values
    coverage = {r["segment_type"]: r for r in sg.segment_coverage(sg.segment_counts(funnel), funnel).collect()}
    device = coverage["Device category"]
    assert device["reported_sessions"] + device["suppressed_sessions"] == device["funnel_sessions"] == 999
    assert device["suppressed_segments"] == 1


def test_repeated_key_takes_first_entry(spark, tmp_path):
    params = [
        ("ga_session_id", (None, 7, None, None)),
        ("ga_session_id", (None, 8, None, None)),
    ]
    string_only = [("ga_session_id", ("9", None, None, None))]
    rows = [event(0, V, params=params), event(1, V, user="u2", params=string_only)]
    folder = write_export(spark, rows, str(tmp_path / "keys"))
    sessions = core.sessions_table(spark, folder).collect()
    assert [(r["user_pseudo_id"], r["ga_session_id"]) for r in sessions] == [("u1", 7)]


def test_tied_first_events_pick_smallest_context(spark, tmp_path):
    rows = [
        event(0, "page_view", device="mobile", source="b"),
        event(0, "page_view", device="desktop", source="z"),
        event(0, "page_view", device="desktop", source="a", medium="x"),
    ]
    folder = write_export(spark, rows, str(tmp_path / "ties"))
    (row,) = core.sessions_table(spark, folder).collect()
    assert row["device_category"] == "desktop" and row["traffic_source"] == "a" and row["traffic_medium"] == "x"


def test_results_ignore_row_order_and_repeats(spark, tmp_path):
    rows = edge_rows()
    shuffled = list(reversed(rows)) + rows[:10]  # repeated rows change counts but not stage times
    first = write_export(spark, rows, str(tmp_path / "a"), partitions=1)
    second = write_export(spark, shuffled, str(tmp_path / "b"), partitions=5)
    a = sorted(fu.stage_match_times(fu.match_stages(core.period_flat_events(spark, first))).collect())
    b = sorted(fu.stage_match_times(fu.match_stages(core.period_flat_events(spark, second))).collect())
    assert a == b


def test_presence_is_never_below_order(tables):
    _, _, sessions, funnel = tables
    for row in kpis.presence_vs_order(sessions, funnel).collect():
        assert row["gap"] >= 0


def test_empty_input(spark, tmp_path):
    folder = write_export(spark, [event(0, V, day="20200101")], str(tmp_path / "empty"))
    summary = {r["stage_order"]: r for r in fu.funnel_summary(core.funnel_table(spark, folder)).collect()}
    assert summary[1]["sessions"] == 0
    assert summary[1]["conversion_from_previous_stage_pct"] == 100.0
    assert summary[2]["conversion_from_previous_stage_pct"] is None


def test_context_comes_from_the_earliest_event_of_all_days(spark, tmp_path):
    untimed = list(event(50, "page_view", user="u2", device="tablet"))
    untimed[1] = None
    rows = [
        event(30, V, device="mobile"), event(20, C, device="desktop", day="20201102"), event(20, C, device=None), event(40, V, device="desktop"),
        event(10, V, user="u2"), tuple(untimed),
    ]
    sessions = core.sessions_table(spark, write_export(spark, rows, str(tmp_path), partitions=3)).orderBy("user_pseudo_id").collect()
    assert [(r.device_category, r.event_count, r.session_date.day) for r in sessions] == [(None, 4, 1), ("tablet", 2, 1)]
