"""Funnels of a steps table, overall and per segment, on hand-built sessions."""

from __future__ import annotations

from random import Random

from clickpath.operators.funnel import (
    funnel_definitions,
    funnel_steps_summary,
    ordered_step_times,
    segment_summary_by_funnel,
    tag_step_events,
)

EVENTS = "user_pseudo_id string, ga_session_id long, event_name string, event_timestamp long"
SESSIONS = "user_pseudo_id string, ga_session_id long, device_category string, traffic_source string, traffic_medium string"
STEPS = "funnel_id long, funnel_name string, step_order long, step_label string, event_name string"

ROWS = [
    # u1/1 passes both funnels in order
    ("u1", 1, "page_view", 1), ("u1", 1, "view_item", 2), ("u1", 1, "add_to_cart", 3), ("u1", 1, "purchase", 4),
    # u2/1 adds to cart before viewing: only step 1 of f1, and never enters f2
    ("u2", 1, "add_to_cart", 1), ("u2", 1, "view_item", 2),
    # u3/7 views and adds at the same time (advances), purchases earlier (does not count)
    ("u3", 7, "view_item", 5), ("u3", 7, "add_to_cart", 5), ("u3", 7, "purchase", 4),
    ("u3", 7, "view_item", 5),
    # rows without a user or session are not in any funnel
    (None, 9, "view_item", 1), ("u4", None, "view_item", 1),
]
CONTEXT = [
    ("u1", 1, "mobile", "google", "organic"),
    ("u2", 1, "desktop", "google", "organic"),
    ("u3", 7, None, "(direct)", "(none)"),
]
DEFINITIONS = [
    (1, "f1", 1, "View", "view_item"), (1, "f1", 2, "Cart", "add_to_cart"), (1, "f1", 3, "Buy", "purchase"),
    (1, "f1", 3, "Buy", "purchase"),
    (2, "f2", 1, "Page", "page_view"), (2, "f2", 2, "View", "view_item"),
]


def _frames(spark):
    return (
        spark.createDataFrame(ROWS, EVENTS),
        spark.createDataFrame(DEFINITIONS, STEPS),
        spark.createDataFrame(CONTEXT, SESSIONS),
    )


def test_overall_counts(spark):
    events, steps, _ = _frames(spark)
    got = {(r["funnel_id"], r["step_order"]): r["sessions"] for r in funnel_steps_summary(events, steps).collect()}
    assert got == {(1, 1): 3, (1, 2): 2, (1, 3): 1, (2, 1): 1, (2, 2): 1}


def test_segment_counts_and_minimum(spark):
    events, steps, sessions = _frames(spark)
    rows = segment_summary_by_funnel(events, steps, sessions, min_sessions=1).collect()
    got = {}
    for r in rows:
        got.setdefault((r["funnel_id"], r["segment_type"], r["segment_value"]), []).append(
            (r["step_order"], r["step_label"], r["sessions"])
        )
    counts = {k: [n for _, _, n in sorted(v)] for k, v in got.items()}
    device, source = "Device category", "First-user source / medium"
    assert counts == {
        (1, device, "mobile"): [1, 1, 1],
        (1, device, "desktop"): [1, 0, 0],
        (1, device, "unknown"): [1, 1, 0],
        (1, source, "google / organic"): [2, 1, 1],
        (1, source, "(direct) / (none)"): [1, 1, 0],
        (2, device, "mobile"): [1, 1],
        (2, source, "google / organic"): [1, 1],
    }
    assert [label for _, label, _ in sorted(got[(1, device, "mobile")])] == ["View", "Cart", "Buy"]
    google = {r["step_order"]: r for r in rows if r["funnel_id"] == 1 and r["segment_value"] == "google / organic"}
    assert [google[k]["conversion_from_previous_pct"] for k in (1, 2, 3)] == [100.0, 50.0, 100.0]
    assert [google[k]["conversion_from_first_pct"] for k in (1, 2, 3)] == [100.0, 50.0, 50.0]
    assert google[1]["funnel_name"] == "f1"
    kept = segment_summary_by_funnel(events, steps, sessions, min_sessions=2).collect()
    assert {(r["funnel_id"], r["segment_value"]) for r in kept} == {(1, "google / organic")}
    assert len(kept) == 3


def test_an_event_is_tagged_for_every_funnel_that_names_it(spark):
    events, steps, _ = _frames(spark)
    tagged = tag_step_events(events, funnel_definitions(steps)).where("event_name = 'view_item'")
    # view_item is step 1 of f1 and step 2 of f2
    got = sorted((r["funnel_id"], r["position"]) for r in tagged.collect())
    views = sum(row[2] == "view_item" for row in ROWS)
    assert got == [(1, 1)] * views + [(2, 2)] * views


def in_order(events: list[tuple[int, int]], n_steps: int) -> tuple:
    times = []
    for step in range(1, n_steps + 1):
        later = [ts for s, ts in events if s == step and (not times or ts >= times[-1])]
        if not later:
            break
        times.append(min(later))
    return (*times, *[None] * (n_steps - len(times)))


def test_step_times_of_a_dominant_session_equal_brute_force(spark):
    """One session holds most rows, over many hours; others are short, with ties."""
    hour, random = 3_600_000_000, Random(5)
    sessions = {"hot": [(random.choice([2, 2, 3, 4]), random.randrange(40 * hour)) for _ in range(3000)]}
    sessions["hot"] += [(1, 17 * hour + 5), (1, 30 * hour)]
    for n in range(300):
        sessions[f"s{n}"] = [(random.randint(1, 4), random.randrange(6) * hour // 2) for _ in range(random.randint(1, 9))]
    rows = [(name, step, ts) for name, events in sessions.items() for step, ts in events]
    times = ordered_step_times(spark.createDataFrame(rows, "name string, step int, ts long"), ["name"], 4)
    got = {r["name"]: tuple(r[f"step_{k}_us"] for k in range(1, 5)) for r in times.collect()}
    expected = {name: in_order(events, 4) for name, events in sessions.items()}
    assert got == {name: found for name, found in expected.items() if found[0] is not None}
