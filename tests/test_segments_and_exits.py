"""Estimates for small segments, the measurement audit and what happens after the cart."""

from __future__ import annotations

import math
from collections import defaultdict
from itertools import combinations, product

import numpy as np
import pytest

from clickpath.operators import shrinkage
from clickpath.plans import jobs
from tests.export_rows import event, write_export

COUNTS = "segment_type string, segment_value string, product_view_sessions long, purchase_sessions long"


def likelihood(segments, a, b):
    beta = lambda x, y: math.lgamma(x) + math.lgamma(y) - math.lgamma(x + y)
    return sum(beta(a + k, b + n - k) - beta(a, b) for n, k in segments)


def estimates(spark, types):
    rows = [(kind, str(i), n, k) for kind, segments in types.items() for i, (n, k) in enumerate(segments)]
    got = shrinkage.small_segment_estimates(spark.createDataFrame(rows, COUNTS)).collect()
    return {kind: [r["estimated_pct"] for r in sorted((r for r in got if r["segment_type"] == kind), key=lambda r: int(r["segment_value"]))] for kind in types}


def test_estimates_maximise_the_likelihood(spark):
    rng = np.random.default_rng(4)
    sizes = rng.integers(1, 400, 60)
    spread = [(int(n), int(rng.binomial(n, rng.beta(2, 30)))) for n in sizes]
    few = [(5, 0), (9, 4), (3, 3), (40, 2), (2, 0)]
    got = estimates(spark, {"spread": spread, "few": few})
    for segments, found in ((spread, got["spread"]), (few, got["few"])):
        # Two estimates give a and b back.
        (n1, k1, e1), (n2, k2, e2) = [(n, k, e / 100) for (n, k), e in zip(segments, found)][:2]
        # e * (s + n) = a + k for both segments
        s = (k1 - k2 - e1 * n1 + e2 * n2) / (e1 - e2)
        a = e1 * (s + n1) - k1
        b = s - a
        assert a > 0 and b > 0
        assert found == pytest.approx([100 * (a + k) / (s + n) for n, k in segments])
        top = likelihood(segments, a, b)
        for x, y in product(np.geomspace(0.01, 100, 41), repeat=2):
            assert likelihood(segments, a * x, b * y) <= top + 1e-9


def test_estimates_in_the_limit(spark):
    got = estimates(
        spark,
        {
            "alike": [(100, 10), (50, 5), (10, 1)],
            "one": [(7, 3)],
            "never": [(5, 0), (1, 0)],
            "always": [(5, 5), (1, 1)],
            "all or nothing": [(5, 5), (1, 0), (3, 0)],
            "single sessions": [(1, 1), (1, 0), (1, 0)],
        },
    )
    assert got["alike"] == pytest.approx([10, 10, 10])
    assert got["one"] == pytest.approx([300 / 7])
    assert got["never"] == [0, 0] and got["always"] == [100, 100]
    assert got["all or nothing"] == [100, 0, 0]
    assert got["single sessions"] == [None] * 3


def test_estimates_without_segments(spark):
    assert shrinkage.small_segment_estimates(spark.createDataFrame([], COUNTS)).collect() == []


def test_measurement_audit(spark, tmp_path):
    hour = 3600
    visit = lambda session, t, *names, user="u", source="a": [event(t + i, name, user, session, source=source, medium="m") for i, name in enumerate(names)]
    rows = [
        *visit(1, 10 * hour, "session_start", "view_item", "add_to_cart", "begin_checkout", "purchase"),
        *visit(2, 10 * hour + 4 + 1800, "session_start", "view_item"),  # 30 minutes after the end of session 1
        *visit(3, 12 * hour, "view_item"),  # no session_start
        *visit(4, 14 * hour, "session_start", "purchase", "view_item"),
        *visit(5, 23 * hour, "session_start", "view_item"),
        event(24 * hour + 100, "scroll", "u", 5, source="a", medium="m"),
        *visit(6, 24 * hour + 200, "add_to_cart", "view_item"),  # the day before, session 5 had not ended; all three signs
        *visit(7, 24 * hour + 200, "session_start", "view_item", user="v", source="b"),
        *visit(8, 24 * hour + 200, "session_start", "view_item", user="v", source="b"),  # begins with the other, not after it
        *visit(9, 24 * hour, "session_start", user="v", source="c"),  # no product view
    ]
    got = sorted(tuple(r) for r in jobs.channel_measurement_audit(spark, write_export(spark, rows + rows[:5], str(tmp_path / "export"))).collect())
    assert got == [("a / m", 6, 1, 2, 2, 2, 2, pytest.approx(100 / 6), 50.0), ("b / m", 2, 0, 2, 0, 0, 0, 0.0, None)]


def exits_by_hand(sessions, share):
    """Sequences in the tails of (time, name) lists, by trying all combinations."""
    found, totals = defaultdict(lambda: [0, 0]), [0, 0]
    for events in sessions:
        ordered = sorted(set(events))
        names = [name for _, name in ordered]
        if "add_to_cart" not in names:
            continue
        tail = names[names.index("add_to_cart") + 1 :]
        bought = "purchase" in tail
        tail = tail[: tail.index("purchase")] if bought else tail
        totals[bought] += 1
        for sequence in {c for n in (1, 2, 3) for c in combinations(tail, n)}:
            found[sequence][bought] += 1
    pct = lambda k, n: 100 * k / n if n else None
    return {(" > ".join(s), len(s), left, bought, pct(left, totals[0]), pct(bought, totals[1])) for s, (left, bought) in found.items() if left and left >= share * totals[0]}


def test_cart_exits_match_all_combinations(spark, tmp_path, fresh_tables):
    rng = np.random.default_rng(1)
    names = ["add_to_cart", "purchase", "scroll", "view_item", "a", "z"]
    sessions = []
    for _ in range(60):
        weights = (0.2, 0.05, 0.25, 0.3, 0.15, 0.05)
        # Few different times, some hours apart, so that events tie and sessions span hours.
        sessions.append([(int(t) * 900, str(name)) for t, name in zip(rng.integers(0, 12, 8), rng.choice(names, 8, p=weights))])
    sessions.append([(0, "add_to_cart")])
    rows = [event(t, name, f"u{i}", i) for i, events in enumerate(sessions) for t, name in events]
    rows += [event(0, "add_to_cart", None, 1), event(9, "scroll", None, 1)]
    got = {tuple(r) for r in jobs.cart_exit_sequences(spark, write_export(spark, rows, str(tmp_path / "export"), 3)).collect()}
    expected = exits_by_hand(sessions, 0.1)
    assert len(expected) > 20 and got == expected


def test_cart_exits_when_all_buy(spark, tmp_path, fresh_tables):
    rows = [event(t, name) for t, name in enumerate(("add_to_cart", "scroll", "purchase"))]
    assert jobs.cart_exit_sequences(spark, write_export(spark, rows, str(tmp_path / "export"))).collect() == []
