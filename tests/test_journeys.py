"""Order-dependent journeys against brute-force Python over small made-up exports."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from clickpath.operators import journeys as jo
from clickpath.plans import core
from tests.export_rows import event, write_export

NAMES = ("page_view", "view_item", "add_to_cart", "begin_checkout", "purchase")
STAGES = ("view_item", "add_to_cart", "begin_checkout", "purchase")


def random_rows(seed: int, users: int = 6):
    rng = random.Random(seed)
    rows = []
    for u in range(users):
        t = 0.0
        for _ in range(rng.randint(1, 30)):
            # gaps from a second to several hours, so sessions cross hour chunks
            t += rng.choice([0, 1, 5, 600, 1800, 1801, 4000, 9000])
            rows.append(event(t, rng.choice(NAMES), user=f"u{u}", session=rng.choice([1, 2, None])))
    rows += rows[:3]  # exact repeats
    return rows


@pytest.fixture(scope="module", params=[1, 2])
def journey(spark, tmp_path_factory, request):
    rows = random_rows(request.param)
    folder = write_export(spark, rows, str(tmp_path_factory.mktemp("journey")), partitions=3)
    return rows, core.period_flat_events(spark, folder)


def _by_user(rows, with_session=False):
    groups = {}
    for r in rows:
        sid = next((p[1][1] for p in r[3] if p[0] == "ga_session_id"), None)
        if r[4] is None or (with_session and sid is None):
            continue
        key = (r[4], sid) if with_session else r[4]
        groups.setdefault(key, []).append((r[1], r[2], sid))
    return groups


def test_gap_sessions_match_brute_force(journey):
    rows, flat = journey
    expected = []
    for user, evs in _by_user(rows).items():
        evs.sort(key=lambda e: e[0])
        number, last = 0, None
        current = []
        for ts, name, sid in evs:
            if last is None or ts - last > 1_800_000_000:
                if current:
                    expected.append((user, number, len(current)))
                number += 1
                current = []
            current.append(ts)
            last = ts
        expected.append((user, number, len(current)))
    got = [(r["user_pseudo_id"], r["session_number"], r["event_count"]) for r in jo.gap_sessions(flat).collect()]
    assert sorted(got) == sorted(expected)


def test_transitions_match_brute_force(journey):
    rows, flat = journey
    expected = Counter()
    for _, evs in _by_user(rows, with_session=True).items():
        names = [n for _, n, _ in sorted(evs, key=lambda e: (e[0], e[1]))]
        chain = ["(start)"] + names + ["(exit)"]
        expected.update(zip(chain, chain[1:]))
    got = {(r["from_event"], r["to_event"]): r["transitions"] for r in jo.event_transition_counts(flat).collect()}
    assert got == dict(expected)


def test_paths_match_brute_force(journey):
    rows, flat = journey
    paths = Counter()
    for _, evs in _by_user(rows, with_session=True).items():
        stage_events = sorted({(ts, STAGES.index(n), n) for ts, n, _ in evs if n in STAGES})
        steps = []
        for _, _, n in stage_events:
            if not steps or steps[-1] != n:
                steps.append(n)
        if steps:
            paths[" > ".join(steps)] += 1
    got = {r["path"]: r["sessions"] for r in jo.funnel_path_frequencies(flat).collect()}
    top = sorted(paths.items(), key=lambda kv: (-kv[1], kv[0]))[:50]
    assert got == dict(top)


def test_very_long_and_equally_common_paths(spark):
    """One session alternates a million times; sixty others differ only in a late step or not at all."""
    pair = F.when(F.col("id") % 2 == 0, "view_item").otherwise("add_to_cart")
    second = F.col("id") * 1_000_000
    long = spark.range(1_000_000).select(F.lit("crawler").alias("user_pseudo_id"), F.lit(1).alias("ga_session_id"), pair.alias("event_name"), second.alias("event_timestamp"))
    users = spark.range(60).select(F.format_string("u%02d", "id").alias("user_pseudo_id"), F.col("id").alias("n"))
    late = F.when((F.col("id") == 40) & (F.col("n") % 3 == 0), "purchase").when((F.col("id") == 41 + F.col("n")) & (F.col("n") % 3 == 1), "begin_checkout").otherwise(pair)
    others = users.crossJoin(spark.range(102)).select("user_pseudo_id", F.lit(1).alias("ga_session_id"), late.alias("event_name"), second.alias("event_timestamp"))
    flat = long.unionByName(others)

    paths = Counter()
    for n in range(60):
        names = ["purchase" if k == 40 and n % 3 == 0 else "begin_checkout" if k == 41 + n and n % 3 == 1 else ("view_item", "add_to_cart")[k % 2] for k in range(102)]
        paths[" > ".join(names)] += 1
    paths[" > ".join(["view_item", "add_to_cart"] * 500_000)] += 1
    for top in (50, 12, 1):
        got = [(r["path"], r["sessions"]) for r in jo.funnel_path_frequencies(flat, top).collect()]
        assert got == sorted(paths.items(), key=lambda kv: (-kv[1], kv[0]))[:top]
