"""Jobs against their DuckDB reference SQL over the sf0.01 tables."""

from __future__ import annotations

import datetime
import math

import duckdb
import pytest
from pyspark.sql import Row

from clickpath.plans import jobs, runs
from clickpath.streaming import jobs as streaming

TABLES = ("ga_events", "user_profiles", "experiment_assignments", "experiments", "channel_map", "funnel_steps")


@pytest.fixture(scope="module")
def duck(medium_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{medium_dir}/{t}.parquet')")
    yield con
    con.close()


def _job(name):
    for module in (jobs, runs, streaming):
        if hasattr(module, name):
            return getattr(module, name)
    raise LookupError(name)


def _value(v):
    """Plain comparable value: timestamps without zone, structs and lists as tuples."""
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, Row):
        return tuple(_value(x) for x in v)
    if isinstance(v, dict):
        return tuple(_value(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_value(x) for x in v)
    return v


def _key(row):
    return tuple((v is None, str(round(v, 4)) if isinstance(v, float) else str(v)) for v in row)


def _close(a, b):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        # Where a decimal half falls on a binary boundary, rounded results may differ by one unit of the last place.
        places = next((n for n in (2, 4) if round(a, n) == a and round(b, n) == b), 12)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1.0001 * 10**-places)
    return a == b


def test_nested_values_compare_as_tuples():
    assert _value(Row(a=1, b=[Row(c=None)])) == _value({"a": 1, "b": [{"c": None}]})
