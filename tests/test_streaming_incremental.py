"""Streaming, day-by-day and multi-table runs agree with the batch jobs, also after restarts."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from clickpath.plans import jobs, runs
from clickpath.sources.tables import BucketedTable, VersionedTable
from clickpath.sources.export import EXPORT_SCHEMA, table_path
from clickpath.streaming import jobs as streaming
from clickpath.streaming.export_stream import run_partials_stream, source_namespace


def _normalise(value):
    return round(value, 9) if isinstance(value, float) else value


def _sorted(frame):
    """Rows as sorted tuples, floats rounded so summation order does not matter."""
    rows = [tuple(_normalise(v) for v in r) for r in frame.collect()]
    return sorted(rows, key=lambda r: tuple((v is None, str(v)) for v in r))


@pytest.fixture(scope="module")
def split_export(spark, small_dir, tmp_path_factory):
    """The small export cut into several files in shuffled order, as a stream would see it."""
    folder = str(tmp_path_factory.mktemp("stream_source"))
    (
        spark.read.schema(EXPORT_SCHEMA)
        .parquet(table_path(small_dir, "ga_events"))
        .orderBy("user_pseudo_id", "event_timestamp")
        .repartition(5)
        .write.parquet(f"{folder}/ga_events.parquet")
    )
    return folder


def test_streaming_sessions_equal_batch(spark, split_export, fresh_tables):
    expected = _sorted(jobs.build_sessions(spark, split_export))
    got = _sorted(streaming.streaming_sessions(spark, split_export, max_files_per_trigger=1))
    assert got == expected
    # a second start finds nothing new: it must neither count twice nor write
    table = BucketedTable(spark, f"streaming_sessions/{source_namespace(split_export)}/sessions")
    assert _sorted(streaming.streaming_sessions(spark, split_export, max_files_per_trigger=1)) == expected
    assert table.commits().count() == 1


def test_streaming_funnel_and_segments_equal_batch(spark, split_export, fresh_tables):
    assert _sorted(streaming.streaming_funnel_summary(spark, split_export, 2)) == _sorted(
        jobs.funnel_summary(spark, split_export)
    )
    from clickpath.operators import segments as sg
    from clickpath.plans import core

    counts = sg.segment_counts(core.funnel_table(spark, split_export, with_revenue=True))
    assert _sorted(streaming.streaming_segment_summary(spark, split_export, 2)) == _sorted(sg.segment_summary(counts))


def test_streaming_profile_validation_and_kpis_equal_batch(spark, split_export, fresh_tables):
    assert _sorted(streaming.streaming_event_profile(spark, split_export, 1)) == _sorted(
        jobs.event_profile(spark, split_export)
    )
    assert _sorted(streaming.streaming_validation_counts(spark, split_export, 1)) == _sorted(
        jobs.event_validation_report(spark, split_export)
    )
    got = {r[:3]: r for r in streaming.streaming_daily_kpis(spark, split_export, 1).collect()}
    want = {r[:3]: r for r in jobs.kpi_summary(spark, split_export).collect()}
    assert got.keys() == want.keys()
    for key, row in want.items():
        assert got[key]["sessions"] == row["sessions"] and got[key]["users"] == row["users"]
        assert got[key]["purchase_revenue_usd"] == pytest.approx(row["purchase_revenue_usd"])


def test_incremental_update_equals_batch_and_is_idempotent(spark, small_dir, fresh_tables):
    expected = {(r["user_pseudo_id"], r["ga_session_id"]): r for r in jobs.build_sessions(spark, small_dir).collect()}

    def check(frame):
        got = {(r["user_pseudo_id"], r["ga_session_id"]): r for r in frame.collect()}
        assert got.keys() == expected.keys()
        for key, row in expected.items():
            for column, value in row.asDict().items():
                if isinstance(value, float):
                    assert got[key][column] == pytest.approx(value)
                else:
                    assert got[key][column] == value

    # a run that stops after mid-December, then a restart that finishes the period
    partial = runs.incremental_sessions_update(spark, small_dir, end="20201215")
    assert partial.count() < len(expected)
    check(runs.incremental_sessions_update(spark, small_dir))
    check(runs.incremental_sessions_update(spark, small_dir))
    table = BucketedTable(spark, f"incremental_sessions/{source_namespace(small_dir)}/sessions")
    assert table.commits().count() == 2  # the third call found no new day
    check(runs.incremental_sessions_update(spark, small_dir, reprocess=("20201201", "20201202")))


def test_analysis_run_resumes_without_duplicates(spark, small_dir, fresh_tables):
    first = {r["table_name"]: r["row_count"] for r in runs.funnel_analysis_run(spark, small_dir, run_id="r1").collect()}
    again = {r["table_name"]: r["row_count"] for r in runs.funnel_analysis_run(spark, small_dir, run_id="r1").collect()}
    fresh = {r["table_name"]: r["row_count"] for r in runs.funnel_analysis_run(spark, small_dir).collect()}
    assert first == again == fresh
    assert first["funnel_summary"] == 4
    funnel = VersionedTable(spark, "funnel_sessions").read()
    statistics = VersionedTable(spark, "funnel_segment_statistics").read()
    assert first["sessions"] == jobs.build_sessions(spark, small_dir).count()
    assert _sorted(funnel) == _sorted(jobs.build_funnel_sessions(spark, small_dir))
    assert funnel.columns == jobs.build_funnel_sessions(spark, small_dir).columns
    assert _sorted(statistics) == _sorted(jobs.segment_statistics(spark, small_dir))


def test_snapshot_merge_is_idempotent(spark, small_dir, fresh_tables):
    first = _sorted(runs.user_profile_current(spark, small_dir))
    assert _sorted(runs.user_profile_current(spark, small_dir)) == first
    users = {r[0] for r in first}
    assert len(users) == len(first)
    history = runs.user_profile_history(spark, small_dir).collect()
    current = [r for r in history if r["is_current"]]
    assert len(current) == len(users)
    assert os.path.isdir(fresh_tables)


def test_streaming_profile_emits_changed_names_only(spark, split_export, fresh_tables):
    from clickpath.streaming.export_stream import read_partials

    final = {r["event_name"]: tuple(r) for r in streaming.streaming_event_profile(spark, split_export, 1).collect()}
    updates = [r.asDict() for r in streaming.event_profile_updates(spark, split_export).collect()]
    names = read_partials(spark, "streaming_event_profile", split_export, "names").collect()
    batches = sorted({u["batch_id"] for u in updates})
    assert len(batches) >= 2
    latest = {}
    for batch_id in batches:
        emitted = {u["event_name"]: u for u in updates if u["batch_id"] == batch_id}
        touched = {r["event_name"] for r in names if r["batch_id"] == batch_id}
        assert set(emitted) == touched
        for name, row in emitted.items():
            if name in latest:
                assert row["event_count"] > latest[name]["event_count"]
                assert row["unique_users"] >= latest[name]["unique_users"]
                assert row["first_event_date"] <= latest[name]["first_event_date"]
            latest[name] = row
    assert set(latest) == set(final)
    columns = ("event_name", "event_count", "unique_users", "first_event_date", "last_event_date")
    assert {n: tuple(r[c] for c in columns) for n, r in latest.items()} == final


def export_days(spark, source, folder, days):
    """A copy of the export that holds only some of its days, as a folder that new files can join."""
    events = spark.read.schema(EXPORT_SCHEMA).parquet(table_path(source, "ga_events")).where(F.col("event_date").isin(days))
    events.coalesce(1).write.mode("append").parquet(table_path(folder, "ga_events"))


def test_small_batches_rewrite_only_their_buckets(spark, small_dir, fresh_tables, tmp_path):
    folder, days = str(tmp_path), [f"202012{n:02}" for n in range(1, 11)]
    export_days(spark, small_dir, folder, days[:-2])
    streaming.streaming_sessions(spark, folder)
    streaming.streaming_daily_kpis(spark, folder)
    runs.incremental_sessions_update(spark, folder)
    tables = [
        BucketedTable(spark, f"streaming_sessions/{source_namespace(folder)}/sessions"),
        BucketedTable(spark, f"incremental_sessions/{source_namespace(folder)}/sessions"),
        BucketedTable(spark, f"streaming_daily_kpis/{source_namespace(folder)}/kpis"),
    ]
    before = [(table.state()[0], len(table.changed_since(None))) for table in tables]
    for day in days[-2:]:  # two batches
        export_days(spark, small_dir, folder, [day])
        sessions = streaming.streaming_sessions(spark, folder)
        daily = streaming.streaming_daily_kpis(spark, folder)
        by_day = runs.incremental_sessions_update(spark, folder)
    assert _sorted(sessions) == _sorted(by_day) == _sorted(jobs.build_sessions(spark, folder))
    assert _sorted(daily) == _sorted(jobs.kpi_summary(spark, folder))
    for table, (version, n_buckets) in zip(tables, before):
        assert 0 < len(table.changed_since(version)) < n_buckets


@pytest.mark.parametrize("stopped_write", ["before its data", "before its commit"])
def test_update_stopped_at_a_write_is_made_up_for(spark, small_dir, fresh_tables, tmp_path, monkeypatch, stopped_write):
    folder = str(tmp_path)
    export_days(spark, small_dir, folder, ["20201201", "20201202"])
    streaming.streaming_sessions(spark, folder)
    runs.incremental_sessions_update(spark, folder)
    export_days(spark, small_dir, folder, ["20201203"])

    def stop(table, frame, **kwargs):
        if stopped_write == "before its commit":
            frame.write.partitionBy("bucket").parquet(table.version_path(f"9{table.name.count('/')}-never-committed"))
        raise InterruptedError

    with monkeypatch.context() as broken:
        broken.setattr(VersionedTable, "write", stop)
        for update in (streaming.streaming_sessions, runs.incremental_sessions_update):
            with pytest.raises(InterruptedError):
                update(spark, folder)
    expected = _sorted(jobs.build_sessions(spark, folder))
    assert _sorted(streaming.streaming_sessions(spark, folder)) == expected
    assert _sorted(runs.incremental_sessions_update(spark, folder)) == expected
    assert _sorted(runs.incremental_sessions_update(spark, folder, reprocess=("20201202",))) == expected


def test_batches_are_not_kept_in_memory(spark, split_export, fresh_tables):
    kept = []

    def reducer(batch):
        kept.append(batch.is_cached)
        return {"rows": batch.groupBy().count()}

    run_partials_stream(spark, "rows_by_batch", split_export, reducer)
    assert kept == [False]
