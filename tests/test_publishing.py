"""Jobs that publish tables do so on a cluster too, without any setting of their own."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from clickpath.plans import dashboard, jobs, runs
from clickpath.streaming import jobs as streaming

PUBLISHING_JOBS = (
    jobs.build_segment_statistics,
    jobs.build_sessions,
    jobs.build_segment_summary,
    jobs.build_funnel_summary,
    jobs.cart_exit_sequences,
    jobs.consent_erasure,
    jobs.event_quarantine,
    jobs.dedupe_events,
    dashboard.dashboard_dataset,
    runs.funnel_analysis_run,
    runs.incremental_sessions_update,
    jobs.purchase_transactions,
    jobs.session_attribution_repair,
    streaming.streaming_daily_kpis,
    streaming.streaming_segment_summary,
    jobs.trailing_session_quantiles,
    streaming.streaming_funnel_summary,
    runs.user_profile_current,
    streaming.streaming_sessions,
    runs.user_profile_history,
)


@pytest.mark.parametrize("job", PUBLISHING_JOBS, ids=lambda job: job.__name__)
def test_job_publishes_below_the_warehouse_on_a_cluster(spark, small_dir, tmp_path, monkeypatch, job):
    monkeypatch.setattr(spark.sparkContext, "master", "spark://host:7077")
    os.symlink(small_dir, tmp_path / "export")  # another path, so that nothing is up to date already
    warehouse = Path(spark.conf.get("spark.sql.warehouse.dir").removeprefix("file:"), "clickpath")
    before = set(warehouse.rglob("*.parquet"))
    job(spark, str(tmp_path / "export")).collect()
    assert set(warehouse.rglob("*.parquet")) - before
