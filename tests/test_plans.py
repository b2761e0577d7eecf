"""Physical-plan properties: pruning, pushdown and no Python in the hot path."""

from __future__ import annotations

import pytest

from clickpath.plans import core, jobs


def _plan(frame) -> str:
    return frame._jdf.queryExecution().executedPlan().toString()


def test_period_filter_reaches_the_scan(spark, small_dir):
    plan = _plan(core.funnel_table(spark, small_dir))
    assert "PushedFilters" in plan and "event_date" in plan
    assert "GreaterThanOrEqual(event_date,20201101)" in plan


def test_scan_reads_only_needed_columns(spark, small_dir):
    plan = _plan(jobs.event_profile(spark, small_dir))
    scan = [line for line in plan.splitlines() if "FileScan" in line][0]
    assert "event_params" not in scan and "ecommerce" not in scan


def test_no_python_udf_in_core_plans(spark, small_dir):
    for frame in (
        core.sessions_table(spark, small_dir),
        core.funnel_table(spark, small_dir),
        jobs.segment_significance_tests(spark, small_dir),
        jobs.kpi_summary(spark, small_dir),
        jobs.gap_sessions(spark, small_dir),
    ):
        plan = _plan(frame)
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_funnel_never_collects_session_events(spark, small_dir):
    plan = _plan(core.funnel_table(spark, small_dir))
    assert "collect_list" not in plan


class _Context:
    def __init__(self, checkpoint_dir):
        self.checkpoint_dir = checkpoint_dir

    def getCheckpointDir(self):
        return self.checkpoint_dir

    def setCheckpointDir(self, path):
        self.checkpoint_dir = path


class _Session:
    """Just the parts of a session that choosing the state folder reads."""

    def __init__(self, conf, checkpoint_dir):
        self.conf = dict(conf)
        self.sparkContext = _Context(checkpoint_dir)


def test_state_folder_follows_the_checkpoint_setting():
    from clickpath.sources.tables import state_root

    session = _Session({"spark.checkpoint.dir": "shared://cluster/checkpoints/"}, None)
    assert state_root(session) == "shared://cluster/checkpoints"
    # a folder given only as a session setting is registered so checkpoint() writes there
    assert session.sparkContext.checkpoint_dir == "shared://cluster/checkpoints/"
    already = _Session({}, "shared://cluster/ctx")
    assert state_root(already) == "shared://cluster/ctx"
    assert already.sparkContext.checkpoint_dir == "shared://cluster/ctx"


def test_events_are_reduced_to_sessions_without_a_sort(spark, small_dir):
    aggregates = [line for line in _plan(core.sessions_table(spark, small_dir)).splitlines() if "Aggregate(" in line]
    assert "HashAggregate(" in aggregates[-1]  # the one above the scan


#: What each job reads its sessions from; some jobs return only figures, whose plan doesn't show the events.
SESSION_SOURCES = {
    "first_purchase_segment_tests": core.sessions_table,
    "kpi_anomaly_alerts": jobs.kpi_anomaly_alerts,
    "kpi_summary": jobs.kpi_summary,
    "approx_daily_active_users": jobs.approx_daily_active_users,
    "conversion_change_drivers": jobs.conversion_change_drivers,
    "experiment_segment_effects": lambda spark, data_dir: core.session_stages(spark, data_dir, ("first_event",)),
    "purchase_model_holdout": core.funnel_table,
}


@pytest.mark.parametrize("job", SESSION_SOURCES)
def test_no_job_sorts_the_events_it_scans(spark, small_dir, job):
    above_scans = _plan(SESSION_SOURCES[job](spark, small_dir)).split("FileScan")[:-1]
    aggregates = [[line for line in part.splitlines() if "Aggregate(" in line][-1:] for part in above_scans]
    assert any(aggregates) and "SortAggregate(" not in str(aggregates)
