"""Every job over the copy of the tables with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from clickpath.plans import jobs, runs
from clickpath.sources.export import read_export

JOBS = [
    "event_profile", "flatten_events", "build_sessions", "build_funnel_sessions", "build_funnel_summary",
    "build_segment_summary", "segment_significance_tests", "clustered_purchase_logit", "event_quarantine",
    "event_validation_report", "dedupe_events", "late_arrival_profile", "event_param_profile",
    "experiment_assignment_clean", "experiment_readout", "experiment_sample_ratio_check", "stage_match_times",
    "funnel_steps_summary", "channel_group_summary", "channel_map_coverage", "kpi_summary", "cohort_retention_matrix",
    "user_rollup", "top_users_by_events", "approx_event_profile", "approx_daily_active_users", "stage_time_quantiles",
    "purchase_propensity_scores", "channel_vs_rest_tests", "device_pairwise_tests", "experiment_funnel_by_arm",
    "session_length_histogram", "profile_session_reconciliation", "purchase_transactions", "gap_sessions",
    "funnel_path_frequencies", "event_transition_counts", "experiment_daily_cumulative", "user_level_funnel",
    "stage_conversion_intervals", "user_profile_current", "user_profile_history", "weekly_kpi_summary",
    "experiment_guardrail_alerts", "segment_summary_by_funnel", "experiment_adjusted_readout", "experiment_power_plan",
    "first_purchase_curve", "kpi_anomaly_alerts", "product_page_friction", "purchase_model_holdout",
    "revenue_reconciliation", "session_attribution_repair", "experiment_sequential_monitoring", "experiment_segment_effects",
    "experiment_aa_calibration", "channel_measurement_audit", "small_segment_estimates", "cart_exit_sequences",
]


@pytest.fixture(scope="module")
def odd_dir(test_data_dir):
    return f"{test_data_dir}/odd"


@pytest.mark.parametrize("name", JOBS)
def test_job_runs_on_odd_rows(spark, odd_dir, fresh_tables, name):
    job = getattr(jobs, name, None) or getattr(runs, name)
    job(spark, odd_dir).collect()


def test_kept_plus_quarantined_is_all_rows(spark, odd_dir, fresh_tables):
    total = read_export(spark, odd_dir).count()
    quarantined = jobs.event_quarantine(spark, odd_dir).count()
    kept = jobs.flatten_events(spark, odd_dir).where("ga_session_id is not null").count()
    assert kept + quarantined == total


def test_dedupe_is_idempotent(spark, odd_dir, fresh_tables):
    once = jobs.dedupe_events(spark, odd_dir)
    assert once.count() == once.distinct().count() == read_export(spark, odd_dir).distinct().count()
