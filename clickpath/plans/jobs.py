"""Runnable jobs: each takes a SparkSession and the folder holding the export's tables and
returns the job's result as a DataFrame. Jobs that publish a table write it through
`clickpath.sources.tables` (atomic full replacement) and return the committed table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath import config
from clickpath.operators import cart_exits, measurement, shrinkage
from clickpath.operators import events as ev
from clickpath.operators import experiment_checks
from clickpath.operators import experiments as ex
from clickpath.operators import funnel as fu
from clickpath.operators import inference as inf
from clickpath.operators import journeys as jo
from clickpath.operators import kpis
from clickpath.operators import quantiles
from clickpath.operators import regression as rg
from clickpath.operators import segments as sg
from clickpath.operators import sessions as se
from clickpath.operators import users as us
from clickpath.plans import core
from clickpath.functions.columns import valid_export_day
from clickpath.functions.joins import bounded_broadcast
from clickpath.sources.export import EXPORT_SCHEMA, read_export, read_period_export, read_table
from clickpath.sources.tables import replace_table

# ---------------------------------------------------------------- raw export


def event_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume, distinct users and first/last export day per event name, whole export."""
    return ev.event_profile(read_export(spark, data_dir))


def approx_event_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event profile with sketch-based distinct users, for very large exports."""
    return ev.approx_event_profile(read_export(spark, data_dir))


def event_param_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which parameter keys occur, how often, and in which value slot."""
    return ev.event_param_profile(read_export(spark, data_dir))


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per export day by lag behind the event's local day."""
    return ev.late_arrival_profile(read_export(spark, data_dir))


def top_users_by_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty users with most raw rows, to spot crawlers and skew."""
    return ev.top_users_by_events(read_export(spark, data_dir))


def event_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of the export's known defects."""
    return ev.validation_report(read_export(spark, data_dir))


def event_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows the session build rejects, with the reason; written as the quarantine table."""
    return replace_table(spark, "event_quarantine", ev.event_quarantine(read_export(spark, data_dir)))


def _replace_export(spark: SparkSession, name: str, events: DataFrame) -> DataFrame:
    """Write a copy of the export, organised by export day, and return it.

    The folders are named by a copy of the export day (`export_day`, with text that is
    not a valid day gathered under 'invalid'), so `event_date` itself stays inside the
    files byte for byte, including empty or malformed values.
    """
    organised = events.withColumn(
        "export_day",
        F.when(valid_export_day(F.col("event_date")), F.col("event_date")).otherwise(F.lit("invalid")),
    )
    written = replace_table(spark, name, organised, partition_by=["export_day"])
    return written.select(*[f.name for f in EXPORT_SCHEMA.fields])


def dedupe_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The export without exact repeated rows, written organised by export day."""
    return _replace_export(spark, "ga_events_deduplicated", ev.dedupe_events(read_export(spark, data_dir)))


def consent_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """The export without the events of users who deny consent now, written by export day.

    The table consent_erasures records how many rows each of them lost.
    """
    events = read_export(spark, data_dir)
    denied = replace_table(spark, "consent_denied_users", us.users_denying_consent(read_table(spark, data_dir, "user_profiles")))
    denied = bounded_broadcast(denied)
    removed = events.join(denied, "user_pseudo_id").groupBy("user_pseudo_id").agg(F.count(F.lit(1)).alias("removed_rows"))
    replace_table(spark, "consent_erasures", removed)
    return _replace_export(spark, "ga_events_consented", events.join(denied, "user_pseudo_id", "left_anti"))


def flatten_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, defaulted rows of the analysis period."""
    return ev.flatten_events(read_period_export(spark, data_dir))


def purchase_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per purchase transaction; written as the transactions table."""
    return replace_table(spark, "purchase_transactions", jo.purchase_transactions(read_period_export(spark, data_dir)))


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """From revenue in the sessions table to revenue counted once per transaction, cause by cause."""
    return jo.revenue_reconciliation(read_period_export(spark, data_dir))


def product_page_friction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product pages with the sessions that viewed them and those that went on to the cart."""
    return jo.product_page_friction(read_period_export(spark, data_dir))


def gap_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions by a 30-minute inactivity gap, for events with missing session ids."""
    return jo.gap_sessions(core.period_flat_events(spark, data_dir))


def event_transition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Journey transition matrix within sessions."""
    return jo.event_transition_counts(core.period_flat_events(spark, data_dir))


def funnel_path_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifty most common orders of the funnel events within sessions."""
    return jo.funnel_path_frequencies(core.period_flat_events(spark, data_dir))


def cart_exit_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """What visitors typically do after filling the cart when they leave without buying.

    The events after the cart are published as table `cart_tails`.
    """
    tails = replace_table(spark, "cart_tails", cart_exits.cart_tails(core.period_flat_events(spark, data_dir)))
    return cart_exits.cart_exit_sequences(tails)


# ---------------------------------------------------------------- sessions and funnel


def build_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sessions table, fully replaced."""
    return replace_table(spark, "sessions", core.sessions_table(spark, data_dir))


def session_attribution_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recorded and repaired source / medium of every session; written as its own table."""
    profiles = us.user_profile_current(read_table(spark, data_dir, "user_profiles"))
    repaired = se.session_attribution_repair(read_period_export(spark, data_dir), profiles)
    return replace_table(spark, "session_attribution", repaired)


def stage_match_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest in-order time of each funnel stage per session."""
    return fu.stage_match_times(fu.match_stages(core.period_flat_events(spark, data_dir)))


def build_funnel_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The funnel_sessions table, fully replaced."""
    return replace_table(spark, "funnel_sessions", core.funnel_table(spark, data_dir))


def build_funnel_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The funnel_summary table, fully replaced."""
    return replace_table(spark, "funnel_summary", fu.funnel_summary(core.funnel_table(spark, data_dir)))


def funnel_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four-stage ordered funnel summary (not stored)."""
    return fu.funnel_summary(core.funnel_table(spark, data_dir))


def _segment_counts(spark, data_dir):
    funnel = core.funnel_table(spark, data_dir, with_revenue=True)
    return sg.segment_counts(funnel), funnel


def build_segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The funnel_segment_summary table, fully replaced."""
    counts, _ = _segment_counts(spark, data_dir)
    return replace_table(spark, "funnel_segment_summary", sg.segment_summary(counts))


def segment_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    counts, funnel = _segment_counts(spark, data_dir)
    return sg.segment_statistics(counts, funnel)


def build_segment_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The funnel_segment_statistics table, fully replaced."""
    return replace_table(spark, "funnel_segment_statistics", segment_statistics(spark, data_dir))


def device_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    return sg.device_leaderboard(segment_statistics(spark, data_dir))


def channel_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    return sg.channel_leaderboard(segment_statistics(spark, data_dir))


def segment_stage_dropoff(spark: SparkSession, data_dir: str) -> DataFrame:
    counts, _ = _segment_counts(spark, data_dir)
    return sg.segment_stage_dropoff(sg.segment_summary(counts))


def segment_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    counts, funnel = _segment_counts(spark, data_dir)
    return sg.segment_coverage(counts, funnel)


def small_segment_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase conversion of every segment, also of those too small to report."""
    counts, _ = _segment_counts(spark, data_dir)
    return shrinkage.small_segment_estimates(counts)


def channel_measurement_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversion per source / medium with and without sessions that show signs of broken measurement."""
    flat = core.period_flat_events(spark, data_dir)
    rollup = core.session_rollup(flat, measurement.measurement_aggregates(), ("first_later_step",), ("has_session_start",))
    rollup = rollup.withColumn("midway", F.col("first_later_step") < F.col(core.FIRST_VIEW))
    stages = core.session_stage_table(rollup, flat, ("end_us", "first_event", "has_session_start", "midway"))
    return measurement.channel_measurement_audit(stages)


def segment_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    counts, _ = _segment_counts(spark, data_dir)
    return kpis.segment_checks(sg.segment_summary(counts))


def daily_funnel_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return fu.daily_funnel_trend(core.funnel_table(spark, data_dir))


def country_funnel_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    funnel = core.funnel_table(spark, data_dir)
    country = F.coalesce(F.col("country"), F.lit(config.UNKNOWN_DEVICE))
    return fu.dimension_funnel_summary(funnel, country, "country", config.MIN_SEGMENT_SESSIONS)


def campaign_funnel_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    funnel = core.funnel_table(spark, data_dir)
    return fu.dimension_funnel_summary(funnel, F.col("campaign_name"), "campaign_name")


def funnel_steps_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered counts for every funnel of the funnel_steps table."""
    return fu.funnel_steps_summary(core.period_flat_events(spark, data_dir), read_table(spark, data_dir, "funnel_steps"))


def segment_summary_by_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered counts of every funnel of the funnel_steps table per reported segment."""
    return fu.segment_summary_by_funnel(
        core.period_flat_events(spark, data_dir),
        read_table(spark, data_dir, "funnel_steps"),
        core.sessions_table(spark, data_dir),
    )


def stage_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return fu.stage_time_quantiles(core.funnel_table(spark, data_dir))


def stage_conversion_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.stage_conversion_intervals(core.funnel_table(spark, data_dir))


def channel_group_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    funnel = core.funnel_table(spark, data_dir, with_revenue=True)
    return sg.channel_group_summary(funnel, read_table(spark, data_dir, "channel_map"))


def device_channel_cross_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    funnel = core.funnel_table(spark, data_dir)
    return sg.device_channel_cross_summary(funnel, read_table(spark, data_dir, "channel_map"))


def channel_map_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return sg.channel_map_coverage(core.sessions_table(spark, data_dir), read_table(spark, data_dir, "channel_map"))


# ---------------------------------------------------------------- quality checks


def session_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.session_totals(core.sessions_table(spark, data_dir))


def session_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.session_checks(core.sessions_table(spark, data_dir))


def funnel_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.funnel_checks(core.funnel_table(spark, data_dir))


def presence_vs_order(spark: SparkSession, data_dir: str) -> DataFrame:
    sessions, funnel = core.sessions_and_funnel(spark, data_dir)
    return kpis.presence_vs_order(sessions, funnel)


# ---------------------------------------------------------------- KPIs and users


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.kpi_summary(core.sessions_table(spark, data_dir))


def weekly_kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.weekly_kpi_summary(core.sessions_table(spark, data_dir))


def kpi_anomaly_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which a daily KPI departs sharply from its own recent past."""
    return kpis.kpi_anomaly_alerts(kpi_summary(spark, data_dir))


def first_purchase_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of users who have made their first purchase, by days since their first session."""
    return us.first_purchase_curve(core.sessions_table(spark, data_dir))


def first_purchase_segment_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-rank tests of the time to first purchase between devices and between traffic groups."""
    return us.first_purchase_segment_tests(spark, core.sessions_table(spark, data_dir))


def trailing_session_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typical and high session durations and order values over trailing weeks and four-week ranges.

    Publishes the daily summaries as table `session_summaries`, which answers any other range too.
    """
    return quantiles.trailing_quantiles(replace_table(spark, "session_summaries", quantiles.daily_summaries(core.sessions_table(spark, data_dir))))


def approx_daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.approx_daily_active_users(core.sessions_table(spark, data_dir))


def session_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.session_length_histogram(core.sessions_table(spark, data_dir))


def cohort_retention_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return us.cohort_retention_matrix(core.sessions_table(spark, data_dir))


def user_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return us.user_rollup(core.session_stages(spark, data_dir))


def user_level_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.user_level_funnel(core.session_stages(spark, data_dir))


def profile_session_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return us.profile_session_reconciliation(read_table(spark, data_dir, "user_profiles"), read_export(spark, data_dir))


# ---------------------------------------------------------------- inference


def segment_significance_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    return inf.segment_significance_tests(core.funnel_table(spark, data_dir))


def user_clustered_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predefined purchase comparisons with users, not sessions, as independent observations."""
    return inf.user_clustered_tests(core.funnel_table(spark, data_dir))


def conversion_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Why purchase conversion changed from month to month: other visitors, or the same ones converting differently."""
    return sg.conversion_change_drivers(core.funnel_table(spark, data_dir))


def proportion_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return inf.proportion_report(segment_significance_tests(spark, data_dir))


def fdr_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return inf.fdr_report(segment_significance_tests(spark, data_dir))


def channel_vs_rest_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    return inf.channel_vs_rest_tests(core.funnel_table(spark, data_dir))


def device_pairwise_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    return inf.device_pairwise_tests(core.funnel_table(spark, data_dir))


def traffic_group_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return rg.traffic_group_sessions(core.funnel_table(spark, data_dir))


def _regression_sample(spark, data_dir):
    sample = rg.traffic_group_sessions(core.funnel_table(spark, data_dir))
    # The fit reads the sample twice (cells, then per-user scores); keep it once.
    return sample.persist()


def logit_factor_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return rg.logit_factor_cells(traffic_group_sessions(spark, data_dir))


def clustered_purchase_logit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Odds ratios of the device and traffic-group logit with user-clustered errors.

    The returned term table is built from the K fitted terms, so it no longer depends
    on the persisted sample, which is released here.
    """
    sample = _regression_sample(spark, data_dir)
    try:
        return rg.clustered_purchase_logit(sample)
    finally:
        sample.unpersist()


def odds_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return rg.odds_report(clustered_purchase_logit(spark, data_dir))


def odds_error_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return rg.odds_error_bars(clustered_purchase_logit(spark, data_dir))


def purchase_propensity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return rg.purchase_propensity_scores(traffic_group_sessions(spark, data_dir))


def purchase_model_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the purchase model of November and December holds in January."""
    return rg.purchase_model_holdout(core.funnel_table(spark, data_dir))


# ---------------------------------------------------------------- experiments


def experiment_power_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions and days of traffic that the next experiment needs, by metric and lift."""
    sessions, funnel = core.sessions_and_funnel(spark, data_dir)
    return ex.experiment_power_plan(funnel, sessions)


def experiment_adjusted_readout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per user between arms, adjusted by the users' revenue before assignment."""
    return ex.experiment_adjusted_readout(
        experiment_assignment_clean(spark, data_dir), read_table(spark, data_dir, "experiments"), core.sessions_table(spark, data_dir)
    )


def experiment_assignment_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return ex.experiment_assignment_clean(read_table(spark, data_dir, "experiment_assignments"))


def experiment_sample_ratio_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return ex.experiment_sample_ratio_check(
        experiment_assignment_clean(spark, data_dir), read_table(spark, data_dir, "experiments")
    )


def _experiment_units(spark, data_dir, keep=()):
    experiments = read_table(spark, data_dir, "experiments")
    units = ex.experiment_units(
        experiment_assignment_clean(spark, data_dir), experiments, core.session_stages(spark, data_dir, keep)
    )
    return units, experiments


def experiment_readout(spark: SparkSession, data_dir: str) -> DataFrame:
    units, experiments = _experiment_units(spark, data_dir)
    return ex.experiment_readout(units, experiments)


def experiment_guardrail_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    units, experiments = _experiment_units(spark, data_dir)
    return ex.experiment_guardrail_alerts(ex.experiment_readout(units, experiments), experiments)


def experiment_funnel_by_arm(spark: SparkSession, data_dir: str) -> DataFrame:
    units, experiments = _experiment_units(spark, data_dir)
    return ex.experiment_funnel_by_arm(units, experiments)


def experiment_daily_cumulative(spark: SparkSession, data_dir: str) -> DataFrame:
    units, experiments = _experiment_units(spark, data_dir)
    return ex.experiment_daily_cumulative(units, experiments)


def experiment_sequential_monitoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each experiment may stop at its weekly looks, without more false alarms through looking often."""
    units, experiments = _experiment_units(spark, data_dir)
    return experiment_checks.experiment_sequential_monitoring(units, experiments)


def experiment_segment_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each experiment's effect by device and traffic group, and whether it differs between them."""
    units, experiments = _experiment_units(spark, data_dir, ("first_event",))
    return experiment_checks.experiment_segment_effects(units, experiments)


def experiment_aa_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often the experiment tests raise a false alarm between random halves of the users."""
    return experiment_checks.experiment_aa_calibration(core.session_stages(spark, data_dir))
