"""The table behind the dashboard: one row for each figure of its five panels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.operators import experiments as ex
from clickpath.operators import funnel as fu
from clickpath.operators import kpis
from clickpath.operators import segments as sg
from clickpath.operators import users as us
from clickpath.plans.core import funnel_from_sessions, period_flat_events, session_rollup
from clickpath.operators.sessions import finish_sessions
from clickpath.sources.export import read_table
from clickpath.sources.tables import replace_table


def figures(panel: str, source: DataFrame, series: Column, point: str, metrics: list[str]) -> DataFrame:
    """The named columns of a result, each in a row of its own."""
    values = [F.struct(F.lit(name).alias("metric"), F.col(name).cast("double").alias("value")) for name in metrics]
    return source.select(F.lit(panel).alias("panel"), series.cast("string").alias("series"), F.col(point).cast("string").alias("point"), F.inline(F.array(*values)))


def experiment_sessions(sessions: DataFrame, funnel: DataFrame) -> DataFrame:
    """Every session with its revenue and in-order funnel flags, as experiments count them."""
    flags = ["added_to_cart", "began_checkout", "purchased"]
    reached = funnel.select("session_id", F.col("viewed_item").alias("in_funnel"), *flags)
    rows = sessions.select("session_id", "user_pseudo_id", "session_start_timestamp", "session_date", "purchase_revenue_usd")
    return rows.join(reached, "session_id", "left").fillna(0, ["in_funnel", *flags])


def dashboard_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Funnel, retention, segment, KPI and experiment figures in one table, fully replaced.

    Sessions and funnel rows are stored first, so the five panels read the export only once
    for each.
    """
    flat = period_flat_events(spark, data_dir)
    sessions = replace_table(spark, "dashboard/sessions", finish_sessions(session_rollup(flat)))
    funnel = replace_table(spark, "dashboard/funnel_sessions", funnel_from_sessions(sessions, flat))
    counts = sg.segment_counts(funnel.join(sessions.select("session_id", "purchase_revenue_usd"), "session_id"))
    experiments = read_table(spark, data_dir, "experiments")
    assigned = ex.experiment_assignment_clean(read_table(spark, data_dir, "experiment_assignments"))
    units = ex.experiment_units(assigned, experiments, experiment_sessions(sessions, funnel))
    panels = [
        figures(
            "funnel", fu.funnel_summary(funnel), F.lit("all"), "stage_name",
            ["sessions", "conversion_from_previous_stage_pct", "conversion_from_product_view_pct", "dropoff_to_next_stage_pct"],
        ),
        figures("retention", us.cohort_retention_matrix(sessions), F.col("cohort_week"), "week_offset", ["cohort_users", "active_users", "retention_pct"]),
        figures(
            "segments", sg.segment_statistics(counts, funnel), F.col("segment_type"), "segment_value",
            ["product_view_sessions", "view_to_purchase_conversion_pct", "view_to_purchase_ci_lower_pct", "view_to_purchase_ci_upper_pct"],
        ),
        figures(
            "kpis", kpis.kpi_summary(sessions), F.concat("dimension", F.lit(": "), "dimension_value"), "session_date",
            ["sessions", "users", "view_sessions", "purchase_sessions", "purchase_revenue_usd"],
        ),
        figures(
            "experiments", ex.experiment_readout(units, experiments), F.col("experiment_id"), "metric",
            ["control_value", "treatment_value", "difference", "adjusted_p_value_bh"],
        ),
    ]
    table = panels[0]
    for panel in panels[1:]:
        table = table.unionByName(panel)
    return replace_table(spark, "dashboard/figures", table)
