"""Shared building plans: the period's flattened events, sessions and the ordered funnel.

The session rollup and the first product view come from one aggregate; the funnel's
later stages are chained off it (see `clickpath.operators.funnel`). Sessions and funnel
rows therefore share one scan-and-aggregate of the export.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath import config
from clickpath.functions.columns import export_day_date, session_key_text
from clickpath.operators.events import flatten_events
from clickpath.operators.funnel import STEP_TIME, match_stages, ordered_step_times, purchase_stage_events
from clickpath.operators.sessions import (
    CONTEXT_COLUMNS,
    SESSION_KEY,
    finish_sessions,
    merge_session_partials,
    session_partials,
)
from clickpath.sources.export import read_export

FIRST_VIEW = STEP_TIME.format(1)


def period_flat_events(
    spark: SparkSession, data_dir: str, start: str = config.PERIOD_START, end: str = config.PERIOD_END
) -> DataFrame:
    """Flattened events of the period, timestamps kept as epoch microseconds."""
    return flatten_events(read_export(spark, data_dir, start, end), keep_micros=True)


def first_view_aggregate():
    return F.min(F.when(F.col("event_name") == F.lit(config.STAGE_EVENTS[0]), F.col("event_timestamp"))).alias(
        FIRST_VIEW
    )


def session_rollup(flat_micros: DataFrame, extra: tuple = (), extra_min: tuple = (), extra_max: tuple = ()) -> DataFrame:
    """Session rollup (partial form) plus the session's first product view time and any `extra`
    aggregates, each named in `extra_min` or `extra_max` by how it merges."""
    partials = session_partials(flat_micros, (first_view_aggregate(), *extra))
    return merge_session_partials(partials, (FIRST_VIEW, *extra_min), extra_max)


def funnel_from_rollup(rollup: DataFrame, flat_micros: DataFrame, with_revenue: bool = False) -> DataFrame:
    """Ordered funnel rows for sessions with a user and a product view.

    With `with_revenue` the whole session revenue is kept as `purchase_revenue_usd`, for
    segment revenue of completed funnels.
    """
    return funnel_from_stage_events(rollup, purchase_stage_events(flat_micros), with_revenue)


def funnel_from_stage_events(rollup: DataFrame, stage_events: DataFrame, with_revenue: bool = False) -> DataFrame:
    """Ordered funnel rows from a rollup (with first view) and (key, step, ts) stage events."""
    first = rollup.where(F.col("user_pseudo_id").isNotNull() & F.col(FIRST_VIEW).isNotNull())
    times = ordered_step_times(stage_events, SESSION_KEY, len(config.STAGE_EVENTS), first)
    stage_ts = [F.timestamp_micros(F.col(STEP_TIME.format(i + 1))).alias(c) for i, c in enumerate(config.STAGE_TIME_COLUMNS)]
    columns = [
        session_key_text(F.col("user_pseudo_id"), F.col("ga_session_id")).alias("session_id"),
        "user_pseudo_id",
        export_day_date(F.col("first_day")).alias("session_date"),
        *[F.col(f"first_event.{c}").alias(c) for c in CONTEXT_COLUMNS],
        *stage_ts,
        F.lit(1).cast("long").alias("viewed_item"),
        *[
            F.col(STEP_TIME.format(i)).isNotNull().cast("long").alias(flag)
            for i, flag in ((2, "added_to_cart"), (3, "began_checkout"), (4, "purchased"))
        ],
    ]
    if with_revenue:
        columns.append("purchase_revenue_usd")
    return times.select(*columns)


def funnel_from_sessions(sessions: DataFrame, flat_micros: DataFrame) -> DataFrame:
    """Ordered funnel rows from the stored sessions table; only stage times come from the events."""
    flags = zip(("viewed_item", "added_to_cart", "began_checkout", "purchased"), config.STAGE_TIME_COLUMNS)
    return sessions.join(match_stages(flat_micros), list(SESSION_KEY)).select(
        "session_id",
        "user_pseudo_id",
        "session_date",
        *CONTEXT_COLUMNS,
        *[F.timestamp_micros(time).alias(time) for time in config.STAGE_TIME_COLUMNS],
        *[F.col(time).isNotNull().cast("long").alias(flag) for flag, time in flags],
    )


def sessions_and_funnel(spark: SparkSession, data_dir: str, with_revenue: bool = False):
    """(sessions, funnel) DataFrames of the standard period, sharing one rollup."""
    flat = period_flat_events(spark, data_dir)
    rollup = session_rollup(flat)
    return finish_sessions(rollup), funnel_from_rollup(rollup, flat, with_revenue)


def sessions_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions_and_funnel(spark, data_dir)[0]


def funnel_table(spark: SparkSession, data_dir: str, with_revenue: bool = False) -> DataFrame:
    return sessions_and_funnel(spark, data_dir, with_revenue)[1]


def session_stage_table(rollup: DataFrame, flat_micros: DataFrame, keep: tuple = ()) -> DataFrame:
    """Every session with its in-order funnel flags and its any-order presence flags.

    in_funnel is 1 for sessions of the funnel table (known user and a product view);
    added_to_cart, began_checkout and purchased are the in-order flags; has_view,
    has_cart, has_checkout and has_purchase say whether the event occurred at all.
    Further columns of the rollup stay if `keep` names them.
    """
    first = rollup.select(
        *SESSION_KEY,
        "first_day",
        "start_us",
        "purchase_revenue_usd",
        F.col("viewed_item").alias("has_view"),
        F.col("added_to_cart").alias("has_cart"),
        F.col("began_checkout").alias("has_checkout"),
        F.col("purchased").alias("has_purchase"),
        FIRST_VIEW,
        *keep,
    )
    times = ordered_step_times(purchase_stage_events(flat_micros), SESSION_KEY, len(config.STAGE_EVENTS), first)
    in_funnel = F.col("user_pseudo_id").isNotNull() & F.col(FIRST_VIEW).isNotNull()
    return times.select(
        session_key_text(F.col("user_pseudo_id"), F.col("ga_session_id")).alias("session_id"),
        *SESSION_KEY,
        F.timestamp_micros("start_us").alias("session_start_timestamp"),
        export_day_date(F.col("first_day")).alias("session_date"),
        "purchase_revenue_usd",
        in_funnel.cast("long").alias("in_funnel"),
        *[
            (in_funnel & F.col(STEP_TIME.format(i)).isNotNull()).cast("long").alias(flag)
            for i, flag in ((2, "added_to_cart"), (3, "began_checkout"), (4, "purchased"))
        ],
        "has_view",
        "has_cart",
        "has_checkout",
        "has_purchase",
        *keep,
    )


def session_stages(spark: SparkSession, data_dir: str, keep: tuple = ()) -> DataFrame:
    flat = period_flat_events(spark, data_dir)
    return session_stage_table(session_rollup(flat), flat, keep)
