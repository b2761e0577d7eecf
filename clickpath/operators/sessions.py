"""Session rollup: one row per (user, session id) from the flattened events.

A session is the id carried on its events (`ga_session_id`, unique within a user), not an
inactivity gap. Every aggregate of the rollup is mergeable (count, sum, min, max, min of a
struct), so Spark combines partial aggregates on the map side and a session holding a large
share of all rows still reaches the shuffle as a few rows per task. Events are first reduced
by session, export day and context with numbers only, which needs no sort of the events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpath import config
from clickpath.functions.columns import export_day_date, flag, round_seconds_half_up, session_key_text, source_medium_label
from clickpath.operators.events import flat_event_columns

SESSION_KEY = ("user_pseudo_id", "ga_session_id")

CONTEXT_COLUMNS = (
    "device_category",
    "operating_system",
    "country",
    "traffic_source",
    "traffic_medium",
    "campaign_name",
)

SECONDS_IN_DAY, DAY_BUCKETS = 86_400, 1024


def session_bucket() -> Column:
    """The bucket in which a session is stored: the day on which it began, which its id tells.

    All events of a session share it, and those of one export day fall into few buckets.
    """
    return F.pmod(F.floor(F.col("ga_session_id") / SECONDS_IN_DAY), F.lit(DAY_BUCKETS)).cast("int")


def session_partials(flat_micros: DataFrame, extra: tuple = ()) -> DataFrame:
    """Partial session rollups, one per session, export day and context, to be merged.

    Expects `flatten_events(..., keep_micros=True)` columns: text export day and epoch
    microsecond timestamps. All aggregates, also those in `extra`, are numbers of fixed width:
    with texts among them Spark would sort all events of a task in memory.
    """
    name, ts = F.col("event_name"), F.col("event_timestamp")
    aggs = [
        F.min(ts).alias("start_us"),
        F.max(ts).alias("end_us"),
        F.count(ts).alias("timed_events"),
        F.count(F.lit(1)).alias("event_count"),
        F.count_if(name == F.lit("page_view")).alias("page_views"),
        *[flag(name == F.lit(event)).alias(column) for column, event in config.PRESENCE_FLAGS],
        F.sum(F.when(name == F.lit("purchase"), F.col("purchase_revenue_usd")).otherwise(F.lit(0.0))).alias("purchase_revenue_usd"),
    ]
    partials = session_rows(flat_micros).groupBy(*SESSION_KEY, "event_date", *CONTEXT_COLUMNS).agg(*aggs, *extra)
    # An event without a time comes before all others.
    first_us = F.when(F.col("timed_events") == F.col("event_count"), F.col("start_us"))
    first_event = F.struct(first_us.alias("ts"), *CONTEXT_COLUMNS).alias("first_event")
    kept = [c for c in partials.columns if c not in ("event_date", "timed_events", *CONTEXT_COLUMNS)]
    return partials.select(F.col("event_date").alias("first_day"), *kept, first_event)


def finish_sessions(rollup: DataFrame) -> DataFrame:
    """Final projection of a session rollup to the published sessions columns."""
    return rollup.select(
        session_key_text(F.col("user_pseudo_id"), F.col("ga_session_id")).alias("session_id"),
        "user_pseudo_id",
        "ga_session_id",
        export_day_date(F.col("first_day")).alias("session_date"),
        F.timestamp_micros("start_us").alias("session_start_timestamp"),
        F.timestamp_micros("end_us").alias("session_end_timestamp"),
        round_seconds_half_up(F.col("end_us") - F.col("start_us")).alias("session_duration_seconds"),
        "event_count",
        "page_views",
        *[column for column, _ in config.PRESENCE_FLAGS],
        "purchase_revenue_usd",
        *[F.col(f"first_event.{c}").alias(c) for c in CONTEXT_COLUMNS],
    )


def session_rows(flat_micros: DataFrame) -> DataFrame:
    """Flattened rows (micros form) that belong to a session: those with a session id."""
    return flat_micros.where(F.col("ga_session_id").isNotNull())


def merge_session_partials(partials: DataFrame, extra_min: tuple = (), extra_max: tuple = ()) -> DataFrame:
    """Merge partial session rollups (from any split of the rows) into one per session.

    Every aggregate of the rollup is associative, so merging per-day or per-batch partials
    gives exactly the rollup of all rows. An event's context is that of the session if the
    event is the earliest; ties go to the smallest context with nulls first. Columns in
    `extra_min` and `extra_max` merge by min and max.
    """
    aggs = [
        F.min("first_day").alias("first_day"),
        F.min("start_us").alias("start_us"),
        F.max("end_us").alias("end_us"),
        F.sum("event_count").alias("event_count"),
        F.sum("page_views").alias("page_views"),
        *[F.max(column).alias(column) for column, _ in config.PRESENCE_FLAGS],
        F.sum("purchase_revenue_usd").alias("purchase_revenue_usd"),
        F.min("first_event").alias("first_event"),
        *[F.min(c).alias(c) for c in extra_min],
        *[F.max(c).alias(c) for c in extra_max],
    ]
    return partials.groupBy(*SESSION_KEY).agg(*aggs)


def session_attribution_repair(events: DataFrame, profiles: DataFrame) -> DataFrame:
    """The recorded source / medium label of each session, and the one its other evidence gives.

    `events` is the raw export of the period and `profiles` the current user table. A session
    whose first event lost its traffic fields takes them from its first event that has any,
    else from its user's snapshot. Source and medium always come from the same place.
    """
    traffic = F.col("traffic_source")
    known = traffic["source"].isNotNull() | traffic["medium"].isNotNull()
    rows = session_rows(events.select(*flat_event_columns(keep_micros=True), known.alias("known")))
    event = F.struct("event_timestamp", *CONTEXT_COLUMNS)
    sessions = rows.groupBy(*SESSION_KEY).agg(F.min(event).alias("first"), F.min(F.when(F.col("known"), event)).alias("repaired"))
    snapshots = profiles.select("user_pseudo_id", "first_source", "first_medium").where(
        F.col("first_source").isNotNull() | F.col("first_medium").isNotNull()
    )
    basis = (
        F.when(F.col("repaired").isNotNull(), "session")
        .when(F.col("first_source").isNotNull() | F.col("first_medium").isNotNull(), "profile")
        .otherwise("none")
    )
    joined = sessions.join(snapshots, "user_pseudo_id", "left").select(
        *SESSION_KEY,
        source_medium_label("first.traffic_source", "first.traffic_medium").alias("recorded_label"),
        F.coalesce("repaired.traffic_source", "first_source", F.lit(config.DEFAULT_SOURCE)).alias("source"),
        F.coalesce("repaired.traffic_medium", "first_medium", F.lit(config.DEFAULT_MEDIUM)).alias("medium"),
        basis.alias("basis"),
    )
    repaired = joined.withColumn("repaired_label", source_medium_label("source", "medium"))
    changed = F.col("recorded_label") != F.col("repaired_label")
    return repaired.select(*SESSION_KEY, "recorded_label", "repaired_label", "basis", changed.alias("changed"))
