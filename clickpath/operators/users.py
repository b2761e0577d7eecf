"""User-level tables: current profile, profile history, user rollup, cohort retention."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickpath import config
from clickpath.functions.columns import source_medium_label, traffic_group
from clickpath.functions.stats import chi_square_tail
from clickpath.operators.events import metrics_to_rows

PROFILE_COLUMNS = (
    "user_pseudo_id",
    "snapshot_date",
    "first_touch_timestamp",
    "last_active_timestamp",
    "lifetime_sessions",
    "lifetime_revenue_usd",
    "device_category",
    "country",
    "first_source",
    "first_medium",
    "analytics_consent",
)


def snapshot_preference():
    """Sort key whose minimum is the winning snapshot.

    Latest snapshot day, then latest activity, then most sessions, then highest revenue
    (nulls lowest), then the smallest (device, country, source, medium, consent, first
    touch) with nulls first. Descending fields are negated so one ascending struct order
    expresses the whole rule, which keeps the choice a mergeable `min` aggregate.
    """
    revenue = F.col("lifetime_revenue_usd")
    return F.struct(
        (-F.unix_date(F.col("snapshot_date"))).alias("k_day"),
        (-F.unix_micros(F.col("last_active_timestamp"))).alias("k_active"),
        (-F.col("lifetime_sessions")).alias("k_sessions"),
        revenue.isNull().alias("k_rev_null"),
        (-revenue).alias("k_rev"),
        F.col("device_category").alias("k_device"),
        F.col("country").alias("k_country"),
        F.col("first_source").alias("k_source"),
        F.col("first_medium").alias("k_medium"),
        F.col("analytics_consent").alias("k_consent"),
        F.col("first_touch_timestamp").alias("k_touch"),
    )


def _winner(keys) -> list:
    payload = F.struct(*[F.col(c) for c in PROFILE_COLUMNS])
    return [F.min_by(payload, snapshot_preference()).alias("w")]


def user_profile_current(snapshots: DataFrame) -> DataFrame:
    """One row per user: the winning snapshot and the count of distinct snapshot rows."""
    rows = snapshots.select(*PROFILE_COLUMNS)
    per_user = rows.groupBy("user_pseudo_id").agg(
        *_winner(["user_pseudo_id"]), F.countDistinct(F.struct(*PROFILE_COLUMNS)).alias("snapshot_count")
    )
    return per_user.select(*[F.col(f"w.{c}").alias(c) for c in PROFILE_COLUMNS], "snapshot_count")


def user_profile_history(snapshots: DataFrame) -> DataFrame:
    """Dated profile history with validity intervals, one row per (user, snapshot day).

    The per-(user, day) winner is a mergeable aggregate; the validity end is the next
    snapshot day of the same user, a window over at most one row per export day.
    """
    per_day = snapshots.select(*PROFILE_COLUMNS).groupBy("user_pseudo_id", "snapshot_date").agg(
        *_winner(["user_pseudo_id", "snapshot_date"])
    )
    nxt = F.lead("snapshot_date").over(Window.partitionBy("user_pseudo_id").orderBy("snapshot_date"))
    return per_day.select(
        "user_pseudo_id",
        F.col("snapshot_date").alias("valid_from"),
        nxt.alias("valid_to"),
        nxt.isNull().alias("is_current"),
        F.col("w.last_active_timestamp").alias("last_active_timestamp"),
        F.col("w.lifetime_sessions").alias("lifetime_sessions"),
        F.col("w.lifetime_revenue_usd").alias("lifetime_revenue_usd"),
        F.col("w.device_category").alias("device_category"),
        F.col("w.country").alias("country"),
        F.col("w.analytics_consent").alias("analytics_consent"),
    )


def user_rollup(session_stages: DataFrame) -> DataFrame:
    """One row per known user: sessions, funnel progress, revenue and session span."""
    return (
        session_stages.where(F.col("user_pseudo_id").isNotNull())
        .groupBy("user_pseudo_id")
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.count_if(F.col("in_funnel") == 1).alias("funnel_sessions"),
            F.count_if((F.col("in_funnel") == 1) & (F.col("purchased") == 1)).alias("purchasing_sessions"),
            F.sum("purchase_revenue_usd").alias("purchase_revenue_usd"),
            F.min("session_start_timestamp").alias("first_session_start"),
            F.max("session_start_timestamp").alias("last_session_start"),
        )
    )


def cohort_retention_matrix(sessions: DataFrame) -> DataFrame:
    """Weekly retention by the Monday-starting week of each user's first session."""
    user_weeks = (
        sessions.where(F.col("user_pseudo_id").isNotNull())
        .select("user_pseudo_id", F.to_date(F.date_trunc("week", F.col("session_date"))).alias("week"))
        .distinct()
    )
    cohorts = user_weeks.groupBy("user_pseudo_id").agg(F.min("week").alias("cohort_week"))
    activity = user_weeks.join(cohorts, "user_pseudo_id").select(
        "cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_offset"), "user_pseudo_id"
    )
    counts = activity.groupBy("cohort_week", "week_offset").agg(F.count(F.lit(1)).alias("active_users"))
    sizes = counts.where(F.col("week_offset") == 0).select("cohort_week", F.col("active_users").alias("cohort_users"))
    return counts.join(sizes, "cohort_week").select(
        "cohort_week",
        "week_offset",
        F.col("cohort_users").cast("long").alias("cohort_users"),
        F.col("active_users").cast("long").alias("active_users"),
        F.round(F.lit(100.0) * F.col("active_users") / F.col("cohort_users"), 2).alias("retention_pct"),
    )


RECONCILIATION_METRICS = (
    "users_in_both",
    "users_only_in_profiles",
    "users_only_in_events",
    "profile_rows_repeated",
    "conflicting_profile_days",
)


def profile_session_reconciliation(snapshots: DataFrame, events: DataFrame) -> DataFrame:
    """Users of the snapshot export against users seen in events, plus snapshot defects."""
    profile_users = snapshots.where(F.col("user_pseudo_id").isNotNull()).select(
        "user_pseudo_id", F.lit(True).alias("in_profiles")
    ).distinct()
    event_users = events.where(F.col("user_pseudo_id").isNotNull()).select(
        "user_pseudo_id", F.lit(True).alias("in_events")
    ).distinct()
    both = profile_users.join(event_users, "user_pseudo_id", "full")
    overlap = both.agg(
        F.count_if(F.col("in_profiles") & F.col("in_events")).alias("users_in_both"),
        F.count_if(F.col("in_profiles") & F.col("in_events").isNull()).alias("users_only_in_profiles"),
        F.count_if(F.col("in_events") & F.col("in_profiles").isNull()).alias("users_only_in_events"),
    )
    rows = snapshots.select(*PROFILE_COLUMNS)
    distinct_rows = rows.distinct()
    repeated = rows.agg(F.count(F.lit(1)).alias("n")).crossJoin(
        distinct_rows.agg(F.count(F.lit(1)).alias("d"))
    ).select((F.col("n") - F.col("d")).alias("profile_rows_repeated"))
    conflicts = (
        distinct_rows.groupBy("user_pseudo_id", "snapshot_date")
        .agg(F.count(F.lit(1)).alias("versions"))
        .agg(F.count_if(F.col("versions") > 1).alias("conflicting_profile_days"))
    )
    return metrics_to_rows(overlap.crossJoin(repeated).crossJoin(conflicts), RECONCILIATION_METRICS)


def users_denying_consent(snapshots: DataFrame) -> DataFrame:
    """Users whose current snapshot says exactly 'denied'; what they said earlier doesn't matter."""
    current = user_profile_current(snapshots.where(F.col("user_pseudo_id").isNotNull()))
    return current.where(F.col("analytics_consent") == "denied").select("user_pseudo_id")


def _times_to_first_purchase(sessions: DataFrame, last_day: str, *context: Column) -> DataFrame:
    """Per user: the days from the first session to the first purchase or `last_day`, and the purchase's day if any."""
    bought = F.when(F.col("purchased") == 1, F.col("session_date"))
    users = sessions.where(F.col("user_pseudo_id").isNotNull()).groupBy("user_pseudo_id").agg(F.min("session_date").alias("start"), F.min(bought).alias("bought"), *context)
    end = F.coalesce("bought", F.to_date(F.lit(last_day), "yyyyMMdd"))
    return users.withColumn("day", F.datediff(end, "start"))


def first_purchase_curve(sessions: DataFrame, last_day: str = config.PERIOD_END) -> DataFrame:
    """Kaplan-Meier estimate of the share of users who have bought, by days since their first session.

    Users who never buy are observed until `last_day` (yyyyMMdd). All users are first reduced
    to one row for each duration, of which there are no more than days in the period.
    """
    durations = _times_to_first_purchase(sessions, last_day).groupBy("day").agg(
        F.count(F.lit(1)).alias("users"), F.count("bought").alias("first_purchases")
    )
    days = durations.agg(F.max("day").alias("longest")).select(F.explode(F.sequence(F.lit(0), "longest")).alias("day"))
    daily = days.join(durations, "day", "left").fillna(0, ["users", "first_purchases"])
    by_day = Window.orderBy("day")
    at_risk = F.sum("users").over(by_day.rowsBetween(0, Window.unboundedFollowing))
    still_waiting = F.product(1 - F.col("first_purchases") / F.col("at_risk")).over(
        by_day.rowsBetween(Window.unboundedPreceding, 0)
    )
    return daily.withColumn("at_risk", at_risk).select(
        "day", "at_risk", "first_purchases", (F.lit(100.0) * (1 - still_waiting)).alias("purchased_pct")
    )


LOG_RANK = "segment_type string, segment_value string, users long, buyers long, expected_buyers double, chi_square double, p_value double"


def log_rank_test(users: np.ndarray, buyers: np.ndarray) -> tuple[np.ndarray, float | None, float | None]:
    """Expected buyers of each group, chi-square and p-value of the log-rank test.

    `users` and `buyers` have a row for each group and a column for each duration in days:
    the users observed for so long, and those of them who then bought.
    """
    at_risk = users[:, ::-1].cumsum(axis=1)[:, ::-1].astype(float)
    n, m = at_risk.sum(axis=0), buyers.sum(axis=0)
    at_risk, buyers, n, m = (x[..., m > 0] for x in (at_risk, buyers, n, m))
    share = at_risk / n
    expected = (m * share).sum(axis=1)
    spread = m * (n - m) / np.maximum(n - 1, 1)
    covariance = np.diag((spread * share).sum(axis=1)) - (spread * share) @ share.T
    tested = covariance[:-1, :-1]
    if len(tested) == 0 or np.linalg.matrix_rank(tested, hermitian=True) < len(tested):
        return expected, None, None
    excess = (buyers.sum(axis=1) - expected)[:-1]
    chi_square = float(excess @ np.linalg.solve(tested, excess))
    return expected, chi_square, chi_square_tail(chi_square, len(tested))


def first_purchase_segment_tests(spark: SparkSession, sessions: DataFrame, last_day: str = config.PERIOD_END) -> DataFrame:
    """Whether users of different devices or traffic groups take differently long to buy for the first time.

    A user belongs to the device and traffic group of the first session. All users are reduced
    to counts by group and duration; only these reach the driver, a few for each day of the period.
    """
    context = F.min_by(F.struct("device_category", source_medium_label().alias("label")), F.struct("session_start_timestamp", "ga_session_id")).alias("first")
    device, label = F.col("first.device_category"), F.col("first.label")
    groups = F.array(
        F.struct(F.lit("device").alias("segment_type"), F.when(device.isin(*config.DEVICE_LEVELS), device).alias("segment_value")),
        F.struct(F.lit("traffic_group").alias("segment_type"), F.when(label != config.OBFUSCATED_LABEL, traffic_group(label)).alias("segment_value")),
    )
    users = _times_to_first_purchase(sessions, last_day, context).select("day", "bought", F.inline(groups)).where("segment_value is not null")
    counts = users.groupBy("segment_type", "segment_value", "day").agg(F.count("*").alias("users"), F.count("bought").alias("buyers")).toPandas()
    rows = []
    for kind, of_kind in counts.groupby("segment_type"):
        by_day = of_kind.pivot_table(index="segment_value", columns="day", values=["users", "buyers"], fill_value=0)
        expected, chi_square, p_value = log_rank_test(by_day["users"].to_numpy(), by_day["buyers"].to_numpy())
        totals = by_day["users"].sum(axis=1), by_day["buyers"].sum(axis=1)
        rows += [(kind, value, int(n), int(k), float(e), chi_square, p_value) for value, n, k, e in zip(by_day.index, *totals, expected)]
    return spark.createDataFrame(rows, LOG_RANK)
