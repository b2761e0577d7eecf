"""Headline KPIs, approximate audience counts and consistency checks of the derived tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickpath import config
from clickpath.functions.columns import device_or_unknown, pct, source_medium_label
from clickpath.functions.sketches import approx_distinct
from clickpath.functions.stats import wilson_bounds_pct
from clickpath.operators.events import metrics_to_rows


def _kpis(sessions: DataFrame, period: Column, period_name: str) -> DataFrame:
    """Sessions, users, views, purchases and revenue per period overall, by device and by
    source / medium. Every session row is expanded to its three dimension rows and
    reduced by one aggregate, so users are counted distinct within each period."""
    dims = F.array(
        F.struct(F.lit("all").alias("dimension"), F.lit("all").alias("dimension_value")),
        F.struct(F.lit("device").alias("dimension"), device_or_unknown().alias("dimension_value")),
        F.struct(F.lit("source_medium").alias("dimension"), source_medium_label().alias("dimension_value")),
    )
    expanded = sessions.select(
        period.alias(period_name), "user_pseudo_id", "viewed_item", "purchased", "purchase_revenue_usd", F.inline(dims)
    )
    agg = expanded.groupBy(period_name, "dimension", "dimension_value").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.countDistinct("user_pseudo_id").alias("users"),
        F.count_if(F.col("viewed_item") == 1).alias("view_sessions"),
        F.count_if(F.col("purchased") == 1).alias("purchase_sessions"),
        F.sum("purchase_revenue_usd").alias("purchase_revenue_usd"),
    )
    return agg.select(
        period_name,
        "dimension",
        "dimension_value",
        "sessions",
        "users",
        "view_sessions",
        "purchase_sessions",
        "purchase_revenue_usd",
        F.round(F.col("purchase_revenue_usd") / F.col("sessions"), 2).alias("revenue_per_session"),
    )


def kpi_summary(sessions: DataFrame) -> DataFrame:
    """Daily KPIs per session day, overall and per device and source / medium."""
    return _kpis(sessions, F.col("session_date"), "session_date")


def weekly_kpi_summary(sessions: DataFrame) -> DataFrame:
    """The daily KPIs rolled up to Monday-starting weeks of the session day.

    Users are counted distinct within the week from the sessions, not summed over days
    (a user active on three days of a week is one weekly user)."""
    week = F.date_trunc("week", F.col("session_date")).cast("date")
    return _kpis(sessions, week, "week_start")


def approx_daily_active_users(sessions: DataFrame) -> DataFrame:
    """Sessions (exact) and approximate distinct users per day, overall and per device."""
    rows = sessions.where(F.col("user_pseudo_id").isNotNull()).select(
        "session_date",
        "user_pseudo_id",
        F.inline(
            F.array(
                F.struct(F.lit("all").alias("device_category")),
                F.struct(device_or_unknown().alias("device_category")),
            )
        ),
    )
    return rows.groupBy("session_date", "device_category").agg(
        F.count(F.lit(1)).alias("sessions"), approx_distinct("user_pseudo_id").alias("active_users")
    )


def session_length_histogram(sessions: DataFrame) -> DataFrame:
    """Sessions per power-of-two bucket of event count."""
    n = F.col("event_count")
    bucket = F.pow(F.lit(2.0), F.length(F.bin(n)) - 1).cast("long")
    return sessions.groupBy(bucket.alias("bucket_low")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.countDistinct("user_pseudo_id").alias("users"),
        F.sum("event_count").alias("events"),
        F.count_if(F.col("purchased") == 1).alias("sessions_with_purchase"),
    )


SESSION_TOTALS = (
    "sessions",
    "distinct_session_ids",
    "users",
    "sessions_with_view",
    "sessions_with_cart",
    "sessions_with_checkout",
    "sessions_with_purchase",
    "purchase_revenue_usd",
)


def session_totals(sessions: DataFrame) -> DataFrame:
    row = sessions.agg(
        F.count(F.lit(1)).alias("sessions"),
        F.countDistinct("session_id").alias("distinct_session_ids"),
        F.countDistinct("user_pseudo_id").alias("users"),
        F.count_if(F.col("viewed_item") == 1).alias("sessions_with_view"),
        F.count_if(F.col("added_to_cart") == 1).alias("sessions_with_cart"),
        F.count_if(F.col("began_checkout") == 1).alias("sessions_with_checkout"),
        F.count_if(F.col("purchased") == 1).alias("sessions_with_purchase"),
        F.coalesce(F.sum("purchase_revenue_usd"), F.lit(0.0)).alias("purchase_revenue_usd"),
    )
    return metrics_to_rows(row, SESSION_TOTALS, "double")


SESSION_CHECKS = ("duplicate_session_ids", "missing_user", "missing_session_id", "negative_durations")


def session_checks(sessions: DataFrame) -> DataFrame:
    row = sessions.agg(
        (F.count("session_id") - F.countDistinct("session_id")).alias("duplicate_session_ids"),
        F.count_if(F.col("user_pseudo_id").isNull()).alias("missing_user"),
        F.count_if(F.col("session_id").isNull()).alias("missing_session_id"),
        F.count_if(F.col("session_duration_seconds") < 0).alias("negative_durations"),
    )
    return metrics_to_rows(row, SESSION_CHECKS)


FUNNEL_CHECKS = (
    "duplicate_session_ids",
    "cart_before_view",
    "checkout_without_prior_cart",
    "purchase_without_prior_checkout",
)


def funnel_checks(funnel: DataFrame) -> DataFrame:
    v, c, k, p = [F.col(x) for x in config.STAGE_TIME_COLUMNS]
    row = funnel.agg(
        (F.count(F.lit(1)) - F.countDistinct("session_id")).alias("duplicate_session_ids"),
        F.count_if(c.isNotNull() & (c < v)).alias("cart_before_view"),
        F.count_if(k.isNotNull() & (c.isNull() | (c > k))).alias("checkout_without_prior_cart"),
        F.count_if(p.isNotNull() & (k.isNull() | (k > p))).alias("purchase_without_prior_checkout"),
    )
    return metrics_to_rows(row, FUNNEL_CHECKS)


def presence_vs_order(sessions: DataFrame, funnel: DataFrame) -> DataFrame:
    """Per stage: sessions containing the event against sessions reaching it in order."""
    flags = ("viewed_item", "added_to_cart", "began_checkout", "purchased")
    present = sessions.agg(*[F.count_if(F.col(f) == 1).alias(f"e{i + 1}") for i, f in enumerate(flags)])
    ordered = funnel.agg(*[F.count(c).alias(f"o{i + 1}") for i, c in enumerate(config.STAGE_TIME_COLUMNS)])
    both = present.crossJoin(ordered)
    structs = [
        F.struct(
            F.lit(i + 1).cast("long").alias("stage_order"),
            F.lit(name).alias("stage_name"),
            F.col(f"e{i + 1}").cast("long").alias("sessions_with_event"),
            F.col(f"o{i + 1}").cast("long").alias("sessions_in_order"),
            (F.col(f"e{i + 1}") - F.col(f"o{i + 1}")).cast("long").alias("gap"),
        )
        for i, name in enumerate(config.STAGE_NAMES)
    ]
    return both.select(F.inline(F.array(*structs)))


SEGMENT_CHECKS = ("rising_stage_counts", "rates_out_of_range", "duplicate_segment_rows")


def segment_checks(summary: DataFrame) -> DataFrame:
    rates = (
        "view_to_cart_conversion_pct",
        "cart_to_checkout_conversion_pct",
        "checkout_to_purchase_conversion_pct",
        "view_to_purchase_conversion_pct",
        "view_to_cart_dropoff_pct",
    )
    out_of_range = None
    for r in rates:
        cond = (F.col(r) < 0) | (F.col(r) > 100)
        out_of_range = cond if out_of_range is None else (out_of_range | cond)
    rising = (
        (F.col("cart_sessions") > F.col("product_view_sessions"))
        | (F.col("checkout_sessions") > F.col("cart_sessions"))
        | (F.col("purchase_sessions") > F.col("checkout_sessions"))
    )
    row = summary.agg(
        F.count_if(rising).alias("rising_stage_counts"),
        F.count_if(F.coalesce(out_of_range, F.lit(False))).alias("rates_out_of_range"),
        (F.count(F.lit(1)) - F.countDistinct(F.struct("segment_type", "segment_value"))).alias("duplicate_segment_rows"),
    )
    return metrics_to_rows(row, SEGMENT_CHECKS)


def user_level_funnel(session_stages: DataFrame, sessions_flags: DataFrame | None = None) -> DataFrame:
    """Users reaching each stage in order within one session, and with the stage event in
    any session. Input: one row per session with the in-order flags (in_funnel,
    added_to_cart, began_checkout, purchased) and presence flags (has_view, has_cart,
    has_checkout, has_purchase)."""
    rows = session_stages.where(F.col("user_pseudo_id").isNotNull())
    in_order = [
        F.col("in_funnel") == 1,
        (F.col("in_funnel") == 1) & (F.col("added_to_cart") == 1),
        (F.col("in_funnel") == 1) & (F.col("began_checkout") == 1),
        (F.col("in_funnel") == 1) & (F.col("purchased") == 1),
    ]
    present = [F.col(f) == 1 for f in ("has_view", "has_cart", "has_checkout", "has_purchase")]
    per_user = rows.groupBy("user_pseudo_id").agg(
        *[F.max(c.cast("int")).alias(f"o{i + 1}") for i, c in enumerate(in_order)],
        *[F.max(c.cast("int")).alias(f"a{i + 1}") for i, c in enumerate(present)],
    )
    totals = per_user.agg(
        *[F.count_if(F.col(f"o{i}") == 1).alias(f"o{i}") for i in range(1, 5)],
        *[F.count_if(F.col(f"a{i}") == 1).alias(f"a{i}") for i in range(1, 5)],
    )
    structs = [
        F.struct(
            F.lit(i + 1).cast("int").alias("stage_order"),
            F.lit(name).alias("stage_name"),
            F.col(f"o{i + 1}").cast("long").alias("in_session_users"),
            F.col(f"a{i + 1}").cast("long").alias("any_session_users"),
            pct(F.col(f"o{i + 1}"), F.col("o1")).alias("in_session_pct"),
        )
        for i, name in enumerate(config.STAGE_NAMES)
    ]
    return totals.select(F.inline(F.array(*structs)))


def stage_conversion_intervals(funnel: DataFrame) -> DataFrame:
    """Wilson 95% intervals for each step's and the whole funnel's conversion."""
    counts = funnel.agg(*[F.count(c).alias(f"n{i + 1}") for i, c in enumerate(config.STAGE_TIME_COLUMNS)])
    pairs = (("view_to_cart", 2, 1), ("cart_to_checkout", 3, 2), ("checkout_to_purchase", 4, 3), ("view_to_purchase", 4, 1))
    structs = []
    for name, s, t in pairs:
        successes, trials = F.col(f"n{s}"), F.col(f"n{t}")
        lower, upper = wilson_bounds_pct(successes, trials)
        structs.append(
            F.struct(
                F.lit(name).alias("transition"),
                successes.cast("long").alias("successes"),
                trials.cast("long").alias("trials"),
                pct(successes, trials).alias("rate_pct"),
                lower.alias("ci_lower_pct"),
                upper.alias("ci_upper_pct"),
            )
        )
    return counts.select(F.inline(F.array(*structs)))


ALERT_METRICS = ("sessions", "purchase_sessions", "purchase_revenue_usd")
BASELINE_DAYS = 28
ALERT_SCORE = 3.0


def kpi_anomaly_alerts(daily: DataFrame, start: str = config.PERIOD_START, end: str = config.PERIOD_END) -> DataFrame:
    """Days on which a KPI lies over three standard deviations from its previous 28 days.

    `daily` holds the rows of `kpi_summary`. A day without a row counts as 0, so that an outage
    shows. Series with fewer than 500 sessions in those 28 days are not judged.
    """
    series = ["dimension", "dimension_value"]
    first, last = (F.to_date(F.lit(day), "yyyyMMdd") for day in (start, end))
    calendar = daily.select(*series).distinct().select(*series, F.explode(F.sequence(first, last)).alias("day"))
    values = daily.select(F.col("session_date").alias("day"), *series, *ALERT_METRICS)
    complete = calendar.join(values, [*series, "day"], "left").fillna(0, ALERT_METRICS)
    before = Window.partitionBy(*series).orderBy("day").rowsBetween(-BASELINE_DAYS, -1)
    metrics = [
        F.struct(
            F.lit(name).alias("metric"),
            F.col(name).cast("double").alias("value"),
            F.avg(name).over(before).alias("baseline_mean"),
            F.stddev_samp(name).over(before).alias("baseline_sd"),
        )
        for name in ALERT_METRICS
    ]
    judged = complete.select(
        "day", *series, F.count("day").over(before).alias("days"), F.sum("sessions").over(before).alias("recent"), F.array(*metrics).alias("metrics")
    ).where((F.col("days") == BASELINE_DAYS) & (F.col("recent") >= config.MIN_SEGMENT_SESSIONS))
    score = F.try_divide(F.col("value") - F.col("baseline_mean"), F.col("baseline_sd"))
    return judged.select("day", *series, F.inline("metrics")).withColumn("score", score).where(F.abs("score") > ALERT_SCORE)
