"""Segment breakdowns of the ordered funnel: summaries, Wilson intervals, lift and rankings.

All segment work starts from the funnel table (one row per session with a product view)
and reduces it with one grouping-sets aggregate, so the two segment types cost one
shuffle of partially aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpath import config
from clickpath.functions.columns import device_or_unknown, normalised, pct, source_medium_label
from clickpath.functions.joins import bounded_broadcast
from clickpath.functions.stats import wilson_bounds_pct
from clickpath.operators.funnel import breakdown_counts

SUMMARY_COLUMNS = (
    "segment_type",
    "segment_value",
    "product_view_sessions",
    "cart_sessions",
    "checkout_sessions",
    "purchase_sessions",
    "view_to_cart_conversion_pct",
    "cart_to_checkout_conversion_pct",
    "checkout_to_purchase_conversion_pct",
    "view_to_purchase_conversion_pct",
    "view_to_cart_dropoff_sessions",
    "view_to_cart_dropoff_pct",
    "purchase_revenue_usd",
    "revenue_per_product_view_session_usd",
)

LEADERBOARD_COLUMNS = (
    "segment_value",
    "product_view_sessions",
    "purchase_sessions",
    "view_to_purchase_conversion_pct",
    "view_to_purchase_ci_lower_pct",
    "view_to_purchase_ci_upper_pct",
    "revenue_per_product_view_session_usd",
)


def segment_counts(funnel_with_revenue: DataFrame) -> DataFrame:
    """Unfiltered per-segment counts and completed-funnel revenue for both segment types.

    Input: funnel rows with `purchase_revenue_usd`, the whole session's revenue.
    """
    seg = funnel_with_revenue.select(
        device_or_unknown().alias("device_value"),
        source_medium_label().alias("source_value"),
        "added_to_cart",
        "began_checkout",
        "purchased",
        F.when(F.col("purchased") == 1, F.col("purchase_revenue_usd")).otherwise(F.lit(0.0)).alias("revenue"),
    )
    counts = seg.groupingSets([["device_value"], ["source_value"]], "device_value", "source_value").agg(
        F.count(F.lit(1)).alias("product_view_sessions"),
        F.sum("added_to_cart").alias("cart_sessions"),
        F.sum("began_checkout").alias("checkout_sessions"),
        F.sum("purchased").alias("purchase_sessions"),
        F.sum("revenue").alias("revenue_sum"),
        F.grouping("source_value").alias("is_device"),
    )
    return counts.select(
        F.when(F.col("is_device") == 1, F.lit(config.DEVICE_SEGMENT)).otherwise(F.lit(config.SOURCE_SEGMENT)).alias(
            "segment_type"
        ),
        F.when(F.col("is_device") == 1, F.col("device_value")).otherwise(F.col("source_value")).alias("segment_value"),
        "product_view_sessions",
        "cart_sessions",
        "checkout_sessions",
        "purchase_sessions",
        "revenue_sum",
    )


def _rates(view, cart, checkout, purchase) -> list:
    return [
        pct(cart, view).alias("view_to_cart_conversion_pct"),
        pct(checkout, cart).alias("cart_to_checkout_conversion_pct"),
        pct(purchase, checkout).alias("checkout_to_purchase_conversion_pct"),
        pct(purchase, view).alias("view_to_purchase_conversion_pct"),
    ]


def segment_summary(counts: DataFrame, min_sessions: int = config.MIN_SEGMENT_SESSIONS) -> DataFrame:
    """Reported segments (at least `min_sessions` funnel sessions) with rates and revenue."""
    view, cart, checkout, purchase = (
        F.col("product_view_sessions"),
        F.col("cart_sessions"),
        F.col("checkout_sessions"),
        F.col("purchase_sessions"),
    )
    return counts.where(view >= min_sessions).select(
        "segment_type",
        "segment_value",
        view.cast("long").alias("product_view_sessions"),
        cart.cast("long").alias("cart_sessions"),
        checkout.cast("long").alias("checkout_sessions"),
        purchase.cast("long").alias("purchase_sessions"),
        *_rates(view, cart, checkout, purchase),
        (view - cart).cast("long").alias("view_to_cart_dropoff_sessions"),
        pct(view - cart, view).alias("view_to_cart_dropoff_pct"),
        F.round(F.col("revenue_sum"), 2).alias("purchase_revenue_usd"),
        F.round(F.try_divide(F.col("revenue_sum"), view.cast("double")), 2).alias(
            "revenue_per_product_view_session_usd"
        ),
    )


def overall_rate(funnel: DataFrame) -> DataFrame:
    """One row: view-to-purchase rate over every funnel session (p0)."""
    return funnel.agg(
        F.try_divide(F.sum("purchased").cast("double"), F.count(F.lit(1)).cast("double")).alias("overall_rate")
    )


def segment_statistics(counts: DataFrame, funnel: DataFrame, min_sessions: int = config.MIN_SEGMENT_SESSIONS) -> DataFrame:
    """Reported segments with Wilson intervals and difference and lift against p0."""
    summary = segment_summary(counts, min_sessions)
    n = F.col("product_view_sessions")
    k = F.col("purchase_sessions")
    lower, upper = wilson_bounds_pct(k, n)
    p = F.try_divide(k.cast("double"), n.cast("double"))
    p0 = F.col("overall_rate")
    # The overall rate is a single row, so broadcasting it is bounded by construction.
    with_p0 = summary.crossJoin(F.broadcast(overall_rate(funnel)))
    return with_p0.select(
        *SUMMARY_COLUMNS[:10],
        lower.alias("view_to_purchase_ci_lower_pct"),
        upper.alias("view_to_purchase_ci_upper_pct"),
        F.round(F.lit(100.0) * (p - p0), 2).alias("difference_vs_overall_percentage_points"),
        F.when(p0 != 0, F.round(F.lit(100.0) * (F.try_divide(p, p0) - F.lit(1.0)), 2)).alias(
            "relative_lift_vs_overall_pct"
        ),
        "purchase_revenue_usd",
        "revenue_per_product_view_session_usd",
    )


def device_leaderboard(statistics: DataFrame) -> DataFrame:
    """Device segments ranked by view-to-purchase conversion."""
    return (
        statistics.where(F.col("segment_type") == F.lit(config.DEVICE_SEGMENT))
        .orderBy(F.desc("view_to_purchase_conversion_pct"), F.asc("segment_value"))
        .select(*LEADERBOARD_COLUMNS)
    )


def channel_leaderboard(statistics: DataFrame, exclude: str = config.OBFUSCATED_LABEL) -> DataFrame:
    """Source / medium segments ranked by conversion, without obfuscated traffic."""
    return (
        statistics.where(
            (F.col("segment_type") == F.lit(config.SOURCE_SEGMENT)) & (F.col("segment_value") != F.lit(exclude))
        )
        .orderBy(F.desc("view_to_purchase_conversion_pct"), F.asc("segment_value"))
        .select(*LEADERBOARD_COLUMNS)
    )


def segment_stage_dropoff(summary: DataFrame) -> DataFrame:
    """Each reported segment's funnel in long form, one row per stage."""
    counts = [F.col(c) for c in ("product_view_sessions", "cart_sessions", "checkout_sessions", "purchase_sessions")]
    structs = []
    for i, name in enumerate(config.STAGE_NAMES):
        structs.append(
            F.struct(
                F.lit(i + 1).cast("long").alias("stage_order"),
                F.lit(name).alias("stage_name"),
                counts[i].cast("long").alias("sessions"),
                (F.lit(100.0) if i == 0 else pct(counts[i], counts[i - 1])).alias("conversion_from_previous_pct"),
                (F.lit(None).cast("long") if i == 3 else (counts[i] - counts[i + 1]).cast("long")).alias(
                    "dropoff_to_next_stage"
                ),
            )
        )
    return summary.select("segment_type", "segment_value", F.inline(F.array(*structs)))


def segment_coverage(counts: DataFrame, funnel: DataFrame, min_sessions: int = config.MIN_SEGMENT_SESSIONS) -> DataFrame:
    """Per segment type: funnel sessions, reported and suppressed sessions and segments."""
    n = F.col("product_view_sessions")
    reported = n >= min_sessions
    per_type = counts.groupBy("segment_type").agg(
        F.coalesce(F.sum(F.when(reported, n)), F.lit(0)).cast("long").alias("reported_sessions"),
        F.count_if(reported).alias("reported_segments"),
        F.count_if(~reported).alias("suppressed_segments"),
    )
    total = funnel.agg(F.count(F.lit(1)).alias("funnel_sessions"))
    types = funnel.sparkSession.createDataFrame(
        [(config.DEVICE_SEGMENT,), (config.SOURCE_SEGMENT,)], "segment_type string"
    )
    joined = types.join(per_type, "segment_type", "left").crossJoin(F.broadcast(total))
    return joined.select(
        "segment_type",
        "funnel_sessions",
        F.coalesce(F.col("reported_sessions"), F.lit(0)).cast("long").alias("reported_sessions"),
        (F.col("funnel_sessions") - F.coalesce(F.col("reported_sessions"), F.lit(0))).cast("long").alias(
            "suppressed_sessions"
        ),
        F.coalesce(F.col("reported_segments"), F.lit(0)).cast("long").alias("reported_segments"),
        F.coalesce(F.col("suppressed_segments"), F.lit(0)).cast("long").alias("suppressed_segments"),
    )


def channel_lookup(channel_map: DataFrame) -> DataFrame:
    """Exact (source, medium) -> channel_group lookup, one row per pair, size-checked."""
    pairs = channel_map.select("source", "medium", "channel_group").dropDuplicates(["source", "medium"])
    return bounded_broadcast(pairs)


def with_channel_group(frame: DataFrame, channel_map: DataFrame) -> DataFrame:
    """Add `channel_group` by exact source/medium match; 'Other identified' otherwise."""
    lookup = channel_lookup(channel_map).select(
        F.col("source").alias("_src"), F.col("medium").alias("_med"), F.col("channel_group").alias("_group")
    )
    joined = frame.join(
        lookup,
        (frame["traffic_source"] == lookup["_src"]) & (frame["traffic_medium"] == lookup["_med"]),
        "left",
    )
    return joined.withColumn(
        "channel_group", F.coalesce(F.col("_group"), F.lit(config.OTHER_TRAFFIC_GROUP))
    ).drop("_src", "_med", "_group")


def channel_group_summary(funnel_with_revenue: DataFrame, channel_map: DataFrame) -> DataFrame:
    """Ordered funnel counts, conversion and completed-funnel revenue per channel group."""
    grouped = with_channel_group(funnel_with_revenue, channel_map)
    agg = grouped.groupBy("channel_group").agg(
        F.count(F.lit(1)).alias("product_view_sessions"),
        F.sum("added_to_cart").alias("cart_sessions"),
        F.sum("began_checkout").alias("checkout_sessions"),
        F.sum("purchased").alias("purchase_sessions"),
        F.sum(F.when(F.col("purchased") == 1, F.col("purchase_revenue_usd")).otherwise(F.lit(0.0))).alias("rev"),
    )
    return agg.select(
        "channel_group",
        "product_view_sessions",
        "cart_sessions",
        "checkout_sessions",
        "purchase_sessions",
        pct(F.col("purchase_sessions"), F.col("product_view_sessions")).alias("view_to_purchase_pct"),
        F.round(F.col("rev"), 2).alias("purchase_revenue_usd"),
    )


def device_channel_cross_summary(funnel: DataFrame, channel_map: DataFrame) -> DataFrame:
    """View-to-purchase conversion per (device category, channel group)."""
    grouped = with_channel_group(funnel, channel_map).withColumn("device_category", device_or_unknown())
    agg = grouped.groupBy("device_category", "channel_group").agg(
        F.count(F.lit(1)).alias("product_view_sessions"), F.sum("purchased").alias("purchase_sessions")
    )
    return agg.select(
        "device_category",
        "channel_group",
        "product_view_sessions",
        "purchase_sessions",
        pct(F.col("purchase_sessions"), F.col("product_view_sessions")).alias("view_to_purchase_pct"),
    )


def channel_map_coverage(sessions: DataFrame, channel_map: DataFrame) -> DataFrame:
    """Which session (source, medium) pairs map to a channel group, and near misses."""
    pairs = sessions.groupBy("traffic_source", "traffic_medium").agg(
        F.count(F.lit(1)).alias("sessions"), F.countDistinct("user_pseudo_id").alias("users")
    )
    exact = channel_lookup(channel_map).select(
        F.col("source").alias("_src"), F.col("medium").alias("_med"), F.col("channel_group").alias("_group")
    )
    near = bounded_broadcast(
        channel_map.select(
            normalised(F.col("source")).alias("_nsrc"),
            normalised(F.col("medium")).alias("_nmed"),
            F.col("channel_group"),
        )
        .groupBy("_nsrc", "_nmed")
        .agg(F.min("channel_group").alias("_near"))
    )
    joined = pairs.join(
        exact, (pairs["traffic_source"] == exact["_src"]) & (pairs["traffic_medium"] == exact["_med"]), "left"
    ).join(
        near,
        (normalised(pairs["traffic_source"]) == near["_nsrc"])
        & (normalised(pairs["traffic_medium"]) == near["_nmed"]),
        "left",
    )
    mapped = F.col("_group").isNotNull()
    return joined.select(
        "traffic_source",
        "traffic_medium",
        "sessions",
        "users",
        mapped.alias("mapped"),
        F.coalesce(F.col("_group"), F.lit(config.OTHER_TRAFFIC_GROUP)).alias("channel_group"),
        F.when(~mapped, F.col("_near")).alias("near_match_group"),
    )


def conversion_change_drivers(funnel: DataFrame) -> DataFrame:
    """What each segment adds to the change of purchase conversion from one month to the next, in percentage points.

    A segment (device and source / medium) acts through its share of the sessions, when it
    converts better or worse than the rest, and through its own conversion. All effects of a
    month add up to the change. The last month of the table has no month after it, and the
    first none before.
    """
    months = funnel.where(F.col("session_date").isNotNull()).groupBy(
        F.trunc("session_date", "month").alias("month"), device_or_unknown().alias("device_category"), source_medium_label().alias("source_medium")
    ).agg(F.count("*").alias("n"), F.sum("purchased").alias("k"))
    counts = lambda month, before, after: F.struct(
        month.alias("month"), (F.col("n") * before).alias("previous_sessions"), (F.col("n") * after).alias("sessions"), (F.col("k") * before).alias("previous_purchases"), (F.col("k") * after).alias("purchases")
    )
    both = F.array(counts(F.col("month"), 0, 1), counts(F.to_date(F.add_months("month", 1)), 1, 0))
    sums = [F.sum(name).cast("long").alias(name) for name in ("previous_sessions", "sessions", "previous_purchases", "purchases")]
    segments = months.select("device_category", "source_medium", F.inline(both)).groupBy("month", "device_category", "source_medium").agg(*sums)
    totals = segments.groupBy("month").agg(*[F.sum(name).cast("double").alias(f"all_{name}") for name in ("previous_sessions", "sessions", "previous_purchases", "purchases")])
    totals = totals.where("all_previous_sessions > 0 and all_sessions > 0")  # a row for each month

    rate = lambda k, n: F.try_divide(F.col(k).cast("double"), F.col(n).cast("double"))
    s0, s1 = rate("previous_sessions", "all_previous_sessions"), rate("sessions", "all_sessions")
    whole = (rate("all_previous_purchases", "all_previous_sessions") + rate("all_purchases", "all_sessions")) / 2
    own = (rate("previous_purchases", "previous_sessions"), rate("purchases", "sessions"))
    p0, p1 = F.coalesce(*own), F.coalesce(*reversed(own))
    return segments.join(F.broadcast(totals), "month").select(
        *segments.columns, (100 * (s1 - s0) * ((p0 + p1) / 2 - whole)).alias("mix_effect_pp"), (100 * (p1 - p0) * (s0 + s1) / 2).alias("rate_effect_pp")
    )
