"""Signs that a channel's conversion comes from how visits were measured, not from the visitors."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickpath import config
from clickpath.functions.columns import MICROS_PER_DAY, flag, pct, source_medium_label

CONTINUED_WITHIN_SECONDS = 1800


def measurement_aggregates() -> tuple:
    """What the audit needs of a session's events beyond the session rollup."""
    name = F.col("event_name")
    later_step = F.min(F.when(name.isin(*config.STAGE_EVENTS[1:]), F.col("event_timestamp")))
    return flag(name == "session_start").alias("has_session_start"), later_step.alias("first_later_step")


def continued_sessions(sessions: DataFrame) -> DataFrame:
    """Add `continued`: an earlier session of the user ended at most 30 minutes before this one began, or later.

    Sessions meet by user and day; of the days before, only the latest end counts.
    """
    rows = sessions.withColumn("start_us", F.unix_micros("session_start_timestamp")).withColumn("start_day", F.floor(F.col("start_us") / MICROS_PER_DAY))
    same_day = Window.partitionBy("user_pseudo_id", "start_day").orderBy("start_us").rangeBetween(Window.unboundedPreceding, -1)
    days_before = Window.partitionBy("user_pseudo_id").orderBy("start_day").rowsBetween(Window.unboundedPreceding, -1)
    days = rows.groupBy("user_pseudo_id", "start_day").agg(F.max("end_us").alias("last_end"))
    days = days.select("user_pseudo_id", "start_day", F.max("last_end").over(days_before).alias("end_on_days_before"))
    rows = rows.withColumn("end_on_same_day", F.max("end_us").over(same_day)).join(days, ["user_pseudo_id", "start_day"])
    last_end = F.greatest("end_on_same_day", "end_on_days_before")
    return rows.withColumn("continued", F.coalesce(last_end >= F.col("start_us") - CONTINUED_WITHIN_SECONDS * 1_000_000, F.lit(False)))


def channel_measurement_audit(session_stages: DataFrame) -> DataFrame:
    """Per source / medium: conversion of all sessions with a product view, and of those measured soundly.

    `session_stages` also need end_us, first_event, has_session_start and `midway` (a later
    funnel event came before the first product view). Besides such sessions, those without a
    session_start and those that continue an earlier one are suspect: one visit was cut in two.
    """
    viewed = continued_sessions(session_stages.where(F.col("user_pseudo_id").isNotNull())).where("in_funnel = 1")
    signs = {"continued": F.col("continued"), "headless": F.col("has_session_start") == 0, "midway": F.coalesce("midway", F.lit(False))}
    rows = viewed.select(source_medium_label("first_event.traffic_source", "first_event.traffic_medium").alias("source_medium"), "purchased", *[sign.alias(name) for name, sign in signs.items()])
    rows = rows.withColumn("sound", ~(F.col("continued") | F.col("headless") | F.col("midway")))
    counts = rows.groupBy("source_medium").agg(
        F.count("*").alias("product_view_sessions"),
        F.sum("purchased").alias("purchase_sessions"),
        *[F.count_if(name).alias(f"{name}_sessions") for name in (*signs, "sound")],
        F.count_if(F.col("sound") & (F.col("purchased") == 1)).alias("sound_purchases"),
    )
    return counts.select(
        *counts.columns[:-1],
        pct(F.col("purchase_sessions"), F.col("product_view_sessions"), None).alias("conversion_pct"),
        pct(F.col("sound_purchases"), F.col("sound_sessions"), None).alias("sound_conversion_pct"),
    )
