"""Quantiles of session measures over any range of days, from stored daily summaries.

A summary is a KLL sketch of one day's values, which merges with those of other days. Up to
`SKETCH_SIZE` values it holds them all; beyond that it gives an observed value whose rank is
off by about 0.15% of their number.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpath import config
from clickpath.functions.columns import device_or_unknown

SKETCH_SIZE = 2000
TRAILING_DAYS = (7, 28)


def daily_summaries(sessions: DataFrame) -> DataFrame:
    """Sketches of session durations and of buying sessions' revenue: measure, session_date, device_category, sessions, sketch."""
    values = {"session_duration_seconds": F.col("session_duration_seconds"), "purchase_revenue_usd": F.when(F.col("purchased") == 1, F.col("purchase_revenue_usd"))}
    measures = F.array(*[F.struct(F.lit(name).alias("measure"), value.cast("double").alias("value")) for name, value in values.items()])
    rows = sessions.select("session_date", device_or_unknown().alias("device_category"), F.inline(measures)).where("value is not null")
    return rows.groupBy("measure", "session_date", "device_category").agg(F.count("*").alias("sessions"), F.kll_sketch_agg_double("value", F.lit(SKETCH_SIZE)).alias("sketch"))


def trailing_quantiles(summaries: DataFrame, ranges: Sequence[int] = TRAILING_DAYS, start: str = config.PERIOD_START, end: str = config.PERIOD_END) -> DataFrame:
    """Median and 90th percentile over every range of so many days within the period, per device and for all together.

    Reads the summaries only. Each of them joins the ranges that its day lies in.
    """
    first, last = (F.to_date(F.lit(day), "yyyyMMdd") for day in (start, end))
    windows = F.explode(F.array(*map(F.lit, ranges))).alias("range_days")
    from_day = F.greatest("session_date", F.date_add(first, F.col("range_days") - 1))
    to_day = F.least(last, F.date_add("session_date", F.col("range_days") - 1))
    days = F.explode(F.when(from_day <= to_day, F.sequence(from_day, to_day))).alias("last_day")
    covered = summaries.select("*", windows).select("measure", "range_days", days, F.explode(F.array("device_category", F.lit("all"))).alias("device_category"), "sessions", "sketch")
    merged = covered.groupBy("measure", "range_days", "last_day", "device_category").agg(F.sum("sessions").alias("sessions"), F.kll_merge_agg_double("sketch").alias("sketch"))

    # The least value whose rank reaches the share; a share a little smaller rules out rounding.
    quantile = lambda share: F.kll_sketch_get_quantile_double("sketch", F.lit(share - 1e-12))
    return merged.select("measure", "range_days", "last_day", "device_category", "sessions", quantile(0.5).alias("median"), quantile(0.9).alias("p90"))
