"""Column expressions shared by the jobs: parameter lookup, dates, labels and rates.

All are built-in Spark expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickpath import config

MICROS_PER_DAY = 86_400_000_000


def param_entry(key: str, params: str = "event_params") -> Column:
    """First entry of the parameter bag whose key is exactly `key` (null if none)."""
    return F.get(F.filter(F.col(params), lambda p: p["key"] == F.lit(key)), 0)


def session_id_param(params: str = "event_params") -> Column:
    """Session id: int_value of the first `ga_session_id` entry; null when absent or unset."""
    return param_entry(config.SESSION_ID_KEY, params)["value"]["int_value"]


def session_key_text(user: Column, session: Column) -> Column:
    """`user-session` text id; null when the user is null (concat propagates nulls)."""
    return F.concat(user, F.lit("-"), session.cast("string"))


def valid_export_day(day: Column) -> Column:
    """True when `day` is eight digits that form a real calendar date yyyyMMdd."""
    return F.coalesce(
        F.regexp_like(day, F.lit(r"^[0-9]{8}$")) & F.try_to_date(day, "yyyyMMdd").isNotNull(),
        F.lit(False),
    )


def export_day_date(day: Column) -> Column:
    """Export day text parsed as a date; null when it is not a valid yyyyMMdd date."""
    return F.when(valid_export_day(day), F.try_to_date(day, "yyyyMMdd"))


def micros_to_timestamp(micros: Column) -> Column:
    return F.timestamp_micros(micros)


def local_date_of_micros(micros: Column, offset_hours: int = config.LOCAL_UTC_OFFSET_HOURS) -> Column:
    """Calendar date of an epoch-microsecond instant in a fixed-offset zone."""
    shifted = micros + F.lit(offset_hours * 3_600_000_000)
    return F.date_from_unix_date(F.floor(shifted / F.lit(MICROS_PER_DAY)).cast("int"))


def seconds_between_micros(later: Column, earlier: Column) -> Column:
    """Exact difference in seconds, as a double."""
    return (later - earlier).cast("double") / F.lit(1_000_000.0)


def round_seconds_half_up(micros_diff: Column, places: int = 2) -> Column:
    """Microsecond difference in seconds, rounded half up exactly (decimal arithmetic)."""
    seconds = micros_diff.cast("decimal(38,0)") / F.lit(1_000_000).cast("decimal(38,0)")
    return F.round(seconds, places).cast("double")


def source_medium_label(source: str = "traffic_source", medium: str = "traffic_medium") -> Column:
    """`source / medium` label of a session, exact text."""
    return F.concat(F.col(source), F.lit(" / "), F.col(medium))


def device_or_unknown(device: str = "device_category") -> Column:
    return F.coalesce(F.col(device), F.lit(config.UNKNOWN_DEVICE))


def normalised(text: Column) -> Column:
    """Lower case without white space of any kind at either end."""
    return F.lower(F.regexp_replace(text, r"^[\s\p{Z}]+|[\s\p{Z}]+$", ""))


def traffic_group(label: Column) -> Column:
    """Traffic group of the purchase model, by exact source / medium label."""
    expr = None
    for text, group in config.TRAFFIC_GROUPS:
        expr = F.when(label == F.lit(text), F.lit(group)) if expr is None else expr.when(label == F.lit(text), F.lit(group))
    return expr.otherwise(F.lit(config.OTHER_TRAFFIC_GROUP))


def pct(numerator: Column, denominator: Column, places: int | None = 2) -> Column:
    """100 * numerator / denominator, null on a zero or null divisor, optionally rounded."""
    value = F.try_divide(F.lit(100.0) * numerator.cast("double"), denominator.cast("double"))
    return F.round(value, places) if places is not None else value


def flag(condition: Column) -> Column:
    """1 when the condition holds for any row of the group, else 0 (as bigint)."""
    return F.max(F.when(condition, F.lit(1)).otherwise(F.lit(0))).cast("long")
