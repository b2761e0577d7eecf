"""Event-level operators over the raw nested export: flattening, profiles and defect counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickpath import config
from clickpath.functions.sketches import approx_distinct
from clickpath.functions.columns import (
    export_day_date,
    local_date_of_micros,
    micros_to_timestamp,
    session_id_param,
    valid_export_day,
)



def flat_event_columns(keep_micros: bool = False) -> list:
    """Projection from the nested export to one typed, defaulted row per event.

    With `keep_micros` the timestamp stays as epoch microseconds (cheaper to aggregate)
    and the export day stays as text.
    """
    ts = F.col("event_timestamp")
    return [
        (F.col("event_date") if keep_micros else export_day_date(F.col("event_date"))).alias("event_date"),
        (ts if keep_micros else micros_to_timestamp(ts)).alias("event_timestamp"),
        F.col("event_name"),
        F.col("user_pseudo_id"),
        session_id_param().alias("ga_session_id"),
        F.col("device.category").alias("device_category"),
        F.col("device.operating_system").alias("operating_system"),
        F.col("geo.country").alias("country"),
        F.coalesce(F.col("traffic_source.source"), F.lit(config.DEFAULT_SOURCE)).alias("traffic_source"),
        F.coalesce(F.col("traffic_source.medium"), F.lit(config.DEFAULT_MEDIUM)).alias("traffic_medium"),
        F.coalesce(F.col("traffic_source.name"), F.lit(config.DEFAULT_CAMPAIGN)).alias("campaign_name"),
        F.coalesce(F.col("ecommerce.purchase_revenue_in_usd"), F.lit(config.DEFAULT_REVENUE)).alias(
            "purchase_revenue_usd"
        ),
    ]


def flatten_events(events: DataFrame, keep_micros: bool = False) -> DataFrame:
    """One typed row per event of an export already restricted to the period.

    Context defaults: source '(direct)', medium '(none)', campaign '(not set)', revenue 0.
    Device, operating system and country keep their nulls. No row is dropped.
    """
    return events.select(*flat_event_columns(keep_micros))


def event_profile(events: DataFrame) -> DataFrame:
    """Per event name: rows, distinct users, first and last valid export day."""
    day = export_day_date(F.col("event_date"))
    return (
        events.groupBy("event_name")
        .agg(
            F.count(F.lit(1)).alias("event_count"),
            F.countDistinct("user_pseudo_id").alias("unique_users"),
            F.min(day).alias("first_event_date"),
            F.max(day).alias("last_event_date"),
        )
        .orderBy(F.desc("event_count"), F.asc("event_name"))
    )


def approx_event_profile(events: DataFrame) -> DataFrame:
    """Event profile whose distinct-user count comes from a mergeable Theta sketch.

    The sketch keeps up to 2^14 hashes per event name: smaller user sets are counted
    exactly, larger ones with about 0.8% relative standard error.
    """
    day = export_day_date(F.col("event_date"))
    return (
        events.groupBy("event_name")
        .agg(
            F.count(F.lit(1)).alias("event_count"),
            approx_distinct("user_pseudo_id").alias("unique_users"),
            F.min(day).alias("first_event_date"),
            F.max(day).alias("last_event_date"),
        )
        .orderBy(F.desc("event_count"), F.asc("event_name"))
    )


def event_param_profile(events: DataFrame) -> DataFrame:
    """Per parameter key: events carrying it, entries, and entries per value slot."""
    entries = events.select(F.posexplode("event_params").alias("pos", "p"), "event_params")
    key = F.col("p.key")
    # An entry is the first of its key in the row when no earlier entry has the same key
    # (null keys compare equal); counting first entries gives rows carrying the key with a
    # single aggregation on `key`, partially combined on the map side.
    earlier = F.slice(F.col("event_params"), F.lit(1), F.col("pos"))
    is_first = F.size(F.filter(earlier, lambda q: q["key"].eqNullSafe(key))) == 0
    return entries.groupBy(key.alias("key")).agg(
        F.count_if(is_first).alias("events_with_key"),
        F.count(F.lit(1)).alias("entries"),
        F.count("p.value.string_value").alias("string_values"),
        F.count("p.value.int_value").alias("int_values"),
        F.count("p.value.float_value").alias("float_values"),
        F.count("p.value.double_value").alias("double_values"),
    )


def late_arrival_profile(events: DataFrame) -> DataFrame:
    """Rows per (export day, lag in days behind the local day of the event time)."""
    valid = events.where(valid_export_day(F.col("event_date")))
    day = F.to_date(F.col("event_date"), "yyyyMMdd")
    lag = F.datediff(day, local_date_of_micros(F.col("event_timestamp")))
    return (
        valid.select(day.alias("event_date"), lag.cast("int").alias("lag_days"))
        .groupBy("event_date", "lag_days")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def top_users_by_events(events: DataFrame, limit: int = 20) -> DataFrame:
    """The `limit` users with most raw rows, with their distinct session ids (any day)."""
    per_user = (
        events.where(F.col("user_pseudo_id").isNotNull())
        .select("user_pseudo_id", session_id_param().alias("sid"))
        .groupBy("user_pseudo_id")
        .agg(F.count(F.lit(1)).alias("events"), F.countDistinct("sid").alias("sessions"))
    )
    ranked = per_user.orderBy(F.desc("events"), F.asc("user_pseudo_id")).limit(limit)
    order = Window.orderBy(F.desc("events"), F.asc("user_pseudo_id"))
    return ranked.select(
        F.row_number().over(order).cast("int").alias("rank"), "user_pseudo_id", "events", "sessions"
    )


def event_quarantine(events: DataFrame, start: str = config.PERIOD_START, end: str = config.PERIOD_END) -> DataFrame:
    """Every raw row the session build rejects, with the first reason that applies.

    The session build keeps rows whose export day lies in the period by string order and
    that carry a session id. A row that is in range by string order but not a valid date
    would be kept by the build, so only invalid rows outside the string range are
    reported as malformed; the law kept + quarantined = input then holds exactly.
    """
    day = F.col("event_date")
    in_range = F.coalesce(day.between(F.lit(start), F.lit(end)), F.lit(False))
    has_session = session_id_param().isNotNull()
    reason = (
        F.when(~valid_export_day(day) & ~(in_range & has_session), F.lit("malformed_date"))
        .when(~in_range, F.lit("outside_period"))
        .when(~has_session, F.lit("missing_session_id"))
    )
    return (
        events.select("event_date", "event_timestamp", "event_name", "user_pseudo_id", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def dedupe_events(events: DataFrame) -> DataFrame:
    """Distinct rows of the export, comparing every column including nested ones."""
    return events.dropDuplicates()


def _session_entries() -> dict:
    entries = F.filter(F.col("event_params"), lambda p: p["key"] == F.lit(config.SESSION_ID_KEY))
    first = F.get(entries, 0)
    return {
        "entries": entries,
        "first": first,
        "n_entries": F.size(entries),
        "distinct_ints": F.size(
            F.array_distinct(F.filter(F.transform(entries, lambda p: p["value"]["int_value"]), lambda v: v.isNotNull()))
        ),
    }


def validation_indicators(start: str = config.PERIOD_START, end: str = config.PERIOD_END) -> dict:
    """Per-row 0/1 indicator expressions of every known export defect."""
    s = _session_entries()
    day = F.col("event_date")
    valid = valid_export_day(day)
    name = F.col("event_name")
    revenue = F.col("ecommerce.purchase_revenue_in_usd")
    purchase = name == F.lit("purchase")
    category = F.col("device.category")
    first_int = s["first"]["value"]["int_value"]
    first_str = s["first"]["value"]["string_value"]
    local_day = local_date_of_micros(F.col("event_timestamp"))
    return {
        "malformed_event_date": ~valid,
        "outside_period_rows": valid & ((day < F.lit(start)) | (day > F.lit(end))),
        "missing_session_id": first_int.isNull(),
        "string_session_id": s["first"].isNotNull() & first_int.isNull() & first_str.isNotNull(),
        "repeated_session_id_key": s["n_entries"] >= 2,
        "conflicting_session_id": s["distinct_ints"] >= 2,
        "null_user_rows": F.col("user_pseudo_id").isNull(),
        "late_rows": valid & (F.try_to_date(day, "yyyyMMdd") > local_day),
        "purchase_null_revenue": purchase & revenue.isNull(),
        "purchase_negative_revenue": purchase & (revenue < 0),
        "non_purchase_revenue": ~purchase & revenue.isNotNull(),
        "unlisted_device_rows": category.isNotNull() & ~category.isin(*config.DEVICE_LEVELS),
    }


VALIDATION_METRICS = (
    "total_rows",
    "exact_duplicate_rows",
    "malformed_event_date",
    "outside_period_rows",
    "missing_session_id",
    "string_session_id",
    "repeated_session_id_key",
    "conflicting_session_id",
    "null_user_rows",
    "late_rows",
    "purchase_null_revenue",
    "purchase_negative_revenue",
    "non_purchase_revenue",
    "refired_transactions",
    "unlisted_device_rows",
)


def row_fingerprint(events: DataFrame) -> Column:
    """SHA-256 of the whole row as JSON (nulls written out): equal rows, equal prints."""
    payload = F.to_json(F.struct(*[F.col(c) for c in events.columns]), {"ignoreNullFields": "false"})
    return F.sha2(payload, 256)


def metrics_to_rows(one_row: DataFrame, names, value_type: str = "long") -> DataFrame:
    """Turn a one-row DataFrame of named metrics into (metric, value) rows, in order."""
    pairs = ", ".join(f"'{n}', cast(`{n}` as {value_type})" for n in names)
    return one_row.selectExpr(f"stack({len(names)}, {pairs}) as (metric, value)")


def validation_report(events: DataFrame, start: str = config.PERIOD_START, end: str = config.PERIOD_END) -> DataFrame:
    """Count the known defects of the export, one (metric, value) row each."""
    indicators = validation_indicators(start, end)
    row_counts = events.agg(
        F.count(F.lit(1)).alias("total_rows"),
        *[F.count_if(expr).alias(name) for name, expr in indicators.items()],
    )
    distinct_rows = events.select(row_fingerprint(events)).distinct().agg(F.count(F.lit(1)).alias("distinct_rows"))
    tx = F.col("ecommerce.transaction_id")
    transactions = events.where((F.col("event_name") == F.lit("purchase")) & tx.isNotNull()).agg(
        (F.count(F.lit(1)) - F.countDistinct(tx)).alias("refired_transactions")
    )
    combined = row_counts.crossJoin(distinct_rows).crossJoin(transactions).withColumn(
        "exact_duplicate_rows", F.col("total_rows") - F.col("distinct_rows")
    )
    return metrics_to_rows(combined, VALIDATION_METRICS)
