"""Journey operators that depend on event order: gap sessions, transitions, paths and
purchase transactions.

Ordered work is split by time chunk. Each (key, hour) chunk is ordered by a window on its
own, so one user or session with a large share of all rows is spread over many tasks;
chunk summaries (first and last row, counts) are then stitched in order with a second
window over at most one row per active hour of the key. The result equals a single
ordered pass over the whole key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickpath import config
from clickpath.functions.columns import param_entry, pct, session_id_param
from clickpath.operators.events import row_fingerprint

CHUNK_MICROS = 3_600_000_000  # one hour
GAP_MICROS = 1_800 * 1_000_000  # 30 minutes


def _chunk(ts: str = "ts"):
    return F.floor(F.col(ts) / F.lit(CHUNK_MICROS)).alias("chunk")


def gap_sessions(flat_micros: DataFrame, gap_micros: int = GAP_MICROS) -> DataFrame:
    """Sessions by inactivity gap: a new session starts more than `gap_micros` after the
    user's previous row (a gap of exactly the limit stays in the session)."""
    rows = flat_micros.where(F.col("user_pseudo_id").isNotNull()).select(
        "user_pseudo_id",
        F.col("event_timestamp").alias("ts"),
        "event_name",
        "ga_session_id",
    )
    rows = rows.select("*", _chunk())
    in_chunk = Window.partitionBy("user_pseudo_id", "chunk").orderBy("ts")
    prev = F.lag("ts").over(in_chunk)
    local = rows.withColumn(
        "local_start", F.when(prev.isNotNull() & ((F.col("ts") - prev) > gap_micros), 1).otherwise(0)
    ).withColumn(
        "local_cum", F.sum("local_start").over(in_chunk.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    chunks = local.groupBy("user_pseudo_id", "chunk").agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), F.sum("local_start").alias("n_local")
    )
    by_user = Window.partitionBy("user_pseudo_id").orderBy("chunk")
    prev_last = F.lag("last_ts").over(by_user)
    chunks = chunks.withColumn(
        "first_start", F.when(prev_last.isNull() | ((F.col("first_ts") - prev_last) > gap_micros), 1).otherwise(0)
    ).withColumn("chunk_starts", F.col("first_start") + F.col("n_local"))
    chunks = chunks.withColumn(
        "offset",
        F.coalesce(
            F.sum("chunk_starts").over(by_user.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ),
    ).select("user_pseudo_id", "chunk", "offset", "first_start")
    numbered = local.join(chunks, ["user_pseudo_id", "chunk"]).withColumn(
        "session_number", (F.col("offset") + F.col("first_start") + F.col("local_cum")).cast("long")
    )
    return numbered.groupBy("user_pseudo_id", "session_number").agg(
        F.timestamp_micros(F.min("ts")).alias("session_start_timestamp"),
        F.timestamp_micros(F.max("ts")).alias("session_end_timestamp"),
        F.count(F.lit(1)).alias("event_count"),
        F.countDistinct("ga_session_id").alias("distinct_session_ids"),
        F.max(F.when(F.col("event_name") == "purchase", 1).otherwise(0)).cast("long").alias("purchased"),
    )


SESSION = ("user_pseudo_id", "ga_session_id")


def event_transition_counts(flat_micros: DataFrame) -> DataFrame:
    """Transitions between consecutive events of a session, with '(start)' and '(exit)'."""
    rows = flat_micros.where(
        F.col("user_pseudo_id").isNotNull() & F.col("ga_session_id").isNotNull()
    ).select(*SESSION, F.col("event_timestamp").alias("ts"), "event_name")
    rows = rows.select("*", _chunk())
    in_chunk = Window.partitionBy(*SESSION, "chunk").orderBy("ts", "event_name")
    inner = (
        rows.select(F.col("event_name").alias("from_event"), F.lead("event_name").over(in_chunk).alias("to_event"))
        .where(F.col("to_event").isNotNull())
    )
    chunks = rows.groupBy(*SESSION, "chunk").agg(
        F.min(F.struct("ts", "event_name")).alias("first"), F.max(F.struct("ts", "event_name")).alias("last")
    )
    by_session = Window.partitionBy(*SESSION).orderBy("chunk")
    stitched = chunks.select(
        F.col("first.event_name").alias("first_name"),
        F.col("last.event_name").alias("last_name"),
        F.lag("chunk").over(by_session).isNull().alias("is_first"),
        F.lead("first.event_name").over(by_session).alias("next_first"),
    )
    boundary = stitched.select(
        F.col("last_name").alias("from_event"), F.coalesce(F.col("next_first"), F.lit("(exit)")).alias("to_event")
    )
    starts = stitched.where(F.col("is_first")).select(
        F.lit("(start)").alias("from_event"), F.col("first_name").alias("to_event")
    )
    counts = inner.unionByName(boundary).unionByName(starts).groupBy("from_event", "to_event").agg(
        F.count(F.lit(1)).alias("transitions")
    )
    leaving = Window.partitionBy("from_event")
    return counts.select(
        "from_event",
        "to_event",
        "transitions",
        F.round(F.lit(100.0) * F.col("transitions") / F.sum("transitions").over(leaving), 4).alias("share_pct"),
    )


PREFIX_STEPS = 27  # digits of base 5 that a 64-bit integer holds


def _path_steps(flat_micros: DataFrame) -> DataFrame:
    """The funnel events of each session in order, repeats in a row as one: session key, position (from 0), event_name.

    Each hour of a session is numbered by itself. Its steps then move by the number of those
    before it, and its first one is dropped if it repeats the last of the hour before.
    """
    order = {name: i for i, name in enumerate(config.STAGE_EVENTS)}
    stage = F.coalesce(*[F.when(F.col("event_name") == name, i) for name, i in order.items()])
    known = F.col("user_pseudo_id").isNotNull() & F.col("ga_session_id").isNotNull() & F.col("event_name").isin(*order)
    rows = flat_micros.where(known).select(*SESSION, F.col("event_timestamp").alias("ts"), stage.alias("stage"), "event_name").select("*", _chunk())
    in_chunk = Window.partitionBy(*SESSION, "chunk").orderBy("ts", "stage")
    steps = rows.withColumn("before", F.lag("event_name").over(in_chunk)).where("before is null or before != event_name")
    steps = steps.withColumn("step", F.row_number().over(in_chunk) - 1)

    in_session = Window.partitionBy(*SESSION).orderBy("chunk")
    chunks = steps.groupBy(*SESSION, "chunk").agg(F.count("*").alias("n"), F.min_by("event_name", "step").alias("first"), F.max_by("event_name", "step").alias("last"))
    chunks = chunks.withColumn("repeated", F.coalesce(F.col("first") == F.lag("last").over(in_session), F.lit(False)).cast("int"))
    earlier = F.sum(F.col("n") - F.col("repeated")).over(in_session.rowsBetween(Window.unboundedPreceding, -1))
    shifts = chunks.select(*SESSION, "chunk", (F.coalesce(earlier, F.lit(0)) - F.col("repeated")).alias("shift"), "repeated")
    placed = steps.join(shifts, [*SESSION, "chunk"]).where("step >= repeated")
    return placed.select(*SESSION, (F.col("step") + F.col("shift")).alias("position"), "event_name")


def funnel_path_frequencies(flat_micros: DataFrame, top: int = 50) -> DataFrame:
    """The `top` most common collapsed orders of the four funnel events within sessions.

    Sessions are counted by a hash of their path that is combined from one for each step, so
    no row holds a whole path. Only paths that can be among the first get their text, from one
    session each. Equally common paths are ordered by text, which their first steps decide
    for all but those that share them.
    """
    steps = _path_steps(flat_micros)
    in_text_order = F.array_position(F.array(*map(F.lit, sorted(config.STAGE_EVENTS))), F.col("event_name"))
    digit = F.when(F.col("position") < PREFIX_STEPS, in_text_order * F.element_at(F.array(*[F.lit(5**n) for n in reversed(range(PREFIX_STEPS))]), (F.least("position", F.lit(PREFIX_STEPS - 1)) + 1).cast("int")))
    sessions = steps.groupBy(*SESSION).agg(
        F.bit_xor(F.xxhash64("position", "event_name")).alias("hash"),
        F.count("*").cast("int").alias("path_length"),
        F.sum(digit).alias("prefix"),
        F.max(F.col("event_name") == "purchase").alias("has_purchase"),
    )
    path = ["hash", "path_length", "prefix"]
    counts = sessions.groupBy(*path).agg(F.count("*").alias("sessions"), F.count_if("has_purchase").alias("purchasing_sessions"), F.min(F.struct(*SESSION)).alias("example"))
    place = F.struct((-F.col("sessions")).alias("rarity"), "prefix")
    last = counts.select(place.alias("last")).orderBy("last").limit(top).agg(F.max("last").alias("last"))
    candidates = counts.crossJoin(F.broadcast(last)).where(place <= F.col("last")).select("*", "example.*")
    texts = steps.join(candidates.select(*SESSION, *path), list(SESSION)).groupBy(*path).agg(F.sort_array(F.collect_list(F.struct("position", "event_name"))).alias("steps"))
    named = candidates.join(texts, path).select("*", F.array_join("steps.event_name", " > ").alias("path"))

    totals = counts.agg(F.sum("sessions").alias("all_sessions"))
    rank_order = Window.orderBy(F.desc("sessions"), F.asc("path"))
    return named.orderBy(F.desc("sessions"), F.asc("path")).limit(top).crossJoin(F.broadcast(totals)).select(
        F.row_number().over(rank_order).cast("int").alias("rank"),
        "path",
        "path_length",
        "sessions",
        "purchasing_sessions",
        F.round(F.lit(100.0) * F.col("sessions") / F.col("all_sessions"), 2).alias("share_pct"),
    )


def purchase_transactions(period_events: DataFrame) -> DataFrame:
    """One row per transaction id, folding re-fired purchases; revenue counted once.

    The representative row is the earliest, then largest non-null revenue, then smallest
    user (nulls last), then smallest session id: a mergeable `min_by` over one key.
    """
    tx = F.col("ecommerce.transaction_id")
    rows = period_events.where((F.col("event_name") == "purchase") & tx.isNotNull()).select(
        tx.alias("transaction_id"),
        F.col("event_timestamp").alias("ts"),
        F.col("ecommerce.purchase_revenue_in_usd").alias("revenue"),
        "user_pseudo_id",
        session_id_param().alias("sid"),
    )
    key = F.struct(
        F.col("ts"),
        F.col("revenue").isNull(),
        -F.col("revenue"),
        F.col("user_pseudo_id").isNull(),
        F.col("user_pseudo_id"),
        F.col("sid").isNull(),
        F.col("sid"),
    )
    per_tx = rows.groupBy("transaction_id").agg(
        F.min_by(F.struct("revenue", "user_pseudo_id", "sid"), key).alias("rep"),
        F.min("ts").alias("first_ts"),
        F.count(F.lit(1)).alias("purchase_events"),
        F.countDistinct("ts").alias("distinct_fire_times"),
    )
    return per_tx.select(
        "transaction_id",
        F.col("rep.user_pseudo_id").alias("user_pseudo_id"),
        F.col("rep.sid").alias("ga_session_id"),
        F.timestamp_micros("first_ts").alias("first_purchase_timestamp"),
        F.col("rep.revenue").alias("revenue_usd"),
        "purchase_events",
        "distinct_fire_times",
    )


def revenue_reconciliation(period_events: DataFrame) -> DataFrame:
    """What lies between revenue in the sessions table and revenue counted once per transaction.

    Six steps: the first five add up to the last. Purchases are reduced to their distinct rows
    first, so that each step is a sum over those.
    """
    purchases = period_events.where(F.col("event_name") == "purchase")
    revenue = F.coalesce("ecommerce.purchase_revenue_in_usd", F.lit(0.0))
    rows = purchases.select(
        row_fingerprint(purchases).alias("row"),
        revenue.alias("revenue"),
        F.col("ecommerce.transaction_id").isNotNull().alias("has_transaction"),
        session_id_param().isNotNull().alias("has_session"),
    )
    distinct = rows.groupBy("row", "revenue", "has_transaction", "has_session").agg(F.count(F.lit(1)).alias("copies"))

    def total(name: str, copies, condition) -> list:
        counted = F.when(condition, copies).otherwise(0)
        return [
            F.coalesce(F.sum(counted), F.lit(0)).alias(f"{name}_events"),
            F.coalesce(F.sum(counted * F.col("revenue")), F.lit(0.0)).alias(f"{name}_usd"),
        ]

    sums = distinct.agg(
        *total("session", F.col("copies"), F.col("has_session")),
        *total("no_session", F.col("copies"), ~F.col("has_session")),
        *total("repeat", F.col("copies") - 1, F.lit(True)),
        *total("no_transaction", F.lit(1), ~F.col("has_transaction")),
        *total("fired", F.lit(1), F.col("has_transaction")),
    )
    once = purchase_transactions(period_events).agg(
        F.count(F.lit(1)).alias("once_events"), F.coalesce(F.sum("revenue_usd"), F.lit(0.0)).alias("once_usd")
    )
    of = lambda name: (F.col(f"{name}_events"), F.col(f"{name}_usd"))
    less = lambda a, b: tuple(x - y for x, y in zip(a, b))
    nothing = (F.lit(0), F.lit(0.0))
    steps = [
        ("sessions_table", of("session")),
        ("missing_session_id", of("no_session")),
        ("exact_repeats", less(nothing, of("repeat"))),
        ("missing_transaction_id", less(nothing, of("no_transaction"))),
        ("fired_again", less(of("once"), of("fired"))),
        ("counted_once", of("once")),
    ]
    table = [
        F.struct(F.lit(n).alias("step_order"), F.lit(name).alias("step"), events.cast("long").alias("events"), F.round(usd, 2).alias("amount_usd"))
        for n, (name, (events, usd)) in enumerate(steps, 1)
    ]
    return sums.crossJoin(once).select(F.inline(F.array(*table)))


def page_of_event() -> Column:
    """Address of the page an event happened on, without its query and fragment."""
    return F.get(F.split(param_entry("page_location")["value"]["string_value"], "[?#]", 2), 0)


def product_page_friction(period_events: DataFrame) -> DataFrame:
    """Per product page: sessions that viewed an item there, and how many went on to the cart.

    A session goes on if its last add_to_cart lies at or after its first view of the page, so
    one minimum for each page of a session and one maximum for each session suffice.
    """
    events = period_events.where(F.col("event_name").isin("view_item", "add_to_cart")).select(
        "user_pseudo_id", session_id_param().alias("ga_session_id"), "event_name", "event_timestamp", page_of_event().alias("page")
    )
    events = events.where(F.col("user_pseudo_id").isNotNull() & F.col("ga_session_id").isNotNull())
    cart_time = F.when(F.col("event_name") == "add_to_cart", F.col("event_timestamp"))
    view_time = F.when(F.col("event_name") == "view_item", F.col("event_timestamp"))
    pages = (
        events.where(F.col("page").isNotNull())
        .groupBy(*SESSION, "page")
        .agg(F.min(view_time).alias("first_view"), F.max(cart_time).alias("last_cart_here"))
        .where(F.col("first_view").isNotNull())
    )
    carts = events.where(F.col("event_name") == "add_to_cart").groupBy(*SESSION).agg(F.max("event_timestamp").alias("last_cart"))
    counts = pages.join(carts, list(SESSION), "left").groupBy("page").agg(
        F.count(F.lit(1)).alias("view_sessions"),
        F.count_if(F.col("last_cart") >= F.col("first_view")).alias("cart_sessions"),
        F.count_if(F.col("last_cart_here") >= F.col("first_view")).alias("same_page_cart_sessions"),
    )
    return counts.select(
        "*",
        (F.col("view_sessions") - F.col("cart_sessions")).alias("lost_sessions"),
        pct(F.col("cart_sessions"), F.col("view_sessions"), None).alias("view_to_cart_pct"),
    )
