"""What visitors do between filling the cart and leaving, against those who buy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpath.functions.columns import pct
from clickpath.functions.joins import bounded_broadcast
from clickpath.operators.funnel import hour_of
from clickpath.operators.sessions import SESSION_KEY

MIN_SHARE_PCT = 10


def cart_tails(flat_micros: DataFrame) -> DataFrame:
    """The events of each session from its first add_to_cart up to the purchase after it.

    Returns the session's key, bought, hour, at (time and name, which order the events; equal
    ones count as one), event_name, and opening (true for that first add_to_cart). Events meet
    what is known of their session by hour, so that no task gets a long session whole.
    """
    known = F.col("user_pseudo_id").isNotNull() & F.col("ga_session_id").isNotNull()
    events = flat_micros.where(known).select(*SESSION_KEY, hour_of(F.col("event_timestamp")), F.struct("event_timestamp", "event_name").alias("at"), "event_name")
    in_hour = [*SESSION_KEY, "hour"]
    carts = events.where("event_name = 'add_to_cart'").groupBy(*SESSION_KEY).agg(F.min("at").alias("cart"))
    hours = events.select(in_hour).distinct().join(carts, list(SESSION_KEY))
    purchases = events.where("event_name = 'purchase'").join(hours, in_hour).where("at > cart").groupBy(*SESSION_KEY).agg(F.min("at").alias("purchase"))
    tails = events.join(hours.join(purchases, list(SESSION_KEY), "left"), in_hour).where("at >= cart and (purchase is null or at < purchase)")
    return tails.select(*SESSION_KEY, F.col("purchase").isNotNull().alias("bought"), "hour", "at", "event_name", (F.col("at") == F.col("cart")).alias("opening")).distinct()


def cart_exit_sequences(tails: DataFrame, min_share_pct: float = MIN_SHARE_PCT) -> DataFrame:
    """Sequences of up to three events, with or without others between, in the tails of at least this share of sessions left without buying.

    `tails` are read several times and should be a stored table. Only names that are frequent
    by themselves can be part of a frequent sequence. For those, a session needs no more than
    the first and last event of each name, and the first event of each name after the first of
    another: a, b, c occur in this order if that b comes before the last c.
    """
    totals = tails.where("opening").agg(F.count_if(~F.col("bought")).alias("all_left"), F.count_if("bought").alias("all_bought"))
    frequent = (F.col("left_sessions") > 0) & (100 * F.col("left_sessions") >= min_share_pct * F.col("all_left"))

    session = [*SESSION_KEY, "bought"]
    events = tails.where("not opening")
    names = events.groupBy(*session, "event_name").agg(F.min("at").alias("first"), F.max("at").alias("last"))
    left = names.groupBy("event_name").agg(F.count_if(~F.col("bought")).alias("left_sessions"))
    # At most ten times as many names as the mean session has different ones.
    common = bounded_broadcast(left.crossJoin(F.broadcast(totals)).where(frequent).select("event_name"))
    names = names.join(common, "event_name")

    starts = events.select(*SESSION_KEY, "hour").distinct().join(names.select(*SESSION_KEY, F.col("event_name").alias("a"), "first"), list(SESSION_KEY))
    later = events.join(common, "event_name").join(starts, [*SESSION_KEY, "hour"]).where("at > first")
    pairs = later.groupBy(*session, "a", F.col("event_name").alias("b")).agg(F.min("at").alias("second"))
    ends = names.select(*SESSION_KEY, F.col("event_name").alias("c"), "last")
    triples = pairs.join(ends, list(SESSION_KEY)).where("second < last")

    found = names.select("bought", F.array("event_name").alias("names"))
    found = found.unionAll(pairs.select("bought", F.array("a", "b"))).unionAll(triples.select("bought", F.array("a", "b", "c")))
    counts = found.groupBy("names").agg(F.count_if(~F.col("bought")).alias("left_sessions"), F.count_if("bought").alias("bought_sessions"))
    return counts.crossJoin(F.broadcast(totals)).where(frequent).select(
        F.array_join("names", " > ").alias("sequence"),
        F.size("names").alias("length"),
        "left_sessions",
        "bought_sessions",
        pct(F.col("left_sessions"), F.col("all_left"), None).alias("left_pct"),
        pct(F.col("bought_sessions"), F.col("all_bought"), None).alias("bought_pct"),
    )
