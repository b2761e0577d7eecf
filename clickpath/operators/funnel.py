"""Ordered funnel matching and funnel summaries.

Step k of a funnel is the earliest step-k event at or after step k-1's time (equal times
advance). A session can hold a large share of all rows, so its events are never brought
together: they are spread by hour, and each hour also knows when every step next occurs in
a later hour. The next step's time is then found in the previous step's hour alone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickpath import config
from clickpath.functions.columns import device_or_unknown, pct, session_key_text, source_medium_label
from clickpath.functions.joins import bounded_broadcast

STEP_TIME = "step_{}_us"


def hour_of(time):
    return F.floor(time / F.lit(3_600_000_000)).alias("hour")


def with_later_hours(events: DataFrame, keys: Sequence[str], n_steps: int) -> DataFrame:
    """`events` (keys, hour, step, ts) and, for each hour and step, the step's first event after that hour.

    Only one row for each hour of a session takes part in the window.
    """
    steps = range(2, n_steps + 1)
    first_in_hour = [F.min(F.when(F.col("step") == k, F.col("ts"))).alias(f"first_{k}") for k in steps]
    hours = events.groupBy(*keys, "hour").agg(*first_in_hour)
    after = Window.partitionBy(*keys).orderBy("hour").rowsBetween(1, Window.unboundedFollowing)
    following = F.array(*[F.struct(F.lit(k).alias("step"), F.min(f"first_{k}").over(after).alias("ts")) for k in steps])
    later = hours.select(*keys, "hour", following.alias("following")).select(*keys, "hour", F.inline("following"))
    return events.unionByName(later.where(F.col("ts").isNotNull()))


def ordered_step_times(
    step_events: DataFrame, keys: Sequence[str], n_steps: int, first: DataFrame | None = None
) -> DataFrame:
    """Earliest in-order time of every step per key.

    `step_events` has the key columns, `step` (1..n_steps) and `ts` (microseconds). Returns
    one row per key that has a step-1 event, with `step_1_us` .. `step_{n}_us`; once a step
    is missed, later ones are null. When `first` is given it already holds one row per key
    with `step_1_us` (plus any other columns, which are carried through), typically from an
    aggregate computed anyway.

    The later-step events are read and shuffled by key and hour once. Each step joins the
    time of the one before to the events of its hour.
    """
    keys = list(keys)
    times = [STEP_TIME.format(k) for k in range(1, n_steps + 1)]
    events = step_events.select(*keys, "step", "ts").dropna()
    if first is None:
        reached = events.where(F.col("step") == 1).groupBy(*keys).agg(F.min("ts").alias(times[0]))
    else:
        reached = first.select(*keys, times[0]).dropna()
    if n_steps >= 2:
        starts = reached.select(*keys, F.lit(1).alias("step"), F.col(times[0]).alias("ts"))
        marks = events.where(F.col("step") >= 2).unionByName(starts).withColumn("hour", hour_of(F.col("ts")))
        marks = with_later_hours(marks.where(F.col("hour").isNotNull()).repartition(*keys, "hour"), keys, n_steps)
    for k in range(2, n_steps + 1):
        previous, found = times[: k - 1], times[k - 1]
        in_order = (F.col("step") == k) & (F.col("ts") >= F.col(previous[-1]))
        reached = (
            reached.withColumn("hour", hour_of(F.col(previous[-1])))
            .join(marks, [*keys, "hour"], "left")
            .groupBy(*keys, "hour", *previous)
            .agg(F.min(F.when(in_order, F.col("ts"))).alias(found))
            .drop("hour")
        )
    return reached if first is None else first.join(reached.drop(times[0]), keys, "left")


def purchase_stage_events(flat_micros: DataFrame, stages: Sequence[str] = config.STAGE_EVENTS) -> DataFrame:
    """Stage events of sessions with a known user and session id, as (key, step, ts)."""
    step = None
    for i, event in enumerate(stages, start=1):
        step = F.when(F.col("event_name") == event, F.lit(i)) if step is None else step.when(
            F.col("event_name") == event, F.lit(i)
        )
    return flat_micros.where(
        F.col("user_pseudo_id").isNotNull()
        & F.col("ga_session_id").isNotNull()
        & F.col("event_name").isin(*stages)
    ).select("user_pseudo_id", "ga_session_id", step.alias("step"), F.col("event_timestamp").alias("ts"))


def match_stages(flat_micros: DataFrame, stages: Sequence[str] = config.STAGE_EVENTS) -> DataFrame:
    """Per session with a user and a first-stage event: the in-order stage times (micros)."""
    times = ordered_step_times(
        purchase_stage_events(flat_micros, stages), ("user_pseudo_id", "ga_session_id"), len(stages)
    )
    return times.select(
        "user_pseudo_id",
        "ga_session_id",
        *[F.col(STEP_TIME.format(i + 1)).alias(config.STAGE_TIME_COLUMNS[i]) for i in range(len(stages))],
    )


def stage_match_times(matches: DataFrame) -> DataFrame:
    """Session id and the four stage timestamps, as timestamps."""
    return matches.select(
        session_key_text(F.col("user_pseudo_id"), F.col("ga_session_id")).alias("session_id"),
        *[F.timestamp_micros(c).alias(c) for c in config.STAGE_TIME_COLUMNS],
    )


def stage_counts(funnel: DataFrame) -> list:
    """Aggregates counting sessions with a non-null time at each stage."""
    return [F.count(c).alias(f"n{i + 1}") for i, c in enumerate(config.STAGE_TIME_COLUMNS)]


def stage_rows(counts: DataFrame, names: Sequence[str] = config.STAGE_NAMES, keys: Sequence[str] = ()) -> DataFrame:
    """Explode one row of stage counts n1..nk into one row per stage with conversion columns."""
    keys = list(keys)
    k = len(names)
    structs = []
    for i in range(k):
        n = F.col(f"n{i + 1}")
        prev = F.col(f"n{i}") if i > 0 else None
        nxt = F.col(f"n{i + 2}") if i + 1 < k else None
        structs.append(
            F.struct(
                F.lit(i + 1).cast("long").alias("stage_order"),
                F.lit(names[i]).alias("stage_name"),
                n.cast("long").alias("sessions"),
                (F.lit(100.0) if prev is None else pct(n, prev)).alias("conversion_from_previous_stage_pct"),
                (F.lit(100.0) if i == 0 else pct(n, F.col("n1"))).alias("conversion_from_product_view_pct"),
                (F.lit(None).cast("long") if nxt is None else (n - nxt).cast("long")).alias("dropoff_to_next_stage"),
                (F.lit(None).cast("double") if nxt is None else pct(n - nxt, n)).alias("dropoff_to_next_stage_pct"),
            )
        )
    return counts.select(*keys, F.inline(F.array(*structs)))


def funnel_summary(funnel: DataFrame) -> DataFrame:
    """Four rows: sessions per ordered stage with conversion and drop-off percentages."""
    return stage_rows(funnel.agg(*stage_counts(funnel)))


def breakdown_counts(funnel: DataFrame, dimension) -> DataFrame:
    """View, cart, checkout and purchase sessions in order per value of `dimension`."""
    return funnel.groupBy(dimension).agg(
        F.count(F.lit(1)).alias("product_view_sessions"),
        F.sum("added_to_cart").alias("cart_sessions"),
        F.sum("began_checkout").alias("checkout_sessions"),
        F.sum("purchased").alias("purchase_sessions"),
    )


def daily_funnel_trend(funnel: DataFrame) -> DataFrame:
    """Ordered funnel counts and conversion per session day."""
    counts = breakdown_counts(funnel, F.col("session_date"))
    return counts.select(
        "session_date",
        "product_view_sessions",
        "cart_sessions",
        "checkout_sessions",
        "purchase_sessions",
        pct(F.col("cart_sessions"), F.col("product_view_sessions")).alias("view_to_cart_pct"),
        pct(F.col("purchase_sessions"), F.col("product_view_sessions")).alias("view_to_purchase_pct"),
    )


def dimension_funnel_summary(funnel: DataFrame, dimension, name: str, min_sessions: int = 0) -> DataFrame:
    """Ordered funnel counts and view-to-purchase conversion per value of a dimension."""
    counts = breakdown_counts(funnel, dimension.alias(name)).where(F.col("product_view_sessions") >= min_sessions)
    return counts.select(
        name,
        "product_view_sessions",
        "cart_sessions",
        "checkout_sessions",
        "purchase_sessions",
        pct(F.col("purchase_sessions"), F.col("product_view_sessions")).alias("view_to_purchase_pct"),
    )


def funnel_definitions(steps: DataFrame) -> DataFrame:
    """One row per (funnel_id, step_order) of a steps table (copies are folded).

    `position` numbers a funnel's steps from 1, whatever numbers step_order leaves out.
    """
    distinct = steps.select("funnel_id", "funnel_name", "step_order", "step_label", "event_name").dropDuplicates(
        ["funnel_id", "step_order"]
    )
    in_order = Window.partitionBy("funnel_id").orderBy("step_order")
    return distinct.withColumn("position", F.row_number().over(in_order).cast("long"))


def tag_step_events(rows: DataFrame, steps: DataFrame) -> DataFrame:
    """`rows` (with event_name) tagged with every (funnel_id, position) of `steps` that
    names the event; an event named in several funnels is emitted once per funnel.

    Funnel definitions shape the plan, which has a join for each step, so they also go into
    it as literals. A broadcast join here would keep the steps from sharing one scan.
    """
    named = steps.select("event_name", "funnel_id", "position").dropna().distinct()
    found = sorted(named.collect())
    entries = F.array(*[F.struct(*map(F.lit, row)) for row in found]).cast(f"array<{named.schema.simpleString()}>")
    tags = F.transform(
        F.filter(entries, lambda entry: entry["event_name"] == F.col("event_name")),
        lambda entry: F.struct(entry["funnel_id"].alias("funnel_id"), entry["position"].alias("position")),
    )
    return rows.where(F.col("event_name").isin(*{row["event_name"] for row in found})).select(*rows.columns, F.inline(tags))


def funnel_step_times(flat_micros: DataFrame, definitions: DataFrame) -> tuple:
    """(times, n_steps): earliest in-order time of every step per (funnel, session).

    Events are tagged with (funnel_id, position) by `tag_step_events`, then every funnel
    is matched at once with the session key extended by funnel_id.
    """
    rows = flat_micros.where(F.col("user_pseudo_id").isNotNull() & F.col("ga_session_id").isNotNull())
    tagged = tag_step_events(
        rows.select("user_pseudo_id", "ga_session_id", "event_name", F.col("event_timestamp").alias("ts")), definitions
    )
    n_steps = int(definitions.agg(F.max("position")).first()[0] or 1)
    keys = ("funnel_id", "user_pseudo_id", "ga_session_id")
    times = ordered_step_times(tagged.select(*keys, F.col("position").cast("int").alias("step"), "ts"), keys, n_steps)
    return times, n_steps


def _step_count_aggregates(n_steps: int) -> list:
    return [F.count(STEP_TIME.format(k)).alias(f"n{k}") for k in range(1, n_steps + 1)]


def _step_rows(counts: DataFrame, keys: Sequence[str], n_steps: int) -> DataFrame:
    """Long form of per-step counts n1..n{n_steps}: position, n, prev (the previous
    step's count) and first (step 1's count) per key."""
    return counts.select(
        *keys,
        F.col("n1").alias("first"),
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(k).cast("long").alias("position"),
                        F.col(f"n{k}").alias("n"),
                        F.col(f"n{k - 1}" if k > 1 else "n1").alias("prev"),
                    )
                    for k in range(1, n_steps + 1)
                ]
            )
        ),
    )


def _step_conversions() -> list:
    n = F.coalesce(F.col("n"), F.lit(0)).cast("long")
    prev = F.coalesce(F.col("prev"), F.lit(0))
    first_n = F.coalesce(F.col("first"), F.lit(0))
    return [
        n.alias("sessions"),
        F.when(F.col("position") == 1, F.lit(100.0)).otherwise(pct(n, prev)).alias("conversion_from_previous_pct"),
        F.when(F.col("position") == 1, F.lit(100.0)).otherwise(pct(n, first_n)).alias("conversion_from_first_pct"),
    ]


def funnel_steps_summary(flat_micros: DataFrame, steps: DataFrame) -> DataFrame:
    """Ordered counts for every funnel defined in a steps table.

    `steps` has funnel_id, funnel_name, step_order, step_label, event_name. A funnel
    that no session enters still has its rows, with zero sessions.
    """
    definitions = funnel_definitions(steps)
    times, n_steps = funnel_step_times(flat_micros, definitions)
    counts = times.groupBy("funnel_id").agg(*_step_count_aggregates(n_steps))
    per_step = _step_rows(counts, ["funnel_id"], n_steps)
    out = definitions.join(per_step, ["funnel_id", "position"], "left")
    return out.select("funnel_id", "step_order", "funnel_name", "step_label", *_step_conversions())


def segment_summary_by_funnel(
    flat_micros: DataFrame, steps: DataFrame, sessions: DataFrame, min_sessions: int = config.MIN_SEGMENT_SESSIONS
) -> DataFrame:
    """Ordered counts of every funnel of a steps table per device category and per
    first-event source / medium, for segments entering the funnel in at least
    `min_sessions` sessions.

    The per-(funnel, session) step times are joined to the sessions' context on the
    session key (one row per session on the right) and reduced by one grouping-sets
    aggregate, so both segment types cost one shuffle of partially aggregated rows.
    """
    definitions = funnel_definitions(steps)
    times, n_steps = funnel_step_times(flat_micros, definitions)
    context = sessions.select(
        "user_pseudo_id",
        "ga_session_id",
        device_or_unknown().alias("device_value"),
        source_medium_label().alias("source_value"),
    )
    seg = times.join(context, ["user_pseudo_id", "ga_session_id"])
    counts = seg.groupingSets(
        [["funnel_id", "device_value"], ["funnel_id", "source_value"]], "funnel_id", "device_value", "source_value"
    ).agg(*_step_count_aggregates(n_steps), F.grouping("source_value").alias("is_device"))
    counts = counts.where(F.col("n1") >= min_sessions).select(
        "funnel_id",
        F.when(F.col("is_device") == 1, F.lit(config.DEVICE_SEGMENT)).otherwise(F.lit(config.SOURCE_SEGMENT)).alias(
            "segment_type"
        ),
        F.when(F.col("is_device") == 1, F.col("device_value")).otherwise(F.col("source_value")).alias("segment_value"),
        *[f"n{k}" for k in range(1, n_steps + 1)],
    )
    per_step = _step_rows(counts, ["funnel_id", "segment_type", "segment_value"], n_steps)
    labels = bounded_broadcast(definitions.select("funnel_id", "position", "step_order", "funnel_name", "step_label"))
    out = per_step.join(labels, ["funnel_id", "position"])
    return out.select(
        "funnel_id", "funnel_name", "segment_type", "segment_value", "step_order", "step_label", *_step_conversions()
    )


TRANSITIONS = (
    ("view_to_cart", "view_item_timestamp", "add_to_cart_timestamp"),
    ("cart_to_checkout", "add_to_cart_timestamp", "begin_checkout_timestamp"),
    ("checkout_to_purchase", "begin_checkout_timestamp", "purchase_timestamp"),
)


def stage_time_quantiles(funnel: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of seconds between consecutive stages.

    `percentile_approx` keeps a bounded quantile summary per group (rank error at most
    1/accuracy of the count), so the work is one partially aggregated pass.
    """
    structs = [
        F.struct(
            F.lit(name).alias("transition"),
            ((F.unix_micros(F.col(later)) - F.unix_micros(F.col(earlier))).cast("double") / F.lit(1_000_000.0)).alias(
                "seconds"
            ),
        )
        for name, earlier, later in TRANSITIONS
    ]
    gaps = funnel.select(F.inline(F.array(*structs))).where(F.col("seconds").isNotNull())
    measured = gaps.groupBy("transition").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.percentile_approx("seconds", 0.5, accuracy).alias("median_seconds"),
        F.percentile_approx("seconds", 0.9, accuracy).alias("p90_seconds"),
    )
    spark = funnel.sparkSession
    names = spark.createDataFrame([(n,) for n, _, _ in TRANSITIONS], "transition string")
    return names.join(measured, "transition", "left").select(
        "transition",
        F.coalesce(F.col("sessions"), F.lit(0)).cast("long").alias("sessions"),
        "median_seconds",
        "p90_seconds",
    )
