"""Whether experiments may stop early, act alike on all visitors, and are judged by sound tests."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickpath import config
from clickpath.functions.columns import device_or_unknown, source_medium_label, traffic_group
from clickpath.functions.joins import bounded_broadcast
from clickpath.functions.sequential import alpha_spent, stopping_boundaries
from clickpath.functions.stats import chi_square_p, pooled_z, two_sided_normal_p
from clickpath.operators.experiments import PROPORTION_METRICS, REVENUE_METRIC, cumulative_tests

DAYS_BETWEEN_LOOKS = 7
LOOKS_SCHEMA = "experiment_id long, day date, metric string, information double, alpha_spent double, z_statistic double, boundary double, stop boolean"


def experiment_sequential_monitoring(units: DataFrame, experiments: DataFrame) -> DataFrame:
    """Whether each experiment may stop at its weekly looks and its end, on its primary metric.

    Looking again and again raises the chance of a false alarm. The boundaries share out the
    experiment's alpha over its looks by the information that each one adds, so that the
    chance over all of them stays at alpha. An experiment without units has no boundaries.
    """
    plans = bounded_broadcast(experiments.select("experiment_id", "start_date", "end_date", "alpha"))
    day_number = F.datediff("day", "start_date") + 1
    so_far = F.col("c_units") + F.col("t_units")
    all_units = F.max(so_far).over(Window.partitionBy("experiment_id"))
    looks = (
        cumulative_tests(units, experiments)
        .withColumn("information", F.try_divide(so_far.cast("double"), all_units))
        .join(plans, "experiment_id")
        .where((day_number % DAYS_BETWEEN_LOOKS == 0) | (F.col("day") == F.col("end_date")))
        .select("experiment_id", "day", F.col("primary_metric").alias("metric"), "information", "z_statistic", F.col("alpha").cast("double").alias("alpha"))
    )

    def monitor(looks: pd.DataFrame) -> pd.DataFrame:
        looks = looks.sort_values("day").assign(alpha_spent=np.nan, boundary=np.nan)
        if looks["information"].notna().all():
            information = looks["information"].tolist()
            looks["alpha_spent"] = [alpha_spent(t, looks["alpha"].iloc[0]) for t in information]
            looks["boundary"] = stopping_boundaries(information, looks["alpha_spent"].tolist())
        looks["stop"] = (looks["z_statistic"].abs() >= looks["boundary"]).cummax()
        return looks[["experiment_id", "day", "metric", "information", "alpha_spent", "z_statistic", "boundary", "stop"]]

    return looks.groupBy("experiment_id").applyInPandas(monitor, LOOKS_SCHEMA)


def metric_of_session(metric: Column) -> Column:
    """What a session adds to a metric: its revenue, or 1 or 0; null if the metric doesn't count it."""
    viewed = F.col("in_funnel") == 1
    reached = {
        "view": viewed,
        "cart": viewed & (F.col("added_to_cart") == 1),
        "checkout": viewed & (F.col("began_checkout") == 1),
        "purchase": viewed & (F.col("purchased") == 1),
    }
    value = F.when(metric == REVENUE_METRIC, F.col("purchase_revenue_usd"))
    for name, (numerator, denominator) in PROPORTION_METRICS.items():
        value = value.when((metric == name) & reached[denominator], reached[numerator].cast("double"))
    return value


def experiment_segment_effects(units: DataFrame, experiments: DataFrame, min_units: int = config.MIN_SEGMENT_SESSIONS) -> DataFrame:
    """The primary metric's effect in each device category and traffic group, and whether it differs between them.

    `units` also need `first_event`, the context of the session's first event. Segments with
    fewer than `min_units` units are shown but don't enter the test for differences
    (Cochran's Q). Obfuscated traffic belongs to no traffic group.
    """
    label = source_medium_label("first_event.traffic_source", "first_event.traffic_medium")
    segment = lambda kind, value: F.struct(F.lit(kind).alias("segment_type"), value.alias("segment_value"))
    segments = F.array(
        segment("device", device_or_unknown("first_event.device_category")),
        segment("traffic_group", F.when(label != config.OBFUSCATED_LABEL, traffic_group(label))),
    )
    metrics = bounded_broadcast(experiments.select("experiment_id", F.col("primary_metric").alias("metric")))
    counted = units.join(metrics, "experiment_id").select("experiment_id", "metric", "variant", metric_of_session(F.col("metric")).alias("value"), F.inline(segments))
    moments = []
    for arm in ("control", "treatment"):
        value = F.when(F.col("variant") == arm, F.col("value"))
        moments += [F.count(value).alias(f"{arm}_units"), F.avg(value).alias(f"{arm}_value"), F.var_samp(value).alias(f"{arm}_variance")]
    rows = counted.where("value is not null and segment_value is not null").groupBy("experiment_id", "segment_type", "segment_value", "metric").agg(*moments)

    def squared_error(arm: str) -> Column:
        p = F.col(f"{arm}_value")
        variance = F.when(F.col("metric") == REVENUE_METRIC, F.col(f"{arm}_variance")).otherwise(p * (1 - p))
        return F.try_divide(variance, F.col(f"{arm}_units"))

    rows = rows.withColumns({"difference": F.col("treatment_value") - F.col("control_value"), "standard_error": F.sqrt(squared_error("treatment") + squared_error("control"))})
    tested = (F.col("control_units") + F.col("treatment_units") >= min_units) & (F.col("standard_error") > 0)
    rows = rows.withColumn("weight", F.when(tested, 1 / (F.col("standard_error") * F.col("standard_error"))))
    family = Window.partitionBy("experiment_id", "segment_type")
    rows = rows.withColumn("mean", F.try_divide(F.sum(F.col("weight") * F.col("difference")).over(family), F.sum("weight").over(family)))
    departure = F.col("difference") - F.col("mean")
    rows = rows.withColumns({"q": F.sum(F.col("weight") * departure * departure).over(family), "tested": F.count("weight").over(family)})
    return rows.select(
        "experiment_id", "segment_type", "segment_value", "metric", "control_units", "treatment_units", "control_value", "treatment_value", "difference", "standard_error",
        F.when(F.col("tested") > 1, chi_square_p(F.col("q"), F.col("tested") - 1)).alias("heterogeneity_p_value"),
    )


SPLITS = 512  # bits of a SHA-512 digest
METRICS = (*PROPORTION_METRICS, REVENUE_METRIC)
SUMS = ("users", "x", "y", "xx", "xy", "yy", "squares")


def experiment_aa_calibration(session_stages: DataFrame, level: float = 0.05) -> DataFrame:
    """How often tests between random halves of the users, which can't differ, find a difference.

    Each bit of a digest of the user's id splits the users once. The share of false alarms
    should be near `level`. Method 'session' is the experiment readout's test, which takes
    sessions as independent; 'user' allows for users whose sessions go alike.

    Sessions are first added up by user (x counts those of the metric's denominator, y sums
    the metric). Tasks then sum the products of x and y for all splits at once, as a product
    of matrices, and only these sums are shuffled.
    """
    sums = []
    for i, name in enumerate(METRICS):
        value = metric_of_session(F.lit(name))
        sums += [F.count(value).cast("double").alias(f"x{i}"), F.coalesce(F.sum(value), F.lit(0.0)).alias(f"y{i}"), F.coalesce(F.sum(value * value), F.lit(0.0)).alias(f"squares{i}")]
    users = session_stages.where(F.col("user_pseudo_id").isNotNull()).groupBy("user_pseudo_id").agg(*sums)
    users = users.withColumn("digest", F.unhex(F.sha2(F.col("user_pseudo_id").cast("binary"), SPLITS))).drop("user_pseudo_id")
    names = [f"{arm}_{name}" for arm in "ct" for name in SUMS]

    def tally(batches):
        totals = np.zeros((2, SPLITS, len(METRICS) * len(SUMS)))
        for batch in batches:
            if not batch.num_rows:
                continue
            treated = np.unpackbits(np.frombuffer(b"".join(batch.column("digest").to_pylist()), np.uint8).reshape(batch.num_rows, -1), axis=1).astype(float)
            parts = []
            for i in range(len(METRICS)):
                x, y, squares = (batch.column(f"{name}{i}").to_numpy(zero_copy_only=False) for name in ("x", "y", "squares"))
                parts += [x > 0, x, y, x * x, x * y, y * y, squares]
            parts = np.column_stack(parts).astype(float)
            totals += (1 - treated).T @ parts, treated.T @ parts
        by_metric = totals.reshape(2, SPLITS, len(METRICS), len(SUMS)).transpose(0, 3, 1, 2).reshape(len(names), -1)
        split, metric = np.divmod(np.arange(SPLITS * len(METRICS)), len(METRICS))
        yield pa.RecordBatch.from_arrays([pa.array(split, pa.int32()), pa.array([METRICS[i] for i in metric]), *map(pa.array, by_metric)], ["split", "metric", *names])

    schema = ", ".join(["split int", "metric string", *[f"{name} double" for name in names]])
    splits = users.mapInArrow(tally, schema).groupBy("split", "metric").agg(*[F.sum(name).alias(name) for name in names])

    def mean(arm: str) -> Column:
        return F.try_divide(F.col(f"{arm}_y"), F.col(f"{arm}_x"))

    def session_variance(arm: str) -> Column:
        n, total = F.col(f"{arm}_x"), F.col(f"{arm}_y")
        spread = F.greatest(F.lit(0.0), F.col(f"{arm}_squares") - F.try_divide(total * total, n))
        return F.when(n > 1, F.try_divide(spread, n * (n - 1)))

    def user_variance(arm: str) -> Column:
        # Whole numbers stay whole up to the division, so that users who all do alike differ by exactly nothing.
        n, x, y, xx, xy, yy = (F.col(f"{arm}_{name}") for name in SUMS[:-1])
        spread = F.greatest(F.lit(0.0), yy * x * x - 2 * xy * x * y + xx * y * y)
        return F.when(n > 1, F.try_divide(n * spread, (n - 1) * x * x * x * x))

    def z(variance) -> Column:
        total = variance("t") + variance("c")
        return F.when(total > 0, (mean("t") - mean("c")) / F.sqrt(total))

    pooled = pooled_z(F.col("t_y"), F.col("t_x"), F.col("c_y"), F.col("c_x"))
    methods = F.array(
        F.struct(F.lit("session").alias("method"), F.when(F.col("metric") == REVENUE_METRIC, z(session_variance)).otherwise(pooled).alias("z")),
        F.struct(F.lit("user").alias("method"), z(user_variance).alias("z")),
    )
    tests = splits.select("metric", F.inline(methods)).groupBy("metric", "method").agg(
        F.count("z").alias("splits"), F.count_if(two_sided_normal_p(F.col("z")) <= level).alias("false_alarms"), F.stddev_samp("z").alias("z_sd")
    )
    every = session_stages.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, METRICS))).alias("metric")).select("metric", F.explode(F.array(F.lit("session"), F.lit("user"))).alias("method"))
    rows = every.join(tests, ["metric", "method"], "left").fillna(0, ["splits", "false_alarms"])
    return rows.select("metric", "method", "splits", "false_alarms", F.try_divide(100.0 * F.col("false_alarms"), F.col("splits")).alias("false_alarm_pct"), "z_sd")
