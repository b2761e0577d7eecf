"""Randomised experiment analysis: clean assignments, sample-ratio check, readouts.

Units are the sessions of users who stayed in one arm, from their assignment to the
experiment's end. Each readout is one aggregate per (experiment, arm) of sufficient
statistics (counts, sums, sums of squares) followed by per-metric tests on a handful of
rows. The experiments table is a small reference table and is broadcast after a size check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickpath import config
from clickpath.functions.columns import normalised
from clickpath.functions.joins import bounded_broadcast
from clickpath.functions.stats import pooled_z, two_sided_normal_p
from clickpath.operators.inference import adjust_fdr

ARMS = ("control", "treatment")
PROPORTION_METRICS = {
    # metric -> (numerator, denominator) among the per-arm sufficient statistics
    "view_to_cart": ("cart", "view"),
    "view_to_purchase": ("purchase", "view"),
    "checkout_to_purchase": ("purchase", "checkout"),
}
REVENUE_METRIC = "revenue_per_session"


def normalised_variant(variant: Column) -> Column:
    return normalised(variant)


def experiment_assignment_clean(assignments: DataFrame) -> DataFrame:
    """One assignment per (experiment, user): earliest arm, arm count and a switch flag."""
    rows = assignments.select(
        "experiment_id",
        "user_pseudo_id",
        normalised_variant(F.col("variant")).alias("variant"),
        "assigned_timestamp",
    )
    per_pair = rows.groupBy("experiment_id", "user_pseudo_id").agg(
        F.min(F.struct("assigned_timestamp", "variant")).alias("first"),
        F.countDistinct("variant").alias("variant_count"),
    )
    return per_pair.select(
        "experiment_id",
        "user_pseudo_id",
        F.col("first.variant").alias("variant"),
        F.col("first.assigned_timestamp").alias("first_assigned_timestamp"),
        "variant_count",
        (F.col("variant_count") > 1).alias("switched"),
    )


def arm_of(variant: Column, control_variant: Column) -> Column:
    """'control' or 'treatment' for a normalised variant; null for anything else."""
    return F.when(variant == normalised_variant(control_variant), F.lit("control")).when(
        variant == F.lit("treatment"), F.lit("treatment")
    )


def experiment_sample_ratio_check(clean: DataFrame, experiments: DataFrame) -> DataFrame:
    """Arm sizes against an even split (one-degree-of-freedom chi-square)."""
    exps = bounded_broadcast(experiments.select("experiment_id", "control_variant"))
    joined = clean.join(exps, "experiment_id")
    arm = arm_of(F.col("variant"), F.col("control_variant"))
    counts = joined.groupBy("experiment_id").agg(
        F.count_if(~F.col("switched") & (arm == "control")).alias("control_users"),
        F.count_if(~F.col("switched") & (arm == "treatment")).alias("treatment_users"),
        F.count_if(F.col("switched")).alias("switched_users"),
    )
    out = experiments.select("experiment_id").join(counts, "experiment_id", "left")
    c = F.coalesce(F.col("control_users"), F.lit(0))
    t = F.coalesce(F.col("treatment_users"), F.lit(0))
    n = (c + t).cast("double")
    e = n / F.lit(2.0)
    chi = F.when(n > 0, F.try_divide((c - e) * (c - e), e) + F.try_divide((t - e) * (t - e), e))
    return out.select(
        "experiment_id",
        c.cast("long").alias("control_users"),
        t.cast("long").alias("treatment_users"),
        F.coalesce(F.col("switched_users"), F.lit(0)).cast("long").alias("switched_users"),
        chi.alias("chi_square"),
        two_sided_normal_p(F.sqrt(chi)).alias("p_value"),
    )


def experiment_units(clean: DataFrame, experiments: DataFrame, session_stages: DataFrame) -> DataFrame:
    """Sessions of non-switched users from their assignment to the experiment's end.

    `session_stages` holds one row per session with user, session_start_timestamp,
    session_date, purchase_revenue_usd and the in-order 0/1 flags viewed (funnel row),
    added_to_cart, began_checkout, purchased. The join is on the user; a user with many
    sessions is a skewed key that adaptive execution splits.
    """
    exps = bounded_broadcast(
        experiments.select("experiment_id", "start_date", "end_date", "control_variant", "primary_metric", "alpha")
    )
    users = clean.where(~F.col("switched")).join(exps, "experiment_id").select(
        "experiment_id",
        "user_pseudo_id",
        arm_of(F.col("variant"), F.col("control_variant")).alias("variant"),
        "first_assigned_timestamp",
        "start_date",
        "end_date",
    )
    units = users.join(session_stages, "user_pseudo_id").where(
        (F.col("session_start_timestamp") >= F.col("first_assigned_timestamp"))
        & (F.col("session_date") <= F.col("end_date"))
    )
    return units.where(F.col("variant").isNotNull())


def arm_statistics(units: DataFrame, keys) -> DataFrame:
    """Sufficient statistics of every metric per arm (and any further keys)."""
    viewed = F.col("in_funnel") == 1
    return units.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("purchase_revenue_usd").alias("revenue_sum"),
        F.sum(F.col("purchase_revenue_usd") * F.col("purchase_revenue_usd")).alias("revenue_sq_sum"),
        F.count_if(viewed).alias("view"),
        F.count_if(viewed & (F.col("added_to_cart") == 1)).alias("cart"),
        F.count_if(viewed & (F.col("began_checkout") == 1)).alias("checkout"),
        F.count_if(viewed & (F.col("purchased") == 1)).alias("purchase"),
    )


def _metric_value(metric: Column, prefix: str) -> tuple:
    """(units, value) columns of a metric for one arm's statistics (column prefix)."""
    units_expr = F.when(metric == REVENUE_METRIC, F.col(f"{prefix}sessions"))
    value_expr = F.when(
        metric == REVENUE_METRIC, F.try_divide(F.col(f"{prefix}revenue_sum"), F.col(f"{prefix}sessions").cast("double"))
    )
    for name, (num, den) in PROPORTION_METRICS.items():
        units_expr = units_expr.when(metric == name, F.col(f"{prefix}{den}"))
        value_expr = value_expr.when(
            metric == name, F.try_divide(F.col(f"{prefix}{num}").cast("double"), F.col(f"{prefix}{den}").cast("double"))
        )
    return units_expr.cast("long"), value_expr


def _numerator(metric: Column, prefix: str) -> Column:
    expr = F.lit(None).cast("long")
    for name, (num, _) in PROPORTION_METRICS.items():
        expr = F.when(metric == name, F.col(f"{prefix}{num}")).otherwise(expr)
    return expr


def _sample_variance(prefix: str) -> Column:
    n = F.col(f"{prefix}sessions").cast("double")
    s = F.col(f"{prefix}revenue_sum")
    ss = F.col(f"{prefix}revenue_sq_sum")
    return F.when(n > 1, F.greatest(F.lit(0.0), (ss - s * s / n) / (n - F.lit(1.0))))


def metric_test(metric: Column) -> tuple:
    """(control_units, treatment_units, control_value, treatment_value, z) of a metric,
    from columns c_* (control) and t_* (treatment) of the arm statistics."""
    c_units, c_value = _metric_value(metric, "c_")
    t_units, t_value = _metric_value(metric, "t_")
    z_prop = pooled_z(_numerator(metric, "t_"), t_units, _numerator(metric, "c_"), c_units)
    se = F.sqrt(
        F.try_divide(_sample_variance("t_"), F.col("t_sessions").cast("double"))
        + F.try_divide(_sample_variance("c_"), F.col("c_sessions").cast("double"))
    )
    z_rev = F.when(se > 0, F.try_divide(t_value - c_value, se))
    z = F.when(metric == REVENUE_METRIC, z_rev).otherwise(z_prop)
    return c_units, t_units, c_value, t_value, z


def _both_arms(stats: DataFrame, keys) -> DataFrame:
    """Control and treatment statistics side by side per key (missing arm: zeros)."""
    stat_cols = [c for c in stats.columns if c not in list(keys) + ["variant"]]
    control = stats.where(F.col("variant") == "control").select(*keys, *[F.col(c).alias(f"c_{c}") for c in stat_cols])
    treatment = stats.where(F.col("variant") == "treatment").select(
        *keys, *[F.col(c).alias(f"t_{c}") for c in stat_cols]
    )
    both = control.join(treatment, list(keys), "full")
    return both.fillna(0, subset=[f"{p}_{c}" for p in ("c", "t") for c in stat_cols])


def experiment_readout(units: DataFrame, experiments: DataFrame) -> DataFrame:
    """Primary and guardrail metrics per experiment with z-tests and FDR control."""
    stats = arm_statistics(units, ["experiment_id", "variant"])
    both = _both_arms(stats, ["experiment_id"])
    exps = experiments.select(
        "experiment_id",
        "alpha",
        F.concat(
            F.array(F.struct(F.col("primary_metric").alias("metric"), F.lit("primary").alias("metric_role"))),
            F.transform(
                # a guardrail that repeats the primary metric or another guardrail is read once
                F.array_except(
                    F.coalesce(F.col("guardrail_metrics"), F.array().cast("array<string>")),
                    F.array(F.col("primary_metric")),
                ),
                lambda g: F.struct(g.alias("metric"), F.lit("guardrail").alias("metric_role")),
            ),
        ).alias("metrics"),
    )
    rows = exps.join(both, "experiment_id", "left").select("*", F.inline("metrics")).drop("metrics")
    rows = rows.fillna(0, subset=[c for c in both.columns if c != "experiment_id"])
    metric = F.col("metric")
    c_units, t_units, c_value, t_value, z = metric_test(metric)
    tests = rows.select(
        "experiment_id",
        "metric",
        "metric_role",
        "alpha",
        c_units.alias("control_units"),
        t_units.alias("treatment_units"),
        c_value.alias("control_value"),
        t_value.alias("treatment_value"),
        (t_value - c_value).alias("difference"),
        z.alias("z_statistic"),
        two_sided_normal_p(z).alias("p_value"),
    )
    adjusted = adjust_fdr(tests, alpha=F.col("alpha"), family=["experiment_id"], significant="significant")
    return adjusted.select(
        "experiment_id",
        "metric",
        "metric_role",
        "control_units",
        "treatment_units",
        "control_value",
        "treatment_value",
        "difference",
        "z_statistic",
        "p_value",
        "adjusted_p_value_bh",
        "significant",
    )


def experiment_guardrail_alerts(readout: DataFrame, experiments: DataFrame) -> DataFrame:
    """Guardrail metrics that move against treatment at the experiment's adjusted level.

    Every metric of the readout is better when higher (conversion rates, revenue per
    session), so an alert is a significant guardrail row whose treatment value is below
    control. Input: the `experiment_readout` rows (a few per experiment)."""
    names = bounded_broadcast(experiments.select("experiment_id", "experiment_name", "alpha"))
    harmful = readout.where(
        (F.col("metric_role") == "guardrail") & F.col("significant") & (F.col("difference") < 0)
    )
    return harmful.join(names, "experiment_id").select(
        "experiment_id",
        "experiment_name",
        "metric",
        "control_value",
        "treatment_value",
        "difference",
        F.round(F.try_divide(F.lit(100.0) * F.col("difference"), F.col("control_value")), 2).alias(
            "relative_change_pct"
        ),
        "p_value",
        "adjusted_p_value_bh",
        "alpha",
    )


def _arm_names() -> Column:
    """One output row per arm of each input row (the scaffold of a complete readout)."""
    return F.explode(F.array(*[F.lit(a) for a in ARMS])).alias("variant")


def experiment_funnel_by_arm(units: DataFrame, experiments: DataFrame) -> DataFrame:
    """Ordered funnel counts per experiment arm among units with a funnel row."""
    stats = arm_statistics(units, ["experiment_id", "variant"]).select(
        "experiment_id", "variant", "view", "cart", "checkout", "purchase"
    )
    stages = F.array(
        *[
            F.struct(F.lit(o).cast("long").alias("stage_order"), F.lit(n).alias("stage_name"))
            for o, n, _ in config.PURCHASE_FUNNEL
        ]
    )
    scaffold = experiments.select("experiment_id", _arm_names()).select(
        "experiment_id", "variant", F.inline(stages)
    )
    joined = scaffold.join(stats, ["experiment_id", "variant"], "left").fillna(
        0, subset=["view", "cart", "checkout", "purchase"]
    )
    n = (
        F.when(F.col("stage_order") == 1, F.col("view"))
        .when(F.col("stage_order") == 2, F.col("cart"))
        .when(F.col("stage_order") == 3, F.col("checkout"))
        .otherwise(F.col("purchase"))
    )
    return joined.select(
        "experiment_id",
        "variant",
        "stage_order",
        "stage_name",
        n.cast("long").alias("sessions"),
        F.round(F.try_divide(F.lit(100.0) * n, F.col("view").cast("double")), 2).alias(
            "conversion_from_product_view_pct"
        ),
    )


def cumulative_tests(units: DataFrame, experiments: DataFrame) -> DataFrame:
    """The primary metric's units and value in both arms, and its z, over all sessions through each day."""
    dated = units.withColumn("day", F.greatest(F.col("session_date"), F.col("start_date")))
    daily = arm_statistics(dated, ["experiment_id", "variant", "day"])
    days = experiments.select(
        "experiment_id",
        "primary_metric",
        F.explode(F.sequence("start_date", "end_date")).alias("day"),
    )
    scaffold = days.select("experiment_id", "primary_metric", "day", _arm_names())
    stat_cols = ["sessions", "revenue_sum", "revenue_sq_sum", "view", "cart", "checkout", "purchase"]
    joined = scaffold.join(daily, ["experiment_id", "variant", "day"], "left").fillna(0, subset=stat_cols)
    running = Window.partitionBy("experiment_id", "variant").orderBy("day").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    cumulative = joined.select(
        "experiment_id", "variant", "day", "primary_metric", *[F.sum(c).over(running).alias(c) for c in stat_cols]
    )
    both = _both_arms(cumulative.drop("primary_metric"), ["experiment_id", "day"]).join(
        days.select("experiment_id", "day", "primary_metric"), ["experiment_id", "day"]
    )
    metric = F.col("primary_metric")
    c_units, t_units, c_value, t_value, z = metric_test(metric)
    return both.select(
        "experiment_id",
        "day",
        "primary_metric",
        c_units.alias("c_units"),
        t_units.alias("t_units"),
        c_value.alias("c_value"),
        t_value.alias("t_value"),
        z.alias("z_statistic"),
    )


def experiment_daily_cumulative(units: DataFrame, experiments: DataFrame) -> DataFrame:
    """Primary metric per arm, cumulative through each day of the experiment's window."""
    per_day = cumulative_tests(units, experiments).withColumn("p_value", two_sided_normal_p(F.col("z_statistic")))
    arm_rows = F.array(
        F.struct(F.lit("control").alias("variant"), F.col("c_units").alias("units"), F.col("c_value").alias("metric_value")),
        F.struct(
            F.lit("treatment").alias("variant"), F.col("t_units").alias("units"), F.col("t_value").alias("metric_value")
        ),
    )
    return per_day.select("experiment_id", "day", "primary_metric", "p_value", F.inline(arm_rows)).select(
        "experiment_id",
        "day",
        "variant",
        F.col("primary_metric").alias("metric"),
        F.col("units").cast("long").alias("units"),
        F.when(F.col("units") > 0, F.col("metric_value")).alias("metric_value"),
        "p_value",
    )


def experiment_adjusted_readout(clean: DataFrame, experiments: DataFrame, sessions: DataFrame) -> DataFrame:
    """Revenue per user between arms, adjusted by what the users spent before their assignment.

    The adjustment (CUPED) subtracts theta * (x - mean x) from a user's revenue y, where x is the
    earlier revenue and theta the slope of y on x over both arms. Means and variances of the
    adjusted values follow from the moments of x and y, so one aggregate per experiment is enough.
    """
    windows = bounded_broadcast(experiments.select("experiment_id", "end_date"))
    enrolled = clean.where(~F.col("switched") & F.col("variant").isin(*ARMS)).join(windows, "experiment_id")
    users = enrolled.select("experiment_id", "user_pseudo_id", "variant", "first_assigned_timestamp", "end_date")
    spent = sessions.select("user_pseudo_id", "session_start_timestamp", "session_date", "purchase_revenue_usd")
    earlier = F.col("session_start_timestamp") < F.col("first_assigned_timestamp")
    during = (F.col("session_start_timestamp") >= F.col("first_assigned_timestamp")) & (F.col("session_date") <= F.col("end_date"))
    revenue = lambda condition: F.sum(F.when(condition, F.col("purchase_revenue_usd")).otherwise(0.0))
    per_user = (
        users.join(spent, "user_pseudo_id", "left")
        .groupBy("experiment_id", "user_pseudo_id", "variant")
        .agg(revenue(earlier).alias("x"), revenue(during).alias("y"))
    )
    x, y = F.col("x"), F.col("y")
    moments = [F.avg(x).alias("mean_x"), F.coalesce(F.try_divide(F.covar_pop(x, y), F.var_pop(x)), F.lit(0.0)).alias("theta")]
    for arm in ARMS:
        arm_x, arm_y = (F.when(F.col("variant") == arm, value) for value in (x, y))
        moments += [
            F.count(arm_y).alias(f"{arm}_n"),
            F.avg(arm_x).alias(f"{arm}_x"),
            F.avg(arm_y).alias(f"{arm}_y"),
            F.var_samp(arm_x).alias(f"{arm}_xx"),
            F.covar_samp(arm_x, arm_y).alias(f"{arm}_xy"),
            F.var_samp(arm_y).alias(f"{arm}_yy"),
        ]
    theta = F.col("theta")

    def adjusted_mean(arm: str) -> Column:
        return F.col(f"{arm}_y") - theta * (F.col(f"{arm}_x") - F.col("mean_x"))

    def adjusted_variance(arm: str) -> Column:
        return F.greatest(F.lit(0.0), F.col(f"{arm}_yy") - 2 * theta * F.col(f"{arm}_xy") + theta * theta * F.col(f"{arm}_xx"))

    def standard_error(variance) -> Column:
        # greatest() skips nulls, so an arm with fewer than two users is ruled out here
        enough = (F.col("control_n") > 1) & (F.col("treatment_n") > 1)
        return F.when(enough, F.sqrt(variance("treatment") / F.col("treatment_n") + variance("control") / F.col("control_n")))

    rows = experiments.select("experiment_id").join(per_user.groupBy("experiment_id").agg(*moments), "experiment_id", "left")
    result = rows.select(
        "experiment_id",
        F.coalesce("control_n", F.lit(0)).alias("control_users"),
        F.coalesce("treatment_n", F.lit(0)).alias("treatment_users"),
        F.col("control_y").alias("control_mean_usd"),
        F.col("treatment_y").alias("treatment_mean_usd"),
        (adjusted_mean("treatment") - adjusted_mean("control")).alias("adjusted_difference"),
        standard_error(adjusted_variance).alias("standard_error"),
        standard_error(lambda arm: F.col(f"{arm}_yy")).alias("unadjusted_standard_error"),
    )
    return result.withColumn("p_value", two_sided_normal_p(F.try_divide("adjusted_difference", "standard_error")))


PLANNED_LIFTS_PCT = (5, 10, 20)
POWER_Z = config.NORMAL_Z_975 + 0.841621  # two-sided 5% level, 80% power


def experiment_power_plan(
    funnel: DataFrame, sessions: DataFrame, start: str = config.PERIOD_START, end: str = config.PERIOD_END
) -> DataFrame:
    """Units per arm and days of traffic that an even split needs to detect a lift in each metric."""
    reached = funnel.agg(*[F.count(time).alias(f"n{i}") for i, time in enumerate(config.STAGE_TIME_COLUMNS, 1)])
    revenue = F.col("purchase_revenue_usd")
    spent = sessions.agg(F.count(revenue).alias("sessions"), F.avg(revenue).alias("mean"), F.var_samp(revenue).alias("variance"))
    rates = [("view_to_cart", "n2", "n1"), ("checkout_to_purchase", "n4", "n3"), ("view_to_purchase", "n4", "n1")]
    no_variance = F.lit(None).cast("double")
    metrics = [(name, F.try_divide(F.col(k).cast("double"), F.col(n)), F.col(n), no_variance) for name, k, n in rates]
    metrics.append((REVENUE_METRIC, F.col("mean"), F.col("sessions"), F.col("variance")))
    table = [
        F.struct(F.lit(name).alias("metric"), baseline.alias("baseline"), units.alias("units"), variance.alias("variance"))
        for name, baseline, units, variance in metrics
    ]
    lifts = F.explode(F.array(*map(F.lit, PLANNED_LIFTS_PCT))).alias("relative_lift_pct")
    rows = reached.crossJoin(spent).select(F.inline(F.array(*table))).select("*", lifts)
    p, gain = F.col("baseline"), F.col("baseline") * F.col("relative_lift_pct") / 100
    q = p + gain
    is_rate = F.col("metric") != REVENUE_METRIC
    spread = F.when(is_rate, p * (1 - p) + q * (1 - q)).otherwise(2 * F.col("variance"))
    possible = (p > 0) & (~is_rate | (q <= 1))
    needed = F.when(possible, F.ceil(F.lit(POWER_Z**2) * spread / (gain * gain)))
    days = F.datediff(F.to_date(F.lit(end), "yyyyMMdd"), F.to_date(F.lit(start), "yyyyMMdd")) + 1
    return rows.withColumn("units_per_arm", needed).select(
        "metric", "relative_lift_pct", "baseline", "units_per_arm", F.ceil(2.0 * F.col("units_per_arm") * days / F.col("units")).alias("days_needed")
    )
