"""Streaming jobs over the export: each ingests whatever is available on the stream, then
returns its result table, which equals the batch job's result over the same rows."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.functions.columns import export_day_date
from clickpath.operators import events as ev
from clickpath.operators import funnel as fu
from clickpath.operators import kpis
from clickpath.operators import segments as sg
from clickpath.operators.funnel import purchase_stage_events
from clickpath.operators.sessions import finish_sessions, merge_session_partials, session_bucket
from clickpath.plans.core import FIRST_VIEW, funnel_from_stage_events, session_rollup
from clickpath.sources.tables import BucketedTable
from clickpath.streaming.export_stream import (
    in_period,
    partial_path,
    read_partials,
    run_partials_stream,
    source_namespace,
)

# ---------------------------------------------------------------- sessions and funnel state


def session_state_reducer(batch: DataFrame) -> dict:
    """Per-batch session partials and distinct stage events of the period's rows."""
    flat = ev.flatten_events(in_period(batch), keep_micros=True)
    return {
        "sessions": session_rollup(flat),
        "stages": purchase_stage_events(flat).distinct(),
    }


def merged_state(spark: SparkSession, job: str, data_dir: str, name: str, merge: Callable[[DataFrame], DataFrame]) -> BucketedTable:
    """Merge the batches that arrived since the last call into the job's stored state.

    Only the buckets that new rows fall into are written, and only new batches are read besides
    them, however many came before. The state's commit names the last batch in it, so a batch
    that is replayed or a call that was stopped counts once.
    """
    table = BucketedTable(spark, f"{job}/{source_namespace(data_dir)}/{name}")
    version, last_batch = table.state()
    batches = read_partials(spark, job, data_dir, name)
    arrived = batches.where(F.col("batch_id") > (-1 if last_batch is None else last_batch))
    latest = arrived.agg(F.max("batch_id")).first()[0]
    if latest is None and version is not None:
        return table
    new = arrived.drop("batch_id").withColumn("bucket", session_bucket())
    buckets = [row["bucket"] for row in new.select("bucket").distinct().collect()]
    known = table.read(buckets=buckets)
    rows = new if known is None else known.unionByName(new)
    table.replace(merge(rows.drop("bucket")).withColumn("bucket", session_bucket()), buckets, -1 if latest is None else latest)
    return table


def _merged_sessions(spark: SparkSession, job: str, data_dir: str, max_files_per_trigger=None, stream=None) -> BucketedTable:
    """The merged session rollup with all that is available on the stream taken in."""
    run_partials_stream(spark, job, data_dir, session_state_reducer, stream, max_files_per_trigger)
    return merged_state(spark, job, data_dir, "sessions", lambda partials: merge_session_partials(partials, (FIRST_VIEW,)))


def streaming_sessions(spark: SparkSession, data_dir: str, max_files_per_trigger=None, stream=None) -> DataFrame:
    """Sessions kept current from the stream; new batches rewrite only the days whose sessions they touch."""
    return finish_sessions(_merged_sessions(spark, "streaming_sessions", data_dir, max_files_per_trigger, stream).read())


def _streamed_funnel(spark: SparkSession, job: str, data_dir: str, max_files_per_trigger, stream, with_revenue: bool = False) -> DataFrame:
    sessions = _merged_sessions(spark, job, data_dir, max_files_per_trigger, stream).read()
    stages = merged_state(spark, job, data_dir, "stages", DataFrame.distinct).read()
    return funnel_from_stage_events(sessions, stages.drop("bucket"), with_revenue)


def streaming_funnel_summary(spark: SparkSession, data_dir: str, max_files_per_trigger=None, stream=None) -> DataFrame:
    return fu.funnel_summary(_streamed_funnel(spark, "streaming_funnel_summary", data_dir, max_files_per_trigger, stream))


def streaming_segment_summary(spark: SparkSession, data_dir: str, max_files_per_trigger=None, stream=None) -> DataFrame:
    funnel = _streamed_funnel(spark, "streaming_segment_summary", data_dir, max_files_per_trigger, stream, with_revenue=True)
    return sg.segment_summary(sg.segment_counts(funnel))


def streaming_daily_kpis(spark: SparkSession, data_dir: str, max_files_per_trigger=None, stream=None) -> DataFrame:
    """Daily KPIs, updated in place: only days whose sessions changed are computed and written again.

    The table's state names the version of the sessions that it was made from. A session that
    moved to an earlier day changes both days, so the days of the old version count as well.
    """
    sessions = _merged_sessions(spark, "streaming_daily_kpis", data_dir, max_files_per_trigger, stream)
    table = BucketedTable(spark, f"streaming_daily_kpis/{source_namespace(data_dir)}/kpis")
    version, (_, made_from) = sessions.state()[0], table.state()
    if made_from != version:
        changed = sessions.changed_since(made_from)
        touched = sessions.read(buckets=changed).select("first_day")
        if made_from is not None:
            touched = touched.unionByName(sessions.read(made_from, changed).select("first_day"))
        days = [row["first_day"] for row in touched.distinct().collect()]
        current = finish_sessions(sessions.read().where(F.col("first_day").isin(days)))
        day = F.coalesce(F.unix_date("session_date"), F.lit(-1))
        buckets = spark.createDataFrame([(day,) for day in days], "first_day string").select(F.coalesce(F.unix_date(export_day_date(F.col("first_day"))), F.lit(-1)))
        table.replace(kpis.kpi_summary(current).withColumn("bucket", day), [row[0] for row in buckets.distinct().collect()], version)
    return table.read().drop("bucket")


# ---------------------------------------------------------------- event profile


def profile_reducer(batch: DataFrame) -> dict:
    day = export_day_date(F.col("event_date"))
    return {
        "names": batch.groupBy("event_name").agg(
            F.count(F.lit(1)).alias("event_count"), F.min(day).alias("first_day"), F.max(day).alias("last_day")
        ),
        "pairs": batch.where(F.col("user_pseudo_id").isNotNull()).select("event_name", "user_pseudo_id").distinct(),
    }


def _merge_profile(names: DataFrame, pairs: DataFrame) -> DataFrame:
    """Event-name profile from per-batch name partials and distinct (name, user) pairs."""
    merged = names.groupBy("event_name").agg(
        F.sum("event_count").alias("event_count"),
        F.min("first_day").alias("first_event_date"),
        F.max("last_day").alias("last_event_date"),
    )
    users = pairs.groupBy("event_name").agg(F.countDistinct("user_pseudo_id").alias("unique_users"))
    return merged.join(users, "event_name", "left").select(
        "event_name",
        F.col("event_count").cast("long").alias("event_count"),
        F.coalesce(F.col("unique_users"), F.lit(0)).cast("long").alias("unique_users"),
        "first_event_date",
        "last_event_date",
    )


PROFILE_JOB = "streaming_event_profile"


def _profile_update_writer(spark: SparkSession, data_dir: str):
    """After each batch, append the full profile rows of the names that batch touched
    (as of that batch) to the `updates` change log, partitioned by batch id. Untouched
    names are not emitted; a replayed batch rewrites its own partition."""

    def emit(batch_id: int) -> None:
        upto = F.col("batch_id") <= F.lit(batch_id)
        names = read_partials(spark, PROFILE_JOB, data_dir, "names").where(upto)
        pairs = read_partials(spark, PROFILE_JOB, data_dir, "pairs").where(upto)
        changed = names.where(F.col("batch_id") == F.lit(batch_id)).select("event_name").distinct()
        rows = _merge_profile(
            names.join(changed, "event_name", "left_semi"), pairs.join(changed, "event_name", "left_semi")
        )
        (
            rows.withColumn("batch_id", F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(partial_path(spark, PROFILE_JOB, data_dir, "updates"))
        )

    return emit


def streaming_event_profile(spark: SparkSession, data_dir: str, max_files_per_trigger=None, stream=None) -> DataFrame:
    """The event-name profile kept from the stream. Each batch also emits the updated rows
    of the names it changed (see `event_profile_updates`); the returned result table is the
    merge of all batches and equals the batch profile over the same rows."""
    run_partials_stream(
        spark,
        PROFILE_JOB,
        data_dir,
        profile_reducer,
        stream,
        max_files_per_trigger,
        after_batch=_profile_update_writer(spark, data_dir),
    )
    names = read_partials(spark, PROFILE_JOB, data_dir, "names")
    pairs = read_partials(spark, PROFILE_JOB, data_dir, "pairs")
    return _merge_profile(names, pairs).orderBy(F.desc("event_count"), F.asc("event_name"))


def event_profile_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change log of the streaming event profile: per batch id, the profile rows (as of
    that batch) of the names the batch touched."""
    return read_partials(spark, PROFILE_JOB, data_dir, "updates")


# ---------------------------------------------------------------- validation counts

ADDITIVE_METRICS = tuple(m for m in ev.VALIDATION_METRICS if m not in ("exact_duplicate_rows", "refired_transactions"))


def validation_reducer(batch: DataFrame) -> dict:
    indicators = ev.validation_indicators()
    tx = F.col("ecommerce.transaction_id")
    return {
        "counts": batch.agg(
            F.count(F.lit(1)).alias("total_rows"), *[F.count_if(e).alias(n) for n, e in indicators.items()]
        ),
        "fingerprints": batch.groupBy(ev.row_fingerprint(batch).alias("fp")).agg(F.count(F.lit(1)).alias("n")),
        "transactions": batch.where((F.col("event_name") == "purchase") & tx.isNotNull())
        .groupBy(tx.alias("transaction_id"))
        .agg(F.count(F.lit(1)).alias("n")),
        "quarantine": ev.event_quarantine(batch),
    }


def streaming_validation_counts(spark: SparkSession, data_dir: str, max_files_per_trigger=None, stream=None) -> DataFrame:
    """Defect counts of everything streamed so far; rejected rows go to a quarantine sink."""
    job = "streaming_validation_counts"
    run_partials_stream(spark, job, data_dir, validation_reducer, stream, max_files_per_trigger)
    counts = read_partials(spark, job, data_dir, "counts").agg(
        *[F.sum(m).alias(m) for m in ("total_rows",) + tuple(ev.validation_indicators())]
    )
    prints = read_partials(spark, job, data_dir, "fingerprints").agg(F.countDistinct("fp").alias("distinct_rows"))
    tx = read_partials(spark, job, data_dir, "transactions", "transaction_id string, n long, batch_id long").agg(
        (F.coalesce(F.sum("n"), F.lit(0)) - F.countDistinct("transaction_id")).alias("refired_transactions")
    )
    combined = counts.crossJoin(prints).crossJoin(tx).withColumn(
        "exact_duplicate_rows", F.col("total_rows") - F.col("distinct_rows")
    )
    return ev.metrics_to_rows(combined, ev.VALIDATION_METRICS)
