"""Multi-step runs that publish tables: the full analysis run, the day-by-day sessions
update, and the user-snapshot merges.

Each run keeps its progress in the table store (commit logs and day logs), so it can be
stopped at any point and started again without duplicating rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath import config
from clickpath.operators import funnel as fu
from clickpath.operators import segments as sg
from clickpath.operators import users as us
from clickpath.operators.events import flatten_events
from clickpath.operators.sessions import (
    finish_sessions,
    merge_session_partials,
    session_bucket,
    session_partials,
)
from clickpath.plans.core import funnel_from_sessions, period_flat_events, session_rollup
from clickpath.sources.export import read_export, read_table
from clickpath.sources.tables import BucketedTable, VersionedTable, new_version_id, read_log, state_root, storage_root
from clickpath.streaming.export_stream import source_namespace

def funnel_analysis_run(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    """Build the five analysis tables in dependency order; one (table_name, row_count) row each.

    Each table is committed atomically under the run id, and later tables read the committed
    ones, so the export is rolled up once. Starting the same run id again skips the tables it
    already committed and builds the rest, so an interrupted run finishes without duplicated
    rows. Without a run id every call is a fresh, full rebuild.
    """
    run = run_id or new_version_id()
    written = []

    def committed(name: str, build) -> DataFrame:
        table = VersionedTable(spark, name)
        record = table.commit_for_run(run) or table.write(build(), run_id=run)
        written.append((name, int(record["row_count"])))
        return table.read(record["version"])

    flat = period_flat_events(spark, data_dir)
    sessions = committed("sessions", lambda: finish_sessions(session_rollup(flat)))
    funnel = committed("funnel_sessions", lambda: funnel_from_sessions(sessions, flat))
    counts = sg.segment_counts(funnel.join(sessions.select("session_id", "purchase_revenue_usd"), "session_id"))
    committed("funnel_summary", lambda: fu.funnel_summary(funnel))
    committed("funnel_segment_summary", lambda: sg.segment_summary(counts))
    committed("funnel_segment_statistics", lambda: sg.segment_statistics(counts, funnel))
    return spark.createDataFrame(written, "table_name string, row_count long")


# ---------------------------------------------------------------- day-by-day sessions


def _sessions_folder(data_dir: str) -> str:
    return f"incremental_sessions/{source_namespace(data_dir)}"


def _day_log(spark: SparkSession, data_dir: str) -> str:
    return f"{storage_root(spark)}/{_sessions_folder(data_dir)}/_days_done"


def _partials_path(spark: SparkSession, data_dir: str) -> str:
    return f"{storage_root(spark)}/{_sessions_folder(data_dir)}/partials"


def processed_days(spark: SparkSession, data_dir: str) -> dict[str, str]:
    """The newest revision of each export day that was reduced to partials."""
    log = read_log(spark, _day_log(spark, data_dir), "event_date string, revision string")
    return {} if log is None else dict(log.groupBy("event_date").agg(F.max("revision")).collect())


def partial_sessions(spark: SparkSession, data_dir: str, start: str, end: str) -> DataFrame:
    """What each export day holds of each session, ready to be merged."""
    flat = flatten_events(read_export(spark, data_dir, start, end), keep_micros=True)
    return session_partials(flat).withColumn("export_day", F.col("first_day"))


def process_export_days(spark: SparkSession, data_dir: str, days: list) -> None:
    """Reduce export days to partial sessions, stored by day, revision and bucket.

    Processing a day again adds a revision in place of the one before. Catching up several days
    runs them as one Spark job. A day is logged once its partials are written.
    """
    if not days:
        return
    partials = partial_sessions(spark, data_dir, min(days), max(days)).where(F.col("export_day").isin(*days))
    revision = new_version_id()
    placed = partials.withColumns({"revision": F.lit(revision), "bucket": session_bucket()})
    placed.hint("rebalance", "export_day", "bucket").write.mode("append").partitionBy("export_day", "revision", "bucket").parquet(_partials_path(spark, data_dir))
    spark.createDataFrame([(day, revision) for day in days], "event_date string, revision string").write.mode("append").parquet(_day_log(spark, data_dir))


def incremental_sessions_update(
    spark: SparkSession,
    data_dir: str,
    start: str = config.PERIOD_START,
    end: str = config.PERIOD_END,
    reprocess: tuple = (),
) -> DataFrame:
    """Bring the sessions table up to date with every export day of the period.

    Days arrive as daily export tables; each is reduced once to partial sessions (and again if
    `reprocess` names it). Then only those buckets of the stored table are written anew that
    hold sessions of new, revised or dropped days: the sessions that began on these days or,
    for late rows, shortly before. Each is the merge of all its days' partials, so the table
    equals a full build. A call that finds no new day writes nothing, and one that was stopped
    is made up for by the next.
    """
    in_export = read_export(spark, data_dir, start, end).select("event_date").distinct()
    days = sorted(row["event_date"] for row in in_export.collect())
    known = processed_days(spark, data_dir)
    process_export_days(spark, data_dir, [day for day in days if day not in known or day in reprocess])
    wanted = {day: revision for day, revision in processed_days(spark, data_dir).items() if start <= day <= end}
    if not wanted:
        return finish_sessions(merge_session_partials(partial_sessions(spark, data_dir, start, end)))

    table = BucketedTable(spark, f"{_sessions_folder(data_dir)}/sessions")
    _, included = table.state()
    changed = wanted.items() ^ (included or {}).items()
    if changed:
        partials = spark.read.parquet(_partials_path(spark, data_dir))
        of = lambda revisions: F.concat_ws("/", F.col("export_day").cast("string"), "revision").isin([f"{day}/{revision}" for day, revision in revisions])
        buckets = [row["bucket"] for row in partials.where(of(changed)).select("bucket").distinct().collect()]
        current = partials.where(of(wanted.items()) & F.col("bucket").isin(buckets))
        table.replace(merge_session_partials(current).withColumn("bucket", session_bucket()), buckets, wanted)
    return finish_sessions(table.read())


# ---------------------------------------------------------------- user snapshots


def _null_safe_match(left: DataFrame, right: DataFrame, columns) -> object:
    cond = None
    for c in columns:
        term = left[c].eqNullSafe(right[c])
        cond = term if cond is None else cond & term
    return cond


def merge_user_snapshots(spark: SparkSession, snapshots: DataFrame, namespace: str) -> dict:
    """Merge a batch of daily user snapshots into the stored snapshot rows.

    Returns the stored current-state and history tables. Their commits name the version of
    the snapshot rows that they include. A table that includes the version before this
    batch is merged with the batch's new rows only; one that lags further behind, because
    an earlier merge was stopped, is built again from all rows.
    """
    rows_table = VersionedTable(spark, f"user_profiles/{namespace}/snapshot_rows")
    before = rows_table.latest_commit()
    known = rows_table.read()
    batch = snapshots.select(*us.PROFILE_COLUMNS).distinct()
    new_rows = batch if known is None else batch.join(known, _null_safe_match(batch, known, us.PROFILE_COLUMNS), "left_anti")
    new_rows = new_rows.checkpoint()
    if known is None or not new_rows.isEmpty():
        version = rows_table.write(new_rows if known is None else known.unionByName(new_rows))["version"]
    else:
        version = before["version"]
    all_rows = rows_table.read(version)
    touched = new_rows.select("user_pseudo_id").distinct()

    def merged_current(previous: DataFrame) -> DataFrame:
        both = previous.unionByName(us.user_profile_current(new_rows))
        winner = F.min_by(F.struct(*[F.col(c) for c in us.PROFILE_COLUMNS]), us.snapshot_preference())
        users = both.groupBy("user_pseudo_id").agg(winner.alias("w"), F.sum("snapshot_count").alias("snapshot_count"))
        return users.select(*[F.col(f"w.{c}").alias(c) for c in us.PROFILE_COLUMNS], "snapshot_count")

    def merged_history(previous: DataFrame) -> DataFrame:
        rebuilt = us.user_profile_history(all_rows.join(touched, "user_pseudo_id", "left_semi"))
        return previous.join(touched, "user_pseudo_id", "left_anti").unionByName(rebuilt)

    def up_to_date(name: str, merge, rebuild) -> DataFrame:
        table = VersionedTable(spark, f"user_profiles/{namespace}/{name}")
        commit = table.latest_commit()
        included = commit["metadata"] if commit else None
        if included == version:
            return table.read()
        follows = before is not None and included == before["version"]
        result = merge(table.read()) if follows else rebuild(all_rows)
        return table.read(table.write(result, metadata=version)["version"])

    return {
        "current": up_to_date("current", merged_current, us.user_profile_current),
        "history": up_to_date("history", merged_history, us.user_profile_history),
    }


def user_profile_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the snapshot export into the current-state user table and return it."""
    state_root(spark)
    merged = merge_user_snapshots(spark, read_table(spark, data_dir, "user_profiles"), source_namespace(data_dir))
    return merged["current"]


def user_profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the snapshot export into the dated profile history and return it."""
    state_root(spark)
    merged = merge_user_snapshots(spark, read_table(spark, data_dir, "user_profiles"), source_namespace(data_dir))
    return merged["history"]
