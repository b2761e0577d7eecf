"""Structured Streaming ingestion of the export into mergeable per-batch partial tables.

Each streaming job reads the export with `readStream` and, in `foreachBatch`, reduces the
micro-batch to partial results that merge exactly with any other batch: per-session
partial aggregates, distinct stage events, per-name counts, distinct (name, user) pairs,
row fingerprints. Every partial table is partitioned by `batch_id` and written with
dynamic partition overwrite, so replaying a batch after a failure replaces its own
partition instead of adding to it. The partials sit beside the stream's checkpoint in the
cluster's shared checkpoint folder; together with the stream's checkpoint this gives an
exactly-once effect, and a restart resumes after the last committed batch. Results are
computed by merging the partials, which is how late or out-of-order rows move a session's
stage times or context: they simply take part in the merge.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath import config
from clickpath.sources.export import EXPORT_SCHEMA, EXPORT_TABLE, table_path
from clickpath.sources.tables import state_root

Reducer = Callable[[DataFrame], dict]


def source_namespace(data_dir: str) -> str:
    """Short stable id of a source folder, so state of different exports never mixes."""
    return hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]


def export_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The export as a streaming DataFrame (new files of the table arrive as batches)."""
    path = table_path(data_dir, EXPORT_TABLE)
    reader = spark.readStream.schema(EXPORT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = spark.read.schema(EXPORT_SCHEMA).parquet(path).inputFiles()
    if len(files) == 1 and files[0].rstrip("/").endswith(path.rstrip("/").split("/")[-1]):
        # A single-file table: stream its folder, restricted to that file name.
        return reader.option("pathGlobFilter", path.rstrip("/").split("/")[-1]).parquet(data_dir)
    return reader.parquet(path)


def stream_root(spark: SparkSession, job: str, data_dir: str) -> str:
    """Shared state folder of one streaming job over one source: its checkpoint and its
    partial tables live together, so they are always kept or discarded together."""
    return f"{state_root(spark)}/streams/{job}/{source_namespace(data_dir)}"


def partial_path(spark: SparkSession, job: str, data_dir: str, name: str) -> str:
    return f"{stream_root(spark, job, data_dir)}/partials/{name}"


def run_partials_stream(
    spark: SparkSession,
    job: str,
    data_dir: str,
    reducer: Reducer,
    stream: DataFrame | None = None,
    max_files_per_trigger: int | None = None,
    after_batch: Callable[[int], None] | None = None,
) -> None:
    """Process everything available on the stream, writing each batch's partials.

    The checkpoint and the partials live in
    the shared state folder, so a later call continues after the last committed batch.
    Each partial table reads the columns it needs from the source again: a copy of the whole
    batch in memory is many times larger than its compressed files.
    `after_batch(batch_id)` runs once the batch's partials are written (also on a replay).
    """
    stream = stream if stream is not None else export_stream(spark, data_dir, max_files_per_trigger)
    checkpoint = f"{stream_root(spark, job, data_dir)}/checkpoint"

    def handle(batch: DataFrame, batch_id: int) -> None:
        for name, frame in reducer(batch).items():
            (
                frame.withColumn("batch_id", F.lit(batch_id).cast("long"))
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("batch_id")
                .parquet(partial_path(spark, job, data_dir, name))
            )
        if after_batch is not None:
            after_batch(batch_id)

    query = (
        stream.writeStream.queryName(f"{job}_{source_namespace(data_dir)}")
        .foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_partials(spark: SparkSession, job: str, data_dir: str, name: str, schema: str | None = None) -> DataFrame:
    """All committed partial rows of one table of a streaming job."""
    path = partial_path(spark, job, data_dir, name)
    try:
        return spark.read.parquet(path)
    except Exception as error:
        if "PATH_NOT_FOUND" in str(error) or "Path does not exist" in str(error) or "UNABLE_TO_INFER_SCHEMA" in str(error):
            if schema is None:
                raise
            return spark.createDataFrame([], schema)
        raise


def in_period(events: DataFrame, start: str = config.PERIOD_START, end: str = config.PERIOD_END) -> DataFrame:
    return events.where(F.col("event_date").between(F.lit(start), F.lit(end)))
