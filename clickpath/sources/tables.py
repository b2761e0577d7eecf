"""Derived-table storage: versioned Parquet directories with an append-only commit log.

A table `name` under a root folder is laid out as

    <root>/<name>/data/version=<id>/   Parquet files of one complete write
    <root>/<name>/_commits/            one small Parquet file per committed version

A write first produces a complete version directory and only then appends its commit
record, so readers, who always follow the newest commit, never see a half-written table,
and a job stopped mid-write leaves only an uncommitted directory that nobody reads.
Fully replacing a table is writing a new version. Only Spark's own readers and writers
are used, so the layout works on any file system Spark can write to.
"""

from __future__ import annotations

import json
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

TABLES_DIR_CONF = "clickpath.tables.dir"
CHECKPOINT_CONF = "spark.checkpoint.dir"


COMMIT_SCHEMA = "version string, run_id string, row_count long, committed_at_ns long, metadata string, schema string"


def _warehouse(spark: SparkSession) -> str:
    """The session's warehouse folder: on a cluster, like for Spark's own tables, one that the driver and all executors share."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def read_log(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    """An append-only log; None before its first write, empty if that write never finished."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def storage_root(spark: SparkSession) -> str:
    """Folder for derived tables: `clickpath.tables.dir`, else the session's warehouse."""
    root = spark.conf.get(TABLES_DIR_CONF, None)
    return (root or f"{_warehouse(spark)}/clickpath").rstrip("/")


def state_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and streaming state.

    Uses the cluster's `spark.checkpoint.dir` (registered with the context when it was
    only given as a session setting, so `checkpoint()` writes there). Only when it is unset
    does it fall back to a folder under the warehouse, and registers that instead.
    """
    context_dir = spark.sparkContext.getCheckpointDir()
    configured = spark.conf.get(CHECKPOINT_CONF, None) or context_dir
    if configured:
        if not context_dir:
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    fallback = f"{_warehouse(spark)}/_clickpath_checkpoints"
    spark.sparkContext.setCheckpointDir(fallback)
    return fallback


def new_version_id() -> str:
    """Sortable, unique version id (zero-padded nanoseconds plus a random suffix)."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


class VersionedTable:
    """One derived table with atomic full replacement."""

    def __init__(self, spark: SparkSession, name: str, root: str | None = None):
        self.spark = spark
        self.name = name
        self.root = (root or storage_root(spark)).rstrip("/")
        self.path = f"{self.root}/{name}"

    @property
    def commits_path(self) -> str:
        return f"{self.path}/_commits"

    def version_path(self, version: str) -> str:
        return f"{self.path}/data/version={version}"

    def commits(self) -> DataFrame | None:
        return read_log(self.spark, self.commits_path, COMMIT_SCHEMA)

    def latest_commit(self):
        log = self.commits()
        if log is None:
            return None
        return log.orderBy(F.desc("version")).first()

    def commit_for_run(self, run_id: str):
        log = self.commits()
        if log is None:
            return None
        return log.where(F.col("run_id") == run_id).orderBy(F.desc("version")).first()

    def write(
        self,
        frame: DataFrame,
        run_id: str | None = None,
        partition_by: list | None = None,
        metadata: str | None = None,
    ) -> dict:
        """Write `frame` as a new version and commit it; returns the commit record.

        With `partition_by`, rows are first gathered by those columns, so the number of
        files follows the size of the data; large partitions are still split.
        """
        version = new_version_id()
        target = self.version_path(version)
        if partition_by:
            frame = frame.hint("rebalance", *partition_by)
        writer = frame.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(target)
        row_count = self.spark.read.schema(frame.schema).parquet(target).count()
        record = {
            "version": version,
            "run_id": run_id or version,
            "row_count": int(row_count),
            "committed_at_ns": time.time_ns(),
            "metadata": metadata,
            "schema": frame.schema.json(),
        }
        self.spark.createDataFrame(
            [tuple(record.values())],
            COMMIT_SCHEMA,
        ).coalesce(1).write.mode("append").parquet(self.commits_path)
        return record

    def read(self, version: str | None = None) -> DataFrame | None:
        """The committed table (newest version unless `version` is given); None if none."""
        log = self.commits()
        if log is None:
            return None
        if version is not None:
            log = log.where(F.col("version") == version)
        record = log.orderBy(F.desc("version")).first()
        if record is None:
            return None
        schema = StructType.fromJson(json.loads(record["schema"]))
        return self.spark.read.schema(schema).parquet(self.version_path(record["version"]))


class BucketedTable(VersionedTable):
    """A table in buckets, of which an update writes only those that it changes.

    Rows have an integer column `bucket`. A version holds the buckets that its update wrote,
    and its commit names the version in which each bucket of the table lies, together with
    the `state`: whatever tells the next update which input is already in the table. Both
    change with one commit, so an update that was stopped has either happened or not.
    """

    def _commit(self, version: str | None = None):
        log = self.commits()
        if log is None:
            return None
        return log.where(F.lit(version is None) | (F.col("version") == version)).orderBy(F.desc("version")).first()

    def _places(self, commit) -> dict[int, str]:
        named = json.loads(commit["metadata"])["buckets"] if commit else {}
        return {int(bucket): version or commit["version"] for bucket, version in named.items()}

    def state(self) -> tuple[str | None, object]:
        """The newest version and its state; None for both before the first update."""
        commit = self._commit()
        return (commit["version"], json.loads(commit["metadata"])["state"]) if commit else (None, None)

    def changed_since(self, version: str | None) -> list[int]:
        """Buckets written after a version. Version ids rise with time."""
        return [bucket for bucket, written in self._places(self._commit()).items() if version is None or written > version]

    def replace(self, frame: DataFrame, buckets: list[int], state: object) -> None:
        """Put the rows of `frame` in the place of everything in these buckets. Other buckets stay where they are."""
        places = self._places(self._commit()) | dict.fromkeys(buckets)
        self.write(frame, partition_by=["bucket"], metadata=json.dumps({"buckets": places, "state": state}))

    def read(self, version: str | None = None, buckets: list[int] | None = None) -> DataFrame | None:
        """The table, or some of its buckets, as of the newest or a given version; None if there is none."""
        commit = self._commit(version)
        if commit is None:
            return None
        places = {bucket: written for bucket, written in self._places(commit).items() if buckets is None or bucket in buckets}
        schema = StructType.fromJson(json.loads(commit["schema"]))
        if not places:
            return self.spark.createDataFrame([], schema)
        folders = sorted({self.version_path(written) for written in places.values()})
        rows = self.spark.read.schema(schema.add("version", "string")).option("basePath", f"{self.path}/data").parquet(*folders)
        # Both columns are folders, so only the files of these buckets are read.
        place = F.concat_ws("/", "version", "bucket")
        return rows.where(place.isin([f"{written}/{bucket}" for bucket, written in places.items()])).drop("version")


def replace_table(spark: SparkSession, name: str, frame: DataFrame, root: str | None = None, **kwargs) -> DataFrame:
    """Fully replace table `name` with `frame` and return the committed table."""
    table = VersionedTable(spark, name, root)
    record = table.write(frame, **kwargs)
    return table.read(record["version"])
