"""Intermediate tables in the folder that the driver and all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from clickpath.sources.tables import state_root


def shared_path(spark: SparkSession, name: str) -> str:
    """A new path under the session's checkpoint folder."""
    return f"{state_root(spark)}/{name}-{uuid.uuid4().hex}"


def stored(frame: DataFrame, name: str) -> DataFrame:
    """The frame written to the shared folder and read back.

    This cuts its lineage: later steps neither compute it again nor lose it with an executor.
    """
    path = shared_path(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def stored_in_buckets(frame: DataFrame, name: str, column: str) -> DataFrame:
    """Like `stored`, but with the rows dealt by `column`, so that a join on it leaves this side where it is."""
    spark = frame.sparkSession
    path = shared_path(spark, name)
    table = path.rsplit("/", 1)[1].replace("-", "_")
    frame.write.bucketBy(shuffle_partitions(spark), column).sortBy(column).option("path", path).saveAsTable(table)
    return spark.table(table)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
