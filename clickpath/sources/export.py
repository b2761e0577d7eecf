"""Readers for the store's analytics export and its companion tables.

All readers take the folder that holds the tables (one Parquet file or directory per
table); nothing here names a particular location.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickpath import config

PARAM_VALUE = T.StructType(
    [
        T.StructField("string_value", T.StringType()),
        T.StructField("int_value", T.LongType()),
        T.StructField("float_value", T.DoubleType()),
        T.StructField("double_value", T.DoubleType()),
    ]
)

# Schema of one collected event as exported (every field nullable).
EXPORT_SCHEMA = T.StructType(
    [
        T.StructField("event_date", T.StringType()),
        T.StructField("event_timestamp", T.LongType()),
        T.StructField("event_name", T.StringType()),
        T.StructField(
            "event_params",
            T.ArrayType(
                T.StructType(
                    [T.StructField("key", T.StringType()), T.StructField("value", PARAM_VALUE)]
                )
            ),
        ),
        T.StructField("user_pseudo_id", T.StringType()),
        T.StructField("platform", T.StringType()),
        T.StructField(
            "device",
            T.StructType(
                [
                    T.StructField("category", T.StringType()),
                    T.StructField("operating_system", T.StringType()),
                    T.StructField("browser", T.StringType()),
                ]
            ),
        ),
        T.StructField(
            "geo",
            T.StructType([T.StructField("country", T.StringType()), T.StructField("city", T.StringType())]),
        ),
        T.StructField(
            "traffic_source",
            T.StructType(
                [
                    T.StructField("source", T.StringType()),
                    T.StructField("medium", T.StringType()),
                    T.StructField("name", T.StringType()),
                ]
            ),
        ),
        T.StructField(
            "ecommerce",
            T.StructType(
                [
                    T.StructField("purchase_revenue_in_usd", T.DoubleType()),
                    T.StructField("transaction_id", T.StringType()),
                    T.StructField("total_item_quantity", T.LongType()),
                ]
            ),
        ),
    ]
)

EXPORT_TABLE = "ga_events"


def table_path(data_dir: str, name: str) -> str:
    """Location of table `name` inside `data_dir`."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one companion table (user_profiles, experiments, channel_map, ...)."""
    return spark.read.parquet(table_path(data_dir, name))


def read_export(
    spark: SparkSession,
    data_dir: str,
    start: str | None = None,
    end: str | None = None,
) -> DataFrame:
    """Read the raw event export with its explicit schema.

    With `start`/`end` (yyyyMMdd, inclusive, compared as text) only those export days
    are read: the predicate on `event_date` reaches the Parquet scan, so row groups or
    `event_date=` partitions outside the period are skipped.
    """
    events = spark.read.schema(EXPORT_SCHEMA).parquet(table_path(data_dir, EXPORT_TABLE))
    if start is not None or end is not None:
        events = events.where(export_day_between(start, end))
    return events


def export_day_between(start: str | None, end: str | None):
    """Predicate on the export day, both ends inclusive by string order."""
    day = F.col("event_date")
    if start is not None and end is not None:
        return day.between(F.lit(start), F.lit(end))
    if start is not None:
        return day >= F.lit(start)
    return day <= F.lit(end)


def read_period_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The export restricted to the standard analysis period."""
    return read_export(spark, data_dir, config.PERIOD_START, config.PERIOD_END)
