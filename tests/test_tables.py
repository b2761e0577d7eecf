"""The table store and the snapshot merge after stops at any point."""

from __future__ import annotations

import glob
import os

import pytest

from clickpath.functions.columns import normalised
from clickpath.operators.funnel import funnel_definitions
from clickpath.operators.users import PROFILE_COLUMNS
from clickpath.plans import runs
from clickpath.sources import tables
from clickpath.sources.tables import VersionedTable


def test_first_commit_that_never_finished(spark, fresh_tables):
    table = VersionedTable(spark, "t")
    os.makedirs(f"{table.commits_path}/_temporary/0")
    assert table.read() is None
    table.write(spark.range(3))
    assert table.read().count() == 3


def test_empty_partitioned_table(spark, fresh_tables):
    table = VersionedTable(spark, "t")
    record = table.write(spark.range(0).selectExpr("id", "cast(id as string) day"), partition_by=["day"])
    assert record["row_count"] == 0
    assert table.read().columns == ["id", "day"] and table.read().collect() == []


def test_files_follow_data_size(spark, fresh_tables):
    rows = spark.range(2000).selectExpr("id", "cast(id % 10 as string) day").repartition(8)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    table = VersionedTable(spark, "t")
    version = table.write(rows, partition_by=["day"])["version"]
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(glob.glob(f"{table.version_path(version)}/day=*/*.parquet")) == 10


def test_cluster_needs_a_shared_folder():
    class Cluster:
        conf = {"spark.sql.warehouse.dir": "shared://cluster/warehouse/"}

        class sparkContext:
            master = "spark://host:7077"

    assert tables.storage_root(Cluster) == "shared://cluster/warehouse/clickpath"


def _snapshots(spark, days):
    rows = [(f"u{u}", day, u + day) for day in days for u in range(4)]
    frame = spark.createDataFrame(rows, "user_pseudo_id string, day int, lifetime_sessions long")
    made = frame.selectExpr(
        "user_pseudo_id", "date_add(date'2021-01-01', day) snapshot_date", "timestamp'2021-01-01' first_touch_timestamp",
        "cast(date_add(date'2021-01-01', day) as timestamp) last_active_timestamp", "lifetime_sessions", "1.0D lifetime_revenue_usd",
        "'mobile' device_category", "'x' country", "'s' first_source", "'m' first_medium", "'granted' analytics_consent",
    )
    return made.select(*PROFILE_COLUMNS)


@pytest.mark.parametrize("stop_after", [1, 2, 3, 4, 5, 6])
def test_snapshot_merge_restarts_after_any_write(spark, fresh_tables, monkeypatch, stop_after):
    batches = [_snapshots(spark, [0, 1]), _snapshots(spark, [1, 2])]
    for batch in batches:
        expected = runs.merge_user_snapshots(spark, batch, "whole")
    writes, write = [], VersionedTable.write

    def stopping(self, *args, **kwargs):
        record = write(self, *args, **kwargs)
        writes.append(self.name)
        if len(writes) == stop_after:
            raise KeyboardInterrupt
        return record

    monkeypatch.setattr(VersionedTable, "write", stopping)
    for batch in batches:
        try:
            found = runs.merge_user_snapshots(spark, batch, "stopped")
        except KeyboardInterrupt:
            found = runs.merge_user_snapshots(spark, batch, "stopped")
    for name in ("current", "history"):
        assert sorted(map(str, found[name].collect())) == sorted(map(str, expected[name].collect()))


def test_all_white_space_is_trimmed(spark):
    frame = spark.createDataFrame([("\t Treatment\u00a0\n",)], "x string")
    assert frame.select(normalised(frame.x).alias("x")).first().x == "treatment"


def test_steps_are_numbered_by_rank(spark):
    steps = spark.createDataFrame([(1, "f", k, f"s{k}", f"e{k}") for k in (1, 3, 4)], "funnel_id long, funnel_name string, step_order long, step_label string, event_name string")
    assert [(r.step_order, r.position) for r in funnel_definitions(steps).orderBy("step_order").collect()] == [(1, 1), (3, 2), (4, 3)]
