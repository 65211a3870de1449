"""The grid reads its rows in few passes, and no task's share grows with the tables."""

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from linecap.operators import condense, sizing
from linecap.operators.buckets import downsample, station_rows, trim_edges
from linecap.operators.grid import build_grid
from linecap.operators.sizing import TASK_ROWS, partitions_for
from linecap.settings import GridOptions

START = datetime(2026, 1, 1)


def _frames(spark, rows):
    schema = "line_id bigint, dt timestamp_ntz, front_norm_name string, behind_norm_name string, top_extruder_velocity double, "
    schema += "line_velocity_real double, status boolean, control boolean, ingested_at timestamp_ntz"
    given = [(1, START + timedelta(seconds=s), spec, spec, speed, speed, True, ctl, START) for s, spec, speed, ctl in rows]
    others = ["front_zl_op", "front_zl_mc", "front_zk_op", "front_zk_mc", "behind_zk_op", "behind_zk_mc", "line_velocity_set"]
    return spark.createDataFrame(given, schema).withColumns({c: F.lit(None).cast("double") for c in others})


def test_seconds_and_buckets_need_no_further_shuffle(spark):
    grid = build_grid(_frames(spark, [(0, "A", 9.0, True), (700, "B", 9.0, False)]), options=GridOptions(slice_seconds=600))
    for table in (grid.seconds, downsample(grid)):
        plan = table._jdf.queryExecution().executedPlan().toString()
        assert "hashpartitioning" not in plan and "Window" not in plan


def test_slices_go_on_with_what_came_before(spark):
    # A slice without rows, and one that begins with a change in its first second.
    rows = [(5, "A", 9.0, False), (1800, "B", None, None), (1812, None, 3.0, None), (1815, None, None, True), (2399, "B", None, None)]
    grid = build_grid(_frames(spark, rows), options=GridOptions(slice_seconds=600))
    seconds = {r.dt: r for r in grid.seconds.collect()}
    at = lambda s: seconds[START + timedelta(seconds=s)]
    assert len(seconds) == 2395
    assert (at(1799).front_batch, at(1799).front_run, at(1799).has_frame) == (1, 1, False)
    assert (at(1800).front_batch, at(1800).front_run, at(1800).has_frame) == (2, 2, True)
    assert (at(2000).front_batch, at(2000).front_run) == (2, None)
    buckets = {r.bucket_start: r.control for r in downsample(grid).collect()}
    assert not buckets[START + timedelta(seconds=1800)] and buckets[START + timedelta(seconds=1810)]


def test_partitions_grow_with_the_rows(spark):
    usual = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert partitions_for(spark, None) == partitions_for(spark, 10) == usual
    assert partitions_for(spark, 1000 * TASK_ROWS + 1) == 1001


def test_trimming_deals_buckets_into_the_given_tasks(spark):
    grid = build_grid(_frames(spark, [(s, "A", 9.0, True) for s in range(0, 1200, 10)]), options=GridOptions(slice_seconds=600))
    trimmed = trim_edges(station_rows(downsample(grid)), partitions=37)
    assert "REPARTITION_BY_NUM" in trimmed._jdf.queryExecution().executedPlan().toString()
    assert trimmed.count() == 2 * (120 - 60)


def test_merging_rows_takes_more_partitions_for_more_rows(spark, monkeypatch):
    setting, seen = "spark.sql.shuffle.partitions", []
    usual, write = spark.conf.get(setting), condense.checkpointed
    monkeypatch.setattr(sizing, "TASK_ROWS", 5)
    monkeypatch.setattr(condense, "checkpointed", lambda df: seen.append(int(spark.conf.get(setting))) or write(df))
    build_grid(_frames(spark, [(s, "A", 9.0, True) for s in range(60)]), options=GridOptions(slice_seconds=600), buckets_only=True)
    assert max(seen) == 12 and spark.conf.get(setting) == usual
