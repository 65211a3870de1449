"""Deviations, changeovers and control charts of one made-up line, against values worked out by hand."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from linecap.operators.grid import build_grid
from linecap.plans.process import _stretches, chart_signals, plan_use, product_changes, transport_lags
from linecap.plans.targets import deviations
from linecap.settings import TAG_COLUMNS, GridOptions
from linecap.sources import tables

START = datetime(2026, 3, 1)
RECORD = "id string, line_no long, start_time timestamp_ntz, end_time timestamp_ntz, std1 float, std2 float, spec string, plan_no string"
at = lambda seconds: START + timedelta(seconds=seconds)


@pytest.fixture(scope="module")
def records(spark):
    rows = [("a", 1, at(0), at(7199), 100.0, 500.0, "A", "p1"), ("b", 1, at(600), at(1199), 101.0, 500.0, "A", "p2")]
    return spark.createDataFrame(rows, RECORD)


@pytest.fixture(scope="module")
def grid(spark, records):
    """Two hours of product A, half an hour at rest, then B; behind, each comes 120 s later. Readings
    come every 10 s. Width is too large from 3500 s to 3700 s, across the border of two slices."""
    t = F.col("id") * 10
    values = {c: F.lit(60.0) for c in TAG_COLUMNS if "velocity" in c} | {c: F.lit(100.0) for c in TAG_COLUMNS if "_zl_" in c}
    values |= {c: F.when(t < 7200, 500.0).otherwise(400.0) for c in TAG_COLUMNS if "_zk_" in c}
    values["front_zk_op"] = F.when((t >= 3500) & (t < 3700), 512.0).otherwise(values["front_zk_op"])
    values |= {"front_norm_name": F.when(t < 7200, "A").otherwise(" B\n"), "behind_norm_name": F.when(t < 7320, "A ").otherwise("B")}
    values |= {"control": F.lit(True), "status": (t < 7200) | (t >= 9000)}
    dt = F.lit(START).cast("timestamp_ntz") + F.make_dt_interval(secs=t.cast("decimal(18,6)"))
    rows = spark.range(1260).select(F.lit(1).cast("bigint").alias("line_id"), dt.alias("dt"), *[v.alias(c) for c, v in values.items()])
    frames = rows.withColumn("ingested_at", F.col("dt")).select(*tables.SENSOR_FRAME_COLUMNS)
    first = records.where("id = 'a'").drop("plan_no")
    return build_grid(frames, first, options=GridOptions(slice_seconds=600))


def test_a_deviation_across_slices_is_one_episode(grid):
    found = [tuple(r[c] for c in ("metric", "side", "direction", "start_dt", "end_dt", "seconds", "extreme")) for r in deviations(grid).collect()]
    assert found == [("zk", "op", "above", at(3500), at(3699), 200, 512.0)]


def test_changeovers_and_transport_lag(grid):
    stretches = _stretches(grid)
    changes = product_changes(stretches.where(F.col("front_run").isNotNull()), "front_product").collect()
    assert [(r["before"], r["after"], r["began"] - r["ended"] - 1) for r in changes] == [("A", "B", 1800)]
    assert [r["lag_seconds"] for r in transport_lags(stretches).collect()] == [120]


def test_each_second_belongs_to_the_latest_plan(grid, records):
    rows = {r["plan_no"]: r for r in plan_use(_stretches(grid), records, slice_seconds=600).collect()}
    assert {p: (r["running_seconds"], r["metres"], r["target_weight"], r["excess_weight"]) for p, r in rows.items()} == {
        "p1": (6600, 6600.0, 1_320_000.0, 0.0),
        "p2": (600, 600.0, 121_200.0, -1200.0),
    }


def test_a_chart_signals_minutes_beyond_its_limits(grid):
    signals = [r for r in chart_signals(grid).collect() if r["beyond"]]
    assert {(r["station"], r["metric"], r["side"]) for r in signals} == {("front", "zk", "op")}
    assert sorted(r["minute"] for r in signals) == [at(60 * m) for m in range(58, 62)]
