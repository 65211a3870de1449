"""Batches split by further keys, and channels that only some lines have."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from linecap.operators.buckets import batch_summary, downsample, station_rows, trim_edges
from linecap.operators.grid import build_grid
from linecap.plans.report import assemble_report, station_batches
from linecap.settings import TAG_COLUMNS, GridOptions
from linecap.sources import tables

START = datetime(2026, 3, 1)


def _frames(spark, **given):
    """Made-up readings of one line every 10 s for two hours of one spec."""
    values = {c: F.lit(20.0) for c in TAG_COLUMNS} | {"front_norm_name": F.lit("A"), "behind_norm_name": F.lit("A")}
    values |= {"control": F.lit(True), "status": F.lit(True)} | given
    dt = F.lit(START).cast("timestamp_ntz") + F.make_dt_interval(secs=(F.col("id") * 10).cast("decimal(18,6)"))
    rows = spark.range(720).select(F.lit(1).cast("bigint").alias("line_id"), dt.alias("dt"), *[v.cast(tables.frame_type(c)).alias(c) for c, v in values.items()])
    return rows.withColumn("ingested_at", F.col("dt"))


def test_a_change_of_mode_starts_a_batch_that_is_trimmed_by_itself(spark):
    # No mode is known for the first twenty minutes, which is a mode of its own.
    mode = F.when(F.col("id") >= 420, False).when(F.col("id") >= 120, True)
    frames = _frames(spark, control=mode)

    def batches(*keys):
        grid = build_grid(frames, options=GridOptions(slice_seconds=600, batch_by=keys))
        rows = batch_summary(trim_edges(station_rows(downsample(grid)))).where("station = 'front'").orderBy("batch_id").collect()
        return [((r["start_datetime"] - START).seconds, (r["end_datetime"] - START).seconds) for r in rows]

    assert batches("norm_name") == [(300, 6890)]
    assert batches("norm_name", "control") == [(300, 890), (1500, 3890), (4500, 6890)]


def test_a_weight_channel_behind_is_measured(spark, small):
    weight = F.when(F.col("id") % 2 == 0, 99.0).otherwise(101.0)
    frames = _frames(spark, behind_zl_op=weight, behind_zl_mc=weight)
    record = spark.createDataFrame(
        [("b1", 1, START + timedelta(minutes=10), START + timedelta(minutes=50), 100.0, 500.0, "A")],
        "id string, line_no long, start_time timestamp_ntz, end_time timestamp_ntz, std1 float, std2 float, spec string",
    )
    front = tables.control_records(spark, small, "front").limit(0)
    row = assemble_report(station_batches(frames, front, record)).first().asDict()
    assert (row["behind_zl_standard"], row["behind_zl_mean_op"], row["behind_count"]) == (100.0, 100.0, 660)
    assert row["behind_zl_cpk_avg"] == pytest.approx(1.0)
    usual = assemble_report(station_batches(frames.drop("behind_zl_op", "behind_zl_mc"), front, record)).first().asDict()
    assert usual["behind_zl_standard"] is None and usual["behind_count"] is None
