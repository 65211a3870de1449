"""Queries over the per-second grid: each one exposes one stage of the report.

Every function takes the folder holding the tables and returns a DataFrame
over the whole history of every line.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linecap.functions import from_seconds, normalize_spec
from linecap.operators.buckets import batch_summary as summarize_batches
from linecap.operators.buckets import downsample, station_partitions, station_rows, trim_edges
from linecap.operators.fill_state import fill_state, long_form, store_state
from linecap.operators.frames import dedup_frames
from linecap.operators.sizing import join_small
from linecap.operators.grid import (
    BEHIND_RECORD,
    FRONT_RECORD,
    behind_batch_standards,
    build_grid,
    midpoint_seconds,
)
from linecap.session import run_folder
from linecap.settings import BOOL_COLUMNS, CHANNELS, DEFAULT_GRID, RUNNING_TAGS, SPEC_COLUMNS, TAG_COLUMNS, GridOptions
from linecap.sources import tables
from linecap.sources.control import dedup_control

GRID_COLUMNS = ("line_id", "dt", *TAG_COLUMNS)


def frame_dedup(spark: SparkSession, base: str) -> DataFrame:
    """One row per line and second; each tag the non-null, non-NaN value of the
    latest-ingested copy holding one; ``ingested_at`` the latest copy's."""
    return dedup_frames(tables.sensor_frames(spark, base)).select(
        "line_id", "dt", *TAG_COLUMNS, "ingested_at"
    )


def _grid(
    spark: SparkSession,
    base: str,
    front=False,
    behind=False,
    options: GridOptions = DEFAULT_GRID,
    batches=True,
    tags=TAG_COLUMNS,
    flags=(),
    buckets_only=False,
):
    fr = dedup_control(tables.control_records(spark, base, "front")) if front else None
    br = tables.control_records(spark, base, "behind") if behind else None
    frames = tables.sensor_frames(spark, base)
    return build_grid(frames, fr, br, options, with_batches=batches, tags=tags, bucket_flags=flags, buckets_only=buckets_only)


def time_grid_densify(spark: SparkSession, base: str) -> DataFrame:
    """Every second from each line's first to last frame, flagging seconds that
    hold at least one landed row."""
    return _grid(spark, base, batches=False, tags=()).seconds.select("line_id", "dt", "has_frame")


def forward_fill(spark: SparkSession, base: str) -> DataFrame:
    """Per line and grid second, the latest known value of every tag."""
    return _grid(spark, base, batches=False).seconds.select(*GRID_COLUMNS)


def batch_identify(spark: SparkSession, base: str) -> DataFrame:
    """Runs of equal normalized spec per station, numbered from 1 per line."""
    return _grid(spark, base, tags=SPEC_COLUMNS).seconds.select(
        "line_id",
        "dt",
        F.col("front_spec").alias("front_norm_name"),
        F.col("behind_spec").alias("behind_norm_name"),
        "front_batch",
        "behind_batch",
    )


def running_state_mask(spark: SparkSession, base: str) -> DataFrame:
    """Batch ids kept only while the station runs (status on, speed above 5)."""
    return _grid(spark, base, tags=RUNNING_TAGS).seconds.select(
        "line_id", "dt", F.col("front_run").alias("front_batch"), F.col("behind_run").alias("behind_batch")
    )


def downsample_tumbling(spark: SparkSession, base: str) -> DataFrame:
    """10 s buckets of the filled grid taking each bucket's first second."""
    return downsample(_grid(spark, base, batches=False, flags=BOOL_COLUMNS, buckets_only=True)).select("line_id", "bucket_start", *TAG_COLUMNS)


def _trimmed(spark: SparkSession, base: str) -> DataFrame:
    grid = _grid(spark, base, tags=RUNNING_TAGS, flags=("control",), buckets_only=True)
    return trim_edges(station_rows(downsample(grid)), partitions=station_partitions(grid))


def batch_edge_trim(spark: SparkSession, base: str) -> DataFrame:
    """Running buckets left after dropping 30 at each end of every batch."""
    return _trimmed(spark, base).select("station", "line_id", "bucket_start", "batch_id")


def batch_summary(spark: SparkSession, base: str) -> DataFrame:
    """Each surviving station batch with its first and last bucket, spec and size."""
    return summarize_batches(_trimmed(spark, base)).select(
        "station", "line_id", "batch_id", "start_datetime", "end_datetime", "norm_name", "buckets"
    )


def channel_expand(spark: SparkSession, base: str) -> DataFrame:
    """Deduplicated frames long by measuring channel, non-null readings only."""
    frames = dedup_frames(tables.sensor_frames(spark, base))
    parts = [
        F.struct(
            F.lit(c.split("_")[0]).alias("station"),
            F.lit(c.split("_")[1]).alias("metric"),
            F.lit(c.split("_")[2]).alias("side"),
            F.col(c).alias("value"),
        )
        for c in CHANNELS
    ]
    return frames.select("line_id", "dt", F.inline(F.array(*parts))).where(F.col("value").isNotNull())


def spec_normalize(spark: SparkSession, base: str) -> DataFrame:
    """Each distinct raw spec text per source with its normalized code."""
    frames = tables.sensor_frames(spark, base)
    front = frames.select(F.lit("front_frame").alias("source"), F.col("front_norm_name").alias("raw_value"))
    behind = frames.select(F.lit("behind_frame").alias("source"), F.col("behind_norm_name").alias("raw_value"))
    ctl = tables.control_records(spark, base, "front").select(
        F.lit("control_front").alias("source"), F.col("spec").alias("raw_value")
    )
    raw = front.unionByName(behind).unionByName(ctl).where(F.col("raw_value").isNotNull()).distinct()
    return raw.select("source", "raw_value", normalize_spec("raw_value").alias("norm_value"))


def fill_seed_at(frames: DataFrame, t: Column) -> DataFrame:
    """Per line and tag, the latest non-null reading strictly before ``t``.

    ``t`` may be a literal or a column of ``frames`` (a per-line slice start)."""
    d = dedup_frames(frames.where(F.col("dt") < t))
    aggs = [
        F.max_by(F.struct(F.col("dt"), F.col(c).alias("v")), F.when(F.col(c).isNotNull(), F.col("dt"))).alias(c)
        for c in TAG_COLUMNS
    ]
    per_line = d.groupBy("line_id").agg(*aggs)
    items = []
    for c in TAG_COLUMNS:
        items.append(
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"{c}.dt").alias("dt"),
                (F.col(f"{c}.v") if c in SPEC_COLUMNS else F.lit(None).cast("string")).alias("str_value"),
                (
                    F.col(f"{c}.v").cast("double")
                    if c not in SPEC_COLUMNS and c not in BOOL_COLUMNS
                    else F.lit(None).cast("double")
                ).alias("num_value"),
                (F.col(f"{c}.v") if c in BOOL_COLUMNS else F.lit(None).cast("boolean")).alias("bool_value"),
            )
        )
    return per_line.select("line_id", F.inline(F.array(*items))).where(F.col("dt").isNotNull())


def fill_seed(spark: SparkSession, base: str, t: datetime | None = None) -> DataFrame:
    """Seeds of forward fill for a refresh that resumes at ``t``; by default
    at each line's last stored batch start minus the reading lookback."""
    frames = tables.sensor_frames(spark, base)
    if t is not None:
        return fill_seed_at(frames, F.lit(t).cast("timestamp_ntz"))
    from linecap.plans.incremental import resume_slices

    starts = resume_slices(spark, base).select("line_id", F.col("slice_start").alias("_t"))
    return fill_seed_at(join_small(frames, starts, ["line_id"]), F.col("_t"))


def fill_state_daily(spark: SparkSession, base: str) -> DataFrame:
    """The last known reading of every tag per line and day, as stored for refreshes
    to resume from."""
    state = store_state(fill_state(tables.sensor_frames(spark, base)), run_folder(spark, "fill-state"))
    return long_form(state)


def front_standard_join(spark: SparkSession, base: str) -> DataFrame:
    """Each deduplicated front record and whether the grid second at its start
    shows the record's normalized spec."""
    g = _grid(spark, base, front=True, tags=("front_norm_name",))
    m = g.anchors.where(F.col("kind") == FRONT_RECORD).select(F.col("rec_id").alias("id"), "matched")
    recs = dedup_control(tables.control_records(spark, base, "front")).select(
        "id", F.col("line_no").alias("line_id"), F.col("start_time").alias("dt")
    )
    return recs.join(m, "id", "left").select(
        "id", "line_id", "dt", F.coalesce(F.col("matched"), F.lit(False)).alias("matched")
    )


def front_standard_validity(spark: SparkSession, base: str) -> DataFrame:
    """Per grid second, the front standards in force and the record's end."""
    return _grid(spark, base, front=True, tags=("front_norm_name",)).seconds.select(
        "line_id", "dt", "front_zl_standard", "front_zk_standard", "control_end_dt"
    )


def behind_midpoint_join(spark: SparkSession, base: str) -> DataFrame:
    """Behind records with a positive width standard matched at their midpoint."""
    g = _grid(spark, base, behind=True, tags=("behind_norm_name",))
    m = g.anchors.where(F.col("kind") == BEHIND_RECORD).select(
        F.col("rec_id").alias("id"), "matched", F.when(F.col("matched"), F.col("behind_batch")).alias("behind_batch")
    )
    recs = tables.control_records(spark, base, "behind").where(F.col("std2") > 0)
    recs = recs.select(
        "id", F.col("line_no").alias("line_id"), from_seconds(midpoint_seconds()).alias("mid_dt")
    )
    return recs.join(m, "id", "left").select(
        "id", "line_id", "mid_dt", F.coalesce(F.col("matched"), F.lit(False)).alias("matched"), "behind_batch"
    )


def behind_standard_spread(spark: SparkSession, base: str) -> DataFrame:
    """Every behind batch with the standard of its earliest matched record."""
    g = _grid(spark, base, behind=True, tags=("behind_norm_name",))
    batches = g.anchors.select("line_id", "behind_batch").distinct()
    std = behind_batch_standards(g.anchors).select("line_id", "behind_batch", "behind_zk_standard")
    return batches.join(std, ["line_id", "behind_batch"], "left")


__all__ = [
    "batch_edge_trim",
    "batch_identify",
    "batch_summary",
    "behind_midpoint_join",
    "behind_standard_spread",
    "channel_expand",
    "downsample_tumbling",
    "fill_seed",
    "fill_state_daily",
    "forward_fill",
    "frame_dedup",
    "front_standard_join",
    "front_standard_validity",
    "running_state_mask",
    "spec_normalize",
    "time_grid_densify",
]
