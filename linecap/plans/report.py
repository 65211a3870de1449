"""The per-batch quality report and the station capability tables.

Order of stages (each a DataFrame transform, all planned as one job):
dedup frames -> per-second grid with forward fill -> normalized specs -> batch
numbers per station -> front record match at its start second and validity
until its end -> behind record match at its midpoint -> running mask -> 10 s
buckets -> trim 30 buckets off each batch end -> standards and limits -> SPC
metrics -> one row per station batch -> as-of match of each behind batch to
the latest front batch of the same spec.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linecap.functions import r4, r6
from linecap.operators.buckets import batch_summary, downsample, station_partitions, station_rows, trim_edges
from linecap.operators.grid import behind_batch_standards, build_grid
from linecap.operators.joins import asof_align
from linecap.operators.materialize import checkpointed
from linecap.operators.scans import release
from linecap.operators.spc import batch_metrics, count_and_control
from linecap.settings import (
    CHANNELS,
    DEFAULT_GRID,
    DEFAULT_LIMITS,
    METRICS,
    SIDES,
    GridOptions,
    Limits,
    frame_tags,
    report_columns,
)
from linecap.sources import tables
from linecap.sources.control import dedup_control

BATCH_KEYS = ["line_id", "station", "batch_id"]
# The one tag that no report column depends on.
UNUSED_TAGS = ("line_velocity_set",)
SIDE_STATS = ("mean", "cp", "ca", "cpk", "rate")
SIDE_COUNTS = ("qualified", "gt_usl", "lt_lsl", "valid")


@dataclass
class StationBatches:
    """Planned products of the station stage of the report."""

    trimmed: DataFrame  # surviving 10 s buckets, long by station
    wide: DataFrame  # one row per surviving station batch with every metric column


def metric_rows(trimmed: DataFrame, channels: Sequence[str] = CHANNELS) -> DataFrame:
    """Trimmed buckets long by metric, for each metric that a station measures."""
    metrics = [
        F.struct(F.lit(m).alias("metric"), *[F.col(f"{m}_{side}").alias(f"x_{side}") for side in SIDES], F.col(f"{m}_std").alias("row_std"))
        for m in METRICS
    ]
    rows = trimmed.select(*BATCH_KEYS, "norm_name", "pos", "control", F.inline(F.array(*metrics)))
    measured = sorted({tuple(c.split("_")[:2]) for c in channels})
    return rows.where(F.concat_ws("_", "station", "metric").isin(["_".join(m) for m in measured]))


def station_batches(
    raw_frames: DataFrame,
    front_records: DataFrame,
    behind_records: DataFrame,
    options: GridOptions = DEFAULT_GRID,
    limits: Limits = DEFAULT_LIMITS,
) -> StationBatches:
    """Batches of both stations. Every channel among the frames' columns is measured."""
    tags = [c for c in frame_tags(raw_frames.columns) if c not in UNUSED_TAGS]
    records = dedup_control(front_records), behind_records
    grid = build_grid(raw_frames, *records, options, limits, tags=tags, bucket_flags=("control",), buckets_only=True)
    kept: list = []
    trimmed = checkpointed(trim_edges(station_rows(downsample(grid, limits)), limits, kept, station_partitions(grid, limits)))
    release(kept)
    behind_std = behind_batch_standards(grid.anchors).select(
        "line_id",
        F.lit("behind").alias("station"),
        F.col("behind_batch").alias("batch_id"),
        F.inline(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(f"behind_{m}_standard").alias("batch_std")) for m in METRICS])),
    )
    rows = metric_rows(trimmed, [c for c in tags if c.split("_")[-1] in SIDES])
    sides, metrics = batch_metrics(rows, BATCH_KEYS, limits, behind_std)
    wide = batch_table(batch_summary(trimmed), sides, metrics, count_and_control(rows, BATCH_KEYS))
    return StationBatches(trimmed, checkpointed(wide))


def batch_table(summary: DataFrame, sides: DataFrame, metrics: DataFrame, counts: DataFrame) -> DataFrame:
    """One row per station batch: its summary, sample count, control rate and
    the metrics pivoted to ``{metric}_{stat}_{side}`` columns. All inputs hold
    one row per batch (and metric and side), so the pivots are small."""
    side_aggs = []
    for m in METRICS:
        for side in SIDES:
            cond = (F.col("metric") == m) & (F.col("side") == side)
            for stat in SIDE_STATS:
                side_aggs.append(F.max(F.when(cond, F.col(stat))).alias(f"{m}_{stat}_{side}"))
            for cnt in SIDE_COUNTS:
                side_aggs.append(F.max(F.when(cond, F.col(f"{cnt}_count"))).alias(f"{m}_{cnt}_count_{side}"))
    per_side = sides.groupBy(*BATCH_KEYS).agg(*side_aggs)
    m_aggs = []
    for m in METRICS:
        cond = F.col("metric") == m
        m_aggs += [
            F.max(F.when(cond, F.col("standard"))).alias(f"{m}_standard"),
            F.max(F.when(cond, F.col("cpk_avg"))).alias(f"{m}_cpk_avg"),
            F.max(F.when(cond, F.col("rate_avg"))).alias(f"{m}_rate_avg"),
        ]
    per_metric = metrics.groupBy(*BATCH_KEYS).agg(*m_aggs)
    return (
        summary.join(per_side, BATCH_KEYS, "left")
        .join(per_metric, BATCH_KEYS, "left")
        .join(counts, BATCH_KEYS, "left")
    )


def station_wide(sb: StationBatches, station: str) -> DataFrame:
    """One row per surviving batch of a station with the report's column names."""
    w = sb.wide.where(F.col("station") == station)
    keep = {"line_id", "batch_id"}
    return w.select(
        "line_id",
        "batch_id",
        *[F.col(c).alias(f"{station}_{c}") for c in w.columns if c not in keep and c not in ("station", "buckets")],
    )


def conform_report(df: DataFrame) -> DataFrame:
    """Project to the 94 stored columns, absent ones NULL, narrowed to the
    stored float and int types (NaN stored as NULL)."""
    cols = []
    for name, t in report_columns():
        c = F.col(name) if name in df.columns else F.lit(None)
        if t == "float":
            c = F.nanvl(c.cast("double"), F.lit(None).cast("double"))
        cols.append(c.cast(t).alias(name))
    return df.select(*cols)


def assemble_report(sb: StationBatches, limits: Limits = DEFAULT_LIMITS) -> DataFrame:
    """Each behind batch with its metrics and the latest front batch of the same
    spec that started at most ``asof_tolerance`` before the behind batch ended."""
    front = station_wide(sb, "front")
    behind = station_wide(sb, "behind")
    b_keys = behind.select(
        "line_id", "batch_id", "behind_end_datetime", F.col("behind_norm_name").alias("spec")
    ).withColumn("_bkey", F.concat_ws(":", F.col("line_id").cast("string"), F.col("batch_id").cast("string")))
    f_keys = front.select(
        "line_id",
        F.col("batch_id").alias("front_batch_id"),
        "front_start_datetime",
        F.col("front_norm_name").alias("spec"),
    )
    match = asof_align(
        b_keys,
        f_keys,
        ["line_id", "spec"],
        "behind_end_datetime",
        "front_start_datetime",
        ["front_batch_id"],
        "front_batch_id",
        limits.asof_tolerance_seconds,
        "_bkey",
    ).select("_bkey", "front_batch_id")
    b = behind.withColumn(
        "_bkey", F.concat_ws(":", F.col("line_id").cast("string"), F.col("batch_id").cast("string"))
    ).join(match, "_bkey", "left")
    fr = front.withColumnRenamed("batch_id", "front_batch_id").withColumnRenamed(
        "front_control_rate", "control_rate"
    )
    out = b.join(fr, ["line_id", "front_batch_id"], "left")
    return conform_report(out)


def quality_report(
    raw_frames: DataFrame,
    front_records: DataFrame,
    behind_records: DataFrame,
    options: GridOptions = DEFAULT_GRID,
    limits: Limits = DEFAULT_LIMITS,
) -> DataFrame:
    """The 94-column batch report of landed frames and control records."""
    return assemble_report(station_batches(raw_frames, front_records, behind_records, options, limits), limits)


def batch_quality_report(spark: SparkSession, base: str) -> DataFrame:
    """Report over the whole history of every line in the tables under ``base``."""
    return quality_report(
        tables.sensor_frames(spark, base),
        tables.control_records(spark, base, "front"),
        tables.control_records(spark, base, "behind"),
    )



def _capability(spark: SparkSession, base: str, station: str, with_records: bool = True) -> DataFrame:
    front = tables.control_records(spark, base, "front")
    behind = tables.control_records(spark, base, "behind")
    if not with_records:
        front, behind = front.limit(0), behind.limit(0)
    sb = station_batches(tables.sensor_frames(spark, base), front, behind)
    return station_wide(sb, station)


def front_batch_capability(spark: SparkSession, base: str) -> DataFrame:
    """Every surviving front batch with standards, means, Cp, Ca, Cpk, counts,
    paired and pooled rates and control rate for weight and width."""
    return _capability(spark, base, "front")


def behind_batch_capability(spark: SparkSession, base: str) -> DataFrame:
    """Every surviving behind batch with its width capability."""
    w = _capability(spark, base, "behind")
    return w.select(*[c for c in w.columns if "_zl_" not in c and c not in ("behind_count", "behind_control_rate")])


def front_width_cpk(spark: SparkSession, base: str) -> DataFrame:
    """Width Cpk of each side per surviving front batch, the standard taken
    from the batch's own side means (no control records)."""
    w = _capability(spark, base, "front", with_records=False)
    return w.select(
        "line_id",
        "batch_id",
        "front_start_datetime",
        "front_end_datetime",
        "front_norm_name",
        "front_zk_standard",
        "front_zk_cpk_op",
        "front_zk_cpk_mc",
        "front_zk_cpk_avg",
    )


def capability_trend(report: DataFrame) -> DataFrame:
    """Per line, behind spec and day of the behind batch start: the number of
    batches, the mean of the batches' width Cpk averages at both stations and
    the width pass rate pooled over all their single readings."""
    day = F.to_date("behind_start_datetime").alias("day")
    sums = []
    for st in ("front", "behind"):
        q = F.col(f"{st}_zk_qualified_count_op") + F.col(f"{st}_zk_qualified_count_mc")
        v = F.col(f"{st}_zk_valid_count_op") + F.col(f"{st}_zk_valid_count_mc")
        sums += [
            F.avg(f"{st}_zk_cpk_avg").alias(f"{st}_zk_cpk_mean"),
            F.sum(q).alias(f"_{st}_q"),
            F.sum(v).alias(f"_{st}_v"),
        ]
    g = report.groupBy("line_id", F.col("behind_norm_name").alias("spec"), day).agg(
        F.count(F.lit(1)).alias("batches"), *sums
    )
    return g.select(
        "line_id",
        "spec",
        "day",
        "batches",
        *[
            c
            for st in ("front", "behind")
            for c in (
                r4(F.col(f"{st}_zk_cpk_mean")).alias(f"{st}_zk_cpk_mean"),
                r6(F.try_divide(F.col(f"_{st}_q"), F.col(f"_{st}_v"))).alias(f"{st}_zk_pass_rate"),
            )
        ],
    )


def spec_capability_trend(spark: SparkSession, base: str) -> DataFrame:
    """Daily width capability of every line and spec over the whole history."""
    return capability_trend(batch_quality_report(spark, base))
