"""Queries over control records: scans, dedup, limits and as-of alignment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linecap.functions.limits import percent_limits, tiered_limits
from linecap.operators.joins import asof_align
from linecap.settings import DEFAULT_LIMITS
from linecap.sources import tables
from linecap.sources.control import dedup_control, scan_control


def history_ranges(spark: SparkSession, base: str) -> DataFrame:
    """Each line's landed history as a range: first frame second to one past
    the last, the range a full rebuild reads."""
    f = tables.sensor_frames(spark, base)
    return f.groupBy("line_id").agg(
        F.min("dt").alias("start"), F.timestamp_add("SECOND", F.lit(1), F.max("dt")).alias("end")
    )


def control_front_scan(spark: SparkSession, base: str, ranges: DataFrame | None = None) -> DataFrame:
    """Front records each line's range needs (by default its whole history)."""
    r = ranges if ranges is not None else history_ranges(spark, base)
    return scan_control(tables.control_records(spark, base, "front"), "front", r)


def control_behind_scan(spark: SparkSession, base: str, ranges: DataFrame | None = None) -> DataFrame:
    """Behind records each line's range needs (by default its whole history)."""
    r = ranges if ranges is not None else history_ranges(spark, base)
    return scan_control(tables.control_records(spark, base, "behind"), "behind", r)


def control_record_dedup(spark: SparkSession, base: str) -> DataFrame:
    """Both stations' records reduced to one per line, start second and spec."""
    out = None
    for st in ("front", "behind"):
        d = dedup_control(tables.control_records(spark, base, st)).select(
            F.lit(st).alias("station"), "id", "line_no", "start_time", "end_time", "std1", "std2", "spec"
        )
        out = d if out is None else out.unionByName(d)
    return out


def limits_percent(spark: SparkSession, base: str) -> DataFrame:
    """Weight limits of each front record from its weight standard."""
    r = tables.control_records(spark, base, "front")
    t = F.col("std1").cast("double")
    lim = percent_limits(t, DEFAULT_LIMITS.weight_spec_pct, DEFAULT_LIMITS.weight_valid_pct)
    return r.select("id", t.alias("standard"), *[lim[c].alias(c) for c in ("lsl", "usl", "valid_lo", "valid_hi")])


def limits_tiered(spark: SparkSession, base: str) -> DataFrame:
    """Width limits of every record of both stations by the 400 mm tier rule."""
    out = None
    for st in ("front", "behind"):
        r = tables.control_records(spark, base, st)
        t = F.col("std2").cast("double")
        lim = tiered_limits(t)
        d = r.select(
            F.lit(st).alias("station"),
            "id",
            t.alias("standard"),
            *[lim[c].alias(c) for c in ("lsl", "usl", "valid_lo", "valid_hi")],
        )
        out = d if out is None else out.unionByName(d)
    return out


def batch_asof_align(
    spark: SparkSession, base: str, tolerance_seconds: int = DEFAULT_LIMITS.asof_tolerance_seconds
) -> DataFrame:
    """Each behind record with the latest front record of the same line and
    spec that started at most ``tolerance`` before the behind record ended."""
    behind = tables.control_records(spark, base, "behind").select(
        F.col("id").alias("behind_id"), "line_no", F.col("end_time").alias("behind_end"), "spec"
    )
    front = tables.control_records(spark, base, "front").select(
        F.col("id").alias("front_id"), "line_no", F.col("start_time").alias("front_start"), "spec"
    )
    m = asof_align(
        behind, front, ["line_no", "spec"], "behind_end", "front_start", ["front_id"], "front_id",
        tolerance_seconds, "behind_id",
    )
    return behind.select("behind_id", "line_no", "behind_end").join(m, "behind_id", "left").select(
        "behind_id", "line_no", "behind_end", "front_id", "front_start"
    )
