"""Control records: target values per production interval and station."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linecap.settings import DEFAULT_LIMITS


def scan_control(
    records: DataFrame,
    station: str,
    ranges: DataFrame,
    lookback_seconds: int = DEFAULT_LIMITS.control_lookback_seconds,
) -> DataFrame:
    """Records relevant to each line's range, renamed to the frame's vocabulary.

    ``ranges`` holds ``line_id``, ``start`` and ``end`` (one row per line). A
    record of the line is kept when ``start - lookback <= start_time < end``;
    zero standards and records ending before they start are kept. Standards
    widen from the stored float to double.
    """
    r = ranges.select(
        F.col("line_id").cast("bigint").alias("line_no"),
        F.timestamp_add("SECOND", F.lit(-lookback_seconds), F.col("start")).alias("_lo"),
        F.col("end").alias("_hi"),
    )
    kept = records.join(r, "line_no").where(
        (F.col("start_time") >= F.col("_lo")) & (F.col("start_time") < F.col("_hi"))
    )
    return kept.select(
        "id",
        F.col("line_no").cast("bigint").alias("line_id"),
        F.col("start_time").alias("dt"),
        F.col("end_time").alias("control_end_dt"),
        F.col("std1").cast("double").alias(f"{station}_zl_standard"),
        F.col("std2").cast("double").alias(f"{station}_zk_standard"),
        F.col("spec").alias(f"{station}_norm_name"),
    )


def dedup_control(records: DataFrame, spec_col: str = "spec") -> DataFrame:
    """One record per (line, start second, spec): the latest end, then the
    greatest id. Keeps joins on the record start from multiplying rows.

    An aggregate, so doubled records are merged map-side.
    """
    keys = ["line_no", "start_time", spec_col]
    rest = [c for c in records.columns if c not in keys]
    best = records.groupBy(*keys).agg(
        F.max_by(F.struct(*[F.col(c) for c in rest]), F.struct("end_time", "id")).alias("_r")
    )
    return best.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in rest]).select(*records.columns)


def scan_control_for_line(
    records: DataFrame,
    station: str,
    line_id: int,
    start,
    end,
    lookback_seconds: int = DEFAULT_LIMITS.control_lookback_seconds,
) -> DataFrame:
    """One line's records relevant to ``[start, end)``. The bounds are literals,
    so the line and time predicates reach the Parquet (or JDBC) scan."""
    from datetime import timedelta

    lo = start - timedelta(seconds=lookback_seconds)
    kept = records.where(
        (F.col("line_no") == F.lit(line_id))
        & (F.col("start_time") >= F.lit(lo).cast("timestamp_ntz"))
        & (F.col("start_time") < F.lit(end).cast("timestamp_ntz"))
    )
    ranges = kept.sparkSession.createDataFrame(
        [(line_id, start, end)], "line_id bigint, start timestamp_ntz, `end` timestamp_ntz"
    )
    return scan_control(kept, station, ranges, lookback_seconds)
