"""10-second downsampling, per-station batch rows and changeover trim."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linecap.functions import from_seconds
from linecap.operators.grid import Grid, anchor_spans, second_columns
from linecap.operators.scans import SLICE, segmented_positions
from linecap.operators.sizing import partitions_for
from linecap.settings import BOOL_COLUMNS, DEFAULT_LIMITS, METRICS, SIDES, STATIONS, Limits

def downsample(grid: Grid, limits: Limits = DEFAULT_LIMITS) -> DataFrame:
    """Left-closed, epoch-aligned buckets labelled by their start.

    Every value takes the bucket's first grid second (even if NULL); ``control``
    and ``status``, where the grid was built for them, are true if true in any second. Buckets come straight from the spans between
    anchors: a span gives one row for each bucket whose first second it covers, and a
    flag that is off there is on in the bucket if it comes on before the bucket ends. Slices are whole
    multiples of the bucket, so all this stays within a slice.
    """
    size = limits.bucket_seconds
    flags = [c for c in BOOL_COLUMNS if f"_next_{c}" in grid.anchors.columns]
    number = lambda c: F.floor(c / F.lit(float(size))).cast("bigint")
    spans = anchor_spans(grid.anchors).select(
        "*",
        # Slices begin at a bucket's start, but for a line's first, which may begin within one.
        number(F.when(F.col("ts") == F.col("_from"), F.col("ts")).otherwise(F.col("ts") + (size - 1))).alias("_low"),
        number(F.col("_end") - 1).alias("_high"),
    )
    each = spans.where("_low <= _high").select("*", F.explode(F.sequence("_low", "_high")).alias("_number"))
    each = each.withColumn("bucket", F.col("_number") * size)
    values = each.select(
        "line_id",
        SLICE,
        "bucket",
        from_seconds("bucket").alias("bucket_start"),
        *second_columns(grid.anchors, F.greatest("bucket", "ts")),
        *[F.coalesce(F.col(f"_next_{c}") < F.col("bucket") + size, F.lit(False)).alias(f"_soon_{c}") for c in flags],
    )
    values = values.withColumns({c: F.coalesce(F.col(c), F.lit(False)) | F.col(f"_soon_{c}") for c in flags})
    return values.drop("control_end_dt", *[c for c in BOOL_COLUMNS if c not in flags], *[f"_soon_{c}" for c in flags])


def station_rows(buckets: DataFrame) -> DataFrame:
    """Buckets in long form by station, keeping only buckets whose masked batch
    id is set. Channels that the frames lack are NULL. ``inline`` keeps the input partitioning."""

    def value(column: str, name: str) -> Column:
        return (F.col(column) if column in buckets.columns else F.lit(None).cast("double")).alias(name)

    stations = [
        F.struct(
            F.lit(st).alias("station"),
            F.col(f"{st}_run").alias("batch_id"),
            F.col(f"{st}_spec").alias("norm_name"),
            *[value(f"{st}_{m}_{side}", f"{m}_{side}") for m in METRICS for side in SIDES],
            *[value(f"{st}_{m}_standard", f"{m}_std") for m in METRICS],
        )
        for st in STATIONS
    ]
    long = buckets.select("line_id", SLICE, "bucket", "bucket_start", "control", F.inline(F.array(*stations)))
    return long.where(F.col("batch_id").isNotNull())


def station_partitions(grid: Grid, limits: Limits = DEFAULT_LIMITS) -> int:
    """Partitions for the grid's buckets in long form by station."""
    seconds = grid.bounds.agg(F.sum(F.col("last_ts") - F.col("first_ts") + 1)).first()[0] or 0
    return partitions_for(grid.bounds.sparkSession, len(STATIONS) * seconds // limits.bucket_seconds)


def trim_edges(
    rows: DataFrame, limits: Limits = DEFAULT_LIMITS, keep: list | None = None, partitions: int | None = None
) -> DataFrame:
    """Drop the first and last ``trim_buckets`` running buckets of every batch.

    Positions come from :func:`segmented_positions`, so even a batch that runs
    for weeks is never sorted in one task. Adds ``pos``: 0-based position among
    the surviving buckets, used to pair consecutive readings.
    """
    keys = ["line_id", "station", "batch_id"]
    pos = segmented_positions(rows, keys, ["bucket"], pos_col="_i", count_col="_n", keep=keep, partitions=partitions)
    t = limits.trim_buckets
    kept = pos.where((F.col("_i") > F.lit(t)) & (F.col("_i") <= F.col("_n") - F.lit(t)))
    return kept.withColumn("pos", F.col("_i") - F.lit(t + 1)).drop("_i", "_n")


def batch_summary(trimmed: DataFrame) -> DataFrame:
    """One row per surviving station batch: first and last bucket, spec, size."""
    return trimmed.groupBy("station", "line_id", "batch_id").agg(
        F.min("bucket_start").alias("start_datetime"),
        F.max("bucket_start").alias("end_datetime"),
        F.first("norm_name", ignorenulls=True).alias("norm_name"),
        F.count(F.lit(1)).alias("buckets"),
    )
