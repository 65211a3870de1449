"""Queries that explain a report: standstill, silent sensors and late readings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linecap.functions import from_seconds, to_seconds
from linecap.operators.fill_state import is_reading
from linecap.operators.grid import build_grid, line_bounds
from linecap.operators.scans import SLICE, segmented_positions
from linecap.operators.sizing import partitions_for
from linecap.plans.incremental import REPORT_KEY
from linecap.settings import BOOL_COLUMNS, DEFAULT_LIMITS, RUNNING_TAGS, SPEC_COLUMNS, STATIONS, TAG_COLUMNS, Limits
from linecap.sources import tables

DAY = 86_400
HOUR = 3_600


def station_times(seconds: DataFrame, limits: Limits = DEFAULT_LIMITS) -> DataFrame:
    """Per line and day, the grid seconds that each station ran, stood still or was
    in changeover. A bucket is judged by its first second; the first and last
    ``trim_buckets`` running buckets of a batch are its changeover."""
    bucket = F.col("sec") - F.pmod(F.col("sec"), F.lit(limits.bucket_seconds))
    buckets = seconds.groupBy("line_id", SLICE, bucket.alias("bucket")).agg(
        F.min_by(F.struct(*[f"{st}_run" for st in STATIONS]), "sec").alias("_first"), F.count("*").alias("seconds")
    )
    per_station = [F.struct(F.lit(st).alias("station"), F.col(f"_first.{st}_run").alias("batch_id")) for st in STATIONS]
    rows = buckets.select("line_id", SLICE, "bucket", "seconds", F.inline(F.array(*per_station)))
    placed = segmented_positions(rows, ["line_id", "station", "batch_id"], ["bucket"], pos_col="_i", count_col="_n")
    edge = (F.col("_i") <= limits.trim_buckets) | (F.col("_i") > F.col("_n") - limits.trim_buckets)
    kind = F.when(F.col("batch_id").isNull(), "stopped").when(edge, "changeover").otherwise("running")
    counts = [
        F.coalesce(F.sum(F.when((F.col("station") == st) & (F.col("_kind") == k), F.col("seconds"))), F.lit(0)).alias(
            f"{st}_{k}_seconds"
        )
        for st in STATIONS
        for k in ("running", "stopped", "changeover")
    ]
    return placed.withColumn("_kind", kind).groupBy("line_id", F.to_date(from_seconds("bucket")).alias("day")).agg(*counts)


def line_downtime_summary(spark: SparkSession, base: str) -> DataFrame:
    """Running, stopped and changeover seconds per line, day and station, to explain
    gaps in the report."""
    return station_times(build_grid(tables.sensor_frames(spark, base), tags=RUNNING_TAGS, bucket_flags=()).seconds)


def sensor_health(frames: DataFrame) -> DataFrame:
    """Per line, day and tag: seconds with a reading and with NaN alone, the longest
    silence in seconds, the number of different readings and the mean delay until
    a reading was ingested.

    The rows of a line's day are brought together once; copies, silences and different
    readings are all found there, and only a row per day and tag leaves.
    """
    key = ["line_id", "day", "column_name"]
    size = partitions_for(frames.sparkSession, frames.count())
    frames = frames.withColumn("ts", to_seconds("dt"))
    dealt = frames.withColumn("day", F.floor(F.col("ts") / F.lit(float(DAY))).cast("bigint")).repartition(size, "line_id", "day")
    numbers = [c for c in TAG_COLUMNS if c not in SPEC_COLUMNS + BOOL_COLUMNS]
    seconds = dealt.groupBy("line_id", "day", "ts", "dt").agg(
        *[F.min(F.when(is_reading(c), F.col("ingested_at"))).alias(c) for c in TAG_COLUMNS],
        *[F.bool_or(F.isnan(c)).alias(f"nan_{c}") for c in numbers],
    )
    told = {c: F.when(F.col(c).isNotNull(), F.col("ts")) for c in TAG_COLUMNS}
    before = Window.partitionBy("line_id", "day").orderBy("ts").rowsBetween(Window.unboundedPreceding, -1)
    seconds = seconds.withColumns({f"gap_{c}": told[c] - F.max(told[c]).over(before) - 1 for c in TAG_COLUMNS})

    def measures(c: str) -> Column:
        nan = F.count_if(F.col(f"nan_{c}") & F.col(c).isNull()) if c in numbers else F.lit(0).cast("bigint")
        return F.struct(
            F.lit(c).alias("column_name"),
            F.count(c).alias("reported_seconds"),
            nan.alias("nan_seconds"),
            F.max(f"gap_{c}").alias("gap"),
            F.min(told[c]).alias("first"),
            F.max(told[c]).alias("last"),
            F.avg(F.timestamp_diff("MICROSECOND", F.col("dt"), F.col(c)) / 1e6).alias("mean_delay"),
        ).alias(c)

    measured = seconds.groupBy("line_id", "day").agg(*map(measures, TAG_COLUMNS)).select("line_id", "day", F.inline(F.array(*TAG_COLUMNS)))
    value = lambda c: F.when(is_reading(c), F.struct(
        (F.col(c) if c in SPEC_COLUMNS else F.lit(None).cast("string")).alias("text"),
        (F.lit(None).cast("double") if c in SPEC_COLUMNS else F.col(c).cast("double")).alias("number"),
    ))
    values = F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), value(c).alias("value")) for c in TAG_COLUMNS]))
    distinct = dealt.select("line_id", "day", values).where(F.col("value").isNotNull()).distinct().groupBy(*key).agg(F.count("*").alias("distinct_values"))
    days = line_bounds(frames).select("*", F.explode(F.sequence(F.floor(F.col("first_ts") / F.lit(float(DAY))), F.floor(F.col("last_ts") / F.lit(float(DAY))))).alias("day"))
    every = days.select("*", F.explode(F.array(*map(F.lit, TAG_COLUMNS))).alias("column_name"))
    low, high = F.greatest("first_ts", F.col("day") * DAY), F.least("last_ts", F.col("day") * DAY + DAY - 1)
    silence = F.when(F.col("first").isNull(), high - low + 1).otherwise(F.greatest("gap", F.col("first") - low, high - F.col("last")))
    return every.join(measured, key, "left").join(distinct, key, "left").select(
        "line_id",
        F.to_date(from_seconds(F.col("day") * DAY)).alias("day"),
        "column_name",
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("reported_seconds", "nan_seconds")],
        silence.alias("longest_silence"),
        F.coalesce("distinct_values", F.lit(0)).alias("distinct_values"),
        "mean_delay",
    )


def sensor_health_daily(spark: SparkSession, base: str) -> DataFrame:
    """Completeness, promptness and variety of each sensor per day, to find silent,
    frozen or late ones."""
    return sensor_health(tables.sensor_frames(spark, base))


def late_changes(reports: DataFrame, frames: DataFrame) -> DataFrame:
    """Stored batches with seconds whose readings changed after the line's next batch
    was begun, from when on refreshes leave the batch as it is.

    Batches and readings meet by line and hour, so a batch is compared with the
    readings of its own hours alone.
    """
    stored = reports.where(F.col("behind_start_datetime").isNotNull()).groupBy(*REPORT_KEY).agg(
        F.max_by(F.struct("pk", "behind_end_datetime", "front_start_datetime", "front_end_datetime"), "pk").alias("_r")
    )
    following = Window.partitionBy("line_id").orderBy("behind_start_datetime")
    batches = stored.select(*REPORT_KEY, "_r.*", F.lead("behind_start_datetime").over(following).alias("cutoff"))
    hour = lambda c: F.floor(to_seconds(c) / F.lit(float(HOUR)))
    spans = [(f"{st}_start_datetime", f"{st}_end_datetime") for st in STATIONS]
    hours = [F.when(F.col(a) <= F.col(b), F.sequence(hour(a), hour(b))) for a, b in spans]
    none = F.array().cast("array<bigint>")
    batches = batches.where(F.col("cutoff").isNotNull()).withColumn("hour", F.explode(F.array_union(*[F.coalesce(h, none) for h in hours])))
    inside = F.lit(False)
    for a, b in spans:
        inside = inside | F.coalesce(F.col("dt").between(F.col(a), F.col(b)), F.lit(False))
    rows = frames.withColumn("hour", hour("dt")).join(batches, ["line_id", "hour"]).where(inside)
    in_time = F.col("ingested_at") <= F.col("cutoff")
    latest = lambda c, also: F.max_by(c, F.when(is_reading(c) & also, F.col("ingested_at")))
    seconds = rows.groupBy(*REPORT_KEY, "pk", "cutoff", "dt").agg(
        F.max("ingested_at").alias("complete_at"),
        F.struct(*[latest(c, F.lit(True)).alias(c) for c in TAG_COLUMNS]).alias("_now"),
        F.struct(*[latest(c, in_time).alias(c) for c in TAG_COLUMNS]).alias("_then"),
    )
    return seconds.where(~F.col("_now").eqNullSafe(F.col("_then"))).groupBy(*REPORT_KEY, "pk", "cutoff").agg(
        F.count("*").alias("changed_seconds"), F.max("complete_at").alias("complete_at")
    )


def late_data_impact(spark: SparkSession, base: str) -> DataFrame:
    """Stored batches to rebuild, as their readings changed after the last refresh
    that could update them."""
    return late_changes(tables.batch_reports(spark, base), tables.sensor_frames(spark, base))
