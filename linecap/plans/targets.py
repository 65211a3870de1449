"""Queries about front targets: readings outside their limits, batches without a
target and capability by control mode."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linecap.functions import from_seconds, r4, r6
from linecap.functions.limits import metric_limits
from linecap.operators.buckets import downsample, station_rows, trim_edges
from linecap.operators.grid import Grid, anchor_spans, build_grid
from linecap.operators.joins import asof_align
from linecap.operators.materialize import checkpointed
from linecap.operators.scans import SLICE, release
from linecap.operators.spc import classify, resolve_standards, side_metrics
from linecap.plans.report import BATCH_KEYS, metric_rows
from linecap.settings import BOOL_COLUMNS, DEFAULT_GRID, DEFAULT_LIMITS, METRICS, RUNNING_SPEED, RUNNING_TAGS, SIDES, TAG_COLUMNS, GridOptions, Limits
from linecap.sources import tables
from linecap.sources.control import dedup_control

FRONT_TAGS = [c for c in TAG_COLUMNS if c.startswith("front_") or c in (*BOOL_COLUMNS, RUNNING_SPEED["front"])]


def _front_grid(spark: SparkSession, base: str, options: GridOptions = DEFAULT_GRID, flags: Sequence[str] = ()) -> Grid:
    records = dedup_control(tables.control_records(spark, base, "front"))
    return build_grid(tables.sensor_frames(spark, base), records, options=options, tags=FRONT_TAGS, bucket_flags=flags)


def deviations(grid: Grid, limits: Limits = DEFAULT_LIMITS) -> DataFrame:
    """Stretches of consecutive running seconds in which a front reading is plausible
    but above, or below, its specification limits.

    Stretches are found within each slice; only those that touch a slice border are
    then joined over the line's history, so at most two per slice and direction.
    """
    readings = []
    for metric in METRICS:
        bounds = metric_limits(metric, F.col(f"front_{metric}_standard"), limits)
        for side in SIDES:
            x = F.col(f"front_{metric}_{side}")
            outside = F.when(x > bounds["usl"], "above").when(x < bounds["lsl"], "below")
            direction = F.when(x.between(bounds["valid_lo"], bounds["valid_hi"]), outside)
            readings.append(F.struct(F.lit(metric).alias("metric"), F.lit(side).alias("side"), direction.alias("direction"), x.alias("x")))
    running = grid.seconds.where(F.col("front_run").isNotNull())
    rows = running.select("line_id", SLICE, "sec", F.inline(F.array(*readings))).where(F.col("direction").isNotNull())
    channel = ["line_id", "metric", "side", "direction"]
    place = F.row_number().over(Window.partitionBy(*channel, SLICE).orderBy("sec"))
    extremes = [F.min("low").alias("low"), F.max("high").alias("high")]
    local = rows.withColumns({"run": F.col("sec") - place, "low": F.col("x"), "high": F.col("x")})
    spans = checkpointed(local.groupBy(*channel, SLICE, "run").agg(F.min("sec").alias("first"), F.max("sec").alias("last"), *extremes))

    size = F.lit(grid.slice_seconds)
    at_border = (F.col("first") == F.col(SLICE) * size) | (F.col("last") == (F.col(SLICE) + 1) * size - 1)
    in_time = Window.partitionBy(*channel).orderBy("first")
    begins = F.coalesce(F.lag("last").over(in_time) + 1 != F.col("first"), F.lit(True))
    border = spans.where(at_border).withColumn("begins", begins.cast("int")).withColumn("run", F.sum("begins").over(in_time))
    joined = border.groupBy(*channel, "run").agg(F.min("first").alias("first"), F.max("last").alias("last"), *extremes)
    columns = [*channel, "first", "last", "low", "high"]
    return spans.where(~at_border).select(*columns).union(joined.select(*columns)).select(
        *channel,
        from_seconds("first").alias("start_dt"),
        from_seconds("last").alias("end_dt"),
        (F.col("last") - F.col("first") + 1).alias("seconds"),
        F.when(F.col("direction") == "above", F.col("high")).otherwise(F.col("low")).alias("extreme"),
    )


def deviation_episodes(spark: SparkSession, base: str) -> DataFrame:
    """Every stretch in which front weight or width ran outside its specification
    limits, to trace scrap."""
    return deviations(_front_grid(spark, base))


def untargeted_batches(grid: Grid, records: DataFrame) -> DataFrame:
    """Front batches that no control record of their line and spec overlaps, with the
    standards of the latest earlier record of that spec on any line.

    Whether a record overlaps a batch follows from the latest end among the records
    that start by the batch's last second: one ordered scan, no pairs.
    """
    spans = anchor_spans(grid.anchors).where(F.col("front_spec").isNotNull())
    running = F.when(F.col("front_run").isNotNull(), F.col("_end") - F.col("ts"))
    batches = checkpointed(
        spans.groupBy("line_id", "front_batch", F.col("front_spec").alias("spec")).agg(
            from_seconds(F.min("ts")).alias("start_dt"),
            from_seconds(F.max("_end") - 1).alias("end_dt"),
            F.coalesce(F.sum(running), F.lit(0)).alias("running_seconds"),
        )
    )
    none = F.lit(None).cast("timestamp_ntz")
    targets = records.where("end_time >= start_time").select(
        F.col("line_no").cast("bigint").alias("line_id"), "spec", F.col("start_time").alias("at"), F.lit(0).alias("kind"),
        F.col("end_time").alias("until"), F.lit(None).cast(batches.schema["front_batch"].dataType).alias("front_batch"), none.alias("start_dt"),
    )
    asked = batches.select("line_id", "spec", F.col("end_dt").alias("at"), F.lit(1).alias("kind"), none.alias("until"), "front_batch", "start_dt")
    until = F.max("until").over(Window.partitionBy("line_id", "spec").orderBy("at", "kind").rowsBetween(Window.unboundedPreceding, 0))
    covered = targets.union(asked).withColumn("until", until).where("kind = 1 and until >= start_dt").select("line_id", "front_batch")
    missing = batches.join(covered, ["line_id", "front_batch"], "left_anti").withColumns(
        {"_key": F.concat_ws(":", "line_id", "front_batch"), "_before": F.col("start_dt") - F.expr("INTERVAL 1 SECOND")}
    )
    earlier = records.select("id", "spec", "start_time", *[F.col(c).cast("double").alias(p) for c, p in (("std1", "proposed_zl"), ("std2", "proposed_zk"))])
    ever = 1 << 40
    latest = asof_align(missing, earlier, ["spec"], "_before", "start_time", ["proposed_zl", "proposed_zk"], "id", ever, "_key")
    return missing.join(latest, "_key", "left").select(
        "line_id", "front_batch", "start_dt", "end_dt", F.col("spec").alias("norm_name"), "running_seconds", "proposed_zl", "proposed_zk"
    )


def missing_targets(spark: SparkSession, base: str) -> DataFrame:
    """Front batches produced without a control record for their spec, with the
    standards to propose for the missing record."""
    return untargeted_batches(build_grid(tables.sensor_frames(spark, base), tags=RUNNING_TAGS, bucket_flags=()), tables.control_records(spark, base, "front"))


def capability_by_mode(trimmed: DataFrame, limits: Limits = DEFAULT_LIMITS) -> DataFrame:
    """Front capability per line, spec and control mode from trimmed station buckets.

    The buckets are those of batches that end where the mode changes, each measured against
    limits of its own. Cpk and the distance from the target are averages over these
    batches and their sides; the pass rate pools their readings.
    """
    keys = [*BATCH_KEYS, "norm_name", "control"]
    rows = metric_rows(trimmed.where(F.col("station") == "front"))
    sides = side_metrics(classify(rows, resolve_standards(rows, keys, limits), keys), keys)
    of = lambda metric, value: F.when(F.col("metric") == metric, value)
    measures = []
    for m in METRICS:
        passed, valid = (F.sum(of(m, F.col(f"{c}_count"))) for c in ("qualified", "valid"))
        measures += [
            valid.alias(f"{m}_readings"),
            r6(F.try_divide(passed, valid)).alias(f"{m}_pass_rate"),
            r4(F.avg(of(m, F.col("cpk")))).alias(f"{m}_cpk_mean"),
            r4(F.avg(of(m, F.abs("ca")))).alias(f"{m}_offset_mean"),
        ]
    one_each = (F.col("metric") == METRICS[0]) & (F.col("side") == SIDES[0])
    mode = F.when(F.col("control"), "automatic").otherwise("manual").alias("control_mode")
    return sides.groupBy("line_id", "norm_name", mode).agg(F.count_if(one_each).alias("batches"), *measures)


def control_mode_capability(spark: SparkSession, base: str) -> DataFrame:
    """Front weight and width capability under automatic and manual control.

    The mode joins the batch key, so the changeover after a switch is trimmed like that
    after a change of product."""
    kept: list = []
    grid = _front_grid(spark, base, GridOptions(batch_by=("norm_name", "control")), ("control",))
    trimmed = checkpointed(trim_edges(station_rows(downsample(grid)), keep=kept))
    release(kept)
    return capability_by_mode(trimmed)
