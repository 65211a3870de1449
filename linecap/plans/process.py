"""Queries for planners and process engineers: what changeovers cost, whether a process is
under control, how widths change between the stations, and what material plans use."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linecap.functions import from_seconds, to_seconds
from linecap.functions.limits import metric_limits
from linecap.operators.buckets import downsample
from linecap.operators.grid import Grid, anchor_spans, build_grid
from linecap.operators.materialize import checkpointed
from linecap.operators.scans import SLICE, release, segmented_positions, segmented_runs
from linecap.settings import CHANNELS, DEFAULT_LIMITS, METRICS, RUNNING_TAGS, SIDES, STATIONS, Limits
from linecap.sources import tables

#: Mean distance of two successive values of a normal variable, over its deviation.
RANGE_FACTOR = 1.128
#: Points in a row on one side of the centre that signal a shift, and the least difference that counts.
IN_A_ROW, LEAST = 8, 1e-6


def product(column: str) -> Column:
    """The product that a spec text names, whatever blanks and line breaks surround it."""
    text = F.regexp_replace(column, r"^\s+|\s+$", "")
    return F.when(text != "", text)


def _stretches(grid: Grid) -> DataFrame:
    """The spans in which nothing changes, with the product at each station."""
    spans = anchor_spans(grid.anchors)
    return spans.withColumns({f"{st}_product": product(f"{st}_norm_name") for st in STATIONS})


def product_changes(stretches: DataFrame, column: str) -> DataFrame:
    """Where a line goes from one product to another: ``before`` and ``after``, the last second of
    the one (``ended``) and the first of the other (``began``). Stretches without a product are passed over.

    Neighbours are compared within each slice, then the last of a slice with the first of the next one that has any.
    """
    rows = stretches.where(F.col(column).isNotNull()).select("line_id", SLICE, "ts", (F.col("_end") - 1).alias("last"), F.col(column).alias("product"))
    rows = checkpointed(rows)
    here, gone = F.struct("product", "ts"), F.struct("product", "last")
    within = rows.withColumn("_gone", F.lag(gone).over(Window.partitionBy("line_id", SLICE).orderBy("ts")))
    ends = rows.groupBy("line_id", SLICE).agg(F.min_by(here, "ts").alias("_here"), F.max_by(gone, "ts").alias("_last"))
    across = ends.withColumn("_gone", F.lag("_last").over(Window.partitionBy("line_id").orderBy(SLICE)))
    pairs = within.select("line_id", here.alias("_here"), "_gone").unionByName(across.select("line_id", "_here", "_gone"))
    return pairs.where(F.col("_here.product") != F.col("_gone.product")).select(
        "line_id",
        F.col("_gone.product").alias("before"),
        F.col("_here.product").alias("after"),
        F.col("_gone.last").alias("ended"),
        F.col("_here.ts").alias("began"),
    )


def changeover_matrix(spark: SparkSession, base: str) -> DataFrame:
    """Production time lost between each product and the next, to plan a better order."""
    grid = build_grid(tables.sensor_frames(spark, base), tags=RUNNING_TAGS, bucket_flags=())
    changes = product_changes(_stretches(grid).where(F.col("front_run").isNotNull()), "front_product")
    lost = F.col("began") - F.col("ended") - 1
    return changes.groupBy(F.col("before").alias("from_spec"), F.col("after").alias("to_spec")).agg(
        F.count("*").alias("changeovers"), F.sum(lost).alias("lost_seconds"), F.median(lost).alias("median_lost_seconds")
    )


def transport_lags(stretches: DataFrame) -> DataFrame:
    """Per line, the usual seconds from a change of product at the front to that behind."""
    front = product_changes(stretches, "front_product").select("line_id", "after", "began", F.lit(0).alias("kind"))
    behind = product_changes(stretches, "behind_product").select("line_id", "after", "began", F.lit(1).alias("kind"))
    so_far = Window.partitionBy("line_id", "after").orderBy("began", "kind").rowsBetween(Window.unboundedPreceding, 0)
    left = F.max(F.when(F.col("kind") == 0, F.col("began"))).over(so_far)
    lags = front.union(behind).withColumn("lag", F.col("began") - left).where("kind = 1 and lag is not null")
    return lags.groupBy("line_id").agg(F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY lag)").cast("bigint").alias("lag_seconds"))


def station_width_change(spark: SparkSession, base: str) -> DataFrame:
    """Width of the same material at both stations per line and product, found by the
    time it takes from one to the other."""
    widths = {st: [f"{st}_zk_{side}" for side in SIDES] for st in STATIONS}
    grid = build_grid(tables.sensor_frames(spark, base), tags=[*RUNNING_TAGS, *widths["front"], *widths["behind"]], bucket_flags=())
    stretches = _stretches(grid)
    lags = checkpointed(transport_lags(stretches))

    def seconds(station: str, moved: Column) -> DataFrame:
        op, mc = widths[station]
        width = ((F.col(op) + F.col(mc)) / 2).alias(f"{station}_width")
        rows = stretches.where(F.col(f"{station}_run").isNotNull() & F.col(f"{station}_product").isNotNull() & (F.col(op) + F.col(mc)).isNotNull())
        rows = rows.join(lags, "line_id").select("line_id", "lag_seconds", F.col(f"{station}_product").alias("norm_name"), width, F.explode(F.sequence("ts", F.col("_end") - 1)).alias("sec"))
        return rows.withColumn("sec", F.col("sec") + moved)

    key = ["line_id", "lag_seconds", "norm_name", "sec"]
    pairs = seconds("front", F.col("lag_seconds")).join(seconds("behind", F.lit(0)), key)
    return pairs.groupBy("line_id", "norm_name", "lag_seconds").agg(
        F.count("*").alias("pairs"), F.avg("front_width").alias("front_width"), F.avg("behind_width").alias("behind_width")
    )


def plan_use(stretches: DataFrame, records: DataFrame, limits: Limits = DEFAULT_LIMITS, slice_seconds: int = 3600) -> DataFrame:
    """Length made and weight above or below target of each production plan.

    A slice's records are brought to its stretches as one list. A stretch is cut where a record
    begins or ends, and each piece belongs to the latest record around it.
    """
    start, end = to_seconds("start_time"), to_seconds("end_time")
    span = stretches.agg(F.min(SLICE), F.max(SLICE)).first()
    slot = lambda c: F.least(F.greatest(F.floor(c / F.lit(float(slice_seconds))), F.lit(span[0])), F.lit(span[1])).cast("bigint")
    listed = records.where((start <= end) & (end >= span[0] * slice_seconds) & (start < (span[1] + 1) * slice_seconds)) if span[0] is not None else records.limit(0)
    record = F.struct(start.alias("start"), end.alias("end"), "id", "plan_no", F.col("std1").cast("double").alias("target"))
    lists = listed.select(F.col("line_no").cast("bigint").alias("line_id"), F.col("spec").alias("front_norm_name"), F.explode(F.sequence(slot(start), slot(end))).alias(SLICE), record.alias("r"))
    lists = lists.groupBy("line_id", "front_norm_name", SLICE).agg(F.collect_list("r").alias("records"))
    met = stretches.where(F.col("front_run").isNotNull()).join(lists, ["line_id", "front_norm_name", SLICE])
    cuts = F.flatten(F.transform("records", lambda r: F.array(r["start"], r["end"] + 1)))
    inside = F.filter(cuts, lambda c: (c > F.col("ts")) & (c < F.col("_end")))
    pieces = met.withColumn("_cuts", F.array_sort(F.array_distinct(F.concat(F.array("ts"), inside, F.array("_end")))))
    pieces = pieces.select("*", F.explode(F.sequence(F.lit(1), F.size("_cuts") - 1)).alias("_i"))
    pieces = pieces.withColumns({"_at": F.element_at("_cuts", F.col("_i")), "_to": F.element_at("_cuts", F.col("_i") + 1)})
    around = F.array_max(F.filter("records", lambda r: (r["start"] <= F.col("_at")) & (r["end"] >= F.col("_at"))))
    pieces = pieces.withColumn("r", around).where(F.col("r").isNotNull())
    target = F.col("r.target")
    bounds = metric_limits("zl", target, limits)
    metres = F.coalesce(F.col("line_velocity_real") / 60 * (F.col("_to") - F.col("_at")), F.lit(0.0))
    over = [F.coalesce(F.when(F.col(c).between(bounds["valid_lo"], bounds["valid_hi"]), F.col(c) - target), F.lit(0.0)) for c in ("front_zl_op", "front_zl_mc")]
    return pieces.groupBy("line_id", F.col("r.plan_no").alias("plan_no")).agg(
        F.sum(F.col("_to") - F.col("_at")).alias("running_seconds"),
        F.sum(metres).alias("metres"),
        F.coalesce(F.sum(2 * target * metres), F.lit(0.0)).alias("target_weight"),
        F.sum((over[0] + over[1]) * metres).alias("excess_weight"),
    )


def plan_material_use(spark: SparkSession, base: str) -> DataFrame:
    """Length and overweight of every production plan, to see what heavy profiles cost."""
    grid = build_grid(tables.sensor_frames(spark, base), tags=[*RUNNING_TAGS, "front_zl_op", "front_zl_mc"], bucket_flags=())
    records = tables.read_table(spark, base, "control_front")
    return plan_use(anchor_spans(grid.anchors), records, slice_seconds=grid.slice_seconds)


def chart_signals(grid: Grid, limits: Limits = DEFAULT_LIMITS) -> DataFrame:
    """Minutes in which a reading's mean left the control limits of its run, or stayed on one
    side of the run's centre for long.

    A run is made of the samples of one product at a station, one every ``bucket_seconds`` while it
    runs, without those right after and before a change.
    """
    samples = downsample(grid, limits).join(grid.bounds.select("line_id", "first_ts"), "line_id").where("bucket >= first_ts")
    value = lambda st, m, side: (F.col(c) if (c := f"{st}_{m}_{side}") in CHANNELS else F.lit(None).cast("double")).alias(f"{m}_{side}")
    stations = [
        F.struct(F.lit(st).alias("station"), F.col(f"{st}_run").isNotNull().alias("runs"), product(f"{st}_norm_name").alias("product"), *[value(st, m, side) for m in METRICS for side in SIDES])
        for st in STATIONS
    ]
    kept: list = []
    rows = samples.select("line_id", SLICE, "bucket", F.inline(F.array(*stations))).where(F.col("runs") & F.col("product").isNotNull())
    runs = segmented_runs(rows, ["line_id", "station"], ["bucket"], {"run": "product"}, keep=kept)
    placed = segmented_positions(runs, ["line_id", "station", "run"], ["bucket"], pos_col="_i", count_col="_n", keep=kept)
    placed = placed.where((F.col("_i") > limits.trim_buckets) & (F.col("_i") <= F.col("_n") - limits.trim_buckets))
    channels = [F.struct(F.lit(m).alias("metric"), F.lit(side).alias("side"), F.col(f"{m}_{side}").alias("x")) for m in METRICS for side in SIDES]
    readings = placed.select("line_id", "station", "run", (F.col("bucket") - F.pmod("bucket", F.lit(60))).alias("minute"), F.inline(F.array(*channels)))
    key = ["station", "line_id", "run", "metric", "side"]
    points = checkpointed(readings.where(F.col("x").isNotNull()).groupBy(*key, "minute").agg(F.avg("x").alias("value")))
    release(kept)
    whole, in_time = Window.partitionBy(*key), Window.partitionBy(*key).orderBy("minute")
    step = F.abs(F.col("value") - F.lag("value").over(in_time))
    points = points.withColumns({"centre": F.avg("value").over(whole), "_step": F.when(step < LEAST, 0.0).otherwise(step)})
    apart = F.col("value") - F.col("centre")
    points = points.withColumns({"sigma": F.avg("_step").over(whole) / RANGE_FACTOR, "_side": F.when(F.abs(apart) < LEAST, 0).otherwise(F.signum(apart)).cast("int")})
    turned = F.coalesce(F.col("_side") != F.lag("_side").over(in_time), F.lit(True)).cast("int")
    points = points.withColumn("_turned", turned).withColumn("_row", F.sum("_turned").over(in_time))
    place = F.row_number().over(Window.partitionBy(*key, "_row").orderBy("minute"))
    beyond = F.coalesce(F.abs(apart) - 3 * F.col("sigma") >= LEAST, F.lit(False))
    found = points.withColumns({"beyond": beyond, "shift": (F.col("_side") != 0) & (place >= IN_A_ROW)})
    return found.where("beyond or shift").select("station", "line_id", "metric", "side", from_seconds("minute").alias("minute"), "value", "centre", "sigma", "beyond", "shift")


def control_chart_signals(spark: SparkSession, base: str) -> DataFrame:
    """Where weight or width left statistical control, often still within its limits."""
    return chart_signals(build_grid(tables.sensor_frames(spark, base), bucket_flags=(), buckets_only=True))
