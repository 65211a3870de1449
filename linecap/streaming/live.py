"""The batches each station is making, kept current while readings arrive.

The stream keeps three tables in its folder: the deduplicated frames, the fill state (what each
tag showed by the end of a day), and stretches: for each line and day, its runs of equal
spec with their running seconds and width sums. A micro-batch works out anew the days that its rows
fall on, and later days only if what they inherit has changed. So rows that are hours or
weeks late correct batches already shown, and a batch of any length costs no more than its new days.

All of it is decided by comparing the tables, not by what an earlier run remembers. A micro-batch that is
replayed after a stop, wherever it stopped, ends in the same tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linecap.functions import from_seconds, normalize_spec, to_seconds
from linecap.operators.fill_state import KEY, fill_state, land_in_state, read_state
from linecap.operators.materialize import Stages
from linecap.operators.scans import segmented_runs
from linecap.settings import DEFAULT_LIMITS, RUNNING_SPEED, RUNNING_TAGS, SIDES, STATIONS, Limits
from linecap.session import run_folder
from linecap.streaming.landing import read_frames, read_landed_batch, start_sensor_landing

TAGS = (*RUNNING_TAGS, *[f"{st}_zk_{side}" for st in STATIONS for side in SIDES])
DAY_SECONDS = 86_400


def replace_days(rows: DataFrame, path: str) -> None:
    """Write the days that ``rows`` has in place of those stored; other days stay."""
    by_day = rows.repartition("day").write.partitionBy("day")
    by_day.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path)


def inherited(state: DataFrame) -> DataFrame:
    """Per line and day, the tag values known when it began (``eve``, NULL on a line's first day)."""
    known = F.struct(*[F.col(f"{t}.value").alias(t) for t in TAGS])
    return state.select(*KEY, F.lag(known).over(Window.partitionBy("line_id").orderBy("day")).alias("eve"))


def day_stretches(frames: DataFrame, days: DataFrame, limits: Limits = DEFAULT_LIMITS) -> DataFrame:
    """Each day's runs of equal spec per station, from the frames of ``days`` (``line_id``, ``day``, ``eve``).

    What follows a day's last frame is a stretch of its own (``tail``): it counts only once
    the line has a later day. A day without frames consists of it.
    """
    midnight = lambda later: (F.unix_date("day").cast("bigint") + later) * DAY_SECONDS
    begin = days.where("eve IS NOT NULL").select(*KEY, midnight(0).alias("ts"), F.lit(0).alias("own"), "eve.*")
    rows = frames.select(*KEY, to_seconds("dt").alias("ts"), F.lit(1).alias("own"), *TAGS).unionByName(begin)
    order = Window.partitionBy(*KEY).orderBy("ts", "own")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    filled = rows.select(*KEY, "ts", "own", F.lead("ts").over(order).alias("next"), *[F.last(t, ignorenulls=True).over(so_far).alias(t) for t in TAGS])
    filled = filled.where("next IS NULL OR next > ts").withColumns({f"{st}_spec": normalize_spec(f"{st}_norm_name") for st in STATIONS})

    def begins(station: str) -> Column:
        spec = F.struct(F.col(f"{station}_spec"))
        return F.when(F.lag(spec).over(order).eqNullSafe(spec), 0).otherwise(1)

    filled = filled.withColumns({f"{st}_begins": begins(st) for st in STATIONS})
    filled = filled.withColumns({f"{st}_run": F.sum(f"{st}_begins").over(so_far) for st in STATIONS})
    seen = F.coalesce("next", F.col("ts") + F.col("own"))
    spans = [
        F.struct(
            F.lit(st).alias("station"),
            F.col(f"{st}_run").alias("run"),
            F.col(f"{st}_spec").alias("norm_name"),
            F.coalesce(F.col("status") & (F.col(RUNNING_SPEED[st]) > limits.min_speed), F.lit(False)).alias("running"),
            *[F.col(f"{st}_zk_{side}").alias(side) for side in SIDES],
            F.lit(tail).alias("tail"),
            (seen if tail else F.col("ts")).alias("start"),
            (F.when(F.col("next").isNull(), midnight(1)) if tail else seen).alias("stop"),
        )
        for st in STATIONS
        for tail in (False, True)
    ]
    each = filled.select(*KEY, F.inline(F.array(*spans))).where("stop > start").withColumn("seconds", F.col("stop") - F.col("start"))
    widths = []
    for side in SIDES:
        counts = F.col("running") & F.col(side).isNotNull()
        widths += [F.sum(F.when(counts, F.col(side) * F.col("seconds"))).alias(f"sum_{side}"), F.sum(F.when(counts, F.col("seconds"))).alias(f"n_{side}")]
    return each.groupBy(*KEY, "station", "run", "tail").agg(
        F.min("start").alias("start"),
        F.max("stop").alias("stop"),
        F.first("norm_name").alias("norm_name"),
        F.coalesce(F.sum(F.when(F.col("running"), F.col("seconds"))), F.lit(0)).alias("running_seconds"),
        *widths,
    )


def update_stretches(spark: SparkSession, folder: str, batch_id: int) -> None:
    """Bring the fill state and the stretches up to date with a landed micro-batch."""
    stages = Stages(spark)
    landed = read_landed_batch(spark, folder, batch_id)
    if batch_id == 0:
        replace_days(fill_state(landed), f"{folder}/fill_state")
        state = read_state(spark, f"{folder}/fill_state")
    else:
        state = land_in_state(spark, f"{folder}/fill_state", landed)
    days = inherited(state).withColumn("known", F.coalesce(F.to_json("eve"), F.lit("")))
    touched = landed.select("line_id", F.to_date("dt").alias("day"), F.lit(True).alias("touched")).distinct()
    days = days.join(touched, KEY, "left")
    stored = spark.read.parquet(f"{folder}/stretches") if batch_id else None
    if stored is not None:
        before = stored.select(*KEY, F.col("known").alias("before")).distinct()
        days = days.join(before, KEY, "left").where(F.col("touched") | ~F.col("before").eqNullSafe(F.col("known")))
    days = stages.write(days.select(*KEY, "eve", "known"))
    first, last = days.agg(F.min("day"), F.max("day")).first()
    if first is not None:
        within = F.col("day").between(F.lit(first), F.lit(last))
        frames = read_frames(spark, folder, "day").where(within).join(days.select(*KEY), KEY, "left_semi")
        rows = day_stretches(frames, days).join(days.select(*KEY, "known"), KEY)
        if stored is not None:
            others = stored.where(within).join(days.select("day").distinct(), "day", "left_semi").join(days, KEY, "left_anti")
            rows = rows.unionByName(others)
        rows = stages.write(rows)
        replace_days(rows, f"{folder}/stretches")
    stages.drop(*stages.tables())


def live_batches(spark: SparkSession, folder: str) -> DataFrame:
    """The batches of every station as of the last micro-batch, the latest of each still open."""
    rows = spark.read.parquet(f"{folder}/stretches")
    ends = rows.groupBy("line_id").agg(F.max("day").alias("last_day"))
    rows = rows.join(ends, "line_id").where(~F.col("tail") | (F.col("day") < F.col("last_day"))).drop("last_day")
    numbered = segmented_runs(rows, ["line_id", "station"], ["start"], {"batch": "norm_name"}, slice_col="day")
    batches = numbered.groupBy("station", "line_id", "batch").agg(
        F.min("start").alias("start"),
        F.max("stop").alias("stop"),
        F.first("norm_name").alias("norm_name"),
        F.sum("running_seconds").alias("running_seconds"),
        *[(F.sum(f"sum_{side}") / F.sum(f"n_{side}")).alias(f"mean_{side}") for side in SIDES],
    )
    latest = F.max("batch").over(Window.partitionBy("station", "line_id"))
    return batches.select(
        "station",
        "line_id",
        from_seconds("start").alias("start_dt"),
        from_seconds(F.col("stop") - 1).alias("end_dt"),
        "norm_name",
        "running_seconds",
        *[f"mean_{side}" for side in SIDES],
        (F.col("batch") == latest).alias("is_open"),
    )


def live_batch_status(spark: SparkSession, base: str, folder: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Follow the landed sensor rows as a stream and return the batches of every station once
    all available rows are in. A run with the ``folder`` of an earlier one resumes it, in
    mid-batch as well; :func:`live_batches` shows the state of a running stream."""
    folder = folder or run_folder(spark, "live-batches")
    start_sensor_landing(
        spark, base, folder, max_files_per_trigger, file_glob="sensor_frames.parquet*", on_batch=lambda i: update_stretches(spark, folder, i)
    ).awaitTermination()
    return live_batches(spark, folder)
