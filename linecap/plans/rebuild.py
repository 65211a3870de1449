"""Rebuilding stored batches whose readings changed after refreshes had passed them.

A refresh only ever looks at a line's last batch and what follows. Rows landed later than that
change the readings of older batches, which then disagree with the history. They
are worked out again here from the days around them, and nothing else is read or changed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linecap.functions import to_seconds
from linecap.operators.fill_state import fill_state, seeds_at
from linecap.operators.materialize import checkpointed
from linecap.plans.incremental import REPORT_KEY, STORED_COLUMNS, assign_keys, next_pk, to_stored, write_report
from linecap.plans.monitoring import late_changes
from linecap.plans.report import quality_report
from linecap.session import run_folder
from linecap.settings import DEFAULT_GRID, DEFAULT_LIMITS, GridOptions, Limits
from linecap.sources import tables


def _moved(column: str, seconds: int) -> Column:
    return F.timestamp_add("SECOND", F.lit(seconds), F.col(column))


def contexts(batches: DataFrame, limits: Limits = DEFAULT_LIMITS) -> DataFrame:
    """Whole days to read for some batches of the report: those that a lookback before their start
    and as long a time after their end touch. Days that meet or overlap become one
    context, so no reading is in two; ``context`` is its number, unique over all lines."""
    far = limits.reading_lookback_seconds
    spans = batches.select(
        "line_id",
        F.to_date(_moved("behind_start_datetime", -far)).alias("from"),
        F.to_date(_moved("behind_end_datetime", far)).alias("until"),
    )
    in_time = Window.partitionBy("line_id").orderBy("from", "until")
    reached = F.max("until").over(in_time.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.col("from") > F.date_add(reached, 1), F.lit(True)).cast("int")
    groups = spans.withColumn("_begins", begins).withColumn("_group", F.sum("_begins").over(in_time))
    joined = groups.groupBy("line_id", "_group").agg(F.min("from").alias("from"), F.max("until").alias("until"))
    return joined.select((F.col("line_id") * 1_000_000 + F.unix_date("from")).alias("context"), "line_id", "from", "until")


def recomputed(
    around: DataFrame,
    frames: DataFrame,
    front: DataFrame,
    behind: DataFrame,
    state: DataFrame | None = None,
    options: GridOptions = DEFAULT_GRID,
    limits: Limits = DEFAULT_LIMITS,
) -> DataFrame:
    """The report of each context of ``around`` for itself, as if it were a line of its own."""
    low, high = around.agg(F.min("from"), F.max("until")).first()
    if state is None:
        state = fill_state(frames.where(F.col("dt") < F.lit(high).cast("timestamp_ntz")))
    days = around.select("context", "line_id", F.explode(F.sequence("from", "until")).alias("day"))
    inside = frames.where(F.to_date("dt").between(F.lit(low), F.lit(high))).withColumn("day", F.to_date("dt"))
    rows = inside.join(days, ["line_id", "day"]).withColumn("line_id", F.col("context")).select(*frames.columns)
    starts = around.select("context", "line_id", F.col("from").cast("timestamp_ntz").alias("_from"))
    lines = state.join(starts.select("line_id", "context"), "line_id").withColumn("line_id", F.col("context"))
    seeds = checkpointed(seeds_at(lines.select(*state.columns), starts.select(F.col("context").alias("line_id"), "_from")))

    def records(given: DataFrame) -> DataFrame:
        near = around.select("context", F.col("line_id").alias("line_no"), F.date_sub("from", 1).alias("from"), "until")
        met = given.join(near, "line_no").where(F.to_date("start_time").between(F.col("from"), F.col("until")))
        return met.withColumn("line_no", F.col("context")).select(*given.columns)

    report = quality_report(rows.unionByName(seeds, allowMissingColumns=True), records(front), records(behind), options, limits)
    back = around.select("context", F.col("line_id").alias("_line"))
    return report.join(back, report["line_id"] == back["context"]).withColumn("line_id", F.col("_line")).select(*report.columns)


def _days(batches: DataFrame) -> DataFrame:
    day = lambda c: F.to_date(f"behind_{c}_datetime")
    spans = F.when(day("start") <= day("end"), F.sequence(day("start"), day("end")))
    return batches.withColumn("_day", F.explode(F.coalesce(spans, F.array(day("start")))))


def rebuild(stored: DataFrame, chosen: DataFrame, fresh: DataFrame) -> DataFrame:
    """The stored report with the ``chosen`` batches (line and behind start) replaced by those of ``fresh``.

    A fresh batch stands for the stored one that it overlaps longest, and counts only if that one is chosen.
    The first of several takes over key, id and note, further ones get new keys. A chosen batch that
    no fresh one stands for is gone: its readings no longer make a batch.
    """
    stored = to_stored(stored)
    named = stored.where(F.col("behind_start_datetime").isNotNull()).groupBy(*REPORT_KEY).agg(
        F.max_by(F.struct("pk", "id", "extra_info", "behind_end_datetime"), "pk").alias("_old")
    )
    named = named.select("line_id", F.col("behind_start_datetime").alias("_start"), "_old.*")
    old = _days(named.withColumn("behind_start_datetime", F.col("_start"))).select("line_id", "_day", "_start", F.col("behind_end_datetime").alias("_end"))
    new = _days(fresh.select(*REPORT_KEY, "behind_end_datetime"))
    common = F.least(to_seconds("behind_end_datetime"), to_seconds("_end")) - F.greatest(to_seconds("behind_start_datetime"), to_seconds("_start"))
    met = new.join(old, ["line_id", "_day"]).withColumn("_common", common).where("_common >= 0")
    stands_for = met.groupBy(*REPORT_KEY).agg(F.max_by("_start", F.struct("_common", F.col("_start"))).alias("_start"))
    picked = chosen.select("line_id", F.col("behind_start_datetime").alias("_start")).distinct()
    taken = checkpointed(fresh.join(stands_for, REPORT_KEY).join(picked, ["line_id", "_start"], "left_semi"))
    first = taken.groupBy("line_id", "_start").agg(F.min("behind_start_datetime").alias("behind_start_datetime"))
    heirs = taken.join(first, ["line_id", "_start", "behind_start_datetime"]).join(named.drop("behind_end_datetime"), ["line_id", "_start"])
    others = taken.join(first, ["line_id", "_start", "behind_start_datetime"], "left_anti")
    added = assign_keys(others, next_pk(stored), REPORT_KEY)
    gone = picked.select("line_id", F.col("_start").alias("behind_start_datetime"))
    return stored.join(gone, REPORT_KEY, "left_anti").select(*STORED_COLUMNS).unionByName(to_stored(heirs)).unionByName(to_stored(added))


def late_batch_rebuild(spark: SparkSession, base: str) -> DataFrame:
    """Correct the stored batches whose readings changed late in a copy of the
    report, and return it as written."""
    frames, stored = tables.sensor_frames(spark, base), tables.batch_reports(spark, base)
    late = checkpointed(late_changes(stored, frames).select(*REPORT_KEY, "pk"))
    late = late.join(stored.select("pk", "behind_end_datetime"), "pk")
    if late.isEmpty():
        merged = to_stored(stored)
    else:
        records = [tables.control_records(spark, base, st) for st in ("front", "behind")]
        merged = rebuild(stored, late, checkpointed(recomputed(checkpointed(contexts(late)), frames, *records)))
    return write_report(merged, f"{run_folder(spark, 'late-rebuild')}/report")
