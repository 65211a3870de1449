"""The last known reading of every tag, kept per line and day.

Tags report when they change, so forward fill at any moment may need a reading from long
before. The fill state keeps these readings: one row per line and calendar day,
from the line's first to its last, with the latest reading of each tag up to the end
of that day. A refresh that resumes at a day's start takes its first values from the row of
the day before and reads no older history.

A later reading always wins over an earlier one, and of those for one second the one
ingested last. States can thus be merged in any order: rows landed late correct
their day and the days after it, and landing the same rows twice changes nothing.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linecap.operators.materialize import Stages, checkpointed
from linecap.operators.sizing import join_small
from linecap.settings import BOOL_COLUMNS, SPEC_COLUMNS, frame_tags

KEY = ["line_id", "day"]


def is_reading(column: str) -> Column:
    """Whether a tag column holds a value; NaN is none, an empty text is one."""
    given = F.col(column).isNotNull()
    return given if column in SPEC_COLUMNS + BOOL_COLUMNS else given & ~F.isnan(column)


def day_states(frames: DataFrame) -> DataFrame:
    """Per line and day with rows, the last reading of each tag on that day.

    The times of the last readings are found first, so only the few rows at them are ordered."""
    tags = frame_tags(frames.columns)
    rows = frames.withColumn("day", F.to_date("dt"))
    times = checkpointed(rows.groupBy(*KEY).agg(*[F.max(F.when(is_reading(c), F.col("dt"))).alias(f"_at_{c}") for c in tags]))
    is_last = {c: is_reading(c) & (F.col("dt") == F.col(f"_at_{c}")) for c in tags}
    last = join_small(rows, times, KEY).where(reduce(or_, is_last.values()))
    readings = [F.max(F.when(is_last[c], F.struct("dt", "ingested_at", F.col(c).alias("value")))).alias(c) for c in tags]
    return times.select(*KEY).join(last.groupBy(*KEY).agg(*readings), KEY, "left")


def merged_states(*states: DataFrame) -> DataFrame:
    """One state of several, each day with the latest reading of all up to it."""
    every = states[0]
    for s in states[1:]:
        every = every.unionByName(s, allowMissingColumns=True)
    tags = frame_tags(every.columns)
    days = every.groupBy(*KEY).agg(*[F.max(c).alias(c) for c in tags])
    span = days.groupBy("line_id").agg(F.min("day").alias("first"), F.max("day").alias("last"))
    calendar = span.select("line_id", F.explode(F.sequence("first", "last")).alias("day"))
    so_far = Window.partitionBy("line_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return calendar.join(days, KEY, "left").select(*KEY, *[F.max(c).over(so_far).alias(c) for c in tags])


def fill_state(frames: DataFrame) -> DataFrame:
    """The fill state of landed frames."""
    return merged_states(day_states(frames))


def long_form(state: DataFrame) -> DataFrame:
    """One row per line, day and tag with a reading by then; its value is in the column of its kind."""

    def value(tag: str, kind: str, columns: tuple[str, ...]) -> Column:
        return (F.col(f"{tag}.value") if tag in columns else F.lit(None)).cast(kind)

    tags = frame_tags(state.columns)
    numbers = tuple(t for t in tags if t not in SPEC_COLUMNS + BOOL_COLUMNS)
    rows = [
        F.struct(
            F.lit(t).alias("column_name"),
            F.col(f"{t}.dt").alias("dt"),
            value(t, "string", SPEC_COLUMNS).alias("str_value"),
            value(t, "double", numbers).alias("num_value"),
            value(t, "boolean", BOOL_COLUMNS).alias("bool_value"),
        )
        for t in tags
    ]
    return state.select(*KEY, F.inline(F.array(*rows))).where(F.col("dt").isNotNull())


def store_state(state: DataFrame, path: str) -> DataFrame:
    """Write a state to a new table with a folder per day."""
    state.repartition("day").write.partitionBy("day").parquet(path)
    return read_state(state.sparkSession, path)


def read_state(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def land_in_state(spark: SparkSession, path: str, frames: DataFrame) -> DataFrame:
    """Bring newly landed frames into a stored state and return it.

    Only days from the earliest new reading on (or from where a line's state ends) are rewritten,
    and only they and the day before, whose readings they inherit, are read. A run
    that stops half-way is mended by running it again.
    """
    stages = Stages(spark)
    stored, new = read_state(spark, path), stages.write(day_states(frames))
    ends = stored.groupBy("line_id").agg(F.date_add(F.max("day"), 1).alias("next"))
    begins = new.groupBy("line_id").agg(F.min("day").alias("first"))
    first = begins.join(ends, "line_id", "left").agg(F.min(F.least("first", "next"))).first()[0]
    if first is not None:
        since = stored.where(F.col("day") >= F.date_sub(F.lit(first), 1))
        changed = stages.write(merged_states(since, new).where(F.col("day") >= F.lit(first)))
        changed.repartition("day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path)
        stages.drop(changed)
    stages.drop(new)
    return read_state(spark, path)


def seeds_at(state: DataFrame, starts: DataFrame) -> DataFrame:
    """For each line of ``starts`` (``line_id``, ``_from``, the start of a day), a frame row at
    that moment with what was known the day before, landed before anything else."""
    tags = frame_tags(state.columns)
    eve = starts.where(F.col("_from").isNotNull()).withColumn("day", F.date_sub(F.to_date("_from"), 1))
    landed = F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'").alias("ingested_at")
    return state.join(eve, KEY).select("line_id", F.col("_from").alias("dt"), *[F.col(f"{t}.value").alias(t) for t in tags], landed)
