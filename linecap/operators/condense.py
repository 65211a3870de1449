"""Landed rows condensed to what 10-second buckets show of them.

A bucket takes what each tag showed at its first second, so of the readings between two bucket
starts only the last of each tag counts. Rows are therefore merged by *cell*, the seconds
after one bucket start up to the next, map-side and before anything is shuffled or ordered.

Batches, record matches and flags need exact seconds, but only where something happens. Cells
in which a text or flag has several values, in which a control record is to be matched, or that reach over
the border of a slice are *busy*: their rows are kept as well, with these tags alone.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linecap.functions.columns import EPOCH
from linecap.operators.materialize import checkpointed
from linecap.operators.scans import SLICE, slice_of
from linecap.operators.sizing import join_small, shuffled_for
from linecap.settings import BOOL_COLUMNS, SPEC_COLUMNS

# More microseconds than lie between any two timestamps.
ALL_TIME = 1 << 59


def cell_seconds(bucket_seconds: int) -> int:
    """The longest cell that divides a bucket and whose readings can be ordered by one whole number."""
    return max(n for n in range(1, 11) if bucket_seconds % n == 0)


def _cell_of(size: int) -> Column:
    """The last second of a row's cell, within the line's range. Its first second is a cell of its own."""
    end = F.ceil(F.col("ts") / F.lit(float(size))).cast("bigint") * size
    return F.when(F.col("ts") <= F.col("first_ts"), F.col("first_ts")).otherwise(F.least(end, "last_ts"))


def _numbered_texts(frames: DataFrame, specs: Sequence[str]) -> DataFrame:
    """A number for each distinct text of some columns. Unlike texts, numbers are merged without sorting rows."""
    every = reduce(DataFrame.union, [frames.select(F.col(c).alias("text")).distinct() for c in specs])
    return checkpointed(every.where("text IS NOT NULL").distinct().withColumn("number", F.monotonically_increasing_id()))


def _looked_up(rows: DataFrame, texts: DataFrame | None, columns: Sequence[str], known: str, wanted: str) -> DataFrame:
    """Rows with texts replaced by their numbers or the other way round."""
    for c in columns:
        named = texts.select(F.col(known).alias(c), F.col(wanted).alias("_wanted"))
        rows = join_small(rows, named, [c], "left").withColumn(c, F.col("_wanted")).drop("_wanted")
    return rows


def condensed(
    frames: DataFrame,
    records: Sequence[DataFrame],
    bounds: DataFrame,
    tags: Sequence[str],
    exact: Sequence[str],
    slice_seconds: int,
    bucket_seconds: int,
) -> DataFrame:
    """One row per cell of ``frames`` (rows by ``line_id`` and ``ts``) at the cell's last second, and the rows of busy cells.

    Of the ``tags``, the texts and flags in ``exact`` keep the seconds of their changes; ``records`` hold
    further seconds at which they must be right. For a flag that comes on in a cell, ``_since_{flag}`` is the second at which it does.
    """
    size = cell_seconds(bucket_seconds)
    specs, flags = ([c for c in tags if c in kind] for kind in (SPEC_COLUMNS, [c for c in exact if c in BOOL_COLUMNS]))
    rows = join_small(frames.select("line_id", "ts", "ingested_at", *tags), bounds, ["line_id"]).withColumn("cell", _cell_of(size))
    landed = F.timestamp_diff("MICROSECOND", EPOCH(), F.col("ingested_at"))
    texts = _numbered_texts(frames, specs) if specs else None
    ordered = _looked_up(rows, texts, specs, "text", "number").withColumn("_order", (F.col("ts") - F.col("cell") + size) * F.lit(ALL_TIME) + landed)
    key = ["line_id", "cell"]
    exact = [*specs, *flags]
    values = ordered.groupBy(*key).agg(
        F.max("ingested_at").alias("ingested_at"),
        *[F.max_by(c, F.when(F.col(c).isNotNull(), F.col("_order"))).alias(c) for c in tags if c not in specs],
        *[F.min(c).alias(c) for c in specs],
        *[(F.min(c) != F.max(c)).alias(f"_several_{c}") for c in exact],
        *[F.min(F.when(F.col(c), F.col("ts"))).alias(f"_since_{c}") for c in flags],
    )
    with shuffled_for(frames.sparkSession, bounds.agg(F.sum("frames")).first()[0]):
        cells = checkpointed(_looked_up(values, texts, specs, "number", "text"))

    several = {c: F.coalesce(F.col(f"_several_{c}"), F.lit(False)) for c in exact}
    busy = cells.where(reduce(or_, several.values(), F.col("cell") % slice_seconds == 0)).select(*key)
    for r in records:
        busy = busy.unionByName(join_small(r.select("line_id", "ts"), bounds, ["line_id"]).select("line_id", _cell_of(size).alias("cell")))
    # One row per slice tells of each of its cells, by number, whether it is busy.
    number = F.ceil((F.col("cell") - F.col(SLICE) * slice_seconds) / F.lit(float(size))).cast("int")
    busy = busy.withColumn(SLICE, slice_of(F.col("cell"), slice_seconds)).groupBy("line_id", SLICE).agg(F.collect_set(number).alias("_set"))
    every = F.sequence(F.lit(0), F.lit(slice_seconds // size))
    busy = checkpointed(busy.select("line_id", SLICE, F.transform(every, lambda i: F.array_contains("_set", i)).alias("_busy")))
    kept = join_small(rows.withColumn(SLICE, slice_of(F.col("cell"), slice_seconds)), busy, ["line_id", SLICE])
    kept = checkpointed(kept.where(F.get("_busy", number)).select("line_id", "ts", "ingested_at", *exact))
    merged = cells.withColumns({c: F.when(~several[c], F.col(c)) for c in exact}).withColumnRenamed("cell", "ts")
    return merged.drop(*[f"_several_{c}" for c in exact]).unionByName(kept, allowMissingColumns=True)
