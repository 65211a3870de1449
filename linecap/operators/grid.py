"""The per-second grid of each line: densify, forward fill, batches, standards.

The grid is built from *anchors*, rows that mark where something may change:

- kind -1: the start of a line's range,
- kind 0: the start of each later slice, with what the line's tags showed before it,
- kind 1: a landed sensor row,
- kind 2: a front control record at its start second,
- kind 3: a behind control record at its interval midpoint.

As every slice begins with what came before it, all scans run within a slice: the landed
rows are shuffled and sorted by ``(line_id, slice)`` once, and written once. Only
batch numbers and standards go on from slice to slice, by a table with a row for each. Anchors are
expanded to one row per second, each second taking the values of the last
anchor at or before it.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from linecap.functions import from_seconds, normalize_spec, to_seconds
from linecap.operators.condense import condensed
from linecap.operators.frames import clean_tag
from linecap.operators.materialize import checkpointed
from linecap.operators.scans import SLICE, slice_of
from linecap.operators.sizing import join_small, partitions_for
from linecap.settings import (
    BOOL_COLUMNS,
    DEFAULT_GRID,
    DEFAULT_LIMITS,
    RUNNING_SPEED,
    SPEC_COLUMNS,
    STATIONS,
    GridOptions,
    Limits,
    frame_tags,
)

START, HEAD, FRAME, FRONT_RECORD, BEHIND_RECORD = -1, 0, 1, 2, 3
ORDER = ("ts", "kind", "rec_id", "ingested_at")
REC_COLUMNS = (("rec_spec", "string"), ("rec_std1", "double"), ("rec_std2", "double"), ("rec_end", "bigint"))


def _null(t: str):
    return F.lit(None).cast(t)


def _tag_type(column: str) -> str:
    return "string" if column in SPEC_COLUMNS else "boolean" if column in BOOL_COLUMNS else "double"


def _anchor_select(df: DataFrame, kind: int | Column, values: dict) -> DataFrame:
    """Project rows into the common anchor layout. Tags are left out where they have no values."""
    cols = [
        F.col("line_id").cast("bigint").alias("line_id"),
        F.col("ts").cast("bigint").alias("ts"),
        (kind if isinstance(kind, Column) else F.lit(kind)).alias("kind"),
        values.get("rec_id", _null("string")).alias("rec_id"),
    ]
    cols += [values[c].alias(c) for c in frame_tags(values) if c in values]
    cols += [values.get(c, _null(t)).alias(c) for c, t in REC_COLUMNS]
    cols.append(values.get("ingested_at", _null("timestamp_ntz")).alias("ingested_at"))
    return df.select(*cols)


def line_bounds(raw_frames: DataFrame) -> DataFrame:
    """First and last frame second of each line and its number of frames (one row per line)."""
    return raw_frames.groupBy(F.col("line_id").cast("bigint").alias("line_id")).agg(
        to_seconds(F.min("dt")).alias("first_ts"), to_seconds(F.max("dt")).alias("last_ts"), F.count(F.lit(1)).alias("frames")
    )


def frame_anchors(raw_frames: DataFrame, tags: Sequence[str]) -> DataFrame:
    values = {c: clean_tag(c) for c in tags}
    values["ingested_at"] = F.col("ingested_at")
    return _anchor_select(raw_frames.withColumn("ts", to_seconds("dt")), FRAME, values)


def slice_states(frames: DataFrame, tags: Sequence[str]) -> DataFrame:
    """Per line and slice with frames, how many there are, the first and last second and each
    tag's last reading (of those for one second, the one ingested last).

    The seconds of the last readings are found first, so only the few rows at them are ordered.
    """
    key = ["line_id", SLICE]
    seconds = [F.max(F.when(F.col(c).isNotNull(), F.col("ts"))).alias(f"_at_{c}") for c in tags]
    found = checkpointed(
        frames.groupBy(*key).agg(
            F.count(F.lit(1)).alias("frames"), F.min("ts").alias("first_frame"), F.max("ts").alias("last_frame"), *seconds
        )
    )
    if not tags:
        return found
    is_last = {c: F.col("ts") == F.col(f"_at_{c}") for c in tags}
    rows = join_small(frames, found, key).where(reduce(or_, is_last.values()))
    latest = [F.max_by(c, F.when(is_last[c] & F.col(c).isNotNull(), F.col("ingested_at"))).alias(c) for c in tags]
    values = rows.groupBy(*key).agg(*latest)
    return checkpointed(found.select(*key, "frames", "first_frame", "last_frame").join(values, key, "left"))


def slice_heads(states: DataFrame, bounds: DataFrame, slice_seconds: int, tags: Sequence[str]) -> DataFrame:
    """An anchor at the start of every slice of a line's range (the first one
    at the range start) with the last reading of each tag before the slice."""
    first_slice, last_slice = slice_of(F.col("first_ts"), slice_seconds), slice_of(F.col("last_ts"), slice_seconds)
    slices = bounds.select(
        "line_id",
        "first_ts",
        F.explode(F.when(last_slice >= first_slice, F.sequence(first_slice, last_slice))).alias(SLICE),
    )
    in_time = Window.partitionBy("line_id").orderBy(SLICE)
    before = in_time.rowsBetween(Window.unboundedPreceding, -1)
    begin = F.when(F.col("first_ts").isNotNull(), F.greatest(F.col(SLICE) * F.lit(slice_seconds), F.col("first_ts")))
    heads = slices.join(states, ["line_id", SLICE], "full").select(
        "line_id",
        F.least(begin, "first_frame").alias("ts"),
        F.when(F.row_number().over(in_time) == 1, START).otherwise(HEAD).alias("kind"),
        *[F.last(c, ignorenulls=True).over(before).alias(c) for c in tags],
    )
    return _anchor_select(heads, F.col("kind"), {c: F.col(c) for c in tags})


def _in_bounds(records: DataFrame, bounds: DataFrame) -> DataFrame:
    return records.join(bounds, "line_id").where(F.col("ts").between(F.col("first_ts"), F.col("last_ts")))


def front_record_anchors(front_records: DataFrame, bounds: DataFrame) -> DataFrame:
    """Deduplicated front records at their start second, inside the line's grid."""
    r = front_records.select(
        F.col("line_no").cast("bigint").alias("line_id"),
        to_seconds("start_time").alias("ts"),
        "id",
        normalize_spec("spec").alias("spec_norm"),
        F.col("std1").cast("double").alias("std1"),
        F.col("std2").cast("double").alias("std2"),
        to_seconds("end_time").alias("end_ts"),
    )
    r = _in_bounds(r, bounds)
    return _anchor_select(
        r,
        FRONT_RECORD,
        {
            "rec_id": F.col("id"),
            "rec_spec": F.col("spec_norm"),
            "rec_std1": F.col("std1"),
            "rec_std2": F.col("std2"),
            "rec_end": F.col("end_ts"),
        },
    )


def midpoint_seconds(start_col: str = "start_time", end_col: str = "end_time"):
    """floor((start + end) / 2) on epoch seconds, also for reversed intervals."""
    return F.floor((to_seconds(start_col) + to_seconds(end_col)) / F.lit(2.0)).cast("bigint")


def behind_record_anchors(behind_records: DataFrame, bounds: DataFrame) -> DataFrame:
    """Behind records with a positive width standard at their midpoint second."""
    r = behind_records.where(F.col("std2") > 0).select(
        F.col("line_no").cast("bigint").alias("line_id"),
        midpoint_seconds().alias("ts"),
        "id",
        F.col("spec"),
        F.col("std1").cast("double").alias("std1"),
        F.col("std2").cast("double").alias("std2"),
    )
    r = _in_bounds(r, bounds)
    return _anchor_select(
        r,
        BEHIND_RECORD,
        {"rec_id": F.col("id"), "rec_spec": F.col("spec"), "rec_std1": F.col("std1"), "rec_std2": F.col("std2")},
    )


@dataclass
class Grid:
    """Lazily planned grid products of one set of landed frames."""

    anchors: DataFrame  # filled anchors with batches and record matches
    seconds: DataFrame | None  # one row per line and grid second; None if built for buckets alone
    bounds: DataFrame  # first and last second per line
    slice_seconds: int


def _batch_columns(station: str, batch_by: Sequence[str]) -> list[str]:
    """The tags whose values make a station's batch."""
    return [f"{station}_{c}" if f"{station}_{c}" in frame_tags([f"{station}_{c}"]) else c for c in batch_by]


def build_anchors(
    raw_frames: DataFrame,
    front_records: DataFrame | None = None,
    behind_records: DataFrame | None = None,
    options: GridOptions = DEFAULT_GRID,
    limits: Limits = DEFAULT_LIMITS,
    bounds: DataFrame | None = None,
    with_batches: bool = True,
    tags: Sequence[str] | None = None,
    bucket_flags: Sequence[str] = BOOL_COLUMNS,
    buckets_only: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Filled, batch-numbered anchors and the per-line bounds.

    ``bounds`` (``line_id``, ``first_ts``, ``last_ts`` in epoch seconds) sets
    each line's grid range; by default it runs from the first to the last frame.
    ``with_batches=False`` stops after the fill (batch and standard columns
    stay NULL), for consumers that only need the filled readings. Only the
    columns in ``tags`` (by default all that the frames have) and those that make a batch
    are read and filled; the others are NULL. ``bucket_flags`` are the flags that the grid's
    buckets, if it is downsampled, are to show. With ``buckets_only`` the anchors serve for buckets and record
    matches alone, and rows that neither needs are merged before they are ordered.
    """
    S = options.slice_seconds
    known = frame_tags(raw_frames.columns)
    keys = {st: _batch_columns(st, options.batch_by) for st in STATIONS} if with_batches else {}
    tags = [c for c in known if tags is None or c in tags or c in sum(keys.values(), [])]
    if S % limits.bucket_seconds:
        raise ValueError("slice_seconds must be a multiple of the bucket length")
    frames = frame_anchors(raw_frames, tags)
    # Merged rows show each change of one text or flag, but not whether two tags changed at the same second. Batches
    # made by several tags, or by measured values, need all rows.
    single = all(len(columns) == 1 and columns[0] in (*SPEC_COLUMNS, *BOOL_COLUMNS) for columns in keys.values())
    merge = buckets_only and bounds is None and single
    if merge:
        bounds = checkpointed(line_bounds(raw_frames))
    else:
        frames = frames.withColumn(SLICE, slice_of(F.col("ts"), S))
        states = slice_states(frames, tags)
    if bounds is None:
        bounds = states.groupBy("line_id").agg(F.min("first_frame").alias("first_ts"), F.max("last_frame").alias("last_ts"))
    parts = []
    if front_records is not None:
        parts.append(front_record_anchors(front_records, bounds))
    if behind_records is not None:
        parts.append(behind_record_anchors(behind_records, bounds).dropDuplicates(["line_id", "ts", "rec_id"]))
    if merge:
        exact = {*SPEC_COLUMNS, *bucket_flags, *sum(keys.values(), [])}
        rows = condensed(frames, parts, bounds, tags, [c for c in tags if c in exact], S, limits.bucket_seconds)
        frames = rows.withColumn("kind", F.lit(FRAME)).withColumn(SLICE, slice_of(F.col("ts"), S))
        states = slice_states(frames, tags)
    parts.append(slice_heads(states, bounds, S, tags))
    anchors = frames
    for p in parts:
        anchors = anchors.unionByName(p.withColumn(SLICE, slice_of(F.col("ts"), S)), allowMissingColumns=True)
    size = partitions_for(raw_frames.sparkSession, states.agg(F.sum("frames")).first()[0])
    anchors = anchors.repartition(size, "line_id", SLICE)

    # Everything from here to the written table runs in these partitions and in this order.
    order = Window.partitionBy("line_id", SLICE).orderBy(*ORDER)
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    filled = anchors.select(
        *[F.col(c) for c in anchors.columns if c not in tags],
        *[F.last(c, ignorenulls=True).over(so_far).alias(c) for c in tags],
        F.first("ts").over(so_far).alias("_from"),
        F.lead("ts", 1).over(order).alias("_next_ts"),
        F.last(F.when(F.col("kind") == FRAME, F.col("ts")), ignorenulls=True).over(so_far).alias("_last_frame"),
    )
    # An anchor followed by another at the same second covers no second. Of those, only records
    # are kept, for their match, and heads, as what follows them may begin a batch.
    filled = filled.where(
        (F.col("kind") >= FRONT_RECORD) | (F.col("kind") == HEAD) | F.col("_next_ts").isNull() | (F.col("_next_ts") != F.col("ts"))
    )
    flags = [c for c in bucket_flags if c in tags]
    within_bucket = Window.partitionBy("line_id", SLICE).orderBy("ts").rangeBetween(0, limits.bucket_seconds - 1)
    since = {c: F.coalesce(f"_since_{c}", "ts") if merge else F.col("ts") for c in flags}
    filled = filled.withColumns({f"_next_{c}": F.min(F.when(F.col(c), since[c])).over(within_bucket) for c in flags})
    filled = filled.withColumns({c: _null(_tag_type(c)) for c in known if c not in tags})
    following = {f"_next_{c}": F.lead(f"_next_{c}").over(order) for c in flags}
    filled = _slice_batches(filled, keys, order, following) if with_batches else filled.withColumns(following)
    if merge:
        begins = F.ceil(F.col("ts") / F.lit(float(limits.bucket_seconds))) * limits.bucket_seconds < F.col("_next_ts")
        is_first = F.col("ts") == F.col("_from")
        filled = filled.where(begins | is_first | (F.col("kind") >= FRONT_RECORD) | F.col("_next_ts").isNull())
    written = checkpointed(filled.drop("ingested_at", *[f"_since_{c}" for c in flags]))

    local = [f"{st}_batch" for st in STATIONS] + ["front_std"] if with_batches else []
    ends = written.where(F.col("_next_ts").isNull()).select("line_id", SLICE, *local)
    if with_batches:
        ends = _carried_batches(ends)
    ends = checkpointed(ends.join(bounds.select("line_id", "last_ts"), "line_id", "left"))
    out = join_small(written, ends.drop(*local), ["line_id", SLICE])
    out = out.withColumns({f"_next_{c}": _null("bigint") for c in bucket_flags if c not in flags})
    end = F.coalesce("_next_ts", F.least((F.col(SLICE) + F.lit(1)) * F.lit(S), F.col("last_ts") + F.lit(1)))
    out = out.withColumn("_end", end).drop("_next_ts")
    if with_batches:
        return _line_batches(out, limits), bounds
    out = out.withColumns({f"{st}_spec": normalize_spec(f"{st}_norm_name") for st in STATIONS})
    none = {c: _null("bigint") for c in ("front_batch", "behind_batch", "front_run", "behind_run")}
    none |= {"matched": _null("boolean"), "front_std": _null("struct<batch:bigint,zl:double,zk:double,end_ts:bigint>")}
    return out.withColumns(none), bounds


def _slice_batches(filled: DataFrame, keys: dict[str, list[str]], order: WindowSpec, also: dict[str, Column]) -> DataFrame:
    """Batches numbered from 0 within each slice, and matched records with the standards they set.
    A slice's first anchor shows what came before it, so no change is missed between slices.

    The columns ``also`` are worked out in the same pass as the changes."""
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    filled = filled.withColumns({f"{st}_spec": normalize_spec(f"{st}_norm_name") for st in STATIONS})
    key = {st: F.struct(*[f"{st}_spec" if c == f"{st}_norm_name" else c for c in columns]) for st, columns in keys.items()}
    before = {st: F.lag(key[st]).over(order) for st in STATIONS}
    begins = {f"_begins_{st}": before[st].isNotNull() & ~before[st].eqNullSafe(key[st]) for st in STATIONS}
    matches = {
        kind: (F.col("kind") == kind) & F.coalesce(F.col(f"{st}_spec") == F.col("rec_spec"), F.lit(False))
        for st, kind in (("front", FRONT_RECORD), ("behind", BEHIND_RECORD))
    }
    is_record = F.when(F.col("kind") == FRONT_RECORD, matches[FRONT_RECORD]).when(F.col("kind") == BEHIND_RECORD, matches[BEHIND_RECORD])
    runs = filled.withColumns({**also, **begins}).withColumn("matched", is_record)
    std = F.struct("ts", F.col("rec_std1").alias("zl"), F.col("rec_std2").alias("zk"), F.col("rec_end").alias("end_ts"))
    runs = runs.withColumns(
        {
            **{f"{st}_batch": F.sum(F.col(f"_begins_{st}").cast("int")).over(so_far) for st in STATIONS},
            "_began": F.last(F.when(F.col("_begins_front"), F.col("ts")), ignorenulls=True).over(so_far),
            "_std": F.last(F.when(matches[FRONT_RECORD], std), ignorenulls=True).over(so_far),
        }
    )
    # Standards belong to the batch in which their record was matched; those of an earlier batch have none.
    batch = F.when(F.col("_began").isNull() | (F.col("_std.ts") >= F.col("_began")), F.col("front_batch"))
    found = F.struct(batch.alias("batch"), F.col("_std.zl"), F.col("_std.zk"), F.col("_std.end_ts"))
    return runs.withColumn("front_std", F.when(F.col("_std").isNotNull(), found)).drop("_std", "_began", *begins)


def _numbered_std(offset: Column) -> Column:
    """The front standards with the number that their batch has on the line."""
    std = F.col("front_std")
    return F.when(std.isNotNull(), std.withField("batch", std["batch"] + offset))


def _carried_batches(ends: DataFrame) -> DataFrame:
    """From each slice's last anchor, the number of the batch that it begins with and the
    front standards it inherits."""
    before = Window.partitionBy("line_id").orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)
    first = {f"_{st}_first": F.coalesce(F.sum(f"{st}_batch").over(before), F.lit(0)) + F.lit(1) for st in STATIONS}
    numbered = ends.withColumns(first).withColumn("_std", _numbered_std(F.col("_front_first")))
    return numbered.withColumn("_std", F.last("_std", ignorenulls=True).over(before))


def _line_batches(anchors: DataFrame, limits: Limits) -> DataFrame:
    """Anchors with batches numbered from 1 per line, also where the station runs, and the
    standards carried over slices."""
    std = F.coalesce(_numbered_std(F.col("_front_first")), F.col("_std"))
    out = anchors.withColumn("front_std", std)
    out = out.withColumns({f"{st}_batch": F.col(f"{st}_batch") + F.col(f"_{st}_first") for st in STATIONS})
    runs = {st: F.col("status") & (F.col(speed) > F.lit(limits.min_speed)) for st, speed in RUNNING_SPEED.items()}
    out = out.withColumns({f"{st}_run": F.when(runs[st], F.col(f"{st}_batch")) for st in STATIONS})
    return out.drop("_std", *[f"_{st}_first" for st in STATIONS])


def anchor_spans(anchors: DataFrame) -> DataFrame:
    """The anchors that cover seconds, from ``ts`` to before ``_end``: the next anchor
    of the slice, the end of the slice or the line's last second, whichever comes first."""
    return anchors.where(F.col("_end") > F.col("ts"))


def second_columns(anchors: DataFrame, sec: Column) -> list[Column]:
    """What the grid holds at a second that an anchor covers: its tags, specs and batches,
    and the front standards unless they belong to another batch or have ended."""
    valid = (F.col("front_std.batch") == F.col("front_batch")) & (sec <= F.col("front_std.end_ts"))
    return [
        *[F.col(c) for c in frame_tags(anchors.columns)],
        *[F.col(f"{st}_{c}") for c in ("spec", "batch", "run") for st in STATIONS],
        F.when(valid, F.col("front_std.zl")).alias("front_zl_standard"),
        F.when(valid, F.col("front_std.zk")).alias("front_zk_standard"),
        F.when(valid, from_seconds(F.col("front_std.end_ts"))).alias("control_end_dt"),
    ]


def expand_seconds(anchors: DataFrame) -> DataFrame:
    """One row per line and grid second from the filled anchors."""
    spans = anchor_spans(anchors)
    each = spans.select("*", F.explode(F.sequence(F.col("ts"), F.col("_end") - F.lit(1))).alias("sec"))
    return each.select(
        "line_id",
        SLICE,
        "sec",
        from_seconds("sec").alias("dt"),
        *second_columns(anchors, F.col("sec")),
        (F.col("sec") == F.coalesce(F.col("_last_frame"), F.lit(-1))).alias("has_frame"),
    )


def build_grid(
    raw_frames: DataFrame,
    front_records: DataFrame | None = None,
    behind_records: DataFrame | None = None,
    options: GridOptions = DEFAULT_GRID,
    limits: Limits = DEFAULT_LIMITS,
    bounds: DataFrame | None = None,
    with_batches: bool = True,
    tags: Sequence[str] | None = None,
    bucket_flags: Sequence[str] = BOOL_COLUMNS,
    buckets_only: bool = False,
) -> Grid:
    """Plan the grid of landed ``sensor_frames`` rows, optionally with the
    (deduplicated) control records whose standards it carries."""
    anchors, bounds = build_anchors(
        raw_frames, front_records, behind_records, options, limits, bounds, with_batches, tags, bucket_flags, buckets_only
    )
    return Grid(anchors, None if buckets_only else expand_seconds(anchors), bounds, options.slice_seconds)


def behind_batch_standards(anchors: DataFrame) -> DataFrame:
    """Per behind batch, the standards of its earliest midpoint-matched
    record (ties: greatest id); a weight standard of 0 is none. Only matched records are read, so the window is
    over a small table."""
    m = anchors.where((F.col("kind") == BEHIND_RECORD) & F.col("matched"))
    w = Window.partitionBy("line_id", "behind_batch").orderBy(F.col("ts"), F.col("rec_id").desc())
    return (
        m.withColumn("_rn", F.row_number().over(w))
        .where("_rn = 1")
        .select("line_id", "behind_batch", F.when(F.col("rec_std1") > 0, F.col("rec_std1")).alias("behind_zl_standard"),
                F.col("rec_std2").alias("behind_zk_standard"))
    )
