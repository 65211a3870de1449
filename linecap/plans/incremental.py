"""Keeping the stored report current: resume, recompute from a lookback, merge.

The stored report has one row per behind batch, keyed in storage by ``pk``
(increasing in write order) and a row uuid. A refresh resumes from each line's
last stored batch, recomputes batches from a lookback before it, and merges
them with the rules of :func:`decide_actions`. Running it again on unchanged
input changes nothing.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linecap.operators.fill_state import fill_state, seeds_at
from linecap.operators.materialize import checkpointed
from linecap.operators.sizing import join_small
from linecap.operators.versions import VersionedTable
from linecap.plans.report import quality_report
from linecap.session import run_folder
from linecap.settings import (
    DEFAULT_GRID,
    DEFAULT_LIMITS,
    GridOptions,
    Limits,
    report_columns,
)
from linecap.sources import tables

REPORT_KEY = ["line_id", "behind_start_datetime"]
STORED_COLUMNS = ["pk", "id", *[c for c, _ in report_columns()], "extra_info"]


def resume_points(reports: DataFrame, lines: DataFrame) -> DataFrame:
    """Per line, the stored row with the greatest behind start (rows without a
    start ignored; ties: greatest pk)."""
    r = reports.where(F.col("behind_start_datetime").isNotNull())
    last = r.groupBy("line_id").agg(
        F.max_by(
            F.struct("behind_start_datetime", "behind_end_datetime", "behind_norm_name"),
            F.struct("behind_start_datetime", "pk"),
        ).alias("_last")
    )
    return lines.select(F.col("line_id").cast("bigint").alias("line_id")).join(last, "line_id", "left").select(
        "line_id",
        F.col("_last").isNotNull().alias("has_stored"),
        F.col("_last.behind_start_datetime").alias("resume_start"),
        F.col("_last.behind_end_datetime").alias("resume_end"),
        F.col("_last.behind_norm_name").alias("resume_norm_name"),
    )


def resume_point(spark: SparkSession, base: str) -> DataFrame:
    return resume_points(tables.batch_reports(spark, base), tables.lines(spark, base))


def lookback_slices(
    points: DataFrame,
    tag_map: DataFrame,
    lines: DataFrame,
    start: datetime,
    end: datetime,
    as_of: datetime,
    lookback_seconds: int = DEFAULT_LIMITS.reading_lookback_seconds,
) -> DataFrame:
    """Per tagged line, the readings a refresh must read: from ``lookback``
    before the last stored batch start (or ``start``) to ``min(end, as_of)``."""
    tagged = (
        tag_map.where(F.col("column_name").isNotNull())
        .join(lines.select("line_id", "line_name"), "line_name")
        .select(F.col("line_id").cast("bigint").alias("line_id"))
        .distinct()
    )
    s = F.lit(start).cast("timestamp_ntz")
    return tagged.join(points, "line_id", "left").select(
        "line_id",
        F.coalesce(F.col("has_stored"), F.lit(False)).alias("has_stored"),
        F.coalesce(F.timestamp_add("SECOND", F.lit(-lookback_seconds), F.col("resume_start")), s).alias(
            "slice_start"
        ),
        F.least(F.lit(end).cast("timestamp_ntz"), F.lit(as_of).cast("timestamp_ntz")).alias("slice_end"),
    )


def _history_span(spark: SparkSession, base: str) -> tuple[datetime, datetime, datetime]:
    r = tables.sensor_frames(spark, base).agg(F.min("dt"), F.max("dt"), F.max("ingested_at")).first()
    return r[0], r[1], r[2]


def resume_slices(
    spark: SparkSession,
    base: str,
    start: datetime | None = None,
    end: datetime | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Lookback slices of every tagged line; the range defaults to the landed
    history (first to last frame, as of the last landing)."""
    if start is None or end is None or as_of is None:
        s0, e0, a0 = _history_span(spark, base)
        start, end, as_of = start or s0, end or e0, as_of or a0
    return lookback_slices(
        resume_point(spark, base), tables.tag_map(spark, base), tables.lines(spark, base), start, end, as_of
    )


def lookback_slice(spark: SparkSession, base: str) -> DataFrame:
    return resume_slices(spark, base)


def decide_actions(candidates: DataFrame, points: DataFrame) -> DataFrame:
    """Merge decision per candidate batch against its line's last stored batch
    ``(ps, pe)``. Candidates ``(id, line_id, start, end)`` in (start, end, id)
    order: ``start < ps`` is discarded; the first remaining one updates the
    stored row if ``start = ps and end > pe``, is skipped if ``start = ps`` and
    ``end <= pe`` or ``ps < start < pe`` (a cut-off copy), else inserted; every
    later candidate is inserted. Without a stored batch all are inserted.

    The first remaining candidate is found with an aggregate, not a window over
    the whole line.
    """
    p = points.select("line_id", F.col("resume_start").alias("_ps"), F.col("resume_end").alias("_pe"))
    c = join_small(candidates, p, ["line_id"], "left")
    discard = F.col("_ps").isNotNull() & (F.col("start") < F.col("_ps"))
    c = c.withColumn("_discard", discard)
    first = (
        c.where(~F.col("_discard") & F.col("_ps").isNotNull())
        .groupBy("line_id")
        .agg(F.min(F.struct("start", "end", "id")).alias("_first"))
    )
    c = c.join(first, "line_id", "left")
    is_first = F.col("_first.id").eqNullSafe(F.col("id")) & F.col("_first.start").eqNullSafe(F.col("start"))
    first_action = (
        F.when((F.col("start") == F.col("_ps")) & (F.col("end") > F.col("_pe")), "update")
        .when(F.col("start") == F.col("_ps"), "skip")
        .when((F.col("start") > F.col("_ps")) & (F.col("start") < F.col("_pe")), "skip")
        .otherwise("insert")
    )
    action = (
        F.when(F.col("_ps").isNull(), "insert")
        .when(F.col("_discard"), "discard")
        .when(is_first, first_action)
        .otherwise("insert")
    )
    return c.select(*candidates.columns, action.alias("action"))


def merge_records(stored: DataFrame, lines: DataFrame, records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Behind control records taken as candidate batches: the merge decision of
    each, and the stored report with the decisions applied (not yet written)."""
    cands = records.select(
        "id",
        F.col("line_no").alias("line_id"),
        F.col("start_time").alias("start"),
        F.col("end_time").alias("end"),
        "spec",
        "std2",
    )
    acts = checkpointed(decide_actions(cands, resume_points(stored, lines)))
    batches = acts.select(
        "line_id",
        F.col("start").alias("behind_start_datetime"),
        F.col("end").alias("behind_end_datetime"),
        F.col("spec").alias("behind_norm_name"),
        F.col("std2").cast("float").alias("behind_zk_standard"),
        "action",
    )
    return acts, apply_actions(stored, to_stored(batches, "action").drop("pk", "id", "extra_info"))


def boundary_merge(spark: SparkSession, base: str) -> DataFrame:
    """Merge behind control records into a copy of the stored report as if they were
    new batches, and return the decision on each."""
    stored = tables.batch_reports(spark, base)
    acts, merged = merge_records(stored, tables.lines(spark, base), tables.control_records(spark, base, "behind"))
    write_report(merged, f"{run_folder(spark, 'boundary-merge')}/report")
    return acts.select(
        "id",
        F.col("line_id").alias("line_no"),
        F.col("start").alias("start_time"),
        F.col("end").alias("end_time"),
        "action",
    )


def assign_keys(rows: DataFrame, first_pk: int, order_cols: list[str]) -> DataFrame:
    """Storage keys for new rows: ``pk`` increasing in ``order_cols`` order from
    ``first_pk``, and a fresh uuid.

    A distributed index: rows are range-partitioned and written once, each
    partition counts its rows, and a small table of running counts gives every
    partition its offset, so no task ever sees all rows.
    """
    staged = checkpointed(
        rows.repartitionByRange(*order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id())
    )
    counts = staged.groupBy("_part").agg(F.count(F.lit(1)).alias("_cnt"), F.min("_row").alias("_min"))
    w = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", "_min", F.coalesce(F.sum("_cnt").over(w), F.lit(0)).alias("_off"))
    j = join_small(staged, offsets, ["_part"])
    pk = F.lit(first_pk) + F.col("_off") + (F.col("_row") - F.col("_min"))
    return j.withColumn("pk", pk.cast("bigint")).withColumn("id", F.expr("uuid()")).drop(
        "_part", "_row", "_min", "_off"
    )


def next_pk(stored: DataFrame) -> int:
    """The first free storage key of a report."""
    m = stored.agg(F.max("pk")).first()[0]
    return int(m or 0) + 1


def to_stored(rows: DataFrame, *also: str) -> DataFrame:
    """Report rows in the stored layout (keys and note included), missing columns
    NULL, followed by the columns ``also``."""
    types = {"pk": "bigint", "id": "string", **dict(report_columns()), "extra_info": "string"}
    cols = [F.col(c) if c in rows.columns else F.lit(None).cast(types[c]).alias(c) for c in STORED_COLUMNS]
    return rows.select(*cols, *also)


def apply_actions(stored: DataFrame, candidates: DataFrame) -> DataFrame:
    """The stored report after a merge: an update replaces the whole last
    stored row of its line (keeping its pk, id and note), inserts are appended
    with new keys, everything else is unchanged."""
    stored = to_stored(stored)
    last = (
        stored.where(F.col("behind_start_datetime").isNotNull())
        .groupBy("line_id")
        .agg(F.max(F.struct("behind_start_datetime", "pk")).alias("_k"))
        .select("line_id", F.col("_k.pk").alias("pk"))
    )
    upd = candidates.where(F.col("action") == "update").drop("action")
    upd = upd.join(last, "line_id").join(stored.select("pk", "id", "extra_info"), "pk")
    kept = stored.join(upd.select("pk"), "pk", "left_anti")
    ins = candidates.where(F.col("action") == "insert").drop("action")
    ins = assign_keys(ins, next_pk(stored), ["line_id", "behind_start_datetime", "behind_end_datetime"])
    return kept.unionByName(to_stored(upd)).unionByName(to_stored(ins))


def refresh(
    stored: DataFrame,
    lines: DataFrame,
    tag_map: DataFrame,
    frames: DataFrame,
    front: DataFrame,
    behind: DataFrame,
    end: datetime | None = None,
    options: GridOptions = DEFAULT_GRID,
    limits: Limits = DEFAULT_LIMITS,
    state: DataFrame | None = None,
) -> DataFrame:
    """One refresh of the stored report: resume, recompute from the lookback
    on, decide and apply. Returns the merged report (not yet written).

    Readings are taken from the start of the day in which a line's lookback begins. What its tags
    showed before comes from the fill ``state``; without one, the older days are read for it.
    """
    points = checkpointed(resume_points(stored, lines))
    lookback = F.timestamp_add("SECOND", F.lit(-limits.reading_lookback_seconds), F.col("resume_start"))
    starts = points.select("line_id", F.to_date(lookback).cast("timestamp_ntz").alias("_from"))
    # Literal bounds reach the Parquet scan, so row groups and day partitions
    # outside them are skipped: lines with a stored batch are read from the
    # earliest lookback start on; the few lines without one (a short literal
    # list) are read whole. The exact per-line bound is applied after the join.
    lower, upper = starts.agg(F.min("_from"), F.max("_from")).first()
    fresh_lines = [r[0] for r in starts.where(F.col("_from").isNull()).select("line_id").collect()]
    seeds = None
    if lower is not None:
        older = fill_state(frames.where(F.col("dt") < F.lit(upper).cast("timestamp_ntz"))) if state is None else state
        seeds = checkpointed(seeds_at(older, starts))
        bounded = F.col("dt") >= F.lit(lower).cast("timestamp_ntz")
        if fresh_lines:
            bounded = bounded | F.col("line_id").isin(fresh_lines)
        frames = frames.where(bounded)
    f = join_small(frames, starts, ["line_id"], "left").where(F.col("_from").isNull() | (F.col("dt") >= F.col("_from")))
    if end is not None:
        f = f.where(F.col("dt") <= F.lit(end).cast("timestamp_ntz"))
    f = f.drop("_from").select(*frames.columns)
    if seeds is not None:
        f = f.unionByName(seeds, allowMissingColumns=True)
    ctl_from = starts.select(
        F.col("line_id").alias("line_no"),
        F.timestamp_add("SECOND", F.lit(-limits.control_lookback_seconds), F.col("_from")).alias("_cfrom"),
    )

    def recent(records: DataFrame) -> DataFrame:
        if lower is not None:
            lo = lower - timedelta(seconds=limits.control_lookback_seconds)
            keep = F.col("start_time") >= F.lit(lo).cast("timestamp_ntz")
            if fresh_lines:
                keep = keep | F.col("line_no").isin(fresh_lines)
            records = records.where(keep)
        r = join_small(records, ctl_from, ["line_no"], "left")
        return r.where(F.col("_cfrom").isNull() | (F.col("start_time") >= F.col("_cfrom"))).drop("_cfrom")

    fresh = checkpointed(quality_report(f, recent(front), recent(behind), options, limits))
    cands = fresh.withColumn("start", F.col("behind_start_datetime")).withColumn(
        "end", F.col("behind_end_datetime")
    ).withColumn("id", F.concat_ws("|", F.col("line_id").cast("string"), F.col("start").cast("string")))
    acts = decide_actions(cands, points).drop("start", "end", "id")
    return apply_actions(stored, acts)


def write_report(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def _inputs(spark: SparkSession, base: str):
    return (
        tables.lines(spark, base),
        tables.tag_map(spark, base),
        tables.sensor_frames(spark, base),
        tables.control_records(spark, base, "front"),
        tables.control_records(spark, base, "behind"),
    )


def incremental_refresh(spark: SparkSession, base: str) -> DataFrame:
    """Refresh a copy of the stored report from its resume points and return
    it as written."""
    folder = run_folder(spark, "incremental-refresh")
    stored = write_report(to_stored(tables.batch_reports(spark, base)), f"{folder}/stored")
    merged = refresh(stored, *_inputs(spark, base))
    return write_report(merged, f"{folder}/merged")


def report_append(spark: SparkSession, base: str) -> DataFrame:
    """Append the batches a refresh decides to insert to a copy of the stored
    report, storage keys assigned in start order; returns the table as written."""
    folder = run_folder(spark, "report-append")
    stored = write_report(to_stored(tables.batch_reports(spark, base)), f"{folder}/stored")
    merged = refresh(stored, *_inputs(spark, base))
    new_rows = merged.join(stored.select("pk"), "pk", "left_anti")
    new_rows.write.mode("append").parquet(f"{folder}/stored")
    return spark.read.parquet(f"{folder}/stored")


def report_history_rebuild(spark: SparkSession, base: str) -> DataFrame:
    """Recompute every line's whole history in one run and replace the stored
    report with it. Batches already stored keep their pk and uuid."""
    lines, _, frames, front, behind = _inputs(spark, base)
    fresh = quality_report(frames, front, behind)
    stored = tables.batch_reports(spark, base)
    keys = (
        stored.where(F.col("behind_start_datetime").isNotNull())
        .groupBy(*REPORT_KEY)
        .agg(F.max_by(F.struct("pk", "id", "extra_info"), F.col("pk")).alias("_k"))
        .select(*REPORT_KEY, "_k.*")
    )
    j = fresh.join(keys, REPORT_KEY, "left")
    old = j.where(F.col("pk").isNotNull())
    new = assign_keys(
        j.where(F.col("pk").isNull()).drop("pk", "id"), next_pk(stored), ["line_id", "behind_start_datetime"]
    )
    out = to_stored(old).unionByName(to_stored(new))
    return write_report(out, f"{run_folder(spark, 'report-rebuild')}/report")


def compare_reports(left: DataFrame, right: DataFrame) -> DataFrame:
    """Batches missing on the left, extra on the left, or with differing
    values, keyed by (line_id, behind_start_datetime). Of rows stored twice
    the one with the greater pk counts."""
    value_cols = [c for c, _ in report_columns() if c not in REPORT_KEY]

    def latest(df: DataFrame) -> DataFrame:
        if "pk" in df.columns:
            w = Window.partitionBy(*REPORT_KEY).orderBy(F.col("pk").desc())
            df = df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")
        return df.select(*REPORT_KEY, F.struct(*value_cols).alias("_v"))

    a = latest(left.where(F.col("behind_start_datetime").isNotNull())).withColumnRenamed("_v", "_a")
    b = latest(right.where(F.col("behind_start_datetime").isNotNull())).withColumnRenamed("_v", "_b")
    j = a.join(b, REPORT_KEY, "full")
    diffs = F.filter(
        F.array(*[F.when(~F.col(f"_a.{c}").eqNullSafe(F.col(f"_b.{c}")), F.lit(c)) for c in value_cols]),
        lambda x: x.isNotNull(),
    )
    status = (
        F.when(F.col("_a").isNull(), "missing")
        .when(F.col("_b").isNull(), "extra")
        .when(F.size(diffs) > 0, "differs")
    )
    out = j.select(*REPORT_KEY, status.alias("status"), F.when(status == "differs", diffs).alias("diff_columns"))
    return out.where(F.col("status").isNotNull())


def report_reconcile(spark: SparkSession, base: str) -> DataFrame:
    """Stored rows against a fresh recomputation of the whole history."""
    _, _, frames, front, behind = _inputs(spark, base)
    fresh = checkpointed(quality_report(frames, front, behind))
    return compare_reports(tables.batch_reports(spark, base), fresh)


def lookback_resume_equivalence(spark: SparkSession, base: str) -> DataFrame:
    """Refresh an empty report in two steps (history up to each line's middle,
    then all of it) and compare with one full run; lists the batches where the
    two differ, with the reason."""
    lines, tag_map, frames, front, behind = _inputs(spark, base)
    mids = frames.groupBy("line_id").agg(
        F.timestamp_add(
            "SECOND",
            F.floor(F.timestamp_diff("SECOND", F.min("dt"), F.max("dt")) / F.lit(2.0)).cast("bigint"),
            F.min("dt"),
        ).alias("_mid")
    )
    first_half = join_small(frames, mids, ["line_id"]).where(F.col("dt") <= F.col("_mid")).drop("_mid")
    empty = to_stored(tables.batch_reports(spark, base).limit(0))
    folder = run_folder(spark, "lookback-equivalence")
    step1 = write_report(refresh(empty, lines, tag_map, first_half, front, behind), f"{folder}/step1")
    step2 = write_report(refresh(step1, lines, tag_map, frames, front, behind), f"{folder}/step2")
    full = checkpointed(quality_report(frames, front, behind))
    return compare_reports(step2, full)


def with_day(report: DataFrame) -> DataFrame:
    """Stored report rows with the day by which they are laid out."""
    return report.select(*STORED_COLUMNS, F.to_date("behind_start_datetime").alias("day"))


def stored_report(spark: SparkSession, path: str, report: DataFrame) -> VersionedTable:
    """The report table in the folder ``path``, partitioned by line and day, with columns as ``report`` has them."""
    return VersionedTable(spark, path, with_day(report).schema, ("line_id", "day"))


def upsert_report(table: VersionedTable, merged: DataFrame, previous: DataFrame) -> DataFrame:
    """Bring a stored report from ``previous`` to ``merged`` and return it. Only lines' days with a row
    that is new, gone or different are written, and all of them change at once."""
    new, old = with_day(merged), with_day(previous)
    table.replace(new, new.subtract(old).unionByName(old.subtract(new)))
    return table.read().select(*STORED_COLUMNS)


def report_parquet_upsert(spark: SparkSession, base: str) -> DataFrame:
    """Lay the stored report out by line and day, refresh it and rewrite only
    the affected partitions; returns the table as written."""
    stored = to_stored(tables.batch_reports(spark, base))
    table = stored_report(spark, run_folder(spark, "report-upsert"), stored)
    table.create(with_day(stored))
    previous = table.read().select(*STORED_COLUMNS)
    merged = checkpointed(refresh(previous, *_inputs(spark, base)))
    return upsert_report(table, merged, previous)


def export_report(report: DataFrame, path: str) -> DataFrame:
    """Write a report as Parquet partitioned by line, and return it as written."""
    report.write.mode("overwrite").partitionBy("line_id").parquet(path)
    written = report.sparkSession.read.parquet(path)
    return written.select(*report.columns)
