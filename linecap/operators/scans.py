"""Ordered scans (forward fill, run numbering, running positions) that scale.

A window ``partitionBy(line).orderBy(time)`` would put a line's whole history
into one task. Instead every scan here runs per ``(key, slice)``, where a slice
is a fixed span of time, and is stitched across slices through a small table
with one row per ``(key, slice)``:

1. one window pass per ``(key, slice)`` computes the slice-local scan; its
   last row already summarises the slice (last value, run count, row count);
2. a window over those last rows, one per slice and tiny next to the data,
   gives each slice what it inherits from the slices before it;
3. that small table is joined back on ``(key, slice)`` to finish the scan.

The data side stays hash-partitioned by ``(key, slice)`` throughout, so task
size is bounded by the slice length whatever the skew between lines, and only
the per-slice summary moves. The slice-local result is read twice (summary
and final rows); callers pass a ``keep`` list to persist it and release it
after writing the result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLICE = "slice"


def slice_of(seconds: Column, slice_seconds: int) -> Column:
    """Slice number of an epoch-second column."""
    return F.floor(seconds / F.lit(float(slice_seconds))).cast("bigint")


def _local_windows(keys: Sequence[str], order_cols: Sequence[str], slice_col: str):
    w = Window.partitionBy(*keys, slice_col).orderBy(*order_cols)
    return w, w.rowsBetween(Window.unboundedPreceding, 0)


def _is_last(w: Window, order_cols: Sequence[str]) -> Column:
    return F.lead(F.lit(1), 1).over(w).isNull()


def _keep(df: DataFrame, keep: list | None) -> DataFrame:
    """Persist a slice-local table read twice, when the caller tracks it.

    The cache is filled at once: both readers would otherwise be submitted
    together and each compute the table."""
    if keep is None:
        return df
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    df.count()
    keep.append(df)
    return df


def release(keep: list) -> None:
    """Unpersist tables kept by the scans, once their result is written."""
    for df in keep:
        df.unpersist()
    keep.clear()


def segmented_ffill(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    value_cols: Sequence[str],
    slice_col: str = SLICE,
    extra: DataFrame | None = None,
    keep: list | None = None,
) -> DataFrame:
    """Replace each value column by its last non-null value at or before the row
    (in ``order_cols`` order within ``keys``), carried across slices.

    ``extra`` is an optional small table keyed by ``keys`` whose columns are
    attached to every row through the same small join.
    """
    w, running = _local_windows(keys, order_cols, slice_col)
    local = df.select(
        *[F.col(c) for c in df.columns if c not in value_cols],
        *[F.last(c, ignorenulls=True).over(running).alias(c) for c in value_cols],
        _is_last(w, order_cols).alias("_last_row"),
    )
    local = _keep(local, keep)
    before = Window.partitionBy(*keys).orderBy(slice_col).rowsBetween(Window.unboundedPreceding, -1)
    carry = local.where("_last_row").select(
        *keys,
        slice_col,
        *[F.last(c, ignorenulls=True).over(before).alias(f"_carry_{c}") for c in value_cols],
    )
    if extra is not None:
        carry = carry.join(extra, list(keys), "left")
    joined = local.join(carry, [*keys, slice_col], "left")
    out = [F.coalesce(F.col(c), F.col(f"_carry_{c}")).alias(c) if c in value_cols else F.col(c) for c in df.columns]
    if extra is not None:
        out += [F.col(c) for c in extra.columns if c not in keys]
    return joined.select(*out)


def segmented_runs(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    runs: dict[str, str],
    slice_col: str = SLICE,
    keep: list | None = None,
) -> DataFrame:
    """Number runs of equal values (NULL equal to NULL) from 1 per key.

    ``runs`` maps an output column to the column whose runs it numbers. A run
    starts wherever the value differs from the previous row's, and a value that
    comes back later starts a new run.
    """
    w, running = _local_windows(keys, order_cols, slice_col)
    cols = [F.col(c) for c in df.columns]
    for out, src in runs.items():
        prev = F.lag(F.struct(F.col(src).alias("v")), 1).over(w)
        flag = F.when(prev.isNull() | F.col(src).eqNullSafe(prev["v"]), F.lit(0)).otherwise(F.lit(1))
        cols.append(flag.alias(f"_flag_{out}"))
        cols.append(F.first(F.struct(F.col(src).alias("v"))).over(running).alias(f"_first_{out}"))
    flagged = df.select(*cols, _is_last(w, order_cols).alias("_last_row"))
    local = flagged.select(
        "*", *[F.sum(f"_flag_{out}").over(running).alias(f"_cum_{out}") for out in runs]
    )
    local = _keep(local, keep)

    by_slice = Window.partitionBy(*keys).orderBy(slice_col)
    summary = local.where("_last_row").select(
        *keys,
        slice_col,
        *[
            c
            for out, src in runs.items()
            for c in (
                F.col(f"_cum_{out}").alias(f"_chg_{out}"),
                F.col(f"_first_{out}").alias(f"_f_{out}"),
                F.struct(F.col(src).alias("v")).alias(f"_l_{out}"),
            )
        ],
    )
    bounds = []
    for out in runs:
        prev_last = F.lag(f"_l_{out}", 1).over(by_slice)
        boundary = F.when(prev_last.isNull() | F.col(f"_f_{out}.v").eqNullSafe(prev_last["v"]), F.lit(0)).otherwise(
            F.lit(1)
        )
        bounds += [boundary.alias(f"_bnd_{out}"), F.col(f"_chg_{out}")]
    summary = summary.select(*keys, slice_col, *bounds)
    before = by_slice.rowsBetween(Window.unboundedPreceding, -1)
    offsets = summary.select(
        *keys,
        slice_col,
        *[
            (
                F.coalesce(F.sum(F.col(f"_chg_{out}") + F.col(f"_bnd_{out}")).over(before), F.lit(0))
                + F.col(f"_bnd_{out}")
            ).alias(f"_off_{out}")
            for out in runs
        ],
    )
    joined = local.join(offsets, [*keys, slice_col], "left")
    return joined.select(
        *[F.col(c) for c in df.columns],
        *[
            (F.lit(1) + F.col(f"_off_{out}") + F.col(f"_cum_{out}")).cast("bigint").alias(out)
            for out in runs
        ],
    )


def segmented_positions(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    slice_col: str = SLICE,
    pos_col: str = "pos",
    count_col: str = "n",
    keep: list | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Position (1-based, in ``order_cols`` order) of each row within ``keys``
    and the key's total row count, without sorting a whole key in one task.

    ``partitions`` sets into how many tasks the rows are dealt; by default the planner decides,
    by their compressed size."""
    if partitions:
        df = df.repartition(partitions, *keys, slice_col)
    w, _ = _local_windows(keys, order_cols, slice_col)
    local = df.select("*", F.row_number().over(w).alias("_rn"), _is_last(w, order_cols).alias("_last_row"))
    local = _keep(local, keep)
    by_slice = Window.partitionBy(*keys).orderBy(slice_col)
    offsets = local.where("_last_row").select(
        *keys,
        slice_col,
        F.coalesce(F.sum("_rn").over(by_slice.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias(
            "_before"
        ),
        F.sum("_rn").over(Window.partitionBy(*keys)).alias(count_col),
    )
    joined = local.join(offsets, [*keys, slice_col], "left")
    return joined.select(
        *[F.col(c) for c in df.columns],
        (F.col("_before") + F.col("_rn")).cast("bigint").alias(pos_col),
        F.col(count_col).cast("bigint").alias(count_col),
    )
