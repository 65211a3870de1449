"""Joins against tables that are small by nature, with their size checked, and the number of
partitions that keeps a task's memory the same however large a table is."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BROADCAST_MAX_ROWS = 200_000
TASK_ROWS = 200_000


def partitions_for(spark: SparkSession, rows: int | None) -> int:
    """Partitions for a shuffle of so many rows: the session's usual number, or more if
    a task would get over ``TASK_ROWS`` rows."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-(rows or 0) // TASK_ROWS))


@contextmanager
def shuffled_for(spark: SparkSession, rows: int | None) -> Iterator[None]:
    """Tables written within are grouped and joined in as many partitions as suit so many rows.

    Grouping merges rows before they are shuffled, which a repartition ahead of it would prevent."""
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions_for(spark, rows)))
    try:
        yield
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", usual)


def join_small(
    big: DataFrame,
    small: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    max_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Join ``big`` to a per-line or per-record table, broadcasting it only
    after counting that it holds at most ``max_rows`` rows.

    Beyond that the plain join is left to the planner, with adaptive execution
    splitting skewed partitions.
    """
    if small.limit(max_rows + 1).count() <= max_rows:
        return big.join(F.broadcast(small), list(on), how)
    return big.join(small, list(on), how)


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left") -> DataFrame:
    """Join on ``keys`` treating NULL as equal to NULL (a NULL spec is a batch
    key like any other). ``<=>`` keys still plan as hash or sort-merge joins."""
    renamed = right.select(
        *[F.col(k).alias(f"_rk_{k}") for k in keys], *[F.col(c) for c in right.columns if c not in keys]
    )
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"_rk_{k}"))
        cond = c if cond is None else cond & c
    return left.join(renamed, cond, how).drop(*[f"_rk_{k}" for k in keys])
