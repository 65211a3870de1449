"""As-of alignment of downstream to upstream intervals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linecap.functions import to_seconds
from linecap.operators.scans import SLICE, segmented_ffill, slice_of

ASOF_SLICE_SECONDS = 7 * 24 * 3600


def _all_set(cols: list[str]):
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def asof_align(
    behind: DataFrame,
    front: DataFrame,
    by: list[str],
    behind_time: str,
    front_time: str,
    front_cols: list[str],
    front_tiebreak: str,
    tolerance_seconds: int,
    behind_id: str,
    slice_seconds: int = ASOF_SLICE_SECONDS,
) -> DataFrame:
    """For each ``behind`` row, the ``front`` row with equal ``by`` columns and
    the latest ``front_time`` with ``0 <= behind_time - front_time <= tolerance``
    (ties: greatest ``front_tiebreak``). Unmatched behind rows keep NULL front
    columns; a front row may match many behind rows.

    Both sides are unioned and ordered by time; the latest front row is carried
    forward to each behind row. Nothing pairs rows within a ``by`` group, so a
    frequent spec costs one ordered scan, never a product of its rows. NULL
    ``by`` values never match.
    """
    fcols = [front_time, front_tiebreak, *[c for c in front_cols if c not in (front_time, front_tiebreak)]]
    f = front.where(_all_set(by)).select(
        *by,
        to_seconds(front_time).alias("_t"),
        F.lit(0).alias("_kind"),
        F.col(front_tiebreak).cast("string").alias("_tie"),
        F.lit(None).cast("string").alias("_bid"),
        F.struct(*[F.col(c) for c in fcols]).alias("_front"),
    )
    b = behind.select(
        *by,
        to_seconds(behind_time).alias("_t"),
        F.lit(1).alias("_kind"),
        F.lit(None).cast("string").alias("_tie"),
        F.col(behind_id).cast("string").alias("_bid"),
        F.lit(None).cast(f.schema["_front"].dataType).alias("_front"),
    )
    u = f.unionByName(b)
    u = u.withColumn(SLICE, slice_of(F.col("_t"), slice_seconds))
    # NULL keys would group together; give them their own key so they never match.
    u = u.withColumn("_grp", F.when(_all_set(by), F.lit(0)).otherwise(F.lit(1)))
    filled = segmented_ffill(u, ["_grp", *by], ["_t", "_kind", "_tie", "_bid"], ["_front"])
    out = filled.where(F.col("_kind") == 1)
    ft = to_seconds(F.col(f"_front.{front_time}"))
    ok = (F.col("_grp") == 0) & (F.col("_t") - ft >= F.lit(0)) & (F.col("_t") - ft <= F.lit(tolerance_seconds))
    return out.select("_bid", F.when(ok, F.col("_front")).alias("_front")).select(
        F.col("_bid").alias(behind_id), *[F.col(f"_front.{c}").alias(c) for c in fcols]
    )
