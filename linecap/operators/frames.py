"""Landed sensor rows to one frame per line and second."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linecap.functions import nan_to_null
from linecap.settings import BOOL_COLUMNS, SPEC_COLUMNS, TAG_COLUMNS


def clean_tag(name: str) -> Column:
    """A tag value with NaN readings turned into NULL."""
    return F.col(name) if name in SPEC_COLUMNS + BOOL_COLUMNS else nan_to_null(name)


def merge_tag_aggs(order_col: str = "ingested_at", tags: Sequence[str] = TAG_COLUMNS) -> list[Column]:
    """Per tag, the non-null, non-NaN value of the latest-ingested row holding one.

    ``max_by`` ignores rows whose ordering value is NULL, so rows without a value
    for a tag never win it. Rows tied on the ordering value are copies.
    """
    aggs = []
    for c in tags:
        v = clean_tag(c)
        aggs.append(F.max_by(v, F.when(v.isNotNull(), F.col(order_col))).alias(c))
    return aggs


def dedup_frames(raw: DataFrame, keys: tuple[str, ...] = ("line_id", "dt")) -> DataFrame:
    """Reduce re-sent and partial copies to one row per key.

    The aggregate is associative, so Spark combines map-side before the shuffle
    and the result does not depend on input order. ``keys`` may carry extra
    grouping columns (such as a time slice) that refine ``(line_id, dt)``.
    """
    return raw.groupBy(*keys).agg(*merge_tag_aggs(), F.max("ingested_at").alias("ingested_at"))
