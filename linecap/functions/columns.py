"""Scalar column expressions shared by the operators.

All timestamps are wall-clock ``TIMESTAMP_NTZ`` values. Ordered scans work on
whole epoch seconds (``BIGINT``), which keeps the arithmetic exact and
independent of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F



def EPOCH() -> Column:
    """The epoch as a TIMESTAMP_NTZ literal (built lazily: needs a session)."""
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_seconds(c: str | Column) -> Column:
    """Whole epoch seconds of a TIMESTAMP_NTZ (fractions truncated)."""
    return F.timestamp_diff("SECOND", EPOCH(), _col(c))


def from_seconds(c: str | Column) -> Column:
    """TIMESTAMP_NTZ of whole epoch seconds."""
    return F.timestamp_add("SECOND", _col(c), EPOCH())


def round_even(c: str | Column, digits: int) -> Column:
    """Round half-to-even on the scaled double, turning -0.0 into 0.0.

    ``rint`` is used instead of ``round`` (half-up) and ``bround`` (decimal
    based), so that the result equals rounding the binary double itself.
    """
    scale = float(10**digits)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale) + F.lit(0.0)


def r4(c: str | Column) -> Column:
    return round_even(c, 4)


def r6(c: str | Column) -> Column:
    return round_even(c, 6)


def nan_to_null(c: str | Column) -> Column:
    """NaN readings count as missing."""
    return F.nanvl(_col(c), F.lit(None).cast("double"))


def normalize_spec(c: str | Column) -> Column:
    """Spec text to its code: empty text or text containing a newline is NULL,
    anything else is kept exactly (case, spaces and Unicode included)."""
    x = _col(c)
    return F.when((x == F.lit("")) | x.contains("\n"), F.lit(None).cast("string")).otherwise(x)
