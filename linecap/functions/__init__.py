"""Column-expression helpers: rounding, epoch seconds, spec normalization, limits."""

from linecap.functions.columns import (
    EPOCH,
    from_seconds,
    nan_to_null,
    normalize_spec,
    r4,
    r6,
    round_even,
    to_seconds,
)
from linecap.functions.limits import percent_limits, tiered_limits

__all__ = [
    "EPOCH",
    "from_seconds",
    "nan_to_null",
    "normalize_spec",
    "percent_limits",
    "r4",
    "r6",
    "round_even",
    "tiered_limits",
    "to_seconds",
]
