"""Specification and plausibility limits of a metric from its standard."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from linecap.functions.columns import r6
from linecap.settings import DEFAULT_LIMITS, Limits


def _factor(pct: float, sign: int) -> float:
    # Factors are formed in decimal, so 3 % gives exactly the double nearest 1.03.
    return float(Decimal(1) + sign * Decimal(str(pct)))


def percent_limits(t: Column, spec_pct: float, valid_pct: float) -> dict[str, Column]:
    """Weight limits: spec T*(1 -/+ spec_pct), valid T*(1 -/+ valid_pct), 6 decimals."""
    return {
        "lsl": r6(t * F.lit(_factor(spec_pct, -1))),
        "usl": r6(t * F.lit(_factor(spec_pct, +1))),
        "valid_lo": r6(t * F.lit(_factor(valid_pct, -1))),
        "valid_hi": r6(t * F.lit(_factor(valid_pct, +1))),
    }


def tiered_limits(t: Column, limits: Limits = DEFAULT_LIMITS) -> dict[str, Column]:
    """Width limits: below the tier T -/+ small tolerances, from it on the large ones."""
    small = t < F.lit(limits.width_tier)
    spec = F.when(small, F.lit(limits.width_spec_small)).otherwise(F.lit(limits.width_spec_large))
    valid = F.when(small, F.lit(limits.width_valid_small)).otherwise(F.lit(limits.width_valid_large))
    return {
        "lsl": r6(t - spec),
        "usl": r6(t + spec),
        "valid_lo": r6(t - valid),
        "valid_hi": r6(t + valid),
    }


def metric_limits(metric: str, t: Column, limits: Limits = DEFAULT_LIMITS) -> dict[str, Column]:
    if metric == "zl":
        return percent_limits(t, limits.weight_spec_pct, limits.weight_valid_pct)
    return tiered_limits(t, limits)
