"""Names, types and default limits of the sensor frame and the batch report."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

# The 13 sensor columns of a frame, in storage order.
SPEC_COLUMNS = ("front_norm_name", "behind_norm_name")
DOUBLE_COLUMNS = (
    "front_zl_op",
    "front_zl_mc",
    "front_zk_op",
    "front_zk_mc",
    "behind_zk_op",
    "behind_zk_mc",
    "line_velocity_set",
    "line_velocity_real",
    "top_extruder_velocity",
)
BOOL_COLUMNS = ("control", "status")
TAG_COLUMNS = (
    "front_norm_name",
    "front_zl_op",
    "front_zl_mc",
    "front_zk_op",
    "front_zk_mc",
    "behind_norm_name",
    "behind_zk_op",
    "behind_zk_mc",
    "line_velocity_set",
    "line_velocity_real",
    "top_extruder_velocity",
    "control",
    "status",
)

STATIONS = ("front", "behind")
METRICS = ("zl", "zk")  # zl: weight per metre, zk: total width in mm
SIDES = ("op", "mc")  # op: operator side, mc: drive side

# Measuring channels that exist on the lines: {station}_{metric}_{side}.
CHANNELS = (
    "front_zl_op",
    "front_zl_mc",
    "front_zk_op",
    "front_zk_mc",
    "behind_zk_op",
    "behind_zk_mc",
)



def frame_tags(columns: Iterable[str]) -> list[str]:
    """The tags of a frame with the given columns: the usual ones, and any further
    measuring channel ({station}_{metric}_{side}) that it has."""
    channels = [f"{st}_{m}_{side}" for st in STATIONS for m in METRICS for side in SIDES]
    return [*TAG_COLUMNS, *[c for c in channels if c in set(columns) and c not in TAG_COLUMNS]]


# Speed column that decides whether a station is running.
RUNNING_SPEED = {"front": "top_extruder_velocity", "behind": "line_velocity_real"}

# Tags that decide which batch a station works on and whether it runs.
RUNNING_TAGS = (*SPEC_COLUMNS, "status", *RUNNING_SPEED.values())


@dataclass(frozen=True)
class Limits:
    """Specification and plausibility limits and the stage constants of the report."""

    weight_spec_pct: float = 0.03
    weight_valid_pct: float = 0.05
    width_tier: float = 400.0
    width_spec_small: float = 4.0
    width_valid_small: float = 10.0
    width_spec_large: float = 10.0
    width_valid_large: float = 15.0
    min_speed: float = 5.0
    bucket_seconds: int = 10
    trim_buckets: int = 30
    asof_tolerance_seconds: int = 3 * 3600
    reading_lookback_seconds: int = 12 * 3600
    control_lookback_seconds: int = 24 * 3600


DEFAULT_LIMITS = Limits()


@dataclass(frozen=True)
class GridOptions:
    """Partitioning of ordered scans, and what makes a batch.

    Each line's history is cut into slices of ``slice_seconds`` (a multiple of the
    bucket length), scanned in parallel and stitched together through a small
    per-slice carry table. A batch is a run of seconds with equal values of all
    ``batch_by`` columns (NULL equal to NULL): a station's own column if it has one of
    that name, else one that both stations share, such as ``control``."""

    slice_seconds: int = 3600
    batch_by: tuple[str, ...] = ("norm_name",)


DEFAULT_GRID = GridOptions()


def report_columns() -> list[tuple[str, str]]:
    """The 94 report columns with their Spark SQL types, in storage order."""
    cols: list[tuple[str, str]] = [("line_id", "bigint"), ("control_rate", "float")]
    for st in STATIONS:
        cols += [
            (f"{st}_start_datetime", "timestamp_ntz"),
            (f"{st}_end_datetime", "timestamp_ntz"),
            (f"{st}_norm_name", "string"),
            (f"{st}_count", "int"),
        ]
        for m in METRICS:
            cols += [
                (f"{st}_{m}_standard", "float"),
                (f"{st}_{m}_cpk_avg", "float"),
                (f"{st}_{m}_rate_avg", "float"),
            ]
            for side in SIDES:
                for stat in ("mean", "cp", "ca", "cpk", "rate"):
                    cols.append((f"{st}_{m}_{stat}_{side}", "float"))
                for cnt in ("qualified", "gt_usl", "lt_lsl", "valid"):
                    cols.append((f"{st}_{m}_{cnt}_count_{side}", "int"))
    return cols
