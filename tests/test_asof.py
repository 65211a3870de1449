"""As-of alignment of behind intervals to front intervals."""

from datetime import datetime as D
from datetime import timedelta

from linecap.operators.joins import asof_align

BEHIND = "bid string, line bigint, spec string, bend timestamp_ntz"
FRONT = "fid string, line bigint, spec string, fstart timestamp_ntz"
T0 = D(2026, 1, 1, 12)


def _align(spark, behind, front):
    b = spark.createDataFrame(behind, BEHIND)
    f = spark.createDataFrame(front, FRONT)
    out = asof_align(b, f, ["line", "spec"], "bend", "fstart", ["fid"], "fid", 3 * 3600, "bid", slice_seconds=3600)
    return {r.bid: r.fid for r in out.collect()}


def test_tolerance_boundaries(spark):
    front = [("f", 1, "S", T0)]
    behind = [
        ("minus10", 1, "S", T0 - timedelta(seconds=10)),
        ("zero", 1, "S", T0),
        ("three_hours", 1, "S", T0 + timedelta(hours=3)),
        ("beyond", 1, "S", T0 + timedelta(hours=3, seconds=10)),
    ]
    assert _align(spark, behind, front) == {"minus10": None, "zero": "f", "three_hours": "f", "beyond": None}


def test_latest_front_wins_and_specs_must_match(spark):
    front = [
        ("f1", 1, "S", T0),
        ("f2", 1, "S", T0 + timedelta(hours=1)),
        ("f3", 1, "S", T0 + timedelta(hours=1)),
        ("g", 1, "X", T0 + timedelta(hours=2)),
        ("n", 1, None, T0),
        ("other_line", 2, "S", T0 + timedelta(hours=2)),
    ]
    behind = [("b", 1, "S", T0 + timedelta(hours=2)), ("bn", 1, None, T0 + timedelta(hours=1))]
    assert _align(spark, behind, front) == {"b": "f3", "bn": None}
