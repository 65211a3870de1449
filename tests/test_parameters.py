"""Queries with parameters: fill seeds, lookback slices and control scans."""

from datetime import datetime as D

from pyspark.sql import functions as F

from linecap.plans.frames import fill_seed_at
from linecap.plans.incremental import lookback_slices, resume_points
from linecap.settings import TAG_COLUMNS
from linecap.sources.control import scan_control, scan_control_for_line
from linecap.sources.tables import SENSOR_FRAME_COLUMNS


def _frames(spark, rows):
    cols = {c: None for c in SENSOR_FRAME_COLUMNS}
    data = []
    for r in rows:
        d = dict(cols)
        d.update(r)
        data.append(tuple(d[c] for c in SENSOR_FRAME_COLUMNS))
    types = {c: "double" for c in TAG_COLUMNS}
    types.update({"front_norm_name": "string", "behind_norm_name": "string", "control": "boolean", "status": "boolean"})
    schema = ", ".join(
        ["line_id bigint", "dt timestamp_ntz"] + [f"{c} {types[c]}" for c in TAG_COLUMNS] + ["ingested_at timestamp_ntz"]
    )
    return spark.createDataFrame(data, schema)


def test_fill_seed_takes_latest_valid_reading_before_t(spark):
    rows = [
        {"line_id": 1, "dt": D(2026, 1, 1, 0, 0, 1), "front_norm_name": "A", "front_zk_op": 400.0, "status": True, "ingested_at": D(2026, 1, 1, 1)},
        {"line_id": 1, "dt": D(2026, 1, 1, 0, 0, 5), "front_zk_op": float("nan"), "status": False, "ingested_at": D(2026, 1, 1, 1)},
        {"line_id": 1, "dt": D(2026, 1, 1, 0, 0, 9), "front_zk_op": 401.0, "front_norm_name": "B", "ingested_at": D(2026, 1, 1, 1)},
        {"line_id": 2, "dt": D(2026, 1, 1, 0, 0, 2), "behind_norm_name": "C", "ingested_at": D(2026, 1, 1, 1)},
    ]
    out = fill_seed_at(_frames(spark, rows), F.lit(D(2026, 1, 1, 0, 0, 9)).cast("timestamp_ntz")).collect()
    got = {(r.line_id, r.column_name): (r.dt.second, r.str_value, r.num_value, r.bool_value) for r in out}
    assert got == {
        (1, "front_norm_name"): (1, "A", None, None),
        (1, "front_zk_op"): (1, None, 400.0, None),
        (1, "status"): (5, None, None, False),
        (2, "behind_norm_name"): (2, "C", None, None),
    }


def test_lookback_slices(spark):
    lines = spark.createDataFrame([(1, "L1"), (2, "L2"), (3, "L3")], "line_id bigint, line_name string")
    tag_map = spark.createDataFrame(
        [("a", "L1", "front_zk_op"), ("b", "L2", "status"), ("c", "L3", None)], "tag_id string, line_name string, column_name string"
    )
    stored = spark.createDataFrame(
        [
            (1, 1, D(2026, 1, 2, 10), D(2026, 1, 2, 11), "S"),
            (2, 1, D(2026, 1, 2, 10), D(2026, 1, 2, 12), "T"),
            (3, 1, None, None, None),
        ],
        "pk bigint, line_id bigint, behind_start_datetime timestamp_ntz, behind_end_datetime timestamp_ntz, behind_norm_name string",
    )
    points = {r.line_id: r for r in resume_points(stored, lines).collect()}
    assert points[1].resume_end == D(2026, 1, 2, 12) and points[1].resume_norm_name == "T"
    assert not points[2].has_stored and points[2].resume_start is None
    out = lookback_slices(resume_points(stored, lines), tag_map, lines, D(2026, 1, 1), D(2026, 1, 5), D(2026, 1, 3))
    got = {r.line_id: (r.has_stored, r.slice_start, r.slice_end) for r in out.collect()}
    assert got == {1: (True, D(2026, 1, 1, 22), D(2026, 1, 3)), 2: (False, D(2026, 1, 1), D(2026, 1, 3))}


def test_control_scans_keep_lookback_and_exclude_end(spark):
    recs = spark.createDataFrame(
        [
            ("in_lookback", 1, D(2026, 1, 1, 1), D(2026, 1, 1, 0), 2.0, 0.0, "A"),
            ("too_early", 1, D(2025, 12, 31, 0), D(2025, 12, 31, 1), 2.0, 380.0, "A"),
            ("at_end", 1, D(2026, 1, 3), D(2026, 1, 3, 1), 2.0, 380.0, "A"),
            ("other_line", 2, D(2026, 1, 2), D(2026, 1, 2, 1), 2.0, 380.0, "A"),
        ],
        "id string, line_no bigint, start_time timestamp_ntz, end_time timestamp_ntz, std1 float, std2 float, spec string",
    )
    ranges = spark.createDataFrame([(1, D(2026, 1, 2), D(2026, 1, 3))], "line_id bigint, start timestamp_ntz, `end` timestamp_ntz")
    a = scan_control(recs, "front", ranges).collect()
    b = scan_control_for_line(recs, "front", 1, D(2026, 1, 2), D(2026, 1, 3)).collect()
    assert [r.id for r in a] == [r.id for r in b] == ["in_lookback"]
    assert a[0].front_zk_standard == 0.0 and a[0].control_end_dt < a[0].dt
