"""The per-second grid and the report do not depend on the slice length."""

from pyspark.sql import functions as F

from linecap.operators.grid import build_grid
from linecap.plans.report import quality_report
from linecap.settings import GridOptions, report_columns
from linecap.sources import tables
from linecap.sources.control import dedup_control


def _inputs(spark, base):
    return (
        tables.sensor_frames(spark, base),
        tables.control_records(spark, base, "front"),
        tables.control_records(spark, base, "behind"),
    )


def test_grid_independent_of_slice_length(spark, small):
    frames, front, behind = _inputs(spark, small)
    cols = ["line_id", "dt", "front_spec", "behind_batch", "front_run", "front_zk_standard", "has_frame"]
    a = build_grid(frames, dedup_control(front), behind, GridOptions(slice_seconds=600)).seconds.select(*cols)
    b = build_grid(frames, dedup_control(front), behind, GridOptions(slice_seconds=7200)).seconds.select(*cols)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_report_independent_of_slice_length_and_well_formed(spark, small):
    frames, front, behind = _inputs(spark, small)
    a = quality_report(frames, front, behind, GridOptions(slice_seconds=600))
    b = quality_report(frames, front, behind, GridOptions(slice_seconds=3600))
    assert [(f.name, f.dataType.simpleString()) for f in a.schema.fields] == [
        (n, "float" if t == "float" else t) for n, t in report_columns()
    ]
    assert a.count() > 0
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    rows = a.collect()
    for r in rows:
        d = r.asDict()
        for st, m, side in (("front", "zl", "op"), ("front", "zk", "mc"), ("behind", "zk", "op"), ("behind", "zk", "mc")):
            q, g, lt, v = (d[f"{st}_{m}_{c}_count_{side}"] for c in ("qualified", "gt_usl", "lt_lsl", "valid"))
            if v is not None:
                assert q + g + lt == v
            cp, cpk = d[f"{st}_{m}_cp_{side}"], d[f"{st}_{m}_cpk_{side}"]
            if cp is not None and cpk is not None:
                assert cpk <= cp + 1e-6
            rate = d[f"{st}_{m}_rate_{side}"]
            assert rate is None or 0.0 <= rate <= 1.0
        assert d["behind_zl_mean_op"] is None and d["behind_count"] is None
        if d["front_start_datetime"] is not None:
            assert d["front_norm_name"] == d["behind_norm_name"]
            assert d["front_start_datetime"] <= d["behind_end_datetime"]


def test_lines_do_not_affect_each_other(spark, small):
    frames, front, behind = _inputs(spark, small)
    shifted = frames.withColumn("line_id", F.col("line_id") + 100)
    both = frames.unionByName(shifted)
    front2 = front.unionByName(front.withColumn("line_no", F.col("line_no") + 100))
    behind2 = behind.unionByName(behind.withColumn("line_no", F.col("line_no") + 100))
    one = quality_report(frames, front, behind)
    two = quality_report(both, front2, behind2)
    assert two.where("line_id < 100").exceptAll(one).count() == 0
    assert two.where("line_id >= 100").count() == one.count()


def test_capability_trend_pools_readings(spark):
    from datetime import datetime as D

    from linecap.plans.report import capability_trend

    cols = ["line_id", "behind_norm_name", "behind_start_datetime"]
    stats = []
    for st in ("front", "behind"):
        stats += [f"{st}_zk_cpk_avg"] + [f"{st}_zk_{c}_count_{s}" for c in ("qualified", "valid") for s in ("op", "mc")]
    rows = [
        (1, "S", D(2026, 1, 1, 1), 1.0, 8, 9, 10, 10, 2.0, 5, 5, 5, 5),
        (1, "S", D(2026, 1, 1, 5), 2.0, 2, 1, 10, 10, None, 0, 0, 0, 0),
    ]
    schema = ", ".join(f"{c} {'bigint' if c == 'line_id' else 'string' if c == 'behind_norm_name' else 'timestamp_ntz' if c.endswith('datetime') else 'double' if c.endswith('avg') else 'int'}" for c in cols + stats)
    out = capability_trend(spark.createDataFrame(rows, schema)).first()
    assert out.batches == 2
    assert out.front_zk_cpk_mean == 1.5 and out.front_zk_pass_rate == 0.5
    assert out.behind_zk_cpk_mean == 2.0 and out.behind_zk_pass_rate == 1.0
