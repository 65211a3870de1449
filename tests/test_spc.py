"""Hand-worked SPC cases built from small rows."""

import pytest
from pyspark.sql import functions as F

from linecap.functions.limits import percent_limits, tiered_limits
from linecap.operators.spc import batch_metrics, resolve_standards

ROWS_SCHEMA = "b string, pos bigint, metric string, x_op double, x_mc double, row_std double"


def _rows(spark, op, mc, std, batch="b1"):
    data = [(batch, i, "zk", a, c, s) for i, (a, c, s) in enumerate(zip(op, mc, std))]
    return spark.createDataFrame(data, ROWS_SCHEMA)


def test_worked_width_batch(spark):
    op = [300, 302, 305, 299, 311, 300, 295, 294, 304]
    mc = [301, 299, 301, 299, 301, 299, 301, 299, 300]
    rows = _rows(spark, [float(x) for x in op], [float(x) for x in mc], [300.0] * 9)
    sides, metrics = batch_metrics(rows, ["b"])
    s = {r.side: r for r in sides.collect()}
    o, m = s["op"], s["mc"]
    assert (o.valid_count, o.qualified_count, o.gt_usl_count, o.lt_lsl_count) == (8, 5, 1, 2)
    assert (o.mean, o.cp, o.ca, o.cpk, o.rate) == (299.875, 0.3648, -0.125, 0.3534, 0.666667)
    assert o.sigma == pytest.approx(3.655048, abs=1e-6)
    assert (o.pairs_counted, o.pairs_passed) == (3, 2)
    assert (m.valid_count, m.qualified_count, m.gt_usl_count, m.lt_lsl_count) == (9, 9, 0, 0)
    assert (m.mean, m.cp, m.ca, m.cpk, m.rate) == (300.0, 1.4142, 0.0, 1.4142, 1.0)
    mt = metrics.first()
    assert (mt.cpk_avg, mt.rate_avg, mt.standard) == (0.8838, 0.823529, 300.0)


def test_standard_blends_row_standards_with_fallback(spark):
    rows = _rows(spark, [301.0, 303.0, 301.0, 303.0], [305.0, 307.0, 305.0, 307.0], [300.0, 300.0, None, None])
    st = resolve_standards(rows, ["b"]).first()
    assert st.fallback == 304.0
    assert st.standard == 302.0


def test_standard_is_null_without_records_and_a_side(spark):
    rows = _rows(spark, [301.0, 302.0], [None, None], [None, None])
    st = resolve_standards(rows, ["b"]).first()
    assert st.fallback is None and st.standard is None


def test_constant_readings_have_no_cp(spark):
    rows = _rows(spark, [300.0] * 4, [300.0] * 4, [300.0] * 4)
    sides, metrics = batch_metrics(rows, ["b"])
    for r in sides.collect():
        assert r.sigma == 0.0 and r.cp is None and r.cpk is None and r.mean == 300.0
    assert metrics.first().cpk_avg is None


def test_no_valid_reading_gives_zero_counts_and_null_metrics(spark):
    rows = _rows(spark, [100.0, 900.0], [100.0, 900.0], [300.0, 300.0])
    sides, metrics = batch_metrics(rows, ["b"])
    for r in sides.collect():
        assert (r.valid_count, r.qualified_count, r.gt_usl_count, r.lt_lsl_count) == (0, 0, 0, 0)
        assert r.mean is None and r.cp is None and r.ca is None and r.cpk is None and r.rate is None
    assert metrics.first().rate_avg is None


def test_limits(spark):
    df = spark.createDataFrame([(100.0,), (399.0,), (400.0,)], "t double")
    pct = percent_limits(F.col("t"), 0.03, 0.05)
    tier = tiered_limits(F.col("t"))
    r = df.select("t", *[pct[k].alias("p_" + k) for k in pct], *[tier[k].alias("w_" + k) for k in tier]).collect()
    assert (r[0].p_lsl, r[0].p_usl, r[0].p_valid_lo, r[0].p_valid_hi) == (97.0, 103.0, 95.0, 105.0)
    assert (r[1].w_lsl, r[1].w_usl, r[1].w_valid_lo, r[1].w_valid_hi) == (395.0, 403.0, 389.0, 409.0)
    assert (r[2].w_lsl, r[2].w_usl, r[2].w_valid_lo, r[2].w_valid_hi) == (390.0, 410.0, 385.0, 415.0)
