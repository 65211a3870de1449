"""The batch report and the control mode table against values worked out by hand."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from linecap.operators.materialize import checkpointed
from linecap.plans.report import assemble_report, station_batches
from linecap.plans.targets import capability_by_mode
from linecap.settings import TAG_COLUMNS
from linecap.sources import tables

HOUR = 3600
RECORD = "id string, line_no long, start_time timestamp_ntz, end_time timestamp_ntz, std1 float, std2 float, spec string"


def _frames(spark):
    """Made-up readings of one line every 10 s for two hours: an hour of spec A under
    automatic control, then one of spec B under manual control. Each reading
    alternates between two values, so its deviation is half their distance."""
    at = F.col("id") * 10
    turn = lambda low, high: F.when(F.col("id") % 2 == 0, F.lit(float(low))).otherwise(F.lit(float(high)))
    spec = F.when(at < HOUR, "A").otherwise("B")
    values = {c: F.lit(20.0) for c in TAG_COLUMNS if "velocity" in c}
    values |= {"front_norm_name": spec, "behind_norm_name": spec, "control": at < HOUR, "status": F.lit(True)}
    values |= {"front_zl_op": turn(99, 101), "front_zl_mc": turn(99, 101), "front_zk_op": turn(499, 503), "front_zk_mc": turn(498, 502)}
    values |= {"behind_zk_op": turn(498, 502), "behind_zk_mc": turn(500, 512)}
    dt = F.expr("TIMESTAMP_NTZ'2026-03-01 00:00:00'") + F.make_dt_interval(secs=at.cast("decimal(18,6)"))
    df = spark.range(720).select(F.lit(1).cast("bigint").alias("line_id"), dt.alias("dt"), *[v.alias(c) for c, v in values.items()])
    return df.withColumn("ingested_at", F.col("dt")).select(*tables.SENSOR_FRAME_COLUMNS)


@pytest.fixture(scope="module")
def batches(spark):
    hour = lambda h, m=0: datetime(2026, 3, 1, h, m)
    front = spark.createDataFrame([("f1", 1, hour(0), hour(1), 100.0, 500.0, "A")], RECORD)
    behind = spark.createDataFrame([("b1", 1, hour(0, 10), hour(0, 50), 0.0, 500.0, "A")], RECORD)
    return station_batches(_frames(spark), front, behind)


def test_report_values(batches):
    report = {r["behind_norm_name"]: r.asDict() for r in checkpointed(assemble_report(batches)).collect()}
    assert sorted(report) == ["A", "B"]
    near = lambda row, **want: {k: row[k] for k in want} == pytest.approx(want, abs=2e-4)
    a, b = report["A"], report["B"]
    # Thirty buckets of 10 s are trimmed at each end of the hour.
    assert (a["behind_start_datetime"], a["behind_end_datetime"]) == (datetime(2026, 3, 1, 0, 5), datetime(2026, 3, 1, 0, 54, 50))
    assert a["front_start_datetime"] == a["behind_start_datetime"] and b["front_start_datetime"] == datetime(2026, 3, 1, 1, 5)
    assert near(a, control_rate=1, front_count=300, front_zl_standard=100, front_zk_standard=500)
    assert near(a, front_zl_mean_op=100, front_zl_cp_op=1, front_zl_ca_op=0, front_zl_cpk_op=1, front_zl_rate_avg=1)
    assert near(a, front_zk_mean_op=501, front_zk_cp_op=20 / 12, front_zk_ca_op=1, front_zk_cpk_op=1.5, front_zk_cpk_mc=20 / 12)
    # 512 mm is plausible but above the limit of 510; each pair still averages 506.
    assert near(a, behind_zk_standard=500, behind_zk_mean_mc=506, behind_zk_cp_mc=20 / 36, behind_zk_ca_mc=6, behind_zk_cpk_mc=4 / 18)
    assert near(a, behind_zk_qualified_count_mc=150, behind_zk_gt_usl_count_mc=150, behind_zk_lt_lsl_count_mc=0, behind_zk_valid_count_mc=300)
    assert near(a, behind_zk_rate_mc=1, behind_zk_rate_avg=0.75)
    # Without a record, the standard is the mean of the two sides.
    assert near(b, control_rate=0, front_zk_standard=500.5, front_zk_ca_op=0.5, front_zk_cpk_op=19 / 12, behind_zk_standard=503)


def test_control_modes_are_compared_per_spec(batches):
    rows = {(r["norm_name"], r["control_mode"]): r.asDict() for r in capability_by_mode(batches.trimmed).collect()}
    assert sorted(rows) == [("A", "automatic"), ("B", "manual")]
    assert rows["A", "automatic"]["batches"] == 1 and rows["A", "automatic"]["zk_readings"] == 600
    assert rows["A", "automatic"]["zl_cpk_mean"] == pytest.approx(1.0, abs=1e-4)
    assert rows["A", "automatic"]["zk_offset_mean"] == pytest.approx(0.5, abs=1e-4)
