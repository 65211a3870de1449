"""Sliced ordered scans against a direct computation, for any slice length."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from linecap.functions import normalize_spec
from linecap.operators.scans import SLICE, segmented_ffill, segmented_positions, segmented_runs, slice_of

SCHEMA = "k bigint, t bigint, v string"


def _frame(spark, rows, slice_len):
    df = spark.createDataFrame(rows, SCHEMA)
    return df.withColumn(SLICE, slice_of(F.col("t"), slice_len))


def _direct(rows):
    fill, runs, pos = {}, {}, {}
    for k in sorted({r[0] for r in rows}):
        seq = sorted((r for r in rows if r[0] == k), key=lambda r: r[1])
        last, run = None, 0
        for i, (_, t, v) in enumerate(seq):
            last = v if v is not None else last
            if i == 0 or v != seq[i - 1][2]:
                run += 1
            fill[(k, t)], runs[(k, t)], pos[(k, t)] = last, run, i + 1
    return fill, runs, pos


def _check(spark, rows, slice_len):
    df = _frame(spark, rows, slice_len)
    filled = {(r.k, r.t): r.v for r in segmented_ffill(df, ["k"], ["t"], ["v"]).collect()}
    numbered = {(r.k, r.t): r.run for r in segmented_runs(df, ["k"], ["t"], {"run": "v"}).collect()}
    placed = segmented_positions(df, ["k"], ["t"]).collect()
    fill, runs, pos = _direct(rows)
    assert filled == fill
    assert numbered == runs
    assert {(r.k, r.t): r.pos for r in placed} == pos
    assert all(r.n == sum(1 for x in rows if x[0] == r.k) for r in placed)


def test_fill_keeps_leading_nulls(spark):
    rows = [(1, 0, None), (1, 1, "1"), (1, 2, None), (1, 3, None), (1, 4, "2")]
    df = _frame(spark, rows, 2)
    got = [r.v for r in segmented_ffill(df, ["k"], ["t"], ["v"]).orderBy("t").collect()]
    assert got == [None, "1", "1", "1", "2"]


def test_runs_treat_null_as_a_value(spark):
    rows = [(1, i, v) for i, v in enumerate([None, "A", "A", "B", "B", "A"])]
    df = _frame(spark, rows, 2)
    got = [r.b for r in segmented_runs(df, ["k"], ["t"], {"b": "v"}).orderBy("t").collect()]
    assert got == [1, 2, 2, 3, 3, 4]


def test_equal_sized_neighbours_stay_apart(spark):
    rows = [(1, i, v) for i, v in enumerate(["A", "A", "B", "B"])]
    got = [r.b for r in segmented_runs(_frame(spark, rows, 3), ["k"], ["t"], {"b": "v"}).orderBy("t").collect()]
    assert got == [1, 1, 2, 2]


values = st.one_of(st.none(), st.sampled_from(["A", "B", "C"]))
series = st.lists(st.tuples(st.integers(1, 2), st.integers(0, 60), values), min_size=1, max_size=40)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=series, slice_len=st.sampled_from([1, 3, 7, 1000]))
def test_any_slicing_matches_direct_scan(spark, rows, slice_len):
    seen, unique = set(), []
    for r in rows:
        if (r[0], r[1]) not in seen:
            seen.add((r[0], r[1]))
            unique.append(r)
    _check(spark, unique, slice_len)


def test_spec_normalization(spark):
    df = spark.createDataFrame([("A",), ("",), (" ",), ("A\n",), (None,)], "s string")
    assert [r.n for r in df.select(normalize_spec("s").alias("n")).collect()] == ["A", None, " ", None, None]
