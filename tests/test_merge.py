"""Merge decisions of a refresh and their application."""

from datetime import datetime as D

from linecap.plans.incremental import (
    apply_actions,
    decide_actions,
    merge_records,
    resume_points,
    to_stored,
    write_report,
)

CAND = "id string, line_id bigint, start timestamp_ntz, end timestamp_ntz"


def _points(spark, ps, pe):
    stored = spark.createDataFrame(
        [(1, 1, ps, pe, "S")], "pk bigint, line_id bigint, behind_start_datetime timestamp_ntz, "
        "behind_end_datetime timestamp_ntz, behind_norm_name string"
    )
    return resume_points(stored, spark.createDataFrame([(1,)], "line_id bigint"))


def _actions(spark, cands, ps=D(2026, 1, 1, 10), pe=D(2026, 1, 1, 11)):
    c = spark.createDataFrame(cands, CAND)
    return {r.id: r.action for r in decide_actions(c, _points(spark, ps, pe)).collect()}


def test_discard_update_insert(spark):
    got = _actions(spark, [
        ("a", 1, D(2026, 1, 1, 9), D(2026, 1, 1, 9, 50)),
        ("b", 1, D(2026, 1, 1, 10), D(2026, 1, 1, 11, 30)),
        ("c", 1, D(2026, 1, 1, 12), D(2026, 1, 1, 13)),
    ])
    assert got == {"a": "discard", "b": "update", "c": "insert"}


def test_same_batch_unchanged_is_skipped(spark):
    assert _actions(spark, [("b", 1, D(2026, 1, 1, 10), D(2026, 1, 1, 11))]) == {"b": "skip"}


def test_cut_off_copy_is_skipped(spark):
    got = _actions(spark, [("b", 1, D(2026, 1, 1, 10, 20), D(2026, 1, 1, 11, 30)), ("c", 1, D(2026, 1, 1, 12), D(2026, 1, 1, 13))])
    assert got == {"b": "skip", "c": "insert"}


def test_line_without_stored_rows_inserts_all(spark):
    c = spark.createDataFrame([("x", 2, D(2026, 1, 1, 1), D(2026, 1, 1, 2))], CAND)
    acts = decide_actions(c, _points(spark, D(2026, 1, 1, 10), D(2026, 1, 1, 11))).collect()
    assert [r.action for r in acts] == ["insert"]


def test_apply_replaces_whole_row_and_rerun_changes_nothing(spark):
    cols = (
        "line_id bigint, behind_start_datetime timestamp_ntz, behind_end_datetime timestamp_ntz, "
        "behind_norm_name string, behind_zk_mean_op float"
    )
    stored = to_stored(spark.createDataFrame(
        [(1, 1, D(2026, 1, 1, 9), D(2026, 1, 1, 9, 50), "S", 1.0), (2, 1, D(2026, 1, 1, 10), D(2026, 1, 1, 11), "S", 2.0)],
        "pk bigint, " + cols,
    ))
    fresh = spark.createDataFrame(
        [(1, D(2026, 1, 1, 10), D(2026, 1, 1, 11, 30), "S", None), (1, D(2026, 1, 1, 12), D(2026, 1, 1, 13), "S", 3.0)], cols
    )
    lines = spark.createDataFrame([(1,)], "line_id bigint")

    def merge(st):
        points = resume_points(st, lines)
        c = fresh.selectExpr("*", "behind_start_datetime as start", "behind_end_datetime as end", "cast(behind_start_datetime as string) as id")
        acts = decide_actions(c, points).drop("start", "end", "id")
        return apply_actions(st, acts), acts

    merged, acts = merge(stored)
    rows = {r.pk: r for r in merged.collect()}
    assert sorted(rows) == [1, 2, 3]
    assert rows[2].behind_end_datetime == D(2026, 1, 1, 11, 30)
    assert rows[2].behind_zk_mean_op is None
    assert rows[1].behind_zk_mean_op == 1.0 and rows[3].behind_zk_mean_op == 3.0
    again = spark.createDataFrame(list(rows.values()), stored.schema)
    _, acts2 = merge(again)
    assert {r.action for r in acts2.collect()} <= {"discard", "skip"}


def test_merged_records_are_settled(spark, scratch):
    at = lambda h: D(2026, 1, 1, h)
    stored = to_stored(spark.createDataFrame(
        [(5, 1, at(8), at(9))],
        "pk bigint, line_id bigint, behind_start_datetime timestamp_ntz, behind_end_datetime timestamp_ntz",
    ))
    records = spark.createDataFrame(
        [("a", 1, at(7), at(8), "S", 1.0), ("b", 1, at(8), at(10), "S", 2.0), ("c", 1, at(11), at(12), "S", 3.0), ("d", 2, at(1), at(2), "T", 4.0)],
        "id string, line_no bigint, start_time timestamp_ntz, end_time timestamp_ntz, spec string, std2 double",
    )
    lines = spark.createDataFrame([(1,), (2,)], "line_id bigint")
    acts, merged = merge_records(stored, lines, records)
    assert {r.id: r.action for r in acts.collect()} == {"a": "discard", "b": "update", "c": "insert", "d": "insert"}
    merged = write_report(merged, f"{scratch}/report")
    assert {(r.pk, r.behind_end_datetime.hour, r.behind_zk_standard) for r in merged.collect()} == {(5, 10, 2.0), (6, 12, 3.0), (7, 2, 4.0)}
    again, unchanged = merge_records(merged, lines, records)
    assert again.where("action in ('insert', 'update')").isEmpty() and unchanged.exceptAll(merged).isEmpty()


def test_compare_reports_lists_missing_extra_and_differing(spark):
    from linecap.plans.incremental import compare_reports

    cols = "pk bigint, line_id bigint, behind_start_datetime timestamp_ntz, behind_zk_mean_op float"
    stored = to_stored(spark.createDataFrame(
        [
            (1, 1, D(2026, 1, 1, 1), 1.0),
            (2, 1, D(2026, 1, 1, 2), 2.0),
            (3, 1, D(2026, 1, 1, 2), 2.5),
            (4, 1, D(2026, 1, 1, 4), 4.0),
        ],
        cols,
    ))
    fresh = to_stored(spark.createDataFrame(
        [(None, 1, D(2026, 1, 1, 1), 1.0), (None, 1, D(2026, 1, 1, 2), 2.0), (None, 1, D(2026, 1, 1, 3), 3.0)], cols
    )).drop("pk")
    got = {r.behind_start_datetime.hour: (r.status, r.diff_columns) for r in compare_reports(stored, fresh).collect()}
    assert got == {2: ("differs", ["behind_zk_mean_op"]), 3: ("missing", None), 4: ("extra", None)}
