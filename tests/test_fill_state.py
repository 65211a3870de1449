"""The stored fill state, and refreshes and rebuilds that resume from it."""

import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from linecap.operators.fill_state import day_states, fill_state, land_in_state, long_form, merged_states, store_state
from linecap.plans.incremental import compare_reports, refresh, to_stored, write_report
from linecap.plans.rebuild import contexts, rebuild, recomputed
from linecap.plans.report import quality_report
from linecap.settings import TAG_COLUMNS
from linecap.sources import tables

START = datetime(2026, 3, 1)


def test_late_rows_correct_their_day_and_those_after_it(spark, scratch):
    """Made-up sparse readings of two lines over nine days, landed in any order and some twice."""
    made = random.Random(5)
    rows = []
    for i in range(120):
        dt = START + timedelta(seconds=made.randrange(9 * 86_400))
        rows.append((made.choice([1, 2]), dt, made.choice([None, "A", ""]), made.choice([None, float("nan"), float(i)]), made.choice([None, True, False]), dt + timedelta(seconds=made.randrange(90_000), microseconds=i)))
    columns = "line_id long, dt timestamp_ntz, front_norm_name string, front_zk_op double, status boolean, ingested_at timestamp_ntz"
    others = {c: F.lit(None).cast(tables.frame_type(c)) for c in TAG_COLUMNS if c not in columns}
    frames = write_report(spark.createDataFrame(rows, columns).withColumns(others), f"{scratch}/frames")
    whole = fill_state(frames)
    part = lambda *days: frames.where(F.dayofmonth("dt").isin(*days))
    path = f"{scratch}/state"
    # Line 2 is silent for days before its rows of day 9 arrive.
    store_state(fill_state(part(2, 3).union(part(5, 6).where("line_id = 1"))), path)
    for late in (part(9), part(4, 5), part(1), part(6, 7, 8), part(4)):
        got = land_in_state(spark, path, late)
    key = lambda df: sorted(map(str, long_form(df).collect()))
    assert key(got) == key(whole) and len(key(whole)) > 30
    assert key(merged_states(day_states(part(3)), day_states(frames), whole)) == key(whole)


def test_only_last_readings_are_ordered(spark):
    at, nan = lambda s: START + timedelta(seconds=s), float("nan")
    rows = [(1, at(0), 1.0, True, at(9)), (1, at(5), 2.0, None, at(8)), (1, at(5), 3.0, None, at(7)), (1, at(6), nan, None, at(9)), (2, at(1), nan, None, at(2))]
    columns = "line_id long, dt timestamp_ntz, front_zk_op double, status boolean, ingested_at timestamp_ntz"
    others = {c: F.lit(None).cast(tables.frame_type(c)) for c in TAG_COLUMNS if c not in columns}
    got = day_states(spark.createDataFrame(rows, columns).withColumns(others))
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "_at_front_zk_op" in plan[plan.index("SortAggregate") :]
    found = {r.line_id: r for r in got.collect()}
    assert (found[1].front_zk_op.value, found[1].front_zk_op.ingested_at, found[1].status.dt) == (2.0, at(8), at(0))
    assert found[2].front_zk_op is None and found[2].status is None


def _history(spark, days=4):
    """Made-up history of one line: a product every three hours, with widths that drift. Status
    and speeds are reported once, at the very start."""
    at = F.col("id") * 60
    values = {c: F.when(at == 0, 20.0) for c in TAG_COLUMNS}
    spec = F.concat(F.lit("S"), F.pmod(F.floor(at / 10_800), F.lit(5)))
    values |= {"front_norm_name": spec, "behind_norm_name": spec, "control": F.when(at == 0, True), "status": F.when(at == 0, True)}
    width = 400 + F.pmod(F.col("id") * 7, F.lit(11)) / 4 + at / 200_000
    values |= {c: width for c in TAG_COLUMNS if "_zk_" in c or "_zl_" in c}
    dt = F.lit(START).cast("timestamp_ntz") + F.make_dt_interval(secs=at.cast("decimal(18,6)"))
    rows = spark.range(days * 1440).select(F.lit(1).cast("bigint").alias("line_id"), dt.alias("dt"), *[v.cast(tables.frame_type(c)).alias(c) for c, v in values.items()])
    return rows.withColumn("ingested_at", F.col("dt"))


def _records(spark, days=4):
    """A front and a behind control record for each of the products, two hours long."""
    rows = [(f"r{i}", 1, START + timedelta(hours=3 * i, minutes=1), START + timedelta(hours=3 * i + 2), 400.0, 401.0, f"S{i % 5}") for i in range(8 * days)]
    return spark.createDataFrame(rows, "id string, line_no long, start_time timestamp_ntz, end_time timestamp_ntz, std1 float, std2 float, spec string")


def test_a_refresh_from_the_state_equals_a_full_run_in_every_column(spark, small, scratch):
    frames, records = write_report(_history(spark), f"{scratch}/frames"), _records(spark)
    lines = tables.lines(spark, small).limit(1).withColumns({"line_id": F.lit(1).cast("bigint")})
    empty = to_stored(tables.batch_reports(spark, small).limit(0))
    full = write_report(quality_report(frames, records, records), f"{scratch}/full")
    old = frames.where(F.dayofmonth("dt") < 4)
    part = write_report(refresh(empty, lines, None, old, records, records), f"{scratch}/part")
    state = store_state(fill_state(old), f"{scratch}/state")
    # Only the last two days are at hand: what came before is in the state.
    done = refresh(part, lines, None, frames.where(F.dayofmonth("dt") >= 3), records, records, state=state)
    assert full.count() == 32
    assert compare_reports(write_report(done, f"{scratch}/done"), full).collect() == []


def test_late_batches_are_rebuilt_and_others_left_alone(spark, small, scratch):
    frames, records = write_report(_history(spark), f"{scratch}/frames"), _records(spark)
    full = write_report(quality_report(frames, records, records), f"{scratch}/full")
    hour = F.floor(F.timestamp_diff("SECOND", F.lit(START).cast("timestamp_ntz"), F.col("dt")) / 3600)
    # As first stored, readings of two batches were wrong and one batch had another spec for a while.
    before = frames.withColumn("behind_zk_op", F.when(hour.isin(30, 31, 75), F.col("behind_zk_op") + 3).otherwise(F.col("behind_zk_op")))
    before = before.withColumn("behind_norm_name", F.when(hour == 40, "X").otherwise(F.col("behind_norm_name")))
    fresh = write_report(quality_report(before, records, records), f"{scratch}/before")
    stored = write_report(to_stored(fresh.withColumns({"pk": F.monotonically_increasing_id(), "id": F.expr("uuid()")})), f"{scratch}/stored")
    wrong = compare_reports(stored, full).select("line_id", "behind_start_datetime", "status").where("status != 'missing'")
    chosen = write_report(wrong.join(stored.select("line_id", "behind_start_datetime", "behind_end_datetime"), ["line_id", "behind_start_datetime"]), f"{scratch}/chosen")
    assert chosen.count() >= 4
    around = write_report(contexts(chosen), f"{scratch}/around")
    done = write_report(rebuild(stored, chosen, recomputed(around, frames, records, records)), f"{scratch}/done")
    assert compare_reports(done, full).collect() == []
    same = stored.join(chosen, ["line_id", "behind_start_datetime"], "left_anti")
    assert same.exceptAll(done.select(*same.columns)).count() == 0 and done.select("pk").distinct().count() == done.count()
