"""Report upsert into a partitioned Parquet table, and restartable payload landing."""

import glob
import json
import os
from datetime import datetime as D

from pyspark.sql import functions as F

from linecap.plans.incremental import STORED_COLUMNS, refresh, stored_report, to_stored, upsert_report, with_day
from linecap.sources import tables
from linecap.streaming.landing import read_readings, start_payload_landing


def _mtimes(path):
    out = {}
    for f in glob.glob(f"{path}/rows/*/line_id=*/day=*/*.parquet"):
        out[f] = os.path.getmtime(f)
    return out


def test_upsert_rewrites_only_touched_partitions(spark, small, scratch):
    path = f"{scratch}/report"
    stored = to_stored(tables.batch_reports(spark, small))
    # An extra stored row on a day no refresh touches; it must keep its file.
    old_day = stored.limit(1).withColumn("pk", F.lit(10_000).cast("bigint")).withColumn(
        "behind_start_datetime", F.lit(D(2020, 1, 1, 8)).cast("timestamp_ntz")
    ).withColumn("behind_end_datetime", F.lit(D(2020, 1, 1, 9)).cast("timestamp_ntz"))
    seeded = stored.unionByName(old_day)
    table = stored_report(spark, path, seeded)
    table.create(with_day(seeded))
    before = _mtimes(path)
    previous = table.read().select(*STORED_COLUMNS)
    merged = refresh(
        previous,
        tables.lines(spark, small),
        tables.tag_map(spark, small),
        tables.sensor_frames(spark, small),
        tables.control_records(spark, small, "front"),
        tables.control_records(spark, small, "behind"),
    )
    merged_rows = merged.collect()
    merged = spark.createDataFrame(merged_rows, previous.schema)
    out = upsert_report(table, merged, previous)
    assert out.exceptAll(merged).count() == 0 and merged.exceptAll(out).count() == 0
    after = _mtimes(path)
    untouched = [f for f in before if "day=2020-01-01" in f]
    assert untouched and all(f in after and after[f] == before[f] for f in untouched)
    assert not [f for f in after if f not in before and "day=2020-01-01" in f]


def _payload(pid, fetched, result):
    # Made-up tag-history answers for the test.
    return (pid, "LINE-A", D(2026, 1, 1, 0), D(2026, 1, 1, 0, 0, 30), fetched, json.dumps({"Result": result}))


def test_payload_stream_restart_and_refetch(spark, scratch):
    schema = "payload_id bigint, line_name string, chunk_start timestamp_ntz, chunk_end timestamp_ntz, fetched_at timestamp_ntz, body string"
    tag_map = spark.createDataFrame([("T2", "LINE-A", "front_zk_op", "d")], "tag_id string, line_name string, column_name string, description string")
    lines = spark.createDataFrame([(7, "LINE-A")], "line_id bigint, line_name string")
    src, folder = f"{scratch}/src", f"{scratch}/landing"
    first = [_payload(1, D(2026, 1, 1, 1), {"T2": {"2026/01/01 00:00:01": 1.0, "2026/01/01 00:00:02": 2.0}})]
    spark.createDataFrame(first, schema).write.mode("append").parquet(src)
    start_payload_landing(spark, src, folder, tag_map, lines, max_files_per_trigger=1).awaitTermination()
    assert sorted(r.num_value for r in read_readings(spark, folder).collect()) == [1.0, 2.0]
    later = [
        _payload(2, D(2026, 1, 1, 2), {"T2": {"2026/01/01 00:00:01": 5.0}}),
        (3, "LINE-A", D(2026, 1, 1, 0), D(2026, 1, 1, 0, 0, 30), D(2026, 1, 1, 3), '{"Result":{"T2":'),
    ]
    spark.createDataFrame(later, schema).write.mode("append").parquet(src)
    start_payload_landing(spark, src, folder, tag_map, lines, max_files_per_trigger=1).awaitTermination()
    got = [(r.dt.second, r.num_value) for r in read_readings(spark, folder).collect()]
    assert got == [(1, 5.0)]
    quarantine = spark.read.parquet(f"{folder}/quarantine").collect()
    assert [r.payload_id for r in quarantine] == [3]
