"""Payload validation, strict typing, fetch order and landing.

The tag ids, line names and bodies below are made up for the tests.
"""

import json
from datetime import datetime as D

import pytest
from linecap.streaming.landing import read_fetched_readings, start_payload_landing

PAYLOADS = "payload_id bigint, line_name string, chunk_start timestamp_ntz, chunk_end timestamp_ntz, fetched_at timestamp_ntz, body string"
START, END = D(2026, 1, 1, 0, 0, 0), D(2026, 1, 1, 0, 0, 20)


def _body(result):
    return json.dumps({"Result": result})


def _dictionary(spark):
    tag_map = spark.createDataFrame(
        [
            ("T1", "LINE-A", "front_norm_name", "d"),
            ("T2", "LINE-A", "front_zk_op", "d"),
            ("T3", "LINE-A", "status", "d"),
            ("T9", "LINE-A", None, "spare"),
            ("T2", "LINE-B", "front_zk_mc", "other line"),
        ],
        "tag_id string, line_name string, column_name string, description string",
    )
    lines = spark.createDataFrame([(7, "LINE-A"), (8, "LINE-B")], "line_id bigint, line_name string")
    return tag_map, lines


def test_streamed_chunk_that_comes_back_empty_loses_its_readings(spark, scratch):
    tag_map, lines = _dictionary(spark)
    early, late = _body({"T2": {"2026/01/01 00:00:00": 1.0}}), _body({})
    for i, body in ((1, early), (2, late)):
        fetched = [(i, "LINE-A", START, END, D(2026, 1, 1, i), body), (i + 10, "LINE-B", START, END, D(2026, 1, 1, i), early)]
        spark.createDataFrame(fetched, PAYLOADS).write.mode("append").parquet(f"{scratch}/source")
        start_payload_landing(spark, f"{scratch}/source", f"{scratch}/landed", tag_map, lines).awaitTermination()
        got = read_fetched_readings(spark, f"{scratch}/landed").collect()
        assert {(r.line_id, r.fetched_at.hour) for r in got} == ({(7, 1), (8, 1)} if i == 1 else {(8, 2)})
