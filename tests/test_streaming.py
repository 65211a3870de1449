"""Streaming landing survives a stop and late rows, and equals the batch result."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from linecap.operators.frames import dedup_frames
from linecap.sources import tables
from linecap.plans.incremental import compare_reports
from linecap.streaming.landing import read_frames, start_sensor_landing
from linecap.streaming.refresh import streaming_refresh


def test_sensor_landing_restart_and_late_rows(spark, small, scratch):
    raw = tables.sensor_frames(spark, small)
    # Land the rows as three files in ingestion order; the last one is held back.
    ordered = raw.withColumn("_part", F.ntile(3).over(Window.orderBy("ingested_at")))
    src = f"{scratch}/source"
    for i in (1, 2):
        ordered.where(F.col("_part") == i).drop("_part").coalesce(1).write.mode("append").parquet(src)
    folder = f"{scratch}/landing"
    start_sensor_landing(spark, src, folder, max_files_per_trigger=1).awaitTermination()
    first = read_frames(spark, folder).count()
    ordered.where(F.col("_part") == 3).drop("_part").coalesce(1).write.mode("append").parquet(src)
    start_sensor_landing(spark, src, folder, max_files_per_trigger=1).awaitTermination()
    got = read_frames(spark, folder)
    want = dedup_frames(raw).select(*got.columns)
    assert first <= got.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    assert got.groupBy("line_id", "dt").count().where("count > 1").count() == 0


def test_a_landed_day_is_one_file(spark, small, scratch):
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, "false")
    try:
        start_sensor_landing(spark, small, scratch, file_glob="sensor_frames.parquet*").awaitTermination()
    finally:
        spark.conf.unset(setting)
    files = read_frames(spark, scratch, "day").select("line_id", "day", F.input_file_name().alias("file")).distinct()
    assert files.groupBy("line_id", "day").count().where("count > 1").count() == 0


def test_refresh_resumes_after_a_stop_between_two_batches(spark, small, scratch):
    for name in ("lines", "tag_map", "batch_reports", "sensor_frames", "control_front", "control_behind"):
        tables.read_table(spark, small, name).write.parquet(f"{scratch}/{name}.parquet")
    payloads = tables.tag_payloads(spark, small).withColumn("_half", F.ntile(2).over(Window.orderBy("fetched_at", "payload_id")))
    land = lambda half: payloads.where(F.col("_half") == half).drop("_half").coalesce(1).write.mode("append").parquet(f"{scratch}/tag_payloads.parquet")
    land(1)
    half = streaming_refresh(spark, scratch, f"{scratch}/stopped").count()
    land(2)
    resumed = streaming_refresh(spark, scratch, f"{scratch}/stopped")
    at_once = streaming_refresh(spark, scratch, f"{scratch}/unbroken", max_files_per_trigger=1)
    assert resumed.count() >= half
    assert compare_reports(resumed, at_once).collect() == []
    again = streaming_refresh(spark, scratch, f"{scratch}/stopped")
    assert again.exceptAll(resumed).count() == 0 and again.count() == resumed.count()
