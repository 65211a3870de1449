"""Streaming queries: landing streams and the continuously refreshed report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linecap.operators.fill_state import day_states, fill_state, merged_states
from linecap.operators.materialize import checkpointed
from linecap.plans.incremental import refresh, to_stored
from linecap.session import run_folder
from linecap.settings import TAG_COLUMNS
from linecap.sources import tables
from linecap.sources.payloads import pivot_readings
from linecap.streaming.landing import (
    read_fetched_readings,
    read_frames,
    read_readings,
    start_payload_landing,
    start_sensor_landing,
)


def sensor_stream_landing(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Stream the landed sensor rows into a deduplicated frame table and return
    it once every available row has been consumed. A run with the ``folder`` of an
    earlier one resumes it."""
    folder = folder or run_folder(spark, "sensor-stream")
    start_sensor_landing(spark, base, folder, file_glob="sensor_frames.parquet*").awaitTermination()
    return read_frames(spark, folder)


def payload_stream_landing(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Stream raw payloads into typed readings (unusable ones quarantined) and
    return the readings once every available payload has been consumed. A run with
    the ``folder`` of an earlier one resumes it."""
    folder = folder or run_folder(spark, "payload-stream")
    start_payload_landing(
        spark,
        base,
        folder,
        tables.tag_map(spark, base),
        tables.lines(spark, base),
        file_glob="tag_payloads.parquet*",
    ).awaitTermination()
    return read_readings(spark, folder)


def frames_of_readings(readings: DataFrame) -> DataFrame:
    """Landed readings as sensor-frame rows, ingested when they were fetched (one
    row per line, second and fetch)."""
    wide = pivot_readings(readings, TAG_COLUMNS, ("line_id", "dt", "fetched_at"))
    return wide.withColumnRenamed("fetched_at", "ingested_at")


def latest_version(spark: SparkSession, folder: str, upto: int) -> DataFrame:
    v = spark.read.parquet(f"{folder}/reports").where(F.col("version") <= upto).agg(F.max("version")).first()[0]
    return spark.read.parquet(f"{folder}/reports/version={v}")


def streaming_refresh(spark: SparkSession, base: str, folder: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the report current while payloads arrive.

    Each micro-batch lands its payloads, adds their readings to the sensor
    history and refreshes the report from each line's resume point; version
    ``n + 1`` of the report is written by batch ``n`` from version ``n`` or the
    last one before it, so a replayed batch rewrites the same version. A run with the ``folder``
    of an earlier one resumes it: the stored report and the fill state of the sensor history
    are taken over once, when the folder is new.
    """
    folder = folder or run_folder(spark, "streaming-refresh")
    lines, tag_map = tables.lines(spark, base), tables.tag_map(spark, base)
    sensors = tables.sensor_frames(spark, base)
    to_stored(tables.batch_reports(spark, base)).write.mode("ignore").parquet(f"{folder}/reports/version=0")
    fill_state(sensors).write.mode("ignore").parquet(f"{folder}/fill_state")
    front = tables.control_records(spark, base, "front")
    behind = tables.control_records(spark, base, "behind")

    def on_batch(batch_id: int) -> None:
        stored = latest_version(spark, folder, batch_id).drop("version")
        readings = frames_of_readings(read_fetched_readings(spark, folder))
        landed = checkpointed(readings.select("line_id", "dt", *TAG_COLUMNS, "ingested_at"))
        state = merged_states(spark.read.parquet(f"{folder}/fill_state"), day_states(landed))
        history = sensors.unionByName(landed, allowMissingColumns=True)
        merged = refresh(stored, lines, tag_map, history, front, behind, state=state)
        merged.write.mode("overwrite").parquet(f"{folder}/reports/version={batch_id + 1}")

    start_payload_landing(
        spark, base, folder, tag_map, lines, max_files_per_trigger, on_batch=on_batch, file_glob="tag_payloads.parquet*"
    ).awaitTermination()
    last = spark.read.parquet(f"{folder}/reports").agg(F.max("version")).first()[0]
    return spark.read.parquet(f"{folder}/reports/version={last}")
