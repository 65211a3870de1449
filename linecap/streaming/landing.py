"""Streaming landing of sensor rows and tag payloads.

Both jobs use ``foreachBatch`` and are idempotent per micro-batch: a batch
writes its input into a folder named by its batch id (overwritten on replay)
and then recomputes only the partitions it touched from everything landed so
far, replacing them with dynamic partition overwrite. A restart resumes from
the stream checkpoint; replaying a batch that had partly written gives the
same tables. Late rows simply touch their (older) partition again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linecap.operators.frames import dedup_frames
from linecap.operators.sizing import join_small, partitions_for
from linecap.settings import TAG_COLUMNS
from linecap.sources.payloads import quarantined, typed_readings_with_origin, with_validity

FRAME_COLUMNS = ("line_id", "dt", *TAG_COLUMNS, "ingested_at")


def _overwrite_partitions(df: DataFrame, path: str, cols: list[str]) -> None:
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*cols).parquet(path)


def _file_stream(spark, source, columns, max_files_per_trigger, file_glob) -> DataFrame:
    if file_glob:
        source = f"{source}/{file_glob}"
    reader = spark.readStream.schema(spark.read.parquet(source).select(*columns).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source).select(*columns)


def merge_sensor_batch(batch: DataFrame, batch_id: int, folder: str) -> None:
    """Land one micro-batch of sensor rows and refresh the touched line-days of
    the deduplicated frame table."""
    spark = batch.sparkSession
    raw = batch.select(*FRAME_COLUMNS).withColumn("day", F.to_date("dt"))
    raw.write.mode("overwrite").partitionBy("line_id", "day").parquet(f"{folder}/raw/batch_id={batch_id}")
    touched = spark.read.parquet(f"{folder}/raw/batch_id={batch_id}").select("line_id", "day").distinct()
    history = spark.read.parquet(f"{folder}/raw")
    rows = join_small(history, touched, ["line_id", "day"], "left_semi")
    # Dealt by day, rows are shuffled and sorted once for both merging and writing, and a day is one file.
    rows = rows.repartition(partitions_for(spark, rows.count()), "line_id", "day")
    merged = dedup_frames(rows, keys=("line_id", "day", "dt"))
    _overwrite_partitions(merged.select(*FRAME_COLUMNS, "day"), f"{folder}/frames", ["line_id", "day"])


def start_sensor_landing(
    spark: SparkSession,
    source: str,
    folder: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    file_glob: str | None = None,
    on_batch=None,
) -> StreamingQuery:
    """Stream landed sensor files of the folder ``source`` (optionally only
    files, or folders of part files, matching ``file_glob``) into ``folder/frames``, one row per line and
    second, keeping the checkpoint in ``folder/checkpoint``. ``on_batch(batch_id)`` runs after each landed micro-batch."""
    stream = _file_stream(spark, source, FRAME_COLUMNS, max_files_per_trigger, file_glob)

    def run(df: DataFrame, i: int) -> None:
        merge_sensor_batch(df, i, folder)
        if on_batch is not None:
            on_batch(i)

    w = stream.writeStream.foreachBatch(run).option("checkpointLocation", f"{folder}/checkpoint")
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.start()


def read_frames(spark: SparkSession, folder: str, *more: str) -> DataFrame:
    """The deduplicated frames; ``more`` may name ``day``, by which they are stored."""
    return spark.read.parquet(f"{folder}/frames").select(*FRAME_COLUMNS, *more)


def read_landed_batch(spark: SparkSession, folder: str, batch_id: int) -> DataFrame:
    """The sensor rows of one micro-batch as they came."""
    rows = spark.read.parquet(f"{folder}/raw/batch_id={batch_id}").select(*FRAME_COLUMNS)
    return rows.withColumn("line_id", F.col("line_id").cast("bigint"))


def chunk_id():
    """A short stable id of a chunk (line, start, end) used as partition value."""
    key = F.concat_ws("|", F.col("line_name"), F.col("chunk_start").cast("string"), F.col("chunk_end").cast("string"))
    return F.substring(F.sha2(key, 256), 1, 16)


PAYLOAD_COLUMNS = ("payload_id", "line_name", "chunk_start", "chunk_end", "fetched_at", "body")


def merge_payload_batch(
    batch: DataFrame, batch_id: int, folder: str, tag_map: DataFrame, lines: DataFrame
) -> None:
    """Land one micro-batch of payloads: quarantine unusable ones, log the rest
    and rebuild the readings of every chunk the batch fetched again."""
    spark = batch.sparkSession
    p = batch.select(*PAYLOAD_COLUMNS)
    quarantined(p).write.mode("overwrite").parquet(f"{folder}/quarantine/batch_id={batch_id}")
    valid = with_validity(p).where("valid").select(*PAYLOAD_COLUMNS).withColumn("chunk_id", chunk_id())
    valid.write.mode("overwrite").parquet(f"{folder}/payloads/batch_id={batch_id}")
    touched = spark.read.parquet(f"{folder}/payloads/batch_id={batch_id}").select("chunk_id").distinct()
    log = spark.read.parquet(f"{folder}/payloads").drop("batch_id")
    chunks = join_small(log, touched, ["chunk_id"], "left_semi")
    readings = typed_readings_with_origin(chunks.drop("chunk_id"), tag_map, lines).withColumn("chunk_id", chunk_id())
    _overwrite_partitions(readings.drop("line_name", "chunk_start", "chunk_end"), f"{folder}/readings", ["chunk_id"])


def start_payload_landing(
    spark: SparkSession,
    source: str,
    folder: str,
    tag_map: DataFrame,
    lines: DataFrame,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    on_batch=None,
    file_glob: str | None = None,
) -> StreamingQuery:
    """Stream payload files of the folder ``source``; ``on_batch(batch_id)``
    runs after each landed micro-batch (used to refresh the report)."""
    stream = _file_stream(spark, source, PAYLOAD_COLUMNS, max_files_per_trigger, file_glob)

    def run(df: DataFrame, i: int) -> None:
        merge_payload_batch(df, i, folder, tag_map, lines)
        if on_batch is not None:
            on_batch(i)

    w = stream.writeStream.foreachBatch(run).option("checkpointLocation", f"{folder}/checkpoint")
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.start()


READING_SCHEMA = (
    "line_id bigint, column_name string, dt timestamp_ntz, str_value string, num_value double, "
    "bool_value boolean, fetched_at timestamp_ntz, payload_id bigint"
)


def read_fetched_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Landed readings with the time they were fetched: one row per line, column
    and second; where chunks overlap, the later fetch wins.

    Only readings of each chunk's last usable payload count, so a chunk that came
    back without readings no longer shows those of an earlier fetch.
    """
    order = F.struct("fetched_at", "payload_id")
    log = spark.read.parquet(f"{folder}/payloads").select("chunk_id", "fetched_at", "payload_id")
    last = log.groupBy("chunk_id").agg(F.max(order).alias("_w")).select("_w.payload_id")
    r = spark.read.schema(READING_SCHEMA).parquet(f"{folder}/readings").join(last, "payload_id", "left_semi")
    return r.groupBy("line_id", "column_name", "dt").agg(
        F.max_by(F.struct("str_value", "num_value", "bool_value", "fetched_at"), order).alias("_v")
    ).select("line_id", "column_name", "dt", "_v.*")


def read_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Landed readings, one row per line, column and second."""
    return read_fetched_readings(spark, folder).drop("fetched_at")
