"""Typed readers of the landed Parquet tables.

Each reader selects only the columns the report needs, so Catalyst prunes the
scan; filters applied later are pushed into the Parquet reader.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linecap.settings import BOOL_COLUMNS, SPEC_COLUMNS, TAG_COLUMNS, frame_tags

SENSOR_FRAME_COLUMNS = ("line_id", "dt", *TAG_COLUMNS, "ingested_at")


def table_path(base: str, name: str) -> str:
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base, name))


def frame_type(column: str) -> str:
    if column == "line_id":
        return "bigint"
    if column in ("dt", "ingested_at"):
        return "timestamp_ntz"
    return "string" if column in SPEC_COLUMNS else "boolean" if column in BOOL_COLUMNS else "double"


def sensor_frames(spark: SparkSession, base: str) -> DataFrame:
    """Landed sensor rows in their declared types: a column without any value may
    have been stored in another one. Measuring channels beyond the usual ones are read if there are any."""
    rows = read_table(spark, base, "sensor_frames")
    return rows.select(*[F.col(c).cast(frame_type(c)).alias(c) for c in ("line_id", "dt", *frame_tags(rows.columns), "ingested_at")])


def lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "lines").select("line_id", "line_name", "plant", "description", "has_tags")


def tag_map(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "tag_map").select("tag_id", "line_name", "column_name", "description")


def tag_payloads(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "tag_payloads").select(
        "payload_id", "line_name", "chunk_start", "chunk_end", "fetched_at", "body"
    )


def control_records(spark: SparkSession, base: str, station: str) -> DataFrame:
    """Raw control records of one station (``front`` or ``behind``)."""
    df = read_table(spark, base, f"control_{station}")
    return df.select(
        "id",
        F.col("line_no").cast("bigint").alias("line_no"),
        "start_time",
        "end_time",
        "std1",
        "std2",
        F.col("spec").cast("string").alias("spec"),
    )


def batch_reports(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "batch_reports")
