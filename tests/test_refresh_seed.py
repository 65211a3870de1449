"""A refresh keeps tags that are reported on change alone."""

from datetime import datetime

from pyspark.sql import functions as F

from linecap.plans.incremental import refresh, to_stored, write_report
from linecap.settings import TAG_COLUMNS
from linecap.sources import tables

HOUR = 3600


def _frames(spark):
    """Made-up history of one line over 20 hours: widths and weights every 30 s,
    status and speeds in the first second alone, specs when they change."""
    at = F.col("id") * 30
    change = F.when(at == 0, "A").when(at == 3 * HOUR, "B").when(at == 19 * HOUR, "C")
    first = at == 0
    reading = 400 + F.pmod(F.col("id"), F.lit(7)) / 10
    values = {c: reading for c in TAG_COLUMNS}
    values |= {"front_norm_name": change, "behind_norm_name": change, "control": F.when(first, True), "status": F.when(first, True)}
    values |= {c: F.when(first, 20.0) for c in TAG_COLUMNS if "velocity" in c}
    dt = F.expr("TIMESTAMP_NTZ'2026-03-01 00:00:00'") + F.make_dt_interval(secs=at.cast("decimal(18,6)"))
    df = spark.range(20 * 120).select(F.lit(1).cast("bigint").alias("line_id"), dt.alias("dt"), *[v.cast(tables.frame_type(c)).alias(c) for c, v in values.items()])
    return df.withColumn("ingested_at", F.col("dt")).select(*tables.SENSOR_FRAME_COLUMNS)


def test_refresh_in_steps_equals_one_run(spark, small, scratch):
    lines = tables.lines(spark, small).limit(1).withColumns({"line_id": F.lit(1).cast("bigint"), "has_tags": F.lit(True)})
    front, behind = (tables.control_records(spark, small, s).limit(0) for s in ("front", "behind"))
    frames = write_report(_frames(spark), f"{scratch}/frames")
    empty = to_stored(tables.batch_reports(spark, small).limit(0))
    run = lambda stored, rows, name: write_report(refresh(stored, lines, None, rows, front, behind), f"{scratch}/{name}")
    full = run(empty, frames, "full")
    part = run(empty, frames.where(F.col("dt") < F.lit(datetime(2026, 3, 1, 18, 50)).cast("timestamp_ntz")), "part")
    done = run(part, frames, "done")
    starts = lambda df: sorted((r[0], r[1]) for r in df.select("behind_norm_name", "behind_start_datetime").collect())
    assert [s for s, _ in starts(full)] == ["A", "B", "C"]
    assert starts(done) == starts(full)


def test_columns_without_values_keep_their_type(spark, scratch):
    rows = spark.range(1).select(*[F.lit(None).cast("int").alias(c) if c in TAG_COLUMNS else F.lit("2026-03-01").cast("timestamp_ntz").alias(c) if c != "line_id" else F.col("id").alias(c) for c in tables.SENSOR_FRAME_COLUMNS])
    rows.write.parquet(f"{scratch}/sensor_frames.parquet")
    assert dict(tables.sensor_frames(spark, scratch).dtypes)["front_norm_name"] == "string"
