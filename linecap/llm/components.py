"""Connected components of a link table by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linecap.operators.materialize import Stages


def _stars(edges: DataFrame, large: bool) -> DataFrame:
    """Link each node's larger (or smaller) neighbours, and itself, to its least one."""
    both = edges.select(F.col("a").alias("n"), F.col("b").alias("m")).union(edges.select("b", "a"))
    near = both if large else both.where("m < n")
    least = near.groupBy("n").agg(F.min("m").alias("low")).withColumn("low", F.least("low", "n"))
    linked = near.where("m > n") if large else near
    moved = linked.join(least, "n").select(F.col("m").alias("a"), F.col("low").alias("b"))
    own = least.select(F.col("n").alias("a"), F.col("low").alias("b"))
    return (moved if large else moved.union(own)).where("a != b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``a`` and the least node ``b`` that it reaches over ``links`` (``a``, ``b``), for all
    nodes but the least ones. Both directions of a link count."""
    stages = Stages(links.sparkSession)
    edges = stages.write(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        before, edges = edges, stages.write(_stars(_stars(edges, large=True), large=False))
        stages.drop(before)
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges
        state = now
