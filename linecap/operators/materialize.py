"""Reliable stage boundaries.

Sliced scans read their input twice (rows and per-slice summary), so a long
chain of them grows the plan and its recomputation. Stages therefore end by
writing their result as Parquet into the cluster's shared checkpoint folder
(``spark.checkpoint.dir``) and reading it back: the next stage plans from the
written table, a lost executor costs only its own stage, and the result is
computed once (an RDD checkpoint would compute it twice) and stored columnar.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from linecap.session import shared_root


def _write(df: DataFrame) -> str:
    path = f"{shared_root(df.sparkSession)}/linecap-stage-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return path


def checkpointed(df: DataFrame) -> DataFrame:
    """Write ``df`` to a new folder under the checkpoint folder and continue
    from the written copy."""
    return df.sparkSession.read.parquet(_write(df))


class Stages:
    """Written stages of one job that are deleted once what follows them is written.

    Only folders that this object wrote are ever deleted.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.paths: dict[int, tuple[DataFrame, str]] = {}

    def write(self, df: DataFrame) -> DataFrame:
        path = _write(df)
        table = self.spark.read.parquet(path)
        self.paths[id(table)] = table, path
        return table

    def tables(self) -> list[DataFrame]:
        """The stages not yet deleted."""
        return [table for table, _ in self.paths.values()]

    def drop(self, *tables: DataFrame | None) -> None:
        """Delete stages that nothing will read again. Other tables are left alone."""
        for table in tables:
            _, path = self.paths.pop(id(table), (None, None))
            if path:
                folder = self.spark._jvm.org.apache.hadoop.fs.Path(path)
                folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(folder, True)
