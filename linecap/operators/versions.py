"""Partitioned Parquet tables whose changes take effect all at once.

Replacing partitions in place leaves a table half old and half new if the job stops between
two of them. Here new partitions are written beside the old ones, and a version list says
which folder holds each partition now. A change takes effect with the one small file that
adds it to the list. Until then, readers see the table as it was; what a stopped job
left behind is never read. Older versions stay readable.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from linecap.operators.sizing import join_null_safe


@dataclass(frozen=True)
class VersionedTable:
    """A table in the folder ``path`` with rows of ``schema``, partitioned by ``keys`` (which may be NULL)."""

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str]

    def _versions(self) -> DataFrame:
        fields = [self.schema[k] for k in self.keys]
        listed = StructType([*fields, StructField("folder", StringType()), StructField("version", LongType())])
        return self.spark.read.schema(listed).parquet(f"{self.path}/versions")

    def _add(self, rows: DataFrame, changed: DataFrame, version: int) -> None:
        folder = f"part-{uuid.uuid4().hex}"
        rows.select(*self.schema.names).write.partitionBy(*self.keys).parquet(f"{self.path}/rows/folder={folder}")
        filled = rows.select(*self.keys).distinct().withColumn("folder", F.lit(folder))
        # One file, so that the version is there as a whole or not at all.
        join_null_safe(changed, filled, self.keys).repartition(1).write.parquet(f"{self.path}/versions/version={version}")

    def create(self, rows: DataFrame) -> None:
        """Write the first version, which may be empty."""
        self._add(rows, rows.select(*self.keys).distinct(), 1)

    def replace(self, rows: DataFrame, changed: DataFrame) -> None:
        """Make a version in which the partitions that ``changed`` lists hold what ``rows`` has of
        them, possibly nothing. Of two jobs that do so at once, the later one fails."""
        changed = changed.select(*self.keys).distinct()
        if not changed.isEmpty():
            last = self._versions().agg(F.max("version")).first()[0] or 1
            self._add(join_null_safe(rows, changed, self.keys, "left_semi"), changed, last + 1)

    def read(self, version: int | None = None) -> DataFrame:
        """The table as of its latest version, or of an earlier one."""
        listed = self._versions()
        if version is not None:
            listed = listed.where(F.col("version") <= version)
        now = listed.groupBy(*self.keys).agg(F.max(F.struct("version", "folder")).alias("x")).select(*self.keys, "x.folder")
        stored = self.spark.read.schema(StructType([*self.schema, StructField("folder", StringType())])).parquet(f"{self.path}/rows")
        return join_null_safe(stored, now.where("folder IS NOT NULL"), [*self.keys, "folder"], "left_semi").select(*self.schema.names)
