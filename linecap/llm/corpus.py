"""Readers of the corpus tables and small column helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linecap.sources.tables import table_path

#: The six characters that separate words: space and the controls 0x09 to 0x0D.
WORD_SPACE = " \t\n\x0b\x0c\r"
#: Rows that a worker turns into results at a time.
SLICE_ROWS = 250


def corpus_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base, name))


def fold(key: str, folds: int = 5) -> Column:
    """A stable fold number of a row: CRC-32 of the key's text modulo ``folds``."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def words_of(text: Column) -> Column:
    """The words of a text: maximal runs without a separating character."""
    spaced = F.translate(text, WORD_SPACE, " " * len(WORD_SPACE))
    return F.filter(F.split(spaced, " "), lambda w: w != "")


def mapped_columns(batch: pa.RecordBatch, added: dict[str, pa.Array]) -> pa.RecordBatch:
    """A batch with columns added at its end in place of those of the same names."""
    kept = {n: c for n, c in zip(batch.schema.names, batch.columns) if n not in added}
    return pa.RecordBatch.from_pydict(kept | added)


def in_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of some batches in smaller ones, so that results as long as the texts are
    handed on before the next ones are made."""
    for batch in batches:
        for at in range(0, len(batch), SLICE_ROWS):
            yield batch.slice(at, SLICE_ROWS)
