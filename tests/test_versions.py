"""A versioned table changes all at once and keeps its earlier versions."""

import pytest
from pyspark.sql.types import StructType

from linecap.operators.versions import VersionedTable

SCHEMA = "id bigint, value string, line_id bigint, day date"


def _rows(spark, *rows):
    return spark.createDataFrame(list(rows), "id bigint, value string, line_id bigint, day string").selectExpr("id", "value", "line_id", "date(day) AS day")


def _read(table, version=None):
    return sorted((r.id, r.value) for r in table.read(version).collect())


def test_partitions_change_together(spark, scratch, monkeypatch):
    table = VersionedTable(spark, f"{scratch}/table", StructType.fromDDL(SCHEMA), ("line_id", "day"))
    first = _rows(spark, (1, "a", 1, "2024-01-01"), (2, "a", 1, "2024-01-02"), (3, "a", 2, None), (4, "a", 2, "2024-01-01"))
    table.create(first)
    old = [(1, "a"), (2, "a"), (3, "a"), (4, "a")]
    assert _read(table) == old
    # One partition gets other rows, one (without a day) too, one becomes empty, and one is not named as changed.
    new = _rows(spark, (1, "b", 1, "2024-01-01"), (5, "b", 1, "2024-01-01"), (3, "b", 2, None), (4, "b", 2, "2024-01-01"))
    changed = _rows(spark, (0, "", 1, "2024-01-01"), (0, "", 1, "2024-01-02"), (0, "", 2, None))

    def stop(*_):
        raise RuntimeError("stopped")

    # The rows are written, but the job stops before the version is listed.
    with monkeypatch.context() as m:
        m.setattr("linecap.operators.versions.join_null_safe", lambda a, b, k, how="left": stop() if how == "left" else a)
        with pytest.raises(RuntimeError):
            table.replace(new, changed)
    assert _read(table) == old
    table.replace(new, changed)
    assert _read(table) == [(1, "b"), (3, "b"), (4, "a"), (5, "b")]
    assert _read(table, 1) == old
    table.replace(new, changed.limit(0))
    assert _read(table) == [(1, "b"), (3, "b"), (4, "a"), (5, "b")]


def test_table_may_begin_empty(spark, scratch):
    table = VersionedTable(spark, f"{scratch}/table", StructType.fromDDL(SCHEMA), ("line_id", "day"))
    row = _rows(spark, (1, "a", 1, "2024-01-01"))
    table.create(row.limit(0))
    assert _read(table) == []
    table.replace(row, row)
    assert _read(table) == [(1, "a")]
