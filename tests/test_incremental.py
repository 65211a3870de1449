"""A refresh of the stored report is idempotent and keeps storage keys."""

import os

from linecap.plans.incremental import refresh, to_stored, write_report
from linecap.sources import tables


def _inputs(spark, base):
    return (
        tables.lines(spark, base),
        tables.tag_map(spark, base),
        tables.sensor_frames(spark, base),
        tables.control_records(spark, base, "front"),
        tables.control_records(spark, base, "behind"),
    )


def test_rerun_changes_nothing(spark, small, scratch):
    stored = write_report(to_stored(tables.batch_reports(spark, small)), f"{scratch}/stored")
    once = write_report(refresh(stored, *_inputs(spark, small)), f"{scratch}/once")
    twice = write_report(refresh(once, *_inputs(spark, small)), f"{scratch}/twice")
    assert once.count() >= stored.count()
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
    keys = once.select("pk").distinct().count()
    assert keys == once.count()
    kept = stored.select("pk", "id").join(once.select("pk", "id"), ["pk", "id"]).count()
    assert kept == stored.count()


def test_refresh_from_empty_equals_full_run(spark, small, scratch):
    from linecap.plans.report import quality_report

    lines, tag_map, frames, front, behind = _inputs(spark, small)
    empty = to_stored(tables.batch_reports(spark, small).limit(0))
    merged = write_report(refresh(empty, lines, tag_map, frames, front, behind), f"{scratch}/merged")
    full = quality_report(frames, front, behind)
    cols = full.columns
    assert merged.select(*cols).exceptAll(full).count() == 0
    assert full.exceptAll(merged.select(*cols)).count() == 0


def test_export_round_trip(spark, small, scratch):
    from linecap.plans.incremental import export_report
    from linecap.plans.report import quality_report

    rep = quality_report(
        tables.sensor_frames(spark, small),
        tables.control_records(spark, small, "front"),
        tables.control_records(spark, small, "behind"),
    )
    back = export_report(rep, f"{scratch}/export")
    assert back.exceptAll(rep).count() == 0 and rep.exceptAll(back).count() == 0
    assert os.path.isdir(f"{scratch}/export/line_id=1")
