"""A sensor's day is judged where the day's rows are, without a row per tag and second."""

from linecap.plans.monitoring import sensor_health
from tests.test_grid_scale import _frames


def test_silences_are_found_before_tags_become_rows(spark):
    plan = sensor_health(_frames(spark, [(0, "A", 9.0, True), (5, "A", 9.0, False)]))._jdf.queryExecution().executedPlan().toString()
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert windows and not any("column_name" in line for line in windows)
