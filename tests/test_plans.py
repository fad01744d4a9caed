"""Physical plans: filters reach the Parquet scan, columns are pruned, the
batch reports stay on the JVM, and speed fines never shuffle."""

import pytest

from roadwatch.operators import trips
from roadwatch.plans import accidents, average_speed, feed, speeding, summaries
from roadwatch.sources.tables import lines_in, reports_in

PYTHON_NODES = ["BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"]


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_speed_fines_is_a_pruned_filtered_scan(spark, tables):
    text = plan(speeding.speed_fines(reports_in(spark, tables)))
    assert "Exchange" not in text
    assert "GreaterThan(spd,90)" in text
    assert "ReadSchema: struct<time:int,vid:int,spd:int,xway:int,dir:int,seg:int>" in text


def test_zone_filter_reaches_the_scan(spark, tables):
    text = plan(average_speed.avg_speed_fines(reports_in(spark, tables)))
    assert "GreaterThanOrEqual(seg,52)" in text and "LessThanOrEqual(seg,56)" in text
    assert "lane" not in text.split("ReadSchema:")[1].split("\n")[0]


@pytest.mark.parametrize(
    "build",
    [
        lambda r, ln: speeding.speed_fines(r),
        lambda r, ln: average_speed.avg_speed_fines(r),
        lambda r, ln: accidents.accidents(r),
        lambda r, ln: accidents.accidents_consecutive(r),
        lambda r, ln: trips.trip_summary(r),
        lambda r, ln: summaries.vehicle_violation_summary(r),
        lambda r, ln: feed.parse_report_lines(ln),
    ],
)
def test_batch_reports_run_without_python(spark, tables, build):
    text = plan(build(reports_in(spark, tables), lines_in(spark, tables)))
    assert not [n for n in PYTHON_NODES if n in text]


def test_sessions_do_not_sort_whole_keys(spark, tables):
    # Every window over reports is partitioned by a time bucket besides the key.
    text = plan(trips.trip_sessions(reports_in(spark, tables)))
    row_windows = [line for line in text.split("\n") if "Window [" in line and "lag(time" in line]
    assert row_windows and all("_bucket" in line for line in row_windows)


def test_look_back_shuffles_points_once(spark, tables):
    df = accidents.count_windows_report(reports_in(spark, tables))
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString()
    assert "isFinalPlan=true" in final and "ReusedExchange" in final


def test_stop_rule_orders_stopped_reports_in_time_buckets(spark, tables):
    text = plan(accidents.accidents_consecutive(reports_in(spark, tables)))
    row_windows = [line for line in text.split("\n") if "Window [" in line and "collect_list(_elem" in line]
    assert row_windows and all("_bucket" in line for line in row_windows)
    # Scans that feed those windows read stopped reports only.
    assert "EqualTo(spd,0)" in text
