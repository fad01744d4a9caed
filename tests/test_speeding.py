import pytest

from roadwatch.operators import filters
from roadwatch.plans import speeding
from roadwatch.sources.tables import reports_in
from tests.conftest import bag, duck, reports_df, same_as_sql


def test_speed_fines_edges(spark):
    rows = [(0, 1, 90, 0, 1, 0, 0, 1000), (0, 2, 91, 0, 1, 0, 0, 1000), (30, 2, 100, 0, 1, 0, 0, 1000),
            (30, 2, 100, 0, 1, 0, 0, 1000), (60, 3, None, 0, 1, 0, 0, 1000), (90, 4, 127, 0, None, 0, 0, 1000)]
    got = bag(speeding.speed_fines(reports_df(spark, rows)).collect())
    assert got == bag([(0, 2, 0, 0, 0, 91), (30, 2, 0, 0, 0, 100), (30, 2, 0, 0, 0, 100), (90, 4, 0, 0, 0, 127)])


@pytest.mark.parametrize("name", ["sf", "odd"])
def test_speed_fines_match_sql(spark, tables, odd_tables, name):
    folder = tables if name == "sf" else odd_tables
    con = duck(folder)
    reports = reports_in(spark, folder)
    assert same_as_sql(speeding.speed_fines(reports), con, speeding.SPEED_FINES_SQL) > 0
    same_as_sql(filters.speeding_reports(reports), con, filters.SPEEDING_REPORTS_SQL)
    same_as_sql(filters.fine_records(reports), con, filters.FINE_RECORDS_SQL)
    same_as_sql(filters.zone_reports(reports), con, filters.ZONE_REPORTS_SQL)
    same_as_sql(filters.stopped_reports(reports), con, filters.STOPPED_REPORTS_SQL)
    same_as_sql(speeding.speeders_per_hour(reports), con, speeding.SPEEDERS_PER_HOUR_SQL)
    same_as_sql(speeding.top_speeders(reports), con, speeding.TOP_SPEEDERS_SQL)


def test_top_speeders_keeps_ties(spark):
    rows = [(t, v, 95, 0, 1, 0, 0, 10) for v, n in [(1, 3), (2, 2), (3, 2), (4, 1)] for t in range(n)]
    got = {r.vid: r.rank for r in speeding.top_speeders(reports_df(spark, rows), k=2).collect()}
    assert got == {1: 1, 2: 2, 3: 2}


def test_distinct_speeders_estimate_is_close(spark, tables):
    con = duck(tables)
    exact = dict(
        ((x, d), (f, v))
        for x, d, f, v in con.execute(
            "SELECT xway, dir, COUNT(*), COUNT(DISTINCT vid) FROM position_reports WHERE spd > 90 GROUP BY 1, 2"
        ).fetchall()
    )
    rows = speeding.distinct_speeders_approx(reports_in(spark, tables)).collect()
    assert len(rows) == len(exact)
    for r in rows:
        fines, vehicles = exact[(r.xway, r.dir)]
        assert r.fines == fines
        assert abs(r.est_vehicles - vehicles) <= max(0.05 * vehicles, 0.5)
        assert 1 <= r.est_vehicles <= fines


def test_with_event_time_is_utc_seconds(spark):
    reports = reports_df(spark, [(0, 1, 50, 0, 1, 0, 0, 10), (10799, 1, 50, 0, 1, 0, 0, 10)])
    for zone in ["America/New_York", "UTC"]:
        spark.conf.set("spark.sql.session.timeZone", zone)
        got = filters.with_event_time(reports).selectExpr("time", "unix_seconds(ts) AS s").collect()
        assert [(r.time, r.s) for r in got] == [(0, 0), (10799, 10799)]
    assert filters.with_event_time(reports).columns[-1] == "ts"
