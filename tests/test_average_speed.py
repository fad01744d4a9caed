import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from roadwatch.operators import trips
from roadwatch.plans import average_speed
from roadwatch.sources.tables import reports_in, zones_in
from tests.conftest import bag, duck, reports_df, same_as_sql

A, B, C, D, E = 275000, 280500, 286000, 291500, 297000


def report(vid, time, pos, dir_=0, spd=70):
    return (time, vid, spd, 0, 1, dir_, pos // 5280, pos)


def edge_reports():
    """Made-up trips for the test, one vehicle per rule of the average-speed fines."""
    rows = []

    def add(vid, times, poss, d=0):
        rows.extend(report(vid, t, p, d) for t, p in zip(times, poss))

    add(10, [0, 30, 60, 90, 120], [A, B, C, D, E])
    add(11, [0, 30, 60, 90, 120], [E, D, C, B, A], 1)
    add(12, [0, 30, 60, 90], [A, B, C, D])
    add(13, [0, 30, 61, 91, 121], [A, B, C, D, E])
    add(14, [0, 30, 62, 92, 122], [A, B, C, D, E])
    add(15, [0], [A])
    add(16, [0, 30], [A, E])
    add(17, [0, 30, 60, 90, 120, 150, 180], [A, A, B, C, D, E, E])
    add(18, [0, 30, 60, 90, 120], [E, D, C, B, A])
    add(19, [0, 0], [A, E])
    add(20, [30 * i for i in range(28)], [A + 804 * i for i in range(28)])
    add(21, [30 * i for i in range(28)], [A + 805 * i for i in range(28)])
    return rows


EXPECTED = {
    10: (0, 120, 410.1049868766404),
    11: (0, 120, 410.1049868766404),
    13: (0, 121, 406.7156894644367),
    16: (0, 30, 1640.4199475065616),
    17: (0, 150, 328.08398950131226),
    18: (120, 0, 410.1049868766404),
    19: (0, 0, float("inf")),
    21: (0, 810, 60.02445717012645),
}


def test_avg_speed_fines_edges(spark):
    got = {r.vid: (r.time1, r.time2, r.avg_spd) for r in average_speed.avg_speed_fines(reports_df(spark, edge_reports())).collect()}
    assert got == EXPECTED


def test_copies_and_order_change_nothing(spark):
    rows = edge_reports()
    shuffled = reports_df(spark, list(reversed(rows + rows[::3]))).repartition(7)
    got = bag(average_speed.avg_speed_fines(shuffled).collect())
    assert got == bag(average_speed.avg_speed_fines(reports_df(spark, rows)).collect())


def test_trip_speeds_one_report_is_nan(spark):
    got = {r.vid: r for r in trips.trip_speeds(reports_df(spark, edge_reports())).collect()}
    assert got[15].avg_spd != got[15].avg_spd
    assert (got[17].lo_time, got[17].hi_time) == (0, 150)


@pytest.mark.parametrize("name", ["sf", "odd"])
def test_trip_reports_match_sql(spark, tables, odd_tables, name):
    folder = tables if name == "sf" else odd_tables
    con = duck(folder)
    reports = reports_in(spark, folder)
    assert same_as_sql(average_speed.avg_speed_fines(reports), con, average_speed.AVG_SPEED_FINES_SQL) > 0
    same_as_sql(trips.trip_sessions(reports), con, trips.TRIP_SESSIONS_SQL)
    same_as_sql(trips.trip_summary(reports), con, trips.TRIP_SUMMARY_SQL)
    same_as_sql(trips.trip_endpoints(reports), con, trips.TRIP_ENDPOINTS_SQL)
    same_as_sql(trips.trip_speeds(reports), con, trips.TRIP_SPEEDS_SQL)
    same_as_sql(
        trips.zone_violations(trips.with_trip_speed(trips.trip_endpoints(reports))), con, trips.ZONE_VIOLATIONS_SQL
    )
    same_as_sql(average_speed.zone_crossing_stats(reports), con, average_speed.ZONE_CROSSING_STATS_SQL)


def test_zone_reports_match_sql(spark, tables):
    con = duck(tables)
    reports, zones = reports_in(spark, tables), zones_in(spark, tables)
    assert same_as_sql(average_speed.zone_avg_speed_fines(reports, zones), con, average_speed.ZONE_AVG_SPEED_FINES_SQL) > 0
    same_as_sql(average_speed.zone_fine_summary(reports, zones), con, average_speed.ZONE_FINE_SUMMARY_SQL)


def test_zone_fine_summary_lists_every_zone(spark, tables):
    rows = average_speed.zone_fine_summary(reports_in(spark, tables), zones_in(spark, tables)).collect()
    assert len(rows) == 13
    assert all(r.label == r.label.strip() for r in rows)


def test_zone_speed_quantiles_within_rank_error(spark, tables):
    con = duck(tables)
    speeds = {}
    for x, d, s in con.execute(
        f"WITH t AS ({trips.TRIP_SPEEDS_SQL}) SELECT xway, dir, avg_spd FROM t "
        "WHERE lo_seg = 52 AND hi_seg = 56 AND isfinite(avg_spd)"
    ).fetchall():
        speeds.setdefault((x, d), []).append(s)
    rows = average_speed.zone_speed_quantiles_approx(reports_in(spark, tables)).collect()
    assert len(rows) == len(speeds)
    for r in rows:
        values = sorted(speeds[(r.xway, r.dir)])
        n = len(values)
        assert r.crossings == n
        for q, got in [(0.5, r.p50), (0.95, r.p95)]:
            import math

            target = math.ceil(q * n)
            slack = max(1, 0.01 * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= slack


def test_zone_join_without_broadcast(spark, tables):
    reports, zones = reports_in(spark, tables), zones_in(spark, tables)
    expected = bag(average_speed.zone_avg_speed_fines(reports, zones).collect())
    limits = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1"}
    for key, value in limits.items():
        spark.conf.set(key, value)
    try:
        assert bag(average_speed.zone_avg_speed_fines(reports, zones).collect()) == expected
    finally:
        for key in limits:
            spark.conf.unset(key)


def brute_endpoints(rows, gap=31):
    """Trips of in-zone reports per vehicle, highway and direction, with the
    least-position and greatest-position report, ties to the earliest time,
    then the least segment."""
    out = []
    zone = [r for r in rows if 52 <= r[6] <= 56]
    for key in {(r[1], r[3], r[5]) for r in zone}:
        reports = sorted((r for r in zone if (r[1], r[3], r[5]) == key), key=lambda r: r[0])
        trips, current = [], [reports[0]]
        for r in reports[1:]:
            if r[0] - current[-1][0] > gap:
                trips.append(current)
                current = []
            current.append(r)
        trips.append(current)
        for trip in trips:
            lo = min(trip, key=lambda r: (r[7], r[0], r[6]))
            hi = min(trip, key=lambda r: (-r[7], r[0], r[6]))
            out.append((*key, trip[0][0], trip[-1][0], lo[0], lo[6], lo[7], hi[0], hi[6], hi[7]))
    return bag(out)


@settings(max_examples=25, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.one_of(st.integers(0, 200), st.integers(2147483600, 2147483647), st.integers(-2147483648, -2147483600)),  # time
            st.integers(0, 1),  # vid
            st.integers(0, 1),  # dir
            st.sampled_from([51, 52, 53, 56, 57]),  # seg
            st.sampled_from([-5, 275000, 275000, 280000, 297000, 2147483647]),  # pos, ties and extremes
        ),
        min_size=1,
        max_size=40,
    )
)
def test_trip_endpoints_match_brute_force(spark, picks):
    rows = [(t, v, 70, 0, 1, d, s, p) for t, v, d, s, p in picks]
    got = trips.trip_endpoints(reports_df(spark, rows))
    assert bag(got.collect()) == brute_endpoints(rows)
