import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from roadwatch.plans import accidents, quality, summaries
from roadwatch.sources.tables import reports_in
from tests.conftest import bag, duck, reports_df, same_as_sql


def stop(vid, times, spd=0, lane=1, pos=1000):
    spds = spd if isinstance(spd, list) else [spd] * len(times)
    lanes = lane if isinstance(lane, list) else [lane] * len(times)
    poss = pos if isinstance(pos, list) else [pos] * len(times)
    return [(t, vid, s, 0, ln, 0, p // 5280, p) for t, s, ln, p in zip(times, spds, lanes, poss)]


# Made-up stops for the test, one vehicle per rule of the accident report.
EDGES = (
    stop(30, [0, 30, 60])
    + stop(31, [0, 30, 60, 90])
    + stop(32, [0, 30, 60, 90, 120, 150])
    + stop(33, [0, 30, 60, 90, 120], spd=[0, 0, 5, 0, 0])
    + stop(34, [0, 30, 60, 86400])
    + stop(35, [0, 30, 60, 90], lane=[0, 1, 2, 3])
    + stop(36, [0, 30, 60, 90], spd=5)
    + stop(37, [0, 30, 60, 90], pos=[1000, 1000, 1000, 1001])
    + stop(38, [0, 0, 0, 0])
)


def test_accident_edges(spark):
    got = bag((r.vid, r.time1, r.time2) for r in accidents.accidents(reports_df(spark, EDGES)).collect())
    assert got == bag(
        [(31, 0, 90), (32, 0, 90), (32, 30, 120), (32, 60, 150), (33, 0, 120), (34, 0, 86400), (35, 0, 90), (38, 0, 0)]
    )


def test_consecutive_rule_resets(spark):
    got = bag((r.vid, r.time1, r.time2) for r in accidents.accidents_consecutive(reports_df(spark, EDGES)).collect())
    # A moving report (33) and a day's silence (34) end a stop; copies of a row count once (38).
    assert got == bag([(31, 0, 90), (32, 0, 90), (32, 30, 120), (32, 60, 150), (35, 0, 90)])


def test_timeout_restarts_count(spark):
    rows = stop(1, [0, 30, 60, 400, 430, 460, 490]) + stop(2, [0, 300, 600, 900])
    got = bag((r.vid, r.time1, r.time2) for r in accidents.accidents_with_timeout(reports_df(spark, rows)).collect())
    assert got == bag([(1, 400, 490), (2, 0, 900)])


@pytest.mark.parametrize("name", ["sf", "odd"])
def test_accident_reports_match_sql(spark, tables, odd_tables, name):
    folder = tables if name == "sf" else odd_tables
    con = duck(folder)
    reports = reports_in(spark, folder)
    assert same_as_sql(accidents.accidents(reports), con, accidents.ACCIDENTS_SQL) > 0
    same_as_sql(accidents.count_windows_report(reports), con, accidents.COUNT_WINDOWS_SQL)
    same_as_sql(accidents.accident_incidents(reports), con, accidents.ACCIDENT_INCIDENTS_SQL)
    same_as_sql(accidents.accident_hotspots(reports), con, accidents.ACCIDENT_HOTSPOTS_SQL)
    same_as_sql(accidents.accidents_with_timeout(reports), con, accidents.ACCIDENTS_STREAM_TIMEOUT_SQL)
    same_as_sql(accidents.accidents_consecutive(reports), con, accidents.ACCIDENTS_CONSECUTIVE_SQL)


@pytest.mark.parametrize("name", ["sf", "odd"])
def test_summaries_match_sql(spark, tables, odd_tables, name):
    folder = tables if name == "sf" else odd_tables
    con = duck(folder)
    reports = reports_in(spark, folder)
    same_as_sql(summaries.vehicle_violation_summary(reports), con, summaries.VEHICLE_VIOLATION_SUMMARY_SQL)
    same_as_sql(summaries.highway_violation_summary(reports), con, summaries.HIGHWAY_VIOLATION_SUMMARY_SQL)
    same_as_sql(quality.duplicate_reports(reports), con, quality.DUPLICATE_REPORTS_SQL)
    same_as_sql(quality.report_range_violations(reports), con, quality.REPORT_RANGE_VIOLATIONS_SQL)
    same_as_sql(quality.segment_minute_stats(reports), con, quality.SEGMENT_MINUTE_STATS_SQL)


def test_segment_p85_within_rank_error(spark, tables):
    import math

    con = duck(tables)
    speeds = {}
    for x, d, s, v in con.execute("SELECT xway, dir, seg, spd FROM position_reports WHERE spd > 0").fetchall():
        speeds.setdefault((x, d, s), []).append(v)
    rows = quality.segment_speed_p85_approx(reports_in(spark, tables)).collect()
    assert len(rows) == len(speeds)
    for r in rows:
        values = sorted(speeds[(r.xway, r.dir, r.seg)])
        n = len(values)
        target, slack = math.ceil(0.85 * n), max(1, 0.01 * n)
        ranks = [i + 1 for i, v in enumerate(values) if v == r.p85]
        assert r.reports == n and ranks and min(abs(k - target) for k in ranks) <= slack


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 2), st.integers(0, 400), st.integers(0, 2)), min_size=0, max_size=60))
def test_stopped_count_gives_n_minus_three(spark, stops):
    # n stopped reports at one place give max(0, n - 3) alerts, in any order.
    rows = [(t, vid, 0, 0, 1, 0, 0, 100 + p) for vid, t, p in stops]
    random.Random(len(rows)).shuffle(rows)
    got = accidents.accidents(reports_df(spark, rows) if rows else reports_df(spark, []).limit(0)).collect()
    per_place = {}
    for _, vid, _, _, _, _, _, pos in rows:
        per_place[(vid, pos)] = per_place.get((vid, pos), 0) + 1
    assert len(got) == sum(max(0, n - 3) for n in per_place.values())
    for r in got:
        assert r.time1 <= r.time2


def brute_consecutive(rows, gap=31):
    """The documented rule, written plainly: per vehicle, highway and direction,
    distinct rows in (time, pos, seg, spd, lane) order; runs of stopped reports
    at one place with no gap above 31 s; a window per fourth report of a run."""
    out = []
    keys = {(r[1], r[3], r[5]) for r in rows}
    for key in keys:
        seq = sorted(
            {r for r in rows if (r[1], r[3], r[5]) == key},
            key=lambda r: (r[0], r[7], r[6], -1 if r[2] is None else r[2], -1 if r[4] is None else r[4]),
        )
        run = []
        for r in seq:
            stopped = r[2] == 0
            if run and stopped and run[-1][6] == r[6] and run[-1][7] == r[7] and r[0] - run[-1][0] <= gap:
                run.append(r)
            else:
                run = [r] if stopped else []
            if len(run) >= 4:
                out.append((run[-4][0], r[0], r[1], r[3], r[6], r[5], r[7]))
    return bag(out)


@settings(max_examples=25, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.integers(0, 300),  # time
            st.integers(0, 1),  # vid
            st.sampled_from([0, 0, 0, 5, None]),  # spd
            st.integers(0, 1),  # lane
            st.sampled_from([100, 100, 101]),  # pos
        ),
        max_size=40,
    )
)
def test_consecutive_rule_matches_brute_force(spark, picks):
    rows = [(t, v, s, 0, ln, 0, 0, p) for t, v, s, ln, p in picks]
    got = accidents.accidents_consecutive(reports_df(spark, rows) if rows else reports_df(spark, []).limit(0))
    assert bag(got.collect()) == brute_consecutive(rows)
