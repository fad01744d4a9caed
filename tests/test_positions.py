"""Repaired positions against a search through all paths of small trips."""

import random
from fractions import Fraction
from itertools import product

import pandas as pd

from roadwatch.plans.positions import _repair, repaired_positions
from roadwatch.sources.tables import reports_in
from tests.conftest import duck, reports_df, rows_shuffled


def cheapest_path(reports, direction):
    """Try every choice of at most one (time, pos, spd) for each time."""
    times = sorted({r[0] for r in reports})
    best = None
    for choice in product(*[[None, *[r for r in reports if r[0] == t]] for t in times]):
        path = [r for r in choice if r]
        cost = Fraction(1000 * (len(times) - len(path)))
        for a, b in zip(path, path[1:]):
            if b[2] is not None and 0 <= b[2] <= 100:
                way = Fraction(44704, 100000) * b[2] * (b[0] - a[0]) * (1 if direction == 0 else -1)
                cost += abs(b[1] - a[1] - way)
        # From the end: the later time, then the lower position, and any report over none.
        seen = [(-t, pos) for t, pos, _ in reversed(path)] + [(float("inf"), 0)]
        if best is None or (cost, seen) < best[:2]:
            best = (cost, seen, {t: pos for t, pos, _ in path})
    return times, best[2]


def filled_in(times, path):
    for t in times:
        before, after = [c for c in path if c < t], [c for c in path if c > t]
        if t in path:
            yield t, path[t], False
        elif before and after:
            a, b = max(before), min(after)
            yield t, round(path[a] + (path[b] - path[a]) * (t - a) / (b - a), 6), True
        else:
            yield t, path[max(before) if before else min(after)], True


def test_equals_search_of_all_paths(spark):
    rng = random.Random(5)
    rows, expected = [], set()
    for vid in range(1, 250):
        direction, trip = vid % 2, []
        for t in range(rng.randint(1, 6)):
            # Few different values, so that many paths cost the same.
            for _ in range(rng.choice([1, 1, 2])):
                off = rng.choice([0, 0, 30, 1000, -1000, 9000])
                trip.append((30 * t, 50_000 + (1 - 2 * direction) * 600 * t + off, rng.choice([None, 0, 0, 45, 45, 100, 101, -3])))
        rows += [(t, vid, spd, 1, 1, direction, 9, pos) for t, pos, spd in trip for _ in range(rng.choice([1, 1, 2]))]
        expected |= {(vid, 1, direction, *moment) for moment in filled_in(*cheapest_path(trip, direction))}
    rows += [(0, 0, 50, 1, 1, 0, 9, 1), (0, None, 50, 1, 1, 0, 9, 1), (0, 9999, 50, 1, 1, 0, 9, None)]
    got = [(*row[:4], round(row.pos, 6), row.filled) for row in repaired_positions(reports_df(spark, rows)).collect()]
    assert len(got) == len(set(got)) == len(expected)
    assert set(got) == expected


def test_a_glitch_is_replaced_and_a_clean_trip_stays(spark):
    clean = [(30 * i, 7, 60, 0, 1, 0, i // 8, 805 * i) for i in range(40)]
    glitched = [(t, 8, spd, x, lane, d, seg, 400_000 if t == 600 else pos) for t, _, spd, x, lane, d, seg, pos in clean]
    got = {(r.vid, r.time): (r.pos, r.filled) for r in repaired_positions(reports_df(spark, clean + glitched)).collect()}
    assert all(got[7, r[0]] == (r[7], False) for r in clean)
    assert all(got[8, r[0]] == (r[7], r[0] == 600) for r in clean)


def test_every_moment_once(spark, tables):
    got = repaired_positions(reports_in(spark, tables)).selectExpr("count(*)", "count(distinct vid, xway, dir, time)", "avg(int(filled))").first()
    moments = duck(tables).execute("select count(distinct (vid, xway, dir, time)) from position_reports where vid <> 0").fetchone()[0]
    assert got[0] == got[1] == moments
    assert got[2] < 0.02


def test_reports_are_sorted_and_not_collected(spark):
    """Made-up vehicles: each report is shuffled for the times, for the trips' starts and for the trips, and no lists are built."""
    rows = [(30 * i, v, 60, 0, 1, 0, i // 8, 805 * i) for v in range(1, 101) for i in range(100, 140)]
    rows += [(7200, 1, None, 0, 1, 0, 9, 5)] * 3000  # many copies
    repaired = repaired_positions(reports_df(spark, rows))
    assert rows_shuffled(repaired) < 3.2 * len(rows)
    assert "collect_" not in repaired._jdf.queryExecution().executedPlan().toString()
    got = {(r.vid, r.time): (r.pos, r.filled) for r in repaired.collect()}
    assert got == {(v, t): (pos, False) for t, v, *_, pos in rows}


def test_trips_that_go_on_in_the_next_batch():
    trips = [(v, 0, 0, 0, 30 * i, 805 * i, 60) for v in range(1, 6) for i in range(7) for _ in range(1 + i % 2)]
    names = ["vid", "xway", "dir", "start_time", "time", "pos", "spd"]
    for size in (1, 4, 100):
        batches = (pd.DataFrame(trips[i : i + size], columns=names) for i in range(0, len(trips), size))
        got = pd.concat(_repair(batches))
        assert got.values.tolist() == [[v, 0, 0, 30 * i, 805.0 * i, False] for v in range(1, 6) for i in range(7)]
    assert not [*_repair(iter([]))]


def test_no_reports(spark):
    assert repaired_positions(reports_df(spark, [])).isEmpty()
