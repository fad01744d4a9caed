"""Streams against batch: replays of small made-up feeds, one file per
micro-batch, with restarts in between."""

import pytest

from roadwatch import catalog
from roadwatch.plans import accidents as batch_accidents
from roadwatch.plans import average_speed
from roadwatch.sources.tables import reports_in
from tests.conftest import bag


def cut(rows, *times):
    """Split rows into batches after each of the given times (rows in time order)."""
    rows = sorted(rows, key=lambda r: r[0])
    out, start = [], 0
    for t in times:
        end = sum(1 for r in rows if r[0] <= t)
        out.append(rows[start:end])
        start = end
    out.append(rows[start:])
    return [b for b in out if b]


def test_table_streams_equal_batch(spark, tables):
    reports = reports_in(spark, tables)
    assert bag(catalog.avg_speed_fines_stream(spark, tables).collect()) == bag(
        average_speed.avg_speed_fines(reports).collect()
    )
    assert bag(catalog.accidents_stream(spark, tables).collect()) == bag(
        batch_accidents.accidents(reports).collect()
    )
    from roadwatch.operators import trips

    assert bag(catalog.trip_sessions_stream(spark, tables).collect()) == bag(trips.trip_sessions(reports).collect())


def test_segment_minutes_stream_equals_batch(spark, tables):
    from roadwatch.plans.quality import segment_minute_stats

    got = catalog.segment_minute_stats_stream(spark, tables)
    assert bag(got.collect()) == bag(segment_minute_stats(reports_in(spark, tables)).collect())


def brute_replay_fines(batches, gap=31, delay=1):
    """The replay's rule in plain Python: batch by batch, the watermark is the
    greatest zone time of earlier batches minus the delay; new reports merge
    into open trips; trips made only of new reports that are already closed
    are dropped; trips close once their last report plus the gap is behind
    the watermark, and all close at the end of input."""
    from roadwatch.functions.speed import MPS_TO_MPH

    def fine(key, trip):
        lo, hi = trip["lo"], trip["hi"]
        elapsed, distance = abs(hi[1] - lo[1]), abs(hi[0] - lo[0])
        speed = distance / elapsed * MPS_TO_MPH if elapsed else (float("inf") if distance else float("nan"))
        if lo[2] == 52 and hi[2] == 56 and speed > 60:
            vid, xway, dir_ = key
            t1, t2 = (lo[1], hi[1]) if dir_ == 0 else (hi[1], lo[1])
            return (t1, t2, vid, xway, dir_, speed)
        return None

    def merge(trips):
        out = []
        for t in sorted(trips, key=lambda t: (t["start"], t["end"])):
            if out and t["start"] - out[-1]["end"] <= gap:
                last = out[-1]
                last["end"] = max(last["end"], t["end"])
                last["old"] = last["old"] or t["old"]
                last["lo"] = min(last["lo"], t["lo"])
                last["hi"] = min(last["hi"], t["hi"], key=lambda e: (-e[0], e[1], e[2]))
            else:
                out.append(dict(t))
        return out

    open_trips, fines, greatest = {}, [], None
    for rows in batches:
        watermark = None if greatest is None else greatest - delay
        new = {}
        for time, vid, xway, dir_, seg, pos in rows:
            new.setdefault((vid, xway, dir_), []).append(
                {"start": time, "end": time, "lo": (pos, time, seg), "hi": (pos, time, seg), "old": False}
            )
        for key in set(open_trips) | set(new):
            kept = []
            for trip in merge(open_trips.get(key, []) + new.get(key, [])):
                closed = watermark is not None and trip["end"] + gap <= watermark
                if closed and trip["old"]:
                    fines.append(fine(key, trip))
                elif not closed:
                    trip["old"] = True
                    kept.append(trip)
            open_trips[key] = kept
        if rows:
            greatest = max([greatest or rows[0][0]] + [r[0] for r in rows])
    for key, trips in open_trips.items():
        fines += [fine(key, t) for t in trips]
    return bag(f for f in fines if f)
