"""The three reports on streams of position reports.

* Speed fines are a stateless filter: each fine is appended as soon as its
  report arrives.
* Average-speed fines (also per configured zone) and trips use
  ``session_window`` on event time with a watermark; a trip is appended
  once, after the watermark passes its end.
* Per-minute segment traffic chains two event-time aggregations.
* Accidents keep, per vehicle and place, the last ``size - 1`` stopped times
  in ``applyInPandasWithState``; a window may span micro-batches and
  restarts. Each group's reports must arrive in non-decreasing time across
  micro-batches; within a micro-batch they are sorted. The documented stop
  rule keeps each vehicle's last reports the same way.
* The replay of a late-arriving feed keeps open trips itself, so that a
  late report still joins a trip that has not closed.

Every query keeps a checkpoint, so a restart neither loses nor repeats rows
in its file sink.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from roadwatch.functions.speed import MPS_TO_MPH, average_speed_mph
from roadwatch.operators.filters import ZONE_FIRST_SEG, ZONE_LAST_SEG, stopped_reports, with_event_time, zone_reports
from roadwatch.operators.trips import TRIP_GAP_SECONDS, ZONE_LIMIT_MPH, zone_violations
from roadwatch.operators.windows import ACCIDENT_WINDOW
from roadwatch.plans.average_speed import in_zones
from roadwatch.plans.speeding import speed_fines
from roadwatch.schema import (
    ACCIDENT_COLUMNS,
    ACCIDENTS_DDL,
    AVG_SPEED_FINE_COLUMNS,
    AVG_SPEED_FINES_DDL,
    PLACE_KEYS,
    TRIP_KEYS,
)
from roadwatch.session import ship_package

WATERMARK_DELAY = "1 second"


def speed_fines_stream(reports: DataFrame) -> DataFrame:
    """Speed fines of a report stream; the same transform as in batch."""
    return speed_fines(reports)


def _trip_windows(reports: DataFrame, gap_seconds: int, delay: str) -> DataFrame:
    timed = with_event_time(reports, delay)
    return timed.groupBy(*TRIP_KEYS, F.session_window("ts", f"{gap_seconds} seconds").alias("_session"))


def trip_sessions_stream(
    reports: DataFrame, gap_seconds: int = TRIP_GAP_SECONDS, delay: str = WATERMARK_DELAY
) -> DataFrame:
    """Trips of a report stream, appended once each has closed."""
    trips = _trip_windows(reports, gap_seconds, delay).agg(
        F.min("time").alias("start_time"), F.max("time").alias("end_time"), F.count(F.lit(1)).alias("reports")
    )
    return trips.select(*TRIP_KEYS, "start_time", "end_time", "reports")


def avg_speed_fines_stream(
    reports: DataFrame,
    first_seg: int = ZONE_FIRST_SEG,
    last_seg: int = ZONE_LAST_SEG,
    limit: int = ZONE_LIMIT_MPH,
    gap_seconds: int = TRIP_GAP_SECONDS,
    delay: str = WATERMARK_DELAY,
) -> DataFrame:
    """Average-speed fines of a report stream, appended once each trip has closed.

    A watermark delay of at least one second keeps a trip whole when its next
    report, exactly ``gap_seconds`` later, arrives in a later micro-batch.
    """
    trips = _trip_windows(zone_reports(reports, first_seg, last_seg), gap_seconds, delay).agg(
        F.min(F.struct("pos", "time", "seg")).alias("_lo"),
        F.min(F.struct(F.bitwise_not(F.col("pos")).alias("npos"), "time", "seg")).alias("_hi"),
    )
    trips = trips.select(
        *TRIP_KEYS,
        F.col("_session.start").alias("_start"),
        F.col("_lo.pos").alias("lo_pos"),
        F.col("_lo.time").alias("lo_time"),
        F.col("_lo.seg").alias("lo_seg"),
        F.bitwise_not(F.col("_hi.npos")).alias("hi_pos"),
        F.col("_hi.time").alias("hi_time"),
        F.col("_hi.seg").alias("hi_seg"),
    )
    trips = trips.withColumn(
        "avg_spd", average_speed_mph(F.col("lo_pos"), F.col("hi_pos"), F.col("lo_time"), F.col("hi_time"))
    ).withColumn("start_time", F.unix_seconds(F.col("_start")).cast("int"))
    return zone_violations(trips, first_seg, last_seg, limit).select(*AVG_SPEED_FINE_COLUMNS)


def _window_rows(keys: tuple, earlier: list, times: np.ndarray, size: int) -> tuple[pd.DataFrame, list]:
    """Count windows ending on ``times`` given the ``earlier`` times of the group."""
    seq = np.concatenate([np.asarray(earlier, dtype=np.int64), times.astype(np.int64)])
    first_new = len(earlier)
    ends = np.arange(max(first_new, size - 1), len(seq))
    vid, xway, dir_, seg, pos = keys
    out = pd.DataFrame(
        {
            "time1": seq[ends - (size - 1)].astype(np.int32),
            "time2": seq[ends].astype(np.int32),
            "vid": vid,
            "xway": xway,
            "seg": seg,
            "dir": dir_,
            "pos": pos,
        }
    )
    return out, [int(t) for t in seq[max(0, len(seq) - (size - 1)):]] if size > 1 else []


def _accident_state_fn(size: int):
    def update(keys: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        times = np.sort(np.concatenate([b["time"].to_numpy() for b in batches]))
        earlier = list(state.get[0]) if state.exists else []
        out, keep = _window_rows(keys, earlier, times, size)
        state.update((keep,))
        yield out

    return update


def _accident_timeout_fn(size: int, timeout_seconds: int):
    def update(keys: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        clock = state.getCurrentWatermarkMs() // 1000
        times = np.sort(np.concatenate([b["time"].to_numpy() for b in batches])).astype(np.int64)
        earlier, last = (list(state.get[0]), state.get[1]) if state.exists else ([], None)
        before = np.concatenate([[times[0] if last is None else last], times[:-1]])
        # A piece starts wherever a report comes more than the timeout after the previous one.
        cuts = set(np.flatnonzero(times - before > timeout_seconds).tolist())
        bounds = sorted(cuts | {0, len(times)})
        pieces = []
        for a, b in zip(bounds, bounds[1:]):
            if a in cuts:
                earlier = []
            out, earlier = _window_rows(keys, earlier, times[a:b], size)
            pieces.append(out)
        last = int(times[-1])
        state.update((earlier, last))
        state.setTimeoutTimestamp((max(last, clock) + timeout_seconds) * 1000 + 2)
        yield pd.concat(pieces, ignore_index=True)

    return update


# Event time is declared this far ahead, with an equal watermark delay, so the
# watermark Spark tracks equals the greatest report time and no row is ever
# late to Spark; the state functions decide themselves what is too late.
_AHEAD_SECONDS = 10 * 365 * 24 * 3600


def _never_late(reports: DataFrame) -> DataFrame:
    ahead = F.timestamp_seconds(F.col("time").cast("long") + F.lit(_AHEAD_SECONDS))
    return reports.withColumn("_ahead", ahead).withWatermark("_ahead", f"{_AHEAD_SECONDS} seconds")


def accidents_stream(reports: DataFrame, size: int = ACCIDENT_WINDOW) -> DataFrame:
    """Accident alerts of a report stream; each alert is appended once, when
    its last report arrives."""
    ship_package(reports.sparkSession)
    stopped = stopped_reports(reports).select(*PLACE_KEYS, "time")
    alerts = stopped.groupBy(*PLACE_KEYS).applyInPandasWithState(
        _accident_state_fn(size), ACCIDENTS_DDL, "times ARRAY<INT>", "append", GroupStateTimeout.NoTimeout
    )
    return alerts.select(*ACCIDENT_COLUMNS)


def accidents_stream_timeout(
    reports: DataFrame, timeout_seconds: int = 300, size: int = ACCIDENT_WINDOW
) -> DataFrame:
    """Accident alerts with an event-time state timeout.

    A place's count restarts when its next stopped report comes more than
    ``timeout_seconds`` after the previous one. No report is dropped as late,
    however far another place is ahead. The clock that forgets a silent place
    is the greatest report time of the whole stream: a place goes from state
    once that clock has moved on by ``timeout_seconds`` since the place's last
    reports arrived, so state stays bounded by the places heard of lately.
    """
    ship_package(reports.sparkSession)
    stopped = _never_late(stopped_reports(reports).select(*PLACE_KEYS, "time"))
    alerts = stopped.groupBy(*PLACE_KEYS).applyInPandasWithState(
        _accident_timeout_fn(size, timeout_seconds),
        ACCIDENTS_DDL,
        "times ARRAY<INT>, last INT",
        "append",
        GroupStateTimeout.EventTimeTimeout,
    )
    return alerts.select(*ACCIDENT_COLUMNS)


def zone_avg_speed_fines_stream(
    reports: DataFrame, zones: DataFrame, gap_seconds: int = TRIP_GAP_SECONDS, delay: str = WATERMARK_DELAY
) -> DataFrame:
    """Average-speed fines of every configured zone on a report stream.

    The zone table is static configuration, joined as in the batch report. The watermark is
    set on the reports before the join, so an end-of-input marker reaches it
    whatever zones exist. Each trip of each zone is appended once it closes.
    """
    timed = with_event_time(reports, delay)
    located = in_zones(timed, zones.where(F.col("max_avg_mph").isNotNull()))
    zone_keys = ["zone_id", "first_seg", "last_seg", "max_avg_mph"]
    trips = located.groupBy(
        *zone_keys, *TRIP_KEYS, F.session_window("ts", f"{gap_seconds} seconds").alias("_session")
    ).agg(
        F.min(F.struct("pos", "time", "seg")).alias("_lo"),
        F.min(F.struct(F.bitwise_not(F.col("pos")).alias("npos"), "time", "seg")).alias("_hi"),
    )
    lo_pos, hi_pos = F.col("_lo.pos"), F.bitwise_not(F.col("_hi.npos"))
    speed = average_speed_mph(lo_pos, hi_pos, F.col("_lo.time"), F.col("_hi.time"))
    trips = trips.select(
        *zone_keys, *TRIP_KEYS, F.col("_lo.time").alias("lo_time"), F.col("_hi.time").alias("hi_time"),
        F.col("_lo.seg").alias("lo_seg"), F.col("_hi.seg").alias("hi_seg"), speed.alias("avg_spd"),
    )
    fined = trips.where(
        (F.col("lo_seg") == F.col("first_seg"))
        & (F.col("hi_seg") == F.col("last_seg"))
        & ~F.isnan("avg_spd")
        & (F.col("avg_spd") > F.col("max_avg_mph"))
    )
    east = F.col("dir") == 0
    return fined.select(
        "zone_id",
        F.when(east, F.col("lo_time")).otherwise(F.col("hi_time")).alias("time1"),
        F.when(east, F.col("hi_time")).otherwise(F.col("lo_time")).alias("time2"),
        "vid",
        "xway",
        "dir",
        "avg_spd",
    )


def segment_minute_stats_stream(reports: DataFrame, delay: str = "60 seconds") -> DataFrame:
    """Per highway, direction, segment and minute on a stream: reports,
    distinct vehicles and mean reported speed, appended once the watermark
    passes the minute.

    Two chained event-time aggregations: one row per vehicle and minute, then
    one per segment and minute, so the distinct count is exact and each state
    holds only the open minutes.
    """
    timed = reports.withColumn("ts", F.timestamp_seconds(F.col("time"))).withWatermark("ts", delay)
    per_vehicle = timed.groupBy(F.window("ts", "1 minute").alias("_minute"), "xway", "dir", "seg", "vid").agg(
        F.count(F.lit(1)).alias("n"), F.sum("spd").alias("s"), F.count("spd").alias("c")
    )
    per_segment = per_vehicle.groupBy("_minute", "xway", "dir", "seg").agg(
        F.sum("n").alias("reports"), F.count(F.lit(1)).alias("vehicles"), F.sum("s").alias("s"), F.sum("c").alias("c")
    )
    minute = (F.unix_seconds(F.col("_minute.start")) / 60).cast("int")
    return per_segment.select(
        "xway", "dir", "seg", minute.alias("minute"), "reports", "vehicles", (F.col("s") / F.col("c")).alias("avg_spd")
    )


_TRIP_STATE = "start ARRAY<INT>, end ARRAY<INT>, lo_pos ARRAY<INT>, lo_time ARRAY<INT>, lo_seg ARRAY<INT>, " \
    "hi_pos ARRAY<INT>, hi_time ARRAY<INT>, hi_seg ARRAY<INT>"
_TRIP_FIELDS = ["start", "end", "lo_pos", "lo_time", "lo_seg", "hi_pos", "hi_time", "hi_seg"]


def _merge_trips(items: list[dict], gap: int) -> list[dict]:
    """Merge trips (intervals with endpoint reports) whose times come within ``gap``."""
    merged: list[dict] = []
    for item in sorted(items, key=lambda t: (t["start"], t["end"])):
        if merged and item["start"] - merged[-1]["end"] <= gap:
            last = merged[-1]
            last["end"] = max(last["end"], item["end"])
            last["old"] = last["old"] or item["old"]
            if (item["lo_pos"], item["lo_time"], item["lo_seg"]) < (last["lo_pos"], last["lo_time"], last["lo_seg"]):
                last.update(lo_pos=item["lo_pos"], lo_time=item["lo_time"], lo_seg=item["lo_seg"])
            if (-item["hi_pos"], item["hi_time"], item["hi_seg"]) < (-last["hi_pos"], last["hi_time"], last["hi_seg"]):
                last.update(hi_pos=item["hi_pos"], hi_time=item["hi_time"], hi_seg=item["hi_seg"])
        else:
            merged.append(dict(item))
    return merged


def _trip_replay_fn(first_seg: int, last_seg: int, limit: float, gap: int, delay: int):
    def fine(keys: tuple, trip: dict) -> dict | None:
        lo_pos, hi_pos, lo_time, hi_time = trip["lo_pos"], trip["hi_pos"], trip["lo_time"], trip["hi_time"]
        elapsed = abs(hi_time - lo_time)
        distance = abs(hi_pos - lo_pos)
        if elapsed:
            speed = distance / elapsed * MPS_TO_MPH
        else:
            speed = float("inf") if distance else float("nan")
        if trip["lo_seg"] != first_seg or trip["hi_seg"] != last_seg or not speed > limit:
            return None
        vid, xway, dir_ = keys
        east = dir_ == 0
        return {"time1": lo_time if east else hi_time, "time2": hi_time if east else lo_time,
                "vid": vid, "xway": xway, "dir": dir_, "avg_spd": speed}

    def update(keys: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        # Spark's watermark is the greatest report time seen before this micro-batch.
        watermark = state.getCurrentWatermarkMs() // 1000 - delay if state.getCurrentWatermarkMs() > 0 else None
        trips = []
        if state.exists:
            trips = [dict(zip(_TRIP_FIELDS, values), old=True) for values in zip(*state.get)]
        if not state.hasTimedOut:
            for rows in batches:
                # An end-of-input marker has no position; it only moves the watermark.
                for t, seg, pos in zip(*(rows[c].tolist() for c in ("time", "seg", "pos"))):
                    if pd.notna(t) and pd.notna(seg) and pd.notna(pos):
                        t, seg, pos = int(t), int(seg), int(pos)
                        trips.append({"start": t, "end": t, "lo_pos": pos, "lo_time": t, "lo_seg": seg,
                                      "hi_pos": pos, "hi_time": t, "hi_seg": seg, "old": False})
        trips = _merge_trips(trips, gap)
        out, keep = [], []
        for trip in trips:
            closed = watermark is not None and trip["end"] + gap <= watermark
            if closed and not trip["old"]:
                continue  # reports arriving after their trip had closed
            if closed:
                row = fine(keys, trip)
                if row:
                    out.append(row)
            else:
                keep.append(trip)
        if keep:
            state.update(tuple([int(t[f]) for t in keep] for f in _TRIP_FIELDS))
            # Fires once the watermark passes the end of the earliest open trip.
            state.setTimeoutTimestamp((min(t["end"] for t in keep) + gap + delay - 1) * 1000)
        elif state.exists:
            state.remove()
        if out:
            yield pd.DataFrame(out, columns=AVG_SPEED_FINE_COLUMNS)

    return update


def avg_speed_fines_replay_stream(
    reports: DataFrame,
    first_seg: int = ZONE_FIRST_SEG,
    last_seg: int = ZONE_LAST_SEG,
    limit: int = ZONE_LIMIT_MPH,
    gap_seconds: int = TRIP_GAP_SECONDS,
    delay_seconds: int = 1,
) -> DataFrame:
    """Average-speed fines of a feed whose reports may arrive late.

    Like :func:`avg_speed_fines_stream`, but a late report still joins its
    trip while that trip is open; only reports whose trip has already closed
    (its last report plus the gap is behind the watermark) are dropped.
    Spark's session windows drop every report behind the watermark, even one
    inside an open trip, so trips are kept per vehicle, highway and direction
    in ``applyInPandasWithState``: open trips as state, closed by an event-time
    timeout.
    """
    ship_package(reports.sparkSession)
    zone = zone_reports(reports, first_seg, last_seg).select(*TRIP_KEYS, "time", "seg", "pos")
    fines = _never_late(zone).groupBy(*TRIP_KEYS).applyInPandasWithState(
        _trip_replay_fn(first_seg, last_seg, limit, gap_seconds, delay_seconds),
        AVG_SPEED_FINES_DDL,
        _TRIP_STATE,
        "append",
        GroupStateTimeout.EventTimeTimeout,
    )
    return fines.select(*AVG_SPEED_FINE_COLUMNS)


_STOP_ORDER = ["time", "pos", "seg", "spd", "lane"]
# Stands for a missing number: below every int, so that nulls sort first, as in the table report.
_MISSING = -(2**40)


def _numbers(column: pd.Series) -> np.ndarray:
    if column.dtype.kind not in "iu":
        column = column.fillna(_MISSING)
    return column.to_numpy(np.int64)


def _stop_runs_fn(size: int, gap: int):
    back = size - 1

    def update(keys: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        kept = [[_MISSING if v is None else v for v in values] for values in state.get] if state.exists else [[]] * len(_STOP_ORDER)
        kept = np.array(kept, np.int64)
        rows = np.hstack([kept, *(np.stack([_numbers(b[c]) for c in _STOP_ORDER]) for b in batches)])
        # In order; exact copies count once, the kept report before a new one.
        order = np.lexsort(rows[::-1])
        rows = rows[:, order]
        first = np.ones(len(order), bool)
        first[1:] = (rows[:, 1:] != rows[:, :-1]).any(axis=0)
        rows, new = rows[:, first], order[first] >= kept.shape[1]
        time, pos, seg, spd, _ = rows
        stopped = spd == 0
        link = np.zeros(len(time), bool)
        link[1:] = stopped[1:] & stopped[:-1] & (pos[1:] == pos[:-1]) & (seg[1:] == seg[:-1]) & (np.diff(time) <= gap)
        full = stopped[back:] & new[back:]
        for k in range(back):
            full = full & link[back - k : len(link) - k]
        ends = np.flatnonzero(full) + back
        tail = rows[:, max(0, len(time) - back) :]
        state.update(tuple([None if v == _MISSING else v for v in values] for values in tail.tolist()))
        if len(ends):
            vid, xway, dir_ = keys
            alerts = {"time1": time[ends - back], "time2": time[ends], "vid": vid, "xway": xway, "seg": seg[ends], "dir": dir_, "pos": pos[ends]}
            yield pd.DataFrame(alerts)

    return update


def accidents_consecutive_stream(reports: DataFrame, size: int = ACCIDENT_WINDOW, gap_seconds: int = 31) -> DataFrame:
    """The documented stop rule on a stream: per vehicle, highway and direction,
    keep the last ``size - 1`` distinct reports as state and append a window
    whenever a report completes ``size`` consecutive stopped reports at one
    place, none more than ``gap_seconds`` apart. Each vehicle's reports must
    arrive in non-decreasing order across micro-batches."""
    ship_package(reports.sparkSession)
    state_ddl = ", ".join(f"{c} ARRAY<INT>" for c in _STOP_ORDER)
    alerts = reports.select(*TRIP_KEYS, *_STOP_ORDER).groupBy(*TRIP_KEYS).applyInPandasWithState(
        _stop_runs_fn(size, gap_seconds), ACCIDENTS_DDL, state_ddl, "append", GroupStateTimeout.NoTimeout
    )
    return alerts.select(*ACCIDENT_COLUMNS)


def start_csv_stream(
    df: DataFrame, output_dir: str, checkpoint_dir: str, available_now: bool = True, name: str | None = None
) -> StreamingQuery:
    """Append a streaming report to a headerless CSV folder, with its own checkpoint."""
    writer = (
        df.writeStream.format("csv")
        .option("header", "false")
        .option("path", output_dir)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
    )
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
