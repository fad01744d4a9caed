"""Warnings on live position reports: a stopped vehicle ahead, and a vehicle that has gone silent.

A road segment keeps its state piece by piece in ``transformWithState``: a call reads
and writes the entries that it needs, not all that is known of the segment. Of a
vehicle, the last report is all there is to keep. Reports must come in micro-batches of non-decreasing time; within a
micro-batch their order does not matter. A query started again with its checkpoint
goes on where it stopped.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from roadwatch.operators.windows import ACCIDENT_WINDOW
from roadwatch.session import ship_package

SEGMENTS_AHEAD = 4
WARN_SECONDS = 60
SILENT_SECONDS = 120
EXIT_LANE = 4

ACCIDENT_WARNINGS_DDL = "vid INT, xway INT, dir INT, accident_seg INT, warn_time INT"
SILENT_VEHICLES_DDL = "vid INT, last_time INT, xway INT, dir INT, seg INT, pos INT"

# Event time is declared this far ahead, with an equal watermark delay: the
# watermark is then the greatest report time, and no report counts as late.
_AHEAD_SECONDS = 10 * 365 * 24 * 3600

_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _prepare(spark: SparkSession) -> None:
    """``transformWithState`` needs the RocksDB state store; queries with a checkpoint keep the store they began with."""
    ship_package(spark)
    spark.conf.set(_PROVIDER, _ROCKSDB)


def accident_warnings_stream(reports: DataFrame) -> DataFrame:
    """Warn each vehicle once of each segment ahead where another one has stopped.

    A vehicle is warned when it reports from the segment of an accident alert or up
    to ``SEGMENTS_AHEAD`` before it, within ``WARN_SECONDS`` of the alert. Returns
    ``vid, xway, dir, accident_seg, warn_time``, the time of its first such report.

    Each report stays in its own segment; stopped ones, which are few, also go to
    the segments behind, where others may have to be warned. There, alerts are
    forgotten once no later report can meet them; the stops of a place and the
    warnings given are remembered.
    """
    _prepare(reports.sparkSession)
    onwards = F.when(F.col("dir") == 0, 1).otherwise(-1)
    stopped = F.col("spd") == 0
    ahead = F.when(stopped, F.sequence(F.lit(0), F.lit(SEGMENTS_AHEAD))).otherwise(F.array(F.lit(0)))
    near = reports.where("time is not null and vid is not null").withColumn("ahead", F.explode(ahead))
    near = near.select("xway", "dir", (F.col("seg") - onwards * F.col("ahead")).alias("seg"), "vid", "time", "ahead", F.when(stopped, F.col("pos")).alias("stop"))
    met = near.groupBy("xway", "dir", "seg").transformWithStateInPandas(
        AccidentWarnings(), ACCIDENT_WARNINGS_DDL, "Append", "None"
    )
    # A vehicle may meet an accident from several segments within a micro-batch, and again in a later one.
    first = met.groupBy("xway", "dir", "accident_seg").applyInPandas(_first_of_each_vehicle, ACCIDENT_WARNINGS_DDL)
    return first.dropDuplicates(["vid", "xway", "dir", "accident_seg"])


def _first_of_each_vehicle(met: pd.DataFrame) -> pd.DataFrame:
    return met.sort_values("warn_time").drop_duplicates("vid")


class AccidentWarnings(StatefulProcessor):
    """The vehicles in one segment and the alerts there and ahead."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.stops = handle.getMapState("stops", "vid INT, ahead INT, pos INT", "times ARRAY<INT>")
        self.alerts = handle.getListState("alerts", "time INT, vid INT, ahead INT")
        # The reports of the last second: an alert of the same second may still come.
        self.last = handle.getListState("last", "time INT, vid INT")

    def close(self) -> None:
        pass

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        near, stopped, latest = [_rows(self.last.get(), 2)], [], []
        for some in rows:
            near.append(some.loc[some["ahead"] == 0, ["time", "vid"]].to_numpy(np.int64))
            stopped.append(some[some["stop"].notna()])
            latest.append(some["time"].max())
        near, now = np.concatenate(near), max(latest)
        alerts = _rows([*self.alerts.get(), *self._new_alerts(pd.concat(stopped))], 3)
        self._keep(self.alerts, alerts[alerts[:, 0] + WARN_SECONDS >= now])
        self._keep(self.last, np.unique(near[near[:, 0] == now], axis=0))
        for ahead in np.unique(alerts[:, 2]):
            vids, times = first_meetings(near, alerts[alerts[:, 2] == ahead, :2])
            if len(vids):
                xway, direction, segment = key
                accident = segment + ahead if direction == 0 else segment - ahead
                yield pd.DataFrame({"vid": vids, "xway": xway, "dir": direction, "accident_seg": accident, "warn_time": times}).astype(np.int32)

    def _new_alerts(self, stopped: pd.DataFrame) -> Iterator[tuple[int, int, int]]:
        """Time, vehicle and segments ahead of every window of stopped reports that is full."""
        for place, times in stopped.groupby(["vid", "ahead", "stop"])["time"]:
            vid, ahead, _ = place = tuple(map(int, place))
            earlier = self.stops.getValue(place)
            times = [*(earlier[0] if earlier else ()), *sorted(times.tolist())]
            yield from ((time, vid, ahead) for time in times[ACCIDENT_WINDOW - 1 :])
            self.stops.updateValue(place, (times[1 - ACCIDENT_WINDOW :],))

    @staticmethod
    def _keep(state, values: np.ndarray) -> None:
        if len(values):
            state.put([tuple(v) for v in values.tolist()])
        else:
            state.clear()


def _rows(values: Iterable[tuple[int, ...]], columns: int) -> np.ndarray:
    return np.array([*values], np.int64).reshape(-1, columns)


def first_meetings(near: np.ndarray, alerts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The vehicles that meet an alert of another one, and the time of each one's first such report.

    Both arguments hold rows of time and vehicle. Alerts are counted by binary
    search: those within reach of a report, and the vehicle's own among them.
    """
    def within_reach(times: np.ndarray, at: np.ndarray) -> np.ndarray:
        return np.searchsorted(times, at, "right") - np.searchsorted(times, at - WARN_SECONDS, "left")

    of_vehicle = lambda rows: (rows[:, 1] << 32) + rows[:, 0]
    all_alerts = within_reach(np.sort(alerts[:, 0]), near[:, 0])
    near, all_alerts = near[all_alerts > 0], all_alerts[all_alerts > 0]
    met = near[all_alerts > within_reach(np.sort(of_vehicle(alerts)), of_vehicle(near))]
    met = met[np.argsort(met[:, 0], kind="stable")]
    vids, first = np.unique(met[:, 1], return_index=True)
    return vids, met[first, 0]


def silent_vehicles_stream(reports: DataFrame) -> DataFrame:
    """Vehicles that stop reporting without having left by an exit ramp.

    A vehicle is silent when nothing comes from it for ``SILENT_SECONDS`` after a report
    while others go on; the alarm is raised as soon as the stream has passed that
    time. Returns ``vid, last_time, xway, dir, seg, pos`` of the last report.
    Vehicles that have left or fallen silent are forgotten.
    """
    ship_package(reports.sparkSession)
    ahead = F.timestamp_seconds(F.col("time").cast("long") + F.lit(_AHEAD_SECONDS))
    left = F.coalesce(F.col("lane") == EXIT_LANE, F.lit(False)).cast("int").alias("left")
    timed = reports.where("time is not null and vid is not null").select("vid", "time", "xway", "dir", "pos", "seg", left, ahead.alias("ts"))
    return timed.withWatermark("ts", f"{_AHEAD_SECONDS} seconds").groupBy("vid").applyInPandasWithState(
        _silent_vehicle, SILENT_VEHICLES_DDL, ", ".join(f"{c} INT" for c in _LAST_REPORT), "append", GroupStateTimeout.EventTimeTimeout
    )


_LAST_REPORT = ["time", "xway", "dir", "pos", "seg", "left"]


def _silent_vehicle(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Keeps the last report of one vehicle, with a timeout that ends when no other follows."""
    seen = np.array(state.get if state.exists else [], np.int64).reshape(-1, len(_LAST_REPORT))
    if state.hasTimedOut:
        state.remove()
        silent = seen[seen[:, 5] == 0]
    else:
        for batch in batches:
            seen = _one_a_second(np.concatenate([seen, batch[_LAST_REPORT].to_numpy(np.int64)]))
        silent = seen[:-1][(np.diff(seen[:, 0]) > SILENT_SECONDS) & (seen[:-1, 5] == 0)]
        last = seen[-1].tolist()
        state.update(tuple(last))
        # Ends once the stream has passed this moment, in milliseconds.
        state.setTimeoutTimestamp(max((last[0] + SILENT_SECONDS) * 1000, state.getCurrentWatermarkMs() + 1, 1))
    if len(silent):
        time, xway, direction, pos, seg, _ = silent.T
        yield pd.DataFrame({"vid": key[0], "last_time": time, "xway": xway, "dir": direction, "seg": seg, "pos": pos})


def _one_a_second(seen: np.ndarray) -> np.ndarray:
    """One row for each time, in order: the least place, and whether the vehicle left."""
    seen = seen[np.lexsort(seen.T[::-1])]
    first = np.flatnonzero(np.diff(seen[:, 0], prepend=seen[0, 0] - 1))
    left = np.maximum.reduceat(seen[:, 5], first)
    seen = seen[first]
    seen[:, 5] = left
    return seen
