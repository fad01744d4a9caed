"""A ledger of average-speed fines that late reports correct.

Reports arrive in batches, some of them late. A fine is issued when its trip has
closed, that is when reports of a later time have come in from the zone. A late
report may still change the trip; the fine is then withdrawn and, once the trip
has closed again, issued anew where it is still due.

The ledger folder keeps trips, not reports: a trip is its span and its lowest and
highest report, so a late report is merged into it without reading the feed
again. Each run writes below names of its own and counts from the moment its row in
``runs`` is there; a run that broke off leaves nothing behind that is read, and
batches that have been taken in are passed over.
"""

from __future__ import annotations

import uuid
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.functions.speed import MPS_TO_MPH
from roadwatch.operators.filters import ZONE_FIRST_SEG, ZONE_LAST_SEG, zone_reports
from roadwatch.operators.trips import TRIP_GAP_SECONDS, ZONE_LIMIT_MPH
from roadwatch.plans.feed import parse_report_lines
from roadwatch.schema import TRIP_KEYS
from roadwatch.session import ship_package

TRIP_FIELDS = ["start_time", "end_time", "lo_pos", "lo_time", "lo_seg", "hi_pos", "hi_time", "hi_seg"]
CHANGE_FIELDS = ["batch_no", "change", "time1", "time2", *TRIP_KEYS, "avg_spd"]

# Rows that go through the trips of a vehicle: known trips first (with a null batch), then reports as they came.
_ROWS = [*TRIP_KEYS, "batch_no", *TRIP_FIELDS, "closed"]
# Rows that come out: trips as they are now (with a null change), and changes.
_RESULT = (
    ", ".join(f"{c} int" for c in [*TRIP_KEYS, "batch_no", *TRIP_FIELDS]) + ", closed boolean, change string,"
    " time1 int, time2 int, avg_spd double"
)


def take_in(lines: DataFrame, ledger: str, end_of_feed: bool = False) -> None:
    """Take the batches of ``lines`` (line_id, batch_no, line) that are new into the ledger.

    Batches arrive in the order of their numbers, so those up to the greatest one
    taken in before are known and change nothing. ``end_of_feed`` says that nothing follows:
    every trip is closed with the last batch, and new batches are an error from then on.
    Invalid lines and lines without a batch are passed over.
    """
    spark = lines.sparkSession
    ship_package(spark)
    runs = _read(spark, f"{ledger}/runs")
    last = runs.orderBy(F.desc("last_batch"), F.desc("ended")).first() if runs is not None else None
    new = lines.where(F.col("batch_no") > (last.last_batch if last else -(2**31)))
    reports = zone_reports(parse_report_lines(new), ZONE_FIRST_SEG, ZONE_LAST_SEG)
    # One row for each batch, about one for each minute of the feed.
    newest = reports.groupBy("batch_no").agg(F.max("time").alias("newest"))
    batches = new.select("batch_no").distinct().join(newest, "batch_no", "left").orderBy("batch_no").collect()
    if last and last.ended:
        if batches:
            raise ValueError(f"the feed of this ledger has ended with batch {last.last_batch}")
        return
    if not batches and not (last and end_of_feed):
        return
    clock = Clock([b.batch_no for b in batches] or [last.last_batch], [b.newest for b in batches] or [None], last.newest if last else None, end_of_feed)
    points = reports.groupBy(*TRIP_KEYS, "batch_no", "time").agg(
        F.min(F.struct("pos", "seg")).alias("lo"), F.min(F.struct((-F.col("pos")).alias("pos"), "seg")).alias("hi")
    )
    points = points.select(
        *TRIP_KEYS, "batch_no", F.col("time").alias("start_time"), F.col("time").alias("end_time"),
        F.col("lo.pos").alias("lo_pos"), F.col("time").alias("lo_time"), F.col("lo.seg").alias("lo_seg"),
        (-F.col("hi.pos")).alias("hi_pos"), F.col("time").alias("hi_time"), F.col("hi.seg").alias("hi_seg"),
        F.lit(False).alias("closed"),
    )
    if runs is not None:
        known = _latest_trips(spark, ledger, runs)
        touched = points.select(*TRIP_KEYS).union(known.where("not closed").select(*TRIP_KEYS)).distinct()
        points = points.union(known.join(touched, TRIP_KEYS, "left_semi").withColumn("batch_no", F.lit(None).cast("int")).select(_ROWS))
    rows = points.repartition(*TRIP_KEYS).sortWithinPartitions(*TRIP_KEYS, "batch_no", "start_time")
    attempt = uuid.uuid4().hex
    rows.mapInArrow(lambda batches: _followed(batches, clock), _RESULT).write.parquet(f"{ledger}/data/{attempt}")
    number = last.run + 1 if last else 0
    run = spark.createDataFrame(
        [(number, attempt, clock.batches[-1], clock.newest_zone_time, end_of_feed)],
        "run int, attempt string, last_batch int, newest int, ended boolean",
    )
    run.coalesce(1).write.mode("append").parquet(f"{ledger}/runs")


def fine_changes(spark: SparkSession, ledger: str) -> DataFrame:
    """Fines issued and withdrawn, with the batch that caused it: ``CHANGE_FIELDS``."""
    runs = spark.read.parquet(f"{ledger}/runs")
    return _data(spark, ledger, runs).where("change is not null").select(CHANGE_FIELDS)


def standing_fines(spark: SparkSession, ledger: str) -> DataFrame:
    """Fines issued and not withdrawn: time1, time2, vid, xway, dir, avg_spd."""
    fine = ["time1", "time2", *TRIP_KEYS, "avg_spd"]
    signed = F.when(F.col("change") == "issued", 1).otherwise(-1)
    return fine_changes(spark, ledger).groupBy(fine).agg(F.sum(signed).alias("n")).where("n > 0").select(fine)


def _data(spark: SparkSession, ledger: str, runs: DataFrame) -> DataFrame:
    """What the runs wrote, with their numbers."""
    written = runs.select("run", "attempt").collect()  # one row for each run
    paths = {r.attempt: f"{ledger}/data/{r.attempt}" for r in written}
    data = spark.read.schema(_RESULT).parquet(*paths.values())
    attempt = F.regexp_extract(F.col("_metadata.file_path"), r"/data/([0-9a-f]+)/[^/]*$", 1)
    return data.withColumn("attempt", attempt).join(F.broadcast(runs.select("run", "attempt")), "attempt")


def _latest_trips(spark: SparkSession, ledger: str, runs: DataFrame) -> DataFrame:
    """The trips of every vehicle as the last run that touched them left them."""
    trips = _data(spark, ledger, runs).where("change is null")
    latest = trips.groupBy(*TRIP_KEYS).agg(F.max("run").alias("run"))
    return trips.join(latest, [*TRIP_KEYS, "run"], "left_semi").select(*TRIP_KEYS, *TRIP_FIELDS, "closed")


def _read(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


class Clock:
    """Tells with which batch a trip closes: when the zone has sent a time later than its end and the gap."""

    def __init__(self, batches: list[int], newest: list[int | None], before: int | None, end_of_feed: bool):
        self.batches, self.times = batches, []
        for time in newest:
            before = time if before is None or (time is not None and time > before) else before
            self.times.append(-(2**31) if before is None else before)
        self.newest_zone_time = before
        if end_of_feed:
            self.times[-1] = float("inf")

    def closing(self, end_time: int, at: int) -> int | None:
        """The place, from ``at`` on, of the batch that closes a trip with this end; none if it stays open."""
        place = max(bisect_right(self.times, end_time + TRIP_GAP_SECONDS), at)
        return place if place < len(self.times) else None


@dataclass(order=True, slots=True)
class Trip:
    """A trip so far. ``lo`` and ``hi`` are its lowest and highest report: position (negative for ``hi``), time, segment."""

    start: int
    end: int
    lo: tuple[int, int, int]
    hi: tuple[int, int, int]
    closes: int | None = None
    closed: bool = False


class Vehicle:
    """Follows the trips of one vehicle on one highway and direction, batch by batch."""

    def __init__(self, key: tuple[int, int, int], clock: Clock):
        self.key, self.clock = key, clock
        self.trips: list[Trip] = []  # by start; they never overlap
        self.open: list[Trip] = []
        self.changed: list[Trip] = []
        self.at = 0
        self.withdrawn: set[tuple] = set()
        self.changes: list[tuple] = []

    def known(self, trip: Trip) -> None:
        self.trips.append(trip)
        if not trip.closed:
            trip.closes = self.clock.closing(trip.end, 0)
            self.open.append(trip)

    def report(self, batch: int, new: Trip) -> None:
        """Merge a report, as a trip of its own, with the trips that it touches."""
        place = bisect_left(self.clock.batches, batch)
        if place != self.at:
            self.finish_batch()
            self.close_until(place - 1)
            self.at = place
        first = bisect_left(self.trips, new.start, key=lambda t: t.start)
        while first and self.trips[first - 1].end >= new.start - TRIP_GAP_SECONDS:
            first -= 1
        last = first
        while last < len(self.trips) and self.trips[last].start <= new.end + TRIP_GAP_SECONDS:
            old = self.trips[last]
            if old.closed:
                self.withdrawn |= self.fine(old)
            elif old in self.open:
                self.open.remove(old)
            new = Trip(min(old.start, new.start), max(old.end, new.end), min(old.lo, new.lo), min(old.hi, new.hi))
            last += 1
        del self.trips[first:last]
        insort(self.trips, new, key=lambda t: t.start)
        self.open.append(new)

    def finish_batch(self) -> None:
        """Close what the current batch closes, and note the difference that it made."""
        issued = set()
        still_open = []
        for trip in self.open:
            trip.closes = self.clock.closing(trip.end, self.at) if trip.closes is None else trip.closes
            if trip.closes is not None and trip.closes <= self.at:
                trip.closed = True
                issued |= self.fine(trip)
            else:
                still_open.append(trip)
        self.open = still_open
        self._note(self.at, "withdrawn", self.withdrawn - issued)
        self._note(self.at, "issued", issued - self.withdrawn)
        self.withdrawn = set()

    def close_until(self, place: int) -> None:
        """Close the trips that close with batches up to a place, without a report of this vehicle."""
        for trip in [t for t in self.open if t.closes is not None and t.closes <= place]:
            self.open.remove(trip)
            trip.closed = True
            self._note(trip.closes, "issued", self.fine(trip))

    def _note(self, place: int, change: str, fines: set[tuple]) -> None:
        self.changes += [(self.clock.batches[place], change, *fine) for fine in fines]

    def fine(self, trip: Trip) -> set[tuple]:
        """The trip's fine, if it crosses the zone too fast: times in driving order, and speed."""
        (low, low_time, low_seg), (high, high_time, high_seg) = trip.lo, trip.hi
        if low_seg != ZONE_FIRST_SEG or high_seg != ZONE_LAST_SEG:
            return set()
        distance, elapsed = abs(-high - low), abs(high_time - low_time)
        speed = distance / elapsed * MPS_TO_MPH if elapsed else float("inf") if distance else 0.0
        times = (low_time, high_time) if self.key[2] == 0 else (high_time, low_time)
        return {(*times, speed)} if speed > ZONE_LIMIT_MPH else set()

    def rows(self) -> Iterator[tuple]:
        """The vehicle's trips and changes after the last batch, as ``_RESULT``."""
        self.finish_batch()
        self.close_until(len(self.clock.batches) - 1)
        for t in self.trips:
            high = (-t.hi[0], *t.hi[1:])
            yield (*self.key, None, t.start, t.end, *t.lo, *high, t.closed, None, None, None, None)
        for batch, change, time1, time2, speed in self.changes:
            yield (*self.key, batch, *[None] * 9, change, time1, time2, speed)


def _followed(batches: Iterator[pa.RecordBatch], clock: Clock) -> Iterator[pa.RecordBatch]:
    """Follow vehicle after vehicle through rows sorted by vehicle, then batch."""
    vehicle = None
    for batch in batches:
        done: list[tuple] = []
        for *key, batch_no, start, end, lo, lo_time, lo_seg, hi, hi_time, hi_seg, closed in zip(*(c.to_pylist() for c in batch.columns)):
            if vehicle is None or vehicle.key != tuple(key):
                done += vehicle.rows() if vehicle else ()
                vehicle = Vehicle(tuple(key), clock)
            trip = Trip(start, end, (lo, lo_time, lo_seg), (-hi, hi_time, hi_seg), None, closed)
            vehicle.known(trip) if batch_no is None else vehicle.report(batch_no, trip)
        yield _as_batch(done)
    if vehicle:
        yield _as_batch(list(vehicle.rows()))


def _as_batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"int": pa.int32(), "boolean": pa.bool_(), "string": pa.string(), "double": pa.float64()}
    fields = [(name, kinds[kind]) for name, kind in (f.split() for f in _RESULT.split(","))]
    columns = zip(*rows) if rows else [[] for _ in fields]
    return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, (_, kind) in zip(columns, fields)], schema=pa.schema(fields))
