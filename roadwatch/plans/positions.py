"""Repair the positions of each trip: one plausible position for every moment.

Reports are sent again with a position moved by some metres, and some positions
are plainly wrong. Of all ways to choose at most one report for each moment of
a trip, the one kept agrees best with the speeds that the vehicle reported.
"""

from __future__ import annotations

from bisect import insort
from collections.abc import Iterator
from itertools import groupby
from math import inf
from operator import itemgetter

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.operators.sequences import gap_session_labels
from roadwatch.operators.trips import TRIP_GAP_SECONDS
from roadwatch.plans.shared_id import SHARED_ID
from roadwatch.schema import TRIP_KEYS
from roadwatch.session import ship_package

#: A mile an hour is 44,704 hundred-thousandths of a metre per second. Costs are
#: whole numbers of that unit, so equal paths are equal exactly.
UNITS = 100_000
MPH = 44_704
#: Leaving a moment without a report costs as much as a jump of this many metres.
GAP_METRES = 1000

#: Trips are put together until they have so many moments, and then go back to Spark.
MOMENTS_AT_ONCE = 10_000

REPAIRED = "vid int, xway int, dir int, time int, pos double, filled boolean"


def repaired_positions(reports: DataFrame) -> DataFrame:
    """One row for each moment of each trip: its position, and whether it had to be filled in.

    A path chooses reports with rising times. Each chosen report costs the
    distance in metres between its position and the one expected from the
    report chosen before it and its own speed, or nothing if it has no speed
    between 0 and 100. Each moment without a chosen report costs ``GAP_METRES``. The
    cheapest path is kept; among equals the one that, seen from the end, has the
    later report, then the one of lower position. Moments without a report
    lie on a line between their neighbours; before the first and after the last
    chosen report the vehicle stands.

    The id shared by unregistered vehicles is left out, as are reports that lack
    their vehicle, road, time or position.
    Copies of a report change nothing. A trip is handled as a whole, so a task
    needs memory for the moments of one trip.
    """
    ship_package(reports.sparkSession)
    speed = F.when(F.col("spd").between(0, 100), F.col("spd")).otherwise(-1)
    seen = (
        reports.where(F.col("vid") != SHARED_ID)
        .dropna(subset=[*TRIP_KEYS, "time", "pos"])
        .select(*TRIP_KEYS, "time", "pos", speed.alias("spd"))
    )
    trip = [*TRIP_KEYS, "start_time"]
    trips = gap_session_labels(seen, TRIP_KEYS, TRIP_GAP_SECONDS).select(*trip, "time", "pos", "spd")
    # Sorted rows pass through a task one trip after the other; collected lists of all its trips would have to fit at once.
    return trips.repartition(*trip).sortWithinPartitions(*trip, "time", "pos", "spd").mapInPandas(_repair, REPAIRED)


def _repair(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Takes the reports in order, trip by trip; a trip may go on in the next batch."""
    columns = [field.split()[0] for field in REPAIRED.split(", ")]
    reports = (report for batch in batches for report in zip(*[batch[c].tolist() for c in batch]))
    rows = []
    for (vid, xway, direction, _), trip in groupby(reports, itemgetter(0, 1, 2, 3)):
        *_, times, positions, speeds = zip(*dict.fromkeys(trip))  # each report once
        path = likeliest_path(times, positions, speeds, direction)
        rows += [(vid, xway, direction, *moment) for moment in with_gaps_filled(times, path)]
        if len(rows) >= MOMENTS_AT_ONCE:
            yield pd.DataFrame(rows, columns=columns)
            rows = []
    if rows:
        yield pd.DataFrame(rows, columns=columns)


def likeliest_path(times: list[int], positions: list[int], speeds: list[int], direction: int) -> dict[int, int]:
    """Time and position of the reports on the cheapest path, latest first.

    Reports come sorted by time and position; a speed of -1 is unknown.

    ``balance`` is what the path up to a report costs, less what its moments would
    cost without reports. It is never above zero, and a report adds at least
    ``-GAP_METRES`` to the balance of the one before it. Earlier reports are tried
    by balance, so the search ends as soon as no other can be better.
    """
    gap = GAP_METRES * UNITS
    metres_a_second = MPH if direction == 0 else -MPH
    earlier: list[tuple] = []  # (balance, -time, position, report before), the best first
    i = 0
    while i < len(times):
        time, here = times[i], []
        while i < len(times) and times[i] == time:
            position, choices = positions[i], []
            # Reports of one moment and place may differ in speed; each step uses the one that suits it.
            while i < len(times) and (times[i], positions[i]) == (time, position):
                choices.append(speeds[i])
                i += 1
            best = (0, inf, 0, None)  # a path that starts here; any report before it wins a tie
            for a in earlier:
                if a[0] - gap > best[0]:
                    break
                moved, seconds = UNITS * (position - a[2]), time + a[1]
                off = min([0 if s < 0 else abs(moved - metres_a_second * s * seconds) for s in choices])
                # No two reports share time and position, so the reports before them are never compared.
                step = (a[0] - gap + off, a[1], a[2], a)
                if step < best:
                    best = step
            here.append((best[0], -time, position, best[3]))
        for report in here:
            insort(earlier, report)
    path, report = {}, earlier[0]
    while report is not None:
        path[-report[1]] = report[2]
        report = report[3]
    return path


def with_gaps_filled(times: list[int], path: dict[int, int]) -> Iterator[tuple[int, float, bool]]:
    """Each time once, with its position and whether the path has no report for it."""
    chosen = sorted(path)
    after = 0
    for time in dict.fromkeys(times):
        while after < len(chosen) and chosen[after] < time:
            after += 1
        if time in path:
            yield time, float(path[time]), False
        elif after in (0, len(chosen)):
            yield time, float(path[chosen[min(after, len(chosen) - 1)]]), True
        else:
            a, b = chosen[after - 1], chosen[after]
            yield time, path[a] + (path[b] - path[a]) * (time - a) / (b - a), True
