"""Count windows: slide a window of ``size`` reports over each key's reports in
time order, one report at a time, and emit the first and last time of every
full window. ``n`` reports of a key give ``max(0, n - size + 1)`` windows.

Reports are pre-aggregated to one point per (key, time) with its number of
copies. A window ending on the j-th copy of a point starts either on an
earlier copy of the same point, or on one of the ``size - 1`` copies just
before it, which :func:`previous_elements` supplies across time buckets. So no
task ever holds a whole key, and a huge group of copies is expanded in
pieces.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadwatch.operators.sequences import DEFAULT_BUCKET_SECONDS, expand_copies, last_n, previous_elements

ACCIDENT_WINDOW = 4


def copies_before(prev: Column, back: int, time_field: str = "time", copies_field: str = "_copies") -> Column:
    """Times of the last ``back`` report copies before a point, oldest first."""
    repeated = F.transform(
        prev, lambda e: F.array_repeat(e[time_field], F.least(e[copies_field], F.lit(back)).cast("int"))
    )
    return last_n(F.flatten(repeated), back)


def window_starts(before: Column, copies: Column, time: Column, size: int) -> Column:
    """(time1, _m) pairs for the windows ending on a point's copies.

    ``before`` holds the times of up to ``size - 1`` copies before the point.
    The window ending on copy j starts ``size - 1`` copies earlier: in
    ``before`` while j < size, else on the point itself, which happens
    ``copies - size + 1`` times.
    """
    back = size - 1
    have = F.size(before)
    entries = []
    for j in range(1, back + 1):
        index = have - F.lit(back) + F.lit(j)  # 1-based position in `before`
        entries.append(
            F.when(
                (F.lit(j) <= copies) & (index >= 1),
                F.struct(F.get(before, index - 1).alias("time1"), F.lit(1).cast("long").alias("_m")),
            )
        )
    entries.append(
        F.when(
            copies > F.lit(back),
            F.struct(time.alias("time1"), (copies - F.lit(back)).cast("long").alias("_m")),
        )
    )
    return F.filter(F.array(*entries), lambda e: e.isNotNull())


def count_windows(
    reports: DataFrame,
    keys: Sequence[str],
    size: int = ACCIDENT_WINDOW,
    time_col: str = "time",
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """One row per full window of ``size`` reports of a key: keys, time1, time2.

    Copies of a report count as separate reports; gaps in time do not reset a
    window.

    A moving vehicle is rarely twice at one place, so most keys have too few
    reports for a window. They are left out first, by a count that shuffles no
    more than a hash of each key.
    """
    keys = list(keys)
    key = F.xxhash64(*keys)
    # Keys that share a hash are counted together: this may keep a key too many, never one too few.
    full = reports.groupBy(key.alias("_key")).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= size)
    reports = reports.select(*keys, time_col).join(full, key == F.col("_key"), "left_semi")
    points = reports.groupBy(*keys, time_col).agg(F.count(F.lit(1)).alias("_copies"))
    return point_windows(points, keys, size, time_col, bucket_seconds)


def point_windows(
    points: DataFrame,
    keys: Sequence[str],
    size: int,
    time_col: str = "time",
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Count windows from points: one row per (keys, time) with ``_copies`` reports."""
    keys = list(keys)
    if size > 1:
        points = previous_elements(points, keys, [time_col], ["_copies"], size - 1, bucket_seconds=bucket_seconds)
        before = copies_before(F.col("_prev"), size - 1, time_col)
    else:
        before = F.array().cast("array<int>")
    starts = window_starts(before, F.col("_copies"), F.col(time_col), size)
    windows = points.select(*keys, F.col(time_col).alias("time2"), F.explode(starts).alias("_w"))
    windows = windows.select(*keys, "_w.time1", "time2", "_w._m")
    return expand_copies(windows, "_m")


def place_incidents(stopped: DataFrame, keys: Sequence[str], size: int = ACCIDENT_WINDOW) -> DataFrame:
    """One row per key with at least ``size`` stopped reports.

    first_time and last_time bound the reports, alert_time is the time of the
    ``size``-th report (copies counted), stopped_reports counts them and
    alerts = stopped_reports - size + 1 is the number of count windows.
    """
    keys = list(keys)
    points = stopped.groupBy(*keys, "time").agg(F.count(F.lit(1)).alias("_copies"))
    points = previous_elements(points, keys, ["time"], ["_copies"], size - 1)
    # Copies up to and including this point, capped at `size`: the point that
    # first reaches `size` holds the alert.
    through = F.size(copies_before(F.col("_prev"), size - 1)) + F.col("_copies")
    incidents = points.groupBy(*keys).agg(
        F.min("time").alias("first_time"),
        F.min(F.when(through >= size, F.col("time"))).alias("alert_time"),
        F.max("time").alias("last_time"),
        F.sum("_copies").alias("stopped_reports"),
    )
    incidents = incidents.where(F.col("stopped_reports") >= size)
    return incidents.withColumn("alerts", F.col("stopped_reports") - F.lit(size - 1))


# Width of the time buckets that split a key's stopped reports.
STOP_BUCKET_SECONDS = 300


def _continues(a: Column, b: Column, gap: int) -> Column:
    """Report b directly follows a in one stop: both stopped at one place, close in time."""
    return F.coalesce(
        (a["spd"] == 0)
        & (b["spd"] == 0)
        & (a["seg"] == b["seg"])
        & (a["pos"] == b["pos"])
        & (b["time"].cast("long") - a["time"].cast("long") <= F.lit(gap)),
        F.lit(False),
    )


def stop_run_windows(reports: DataFrame, keys: Sequence[str], size: int = ACCIDENT_WINDOW, gap: int = 31) -> DataFrame:
    """Count windows inside runs of consecutive stopped reports at one place.

    Each key's reports are ordered by time, then pos, seg, spd and lane; exact
    copies of a row count once. A run is a maximal sequence of consecutive
    reports with spd = 0 at the same seg and pos, no two more than ``gap``
    seconds apart; any other report ends it. A run of n reports gives
    n - size + 1 windows: keys, seg, pos, time1, time2.

    Stopped reports are few, so windows are looked for among them first. A
    window found there counts unless another report of the key lies between its
    first and last one; only the windows are matched with all reports. Time
    buckets keep a dense key's reports spread over tasks in both steps.
    """
    if size < 2:
        raise ValueError("a stop window holds at least two reports")
    keys = list(keys)
    back = size - 1
    order = ["time", "pos", "seg", "spd", "lane"]
    place = F.struct(*[F.col(c) for c in order])
    stopped = reports.where(F.col("spd") == 0).select(*keys, *order).distinct()
    looked = previous_elements(stopped, keys, order, [], back, bucket_seconds=STOP_BUCKET_SECONDS)
    chain = [F.get(F.col("_prev"), i) for i in range(back)] + [place]
    # A window ends here when this report and the `back` stopped ones before it
    # form one unbroken run: every link between neighbours continues the stop.
    full = F.size("_prev") == back
    for earlier, later in zip(chain, chain[1:]):
        full = full & _continues(earlier, later, gap)
    windows = looked.where(full).select(*keys, chain[0].alias("_first"), place.alias("_last"))

    # A window spans at most (size - 1) * gap seconds, so two buckets of that width hold it.
    width = back * gap + 1
    bucket = lambda time: F.floor(time / F.lit(width))
    spanned = F.sequence(bucket(F.col("_first.time")), bucket(F.col("_last.time")))
    spans = windows.select(*[F.col(k).alias(f"_w_{k}") for k in keys], "_first", "_last", F.explode(spanned).alias("_bucket"))
    moving = reports.where(F.col("spd").isNull() | (F.col("spd") != 0)).select(*keys, place.alias("_between"), bucket(F.col("time")).alias("_at"))
    same = [F.col(k).eqNullSafe(F.col(f"_w_{k}")) for k in keys]
    inside = (F.col("_at") == F.col("_bucket")) & (F.col("_between") > F.col("_first")) & (F.col("_between") < F.col("_last"))
    broken = moving.join(spans, [*same, inside]).select(*[f"_w_{k}" for k in keys], F.col("_last").alias("_w_last")).distinct()
    whole = windows.join(broken, [*same, F.col("_last") == F.col("_w_last")], "left_anti")
    return whole.select(
        *keys, F.col("_last.seg").alias("seg"), F.col("_last.pos").alias("pos"), F.col("_first.time").alias("time1"), F.col("_last.time").alias("time2")
    )
