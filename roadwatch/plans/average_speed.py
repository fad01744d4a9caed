"""Average-speed enforcement: fines for trips that cross a zone too fast.

A trip is a gap session (31 s) of one vehicle's in-zone reports on one
highway and direction. Its lowest and highest reports by position give the
average speed; the trip is fined when the lowest lies in the zone's first
segment, the highest in its last, and the speed is above the limit. The
``spd`` column plays no part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.functions.speed import ordered_times
from roadwatch.operators.filters import ZONE_FIRST_SEG, ZONE_LAST_SEG
from roadwatch.operators.sequences import gap_sessions
from roadwatch.operators.trips import (
    ENDPOINT_MERGE,
    ZONE_TRIPS_CTE,
    trip_endpoint_sql,
    TRIP_GAP_SECONDS,
    ZONE_LIMIT_MPH,
    endpoint_points,
    is_crossing,
    is_too_fast,
    trip_endpoints,
    unpack_endpoints,
    with_trip_speed,
    zone_violations,
)
from roadwatch.schema import AVG_SPEED_FINE_COLUMNS, TRIP_KEYS

# Salts of the join of reports to zone segments, of which there are only about a hundred.
JOIN_SALTS = 64

# Reference SQL over `position_reports` and `speed_zones` views, for tests.
AVG_SPEED_FINES_SQL = f"""
WITH {ZONE_TRIPS_CTE}
SELECT CASE WHEN dir = 0 THEN lo_time ELSE hi_time END AS time1,
       CASE WHEN dir = 0 THEN hi_time ELSE lo_time END AS time2,
       vid, xway, dir, avg_spd
FROM ends WHERE lo_seg = 52 AND hi_seg = 56 AND NOT isnan(avg_spd) AND avg_spd > 60
"""

ZONE_CROSSING_STATS_SQL = f"""
WITH {ZONE_TRIPS_CTE},
c AS (SELECT *, lo_seg = 52 AND hi_seg = 56 AS crossing FROM ends)
SELECT xway, dir, COUNT(*) AS sessions,
       COUNT(*) FILTER (WHERE crossing) AS crossings,
       COUNT(*) FILTER (WHERE crossing AND NOT isnan(avg_spd) AND avg_spd > 60) AS fined,
       AVG(avg_spd) FILTER (WHERE crossing AND isfinite(avg_spd)) AS mean_avg_spd,
       MAX(avg_spd) FILTER (WHERE crossing AND isfinite(avg_spd)) AS max_avg_spd
FROM c GROUP BY xway, dir
"""

_ZONED_REPORTS = """(
  SELECT z.zone_id, z.first_seg, z.last_seg, z.max_avg_mph, p.*
  FROM position_reports p JOIN speed_zones z
    ON (z.xway IS NULL OR z.xway = p.xway) AND (z.dir IS NULL OR z.dir = p.dir)
   AND p.seg BETWEEN z.first_seg AND z.last_seg)"""

_ZONE_TRIPS_CTE = trip_endpoint_sql(_ZONED_REPORTS, "zone_id, vid, xway, dir")

ZONE_AVG_SPEED_FINES_SQL = f"""
WITH {_ZONE_TRIPS_CTE}
SELECT zone_id, CASE WHEN dir = 0 THEN lo_time ELSE hi_time END AS time1,
       CASE WHEN dir = 0 THEN hi_time ELSE lo_time END AS time2, vid, xway, dir, avg_spd
FROM ends
WHERE lo_seg = first_seg AND hi_seg = last_seg AND NOT isnan(avg_spd) AND avg_spd > max_avg_mph
"""

ZONE_FINE_SUMMARY_SQL = f"""
WITH {_ZONE_TRIPS_CTE},
agg AS (SELECT zone_id,
               COUNT(*) FILTER (WHERE lo_seg = first_seg AND hi_seg = last_seg) AS crossings,
               COUNT(*) FILTER (WHERE lo_seg = first_seg AND hi_seg = last_seg
                                AND NOT isnan(avg_spd) AND avg_spd > max_avg_mph) AS fines
        FROM ends GROUP BY zone_id)
SELECT z.zone_id, regexp_replace(z.label, '^\\s+|\\s+$', '', 'g') AS label,
       COALESCE(a.crossings, 0) AS crossings, COALESCE(a.fines, 0) AS fines
FROM speed_zones z LEFT JOIN agg a USING (zone_id)
"""


def avg_speed_fines(
    reports: DataFrame,
    first_seg: int = ZONE_FIRST_SEG,
    last_seg: int = ZONE_LAST_SEG,
    limit: int = ZONE_LIMIT_MPH,
    gap_seconds: int = TRIP_GAP_SECONDS,
) -> DataFrame:
    """One fine per trip crossing the zone above the limit: time1, time2, vid, xway, dir, avg_spd.

    time1 and time2 are the times of the lowest and highest report eastbound
    and the other way round westbound; a vehicle moving against its
    direction gets time1 > time2. Distance in no time is +Infinity.
    """
    trips = with_trip_speed(trip_endpoints(reports, first_seg, last_seg, gap_seconds))
    return zone_violations(trips, first_seg, last_seg, limit).select(*AVG_SPEED_FINE_COLUMNS)


ZONE_COLUMNS = ["zone_id", "first_seg", "last_seg", "max_avg_mph"]


def in_zones(reports: DataFrame, zones: DataFrame) -> DataFrame:
    """Each report once for every zone that it lies in, with the zone's definition.

    A zone applies to its highway (all when null), its direction (both when
    null) and segments first_seg..last_seg. Zones are expanded into one row per
    segment and salt: if the table is too large for Spark to broadcast, a plain
    shuffle on the segment would load a few tasks with everything.
    """
    segments = zones.where(F.col("first_seg") <= F.col("last_seg")).select(
        *ZONE_COLUMNS,
        F.col("xway").alias("zone_xway"),
        F.col("dir").alias("zone_dir"),
        F.explode(F.sequence(F.col("first_seg"), F.col("last_seg"))).alias("seg"),
    )
    salted = segments.withColumn("_salt", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(JOIN_SALTS - 1).cast("long"))))
    salt = F.pmod(F.xxhash64("vid", "time", "pos"), F.lit(JOIN_SALTS))
    located = reports.withColumn("_salt", salt).join(salted, ["seg", "_salt"], "inner").drop("_salt")
    return located.where(
        (F.col("zone_xway").isNull() | (F.col("zone_xway") == F.col("xway")))
        & (F.col("zone_dir").isNull() | (F.col("zone_dir") == F.col("dir")))
    )


def zone_trips(reports: DataFrame, zones: DataFrame, gap_seconds: int = TRIP_GAP_SECONDS) -> DataFrame:
    """Trips through every zone, with their speed and the zone's definition.

    Each zone is sessionised on its own, so overlapping or repeated zones fine
    a trip once per zone.
    """
    located = in_zones(reports.select("time", "vid", "xway", "dir", "seg", "pos"), zones)
    keys = [*ZONE_COLUMNS, *TRIP_KEYS]
    points = endpoint_points(located, keys)
    trips = unpack_endpoints(gap_sessions(points, keys, gap_seconds, ENDPOINT_MERGE))
    return with_trip_speed(trips)


def zone_avg_speed_fines(reports: DataFrame, zones: DataFrame, gap_seconds: int = TRIP_GAP_SECONDS) -> DataFrame:
    """Average-speed fines of every configured zone, with its own segments and limit.

    Zones without a limit or with first_seg > last_seg fine nobody.
    """
    trips = zone_trips(reports, zones.where(F.col("max_avg_mph").isNotNull()), gap_seconds)
    fined = trips.where(
        is_crossing(F.col("first_seg"), F.col("last_seg")) & is_too_fast(F.col("max_avg_mph"))
    )
    time1, time2 = ordered_times(F.col("dir"), F.col("lo_time"), F.col("hi_time"))
    return fined.select("zone_id", time1.alias("time1"), time2.alias("time2"), "vid", "xway", "dir", "avg_spd")


def zone_fine_summary(reports: DataFrame, zones: DataFrame, gap_seconds: int = TRIP_GAP_SECONDS) -> DataFrame:
    """Per zone (all of them): cleaned label, trips crossing it and fines issued."""
    trips = zone_trips(reports, zones, gap_seconds)
    crossing = is_crossing(F.col("first_seg"), F.col("last_seg"))
    fined = crossing & F.col("max_avg_mph").isNotNull() & is_too_fast(F.col("max_avg_mph"))
    per_zone = trips.groupBy("zone_id").agg(
        F.count(F.when(crossing, True)).alias("crossings"), F.count(F.when(fined, True)).alias("fines")
    )
    # Labels lose surrounding white space, Unicode spaces included; case and inner text stay.
    label = F.regexp_replace(F.col("label"), r"(?U)^\s+|\s+$", "")
    return (
        zones.select("zone_id", label.alias("label"))
        .join(per_zone, "zone_id", "left")
        .select(
            "zone_id",
            "label",
            F.coalesce(F.col("crossings"), F.lit(0)).cast("long").alias("crossings"),
            F.coalesce(F.col("fines"), F.lit(0)).cast("long").alias("fines"),
        )
    )


def zone_crossing_stats(
    reports: DataFrame,
    first_seg: int = ZONE_FIRST_SEG,
    last_seg: int = ZONE_LAST_SEG,
    limit: int = ZONE_LIMIT_MPH,
    gap_seconds: int = TRIP_GAP_SECONDS,
) -> DataFrame:
    """Per highway and direction: in-zone trips, crossings, fined crossings and
    the mean and greatest finite speed of the crossings."""
    trips = with_trip_speed(trip_endpoints(reports, first_seg, last_seg, gap_seconds))
    crossing = is_crossing(F.lit(first_seg), F.lit(last_seg))
    finite = crossing & ~F.isnan(F.col("avg_spd")) & (F.abs(F.col("avg_spd")) != float("inf"))
    return trips.groupBy("xway", "dir").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count(F.when(crossing, True)).alias("crossings"),
        F.count(F.when(crossing & is_too_fast(F.lit(limit)), True)).alias("fined"),
        F.avg(F.when(finite, F.col("avg_spd"))).alias("mean_avg_spd"),
        F.max(F.when(finite, F.col("avg_spd"))).alias("max_avg_spd"),
    )


def zone_speed_quantiles_approx(
    reports: DataFrame,
    first_seg: int = ZONE_FIRST_SEG,
    last_seg: int = ZONE_LAST_SEG,
    gap_seconds: int = TRIP_GAP_SECONDS,
    accuracy: int = 10000,
) -> DataFrame:
    """Per highway and direction: crossings with a finite speed, and approximate
    median and 95th percentile of that speed (rank error about 1/accuracy)."""
    trips = with_trip_speed(trip_endpoints(reports, first_seg, last_seg, gap_seconds))
    finite = ~F.isnan(F.col("avg_spd")) & (F.abs(F.col("avg_spd")) != float("inf"))
    crossings = trips.where(is_crossing(F.lit(first_seg), F.lit(last_seg)) & finite)
    agg = crossings.groupBy("xway", "dir").agg(
        F.count(F.lit(1)).alias("crossings"),
        F.percentile_approx("avg_spd", [0.5, 0.95], accuracy).alias("_q"),
    )
    return agg.select("xway", "dir", "crossings", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"))
