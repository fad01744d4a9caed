"""Average speed across a stretch of road, from two reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Metres per second to miles per hour: 3600 / 1609.344.
MPS_TO_MPH = 2.236936292054402


def average_speed_mph(lo_pos: Column, hi_pos: Column, lo_time: Column, hi_time: Column) -> Column:
    """|hi_pos - lo_pos| / |hi_time - lo_time| in m/s, converted to mph.

    Computed in doubles, divided before multiplying, unrounded. A positive
    distance in zero time is +Infinity and zero over zero is NaN, as IEEE
    division gives; Spark's ANSI division would raise instead.
    """
    distance = F.abs(hi_pos.cast("long") - lo_pos.cast("long")).cast("double")
    elapsed = F.abs(hi_time.cast("long") - lo_time.cast("long")).cast("double")
    return (
        F.when(elapsed != 0, distance / elapsed * F.lit(MPS_TO_MPH))
        .when(distance > 0, F.lit(float("inf")))
        .otherwise(F.lit(float("nan")))
    )


def ordered_times(dir_col: Column, lo_time: Column, hi_time: Column) -> tuple[Column, Column]:
    """(time1, time2) of a trip: low then high position eastbound, reversed westbound."""
    eastbound = dir_col == 0
    time1 = F.when(eastbound, lo_time).otherwise(hi_time)
    time2 = F.when(eastbound, hi_time).otherwise(lo_time)
    return time1, time2
