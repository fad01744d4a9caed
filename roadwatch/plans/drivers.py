"""Drivers whose speeds, taken as a whole, are unlike those usual where they drove."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadwatch.session import stored

#: Speeds further than this from the middle one, in mph, count as equally far: they are glitches.
REACH = 250

SEGMENT = ["xway", "dir", "seg"]


def unusual_drivers(reports: DataFrame) -> DataFrame:
    """For each vehicle, the number of its reports with a speed and how unusual the speeds are.

    ``distance`` is the greatest difference, over all speeds, between the share of
    the vehicle's reports up to that speed and the share expected from the
    segments it reported from; 0 is usual, 1 the most unusual. Unlike a mean it
    also shows drivers who are now too slow and now too fast. Without a speed
    a vehicle is left out.

    Reports are summed up by vehicle, segment and speed first. Shares change only at
    the vehicle's own speeds by steps, so expectations are looked up just there.
    """
    known = reports.where("spd is not null")
    middle = known.groupBy("spd").agg(F.count("*").alias("n")).agg(F.expr("cast(percentile(spd, 0.5, n) as long)")).first()[0] or 0
    level = F.least(F.greatest(F.col("spd").cast("long") - middle + REACH, F.lit(0)), F.lit(2 * REACH)).cast("int").alias("level")
    counts = stored(known.groupBy("vid", *SEGMENT, level).agg(F.count("*").alias("n")), "speed-counts")
    usual = stored(_usual_shares(counts), "usual-speeds")
    own = counts.groupBy("vid", "level").agg(F.sum("n").alias("n")).groupBy("vid").agg(
        F.array_sort(F.collect_list(F.struct("level", "n"))).alias("speeds"), F.sum("n").alias("reports")
    )
    drives = counts.groupBy("vid", *SEGMENT).agg(F.sum("n").alias("here")).join(own, "vid").join(usual, SEGMENT)
    # Element k of the shares belongs to speeds below level k, so the next one includes that level.
    expected = F.expr("transform(speeds, s -> struct(s.n, here * shares[s.level] as below, here * shares[s.level + 1] as upto))")
    steps = drives.select("vid", "reports", F.posexplode(expected).alias("step", "s")).groupBy("vid", "step").agg(
        F.first("reports").alias("reports"), F.first("s.n").alias("n"), F.sum("s.below").alias("below"), F.sum("s.upto").alias("upto")
    )
    so_far = F.sum("n").over(Window.partitionBy("vid").orderBy("step"))
    off = F.greatest(F.abs(so_far - F.col("upto")), F.abs(so_far - F.col("n") - F.col("below"))) / F.col("reports")
    # Rounded, as the last digits of sums depend on the order of rows.
    return steps.withColumn("off", off).groupBy("vid").agg(F.first("reports").alias("reports"), F.round(F.max("off"), 9).alias("distance"))


def _usual_shares(counts: DataFrame) -> DataFrame:
    """For each segment, the share of its reports below each level of speed, and below none."""
    levels = counts.select(*SEGMENT).distinct().withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(2 * REACH))))
    seen = counts.groupBy(*SEGMENT, "level").agg(F.sum("n").alias("n"))
    whole = Window.partitionBy(*SEGMENT)
    share = F.sum("n").over(whole.orderBy("level")) / F.sum("n").over(whole)
    shares = levels.join(seen, [*SEGMENT, "level"], "left").fillna(0, ["n"]).select(*SEGMENT, "level", share.alias("share"))
    sorted_shares = F.array_sort(F.collect_list(F.struct("level", "share"))).getField("share")
    return shares.groupBy(*SEGMENT).agg(F.concat(F.array(F.lit(0.0)), sorted_shares).alias("shares"))
