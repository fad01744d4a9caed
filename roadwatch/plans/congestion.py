"""Traffic jams as they spread over segments and minutes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadwatch.operators.groups import linked_groups
from roadwatch.session import stored

#: A segment is congested in a minute when so many vehicles report from it ...
LEAST_VEHICLES = 2
#: ... at a mean speed below this.
JAM_MPH = 40

ROAD = ["xway", "dir"]

# Reference SQL over a `position_reports` view, for tests: congested cells.
CONGESTED_CELLS_SQL = """
SELECT xway, dir, seg, time // 60 AS minute, list(DISTINCT vid) AS vids FROM position_reports
GROUP BY ALL HAVING COUNT(DISTINCT vid) >= 2 AND AVG(spd) < 40
"""


def congestion_episodes(reports: DataFrame) -> DataFrame:
    """Traffic jams: congested segments and minutes that touch, also at a corner.

    Returns for each jam ``xway, dir, start_minute, start_seg`` (the first minute and
    the least segment in it), ``end_minute``, ``min_seg``, ``max_seg``, ``cells`` (segments
    times minutes) and ``vehicles`` that reported from it.

    Neighbouring segments of a minute are joined to stretches first, so only
    stretches of consecutive minutes have to be linked.
    """
    minute = F.floor(F.col("time") / 60).cast("int").alias("minute")
    # One row for each vehicle, so a hot segment or vehicle id is summed up before it is moved.
    drives = reports.groupBy(*ROAD, "seg", minute, "vid").agg(F.sum("spd").alias("total"), F.count("spd").alias("n"))
    cells = drives.groupBy(*ROAD, "seg", "minute").agg(F.count("*").alias("vehicles"), (F.sum("total") / F.nullif(F.sum("n"), F.lit(0))).alias("mph"))
    cells = cells.where((F.col("vehicles") >= LEAST_VEHICLES) & (F.col("mph") < JAM_MPH)).select(*ROAD, "minute", "seg")
    in_order = Window.partitionBy(*ROAD, "minute").orderBy("seg")
    cells = cells.withColumn("first_seg", F.col("seg") - F.row_number().over(in_order))
    whole = Window.partitionBy(*ROAD, "minute", "first_seg")
    cells = cells.withColumn("last_seg", F.max("seg").over(whole)).withColumn("first_seg", F.min("seg").over(whole))
    cells = stored(cells, "congested-cells")
    stretch = F.struct("minute", "first_seg", *ROAD)
    stretches = cells.select(*ROAD, "minute", "first_seg", "last_seg").distinct().withColumn("a", stretch)
    after = stretches.select(*ROAD, (F.col("minute") - 1).alias("minute"), F.col("first_seg").alias("low"), F.col("last_seg").alias("high"), F.col("a").alias("b"))
    touching = stretches.join(after, [*ROAD, "minute"]).where("low <= last_seg + 1 and high >= first_seg - 1")
    groups = linked_groups(touching.select("a", "b").union(stretches.select("a", F.col("a").alias("b"))))
    # The least stretch of a jam names its first minute and, in it, its least segment.
    placed = cells.withColumn("node", stretch).join(groups, "node").select(*ROAD, "minute", "seg", "label")
    placed = stored(placed, "jam-cells")
    seen = drives.join(placed, [*ROAD, "seg", "minute"]).select("label", "vid").distinct().groupBy("label").agg(F.count("*").alias("vehicles"))
    extent = placed.groupBy("label").agg(
        F.max("minute").alias("end_minute"), F.min("seg").alias("min_seg"), F.max("seg").alias("max_seg"), F.count("*").alias("cells")
    )
    return extent.join(seen, "label").select(
        "label.xway", "label.dir", F.col("label.minute").alias("start_minute"), F.col("label.first_seg").alias("start_seg"),
        "end_minute", "min_seg", "max_seg", "cells", "vehicles",
    )
