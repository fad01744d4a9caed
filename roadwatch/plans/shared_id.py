"""Single trips of the vehicles that report under the shared id 0.

Their reports carry no name, but each tells where its vehicle must have been up
to half a minute before. A report is linked to the one that fits best, if it is
also the best fit the other way round, and links make up trips.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadwatch.session import stored

SHARED_ID = 0
# Longest time between two reports of a trip, in seconds.
LONGEST_STEP = 31
# Greatest distance between a report and where the next one expects it, in metres.
FARTHEST = 100
# One mile per hour in hundred-thousandths of a metre per second, so that all distances are whole numbers.
MPH, METRE = 44704, 100_000
# Reports are compared within cells of this length; a vehicle rarely covers more in one step.
CELL_METRES = 1500

REPORT = ["time", "pos", "spd"]


def unregistered_vehicle_trips(reports: DataFrame) -> DataFrame:
    """Trips of vehicles without an id of their own: xway, dir, start, end and number of reports.

    Rows equal in highway, direction, time, position and speed count once. A
    report without links is a trip by itself.
    """
    # Numbers given once and stored, so that they stay the same in every step below.
    nodes = reports.where(F.col("vid") == SHARED_ID).select("xway", "dir", *REPORT).distinct()
    nodes = stored(nodes.withColumn("id", F.monotonically_increasing_id()), "shared-id-reports")
    links = _links(nodes)
    # Each report points to the one before it; pointers double their reach until all end at a first report.
    heads = nodes.join(links, nodes.id == links.later, "left").select("id", F.coalesce("earlier", "id").alias("head"))
    while True:
        ahead = heads.select(F.col("id").alias("head"), F.col("head").alias("next"))
        moved = stored(heads.join(ahead, "head").select("id", F.col("next").alias("head"), (F.col("next") != F.col("head")).alias("moved")), "trip-heads")
        heads = moved.select("id", "head")
        if moved.where("moved").isEmpty():
            break
    place = F.struct("time", "pos")
    trips = nodes.join(heads, "id").groupBy("xway", "dir", "head").agg(
        F.min(place).alias("start"), F.max(place).alias("end"), F.count("*").alias("reports")
    )
    return trips.select(
        "xway", "dir", F.col("start.time").alias("start_time"), F.col("start.pos").alias("start_pos"),
        F.col("end.time").alias("end_time"), F.col("end.pos").alias("end_pos"), "reports",
    )


def _links(nodes: DataFrame) -> DataFrame:
    """Pairs of reports, ``earlier`` and ``later``, that are each other's best fit."""
    step = lambda time: F.floor(time / F.lit(LONGEST_STEP))
    cell = lambda pos: F.floor(pos / F.lit(CELL_METRES))
    towards = F.when(F.col("dir") == 0, 1).otherwise(-1)

    def expected(seconds: Column) -> Column:
        """The cells, two at most, in which the vehicle was so long ago."""
        origin = F.col("pos") - towards * F.col("spd").cast("long") * MPH * seconds / METRE
        at = step(F.col("time") - seconds).alias("step")
        return F.array(*[F.struct(cell(origin + off).alias("cell"), at) for off in (-FARTHEST, FARTHEST)])

    # Each second is looked up by itself, so a glitched speed leads to few cells, however far away.
    seconds = F.sequence(F.lit(1), F.lit(LONGEST_STEP))
    later = (
        nodes.where("spd is not null")
        .withColumn("from", F.explode(F.array_distinct(F.flatten(F.transform(seconds, expected)))))
        .select("xway", "dir", "from.cell", "from.step", F.struct(*REPORT, "id").alias("b"))
    )
    earlier = nodes.select("xway", "dir", cell(F.col("pos")).alias("cell"), step(F.col("time")).alias("step"), F.struct(*REPORT, "id").alias("a"))
    seconds = F.col("b.time") - F.col("a.time")
    off = F.abs((F.col("b.pos") - F.col("a.pos")).cast("long") * METRE - towards * MPH * F.col("b.spd").cast("long") * seconds)
    pairs = (
        later.join(earlier, ["xway", "dir", "cell", "step"])
        .where(seconds.between(1, LONGEST_STEP)).withColumn("off", off).where(F.col("off") <= FARTHEST * METRE)
    )
    pairs = stored(pairs.select("a", "b", "off"), "report-pairs")
    fit = lambda side: F.min(F.struct("off", *[f"{side}.{c}" for c in REPORT], f"{side}.id"))
    following = pairs.groupBy(F.col("a.id").alias("earlier")).agg(fit("b").alias("best")).select("earlier", F.col("best.id").alias("later"))
    followed = pairs.groupBy(F.col("b.id").alias("later")).agg(fit("a").alias("best")).select(F.col("best.id").alias("earlier"), "later")
    return following.join(followed, ["earlier", "later"])

