"""Foretell, before a vehicle enters the average-speed zone, how likely a fine is."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.operators.filters import zone_reports
from roadwatch.operators.trips import ZONE_FIRST_SEG, ZONE_LAST_SEG, ZONE_LIMIT_MPH, is_crossing, is_too_fast, trip_endpoints, with_trip_speed
from roadwatch.schema import TRIP_KEYS
from roadwatch.session import stored

#: Reports of a vehicle up to this many seconds before it enters tell its speed.
APPROACH_SECONDS = 900
#: Full minutes before it enters that tell the speed of traffic in the zone.
TRAFFIC_MINUTES = 5
SPEEDS = ["own_speed", "traffic_speed"]


def fine_forecast(reports: DataFrame, learn_until: int = 7200) -> DataFrame:
    """The chance of a fine for each crossing of the zone that starts at ``learn_until`` or later.

    A logistic regression learns from the crossings that ended before that time.
    It sees how fast the vehicle was on its way to the zone, and how fast the
    traffic in the zone was just before. Nothing from the time of entry on
    counts. Speeds that are missing or not between 0 and 100 are unknown.

    Returns the vehicle's keys, ``start_time``, ``chance`` and, to judge the forecast
    by, ``fined``. If the crossings to learn from were all fined, or none was,
    each gets the same chance: (fined + 1) / (crossings + 2).
    """
    trips = with_trip_speed(trip_endpoints(reports)).where(is_crossing(F.lit(ZONE_FIRST_SEG), F.lit(ZONE_LAST_SEG)))
    fined = is_too_fast(F.lit(ZONE_LIMIT_MPH)).alias("fined")
    crossings = stored(trips.select(*TRIP_KEYS, "start_time", "end_time", fined), "crossings")
    known = reports.where("spd between 0 and 100")
    signs = _with_traffic_speed(_with_own_speed(crossings, known), known)
    signs = stored(signs.select(*TRIP_KEYS, "start_time", "end_time", "fined", *SPEEDS), "crossing-signs")
    learned, coming = signs.where(F.col("end_time") < learn_until), signs.where(F.col("start_time") >= learn_until)
    seen, hits, *means = learned.agg(F.count("*"), F.count_if("fined"), *[F.avg(speed) for speed in SPEEDS]).first()
    result = [*TRIP_KEYS, "start_time", "chance", "fined"]
    if hits in (0, seen):
        return coming.withColumn("chance", F.lit((hits + 1) / (seen + 2))).select(result)
    # An unknown speed counts as the mean one, with a weight of its own for not being known.
    usual = {speed: mean or 0.0 for speed, mean in zip(SPEEDS, means)}
    learned, coming = (
        crossings.withColumns({f"no_{speed}": F.isnull(speed).cast("double") for speed in SPEEDS}).fillna(usual)
        for crossings in (learned, coming)
    )
    vectors = VectorAssembler(inputCols=[*SPEEDS, *[f"no_{speed}" for speed in SPEEDS]], outputCol="signs")
    # A little regularisation keeps the weights finite where speed alone decides.
    model = LogisticRegression(featuresCol="signs", labelCol="label", regParam=0.001)
    fitted = model.fit(vectors.transform(learned.withColumn("label", F.col("fined").cast("double"))))
    chance = vector_to_array("probability")[1]
    return fitted.transform(vectors.transform(coming)).withColumn("chance", chance).select(result)


def _with_own_speed(crossings: DataFrame, known: DataFrame) -> DataFrame:
    """Add the mean speed of the vehicle's reports shortly before each crossing.

    Reports are summed up by second first, and meet crossings in spans of
    ``APPROACH_SECONDS``, so a vehicle id with very many reports is no burden.
    """
    span = F.floor(F.col("time") / APPROACH_SECONDS).alias("span")
    seconds = known.groupBy(*TRIP_KEYS, span, "time").agg(F.sum("spd").alias("speeds"), F.count("*").alias("n"))
    last = F.floor(F.col("start_time") / APPROACH_SECONDS)
    spans = crossings.select(*TRIP_KEYS, "start_time", F.explode(F.array(last - 1, last)).alias("span"))
    before = (F.col("time") < F.col("start_time")) & (F.col("time") >= F.col("start_time") - APPROACH_SECONDS)
    own = spans.join(seconds, [*TRIP_KEYS, "span"]).where(before).groupBy(*TRIP_KEYS, "start_time")
    own = own.agg((F.sum("speeds") / F.sum("n")).alias("own_speed"))
    return crossings.join(own, [*TRIP_KEYS, "start_time"], "left")


def _with_traffic_speed(crossings: DataFrame, known: DataFrame) -> DataFrame:
    """Add the mean speed reported in the zone during the last full minutes before each crossing."""
    minutes = (
        zone_reports(known)
        .groupBy("xway", "dir", F.floor(F.col("time") / 60).alias("minute"))
        .agg(F.sum("spd").alias("speeds"), F.count("*").alias("n"))
    )
    later = F.explode(F.sequence(F.col("minute") + 1, F.col("minute") + TRAFFIC_MINUTES)).alias("minute")
    traffic = minutes.select("xway", "dir", "speeds", "n", later).groupBy("xway", "dir", "minute")
    traffic = traffic.agg((F.sum("speeds") / F.sum("n")).alias("traffic_speed"))
    timed = crossings.withColumn("minute", F.floor(F.col("start_time") / 60))
    return timed.join(traffic, ["xway", "dir", "minute"], "left")
