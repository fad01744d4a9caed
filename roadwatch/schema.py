"""Schemas of the position report and of the three delivered reports."""

from pyspark.sql import types as T

# Field order of a position report as delivered in the raw text feed.
REPORT_COLUMNS = ["time", "vid", "spd", "xway", "lane", "dir", "seg", "pos"]

REPORT_SCHEMA = T.StructType([T.StructField(c, T.IntegerType(), True) for c in REPORT_COLUMNS])

LINES_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType(), True),
        T.StructField("batch_no", T.IntegerType(), True),
        T.StructField("line", T.StringType(), True),
    ]
)

# Column order of each delivered report; note seg before dir in the outputs.
SPEED_FINE_COLUMNS = ["time", "vid", "xway", "seg", "dir", "spd"]
AVG_SPEED_FINE_COLUMNS = ["time1", "time2", "vid", "xway", "dir", "avg_spd"]
ACCIDENT_COLUMNS = ["time1", "time2", "vid", "xway", "seg", "dir", "pos"]

SPEED_FINES_DDL = "time INT, vid INT, xway INT, seg INT, dir INT, spd INT"
AVG_SPEED_FINES_DDL = "time1 INT, time2 INT, vid INT, xway INT, dir INT, avg_spd DOUBLE"
ACCIDENTS_DDL = "time1 INT, time2 INT, vid INT, xway INT, seg INT, dir INT, pos INT"

# Keys of the stateful groupings.
TRIP_KEYS = ["vid", "xway", "dir"]
PLACE_KEYS = ["vid", "xway", "dir", "seg", "pos"]

# Report file names, as the application delivers them.
REPORT_FILES = {
    "speedfines": SPEED_FINES_DDL,
    "avgspeedfines": AVG_SPEED_FINES_DDL,
    "accidents": ACCIDENTS_DDL,
}
