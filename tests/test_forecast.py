"""The forecast of fines: what it may know, and how good it is."""

import os

import pytest
from pyspark.sql import functions as F

from roadwatch.plans import average_speed
from roadwatch.plans.forecast import fine_forecast
from roadwatch.sources.tables import reports_in
from tests.conftest import duck, reports_df


def drive(vid, start, mph, mph_in_zone=None):
    """Reports every 30 s from segment 45 to 60, eastbound; the speed may change in the zone."""
    rows, pos, time = [], 45 * 5280.0, start
    while pos < 61 * 5280:
        seg = int(pos // 5280)
        speed = mph_in_zone if mph_in_zone and seg >= 52 else mph
        rows.append((time, vid, speed, 0, 1, 0, seg, int(pos)))
        time, pos = time + 30, pos + speed * 0.44704 * 30
    return rows


def test_foretells_most_fines(spark, data_root):
    tables = os.path.join(data_root, "sf0.1")
    rows = fine_forecast(reports_in(spark, tables)).collect()
    fined, free = [r.chance for r in rows if r.fined], [r.chance for r in rows if not r.fined]
    in_order = sum((a > b) + (a == b) / 2 for a in fined for b in free)
    assert in_order >= 0.9 * len(fined) * len(free) > 0
    assert abs((sum(fined) + sum(free)) / len(rows) - len(fined) / len(rows)) < 0.1
    fines = duck(tables).execute(
        f"SELECT vid, xway, dir, time1 FROM ({average_speed.AVG_SPEED_FINES_SQL}) WHERE least(time1, time2) > 7400"
    ).fetchall()
    assert {f[:3] for f in fines} <= {(r.vid, r.xway, r.dir) for r in rows if r.fined}


def test_nothing_after_entry_counts(spark):
    past = [row for i in range(40) for row in drive(100 + i, 60 * i, 40 + i)]
    steady, braking = drive(1, 8000, 75), drive(1, 8000, 75, mph_in_zone=45)
    a, b = (fine_forecast(reports_df(spark, past + last)).first() for last in (steady, braking))
    assert (a.fined, b.fined) == (True, False)
    assert a.chance == pytest.approx(b.chance) and a.chance > 0.5
    assert fine_forecast(reports_df(spark, past + drive(1, 8000, 42))).first().chance < 0.3


def test_little_to_learn_from(spark):
    rows = drive(1, 0, 80) + drive(2, 0, 80) + drive(3, 8000, 50)
    assert [r.chance for r in fine_forecast(reports_df(spark, rows)).collect()] == [3 / 4]
    assert [r.chance for r in fine_forecast(reports_df(spark, drive(3, 8000, 50))).collect()] == [1 / 2]
    assert fine_forecast(reports_df(spark, [])).isEmpty()
    # Without any known speed, the forecast falls back on the share of fines.
    silent = reports_df(spark, drive(1, 0, 80) + drive(2, 0, 50) + drive(3, 8000, 50)).withColumn("spd", F.lit(None).cast("int"))
    assert [round(r.chance, 2) for r in fine_forecast(silent).collect()] == [0.5]
