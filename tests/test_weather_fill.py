"""Missing weather is filled in from the readings around it."""

from __future__ import annotations

import os

import pytest

from loadcast.plans import queries as q
from loadcast.plans.weather_fill import CLEAN_WITH_FILLED_WEATHER_SQL, WEATHER, nearby_medians
from tests.conftest import assert_same_rows, duck


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_filled_readings_match_sql(spark, data_root, folder):
    data = os.path.join(data_root, folder)
    got = q.clean_with_filled_weather(spark, data)
    assert_same_rows(got, duck(data), CLEAN_WITH_FILLED_WEATHER_SQL, ["file_name", "line_no"], rel=1e-7)
    assert not got.where("size(filled) > 0").isEmpty()


def test_medians_come_from_an_hour_around_and_the_same_day(spark):
    nan = float("nan")
    # Made-up temperatures of two buildings: times, and what was delivered.
    rows = [("A", "00:00", None), ("A", "00:30", 1.0), ("A", "01:00", 4.0), ("A", "01:00", nan), ("A", "01:01", 100.0), ("A", "09:00", None), ("B", "00:10", 50.0)]
    rows = [(b, f"2024-05-02 {t}:00", v) for b, t, v in rows] + [("A", "2024-05-01 23:30:00", 70.0)]
    df = spark.createDataFrame(rows, "building_code string, time string, t2m double").selectExpr(
        "building_code", "cast(time as timestamp_ntz) ts", "t2m", *[f"cast(null as double) {c}" for c in WEATHER if c != "t2m"]
    )
    gaps = df.where("t2m is null or isnan(t2m)").selectExpr("building_code", "ts", "array('t2m', 'rh2m') filled")
    got = {r["ts"].strftime("%H:%M"): r["_medians"] for r in nearby_medians(df, gaps).collect()}
    assert got == {"00:00": {"t2m": 2.5}, "01:00": {"t2m": 4.0}}
