"""Filled series, weather effects, forecasts from saved models, and stages that outlast a session."""

from __future__ import annotations

import math
import statistics
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from loadcast import workspace
from loadcast.operators import models
from loadcast.operators.sequence import complete_hours, numbered
from loadcast.plans import forecast, queries as q, reports, stages
from loadcast.schema import MODEL_INPUTS
from tests.conftest import assert_same_rows, duck

START = datetime(2024, 3, 30, 20)


def hour(n: float) -> datetime:
    return START + timedelta(hours=n)


def test_missing_hours_lie_on_a_straight_line(spark):
    # The clock change at the end of March and the turn of the month lie in between.
    readings = [(1, hour(0), 10.0), (1, hour(3), 40.0), (1, hour(4), 1.0), (1, hour(54), 51.0), (2, hour(9), 7.0), (None, hour(1), 5.0)]
    got = complete_hours(spark.createDataFrame(readings, "meter_id long, hour_start timestamp_ntz, energy double")).collect()
    rows = {(r["meter_id"], r["hour_start"]): tuple(r)[2:] for r in got}
    assert len(rows) == len(got) == 55 + 1 + 1
    assert rows[1, hour(1)] == (20.0, True, 2) and rows[1, hour(2)] == (30.0, True, 2) and rows[1, hour(3)] == (40.0, False, 0)
    assert all(rows[1, hour(h)] == (pytest.approx(h - 3), True, 49) for h in range(5, 54))
    assert rows[2, hour(9)] == (7.0, False, 0)


def test_hourly_series_of_the_tables(spark, sf001):
    got = q.complete_hourly_series(spark, sf001)
    assert_same_rows(got, duck(sf001), reports.COMPLETE_HOURLY_SERIES_SQL, ["meter_id", "hour_start"])
    hours = defaultdict(list)
    for r in got.select("meter_id", "hour_start").collect():
        hours[r["meter_id"]].append(r["hour_start"])
    for found in hours.values():
        assert max(found) - min(found) == timedelta(hours=len(set(found)) - 1) and len(set(found)) == len(found)


def test_weather_effect_of_made_meters(spark):
    columns = "meter_id long, building_code string, ts timestamp_ntz, energy double, hdd18_3 double, cdd10 double"
    rows = []
    for i in range(60):
        h, c = float(i % 7), float(i * i % 5)
        at = hour(24 * i)
        rows += [(1, "A", at, 10 + 2 * h, h, 0.0), (2, "B", at, 5 - 3 * h + 4 * c, h, c), (3, "C", at, 7 + h, h, 2 * h), (4, "D", at, 8.0 + c, 3.0, c)]
    buildings = [("A", "cold", 10.0), ("B", "marine", None), ("C", "cold", float("nan")), ("X", "cold", 1.0)]
    register = spark.createDataFrame(buildings, "building_code string, climate_zone string, floor_area_m2 double")
    got = reports.weather_normalised_consumption(spark.createDataFrame(rows, columns), register).collect()
    assert {r["building_code"] for r in got} == set("ABCD") and sum(r["n_rows"] for r in got) == 240
    for r in got:
        base = {"A": 10, "B": 5, "C": 7, "D": 8}[r["building_code"]] * r["n_rows"]
        assert r["normalised_energy"] == pytest.approx(base) and r["total_energy"] == pytest.approx(base + r["weather_energy"])
        assert r["normalised_per_m2"] == (pytest.approx(base / 10) if r["building_code"] == "A" else None)
        assert (r["climate_zone"] is None) == (r["building_code"] == "D")


def test_weather_effect_of_the_tables(spark, sf001):
    got = q.weather_normalised_consumption(spark, sf001)
    assert_same_rows(got, duck(sf001), reports.WEATHER_NORMALISED_CONSUMPTION_SQL, ["building_code", "year", "month"], rel=1e-6, abs_tol=1e-5)


def test_time_until_share_is_an_exact_order_statistic(spark):
    for hours in ([5], [1, 2, 3, 4, 5], [1, 1, 1, 1, 9], [0.5, 30, 30.5, 31, 55, 55, 56, 57, 80], list(range(50)) + [10] * 30):
        rows = spark.createDataFrame([(hour(h),) for h in hours], "ts timestamp_ntz")
        want = min(h for h in hours if 5 * sum(x <= h for x in hours) >= 4 * len(hours))
        assert forecast.time_until_share(rows) == hour(want)
    assert forecast.time_until_share(rows.limit(0)) is None


def test_numbers_follow_the_order(spark):
    rows = spark.range(500).select((F.col("id") * 7919 % 503).alias("x"), F.lit("same").alias("y"))
    for table in (rows, rows.limit(0)):
        want = {x: i for i, x in enumerate(sorted(r["x"] for r in table.collect()))}
        assert {r["x"]: r["n"] for r in numbered(table, [F.col("y"), "x"], "n").collect()} == want


def test_other_rows_are_each_drawn_once(spark):
    rows = spark.range(300).selectExpr("'f' file_name", "int(id) line_no", "id value")
    got = forecast.with_other_row(rows, ["value"]).collect()
    again = forecast.with_other_row(rows.repartition(7), ["value"]).collect()
    assert Counter(r["other"]["value"] for r in got) == Counter(range(300)) and sum(r["other"]["value"] == r["value"] for r in got) < 10
    assert {r["value"]: r["other"]["value"] for r in got} == {r["value"]: r["other"]["value"] for r in again}


def test_next_readings(spark, sf001):
    got = {r["meter_id"]: r for r in q.forecast_next_reading(spark, sf001).collect()}
    series = defaultdict(list)
    for r in q.clean_readings(spark, sf001).collect():
        series[r["meter_id"]].append(r)
    assert got.keys() == series.keys()
    for meter, rows in series.items():
        rows = sorted(rows, key=lambda r: (r["ts"], r["file_name"], r["line_no"]))[-3:]
        energies, last, r = [x["energy"] for x in rows], rows[-1], got[meter]
        step = timedelta(hours=1) if last["file_name"].startswith("feeds/hourly/") else timedelta(days=1)
        assert (r["last_ts"], r["next_ts"], r["energy_lag1"]) == (last["ts"], last["ts"] + step, last["energy"])
        assert math.isclose(r["energy_ma_3"], statistics.fmean(energies)) and r["temp_avg"] == (last["t2m_max"] + last["t2m_min"]) / 2
        assert (r["prediction"] is None) == (len(rows) == 1)
        if len(rows) > 1:
            assert math.isclose(r["energy_std_3"], statistics.stdev(energies), abs_tol=1e-9) and r["energy_lag2"] == energies[-2]


def test_backtest_uses_later_rows_only(spark, sf001):
    got = q.forecast_backtest_by_month(spark, sf001).collect()
    features = stages.leak_free_feature_table(spark, sf001)
    until = got[0]["trained_until"]
    assert sum(r["n_rows"] for r in got) == features.where(F.col("ts") > F.lit(until).cast("timestamp_ntz")).count()
    assert all(r["mae"] <= r["rmse"] and r["trained_until"] == until for r in got) and len({(r["year"], r["month"]) for r in got}) == len(got)
    earlier = features.where(F.col("ts") <= F.lit(until).cast("timestamp_ntz")).agg(*[F.max(c) for c in MODEL_INPUTS]).first()
    model, _ = stages.backtest_model(spark, sf001)
    assert list(model.stages[1].originalMax) == [float(x) for x in earlier]


def test_input_importance(spark, sf001):
    got = q.model_input_importance(spark, sf001).collect()
    evaluation = {r["model_version"]: r for r in q.train_evaluate_models(spark, sf001).collect()}
    assert Counter(r["model_version"] for r in got) == {"v1": 7, "v2": 8}
    for r in got:
        assert (r["n_test"], r["rmse"]) == (evaluation[r["model_version"]]["n_test"], evaluation[r["model_version"]]["rmse"])
        assert r["rmse_rise"] == r["shuffled_rmse"] - r["rmse"]
        assert r["rmse_rise"] > 0 if r["input_name"] == "energy_ma_3" else math.isfinite(r["rmse_rise"])


def test_a_later_session_trains_nothing(spark, sf001, monkeypatch):
    first = {(r["file_name"], r["line_no"]): r for r in q.score_stored_features(spark, sf001).collect()}
    test = {(r["file_name"], r["line_no"]): r["prediction"] for r in q.fit_seasonal_model(spark, sf001).collect()}
    assert len(first) == q.build_features(spark, sf001).count() and all(first[k]["prediction_v2"] == p for k, p in test.items())

    def fails(*_, **__):
        raise AssertionError("built again")

    # A new session knows nothing of the stages that this one has opened.
    monkeypatch.setattr(workspace, "_WORKSPACES", {})
    for name in ("run_clean", "build_features", "train_and_evaluate"):
        monkeypatch.setattr(stages, name, fails)
    again = q.score_stored_features(spark, sf001)
    assert {(r["file_name"], r["line_no"]): r for r in again.collect()} == first
    store = workspace.workspace_for(spark, sf001).store
    assert store.superseded().where("stage = 'predictions'").count() >= 1
    assert store.current("predictions", "other feeds") is None


def test_changed_feeds_replace_stored_stages(spark, sf001, tmp_path, monkeypatch):
    rows = {name: spark.read.parquet(f"{sf001}/{name}.parquet") for name in ("meter_readings", "legacy_readings")}
    for name, table in rows.items():
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    spark.conf.set("spark.loadcast.store", f"{tmp_path}/store")
    try:
        before = q.clean_readings(spark, str(tmp_path)).count()
        rows["legacy_readings"].where("line_no > 5").write.mode("overwrite").parquet(f"{tmp_path}/legacy_readings.parquet")
        monkeypatch.setattr(workspace, "_WORKSPACES", {})
        assert q.clean_readings(spark, str(tmp_path)).count() < before
        assert workspace.workspace_for(spark, str(tmp_path)).store.record().count() == 2
    finally:
        spark.conf.unset("spark.loadcast.store")


def test_predictions_need_known_seasons(spark, sf001):
    model = stages.training_result(spark, sf001).models
    rows = stages.feature_table(spark, sf001).limit(3).withColumn("season", F.lit("monsoon"))
    with pytest.raises(Exception, match="monsoon|nseen"):
        forecast.score_features(rows, model["v1"], models.set_unseen_labels(model["v2"], "error")).collect()


def test_day_ahead_hours_look_back_by_time(spark):
    series = [(1, hour(h), float(h), h == 30, 0) for h in range(200)] + [(2, hour(h), 1.0, False, 0) for h in range(3)]
    series = spark.createDataFrame(series, "meter_id long, hour_start timestamp_ntz, energy double, is_filled boolean, gap_hours long")
    rows = {(r["meter_id"], r["hour_start"]): r for r in forecast.day_ahead_hours(series).collect()}
    assert len(rows) == 200 + 24 + 3 + 24
    for h in range(224):
        r = rows[1, hour(h)]
        assert r["energy_1d"] == (h - 24 if h >= 24 else None) and r["energy_1w"] == (h - 168 if h >= 168 else None)
        assert r["is_real"] == (168 <= h < 200 and h != 198) and r["hour"] == hour(h).hour
        assert r["day_of_week"] == hour(h).isoweekday() % 7 + 1 and (r["energy"] is None) == (h >= 200)


def test_next_day_forecast_covers_every_hourly_meter(spark, sf001):
    got = q.forecast_next_day(spark, sf001).collect()
    last = {r[0]: r[1] for r in q.complete_hourly_series(spark, sf001).groupBy("meter_id").agg(F.max("hour_start")).collect()}
    assert {(r["meter_id"], r["hour_start"]) for r in got} == {(m, at + timedelta(hours=h)) for m, at in last.items() for h in range(1, 25)}
    assert len(got) == 24 * len(last)
    assert all((r["prediction"] is None) == (r["energy_1d"] is None or r["energy_1w"] is None) for r in got)
    scored = [r for r in got if r["prediction"] is not None]
    assert len(scored) >= 100
    rmse = math.sqrt(statistics.fmean((r["prediction"] - r["energy_1w"]) ** 2 for r in scored))
    assert rmse < statistics.pstdev(r["energy_1w"] for r in scored)
