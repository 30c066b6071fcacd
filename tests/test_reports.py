"""Approximate and iterative reports checked against exact definitions."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from loadcast.operators.cleaning import sigma_filter_sequential
from loadcast.plans import quality, reports
from loadcast.plans import queries as q
from loadcast.plans.stages import clean_table
from loadcast.schema import CLEAN_COLUMNS, MEASURES
from loadcast.sources.feeds import check_feed_schema, feed_column_profile


def _quantile_ok(values, q_, v):
    n = len(values)
    below = sum(1 for x in values if x < v)
    at_or_below = sum(1 for x in values if x <= v)
    return below <= q_ * n + 0.01 * n and at_or_below >= q_ * n - 0.01 * n and v in values


def test_energy_quantiles_rank_rule(spark, sf01):
    clean = clean_table(spark, sf01)
    groups = {}
    for r in clean.select("building_code", "energy").collect():
        groups.setdefault(r.building_code, []).append(r.energy)
    for r in q.energy_quantiles_by_building(spark, sf01).collect():
        vals = groups[r.building_code]
        assert r.n_rows == len(vals)
        assert r.p50 <= r.p90 <= r.p99
        for q_, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _quantile_ok(vals, q_, v)


def test_baseload_rank_rule(spark, sf01):
    clean = clean_table(spark, sf01).filter(F.col("file_name").startswith("feeds/hourly/"))
    groups = {}
    for r in clean.select("building_code", F.year("ts").alias("y"), F.month("ts").alias("m"), "energy").collect():
        groups.setdefault((r.building_code, r.y, r.m), []).append(r.energy)
    rows = q.baseload_by_building_month(spark, sf01).collect()
    assert len(rows) == len(groups)
    for r in rows:
        vals = groups[(r.building_code, r.year, r.month)]
        assert r.n_rows == len(vals)
        assert abs(r.mean_energy - sum(vals) / len(vals)) <= 1e-9 * max(1.0, abs(r.mean_energy))
        assert _quantile_ok(vals, 0.05, r.p05)


def test_daily_active_meters_within_tolerance(spark, sf01):
    exact = {
        r.d: (r.n, r.k)
        for r in clean_table(spark, sf01)
        .groupBy(F.to_date("ts").alias("d"))
        .agg(F.count(F.lit(1)).alias("n"), F.countDistinct("meter_id").alias("k"))
        .collect()
    }
    got = q.daily_active_meters_approx(spark, sf01).collect()
    assert len(got) == len(exact)
    for r in got:
        n, k = exact[r.reading_date]
        assert r.n_rows == n
        assert abs(r.approx_meters - k) <= max(1, 0.05 * k)


def test_sigma_filter_converged_is_stable(spark, sf01):
    out = q.sigma_filter_converged(spark, sf01)
    passes = {r.passes for r in out.select("passes").distinct().collect()}
    assert len(passes) == 1 and passes.pop() >= 1
    rows = out.drop("passes")
    again, _ = sigma_filter_sequential(rows, MEASURES)
    assert again.count() == rows.count()
    clean_keys = {(r.file_name, r.line_no) for r in clean_table(spark, sf01).collect()}
    assert {(r.file_name, r.line_no) for r in rows.collect()} <= clean_keys
    assert rows.columns == CLEAN_COLUMNS


def test_schema_check_fails_on_missing_or_mistyped(spark):
    good = spark.createDataFrame([], "meter_id bigint")
    with pytest.raises(ValueError, match="missing"):
        check_feed_schema(good, "hourly")
    profile = feed_column_profile({"hourly": spark.createDataFrame([(1, "x")], "meter_id int, date string")})
    rows = {r.column_name: r for r in profile.collect()}
    assert rows["meter_id"].data_type == "int" and rows["meter_id"].matches is False
    assert rows["energy"].data_type is None and rows["energy"].n_rows is None
    assert rows["date"].matches is True and rows["date"].n_null == 0


def test_gap_report_on_made_up_hours(spark):
    base = dt.datetime(2024, 1, 1)
    hours = [0, 1, 2, 5, 6, 10, 10]
    rows = [(7, f"{(base + dt.timedelta(hours=h)).month}/{(base + dt.timedelta(hours=h)).day}/2024 {(base + dt.timedelta(hours=h)).hour}:00") for h in hours]
    rows.append((7, "not a date"))
    df = spark.createDataFrame(rows, "meter_id bigint, date string")
    r = quality.meter_gap_report(df).first()
    assert (r.n_hours, r.n_missing_hours, r.n_gaps, r.longest_gap_hours) == (6, 5, 2, 3)


def _brute_sigma_until_stable(rows, cols, k=3.0):
    import statistics

    kept = list(rows)
    passes = 0
    while True:
        passes += 1
        before = len(kept)
        for c in cols:
            vals = [r[c] for r in kept]
            if len(vals) < 2:
                continue
            m, s = statistics.fmean(vals), statistics.stdev(vals)
            if s == 0:
                continue
            kept = [r for r in kept if m - k * s <= r[c] <= m + k * s]
        if len(kept) == before:
            return kept, passes


def test_sigma_until_stable_equals_brute_force(spark):
    """Made-up rows with nested outliers that only show after earlier passes."""
    from loadcast.plans.clean import sigma_filter_until_stable

    rows = []
    for i in range(200):
        a = float(i % 10)
        b = float((i * 7) % 13)
        if i in (3, 50):
            a = 400.0 + i
        if i in (7, 8, 9):
            b = 60.0 + i
        if i == 11:
            a = 25.0
        rows.append({"id": i, "a": a, "b": b})
    df = spark.createDataFrame([(r["id"], r["a"], r["b"]) for r in rows], "id int, a double, b double")
    expected, passes = _brute_sigma_until_stable(rows, ["a", "b"])
    got, got_passes = sigma_filter_until_stable(df, ["a", "b"])
    assert sorted(r.id for r in got.collect()) == sorted(r["id"] for r in expected)
    assert got_passes == passes


def test_sigma_until_stable_on_long_tails(spark):
    """Many passes over made-up values with long tails, so that ranges keep moving in."""
    import random

    from loadcast.plans.clean import sigma_filter_until_stable

    draw = random.Random(5)
    rows = [{"id": i, "a": draw.lognormvariate(0, 1.2), "b": draw.gauss(0, 1) ** 3, "c": 0.1} for i in range(3000)]
    df = spark.createDataFrame([tuple(r.values()) for r in rows], "id int, a double, b double, c double")
    expected, passes = _brute_sigma_until_stable(rows, ["a", "b", "c"])
    got, got_passes = sigma_filter_until_stable(df, ["a", "b", "c"])
    assert passes > 5 and got_passes == passes
    assert sorted(r.id for r in got.collect()) == sorted(r["id"] for r in expected)


def test_level_shifts_of_made_meters(spark):
    start = dt.datetime(2024, 1, 1)
    rows = []
    for day in range(40):
        at = start + dt.timedelta(days=day)
        noise = (day * 7 % 5) / 10
        # Meter 1 moves on day 20, meter 2 never, meter 3 on day 5, too early for a cut; meter 4 is too short.
        rows += [(1, at, 10.0 + noise + 5 * (day >= 20)), (1, at, 12.0 + noise + 5 * (day >= 20)), (2, at, 0.1), (3, at, 3.0 + (day >= 5))]
        rows += [(4, at, float(day))] if day < 27 else []
    readings = spark.createDataFrame(rows, "meter_id long, ts timestamp_ntz, energy double").selectExpr("*", "0D hdd18_3", "0D cdd10")
    got = {r.meter_id: r for r in reports.consumption_level_shifts(readings).collect()}
    assert set(got) == {1, 2, 3}
    assert (got[1].shift_date, got[1].n_before, got[1].n_after) == (dt.date(2024, 1, 21), 20, 20)
    assert got[1].change == pytest.approx(5) and 0.9 < got[1].explained < 1
    assert (got[2].shift_date, got[2].explained) == (dt.date(2024, 1, 15), None)
    assert (got[3].shift_date, got[3].level_after) == (dt.date(2024, 1, 15), 4.0)
