"""Cleaning job against the reference SQL, plus edge cases on built rows."""

from __future__ import annotations

import pytest

from loadcast.functions.timeparse import READING_TIME_PATTERN, parse_reading_time
from loadcast.operators import cleaning
from loadcast.operators.cleaning import drop_incomplete, sigma_filter, sigma_filter_sequential
from loadcast.plans import clean as clean_plan
from loadcast.plans.stages import clean_result
from tests.conftest import assert_same_rows, duck


def test_parse_reading_time_edge_cases(spark):
    texts = [
        ("1/2/2016 3:00", "2016-01-02 03:00:00"),
        ("01/02/2016 03:00", "2016-01-02 03:00:00"),
        ("x", None),
        ("2/30/2016 1:00", None),
        ("1/2/16 3:00", None),
        ("1/2/2016 3:00:00", None),
        ("1/2/2016 24:00", None),
        ("13/1/2016 1:00", None),
        ("2016-01-02 03:00", None),
        ("", None),
        (None, None),
    ]
    df = spark.createDataFrame([(t,) for t, _ in texts], "date string")
    got = [r[0] for r in df.select(parse_reading_time("date").cast("string")).collect()]
    assert got == [e for _, e in texts]


def test_drop_incomplete_nan_and_null(spark):
    df = spark.createDataFrame([(float("nan"),), (1.0,), (None,)], "x double")
    assert [r.x for r in drop_incomplete(df).collect()] == [1.0]


def test_sigma_filter_noop_cases(spark):
    const = spark.createDataFrame([(5.0,)] * 4, "x double")
    one = spark.createDataFrame([(5.0,)], "x double")
    empty = spark.createDataFrame([], "x double")
    for df in (const, one, empty):
        assert sigma_filter(df, "x").count() == df.count()


def test_time_text_is_matched_once_and_taken_apart_once():
    assert str(parse_reading_time("date")).count(READING_TIME_PATTERN) <= 2


def test_sequential_order_matters(spark):
    rows = []
    for i in range(1, 21):
        a = b = float(i % 2)
        if i == 1:
            a = b = 1000.0
        if i == 2:
            b = 50.0
        rows.append((i, a, b))
    df = spark.createDataFrame(rows, "id int, a double, b double")
    ab, _ = sigma_filter_sequential(df, ["a", "b"])
    ba, _ = sigma_filter_sequential(df, ["b", "a"])
    assert ab.count() == 18
    assert ba.count() == 19


def test_outlier_steps_read_few_rows(spark):
    rows = spark.range(50_000).selectExpr("CAST(id % 1000 AS double) AS a", "IF(id % 5000 = 0, 1e9, CAST(id % 7 AS double)) AS b")
    outer, common = cleaning.split_common(rows, ["a", "b"], cleaning.likely_ranges(rows, ["a", "b"]))
    assert outer.count() == 10
    whole = cleaning.column_spreads(rows, ["a", "b"])
    for c, spread in cleaning.column_spreads(outer, ["a", "b"]).items():
        merged = spread.merged(common[c])
        assert (merged.n, merged.least, merged.greatest) == (whole[c].n, whole[c].least, whole[c].greatest)
        assert merged.stddev == pytest.approx(whole[c].stddev)
    outer.unpersist()


@pytest.mark.parametrize("ranges", [{"a": (-1e12, 1e12), "b": (-1e12, 1e12)}, {"a": (10.0, 20.0), "b": (2.0, 3.0)}])
def test_outlier_bounds_hold_whatever_the_sample_shows(spark, monkeypatch, ranges):
    monkeypatch.setattr(cleaning, "likely_ranges", lambda *_: ranges)
    values = [(float(i % 50), 4e3 if i % 100 == 0 else None if i % 90 == 0 else float(i % 7)) for i in range(1000)]
    df = spark.createDataFrame([*values, (9e5, 1.0)], "a double, b double")
    step_by_step = cleaning.sigma_filter(cleaning.sigma_filter(df, "a"), "b")
    got, steps = sigma_filter_sequential(df, ["a", "b"])
    assert [s.column for s in steps] == ["a", "b"]
    assert sorted(got.collect()) == sorted(step_by_step.collect())


def test_clean_readings_matches_sql(spark, sf01):
    res = clean_result(spark, sf01)
    con = duck(sf01)
    assert_same_rows(res.clean, con, clean_plan.CLEAN_READINGS_SQL, key=["file_name", "line_no"])


def test_stage_counts_match_sql(spark, sf01):
    res = clean_result(spark, sf01)
    counts = clean_plan.stage_counts_frame(spark, res.counts)
    assert_same_rows(counts, duck(sf01), clean_plan.CLEANING_STAGE_COUNTS_SQL)
    values = [r.n_rows for r in counts.orderBy("stage_order").collect()]
    assert values == sorted(values, reverse=True)


def test_many_rows_are_dealt_out_before_copies_are_looked_for(spark, monkeypatch):
    lines = "concat(id % 70 % 2, '.csv') AS file_name", "CAST(id % 70 AS int) AS line_no", "CAST(id % 7 AS double) AS energy"
    rows = spark.range(100).selectExpr(*lines)
    monkeypatch.setattr(clean_plan, "ROWS_PER_PART", 10)
    copies = clean_plan.counted_copies(rows, 100)
    below_exchange = copies._jdf.queryExecution().executedPlan().toString().split("Exchange hashpartitioning(file_name")[1]
    assert "HashAggregate" not in below_exchange
    found = {(r.line_no, r.energy): r._copies for r in copies.collect()}
    assert found == {(i, float(i % 7)): 2 if i < 30 else 1 for i in range(70)}


def test_one_task_never_compares_more_lines_as_tables_grow(spark):
    rows = spark.range(10).selectExpr("'a.csv' AS file_name", "CAST(id AS int) AS line_no")
    parts = spark.sparkContext.defaultParallelism + 1
    plan = clean_plan.counted_copies(rows, 200_000 * parts)._jdf.queryExecution().optimizedPlan().toString()
    assert "RepartitionByExpression" in plan and f", {parts}" in plan
