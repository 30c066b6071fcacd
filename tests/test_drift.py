"""Drift of scoring inputs against the feature rows."""

from __future__ import annotations

import os

import pytest

from loadcast.plans import queries as q
from loadcast.plans.drift import SCORING_INPUT_DRIFT_SQL, tenths
from tests.conftest import assert_same_rows, duck


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_drift_matches_sql(spark, data_root, folder):
    data = os.path.join(data_root, folder)
    got = q.scoring_input_drift(spark, data)
    assert_same_rows(got, duck(data), SCORING_INPUT_DRIFT_SQL, ["year", "month", "input_name"], rel=1e-7)
    assert got.where("drift < 0").isEmpty() and not got.where("drift > 0").isEmpty()


def test_tenths_are_the_least_values_that_reach_them(spark):
    groups = {(1, "a"): [5.0], (1, "b"): [3.0, 1.0, 2.0], (2, "a"): [7.0] * 95 + [8.0, 9.0, 10.0, 11.0, 12.0], (2, "b"): [float(i * 7 % 101) for i in range(101)]}
    df = spark.createDataFrame([(*key, v) for key, values in groups.items() for v in values], "month int, input_name string, value double")
    got = {(r["month"], r["input_name"]): r["cuts"] for r in tenths(df).collect()}
    for key, values in groups.items():
        least = {min(v for v in values if 10 * sum(x <= v for x in values) >= k * len(values)) for k in range(1, 10)}
        assert got[key] == sorted(least)
