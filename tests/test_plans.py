"""Physical plans: no Python evaluation, no whole-table single-task window
for per-meter features, filters and column selections pushed to the scan."""

from __future__ import annotations

import contextlib
import io

import pytest

from loadcast.plans import queries as q


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize(
    "name",
    [
        "clean_readings",
        "build_features",
        "window_features",
        "leak_free_window_features",
        "rolling_zscore_anomalies",
        "time_aware_lags",
        "perturb_columns",
        "gaussian_noise",
        "sample_rows",
        "holiday_effect",
        "conflicting_resends",
        "feed_file_summary",
        "meter_gap_report",
    ],
)
def test_no_python_evaluation(spark, sf001, name):
    plan = _plan(getattr(q, name)(spark, sf001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


@pytest.mark.parametrize("name", ["window_features", "leak_free_window_features", "rolling_zscore_anomalies", "meter_gap_report"])
def test_per_meter_windows_are_partitioned(spark, sf001, name):
    plan = _plan(getattr(q, name)(spark, sf001))
    assert "SinglePartition" not in plan
    assert "hashpartitioning(meter_id" in plan


def test_feed_filter_and_columns_reach_the_scan(spark, sf001):
    plan = _plan(q.hourly_load_profile(spark, sf001))
    assert "StringStartsWith(file_name,feeds/hourly/)" in plan
    scan = [line for line in plan.splitlines() if line.startswith("ReadSchema")][0]
    assert "rh2m" not in scan and "energy" in scan
