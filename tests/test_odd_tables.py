"""The SQL-checked queries on the small tables with NULLs, repeated rows and
repeated keys."""

from __future__ import annotations

import os

import pytest

from loadcast.plans import clean as cs
from loadcast.plans import features as fs
from loadcast.plans import queries as q
from tests.conftest import assert_same_rows, duck
from tests.test_sql_checks import CASES

FEATURE_CASES = [
    ("clean_readings", cs.CLEAN_READINGS_SQL, ["file_name", "line_no"]),
    ("cleaning_stage_counts", cs.CLEANING_STAGE_COUNTS_SQL, ["stage"]),
    ("window_features", fs.WINDOW_FEATURES_SQL, ["file_name", "line_no"]),
    ("global_sequence_features", fs.GLOBAL_SEQUENCE_FEATURES_SQL, ["file_name", "line_no"]),
    ("leak_free_window_features", fs.LEAK_FREE_WINDOW_FEATURES_SQL, ["file_name", "line_no"]),
    ("time_aware_lags", fs.TIME_AWARE_LAGS_SQL, ["file_name", "line_no"]),
    ("build_features", fs.BUILD_FEATURES_SQL, ["file_name", "line_no"]),
    ("resend_resolved_features", fs.RESEND_RESOLVED_FEATURES_SQL, ["file_name", "line_no"]),
    ("rolling_zscore_anomalies", fs.ROLLING_ZSCORE_ANOMALIES_SQL, ["file_name", "line_no"]),
]


@pytest.fixture(scope="module")
def odd(data_root) -> str:
    return os.path.join(data_root, "odd")


@pytest.mark.parametrize("name, sql, key", FEATURE_CASES + CASES, ids=[c[0] for c in FEATURE_CASES + CASES])
def test_odd_tables_match_sql(spark, odd, name, sql, key):
    assert_same_rows(getattr(q, name)(spark, odd), duck(odd), sql, key=key, rel=1e-7, abs_tol=1e-9)
