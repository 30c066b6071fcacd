"""Feature and window queries against reference SQL, plus worked examples."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from loadcast.operators.sequence import series_window_features
from loadcast.plans import features as fp
from loadcast.plans import queries as q
from tests.conftest import assert_same_rows, duck

KEY = ["file_name", "line_no"]


@pytest.mark.parametrize(
    "name, sql",
    [
        ("calendar_features", fp.CALENDAR_FEATURES_SQL),
        ("temperature_features", fp.TEMPERATURE_FEATURES_SQL),
        ("window_features", fp.WINDOW_FEATURES_SQL),
        ("global_sequence_features", fp.GLOBAL_SEQUENCE_FEATURES_SQL),
        ("leak_free_window_features", fp.LEAK_FREE_WINDOW_FEATURES_SQL),
        ("time_aware_lags", fp.TIME_AWARE_LAGS_SQL),
        ("build_features", fp.BUILD_FEATURES_SQL),
        ("resend_resolved_features", fp.RESEND_RESOLVED_FEATURES_SQL),
        ("rolling_zscore_anomalies", fp.ROLLING_ZSCORE_ANOMALIES_SQL),
        ("head_rows", fp.HEAD_ROWS_SQL),
    ],
)
def test_feature_queries_match_sql(spark, sf01, name, sql):
    assert_same_rows(getattr(q, name)(spark, sf01), duck(sf01), sql, key=KEY)


def test_day_period_index_matches_sql(spark, sf01):
    assert_same_rows(q.day_period_index(spark, sf01), duck(sf01), fp.DAY_PERIOD_INDEX_SQL, key=["day_period"])


def _series(spark, energies, bucket_rows=None):
    rows = []
    for i, e in enumerate(energies):
        rows.append((1, f"2024-01-{1 + i:02d} 00:00:00", float(e), "f", i))
    return spark.createDataFrame(rows, "meter_id long, ts string, energy double, file_name string, line_no int").withColumn(
        "ts", F.to_timestamp_ntz("ts")
    )


def test_worked_example_current_frame(spark):
    df = _series(spark, [10, 20, 40, 80])
    out = series_window_features(df, bucket_unit="day").orderBy("ts").collect()
    assert [r.energy_lag1 for r in out] == [None, 10.0, 20.0, 40.0]
    assert [r.energy_lag2 for r in out] == [None, None, 10.0, 20.0]
    assert [round(r.energy_ma_3, 4) for r in out] == [10.0, 15.0, 23.3333, 46.6667]
    assert [None if r.energy_std_3 is None else round(r.energy_std_3, 4) for r in out] == [
        None,
        7.0711,
        15.2753,
        30.5505,
    ]


def test_buckets_do_not_change_results(spark):
    """Every row in its own bucket (day) equals one bucket for all (year)."""
    df = _series(spark, [5, 1, 9, 3, 7, 2, 8, 6, 4, 10])
    by_day = series_window_features(df, bucket_unit="day").orderBy("ts").collect()
    by_year = series_window_features(df, bucket_unit="year").orderBy("ts").collect()
    assert by_day == by_year


def test_leak_free_law(spark):
    """Changing a row's energy changes none of its own features."""
    base = _series(spark, [5, 1, 9, 3, 7])
    changed = _series(spark, [5, 1, 900, 3, 7])
    cols = ["energy_lag1", "energy_lag2", "energy_ma_3", "energy_std_3"]
    a = series_window_features(base, include_current=False, bucket_unit="day").orderBy("ts").collect()
    b = series_window_features(changed, include_current=False, bucket_unit="day").orderBy("ts").collect()
    assert [a[2][c] for c in cols] == [b[2][c] for c in cols]


def test_range_buckets_split_a_hot_hour(spark):
    """Many rows at one hour: balanced ranges give the same features as one bucket."""
    rows = []
    for i in range(300):
        hour = 5 if i % 3 else i % 11
        rows.append((i % 7, f"2024-01-01 {hour:02d}:00:00", float((i * 37) % 101), f"f{i % 13}", i))
    df = spark.createDataFrame(rows, "meter_id long, ts string, energy double, file_name string, line_no int").withColumn(
        "ts", F.to_timestamp_ntz("ts")
    )
    by_range = series_window_features(df.repartition(5), series=[], bucket_unit="range")
    single = series_window_features(df, series=[], bucket_unit="year")
    key = ["ts", "file_name", "line_no"]
    assert by_range.orderBy(*key).collect() == single.orderBy(*key).collect()


def test_stages_build_once_across_threads(spark, sf001):
    import shutil
    import tempfile
    import threading

    from loadcast.plans.stages import feature_table
    from loadcast.workspace import workspace_for

    data = tempfile.mkdtemp(prefix="copy-of-tables-")
    for name in ("meter_readings", "legacy_readings"):
        shutil.copy(f"{sf001}/{name}.parquet", f"{data}/{name}.parquet")
    results = []
    threads = [threading.Thread(target=lambda: results.append(feature_table(spark, data))) for _ in range(2)]
    for t in threads:
        t.start()
    for t in threads:
        t.join()
    assert len(results) == 2 and results[0] is results[1]
    assert results[0].count() == feature_table(spark, sf001).count()
    assert set(workspace_for(spark, data).stages) == {"clean", "features"}
