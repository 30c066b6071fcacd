"""Property: bucketing never changes window features (random made-up series)."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from loadcast.operators.sequence import series_window_features, trailing_zscore

BASE = dt.datetime(2024, 1, 1)

readings = st.lists(
    st.tuples(
        st.integers(min_value=1, max_value=3),  # meter
        st.integers(min_value=0, max_value=24 * 70),  # hour offset, spans several months
        st.floats(min_value=-50, max_value=500, allow_nan=False),  # energy
        st.integers(min_value=0, max_value=2),  # file
    ),
    min_size=1,
    max_size=60,
)


def _frame(spark, rows):
    data = [
        (m, (BASE + dt.timedelta(hours=h)).strftime("%Y-%m-%d %H:%M:%S"), e, f"f{f}", i)
        for i, (m, h, e, f) in enumerate(rows)
    ]
    return spark.createDataFrame(data, "meter_id long, ts string, energy double, file_name string, line_no int").withColumn(
        "ts", F.to_timestamp_ntz("ts")
    )


def _rows(df):
    return sorted(df.collect(), key=lambda r: (r.file_name, r.line_no))


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=readings, include_current=st.booleans())
def test_bucketing_matches_one_bucket(spark, rows, include_current):
    df = _frame(spark, rows)
    one = series_window_features(df, include_current=include_current, bucket_unit="year")
    for unit in ("day", "month", "range"):
        assert _rows(series_window_features(df, include_current=include_current, bucket_unit=unit)) == _rows(one)
    single_seq = series_window_features(df, series=[], include_current=include_current, bucket_unit="year")
    ranged = series_window_features(df.repartition(3), series=[], include_current=include_current)
    assert _rows(ranged) == _rows(single_seq)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=readings)
def test_trailing_zscore_bucketing(spark, rows):
    df = _frame(spark, rows)
    a = trailing_zscore(df, window=5, bucket_unit="day")
    b = trailing_zscore(df, window=5, bucket_unit="year")
    assert _rows(a) == _rows(b)
