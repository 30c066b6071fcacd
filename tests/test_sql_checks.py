"""Every query that has reference SQL returns the same rows as DuckDB."""

from __future__ import annotations

import pytest

from loadcast.plans import quality as qs
from loadcast.plans import queries as q
from loadcast.plans import reports as rs
from tests.conftest import assert_same_rows, duck

CASES = [
    ("building_season_profile", rs.BUILDING_SEASON_PROFILE_SQL, ["building_code", "season"]),
    ("holiday_effect", rs.HOLIDAY_EFFECT_SQL, ["building_code"]),
    ("degree_day_sensitivity", rs.DEGREE_DAY_SENSITIVITY_SQL, ["meter_id"]),
    ("consumption_level_shifts", rs.CONSUMPTION_LEVEL_SHIFTS_SQL, ["meter_id"]),
    ("energy_intensity_by_category", rs.ENERGY_INTENSITY_BY_CATEGORY_SQL, ["category", "year"]),
    ("peak_hours_top10", rs.PEAK_HOURS_TOP10_SQL, ["building_code", "rank"]),
    ("monthly_consumption_trend", rs.MONTHLY_CONSUMPTION_TREND_SQL, ["building_code", "year", "month"]),
    ("temperature_band_consumption", rs.TEMPERATURE_BAND_CONSUMPTION_SQL, ["building_code", "band_low"]),
    ("meter_summary", rs.METER_SUMMARY_SQL, ["meter_id"]),
    ("daily_energy_rollup", rs.DAILY_ENERGY_ROLLUP_SQL, ["meter_id", "reading_date"]),
    ("hourly_load_profile", rs.HOURLY_LOAD_PROFILE_SQL, ["building_code", "is_weekend", "hour"]),
    ("naive_forecast_by_meter", rs.NAIVE_FORECAST_BY_METER_SQL, ["meter_id"]),
    ("parse_reading_times", qs.PARSE_READING_TIMES_SQL, ["file_name", "line_no"]),
    ("quarantine_bad_rows", qs.QUARANTINE_BAD_ROWS_SQL, ["file_name", "line_no"]),
    ("quarantine_summary", qs.QUARANTINE_SUMMARY_SQL, ["feed", "received_date", "reason"]),
    ("duplicate_deliveries", qs.DUPLICATE_DELIVERIES_SQL, ["file_name", "line_no"]),
    ("conflicting_resends", qs.CONFLICTING_RESENDS_SQL, ["meter_id", "ts"]),
    ("unknown_building_readings", qs.UNKNOWN_BUILDING_READINGS_SQL, ["building_code"]),
    ("late_arrivals_by_day", qs.LATE_ARRIVALS_BY_DAY_SQL, ["reading_date"]),
    ("meter_gap_report", qs.METER_GAP_REPORT_SQL, ["meter_id"]),
    ("feed_file_summary", qs.FEED_FILE_SUMMARY_SQL, ["file_name"]),
    ("feed_column_profile", qs.FEED_COLUMN_PROFILE_SQL, ["feed", "column_name"]),
    ("scoring_request_retries", qs.SCORING_REQUEST_RETRIES_SQL, ["client_ref"]),
    ("union_feeds", q.UNION_FEEDS_SQL, None),
    ("column_moments", q.COLUMN_MOMENTS_SQL, ["column_name"]),
    ("describe_model_inputs", q.DESCRIBE_MODEL_INPUTS_SQL, ["column_name"]),
    ("target_correlation", q.TARGET_CORRELATION_SQL, ["column_name"]),
    ("measure_correlation_matrix", q.MEASURE_CORRELATION_MATRIX_SQL, ["col_a", "col_b"]),
    ("sigma_filter_energy", q.SIGMA_FILTER_ENERGY_SQL, ["file_name", "line_no"]),
    ("per_meter_sigma_filter", q.PER_METER_SIGMA_FILTER_SQL, ["file_name", "line_no"]),
    ("regression_metrics", q.REGRESSION_METRICS_SQL, None),
    ("train_test_split", q.TRAIN_TEST_SPLIT_SQL, ["file_name", "line_no"]),
    ("sample_rows", q.SAMPLE_ROWS_SQL, ["file_name", "line_no"]),
    ("gaussian_noise", q.GAUSSIAN_NOISE_SQL, ["file_name", "line_no"]),
    ("perturb_columns", q.PERTURB_COLUMNS_SQL, ["file_name", "line_no"]),
    ("perturbed_sample", q.PERTURBED_SAMPLE_SQL, ["file_name", "line_no"]),
    ("assemble_features", q.ASSEMBLE_FEATURES_SQL, ["file_name", "line_no"]),
    ("minmax_scale", q.MINMAX_SCALE_SQL, ["file_name", "line_no"]),
    ("index_season", q.INDEX_SEASON_SQL, ["season"]),
    ("assemble_with_season", q.ASSEMBLE_WITH_SEASON_SQL, ["file_name", "line_no"]),
    ("null_pad", q.NULL_PAD_SQL, ["season"]),
    ("append_category_rows", q.APPEND_CATEGORY_ROWS_SQL, ["file_name", "line_no", "season"]),
]


@pytest.mark.parametrize("name, sql, key", CASES, ids=[c[0] for c in CASES])
def test_query_matches_sql(spark, sf01, name, sql, key):
    assert_same_rows(getattr(q, name)(spark, sf01), duck(sf01), sql, key=key, rel=1e-7, abs_tol=1e-9)
