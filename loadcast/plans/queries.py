"""Named queries: each takes a Spark session and a data folder holding the
feed tables (``meter_readings``, ``legacy_readings``, ``buildings``,
``scoring_requests`` as ``<name>.parquet``) and returns a DataFrame.

Stages (clean table, feature table, models) are built on first use and
reused within the Spark application; see :mod:`loadcast.plans.stages`.
"""

from __future__ import annotations

import math

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcast.functions.keyed_random import gaussian_noise as noise
from loadcast.operators import models, profiling, sampling, sequence
from loadcast.operators.cleaning import latest_per_meter_hour, sigma_filter, sigma_filter_by_group
from loadcast.operators.indexing import frequency_coding
from loadcast.operators.scenarios import append_category_rows as append_rows
from loadcast.operators.scenarios import category_table, null_pad as pad
from loadcast.operators.scenarios import perturb_columns as perturb
from loadcast.plans import features as feature_plan
from loadcast.plans import drift, forecast, load_shapes, quality, reports, scoring, stages
from loadcast.plans.clean import CLEAN_ROWS_CTE, sigma_filter_until_stable, stage_counts_frame
from loadcast.plans.features import FEATURE_ROWS_CTE
from loadcast.plans.stages import (
    clean_result,
    clean_table,
    distinct_table,
    feature_table,
    leak_free_training_result,
    saved_model_path,
    training_result,
    version_result,
)
from loadcast.schema import (
    CLEAN_COLUMNS,
    LINE_KEY,
    MEASURES,
    MODEL_INPUTS,
    READING_COLUMNS,
    READING_SCHEMA,
    REQUIRED_VALUES,
    SEASON_LABELS,
    SERIES_ORDER,
)
from loadcast.sources.feeds import (
    check_feed_schema,
    feed_column_profile as column_profile,
    is_hourly_file,
    read_buildings,
    read_feed,
    read_scoring_requests,
    raw_readings,
    table_path,
)
from loadcast.sources.tables import write_and_reload
from loadcast.workspace import workspace_for


# -- raw feeds and cleaning -------------------------------------------------


def union_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both feeds stacked by column name, tagged with their source feed."""
    return raw_readings(spark, data_dir, tag="source")


def clean_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaning job and return the written clean table."""
    return clean_table(spark, data_dir)


def cleaning_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows before and after each cleaning stage (raw, complete, distinct,
    outliers_removed), for audit."""
    return stage_counts_frame(spark, clean_result(spark, data_dir).counts)


def head_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 20 clean readings by time, then delivery position."""
    return sampling.head_rows(clean_table(spark, data_dir), 20, SERIES_ORDER).select(*CLEAN_COLUMNS)


# -- features ---------------------------------------------------------------


def build_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the feature job and return the written feature table."""
    return feature_table(spark, data_dir)


def resend_resolved_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows built after keeping only the latest re-sent reading per meter and hour,
    so a re-send does not add an extra point to its meter's series."""
    return feature_plan.build_features(latest_per_meter_hour(clean_table(spark, data_dir)))


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per clean reading: hour, weekday (1 = Sunday), month, year, date, weekend flag, day
    period and season."""
    return feature_plan.calendar_table(clean_table(spark, data_dir))


def temperature_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per clean reading: daily temperature range and midpoint of the daily minimum and
    maximum."""
    return feature_plan.temperature_table(clean_table(spark, data_dir))


def day_period_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """The day-period coding: label, count and index by falling frequency over the clean
    table."""
    return feature_plan.day_period_coding(clean_table(spark, data_dir))


def window_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per clean reading: previous two energies and a three-row rolling mean and deviation
    within its meter, before warm-up rows are dropped."""
    return feature_plan.window_feature_table(clean_table(spark, data_dir))


def global_sequence_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lags and rolling statistics with the whole table as one sequence."""
    return feature_plan.window_feature_table(clean_table(spark, data_dir), series=[])


def leak_free_window_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like window_features, but the rolling statistics use the three previous readings
    only, so a reading never enters its own features."""
    return feature_plan.window_feature_table(clean_table(spark, data_dir), include_current=False)


def time_aware_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per clean reading: the same meter's energy exactly 1, 24 and 168 hours earlier
    (latest re-send wins), by time rather than by row."""
    clean = clean_table(spark, data_dir)
    lagged = sequence.time_lags(clean, {"lag_1h": 1, "lag_24h": 24, "lag_168h": 168})
    return lagged.select("file_name", "line_no", "meter_id", "ts", "lag_1h", "lag_24h", "lag_168h")


def rolling_zscore_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings more than four deviations from their meter's previous 24 readings."""
    scored = sequence.trailing_zscore(clean_table(spark, data_dir), window=24)
    return scored.filter(F.abs(F.col("z")) > 4).select("file_name", "line_no", "meter_id", "ts", "energy", "z")


# -- reports ----------------------------------------------------------------


def building_season_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per building and season: readings, mean energy, and the mean and largest move from
    the meter's previous reading."""
    return reports.building_season_profile(feature_table(spark, data_dir))


def holiday_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per building (hourly feed): mean energy on holidays against ordinary workdays, and
    their ratio."""
    return reports.holiday_effect(clean_table(spark, data_dir))


def degree_day_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per meter: how much daily energy rises per heating and per cooling degree day
    (least-squares slopes over its days)."""
    return reports.degree_day_sensitivity(clean_table(spark, data_dir))


def energy_intensity_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Energy per square metre of floor area by normalised building category and year."""
    return reports.energy_intensity_by_category(clean_table(spark, data_dir), read_buildings(spark, data_dir))


def peak_hours_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per building (hourly feed): the ten hours with the highest total energy over all its
    meters."""
    return reports.peak_hours(clean_table(spark, data_dir), top=10)


def monthly_consumption_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly energy per building and its change against the same month a year earlier."""
    return reports.monthly_consumption_trend(clean_table(spark, data_dir))


def temperature_band_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean energy per building (hourly feed) in five-degree bands of air temperature."""
    return reports.temperature_band_consumption(clean_table(spark, data_dir))


def meter_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per meter: feed, building, first and last reading, count, mean and largest
    energy."""
    return reports.meter_summary(clean_table(spark, data_dir))


def daily_energy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per meter and day: readings and total, mean, minimum and maximum energy."""
    return reports.daily_energy_rollup(clean_table(spark, data_dir))


def hourly_load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean energy per building (hourly feed) by hour of day, weekdays and weekends apart,
    with the meters contributing."""
    return reports.hourly_load_profile(clean_table(spark, data_dir))


def daily_active_meters_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: exact reading count and an approximate count of meters reporting
    (HyperLogLog++, 1% relative error)."""
    return reports.daily_active_meters(clean_table(spark, data_dir))


def naive_forecast_by_meter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per meter: RMSE and MAE of predicting each reading by the previous one, a baseline
    for the models."""
    return reports.naive_forecast_by_meter(feature_table(spark, data_dir))


def energy_quantiles_by_building(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per building: exact count and approximate median, 90th and 99th percentile of energy."""
    return profiling.approx_quantiles(
        clean_table(spark, data_dir), ["building_code"], "energy", {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    )


def baseload_by_building_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per building and month (hourly feed): mean energy and the approximate base load, the
    5th percentile."""
    hourly = clean_table(spark, data_dir).filter(F.col("file_name").startswith("feeds/hourly/"))
    keyed = hourly.withColumns({"year": F.year("ts"), "month": F.month("ts")})
    return profiling.approx_quantiles(
        keyed, ["building_code", "year", "month"], "energy", {"p05": 0.05}, mean="mean_energy"
    )


# -- statistics -------------------------------------------------------------


def column_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and sample deviation of every measure before outlier removal."""
    return profiling.moments(distinct_table(spark, data_dir), REQUIRED_VALUES)


def describe_model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, deviation, minimum and maximum of the seven model inputs over the
    feature table."""
    return profiling.describe_columns(feature_table(spark, data_dir), MODEL_INPUTS)


def target_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of each model input with energy over the whole feature table."""
    return profiling.target_correlation(feature_table(spark, data_dir), MODEL_INPUTS, "energy")


def measure_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every pair of reading measures over the clean table."""
    return profiling.correlation_matrix(clean_table(spark, data_dir), REQUIRED_VALUES, complete=True)


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE, MAE and R2 of the naive forecast (previous reading's energy)."""
    return models.regression_metrics(feature_table(spark, data_dir), "energy", "energy_lag1")


# -- outlier filters ----------------------------------------------------------


def sigma_filter_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pre-outlier rows whose energy lies within three pooled sample deviations of the
    pooled mean."""
    return sigma_filter(distinct_table(spark, data_dir), "energy")


def per_meter_sigma_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pre-outlier rows whose energy lies within three deviations of their own meter's mean."""
    return sigma_filter_by_group(distinct_table(spark, data_dir), "energy", ["meter_id"])


def sigma_filter_converged(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sequential three-sigma pass over all measures, repeated until a pass removes
    nothing, with the number of passes."""
    survivors, passes = sigma_filter_until_stable(distinct_table(spark, data_dir), MEASURES)
    return survivors.withColumn("passes", F.lit(passes).cast("int"))


# -- data quality -------------------------------------------------------------


def parse_reading_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered line: the time text as delivered and its parsed time (NULL when
    unparseable)."""
    return quality.parse_reading_times(raw_readings(spark, data_dir))


def quarantine_bad_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines cleaning drops, with the reason; written to their own table."""
    ws = workspace_for(spark, data_dir)
    bad = quality.quarantine_bad_rows(raw_readings(spark, data_dir))
    return write_and_reload(bad, ws.fresh("quarantine"))


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed, arrival day and reason: how many delivered lines cleaning sets aside."""
    return quality.quarantine_summary(raw_readings(spark, data_dir))


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered lines that arrived more than once, with their number of copies."""
    return quality.duplicate_deliveries(raw_readings(spark, data_dir))


def conflicting_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Meter hours reported with more than one distinct energy value, with the latest value."""
    return quality.conflicting_resends(raw_readings(spark, data_dir))


def unknown_building_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings whose building code is missing from the building register, per code."""
    return quality.unknown_building_readings(raw_readings(spark, data_dir), read_buildings(spark, data_dir))


def late_arrivals_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reading day: lines, lines that arrived more than two days late, and the longest
    delay."""
    return quality.late_arrivals_by_day(raw_readings(spark, data_dir))


def meter_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hourly meter: missing hours between its first and last reading, the number of
    gaps and the longest one."""
    hourly = read_feed(spark, table_path(data_dir, "meter_readings"))
    return quality.meter_gap_report(hourly)


def feed_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered file: rows, lines, lines with a bad time, incomplete lines and arrival
    times."""
    return quality.feed_file_summary(raw_readings(spark, data_dir))


def feed_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL/NaN profile of each feed against the declared schema; fails the
    run when a declared column is missing or has another type."""
    feeds = {
        "hourly": spark.read.parquet(table_path(data_dir, "meter_readings")),
        "legacy": spark.read.parquet(table_path(data_dir, "legacy_readings")),
    }
    profile = column_profile(feeds)
    for name, df in feeds.items():
        check_feed_schema(df, name)
    return profile


def scoring_request_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Client references sent more than once, with the number of distinct payloads they
    carried."""
    payload = ["meter_id", "model_version", *MODEL_INPUTS, "season"]
    return quality.scoring_request_retries(read_scoring_requests(spark, data_dir), payload)


# -- sampling -------------------------------------------------------------------


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feature row: whether the keyed, repeatable 80/20 split puts it in training."""
    return feature_table(spark, data_dir).select(*LINE_KEY, sampling.split_flag().alias("is_train"))


def sample_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """A keyed, repeatable 5% Bernoulli sample of the feature rows."""
    return sampling.sample_rows(feature_table(spark, data_dir), 0.05, 42)


def preview_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """The time column plus 11 random columns of a 10% sample, at most 50 rows."""
    return sampling.preview_sample(clean_table(spark, data_dir), "ts", 11, 0.1, 50, 42)


# -- model inputs -----------------------------------------------------------------


def _train_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return feature_table(spark, data_dir).filter(sampling.split_flag())


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feature row: the seven model inputs as one fixed-order vector."""
    assembled = models.assembler().transform(feature_table(spark, data_dir))
    return assembled.select(*LINE_KEY, models.as_array("features_vec", "features"))


def _scaled(spark: SparkSession, data_dir: str) -> DataFrame:
    features = feature_table(spark, data_dir)
    vec = models.assembler()
    scaler = models.scaler().fit(vec.transform(_train_rows(spark, data_dir)))
    return scaler.transform(vec.transform(features))


def minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feature row: the input vector scaled to [0, 1] by the training rows' ranges (no
    clipping)."""
    return _scaled(spark, data_dir).select(*LINE_KEY, models.as_array("scaled_features", "scaled"))


def index_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """The season coding learned from the training rows: label, count and index by falling
    frequency."""
    return frequency_coding(_train_rows(spark, data_dir), "season", "season_index")


def assemble_with_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feature row: the scaled seven inputs followed by the unscaled season index."""
    scaled = _scaled(spark, data_dir)
    indexed = models.season_indexer().fit(_train_rows(spark, data_dir)).transform(scaled)
    final = VectorAssembler(inputCols=["scaled_features", "season_index"], outputCol="final_features")
    return final.transform(indexed).select(*LINE_KEY, models.as_array("final_features", "features8"))


def complete_hourly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each hourly meter's energy for every hour from its first to its last, missing hours filled in."""
    hourly = clean_table(spark, data_dir).where(is_hourly_file())
    hour = F.col("ts") - F.make_dt_interval(mins=F.minute("ts"), secs=F.second("ts"))
    latest = F.max_by("energy", F.struct("received_at", "file_name", "line_no"))
    readings = hourly.groupBy("meter_id", hour.alias("hour_start")).agg(latest.alias("energy"))
    return sequence.complete_hours(readings)


def weather_normalised_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per building and month, energy without the fitted effect of degree days."""
    return reports.weather_normalised_consumption(clean_table(spark, data_dir), read_buildings(spark, data_dir))


def consumption_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per meter, the day on which its consumption, weather aside, most clearly moved to another level."""
    return reports.consumption_level_shifts(clean_table(spark, data_dir))


def meter_load_shape_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly meters in groups that use energy at the same times of day and week."""
    return load_shapes.shape_groups(load_shapes.load_shapes(clean_table(spark, data_dir)).checkpoint())


def clean_with_filled_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean both feeds, with missing weather filled in from the same building's readings around that time."""
    return stages.filled_weather_table(spark, data_dir)


# -- models -------------------------------------------------------------------------


def train_evaluate_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, evaluate and save both models; one evaluation row per model."""
    return training_result(spark, data_dir).evaluation


def fit_base_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the base model; its predictions on the test rows."""
    pred = version_result(spark, data_dir, "v1").test_predictions["v1"]
    return pred.select(*LINE_KEY, "energy", "prediction")


def fit_seasonal_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the seasonal model; its predictions on the test rows."""
    pred = version_result(spark, data_dir, "v2").test_predictions["v2"]
    return pred.select(*LINE_KEY, "season", "energy", "prediction")


def leak_free_model_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and evaluate the base model on leak-free rolling features, a measure of real
    forecasting skill."""
    evaluation = leak_free_training_result(spark, data_dir).evaluation
    return evaluation.select("n_train", "n_test", "rmse", "mae", "r2")


def forecast_backtest_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the earlier four fifths of the readings; the model's error in each later month, beside a naive
    forecast's."""
    found = stages.backtest_model(spark, data_dir)
    features = stages.leak_free_feature_table(spark, data_dir)
    if found is None:
        columns = "year int, month int, trained_until timestamp_ntz, n_rows bigint, mean_energy double, naive_rmse double, rmse double, mae double"
        return spark.createDataFrame([], columns)
    columns = ["year", "month", "trained_until", "n_rows", "mean_energy", "naive_rmse", "rmse", "mae"]
    return forecast.backtest_by_month(features, *found).select(*columns)


def forecast_next_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each meter's next reading, forecast by the leak-free model from its last three."""
    model = leak_free_training_result(spark, data_dir).models["v1"]
    columns = ["meter_id", "building_code", "last_ts", "next_ts", *MODEL_INPUTS, "prediction"]
    return forecast.forecast_next_reading(clean_table(spark, data_dir), model).select(*columns)


def choose_forecast_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare four regression models on leak-free inputs and save the one with the least validation error."""
    return stages.model_choice(spark, data_dir)


def forecast_next_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each hourly meter's energy in the 24 hours after its last reading, forecast from the day and the week before."""
    series = complete_hourly_series(spark, data_dir)
    hours = stages.table_stage(spark, data_dir, "day_ahead_hours", lambda: forecast.day_ahead_hours(series))
    model = stages.day_ahead_model(spark, data_dir, hours)
    return forecast.forecast_next_day(hours, model).select("meter_id", "hour_start", *forecast.DAY_AHEAD_INPUTS, "prediction")


def model_input_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each saved model's test error rises when the values of one input are exchanged among the rows."""
    result = training_result(spark, data_dir)
    rmse = {r["model_version"]: r["rmse"] for r in result.evaluation.collect()}
    inputs = {"v1": MODEL_INPUTS, "v2": [*MODEL_INPUTS, "season"]}
    test = result.split.where(~F.col("is_train")).select(*LINE_KEY, "energy", *inputs["v2"])
    test = forecast.with_other_row(test, inputs["v2"]).checkpoint()
    rows = [forecast.input_importance(test, result.models[v], v, names, rmse[v]) for v, names in inputs.items()]
    return rows[0].unionByName(rows[1])


def score_stored_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the stored feature table with both saved models and keep the predictions as the current ones.

    Tables and models come from the store of stages; only what it lacks is built first.
    """
    features = feature_table(spark, data_dir)
    paths = training_result(spark, data_dir).model_paths
    base, seasonal = (PipelineModel.load(paths[v]) for v in ("v1", "v2"))
    return stages.table_stage(spark, data_dir, "predictions", lambda: forecast.score_features(features, base, seasonal), renew=True)


# -- scenarios and scoring -------------------------------------------------------------


def gaussian_noise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feature row: energy and a repeatable noisy copy, round(x + |x| * 0.1 * z, 2)."""
    features = feature_table(spark, data_dir)
    return features.select(*LINE_KEY, "energy", noise("energy", 42, "noise:energy", LINE_KEY).alias("noisy_energy"))


def perturb_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feature row: the model inputs with repeatable proportional noise on each double
    column; holiday and season unchanged."""
    requested = [*MODEL_INPUTS, "season"]
    return perturb(feature_table(spark, data_dir), requested, 42).select(*LINE_KEY, *requested)


def null_pad(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four season labels widened to the feature table's columns."""
    features = feature_table(spark, data_dir)
    return pad(category_table(spark, SEASON_LABELS, "season"), features.schema)


def append_category_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """A 5% feature sample plus the four NULL-padded season rows."""
    features = feature_table(spark, data_dir)
    padded = pad(category_table(spark, SEASON_LABELS, "season"), features.schema)
    return append_rows(sampling.sample_rows(features, 0.05, 42), padded)


def perturbed_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """A keyed 5% sample of feature rows with repeatable proportional noise on the model
    inputs."""
    return scoring.perturbed_sample(feature_table(spark, data_dir))


def score_perturbed_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the saved base model and score the whole perturbed sample."""
    model = PipelineModel.load(saved_model_path(spark, data_dir, "v1"))
    return scoring.score_sample(model, perturbed_sample(spark, data_dir), LINE_KEY)


def score_perturbed_seasonal(spark: SparkSession, data_dir: str, on_invalid: str = "error") -> DataFrame:
    """Load the saved seasonal model and score the perturbed sample, season included."""
    model = models.set_unseen_labels(PipelineModel.load(saved_model_path(spark, data_dir, "v2")), on_invalid)
    return scoring.score_sample(model, perturbed_sample(spark, data_dir), [*LINE_KEY, "season"])


def score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate client requests and score each valid one with the saved model version it
    asks for."""
    paths = training_result(spark, data_dir).model_paths
    base, seasonal = (PipelineModel.load(paths[v]) for v in ("v1", "v2"))
    return scoring.score_requests(read_scoring_requests(spark, data_dir), base, seasonal)


def scoring_input_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month and input, how far the values that clients send have moved from the feature rows."""
    return drift.scoring_input_drift(read_scoring_requests(spark, data_dir), feature_table(spark, data_dir))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the queries above whose plans live in this module.

_DUCK_TYPES = {
    "bigint": "BIGINT",
    "int": "INTEGER",
    "double": "DOUBLE",
    "string": "VARCHAR",
    "timestamp_ntz": "TIMESTAMP",
    "date": "DATE",
}

# Column types of the feature table, in order.
FEATURE_TYPES = {
    **{("ts" if f.name == "date" else f.name): ("timestamp_ntz" if f.name == "date" else f.dataType.simpleString()) for f in READING_SCHEMA.fields},
    "hour": "int",
    "day_of_week": "int",
    "month": "int",
    "year": "int",
    "reading_date": "date",
    "is_weekend": "int",
    "day_period_index": "double",
    "season": "string",
    "temp_diff": "double",
    "temp_avg": "double",
    "energy_lag1": "double",
    "energy_lag2": "double",
    "energy_ma_3": "double",
    "energy_std_3": "double",
}


def _u_sql(purpose: str, start: int = 1) -> str:
    text = f"'42:{purpose}:' || file_name || ':' || CAST(line_no AS VARCHAR)"
    return f"((('0x' || substr(md5({text}), {start}, 8))::BIGINT + 0.5) / 4294967296.0)"


def _z_sql(purpose: str) -> str:
    return f"(sqrt(-2.0 * ln({_u_sql(purpose, 1)})) * cos({2 * math.pi!r} * {_u_sql(purpose, 9)}))"


def _noise_sql(col: str) -> str:
    return f"round({col} + abs({col}) * 0.1 * {_z_sql('noise:' + col)}, 2)"


_STAT_COLUMNS = REQUIRED_VALUES

COLUMN_MOMENTS_SQL = CLEAN_ROWS_CTE + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) AS n, avg(CAST({c} AS DOUBLE)) AS mean, "
    f"stddev_samp(CAST({c} AS DOUBLE)) AS stddev FROM distinct_rows"
    for c in _STAT_COLUMNS
)

DESCRIBE_MODEL_INPUTS_SQL = FEATURE_ROWS_CTE + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {i + 1} AS position, count({c}) AS n, avg(CAST({c} AS DOUBLE)) AS mean, "
    f"stddev_samp(CAST({c} AS DOUBLE)) AS stddev, CAST(min({c}) AS DOUBLE) AS min, "
    f"CAST(max({c}) AS DOUBLE) AS max FROM feature_rows"
    for i, c in enumerate(MODEL_INPUTS)
)


def _corr_sql(a: str, b: str, table: str) -> str:
    x, y = f"CAST({a} AS DOUBLE)", f"CAST({b} AS DOUBLE)"
    return (
        f"(SELECT CASE WHEN stddev_samp({x}) <> 0 AND stddev_samp({y}) <> 0 THEN "
        f"covar_samp({x}, {y}) / (stddev_samp({x}) * stddev_samp({y})) END FROM {table} "
        f"WHERE {a} IS NOT NULL AND {b} IS NOT NULL)"
    )


TARGET_CORRELATION_SQL = FEATURE_ROWS_CTE + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {_corr_sql(c, 'energy', 'feature_rows')} AS corr" for c in MODEL_INPUTS
)

MEASURE_CORRELATION_MATRIX_SQL = CLEAN_ROWS_CTE + " UNION ALL ".join(
    f"SELECT '{a}' AS col_a, '{b}' AS col_b, {_corr_sql(a, b, 'clean_rows')} AS corr"
    for i, a in enumerate(_STAT_COLUMNS)
    for b in _STAT_COLUMNS[i + 1 :]
)

SIGMA_FILTER_ENERGY_SQL = CLEAN_ROWS_CTE + (
    ", b AS (SELECT avg(energy) AS m, stddev_samp(energy) AS s FROM distinct_rows)\n"
    "SELECT d.* FROM distinct_rows d, b WHERE b.s IS NULL OR b.s = 0 "
    "OR (energy >= b.m - 3 * b.s AND energy <= b.m + 3 * b.s)"
)

PER_METER_SIGMA_FILTER_SQL = CLEAN_ROWS_CTE + (
    ", b AS (SELECT meter_id, avg(energy) AS m, stddev_samp(energy) AS s FROM distinct_rows GROUP BY meter_id)\n"
    "SELECT d.* FROM distinct_rows d JOIN b USING (meter_id) WHERE b.s IS NULL OR b.s = 0 "
    "OR (energy >= b.m - 3 * b.s AND energy <= b.m + 3 * b.s)"
)

REGRESSION_METRICS_SQL = FEATURE_ROWS_CTE + (
    "SELECT count(*) AS n, sqrt(avg((energy - energy_lag1) * (energy - energy_lag1))) AS rmse, "
    "avg(abs(energy - energy_lag1)) AS mae, 1 - avg((energy - energy_lag1) * (energy - energy_lag1)) "
    "/ nullif(var_pop(energy), 0) AS r2 FROM feature_rows"
)

TRAIN_TEST_SPLIT_SQL = FEATURE_ROWS_CTE + f"SELECT file_name, line_no, {_u_sql('split')} < 0.8 AS is_train FROM feature_rows"

SAMPLE_ROWS_SQL = FEATURE_ROWS_CTE + f"SELECT * FROM feature_rows WHERE {_u_sql('sample')} < 0.05"

GAUSSIAN_NOISE_SQL = FEATURE_ROWS_CTE + (
    f"SELECT file_name, line_no, energy, {_noise_sql('energy')} AS noisy_energy FROM feature_rows"
)

_PERTURBED = ", ".join(
    _noise_sql(c) + f" AS {c}" if FEATURE_TYPES[c] == "double" else c for c in [*MODEL_INPUTS, "season"]
)

PERTURB_COLUMNS_SQL = FEATURE_ROWS_CTE + f"SELECT file_name, line_no, {_PERTURBED} FROM feature_rows"

PERTURBED_SAMPLE_SQL = FEATURE_ROWS_CTE + (
    f"SELECT file_name, line_no, {_PERTURBED} FROM feature_rows WHERE {_u_sql('sample')} < 0.05"
)

_VECTOR = "[" + ", ".join(f"CAST({c} AS DOUBLE)" for c in MODEL_INPUTS) + "]"

ASSEMBLE_FEATURES_SQL = FEATURE_ROWS_CTE + f"SELECT file_name, line_no, {_VECTOR} AS features FROM feature_rows"

_TRAIN_CTE = f", train_rows AS (SELECT * FROM feature_rows WHERE {_u_sql('split')} < 0.8)\n"

_RANGE_CTE = (
    ", ranges AS (SELECT "
    + ", ".join(
        f"CAST(min({c}) AS DOUBLE) AS lo{i}, CAST(max({c}) AS DOUBLE) AS hi{i}" for i, c in enumerate(MODEL_INPUTS)
    )
    + " FROM train_rows)\n"
)

_SCALED = (
    "["
    + ", ".join(
        f"CASE WHEN hi{i} - lo{i} <> 0 THEN (CAST({c} AS DOUBLE) - lo{i}) * (1.0 / (hi{i} - lo{i})) + 0.0 ELSE 0.5 END"
        for i, c in enumerate(MODEL_INPUTS)
    )
    + "]"
)

MINMAX_SCALE_SQL = (
    FEATURE_ROWS_CTE + _TRAIN_CTE + _RANGE_CTE + f"SELECT file_name, line_no, {_SCALED} AS scaled FROM feature_rows, ranges"
)

_SEASON_CODING_CTE = (
    ", coding AS (SELECT season, count(*) AS n_rows, "
    "CAST(row_number() OVER (ORDER BY count(*) DESC, season) - 1 AS DOUBLE) AS season_index "
    "FROM train_rows WHERE season IS NOT NULL GROUP BY season)\n"
)

INDEX_SEASON_SQL = FEATURE_ROWS_CTE + _TRAIN_CTE + _SEASON_CODING_CTE + "SELECT season, n_rows, season_index FROM coding"

ASSEMBLE_WITH_SEASON_SQL = (
    FEATURE_ROWS_CTE
    + _TRAIN_CTE
    + _RANGE_CTE
    + _SEASON_CODING_CTE
    + f"SELECT file_name, line_no, list_append({_SCALED}, season_index) AS features8 "
    "FROM feature_rows JOIN coding USING (season), ranges"
)

_PADDED = ", ".join(
    "s.season AS season" if c == "season" else f"CAST(NULL AS {_DUCK_TYPES[t]}) AS {c}" for c, t in FEATURE_TYPES.items()
)
_SEASON_VALUES = "(VALUES " + ", ".join(f"('{s}')" for s in SEASON_LABELS) + ") AS s(season)"

NULL_PAD_SQL = f"SELECT {_PADDED} FROM {_SEASON_VALUES}"

APPEND_CATEGORY_ROWS_SQL = (
    FEATURE_ROWS_CTE
    + f"SELECT * FROM feature_rows WHERE {_u_sql('sample')} < 0.05 UNION ALL SELECT {_PADDED} FROM {_SEASON_VALUES}"
)

UNION_FEEDS_SQL = (
    "SELECT " + ", ".join(READING_COLUMNS) + ", 'hourly' AS source FROM meter_readings UNION ALL "
    "SELECT " + ", ".join(READING_COLUMNS) + ", 'legacy' AS source FROM legacy_readings"
)
