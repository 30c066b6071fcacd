"""Stage tables and models of one data folder, built once per state of the feeds.

Reports read the clean table or the feature table; scoring reads the saved
models. A stage that the store holds for the same feed files is opened from there, also when an earlier
session built it; otherwise it is built first (see :mod:`loadcast.workspace`). The
stages behave like the files that batch jobs hand to each other.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcast.plans.clean import CleanResult, run_clean
from loadcast.plans.features import build_features
from loadcast.operators.models import TreeParams, base_pipeline
from loadcast.plans.forecast import DAY_AHEAD_INPUTS, time_until_share
from loadcast.plans.model_choice import choose_model
from loadcast.plans.training import TrainingResult, fit, fit_pipeline, stored_training, train_and_evaluate, training_rows
from loadcast.plans.weather_fill import clean_with_filled_weather
from loadcast.schema import LINE_KEY, MODEL_INPUTS
from loadcast.sources.feeds import raw_readings
from loadcast.sources.tables import save_model, write_table
from loadcast.workspace import workspace_for


def _stage(
    spark: SparkSession, data_dir: str, name: str, write: Callable[[str], Any], opened: Callable[[str, Any], Any], renew: bool = False
):
    """A stage by ``name``: ``write`` fills a folder with it, ``opened`` reads it. Other threads wait for a build."""
    ws = workspace_for(spark, data_dir)
    with ws.lock:
        if renew or name not in ws.stages:
            found = None if renew else ws.store.current(name, ws.feeds)
            try:
                ws.stages[name] = opened(*(found or ws.store.build(name, ws.feeds, write)))
            except AnalysisException as e:
                # The record outlived the folder.
                if found is None or e.getCondition() != "PATH_NOT_FOUND":
                    raise
                ws.stages[name] = opened(*ws.store.build(name, ws.feeds, write))
        return ws.stages[name]


def clean_result(spark: SparkSession, data_dir: str, renew: bool = False) -> CleanResult:
    """The cleaning job's tables and counts; with ``renew`` it runs again."""

    def paths(folder: str) -> tuple[str, str]:
        return f"{folder}/clean_readings", f"{folder}/distinct_readings"

    def opened(folder: str, counts: dict[str, int]) -> CleanResult:
        clean, distinct = paths(folder)
        return CleanResult(spark.read.parquet(clean), spark.read.parquet(distinct), counts, clean_path=clean, distinct_path=distinct)

    return _stage(spark, data_dir, "clean", lambda folder: run_clean(spark, data_dir, *paths(folder)).counts, opened, renew)


def clean_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_result(spark, data_dir).clean


def distinct_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed, complete, de-duplicated rows before outlier removal."""
    return clean_result(spark, data_dir).distinct


def table_stage(spark: SparkSession, data_dir: str, name: str, build: Callable[[], DataFrame], renew: bool = False) -> DataFrame:
    """A stage that is one table."""
    return _stage(
        spark, data_dir, name, lambda folder: write_table(build(), f"{folder}/{name}"), lambda folder, _: spark.read.parquet(f"{folder}/{name}"), renew
    )


def filled_weather_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean readings with missing weather filled in."""
    return _stage(
        spark,
        data_dir,
        "clean_filled_weather",
        lambda folder: clean_with_filled_weather(raw_readings(spark, data_dir), folder),
        lambda folder, _: spark.read.parquet(f"{folder}/clean_filled_weather"),
    )


def feature_table(spark: SparkSession, data_dir: str, renew: bool = False) -> DataFrame:
    return table_stage(spark, data_dir, "features", lambda: build_features(clean_table(spark, data_dir)), renew)


def leak_free_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return table_stage(
        spark, data_dir, "features_leak_free", lambda: build_features(clean_table(spark, data_dir), include_current=False)
    )


def _training(spark: SparkSession, data_dir: str, name: str, features: DataFrame, versions: tuple[str, ...], renew: bool = False) -> TrainingResult:
    return _stage(
        spark,
        data_dir,
        name,
        lambda folder: list(train_and_evaluate(features, folder, versions=versions).models),
        lambda folder, found: stored_training(features, folder, tuple(found)),
        renew,
    )


def training_result(spark: SparkSession, data_dir: str, renew: bool = False) -> TrainingResult:
    """Both saved models with their evaluation; fitted first where the store has none for these feeds."""
    return _training(spark, data_dir, "training", feature_table(spark, data_dir), ("v1", "v2"), renew)


def version_result(spark: SparkSession, data_dir: str, version: str) -> TrainingResult:
    """One saved model with its evaluation: out of both, if they have been fitted for these feeds, or else fitted alone."""
    ws = workspace_for(spark, data_dir)
    if "training" in ws.stages or ws.store.current("training", ws.feeds):
        return training_result(spark, data_dir)
    return _training(spark, data_dir, f"training_{version}", feature_table(spark, data_dir), (version,))


def saved_model_path(spark: SparkSession, data_dir: str, version: str) -> str:
    return version_result(spark, data_dir, version).model_paths[version]


def leak_free_training_result(spark: SparkSession, data_dir: str) -> TrainingResult:
    return _training(spark, data_dir, "training_leak_free", leak_free_feature_table(spark, data_dir), ("v1",))


def model_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report of the choice among several models, the best of which is kept beside it."""
    features = leak_free_feature_table(spark, data_dir)
    return _stage(
        spark, data_dir, "training_choice", lambda folder: choose_model(features, folder), lambda folder, _: spark.read.parquet(f"{folder}/report")
    )


def day_ahead_model(spark: SparkSession, data_dir: str, hours: DataFrame) -> PipelineModel | None:
    """A model of each hour's energy from the same hour a day and a week before; None without complete hours to fit on."""

    def write(folder: str) -> bool:
        key = ["meter_id", "hour_start"]
        rows = training_rows(hours.where("is_real"), key=key)
        if found := not rows.isEmpty():
            save_model(fit_pipeline(base_pipeline(inputs=DAY_AHEAD_INPUTS), rows, key), f"{folder}/model")
        rows.unpersist()
        return found

    return _stage(spark, data_dir, "training_day_ahead", write, lambda folder, found: PipelineModel.load(f"{folder}/model") if found else None)


def backtest_model(spark: SparkSession, data_dir: str) -> tuple[PipelineModel, datetime] | None:
    """A leak-free base model of the earlier four fifths of the readings, and the time they end; None without later ones."""
    features = leak_free_feature_table(spark, data_dir)

    def write(folder: str) -> str | None:
        until = time_until_share(features)
        end = F.lit(until).cast("timestamp_ntz")
        if until is None or features.where(F.col("ts") > end).isEmpty():
            return None
        rows = training_rows(features.where(F.col("ts") <= end).select(*LINE_KEY, *MODEL_INPUTS, "energy"))
        save_model(fit("v1", rows, TreeParams()), f"{folder}/model")
        rows.unpersist()
        return until.isoformat()

    def opened(folder: str, until: str | None) -> tuple[PipelineModel, datetime] | None:
        return until and (PipelineModel.load(f"{folder}/model"), datetime.fromisoformat(until))

    return _stage(spark, data_dir, "training_backtest", write, opened)
