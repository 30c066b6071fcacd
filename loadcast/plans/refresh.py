"""Run every stage anew from the raw feeds, in order.

Cleaning, features, training (both models) and both scorings of the
perturbed sample. Each result replaces the current one in the store of stages, so later
sessions use it. Returns one summary row per stage with its output location and row count.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from loadcast.plans.scoring import perturbed_sample, score_sample
from loadcast.plans.stages import clean_result, feature_table, table_stage, training_result
from loadcast.schema import LINE_KEY


def refresh_all_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    summary = []

    def add(stage: str, table: DataFrame, path: str | None = None) -> None:
        summary.append((stage, path or (table.inputFiles() or [""])[0].rsplit("/", 1)[0], table.count()))

    clean = clean_result(spark, data_dir, renew=True)
    add("clean_readings", clean.clean, clean.clean_path)
    features = feature_table(spark, data_dir, renew=True)
    add("build_features", features)
    trained = training_result(spark, data_dir, renew=True)
    for version, path in trained.model_paths.items():
        add(f"model_{version}", trained.split.filter("is_train"), path)
    sample = table_stage(spark, data_dir, "perturbed_sample", lambda: perturbed_sample(features), renew=True)
    add("perturbed_sample", sample)
    for version, keep in (("v1", LINE_KEY), ("v2", [*LINE_KEY, "season"])):
        model = PipelineModel.load(trained.model_paths[version])
        scored = table_stage(spark, data_dir, f"scored_{version}", lambda: score_sample(model, sample, keep), renew=True)
        add(f"score_perturbed_{version}", scored)
    return spark.createDataFrame(summary, "stage string, path string, n_rows bigint")
