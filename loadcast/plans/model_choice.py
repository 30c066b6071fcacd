"""Choose among regression models of energy by their error on readings set aside for it.

The test rows of the usual split stay out of it: a fifth of the training rows judges the models, and
the best one is fitted again on all training rows before it meets the test rows.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadcast.functions.keyed_random import keyed_uniform
from loadcast.operators import models
from loadcast.plans.training import fit_pipeline, training_rows, with_split
from loadcast.schema import LINE_KEY, MODEL_INPUTS
from loadcast.sources.tables import save_model, write_table

REPORT = "model_name string, n_fit bigint, n_validation bigint, validation_rmse double, is_chosen boolean, test_rmse double"


def candidates(params: models.TreeParams = models.TreeParams()) -> dict[str, Pipeline]:
    """Least squares, and boosted trees of three depths."""
    linear = LinearRegression(featuresCol="features_vec", labelCol="energy", predictionCol="prediction")
    trees = {f"trees_{depth}": models.base_pipeline(replace(params, depth=depth)) for depth in (3, 5, 7)}
    return {"linear": Pipeline(stages=[models.assembler(), linear]), **trees}


def _error(model: PipelineModel, rows: DataFrame) -> tuple[int, float | None]:
    found = models.regression_metrics(models.predict(model, rows, ["energy"])).first()
    return found["n"], found["rmse"]


def choose_model(features: DataFrame, folder: str, params: models.TreeParams = models.TreeParams(), seed: int = 42) -> None:
    """Write the chosen model to ``folder``/model and one row per candidate to ``folder``/report.

    Equal errors go to the first name in the alphabet.
    """
    split = with_split(features).withColumn("_judges", keyed_uniform(seed, "validation", LINE_KEY) < 0.2)
    train = split.where("is_train").select(*LINE_KEY, *MODEL_INPUTS, "energy", "_judges")
    fitted_on = training_rows(train.where("NOT _judges"))
    pipelines, n_fit = candidates(params), fitted_on.count()
    errors = {name: _error(fit_pipeline(pipeline, fitted_on), train.where("_judges")) for name, pipeline in pipelines.items()}
    fitted_on.unpersist()

    chosen = min(errors, key=lambda name: (errors[name][1] or 0.0, name))
    rows = training_rows(train)
    model = fit_pipeline(pipelines[chosen], rows)
    rows.unpersist()
    save_model(model, f"{folder}/model")
    test_rmse = _error(model, split.where("NOT is_train"))[1]
    report = [(name, n_fit, n, rmse, name == chosen, test_rmse if name == chosen else None) for name, (n, rmse) in errors.items()]
    write_table(features.sparkSession.createDataFrame(report, REPORT).coalesce(1), f"{folder}/report")
