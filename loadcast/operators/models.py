"""Model pipelines, scoring and regression metrics (Spark MLlib).

The base model assembles the seven inputs, min-max scales them with the
training range and fits boosted regression trees of energy. The seasonal
model appends a categorical season index, coded by falling training
frequency, to the scaled vector. Both are plain ``Pipeline``s, so fitting is
distributed by MLlib and the fitted ``PipelineModel`` is saved and loaded
with MLlib's own persistence.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import MinMaxScaler, StringIndexer, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadcast.schema import MODEL_INPUTS


@dataclass(frozen=True)
class TreeParams:
    """Boosted-tree settings; the defaults are the trained models' settings."""

    trees: int = 100
    depth: int = 5
    step: float = 0.1
    bins: int = 32
    seed: int = 42
    subsampling: float = 1.0
    feature_subset: str = "all"


def _gbt(features_col: str, params: TreeParams, label: str) -> GBTRegressor:
    return GBTRegressor(
        featuresCol=features_col,
        labelCol=label,
        predictionCol="prediction",
        maxIter=params.trees,
        maxDepth=params.depth,
        stepSize=params.step,
        maxBins=params.bins,
        seed=params.seed,
        subsamplingRate=params.subsampling,
        featureSubsetStrategy=params.feature_subset,
        lossType="squared",
        impurity="variance",
        minInstancesPerNode=1,
        minInfoGain=0.0,
    )


def assembler(inputs: list[str] | None = None, output: str = "features_vec") -> VectorAssembler:
    """Packs the inputs into one vector; a NULL or NaN input is an error."""
    return VectorAssembler(inputCols=inputs or MODEL_INPUTS, outputCol=output, handleInvalid="error")


def scaler(input_col: str = "features_vec", output: str = "scaled_features") -> MinMaxScaler:
    """Per slot ``(x - lo) / (hi - lo)`` with the training range; a constant
    slot maps to 0.5 and nothing is clipped."""
    return MinMaxScaler(inputCol=input_col, outputCol=output)


def season_indexer(handle_invalid: str = "error") -> StringIndexer:
    return StringIndexer(
        inputCol="season",
        outputCol="season_index",
        stringOrderType="frequencyDesc",
        handleInvalid=handle_invalid,
    )


def base_pipeline(params: TreeParams = TreeParams(), label: str = "energy", inputs: list[str] | None = None) -> Pipeline:
    return Pipeline(stages=[assembler(inputs), scaler(), _gbt("scaled_features", params, label)])


def seasonal_pipeline(params: TreeParams = TreeParams(), label: str = "energy") -> Pipeline:
    return Pipeline(
        stages=[
            assembler(),
            scaler(),
            season_indexer(),
            VectorAssembler(
                inputCols=["scaled_features", "season_index"],
                outputCol="final_features",
                handleInvalid="error",
            ),
            _gbt("final_features", params, label),
        ]
    )


def set_unseen_labels(model: PipelineModel, handle_invalid: str) -> PipelineModel:
    """Choose what scoring does with a season the model never saw:
    'error' fails the job, 'skip' leaves such rows out."""
    for stage in model.stages:
        if isinstance(stage, StringIndexerModel):
            stage.setHandleInvalid(handle_invalid)
    return model


def trained_labels(model: PipelineModel) -> list[str]:
    for stage in model.stages:
        if isinstance(stage, StringIndexerModel):
            return list(stage.labels)
    return []


def tree_model(model: PipelineModel):
    return model.stages[-1]


def predict(model: PipelineModel, df: DataFrame, keep: list[str]) -> DataFrame:
    """Score every row; returns ``keep`` columns plus ``prediction``."""
    return model.transform(df).select(*keep, "prediction")


def as_array(vector_col: str, name: str):
    return vector_to_array(F.col(vector_col)).alias(name)


def regression_metrics(df: DataFrame, label: str = "energy", prediction: str = "prediction") -> DataFrame:
    """One row: n, rmse, mae and r2 of ``prediction`` against ``label``.

    ``r2 = 1 - mean squared error / population variance of the label``,
    NULL when that variance is 0. One aggregation pass computes all four.
    """
    d = F.col(label) - F.col(prediction)
    return df.agg(
        F.count(F.lit(1)).alias("n"),
        F.sqrt(F.avg(d * d)).alias("rmse"),
        F.avg(F.abs(d)).alias("mae"),
        (F.lit(1.0) - F.try_divide(F.avg(d * d), F.var_pop(label))).alias("r2"),
    )
