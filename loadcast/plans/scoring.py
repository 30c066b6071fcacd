"""Batch scoring: noisy samples scored with saved models, and client requests.

A perturbed sample is a keyed 5% sample of the feature rows with
proportional Gaussian noise added to the model inputs; scoring it with the
saved models shows how stable predictions are under input noise.

Client requests are validated first: the model version and the season are
normalised, and a request whose inputs are missing or invalid is kept with
its status instead of failing the job. Valid requests of each version are
scored by that version's model.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadcast.operators import models
from loadcast.operators.cleaning import is_missing
from loadcast.operators.sampling import sample_rows
from loadcast.operators.scenarios import perturb_columns
from loadcast.schema import LINE_KEY, MODEL_INPUTS

PERTURBED_COLUMNS = [*LINE_KEY, *MODEL_INPUTS, "season"]


def perturbed_sample(features: DataFrame, fraction: float = 0.05, seed: int = 42) -> DataFrame:
    sampled = sample_rows(features, fraction, seed)
    return perturb_columns(sampled, MODEL_INPUTS, seed).select(*PERTURBED_COLUMNS)


def score_sample(model: PipelineModel, sample: DataFrame, keep: list[str]) -> DataFrame:
    return models.predict(model, sample, keep)


def normalised_version(col: str = "model_version") -> Column:
    v = F.lower(F.trim(F.col(col)))
    return F.when(v.isin("v1", "v2"), v)


def matched_season(labels: list[str], col: str = "season") -> Column:
    """The trained label equal to the trimmed text, ignoring case; else NULL."""
    s = F.lower(F.trim(F.col(col)))
    out = F.lit(None).cast("string")
    for label in labels:
        out = F.when(s == F.lit(label.lower()), F.lit(label)).otherwise(out)
    return out


def validate_requests(requests: DataFrame, season_labels: list[str]) -> DataFrame:
    """Adds ``version``, ``season_label`` and ``status`` to each request.

    status is 'unknown_model' when the version is not v1 or v2,
    'invalid_input' when an input the model uses is NULL, NaN or (for v2)
    an unknown season, else 'valid'.
    """
    df = requests.withColumns(
        {"version": normalised_version(), "season_label": matched_season(season_labels)}
    )
    bad_base = F.lit(False)
    for c in MODEL_INPUTS:
        bad_base = bad_base | is_missing(df, c)
    bad = bad_base | ((F.col("version") == "v2") & F.col("season_label").isNull())
    status = F.when(F.col("version").isNull(), "unknown_model").when(bad, "invalid_input").otherwise("valid")
    return df.withColumn("status", status)


def score_requests(requests: DataFrame, base: PipelineModel, seasonal: PipelineModel) -> DataFrame:
    """One row per request: request_id, model_version, status, prediction."""
    checked = validate_requests(requests, models.trained_labels(seasonal))
    cols = ["request_id", "version", *MODEL_INPUTS]
    valid = F.col("status") == "valid"
    v1 = base.transform(checked.filter(valid & (F.col("version") == "v1")).select(*cols))
    v2 = seasonal.transform(
        checked.filter(valid & (F.col("version") == "v2")).select(*cols, F.col("season_label").alias("season"))
    )
    scored = v1.select("request_id", "version", F.lit("scored").alias("status"), "prediction").unionByName(
        v2.select("request_id", "version", F.lit("scored").alias("status"), "prediction")
    )
    rejected = checked.filter(~valid).select(
        "request_id", "version", "status", F.lit(None).cast("double").alias("prediction")
    )
    return scored.unionByName(rejected).withColumnRenamed("version", "model_version")
