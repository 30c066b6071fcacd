"""Model training, evaluation, persistence and scoring laws."""

from __future__ import annotations

import math

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F
from loadcast.operators import models
from loadcast.plans import queries as q
from loadcast.plans.stages import feature_table, training_result


@pytest.fixture(scope="module")
def trained(spark, sf001):
    return training_result(spark, sf001)


def test_metric_example(spark):
    df = spark.createDataFrame([(10.0, 12.0), (20.0, 18.0), (30.0, 33.0), (40.0, 39.0)], "energy double, prediction double")
    r = models.regression_metrics(df).first()
    assert r.n == 4
    assert math.isclose(r.rmse, 2.1213203, rel_tol=1e-6)
    assert r.mae == 2.0
    assert math.isclose(r.r2, 0.964, rel_tol=1e-9)


def test_minmax_example(spark):
    from pyspark.ml.linalg import Vectors

    train = spark.createDataFrame([(Vectors.dense([1.0, 5.0]),), (Vectors.dense([9.0, 5.0]),)], ["features_vec"])
    apply = spark.createDataFrame([(Vectors.dense([17.0, 7.0]),)], ["features_vec"])
    out = models.scaler().fit(train).transform(apply).first().scaled_features
    assert list(out) == [2.0, 0.5]


def test_season_coding_ties_and_unseen(spark):
    df = spark.createDataFrame([(s,) for s in ["b", "a", "Z", "c", "c"]], "season string")
    model = models.season_indexer().fit(df)
    assert list(model.labels) == ["c", "Z", "a", "b"]
    with pytest.raises(Exception):
        model.transform(spark.createDataFrame([("nope",)], "season string")).collect()


def test_assembler_rejects_null(spark):
    df = spark.createDataFrame([(1.0, None)], "a double, b double")
    with pytest.raises(Exception):
        models.assembler(["a", "b"]).transform(df).collect()


def test_training_laws(spark, sf001, trained):
    n = feature_table(spark, sf001).count()
    rows = {r.model_version: r for r in trained.evaluation.collect()}
    assert set(rows) == {"v1", "v2"}
    assert rows["v1"].n_train == rows["v2"].n_train
    for r in rows.values():
        assert r.n_train + r.n_test == n
        assert r.mae <= r.rmse
        assert r.r2 > 0.5
    test = trained.split.filter(~F.col("is_train"))
    var = test.agg(F.var_pop("energy")).first()[0]
    for r in rows.values():
        assert math.isclose(r.r2, 1 - r.rmse**2 / var, rel_tol=1e-9)


def test_saved_models_shape(trained):
    v1 = PipelineModel.load(trained.model_paths["v1"])
    v2 = PipelineModel.load(trained.model_paths["v2"])
    assert models.tree_model(v1).getNumTrees == 100
    assert models.tree_model(v2).getNumTrees == 100
    assert models.tree_model(v1).numFeatures == 7
    assert models.tree_model(v2).numFeatures == 8


def test_scoring_perturbed_sample(spark, sf001, trained):
    sample = q.perturbed_sample(spark, sf001)
    base = q.score_perturbed_base(spark, sf001)
    seasonal = q.score_perturbed_seasonal(spark, sf001)
    keys = {(r.file_name, r.line_no) for r in sample.collect()}
    for scored in (base, seasonal):
        rows = scored.collect()
        assert {(r.file_name, r.line_no) for r in rows} == keys
        assert all(math.isfinite(r.prediction) for r in rows)
    again = {(r.file_name, r.line_no): r.prediction for r in q.score_perturbed_base(spark, sf001).collect()}
    assert again == {(r.file_name, r.line_no): r.prediction for r in base.collect()}


def test_score_requests_statuses(spark, sf001, trained):
    out = q.score_requests(spark, sf001)
    reqs = spark.read.parquet(f"{sf001}/scoring_requests.parquet")
    assert out.count() == reqs.count()
    assert out.select("request_id").distinct().count() == reqs.count()
    rows = out.collect()
    assert {r.status for r in rows} <= {"scored", "invalid_input", "unknown_model"}
    for r in rows:
        assert (r.prediction is not None) == (r.status == "scored")
        assert (r.model_version is None) == (r.status == "unknown_model")
    joined = out.join(reqs.select("request_id", "client_ref", "energy_ma_3"), "request_id")
    # Retries with an equal payload and version get equal predictions.
    spread = (
        joined.filter(F.col("status") == "scored")
        .groupBy("client_ref", F.col("model_version"))
        .agg(F.countDistinct("prediction").alias("k"), F.countDistinct("energy_ma_3").alias("p"))
        .filter((F.col("p") == 1) & (F.col("k") > 1))
    )
    assert spread.count() == 0


def test_score_requests_season_rules(spark, trained):
    """Made-up requests exercising version and season normalisation."""
    from loadcast.plans.scoring import score_requests

    base = PipelineModel.load(trained.model_paths["v1"])
    seasonal = PipelineModel.load(trained.model_paths["v2"])
    cols = "request_id long, model_version string, energy_ma_3 double, energy_lag1 double, energy_lag2 double, energy_std_3 double, holiday int, hdd18_3 double, temp_avg double, season string"
    good = (50.0, 50.0, 50.0, 1.0, 0, 5.0, 10.0)
    reqs = spark.createDataFrame(
        [
            (1, " V2 ", *good, " FALL"),
            (2, "v2", *good, "autumn"),
            (3, "v1", *good, None),
            (4, "v3", *good, "fall"),
            (5, None, *good, "fall"),
            (6, "v1", 50.0, float("nan"), 50.0, 1.0, 0, 5.0, 10.0, "fall"),
            (7, "v2", *good, "fall"),
        ],
        cols,
    )
    out = {r.request_id: r for r in score_requests(reqs, base, seasonal).collect()}
    assert out[1].status == "scored" and out[1].model_version == "v2"
    assert out[1].prediction == out[7].prediction
    assert out[2].status == "invalid_input"
    assert out[3].status == "scored"
    assert out[4].status == "unknown_model" and out[4].model_version is None
    assert out[5].status == "unknown_model"
    assert out[6].status == "invalid_input"


def test_leak_free_evaluation_laws(spark, sf001):
    from loadcast.plans.stages import leak_free_training_result

    r = q.leak_free_model_evaluation(spark, sf001).first()
    assert r.mae <= r.rmse
    assert r.r2 <= 1
    split = leak_free_training_result(spark, sf001).split
    test = split.filter(~F.col("is_train"))
    assert r.n_test == test.count()
    var = test.agg(F.var_pop("energy")).first()[0]
    assert math.isclose(r.r2, 1 - r.rmse**2 / var, rel_tol=1e-9)
    # The leak-free split draws the same rows as the default split for shared lines.
    default = {(x.file_name, x.line_no): x.is_train for x in training_result(spark, sf001).split.select("file_name", "line_no", "is_train").collect()}
    for x in split.select("file_name", "line_no", "is_train").collect():
        if (x.file_name, x.line_no) in default:
            assert default[(x.file_name, x.line_no)] == x.is_train


def test_refresh_all_stages(spark, sf001):
    from loadcast.plans.refresh import refresh_all_stages
    from loadcast.plans.stages import clean_result

    stages = {r.stage: r for r in refresh_all_stages(spark, sf001).collect()}
    assert list(stages) == [
        "clean_readings",
        "build_features",
        "model_v1",
        "model_v2",
        "perturbed_sample",
        "score_perturbed_v1",
        "score_perturbed_v2",
    ]
    assert stages["clean_readings"].n_rows == clean_result(spark, sf001).counts["outliers_removed"]
    assert stages["build_features"].n_rows == feature_table(spark, sf001).count()
    assert stages["score_perturbed_v1"].n_rows == stages["perturbed_sample"].n_rows == stages["score_perturbed_v2"].n_rows
    assert PipelineModel.load(stages["model_v2"].path).stages[-1].getNumTrees == 100
