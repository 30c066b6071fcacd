"""Keyed sampling, splitting and noise: repeatable, partition-independent,
and statistically what they claim."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from loadcast.functions.keyed_random import gaussian_noise, keyed_uniform
from loadcast.operators.sampling import preview_sample, sample_rows, split_flag
from loadcast.operators.scenarios import perturb_columns
from loadcast.plans import queries as q
from loadcast.plans.stages import feature_table


def test_uniform_known_value(spark):
    df = spark.createDataFrame([(7,)], "k long")
    u = df.select(keyed_uniform(42, "split", ["k"])).first()[0]
    assert math.isclose(u, 0.9192722000880167, rel_tol=1e-15)


def test_draws_ignore_partitioning(spark, sf01):
    feats = feature_table(spark, sf01)
    a = {(r.file_name, r.line_no) for r in sample_rows(feats).collect()}
    b = {(r.file_name, r.line_no) for r in sample_rows(feats.repartition(13, "energy")).collect()}
    assert a == b
    s1 = feats.select("file_name", "line_no", split_flag().alias("t")).collect()
    s2 = feats.repartition(7).select("file_name", "line_no", split_flag().alias("t")).collect()
    assert sorted(s1) == sorted(s2)


def test_split_and_sample_counts(spark, sf01):
    feats = feature_table(spark, sf01)
    n = feats.count()
    split = q.train_test_split(spark, sf01)
    n_train = split.filter("is_train").count()
    assert split.count() == n
    assert abs(n_train - 0.8 * n) <= 4 * math.sqrt(0.16 * n)
    k = q.sample_rows(spark, sf01).count()
    assert abs(k - 0.05 * n) <= 4 * math.sqrt(0.0475 * n)


def test_noise_statistics(spark, sf01):
    out = q.perturb_columns(spark, sf01)
    feats = feature_table(spark, sf01).select("file_name", "line_no", *[F.col(c).alias(f"x_{c}") for c in ["energy_ma_3", "energy_lag1", "temp_avg", "holiday", "season"]])
    joined = out.join(feats, ["file_name", "line_no"])
    for c in ["energy_ma_3", "energy_lag1", "temp_avg"]:
        z = (F.col(c) - F.col(f"x_{c}")) / (F.lit(0.1) * F.abs(F.col(f"x_{c}")))
        stats = joined.filter(F.col(f"x_{c}") != 0).agg(F.count(z), F.avg(z), F.stddev_samp(z)).first()
        assert stats[0] >= 500
        assert abs(stats[1]) <= 0.1
        assert abs(stats[2] - 1) <= 0.1
    assert joined.filter((F.col("holiday") != F.col("x_holiday")) | (F.col("season") != F.col("x_season"))).count() == 0


def test_noise_null_zero_and_independent_columns(spark):
    df = spark.createDataFrame([("f", 1, None, 0.0), ("f", 2, 5.0, 5.0)], "file_name string, line_no int, a double, b double")
    out = perturb_columns(df, ["a", "b"]).orderBy("line_no").collect()
    assert out[0].a is None and out[0].b == 0.0
    assert out[1].a != out[1].b
    once = df.select(gaussian_noise("b", 42, "noise:b", ["file_name", "line_no"]).alias("y")).collect()
    twice = df.select(gaussian_noise("b", 42, "noise:b", ["file_name", "line_no"]).alias("y")).collect()
    assert once == twice


def test_preview_is_small_and_repeatable(spark, sf01):
    a = q.preview_sample(spark, sf01)
    b = q.preview_sample(spark, sf01)
    assert a.count() <= 50
    assert a.collect() == b.collect()
    assert "ts" in a.columns


def test_preview_caps_columns(spark):
    df = spark.createDataFrame([("f", i, 1.0) for i in range(30)], "file_name string, line_no int, x double")
    out = preview_sample(df, "x", 11, fraction=1.0)
    assert out.count() == 30
    assert set(out.columns) == {"file_name", "line_no", "x"}
