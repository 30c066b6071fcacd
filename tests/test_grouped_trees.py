"""Boosted trees over rows that are summed up by their bins."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from loadcast.operators import models
from loadcast.operators.grouped_trees import bin_values, grouped_rows
from loadcast.schema import MODEL_INPUTS

PARAMS = models.TreeParams(trees=5)


@pytest.fixture(scope="module")
def rows(spark):
    """3,000 rows with at most 90 combinations of inputs."""
    inputs = [F.expr(f"double(id % {n})").alias(c) for c, n in zip(MODEL_INPUTS, (5, 3, 3, 2, 2, 3, 5), strict=True)]
    season = F.expr("element_at(array('winter', 'spring', 'summer'), int(id % 3) + 1)").alias("season")
    energy = F.expr("id % 5 * 10 + id % 3 * id % 2 + id % 7 / 10").alias("energy")
    return spark.range(3000).select(F.lit("a.csv").alias("file_name"), F.col("id").cast("int").alias("line_no"), *inputs, season, energy).persist()


def test_work_follows_combinations_and_every_row_counts(rows):
    vectors = models.assembler().transform(rows)
    groups = grouped_rows(vectors, "features_vec", "energy", ["file_name", "line_no"], 32)
    n, weight, energy = groups.agg(F.count(F.lit(1)), F.sum("weight"), F.sum(F.col("energy") * F.col("weight"))).first()
    assert n <= 90 and weight == 3000
    assert energy == pytest.approx(rows.agg(F.sum("energy")).first()[0])


def test_bins_lie_around_values_of_the_sample():
    assert bin_values(np.array([1.0, 0.0, 1.0]), 31).tolist() == [1e-12, 1.0]
    many = bin_values(np.arange(3100.0), 31)
    assert len(many) == 31 and set(np.diff(many)) <= {99.0, 100.0, 101.0}
