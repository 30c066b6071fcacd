"""Fitting boosted trees on many rows.

Trees see an input only through its bin, and rows that share all their bins always end in the same leaf. With squared
loss their number and mean label tell a tree as much as the rows themselves. So many rows are
first summed up per combination of bins, and the trees are fitted on these weighted rows: the work of
each tree then grows with the number of different combinations, not with the table.

An input's bins lie around values of a bounded, keyed sample, each value going to the nearest. Splits
then fall halfway between two such values, which is also where the fitted model parts new rows. All
rows count in the sums. These are exact, so neither the layout of the rows nor the cluster changes the model.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadcast.functions.keyed_random import keyed_uniform

#: Up to so many rows are fitted one by one.
SINGLE_ROWS = 500_000
#: About as many rows show where bins lie.
SAMPLED_ROWS = 20_000


def bin_values(values: np.ndarray, most: int) -> np.ndarray:
    """Up to ``most`` of the values, with about as many others around each; all of them where few differ.

    None is 0, which the trees leave out when they look for splits.
    """
    found = np.unique(values)
    if len(found) > most:
        found = np.unique(np.quantile(values, (np.arange(most) + 0.5) / most, method="nearest"))
    return np.where(found == 0, 1e-12, found)


def nearest(column: Column, values: np.ndarray) -> Column:
    """The nearest of the sorted ``values``; halfway between two, the lower one."""
    ends = (values[1:] + values[:-1]) / 2

    @F.pandas_udf("double")
    def found(x: pd.Series) -> pd.Series:
        return pd.Series(values[np.searchsorted(ends, x.to_numpy())])

    return found(column)


def grouped_rows(rows: DataFrame, features: str, label: str, key: list[str], bins: int, seed: int = 42) -> DataFrame:
    """One row per combination of bins: ``features``, the mean ``label`` and ``weight``, the number of rows."""
    about = rows.schema[features].metadata
    categories = {a["idx"] for a in about.get("ml_attr", {}).get("attrs", {}).get("nominal", [])}
    rows = rows.withColumn("_slots", vector_to_array(features))
    n, top = rows.agg(F.count(F.lit(1)), F.max(F.abs(label))).first()
    sample = rows.where(keyed_uniform(seed, "bins", key) < SAMPLED_ROWS / n).select("_slots").toPandas()["_slots"]
    slots = []
    for i, values in enumerate(np.stack(sample.to_list()).T):
        slot = F.col("_slots")[i]
        # One bin is left for 0.
        slots.append((slot if i in categories else nearest(slot, bin_values(values, bins - 1))).alias(f"_{i}"))
    share = (F.col(label) / F.lit(top or 1.0)).cast("decimal(28,18)").alias("_share")
    names = [f"_{i}" for i in range(len(slots))]
    sums = rows.select(*slots, share).groupBy(*names).agg(F.sum("_share").alias("_share"), F.count(F.lit(1)).cast("double").alias("weight"))
    mean = F.col("_share").cast("double") / F.col("weight") * F.lit(top or 1.0)
    return sums.select(*names, array_to_vector(F.array(*names)).alias(features, metadata=about), mean.alias(label), "weight")
