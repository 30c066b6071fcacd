"""Robustness scenarios: noisy copies of model inputs and padded category rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadcast.functions.keyed_random import gaussian_noise
from loadcast.schema import LINE_KEY


def perturb_columns(
    df: DataFrame,
    columns: list[str],
    seed: int = 42,
    intensity: float = 0.10,
    key: list[str] | None = None,
) -> DataFrame:
    """Add proportional Gaussian noise to each requested double column.

    Every column gets its own independent keyed draw per row; columns of
    other types pass through unchanged. One projection, no Python.
    """
    key = key or LINE_KEY
    doubles = {f.name for f in df.schema.fields if isinstance(f.dataType, T.DoubleType)}
    noisy = {
        c: gaussian_noise(c, seed, f"noise:{c}", key, intensity) for c in columns if c in doubles
    }
    return df.withColumns(noisy)


def category_table(spark: SparkSession, values: list[str], name: str) -> DataFrame:
    """A one-column table of category labels."""
    return spark.createDataFrame([(v,) for v in values], T.StructType([T.StructField(name, T.StringType())]))


def null_pad(table: DataFrame, schema: T.StructType) -> DataFrame:
    """Widen ``table`` to ``schema``'s columns, in order; columns it lacks are
    typed NULLs."""
    cols = [
        F.col(f.name).cast(f.dataType) if f.name in table.columns else F.lit(None).cast(f.dataType).alias(f.name)
        for f in schema.fields
    ]
    return table.select(*cols)


def append_category_rows(sample: DataFrame, padded: DataFrame) -> DataFrame:
    """Union by name: every sampled row plus the NULL-padded category rows."""
    return sample.unionByName(padded, allowMissingColumns=True)
