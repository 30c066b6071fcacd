"""Repeatable sampling, splitting and previews.

Draws come from :mod:`loadcast.functions.keyed_random`: a row's draw depends
only on the seed, the purpose and its key, never on partitioning, order or
reruns. A split and a sample use different purposes, so the sample is not a
subset of either side of the split.
"""

from __future__ import annotations

import random

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadcast.functions.keyed_random import keyed_uniform
from loadcast.schema import LINE_KEY


def bernoulli_flag(fraction: float, seed: int, purpose: str, key: list[str] | None = None) -> Column:
    """True for a row kept with probability ``fraction``."""
    return keyed_uniform(seed, purpose, key or LINE_KEY) < F.lit(fraction)


def sample_rows(
    df: DataFrame, fraction: float = 0.05, seed: int = 42, key: list[str] | None = None
) -> DataFrame:
    """Keep each row independently with probability ``fraction``, repeatably."""
    return df.filter(bernoulli_flag(fraction, seed, "sample", key))


def split_flag(train_fraction: float = 0.8, seed: int = 42, key: list[str] | None = None) -> Column:
    """``is_train`` for a repeatable random train/test split."""
    return bernoulli_flag(train_fraction, seed, "split", key)


def train_test_split(
    df: DataFrame, train_fraction: float = 0.8, seed: int = 42, key: list[str] | None = None
) -> tuple[DataFrame, DataFrame]:
    """Disjoint train and test rows that together cover every row once."""
    flag = split_flag(train_fraction, seed, key)
    return df.filter(flag), df.filter(~flag)


def head_rows(df: DataFrame, n: int, order: list[str]) -> DataFrame:
    """The first ``n`` rows in a defined order (a top-n, planned as
    ``TakeOrderedAndProject``: each task keeps only its own first ``n``)."""
    return df.orderBy(*order).limit(n)


def preview_sample(
    df: DataFrame,
    time_col: str,
    n_cols: int,
    fraction: float = 0.1,
    n_rows: int = 50,
    seed: int = 42,
    key: list[str] | None = None,
) -> DataFrame:
    """The time column plus ``n_cols`` randomly chosen other columns of a
    ``fraction`` sample, at most ``n_rows`` rows, all repeatable.

    The column draw is seeded and capped at the table's width.
    """
    key = key or LINE_KEY
    others = [c for c in df.columns if c != time_col]
    chosen = random.Random(seed).sample(others, min(n_cols, len(others)))
    keep = [time_col, *[c for c in chosen if c not in key]]
    sampled = df.filter(bernoulli_flag(fraction, seed, "preview", key))
    return sampled.orderBy(*key).limit(n_rows).select(*key, *keep)
