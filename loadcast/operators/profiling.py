"""Column statistics computed in a single aggregation pass each.

Every function runs one ``agg`` over the table, however many columns it
profiles, and turns the single result row into one row per column (or pair)
by exploding an array of structs inside Spark.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _explode(row: DataFrame, entries: list[Column]) -> DataFrame:
    return row.select(F.explode(F.array(*entries)).alias("_e")).select("_e.*")


def moments(df: DataFrame, columns: list[str]) -> DataFrame:
    """Per column: ``column_name``, ``n`` (rows), ``mean``, ``stddev`` (sample)."""
    aggs = [F.count(F.lit(1)).alias("_n")]
    for i, c in enumerate(columns):
        x = F.col(c).cast("double")
        aggs += [F.avg(x).alias(f"_m{i}"), F.stddev_samp(x).alias(f"_s{i}")]
    row = df.agg(*aggs)
    entries = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col("_n").alias("n"),
            F.col(f"_m{i}").alias("mean"),
            F.col(f"_s{i}").alias("stddev"),
        )
        for i, c in enumerate(columns)
    ]
    return _explode(row, entries)


def describe_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Per column: position (1-based), n (non-NULL), mean, stddev, min, max as doubles."""
    aggs = []
    for i, c in enumerate(columns):
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).alias(f"_n{i}"),
            F.avg(x).alias(f"_m{i}"),
            F.stddev_samp(x).alias(f"_s{i}"),
            F.min(x).alias(f"_lo{i}"),
            F.max(x).alias(f"_hi{i}"),
        ]
    row = df.agg(*aggs)
    entries = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.lit(i + 1).alias("position"),
            F.col(f"_n{i}").alias("n"),
            F.col(f"_m{i}").alias("mean"),
            F.col(f"_s{i}").alias("stddev"),
            F.col(f"_lo{i}").alias("min"),
            F.col(f"_hi{i}").alias("max"),
        )
        for i, c in enumerate(columns)
    ]
    return _explode(row, entries)


def _pearson(x: Column, y: Column) -> tuple[Column, Column, Column]:
    """Aggregates for a Pearson correlation over rows where both are non-NULL."""
    both = x.isNotNull() & y.isNotNull()
    xs, ys = F.when(both, x), F.when(both, y)
    return F.covar_samp(xs, ys), F.stddev_samp(xs), F.stddev_samp(ys)


def _corr(cov: Column, sx: Column, sy: Column) -> Column:
    """cov / (sx * sy); NULL when a deviation is 0 or undefined."""
    return F.when((sx != 0) & (sy != 0), cov / (sx * sy))


def target_correlation(df: DataFrame, columns: list[str], target: str) -> DataFrame:
    """Pearson correlation of each column with ``target`` over complete pairs."""
    aggs = []
    for i, c in enumerate(columns):
        cov, sx, sy = _pearson(F.col(c).cast("double"), F.col(target).cast("double"))
        aggs += [cov.alias(f"_c{i}"), sx.alias(f"_x{i}"), sy.alias(f"_y{i}")]
    row = df.agg(*aggs)
    entries = [
        F.struct(
            F.lit(c).alias("column_name"),
            _corr(F.col(f"_c{i}"), F.col(f"_x{i}"), F.col(f"_y{i}")).alias("corr"),
        )
        for i, c in enumerate(columns)
    ]
    return _explode(row, entries)


def correlation_matrix(df: DataFrame, columns: list[str], complete: bool = False) -> DataFrame:
    """Pearson correlation of every pair (a, b), a before b in ``columns``.

    With ``complete=True`` (no NULLs in any column, as in clean readings)
    each column's deviation is computed once and shared by all its pairs;
    otherwise each pair uses only the rows where both values are present.
    """
    pairs = [(i, j) for i in range(len(columns)) for j in range(i + 1, len(columns))]
    x = [F.col(c).cast("double") for c in columns]
    aggs = []
    if complete:
        aggs += [F.stddev_samp(x[i]).alias(f"_s{i}") for i in range(len(columns))]
        for i, j in pairs:
            aggs.append(F.covar_samp(x[i], x[j]).alias(f"_c{i}_{j}"))
    else:
        for i, j in pairs:
            cov, sx, sy = _pearson(x[i], x[j])
            aggs += [cov.alias(f"_c{i}_{j}"), sx.alias(f"_x{i}_{j}"), sy.alias(f"_y{i}_{j}")]
    row = df.agg(*aggs)

    def devs(i: int, j: int) -> tuple[Column, Column]:
        if complete:
            return F.col(f"_s{i}"), F.col(f"_s{j}")
        return F.col(f"_x{i}_{j}"), F.col(f"_y{i}_{j}")

    entries = [
        F.struct(
            F.lit(columns[i]).alias("col_a"),
            F.lit(columns[j]).alias("col_b"),
            _corr(F.col(f"_c{i}_{j}"), *devs(i, j)).alias("corr"),
        )
        for i, j in pairs
    ]
    return _explode(row, entries)


def approx_quantiles(
    df: DataFrame, group: list[str], value: str, qs: dict[str, float], accuracy: int = 10000, mean: str | None = None
) -> DataFrame:
    """Per group: exact row count, approximate quantiles of ``value`` and, if ``mean`` names it, its mean.

    ``percentile_approx`` keeps a mergeable sketch per group (relative rank
    error about ``1/accuracy``), so a very large group is summarised map-side
    and each returned quantile is a value of the group.
    """
    probs = list(qs.values())
    out = df.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.percentile_approx(value, probs, accuracy).alias("_q"),
        *([F.avg(value).alias(mean)] if mean else []),
    )
    return out.select(*group, "n_rows", *([mean] if mean else []), *[F.col("_q")[i].alias(name) for i, name in enumerate(qs)])
