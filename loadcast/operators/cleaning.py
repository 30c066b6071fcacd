"""Cleaning: parse times, drop incomplete rows and copies, remove outliers.

The outlier filters keep ``m - 3s <= x <= m + 3s`` with ``m`` the mean and
``s`` the sample standard deviation; a NULL or zero ``s`` keeps every row.
Pooled bounds are two scalars per column, so only those reach the driver;
the filter then runs as a literal predicate that Parquet scans can push
down.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadcast.functions.timeparse import parse_reading_time
from loadcast.schema import MEASURES, REQUIRED_VALUES

#: About so many rows show where the outlier filters' bounds will lie.
SAMPLED_ROWS = 20_000


def with_parsed_time(df: DataFrame, text: str = "date", out: str = "ts") -> DataFrame:
    """Replace the time text by the parsed ``ts`` (NULL when unparseable)."""
    cols = [parse_reading_time(text).alias(out) if c == text else F.col(c) for c in df.columns]
    return df.select(*cols)


def is_missing(df: DataFrame, column: str) -> Column:
    """NULL, or NaN for floating-point columns."""
    dtype = df.schema[column].dataType
    c = F.col(column)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def complete_predicate(df: DataFrame, columns: list[str]) -> Column:
    """True when none of ``columns`` is NULL or NaN."""
    pred = F.lit(True)
    for c in columns:
        pred = pred & ~is_missing(df, c)
    return pred


def drop_incomplete(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Drop rows with NULL or NaN in any of ``columns`` (default: all)."""
    columns = columns if columns is not None else df.columns
    return df.filter(complete_predicate(df, columns))


def quarantine_reason(df: DataFrame, ts: str = "ts", required: list[str] | None = None) -> Column:
    """'bad_date', 'missing_<first missing column>', or NULL for a good row."""
    required = required if required is not None else REQUIRED_VALUES
    reason = F.when(F.col(ts).isNull(), F.lit("bad_date"))
    for c in required:
        reason = reason.when(is_missing(df, c), F.lit(f"missing_{c}"))
    return reason


def column_moments(df: DataFrame, column: str) -> tuple[float | None, float | None]:
    """Mean and sample standard deviation of one column, as driver scalars."""
    row = df.agg(F.avg(column).alias("m"), F.stddev_samp(column).alias("s")).first()
    return row["m"], row["s"]


def sigma_filter(df: DataFrame, column: str, k: float = 3.0) -> DataFrame:
    """Keep rows within ``k`` pooled sample deviations of the pooled mean."""
    m, s = column_moments(df, column)
    if s is None or s == 0:
        return df
    lo, hi = m - k * s, m + k * s
    return df.filter((F.col(column) >= F.lit(lo)) & (F.col(column) <= F.lit(hi)))


@dataclass
class SigmaStep:
    column: str
    mean: float | None
    stddev: float | None
    rows: int | None = None


@dataclass(frozen=True)
class Spread:
    """How the values of one column lie: enough to merge two sets of rows exactly."""

    n: int
    mean: float | None
    squares: float | None
    least: float | None
    greatest: float | None

    @property
    def stddev(self) -> float | None:
        """Sample standard deviation: 0 for equal values, None for fewer than two."""
        if self.n < 2:
            return None
        return 0.0 if self.least == self.greatest else math.sqrt(self.squares / (self.n - 1))

    def reaches_out_of(self, lo: float, hi: float) -> bool:
        return self.n > 0 and (self.least < lo or self.greatest > hi)

    def merged(self, other: Spread) -> Spread:
        if not self.n or not other.n:
            return self if self.n else other
        n, apart = self.n + other.n, other.mean - self.mean
        return Spread(
            n,
            self.mean + apart * other.n / n,
            self.squares + other.squares + apart * apart * self.n * other.n / n,
            min(self.least, other.least),
            max(self.greatest, other.greatest),
        )


def column_spreads(df: DataFrame, columns: list[str]) -> dict[str, Spread]:
    """The spread of each column's values, from one aggregation."""
    measured = [f(c) for c in columns for f in (F.count, F.avg, F.var_pop, F.min, F.max)]
    values = df.agg(*measured).first()
    fives = zip(*[iter(values)] * 5)
    return {c: Spread(n, mean, n * var if n else None, lo, hi) for c, (n, mean, var, lo, hi) in zip(columns, fives)}


def inside(ranges: dict[str, tuple[float, float]]) -> Column:
    """True when every column lies in its range; missing values don't."""
    pred = F.lit(True)
    for c, (lo, hi) in ranges.items():
        pred = pred & F.col(c).between(F.lit(lo), F.lit(hi))
    return F.coalesce(pred, F.lit(False))


def likely_ranges(df: DataFrame, columns: list[str], k: float = 3.0, until_stable: bool = False) -> dict[str, tuple[float, float]]:
    """Ranges somewhat narrower than those that the outlier filter will find, judged by about ``SAMPLED_ROWS`` rows.

    How many rare, far outliers get into a sample is chance, so its outermost values are drawn in first.
    """
    sample = df.select(*columns).sample(min(1.0, SAMPLED_ROWS / max(df.count(), 1)), seed=42).toPandas().astype("float64")
    ranges = {c: (-math.inf, math.inf) for c in columns}
    before = None
    while before is None or (until_stable and len(sample) < before):
        before = len(sample)
        for c in columns:
            drawn_in = sample[c].clip(*sample[c].quantile([0.005, 0.995]))
            mean, reach = drawn_in.mean(), k * drawn_in.std()
            if reach > 0:
                ranges[c] = float(mean - 0.9 * reach), float(mean + 0.9 * reach)
                sample = sample[sample[c].between(mean - reach, mean + reach)]
    return ranges


def split_common(df: DataFrame, columns: list[str], ranges: dict[str, tuple[float, float]]) -> tuple[DataFrame, dict[str, Spread]]:
    """The rows with a value outside ``ranges`` or missing, persisted, and the spreads of all others."""
    common = inside(ranges)
    return df.where(~common).select(*columns).persist(), column_spreads(df.where(common), columns)


def sigma_filter_sequential(
    df: DataFrame, columns: list[str] | None = None, k: float = 3.0
) -> tuple[DataFrame, list[SigmaStep]]:
    """One pass of :func:`sigma_filter` per column, in order.

    Each column's bounds come from the rows the earlier columns kept, so the
    result depends on column order; computing all bounds at once is not the
    same filter. ``df`` should be materialised (a written table or a
    checkpoint), since it is read several times.

    Most rows are common ones, which no column removes. They are summed up once, and
    the steps read the other rows only. Should a range leave out a common row after all, later
    steps read all rows that are left.
    """
    columns = columns if columns is not None else MEASURES
    steps: list[SigmaStep] = []
    out = df
    rows, common = split_common(df, columns, likely_ranges(df, columns, k))
    try:
        left = rows
        for c in columns:
            spread = column_spreads(left, [c])[c]
            if common:
                spread = spread.merged(common[c])
            steps.append(SigmaStep(c, spread.mean, spread.stddev, spread.n))
            if not spread.stddev:
                continue
            lo, hi = spread.mean - k * spread.stddev, spread.mean + k * spread.stddev
            kept = (F.col(c) >= F.lit(lo)) & (F.col(c) <= F.lit(hi))
            out, left = out.filter(kept), left.filter(kept)
            if common and common[c].reaches_out_of(lo, hi):
                left, common = out.select(*columns), None
        return out, steps
    finally:
        rows.unpersist()


def sigma_filter_by_group(df: DataFrame, column: str, group: list[str], k: float = 3.0) -> DataFrame:
    """Keep rows within ``k`` sample deviations of their own group's mean.

    Group moments come from one partial/final aggregation, so a very large
    group is summed map-side; the small moments table is then joined back on
    the group key. A group whose deviation is NULL or 0 keeps all rows.
    """
    stats = df.groupBy(*group).agg(F.avg(column).alias("_m"), F.stddev_samp(column).alias("_s"))
    joined = df.join(stats, on=group, how="left")
    keep = (
        F.col("_s").isNull()
        | (F.col("_s") == 0)
        | (
            (F.col(column) >= F.col("_m") - F.lit(k) * F.col("_s"))
            & (F.col(column) <= F.col("_m") + F.lit(k) * F.col("_s"))
        )
    )
    return joined.filter(keep).select(*df.columns)


def first_per_key(df: DataFrame, key: list[str], order: list[Column]) -> DataFrame:
    """The row with the greatest ``order`` tuple for each key.

    Uses ``max_by`` over a struct, a partial aggregate, so a key with very
    many rows is reduced map-side instead of landing whole in one task.
    """
    value_cols = [c for c in df.columns if c not in key]
    picked = df.groupBy(*key).agg(
        F.max_by(F.struct(*[F.col(c) for c in value_cols]), F.struct(*order)).alias("_row")
    )
    return picked.select(*key, "_row.*").select(*df.columns)


def latest_per_meter_hour(rows: DataFrame) -> DataFrame:
    """One row per (meter_id, ts): the latest arrival, ties by greatest
    file_name, then line_no, so a re-sent correction replaces the earlier
    value and an older arrival never replaces a newer one."""
    return first_per_key(rows, ["meter_id", "ts"], [F.col("received_at"), F.col("file_name"), F.col("line_no")])
