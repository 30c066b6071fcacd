"""Row-based window features over ordered series, without one task per series.

A plain ``Window.partitionBy(series).orderBy(time)`` sends a whole series
to one task, and a window without a partition sends the whole table to one
task. Both break when one series (or the whole table) is very large.

:func:`bucketed_window` instead windows within (series, time bucket), so a
long series is spread over many tasks. Only the first ``lookback`` rows of
each bucket can see rows of an earlier bucket; they are recomputed in a
second window over the *edge rows* alone: the first and last ``lookback``
rows of every bucket. Every earlier row within ``lookback`` of such a row is
itself an edge row, so the second pass sees exactly the neighbours it needs,
and it holds at most ``2 * lookback`` rows per bucket.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from loadcast.functions.timeparse import hours_between
from loadcast.schema import SERIES_ORDER
from loadcast.workspace import checkpoint_root

FeatureFn = Callable[[WindowSpec], dict[str, Column]]

_B, _RN, _N = "_bucket", "_bucket_rn", "_bucket_n"


def bucketed_window(
    df: DataFrame,
    features: FeatureFn,
    partition_by: list[str],
    order_by: list[str],
    bucket: Column,
    lookback: int,
) -> DataFrame:
    """Add window features computed over ``partition_by`` ordered by ``order_by``.

    ``features(w)`` returns the new columns for a window spec ``w``; their
    frames may reach back at most ``lookback`` rows and never forward.
    ``bucket`` must be non-decreasing along ``order_by`` within a series
    (for example the reading time truncated to a month); ``order_by`` must
    order rows totally.
    """
    keys = [*partition_by, _B]
    w = Window.partitionBy(*keys).orderBy(*order_by)
    full = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    staged = df.withColumn(_B, bucket).withColumns(
        {_RN: F.row_number().over(w), _N: F.count(F.lit(1)).over(full), **features(w)}
    )
    new_cols = [c for c in staged.columns if c not in df.columns and c not in (_B, _RN, _N)]

    inner = staged.filter(F.col(_RN) > lookback)
    edges = staged.filter((F.col(_RN) <= lookback) | (F.col(_RN) > F.col(_N) - lookback)).drop(
        *new_cols
    )
    edge_w = Window.partitionBy(*partition_by).orderBy(*order_by) if partition_by else Window.orderBy(*order_by)
    fixed = edges.withColumns(features(edge_w)).filter(F.col(_RN) <= lookback)
    out_cols = [*df.columns, *new_cols]
    return inner.select(*out_cols).unionByName(fixed.select(*out_cols))


_RANGE = "_range_bucket"


def with_range_buckets(df: DataFrame, order_by: list[str | Column], buckets: int | None = None) -> tuple[DataFrame, Column]:
    """Number contiguous ranges of ``order_by`` holding about equal row counts.

    ``repartitionByRange`` samples the order key and cuts it into ranges, so
    a hot time (many rows at one hour) is split by the later order columns
    too. The bucket numbers are frozen with a checkpoint (under the
    session's checkpoint folder) so every later pass sees the same ranges.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = buckets or max(
        spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    ranged = df.repartitionByRange(n, *order_by).withColumn(_RANGE, F.spark_partition_id())
    return ranged.checkpoint(eager=True), F.col(_RANGE)


def numbered(df: DataFrame, order_by: list[str | Column], name: str = "number") -> DataFrame:
    """Add consecutive numbers from 0 along ``order_by``, without one task for all rows.

    Rows are numbered within balanced ranges; each range starts where those
    before it end. Only the ranges' sizes are added up in one place.
    """
    ranged, bucket = with_range_buckets(df, order_by)
    sizes = ranged.groupBy(bucket.alias(_B)).agg(F.count(F.lit(1)).alias(_N)).collect()
    starts, at = {}, 0
    for range_, size in sorted(sizes):
        starts[range_], at = at, at + size
    start = F.create_map(*[F.lit(x) for pair in starts.items() for x in pair])[bucket] if starts else F.lit(0)
    place = F.row_number().over(Window.partitionBy(_RANGE).orderBy(*order_by)) - 1
    return ranged.withColumn(name, (start + place).cast("bigint")).drop(_RANGE)


def lag_rolling_features(
    value: str = "energy",
    lags: tuple[int, ...] = (1, 2),
    width: int = 3,
    include_current: bool = True,
    prefix: str = "energy",
) -> FeatureFn:
    """Lags and a rolling mean and sample deviation of ``value``.

    With ``include_current`` the rolling frame is the current row and the
    ``width - 1`` rows before it; otherwise the ``width`` rows before it, so
    a row's own value never enters its features.
    """

    def build(w: WindowSpec) -> dict[str, Column]:
        cols = {f"{prefix}_lag{k}": F.lag(value, k).over(w) for k in lags}
        frame = w.rowsBetween(-(width - 1), 0) if include_current else w.rowsBetween(-width, -1)
        cols[f"{prefix}_ma_{width}"] = F.avg(value).over(frame)
        cols[f"{prefix}_std_{width}"] = F.stddev_samp(value).over(frame)
        return cols

    return build


def series_window_features(
    df: DataFrame,
    series: list[str] | None = None,
    order_by: list[str] | None = None,
    include_current: bool = True,
    bucket_unit: str | None = None,
) -> DataFrame:
    """``energy_lag1``, ``energy_lag2``, ``energy_ma_3``, ``energy_std_3`` per series.

    ``series=["meter_id"]`` (the default) gives one sequence per meter,
    bucketed by month of ``ts`` (a meter-month holds at most one month of
    readings, whatever the meter's history); ``series=[]`` treats the whole
    table as one sequence, as a single-sequence job would compute it, cut
    into balanced contiguous ranges (``bucket_unit="range"``) so no time of
    day or hot hour lands whole in one task. Range buckets also work per
    meter, for inputs where even one meter-month could be very large; they
    cost a sampling pass and one more shuffle.
    """
    series = ["meter_id"] if series is None else series
    order_by = order_by or SERIES_ORDER
    unit = bucket_unit or ("month" if series else "range")
    width = 3
    lookback = width - 1 if include_current else width
    if unit == "range":
        df, bucket = with_range_buckets(df, [*series, *order_by])
    else:
        bucket = F.date_trunc(unit, F.col("ts"))
    out = bucketed_window(
        df,
        lag_rolling_features(include_current=include_current, width=width),
        partition_by=series,
        order_by=order_by,
        bucket=bucket,
        lookback=max(2, lookback),
    )
    return out.drop(_RANGE) if unit == "range" else out


def trailing_zscore(
    df: DataFrame,
    value: str = "energy",
    window: int = 24,
    series: list[str] | None = None,
    order_by: list[str] | None = None,
    bucket_unit: str = "month",
) -> DataFrame:
    """Mean, sample deviation and z-score of ``value`` against the previous
    ``window`` rows of its series; NULL until a row has ``window`` earlier rows
    and when the deviation is 0."""
    series = ["meter_id"] if series is None else series

    def build(w: WindowSpec) -> dict[str, Column]:
        frame = w.rowsBetween(-window, -1)
        return {
            "_prev_n": F.count(F.col(value)).over(frame),
            "_prev_mean": F.avg(value).over(frame),
            "_prev_std": F.stddev_samp(value).over(frame),
        }

    out = bucketed_window(
        df,
        build,
        partition_by=series,
        order_by=order_by or SERIES_ORDER,
        bucket=F.date_trunc(bucket_unit, F.col("ts")),
        lookback=window,
    )
    full = F.col("_prev_n") == window
    return (
        out.withColumn("trailing_mean", F.when(full, F.col("_prev_mean")))
        .withColumn("trailing_std", F.when(full, F.col("_prev_std")))
        .withColumn(
            "z",
            F.when(
                full & (F.col("_prev_std") != 0),
                (F.col(value) - F.col("_prev_mean")) / F.col("_prev_std"),
            ),
        )
        .drop("_prev_n", "_prev_mean", "_prev_std")
    )


def time_lags(
    df: DataFrame,
    offsets_hours: dict[str, int],
    value: str = "energy",
    series: str = "meter_id",
    ts: str = "ts",
    latest_by: list[str] | None = None,
) -> DataFrame:
    """Value of the same series exactly ``h`` hours earlier, by time, not by row.

    When several rows share a series and time (re-sent readings), the one
    with the greatest ``latest_by`` tuple wins. The lookup table is reduced
    to one row per (series, time) with a partial ``max_by``, shifted forward
    by every offset at once, pivoted into one row per (series, time) and
    joined back once: one shuffle of the rows instead of one per offset.
    """
    latest_by = latest_by or ["received_at", "file_name", "line_no"]
    lookup = df.groupBy(series, ts).agg(
        F.max_by(F.col(value), F.struct(*[F.col(c) for c in latest_by])).alias("_v")
    )
    shifted = lookup.select(
        F.col(series),
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(name).alias("_lag"),
                        (F.col(ts) + F.make_interval(hours=F.lit(h))).alias("_at"),
                    )
                    for name, h in offsets_hours.items()
                ]
            )
        ).alias("_s"),
        F.col("_v"),
    ).select(series, F.col("_s._lag").alias("_lag"), F.col("_s._at").alias(ts), "_v")
    wide = shifted.groupBy(series, ts).agg(
        *[F.max(F.when(F.col("_lag") == name, F.col("_v"))).alias(name) for name in offsets_hours]
    )
    return df.join(wide, on=[series, ts], how="left")


def complete_hours(readings: DataFrame, series: str = "meter_id", hour: str = "hour_start", value: str = "energy") -> DataFrame:
    """Fill the missing hours of each series, from one row per series and hour.

    Every row looks back to the row before it and brings along the hours missing in
    between, with values on the straight line between both. ``is_filled`` marks them, and
    ``gap_hours`` is the length of their run (0 for readings).
    """

    def before(w: WindowSpec) -> dict[str, Column]:
        return {"_hour": F.lag(hour, 1).over(w), "_value": F.lag(value, 1).over(w)}

    rows = bucketed_window(readings, before, [series], [hour], F.date_trunc("month", hour), lookback=1)
    missing = F.coalesce(hours_between("_hour", hour).cast("int") - 1, F.lit(0))
    rows = rows.withColumn("_missing", missing).withColumn("_back", F.explode(F.sequence(F.lit(0), F.col("_missing"))))
    filled, back = F.col("_back") > 0, F.col("_back")
    line = F.col(value) - (F.col(value) - F.col("_value")) * back / (F.col("_missing") + 1)
    return rows.select(
        series,
        (F.col(hour) - F.make_dt_interval(hours=back)).alias(hour),
        F.when(filled, line).otherwise(F.col(value)).alias(value),
        filled.alias("is_filled"),
        F.when(filled, F.col("_missing")).otherwise(0).cast("bigint").alias("gap_hours"),
    )
