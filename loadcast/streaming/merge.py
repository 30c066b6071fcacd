"""Date-partitioned Parquet tables that micro-batches update and can be replayed into.

A batch first writes its own contribution to one folder, in order of days, so that
a later read skips the parts of other days. The days it touches are then rebuilt
from the contributions of all batches and replace those days of the published table. Nothing is read from the
table being replaced, so a replay after a failure at any point, even between
the removal of a day and its replacement, gives the same result. A batch costs
the size of the days it touches, not of the table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_BATCH = "_batch_id"
LARGE_DAY = 5_000_000
#: Writers that share a large day.
_WRITERS = 32
_DAYS_A_TASK = 4


def ensure_table(spark: SparkSession, path: str, schema: T.StructType, partition: str | None = None) -> None:
    """Make sure a table folder exists; appending no rows never changes data."""
    writer = spark.createDataFrame([], schema).write.mode("append")
    if partition:
        writer = writer.partitionBy(partition)
    writer.parquet(path)


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def _replace_partitions(df: DataFrame, path: str, *partitions: str) -> None:
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*partitions).parquet(path)


def merge_into_partitions(
    contribution: DataFrame,
    batch_id: int,
    contributions_path: str,
    path: str,
    partition: str,
    combine: Callable[[DataFrame], DataFrame],
) -> None:
    """Store a batch's ``contribution`` and rebuild the days of ``path`` that it touches.

    ``combine`` turns the contributions of all batches to some days into the
    published rows of those days; both have the column ``partition``. Each day
    has one writer, but for days of more than ``LARGE_DAY`` rows, which several share.
    """
    spark = contribution.sparkSession
    schema = T.StructType([*contribution.schema.fields, T.StructField(_BATCH, T.LongType())])
    marked = contribution.withColumn(_BATCH, F.lit(batch_id).cast("long"))
    _replace_partitions(marked.sortWithinPartitions(partition), contributions_path, _BATCH)
    stored = read_table(spark, contributions_path, schema)
    # One value per day of the batch.
    days = [r[0] for r in stored.where(F.col(_BATCH) == batch_id).select(partition).distinct().collect()]
    if days:
        touched = stored.where(F.col(partition).isin(days))
        large = [r[0] for r in touched.groupBy(partition).count().where(F.col("count") > LARGE_DAY).collect()]
        rebuilt = combine(touched.drop(_BATCH))
        writer = F.when(F.col(partition).isin(large), F.pmod(F.xxhash64(*rebuilt.columns), F.lit(_WRITERS))) if large else F.lit(0)
        # A set number of tasks, as writing many small days takes long however few rows they have.
        tasks = max(spark.sparkContext.defaultParallelism, len(days) // _DAYS_A_TASK) + _WRITERS * len(large)
        _replace_partitions(rebuilt.repartition(tasks, partition, writer), path, partition)
