"""Stream sources: feed files landing in a folder, and stage tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadcast.schema import READING_COLUMNS, READING_SCHEMA


def file_stream(
    spark: SparkSession,
    folder: str,
    schema: T.StructType,
    pattern: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A Parquet file stream over ``folder``, optionally only files whose
    name matches ``pattern``; files are picked up in arrival order."""
    reader = spark.readStream.schema(schema)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def feed_stream(
    spark: SparkSession, folder: str, pattern: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Reading-feed files with the declared schema, columns in declared order."""
    return file_stream(spark, folder, READING_SCHEMA, pattern, max_files_per_trigger).select(*READING_COLUMNS)


def arrival_time(col: str = "received_at"):
    """Event-time column for watermarks (Spark's watermark needs a zoned
    timestamp; the feeds carry zone-free arrival times)."""
    return F.col(col).cast("timestamp")
