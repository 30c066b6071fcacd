"""Continuous cleaning: parse, check, quarantine and de-duplicate arriving lines.

Two streaming queries read the same feed folders:

* the *clean* query keeps lines with a parsed time and every required value,
  drops a line already accepted earlier, and appends to the clean table with
  its reading date. By default every accepted line's key is remembered, so a
  feed delivered late or out of order is accepted whole;
* the *quarantine* query keeps the failing lines with their reason.

Both use Spark's file sink, so each batch is committed exactly once and a
restart resumes from the checkpoint. The pooled outlier filter needs the
whole table and is not applied here.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from loadcast.functions.timeparse import parse_reading_time
from loadcast.operators.cleaning import quarantine_reason
from loadcast.schema import CLEAN_COLUMNS, LINE_KEY, READING_SCHEMA, REQUIRED_VALUES
from loadcast.streaming.sources import arrival_time, feed_stream


# Rows of the stream's clean table: clean-reading columns plus the reading
# date it is partitioned by.
CLEAN_STREAM_SCHEMA = T.StructType(
    [
        *[
            T.StructField("ts", T.TimestampNTZType()) if f.name == "date" else f
            for f in READING_SCHEMA.fields
        ],
        T.StructField("reading_date", T.DateType()),
    ]
)


@dataclass
class FeedSource:
    folder: str
    pattern: str | None = None


def checked_lines(feeds: list[DataFrame]) -> DataFrame:
    """Union of the feed streams with ``ts`` parsed and a ``reason`` for bad lines."""
    stream = feeds[0]
    for other in feeds[1:]:
        stream = stream.unionByName(other)
    parsed = stream.withColumn("ts", parse_reading_time("date"))
    return parsed.withColumn("reason", quarantine_reason(parsed, "ts", REQUIRED_VALUES))


def _first_arrival(df: DataFrame, horizon: str | None) -> DataFrame:
    arrived = df.withColumn("_arrival", arrival_time())
    if horizon:
        arrived = arrived.withWatermark("_arrival", horizon)
    return arrived.dropDuplicates([*LINE_KEY, "_arrival"]).drop("_arrival")


def start_clean_streams(
    spark: SparkSession,
    sources: list[FeedSource],
    clean_path: str,
    quarantine_path: str,
    checkpoint_dir: str,
    horizon: str | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Start the clean and the quarantine query; returns both handles.

    ``horizon`` may bound the remembered lines where the feeds promise that
    nothing arrives further behind the newest line; such lines would be lost.
    """

    def lines() -> DataFrame:
        feeds = [feed_stream(spark, s.folder, s.pattern, max_files_per_trigger) for s in sources]
        return checked_lines(feeds)

    good = _first_arrival(lines().filter(F.col("reason").isNull()), horizon)
    clean = good.select(*CLEAN_COLUMNS, F.to_date("ts").alias("reading_date"))
    bad = _first_arrival(lines().filter(F.col("reason").isNotNull()), horizon)
    quarantined = bad.select(*LINE_KEY, "meter_id", "date", "reason")

    def start(df: DataFrame, path: str, name: str, partition: list[str] | None) -> StreamingQuery:
        writer = (
            df.writeStream.format("parquet")
            .option("path", path)
            .option("checkpointLocation", f"{checkpoint_dir.rstrip('/')}/{name}")
            .outputMode("append")
        )
        if partition:
            writer = writer.partitionBy(*partition)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        return writer.start()

    return (
        start(clean, clean_path, "clean", None),
        start(quarantined, quarantine_path, "quarantine", None),
    )


def read_clean_stream_table(spark: SparkSession, clean_path: str) -> DataFrame:
    """The clean table the stream wrote, in clean-reading columns."""
    return spark.read.parquet(clean_path).select(*CLEAN_COLUMNS)
