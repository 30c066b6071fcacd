"""Running hourly energy totals per building, late readings included.

Each micro-batch of accepted readings is reduced to one row per building,
hour and meter with its row count and energy sum. The totals of the days it
touches are rebuilt from these rows of all batches (see
:mod:`loadcast.streaming.merge`), so a replayed batch does not count twice and
a late reading simply updates its hour when it arrives. Meters stay rows
until they are counted, however many a building has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from loadcast.streaming.clean_stream import CLEAN_STREAM_SCHEMA
from loadcast.streaming.merge import ensure_table, merge_into_partitions, read_table
from loadcast.streaming.sources import file_stream

TOTALS_SCHEMA = T.StructType(
    [
        T.StructField("building_code", T.StringType()),
        T.StructField("hour_start", T.TimestampNTZType()),
        T.StructField("n_rows", T.LongType()),
        T.StructField("n_meters", T.LongType()),
        T.StructField("total_energy", T.DoubleType()),
        T.StructField("hour_date", T.DateType()),
    ]
)


def meter_hours(rows: DataFrame) -> DataFrame:
    """Row count and energy sum per building, hour and meter."""
    hour = F.date_trunc("hour", F.col("ts"))
    sums = rows.groupBy("building_code", hour.alias("hour_start"), "meter_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum("energy").alias("energy")
    )
    return sums.withColumn("hour_date", F.to_date("hour_start"))


def totals_of(meter_hours: DataFrame) -> DataFrame:
    """Totals per building and hour from the rows of any number of batches."""
    return meter_hours.groupBy("building_code", "hour_start", "hour_date").agg(
        F.sum("n_rows").alias("n_rows"),
        F.countDistinct("meter_id").alias("n_meters"),
        F.sum("energy").alias("total_energy"),
    )


def start_hourly_totals(
    spark: SparkSession,
    accepted_folder: str,
    totals_path: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Stream accepted readings from ``accepted_folder`` into the totals table."""
    source = file_stream(spark, accepted_folder, CLEAN_STREAM_SCHEMA, max_files_per_trigger=max_files_per_trigger)
    ensure_table(spark, totals_path, TOTALS_SCHEMA, "hour_date")
    parts = f"{checkpoint.rstrip('/')}/meter_hours"

    def apply(batch: DataFrame, batch_id: int) -> None:
        merge_into_partitions(meter_hours(batch), batch_id, parts, totals_path, "hour_date", totals_of)

    writer = source.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_totals(spark: SparkSession, totals_path: str) -> DataFrame:
    return read_table(spark, totals_path, TOTALS_SCHEMA).drop("hour_date")


def hourly_totals_batch(rows: DataFrame) -> DataFrame:
    """The same totals computed in one batch pass over accepted rows."""
    hour = F.date_trunc("hour", F.col("ts"))
    return rows.groupBy("building_code", hour.alias("hour_start")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("meter_id").alias("n_meters"),
        F.sum("energy").alias("total_energy"),
    )
