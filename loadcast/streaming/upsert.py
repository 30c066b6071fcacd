"""One current reading per meter and hour, re-sent corrections replacing
earlier values.

Each micro-batch of accepted readings is reduced to the row with the greatest
(received_at, file_name, line_no) per (meter_id, ts). The days it touches are
rebuilt from these rows of all batches, reduced the same way (see
:mod:`loadcast.streaming.merge`). An older arrival therefore never replaces
a newer one, and applying a batch again leaves the table unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from loadcast.operators.cleaning import latest_per_meter_hour
from loadcast.schema import CLEAN_COLUMNS
from loadcast.streaming.clean_stream import CLEAN_STREAM_SCHEMA
from loadcast.streaming.merge import ensure_table, merge_into_partitions, read_table
from loadcast.streaming.sources import file_stream


def latest_per_hour(rows: DataFrame) -> DataFrame:
    """The current row per (meter_id, ts): greatest arrival, then file, then line."""
    return latest_per_meter_hour(rows)


def start_upsert(
    spark: SparkSession, accepted_folder: str, target_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    source = file_stream(spark, accepted_folder, CLEAN_STREAM_SCHEMA)
    ensure_table(spark, target_path, CLEAN_STREAM_SCHEMA, "reading_date")
    parts = f"{checkpoint.rstrip('/')}/latest_rows"

    def apply(batch: DataFrame, batch_id: int) -> None:
        merge_into_partitions(latest_per_hour(batch), batch_id, parts, target_path, "reading_date", latest_per_hour)

    writer = source.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_current(spark: SparkSession, target_path: str) -> DataFrame:
    return read_table(spark, target_path, CLEAN_STREAM_SCHEMA).select(*CLEAN_COLUMNS)
