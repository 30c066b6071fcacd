"""Readings that arrive far behind the newest reading time already received.

For an accepted reading r, ``high(r)`` is the greatest reading time among
accepted readings that arrived strictly before r. r is late when
``ts < high(r) - 48 hours``. The result depends only on arrival times, not on
how arrivals are batched or in which order batches come.

The running maximum over arrival times is computed without a
single-task window: arrivals are bucketed by hour, each bucket's maximum is
carried forward across buckets (one row per hour), and the running maximum
inside a bucket is a window over that bucket only.

Each batch stores its rows and the greatest reading time of each of its arrival times. Rows of
earlier batches that arrived after the batch's first row are looked at again, as their ``high`` may
have grown; where batches come in order of arrival there are hardly any. A row that is late stays late and can only fall
further behind, so the table of late rows is only added to, and its readers take each row's greatest
``behind_hours``. A replayed batch replaces what it wrote before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.window import Window

from loadcast.functions.timeparse import hours_between
from loadcast.streaming.clean_stream import CLEAN_STREAM_SCHEMA
from loadcast.streaming.merge import ensure_table, read_table
from loadcast.streaming.sources import file_stream

LATE_COLUMNS = ["file_name", "line_no", "meter_id", "ts", "received_at", "behind_hours"]

LATE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("meter_id", T.LongType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("behind_hours", T.DoubleType()),
        T.StructField("batch", T.LongType()),
    ]
)

SEEN_SCHEMA = T.StructType([*LATE_SCHEMA.fields[:5], LATE_SCHEMA["batch"]])

ARRIVAL_SCHEMA = T.StructType(
    [T.StructField("received_at", T.TimestampNTZType()), T.StructField("ts", T.TimestampNTZType()), T.StructField("batch", T.LongType())]
)


def _prefix_max_by_arrival(rows: DataFrame) -> DataFrame:
    """Per distinct arrival time: ``high`` = max reading time of strictly
    earlier arrivals in ``rows`` (NULL when there are none)."""
    arrivals = rows.groupBy("received_at").agg(F.max("ts").alias("_m"))
    arrivals = arrivals.withColumn("_bucket", F.date_trunc("hour", "received_at"))
    buckets = arrivals.groupBy("_bucket").agg(F.max("_m").alias("_bm"))
    carried = buckets.withColumn(
        "_before_bucket", F.max("_bm").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1))
    ).select("_bucket", "_before_bucket")
    within = Window.partitionBy("_bucket").orderBy("received_at").rowsBetween(Window.unboundedPreceding, -1)
    return (
        arrivals.withColumn("_within", F.max("_m").over(within))
        .join(carried, on="_bucket")
        .select("received_at", F.greatest("_before_bucket", "_within").alias("high"), "_m")
    )


def late_rows(rows: DataFrame, arrivals: DataFrame | None = None, behind_hours: float = 48.0) -> DataFrame:
    """Late rows of ``rows``, given the ``received_at`` and ``ts`` of all ``arrivals`` (default: ``rows`` alone)."""
    highs = _prefix_max_by_arrival(rows if arrivals is None else arrivals)
    joined = rows.join(highs.select("received_at", "high"), on="received_at")
    late = joined.filter(
        F.col("high").isNotNull() & (F.col("ts") < F.col("high") - F.expr(f"INTERVAL {int(behind_hours * 60)} MINUTES"))
    )
    return late.select(*LATE_COLUMNS[:-1], hours_between("ts", "high").alias("behind_hours"))


def _write_batch(rows: DataFrame, path: str, batch_id: int) -> None:
    marked = rows.withColumn("batch", F.lit(batch_id).cast("bigint"))
    marked.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(path)


def start_late_rows(
    spark: SparkSession,
    accepted_folder: str,
    late_path: str,
    checkpoint: str,
    behind_hours: float = 48.0,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    source = file_stream(spark, accepted_folder, CLEAN_STREAM_SCHEMA, max_files_per_trigger=max_files_per_trigger)
    seen_path, arrivals_path = (f"{checkpoint.rstrip('/')}/{name}" for name in ("seen_rows", "arrivals"))
    ensure_table(spark, seen_path, SEEN_SCHEMA, "batch")
    ensure_table(spark, arrivals_path, ARRIVAL_SCHEMA, "batch")
    ensure_table(spark, late_path, LATE_SCHEMA, "batch")

    def apply(batch: DataFrame, batch_id: int) -> None:
        slim = batch.select(*SEEN_SCHEMA.fieldNames()[:-1])
        _write_batch(slim.sortWithinPartitions("received_at"), seen_path, batch_id)
        seen = read_table(spark, seen_path, SEEN_SCHEMA)
        rows = seen.where(F.col("batch") == batch_id)
        _write_batch(rows.groupBy("received_at").agg(F.max("ts").alias("ts")), arrivals_path, batch_id)
        first = rows.agg(F.min("received_at").cast("string")).first()[0]
        if first is None:
            return
        again = (F.col("batch") < batch_id) & (F.col("received_at") > F.lit(first).cast("timestamp_ntz"))
        arrivals = read_table(spark, arrivals_path, ARRIVAL_SCHEMA).where(F.col("batch") <= batch_id)
        found = late_rows(seen.where((F.col("batch") == batch_id) | again), arrivals, behind_hours)
        _write_batch(found, late_path, batch_id)

    writer = source.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_late_rows(spark: SparkSession, late_path: str) -> DataFrame:
    """One row per late reading."""
    rows = read_table(spark, late_path, LATE_SCHEMA)
    return rows.groupBy(*LATE_COLUMNS[:-1]).agg(F.max("behind_hours").alias("behind_hours"))
