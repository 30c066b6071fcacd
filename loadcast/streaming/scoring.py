"""Scoring requests as they arrive, with the saved models.

Models are loaded once when the stream starts. Each micro-batch is validated
and scored exactly as in batch scoring, and written to the predictions table
under its batch id, replacing that batch's earlier output if the batch is
replayed after a failure, so no request is ever scored twice in the table.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from loadcast.plans.scoring import score_requests
from loadcast.streaming.merge import ensure_table, read_table
from loadcast.streaming.sources import file_stream

PREDICTION_COLUMNS = ["request_id", "model_version", "status", "prediction"]

PREDICTIONS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("model_version", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("prediction", T.DoubleType()),
        T.StructField("batch", T.LongType()),
    ]
)


def start_request_scoring(
    spark: SparkSession,
    folder: str,
    pattern: str | None,
    schema,
    base_model_path: str,
    seasonal_model_path: str,
    predictions_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    base = PipelineModel.load(base_model_path)
    seasonal = PipelineModel.load(seasonal_model_path)
    source = file_stream(spark, folder, schema, pattern, max_files_per_trigger)
    ensure_table(spark, predictions_path, PREDICTIONS_SCHEMA, "batch")

    def apply(batch: DataFrame, batch_id: int) -> None:
        scored = score_requests(batch, base, seasonal).withColumn("batch", F.lit(batch_id).cast("bigint"))
        (
            scored.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch")
            .parquet(predictions_path)
        )

    writer = source.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_predictions(spark: SparkSession, predictions_path: str) -> DataFrame:
    return read_table(spark, predictions_path, PREDICTIONS_SCHEMA).select(*PREDICTION_COLUMNS)
