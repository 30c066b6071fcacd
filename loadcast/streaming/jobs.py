"""Named streaming jobs over a data folder.

Each job streams the folder's feed (or request) files to the end with an
``availableNow`` trigger, writes its outputs into fresh folders of the
session's workspace, and returns the resulting table. Later jobs consume the
clean stream's output folder as their own stream source, as they would in
a running deployment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadcast.plans.stages import training_result
from loadcast.sources.feeds import read_scoring_requests, table_path
from loadcast.streaming import late_rows as late
from loadcast.streaming import scoring as stream_scoring
from loadcast.streaming import totals, upsert
from loadcast.streaming.clean_stream import FeedSource, read_clean_stream_table, start_clean_streams
from loadcast.workspace import workspace_for


def landing_folder(spark: SparkSession, data_dir: str, name: str) -> FeedSource:
    """Where the files of a table lie: its own folder, or the data folder if it is one file there."""
    path = table_path(data_dir, name)
    files = spark.read.parquet(path).inputFiles()
    one_file = len(files) == 1 and files[0].rsplit("/", 1)[-1] == f"{name}.parquet"
    return FeedSource(data_dir, f"{name}.parquet") if one_file else FeedSource(path)


def _clean_stream_paths(spark: SparkSession, data_dir: str) -> dict[str, str]:
    """Run the clean and quarantine streams once per application."""
    ws = workspace_for(spark, data_dir)
    with ws.lock:
        return _run_clean_streams(spark, data_dir, ws)


def _run_clean_streams(spark: SparkSession, data_dir: str, ws) -> dict[str, str]:
    if "clean_stream" not in ws.stages:
        paths = {
            "clean": ws.table("stream_clean"),
            "quarantine": ws.table("stream_quarantine"),
            "checkpoint": ws.checkpoint("clean"),
        }
        sources = [
            landing_folder(spark, data_dir, "meter_readings"),
            landing_folder(spark, data_dir, "legacy_readings"),
        ]
        for q in start_clean_streams(spark, sources, paths["clean"], paths["quarantine"], paths["checkpoint"]):
            q.awaitTermination()
        ws.stages["clean_stream"] = paths
    return ws.stages["clean_stream"]


def stream_clean_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted lines of both feeds, cleaned as they arrive (no outlier pass)."""
    return read_clean_stream_table(spark, _clean_stream_paths(spark, data_dir)["clean"])


def stream_building_hourly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = _clean_stream_paths(spark, data_dir)["clean"]
    ws = workspace_for(spark, data_dir)
    out = ws.fresh("stream_hourly_totals")
    totals.start_hourly_totals(spark, clean, out, ws.fresh("checkpoint_totals")).awaitTermination()
    return totals.read_totals(spark, out)


def stream_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = _clean_stream_paths(spark, data_dir)["clean"]
    ws = workspace_for(spark, data_dir)
    out = ws.fresh("stream_late_rows")
    late.start_late_rows(spark, clean, out, ws.fresh("checkpoint_late")).awaitTermination()
    return late.read_late_rows(spark, out)


def upsert_corrected_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = _clean_stream_paths(spark, data_dir)["clean"]
    ws = workspace_for(spark, data_dir)
    out = ws.fresh("current_readings")
    upsert.start_upsert(spark, clean, out, ws.fresh("checkpoint_upsert")).awaitTermination()
    return upsert.read_current(spark, out)


def stream_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = workspace_for(spark, data_dir)
    out = ws.fresh("stream_predictions")
    schema = read_scoring_requests(spark, data_dir).schema
    source = landing_folder(spark, data_dir, "scoring_requests")
    models = training_result(spark, data_dir).model_paths
    stream_scoring.start_request_scoring(
        spark,
        source.folder,
        source.pattern,
        schema,
        models["v1"],
        models["v2"],
        out,
        ws.fresh("checkpoint_scoring"),
    ).awaitTermination()
    return stream_scoring.read_predictions(spark, out)
