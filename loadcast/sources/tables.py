"""Writing stage tables and fitted models."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame


def write_table(
    df: DataFrame,
    path: str,
    mode: str = "overwrite",
    partition_by: list[str] | None = None,
) -> None:
    """Write a stage table as Parquet; by default it replaces an earlier one."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_and_reload(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write a table and return a DataFrame that reads it back.

    This cuts the lineage: later jobs start from the written files instead of
    recomputing the plan, and a lost executor only loses cached blocks.
    """
    write_table(df, path, partition_by=partition_by)
    return df.sparkSession.read.parquet(path)


def save_model(model: PipelineModel, path: str, overwrite: bool = True) -> None:
    """Store a fitted pipeline; with ``overwrite`` it replaces an earlier one."""
    writer = model.write()
    if overwrite:
        writer = writer.overwrite()
    writer.save(path)
