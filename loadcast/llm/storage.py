"""Intermediate tables that cut lineage and survive lost executors."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from loadcast.workspace import checkpoint_root

BATCH_BYTES = 4 << 20


def new_folder(spark: SparkSession, name: str) -> str:
    """A path under the shared checkpoint folder that nothing has written to yet."""
    return f"{checkpoint_root(spark)}/llm/{name}-{uuid.uuid4().hex}"


def send_small_batches(spark: SparkSession) -> None:
    """Let Python workers get 4 MB of a table at once, so that many long texts don't fill their memory.

    Spark reads this setting when a DataFrame runs, so it stays in place for
    the session: operations that return an unevaluated DataFrame need it later.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def stored(df: DataFrame, name: str, **options: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared folder and read it back.

    Later jobs read the files instead of computing ``df`` again, whatever
    happens to the executors that wrote them.
    """
    spark = df.sparkSession
    path = new_folder(spark, name)
    send_small_batches(spark)
    df.write.options(**options).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it in any letter case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
