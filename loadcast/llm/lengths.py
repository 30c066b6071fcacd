"""Token counts: an exact histogram of encoded lengths that answers for every context limit.

Each document is encoded whole and only its number of ids is kept. Documents are
counted by length, and sums over the longer lengths give, for any limit, how many
documents are cut and how many ids are left. The histogram has a row per
length that occurs, however many documents there are.

Defined results: a NULL text counts as empty, with length 0; repeated rows count
each; an empty table gives no rows, no quantile, and totals of 0.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from loadcast.llm.storage import send_small_batches
from loadcast.llm.token_files import encoder


def token_count(text: Column, tokenizer: str) -> Column:
    """The number of ids of each text for the tokenizer file at path ``tokenizer``."""

    @F.pandas_udf(LongType())
    def count(texts: pd.Series) -> pd.Series:
        use = encoder(tokenizer)
        return pd.Series([len(use.encode(t)) // use.dtype.itemsize if isinstance(t, str) else 0 for t in texts], dtype="int64")

    return count(text)


def length_histogram(docs: DataFrame, tokenizer: str, text: str = "text") -> DataFrame:
    """One row per length that occurs.

    ``documents`` and ``tokens`` are those of that length, ``documents_longer`` and ``tokens_longer``
    those of greater ones, ``share_at_most`` the share of documents up to it, and ``tokens_kept`` what
    is left of all documents if each is cut to that length.
    """
    send_small_batches(docs.sparkSession)
    counted = docs.select(token_count(F.col(f"`{text}`"), tokenizer).alias("length")).groupBy("length")
    counted = counted.agg(F.count("*").alias("documents")).withColumn("tokens", F.col("length") * F.col("documents"))
    longer = Window.orderBy(F.desc("length")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    counted = counted.withColumns(
        {
            "documents_longer": F.coalesce(F.sum("documents").over(longer), F.lit(0)),
            "tokens_longer": F.coalesce(F.sum("tokens").over(longer), F.lit(0)),
            "_documents": F.sum("documents").over(everything),
            "_tokens": F.sum("tokens").over(everything),
        }
    )
    kept = F.col("_tokens") - F.col("tokens_longer") + F.col("length") * F.col("documents_longer")
    share = 1 - F.col("documents_longer") / F.col("_documents")
    return counted.withColumns({"share_at_most": share, "tokens_kept": kept}).drop("_documents", "_tokens")


def tokens_kept(histogram: DataFrame, limit: int) -> int:
    """All ids of the corpus if each document is cut to ``limit``, whether or not a document has that length."""
    kept = F.sum(F.least(F.col("length"), F.lit(limit)) * F.col("documents"))
    return histogram.agg(F.coalesce(kept, F.lit(0)).alias("n")).first()["n"]


def length_quantile(histogram: DataFrame, share: float) -> int | None:
    """The smallest length that at least ``share`` of the documents don't exceed."""
    return histogram.where(F.col("share_at_most") >= share).agg(F.min("length").alias("n")).first()["n"]
