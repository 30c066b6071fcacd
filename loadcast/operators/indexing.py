"""Frequency codings of labels, as a fitted ``StringIndexer`` stores them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def frequency_coding(df: DataFrame, column: str, index_col: str) -> DataFrame:
    """One row per non-NULL label: label, ``n_rows``, and its index.

    Index 0.0 goes to the most frequent label; equal counts are ordered by
    label, comparing code points (capitals first). Counting is a partial
    aggregation; the ranking window sees one row per distinct label, so it
    is only suitable for low-cardinality labels such as seasons or periods.
    """
    counts = df.filter(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n_rows"))
    rank = F.row_number().over(Window.orderBy(F.desc("n_rows"), F.asc(column)))
    return counts.select(column, "n_rows", (rank - 1).cast("double").alias(index_col))
