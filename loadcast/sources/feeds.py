"""Reading the meter feeds, the building register and scoring requests.

Feeds are read with the declared reading schema, so a feed whose columns
arrive in another order still lines up by name, and no type inference scan
is needed. Tables are addressed as ``<data_dir>/<name>.parquet``; a name may
be a single file or a folder of files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadcast.schema import FEED_TABLES, READING_COLUMNS, READING_SCHEMA


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """One reading feed with the declared schema, columns in declared order."""
    return spark.read.schema(READING_SCHEMA).parquet(path).select(*READING_COLUMNS)


def measure_columns(df: DataFrame, exclude: tuple[str, ...] = ("date", "ts", "holiday")) -> list[str]:
    """Names of the double-typed measure columns of a reading table, in
    schema order, leaving out the time and the holiday flag; extra measures
    a feed carries are included."""
    return [
        f.name
        for f in df.schema.fields
        if isinstance(f.dataType, T.DoubleType) and f.name not in exclude
    ]


def read_feeds(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The hourly and the legacy feed of a data folder."""
    hourly = read_feed(spark, table_path(data_dir, FEED_TABLES["hourly"]))
    legacy = read_feed(spark, table_path(data_dir, FEED_TABLES["legacy"]))
    return hourly, legacy


def union_feeds(hourly: DataFrame, legacy: DataFrame, tag: str | None = "source") -> DataFrame:
    """Stack both feeds by column name, optionally tagging each row's feed.

    This is a UNION ALL: copies are kept, and no shuffle is needed.
    """
    if tag:
        hourly = hourly.withColumn(tag, F.lit("hourly"))
        legacy = legacy.withColumn(tag, F.lit("legacy"))
    return hourly.unionByName(legacy)


def raw_readings(spark: SparkSession, data_dir: str, tag: str | None = None) -> DataFrame:
    hourly, legacy = read_feeds(spark, data_dir)
    return union_feeds(hourly, legacy, tag)


def is_hourly_file(file_name: str | Column = "file_name") -> Column:
    col = F.col(file_name) if isinstance(file_name, str) else file_name
    return col.startswith("feeds/hourly/")


def read_buildings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "buildings")


def read_scoring_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "scoring_requests")


def declared_type_names() -> dict[str, str]:
    return {f.name: f.dataType.simpleString() for f in READING_SCHEMA.fields}


def feed_column_profile(feeds: dict[str, DataFrame]) -> DataFrame:
    """Per feed and declared column: type as read, whether it matches, NULL and NaN counts.

    ``feeds`` maps a feed name to the feed as read, without a declared
    schema. Each feed costs one aggregation pass; the per-column rows are
    produced by exploding that single result row inside Spark.
    """
    declared = declared_type_names()
    profiles = []
    for feed, df in feeds.items():
        actual = {f.name: f.dataType for f in df.schema.fields}
        aggs = [F.count(F.lit(1)).alias("n_rows")]
        entries = []
        for i, (name, dtype_name) in enumerate(declared.items()):
            if name in actual:
                dtype = actual[name]
                aggs.append(F.count_if(F.col(name).isNull()).alias(f"null_{i}"))
                if isinstance(dtype, (T.DoubleType, T.FloatType)):
                    aggs.append(F.count_if(F.isnan(name)).alias(f"nan_{i}"))
                    nan = F.col(f"nan_{i}")
                else:
                    nan = F.lit(0).cast("bigint")
                found = dtype.simpleString()
                entries.append(
                    F.struct(
                        F.lit(name).alias("column_name"),
                        F.lit(found).alias("data_type"),
                        F.lit(found == dtype_name).alias("matches"),
                        F.col("n_rows").alias("n_rows"),
                        F.col(f"null_{i}").alias("n_null"),
                        nan.alias("n_nan"),
                    )
                )
            else:
                entries.append(
                    F.struct(
                        F.lit(name).alias("column_name"),
                        F.lit(None).cast("string").alias("data_type"),
                        F.lit(False).alias("matches"),
                        F.lit(None).cast("bigint").alias("n_rows"),
                        F.lit(None).cast("bigint").alias("n_null"),
                        F.lit(None).cast("bigint").alias("n_nan"),
                    )
                )
        row = df.agg(*aggs)
        profiles.append(
            row.select(F.lit(feed).alias("feed"), F.explode(F.array(*entries)).alias("c")).select(
                "feed", "c.*"
            )
        )
    out = profiles[0]
    for p in profiles[1:]:
        out = out.unionByName(p)
    return out


def check_feed_schema(df: DataFrame, feed: str) -> None:
    """Raise if a declared column is missing from a feed or has another type."""
    actual = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    problems = []
    for name, expected in declared_type_names().items():
        if name not in actual:
            problems.append(f"{name} missing")
        elif actual[name] != expected:
            problems.append(f"{name} is {actual[name]}, expected {expected}")
    if problems:
        raise ValueError(f"feed {feed!r} does not match the reading schema: " + "; ".join(problems))
