"""Reading feeds from CSV exports whose files order their columns differently.

Columns are matched by each file's header, never by position. One pass over the raw lines finds the headers;
files that share one are then read together. Text comes through as it was
written: quoted text may hold quotes (doubled), commas and line breaks, outer white space stays, and a quoted empty
text is not NULL, while nothing between two commas is.

A file is read by one task, since a line break may stand inside quotes; exports should come as
many files of moderate size.
"""

from __future__ import annotations

import csv
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadcast.schema import READING_SCHEMA

#: How exports quote text; for writing as well as for reading.
CSV_FORMAT = {"header": True, "quote": '"', "escape": '"', "lineSep": "\n", "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
#: A sign for private use stands for quoted empty text while files are read.
_EMPTY = "\ue000"


def files_by_header(spark: SparkSession, path: str) -> dict[tuple[str, ...], list[str]]:
    """The files under ``path``, grouped by the columns that their first lines name."""
    lines = spark.read.option("lineSep", "\n").option("recursiveFileLookup", True).text(path)
    place = F.struct(F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("line"))
    lines = lines.select("value", F.col("_metadata.file_path").alias("file"), place.alias("place"))
    found: dict[tuple[str, ...], list[str]] = {}
    for file, header in sorted(lines.groupBy("file").agg(F.min_by("value", "place")).collect()):
        names = next(csv.reader([header.removeprefix("\ufeff").removesuffix("\r")]), [])
        found.setdefault(tuple(names), []).append(unquote(file))
    return found


def _typed(name: str, kind: T.DataType) -> Column:
    text = F.when(F.col(f"`{name}`") == _EMPTY, F.lit("")).otherwise(F.col(f"`{name}`"))
    return text.try_cast(kind).alias(name)


def read_csv_feeds(spark: SparkSession, path: str, extra_measures: tuple[str, ...] = ()) -> DataFrame:
    """All readings of the CSV files under ``path``: the declared columns, then ``extra_measures`` as doubles.

    Text that isn't of a column's type becomes NULL. A file whose header lacks one of these columns is an error.
    """
    wanted = {f.name: f.dataType for f in READING_SCHEMA.fields} | {m: T.DoubleType() for m in extra_measures}
    tables = []
    for names, files in files_by_header(spark, path).items():
        if missing := [c for c in wanted if c not in names]:
            raise ValueError(f"CSV file {files[0]!r} lacks columns: {', '.join(missing)}")
        text = T.StructType([T.StructField(n, T.StringType()) for n in names])
        rows = spark.read.options(**CSV_FORMAT, multiLine=True, emptyValue=_EMPTY).schema(text).csv(files)
        tables.append(rows.select(*[_typed(c, kind) for c, kind in wanted.items()]))
    if not tables:
        raise ValueError(f"no CSV files under {path!r}")
    out = tables[0]
    for table in tables[1:]:
        out = out.unionByName(table)
    return out
