"""Feed readers: declared schema, union by name, CSV round trip."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from loadcast.schema import MEASURES, READING_COLUMNS, READING_SCHEMA
from loadcast.sources.csv_exports import CSV_FORMAT, read_csv_feeds
from loadcast.sources.feeds import measure_columns, read_feed, table_path, union_feeds
from tests.conftest import _norm


def as_rows(df):
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=repr)


def test_csv_exports_match_columns_by_header(spark, sf001, tmp_path):
    feeds = [spark.read.parquet(table_path(sf001, name)) for name in ("meter_readings", "legacy_readings")]
    for i, feed in enumerate([*feeds, feeds[0].limit(50).select(*reversed(READING_COLUMNS))]):
        text = feed.withColumn("extra", F.lit(i + 0.1)).select(*[F.col(c).cast("string") for c in [*feed.columns, "extra"]])
        text.repartition(i + 1).write.options(**CSV_FORMAT).mode("append").csv(f"{tmp_path}/with spaces/{i % 2}")
    back = read_csv_feeds(spark, str(tmp_path), ("extra",))
    assert back.columns == [*READING_COLUMNS, "extra"]
    assert as_rows(back.where("extra < 2").drop("extra")) == as_rows(union_feeds(*feeds, tag=None).select(*READING_COLUMNS))
    assert back.where("extra = 2.1").count() == 50
    with pytest.raises(ValueError, match="other"):
        read_csv_feeds(spark, str(tmp_path), ("other",))


def test_csv_text_comes_through_unchanged(spark, tmp_path):
    # Made-up texts that CSV files often spoil.
    texts = ['"', '""', 'a "b" c', "a,b", "a\nb\r\nc", "\r", "x\r", " both ends ", "\t", "", None, "\\", "\\\"", "'", "#x", "NULL", "é🎉", "a\n\n", ",", '",\n"']
    order = ["meter_id", "building_code", "date", *MEASURES, "holiday", "file_name", "line_no", "received_at"]
    rows = [(i, t, t, None, *[float("nan") if i % 2 else 0.1 + 0.2] * 9, i, t, i, datetime(2024, 3, 31, 2, 30, 0, 123456)) for i, t in enumerate(texts)]
    table = spark.createDataFrame(rows, ", ".join(f"{c} {READING_SCHEMA[c].dataType.simpleString()}" for c in order))
    table.select(*[F.col(c).cast("string") for c in order]).write.options(**CSV_FORMAT).csv(str(tmp_path / "feed"))
    assert as_rows(read_csv_feeds(spark, str(tmp_path / "feed"))) == as_rows(table.select(*READING_COLUMNS))


def test_union_by_name_keeps_copies_and_tags(spark, sf001):
    hourly = read_feed(spark, table_path(sf001, "meter_readings"))
    legacy = read_feed(spark, table_path(sf001, "legacy_readings"))
    both = union_feeds(hourly, legacy)
    assert both.count() == hourly.count() + legacy.count()
    assert both.columns == [*READING_COLUMNS, "source"]
    assert {r.source for r in both.select("source").distinct().collect()} == {"hourly", "legacy"}


def test_measure_columns_follow_schema(spark, sf001):
    hourly = read_feed(spark, table_path(sf001, "meter_readings"))
    assert measure_columns(hourly) == MEASURES
