"""Feeds as folders of part files, late deliveries, broken feeds and times with line ends."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from loadcast.functions.timeparse import parse_reading_time
from loadcast.plans import quality
from loadcast.plans.clean import run_clean
from loadcast.plans.queries import clean_readings
from loadcast.streaming.clean_stream import FeedSource, read_clean_stream_table, start_clean_streams
from loadcast.streaming.jobs import stream_clean_readings


def test_time_with_line_end_is_unparseable(spark):
    rows = spark.createDataFrame([("1/2/2024 3:00",), ("1/2/2024 3:00\n",)], "date string")
    assert [r[0] is None for r in rows.select(parse_reading_time("date")).collect()] == [False, True]


def test_streams_read_tables_that_are_folders(spark, sf001, tmp_path):
    for name in ("meter_readings", "legacy_readings"):
        spark.read.parquet(f"{sf001}/{name}.parquet").repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    whole, parts = stream_clean_readings(spark, sf001), stream_clean_readings(spark, str(tmp_path))
    assert whole.count() == parts.count() > 0
    assert whole.exceptAll(parts).isEmpty()


def test_older_half_delivered_later_is_accepted(spark, sf001, tmp_path):
    feed = spark.read.parquet(f"{sf001}/meter_readings.parquet")
    middle = feed.agg(F.expr("percentile_approx(unix_micros(cast(received_at as timestamp)), 0.5)")).first()[0]
    newer = F.unix_micros(F.col("received_at").cast("timestamp")) > middle
    places = [str(tmp_path / n) for n in ("clean", "quarantine", "checkpoint")]
    for half in (feed.where(newer), feed.where(~newer)):
        half.coalesce(1).write.mode("append").parquet(f"{tmp_path}/feed")
        for query in start_clean_streams(spark, [FeedSource(f"{tmp_path}/feed")], *places):
            query.awaitTermination()
    at_once = stream_clean_readings(spark, sf001).where("file_name NOT LIKE '%legacy%'")
    hourly = at_once.join(feed.select("meter_id").distinct(), "meter_id", "left_semi")
    assert read_clean_stream_table(spark, places[0]).count() == hourly.count() > 0


def test_feed_without_a_declared_column_stops_cleaning(spark, sf001, tmp_path):
    for name, dropped in (("meter_readings", "wind_speed"), ("legacy_readings", "none")):
        spark.read.parquet(f"{sf001}/{name}.parquet").drop(dropped).write.parquet(f"{tmp_path}/{name}.parquet")
    with pytest.raises(ValueError, match="wind_speed missing"):
        run_clean(spark, str(tmp_path), os.path.join(tmp_path, "clean"), os.path.join(tmp_path, "distinct"))


def test_new_feed_files_reach_the_clean_table(spark, sf001, tmp_path):
    feed = spark.read.parquet(f"{sf001}/meter_readings.parquet")
    spark.read.parquet(f"{sf001}/legacy_readings.parquet").write.parquet(f"{tmp_path}/legacy_readings.parquet")
    feed.where("meter_id % 2 = 0").write.parquet(f"{tmp_path}/meter_readings.parquet")
    before = clean_readings(spark, str(tmp_path))
    assert clean_readings(spark, str(tmp_path)).inputFiles() == before.inputFiles()
    feed.where("meter_id % 2 = 1").write.mode("append").parquet(f"{tmp_path}/meter_readings.parquet")
    after = clean_readings(spark, str(tmp_path))
    assert after.exceptAll(clean_readings(spark, sf001)).isEmpty() and after.count() > before.count()


def test_good_lines_are_not_shuffled_for_quarantine(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/meter_readings.parquet")
    plan = quality.quarantine_bad_rows(raw)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Aggregate") < plan.index("Filter")
