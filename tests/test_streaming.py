"""Streaming jobs: equal to their batch definitions, independent of how
arrivals are batched, and exactly-once across a stop and restart."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import time

from pyspark.sql import functions as F

from loadcast.plans import queries as q
from loadcast.plans.stages import distinct_table
from loadcast.schema import CLEAN_COLUMNS, READING_SCHEMA
from loadcast.streaming import jobs
from loadcast.streaming import late_rows as late
from loadcast.streaming import merge
from loadcast.streaming.clean_stream import (
    CLEAN_STREAM_SCHEMA,
    FeedSource,
    read_clean_stream_table,
    start_clean_streams,
)
from loadcast.streaming.merge import ensure_table, merge_into_partitions, read_table
from loadcast.streaming.totals import hourly_totals_batch, read_totals, start_hourly_totals, totals_of
from loadcast.streaming.upsert import latest_per_hour
from tests.conftest import _close


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_clean_stream_equals_distinct_stage(spark, sf001):
    streamed = jobs.stream_clean_readings(spark, sf001)
    assert _rows(streamed, CLEAN_COLUMNS) == _rows(distinct_table(spark, sf001), CLEAN_COLUMNS)


def test_quarantine_matches_batch(spark, sf001):
    jobs.stream_clean_readings(spark, sf001)
    path = jobs._clean_stream_paths(spark, sf001)["quarantine"]
    cols = ["file_name", "line_no", "meter_id", "date", "reason"]
    assert _rows(spark.read.parquet(path), cols) == _rows(q.quarantine_bad_rows(spark, sf001), cols)


def test_hourly_totals_equal_batch(spark, sf001):
    got = {(r.building_code, r.hour_start): r for r in jobs.stream_building_hourly_totals(spark, sf001).collect()}
    exp = {(r.building_code, r.hour_start): r for r in hourly_totals_batch(distinct_table(spark, sf001)).collect()}
    assert got.keys() == exp.keys()
    for k, r in exp.items():
        assert got[k].n_rows == r.n_rows and got[k].n_meters == r.n_meters
        assert _close(got[k].total_energy, r.total_energy, rel=1e-9)


def _brute_force_late(rows, hours=48.0):
    out = {}
    for r in rows:
        earlier = [x.ts for x in rows if x.received_at < r.received_at]
        if earlier:
            high = max(earlier)
            if r.ts < high - dt.timedelta(hours=hours):
                out[(r.file_name, r.line_no)] = (high - r.ts).total_seconds() / 3600
    return out


def test_late_rows_equal_brute_force(spark, sf001):
    accepted = distinct_table(spark, sf001).select("file_name", "line_no", "meter_id", "ts", "received_at")
    expected = _brute_force_late(accepted.collect())
    streamed = {(r.file_name, r.line_no): r.behind_hours for r in jobs.stream_late_rows(spark, sf001).collect()}
    assert streamed.keys() == expected.keys()
    assert all(_close(streamed[k], expected[k]) for k in expected)


def test_late_rows_do_not_depend_on_batching(spark, sf001, tmp_path):
    accepted = jobs.stream_clean_readings(spark, sf001).withColumn("reading_date", F.to_date("ts")).select(*CLEAN_STREAM_SCHEMA.fieldNames())
    expected = _brute_force_late(accepted.select("file_name", "line_no", "meter_id", "ts", "received_at").collect())
    # Files in no order of arrival.
    accepted.repartition(5, F.xxhash64("file_name")).write.parquet(f"{tmp_path}/accepted")
    late.start_late_rows(spark, f"{tmp_path}/accepted", f"{tmp_path}/late", f"{tmp_path}/ck", max_files_per_trigger=1).awaitTermination()
    got = late.read_late_rows(spark, f"{tmp_path}/late").collect()
    assert len(got) == len(expected) > 0
    assert all(_close(r.behind_hours, expected[r.file_name, r.line_no]) for r in got)


def test_upsert_keeps_latest_per_hour(spark, sf001):
    got = _rows(jobs.upsert_corrected_readings(spark, sf001), CLEAN_COLUMNS)
    exp = _rows(latest_per_hour(distinct_table(spark, sf001)), CLEAN_COLUMNS)
    assert got == exp


def test_stream_scoring_equals_batch(spark, sf001):
    got = {r.request_id: r for r in jobs.stream_score_requests(spark, sf001).collect()}
    exp = {r.request_id: r for r in q.score_requests(spark, sf001).collect()}
    assert got.keys() == exp.keys()
    for k, r in exp.items():
        assert (got[k].status, got[k].model_version, got[k].prediction) == (r.status, r.model_version, r.prediction)


def _landing_rows(first_line, n, received, copies=()):
    """Made-up feed lines for the landing-folder test."""
    rows = []
    for i in range(n):
        line = first_line + i
        date = f"1/{1 + line % 28}/2024 {line % 24}:00" if line % 7 else "not a date"
        row = (1, "BLD-T", date, 10.0 + line, 1.0, 0.0, 2.0, 50.0, 3.0, 1.0, 1.0, 0.0, 0, 2.0, "feeds/hourly/t.csv", line, received)
        rows.append(row)
        if line in copies:
            rows.append(row)
    return rows


def test_clean_stream_resumes_exactly_once(spark):
    root = tempfile.mkdtemp(prefix="landing-")
    landing, clean, bad, ck = (os.path.join(root, x) for x in ("in", "clean", "bad", "ck"))
    os.makedirs(landing)

    def land(name, rows):
        spark.createDataFrame(rows, READING_SCHEMA).coalesce(1).write.parquet(os.path.join(root, "stage-" + name))
        part = [f for f in os.listdir(os.path.join(root, "stage-" + name)) if f.endswith(".parquet")][0]
        os.rename(os.path.join(root, "stage-" + name, part), os.path.join(landing, name + ".parquet"))
        time.sleep(1.1)

    def run():
        for stream in start_clean_streams(spark, [FeedSource(landing)], clean, bad, ck, max_files_per_trigger=1):
            stream.awaitTermination()

    t0 = dt.datetime(2024, 2, 1, 0, 0)
    land("a", _landing_rows(1, 20, t0, copies={3, 4}))
    land("b", _landing_rows(21, 20, t0 + dt.timedelta(hours=1), copies={25}))
    run()
    first = read_clean_stream_table(spark, clean).count()
    land("c", _landing_rows(41, 20, t0 + dt.timedelta(hours=2)))
    run()
    run()
    out = read_clean_stream_table(spark, clean)
    keys = [(r.file_name, r.line_no) for r in out.collect()]
    assert len(keys) == len(set(keys))
    good = [i for i in range(1, 61) if i % 7]
    assert sorted(k[1] for k in keys) == good
    assert first == len([i for i in good if i <= 40])
    quarantined = spark.read.parquet(bad).collect()
    assert sorted(r.line_no for r in quarantined) == [i for i in range(1, 61) if i % 7 == 0]
    assert {r.reason for r in quarantined} == {"bad_date"}


def test_upsert_replays_without_change_and_keeps_newest(spark):
    """Made-up re-sends of one meter hour in two batches, one applied again after its day was lost."""

    def row(energy, received, line):
        ts = dt.datetime(2024, 3, 1, 5)
        return (9, "BLD-T", ts, energy, 1.0, 0.0, 2.0, 50.0, 3.0, 1.0, 1.0, 0.0, 0, 2.0, "feeds/hourly/t.csv", line, received, ts.date())

    t0 = dt.datetime(2024, 3, 1, 6)
    newer = spark.createDataFrame([row(12.0, t0 + dt.timedelta(hours=5), 2)], CLEAN_STREAM_SCHEMA)
    older = spark.createDataFrame([row(10.0, t0, 1)], CLEAN_STREAM_SCHEMA)
    root = tempfile.mkdtemp(prefix="upsert-")
    parts, path = os.path.join(root, "parts"), os.path.join(root, "current")
    ensure_table(spark, path, CLEAN_STREAM_SCHEMA, "reading_date")

    def apply(rows, batch_id, target=path):
        merge_into_partitions(rows, batch_id, parts, target, "reading_date", latest_per_hour)
        return read_table(spark, target, CLEAN_STREAM_SCHEMA).collect()

    apply(newer, 0)
    first = apply(older, 1)
    assert len(first) == 1 and first[0].energy == 12.0
    assert apply(older, 1) == first
    # A crash may leave the published day without rows: the replay writes it whole.
    assert apply(older, 1, os.path.join(root, "lost")) == first


def test_batches_write_one_folder_and_large_days_have_several_writers(spark, monkeypatch, tmp_path):
    """Made-up readings of two days; the first has more rows than one writer takes."""
    monkeypatch.setattr(merge, "LARGE_DAY", 100)
    parts, path = f"{tmp_path}/parts", f"{tmp_path}/table"
    rows = spark.range(220).selectExpr("id", "date_add(DATE'2024-03-01', int(id >= 200)) AS day")
    for batch_id in (0, 0, 1):
        merge_into_partitions(rows, batch_id, parts, path, "day", lambda found: found.distinct())
    assert sorted(f for f in os.listdir(parts) if f.startswith("_batch_id")) == ["_batch_id=0", "_batch_id=1"]
    assert all(f.endswith((".parquet", ".crc")) for f in os.listdir(f"{parts}/_batch_id=0"))
    files = {day: sum(f.endswith(".parquet") for f in os.listdir(f"{path}/day={day}")) for day in ("2024-03-01", "2024-03-02")}
    assert files["2024-03-01"] > 1 and files["2024-03-02"] == 1
    assert sorted(r.id for r in spark.read.parquet(path).collect()) == list(range(220))


def test_hourly_totals_do_not_depend_on_batching(spark, sf001):
    """One file per batch, and one batch applied twice, give the totals of a single pass."""
    rows = distinct_table(spark, sf001).withColumn("reading_date", F.to_date("ts"))
    root = tempfile.mkdtemp(prefix="totals-")
    landing, out, ck = (os.path.join(root, x) for x in ("in", "totals", "ck"))
    rows.select(*CLEAN_STREAM_SCHEMA.fieldNames()).repartition(3, "line_no").write.parquet(landing)
    start_hourly_totals(spark, landing, out, ck, max_files_per_trigger=1).awaitTermination()
    last = spark.read.parquet(os.path.join(ck, "meter_hours")).where("_batch_id = 2").drop("_batch_id")
    merge_into_partitions(last, 2, os.path.join(root, "again"), os.path.join(root, "unused"), "hour_date", totals_of)
    again = spark.read.parquet(os.path.join(root, "again")).drop("_batch_id")
    merge_into_partitions(again, 2, os.path.join(ck, "meter_hours"), out, "hour_date", totals_of)
    got = {(r.building_code, r.hour_start): r for r in read_totals(spark, out).collect()}
    exp = {(r.building_code, r.hour_start): r for r in hourly_totals_batch(rows).collect()}
    assert got.keys() == exp.keys()
    for k, r in exp.items():
        assert (got[k].n_rows, got[k].n_meters) == (r.n_rows, r.n_meters)
        assert _close(got[k].total_energy, r.total_energy, rel=1e-9)


def test_late_rows_stream_resumes(spark):
    """Made-up accepted rows landing in three files over two runs of the stream."""
    root = tempfile.mkdtemp(prefix="late-landing-")
    landing, out, ck = (os.path.join(root, x) for x in ("in", "late", "ck"))
    os.makedirs(landing)
    base = dt.datetime(2024, 5, 1)

    def land(name, rows):
        staged = os.path.join(root, "stage-" + name)
        spark.createDataFrame(rows, CLEAN_STREAM_SCHEMA).coalesce(1).write.parquet(staged)
        part = [f for f in os.listdir(staged) if f.endswith(".parquet")][0]
        os.rename(os.path.join(staged, part), os.path.join(landing, name + ".parquet"))
        time.sleep(1.1)

    def row(line, ts_hours, arrival_hours):
        ts = base + dt.timedelta(hours=ts_hours)
        return (1, "BLD-T", ts, 1.0, 1.0, 0.0, 2.0, 50.0, 3.0, 1.0, 1.0, 0.0, 0, 2.0, "f", line, base + dt.timedelta(hours=arrival_hours), ts.date())

    files = [
        [row(1, 100, 101), row(2, 10, 102), row(3, 120, 102)],
        [row(4, 60, 130), row(5, 119, 130), row(6, 200, 140)],
        [row(7, 100, 150), row(8, 152, 150), row(9, 149, 151)],
    ]

    def run():
        late.start_late_rows(spark, landing, out, ck, max_files_per_trigger=1).awaitTermination()

    land("a", files[0])
    land("b", files[1])
    run()
    land("c", files[2])
    run()
    run()
    got = {(r.file_name, r.line_no): r.behind_hours for r in late.read_late_rows(spark, out).collect()}
    everything = [r for f in files for r in f]
    accepted = spark.createDataFrame(everything, CLEAN_STREAM_SCHEMA).collect()
    expected = _brute_force_late(accepted)
    assert got == expected
    assert set(expected) == {("f", 2), ("f", 4), ("f", 7), ("f", 9)}
