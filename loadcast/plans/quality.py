"""Data-quality reports over the raw feeds: copies, re-sends, bad rows,
unknown buildings, late arrivals, gaps and per-file summaries.

Rows that are equal in (file_name, line_no) are copies of one delivered
line, so several reports first reduce the feed to one row per line (a
partial aggregation that collapses copies map-side, however many there are)
and count from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from loadcast.functions.timeparse import hours_between, parse_reading_time
from loadcast.operators.cleaning import complete_predicate, is_missing, quarantine_reason
from loadcast.operators.sequence import bucketed_window
from loadcast.plans.clean import PARSED_ROWS_CTE, RAW_ROWS_CTE, TS_SQL, missing_sql
from loadcast.schema import LINE_KEY, READING_SCHEMA, REQUIRED_VALUES


def parse_reading_times(raw: DataFrame) -> DataFrame:
    """Per delivered line: the time text as delivered and its parsed ``ts``."""
    lines = raw.select(*LINE_KEY, "date").dropDuplicates(LINE_KEY)
    return lines.select(*LINE_KEY, "date", parse_reading_time("date").alias("ts"))


def _bad_lines(raw: DataFrame) -> DataFrame:
    """Lines with a reason to set them aside. Copies are equal, so the few bad
    rows are picked first and only they are shuffled to drop copies."""
    timed = raw.withColumn("ts", parse_reading_time("date"))
    bad = timed.withColumn("reason", quarantine_reason(timed, "ts", REQUIRED_VALUES)).filter("reason IS NOT NULL")
    return bad.select(*LINE_KEY, "meter_id", "date", "received_at", "reason").dropDuplicates(LINE_KEY)


def quarantine_bad_rows(raw: DataFrame) -> DataFrame:
    """Delivered lines that cleaning drops, with the reason: 'bad_date' or
    'missing_<first missing column>'."""
    return _bad_lines(raw).drop("received_at")


def quarantine_summary(raw: DataFrame) -> DataFrame:
    """Per feed, arrival day and reason: how many delivered lines were set
    aside, for watching feed health over time."""
    feed = F.when(F.col("file_name").startswith("feeds/hourly/"), "hourly").otherwise("legacy")
    days = _bad_lines(raw).groupBy(feed.alias("feed"), F.to_date("received_at").alias("received_date"), "reason")
    return days.agg(F.count(F.lit(1)).alias("n_lines"))


def duplicate_deliveries(raw: DataFrame) -> DataFrame:
    """Lines delivered more than once, with their number of copies."""
    return (
        raw.groupBy(*LINE_KEY)
        .agg(F.any_value("meter_id").alias("meter_id"), F.count(F.lit(1)).alias("n_copies"))
        .filter(F.col("n_copies") > 1)
    )


def conflicting_resends(raw: DataFrame) -> DataFrame:
    """Meter hours reported with more than one distinct energy value."""
    lines = raw.select("meter_id", "date", "energy", "received_at", *LINE_KEY).dropDuplicates(LINE_KEY)
    valid = lines.withColumn("ts", parse_reading_time("date")).filter(
        F.col("ts").isNotNull() & ~is_missing(lines, "energy")
    )
    latest = F.max_by(F.col("energy"), F.struct("received_at", "file_name", "line_no"))
    out = valid.groupBy("meter_id", "ts").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.countDistinct("energy").alias("n_values"),
        F.min("energy").alias("min_energy"),
        F.max("energy").alias("max_energy"),
        latest.alias("latest_energy"),
    )
    return out.filter(F.col("n_values") >= 2)


def unknown_building_readings(raw: DataFrame, buildings: DataFrame) -> DataFrame:
    """Readings whose building code is not in the register, per building code.

    The readings are reduced to one row per (building, meter) before the
    anti-join, so the join never sees a hot building's raw rows.
    """
    ts = parse_reading_time("date")
    per_meter = raw.groupBy("building_code", "meter_id").agg(
        F.count(F.lit(1)).alias("n"), F.min(ts).alias("lo"), F.max(ts).alias("hi")
    )
    unknown = per_meter.join(buildings.select("building_code"), on="building_code", how="left_anti")
    return unknown.groupBy("building_code").agg(
        F.count(F.lit(1)).alias("n_meters"),
        F.sum("n").alias("n_rows"),
        F.min("lo").alias("first_ts"),
        F.max("hi").alias("last_ts"),
    )


def late_arrivals_by_day(raw: DataFrame, late_hours: float = 48.0) -> DataFrame:
    """Per reading day: lines, lines that arrived more than ``late_hours``
    after their reading time, and the longest delay."""
    lines = raw.select("date", "received_at", *LINE_KEY).dropDuplicates(LINE_KEY)
    timed = lines.withColumn("ts", parse_reading_time("date")).filter(F.col("ts").isNotNull())
    delay = hours_between("ts", "received_at")
    return timed.groupBy(F.to_date("ts").alias("reading_date")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(delay > late_hours).alias("n_late"),
        F.max(delay).alias("max_delay_hours"),
    )


def meter_gap_report(raw: DataFrame) -> DataFrame:
    """Per meter: missing whole hours between its first and last reading,
    the number of gaps (runs of missing hours) and the longest gap.

    The previous reading hour comes from the bucketed window, so a meter with
    a very long history is spread over many tasks.
    """
    hours = (
        raw.select("meter_id", parse_reading_time("date").alias("ts"))
        .filter(F.col("ts").isNotNull())
        .distinct()
    )

    def prev(w: WindowSpec):
        return {"_prev": F.lag("ts", 1).over(w)}

    with_prev = bucketed_window(
        hours, prev, partition_by=["meter_id"], order_by=["ts"], bucket=F.date_trunc("month", "ts"), lookback=1
    )
    gap = F.when(F.col("_prev").isNotNull(), hours_between("_prev", "ts") - 1).cast("bigint")
    out = with_prev.groupBy("meter_id").agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count(F.lit(1)).alias("n_hours"),
        F.coalesce(F.sum(gap), F.lit(0)).cast("bigint").alias("n_missing_hours"),
        F.count_if(gap > 0).alias("n_gaps"),
        F.coalesce(F.max(gap), F.lit(0)).cast("bigint").alias("longest_gap_hours"),
    )
    return out


def feed_file_summary(raw: DataFrame) -> DataFrame:
    """Per delivered file: rows, lines, lines with a bad time, incomplete
    lines and the first and last arrival.

    Rows are reduced to flags and numbers before the shuffle; copies of a
    line are equal, so any aggregate of them gives the line's value.
    """
    ts = parse_reading_time("date")
    flagged = raw.select(
        *LINE_KEY,
        "meter_id",
        "received_at",
        ts.isNull().alias("bad_date"),
        (ts.isNotNull() & ~complete_predicate(raw, REQUIRED_VALUES)).alias("incomplete"),
    )
    lines = flagged.groupBy(*LINE_KEY).agg(
        F.count(F.lit(1)).alias("n_copies"),
        *[F.max(c).alias(c) for c in ("meter_id", "received_at", "bad_date", "incomplete")],
    )
    return lines.groupBy("file_name").agg(
        F.min("meter_id").alias("meter_id"),
        F.sum("n_copies").alias("n_rows"),
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if("bad_date").alias("n_bad_date"),
        F.count_if("incomplete").alias("n_incomplete"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
    )


def scoring_request_retries(requests: DataFrame, payload: list[str]) -> DataFrame:
    """Client references sent more than once and how many distinct payloads
    they carried (NULL equals NULL, NaN equals NaN, as in grouping)."""
    per_payload = requests.groupBy("client_ref", *payload).agg(
        F.count(F.lit(1)).alias("n"),
        F.min("request_id").alias("first_id"),
        F.max("requested_at").alias("last_at"),
    )
    out = per_payload.groupBy("client_ref").agg(
        F.sum("n").alias("n_requests"),
        F.min("first_id").alias("first_request_id"),
        F.max("last_at").alias("last_requested_at"),
        F.count(F.lit(1)).alias("n_payloads"),
    )
    return out.filter(F.col("n_requests") > 1)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the quality reports.

_RAW = "WITH " + RAW_ROWS_CTE + ",\n"
_LINES = "lines AS (SELECT DISTINCT * FROM raw_rows)"
_TIMED_LINES = f"timed AS (SELECT *, {TS_SQL} AS ts FROM lines)"

PARSE_READING_TIMES_SQL = _RAW + _LINES + f"\nSELECT file_name, line_no, date, {TS_SQL} AS ts FROM lines"

_REASON = (
    "CASE WHEN ts IS NULL THEN 'bad_date' "
    + " ".join(f"WHEN {missing_sql(c)} THEN 'missing_{c}'" for c in REQUIRED_VALUES)
    + " END"
)

QUARANTINE_BAD_ROWS_SQL = (
    _RAW
    + _LINES
    + ",\n"
    + _TIMED_LINES
    + f"\nSELECT file_name, line_no, meter_id, date, reason FROM (SELECT *, {_REASON} AS reason FROM timed) "
    "WHERE reason IS NOT NULL"
)

DUPLICATE_DELIVERIES_SQL = "WITH " + RAW_ROWS_CTE + (
    "\nSELECT file_name, line_no, min(meter_id) AS meter_id, count(*) AS n_copies "
    "FROM raw_rows GROUP BY file_name, line_no HAVING count(*) > 1"
)

CONFLICTING_RESENDS_SQL = (
    _RAW
    + _LINES
    + ",\n"
    + _TIMED_LINES
    + "\nSELECT meter_id, ts, count(*) AS n_lines, count(DISTINCT energy) AS n_values, min(energy) AS min_energy, "
    "max(energy) AS max_energy, arg_max(energy, (received_at, file_name, line_no)) AS latest_energy "
    "FROM timed WHERE ts IS NOT NULL AND energy IS NOT NULL AND NOT isnan(energy) "
    "GROUP BY meter_id, ts HAVING count(DISTINCT energy) >= 2"
)

UNKNOWN_BUILDING_READINGS_SQL = (
    _RAW
    + PARSED_ROWS_CTE
    + "\nSELECT building_code, count(DISTINCT meter_id) AS n_meters, count(*) AS n_rows, min(ts) AS first_ts, "
    "max(ts) AS last_ts FROM parsed_rows WHERE building_code NOT IN (SELECT building_code FROM buildings) "
    "GROUP BY building_code"
)

LATE_ARRIVALS_BY_DAY_SQL = (
    _RAW
    + _LINES
    + ",\n"
    + _TIMED_LINES
    + ",\nd AS (SELECT ts, date_diff('microsecond', ts, received_at) / 3600000000.0 AS delay FROM timed "
    "WHERE ts IS NOT NULL)\n"
    "SELECT CAST(ts AS DATE) AS reading_date, count(*) AS n_rows, count(*) FILTER (WHERE delay > 48) AS n_late, "
    "max(delay) AS max_delay_hours FROM d GROUP BY CAST(ts AS DATE)"
)

METER_GAP_REPORT_SQL = (
    f"WITH h AS (SELECT DISTINCT meter_id, {TS_SQL} AS ts FROM meter_readings),\n"
    "g AS (SELECT meter_id, ts, date_diff('hour', lag(ts) OVER (PARTITION BY meter_id ORDER BY ts), ts) - 1 AS gap "
    "FROM h WHERE ts IS NOT NULL)\n"
    "SELECT meter_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n_hours, "
    "CAST(coalesce(sum(gap), 0) AS BIGINT) AS n_missing_hours, count(*) FILTER (WHERE gap > 0) AS n_gaps, "
    "CAST(coalesce(max(gap), 0) AS BIGINT) AS longest_gap_hours FROM g GROUP BY meter_id"
)

_INCOMPLETE = "ts IS NOT NULL AND (" + " OR ".join(missing_sql(c) for c in REQUIRED_VALUES) + ")"

FEED_FILE_SUMMARY_SQL = (
    _RAW
    + _LINES
    + ",\n"
    + _TIMED_LINES
    + ",\ncopies AS (SELECT file_name, count(*) AS n_rows FROM raw_rows GROUP BY file_name)\n"
    "SELECT t.file_name, min(meter_id) AS meter_id, any_value(c.n_rows) AS n_rows, count(*) AS n_lines, "
    f"count(*) FILTER (WHERE ts IS NULL) AS n_bad_date, count(*) FILTER (WHERE {_INCOMPLETE}) AS n_incomplete, "
    "min(received_at) AS first_received_at, max(received_at) AS last_received_at "
    "FROM timed t JOIN copies c USING (file_name) GROUP BY t.file_name"
)

_DUCK_TYPE = (
    "CASE typeof({c}) WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'DOUBLE' THEN 'double' "
    "WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(typeof({c})) END"
)


def _profile_sql(feed: str, table: str) -> str:
    parts = []
    for f in READING_SCHEMA.fields:
        declared = f.dataType.simpleString()
        nan = f"count(*) FILTER (WHERE isnan({f.name}))" if declared == "double" else "CAST(0 AS BIGINT)"
        dtype = _DUCK_TYPE.format(c=f.name)
        parts.append(
            f"SELECT '{feed}' AS feed, '{f.name}' AS column_name, any_value({dtype}) AS data_type, "
            f"any_value({dtype}) = '{declared}' AS matches, count(*) AS n_rows, "
            f"count(*) FILTER (WHERE {f.name} IS NULL) AS n_null, {nan} AS n_nan FROM {table}"
        )
    return " UNION ALL ".join(parts)


FEED_COLUMN_PROFILE_SQL = (
    _profile_sql("hourly", "meter_readings") + " UNION ALL " + _profile_sql("legacy", "legacy_readings")
)

_PAYLOAD = "meter_id, model_version, energy_ma_3, energy_lag1, energy_lag2, energy_std_3, holiday, hdd18_3, temp_avg, season"

SCORING_REQUEST_RETRIES_SQL = (
    "WITH p AS (SELECT client_ref, count(*) AS n, min(request_id) AS first_id, max(requested_at) AS last_at "
    f"FROM scoring_requests GROUP BY client_ref, {_PAYLOAD})\n"
    "SELECT client_ref, CAST(sum(n) AS BIGINT) AS n_requests, min(first_id) AS first_request_id, "
    "max(last_at) AS last_requested_at, count(*) AS n_payloads FROM p GROUP BY client_ref HAVING sum(n) > 1"
)

QUARANTINE_SUMMARY_SQL = (
    _RAW
    + _LINES
    + ",\n"
    + _TIMED_LINES
    + f",\nr AS (SELECT *, {_REASON} AS reason FROM timed)\n"
    "SELECT CASE WHEN file_name LIKE 'feeds/hourly/%' THEN 'hourly' ELSE 'legacy' END AS feed, "
    "CAST(received_at AS DATE) AS received_date, reason, count(*) AS n_lines FROM r "
    "WHERE reason IS NOT NULL GROUP BY ALL"
)
