"""The feature job: calendar, weather and per-meter window features.

Input is the clean readings table. Window features are per meter, ordered by
``ts`` then delivery position, counting rows (not hours); each meter loses its
first two rows, which lack a full set of lags. ``day_period`` is coded by
falling frequency over the whole input, like a fitted ``StringIndexer``.
"""

from __future__ import annotations

from pyspark.ml.feature import StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadcast.functions.calendar import calendar_columns
from loadcast.functions.weather import temp_avg, temp_diff
from loadcast.operators.indexing import frequency_coding
from loadcast.operators.sequence import series_window_features
from loadcast.plans.clean import CLEAN_ROWS_CTE
from loadcast.schema import CLEAN_COLUMNS, WINDOW_FEATURES

FEATURE_COLUMNS = [
    *CLEAN_COLUMNS,
    "hour",
    "day_of_week",
    "month",
    "year",
    "reading_date",
    "is_weekend",
    "day_period_index",
    "season",
    "temp_diff",
    "temp_avg",
    "energy_lag1",
    "energy_lag2",
    "energy_ma_3",
    "energy_std_3",
]


def with_calendar(df: DataFrame) -> DataFrame:
    return df.withColumns(calendar_columns("ts"))


def with_temperature(df: DataFrame) -> DataFrame:
    return df.withColumns({"temp_diff": temp_diff(), "temp_avg": temp_avg()})


def index_day_period(df: DataFrame) -> DataFrame:
    """Code ``day_period`` by falling frequency (ties by label) and drop the text."""
    model = StringIndexer(
        inputCol="day_period", outputCol="day_period_index", stringOrderType="frequencyDesc"
    ).fit(df)
    return model.transform(df).drop("day_period")


def build_features(clean: DataFrame, include_current: bool = True) -> DataFrame:
    """Feature rows from clean readings, warm-up rows dropped."""
    enriched = index_day_period(with_temperature(with_calendar(clean)))
    windowed = series_window_features(enriched, include_current=include_current)
    complete = F.lit(True)
    for c in WINDOW_FEATURES:
        complete = complete & F.col(c).isNotNull()
    return windowed.filter(complete).select(*FEATURE_COLUMNS)


def calendar_table(clean: DataFrame) -> DataFrame:
    """Per clean row: calendar columns of its reading time."""
    return clean.select("file_name", "line_no", "ts", *[v.alias(k) for k, v in calendar_columns("ts").items()])


def temperature_table(clean: DataFrame) -> DataFrame:
    return clean.select("file_name", "line_no", temp_diff().alias("temp_diff"), temp_avg().alias("temp_avg"))


def day_period_coding(clean: DataFrame) -> DataFrame:
    """Label, count and index of each day period, by falling frequency.

    The same coding a ``StringIndexer`` fitted on the table stores: index 0.0
    for the most frequent label, ties ordered by label. The label counts are
    one small aggregation; the ranking runs over at most four rows.
    """
    periods = clean.select(calendar_columns("ts")["day_period"].alias("day_period"))
    return frequency_coding(periods, "day_period", "day_period_index")


def window_feature_table(
    clean: DataFrame, series: list[str] | None = None, include_current: bool = True
) -> DataFrame:
    """Per clean row: lags and rolling statistics before warm-up rows are dropped."""
    out = series_window_features(clean, series=series, include_current=include_current)
    return out.select("file_name", "line_no", "meter_id", "ts", *WINDOW_FEATURES)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB); each query extends the cleaning CTE chain.

_CAL_SQL = (
    "CAST(hour(ts) AS INTEGER) AS hour, CAST(dayofweek(ts) + 1 AS INTEGER) AS day_of_week, "
    "CAST(month(ts) AS INTEGER) AS month, CAST(year(ts) AS INTEGER) AS year, "
    "CAST(ts AS DATE) AS reading_date, "
    "CAST(CASE WHEN dayofweek(ts) IN (0, 6) THEN 1 ELSE 0 END AS INTEGER) AS is_weekend, "
    "CASE WHEN hour(ts) < 6 THEN 'night' WHEN hour(ts) < 12 THEN 'morning' "
    "WHEN hour(ts) < 18 THEN 'afternoon' ELSE 'evening' END AS day_period, "
    "CASE WHEN month(ts) BETWEEN 3 AND 5 THEN 'Spring' WHEN month(ts) BETWEEN 6 AND 8 THEN 'Summer' "
    "WHEN month(ts) BETWEEN 9 AND 11 THEN 'fall' ELSE 'Winter' END AS season"
)

_SERIES = "PARTITION BY meter_id ORDER BY ts, file_name, line_no"
_GLOBAL = "ORDER BY ts, file_name, line_no"


def _window_sql(over: str, frame: str) -> str:
    return (
        f"lag(energy, 1) OVER ({over}) AS energy_lag1, lag(energy, 2) OVER ({over}) AS energy_lag2, "
        f"avg(energy) OVER ({over} ROWS BETWEEN {frame}) AS energy_ma_3, "
        f"stddev_samp(energy) OVER ({over} ROWS BETWEEN {frame}) AS energy_std_3"
    )


_CURRENT = "2 PRECEDING AND CURRENT ROW"
_PREVIOUS = "3 PRECEDING AND 1 PRECEDING"

CALENDAR_FEATURES_SQL = (
    CLEAN_ROWS_CTE + f"SELECT file_name, line_no, ts, {_CAL_SQL} FROM clean_rows"
)

TEMPERATURE_FEATURES_SQL = (
    CLEAN_ROWS_CTE
    + "SELECT file_name, line_no, t2m_max - t2m_min AS temp_diff, (t2m_max + t2m_min) / 2 AS temp_avg FROM clean_rows"
)

_DAY_PERIOD_CTE = (
    f", cal AS (SELECT *, {_CAL_SQL} FROM clean_rows),\n"
    "dp AS (SELECT day_period, count(*) AS n_rows, "
    "CAST(row_number() OVER (ORDER BY count(*) DESC, day_period) - 1 AS DOUBLE) AS day_period_index "
    "FROM cal GROUP BY day_period)\n"
)

DAY_PERIOD_INDEX_SQL = (
    CLEAN_ROWS_CTE
    + _DAY_PERIOD_CTE
    + "SELECT day_period, CAST(n_rows AS BIGINT) AS n_rows, day_period_index FROM dp"
)

WINDOW_FEATURES_SQL = (
    CLEAN_ROWS_CTE
    + f"SELECT file_name, line_no, meter_id, ts, {_window_sql(_SERIES, _CURRENT)} FROM clean_rows"
)

GLOBAL_SEQUENCE_FEATURES_SQL = (
    CLEAN_ROWS_CTE
    + f"SELECT file_name, line_no, meter_id, ts, {_window_sql(_GLOBAL, _CURRENT)} FROM clean_rows"
)

LEAK_FREE_WINDOW_FEATURES_SQL = (
    CLEAN_ROWS_CTE
    + f"SELECT file_name, line_no, meter_id, ts, {_window_sql(_SERIES, _PREVIOUS)} FROM clean_rows"
)

def feature_rows_cte(source: str = "clean_rows") -> str:
    """CTEs ending in ``feature_rows``: the feature table over ``source``."""
    return (
        _DAY_PERIOD_CTE.replace("FROM clean_rows", f"FROM {source}")
        + ", feature_rows AS (SELECT meter_id, building_code, ts, energy, t2m, t2m_min, t2m_max, rh2m, "
        "allsky, hdd18_3, cdd0, cdd10, holiday, wind_speed, file_name, line_no, received_at, hour, "
        "day_of_week, month, year, reading_date, is_weekend, day_period_index, season, "
        "t2m_max - t2m_min AS temp_diff, (t2m_max + t2m_min) / 2 AS temp_avg, energy_lag1, "
        "energy_lag2, energy_ma_3, energy_std_3 FROM (SELECT cal.*, dp.day_period_index, "
        + _window_sql(_SERIES, _CURRENT)
        + " FROM cal JOIN dp USING (day_period)) "
        "WHERE energy_lag1 IS NOT NULL AND energy_lag2 IS NOT NULL AND energy_ma_3 IS NOT NULL "
        "AND energy_std_3 IS NOT NULL)\n"
    )


FEATURE_ROWS_CTE = CLEAN_ROWS_CTE + feature_rows_cte()

RESEND_RESOLVED_FEATURES_SQL = (
    CLEAN_ROWS_CTE
    + ", resolved_rows AS (SELECT * FROM clean_rows QUALIFY row_number() OVER (PARTITION BY meter_id, ts "
    "ORDER BY received_at DESC, file_name DESC, line_no DESC) = 1)\n"
    + feature_rows_cte("resolved_rows")
    + "SELECT * FROM feature_rows"
)

BUILD_FEATURES_SQL = FEATURE_ROWS_CTE + "SELECT * FROM feature_rows"

TIME_AWARE_LAGS_SQL = (
    CLEAN_ROWS_CTE
    + ", latest AS (SELECT meter_id, ts, arg_max(energy, (received_at, file_name, line_no)) AS v "
    "FROM clean_rows GROUP BY meter_id, ts)\n"
    "SELECT c.file_name, c.line_no, c.meter_id, c.ts, l1.v AS lag_1h, l24.v AS lag_24h, "
    "l168.v AS lag_168h FROM clean_rows c "
    "LEFT JOIN latest l1 ON l1.meter_id = c.meter_id AND l1.ts = c.ts - INTERVAL 1 HOUR "
    "LEFT JOIN latest l24 ON l24.meter_id = c.meter_id AND l24.ts = c.ts - INTERVAL 24 HOUR "
    "LEFT JOIN latest l168 ON l168.meter_id = c.meter_id AND l168.ts = c.ts - INTERVAL 168 HOUR"
)

ROLLING_ZSCORE_ANOMALIES_SQL = (
    CLEAN_ROWS_CTE
    + ", z AS (SELECT file_name, line_no, meter_id, ts, energy, "
    f"count(energy) OVER ({_SERIES} ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING) AS n, "
    f"avg(energy) OVER ({_SERIES} ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING) AS m, "
    f"stddev_samp(energy) OVER ({_SERIES} ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING) AS s "
    "FROM clean_rows)\n"
    "SELECT file_name, line_no, meter_id, ts, energy, (energy - m) / s AS z FROM z "
    "WHERE n = 24 AND s <> 0 AND abs((energy - m) / s) > 4"
)

HEAD_ROWS_SQL = CLEAN_ROWS_CTE + "SELECT * FROM clean_rows ORDER BY ts, file_name, line_no LIMIT 20"
