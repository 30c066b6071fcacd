"""Column names, declared feed schema and label sets shared by all jobs."""

from __future__ import annotations

from pyspark.sql import types as T

# The declared schema of a reading feed, in the hourly feed's column order.
READING_SCHEMA = T.StructType(
    [
        T.StructField("meter_id", T.LongType()),
        T.StructField("building_code", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("energy", T.DoubleType()),
        T.StructField("t2m", T.DoubleType()),
        T.StructField("t2m_min", T.DoubleType()),
        T.StructField("t2m_max", T.DoubleType()),
        T.StructField("rh2m", T.DoubleType()),
        T.StructField("allsky", T.DoubleType()),
        T.StructField("hdd18_3", T.DoubleType()),
        T.StructField("cdd0", T.DoubleType()),
        T.StructField("cdd10", T.DoubleType()),
        T.StructField("holiday", T.IntegerType()),
        T.StructField("wind_speed", T.DoubleType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)

READING_COLUMNS = [f.name for f in READING_SCHEMA.fields]

# Clean readings keep every feed column, with the text time replaced by ts.
CLEAN_COLUMNS = [("ts" if c == "date" else c) for c in READING_COLUMNS]

# Measures checked by the outlier filter, in the order the passes run.
MEASURES = [
    "energy",
    "t2m",
    "t2m_min",
    "t2m_max",
    "rh2m",
    "allsky",
    "hdd18_3",
    "cdd0",
    "cdd10",
    "wind_speed",
]

# Columns a clean row must have (not NULL, not NaN), in the order a
# quarantine reason names the first missing one.
REQUIRED_VALUES = MEASURES + ["holiday"]

# Inputs of the base model, in vector order.
MODEL_INPUTS = [
    "energy_ma_3",
    "energy_lag1",
    "energy_lag2",
    "energy_std_3",
    "holiday",
    "hdd18_3",
    "temp_avg",
]

# The window features a feature row must carry.
WINDOW_FEATURES = ["energy_lag1", "energy_lag2", "energy_ma_3", "energy_std_3"]

# Season labels as the models were trained on them ('fall' is lower case).
SEASON_LABELS = ["Spring", "Summer", "fall", "Winter"]

# Day-period labels by hour: 0-5, 6-11, 12-17, 18-23.
DAY_PERIOD_LABELS = ["night", "morning", "afternoon", "evening"]

# File-name prefix of the hourly feed's delivered files.
HOURLY_FILE_PREFIX = "feeds/hourly/"

# A delivered line is identified by its file and line number.
LINE_KEY = ["file_name", "line_no"]

# Order of a series: reading time, then delivery position.
SERIES_ORDER = ["ts", "file_name", "line_no"]

FEED_TABLES = {"hourly": "meter_readings", "legacy": "legacy_readings"}
