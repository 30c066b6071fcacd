"""Column-to-column functions, all built from Spark's JVM-side expressions."""

from loadcast.functions.calendar import (
    calendar_columns,
    day_of_week,
    day_period,
    hour_of_day,
    is_weekend,
    month_of_year,
    reading_date,
    season,
    year_of,
)
from loadcast.functions.keyed_random import gaussian_noise, keyed_normal, keyed_uniform
from loadcast.functions.timeparse import parse_reading_time
from loadcast.functions.weather import temp_avg, temp_diff

__all__ = [
    "calendar_columns",
    "day_of_week",
    "day_period",
    "gaussian_noise",
    "hour_of_day",
    "is_weekend",
    "keyed_normal",
    "keyed_uniform",
    "month_of_year",
    "parse_reading_time",
    "reading_date",
    "season",
    "temp_avg",
    "temp_diff",
    "year_of",
]
