"""Calendar features of a reading time."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def hour_of_day(ts: str | Column = "ts") -> Column:
    return F.hour(_c(ts)).cast("int")


def day_of_week(ts: str | Column = "ts") -> Column:
    """1 = Sunday to 7 = Saturday."""
    return F.dayofweek(_c(ts)).cast("int")


def month_of_year(ts: str | Column = "ts") -> Column:
    return F.month(_c(ts)).cast("int")


def year_of(ts: str | Column = "ts") -> Column:
    return F.year(_c(ts)).cast("int")


def reading_date(ts: str | Column = "ts") -> Column:
    return F.to_date(_c(ts))


def is_weekend(dow: str | Column = "day_of_week") -> Column:
    """1 on Sunday (1) and Saturday (7), else 0."""
    return F.when(_c(dow).isin(1, 7), F.lit(1)).otherwise(F.lit(0)).cast("int")


def day_period(hour: str | Column = "hour") -> Column:
    """Hours 0-5 'night', 6-11 'morning', 12-17 'afternoon', 18-23 'evening'."""
    h = _c(hour)
    return (
        F.when(h < 6, "night")
        .when(h < 12, "morning")
        .when(h < 18, "afternoon")
        .when(h <= 23, "evening")
    )


def season(month: str | Column = "month") -> Column:
    """Months 3-5 'Spring', 6-8 'Summer', 9-11 'fall', 12, 1, 2 'Winter'.

    'fall' is lower case: the trained season coding knows it that way.
    """
    m = _c(month)
    return (
        F.when(m.between(3, 5), "Spring")
        .when(m.between(6, 8), "Summer")
        .when(m.between(9, 11), "fall")
        .when(m.isin(12, 1, 2), "Winter")
    )


def calendar_columns(ts: str = "ts", with_day_period: bool = True) -> dict[str, Column]:
    """All calendar columns of ``ts``, for one ``withColumns`` projection."""
    t = F.col(ts)
    cols = {
        "hour": hour_of_day(t),
        "day_of_week": day_of_week(t),
        "month": month_of_year(t),
        "year": year_of(t),
        "reading_date": reading_date(t),
        "is_weekend": is_weekend(day_of_week(t)),
    }
    if with_day_period:
        cols["day_period"] = day_period(hour_of_day(t))
    cols["season"] = season(month_of_year(t))
    return cols
