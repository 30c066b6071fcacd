"""Temperature features from the daily minimum and maximum."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def temp_diff(t_max: str = "t2m_max", t_min: str = "t2m_min") -> Column:
    """Daily temperature range."""
    return F.col(t_max) - F.col(t_min)


def temp_avg(t_max: str = "t2m_max", t_min: str = "t2m_min") -> Column:
    """Midpoint of the daily minimum and maximum (not the hourly t2m)."""
    return (F.col(t_max) + F.col(t_min)) / 2
