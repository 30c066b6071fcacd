"""Words of a text: runs of anything but ASCII white space."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def words(text: Column) -> Column:
    """The words in order; none for a NULL text."""
    parts = F.split(F.coalesce(text, F.lit("")), r"[\x09-\x0D\x20]+")
    return F.array_remove(parts, "")
