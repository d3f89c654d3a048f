"""Lenient date and timestamp parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted text forms of a visit date, tried in this order; a date alone is midnight.
VISIT_DATE_FORMATS = ["yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd", "yyyy/MM/dd"]


def lenient_timestamp(c: str | Column, formats: list[str] | None = None) -> Column:
    """Parse text into a timestamp with the first format that fits, else null."""
    c = F.trim(F.col(c) if isinstance(c, str) else c)
    fmts = formats or VISIT_DATE_FORMATS
    return F.coalesce(*[F.try_to_timestamp(c, F.lit(f)) for f in fmts])


def coerce_time(c: str | Column, data_type: str) -> Column:
    """A timestamp view of a time column of any type (text parsed leniently)."""
    c = F.col(c) if isinstance(c, str) else c
    if data_type in ("timestamp", "timestamp_ntz"):
        return c.cast("timestamp")
    if data_type == "date":
        return c.cast("timestamp")
    return lenient_timestamp(c.cast("string"))
