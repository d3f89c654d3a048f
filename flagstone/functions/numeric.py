"""Numeric column expressions shared by detectors and profiles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F



def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lenient_double(c: str | Column) -> Column:
    """Cast to double; unparseable text and NaN become null."""
    return F.nanvl(_col(c).try_cast("double"), F.lit(None).cast("double"))


def round_even(c: str | Column, places: int) -> Column:
    """Round half to even at ``places`` decimals (``rint`` of the scaled value)."""
    scale = float(10**places)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale)


def is_finite(c: str | Column) -> Column:
    c = _col(c)
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf")))
