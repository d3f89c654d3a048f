"""Lists of numbers as integer matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Integers beyond this size are cut to it, as they have no exact products in 64 bits anyway.
LARGEST = float(1 << 62)


def is_finite(vector: str) -> Column:
    """Whether a list of numbers is not null and holds no null, NaN or infinite component."""
    return F.coalesce(F.expr(f"not exists({vector}, x -> x is null or isnan(x) or abs(x) = double('inf'))"), F.lit(False))


def scaled_floor(column: pa.Array, scale: float, width: int | None = None) -> np.ndarray:
    """``floor(scale * x)`` of all components, a row per list; shorter lists are filled up with zeros to ``width``."""
    sizes = column.value_lengths().to_numpy().astype(np.int64)
    width = int(sizes.max(initial=0)) if width is None else width
    out = np.zeros((len(column), width), np.int64)
    values = np.floor(column.flatten().to_numpy().astype(np.float64) * scale)
    row = np.repeat(np.arange(len(column)), sizes)
    out[row, np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = np.clip(values, -LARGEST, LARGEST)
    return out
