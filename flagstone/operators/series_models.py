"""Model-based time-series detectors, many series per Spark task.

Spark first reduces raw rows to per-day means (``timeseries.daily_mean``),
so a series is at most one row per calendar day however many rows feed it,
and many series (pages, accounts) spread over the cluster by their keys.
Tasks take series in batches, and a small NumPy kernel fits those of equal
length together:

* seasonal-trend decomposition with loess (Cleveland et al. 1990) at period
  7, or piecewise medians for the trend (``twitter`` method); the normal
  band is ``Q1 - f IQR .. Q3 + f IQR`` of the remainder with ``f = 0.15 /
  alpha``.

The kernel is a re-derivation from the paper; numbers are not claimed to match
any other implementation digit for digit.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagstone.operators.timeseries import attach_rows, daily_mean, day_rows

PERIOD = 7
# Values that are decomposed together, so that a task's arrays stay small.
BLOCK_VALUES = 250_000


def seasonal_label(method: str) -> str:
    return f"timeseries.anomalize.{method}"


# ---------------------------------------------------------------------------
# Numerical kernels (pure NumPy; series of equal length lie along the last axis)


def _loess_weights(x: np.ndarray, span: int) -> np.ndarray:
    """Local-linear loess at points ``x`` as a matrix: row i weighs all values for the fit at ``x[i]``."""
    n = len(x)
    q = int(max(2, min(span, n)))
    d = np.abs(x[None, :] - x[:, None])
    h = np.maximum(np.partition(d, q - 1, axis=1)[:, q - 1], 1e-12) * max(1.0, span / n)
    w = np.clip(1 - (d / (h[:, None] * 1.000001)) ** 3, 0, None) ** 3
    w /= w.sum(1, keepdims=True)
    mx = w @ x
    dx = x[None, :] - mx[:, None]
    vx = (w * dx * dx).sum(1)
    slope = np.where(vx > 0, (x - mx) / np.where(vx > 0, vx, 1.0), 0.0)
    return w * (1 + slope[:, None] * dx)


@lru_cache(maxsize=32)
def _even_weights(n: int, span: int) -> np.ndarray:
    return _loess_weights(np.arange(n, dtype=float), span)


def _loess(y: np.ndarray, span: int, x: np.ndarray | None = None) -> np.ndarray:
    """Local-linear loess with tricube weights over the ``span`` nearest points.

    The weights depend on positions alone.  At even positions the nearest points form
    one window, whose weights are the same for every position but those near the ends.
    """
    n = y.shape[-1]
    q = int(max(2, min(span, n)))
    if x is not None:
        return y @ _loess_weights(np.asarray(x, dtype=float), span).T
    if q == n:
        return y @ _even_weights(n, span).T
    w = _even_weights(q, q)
    mid = (q - 1) // 2
    inner = np.apply_along_axis(np.correlate, -1, y, w[mid], "valid")
    return np.concatenate([y[..., :q] @ w[:mid].T, inner, y[..., -q:] @ w[mid + 1 :].T], axis=-1)


def _moving_average(y: np.ndarray, k: int) -> np.ndarray:
    n = y.shape[-1] - k + 1
    return sum(y[..., i : i + n] for i in range(k)) / k


def stl(y: np.ndarray, period: int = PERIOD, trend_span: int | None = None, inner: int = 2) -> tuple[np.ndarray, np.ndarray]:
    """Seasonal and trend components of ``y`` (remainder = y - season - trend)."""
    n = y.shape[-1]
    trend = np.zeros(y.shape)
    season = np.zeros(y.shape)
    nt = trend_span or int(min(n, max(period + 1, 91)))
    if nt % 2 == 0:
        nt += 1
    for _ in range(inner):
        detr = y - trend
        cycle = np.empty(y.shape)
        for phase in range(min(period, n)):
            part = detr[..., phase::period]
            m = part.shape[-1]
            cycle[..., phase::period] = _loess(part, max(7, m)) if m > 2 else part.mean(-1, keepdims=True)
        if n >= 2 * period + 3:
            low = _moving_average(_moving_average(_moving_average(cycle, period), period), 3)
            pad = (n - low.shape[-1]) // 2
            low = np.pad(low, [(0, 0)] * (y.ndim - 1) + [(pad, n - low.shape[-1] - pad)], mode="edge")
            low = _loess(low, nt)
        else:
            low = cycle.mean(-1, keepdims=True)
        season = cycle - low
        trend = _loess(y - season, nt)
    return season, trend


def median_trend(y: np.ndarray, span: int) -> np.ndarray:
    """Piecewise-median trend over consecutive blocks of ``span`` points."""
    out = np.empty(y.shape)
    for s in range(0, y.shape[-1], span):
        out[..., s : s + span] = np.median(y[..., s : s + span], axis=-1, keepdims=True)
    return out


def components(y: np.ndarray, method: str = "stl", alpha: float = 0.05) -> dict[str, np.ndarray]:
    """Season, trend, remainder, normal band and anomaly mark for every point of every series."""
    if method == "twitter":
        trend = median_trend(y, max(PERIOD * 2, min(y.shape[-1], 91)))
        season, _ = stl(y - trend, PERIOD, inner=1)
    else:
        season, trend = stl(y, PERIOD)
    rem = y - season - trend
    q1, q3 = np.quantile(rem, [0.25, 0.75], axis=-1, keepdims=True)
    f = 0.15 / alpha
    lo, hi = q1 - f * (q3 - q1), q3 + f * (q3 - q1)
    return {
        "observed": y,
        "season": season,
        "trend": trend,
        "remainder": rem,
        "remainder_l1": np.broadcast_to(lo, y.shape),
        "remainder_l2": np.broadcast_to(hi, y.shape),
        "recomposed_l1": season + trend + lo,
        "recomposed_l2": season + trend + hi,
        "anomaly": (rem < lo) | (rem > hi),
    }


def decompose(y: np.ndarray, method: str = "stl", alpha: float = 0.05) -> pd.DataFrame:
    """``components`` of one series, a row for every point."""
    return pd.DataFrame(components(np.asarray(y, dtype=float), method, alpha))


def _series(df: DataFrame, time_col: str, value_cols: Sequence[str], by: Sequence[str]) -> DataFrame:
    return daily_mean(df, time_col, value_cols, by).select(*by, "columns", "day", "y")


def seasonal_decompose(
    df: DataFrame,
    time_col: str,
    value_cols: Sequence[str],
    method: str = "stl",
    alpha: float = 0.05,
    by: Sequence[str] = (),
    min_points: int = 10,
    only_anomalies: bool = False,
) -> DataFrame:
    """Every daily mean with its season, trend, remainder, band and anomaly mark; ``only_anomalies`` returns marked ones alone."""
    keys = [*by, "columns"]
    series = _series(df, time_col, value_cols, by)
    key_types = dict(series.dtypes)
    schema = ", ".join(f"`{k}` {key_types[k]}" for k in keys) + (
        ", day date, observed double, season double, trend double, remainder double, remainder_l1 double,"
        " remainder_l2 double, recomposed_l1 double, recomposed_l2 double, anomaly boolean"
    )
    # A series has at most one point per calendar day, so its arrays are short.
    points = series.repartition(*keys).groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct("day", "y"))).alias("_points"))
    points = points.where(F.size("_points") >= min_points).select(*keys, F.col("_points.day").alias("_days"), F.col("_points.y").alias("_values"))

    def kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            days, values = batch.column(len(keys)), batch.column(len(keys) + 1)
            starts, lengths = values.offsets.to_numpy()[:-1], np.diff(values.offsets.to_numpy())
            flat = values.values.to_numpy(zero_copy_only=False)
            for n in np.unique(lengths):
                alike = np.flatnonzero(lengths == n)
                step = max(1, BLOCK_VALUES // int(n))
                for at in (alike[i : i + step] for i in range(0, len(alike), step)):
                    spots = starts[at][:, None] + np.arange(n)
                    found = components(flat[spots], method, alpha)
                    keep = found["anomaly"] if only_anomalies else np.ones(spots.shape, dtype=bool)
                    owner = pa.array(at[np.nonzero(keep)[0]])
                    columns = [batch.column(i).take(owner) for i in range(len(keys))]
                    columns += [days.values.take(pa.array(spots[keep])), *[pa.array(v[keep]) for v in found.values()]]
                    yield pa.RecordBatch.from_arrays(columns, [*keys, "day", *found])

    return points.mapInArrow(kernel, schema)


def seasonal_flags(
    df: DataFrame,
    time_col: str,
    value_cols: Sequence[str],
    row_key: str = "row_id",
    method: str = "stl",
    alpha: float = 0.05,
    by: Sequence[str] = (),
) -> DataFrame:
    """Days whose remainder leaves the normal band, attached to their representative rows."""
    dec = seasonal_decompose(df, time_col, value_cols, method, alpha, by, only_anomalies=True)
    day_flags = dec.select(
        *by, "columns", "day",
        F.lit(seasonal_label(method)).alias("detector"),
        F.lit(None).cast("double").alias("score"),
        F.lit("medium").alias("severity"),
        F.format_string("alpha=%.3f", F.lit(float(alpha))).alias("notes"),
    )
    if row_key is None:
        return day_flags
    return attach_rows(day_flags, day_rows(df, time_col, row_key, by), by)
