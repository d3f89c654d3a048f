"""Time-series building blocks that run entirely in Spark.

* ``parse_time`` - lenient timestamp and day of a time column;
* ``daily_mean`` - the per-day mean series the time detectors fit (absent
  days are not filled);
* ``day_rows`` - the row that represents each day in a flag (earliest parsed
  time, then smallest row id);
* ``ar1_residual_flags`` - least-squares AR(1) residual flags, one series per
  group and column, with the fit done by ``regr_slope``/``regr_intercept``.

Series work is keyed by the series columns and the day, so one series is at
most one row per calendar day however many raw rows feed it.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flagstone.functions.dates import lenient_timestamp
from flagstone.functions.numeric import lenient_double, round_even
from flagstone.schema import as_flags

ARIMA_LABEL = "timeseries.fable.ARIMA_resid"


def parse_time(df: DataFrame, time_col: str) -> DataFrame:
    """Add ``_ts`` (timestamp, a date alone is midnight) and ``_day`` for ``time_col``."""
    dtype = dict(df.dtypes)[time_col]
    if dtype in ("timestamp", "timestamp_ntz", "date"):
        ts = F.col(time_col).cast("timestamp")
    else:
        ts = lenient_timestamp(F.col(time_col).cast("string"))
    return df.withColumn("_ts", ts).withColumn("_day", F.to_date("_ts"))


def daily_mean(
    df: DataFrame, time_col: str, value_cols: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Long form ``(by..., columns, day, y, n_rows)``: per-day mean of non-null values.

    Days whose mean is null are dropped; days with no rows never appear.
    """
    t = parse_time(df, time_col).where(F.col("_day").isNotNull())
    t = t.select(*by, "_day", *[lenient_double(c).alias(c) for c in value_cols])
    long = t.unpivot([*by, "_day"], list(value_cols), "columns", "x")
    g = long.groupBy(*by, "columns", "_day").agg(
        F.avg("x").alias("y"), F.count(F.lit(1)).alias("n_rows")
    )
    return g.where(F.col("y").isNotNull()).withColumnRenamed("_day", "day")


def day_rows(df: DataFrame, time_col: str, row_key: str = "row_id", by: Sequence[str] = ()) -> DataFrame:
    """Per (group, day): ``row_index`` of the earliest parsed row, ties to the smaller id."""
    t = parse_time(df, time_col).where(F.col("_day").isNotNull())
    g = t.groupBy(*by, "_day").agg(
        F.min(F.struct(F.col("_ts"), F.col(row_key).cast("long").alias("r"))).alias("_m")
    )
    return g.select(*by, F.col("_day").alias("day"), F.col("_m.r").alias("row_index"))


def ar1_residuals(series: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Least-squares AR(1) residuals per series of ``(by..., columns, day, y)``.

    Fits ``y_t = c + phi y_(t-1)`` over consecutive entries of series with at
    least 10 days; returns ``(by..., columns, day, resid, s)`` where ``s`` is
    the sample standard deviation of the series' residuals.  Rows with a null in
    ``by`` belong to no series.
    """
    keys = [*by, "columns"]
    # A series has at most one row per calendar day; everything about it is computed where it was sorted once.
    whole = Window.partitionBy(*keys)
    known = [F.col(k).isNotNull() for k in by]
    lagged = (series.where(reduce(and_, known)) if known else series).select(
        *keys, "day", "y", F.lag("y").over(whole.orderBy("day")).alias("y_prev")
    )
    fit = lagged.select(
        *keys, "day", "y", "y_prev", F.count(F.lit(1)).over(whole).alias("_len"),
        F.regr_slope("y", "y_prev").over(whole).alias("phi"), F.regr_intercept("y", "y_prev").over(whole).alias("c"),
    )
    res = fit.where((F.col("_len") >= 10) & F.col("y_prev").isNotNull()).select(
        *keys, "day", (F.col("y") - F.col("c") - F.col("phi") * F.col("y_prev")).alias("resid")
    )
    return res.select(*keys, "day", "resid", F.stddev_samp("resid").over(whole).alias("s"))


def ar1_residual_flags(
    series: DataFrame, by: Sequence[str] = (), threshold: float = 3.0, high: float = 4.0
) -> DataFrame:
    """Days whose standardized AR(1) residual ``|e / s|`` is at least ``threshold``.

    Returns ``(by..., columns, day, detector, score, severity, notes)``.
    """
    keys = [*by, "columns"]
    r = ar1_residuals(series, by).where((F.col("s") > 0) & F.col("s").isNotNull())
    z = round_even(F.abs(F.col("resid") / F.col("s")), 3)
    out = r.where(z >= F.lit(float(threshold)))
    return out.select(
        *keys,
        "day",
        F.lit(ARIMA_LABEL).alias("detector"),
        z.alias("score"),
        F.when(z >= F.lit(float(high)), "high").otherwise("medium").alias("severity"),
        F.lit(f"std resid >= {threshold:g}").alias("notes"),
    )


def attach_rows(day_flags: DataFrame, rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Map day-level flags to the row that represents each day (flag schema)."""
    j = day_flags.join(rows, [*by, "day"])
    return as_flags(j, *by)
