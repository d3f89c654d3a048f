"""Forecasts of many daily series by the better of two baseline models.

Both models come from sums per series and weekday that Spark adds up in one pass:
``seasonal_naive`` repeats the last value of the weekday, ``trend_season`` is the
least-squares fit of one slope and a level for each weekday.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _sums(prefix: str, used: Column) -> list[Column]:
    """Sums of the days for which ``used`` holds: their number, of x and y (days and values), and the last value."""
    x, y = F.when(used, F.col("x")), F.when(used, F.col("y"))
    return [F.count(y).alias(f"{prefix}n"), F.avg(x).alias(f"{prefix}x"), F.avg(y).alias(f"{prefix}y"),
            F.coalesce(F.covar_pop(x, y), F.lit(0.0)).alias(f"{prefix}xy"), F.coalesce(F.var_pop(x), F.lit(0.0)).alias(f"{prefix}xx"), F.max_by(y, x).alias(f"{prefix}last")]


def _trend(prefix: str, x: Column, series: Window) -> Column:
    """The fitted value at ``x``: the slope within weekdays, pooled over all seven, through the weekday's mean."""
    n = F.col(f"{prefix}n")
    slope = F.try_divide(F.sum(n * F.col(f"{prefix}xy")).over(series), F.sum(n * F.col(f"{prefix}xx")).over(series))
    return F.col(f"{prefix}y") + slope * (x - F.col(f"{prefix}x"))


def forecast_series(values: DataFrame, key: str, day: str, value: str, horizon: int = 28) -> tuple[DataFrame, DataFrame]:
    """Forecasts for the ``horizon`` days after each series' last, and the error of each model per series.

    ``values`` has one row per series and day with a value.  The models are fitted
    without the last ``horizon`` days and compared by their mean absolute error on them;
    the better one, ``seasonal_naive`` on a tie, is fitted again on all days.  A series
    needs two days of every weekday before the test.
    """
    series = Window.partitionBy("key")
    rows = values.select(F.col(key).alias("key"), F.col(day).alias("day"), F.col(value).alias("y")).withColumn("last_day", F.max("day").over(series))
    rows = rows.withColumn("x", F.date_diff("day", "last_day")).withColumn("weekday", F.weekday("day"))
    early = F.col("x") <= -horizon
    fits = rows.groupBy("key", "last_day", "weekday").agg(*_sums("early_", early), *_sums("", F.lit(True)))
    fits = fits.withColumn("days", F.count_if(F.col("early_n") >= 2).over(series)).where("days = 7")

    # Models are linear, so the value at day 0 and one day later give them everywhere.
    zero, one = F.lit(0), F.lit(1)
    fits = fits.select("key", "last_day", "weekday", "early_last", "last", *[
        _trend(prefix, x, series).alias(f"{prefix}{name}") for prefix in ("early_", "") for name, x in (("at0", zero), ("at1", one))])
    tested = rows.where(~early).select("key", "weekday", "x", "y").join(fits, ["key", "weekday"])
    trend = F.col("early_at0") + F.col("x") * (F.col("early_at1") - F.col("early_at0"))
    errors = tested.groupBy("key").agg(F.avg(F.abs(F.col("y") - F.col("early_last"))).alias("naive"), F.avg(F.abs(F.col("y") - trend)).alias("trend"))

    ahead = fits.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("x")).withColumn("day", F.date_add("last_day", F.col("x")))
    ahead = ahead.where(F.weekday("day") == F.col("weekday")).join(errors, "key")
    naive = F.col("naive") <= F.col("trend")
    forecasts = ahead.select(
        F.col("key").alias(key), "day", F.when(naive, "seasonal_naive").otherwise("trend_season").alias("model"),
        F.when(naive, F.col("last")).otherwise(F.col("at0") + F.col("x") * (F.col("at1") - F.col("at0"))).alias("forecast"),
        F.least("naive", "trend").alias("mae"), F.greatest("naive", "trend").alias("other_mae"),
    )
    report = errors.select(F.col("key").alias(key), F.inline(F.array(*[F.struct(F.lit(m).alias("model"), F.col(c).alias("mae")) for m, c in (("seasonal_naive", "naive"), ("trend_season", "trend"))])))
    return forecasts, report
