"""What open deals are likely to bring, judged at every month end by what was known then."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def deal_states(funnel: DataFrame, first: date, last: date) -> DataFrame:
    """How each lead stands at every month end from ``first`` to ``last``, as runs of months in which nothing changes.

    Columns: ``lead_id``, ``since`` and ``until`` (month ends, both included), ``customer_id``
    (the smallest so far), ``closed``, ``won_rows`` and ``won_amount`` so far, and
    ``brought``, the amount of all its won rows, later ones included.  Repeated rows count once.
    """
    won = F.col("stage") == "won"
    # With a lead's rows in one place, none of the following steps moves them again.
    rows = funnel.where("stage_date is not null").repartition("lead_id").distinct()
    month = F.greatest(F.last_day("stage_date"), F.lit(first))
    months = rows.groupBy("lead_id", month.alias("since")).agg(
        F.min("customer_id").alias("customer_id"), F.max(F.col("stage").isin("won", "lost")).alias("closed"),
        F.count_if(won).alias("won_rows"), F.coalesce(F.sum(F.when(won, F.col("amount"))), F.lit(0.0)).alias("won_amount"))
    ordered = Window.partitionBy("lead_id").orderBy("since")
    so_far = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    until = F.least(F.last_day(F.add_months(F.lead("since").over(ordered), -1)), F.lit(last))
    states = months.select(
        "lead_id", "since", until.alias("until"), F.min("customer_id").over(so_far).alias("customer_id"), F.max("closed").over(so_far).alias("closed"),
        F.sum("won_rows").over(so_far).alias("won_rows"), F.sum("won_amount").over(so_far).alias("won_amount"),
        F.sum("won_amount").over(Window.partitionBy("lead_id")).alias("brought"))
    return states.where(F.col("since") <= F.lit(last))


def open_deals(states: DataFrame, groups: list[str]) -> DataFrame:
    """Per month end and group with open deals: their number, the group's record so far, the forecast it gives and what they brought.

    ``states`` are those of :func:`deal_states` with the columns ``groups`` added.
    """
    ends = F.explode(F.sequence(F.trunc("since", "month"), F.trunc("until", "month"), F.expr("interval 1 month")))
    is_open, won = ~F.col("closed"), F.col("won_rows") > 0
    out = states.withColumn("month_end", ends).withColumn("month_end", F.last_day("month_end")).groupBy("month_end", *groups).agg(
        F.count_if(is_open).alias("open_deals"),
        F.avg(F.when(F.col("closed"), won.cast("double"))).alias("win_rate"),
        F.try_divide(F.sum("won_amount"), F.sum("won_rows")).alias("deal_size"),
        F.coalesce(F.sum(F.when(is_open, F.col("brought"))), F.lit(0.0)).alias("actual"))
    forecast = F.when(F.col("win_rate") == 0, 0.0).otherwise(F.col("open_deals") * F.col("win_rate") * F.col("deal_size"))
    return out.where("open_deals > 0").select("month_end", *groups, "open_deals", "win_rate", "deal_size", forecast.alias("forecast"), "actual")


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Forecast, actual revenue and their difference per month end, and over all of them in a row without one; groups without a forecast are left out."""
    totals = forecasts.where("forecast is not null").rollup("month_end").agg(F.count("*").alias("groups"), F.sum("forecast").alias("forecast"), F.sum("actual").alias("actual"), F.avg(F.abs(F.col("forecast") - F.col("actual"))).alias("mean_absolute_error"))
    return totals.withColumn("error", F.col("forecast") - F.col("actual"))
