"""Monthly key figures of the business per customer segment."""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN, EVERY = "unknown", "all"


def label(column: str) -> Column:
    """A category in lower case without spaces around it, ``unknown`` if null or empty."""
    return F.coalesce(F.nullif(F.lower(F.trim(column)), F.lit("")), F.lit(UNKNOWN))


def month_of(column: str) -> Column:
    return F.trunc(column, "month").alias("month")


def monthly_kpis(accounts: DataFrame, usage: DataFrame, funnel: DataFrame, surveys: DataFrame, first: date, last: date) -> DataFrame:
    """One row per month from ``first`` to ``last`` and segment, also without activity, and one per month for ``all``.

    Facts are reduced to one row per month and account or lead before they meet the
    accounts.  Every figure is a sum over segments, so ``all`` is added up from them.
    Repeated rows count once; facts without a known account are ``unknown``.
    """
    segments = accounts.groupBy("customer_id").agg(F.min(label("segment")).alias("segment"))
    score = F.col("score")
    won = funnel.where("stage = 'won'").distinct().groupBy("lead_id", month_of("stage_date")).agg(F.min("customer_id").alias("customer_id"), F.sum("amount").alias("revenue"))
    answers = surveys.where(score.between(0, 10)).distinct().groupBy("customer_id", month_of("survey_date")).agg(
        F.count("*").alias("responses"), (F.count_if(score >= 9) - F.count_if(score <= 6)).alias("balance"))
    facts = {
        "signups": accounts.distinct().select("customer_id", month_of("signup_date"), F.lit(1).alias("signups")),
        "active_accounts": usage.where("active_minutes > 0").select("customer_id", month_of("date")).distinct().withColumn("active_accounts", F.lit(1)),
        "wins": won.withColumn("wins", F.lit(1)),
        "responses": answers,
    }
    sums = ("signups", "active_accounts", "wins", "revenue", "responses", "balance")
    parts = [rows.where(F.col("month").between(F.lit(first), F.lit(last))).join(segments, "customer_id", "left")
             .groupBy("month", F.coalesce("segment", F.lit(UNKNOWN)).alias("segment")).agg(*[F.sum(c).alias(c) for c in sums if c in rows.columns])
             for rows in facts.values()]
    months = F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("interval 1 month"))).alias("month")
    grid = segments.select("segment").union(accounts.sparkSession.createDataFrame([(UNKNOWN,)], "segment string")).distinct().select("segment", months)
    found = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [grid, *parts])
    scopes = F.explode(F.array("segment", F.lit(EVERY))).alias("scope")
    totals = found.select("*", scopes).groupBy("month", "scope").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in sums])
    return totals.select("month", F.col("scope").alias("segment"), "signups", "active_accounts", "wins", F.col("revenue").cast("double"), "responses",
                         F.try_divide(100 * F.col("balance"), "responses").alias("nps"))
