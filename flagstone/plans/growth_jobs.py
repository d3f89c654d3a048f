"""Named jobs on how the business grows: attribution, retention, segments, forecasts and experiments.

Jobs that write reports put them under a fresh folder inside the session's shared
checkpoint folder unless an ``out_dir`` is given.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flagstone.functions.dates import lenient_timestamp
from flagstone.functions.numeric import lenient_double
from flagstone.operators import attribution, forecast, segments
from flagstone.session import scratch_path
from flagstone.sources.tables import read_table


def channel_roi_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each channel's way from impressions to won deals by last touch, with cost per win and return on spend."""
    return attribution.channel_report(read_table(spark, data_dir, "funnel_stages"), read_table(spark, data_dir, "campaigns"))


def win_odds_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each channel and customer segment multiplies the odds that a decided lead is won."""
    leads = attribution.leads_by_last_touch(read_table(spark, data_dir, "funnel_stages"), read_table(spark, data_dir, "campaigns"))
    accounts = read_table(spark, data_dir, "accounts").groupBy("customer_id").agg(F.min(F.lower(F.trim("segment"))).alias("segment"))
    segment = F.coalesce(F.nullif("segment", F.lit("")), F.lit("unknown")).alias("segment")
    decided = leads.where("ended = 1").join(accounts, "customer_id", "left").select("channel", segment, "wins")
    return attribution.outcome_odds(decided, ["channel", "segment"], "wins")


def account_segments(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Four segments of account rows by spend, visits and mean minutes of use; writes a summary of each."""
    usage = read_table(spark, data_dir, "usage_daily").where("active_minutes >= 0").groupBy("customer_id").agg(F.avg("active_minutes").alias("minutes"))
    rows = read_table(spark, data_dir, "account_metrics").select("row_id", "customer_id", lenient_double("monthly_spend").alias("spend"), lenient_double("visits_30d").alias("visits"))
    rows = rows.where("spend >= 0 and visits >= 0").join(usage, "customer_id")
    features = ["spend", "visits", "minutes"]
    found = segments.segment(rows.withColumns({f"log_{c}": F.log1p(c) for c in features}), [f"log_{c}" for c in features], order="spend")
    summary = found.groupBy("cluster").agg(F.count("*").alias("size"), *[F.avg(c).alias(f"mean_{c}") for c in features])
    summary.coalesce(1).write.parquet(f"{out_dir or scratch_path(spark, 'segments')}/summary")
    return found.select("row_id", "cluster", "distance")


def page_sessions_forecast(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every page's daily sessions four weeks ahead by the better of two models; writes the error of each."""
    traffic = read_table(spark, data_dir, "web_traffic").select("page_id", F.to_date(lenient_timestamp("visit_date")).alias("day"), lenient_double("sessions").alias("sessions"))
    daily = traffic.where("day is not null and sessions is not null").groupBy("page_id", "day").agg(F.avg("sessions").alias("sessions"))
    found, errors = forecast.forecast_series(daily, "page_id", "day", "sessions")
    errors.write.parquet(f"{out_dir or scratch_path(spark, 'forecast')}/errors")
    return found


def usage_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many accounts of each signup month are active in it and every later month, months without any included."""
    accounts = read_table(spark, data_dir, "accounts").select("customer_id", F.trunc("signup_date", "month").alias("cohort"))
    usage = read_table(spark, data_dir, "usage_daily").select("customer_id", F.trunc("date", "month").alias("month"), "active_minutes")
    last = usage.agg(F.max("month")).first()[0]
    active = usage.where("active_minutes > 0").select("customer_id", "month").distinct().join(accounts, "customer_id").where("month >= cohort")
    active = active.groupBy("cohort", "month").agg(F.count("*").alias("active_accounts"))
    grid = accounts.groupBy("cohort").agg(F.count("*").alias("accounts")).where(F.col("cohort") <= F.lit(last))
    grid = grid.select("*", F.explode(F.sequence("cohort", F.lit(last), F.expr("interval 1 month"))).alias("month"))
    months = F.months_between("month", "cohort").cast("int").alias("months_since")
    n = F.coalesce("active_accounts", F.lit(0).cast("long"))
    return grid.join(active, ["cohort", "month"], "left").select("cohort", months, "accounts", n.alias("active_accounts"), (n / F.col("accounts")).alias("retention"))


def account_facts_build(spark: SparkSession, data_dir: str, as_of: str = "2024-12-31", days: int = 30) -> DataFrame:
    """One wide row per account with its usage, survey and sales facts as of a day."""
    end = F.lit(as_of).cast("date")
    usage = read_table(spark, data_dir, "usage_daily").where(F.col("date") <= end).distinct()
    recent, active = F.col("date") > F.date_sub(end, days), F.col("active_minutes") > 0

    def recent_sum(name: str) -> Column:
        return F.sum(F.when(recent & (F.col(name) >= 0), F.col(name)))

    used = usage.groupBy("customer_id").agg(
        F.max(F.when(active, F.col("date"))).alias("last_active"), recent_sum("sessions").alias("visits_30d"), recent_sum("active_minutes").alias("minutes_30d"),
        F.count_distinct(F.when(recent & active, F.col("date"))).alias("active_days_30d"))
    surveys = read_table(spark, data_dir, "nps_responses").where("score is not null")
    surveys = surveys.groupBy("customer_id").agg(F.max_by("score", F.struct("survey_date", "response_id")).alias("nps_score"))
    won = read_table(spark, data_dir, "funnel_stages").where("is_won").distinct().groupBy("customer_id").agg(F.sum("amount").alias("won_amount"))
    out = read_table(spark, data_dir, "accounts").select("customer_id", F.lower(F.trim("plan_type")).alias("plan_type"))
    for facts in (used, surveys, won):
        out = out.join(facts, "customer_id", "left")
    out = out.fillna(0, ["visits_30d", "minutes_30d", "active_days_30d", "won_amount"])
    return out.select("customer_id", "plan_type", "last_active", "visits_30d", "minutes_30d", "active_days_30d", F.col("nps_score").cast("int"), "won_amount")


def two_sided_p(z: pd.Series) -> pd.Series:
    """Probability of a standard normal value at least as far from 0."""
    return z.map(lambda x: math.erfc(abs(x) / math.sqrt(2)), na_action="ignore")


def conversion_lift(signups: DataFrame) -> DataFrame:
    """Conversion of customers who started on a trial against those who did not, over all and per channel.

    A customer's rows are one unit; customers with rows of both kinds are left out.
    """
    scopes = F.array(F.struct(F.lit(True).alias("every"), F.lit("all").alias("scope")), F.struct(F.lit(False).alias("every"), F.coalesce("channel", F.lit("none")).alias("scope")))
    rows = signups.select("customer_id", "is_trial", "converted_to_paid", F.inline(scopes))
    units = rows.groupBy("every", "scope", "customer_id").agg(F.bool_and("is_trial").alias("trial"), F.bool_or("is_trial").alias("any_trial"), F.bool_or("converted_to_paid").cast("long").alias("converted"))
    control = ~F.col("any_trial")
    out = units.groupBy("every", "scope").agg(
        F.count_if("trial").alias("n_trial"), F.count_if(control).alias("n_control"),
        F.avg(F.when(F.col("trial"), F.col("converted"))).alias("rate_trial"), F.avg(F.when(control, F.col("converted"))).alias("rate_control"),
        F.avg(F.when(F.col("trial") | control, F.col("converted"))).alias("rate"))

    def variance(rate: str, n: str) -> Column:
        return F.try_divide(F.col(rate) * (1 - F.col(rate)), F.col(n))

    out = out.withColumn("diff", F.col("rate_trial") - F.col("rate_control"))
    margin = 1.96 * F.sqrt(variance("rate_trial", "n_trial") + variance("rate_control", "n_control"))
    z = F.try_divide("diff", F.sqrt(variance("rate", "n_trial") + variance("rate", "n_control")))
    return out.select("scope", "n_trial", "n_control", "rate_trial", "rate_control", "diff", F.try_divide("diff", "rate_control").alias("lift"),
                      (F.col("diff") - margin).alias("ci_low"), (F.col("diff") + margin).alias("ci_high"), F.pandas_udf(two_sided_p, "double")(z).alias("p_value"))


def trial_conversion_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether starting on a trial changes conversion to paid, overall and per channel."""
    return conversion_lift(read_table(spark, data_dir, "signups"))
