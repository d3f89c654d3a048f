"""Named profiling, time-metadata, report and data-quality jobs.

Every job takes ``(spark, data_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flagstone.functions.dates import lenient_timestamp
from flagstone.functions.numeric import lenient_double
from flagstone.operators import profile, ranking, timeseries
from flagstone.operators.multivariate import feature_rows
from flagstone.plans.detection_jobs import ACCOUNTS, TRAFFIC, USAGE_COLUMNS
from flagstone.sources.tables import read_table

# Configured columns of the example run; unknown names are dropped silently.
CONFIGURED_COLUMNS = ["monthly_spend", "visits_30d", "lifetime_value"]


def numeric_column_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns a run works on: configured ones that exist, else every numeric column."""
    am = read_table(spark, data_dir, "account_metrics")
    rows = [("configured", i + 1, c) for i, c in enumerate(profile.numeric_columns(am, CONFIGURED_COLUMNS))]
    rows += [("default", i + 1, c) for i, c in enumerate(profile.numeric_columns(am))]
    return spark.createDataFrame(rows, "case string, position int, column_name string")


def traffic_date_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lenient timestamp and day of every visit_date, with the table-level parse_ok flag."""
    wt = read_table(spark, data_dir, "web_traffic")
    parsed = wt.select("row_id", lenient_timestamp("visit_date").alias("visit_ts"))
    ok = parsed.agg(F.max(F.col("visit_ts").isNotNull()).alias("ok")).first()["ok"]
    return parsed.select("row_id", "visit_ts", F.to_date("visit_ts").alias("day"), F.lit(bool(ok)).alias("parse_ok"))


def spend_numeric_coerce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account spend and visits as doubles; unparseable values and NaN become null."""
    am = read_table(spark, data_dir, "account_metrics")
    return am.select("row_id", lenient_double("monthly_spend").alias("monthly_spend"), lenient_double("visits_30d").alias("visits_30d"))


def complete_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts whose spend and visits are both present, as unscaled feature arrays."""
    return feature_rows(read_table(spark, data_dir, "account_metrics"), ACCOUNTS.numeric_cols, "row_id")


def metrics_numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column profile of account spend and visits."""
    return profile.numeric_profile(read_table(spark, data_dir, "account_metrics"), ACCOUNTS.numeric_cols)


def usage_numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column profile of usage minutes and sessions over every raw row."""
    return profile.numeric_profile(read_table(spark, data_dir, "usage_daily"), USAGE_COLUMNS)


def traffic_time_cadence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time metadata of web_traffic visit dates."""
    return profile.time_cadence(read_table(spark, data_dir, "web_traffic"), "visit_date", TRAFFIC.id_cols)


def usage_cadence_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cadence of each account's usage dates."""
    return profile.cadence_by(read_table(spark, data_dir, "usage_daily"), "customer_id", "date")


def usage_daily_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, mean minutes and mean sessions per usage date."""
    usage = read_table(spark, data_dir, "usage_daily")
    return usage.groupBy("date").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg("active_minutes").cast("double").alias("mean_minutes"),
        F.avg("sessions").cast("double").alias("mean_sessions"),
    )


def traffic_daily_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, mean sessions and mean bounce rate per parsed traffic day."""
    wt = timeseries.parse_time(read_table(spark, data_dir, "web_traffic"), "visit_date")
    return (
        wt.where(F.col("_day").isNotNull())
        .groupBy(F.col("_day").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.avg(lenient_double("sessions")).alias("mean_sessions"),
            F.avg(lenient_double("bounce_rate")).alias("mean_bounce_rate"),
        )
    )


def histogram_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thirty equal-width bins per account numeric column."""
    return profile.histogram_bins(read_table(spark, data_dir, "account_metrics"), ACCOUNTS.numeric_cols, 30)


def boxplot_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles and whiskers per account numeric column."""
    return profile.boxplot_stats(read_table(spark, data_dir, "account_metrics"), ACCOUNTS.numeric_cols)


def metrics_row_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense 1-based positions of accounts ordered by customer_id, signup_date, row_id."""
    am = read_table(spark, data_dir, "account_metrics").select("row_id", "customer_id", "signup_date")
    ranked = ranking.dense_positions(am, ["customer_id", "signup_date", "row_id"], "row_index")
    return ranked.select("row_index", "row_id", "customer_id")


def usage_days_since_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days since each account's first usage date, for every usage row."""
    usage = read_table(spark, data_dir, "usage_daily").select("customer_id", "date", "ingested_at")
    first = usage.groupBy("customer_id").agg(F.min("date").alias("_first"))
    return usage.join(first, "customer_id").select(
        "customer_id", "date", "ingested_at", F.datediff("date", "_first").cast("int").alias("days_since_first")
    )


def accounts_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null share and uniqueness of every accounts column."""
    return profile.quality_checks(read_table(spark, data_dir, "accounts"))


def signups_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null share and uniqueness of every signups column."""
    return profile.quality_checks(read_table(spark, data_dir, "signups"))


def rule_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggested ranges, allowed values and unique keys for account_metrics."""
    return profile.rule_candidates(read_table(spark, data_dir, "account_metrics"))


def usage_profile_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column profiles of usage in December 2023 against December 2024."""
    usage = read_table(spark, data_dir, "usage_daily")
    december = [F.col("date").between(date(year, 12, 1), date(year, 12, 31)) for year in (2023, 2024)]
    return profile.snapshot_drift(usage.where(december[0]), usage.where(december[1]))


def usage_approx_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct accounts with usage per month (0.5% standard error)."""
    usage = read_table(spark, data_dir, "usage_daily")
    return usage.groupBy(F.trunc("date", "month").alias("month")).agg(
        F.approx_count_distinct("customer_id", 0.005).alias("approx_accounts")
    )
