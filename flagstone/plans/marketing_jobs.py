"""Named generator, injection and dataset-build jobs.

Generators are sized from the given tables (same row counts, same month
span) so their work grows with the data; injections transform the given
tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flagstone.operators.cohorts import disjoint_cohorts as draw_cohorts
from flagstone.plans import inject, marketing
from flagstone.session import scratch_path
from flagstone.sources import contracts
from flagstone.sources.tables import read_table

# Cohort shares of the spike example, in draw order.
COHORT_SHARES = (0.05, 0.03, 0.04, 0.03)
# Generated table names and the contract names they are checked under.
BUILD_NAMES = {
    "customers": "accounts",
    "marketing_campaigns": "campaigns",
    "sales_funnel": "funnel_stages",
    "product_usage": "usage_daily",
    "nps_responses": "nps_responses",
}


def generate_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stand-in customers, as many as accounts has rows."""
    n = read_table(spark, data_dir, "accounts").count()
    return marketing.generate_customers(spark, n)


def generate_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stand-in campaigns for every month of campaigns' span and every channel."""
    span = read_table(spark, data_dir, "campaigns").agg(F.min("start_date").alias("a"), F.max("start_date").alias("b")).first()
    return marketing.generate_campaigns(spark, str(span["a"]), str(span["b"]))


def generate_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five funnel stage rows per accounts row, campaigns drawn from campaigns."""
    return marketing.generate_funnel(read_table(spark, data_dir, "accounts"), read_table(spark, data_dir, "campaigns"))


def generate_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily usage per accounts row."""
    return marketing.generate_usage(read_table(spark, data_dir, "accounts"))


def generate_nps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survey responses per eligible accounts row."""
    return marketing.generate_nps(read_table(spark, data_dir, "accounts"))


def generate_signups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stand-in signup export, as many rows as signups."""
    return marketing.generate_signups(spark, read_table(spark, data_dir, "signups").count())


def inject_dirty_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The signup export made messy: 10% channel nulls and 5% badly formatted plans."""
    return inject.inject_dirty_labels(read_table(spark, data_dir, "signups"), "messy")


def inject_account_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """account_metrics with planted spend and visit spikes and dips, and the cohort of each row."""
    out = inject.inject_account_spikes(read_table(spark, data_dir, "account_metrics"), seed=42)
    return out.select("row_id", "monthly_spend", "visits_30d", "cohort")


def inject_traffic_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """web_traffic with planted session and bounce-rate extremes, and the cohort of each row."""
    out = inject.inject_traffic_spikes(read_table(spark, data_dir, "web_traffic"), seed=42)
    return out.select("row_id", "sessions", "bounce_rate", "cohort")


def disjoint_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four exact-size, mutually exclusive random cohorts of account_metrics rows."""
    return draw_cohorts(read_table(spark, data_dir, "account_metrics"), "row_id", COHORT_SHARES, seed=42)


def inject_quality_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """accounts at the 'moderate' quality level: null countries, copied rows, invalid dates."""
    return inject.inject_quality_errors(read_table(spark, data_dir, "accounts"), "moderate")


def marketing_dataset_build(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the five tables sized like the given ones, write them, and check their contract.

    Returns one row per generated table: rows written, missing required
    columns and orphan foreign keys found by reading the written tables back.
    """
    n = read_table(spark, data_dir, "accounts").count()
    span = read_table(spark, data_dir, "campaigns").agg(F.min("start_date").alias("a"), F.max("start_date").alias("b")).first()
    tables = marketing.build_marketing_dataset(spark, n, str(span["a"]), str(span["b"]))
    root = out_dir or scratch_path(spark, "marketing")
    for name, df in tables.items():
        df.write.parquet(os.path.join(root, f"{name}.parquet"))

    def load(contract_name: str) -> DataFrame:
        generated = {v: k for k, v in BUILD_NAMES.items()}[contract_name]
        return spark.read.parquet(os.path.join(root, f"{generated}.parquet"))

    violations = contracts.schema_violations(spark, load, contracts.MARKETING_REQUIRED)
    fk = contracts.foreign_key_report(load, contracts.MARKETING_RELATIONS)
    rows = []
    bad: dict[str, int] = {}
    for r in violations.collect():
        bad[r["table_name"]] = bad.get(r["table_name"], 0) + 1
    orphans = {}
    for r in fk.collect():
        orphans[r["child_table"]] = orphans.get(r["child_table"], 0) + int(r["orphans"])
    for generated, contract_name in BUILD_NAMES.items():
        rows.append((generated, load(contract_name).count(), bad.get(contract_name, 0), orphans.get(contract_name, 0)))
    return spark.createDataFrame(rows, "table_name string, rows long, missing_columns long, orphan_keys long")

