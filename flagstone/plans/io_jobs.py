"""Named jobs that write outputs and read them back: CSV, flags files, partitioned
Parquet, the diagnostics record, and table-contract checks.

Outputs go under a fresh folder inside the session's shared checkpoint folder
unless an ``out_dir`` is given.  A table that is written there again gets a new
version, which takes the place of the earlier one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flagstone.operators import controls, rules, univariate
from flagstone.plans.detect import Controls, DetectorSettings, run_detection
from flagstone.plans.detection_jobs import ACCOUNTS, account_univariate_result
from flagstone.session import scratch_path
from flagstone.sources import contracts, diagnostics, files, strict_load
from flagstone.sources.tables import read_table
from flagstone.sources.versions import current_version, next_version

METRICS_TYPES = {
    "row_id": "bigint", "customer_id": "string", "monthly_spend": "double", "visits_30d": "int",
    "plan_type": "string", "region": "string", "signup_date": "date",
}


def metrics_csv_round_trip(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """account_metrics written as a headed CSV folder and read back with inferred types."""
    am = read_table(spark, data_dir, "account_metrics")
    path = os.path.join(out_dir or scratch_path(spark, "csv"), "account_metrics")
    files.write_csv(am, next_version(spark, path))
    back = files.read_csv(spark, current_version(spark, path))
    return back.select(*[F.col(c).cast(t).alias(c) for c, t in METRICS_TYPES.items()])


def flags_csv_write(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The account run's flags file, read back with each data line's position."""
    result = account_univariate_result(spark, data_dir)
    path = os.path.join(out_dir or scratch_path(spark, "flags"), "account_metrics")
    files.write_flags(result.flags, path)
    return files.read_flags(spark, path)


def usage_parquet_by_month(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """usage_daily written as Parquet partitioned by month and read back."""
    usage = read_table(spark, data_dir, "usage_daily").withColumn("month", F.trunc("date", "month"))
    path = os.path.join(out_dir or scratch_path(spark, "usage"), "usage_daily")
    files.write_partitioned_parquet(usage, next_version(spark, path), ["month"])
    back = files.read_parquet(spark, current_version(spark, path))
    return back.select("customer_id", "date", "active_minutes", "sessions", "feature_flag", "ingested_at",
                       F.col("month").cast("date"))


def diagnostics_record(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The account diagnostics record (IQR, MAD, LOF run) written as JSON and read back.

    Its top flags are those of the univariate detectors, under a cap of their own.
    """
    am = read_table(spark, data_dir, "account_metrics")
    result = run_detection(am, ACCOUNTS, DetectorSettings(lof=True), Controls(5.0, 1))
    single = result.raw.where(F.col("detector").isin(univariate.IQR_LABEL, univariate.MAD_LABEL))
    rec = diagnostics.record(result, controls.cap_flags(single, result.n_rows, 5.0))
    path = os.path.join(out_dir or scratch_path(spark, "diagnostics"), ACCOUNTS.name)
    diagnostics.write_record(rec, path)
    return diagnostics.flat_view(diagnostics.read_record(spark, path))


def _loader(spark: SparkSession, data_dir: str):
    return lambda name: read_table(spark, data_dir, name)


def marketing_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing marketing tables and missing required columns; empty when all are present, else with a warning."""
    found = contracts.schema_violations(spark, _loader(spark, data_dir), contracts.MARKETING_REQUIRED)
    contracts.tables_pass(found)
    return found


def marketing_fk_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts, null keys and orphan keys of the marketing foreign keys."""
    return contracts.foreign_key_report(_loader(spark, data_dir), contracts.MARKETING_RELATIONS)


def marketing_strict_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the marketing tables row by row, set bad rows aside, and report on every table; warns unless all rows were loaded."""
    report = strict_load.strict_load(spark, _loader(spark, data_dir), strict_load.marketing_rules(), out_dir or scratch_path(spark, "strict-load"))
    strict_load.load_passed(report)
    return report


def rule_feedback_check(spark: SparkSession, data_dir: str, out_dir: str | None = None, since: str = "2024-01-01") -> DataFrame:
    """The rules that accounts signed up from ``since`` on break, learned from the earlier ones: one row per account row and rule."""
    metrics = read_table(spark, data_dir, "account_metrics")
    earlier = F.coalesce(F.col("signup_date") < F.lit(since).cast("date"), F.lit(False))
    broken = rules.hold_against_rules(metrics.where(earlier), metrics.where(~earlier), out_dir or scratch_path(spark, "rule-feedback"), keys=["row_id"])
    return broken.select("row_id", F.inline("broken"))
