"""Named jobs for planning: key figures, deal forecasts, channel budgets, churn and detector settings.

Jobs that write reports put them under a fresh folder inside the session's shared
checkpoint folder unless an ``out_dir`` is given.
"""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flagstone.operators import churn, deals, kpis, marketing_mix, tuning
from flagstone.plans.inject import inject_account_spikes, inject_traffic_spikes
from flagstone.session import materialize, scratch_path
from flagstone.sources.tables import read_table


def monthly_kpi_report(spark: SparkSession, data_dir: str, first: date = date(2023, 1, 1), last: date = date(2024, 12, 1)) -> DataFrame:
    """Signups, active accounts, wins, revenue and net promoter score per month and customer segment, with totals."""
    tables = [read_table(spark, data_dir, name) for name in ("accounts", "usage_daily", "funnel_stages", "nps_responses")]
    return kpis.monthly_kpis(*tables, first, last)


def open_deals_forecast(spark: SparkSession, data_dir: str, first: date = date(2023, 1, 31), last: date = date(2024, 12, 31), out_dir: str | None = None) -> DataFrame:
    """Revenue expected from open deals per month end, plan and segment, beside what they brought; writes the forecast errors."""
    groups = ["plan_type", "segment"]
    accounts = read_table(spark, data_dir, "accounts").groupBy("customer_id").agg(*[F.min(kpis.label(c)).alias(c) for c in groups])
    states = deals.deal_states(read_table(spark, data_dir, "funnel_stages"), first, last).join(accounts, "customer_id", "left").fillna(kpis.UNKNOWN, groups)
    found = materialize(deals.open_deals(states, groups))
    deals.forecast_errors(found).write.parquet(f"{out_dir or scratch_path(spark, 'deals')}/errors")
    return found


def attribution_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each channel's revenue by last touch, by shared touches and by a marketing-mix fit, next to its spend."""
    return marketing_mix.compare_attribution(read_table(spark, data_dir, "funnel_stages"), read_table(spark, data_dir, "campaigns"))


def churn_risk_model(spark: SparkSession, data_dir: str, cutoff: date = date(2024, 11, 1)) -> DataFrame:
    """How likely each account in use at the cut-off is to be gone a month later, and whether it was."""
    active = read_table(spark, data_dir, "usage_daily").where("active_minutes > 0").select("customer_id", "date")
    return churn.churn_risk(read_table(spark, data_dir, "accounts"), active, cutoff)


def detector_tuning_run(spark: SparkSession, data_dir: str, seed: int = 42, out_dir: str | None = None) -> DataFrame:
    """Plant spikes into both detection inputs and find the sensitivity that recovers them best; writes the planted tables and the chosen settings."""
    out_dir = out_dir or scratch_path(spark, "tuning")
    inputs = {
        "account_metrics": (inject_account_spikes, {"monthly_spend": "AB", "visits_30d": "CD"}),
        "web_traffic": (inject_traffic_spikes, {"sessions": "AB", "bounce_rate": "CD"}),
    }
    scores = []
    for name, (plant, cohorts) in inputs.items():
        path = f"{out_dir}/planted/{name}"
        plant(read_table(spark, data_dir, name), seed).write.parquet(path)
        scores.append(tuning.score_settings(spark.read.parquet(path), cohorts).select(F.lit(name).alias("dataset"), "*"))
    found = materialize(reduce(DataFrame.unionByName, scores))
    found.where("chosen").select("dataset", "detector", "setting").write.partitionBy("dataset").parquet(f"{out_dir}/settings")
    return found
