"""Revenue of each channel by last touch, by shared touches and by a marketing-mix fit."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flagstone.operators.attribution import ORGANIC, channel_report


def shared_touches(funnel: DataFrame, campaigns: DataFrame) -> DataFrame:
    """``channel`` and ``multi_touch``: each lead's revenue split equally over the campaigns on its rows; repeated rows count once."""
    won = F.coalesce(F.sum(F.when(F.col("stage") == "won", F.col("amount"))), F.lit(0.0))
    touches = funnel.repartition("lead_id").distinct().groupBy("lead_id", "campaign_id").agg(won.alias("revenue"))
    lead = Window.partitionBy("lead_id")
    touches = touches.select("campaign_id", F.sum("revenue").over(lead).alias("revenue"), F.count("campaign_id").over(lead).alias("n"))
    # The row without a campaign stands for leads that have no other.
    shares = touches.where("campaign_id is not null or n = 0").groupBy("campaign_id").agg(F.sum(F.col("revenue") / F.greatest("n", F.lit(1))).alias("revenue"))
    named = campaigns.groupBy("campaign_id").agg(F.min("channel").alias("channel"))
    return shares.join(named, "campaign_id", "left").groupBy(F.coalesce("channel", F.lit(ORGANIC)).alias("channel")).agg(F.sum("revenue").alias("multi_touch"))


def fit_mix(exposure: np.ndarray, revenue: np.ndarray) -> np.ndarray:
    """Base and effects, none below 0, that minimise the squared error of revenue plus the sum of squared effects.

    ``exposure`` has a row per month and a column per channel.  One number after the
    other is set to its best value until none changes.
    """
    design = np.hstack([np.ones((len(exposure), 1)), exposure])
    products, target = design.T @ design, design.T @ revenue
    products[np.arange(1, len(products)), np.arange(1, len(products))] += 1
    effects = np.zeros(len(products))
    for _ in range(1_000_000):
        before = effects.copy()
        for i, row in enumerate(products):
            effects[i] = max(0.0, effects[i] + (target[i] - row @ effects) / row[i])
        if np.abs(effects - before).max() < 1e-14:
            break
    return effects


def mix_effects(funnel: DataFrame, campaigns: DataFrame, carry: float = 0.5) -> DataFrame:
    """``channel`` and ``mix``: revenue of the months of campaigns that the fit lays to each channel's spend, or to none.

    Half of a month's exposure lasts into the next.  Spark sums spend per month and
    channel and revenue per month; only these sums reach the fit.
    """
    spark = funnel.sparkSession
    spend = campaigns.where("channel is not null and start_date is not null").groupBy("channel", F.trunc("start_date", "month").alias("month")).agg(F.sum("spend").alias("spend")).toPandas()
    won = funnel.distinct().where("stage = 'won'").groupBy(F.trunc("stage_date", "month").alias("month")).agg(F.sum("amount").alias("revenue")).toPandas()
    if spend.empty:
        return spark.createDataFrame([(ORGANIC, 0.0)], "channel string, mix double")
    number = lambda days: np.array([12 * d.year + d.month for d in days], int)
    first, last = number(spend["month"]).min(), number(spend["month"]).max()
    channels = sorted(spend["channel"].unique())
    exposure, revenue = np.zeros((last - first + 1, len(channels))), np.zeros(last - first + 1)
    exposure[number(spend["month"]) - first, [channels.index(c) for c in spend["channel"]]] = spend["spend"].fillna(0)
    at = number(won["month"]) - first
    inside = (at >= 0) & (at < len(revenue))
    revenue[at[inside]] = won["revenue"].fillna(0)[inside]
    exposure[0] /= 1 - carry
    for i in range(1, len(exposure)):
        exposure[i] += carry * exposure[i - 1]

    def scaled(series: np.ndarray) -> np.ndarray:
        mean = series.mean(0)
        return np.where(mean == 0, 0.0, series / np.where(mean == 0, 1, mean))

    effects = fit_mix(scaled(exposure), scaled(revenue)) * revenue.sum()
    return spark.createDataFrame([(c, float(x)) for c, x in zip([ORGANIC, *channels], effects)], "channel string, mix double")


def compare_attribution(funnel: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Per channel and for ``organic``: ``spend``, and revenue by ``last_touch``, ``multi_touch`` and ``mix``."""
    out = channel_report(funnel, campaigns).select("channel", "spend", F.col("revenue").alias("last_touch"))
    for model in (shared_touches(funnel, campaigns), mix_effects(funnel, campaigns)):
        out = out.join(model, "channel", "left")
    return out.fillna(0, ["multi_touch", "mix"])
