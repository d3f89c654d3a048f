"""Which channel a lead came from, and how channels and segments bear on its outcome."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ORGANIC = "organic"
STAGES = {"leads": "lead", "mqls": "mql", "sqls": "sql", "opportunities": "opportunity", "wins": "won"}


def ratio(a: str | Column, b: str | Column) -> Column:
    """``a / b``, null where ``b`` is 0."""
    return F.try_divide(a, b)


def leads_by_last_touch(funnel: DataFrame, campaigns: DataFrame) -> DataFrame:
    """One row per lead: ``channel`` of its last touch, a count of 0 or 1 for each of ``STAGES``, ``ended``, ``revenue`` and ``customer_id`` of its end.

    The last touch is the campaign on the latest row that has one, the largest id of
    several; leads without a known campaign are ``organic``.  Repeated rows count once.
    """
    touch = F.max(F.when(F.col("campaign_id").isNotNull(), F.struct("stage_date", "campaign_id")))["campaign_id"]
    reached = [F.max((F.col("stage") == stage).cast("long")).alias(name) for name, stage in STAGES.items()]
    end = F.col("stage").isin("won", "lost")
    leads = funnel.distinct().groupBy("lead_id").agg(
        touch.alias("campaign_id"), *reached, F.max(end.cast("long")).alias("ended"),
        F.sum(F.when(F.col("stage") == "won", F.col("amount"))).alias("revenue"),
        F.max(F.when(end, F.struct(F.col("stage") == "won", "customer_id")))["customer_id"].alias("customer_id"),
    )
    named = campaigns.groupBy("campaign_id").agg(F.min("channel").alias("channel"))
    return leads.join(named, "campaign_id", "left").withColumn("channel", F.coalesce("channel", F.lit(ORGANIC)))


def channel_report(funnel: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Per channel, and for ``organic``: money and views put in, leads and revenue got out, and their ratios."""
    put_in = campaigns.groupBy("channel").agg(*[F.sum(c).alias(c) for c in ("spend", "impressions", "clicks")])
    organic = funnel.sparkSession.createDataFrame([(ORGANIC, 0.0, 0, 0)], "channel string, spend double, impressions long, clicks long")
    put_in = put_in.where(F.col("channel") != ORGANIC).unionByName(organic)
    got = leads_by_last_touch(funnel, campaigns).groupBy("channel").agg(*[F.sum(c).alias(c) for c in (*STAGES, "revenue")])
    out = put_in.join(got, "channel", "left").fillna(0, [*STAGES, "revenue"])
    return out.select("channel", "spend", "impressions", "clicks", *STAGES, "revenue", ratio("spend", "wins").alias("cost_per_win"), ratio(F.col("revenue") - F.col("spend"), "spend").alias("roi"))


def fit_log_odds(levels: np.ndarray, n: np.ndarray, wins: np.ndarray, penalty: float) -> np.ndarray:
    """Intercept and effects that minimise mean log loss + ``penalty`` * sum of squared effects, by Newton's method.

    ``levels`` has a row of zeros and ones for each group of ``n`` observations, ``wins`` of them successes.
    """
    design = np.hstack([np.ones((len(levels), 1)), levels])
    weight = np.full(design.shape[1], 2 * penalty)
    weight[0] = 0
    effects, total = np.zeros(design.shape[1]), n.sum()

    def loss(b: np.ndarray) -> float:
        odds = design @ b
        return (n * np.logaddexp(0, odds) - wins * odds).sum() / total + (weight * b * b).sum() / 2

    for _ in range(200):
        share = 1 / (1 + np.exp(-design @ effects))
        slope = design.T @ (n * share - wins) / total + weight * effects
        curve = (design * (n * share * (1 - share))[:, None]).T @ design / total + np.diag(weight)
        step = np.linalg.lstsq(curve, slope, rcond=None)[0]
        while loss(effects - step) > loss(effects) and np.abs(step).max() > 1e-12:
            step /= 2
        effects = effects - step
        if np.abs(step).max() < 1e-10:
            break
    return effects


def outcome_odds(observations: DataFrame, factors: list[str], outcome: str, penalty: float = 0.001) -> DataFrame:
    """Per factor and level: ``leads``, ``wins`` and ``odds_ratio``, by how much the level multiplies the odds of ``outcome`` (0 or 1).

    Spark counts every combination of levels, and the fit needs nothing but these
    counts.  Without both outcomes there is nothing to tell apart, and no row.
    """
    groups = observations.groupBy(*factors).agg(F.count("*").alias("n"), F.sum(outcome).alias("wins")).toPandas()
    schema = "factor string, level string, leads long, wins long, odds_ratio double"
    spark = observations.sparkSession
    if not 0 < groups["wins"].sum() < groups["n"].sum():
        return spark.createDataFrame([], schema)
    names = [(f, level) for f in factors for level in sorted(groups[f].unique())]
    levels = np.array([groups[f] == level for f, level in names], float).T
    n, wins = groups["n"].to_numpy(float), groups["wins"].to_numpy(float)
    effects = fit_log_odds(levels, n, wins, penalty)[1:]
    rows = [(f, level, int(n @ held), int(wins @ held), float(np.exp(effect))) for (f, level), held, effect in zip(names, levels.T, effects)]
    return spark.createDataFrame(rows, schema)
