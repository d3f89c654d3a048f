"""How likely active accounts are to be gone a month from now, learned from earlier dates.

The same question is asked of the same use at many cut-offs.  One pass over the use
answers it for all of them, accounts that look alike are counted together, and the
model is fitted to these counts.
"""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flagstone.operators.attribution import fit_log_odds
from flagstone.session import materialize

#: Days up to a cut-off in which an account must be active, and days after it without activity that make it churned.
RECENT, GONE = 7, (31, 60)
#: What accounts are told apart by: time since the first active day, apart for trials, and days since the last.
FACTORS = ("tenure", "quiet")


def examples(active: DataFrame, cutoffs: list[date]) -> DataFrame:
    """Per ``customer_id`` and ``cutoff`` it was active before: days since its ``first`` and ``last`` active day, and ``churned``.

    ``active`` has one row or more for each ``customer_id`` and active ``date``.
    """
    def within(start: date, end: date) -> Column:
        return F.col("date").between(F.lit(start), F.lit(end))

    seen = [F.max(F.when(within(c - timedelta(RECENT - 1), c), F.col("date"))).alias(f"last_{i}") for i, c in enumerate(cutoffs)]
    later = [F.count_if(within(c + timedelta(GONE[0]), c + timedelta(GONE[1]))).alias(f"later_{i}") for i, c in enumerate(cutoffs)]
    per_account = active.groupBy("customer_id").agg(F.min("date").alias("since"), *seen, *later)
    asked = F.array(*[F.struct(F.lit(c).alias("cutoff"), F.col(f"last_{i}").alias("seen"), (F.col(f"later_{i}") == 0).alias("churned")) for i, c in enumerate(cutoffs)])
    rows = per_account.select("customer_id", "since", F.inline(asked)).where("seen is not null")
    return rows.select("customer_id", "cutoff", F.date_diff("cutoff", "since").alias("first"), F.date_diff("cutoff", "seen").alias("last"), "churned")


def churn_risk(accounts: DataFrame, active: DataFrame, cutoff: date, every: int = 14, times: int = 26, penalty: float = 1e-4) -> DataFrame:
    """``customer_id``, ``churned`` and ``risk`` of all accounts active in the week up to ``cutoff``.

    The model learns from ``times`` earlier cut-offs, ``every`` so many days, the latest of
    which has its outcome complete by ``cutoff``; what happens later only decides ``churned``.
    ``risk`` is null unless both outcomes occur among them.
    """
    latest = cutoff - timedelta(GONE[1])
    found = examples(active, [cutoff, *(latest - timedelta(every * i) for i in range(times))])
    # Months of use are capped at two years, so there are at most 50 levels.
    tenure = F.concat(F.when(F.col("is_trial"), "trial ").otherwise(""), F.least(F.floor(F.col("first") / 30), F.lit(24)).cast("string"))
    rows = materialize(accounts.select("customer_id", "is_trial").join(found, "customer_id").select("customer_id", "cutoff", "churned", tenure.alias("tenure"), F.col("last").cast("string").alias("quiet")))
    asked = rows.where(F.col("cutoff") == F.lit(cutoff))
    groups = rows.where(F.col("cutoff") < F.lit(cutoff)).groupBy(*FACTORS).agg(F.count("*").alias("n"), F.count_if("churned").alias("gone")).orderBy(*FACTORS).toPandas()
    if not 0 < groups["gone"].sum() < groups["n"].sum():
        return asked.select("customer_id", "churned", F.lit(None).cast("double").alias("risk"))
    names = [(f, level) for f in FACTORS for level in sorted(groups[f].unique())]
    levels = np.array([groups[f] == level for f, level in names], float).T
    effects = fit_log_odds(levels, groups["n"].to_numpy(float), groups["gone"].to_numpy(float), penalty)
    odds = F.lit(float(effects[0]))
    for factor in FACTORS:
        known = [x for (f, level), effect in zip(names, effects[1:]) if f == factor for x in (F.lit(level), F.lit(float(effect)))]
        odds = odds + F.coalesce(F.try_element_at(F.create_map(*known), F.col(factor)), F.lit(0.0))
    return asked.select("customer_id", "churned", (1 / (1 + F.exp(-odds))).alias("risk"))
