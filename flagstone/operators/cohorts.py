"""Exact-size random cohorts without a global sort.

A cohort of ``k`` rows is the ``k`` rows with the smallest hashed uniform
``u(seed, name, key)``.  The cut is found by exact k-th selection
(``quantiles.kth_smallest``), so drawing 5% of a table never funnels the
table through one task, and the same seed and keys give the same cohort
whatever the partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagstone.functions.draws import uniform
from flagstone.operators.quantiles import kth_smallest
from flagstone.session import stored


def draw(keys: DataFrame, key: str, size: int, seed: int, name: str) -> DataFrame:
    """``size`` keys drawn uniformly without replacement from the distinct-key frame ``keys``."""
    if size <= 0:
        return keys.where(F.lit(False)).select(key)
    hashed = keys.select(key, uniform(seed, name, key).alias("_u"))
    t = kth_smallest(hashed, "_u", size)
    if t is None:
        return keys.select(key)
    return hashed.where(F.col("_u") <= F.lit(t)).select(key)


def share_size(n: int, share: float) -> int:
    return int(math.ceil(share * n))


def disjoint_cohorts(
    df: DataFrame, key: str, shares: Sequence[float], seed: int = 42, name: str = "cohort"
) -> DataFrame:
    """``(key, cohort)``: cohort i holds ``ceil(share_i * n)`` keys from those in no earlier cohort."""
    keys = stored(df.select(key).distinct())
    n = keys.count()
    used = None
    parts = []
    for i, share in enumerate(shares, start=1):
        pool = keys if used is None else keys.join(used, key, "left_anti")
        chosen = stored(draw(pool, key, share_size(n, share), seed, f"{name}{i}"))
        parts.append(chosen.withColumn("cohort", F.lit(i)))
        used = chosen if used is None else used.unionByName(chosen)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
