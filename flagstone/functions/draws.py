"""Reproducible random draws as column expressions.

Every draw is a pure function of (seed, draw name, row key), computed with
``xxhash64`` on the executors.  The same seed and keys give the same values
whatever the partitioning, and no draw needs a sequential random stream.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_53 = float(2**53)


def uniform(seed: int, name: str, *keys: str | Column) -> Column:
    """A uniform draw in (0, 1) keyed by ``keys``."""
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    h = F.xxhash64(F.lit(int(seed)), F.lit(name), *cols)
    top53 = F.shiftrightunsigned(h, 11)
    return (top53.cast("double") + F.lit(0.5)) / F.lit(_TWO_53)


def uniform_between(u: Column, lo: float, hi: float) -> Column:
    return F.lit(float(lo)) + F.lit(float(hi - lo)) * u


def uniform_int(u: Column, lo: int, hi: int) -> Column:
    """Integer uniform on lo..hi inclusive."""
    return (F.lit(int(lo)) + F.floor(u * F.lit(int(hi - lo + 1)))).cast("int")


def normal(u1: Column, u2: Column, mean: float | Column = 0.0, sd: float | Column = 1.0) -> Column:
    """Box-Muller normal draw from two independent uniforms."""
    z = F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)
    mean_c = mean if isinstance(mean, Column) else F.lit(float(mean))
    sd_c = sd if isinstance(sd, Column) else F.lit(float(sd))
    return mean_c + sd_c * z


def bernoulli(u: Column, p: float) -> Column:
    return u < F.lit(float(p))


def weighted_choice(u: Column, weights: dict[str, float]) -> Column:
    """Pick a label by cumulative weights (weights need not sum to one)."""
    total = float(sum(weights.values()))
    expr = None
    acc = 0.0
    items = list(weights.items())
    for label, w in items[:-1]:
        acc += w / total
        cond = u < F.lit(acc)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    last = F.lit(items[-1][0])
    return last if expr is None else expr.otherwise(last)


def uniform_choice(u: Column, values: list[str]) -> Column:
    arr = F.array(*[F.lit(v) for v in values])
    return F.element_at(arr, (F.floor(u * F.lit(len(values))) + 1).cast("int"))


def poisson_cdf(lam: float, tail: float = 1e-15) -> list[float]:
    """CDF of Poisson(lam) at 0, 1, 2, ... until it is within ``tail`` of one."""
    out, term, acc, k = [], math.exp(-lam), 0.0, 0
    while True:
        acc += term
        out.append(acc)
        if acc >= 1.0 - tail or k > 1000:
            return out
        k += 1
        term *= lam / k


def poisson_fixed(u: Column, lam: float) -> Column:
    """Inverse-CDF Poisson draw for a rate known up front: count CDF steps below ``u``."""
    # The CDF steps are constants, so the count is a flat sum of comparisons
    # that Spark compiles into the row loop.
    steps = [F.when(u > F.lit(c), 1).otherwise(0) for c in poisson_cdf(lam)]
    return sum(steps[1:], steps[0])


def poisson(u: Column, lam: Column, max_k: int = 60) -> Column:
    """Inverse-CDF Poisson draw: the number of k in 0..max_k with CDF(k) < u."""
    start = F.struct(
        F.exp(-lam).alias("term"),
        F.exp(-lam).alias("cdf"),
        F.when(u > F.exp(-lam), 1).otherwise(0).alias("k"),
    )

    def step(acc, j):
        term = acc["term"] * lam / j.cast("double")
        cdf = acc["cdf"] + term
        return F.struct(
            term.alias("term"),
            cdf.alias("cdf"),
            (acc["k"] + F.when(u > cdf, 1).otherwise(0)).alias("k"),
        )

    return F.aggregate(F.sequence(F.lit(1), F.lit(max_k)), start, step, lambda acc: acc["k"])
