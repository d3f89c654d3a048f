"""Exact order statistics without gathering a group into one task.

Spark's ``percentile`` keeps every value of a group in one aggregation
buffer, which does not survive a column of billions of rows.  Here each
requested rank is first bracketed with ``percentile_approx`` (mergeable
sketches, map-side partial aggregation), then only the values inside the
bracket are counted by distinct value, and a running sum over that short
list finds the exact value at the rank.  Rows below the bracket collapse into
a single counter per group, so ties and hot groups cost nothing extra.

Quantiles follow linear interpolation at the 0-based position ``(n - 1) p``
(R's default type 7, Spark's ``percentile``, DuckDB's ``quantile_cont``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flagstone.session import materialize

DEFAULT_ACCURACY = 10000
# Groups up to this many values, or distinct values where groups are few, are sorted
# whole (a bounded buffer per group); larger groups use the sketch bracket, whose margin is then at least
# 4 * SMALL_GROUP / accuracy ranks.
SMALL_GROUP = 100_000


# At most this many values are ranked in one task's sorted window; groups whose
# brackets could hold more are narrowed first by histogram rounds.
MAX_WINDOW = 1_000_000
HIST_BUCKETS = 4096
REFINE_ROUNDS = 4


def _margin(accuracy: int) -> float:
    # The sketch's rank error is at most n / accuracy; widen it four-fold.
    return 4.0 / float(accuracy)


def _select_in_brackets(j: DataFrame, keys: list[str], names: list[str]) -> DataFrame:
    """Exact values at ranks ``_k1`` and ``_k2`` for every bracket index.

    ``j`` holds ``keys``, ``n``, ``_v`` and array columns ``_lo``, ``_hi``
    (bracket bounds), ``_k1``, ``_k2`` (1-based target ranks) and ``_fr``
    (fraction between them), one element per requested statistic.  Values
    below a bracket are counted under minus infinity, which keeps their rank
    and collapses them into one partial-aggregation bucket.  The distinct
    values inside a bracket are then ranked by a running sum of their counts
    over a sorted window, which spills to disk instead of building one array.
    """
    # One item per statistic, spelled out so the row-level step stays in
    # generated code (no per-row lambda evaluation).
    items = F.array(*[
        F.struct(
            F.lit(i).alias("_i"),
            F.when(F.col("_v") >= F.col("_lo")[i], F.col("_v")).otherwise(F.lit(float("-inf"))).alias("_w"),
            (F.col("_v") <= F.col("_hi")[i]).alias("_keep"),
            F.col("_k1")[i].alias("k1"),
            F.col("_k2")[i].alias("k2"),
            F.col("_fr")[i].alias("fr"),
        )
        for i in range(len(names))
    ])
    group = [*keys, "n", "_i", "k1", "k2", "fr"]
    ex = j.select(*keys, "n", F.inline(items)).where(F.col("_keep"))
    vc = ex.groupBy(*group, "_w").agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(*keys, "_i").orderBy("_w").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = vc.withColumn("_cum", F.sum("_c").over(w))
    before = F.col("_cum") - F.col("_c")
    hit1 = (before < F.col("k1")) & (F.col("_cum") >= F.col("k1"))
    hit2 = (before < F.col("k2")) & (F.col("_cum") >= F.col("k2"))
    picked = (
        cum.where(hit1 | hit2)
        .groupBy(*group)
        .agg(F.max(F.when(hit1, F.col("_w"))).alias("v1"), F.max(F.when(hit2, F.col("_w"))).alias("v2"))
    )
    value = F.when((F.col("fr") == 0) | (F.col("v1") == F.col("v2")), F.col("v1")).otherwise(
        F.col("v1") + (F.col("v2") - F.col("v1")) * F.col("fr")
    )
    stats = picked.select(*keys, "n", "_i", value.alias("_q"))
    return stats.groupBy(*keys, "n").agg(
        *[F.max(F.when(F.col("_i") == i, F.col("_q"))).alias(name) for i, name in enumerate(names)]
    )


def _bracket_histogram(j: DataFrame, keys: list[str], count: int, buckets: int) -> DataFrame:
    """Per (group, bracket, bucket): count, min and max of the values in the
    bracket, in equal-width buckets; bucket -1 counts the values below it."""

    def item(i: int) -> Column:
        lo = F.col("_lo")[i]
        hi = F.col("_hi")[i]
        width = (hi - lo) / F.lit(float(buckets))
        inner = F.when(width > 0, F.floor((F.col("_v") - lo) / width)).otherwise(F.lit(0))
        bucket = F.when(F.col("_v") < lo, F.lit(-1)).otherwise(F.least(inner, F.lit(buckets - 1)).cast("int"))
        return F.struct(F.lit(i).alias("_i"), bucket.alias("_bk"), (F.col("_v") <= hi).alias("_keep"))

    ex = j.select(*keys, "_v", F.inline(F.array(*[item(i) for i in range(count)]))).where(F.col("_keep"))
    return ex.groupBy(*keys, "_i", "_bk").agg(
        F.count(F.lit(1)).alias("_c"),
        F.min("_v").alias("_mn"),
        F.max("_v").alias("_mx"),
    )


def _narrow(hist: DataFrame, big: DataFrame, keys: list[str], count: int) -> DataFrame:
    """New ``_lo``, ``_hi`` and ``_inside`` per group: the smallest run of
    buckets that still holds both target ranks of every bracket."""
    w = Window.partitionBy(*keys, "_i").orderBy("_bk").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    h = hist.withColumn("_cum", F.sum("_c").over(w)).join(big.select(*keys, "_k1", "_k2"), keys)
    k1 = F.element_at("_k1", F.col("_i") + 1)
    k2 = F.element_at("_k2", F.col("_i") + 1)
    first1 = F.when(F.col("_cum") >= k1, F.col("_bk"))
    first2 = F.when(F.col("_cum") >= k2, F.col("_bk"))
    low = F.when(F.col("_bk") == -1, F.lit(float("-inf"))).otherwise(F.col("_mn"))
    per = h.groupBy(*keys, "_i").agg(
        F.min_by(low, first1).alias("lo"),
        F.min_by("_mx", first2).alias("hi"),
        (F.min_by("_cum", first2) - F.min_by(F.col("_cum") - F.col("_c"), first1)).alias("inside"),
    )
    # A rank the bracket missed widens that side to the whole range.
    per = per.select(
        *keys, "_i",
        F.coalesce("lo", F.lit(float("-inf"))).alias("lo"),
        F.coalesce("hi", F.lit(float("inf"))).alias("hi"),
        F.when(F.col("lo") == F.col("hi"), F.lit(1)).otherwise(F.coalesce("inside", F.lit(MAX_WINDOW + 1))).alias("inside"),
    )
    def pick(c: str, i: int) -> Column:
        return F.max(F.when(F.col("_i") == i, F.col(c)))

    return per.groupBy(*keys).agg(
        F.array(*[pick("lo", i) for i in range(count)]).alias("_nlo"),
        F.array(*[pick("hi", i) for i in range(count)]).alias("_nhi"),
        F.max("inside").alias("_ninside"),
    )


def _refine(data: DataFrame, bounds: DataFrame, keys: list[str], count: int, max_window: int) -> DataFrame:
    """Narrow the brackets of groups that could rank more than ``max_window``
    values in one task; other groups keep their brackets."""
    for _ in range(REFINE_ROUNDS):
        big = bounds.where(F.col("_inside") > max_window)
        n_big = big.count()
        if n_big == 0:
            break
        # Only groups above the refinement threshold are here, so there are at
        # most (rows / threshold) of them: a small side for the broadcast.
        j = data.join(F.broadcast(big.select(*keys, "_lo", "_hi")), keys)
        narrowed = _narrow(_bracket_histogram(j, keys, count, HIST_BUCKETS), big, keys, count)
        merged = {
            "_lo": F.coalesce("_nlo", "_lo").alias("_lo"),
            "_hi": F.coalesce("_nhi", "_hi").alias("_hi"),
            "_inside": F.coalesce("_ninside", "_inside").alias("_inside"),
        }
        bounds = materialize(
            bounds.join(F.broadcast(narrowed), keys, "left").select(
                *[merged.get(c, F.col(c)) for c in bounds.columns]
            )
        )
    return bounds


def exact_quantiles(
    df: DataFrame,
    value: str,
    probs: Sequence[float],
    by: Sequence[str] = (),
    accuracy: int = DEFAULT_ACCURACY,
    few_groups: bool = False,
    names: Sequence[str] | None = None,
    small_group: int = SMALL_GROUP,
    max_window: int = MAX_WINDOW,
) -> DataFrame:
    """Exact linear-interpolation quantiles of the non-null ``value`` per group.

    Returns one row per non-empty group: the ``by`` columns, ``n`` (non-null
    count) and one column per probability (``names`` or ``q0``, ``q1``...).
    ``few_groups`` marks a grouping whose group count is known to be small
    (for example one group per column), so its bracket table is broadcast.
    Groups so large that a sketch bracket could hold more than ``max_window``
    values are narrowed by histogram rounds before the values are ranked.
    """
    keys = list(by)
    spark = df.sparkSession
    if not keys:
        # The whole table is one group under a constant key.
        one = exact_quantiles(
            df.withColumn("_g", F.lit(0)), value, probs, ["_g"], accuracy, True, names, small_group, max_window
        )
        return one.drop("_g")
    probs = [float(p) for p in probs]
    names = list(names) if names else [f"q{i}" for i in range(len(probs))]
    m = _margin(accuracy)
    lo_p = [max(0.0, p - m) for p in probs]
    hi_p = [min(1.0, p + m) for p in probs]
    data = df.select(*keys, F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    agg = [
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("_v", lo_p + hi_p, accuracy).alias("_b"),
    ]
    P = len(probs)
    # A sketch bracket holds about 10 n / accuracy values; above this size it may exceed max_window.
    refine_above = max(small_group, max_window * accuracy // 16)

    def rank_arrays(n: Column) -> list[Column]:
        pos = [(n - 1).cast("double") * F.lit(p) for p in probs]
        k1 = F.array(*[(F.floor(x) + 1).cast("long") for x in pos])
        k2 = F.array(*[(F.ceil(x) + 1).cast("long") for x in pos])
        fr = F.array(*[x - F.floor(x) for x in pos])
        return [k1.alias("_k1"), k2.alias("_k2"), fr.alias("_fr")]

    def brackets(n: Column, b: Column) -> list[Column]:
        # Groups of at most small_group values take their whole range.
        small = n <= F.lit(small_group)
        lo = F.when(small, F.array_repeat(F.lit(float("-inf")), P)).otherwise(F.slice(b, 1, P))
        hi = F.when(small, F.array_repeat(F.lit(float("inf")), P)).otherwise(F.slice(b, P + 1, P))
        inside = F.when(small, n).when(n > F.lit(refine_above), F.lit(max_window + 1)).otherwise(F.least(n, F.lit(max_window)))
        return [lo.alias("_lo"), hi.alias("_hi"), inside.cast("long").alias("_inside")]

    bounds = data.groupBy(*keys).agg(*agg)
    bounds = bounds.select(*keys, "n", *brackets(F.col("n"), F.col("_b")), *rank_arrays(F.col("n")))
    if few_groups:
        # One row per group and few groups: keep the small tables on the driver.
        distinct = [r["_d"] for r in data.groupBy(*keys).agg(F.approx_count_distinct("_v").alias("_d")).collect()]
        if not distinct:
            key_types = dict(data.dtypes)
            schema = ", ".join(f"`{k}` {key_types[k]}" for k in keys)
            return spark.createDataFrame([], schema + ", n long, " + ", ".join(f"`{c}` double" for c in names))
        if max(distinct) <= small_group:
            # Equal values are counted where they are read, so the built-in exact percentile
            # holds about ``small_group`` values per group at most, however many rows there are.
            counted = data.groupBy(*keys, "_v").agg(F.count(F.lit(1)).alias("_c"))
            exact = counted.groupBy(*keys).agg(F.sum("_c").alias("n"), F.percentile("_v", probs, F.col("_c")).alias("_q"))
            out = exact.select(*keys, "n", *[F.col("_q")[i].alias(c) for i, c in enumerate(names)])
            return spark.createDataFrame(out.collect(), out.schema)
        rows = bounds.collect()
        bounds = spark.createDataFrame(rows, bounds.schema)
        if any(r["_inside"] > max_window for r in rows):
            bounds = spark.createDataFrame(_refine(data, bounds, keys, P, max_window).collect(), bounds.schema)
        sel = _select_in_brackets(data.join(F.broadcast(bounds), keys), keys, names)
        return spark.createDataFrame(sel.collect(), sel.schema)
    bounds = _refine(data, materialize(bounds), keys, P, max_window)
    return materialize(_select_in_brackets(data.join(bounds, keys), keys, names))


def kth_smallest(
    df: DataFrame,
    value: str,
    k: int,
    accuracy: int = DEFAULT_ACCURACY,
    small_group: int = SMALL_GROUP,
    max_window: int = MAX_WINDOW,
) -> float | None:
    """The exact k-th smallest (1-based) non-null ``value``; None if out of range."""
    spark = df.sparkSession
    data = df.select(F.lit(0).alias("_g"), F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    n = data.count()
    if k < 1 or k > n:
        return None
    if n <= small_group:
        # At most ``small_group`` values: sort them in one bounded buffer.
        pick = F.element_at(F.array_sort(F.collect_list("_v")), F.lit(int(k)))
        return float(data.agg(pick.alias("_q")).first()["_q"])
    p = (k - 1) / (n - 1) if n > 1 else 0.0
    m = _margin(accuracy)
    lo, hi = data.agg(
        F.percentile_approx("_v", [max(0.0, p - m), min(1.0, p + m)], accuracy).alias("_b")
    ).first()["_b"]
    inside = max_window + 1 if n > max(small_group, max_window * accuracy // 16) else min(n, max_window)
    schema = "_g int, n long, _lo array<double>, _hi array<double>, _inside long, _k1 array<long>, _k2 array<long>, _fr array<double>"
    bounds = spark.createDataFrame([(0, n, [float(lo)], [float(hi)], inside, [int(k)], [int(k)], [0.0])], schema)
    if inside > max_window:
        bounds = spark.createDataFrame(_refine(data, bounds, ["_g"], 1, max_window).collect(), schema)
    out = _select_in_brackets(data.join(F.broadcast(bounds), "_g"), ["_g"], ["_q"]).first()
    return None if out is None else out["_q"]


def approx_quantiles(
    df: DataFrame, value: str, probs: Sequence[float], by: Sequence[str] = (), accuracy: int = DEFAULT_ACCURACY
) -> DataFrame:
    """Sketch quantiles: each value's rank is within n / accuracy of the target."""
    data = df.select(*by, F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    out = data.groupBy(*by).agg(F.percentile_approx("_v", [float(p) for p in probs], accuracy).alias("_q"))
    return out.select(*by, *[F.col("_q")[i].alias(f"q{i}") for i in range(len(probs))])
