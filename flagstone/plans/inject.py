"""Planting anomalies and quality errors into keyed tables.

Spike injection draws four cohorts in order (cohort B is drawn from all rows
and then loses its overlap with A; C and D come from rows still unused) and
changes each touched row once.  Quality-error injection nulls fields,
appends copies of existing rows and writes impossible dates at a level's
shares.  Every cohort is an exact-size hashed draw (``cohorts.draw``), so
output is the same at any partition count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flagstone.functions.draws import uniform, uniform_between, uniform_int
from flagstone.operators.cohorts import draw, share_size
from flagstone.operators.ranking import dense_positions
from flagstone.session import stored


def _guarded(value: Column, result: Column) -> Column:
    """``result`` where ``value`` is present; a null stays null (no clamp to a bound)."""
    return F.when(value.isNull(), value).otherwise(result)


def _four_cohorts(df: DataFrame, key: str, shares: tuple[float, float, float, float], seed: int, name: str) -> DataFrame:
    """(key, cohort A..D): A from all rows, B from all rows minus A, C and D from unused rows."""
    keys = stored(df.select(key).distinct())
    n = keys.count()
    a = stored(draw(keys, key, share_size(n, shares[0]), seed, f"{name}A"))
    b = stored(draw(keys, key, share_size(n, shares[1]), seed, f"{name}B").join(a, key, "left_anti"))
    used = a.unionByName(b)
    c = stored(draw(keys.join(used, key, "left_anti"), key, share_size(n, shares[2]), seed, f"{name}C"))
    used = used.unionByName(c)
    d = stored(draw(keys.join(used, key, "left_anti"), key, share_size(n, shares[3]), seed, f"{name}D"))
    return (
        a.withColumn("cohort", F.lit("A"))
        .unionByName(b.withColumn("cohort", F.lit("B")))
        .unionByName(c.withColumn("cohort", F.lit("C")))
        .unionByName(d.withColumn("cohort", F.lit("D")))
    )


def inject_account_spikes(df: DataFrame, seed: int = 42, key: str = "row_id") -> DataFrame:
    """Spend spikes (A, x U(2.5, 4)) and dips (B, x U(0.1, 0.4), at least 0); visit spikes
    (C, + U{10..25}) and dips (D, - U{5..10}, at least 0)."""
    spend = F.col("monthly_spend").cast("double")
    visits = F.col("visits_30d")
    u = uniform(seed, "account_spike_size", key)
    cohorts = _four_cohorts(df, key, (0.05, 0.03, 0.04, 0.03), seed, "account_spike")
    new_spend = (
        F.when(F.col("cohort") == "A", spend * uniform_between(u, 2.5, 4.0))
        .when(F.col("cohort") == "B", _guarded(spend, F.greatest(F.lit(0.0), spend * uniform_between(u, 0.1, 0.4))))
        .otherwise(spend)
    )
    new_visits = (
        F.when(F.col("cohort") == "C", visits + uniform_int(u, 10, 25))
        .when(F.col("cohort") == "D", _guarded(visits, F.greatest(F.lit(0), visits - uniform_int(u, 5, 10))))
        .otherwise(visits)
    )
    j = df.join(cohorts, key, "left")
    return j.withColumn("monthly_spend", new_spend).withColumn("visits_30d", new_visits.cast("int"))


def inject_traffic_spikes(df: DataFrame, seed: int = 42, key: str = "row_id") -> DataFrame:
    """Clamp bounce rate to [0, 1], then session spikes (A, x U(2.5, 5)), floored crashes
    (B, x U(0.05, 0.3), at least 5), bounce spikes (C, + U(0.35, 0.55), at most 1) and
    drops (D, - U(0.25, 0.45), at least 0)."""
    sessions = F.col("sessions").cast("double")
    bounce_raw = F.col("bounce_rate").cast("double")
    bounce = _guarded(bounce_raw, F.least(F.lit(1.0), F.greatest(F.lit(0.0), bounce_raw)))
    u = uniform(seed, "traffic_spike_size", key)
    cohorts = _four_cohorts(df, key, (0.05, 0.04, 0.04, 0.04), seed, "traffic_spike")
    new_sessions = (
        F.when(F.col("cohort") == "A", sessions * uniform_between(u, 2.5, 5.0))
        .when(F.col("cohort") == "B", _guarded(sessions, F.greatest(F.lit(5.0), sessions * uniform_between(u, 0.05, 0.3))))
        .otherwise(sessions)
    )
    new_bounce = (
        F.when(F.col("cohort") == "C", _guarded(bounce, F.least(F.lit(1.0), bounce + uniform_between(u, 0.35, 0.55))))
        .when(F.col("cohort") == "D", _guarded(bounce, F.greatest(F.lit(0.0), bounce - uniform_between(u, 0.25, 0.45))))
        .otherwise(bounce)
    )
    j = df.join(cohorts, key, "left")
    return j.withColumn("sessions", new_sessions).withColumn("bounce_rate", new_bounce)


# Dirty-label levels of the signup export: (share of channel set null, share of plan_type
# overwritten with the badly formatted label).
DIRTY_LEVELS = {"messy": (0.10, 0.05), "typical": (0.05, 0.0)}
BAD_PLAN_LABEL = " PRO "


def inject_dirty_labels(df: DataFrame, level: str = "messy", seed: int = 123,
                        order: tuple[str, ...] = ("customer_id", "signup_date")) -> DataFrame:
    """Null exact shares of ``channel`` and overwrite exact shares of ``plan_type``.

    Rows are keyed by their position under ``order`` (then every other column),
    so rows that repeat an id are still told apart.
    """
    if level not in DIRTY_LEVELS:
        return df
    null_share, plan_share = DIRTY_LEVELS[level]
    rest = [c for c in df.columns if c not in order]
    keyed = dense_positions(df, [*order, *rest], "_pos")
    n = keyed.count()
    keys = keyed.select("_pos")
    nulls = draw(keys, "_pos", share_size(n, null_share), seed, "dirty_channel").withColumn("_null", F.lit(True))
    plans = draw(keys, "_pos", share_size(n, plan_share), seed, "dirty_plan").withColumn("_plan", F.lit(True))
    j = keyed.join(nulls, "_pos", "left").join(plans, "_pos", "left")
    j = j.withColumn("channel", F.when(F.col("_null"), F.lit(None).cast("string")).otherwise(F.col("channel")))
    j = j.withColumn("plan_type", F.when(F.col("_plan"), F.lit(BAD_PLAN_LABEL)).otherwise(F.col("plan_type")))
    return j.select(*df.columns)


# Quality-error shares per level: (country set null, rows appended as copies,
# signup_date replaced by an invalid date).
QUALITY_LEVELS = {"clean": (0.0, 0.0, 0.0), "moderate": (0.02, 0.01, 0.005), "dirty": (0.04, 0.02, 0.01)}
INVALID_DATE = "1900-01-01"


def inject_quality_errors(df: DataFrame, level: str = "moderate", seed: int = 123, key: str = "customer_id") -> DataFrame:
    """Null countries, append copies of random rows and write invalid signup dates."""
    null_share, dup_share, date_share = QUALITY_LEVELS.get(level, (0.0, 0.0, 0.0))
    if not any((null_share, dup_share, date_share)):
        return df
    n = df.count()
    keys = stored(df.select(key).distinct())
    nulls = draw(keys, key, share_size(n, null_share), seed, "quality_country").withColumn("_null", F.lit(True))
    dates = draw(keys, key, share_size(n, date_share), seed, "quality_date").withColumn("_date", F.lit(True))
    copies = draw(keys, key, share_size(n, dup_share), seed, "quality_copy")
    j = df.join(nulls, key, "left").join(dates, key, "left")
    j = j.withColumn("country", F.when(F.col("_null"), F.lit(None).cast("string")).otherwise(F.col("country")))
    j = j.withColumn("signup_date", F.when(F.col("_date"), F.to_date(F.lit(INVALID_DATE))).otherwise(F.col("signup_date")))
    originals = j.select(*df.columns)
    appended = df.join(copies, key, "left_semi").select(*df.columns)
    return originals.unionByName(appended)
