"""Which sensitivity of the univariate detectors finds planted anomalies best."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flagstone.operators.univariate import IQR_LABEL, MAD_LABEL, is_finite, long_values, mad_fit, quartiles
from flagstone.session import materialize

IQR_SETTINGS, MAD_SETTINGS = (1.2, 1.5, 3.0), (2.5, 3.0, 3.5)


def score_settings(planted: DataFrame, cohorts: Mapping[str, Sequence[str]], row_key: str = "row_id") -> DataFrame:
    """Per detector and setting: how many values it flags, how many planted ones are among them, and whether it is the best.

    ``planted`` has a ``cohort`` for each row changed by planting, and ``cohorts`` names
    for every column the cohorts whose value in it was changed.  The detectors are fitted once
    and every value is held against all settings in one pass.  The best setting has the highest
    F1 score, the larger one on a tie.
    """
    values = long_values(planted, list(cohorts), row_key)
    known = materialize(quartiles(values))
    fits = known.join(mad_fit(values, known=known).select("columns", "mad"), "columns")
    marked = planted.where("cohort is not null").select(F.col(row_key).cast("long").alias("row_index"), "cohort")
    changed = F.array(*[F.lit(f"{column} {cohort}") for column, names in cohorts.items() for cohort in names])
    hit = F.coalesce(F.array_contains(changed, F.concat_ws(" ", "columns", "cohort")), F.lit(False))
    # There is one fit per column.
    rows = values.join(F.broadcast(fits), "columns").join(marked, "row_index", "left").withColumn("hit", hit)
    spread, x = F.col("q3") - F.col("q1"), F.col("x")
    flagged = [(IQR_LABEL, k, (spread > 0) & is_finite(spread) & ((x < F.col("q1") - F.lit(k) * spread) | (x > F.col("q3") + F.lit(k) * spread))) for k in IQR_SETTINGS]
    flagged += [(MAD_LABEL, z, (F.col("mad") > 0) & is_finite("mad") & (F.try_divide(F.abs(x - F.col("median")), "mad") >= z)) for z in MAD_SETTINGS]
    counts = rows.agg(F.count_if("hit").alias("planted"), *[f(c).alias(f"{name}_{i}") for i, (*_, c) in enumerate(flagged) for name, f in (("flagged", F.count_if), ("found", lambda c: F.count_if(c & F.col("hit"))))])
    each = [F.struct(F.lit(d).alias("detector"), F.lit(s).alias("setting"), F.col(f"flagged_{i}").alias("flagged"), F.col(f"found_{i}").alias("found")) for i, (d, s, _) in enumerate(flagged)]
    out = counts.select("planted", F.inline(F.array(*each))).select("detector", "setting", "planted", "flagged", "found")
    out = out.withColumns({"recall": F.try_divide("found", "planted"), "precision": F.try_divide("found", "flagged"), "f1": F.try_divide(2 * F.col("found"), F.col("planted") + F.col("flagged"))})
    best = Window.partitionBy("detector").orderBy(F.desc_nulls_last("f1"), F.desc("setting"))
    return out.withColumn("chosen", (F.row_number().over(best) == 1) & F.col("f1").isNotNull())
