"""Univariate detectors: Tukey fences (IQR) and robust z-scores (MAD).

Each detector is split into a *fit* (a small statistics table with one row per
column, or per group and column when ``by`` is given) and a *flag* step that
joins the fit back to the long-form values.  The fit of an ungrouped run has
one row per column, so it is broadcast; grouped fits are joined normally and
left to adaptive execution.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagstone.functions.numeric import is_finite, lenient_double, round_even
from flagstone.operators.quantiles import exact_quantiles
from flagstone.schema import as_flags

IQR_LABEL = "univariate.IQR"
MAD_LABEL = "univariate.MAD"
MAD_SCALE = 1.4826


def long_values(
    df: DataFrame, columns: Sequence[str], row_index: str = "row_index", by: Sequence[str] = ()
) -> DataFrame:
    """Long form ``(by..., row_index, columns, x)`` of the non-null coerced values."""
    cols = [c for c in columns if c in df.columns]
    base = df.select(
        F.col(row_index).cast("long").alias("row_index"),
        *[F.col(b) for b in by],
        *[lenient_double(c).alias(c) for c in cols],
    )
    if not cols:
        return base.select("row_index", *by, F.lit(None).cast("string").alias("columns"), F.lit(None).cast("double").alias("x")).where("false")
    return base.unpivot(["row_index", *by], cols, "columns", "x").where(F.col("x").isNotNull())


def quartiles(long: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per (group, column): n, q1, median and q3, from which both detectors can be fitted."""
    return exact_quantiles(
        long, "x", [0.25, 0.5, 0.75], by=[*by, "columns"], few_groups=not by, names=["q1", "median", "q3"]
    )


def iqr_fit(
    long: DataFrame, k: float = 1.5, by: Sequence[str] = (), known: DataFrame | None = None
) -> DataFrame:
    """Per (group, column): q1, q3, iqr, lower, upper; ``known`` quartiles save a pass."""
    keys = [*by, "columns"]
    if known is None:
        known = exact_quantiles(long, "x", [0.25, 0.75], by=keys, few_groups=not by, names=["q1", "q3"])
    return (
        known.select(*keys, "n", "q1", "q3")
        .withColumn("iqr", F.col("q3") - F.col("q1"))
        .withColumn("lower", F.col("q1") - F.lit(float(k)) * F.col("iqr"))
        .withColumn("upper", F.col("q3") + F.lit(float(k)) * F.col("iqr"))
    )


def mad_fit(long: DataFrame, by: Sequence[str] = (), known: DataFrame | None = None) -> DataFrame:
    """Per (group, column): median and scaled MAD (1.4826 x median absolute deviation)."""
    keys = [*by, "columns"]
    med = known
    if med is None:
        med = exact_quantiles(long, "x", [0.5], by=keys, few_groups=not by, names=["median"])
    med = med.select(*keys, "n", "median")
    side = F.broadcast(med.select(*keys, "median")) if not by else med.select(*keys, "median")
    dev = long.join(side, keys).select(*keys, F.abs(F.col("x") - F.col("median")).alias("ad"))
    mad = exact_quantiles(dev, "ad", [0.5], by=keys, few_groups=not by, names=["mad_raw"])
    return med.join(mad.select(*keys, "mad_raw"), keys).select(
        *keys, "n", "median", (F.lit(MAD_SCALE) * F.col("mad_raw")).alias("mad")
    )


def iqr_flags(
    df: DataFrame,
    columns: Sequence[str],
    row_index: str = "row_index",
    k: float = 1.5,
    by: Sequence[str] = (),
    long: DataFrame | None = None,
    known: DataFrame | None = None,
) -> DataFrame:
    """Flag values strictly outside the Tukey fences ``Q1 - k IQR`` and ``Q3 + k IQR``."""
    long = long if long is not None else long_values(df, columns, row_index, by)
    fit = iqr_fit(long, k, by, known)
    return flags_from_fences(long, fit, k, by)


def flags_from_fences(long: DataFrame, fit: DataFrame, k: float, by: Sequence[str] = ()) -> DataFrame:
    """IQR flags of long-form values against a fit of (q1, q3, iqr, lower, upper)."""
    keys = [*by, "columns"]
    fit = fit.where((F.col("iqr") > 0) & is_finite("iqr"))
    side = F.broadcast(fit) if not by else fit
    j = long.join(side, keys).where((F.col("x") < F.col("lower")) | (F.col("x") > F.col("upper")))
    raw = F.when(
        F.col("x") < F.col("lower"), (F.col("lower") - F.col("x")) / F.col("iqr")
    ).otherwise((F.col("x") - F.col("upper")) / F.col("iqr"))
    out = j.select(
        *by,
        "row_index",
        F.lit(IQR_LABEL).alias("detector"),
        round_even(raw, 3).alias("score"),
        F.when(raw >= 2, "high").when(raw >= 1, "medium").otherwise("low").alias("severity"),
        "columns",
        F.format_string(
            "Q1=%.3f Q3=%.3f IQR=%.3f k=%.2f",
            round_even("q1", 3),
            round_even("q3", 3),
            round_even("iqr", 3),
            F.lit(float(k)),
        ).alias("notes"),
    )
    return as_flags(out, *by)


def mad_flags(
    df: DataFrame,
    columns: Sequence[str],
    row_index: str = "row_index",
    z_thresh: float = 3.5,
    by: Sequence[str] = (),
    long: DataFrame | None = None,
    known: DataFrame | None = None,
    fit: DataFrame | None = None,
) -> DataFrame:
    """Flag values whose robust z-score ``|x - median| / MAD`` is at least ``z_thresh``; ``known`` quartiles or a whole ``fit`` save passes."""
    long = long if long is not None else long_values(df, columns, row_index, by)
    keys = [*by, "columns"]
    fit = (mad_fit(long, by, known) if fit is None else fit).where((F.col("mad") > 0) & is_finite("mad"))
    side = F.broadcast(fit) if not by else fit
    raw = F.abs(F.col("x") - F.col("median")) / F.col("mad")
    j = long.join(side, keys).where(raw >= F.lit(float(z_thresh)))
    out = j.select(
        *by,
        "row_index",
        F.lit(MAD_LABEL).alias("detector"),
        round_even(raw, 3).alias("score"),
        F.when(raw >= F.lit(float(z_thresh) + 1.0), "high").otherwise("medium").alias("severity"),
        "columns",
        F.format_string(
            "median=%.3f MAD=%.3f z_thresh=%.2f",
            round_even("median", 3),
            round_even("mad", 3),
            F.lit(float(z_thresh)),
        ).alias("notes"),
    )
    return as_flags(out, *by)
