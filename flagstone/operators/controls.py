"""Controls that thin a flag table: sanitize, cap, minimum support, windows, whitelist.

The order of a detection run is fixed: union, sanitize, cap, support.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagstone.functions.dates import lenient_timestamp
from flagstone.operators.quantiles import kth_smallest


def sanitize_flags(flags: DataFrame) -> DataFrame:
    """Drop flags without a row id or with an infinite/NaN score; keep null scores."""
    s = F.col("score")
    ok = s.isNull() | (~F.isnan(s) & (F.abs(s) < F.lit(float("inf"))))
    return flags.where(F.col("row_index").isNotNull() & ok)


def cap_size(n_rows: int, max_pct: float | None) -> int | None:
    """Rows the cap keeps: ``ceil(n * (pct / 100))``; None when the cap is off."""
    if max_pct is None or not math.isfinite(max_pct) or max_pct <= 0:
        return None
    return int(math.ceil(n_rows * (max_pct / 100.0)))


def cap_flags(flags: DataFrame, n_rows: int, max_pct: float | None) -> DataFrame:
    """Keep every flag of the ``cap`` best rows, ranked by their highest score.

    Rows whose scores are all null rank last; ties go to the smaller
    row_index.  The cut is found by exact selection on the per-row maxima
    (one threshold score, then one threshold row among the tied rows), so no
    global sort or single-task limit is needed.
    """
    cap = cap_size(n_rows, max_pct)
    if cap is None:
        return flags
    per_row = flags.groupBy("row_index").agg(F.max("score").alias("_s"))
    key = F.coalesce(-F.col("_s"), F.lit(float("inf")))
    per_row = per_row.select("row_index", key.alias("_key"))
    m = per_row.count()
    if m <= cap:
        return flags
    t = kth_smallest(per_row, "_key", cap)
    better = per_row.where(F.col("_key") < F.lit(t))
    need = cap - better.count()
    tied = per_row.where(F.col("_key") == F.lit(t))
    last = kth_smallest(tied, "row_index", need)
    keep = per_row.where(
        (F.col("_key") < F.lit(t)) | ((F.col("_key") == F.lit(t)) & (F.col("row_index") <= F.lit(int(last))))
    ).select("row_index")
    return flags.join(keep, "row_index", "left_semi").select(*flags.columns)


def min_support(flags: DataFrame, minimum: int) -> DataFrame:
    """Drop flags whose ``columns`` group holds fewer than ``minimum`` flags."""
    if minimum is None or minimum <= 1:
        return flags
    groups = flags.groupBy("columns").count().where(F.col("count") >= minimum).select("columns")
    return flags.join(groups, "columns", "left_semi").select(*flags.columns)


def suppress_windows(
    flags: DataFrame,
    table: DataFrame,
    windows: Sequence[tuple[str, str]],
    time_col: str,
    row_key: str = "row_id",
) -> DataFrame:
    """Drop flags whose row's parsed day falls in any inclusive (start, end) window.

    Rows whose time does not parse are kept.  Windows are few literals, so the
    test is a filter on the table side followed by an anti join.
    """
    if not windows:
        return flags
    day = F.to_date(lenient_timestamp(F.col(time_col).cast("string")))
    inside = None
    for start, end in windows:
        cond = day.between(F.to_date(F.lit(start)), F.to_date(F.lit(end)))
        inside = cond if inside is None else inside | cond
    hit = table.where(inside).select(F.col(row_key).cast("long").alias("row_index"))
    return flags.join(hit, "row_index", "left_anti").select(*flags.columns)


def whitelist(
    flags: DataFrame,
    table: DataFrame,
    skip_columns: Sequence[str] = (),
    value_ranges: Sequence[tuple[str, float, float]] = (),
    row_key: str = "row_id",
) -> DataFrame:
    """Skip whitelisted columns and drop flags whose row's value lies in an allowed range."""
    out = flags
    if skip_columns:
        out = out.where(~F.col("columns").isin(list(skip_columns)))
    for column, lo, hi in value_ranges:
        allowed = table.where(
            F.col(column).cast("double").between(F.lit(float(lo)), F.lit(float(hi)))
        ).select(F.col(row_key).cast("long").alias("row_index"), F.lit(column).alias("columns"))
        out = out.join(allowed, ["row_index", "columns"], "left_anti")
    return out.select(*flags.columns)


def column_severity(flags: DataFrame, n_rows: int, high: float = 0.03, medium: float = 0.01) -> DataFrame:
    """Grade each ``columns`` value by its share of flagged table rows."""
    if high < medium:
        raise ValueError("the high threshold must not be below the medium threshold")
    g = flags.groupBy("columns").agg(F.count_distinct("row_index").alias("flagged_rows"))
    share = F.col("flagged_rows") / F.lit(float(n_rows))
    return g.select(
        "columns",
        F.col("flagged_rows").cast("long"),
        share.alias("share"),
        F.when(share >= high, "high").when(share >= medium, "medium").otherwise("low").alias("grade"),
    )
