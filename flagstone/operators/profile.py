"""Column profiles, time metadata, report statistics and data-quality checks.

All of these are one or two aggregation passes over a long
``(column, value)`` form; quantiles come from the exact selector in
``quantiles``, so no column is gathered into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flagstone.functions.numeric import lenient_double, round_even
from flagstone.operators.quantiles import exact_quantiles
from flagstone.operators.timeseries import parse_time
from flagstone.operators.univariate import MAD_SCALE

NUMERIC_TYPES = (
    T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType,
)


def numeric_columns(df: DataFrame, configured: Sequence[str] | None = None) -> list[str]:
    """Configured columns that exist, in configured order; else every numeric column."""
    if configured:
        present = set(df.columns)
        return [c for c in configured if c in present]
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES)]


def _raw_long(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Long form ``(column, raw, x)``: the raw value as text (NaN and unparseable
    text kept, so they count as values) and the leniently coerced double."""
    items = F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("raw"), lenient_double(c).alias("x"))
        for c in columns
    ])
    return df.select(F.inline(items))


def numeric_profile(
    df: DataFrame, columns: Sequence[str], iqr_k: float = 1.5, mad_z: float = 3.5,
    quartiles: DataFrame | None = None, deviations: DataFrame | None = None,
) -> DataFrame:
    """Per column: counts, nulls, distinct values, moments, quartiles, IQR and MAD bounds.

    ``quartiles`` and ``deviations`` of the same columns, as the univariate detectors fit them, save passes.
    """
    columns = list(columns)
    spark = df.sparkSession
    long = _raw_long(df, columns)
    counts = long.groupBy("column").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("raw").isNull()).alias("n_na"),
        F.count_distinct("raw").alias("_nd"),
        F.avg("x").alias("mean"),
        F.stddev_samp("x").alias("sd"),
        F.min("x").alias("min"),
        F.max("x").alias("max"),
    )
    if quartiles is None:
        q = exact_quantiles(long, "x", [0.25, 0.5, 0.75], by=["column"], few_groups=True, names=["q1", "median", "q3"])
    else:
        q = quartiles.select(F.col("columns").alias("column"), "n", "q1", "median", "q3")
    if deviations is None:
        dev = long.join(F.broadcast(q.select("column", "median")), "column").select("column", F.abs(F.col("x") - F.col("median")).alias("ad"))
        mad = exact_quantiles(dev, "ad", [0.5], by=["column"], few_groups=True, names=["mad_raw"])
        mad = mad.select("column", (F.lit(MAD_SCALE) * F.col("mad_raw")).alias("mad"))
    else:
        mad = deviations.select(F.col("columns").alias("column"), "mad")
    names = spark.createDataFrame([(c, i) for i, c in enumerate(columns)], "column string, _ord int")
    out = (
        names.join(counts, "column", "left")
        .join(q.drop("n"), "column", "left")
        .join(mad, "column", "left")
    )
    iqr = F.col("q3") - F.col("q1")
    madv = F.col("mad")
    n_unique = F.col("_nd") + F.when(F.col("n_na") > 0, 1).otherwise(0)
    pct = F.when(F.col("n") > 0, round_even(F.lit(100.0) * F.col("n_na") / F.col("n"), 3))
    return out.orderBy("_ord").select(
        "column",
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
        F.coalesce(F.col("n_na"), F.lit(0)).cast("long").alias("n_na"),
        pct.alias("pct_na"),
        n_unique.cast("long").alias("n_unique"),
        "mean",
        "sd",
        "min",
        "q1",
        "median",
        "q3",
        "max",
        F.when(iqr != 0, F.col("q1") - F.lit(iqr_k) * iqr).alias("iqr_lower"),
        F.when(iqr != 0, F.col("q3") + F.lit(iqr_k) * iqr).alias("iqr_upper"),
        F.when(madv != 0, F.col("median") - F.lit(mad_z) * madv).alias("mad_lower"),
        F.when(madv != 0, F.col("median") + F.lit(mad_z) * madv).alias("mad_upper"),
    )


def _cadence(gap):
    return F.when(gap <= 1, "daily").when(gap <= 7, "weekly-ish").otherwise("monthly-ish")


def time_cadence(df: DataFrame, time_col: str, id_cols: Sequence[str] = ()) -> DataFrame:
    """One row of time metadata: parse_ok, distinct days, median gap and cadence label.

    The distinct days of a table are bounded by its calendar span, so the gap
    series is small whatever the row count.
    """
    spark = df.sparkSession
    days = parse_time(df, time_col).select("_day").where(F.col("_day").isNotNull()).distinct()
    w = Window.orderBy("_day")
    gaps = days.select(F.datediff("_day", F.lag("_day").over(w)).cast("double").alias("gap"))
    n_days = days.count()
    med = None
    if n_days >= 2:
        med = gaps.where(F.col("gap").isNotNull()).agg(F.percentile("gap", 0.5)).first()[0]
    row = (time_col, n_days > 0, int(n_days), med, None)
    schema = "time_col string, parse_ok boolean, n_unique_dates long, median_gap_days double, cadence string"
    out = spark.createDataFrame([row], schema)
    return out.select(
        "time_col",
        "parse_ok",
        "n_unique_dates",
        "median_gap_days",
        F.when(F.col("median_gap_days").isNotNull(), _cadence(F.col("median_gap_days"))).alias("cadence"),
        F.array(*[F.lit(c) for c in id_cols]).cast("array<string>").alias("id_cols"),
    )


def cadence_by(df: DataFrame, key: str, date_col: str) -> DataFrame:
    """Per key: distinct dates, median gap between consecutive distinct dates, cadence.

    A key's distinct dates are bounded by the calendar, so each per-key gap
    list is small even for a key that holds most rows.
    """
    days = df.select(key, F.col(date_col).cast("date").alias("d")).where(F.col("d").isNotNull()).distinct()
    w = Window.partitionBy(key).orderBy("d")
    gaps = days.withColumn("gap", F.datediff("d", F.lag("d").over(w)).cast("double"))
    g = gaps.groupBy(key).agg(
        F.count(F.lit(1)).alias("n_unique_dates"),
        F.percentile("gap", 0.5).alias("median_gap_days"),
    )
    return g.select(
        key,
        F.col("n_unique_dates").cast("long"),
        "median_gap_days",
        F.when(F.col("median_gap_days").isNotNull(), _cadence(F.col("median_gap_days"))).alias("cadence"),
    )


def histogram_bins(df: DataFrame, columns: Sequence[str], bins: int = 30) -> DataFrame:
    """Equal-width bin counts per column from min to max; the maximum is in the last bin."""
    long = _raw_long(df, columns).select("column", "x").where(F.col("x").isNotNull())
    rng = long.groupBy("column").agg(F.min("x").alias("lo"), F.max("x").alias("hi"))
    j = long.join(F.broadcast(rng), "column")
    w = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    b = F.when(F.col("hi") == F.col("lo"), 1).otherwise(
        F.least(F.floor((F.col("x") - F.col("lo")) / w) + 1, F.lit(bins))
    ).cast("int")
    g = j.withColumn("bin", b).groupBy("column", "bin", "lo", "hi").count()
    width = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    return g.select(
        "column",
        "bin",
        (F.col("lo") + (F.col("bin") - 1) * width).alias("bin_lower"),
        (F.col("lo") + F.col("bin") * width).alias("bin_upper"),
        F.col("count").cast("long"),
    )


def boxplot_stats(df: DataFrame, columns: Sequence[str], k: float = 1.5) -> DataFrame:
    """Quartiles, whisker ends (extreme values within k IQR) and values outside them."""
    long = _raw_long(df, columns).select("column", "x").where(F.col("x").isNotNull())
    q = exact_quantiles(long, "x", [0.25, 0.5, 0.75], by=["column"], few_groups=True, names=["q1", "median", "q3"])
    j = long.join(F.broadcast(q), "column")
    iqr = F.col("q3") - F.col("q1")
    lo = F.col("q1") - F.lit(k) * iqr
    hi = F.col("q3") + F.lit(k) * iqr
    w = j.groupBy("column", "q1", "median", "q3").agg(
        F.min(F.when(F.col("x") >= lo, F.col("x"))).alias("whisker_low"),
        F.max(F.when(F.col("x") <= hi, F.col("x"))).alias("whisker_high"),
    )
    j2 = long.join(F.broadcast(w.select("column", "whisker_low", "whisker_high")), "column")
    out = j2.groupBy("column").agg(
        F.count_if((F.col("x") < F.col("whisker_low")) | (F.col("x") > F.col("whisker_high"))).alias("n_outside")
    )
    return w.join(out, "column").select(
        "column", "q1", "median", "q3", "whisker_low", "whisker_high", F.col("n_outside").cast("long")
    )


def quality_checks(df: DataFrame) -> DataFrame:
    """Per column of any type: rows, nulls, null share, distinct non-null values, uniqueness."""
    spark = df.sparkSession
    cols = df.columns
    aggs = [F.count(F.lit(1)).alias("_n")]
    for i, c in enumerate(cols):
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"_null{i}"))
        aggs.append(F.count_distinct(F.col(c)).alias(f"_nd{i}"))
    row = df.agg(*aggs).first()
    n = int(row["_n"])
    data = []
    for i, c in enumerate(cols):
        nn, nd = int(row[f"_null{i}"]), int(row[f"_nd{i}"])
        pct = round(100.0 * nn / n, 3) if n else None
        data.append((c, n, nn, pct, nd, nn == 0 and nd == n))
    schema = "column string, n long, n_null long, pct_null double, n_distinct long, is_unique boolean"
    out = spark.createDataFrame(data, schema)
    return out.withColumn("pct_null", round_even(F.lit(100.0) * F.col("n_null") / F.col("n"), 3))


def rule_candidates(df: DataFrame, k: float = 1.5, max_values: int = 20) -> DataFrame:
    """Suggested rules: numeric ranges (IQR fences), allowed string values, unique keys."""
    spark = df.sparkSession
    numeric = numeric_columns(df)
    strings = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    aggs = [F.count(F.lit(1)).alias("_n")]
    for i, c in enumerate(df.columns):
        aggs += [F.count_if(F.col(c).isNull()).alias(f"_null{i}"), F.count_distinct(F.col(c)).alias(f"_nd{i}")]
    stats = df.agg(*aggs).first()
    n = int(stats["_n"])
    rows: list[tuple] = []
    if numeric:
        long = _raw_long(df, numeric).select("column", "x")
        q = exact_quantiles(long, "x", [0.25, 0.75], by=["column"], few_groups=True, names=["q1", "q3"]).collect()
        for r in q:
            iqr = r["q3"] - r["q1"]
            if iqr != 0:
                rows.append((r["column"], "range", r["q1"] - k * iqr, r["q3"] + k * iqr, None))
    low_card = [c for i, c in enumerate(df.columns) if c in strings and 1 <= stats[f"_nd{i}"] <= max_values]
    if low_card:
        sets = df.agg(*[F.array_sort(F.collect_set(c)).alias(c) for c in low_card]).first()
        for c in low_card:
            rows.append((c, "allowed_values", None, None, list(sets[c])))
    for i, c in enumerate(df.columns):
        if stats[f"_null{i}"] == 0 and stats[f"_nd{i}"] == n:
            rows.append((c, "unique", None, None, None))
    schema = "column string, rule string, lower double, upper double, allowed array<string>"
    return spark.createDataFrame(rows, schema)


def snapshot_drift(before: DataFrame, after: DataFrame) -> DataFrame:
    """Column-by-column profile change between two snapshots of one table."""
    numeric = set(numeric_columns(before))

    def profile(df: DataFrame, tag: str) -> DataFrame:
        spark = df.sparkSession
        cols = df.columns
        aggs = [F.count(F.lit(1)).alias("_n")]
        for i, c in enumerate(cols):
            aggs.append(F.count_if(F.col(c).isNull()).alias(f"_null{i}"))
            if c in numeric:
                aggs.append(F.avg(lenient_double(c)).alias(f"_mean{i}"))
        row = df.agg(*aggs).first()
        n = int(row["_n"])
        med = {}
        num = [c for c in cols if c in numeric]
        if num and n:
            long = _raw_long(df, num).select("column", "x")
            for r in exact_quantiles(long, "x", [0.5], by=["column"], few_groups=True, names=["median"]).collect():
                med[r["column"]] = r["median"]
        data = []
        for i, c in enumerate(cols):
            nn = int(row[f"_null{i}"])
            data.append(
                (c, dict(df.dtypes)[c], n, (100.0 * nn / n) if n else None,
                 row[f"_mean{i}"] if c in numeric else None, med.get(c))
            )
        schema = f"column string, type string, n_{tag} long, pct_null_{tag} double, mean_{tag} double, median_{tag} double"
        out = spark.createDataFrame(data, schema)
        return out.withColumn(f"pct_null_{tag}", round_even(f"pct_null_{tag}", 3)).withColumn("_ord", F.monotonically_increasing_id())

    b = profile(before, "before")
    a = profile(after, "after").drop("type", "_ord")
    j = b.join(a, "column", "full_outer").orderBy("_ord")

    def differs(x: str) -> F.Column:
        return ~F.col(f"{x}_before").eqNullSafe(F.col(f"{x}_after"))

    return j.select(
        "column",
        "type",
        "n_before",
        "n_after",
        "pct_null_before",
        "pct_null_after",
        "mean_before",
        "mean_after",
        "median_before",
        "median_after",
        (differs("pct_null") | differs("mean") | differs("median")).alias("changed"),
    )


__all__ = [
    "boxplot_stats",
    "cadence_by",
    "histogram_bins",
    "numeric_columns",
    "numeric_profile",
    "quality_checks",
    "rule_candidates",
    "snapshot_drift",
    "time_cadence",
]
