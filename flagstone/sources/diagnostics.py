"""The per-dataset diagnostics record: settings, thresholds, run metrics, top flags,
column profiles and time metadata, written as JSON and read back by the report.

Every nested part is bounded (20 flags per detector, one profile per column,
one metric row per detector), so the record is assembled from small collected
results; the heavy work behind each part runs as Spark jobs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flagstone.operators import multivariate, profile, ranking
from flagstone.plans.detect import DetectionResult

PROFILE_FIELDS = ["column", "n", "n_na", "pct_na", "n_unique", "mean", "sd", "min", "q1", "median", "q3", "max",
                  "iqr_lower", "iqr_upper", "mad_lower", "mad_upper"]

RECORD_SCHEMA = (
    "dataset string, generated_at timestamp, detectors array<string>, iqr_k double, mad_k double, "
    "lof_min_pts int, lof_threshold double, lof_quantile double, "
    "if_threshold double, if_quantile double, "
    "runtimes array<struct<detector:string, rows:bigint, flags:bigint, elapsed_sec:double, error:string>>, "
    "top_flags array<struct<detector:string, rank:int, row_index:bigint, columns:string, score:double, "
    "severity:string, notes:string>>, "
    "columns array<struct<column:string, n:bigint, n_na:bigint, pct_na:double, n_unique:bigint, mean:double, "
    "sd:double, min:double, q1:double, median:double, q3:double, max:double, iqr_lower:double, iqr_upper:double, "
    "mad_lower:double, mad_upper:double>>, "
    "time_col string, parse_ok boolean, n_unique_dates bigint, median_gap_days double, cadence string, "
    "id_cols array<string>"
)


def record(result: DetectionResult, reported: DataFrame | None = None) -> DataFrame:
    """The nested one-row diagnostics record of a finished detection run.

    Its top flags come from ``reported``, by default the flags that the run kept.
    """
    df, spec, settings = result.table, result.spec, result.settings
    spark = df.sparkSession
    cols = [c for c in spec.numeric_cols if c in df.columns]
    lof_thr, lof_q = result.thresholds.get(multivariate.LOF_LABEL, (None, None))
    if_thr, if_q = result.thresholds.get(multivariate.IF_LABEL, (None, None))
    top = ranking.top_flags(result.flags if reported is None else reported, 20).orderBy("detector", "rank").collect()
    prof = profile.numeric_profile(df, cols, **result.fits).orderBy("column").collect()
    meta = None
    if spec.time_col and spec.time_col in df.columns:
        meta = profile.time_cadence(df, spec.time_col, spec.id_cols).first()
    row = (
        spec.name,
        dt.datetime.now(dt.timezone.utc).replace(tzinfo=None),
        result.enabled,
        float(settings.iqr_k),
        float(settings.mad_z),
        int(settings.lof_min_pts) if settings.lof else None,
        lof_thr,
        lof_q,
        if_thr,
        if_q,
        [(r.label, r.rows, r.n_flags, r.elapsed_sec, r.error) for r in result.runs],
        [tuple(t) for t in top],
        [tuple(p[f] for f in PROFILE_FIELDS) for p in prof],
        spec.time_col if meta else None,
        meta["parse_ok"] if meta else None,
        meta["n_unique_dates"] if meta else None,
        meta["median_gap_days"] if meta else None,
        meta["cadence"] if meta else None,
        list(spec.id_cols) if meta else None,
    )
    return spark.createDataFrame([row], RECORD_SCHEMA)


def write_record(rec: DataFrame, path: str) -> None:
    """Write the record as JSON to the new folder ``path``."""
    rec.write.json(path)


def read_record(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(RECORD_SCHEMA).json(path)


def flat_view(rec: DataFrame) -> DataFrame:
    """The record's scalar fields and top-flag and profile keys as parallel arrays."""
    top = F.col("top_flags")
    return rec.select(
        "dataset", "generated_at", "detectors", "iqr_k", "mad_k", "lof_min_pts", "lof_threshold", "lof_quantile",
        F.transform(top, lambda t: t["detector"]).alias("top_flag_detectors"),
        F.transform(top, lambda t: t["rank"]).alias("top_flag_ranks"),
        F.transform(top, lambda t: t["row_index"]).alias("top_flag_rows"),
        F.transform(F.col("columns"), lambda c: c["column"]).alias("profiled_columns"),
        "time_col", "cadence",
    )
