"""A detection run over one dataset: detectors, controls and run metrics.

The run is fixed in order: every enabled detector produces a flag table,
the tables are bag-unioned, then sanitized, capped and filtered by minimum
support.  Each detector's flags are stored on their own, so its
elapsed time and any error belong to it: a failing detector yields no flags
and the run continues.  Later controls and reports reuse the stored
flags instead of recomputing the detectors.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flagstone.operators import controls, univariate
from flagstone.schema import FLAG_COLUMNS, as_flags, empty_flags, union_flags
from flagstone.session import stored


@dataclass(frozen=True)
class DatasetSpec:
    """Roles of a detection input: row key, numeric columns, optional time column."""

    name: str
    numeric_cols: tuple[str, ...] = ()
    row_key: str = "row_id"
    time_col: str | None = None
    id_cols: tuple[str, ...] = ()


@dataclass(frozen=True)
class DetectorSettings:
    """Which detectors run, with their parameters (off unless enabled)."""

    iqr: bool = True
    iqr_k: float = 1.5
    mad: bool = True
    mad_z: float = 3.5
    isolation: bool = False
    contamination: float | None = 0.02
    ntrees: int = 200
    sample_size: int = 256
    seed: int = 42
    lof: bool = False
    lof_min_pts: int = 10
    seasonal: bool = False
    seasonal_method: str = "stl"
    seasonal_alpha: float = 0.05


@dataclass(frozen=True)
class Controls:
    max_flagged_pct: float | None = None
    min_support_rows: int = 0


@dataclass
class DetectorRun:
    label: str
    rows: int
    flags: DataFrame
    n_flags: int
    elapsed_sec: float
    error: str | None


@dataclass
class DetectionResult:
    dataset: str
    n_rows: int
    n_columns: int
    runs: list[DetectorRun]
    raw: DataFrame
    after_cap: DataFrame
    flags: DataFrame
    table: DataFrame
    spec: DatasetSpec
    settings: DetectorSettings
    thresholds: dict[str, tuple[float | None, float]] = field(default_factory=dict)
    fits: dict[str, DataFrame] = field(default_factory=dict)

    @property
    def enabled(self) -> list[str]:
        return sorted(r.label for r in self.runs)

    def metrics(self, spark: SparkSession) -> DataFrame:
        rows = [(r.label, r.rows, r.n_flags, r.elapsed_sec, r.error) for r in self.runs]
        return spark.createDataFrame(
            rows, "detector string, rows long, flags long, elapsed_sec double, error string"
        )


DetectorFn = Callable[[DataFrame], DataFrame]


def _timed(label: str, rows: Callable[[], int], fn: Callable[[], DataFrame], spark: SparkSession) -> DetectorRun:
    start = time.perf_counter()
    try:
        n_rows = rows()
        flags = stored(as_flags(fn()))
        n = flags.count()
        err = None
    except Exception as exc:
        n_rows = 0 if "n_rows" not in locals() else n_rows
        flags, n = empty_flags(spark), 0
        err = f"{type(exc).__name__}: {exc}".strip()
    return DetectorRun(label, n_rows, flags, n, max(time.perf_counter() - start, 1e-9), err)


def detector_plan(
    df: DataFrame, spec: DatasetSpec, settings: DetectorSettings, thresholds: dict[str, tuple[float | None, float]], fits: dict[str, DataFrame]
) -> list[tuple[str, Callable[[], int], Callable[[], DataFrame]]]:
    """(label, rows scanned, flag builder) for every enabled detector.

    Cut-offs go to ``thresholds``, and what was fitted for each column to ``fits``
    under ``quartiles`` and ``deviations``, for whoever needs it after the run.
    """
    from flagstone.operators import multivariate, series_models

    cols = [c for c in spec.numeric_cols if c in df.columns]
    plan = []
    long = univariate.long_values(df, cols, spec.row_key)

    counted: list[int] = []

    def n_rows() -> int:
        # Counted once and shared by every detector of the run.
        if not counted:
            counted.append(df.count())
        return counted[0]

    def held(fit: DataFrame) -> DataFrame:
        # A fit has one row for each column.
        return df.sparkSession.createDataFrame(fit.collect(), fit.schema)

    def quartiles() -> DataFrame:
        # One pass fits the quartiles of both univariate detectors.
        if "quartiles" not in fits:
            fits["quartiles"] = held(univariate.quartiles(long))
        return fits["quartiles"]

    def deviations() -> DataFrame:
        fits["deviations"] = held(univariate.mad_fit(long, known=quartiles()))
        return fits["deviations"]

    if settings.iqr:
        plan.append((univariate.IQR_LABEL, n_rows,
                     lambda: univariate.iqr_flags(df, cols, spec.row_key, settings.iqr_k, long=long, known=quartiles())))
    if settings.mad:
        plan.append((univariate.MAD_LABEL, n_rows,
                     lambda: univariate.mad_flags(df, cols, spec.row_key, settings.mad_z, long=long, fit=deviations())))
    if settings.isolation:
        plan.append((multivariate.IF_LABEL, n_rows,
                     lambda: multivariate.isolation_forest_flags(
                         df, cols, spec.row_key, settings.contamination, settings.ntrees,
                         settings.sample_size, settings.seed, thresholds)))
    if settings.lof:
        plan.append((multivariate.LOF_LABEL,
                     lambda: multivariate.complete_rows(df, cols, spec.row_key).count(),
                     lambda: multivariate.lof_flags(df, cols, spec.row_key, settings.lof_min_pts,
                                                    thresholds=thresholds)))
    if spec.time_col and spec.time_col in df.columns:
        if settings.seasonal:
            plan.append((series_models.seasonal_label(settings.seasonal_method), n_rows,
                         lambda: series_models.seasonal_flags(
                             df, spec.time_col, cols, spec.row_key,
                             settings.seasonal_method, settings.seasonal_alpha)))
    return plan


def apply_controls(flags: DataFrame, n_rows: int, ctl: Controls) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(sanitized, after cap, after support) in the fixed control order."""
    clean = controls.sanitize_flags(flags)
    capped = controls.cap_flags(clean, n_rows, ctl.max_flagged_pct)
    kept = controls.min_support(capped, ctl.min_support_rows)
    return clean, capped, kept


def run_detection(
    df: DataFrame,
    spec: DatasetSpec,
    settings: DetectorSettings = DetectorSettings(),
    ctl: Controls = Controls(),
    extra_detectors: Sequence[tuple[str, DetectorFn]] = (),
) -> DetectionResult:
    """Run every enabled detector on ``df``, then the controls; flags are stored."""
    spark = df.sparkSession
    thresholds: dict[str, tuple[float | None, float]] = {}
    fits: dict[str, DataFrame] = {}
    plan = detector_plan(df, spec, settings, thresholds, fits)
    for label, fn in extra_detectors:
        plan.append((label, lambda: df.count(), lambda fn=fn: fn(df)))
    runs = [_timed(label, rows, fn, spark) for label, rows, fn in plan]
    n_rows = df.count()
    raw = union_flags([r.flags for r in runs]) if runs else empty_flags(spark)
    clean = controls.sanitize_flags(raw)
    capped = stored(controls.cap_flags(clean, n_rows, ctl.max_flagged_pct))
    kept = stored(controls.min_support(capped, ctl.min_support_rows))
    return DetectionResult(spec.name, n_rows, len(df.columns), runs, raw.select(*FLAG_COLUMNS), capped, kept,
                           df, spec, settings, thresholds, fits)


def stage_counts(result: DetectionResult) -> DataFrame:
    """Flag counts per detector and combined: raw, after the cap, after support."""
    spark = result.raw.sparkSession
    raw = result.raw.groupBy("detector").count().select(F.lit("raw").alias("stage"), "detector", F.col("count").alias("flags"))
    totals = [
        ("raw", "combined", result.raw.count()),
        ("after_cap", "combined", result.after_cap.count()),
        ("after_support", "combined", result.flags.count()),
    ]
    tot = spark.createDataFrame(totals, "stage string, detector string, flags long")
    return raw.unionByName(tot)
