"""Named jobs for the multivariate and time-series model detectors and full runs.

Every job takes ``(spark, data_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flagstone.operators import multivariate, ranking, series_models
from flagstone.plans.detect import Controls, DetectorSettings, run_detection
from flagstone.plans.detection_jobs import ACCOUNTS, TRAFFIC, batch_results, tagged_flags
from flagstone.plans.outputs import write_outputs
from flagstone.schema import FLAG_COLUMNS, union_flags
from flagstone.session import stored
from flagstone.sources.tables import read_table

# Settings of the batch example run and of the loose run used on planted spikes.
BATCH_SETTINGS = DetectorSettings(isolation=True, contamination=0.03, lof=True, lof_min_pts=10, seasonal=True)
BATCH_CONTROLS = Controls(10.0, 2)
SPIKY_SETTINGS = DetectorSettings(
    iqr_k=1.2, mad_z=2.5, isolation=True, contamination=0.20, lof=True, lof_min_pts=5, seasonal=True
)
SPIKY_CONTROLS = Controls(50.0, 1)
FULL_ACCOUNT_SETTINGS = DetectorSettings(isolation=True, contamination=0.02)
FULL_ACCOUNT_CONTROLS = Controls(5.0, 1)


def metrics_lof_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete accounts in the top 2% of LOF (minPts 10) on spend and visits."""
    am = read_table(spark, data_dir, "account_metrics")
    return multivariate.lof_flags(am, ACCOUNTS.numeric_cols, "row_id", 10)


def lof_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 0.98 LOF quantile over complete accounts, with the number of points."""
    am = read_table(spark, data_dir, "account_metrics")
    scores = stored(multivariate.lof_scores(am, ACCOUNTS.numeric_cols, "row_id", 10))
    n = scores.count()
    thr = multivariate.lof_threshold(scores, 0.98) if n else None
    return spark.createDataFrame([(thr, 0.98, n)], "threshold double, quantile double, n_points long")


def metrics_isolation_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts in the top 2% of isolation-forest scores (200 trees of 256 rows, seed 42)."""
    am = read_table(spark, data_dir, "account_metrics")
    return multivariate.isolation_forest_flags(am, ACCOUNTS.numeric_cols, "row_id", 0.02, 200, 256, 42)


def isolation_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """The isolation score cut-off on accounts and the quantile it is taken at."""
    am = read_table(spark, data_dir, "account_metrics")
    scores = stored(multivariate.isolation_scores(am, ACCOUNTS.numeric_cols, "row_id", 200, 256, 42))
    thr, q = multivariate.isolation_threshold(scores, 0.02)
    return spark.createDataFrame([(thr, q, scores.count())], "threshold double, quantile double, n_points long")


def traffic_seasonal_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traffic days whose STL remainder leaves the normal band (alpha 0.05)."""
    wt = read_table(spark, data_dir, "web_traffic")
    return series_models.seasonal_flags(wt, "visit_date", TRAFFIC.numeric_cols, "row_id", "stl", 0.05)


def traffic_seasonal_decompose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every traffic daily mean with season, trend, remainder, band and anomaly mark."""
    wt = read_table(spark, data_dir, "web_traffic")
    return series_models.seasonal_decompose(wt, "visit_date", TRAFFIC.numeric_cols, "stl", 0.05)


def usage_seasonal_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """STL outlier days of every account's daily mean minutes, series spread over tasks by account."""
    usage = read_table(spark, data_dir, "usage_daily")
    flags = series_models.seasonal_flags(usage, "date", ["active_minutes"], None, "stl", 0.05, by=["customer_id"])
    return flags.select("customer_id", F.col("day").alias("date"), "detector", "score", "severity", "columns", "notes")


def detector_run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows read, flags, elapsed time and error of IQR, MAD and LOF on accounts."""
    am = read_table(spark, data_dir, "account_metrics")
    result = run_detection(am, ACCOUNTS, DetectorSettings(lof=True), Controls(5.0, 1))
    return result.metrics(spark)


def account_outlier_run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Account run with IQR, MAD and isolation forest, 5% cap, in flags-file order; writes its outputs."""
    am = read_table(spark, data_dir, "account_metrics")
    result = run_detection(am, ACCOUNTS, FULL_ACCOUNT_SETTINGS, FULL_ACCOUNT_CONTROLS)
    write_outputs(spark, [result], out_dir)
    return ranking.flags_in_output_order(result.flags)


def batch_outlier_run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Both detection inputs with IQR, MAD, forest, LOF and seasonal detectors, 10% cap, support 2; writes its outputs."""
    results = batch_results(spark, data_dir, settings=BATCH_SETTINGS, ctl=BATCH_CONTROLS)
    write_outputs(spark, results, out_dir)
    return tagged_flags(results)


def _spiky_run(spark: SparkSession, data_dir: str):
    """Planted inputs, the loose batch run over them, and every planted row.

    Returns (results, cohorts) where ``cohorts`` holds ``dataset``,
    ``row_index`` and ``cohort`` for every row a planting rule changed.
    """
    from flagstone.plans import inject

    am = read_table(spark, data_dir, "account_metrics")
    wt = read_table(spark, data_dir, "web_traffic")
    am_spiky = stored(inject.inject_account_spikes(am, seed=123))
    wt_spiky = stored(inject.inject_traffic_spikes(wt, seed=123))
    tables = {
        "account_metrics": am_spiky.drop("cohort"),
        "web_traffic": wt_spiky.drop("cohort"),
    }
    results = batch_results(spark, data_dir, settings=SPIKY_SETTINGS, ctl=SPIKY_CONTROLS, tables=tables)
    cohorts = union_flags([
        am_spiky.select(F.lit("account_metrics").alias("dataset"), F.col("row_id").alias("row_index"), "cohort"),
        wt_spiky.select(F.lit("web_traffic").alias("dataset"), F.col("row_id").alias("row_index"), "cohort"),
    ]).where(F.col("cohort").isNotNull())
    return results, cohorts


def spiky_outlier_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plant spikes into both inputs, run the loose batch settings, and mark recovered rows.

    Returns the kept flags with ``planted`` = the cohort that changed the
    flagged row (null when the row was not touched).
    """
    results, cohorts = _spiky_run(spark, data_dir)
    return tagged_flags(results).join(cohorts, ["dataset", "row_index"], "left").select(
        "dataset", *FLAG_COLUMNS, F.col("cohort").alias("planted")
    )


def flag_recovery_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recall of planted anomalies after the spiky run, per dataset, detector and cohort."""
    results, cohorts = _spiky_run(spark, data_dir)
    return recovery_table(spark, results, cohorts)


def recovery_table(spark: SparkSession, results, cohorts: DataFrame) -> DataFrame:
    """For every planting cohort and enabled detector of each dataset: how many
    rows were planted, how many of them carry at least one kept flag of the
    detector (``any`` = of any detector), and the share recovered.  Detectors
    that recover nothing still appear, with zero.

    ``results`` are detection results (``dataset``, ``enabled``, ``flags``);
    ``cohorts`` holds ``dataset``, ``row_index`` and ``cohort`` per planted row.
    """
    flagged = tagged_flags(results).select("dataset", "detector", "row_index").distinct()
    flagged = flagged.unionByName(flagged.select("dataset", F.lit("any").alias("detector"), "row_index").distinct())
    hits = flagged.join(cohorts, ["dataset", "row_index"]).groupBy("dataset", "detector", "cohort").agg(
        F.count(F.lit(1)).alias("flagged_rows")
    )
    planted = cohorts.groupBy("dataset", "cohort").agg(F.count(F.lit(1)).alias("planted_rows"))
    # The enabled detector labels of each dataset: a handful of rows per dataset.
    enabled = spark.createDataFrame(
        [(r.dataset, label) for r in results for label in [*r.enabled, "any"]], "dataset string, detector string"
    )
    grid = planted.join(F.broadcast(enabled), "dataset")
    out = grid.join(hits, ["dataset", "detector", "cohort"], "left").select(
        "dataset",
        "detector",
        "cohort",
        F.col("planted_rows").cast("long"),
        F.coalesce("flagged_rows", F.lit(0)).cast("long").alias("flagged_rows"),
    )
    return out.withColumn("recall", F.col("flagged_rows") / F.col("planted_rows"))


def traffic_seasonal_by_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """STL outlier days of every page's daily sessions, series spread over tasks by page.

    Each page is reduced to per-day means first, so a page's series holds at
    most one point per calendar day; flagged days attach to the page's first
    row of that day.
    """
    wt = read_table(spark, data_dir, "web_traffic")
    flags = series_models.seasonal_flags(wt, "visit_date", ["sessions"], "row_id", "stl", 0.05, by=["page_id"])
    return flags.select("page_id", *FLAG_COLUMNS)
