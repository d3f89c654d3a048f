"""Named detection jobs over the detection inputs and the usage feed.

Every job takes ``(spark, data_dir)``, where ``data_dir`` holds one Parquet
table per name, and returns a DataFrame.  The two detection inputs are
``account_metrics`` (one row per account, key ``row_id``) and ``web_traffic``
(one row per page and day, key ``row_id``, text dates in ``visit_date``).
The usage feed ``usage_daily`` has no key, so its rows are numbered by a
dense position under a total order of all its columns.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flagstone.operators import controls, ranking, timeseries, univariate
from flagstone.operators.quantiles import approx_quantiles
from flagstone.plans.detect import Controls, DatasetSpec, DetectorSettings, run_detection, stage_counts
from flagstone.plans.outputs import summary, write_flag_files, write_outputs
from flagstone.schema import FLAG_COLUMNS, union_flags
from flagstone.session import materialize, scratch_path
from flagstone.sources.tables import read_input, read_table

ACCOUNTS = DatasetSpec("account_metrics", ("monthly_spend", "visits_30d"), "row_id")
TRAFFIC = DatasetSpec("web_traffic", ("sessions", "bounce_rate"), "row_id", "visit_date", ("page_id",))
USAGE_COLUMNS = ("active_minutes", "sessions")
USAGE_ORDER = ["customer_id", "date", "ingested_at", "feature_flag", "active_minutes", "sessions"]
HOLIDAY_WINDOWS = [("2024-12-24", "2024-12-26")]
# Allowed value range of the whitelist example: visits_30d from 0 to 60.
VISITS_ALLOWED = [("visits_30d", 0.0, 60.0)]


def _univariate(df: DataFrame, spec: DatasetSpec, k: float = 1.5, z: float = 3.5) -> DataFrame:
    long = univariate.long_values(df, spec.numeric_cols, spec.row_key)
    known = univariate.quartiles(long)
    return univariate.iqr_flags(df, spec.numeric_cols, spec.row_key, k, long=long, known=known).unionByName(
        univariate.mad_flags(df, spec.numeric_cols, spec.row_key, z, long=long, known=known)
    )


def metrics_iqr_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """IQR flags (k = 1.5) on account spend and visits."""
    am = read_table(spark, data_dir, "account_metrics")
    return univariate.iqr_flags(am, ACCOUNTS.numeric_cols, "row_id", 1.5)


def metrics_mad_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAD flags (z = 3.5) on account spend and visits."""
    am = read_table(spark, data_dir, "account_metrics")
    return univariate.mad_flags(am, ACCOUNTS.numeric_cols, "row_id", 3.5)


def flags_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bag union of the account IQR and MAD flags."""
    return _univariate(read_table(spark, data_dir, "account_metrics"), ACCOUNTS)


def _account_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(flags_union(spark, data_dir))


def flag_sanitize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Univariate and LOF account flags without flags lacking a row id or a finite score."""
    from flagstone.operators import multivariate

    am = read_table(spark, data_dir, "account_metrics")
    lof = multivariate.lof_flags(am, ACCOUNTS.numeric_cols, "row_id", 10)
    return controls.sanitize_flags(union_flags([flags_union(spark, data_dir), lof]))


def flag_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every flag of the best-scoring 5% of account rows."""
    n = read_table(spark, data_dir, "account_metrics").count()
    return controls.cap_flags(_account_flags(spark, data_dir), n, 5.0)


def traffic_univariate_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """IQR and MAD flags on web_traffic sessions and bounce rate."""
    return _univariate(read_table(spark, data_dir, "web_traffic"), TRAFFIC)


def flag_min_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traffic flags whose column group holds at least two flags."""
    return controls.min_support(materialize(traffic_univariate_flags(spark, data_dir)), 2)


def flag_date_to_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """The representative row of every parsed web_traffic day."""
    wt = read_table(spark, data_dir, "web_traffic")
    return timeseries.day_rows(wt, "visit_date", "row_id")


def flags_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account flags with their 1-based position in flags-file order."""
    return ranking.flags_in_output_order(_account_flags(spark, data_dir))


def top_flags_per_detector(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best account flags of each detector after the 5% cap."""
    return ranking.top_flags(materialize(flag_cap(spark, data_dir)), 20)


def suppress_flag_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traffic flags outside the 2024-12-24..26 holiday window."""
    wt = read_table(spark, data_dir, "web_traffic")
    return controls.suppress_windows(traffic_univariate_flags(spark, data_dir), wt, HOLIDAY_WINDOWS, "visit_date")


def whitelist_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account flags minus visits flags whose value lies in the allowed 0..60 range."""
    am = read_table(spark, data_dir, "account_metrics")
    return controls.whitelist(flags_union(spark, data_dir), am, (), VISITS_ALLOWED)


def column_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade of each flagged account column by its share of flagged rows."""
    n = read_table(spark, data_dir, "account_metrics").count()
    return controls.column_severity(flags_union(spark, data_dir), n, 0.03, 0.01)


def usage_positions(spark: SparkSession, data_dir: str, keep: tuple[str, ...] = USAGE_COLUMNS) -> DataFrame:
    """Columns ``keep`` of usage_daily with ``row_index``: the position under all columns, nulls first."""
    usage = read_table(spark, data_dir, "usage_daily")
    order = [F.col(c).asc_nulls_first() for c in USAGE_ORDER]
    return ranking.dense_positions(usage, order, "row_index", keep=keep)


def usage_minutes_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """IQR and MAD flags on usage minutes and sessions over every raw usage row."""
    usage = usage_positions(spark, data_dir)
    spec = DatasetSpec("usage_daily", USAGE_COLUMNS, "row_index")
    return _univariate(usage, spec)


def usage_flags_by_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAD flags on usage minutes fitted separately per account plan."""
    usage = usage_positions(spark, data_dir, ("customer_id", "active_minutes"))
    plans = read_table(spark, data_dir, "accounts").select(
        "customer_id", F.lower(F.trim("plan_type")).alias("plan")
    )
    joined = usage.join(plans, "customer_id")
    flags = univariate.mad_flags(joined, ["active_minutes"], "row_index", 3.5, by=["plan"])
    return flags.select("plan", *FLAG_COLUMNS)


def traffic_mad_by_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAD flags on sessions fitted separately for every page."""
    wt = read_table(spark, data_dir, "web_traffic")
    flags = univariate.mad_flags(wt, ["sessions"], "row_id", 3.5, by=["page_id"])
    return flags.select("page_id", *FLAG_COLUMNS)


def expected_flag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account column: fences and the IQR and MAD flag counts before controls."""
    am = read_table(spark, data_dir, "account_metrics")
    long = univariate.long_values(am, ACCOUNTS.numeric_cols, "row_id")
    known = univariate.quartiles(long)
    iqr = univariate.iqr_fit(long, 1.5, known=known)
    mad = univariate.mad_fit(long, known=known)
    stats = iqr.drop("n").join(mad.drop("n"), "columns")
    j = long.join(F.broadcast(stats), "columns")
    usable_iqr = F.col("iqr") > 0
    usable_mad = F.col("mad") > 0
    counts = j.groupBy("columns").agg(
        F.count_if(usable_iqr & ((F.col("x") < F.col("lower")) | (F.col("x") > F.col("upper")))).alias("iqr_count"),
        F.count_if(usable_mad & (F.abs(F.col("x") - F.col("median")) / F.col("mad") >= 3.5)).alias("mad_count"),
    )
    return stats.join(counts, "columns").select(
        F.col("columns").alias("column"), "q1", "q3", "iqr", "lower", "upper", "median", "mad",
        F.col("iqr_count").cast("long"), F.col("mad_count").cast("long"),
    )


def account_univariate_result(spark: SparkSession, data_dir: str):
    am = read_table(spark, data_dir, "account_metrics")
    return run_detection(am, ACCOUNTS, DetectorSettings(), Controls(5.0, 1))


def account_univariate_run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Account run with IQR and MAD, sanitize, 5% cap and support 1, in output order; writes its outputs."""
    result = account_univariate_result(spark, data_dir)
    write_outputs(spark, [result], out_dir)
    return ranking.flags_in_output_order(result.flags)


def batch_results(spark: SparkSession, data_dir: str, names: tuple[str, ...] | None = None,
                  settings: DetectorSettings = DetectorSettings(), ctl: Controls = Controls(10.0, 2),
                  tables: dict[str, DataFrame] | None = None, own: dict[str, dict] | None = None):
    """One independent detection run per dataset; ``names`` filters the datasets.

    ``own`` holds settings of single datasets, which replace the common ones one by one.
    """
    specs = [ACCOUNTS, TRAFFIC]
    out = []
    for spec in specs:
        if names and spec.name not in names:
            continue
        df = tables[spec.name] if tables and spec.name in tables else read_table(spark, data_dir, spec.name)
        out.append(run_detection(df, spec, replace(settings, **(own or {}).get(spec.name, {})), ctl))
    return out


def tagged_flags(results) -> DataFrame:
    return union_flags([r.flags.select(F.lit(r.dataset).alias("dataset"), *FLAG_COLUMNS) for r in results])


def batch_univariate_run(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         names: tuple[str, ...] | None = None) -> DataFrame:
    """IQR and MAD over both detection inputs with a 10% cap and minimum support 2; writes its outputs."""
    results = batch_results(spark, data_dir, names)
    write_outputs(spark, results, out_dir)
    return tagged_flags(results)


def configured_batch(spark: SparkSession, inputs: dict[str, tuple[str, str | None]], own: dict[str, dict],
                     out_dir: str | None = None) -> DataFrame:
    """Batch run over inputs of any format, each with its own settings over the common ones; writes its outputs.

    ``inputs`` maps a dataset to its path and, where the extension does not tell, its format.
    """
    tables = {name: read_input(spark, path, kind) for name, (path, kind) in inputs.items()}
    results = batch_results(spark, "", tuple(inputs), tables=tables, own=own)
    write_outputs(spark, results, out_dir)
    return tagged_flags(results)


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dataset of the batch run: rows, columns, enabled detectors, kept flags."""
    return summary(spark, batch_results(spark, data_dir))


def flag_counts_by_detector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept flags, flagged rows and severity counts per dataset and detector."""
    flags = tagged_flags(batch_results(spark, data_dir))
    return flags.groupBy("dataset", "detector").agg(
        F.count(F.lit(1)).alias("flags"),
        F.count_distinct("row_index").alias("rows"),
        F.count_if(F.col("severity") == "high").alias("high"),
        F.count_if(F.col("severity") == "medium").alias("medium"),
        F.count_if(F.col("severity") == "low").alias("low"),
    ).select("dataset", "detector", *[F.col(c).cast("long") for c in ("flags", "rows", "high", "medium", "low")])


def control_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traffic flag counts raw (per detector and combined), after the 10% cap and after support 2."""
    wt = read_table(spark, data_dir, "web_traffic")
    result = run_detection(wt, DatasetSpec("web_traffic", TRAFFIC.numeric_cols, "row_id"), DetectorSettings(), Controls(10.0, 2))
    return stage_counts(result)


def usage_outlier_run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Usage run: IQR and MAD on minutes and sessions, sanitize, 10% cap, support 2; writes its flags file."""
    usage = usage_positions(spark, data_dir)
    spec = DatasetSpec("usage_daily", USAGE_COLUMNS, "row_index")
    result = run_detection(usage, spec, DetectorSettings(), Controls(10.0, 2))
    write_flag_files([result], out_dir or scratch_path(spark, "run"))
    return result.flags


def usage_approx_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch quartiles of usage minutes and sessions (rank error within 0.1%)."""
    usage = read_table(spark, data_dir, "usage_daily")
    long = univariate.long_values(usage.withColumn("_r", F.lit(0)), USAGE_COLUMNS, "_r")
    q = approx_quantiles(long, "x", [0.25, 0.5, 0.75], by=["columns"], accuracy=10000)
    return q.select(F.col("columns").alias("column"), F.col("q0").alias("q1"), F.col("q1").alias("median"), F.col("q2").alias("q3"))


def usage_approx_iqr_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """IQR flags on usage minutes with sketch quartiles, for feeds too large for exact ones."""
    usage = usage_positions(spark, data_dir)
    long = univariate.long_values(usage, ["active_minutes"], "row_index")
    q = approx_quantiles(long, "x", [0.25, 0.75], by=["columns"], accuracy=10000)
    fit = q.select("columns", F.col("q0").alias("q1"), F.col("q1").alias("q3"))
    fit = fit.withColumn("iqr", F.col("q3") - F.col("q1")).where(F.col("iqr") > 0)
    fit = fit.withColumn("lower", F.col("q1") - 1.5 * F.col("iqr")).withColumn("upper", F.col("q3") + 1.5 * F.col("iqr"))
    return univariate.flags_from_fences(long, fit, 1.5)


def traffic_ar1_residual_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """AR(1) least-squares residual flags on the traffic daily means."""
    wt = read_table(spark, data_dir, "web_traffic")
    series = timeseries.daily_mean(wt, "visit_date", TRAFFIC.numeric_cols)
    flags = timeseries.ar1_residual_flags(series)
    rows = timeseries.day_rows(wt, "visit_date", "row_id")
    return timeseries.attach_rows(flags, rows)


def usage_ar1_flags_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """AR(1) residual flags on each account's daily mean active minutes."""
    usage = read_table(spark, data_dir, "usage_daily")
    series = timeseries.daily_mean(usage, "date", ["active_minutes"], by=["customer_id"])
    flags = timeseries.ar1_residual_flags(series, by=["customer_id"])
    return flags.select(
        "customer_id", F.col("day").alias("date"), "detector", "score", "severity", "columns", "notes"
    )

