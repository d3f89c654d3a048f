"""Alerts on values outside stored fences, as rows arrive.

``store_fences`` fits Tukey fences on earlier rows once and keeps them as a table.
``run_alerts`` holds arriving rows against them.  Every micro-batch writes the alerts
it finds to a folder of its own, which a replay after a stop replaces, and
``current_alerts`` merges the folders by key.  The merge takes the highest score and
the earliest arrival, so repeated rows, their order and restarts change nothing, and
no row is too late to count.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flagstone.functions.numeric import is_finite, round_even
from flagstone.operators.univariate import iqr_fit, long_values
from flagstone.streaming.jobs import USAGE_SCHEMA

KEYS = ["customer_id", "date", "columns"]
ALERT_SCHEMA = "customer_id string, date date, columns string, excess double, first_seen timestamp"


def store_fences(history: DataFrame, columns: Sequence[str], path: str, k: float = 3.0) -> None:
    """Fit fences for each column over all rows of ``history`` and write them; a column without spread gets none."""
    fit = iqr_fit(long_values(history.withColumn("row_index", F.lit(0)), columns), k)
    fit.where((F.col("iqr") > 0) & is_finite("iqr")).select("columns", "iqr", "lower", "upper").write.parquet(path)


def outside_fences(rows: DataFrame, fences: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row of ``ALERT_SCHEMA`` per account, day and column with a value strictly outside its fences.

    ``excess`` is the largest distance past a fence in units of the column's IQR.
    """
    values = rows.unpivot(["customer_id", "date", "ingested_at"], [F.col(c).cast("double").alias(c) for c in columns], "columns", "x")
    past = F.greatest(F.col("lower") - F.col("x"), F.col("x") - F.col("upper")) / F.col("iqr")
    # There is one row of fences for each column.
    far = values.join(F.broadcast(fences), "columns").withColumn("excess", past).where("excess > 0 and not isnan(x)")
    return far.groupBy(*KEYS).agg(F.max("excess").alias("excess"), F.min("ingested_at").alias("first_seen"))


def run_alerts(spark: SparkSession, source_dir: str, fences_path: str, checkpoint: str, alerts_path: str, columns: Sequence[str] = ("active_minutes", "sessions"), files_per_batch: int = 100) -> None:
    """Process all files that have arrived since the last run with the same ``checkpoint``."""
    fences = spark.read.parquet(fences_path)
    spark.createDataFrame([], ALERT_SCHEMA + ", batch long").write.mode("ignore").partitionBy("batch").parquet(alerts_path)
    rows = spark.readStream.schema(USAGE_SCHEMA).option("maxFilesPerTrigger", files_per_batch).option("recursiveFileLookup", "true").parquet(source_dir)

    def add(batch: DataFrame, batch_id: int) -> None:
        outside_fences(batch, fences, columns).write.mode("overwrite").parquet(os.path.join(alerts_path, f"batch={batch_id}"))

    rows.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()


def current_alerts(spark: SparkSession, alerts_path: str) -> DataFrame:
    """The alert table so far: key, ``score``, ``severity`` and ``first_seen``."""
    parts = spark.read.schema(ALERT_SCHEMA).parquet(alerts_path)
    merged = parts.groupBy(*KEYS).agg(F.max("excess").alias("excess"), F.min("first_seen").alias("first_seen"))
    severity = F.when(F.col("excess") >= 2, "high").when(F.col("excess") >= 1, "medium").otherwise("low")
    return merged.select(*KEYS, round_even("excess", 3).alias("score"), severity.alias("severity"), "first_seen")
