"""Continuous jobs over arriving usage and traffic files (Structured Streaming).

* ``run_daily_means`` keeps per-day counts and sums as streaming state (one
  row per calendar day, so the state stays small however many rows arrive)
  and, after every micro-batch, writes the complete aggregate as the next version
  of the result table; readers keep the one before until it is whole.  Late rows simply update their own day: there is no watermark
  that could drop them.  Every version holds all days, so a batch
  replayed after a restart neither loses nor double-counts rows.
* ``run_ingest`` appends every distinct arriving row to a Parquet table.
  Exact re-deliveries share their arrival time, so each batch is compared
  only with the arrival days that it touches.

Progress lives in the checkpoint folder given to each job; a restart with the
same folder resumes where the last run stopped.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flagstone.functions.dates import lenient_timestamp
from flagstone.functions.numeric import lenient_double
from flagstone.sources.versions import current_version, next_version

USAGE_SCHEMA = (
    "customer_id string, date date, active_minutes int, sessions int, feature_flag string, ingested_at timestamp"
)
TRAFFIC_SCHEMA = (
    "row_id bigint, page_id string, sessions double, bounce_rate double, visit_date string, ingested_at timestamp"
)

# Partition column of the ingested table.
ARRIVAL_MONTH = "arrival_month"


def _source(spark: SparkSession, source_dir: str, schema: str, **limit: int) -> DataFrame:
    """Arriving files, oldest first; ``limit`` bounds what one micro-batch takes."""
    return (
        spark.readStream.schema(schema)
        .options(**limit)
        .option("recursiveFileLookup", "true")
        .parquet(source_dir)
    )


def run_daily_means(
    spark: SparkSession,
    source_dir: str,
    schema: str,
    day: Callable[[], Column],
    values: dict[str, Callable[[], Column]],
    checkpoint: str,
    table_path: str,
    bytes_per_batch: int = 2 << 30,
) -> None:
    """Process every available file, keeping per-day row counts and value sums/counts.

    Each micro-batch updates the state and writes the result, which costs the same for
    few rows as for many.  So batches are sized by bytes, however many files there are.
    """
    rows = _source(spark, source_dir, schema, maxBytesPerTrigger=bytes_per_batch)
    rows = rows.select(day().alias("day"), *[fn().alias(name) for name, fn in values.items()]).where(
        F.col("day").isNotNull()
    )
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for name in values:
        aggs += [F.sum(name).alias(f"sum_{name}"), F.count(name).alias(f"cnt_{name}")]
    state = rows.groupBy("day").agg(*aggs)

    def replace(batch: DataFrame, batch_id: int) -> None:
        batch.write.parquet(next_version(spark, table_path))

    query = (
        state.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(replace)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_daily_means(spark: SparkSession, table_path: str, values: Sequence[str], names: dict[str, str]) -> DataFrame:
    """Means from the kept sums and counts (null where a day has no value)."""
    t = spark.read.parquet(current_version(spark, table_path))
    return t.select(
        "day",
        F.col("n_rows").cast("long"),
        *[(F.col(f"sum_{v}") / F.col(f"cnt_{v}")).cast("double").alias(names[v]) for v in values],
    )


def run_usage_daily_means(spark: SparkSession, source_dir: str, checkpoint: str, table_path: str) -> None:
    run_daily_means(
        spark, source_dir, USAGE_SCHEMA,
        day=lambda: F.col("date"),
        values={"active_minutes": lambda: F.col("active_minutes").cast("double"),
                "sessions": lambda: F.col("sessions").cast("double")},
        checkpoint=checkpoint, table_path=table_path,
    )


def usage_daily_means(spark: SparkSession, table_path: str) -> DataFrame:
    out = read_daily_means(spark, table_path, ["active_minutes", "sessions"],
                           {"active_minutes": "mean_minutes", "sessions": "mean_sessions"})
    return out.withColumnRenamed("day", "date")


def run_traffic_daily_means(spark: SparkSession, source_dir: str, checkpoint: str, table_path: str) -> None:
    run_daily_means(
        spark, source_dir, TRAFFIC_SCHEMA,
        day=lambda: F.to_date(lenient_timestamp("visit_date")),
        values={"sessions": lambda: lenient_double("sessions"), "bounce_rate": lambda: lenient_double("bounce_rate")},
        checkpoint=checkpoint, table_path=table_path,
    )


def traffic_daily_means(spark: SparkSession, table_path: str) -> DataFrame:
    return read_daily_means(spark, table_path, ["sessions", "bounce_rate"],
                            {"sessions": "mean_sessions", "bounce_rate": "mean_bounce_rate"})


def unknown_rows(batch: DataFrame, known: DataFrame, event_time: str) -> DataFrame:
    """The distinct rows of ``batch`` that are not in ``known``, the table so far; both have ``ARRIVAL_MONTH``.

    Equal rows arrived on the same day, so known rows of other days are left out before the join.
    """
    new = batch.dropDuplicates()
    if known.isEmpty():
        return new
    day, month = F.to_date(event_time), F.col(ARRIVAL_MONTH)
    first, last = map(F.lit, batch.agg(F.min(day), F.max(day)).first())
    # The condition on months spares Spark the files of all others.
    touched = month.between(F.trunc(first, "month"), last) & day.between(first, last)
    known = known.where(month.isNull() | touched).alias("known")
    same = [F.col(f"new.{c}").eqNullSafe(F.col(f"known.{c}")) for c in batch.columns]
    return new.alias("new").join(known, same, "left_anti")


def run_ingest(
    spark: SparkSession,
    source_dir: str,
    checkpoint: str,
    table_path: str,
    schema: str = USAGE_SCHEMA,
    event_time: str = "ingested_at",
    files_per_batch: int = 100,
) -> None:
    """Append every distinct arriving row (equal in all columns) to the Parquet table, by month of arrival.

    A batch is compared with the arrival days of the table that it touches.  No row is
    too late, and a batch replayed after a stop finds its own rows and adds none.
    """
    rows = _source(spark, source_dir, schema, maxFilesPerTrigger=files_per_batch).withColumn(ARRIVAL_MONTH, F.trunc(event_time, "month"))
    table_schema = rows.schema
    spark.createDataFrame([], table_schema).write.mode("ignore").partitionBy(ARRIVAL_MONTH).parquet(table_path)

    def append(batch: DataFrame, batch_id: int) -> None:
        known = batch.sparkSession.read.schema(table_schema).parquet(table_path)
        unknown_rows(batch, known, event_time).write.mode("append").partitionBy(ARRIVAL_MONTH).parquet(table_path)

    query = (
        rows.writeStream.foreachBatch(append)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def ingested_rows(spark: SparkSession, table_path: str) -> DataFrame:
    """The rows that ``run_ingest`` has loaded, with the columns they arrived with."""
    return spark.read.parquet(table_path).drop(ARRIVAL_MONTH)
