"""Arriving files, CSV cells and table checks, on rows made up for these tests."""

from __future__ import annotations

import os
from collections import Counter
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from flagstone.sources import contracts, files, versions
from flagstone.streaming import jobs


def test_ingest_keeps_every_distinct_row_of_files_with_mixed_times(spark, out_dir):
    start = datetime(2024, 1, 1)
    made = [(f"C{i % 7}", date(2024, 1, 1), i % 5, None, "core", start + timedelta(days=(i * 37) % 90)) for i in range(400)]
    made += made[:50] + [("C1", date(2024, 1, 1), 1, 1, None, None)] * 2
    source, checkpoint, table = (os.path.join(out_dir, x) for x in ("in", "checkpoint", "table"))
    for part in range(4):
        spark.createDataFrame(made[part::4], jobs.USAGE_SCHEMA).repartition(4).write.mode("append").parquet(source)
        if part % 2:
            jobs.run_ingest(spark, source, checkpoint, table, files_per_batch=3)
    found = Counter(tuple(r) for r in jobs.ingested_rows(spark, table).collect())
    assert found == Counter(set(made))


def test_ingest_reads_the_first_batch_of_a_new_table_once(spark):
    rows = spark.createDataFrame([("C1", date(2024, 1, 1), i % 4, 1, "core", datetime(2024, 1, 9)) for i in range(20)], jobs.USAGE_SCHEMA)
    rows = rows.withColumn(jobs.ARRIVAL_MONTH, F.trunc("ingested_at", "month"))
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    assert jobs.unknown_rows(rows.mapInArrow(counted, rows.schema), rows.limit(0), "ingested_at").count() == 4
    assert read.value == 20


def test_ingest_compares_only_known_rows_of_the_same_days(spark, out_dir):
    def arrived(*times):
        rows = spark.createDataFrame([("C1", date(2024, 1, 1), 1, None, "core", t) for t in times], jobs.USAGE_SCHEMA)
        return rows.withColumn(jobs.ARRIVAL_MONTH, F.trunc("ingested_at", "month"))

    times = [datetime(2024, 1, 31, 23), datetime(2024, 2, 1), datetime(2024, 2, 3), None]
    arrived(*times, *[datetime(2024, 2, 20, 1, i) for i in range(50)]).write.parquet(out_dir + "/known")
    known = spark.read.parquet(out_dir + "/known")
    found = jobs.unknown_rows(arrived(*times, datetime(2024, 2, 2), datetime(2024, 2, 2)), known, "ingested_at")
    assert [r.ingested_at for r in found.collect()] == [datetime(2024, 2, 2)]
    assert "2024-02-03" in found._jdf.queryExecution().optimizedPlan().toString()
    assert jobs.unknown_rows(arrived(None, None), known, "ingested_at").count() == 0


def test_csv_keeps_nulls_empty_texts_and_na_apart(spark, out_dir):
    rows = [(1, "NA"), (2, None), (3, ""), (4, ' "x", '), (5, "\\N"), (6, "\\NA"), (7, "NA ")]
    files.write_csv(spark.createDataFrame(rows, "id int, region string"), out_dir + "/t")
    assert "2,NA" in {r.value for r in spark.read.text(out_dir + "/t").collect()}
    assert sorted(tuple(r) for r in files.read_csv(spark, out_dir + "/t").collect()) == rows


def test_a_later_write_takes_the_place_of_an_earlier_one(spark, out_dir):
    with pytest.raises(FileNotFoundError):
        versions.current_version(spark, out_dir + "/t")
    for n in (3, 5):
        spark.range(n).write.parquet(versions.next_version(spark, out_dir + "/t"))
        assert spark.read.parquet(versions.current_version(spark, out_dir + "/t")).count() == n
    os.makedirs(versions.next_version(spark, out_dir + "/t"))
    assert versions.current_version(spark, out_dir + "/t").endswith("version-000002")


def test_daily_means_count_late_and_repeated_rows_over_restarts(spark, out_dir):
    def row(day, minutes, sessions):
        return ("C1", date(2024, 1, day), minutes, sessions, "core", datetime(2024, 1, 9))

    source, checkpoint, table = (os.path.join(out_dir, x) for x in ("in", "checkpoint", "table"))
    for part in ([row(1, 10, 1), row(2, None, 4)], [row(1, 30, None), row(1, 30, None)], []):
        spark.createDataFrame(part, jobs.USAGE_SCHEMA).write.mode("append").parquet(source)
        jobs.run_usage_daily_means(spark, source, checkpoint, table)
    found = sorted(map(tuple, jobs.usage_daily_means(spark, table).collect()))
    assert found == [(date(2024, 1, 1), 3, 70 / 3, 1.0), (date(2024, 1, 2), 1, None, 4.0)]


def test_daily_means_take_many_small_files_in_one_batch(spark, out_dir):
    rows = [("C1", date(2024, 1, day), day, 1, "core", datetime(2024, 1, 9)) for day in range(1, 9)]
    source, checkpoint, table = (os.path.join(out_dir, x) for x in ("in", "checkpoint", "table"))
    spark.createDataFrame(rows, jobs.USAGE_SCHEMA).repartition(8).write.parquet(source)
    jobs.run_usage_daily_means(spark, source, checkpoint, table)
    assert versions.current_version(spark, table).endswith("version-000001")
    assert jobs.usage_daily_means(spark, table).count() == 8


def test_traffic_means_take_many_small_files_in_one_batch(spark, out_dir):
    rows = [(day, "/a", 2.0 * day, 0.5, f"2024-01-0{day}", datetime(2024, 1, 9)) for day in range(1, 7)]
    source, checkpoint, table = (os.path.join(out_dir, x) for x in ("in", "checkpoint", "table"))
    spark.createDataFrame(rows, jobs.TRAFFIC_SCHEMA).repartition(6).write.parquet(source)
    jobs.run_traffic_daily_means(spark, source, checkpoint, table)
    assert versions.current_version(spark, table).endswith("version-000001")
    found = sorted(map(tuple, jobs.traffic_daily_means(spark, table).collect()))
    assert found == [(date(2024, 1, day), 1, 2.0 * day, 0.5) for day in range(1, 7)]


def test_missing_table_and_column_fail_the_check_with_a_warning(spark, out_dir):
    spark.range(1).write.parquet(out_dir + "/a.parquet")
    load = lambda name: spark.read.parquet(f"file://{out_dir}/{name}.parquet")
    assert contracts.tables_pass(contracts.schema_violations(spark, load, {"a": ["id"]}))
    found = contracts.schema_violations(spark, load, {"a": ["id", "x"], "b": ["id"]})
    assert sorted(tuple(r) for r in found.collect()) == [("a", "x", "missing_column"), ("b", None, "missing_table")]
    with pytest.warns(UserWarning, match="missing_column: a x"):
        assert not contracts.tables_pass(found)
