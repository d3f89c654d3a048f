"""Profiles, controls and checks with answers worked out by hand, on rows made up for these tests."""

from __future__ import annotations

from datetime import date, datetime

import numpy as np
import pandas as pd
import pytest

from flagstone.operators import controls, multivariate, profile, ranking
from flagstone.plans import detection_jobs, profile_jobs
from flagstone.schema import FLAG_SCHEMA

#: Quartiles 2.75, 5.5 and 8.25, so the fences lie at -5.5 and 16.5; the median deviation is 3.
VALUES = [*map(float, range(11)), 100.0]


def flags(spark, *found):
    return spark.createDataFrame([(row, detector, score, "low", column, "") for row, detector, score, column in found], FLAG_SCHEMA)


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_numeric_columns_are_the_configured_ones_that_exist_or_all(spark):
    df = spark.createDataFrame([(1, "x", 2.0, True)], "a int, b string, c double, d boolean")
    assert profile.numeric_columns(df) == ["a", "c"]
    assert profile.numeric_columns(df, ["c", "gone", "b"]) == ["c", "b"]


def test_expected_counts_and_boxes(spark, out_dir):
    df = spark.createDataFrame([(i, x, 3) for i, x in enumerate(VALUES)] + [(99, None, None)], "row_id long, monthly_spend double, visits_30d int")
    df.write.parquet(f"{out_dir}/account_metrics.parquet")
    found = {r.column: r for r in detection_jobs.expected_flag_counts(spark, out_dir).collect()}
    spend = found["monthly_spend"]
    assert (spend.q1, spend.q3, spend.lower, spend.upper, spend.median) == (2.75, 8.25, -5.5, 16.5, 5.5)
    assert spend.mad == pytest.approx(3 * 1.4826) and (spend.iqr_count, spend.mad_count) == (1, 1)
    assert (found["visits_30d"].iqr_count, found["visits_30d"].mad_count) == (0, 0)
    assert rows(profile.boxplot_stats(df, ["monthly_spend"])) == [("monthly_spend", 2.75, 5.5, 8.25, 0.0, 10.0, 1)]


def test_histogram_puts_the_maximum_into_the_last_bin(spark):
    df = spark.createDataFrame([(x, 7.0) for x in (0.0, 1.0, 2.0, 3.0, 8.0, None)], "a double, same double")
    assert rows(profile.histogram_bins(df, ["a", "same"], bins=4)) == [("a", 1, 0.0, 2.0, 2), ("a", 2, 2.0, 4.0, 2), ("a", 4, 6.0, 8.0, 1), ("same", 1, 7.0, 7.0, 6)]


def test_quality_and_drift_of_columns(spark):
    before = spark.createDataFrame([(1, 1.0, "x"), (2, 3.0, None)], "id int, x double, t string")
    after = spark.createDataFrame([(1, 1.0, "x"), (2, 5.0, None)], "id int, x double, t string")
    assert rows(profile.quality_checks(before)) == [("id", 2, 0, 0.0, 2, True), ("t", 2, 1, 50.0, 1, False), ("x", 2, 0, 0.0, 2, True)]
    drift = {r.column: r for r in profile.snapshot_drift(before, after).collect()}
    assert {c: r.changed for c, r in drift.items()} == {"id": False, "x": True, "t": False}
    assert (drift["x"].mean_before, drift["x"].mean_after, drift["x"].median_after) == (2.0, 3.0, 3.0)


def test_windows_and_allowed_values_drop_their_flags(spark):
    found = flags(spark, (1, "d", 1.0, "a"), (2, "d", 1.0, "a"), (3, "d", 1.0, "b"), (4, "d", 1.0, "a"))
    table = spark.createDataFrame([(1, "2024/12/26", 1.0), (2, "n/a", 5.0), (3, "2024-12-24 23:59:59", 1.0), (4, "2024-12-27", 9.0)], "row_id long, day string, a double")
    assert [r[0] for r in rows(controls.suppress_windows(found, table, [("2024-12-24", "2024-12-26")], "day"))] == [2, 4]
    assert [r[0] for r in rows(controls.whitelist(found, table, ["b"], [("a", 0.0, 5.0)]))] == [4]


def test_columns_are_graded_by_their_share_of_flagged_rows(spark):
    found = flags(spark, *[(i, d, 1.0, "many") for i in range(3) for d in ("one", "two")], (1, "one", 1.0, "few"))
    assert rows(controls.column_severity(found, 100)) == [("few", 1, 0.01, "medium"), ("many", 3, 0.03, "high")]
    assert {r.grade for r in controls.column_severity(found, 1000).collect()} == {"low"}


def test_attrition_counts_flags_after_each_control(spark, out_dir):
    made = [(i, "/", x, 0.5, "2024-01-01") for i, x in enumerate(VALUES)]
    spark.createDataFrame(made, "row_id long, page_id string, sessions double, bounce_rate double, visit_date string").write.parquet(f"{out_dir}/web_traffic.parquet")
    found = {(r.stage, r.detector): r.flags for r in detection_jobs.control_attrition(spark, out_dir).collect()}
    assert found["raw", "combined"] == 2 and found["raw", "univariate.IQR"] == found["raw", "univariate.MAD"] == 1
    assert found["after_cap", "combined"] == 2


def test_days_since_first_use(spark, out_dir):
    use = [("a", date(2024, 2, 28)), ("a", date(2024, 3, 1)), ("b", date(2024, 3, 1))]
    spark.createDataFrame([(*u, datetime(2024, 4, 1)) for u in use], "customer_id string, date date, ingested_at timestamp").write.parquet(f"{out_dir}/usage_daily.parquet")
    assert [r.days_since_first for r in profile_jobs.usage_days_since_first(spark, out_dir).orderBy("customer_id", "date").collect()] == [0, 2, 0]


def test_flags_are_numbered_in_output_order(spark):
    found = ranking.flags_in_output_order(flags(spark, (2, "b", 1.0, "x"), (1, "a", None, "x"), (3, "a", 1.0, "y"), (5, "a", 1.0, "x"), (4, "a", 2.0, "x")))
    assert [r.row_index for r in found.orderBy("position").collect()] == [1, 4, 5, 3, 2]


def test_rows_without_gaps_walk_down_trees_to_the_same_depths():
    points = np.random.default_rng(0).normal(size=(300, 2))
    nodes = multivariate._build_tree(points[:256], np.random.default_rng(1), 8)
    tree = pd.DataFrame([(*n[:4], *n[4:]) for n in nodes], columns=["feature", "threshold", "left", "right", "size", "n_left", "n_right", "depth"])
    tree = tree.astype({"feature": int, "left": int, "right": int})
    assert multivariate._complete_path_lengths(points, tree, 8) == pytest.approx(multivariate._path_lengths(points, tree))
