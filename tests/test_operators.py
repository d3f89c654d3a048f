"""Operator tests on small inputs built here, with odd rows (nulls, NaN, ties, text)."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from flagstone.operators import controls, multivariate, quantiles, ranking, univariate
from flagstone.operators.cohorts import disjoint_cohorts
from flagstone.schema import FLAG_SCHEMA


def values_frame(spark, values, dtype="double"):
    return spark.createDataFrame([(i + 1, v) for i, v in enumerate(values)], f"row_id long, x {dtype}")


def flags_by_detector(df):
    return {(r.row_index, r.detector): (r.score, r.severity) for r in df.collect()}


def test_six_value_fixture(spark):
    df = values_frame(spark, [100.0, 120.0, 115.0, 118.0, 119.0, 900.0])
    iqr = univariate.iqr_flags(df, ["x"], "row_id", 1.5)
    mad = univariate.mad_flags(df, ["x"], "row_id", 3.0)
    got = flags_by_detector(iqr.unionByName(mad))
    assert got == {
        (1, "univariate.IQR"): (2.438, "high"),
        (6, "univariate.IQR"): (193.562, "high"),
        (1, "univariate.MAD"): (4.991, "high"),
        (6, "univariate.MAD"): (210.846, "high"),
    }
    notes = {r.detector: r.notes for r in iqr.unionByName(mad).collect()}
    assert notes["univariate.IQR"] == "Q1=115.750 Q3=119.750 IQR=4.000 k=1.50"
    assert notes["univariate.MAD"] == "median=118.500 MAD=3.706 z_thresh=3.00"


@pytest.mark.parametrize(
    "last, iqr, mad",
    [
        (7.0, None, None),
        (8.0, (0.5, "low"), None),
        (9.0, (1.0, "medium"), (4.047, "medium")),
        (11.0, (2.0, "high"), (5.396, "high")),
    ],
)
def test_fence_edges(spark, last, iqr, mad):
    df = values_frame(spark, [1.0, 2.0, 3.0, 4.0, last])
    got_iqr = flags_by_detector(univariate.iqr_flags(df, ["x"], "row_id"))
    got_mad = flags_by_detector(univariate.mad_flags(df, ["x"], "row_id"))
    assert got_iqr == ({} if iqr is None else {(5, "univariate.IQR"): iqr})
    assert got_mad == ({} if mad is None else {(5, "univariate.MAD"): mad})


def test_zero_spread_gives_no_flags_but_the_schema(spark):
    df = values_frame(spark, [5.0, 5.0, 5.0, 5.0, 100.0])
    out = univariate.iqr_flags(df, ["x"], "row_id").unionByName(univariate.mad_flags(df, ["x"], "row_id"))
    assert out.count() == 0
    assert [(f.name, f.dataType) for f in out.schema] == [(f.name, f.dataType) for f in FLAG_SCHEMA]


def test_text_values_are_coerced_leniently(spark):
    df = values_frame(spark, ["1", "2", "3", "4", "11", "abc", None], "string")
    got = flags_by_detector(univariate.iqr_flags(df, ["x"], "row_id"))
    assert got == {(5, "univariate.IQR"): (2.0, "high")}


def test_nan_counts_as_missing(spark):
    df = values_frame(spark, [1.0, 2.0, 3.0, 4.0, float("nan"), 11.0])
    got = flags_by_detector(univariate.iqr_flags(df, ["x"], "row_id"))
    assert got == {(6, "univariate.IQR"): (2.0, "high")}


# Whole groups sorted at once; sketch brackets; brackets narrowed by histogram rounds.
QUANTILE_PATHS = [
    dict(small_group=10**9),
    dict(small_group=10),
    dict(small_group=10, max_window=5, accuracy=100),
]


@pytest.mark.parametrize("path", QUANTILE_PATHS)
def test_exact_quantiles_match_numpy(spark, path):
    rng = np.random.default_rng(7)
    hot = np.full(300, 3.0)  # one value holding a third of the rows
    vals = np.concatenate([rng.normal(0, 10, 500), rng.integers(0, 5, 100).astype(float), hot])
    groups = np.where(np.arange(len(vals)) % 3 == 0, "a", "b")
    df = spark.createDataFrame([(str(g), float(v)) for g, v in zip(groups, vals)], "g string, v double")
    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.98, 1.0]
    got = {r.g: r for r in quantiles.exact_quantiles(df, "v", probs, by=["g"], **path).collect()}
    for g in ("a", "b"):
        expect = np.quantile(vals[groups == g], probs)
        row = got[g]
        for i, e in enumerate(expect):
            assert math.isclose(row[f"q{i}"], e, rel_tol=1e-12, abs_tol=1e-12)
    whole = quantiles.exact_quantiles(df, "v", probs, **path).first()
    for i, e in enumerate(np.quantile(vals, probs)):
        assert math.isclose(whole[f"q{i}"], e, rel_tol=1e-12, abs_tol=1e-12)


@pytest.mark.parametrize("path", QUANTILE_PATHS)
def test_kth_smallest(spark, path):
    vals = [float(x) for x in np.random.default_rng(3).integers(0, 50, 400)]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    ordered = sorted(vals)
    for k in (1, 2, 57, 200, 399, 400):
        assert quantiles.kth_smallest(df, "v", k, **path) == ordered[k - 1]
    assert quantiles.kth_smallest(df, "v", 401) is None


def test_dense_positions_ignore_partitioning(spark):
    rows = [(i % 7, f"k{i % 13:02d}", i) for i in range(500)]
    df = spark.createDataFrame(rows, "a int, b string, c int")
    a = {r.c: r.pos for r in ranking.dense_positions(df.repartition(5), ["b", "a", "c"], "pos").collect()}
    b = {r.c: r.pos for r in ranking.dense_positions(df.repartition(1), ["b", "a", "c"], "pos", partitions=3).collect()}
    expect = {c: i + 1 for i, (_, _, c) in enumerate(sorted(rows, key=lambda r: (r[1], r[0], r[2])))}
    assert a == expect and b == expect


def flag_rows(spark, rows):
    return spark.createDataFrame(
        [(r, d, s, "medium", c, "") for r, d, s, c in rows], FLAG_SCHEMA
    )


def test_cap_keeps_every_flag_of_the_best_rows(spark):
    flags = flag_rows(spark, [(1, "A", 9.0, "a"), (1, "B", 0.2, "a"), (2, "A", 4.0, "a"),
                              (3, "A", 0.7, "a"), (4, "A", None, "a")])
    kept = controls.cap_flags(flags, 20, 10.0)
    assert sorted((r.row_index, r.score) for r in kept.collect()) == [(1, 0.2), (1, 9.0), (2, 4.0)]
    assert controls.cap_flags(flags, 20, None).count() == 5
    assert controls.cap_flags(flags, 20, 0.0).count() == 5


def test_cap_breaks_ties_by_row_and_ranks_null_scores_last(spark):
    flags = flag_rows(spark, [(5, "A", 1.0, "a"), (3, "A", 1.0, "a"), (9, "A", None, "a"), (2, "A", None, "a")])
    assert sorted(r.row_index for r in controls.cap_flags(flags, 30, 10.0).collect()) == [2, 3, 5]


def test_min_support_counts_flags_per_columns_string(spark):
    flags = flag_rows(spark, [(1, "univariate.IQR", 1.0, "a"), (1, "univariate.MAD", 4.0, "a"),
                              (1, "multivariate.LOF", 2.0, "a,b")])
    kept = controls.min_support(flags, 2)
    assert sorted(r.detector for r in kept.collect()) == ["univariate.IQR", "univariate.MAD"]
    assert controls.min_support(flags, 1).count() == 3


def test_sanitize_keeps_null_scores(spark):
    flags = flag_rows(spark, [(1, "A", None, "a"), (2, "A", float("inf"), "a"), (None, "A", 1.0, "a"),
                              (3, "A", float("nan"), "a"), (4, "A", 2.5, "a")])
    assert sorted(r.row_index for r in controls.sanitize_flags(flags).collect()) == [1, 4]


def brute_lof(X, k):
    D = np.sqrt(((X[:, None] - X[None]) ** 2).sum(-1))
    np.fill_diagonal(D, np.inf)
    kd = np.sort(D, 1)[:, k - 1]
    nbrs = [np.nonzero(D[i] <= kd[i])[0] for i in range(len(X))]
    lrd = []
    for i, nb in enumerate(nbrs):
        m = np.mean(np.maximum(kd[nb], D[i, nb]))
        lrd.append(np.inf if m == 0 else 1 / m)
    lrd = np.array(lrd)
    out = []
    for i, nb in enumerate(nbrs):
        terms = [1.0 if np.isinf(lrd[o]) and np.isinf(lrd[i]) else (0.0 if np.isinf(lrd[i]) else lrd[o] / lrd[i])
                 for o in nb]
        out.append(np.mean(terms))
    return np.array(out)


def test_lof_small_line(spark):
    df = values_frame(spark, [0.0, 1.0, 2.0, 3.0, 10.0])
    got = {r.row_index: r.lof for r in multivariate.lof_scores(df, ["x"], "row_id", 3).collect()}
    assert got == pytest.approx({1: 1.0, 2: 1.0, 3: 1.0, 4: 1.0, 5: 5.0})


def test_lof_matches_brute_force_with_duplicates(spark):
    rng = np.random.default_rng(11)
    X = np.round(rng.normal(0, 1, (700, 2)), 1)  # rounding makes equal points and equal distances
    X[:40] = X[0]
    X[-5:] = [[8, 8], [9, -7], [-6, 6], [0, 12], [15, 0]]
    df = spark.createDataFrame([(i, float(a), float(b)) for i, (a, b) in enumerate(X)], "row_id long, a double, b double")
    got = {r.row_index: r.lof for r in multivariate.lof_scores(df, ["a", "b"], "row_id", 10, cell_target=64).collect()}
    expect = brute_lof(X, 9)
    for i, e in enumerate(expect):
        assert (got[i] == e) if np.isinf(e) else math.isclose(got[i], e, rel_tol=1e-9, abs_tol=1e-12)


def test_lof_matches_brute_force_on_correlated_features(spark):
    # Points along a noisy diagonal, with a few far from it that have no near neighbours.
    rng = np.random.default_rng(5)
    t = rng.uniform(0, 10, 600)
    X = np.round(np.column_stack([t, t + rng.normal(0, 0.3, 600)]), 2)
    X[-4:] = [[0, 9], [9, 0], [2, 7], [7, 2]]
    df = spark.createDataFrame([(i, float(a), float(b)) for i, (a, b) in enumerate(X)], "row_id long, a double, b double")
    got = {r.row_index: r.lof for r in multivariate.lof_scores(df, ["a", "b"], "row_id", 10, cell_target=16).collect()}
    expect = brute_lof(X, 9)
    assert len(got) == len(X)
    for i, e in enumerate(expect):
        assert (got[i] == e) if np.isinf(e) else math.isclose(got[i], e, rel_tol=1e-9, abs_tol=1e-12)


def test_neighbour_search_stays_near_whatever_the_units():
    # One feature spans thousands and the other one unit, as sessions and bounce rates do.
    X = np.random.default_rng(3).uniform(0, 1, (20_000, 2)) * [5000, 1]
    cuts = multivariate._cut_cells(X, 256)
    radius = 9 * 5000 / len(X)
    rows, _ = multivariate._cells_reached(X - radius, X + radius, cuts)
    assert len(rows) < 1.5 * len(X)


def test_lof_bounds_a_point_alone_in_its_cell(spark):
    X = np.array([[5.0, i / 1000] for i in range(400)] + [[90.0, 0.5]])
    df = spark.createDataFrame([(i, float(a), float(b)) for i, (a, b) in enumerate(X)], "row_id long, a double, b double")
    got = {r.row_index: r.lof for r in multivariate.lof_scores(df, ["a", "b"], "row_id", 5, cell_target=16).collect()}
    assert [got[i] for i in range(len(X))] == pytest.approx(list(brute_lof(X, 4)), rel=1e-9)


def test_quantiles_of_narrowed_brackets_take_infinite_values(spark):
    df = spark.range(1000).select(F.when(F.col("id") < 990, F.col("id").cast("double")).otherwise(float("inf")).alias("x"))
    row = quantiles.exact_quantiles(df, "x", [0.5], accuracy=100, small_group=10, max_window=5).first()
    assert row.q0 == 499.5


def test_isolation_forest_recovers_planted_points(spark):
    rng = np.random.default_rng(5)
    X = rng.normal(0, 1, (2000, 2))
    planted = {1990 + i for i in range(10)}
    for i in planted:
        X[i] = rng.normal(0, 1, 2) * 0.1 + np.array([9.0, -9.0])
    rows = [(i, float(a), float(b) if i != 5 else None) for i, (a, b) in enumerate(X)]
    df = spark.createDataFrame(rows, "row_id long, a double, b double")
    flags = multivariate.isolation_forest_flags(df, ["a", "b"], "row_id", contamination=0.005, ntrees=100)
    flagged = {r.row_index for r in flags.collect()}
    assert planted <= flagged
    scores = multivariate.isolation_scores(df, ["a", "b"], "row_id", ntrees=100)
    assert scores.count() == 2000 and scores.where(F.col("score").isNull()).count() == 0


def test_disjoint_cohorts_exact_and_stable(spark):
    df = spark.range(1, 1001).withColumnRenamed("id", "row_id")
    a = disjoint_cohorts(df.repartition(7), "row_id", (0.05, 0.03, 0.04, 0.03), seed=42)
    b = disjoint_cohorts(df.repartition(2), "row_id", (0.05, 0.03, 0.04, 0.03), seed=42)
    c = disjoint_cohorts(df, "row_id", (0.05, 0.03, 0.04, 0.03), seed=43)
    rows_a = sorted((r.row_id, r.cohort) for r in a.collect())
    assert rows_a == sorted((r.row_id, r.cohort) for r in b.collect())
    assert rows_a != sorted((r.row_id, r.cohort) for r in c.collect())
    sizes = {}
    for _, k in rows_a:
        sizes[k] = sizes.get(k, 0) + 1
    assert sizes == {1: 50, 2: 30, 3: 40, 4: 30}
    assert len({r for r, _ in rows_a}) == len(rows_a)


def test_quantiles_of_few_distinct_values_need_no_bracket(spark, monkeypatch):
    def unexpected(*_):
        raise AssertionError("the distinct values fit in one buffer")

    monkeypatch.setattr(quantiles, "_select_in_brackets", unexpected)
    values = [float(i % 7) ** 2 for i in range(5000)]
    df = spark.createDataFrame([(v,) for v in [*values, None]], "x double")
    row = quantiles.exact_quantiles(df, "x", [0.1, 0.25, 0.5, 0.999], small_group=50).first()
    assert row.n == 5000
    assert np.allclose(row[1:], np.quantile(values, [0.1, 0.25, 0.5, 0.999]))
