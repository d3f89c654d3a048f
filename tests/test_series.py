"""Time-series detectors: planted events are recovered on the row that carries
them, short series give the flag schema and nothing else, and the profile
jobs agree with plain Python."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from flagstone.operators import profile, series_models, timeseries
from flagstone.operators.series_models import decompose


def series_frame(spark, n=400, spike_day=250, seed=0):
    rng = np.random.default_rng(seed)
    start = dt.date(2023, 1, 1)
    rows = []
    for i in range(n):
        y = 100 + 0.05 * i + 10 * np.sin(2 * np.pi * i / 7) + rng.normal(0, 2)
        if i == spike_day:
            y += 80
        day = start + dt.timedelta(days=i)
        rows.append((1000 + i, day.isoformat(), float(y), 0.4 + rng.normal(0, 0.01)))
    rng.shuffle(rows)
    return spark.createDataFrame(rows, "row_id long, visit_date string, sessions double, bounce_rate double")


@pytest.fixture(scope="module")
def traffic(spark):
    return series_frame(spark).cache()


def test_seasonal_flags_find_the_spike_row(traffic):
    flags = series_models.seasonal_flags(traffic, "visit_date", ["sessions"], "row_id").collect()
    assert 1250 in {r.row_index for r in flags}
    assert all(r.detector == "timeseries.anomalize.stl" and r.score is None for r in flags)


def test_ar1_flags_find_the_spike_row(traffic):
    series = timeseries.daily_mean(traffic, "visit_date", ["sessions"])
    ar1 = timeseries.attach_rows(timeseries.ar1_residual_flags(series), timeseries.day_rows(traffic, "visit_date", "row_id"))
    assert 1250 in {r.row_index for r in ar1.collect()}


def test_short_series_give_no_flags(spark):
    short = series_frame(spark, n=9, spike_day=4)
    out = series_models.seasonal_flags(short, "visit_date", ["sessions"], "row_id")
    assert out.count() == 0
    assert out.columns == ["row_index", "detector", "score", "severity", "columns", "notes"]


def test_decomposition_adds_up():
    rng = np.random.default_rng(1)
    t = np.arange(500)
    y = 50 + 5 * np.sin(2 * np.pi * t / 7) + rng.normal(0, 1, 500)
    y[350:] += 20
    y[100] -= 30
    d = decompose(y)
    assert np.allclose(d.season + d.trend + d.remainder, d.observed)


def test_cadence_labels(spark):
    def frame(gap):
        days = [dt.date(2024, 1, 1) + dt.timedelta(days=gap * i) for i in range(5)]
        return spark.createDataFrame([("x", d) for d in days], "k string, d date")

    labels = [profile.cadence_by(frame(g), "k", "d").first().cadence for g in (1, 7, 8)]
    assert labels == ["daily", "weekly-ish", "monthly-ish"]
    one = spark.createDataFrame([("x", dt.date(2024, 1, 1))] * 3, "k string, d date")
    row = profile.cadence_by(one, "k", "d").first()
    assert row.n_unique_dates == 1 and row.cadence is None


def test_profile_counts_nulls_and_text(spark):
    df = spark.createDataFrame([(v,) for v in ["1", "2", "3", "4", "11", "abc", None]], "x string")
    row = profile.numeric_profile(df, ["x"]).first()
    assert (row.n, row.n_na, row.n_unique) == (7, 1, 7)
    assert row.median == 3.0 and row.max == 11.0


def test_date_parse_forms(spark):
    # Made-up dates covering every accepted form and several bad ones.
    texts = ["2024-01-05", "2024/01/06", "2024-01-07 13:45:00", " 2024-01-08 ", "2024-13-45", "n/a", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "visit_date string")
    got = [r._day for r in timeseries.parse_time(df, "visit_date").select("_day").collect()]
    assert [str(d) if d else None for d in got] == [
        "2024-01-05", "2024-01-06", "2024-01-07", "2024-01-08", None, None, None, None]
    assert timeseries.parse_time(df, "visit_date").where(F.hour("_ts") == 13).count() == 1


def test_windowed_loess_matches_full_weighting():
    rng = np.random.default_rng(7)
    for n in (5, 20, 92, 365):
        y = rng.normal(size=n).cumsum()
        for span in (3, 15, 91, 1000):
            windowed = series_models._loess(y, span)
            full = series_models._loess(y, span, np.arange(n, dtype=float))
            assert np.allclose(windowed, full, rtol=1e-10, atol=1e-10)


def test_seasonal_flags_by_page_equal_one_run_per_page(spark):
    a = series_frame(spark, n=120, spike_day=40, seed=1).withColumn("page_id", F.lit("/pricing"))
    b = series_frame(spark, n=120, spike_day=90, seed=2).withColumn("page_id", F.lit("/blog/a?x=1"))
    b = b.withColumn("row_id", F.col("row_id") + 10_000)
    both = a.unionByName(b)
    cols = ["row_index", "detector", "score", "severity", "columns", "notes"]
    grouped = series_models.seasonal_flags(both, "visit_date", ["sessions"], "row_id", by=["page_id"])
    got = sorted(tuple(r) for r in grouped.select("page_id", *cols).collect())
    expect = []
    for page, frame in (("/pricing", a), ("/blog/a?x=1", b)):
        one = series_models.seasonal_flags(frame, "visit_date", ["sessions"], "row_id")
        expect += [(page, *r) for r in one.select(*cols).collect()]
    assert got == sorted(expect)
    assert {r[0] for r in got} == {"/pricing", "/blog/a?x=1"}


def test_series_of_one_length_are_fitted_together_with_shared_weights():
    y = np.random.default_rng(3).normal(size=(40, 300)).cumsum(axis=1)
    series_models._even_weights.cache_clear()
    for method in ("stl", "twitter"):
        together = series_models.components(y, method)
        for i, one in enumerate(y):
            for name, values in decompose(one, method).items():
                assert np.allclose(together[name][i], values)
    assert series_models._even_weights.cache_info().misses <= 3


def test_ar1_residuals_read_the_series_once(spark, capsys):
    start = dt.date(2024, 1, 1)
    rows = [(c, "x", start + dt.timedelta(days=i), float((i * 7) % 5)) for c in ("a", "b", None) for i in range(12)]
    series = spark.createDataFrame(rows, "account string, columns string, day date, y double")
    found = timeseries.ar1_residuals(series, ["account"])
    y = np.array([r[3] for r in rows[:12]])
    slope, level = np.polyfit(y[:-1], y[1:], 1)
    expect = y[1:] - level - slope * y[:-1]
    got = found.orderBy("account", "day").collect()
    assert [r.account for r in got] == ["a"] * 11 + ["b"] * 11
    assert np.allclose([r.resid for r in got], [*expect, *expect])
    assert np.allclose([r.s for r in got], expect.std(ddof=1))
    found.explain()
    assert capsys.readouterr().out.count("Scan") == 1
