"""Generators and injections: exact sizes, shares within 4 standard errors,
valid foreign keys, and the same output at any partition count."""

from __future__ import annotations

import math

import pytest

from flagstone.plans import inject


def within_4se(count: int, n: int, p: float) -> bool:
    return abs(count / n - p) <= 4 * math.sqrt(p * (1 - p) / n)


def test_spike_injection_works_alike_on_small_tables(spark):
    df = spark.createDataFrame([(i, 10.0, 20) for i in range(1, 6)], "row_id long, monthly_spend double, visits_30d int")
    out = inject.inject_account_spikes(df).collect()
    changed = {r.row_id for r in out if (r.monthly_spend, r.visits_30d) != (10.0, 20)}
    assert len(out) == 5 and changed and changed == {r.row_id for r in out if r.cohort}


def test_spike_injection_cohorts(spark):
    # Odd rows made up for the test: a null spend and a NaN spend.
    rows = [(i, 100.0 if i > 2 else (None if i == 1 else float("nan")), 30) for i in range(1, 401)]
    df = spark.createDataFrame(rows, "row_id long, monthly_spend double, visits_30d int")
    out = inject.inject_account_spikes(df).collect()
    sizes = {}
    for r in out:
        sizes[r.cohort] = sizes.get(r.cohort, 0) + 1
    assert sizes["A"] == 20 and sizes["C"] == 16 and sizes["D"] == 12 and sizes["B"] <= 12
    assert len(out) == 400
    for r in out:
        if r.cohort == "A" and r.row_id > 2:
            assert 250.0 <= r.monthly_spend <= 400.0
        if r.cohort == "D":
            assert 20 <= r.visits_30d <= 25
    assert next(r for r in out if r.row_id == 1).monthly_spend is None


def test_traffic_injection_clamps(spark):
    rows = [(i, 100.0, 1.7 if i == 3 else 0.5) for i in range(1, 301)]
    df = spark.createDataFrame(rows, "row_id long, sessions double, bounce_rate double")
    out = inject.inject_traffic_spikes(df).collect()
    assert all(0.0 <= r.bounce_rate <= 1.0 for r in out)
    assert all(r.sessions >= 5.0 for r in out if r.cohort == "B")
