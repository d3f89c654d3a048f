"""Key figures, deal forecasts, channel budgets, churn and tuning with known answers, on rows made up for these tests."""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
import pytest

from flagstone.operators import churn, deals, kpis, marketing_mix, tuning
from flagstone.plans import planning_jobs

FUNNEL = "lead_id string, customer_id string, campaign_id string, stage string, stage_date date, amount double"


def test_key_figures_add_up_and_cover_months_without_activity(spark):
    accounts = spark.createDataFrame([("a", date(2024, 1, 5), " SMB"), ("b", date(2024, 3, 1), None), ("c", date(2023, 1, 1), "big")], "customer_id string, signup_date date, segment string")
    usage = spark.createDataFrame([("a", date(2024, 1, 6), 5), ("a", date(2024, 1, 7), 5), ("b", date(2024, 1, 7), 0), ("ghost", date(2024, 3, 9), 1)], "customer_id string, date date, active_minutes int")
    funnel = spark.createDataFrame([("1", "a", None, "won", date(2024, 3, 2), 10.0)] * 2 + [("1", "a", None, "won", date(2024, 3, 3), 5.0), ("2", "c", None, "lost", date(2024, 3, 3), 9.0)], FUNNEL)
    surveys = spark.createDataFrame([("r1", "a", date(2024, 1, 2), 10), ("r1", "a", date(2024, 1, 2), 10), ("r2", "a", date(2024, 1, 3), 7), ("r3", "a", date(2024, 1, 3), None), ("r4", "b", date(2024, 1, 3), 6), ("r5", "b", date(2024, 1, 3), 11)],
                                    "response_id string, customer_id string, survey_date date, score int")
    rows = kpis.monthly_kpis(accounts, usage, funnel, surveys, date(2024, 1, 1), date(2024, 3, 1)).collect()
    found = {(r.month.month, r.segment): tuple(r)[2:] for r in rows}
    assert len(rows) == len(found) == 12
    assert {k: v for k, v in found.items() if v != (0, 0, 0, 0.0, 0, None)} == {
        (1, "smb"): (1, 1, 0, 0.0, 2, 50.0), (1, "unknown"): (0, 0, 0, 0.0, 1, -100.0), (1, "all"): (1, 1, 0, 0.0, 3, 0.0),
        (3, "smb"): (0, 0, 1, 15.0, 0, None), (3, "unknown"): (1, 1, 0, 0.0, 0, None), (3, "all"): (1, 1, 1, 15.0, 0, None)}


def test_deals_are_judged_by_what_was_known_at_each_month_end(spark):
    funnel = [("1", "a", None, "lead", date(2022, 5, 1), 0.0), ("1", "a", None, "won", date(2024, 2, 10), 80.0), ("1", "a", None, "won", date(2024, 2, 10), 80.0),
              ("2", "b", None, "lead", date(2024, 1, 31), 0.0), ("2", "a", None, "mql", date(2024, 3, 1), 0.0), ("2", "b", None, "won", date(2024, 9, 1), 7.0),
              ("3", "a", None, "lost", date(2024, 2, 29), 0.0), ("4", "a", None, "lead", date(2024, 5, 1), 0.0)]
    states = deals.deal_states(spark.createDataFrame(funnel, FUNNEL), date(2024, 1, 31), date(2024, 4, 30))
    out = deals.open_deals(states, ["customer_id"])
    assert sorted(map(tuple, out.collect())) == [
        (date(2024, 1, 31), "a", 1, None, None, None, 80.0), (date(2024, 1, 31), "b", 1, None, None, None, 7.0),
        (date(2024, 2, 29), "b", 1, None, None, None, 7.0),
        (date(2024, 3, 31), "a", 1, 0.5, 80.0, 40.0, 7.0), (date(2024, 4, 30), "a", 1, 0.5, 80.0, 40.0, 7.0)]
    errors = {r.month_end: r.error for r in deals.forecast_errors(out).collect()}
    assert errors == {date(2024, 3, 31): 33.0, date(2024, 4, 30): 33.0, None: 66.0}


def test_touches_share_revenue_and_the_mix_is_at_its_minimum(spark):
    day = lambda m: date(2024, m, 3)
    funnel = [("1", "a", "k1", "lead", day(1), 0.0), ("1", "a", "k2", "mql", day(1), 0.0), ("1", "a", "k2", "won", day(2), 60.0), ("1", "a", None, "lost", day(2), 1.0),
              ("2", "b", None, "won", day(3), 8.0), ("3", "c", "gone", "won", day(9), 4.0), ("4", "d", "k2", "won", day(1), 10.0)]
    campaigns = spark.createDataFrame([("k1", "ads", 10.0, day(1)), ("k2", "mail", 20.0, day(2)), ("k3", "ads", 4.0, day(3))], "campaign_id string, channel string, spend double, start_date date")
    campaigns = campaigns.selectExpr("*", "1 as impressions", "1 as clicks")
    found = {r.channel: r for r in marketing_mix.compare_attribution(spark.createDataFrame(funnel, FUNNEL), campaigns).collect()}
    assert {c: (r.spend, r.last_touch, r.multi_touch) for c, r in found.items()} == {"ads": (14.0, 0.0, 30.0), "mail": (20.0, 70.0, 40.0), "organic": (0.0, 12.0, 12.0)}

    exposure = np.array([[20, 0], [10, 20], [9, 10]], float)
    exposure, revenue = exposure / exposure.mean(0), np.array([10, 60, 8]) / 26
    loss = lambda e: ((revenue - e[0] - exposure @ e[1:]) ** 2).sum() + (e[1:] ** 2).sum()
    effects = np.array([found[c].mix for c in ("organic", "ads", "mail")]) / 78
    assert effects.min() >= 0
    for i in range(3):
        for step in (-1e-3, 1e-3):
            other = effects.copy()
            other[i] += step
            assert other[i] < 0 or loss(other) > loss(effects)


def test_churn_risk_tells_ended_accounts_apart_and_ignores_later_use(spark):
    rng, start, cutoff = np.random.default_rng(2), date(2023, 1, 1), date(2024, 11, 1)
    spans = [(int(s), int(s + n)) for s, n in zip(rng.integers(0, 650, 300), rng.integers(60, 300, 300))]
    use = [(f"a{i}", start + timedelta(d)) for i, (first, end) in enumerate(spans) for d in range(first, min(end, 730), 2)]
    accounts = spark.createDataFrame([(f"a{i}", i % 3 == 0) for i in range(301)], "customer_id string, is_trial boolean")
    active = spark.createDataFrame(use, "customer_id string, date date")
    found = {r.customer_id: r for r in churn.churn_risk(accounts, active, cutoff).collect()}
    days = {}
    for account, day in use:
        days.setdefault(account, set()).add(day)
    within = lambda account, low, high: any(cutoff + timedelta(d) in days[account] for d in range(low, high + 1))
    assert {a: r.churned for a, r in found.items()} == {a: not within(a, 31, 60) for a in days if within(a, -6, 0)}
    ended = [r.risk for a, r in found.items() if not within(a, -3, 0)]
    assert ended and min(ended) > np.mean([r.risk for r in found.values()])

    before = churn.churn_risk(accounts, active.where(active.date <= cutoff), cutoff).collect()
    assert {r.customer_id: r.risk for r in before} == pytest.approx({a: r.risk for a, r in found.items()})
    alone = churn.churn_risk(accounts, active.where(active.date > date(2024, 10, 20)), cutoff)
    assert alone.where("risk is null").count() == alone.count() > 0


def test_the_setting_that_finds_planted_values_best_is_chosen(spark):
    rows = [(i, float(i % 10), None) for i in range(100)] + [(100, 500.0, "A"), (101, 400.0, "A"), (102, 14.0, None), (103, None, "A"), (104, 3.0, "C")]
    planted = spark.createDataFrame(rows, "row_id long, x double, cohort string").selectExpr("*", "1.0 as same")
    found = {(r.detector, r.setting): r for r in tuning.score_settings(planted, {"x": "AB", "same": "C"}).collect()}
    iqr = {s: (r.planted, r.flagged, r.found, r.chosen) for (d, s), r in found.items() if d == "univariate.IQR"}
    assert iqr == {1.2: (3, 3, 2, False), 1.5: (3, 2, 2, False), 3.0: (3, 2, 2, True)}
    best = found["univariate.IQR", 3.0]
    assert (best.recall, best.precision, best.f1) == (pytest.approx(2 / 3), 1.0, pytest.approx(0.8))


def test_tuning_flags_as_many_values_as_the_detectors(spark, sf0001, out_dir):
    from flagstone.operators.univariate import iqr_flags, mad_flags

    found = {(r.dataset, r.detector, r.setting): r.flagged for r in planning_jobs.detector_tuning_run(spark, sf0001, out_dir=out_dir).collect()}
    planted = spark.read.parquet(f"{out_dir}/planted/account_metrics")
    columns = ["monthly_spend", "visits_30d"]
    assert found["account_metrics", "univariate.IQR", 1.5] == iqr_flags(planted, columns, "row_id").count()
    assert found["account_metrics", "univariate.MAD", 3.5] == mad_flags(planted, columns, "row_id").count()
    assert spark.read.parquet(f"{out_dir}/settings").count() == 4
