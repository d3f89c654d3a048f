"""Attribution, segments, forecasts and experiments with known answers, on rows made up for these tests."""

from __future__ import annotations

import math
from datetime import date, timedelta

import numpy as np
import pytest

from flagstone.operators import attribution, forecast, segments
from flagstone.plans import growth_jobs

FUNNEL = "lead_id string, customer_id string, campaign_id string, stage string, stage_date date, amount double"


def test_last_touch_attributes_every_lead_and_all_revenue(spark):
    day = lambda n: date(2024, 1, n)
    funnel = [("1", "a", "k1", "lead", day(1), 0.0), ("1", "a", "k2", "mql", day(2), 0.0), ("1", "a", None, "won", day(3), 50.0), ("1", "a", None, "won", day(3), 50.0),
              ("2", "b", "k1", "lead", day(1), 0.0), ("2", "b", "k3", "opportunity", day(1), 99.0), ("2", "b", "k2", "lost", day(1), 0.0),
              ("3", "c", None, "lead", day(1), 0.0), ("3", "c", None, "won", day(4), 7.0), ("4", "d", "gone", "lead", day(1), 0.0)]
    campaigns = spark.createDataFrame([("k1", "ads", 10.0, 5, 1), ("k2", "mail", 20.0, 6, 2), ("k3", "mail", 5.0, 1, 0)], "campaign_id string, channel string, spend double, impressions int, clicks int")
    found = {r.channel: tuple(r)[1:] for r in attribution.channel_report(spark.createDataFrame(funnel, FUNNEL), campaigns).collect()}
    assert found == {"ads": (10.0, 5, 1, 0, 0, 0, 0, 0, 0.0, None, -1.0), "mail": (25.0, 7, 2, 2, 1, 0, 1, 1, 50.0, 25.0, 1.0), "organic": (0.0, 0, 0, 2, 0, 0, 0, 1, 7.0, 0.0, None)}


def test_odds_ratios_are_at_the_minimum_of_the_penalised_loss(spark):
    rng = np.random.default_rng(3)
    rows = [(c, s, int(rng.random() < p)) for c, p in (("x", 0.2), ("y", 0.6), ("z", 1.0)) for s in "uv" for _ in range(40)]
    found = {(r.factor, r.level): r for r in attribution.outcome_odds(spark.createDataFrame(rows, "channel string, segment string, won int"), ["channel", "segment"], "won").collect()}
    effects = {k: math.log(r.odds_ratio) for k, r in found.items()}
    assert found["channel", "z"].wins == found["channel", "z"].leads == 80

    def loss(intercept, effects):
        odds = np.array([intercept + effects["channel", c] + effects["segment", s] for c, s, _ in rows])
        return np.mean(np.logaddexp(0, odds) - odds * [w for *_, w in rows]) + 0.001 * sum(e * e for e in effects.values())

    intercepts = np.linspace(-3, 3, 6001)
    best = min(intercepts, key=lambda i: loss(i, effects))
    for key in effects:
        for step in (-0.02, 0.02):
            assert loss(best, effects | {key: effects[key] + step}) > loss(best, effects)
    assert attribution.outcome_odds(spark.createDataFrame([("x", 1)] * 3, "channel string, won int"), ["channel"], "won").count() == 0


def test_segments_are_close_to_the_best_of_many_starts(spark):
    rng = np.random.default_rng(4)
    points = np.concatenate([rng.normal(c, 0.4, (30, 2)) for c in ((0, 0), (4, 0), (0, 5), (6, 6))])
    rows = spark.createDataFrame([(i, *map(float, p), 3.0) for i, p in enumerate(points)], "row_id int, a double, b double, same double")
    found = segments.segment(rows, ["a", "b", "same"], order="a").orderBy("row_id").toPandas()
    scaled = (points - points.mean(0)) / points.std(0, ddof=1)
    means = np.array([scaled[found.cluster == c].mean(0) for c in (1, 2, 3, 4)])
    apart = np.linalg.norm(scaled[:, None] - means[None], axis=2)
    assert found.distance.to_numpy() == pytest.approx(apart[np.arange(120), found.cluster - 1])
    assert (apart.argmin(1) + 1 == found.cluster).all()
    assert [points[found.cluster == c, 0].mean() for c in (1, 2, 3, 4)] == sorted(points[found.cluster == c, 0].mean() for c in (1, 2, 3, 4))
    assert (found.groupby(np.arange(120) // 30).cluster.nunique() == 1).all()
    assert segments.segment(rows.limit(0), ["a"], order="a").count() == 0


def test_forecasts_equal_a_least_squares_fit(spark):
    start, rng = date(2024, 1, 1), np.random.default_rng(6)
    season = [0, 5, 9, 3, 1, -8, -9]
    days = [d for d in range(120) if d % 17]
    trend = {d: 2.0 * d + season[(start + timedelta(d)).weekday()] + rng.normal() for d in days}
    rows = [("trend", start + timedelta(d), y) for d, y in trend.items()] + [("flat", start + timedelta(d), float(d % 7)) for d in days] + [("short", start + timedelta(d), 1.0) for d in range(35)]
    found, errors = forecast.forecast_series(spark.createDataFrame(rows, "page string, day date, y double"), "page", "day", "y")
    found = {(r.page, r.day): r for r in found.collect()}
    assert {page for page, _ in found} == {"trend", "flat"} and len(found) == 56 and errors.count() == 4

    def fit(days):
        design = lambda ds: np.array([[d, *[(start + timedelta(int(d))).weekday() == w for w in range(7)]] for d in ds], float)
        solution = np.linalg.lstsq(design(days), [trend[d] for d in days], rcond=None)[0]
        return lambda ds: design(ds) @ solution

    last = max(days)
    tested = [d for d in days if d > last - 28]
    error = np.abs(fit([d for d in days if d <= last - 28])(tested) - [trend[d] for d in tested]).mean()
    ahead = fit(days)(range(last + 1, last + 29))
    for d, y in zip(range(last + 1, last + 29), ahead):
        row = found["trend", start + timedelta(d)]
        assert (row.model, row.forecast, row.mae) == ("trend_season", pytest.approx(y), pytest.approx(error)) and row.other_mae > row.mae
        assert found["flat", start + timedelta(d)].forecast == pytest.approx(d % 7)


def test_lift_leaves_out_mixed_customers_and_gives_nulls_for_empty_arms(spark):
    rows = [(f"t{i}", True, i < 30, "x") for i in range(50)] + [(f"c{i}", False, i < 40, "x") for i in range(100)]
    rows += [("t0", True, False, "x"), ("m", True, True, "x"), ("m", False, True, "x"), ("n", True, False, None)]
    found = {r.scope: r for r in growth_jobs.conversion_lift(spark.createDataFrame(rows, "customer_id string, is_trial boolean, converted_to_paid boolean, channel string")).collect()}
    x = found["x"]
    assert (x.n_trial, x.n_control, x.rate_trial, x.rate_control) == (50, 100, 0.6, 0.4)
    assert (x["diff"], x.lift) == (pytest.approx(0.2), pytest.approx(0.5))
    margin = 1.96 * math.sqrt(0.6 * 0.4 / 50 + 0.4 * 0.6 / 100)
    assert (x.ci_low, x.ci_high) == (pytest.approx(0.2 - margin), pytest.approx(0.2 + margin))
    assert x.p_value == pytest.approx(math.erfc(0.2 / math.sqrt(7 / 15 * 8 / 15 * (1 / 50 + 1 / 100)) / math.sqrt(2)))
    assert found["all"].n_trial == 51
    assert tuple(found["none"])[1:] == (1, 0, 0.0, None, None, None, None, None, None)


def test_accounts_without_use_keep_their_row_and_their_months(spark, tmp_path):
    def save(name, rows, schema):
        spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / f"{name}.parquet"))

    save("accounts", [("a", date(2024, 10, 5), " PRO "), ("b", date(2024, 10, 9), "free")], "customer_id string, signup_date date, plan_type string")
    use = [("a", date(2024, 10, 6), 5, 1), ("a", date(2024, 12, 2), 4, 2), ("a", date(2024, 12, 2), 4, 2), ("a", date(2024, 12, 3), -1, None), ("a", date(2024, 12, 1), 9, 9), ("ghost", date(2024, 12, 9), 9, 9)]
    save("usage_daily", use, "customer_id string, date date, active_minutes int, sessions int")
    save("nps_responses", [("r1", "a", date(2024, 11, 1), 3), ("r2", "a", date(2024, 11, 1), 9), ("r3", "a", date(2024, 12, 1), None)], "response_id string, customer_id string, survey_date date, score int")
    save("funnel_stages", [("1", "a", 10.0, True), ("1", "a", 10.0, True), ("2", "a", 5.0, False)], "lead_id string, customer_id string, amount double, is_won boolean")
    facts = sorted(map(tuple, growth_jobs.account_facts_build(spark, str(tmp_path)).collect()))
    assert facts == [("a", "pro", date(2024, 12, 2), 2, 4, 1, 9, 10.0), ("b", "free", None, 0, 0, 0, None, 0.0)]
    months = sorted(map(tuple, growth_jobs.usage_retention_cohorts(spark, str(tmp_path)).collect()))
    assert months == [(date(2024, 10, 1), n, 2, active, active / 2) for n, active in ((0, 1), (1, 0), (2, 1))]
