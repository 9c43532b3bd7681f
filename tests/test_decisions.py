"""Newsvendor decisions and reports on small rows built in the test."""

import datetime as dt
from decimal import Decimal

import pytest

from shelfcast.operators import decisions, reports
from shelfcast.operators.budget import budget_orders
from shelfcast.params import CostModel

FC_SCHEMA = (
    "stock_code string, week_start_date date, actual bigint, p33 double, p50 double, p67 double, p82 double, p90 double"
)
W = dt.date(2024, 10, 7)


def fixture(spark):
    fc = spark.createDataFrame(
        [(c, W, a, -1.0, 2.5, 3.5, 6.5, 9.0) for c, a in [("A", 0), ("B", 5), ("C", 8), ("D", 1)]], FC_SCHEMA
    )
    prices = spark.createDataFrame([("A", 1.0), ("B", 2.0), ("C", 10.0)], "stock_code string, unit_price double")
    return fc, prices


def test_scored_rows(spark):
    fc, prices = fixture(spark)
    got = {r.stock_code: r for r in decisions.score_orders(fc, prices).collect()}
    expect = {
        "A": ("low", 0.05, 0.1, 0.333, 0.0, 2.0, 0.2, 0.0),
        "B": ("mid", 0.4, 0.2, 0.667, 4.0, 2.0, 1.2, 0.4),
        "C": ("premium", 4.5, 1.0, 0.818, 6.0, 2.0, 27.0, 9.0),
        "D": ("mid", 0.4, 0.2, 0.667, 4.0, 2.0, 0.2, 0.6),
    }
    for code, (tier, cu, co, q, dec, acc, c_acc, c_dec) in expect.items():
        r = got[code]
        assert r.tier == tier and r.chosen_q == q
        assert (r.cu, r.co, r.decision_order, r.accuracy_order) == pytest.approx((cu, co, dec, acc))
        assert (r.cost_accuracy, r.cost_decision) == pytest.approx((c_acc, c_dec))
    assert got["D"].unit_price == 2.0


def test_totals_tiers_and_wins(spark):
    fc, prices = fixture(spark)
    scored = decisions.score_orders(fc, prices)
    t = reports.regret_totals(scored).first()
    assert (t.cost_accuracy, t.cost_decision, t.savings) == pytest.approx((28.6, 10.0, 18.6))
    assert t.savings_pct == pytest.approx(65.034965, abs=1e-6)
    wl = reports.win_loss_counts(scored).first()
    assert (wl.n_better, wl.n_worse, wl.n_tied) == (3, 1, 0)
    tiers = {r.tier: r for r in reports.regret_by_tier(scored).collect()}
    assert tiers["mid"].n_products == 2
    total = sum(r.cost_accuracy for r in tiers.values())
    assert total == pytest.approx(t.cost_accuracy)
    top = reports.top_products(scored, k=2).collect()
    assert [(r.rank, r.stock_code) for r in top] == [(1, "C"), (2, "B")]
    assert reports.product_summary(scored).first().stock_code == "C"
    assert [r.week_start_date for r in reports.product_weeks(scored).collect()] == [W]


def test_equal_prices_are_all_low(spark):
    prices = spark.createDataFrame([(c, 5.0) for c in "ABCD"], "stock_code string, unit_price double")
    tiers = {r.tier for r in decisions.price_tiers(prices).collect()}
    assert tiers == {"low"}
    summary = {r.tier: r for r in reports.tier_summary(prices).collect()}
    assert summary["mid"].n_products == 0 and summary["mid"].margin is None


def test_null_forecast_and_zero_baseline(spark):
    fc = spark.createDataFrame([("A", W, 0, 0.0, None, 0.0, 0.0, 0.0)], FC_SCHEMA)
    prices = spark.createDataFrame([("A", 1.0)], "stock_code string, unit_price double")
    r = decisions.score_orders(fc, prices).first()
    assert r.accuracy_order is None and r.cost_accuracy is None and r.decision_order == 0.0
    fc2 = spark.createDataFrame([("A", W, 0, 0.0, 0.0, 0.0, 0.0, 0.0)], FC_SCHEMA)
    assert reports.regret_totals(decisions.score_orders(fc2, prices)).first().savings_pct == 0.0


def test_half_to_even_orders(spark):
    fc = spark.createDataFrame([("A", W, 3, 2.5, 3.5, 0.5, 1.5, 4.5)], FC_SCHEMA)
    prices = spark.createDataFrame([("A", 1.0)], "stock_code string, unit_price double")
    r = decisions.score_orders(fc, prices).first()
    assert r.accuracy_order == 4.0 and r.decision_order == 2.0


SWEEP_POLICY = [
    ((2, 3), (0.667, 0.9, 0.9)),
    ((4, 6), (0.5, 0.818, 0.9)),
    ((7, 7), (0.5, 0.667, 0.9)),
    ((8, 14), (0.333, 0.667, 0.818)),
    ((15, 15), (0.333, 0.5, 0.818)),
    ((16, 28), (0.333, 0.5, 0.667)),
    ((29, 30), (0.333, 0.333, 0.667)),
]


def test_sweep_policy_at_default_margins(spark):
    grid = reports.holding_grid(spark)
    policy = {(r.scenario_id, r.tier): r.chosen_q for r in reports.scenario_policy(grid).collect()}
    for (lo, hi), levels in SWEEP_POLICY:
        for k in range(lo, hi + 1):
            assert tuple(policy[(k, t)] for t in ("low", "mid", "premium")) == levels, k


def test_sweep_at_default_holding_equals_totals(spark):
    fc, prices = fixture(spark)
    sweep = {round(r.holding, 2): r for r in reports.holding_sweep(fc, prices).collect()}
    t = reports.regret_totals(decisions.score_orders(fc, prices)).first()
    assert sweep[0.1].savings == pytest.approx(t.savings)
    scen = reports.scenario_backtest(fc, prices, reports.holding_grid(spark, CostModel(), 10, 10)).first()
    assert scen.cost_decision == pytest.approx(t.cost_decision)


def test_service_levels(spark):
    fc, prices = fixture(spark)
    got = {r.stock_code: r for r in reports.service_levels(decisions.score_orders(fc, prices)).collect()}
    b, a = got["B"], got["A"]
    assert (b.stockout_weeks_accuracy, b.stockout_weeks_decision) == (1, 1)
    assert b.fill_rate_accuracy == pytest.approx(0.4) and b.fill_rate_decision == pytest.approx(0.8)
    assert a.service_level_accuracy == 1.0 and a.fill_rate_accuracy is None


def test_budget_buys_worthy_units_first_and_then_by_code(spark):
    prices = spark.createDataFrame([("a", 1.0), ("b", 1.0), ("c", 2.0)], "stock_code string, unit_price double")
    low, high = (4.0, 5.0, 6.0, 7.0, 8.0), (1.0, 2.0, 3.0, 4.0, 5.0)
    forecasts = spark.createDataFrame(
        [("b", W, 0, *low), ("c", W, 0, *high), ("a", W, 0, *low)],
        FC_SCHEMA,
    )
    rows = budget_orders(forecasts, prices, share=Decimal("0.85")).collect()
    # All orders cost 16, so 13.60 may be spent: 8 on c, which earns most, 4 on a, and 1 on b.
    assert {r.stock_code: (r.full_order, r.order_quantity) for r in rows} == {"a": (4, 4), "b": (4, 1), "c": (4, 4)}
