"""Profile and savings reports on a few rows, with every expected value worked out by hand."""

import datetime as dt

import pytest

from shelfcast.operators import decisions, profile, reports
from tests.test_decisions import fixture


@pytest.fixture(scope="module")
def weekly(spark):
    """Demand 1, 2, 3, 4 and 20; the last row is repeated and counts once."""
    rows = [("A", dt.date(2024, 1, 1) + dt.timedelta(weeks=i), d) for i, d in enumerate([1, 2, 3, 4, 20])]
    return spark.createDataFrame([*rows, rows[-1]], "stock_code string, week_start_date date, demand bigint")


@pytest.fixture(scope="module")
def scored(spark):
    """Orders for the actuals 0, 5, 8, 1: always 2 by the median forecast; 0, 4, 6, 4 by cost."""
    return decisions.score_orders(*fixture(spark)).persist()


def test_moments(weekly):
    r = profile.demand_moments(weekly).first()
    assert (r.n, r.mean, r.median, r.min, r.max, r.mean_over_median) == (5, 6.0, 3.0, 1, 20, 2.0)
    assert (r.std, r.skewness) == pytest.approx((7.905694, 1.425527), abs=1e-6)


def test_quantiles_and_fence(weekly):
    got = {r.level: r.value for r in profile.demand_quantiles(weekly, (0.5, 0.9)).collect()}
    assert got == pytest.approx({0.5: 3.0, 0.9: 13.6})
    r = profile.iqr_outliers(weekly).first()
    assert (r.q1, r.q3, r.iqr, r.fence, r.n, r.n_above, r.pct_above) == (2.0, 4.0, 2.0, 7.0, 5, 1, 20.0)


def test_histogram(weekly):
    found = profile.demand_histogram(weekly, bins=3).collect()
    # Raw bins are 19 / 3 wide from 1; log bins 0.784 wide from 0.693.
    assert {(r.scale, r.bin): r.n for r in found} == {
        ("raw", 1): 4, ("raw", 2): 0, ("raw", 3): 1, ("log1p", 1): 3, ("log1p", 2): 1, ("log1p", 3): 1
    }


def test_strategy_errors(scored):
    r = reports.strategy_rmse(scored).first()
    assert (r.rmse_accuracy, r.rmse_decision) == pytest.approx((3.535534, 1.870829), abs=1e-6)
    assert r.cheaper_not_more_accurate is False


def test_products(scored):
    regret = {r.stock_code: r for r in reports.regret_by_product(scored).collect()}
    assert {c: round(r.savings, 6) for c, r in regret.items()} == {"A": 0.2, "B": 0.8, "C": 18.0, "D": -0.4}
    assert (regret["C"].rmse_accuracy, regret["C"].rmse_decision, regret["C"].n_weeks) == (6.0, 2.0, 1)
    top = reports.product_summary(scored).first()
    assert (top.stock_code, top.tier, top.chosen_q, top.unit_price) == ("C", "premium", 0.818, 10.0)
    assert (top.savings, top.savings_pct) == pytest.approx((18.0, 66.666667), abs=1e-6)
    (week,) = reports.product_weeks(scored).collect()
    assert (week.stock_code, week.actual, week.decision_order, week.accuracy_order) == ("C", 8, 6.0, 2.0)
    assert (week.cost_accuracy, week.cost_decision) == pytest.approx((27.0, 9.0))


def test_year_of_savings(scored):
    r = reports.annualized_savings(scored).first()
    assert r.n_weeks == 1 and (r.savings, r.annualized) == pytest.approx((18.6, 967.2))


def test_ordered_levels_and_unpriced_product(spark):
    forecasts, prices = fixture(spark)
    mix = {r.chosen_q: r for r in reports.quantile_mix(decisions.product_economics(prices)).collect()}
    assert {q: r.n_products for q, r in mix.items()} == {0.333: 1, 0.667: 1, 0.818: 1}
    assert (mix[0.333].cr_min, mix[0.818].cr_max) == pytest.approx((1 / 3, 9 / 11))
    economics = {r.stock_code: r for r in decisions.attach_economics(forecasts, prices).collect()}
    assert (economics["B"].tier, economics["B"].chosen_q) == ("mid", 0.667)
    assert economics["D"].unit_price is None and economics["D"].tier is None


def test_break_even_takes_rounded_savings(spark):
    sweep = spark.createDataFrame([(0.1, 5.0), (0.2, 1e-8), (0.3, -1.0)], "holding double, savings double")
    r = reports.break_even_holding(sweep).first()
    assert (r.break_even, r.n_positive) == (0.2, 1)
