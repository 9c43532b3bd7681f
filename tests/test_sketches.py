"""Sketch-based quantiles and tiers checked against brute-force ranks."""

import numpy as np

from shelfcast.operators import decisions, profile
from shelfcast.sources.tables import read_table, table_path


def test_approx_demand_quantiles_rank_error(spark, sf001):
    weekly = read_table(spark, table_path(sf001, "weekly_sales"))
    values = np.array([r.demand for r in profile.distinct_demand(weekly).collect()])
    n = len(values)
    previous = -np.inf
    for r in profile.approx_demand_quantiles(weekly).collect():
        assert r.value in set(values.tolist())
        below = (values < r.value).sum()
        at_most = (values <= r.value).sum()
        assert below <= r.level * n + 0.001 * n
        assert at_most >= r.level * n - 0.001 * n
        assert r.value >= previous
        previous = r.value


def test_approx_price_tiers_only_move_between_cuts(spark, sf001):
    prices = read_table(spark, table_path(sf001, "price_list"))
    exact = {r.stock_code: r for r in decisions.price_tiers(prices).collect()}
    approx = {r.stock_code: r for r in decisions.price_tiers(prices, approximate=True).collect()}
    assert exact.keys() == approx.keys()
    listed = np.array([r.unit_price for r in exact.values()])
    n = len(listed)
    any_row = next(iter(approx.values()))
    for cut, target in ((any_row.q_lo, n / 3), (any_row.q_hi, 2 * n / 3)):
        assert cut in set(listed.tolist())
        assert (listed < cut).sum() <= target + 0.001 * n + 1
        assert (listed <= cut).sum() >= target - 0.001 * n - 1
    e = next(iter(exact.values()))
    for code, a in approx.items():
        if a.tier != exact[code].tier:
            p = a.unit_price
            between_lo = min(e.q_lo, a.q_lo) <= p <= max(e.q_lo, a.q_lo)
            between_hi = min(e.q_hi, a.q_hi) <= p <= max(e.q_hi, a.q_hi)
            assert between_lo or between_hi
