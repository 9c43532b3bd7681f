"""Orders for the coming week, back-tests at earlier dates, carried stock, and the savings interval."""

import datetime as dt
import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfcast.operators import inventory, resampling
from shelfcast.sources.tables import StageStore, work_root


@pytest.fixture(scope="module")
def weekly(spark):
    """Demand of 12 made-up products over 80 weeks; the last product starts late."""
    rng = np.random.default_rng(11)
    rows = []
    for code in range(12):
        for week in range(0 if code < 11 else 45, 80):
            units = int(rng.poisson(3 + 4 * code))
            if units:
                day = dt.date(2023, 1, 2) + dt.timedelta(weeks=week)
                rows.append((f"{1000 + code}", day, units, 2.0 * (code + 1), 2))
    schema = "stock_code string, week_start_date date, demand bigint, price_sum double, n_lines bigint"
    return spark.createDataFrame(rows, schema).checkpoint()


def store(spark, name):
    return StageStore(spark, f"{work_root(spark)}/tests-{name}")


def test_stock_is_carried_into_the_next_week(spark):
    rows = [
        ("a", dt.date(2024, 1, 1), 2, 10.0, 5.0, 3.0, 1.0),
        ("a", dt.date(2024, 1, 8), 9, None, 5.0, 3.0, 1.0),  # no forecast: nothing is bought
        ("a", dt.date(2024, 1, 15), 4, 6.0, 5.0, 3.0, 1.0),
    ]
    scored = spark.createDataFrame(
        rows, "stock_code string, week_start_date date, actual bigint, accuracy_order double, decision_order double, cu double, co double"
    )
    got = {r.strategy: tuple(r)[2:] for r in inventory.carryover_backtest(scored.repartition(3)).collect()}
    # Accuracy: buys 10, keeps 8; sells 8 of 9; buys 6, keeps 2.
    assert got["accuracy"] == (16, 14, 1, 2, 8 * 1.0 + 1 * 3.0 + 2 * 1.0)
    # Decision: buys 5, keeps 3; buys 2, loses 4; buys 5, keeps 1.
    assert got["decision"] == (12, 11, 4, 1, 3 * 1.0 + 4 * 3.0 + 1 * 1.0)


@pytest.mark.parametrize("costs", [[(10.0, 8.0), (5.0, 6.0), (20.0, 11.0), (7.0, 7.0)], [(3.0, 2.0)], [(0.0, 0.0), (4.0, 5.0)]])
def test_savings_interval_within_all_possible_resamples(spark, costs):
    rows = [(f"p{i}", a, d) for i, (a, d) in enumerate(costs)] + [("none", None, None)]
    scored = spark.createDataFrame(rows, "stock_code string, cost_accuracy double, cost_decision double")
    got = resampling.savings_interval(scored, block_rows=2).first()
    assert got == resampling.savings_interval(scored.repartition(5).orderBy(F.desc("stock_code")), block_rows=2).first()
    every = [(a or 0.0, d or 0.0) for _, a, d in rows]

    def pct(chosen):
        a, d = map(sum, zip(*chosen))
        return 100 * (a - d) / a if a else 0.0

    spread = np.array([pct(c) for c in itertools.product(every, repeat=len(every))])
    assert got.n_products == len(every) and got.savings_pct == pytest.approx(pct(every))
    assert (spread < got.low - 1e-9).mean() <= 0.04 and (spread <= got.low + 1e-9).mean() >= 0.01
    assert (spread > got.high + 1e-9).mean() <= 0.04 and (spread >= got.high - 1e-9).mean() >= 0.01
