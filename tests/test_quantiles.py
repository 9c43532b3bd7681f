"""Quantiles from a refined histogram against Spark's own percentile."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfcast.functions import quantiles
from shelfcast.operators import decisions

PROBS = (0.0, 1 / 3, 0.5, 2 / 3, 0.9, 1.0)


@pytest.mark.parametrize("case", ["spread", "ties", "negative", "one", "two"])
def test_same_as_percentile(spark, case):
    rng = np.random.default_rng(8)
    values = {
        "spread": np.exp(rng.normal(2, 3, 5000)),
        "ties": np.concatenate([np.full(900, 4.25), rng.integers(1, 500, 1801) / 100]),
        "negative": rng.normal(0, 50, 1000),
        "one": np.array([3.5]),
        "two": np.array([1.0, 1.001]),
    }[case]
    table = spark.createDataFrame([(float(v),) for v in values] + [(None,)], "price double").repartition(5)
    expected = table.agg(F.percentile("price", F.array(*map(F.lit, PROBS)))).first()[0]
    assert list(quantiles.exact_quantiles(table, "price", PROBS).first()) == pytest.approx(expected, rel=1e-14)
    assert list(quantiles.quantiles(table, "price", PROBS).first()) == pytest.approx(expected, rel=1e-14)


def test_no_values(spark):
    assert tuple(quantiles.exact_quantiles(spark.createDataFrame([(None,)], "x double"), "x", (0.5,)).first()) == (None,)


def test_large_catalogues_get_the_same_tiers(spark, sf001, monkeypatch):
    prices = spark.read.parquet(f"{sf001}/price_list.parquet")
    tiers = sorted(decisions.price_tiers(prices).collect())
    monkeypatch.setattr(quantiles, "BUFFERED_BYTES", 0)
    assert sorted(decisions.price_tiers(prices).collect()) == tiers
    known = decisions.with_price_stats(prices)
    assert known.price_stats and sorted(decisions.price_tiers(prices, known).collect()) == tiers
