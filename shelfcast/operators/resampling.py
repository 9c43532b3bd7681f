"""How far the savings depend on which products happen to be in the table.

A bootstrap over products (Efron 1979): every resample draws as many products as there are, with
replacement, and the spread of its savings percentage gives the interval. The draws are multinomial. They are
first divided among blocks of products and then drawn within each block, so no task needs all products
and no table of draws is shuffled.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.columns import safe_pct

#: Costs are added up as whole millionths, so sums do not depend on the order of the rows.
UNIT = 1_000_000


def product_costs(scored: DataFrame) -> DataFrame:
    """Both strategies' costs per product in whole millionths; a product without any cost has 0."""

    def units(column: str) -> Column:
        cost = F.col(column).cast("decimal(28,9)")
        return F.coalesce((F.sum(cost) * UNIT).cast("bigint"), F.lit(0)).alias(column)

    return scored.groupBy("stock_code").agg(units("cost_accuracy"), units("cost_decision"))


def savings_interval(
    scored: DataFrame, resamples: int = 4000, coverage: float = 0.95, block_rows: int = 100_000, seed: int = 42
) -> DataFrame:
    """One row: products, their savings percentage, and the interval that holds ``coverage`` of the resamples.

    The draws follow from ``seed`` and the product codes alone, so a rerun gives the same interval. Each bound is
    the savings percentage of one resample, not interpolated.
    """
    products = product_costs(scored)
    n_blocks = max(1, -(-products.count() // block_rows))
    products = products.withColumn("block", F.pmod(F.xxhash64("stock_code"), F.lit(n_blocks)).cast("int")).persist()
    sizes = np.zeros(n_blocks, dtype=np.int64)
    for row in products.groupBy("block").count().collect():
        sizes[row["block"]] = row["count"]
    n = int(sizes.sum())
    # How many of each resample's draws fall into each block: resamples x blocks.
    drawn = np.random.default_rng(seed).multinomial(n, sizes / max(n, 1), size=resamples) if n else None

    def draw(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
        rng = np.random.default_rng([seed, key[0]])
        costs = block.sort_values("stock_code")[["cost_accuracy", "cost_decision"]].to_numpy()
        totals = [costs[rng.integers(0, len(costs), size)].sum(axis=0) for size in drawn[:, key[0]]]
        table = pd.DataFrame(totals, columns=["cost_accuracy", "cost_decision"])
        return table.assign(resample=np.arange(resamples))

    def savings_pct() -> Column:
        accuracy, decision = (F.sum(c).cast("double") for c in ("cost_accuracy", "cost_decision"))
        return safe_pct(accuracy - decision, accuracy)

    draws = products.groupBy("block").applyInPandas(draw, "cost_accuracy long, cost_decision long, resample int")
    spread = draws.groupBy("resample").agg(savings_pct().alias("pct"))
    tail = (1 - coverage) / 2
    bounds = spread.agg(
        F.expr(f"percentile_disc({tail}) WITHIN GROUP (ORDER BY pct)").alias("low"),
        F.expr(f"percentile_disc({1 - tail}) WITHIN GROUP (ORDER BY pct)").alias("high"),
    )
    point = products.agg(F.count(F.lit(1)).alias("n_products"), savings_pct().alias("savings_pct"))
    # Two tables of one row each.
    return point.crossJoin(bounds)
