"""Back-test with stock: what is left unsold at the end of a week is in hand in the next one.

The single-week costs elsewhere treat every week on its own. Here an order is the stock wanted at
the start of the week, and only what is missing is bought. Each week depends on the one before, so
a product's weeks are folded in order; their number is bounded by the forecast window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.decisions import SCORED_SQL

STRATEGIES = {"accuracy": "accuracy_order", "decision": "decision_order"}


def replay(weeks: Column, order: str, cu: Column, co: Column) -> Column:
    """Totals (bought, sold, lost, end_stock, cost) of a product's ``weeks``, from empty stock."""
    start = F.struct(
        *[F.lit(0).cast("bigint").alias(c) for c in ("bought", "sold", "lost", "end_stock")], F.lit(0.0).alias("cost")
    )

    def week(total: Column, row: Column) -> Column:
        stock = total["end_stock"]
        # Nothing is bought for a week without a forecast.
        held = F.greatest(stock, F.coalesce(row[order], F.lit(0)))
        sold = F.least(row["actual"], held)
        lost, left = row["actual"] - sold, held - sold
        return F.struct(
            (total["bought"] + held - stock).alias("bought"),
            (total["sold"] + sold).alias("sold"),
            (total["lost"] + lost).alias("lost"),
            left.alias("end_stock"),
            (total["cost"] + cu * lost + co * left).alias("cost"),
        )

    return F.aggregate(weeks, start, week)


def carryover_backtest(scored: DataFrame) -> DataFrame:
    """Per product and strategy: units bought, sold, lost and left at the end, and the cost.

    ``scored`` holds forecast rows with their economics and both orders in whole units.
    """
    row = F.struct(
        "week_start_date",
        F.col("actual").cast("bigint").alias("actual"),
        *[F.col(order).cast("bigint").alias(order) for order in STRATEGIES.values()],
    )
    products = scored.groupBy("stock_code").agg(
        F.array_sort(F.collect_list(row)).alias("weeks"), F.max("cu").alias("cu"), F.max("co").alias("co")
    )
    outcomes = [
        F.struct(F.lit(name).alias("strategy"), replay(F.col("weeks"), order, F.col("cu"), F.col("co")).alias("total"))
        for name, order in STRATEGIES.items()
    ]
    return products.select("stock_code", F.inline(F.array(*outcomes))).select("stock_code", "strategy", "total.*")


# Equivalent DuckDB SQL, used by the tests, over quantile_forecasts and price_list.
CARRYOVER_SQL = f"""
WITH RECURSIVE s AS ({SCORED_SQL}),
w AS (
  SELECT stock_code, 'accuracy' AS strategy, week_start_date, actual, accuracy_order AS wanted, cu, co FROM s
  UNION ALL
  SELECT stock_code, 'decision', week_start_date, actual, decision_order, cu, co FROM s),
n AS (SELECT *, row_number() OVER (PARTITION BY stock_code, strategy ORDER BY week_start_date) AS k FROM w),
r AS (
  SELECT DISTINCT stock_code, strategy, 0::BIGINT AS k, 0.0::DOUBLE AS bought, 0.0::DOUBLE AS sold, 0.0::DOUBLE AS lost,
         0.0::DOUBLE AS stock, 0.0::DOUBLE AS cost
  FROM n
  UNION ALL
  SELECT n.stock_code, n.strategy, n.k, r.bought + greatest(coalesce(n.wanted, 0) - r.stock, 0),
         r.sold + least(n.actual, greatest(r.stock, coalesce(n.wanted, 0))),
         r.lost + greatest(n.actual - greatest(r.stock, coalesce(n.wanted, 0)), 0),
         greatest(greatest(r.stock, coalesce(n.wanted, 0)) - n.actual, 0),
         r.cost + n.cu * greatest(n.actual - greatest(r.stock, coalesce(n.wanted, 0)), 0)
                + n.co * greatest(greatest(r.stock, coalesce(n.wanted, 0)) - n.actual, 0)
  FROM r JOIN n ON n.stock_code = r.stock_code AND n.strategy = r.strategy AND n.k = r.k + 1)
SELECT stock_code, strategy, bought::BIGINT AS bought, sold::BIGINT AS sold, lost::BIGINT AS lost,
       stock::BIGINT AS end_stock, cost
FROM r QUALIFY row_number() OVER (PARTITION BY stock_code, strategy ORDER BY k DESC) = 1
"""
