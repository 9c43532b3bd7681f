"""Orders under a weekly budget: where it does not cover all recommended orders, the most useful units are bought.

A unit's worth falls with the chance that lower demand leaves it unsold, and that chance only changes at the
forecast levels. So a week has few distinct worths, and sums of money per worth tell which of them
the budget reaches. Only at that last worth does the order of the products matter.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.columns import clipped_order
from shelfcast.operators.decisions import SCORED_SQL, impute_economics
from shelfcast.operators.evaluation import sorted_forecasts
from shelfcast.params import DEFAULT_COSTS, CostModel, level_label

BUDGET_SHARE = Decimal("0.8")
#: Money is counted in millionths, as whole numbers, so sums do not depend on the order of rows.
MONEY_UNIT = 1_000_000
#: Products with equal first characters are put in order in one task.
SHARED_CHARACTERS = 4


def unit_steps(costs: CostModel = DEFAULT_COSTS) -> Column:
    """The row's recommended units as (worth, units), one entry per forecast level up to the chosen one.

    Needs ascending forecasts in whole units. Units up to the lowest forecast are the worthiest.
    """
    steps, below, chance = [], F.lit(0.0), 0.0
    for q in sorted(costs.levels):
        forecast = F.col(level_label(q))
        worth = F.round(F.col("margin") - (F.col("margin") + costs.holding) * chance, 6)
        units = F.when(F.col("chosen_q") >= q, forecast - below).otherwise(0).cast("long")
        steps.append(F.struct(worth.alias("worth"), F.coalesce(units, F.lit(0)).alias("units")))
        below, chance = forecast, q
    return F.array(*steps)


def _units(steps: str, chosen) -> Column:
    return F.aggregate(F.filter(steps, chosen), F.lit(0).cast("long"), lambda n, step: n + step["units"])


def budget_orders(
    forecasts: DataFrame, prices: DataFrame, costs: CostModel = DEFAULT_COSTS, share: Decimal = BUDGET_SHARE
) -> DataFrame:
    """Every forecast row with its recommended order and the part of it that the week's budget buys.

    The budget is ``share`` of what all recommended orders of the week cost. Units are bought by falling
    worth per money spent, then by product code, until the next one is too dear. Rows
    without a forecast for the chosen level have null orders; without any listed price all units are free.
    """
    levels = sorted(costs.levels)
    econ = impute_economics(forecasts, prices, costs)
    others = ["stock_code", "week_start_date", "unit_price", "margin", "chosen_q"]
    whole = econ.select(*others, *sorted_forecasts(levels)).select(
        *others, *[clipped_order(F.col(level_label(q))).alias(level_label(q)) for q in levels]
    )
    full = F.coalesce(*[F.when(F.col("chosen_q") == q, F.col(level_label(q))) for q in levels])
    rows = whole.select(
        "stock_code",
        "week_start_date",
        "unit_price",
        full.alias("full_order"),
        F.coalesce(F.round(F.col("unit_price") * MONEY_UNIT), F.lit(0)).cast("long").alias("price"),
        F.when(full.isNotNull(), unit_steps(costs)).alias("steps"),
        F.coalesce(F.substring("stock_code", 1, SHARED_CHARACTERS), F.lit("")).alias("shared"),
    )

    # The worth at which the money runs out. Sums per week and worth: a handful of rows a week.
    week = Window.partitionBy("week_start_date")
    spending = (
        rows.select("week_start_date", "price", F.inline("steps"))
        .groupBy("week_start_date", "worth")
        .agg(F.sum(F.col("units") * F.col("price")).alias("cost"))
        .withColumns(
            {
                "spent": F.sum("cost").over(week.orderBy(F.desc("worth"))),
                "budget": F.round(F.sum("cost").over(week).cast("decimal(20,0)") * F.lit(share)).cast("long"),
            }
        )
    )
    edges = (
        spending.where("spent > budget")
        .groupBy(F.col("week_start_date").alias("week"))
        .agg(
            F.max("worth").alias("last_worth"),
            F.max_by(F.col("budget") - F.col("spent") + F.col("cost"), "worth").alias("left"),
        )
    )
    # Weeks whose orders are all free have no edge, and everything is bought.
    reached = rows.join(edges, F.col("week_start_date").eqNullSafe(F.col("week")), "left").withColumns(
        {
            "sure": _units("steps", lambda s: F.col("last_worth").isNull() | (s["worth"] > F.col("last_worth"))),
            "tied": F.coalesce(_units("steps", lambda s: s["worth"] == F.col("last_worth")), F.lit(0)),
        }
    )

    # Money that earlier products take at this worth: first sums by leading characters, then within them.
    cost = F.col("tied") * F.col("price")
    ahead = (
        reached.groupBy(F.col("week_start_date").alias("week"), F.col("shared").alias("start"))
        .agg(F.sum(cost).alias("cost"))
        .select("week", "start", (F.sum("cost").over(Window.partitionBy("week").orderBy("start")) - F.col("cost")).alias("ahead"))
    )
    near = Window.partitionBy("week_start_date", "shared").orderBy("stock_code", "full_order", "steps")
    before = F.sum(cost).over(near.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - cost
    here = F.col("week_start_date").eqNullSafe(F.col("week")) & (F.col("shared") == F.col("start"))
    room = reached.drop("week").withColumn("before", before).join(ahead, here).withColumn(
        "room", F.col("left") - F.col("ahead") - F.col("before")
    )
    bought = F.when(F.col("room") < 0, 0).when(cost <= F.col("room"), F.col("tied")).otherwise(F.expr("room div price"))
    return room.select(
        "stock_code",
        "week_start_date",
        "unit_price",
        "full_order",
        (F.col("sure") + F.when(F.col("tied") == 0, 0).otherwise(bought)).cast("double").alias("order_quantity"),
    )


# Equivalent DuckDB SQL, used by the tests, over quantile_forecasts and price_list: one row per unit.
BUDGET_ORDERS_SQL = f"""
WITH s AS (
  SELECT row_number() OVER () AS id, *,
         list_transform(list_sort([p33, p50, p67, p82, p90], 'ASC', 'NULLS LAST'),
                        lambda p: CASE WHEN p IS NOT NULL THEN round_even(greatest(p, 0.0), 0) END) AS f
  FROM ({SCORED_SQL})),
o AS (SELECT *, f[list_position([0.333, 0.5, 0.667, 0.818, 0.9]::DOUBLE[], chosen_q)] AS full_order FROM s),
b AS (SELECT week_start_date, round(0.8 * sum(unit_price * full_order), 6) AS budget FROM o GROUP BY week_start_date),
u AS (SELECT id, stock_code, week_start_date, unit_price, full_order, margin, f,
             unnest(generate_series(1, full_order::BIGINT)) AS n FROM o),
w AS (SELECT *, round(margin - (margin + 0.10::DOUBLE) * CASE WHEN f[5] < n THEN 0.9 WHEN f[4] < n THEN 0.818 WHEN f[3] < n THEN 0.667
                      WHEN f[2] < n THEN 0.5 WHEN f[1] < n THEN 0.333 ELSE 0 END::DOUBLE, 6) AS worth FROM u),
r AS (SELECT id, week_start_date,
             round(sum(unit_price) OVER (PARTITION BY week_start_date ORDER BY worth DESC, stock_code, full_order, f, id, n
                                         ROWS UNBOUNDED PRECEDING), 6) AS spent FROM w),
q AS (SELECT id, count(*) AS n FROM r JOIN b ON r.week_start_date IS NOT DISTINCT FROM b.week_start_date
      WHERE spent <= budget GROUP BY id)
SELECT stock_code, week_start_date, unit_price, full_order,
       CASE WHEN full_order IS NOT NULL THEN coalesce(n, 0) END::DOUBLE AS order_quantity
FROM o LEFT JOIN q USING (id)
"""
