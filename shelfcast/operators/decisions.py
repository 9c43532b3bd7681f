"""Newsvendor decisions: price tiers, per-product economics, orders and realised costs.

Tier cuts and the imputation median are one-row aggregates over the listed
prices, used as scalar subqueries. The forecast-to-price join is a plain
equi-join on ``stock_code``: adaptive execution turns it into a broadcast
join only when the price side is measured small at run time, and keeps a
sort-merge join otherwise, so no unchecked broadcast is forced.

Order of operations for a forecast row: economics (tier -> margin -> cu, co,
cr -> nearest level), then the decision order (forecast at the chosen level,
as given) and the baseline order (the median forecast), each clipped at 0 and
rounded half to even, then the single-week cost of each.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.columns import clipped_order, nearest_level, realized_cost
from shelfcast.functions.quantiles import quantiles
from shelfcast.params import DEFAULT_COSTS, TIERS, CostModel, check_levels, level_label

FORECAST_COLUMNS = ("stock_code", "week_start_date", "actual", "p33", "p50", "p67", "p82", "p90")
ECONOMICS_COLUMNS = ("unit_price", "tier", "margin", "cu", "co", "cr", "chosen_q")


def listed_prices(prices: DataFrame) -> DataFrame:
    return prices.select("stock_code", "unit_price").where(F.col("unit_price").isNotNull())


def price_stats(prices: DataFrame, costs: CostModel = DEFAULT_COSTS) -> Column:
    """One scalar subquery with the interpolated tercile cuts and median of the listed prices.

    A single subquery serves every use, so the price list is aggregated once per query. Where ``costs`` holds
    the values (:func:`with_price_stats`), it is not read at all.
    """
    names = ("q_lo", "q_hi", "median")
    if costs.price_stats:
        return F.struct(*[F.lit(value).alias(name) for name, value in zip(names, costs.price_stats)])
    stats = quantiles(listed_prices(prices), "unit_price", (*costs.tier_cuts, 0.5))
    return stats.select(F.struct(*[F.col(f"q{i}").alias(name) for i, name in enumerate(names)])).scalar()


def with_price_stats(prices: DataFrame, costs: CostModel = DEFAULT_COSTS) -> CostModel:
    """``costs`` with the cuts and median of these prices, for several reports over the same price list."""
    stats = quantiles(listed_prices(prices), "unit_price", (*costs.tier_cuts, 0.5)).first()
    return replace(costs, price_stats=None if stats["q0"] is None else tuple(stats))


def tier_cuts(prices: DataFrame, costs: CostModel = DEFAULT_COSTS) -> tuple[Column, Column]:
    """(q_lo, q_hi): interpolated terciles of the listed prices."""
    stats = price_stats(prices, costs)
    return stats.getField("q_lo"), stats.getField("q_hi")


def approx_tier_cuts(prices: DataFrame, accuracy: int = 10000) -> tuple[Column, Column]:
    """Sketch terciles with bounded memory, for catalogues too large for exact percentiles."""
    cuts = listed_prices(prices).agg(
        F.percentile_approx("unit_price", F.array(F.lit(1.0 / 3.0), F.lit(2.0 / 3.0)), accuracy).alias("c")
    )
    stats = cuts.select(F.struct(F.col("c")[0].alias("q_lo"), F.col("c")[1].alias("q_hi"))).scalar()
    return stats.getField("q_lo"), stats.getField("q_hi")


def median_price(prices: DataFrame) -> Column:
    """Interpolated median of the listed prices."""
    return price_stats(prices).getField("median")


def tier_of(price: Column, q_lo: Column, q_hi: Column) -> Column:
    """Value cuts with ties going down, so a tier can be empty."""
    return F.when(price <= q_lo, "low").when(price <= q_hi, "mid").otherwise("premium")


def price_tiers(prices: DataFrame, costs: CostModel = DEFAULT_COSTS, approximate: bool = False) -> DataFrame:
    """Each listed product with a price, its tier and both cut values."""
    q_lo, q_hi = approx_tier_cuts(prices) if approximate else tier_cuts(prices, costs)
    return listed_prices(prices).select(
        "stock_code",
        "unit_price",
        tier_of(F.col("unit_price"), q_lo, q_hi).alias("tier"),
        q_lo.alias("q_lo"),
        q_hi.alias("q_hi"),
    )


def margin_lookup(costs: CostModel) -> Column:
    pairs = []
    for tier in TIERS:
        pairs += [F.lit(tier), F.lit(float(costs.margins[tier]))]
    return F.create_map(*pairs)


def economics_columns(
    price: Column, margin: Column, holding: Column, levels: tuple[float, ...]
) -> list[Column]:
    """cu, co, cr and the nearest level for one price under one cost setting."""
    cr = margin / (margin + holding)
    return [
        margin.alias("margin"),
        (margin * price).alias("cu"),
        (holding * price).alias("co"),
        cr.alias("cr"),
        nearest_level(cr, levels).alias("chosen_q"),
    ]


def product_economics(prices: DataFrame, costs: CostModel = DEFAULT_COSTS) -> DataFrame:
    """Per listed product: unit_price, tier, margin, cu, co, cr and the quantile to order."""
    levels = check_levels(costs.levels)
    tiers = price_tiers(prices, costs)
    margin = margin_lookup(costs)[F.col("tier")]
    return tiers.select(
        "stock_code",
        "unit_price",
        "tier",
        *economics_columns(F.col("unit_price"), margin, F.lit(float(costs.holding)), levels),
    )


def attach_economics(forecasts: DataFrame, prices: DataFrame, costs: CostModel = DEFAULT_COSTS) -> DataFrame:
    """Forecast rows left-joined to their product's economics; unpriced products keep nulls."""
    econ = product_economics(prices, costs)
    return forecasts.select(*FORECAST_COLUMNS).join(econ, "stock_code", "left").select(
        *FORECAST_COLUMNS, *ECONOMICS_COLUMNS
    )


def priced_forecasts(forecasts: DataFrame, prices: DataFrame, costs: CostModel = DEFAULT_COSTS) -> DataFrame:
    """Forecast rows with unit_price, tier and ``imputed``.

    Products absent from the list or with a null price get the median listed
    price and tier mid; tiers and the median come from listed prices only.
    """
    stats = price_stats(prices, costs)
    tiers = listed_prices(prices).select(
        "stock_code",
        "unit_price",
        tier_of(F.col("unit_price"), stats.getField("q_lo"), stats.getField("q_hi")).alias("tier"),
    )
    joined = forecasts.select(*FORECAST_COLUMNS).join(tiers, "stock_code", "left")
    imputed = F.col("tier").isNull()
    return joined.select(
        *FORECAST_COLUMNS,
        F.when(imputed, stats.getField("median")).otherwise(F.col("unit_price")).alias("unit_price"),
        F.coalesce(F.col("tier"), F.lit("mid")).alias("tier"),
        imputed.alias("imputed"),
    )


def impute_economics(forecasts: DataFrame, prices: DataFrame, costs: CostModel = DEFAULT_COSTS) -> DataFrame:
    """Every forecast row with economics; ``imputed`` marks products priced at the median."""
    levels = check_levels(costs.levels)
    priced = priced_forecasts(forecasts, prices, costs)
    margin = margin_lookup(costs)[F.col("tier")]
    return priced.select(
        *FORECAST_COLUMNS,
        "unit_price",
        "tier",
        *economics_columns(F.col("unit_price"), margin, F.lit(float(costs.holding)), levels),
        "imputed",
    )


def forecast_at(level_col: Column, levels: tuple[float, ...]) -> Column:
    """The forecast column of the chosen level (as given, not rearranged)."""
    expr = F.lit(None).cast("double")
    for q in reversed(levels):
        expr = F.when(level_col == F.lit(q), F.col(level_label(q)).cast("double")).otherwise(expr)
    return expr


def order_columns(costs: CostModel = DEFAULT_COSTS) -> list[Column]:
    levels = check_levels(costs.levels)
    return [
        clipped_order(forecast_at(F.col("chosen_q"), levels), costs.round_orders).alias("decision_order"),
        clipped_order(F.col("p50").cast("double"), costs.round_orders).alias("accuracy_order"),
    ]


def cost_columns() -> list[Column]:
    return [
        realized_cost(F.col("actual"), F.col("accuracy_order"), F.col("cu"), F.col("co")).alias("cost_accuracy"),
        realized_cost(F.col("actual"), F.col("decision_order"), F.col("cu"), F.col("co")).alias("cost_decision"),
    ]


def score_orders(
    forecasts: DataFrame, prices: DataFrame, costs: CostModel = DEFAULT_COSTS, keep_imputed: bool = False
) -> DataFrame:
    """Every forecast row with economics, both orders and both realised costs."""
    econ = impute_economics(forecasts, prices, costs)
    extra = ["imputed"] if keep_imputed else []
    with_orders = econ.select(*FORECAST_COLUMNS, *ECONOMICS_COLUMNS, *extra, *order_columns(costs))
    return with_orders.select("*", *cost_columns())


def order_quantities(forecasts: DataFrame, prices: DataFrame, costs: CostModel = DEFAULT_COSTS) -> DataFrame:
    scored = score_orders(forecasts, prices, costs)
    return scored.select("stock_code", "week_start_date", "actual", "chosen_q", "decision_order", "accuracy_order")


def realized_costs(forecasts: DataFrame, prices: DataFrame, costs: CostModel = DEFAULT_COSTS) -> DataFrame:
    scored = score_orders(forecasts, prices, costs)
    return scored.select("stock_code", "week_start_date", "cost_accuracy", "cost_decision")


def price_path_diff(both_prices: DataFrame, costs: CostModel = DEFAULT_COSTS) -> DataFrame:
    """Both price paths per code with the tier each gives within its own set of codes.

    ``both_prices`` has stock_code, price_clean and price_raw (either may be null).
    """
    clean = price_tiers(
        both_prices.select("stock_code", F.col("price_clean").alias("unit_price")), costs
    ).select("stock_code", F.col("tier").alias("tier_clean"))
    raw = price_tiers(both_prices.select("stock_code", F.col("price_raw").alias("unit_price")), costs).select(
        "stock_code", F.col("tier").alias("tier_raw")
    )
    both = both_prices.join(clean, "stock_code", "left").join(raw, "stock_code", "left")
    return both.select(
        "stock_code",
        "price_clean",
        "price_raw",
        "tier_clean",
        "tier_raw",
        F.coalesce(
            F.col("tier_clean").isNotNull() & F.col("tier_raw").isNotNull() & (F.col("tier_clean") != F.col("tier_raw")),
            F.lit(False),
        ).alias("differs"),
    )


# Equivalent DuckDB SQL, used by the tests, over price_list and quantile_forecasts, default costs.
NEAREST_LEVEL_SQL = """CASE
  WHEN abs(0.333 - cr) <= abs(0.5 - cr) AND abs(0.333 - cr) <= abs(0.667 - cr)
       AND abs(0.333 - cr) <= abs(0.818 - cr) AND abs(0.333 - cr) <= abs(0.9 - cr) THEN 0.333
  WHEN abs(0.5 - cr) <= abs(0.667 - cr) AND abs(0.5 - cr) <= abs(0.818 - cr) AND abs(0.5 - cr) <= abs(0.9 - cr) THEN 0.5
  WHEN abs(0.667 - cr) <= abs(0.818 - cr) AND abs(0.667 - cr) <= abs(0.9 - cr) THEN 0.667
  WHEN abs(0.818 - cr) <= abs(0.9 - cr) THEN 0.818
  ELSE 0.9 END"""
DEFAULT_MARGIN_SQL = "CASE tier WHEN 'low' THEN 0.05::DOUBLE WHEN 'mid' THEN 0.20::DOUBLE ELSE 0.45::DOUBLE END"
LISTED_PRICES_SQL = "SELECT stock_code, unit_price FROM price_list WHERE unit_price IS NOT NULL"
CUTS_SQL = f"""SELECT quantile_cont(unit_price, 1.0 / 3.0) AS q_lo, quantile_cont(unit_price, 2.0 / 3.0) AS q_hi,
       quantile_cont(unit_price, 0.5) AS med FROM ({LISTED_PRICES_SQL})"""
PRICE_TIERS_SQL = f"""
SELECT p.stock_code, p.unit_price,
       CASE WHEN p.unit_price <= c.q_lo THEN 'low' WHEN p.unit_price <= c.q_hi THEN 'mid' ELSE 'premium' END AS tier,
       c.q_lo, c.q_hi
FROM ({LISTED_PRICES_SQL}) p, ({CUTS_SQL}) c
"""
PRODUCT_ECONOMICS_SQL = f"""
WITH t AS ({PRICE_TIERS_SQL}),
m AS (SELECT stock_code, unit_price, tier, {DEFAULT_MARGIN_SQL} AS margin FROM t),
e AS (SELECT *, margin * unit_price AS cu, 0.10::DOUBLE * unit_price AS co, margin / (margin + 0.10::DOUBLE) AS cr FROM m)
SELECT stock_code, unit_price, tier, margin, cu, co, cr, CAST({NEAREST_LEVEL_SQL} AS DOUBLE) AS chosen_q FROM e
"""
ATTACH_ECONOMICS_SQL = f"""
SELECT f.stock_code, f.week_start_date, f.actual, f.p33, f.p50, f.p67, f.p82, f.p90,
       e.unit_price, e.tier, e.margin, e.cu, e.co, e.cr, e.chosen_q
FROM quantile_forecasts f LEFT JOIN ({PRODUCT_ECONOMICS_SQL}) e USING (stock_code)
"""
IMPUTED_ECONOMICS_SQL = f"""
WITH t AS ({PRICE_TIERS_SQL}),
j AS (SELECT f.*, t.tier IS NULL AS imputed,
             CASE WHEN t.tier IS NULL THEN (SELECT med FROM ({CUTS_SQL})) ELSE t.unit_price END AS unit_price,
             coalesce(t.tier, 'mid') AS tier
      FROM quantile_forecasts f LEFT JOIN t USING (stock_code)),
m AS (SELECT *, {DEFAULT_MARGIN_SQL} AS margin FROM j),
e AS (SELECT *, margin * unit_price AS cu, 0.10::DOUBLE * unit_price AS co, margin / (margin + 0.10::DOUBLE) AS cr FROM m)
SELECT stock_code, week_start_date, actual, p33, p50, p67, p82, p90, unit_price, tier, margin, cu, co, cr,
       CAST({NEAREST_LEVEL_SQL} AS DOUBLE) AS chosen_q, imputed
FROM e
"""
SCORED_SQL = f"""
WITH e AS ({IMPUTED_ECONOMICS_SQL}),
o AS (SELECT *, CASE chosen_q WHEN 0.333 THEN p33 WHEN 0.5 THEN p50 WHEN 0.667 THEN p67 WHEN 0.818 THEN p82
                              ELSE p90 END AS dec_f FROM e),
r AS (SELECT *, CASE WHEN dec_f IS NULL THEN NULL ELSE round_even(greatest(dec_f, 0.0), 0) END AS decision_order,
             CASE WHEN p50 IS NULL THEN NULL ELSE round_even(greatest(p50, 0.0), 0) END AS accuracy_order FROM o)
SELECT stock_code, week_start_date, actual, p33, p50, p67, p82, p90, unit_price, tier, margin, cu, co, cr, chosen_q,
       decision_order, accuracy_order,
       CASE WHEN accuracy_order IS NOT NULL THEN
         cu * greatest(actual - accuracy_order, 0.0) + co * greatest(accuracy_order - actual, 0.0) END AS cost_accuracy,
       CASE WHEN decision_order IS NOT NULL THEN
         cu * greatest(actual - decision_order, 0.0) + co * greatest(decision_order - actual, 0.0) END AS cost_decision,
       imputed
FROM r
"""
SCORE_ORDERS_SQL = f"""
SELECT stock_code, week_start_date, actual, p33, p50, p67, p82, p90, unit_price, tier, margin, cu, co, cr, chosen_q,
       decision_order, accuracy_order, cost_accuracy, cost_decision FROM ({SCORED_SQL})
"""
ORDER_QUANTITIES_SQL = f"""
SELECT stock_code, week_start_date, actual, chosen_q, decision_order, accuracy_order FROM ({SCORED_SQL})
"""
REALIZED_COST_SQL = f"""
SELECT stock_code, week_start_date, cost_accuracy, cost_decision FROM ({SCORED_SQL})
"""


def _tiers_over(prices_sql: str, price_col: str, tier_col: str) -> str:
    return f"""SELECT p.stock_code, p.unit_price AS {price_col},
       CASE WHEN p.unit_price <= c.q_lo THEN 'low' WHEN p.unit_price <= c.q_hi THEN 'mid' ELSE 'premium' END
         AS {tier_col}
FROM ({prices_sql}) p, (SELECT quantile_cont(unit_price, 1.0 / 3.0) AS q_lo,
                               quantile_cont(unit_price, 2.0 / 3.0) AS q_hi FROM ({prices_sql})) c"""


def price_path_diff_sql(clean_prices_sql: str, raw_prices_sql: str) -> str:
    """Equivalent DuckDB SQL comparing two price paths, each tiered within its own codes."""
    return f"""
SELECT stock_code, c.price_clean, r.price_raw, c.tier_clean, r.tier_raw,
       coalesce(c.tier_clean IS NOT NULL AND r.tier_raw IS NOT NULL AND c.tier_clean <> r.tier_raw, false) AS differs
FROM ({_tiers_over(clean_prices_sql, "price_clean", "tier_clean")}) c
FULL OUTER JOIN ({_tiers_over(raw_prices_sql, "price_raw", "tier_raw")}) r USING (stock_code)
"""
