"""Regret reports and what-if cost scenarios.

"Regret" is the realised single-week cost of an order: lost margin on a
shortfall plus holding cost on excess, with no stock carried between weeks.
Every report is one aggregate over the scored rows.

Scenario analysis does not cross-join forecast rows with cost settings. The
cost of a row is ``price * (margin * shortfall + holding * excess)``, so one
pass sums ``price * shortfall`` and ``price * excess`` per (tier, level); a
setting's cost is then ``margin * S + holding * E`` at the level its critical
ratio picks. The forecast table is read once however many settings there are,
and the per-setting step joins two tables whose size is tiers x levels.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.columns import clipped_order, nearest_level, safe_pct
from shelfcast.operators.decisions import (
    CUTS_SQL,
    NEAREST_LEVEL_SQL,
    PRODUCT_ECONOMICS_SQL,
    SCORED_SQL,
    priced_forecasts,
)
from shelfcast.params import DEFAULT_COSTS, TIERS, CostModel, check_levels, level_label


def tier_table(spark) -> DataFrame:
    """The three tiers with their ordinal, as a dimension to left-join reports onto."""
    rows = F.array(*[F.struct(F.lit(i + 1).alias("ordinal"), F.lit(t).alias("tier")) for i, t in enumerate(TIERS)])
    return spark.range(1).select(F.inline(rows))


def rounded(c: Column) -> Column:
    """Six decimals, half away from zero, applied before comparing savings."""
    return F.round(c, 6)


def regret_totals(scored: DataFrame) -> DataFrame:
    totals = scored.agg(F.sum("cost_accuracy").alias("cost_accuracy"), F.sum("cost_decision").alias("cost_decision"))
    savings = F.col("cost_accuracy") - F.col("cost_decision")
    return totals.select(
        "cost_accuracy",
        "cost_decision",
        savings.alias("savings"),
        safe_pct(savings, F.col("cost_accuracy")).alias("savings_pct"),
    )


def rmse_from_sums(sums: DataFrame) -> DataFrame:
    """Order RMSE per strategy, cost totals, and whether the cheaper strategy is no more accurate."""
    stats = sums.agg(
        *[
            F.sqrt(F.try_divide(F.sum(f"squares_{s}"), F.sum(f"orders_{s}"))).alias(f"rmse_{s}")
            for s in ("accuracy", "decision")
        ],
        F.sum("cost_accuracy").alias("cost_accuracy"),
        F.sum("cost_decision").alias("cost_decision"),
    )
    return stats.withColumn(
        "cheaper_not_more_accurate",
        (F.col("rmse_decision") >= F.col("rmse_accuracy")) & (F.col("cost_decision") < F.col("cost_accuracy")),
    )


def strategy_rmse(scored: DataFrame) -> DataFrame:
    return rmse_from_sums(product_sums(scored))


def product_sums(scored: DataFrame) -> DataFrame:
    """Per product its economics, weeks, summed costs, and the orders' squared errors with their number.

    Every report over products or totals follows from this table, so the forecasts are scored once.
    """
    errors = {}
    for strategy in ("accuracy", "decision"):
        error = F.pow(F.col(f"{strategy}_order") - F.col("actual"), 2)
        errors |= {f"squares_{strategy}": F.sum(error), f"orders_{strategy}": F.count(error)}
    return scored.groupBy("stock_code").agg(
        *[F.max(c).alias(c) for c in ("unit_price", "tier", "margin", "cu", "co", "cr", "chosen_q")],
        F.count(F.lit(1)).cast("bigint").alias("n_weeks"),
        F.sum("cost_accuracy").alias("cost_accuracy"),
        F.sum("cost_decision").alias("cost_decision"),
        *[total.alias(name) for name, total in errors.items()],
    )


def regret_from_sums(sums: DataFrame) -> DataFrame:
    """Economics, weeks, summed costs, savings and order RMSEs per product."""
    rmse = [
        F.sqrt(F.try_divide(f"squares_{s}", f"orders_{s}")).alias(f"rmse_{s}") for s in ("accuracy", "decision")
    ]
    return sums.select(
        "stock_code",
        "unit_price",
        "tier",
        "margin",
        "cu",
        "co",
        "cr",
        "chosen_q",
        "n_weeks",
        "cost_accuracy",
        "cost_decision",
        (F.col("cost_accuracy") - F.col("cost_decision")).alias("savings"),
        *rmse,
    )


def regret_by_product(scored: DataFrame) -> DataFrame:
    return regret_from_sums(product_sums(scored))


def sorted_regret(by_product: DataFrame) -> DataFrame:
    """The per-product table by savings descending, ties by stock_code."""
    return by_product.orderBy(F.desc_nulls_last(rounded(F.col("savings"))), "stock_code")


def product_savings(scored: DataFrame) -> DataFrame:
    """Per product: tier, weeks, summed costs and savings rounded to 6 decimals."""
    per = scored.groupBy("stock_code").agg(
        F.max("unit_price").alias("unit_price"),
        F.max("tier").alias("tier"),
        F.max("chosen_q").alias("chosen_q"),
        F.count(F.lit(1)).cast("bigint").alias("n_weeks"),
        F.sum("cost_accuracy").alias("cost_accuracy"),
        F.sum("cost_decision").alias("cost_decision"),
    )
    return per.withColumn("savings", rounded(F.col("cost_accuracy") - F.col("cost_decision")))


def win_loss_counts(scored: DataFrame) -> DataFrame:
    """Products where the newsvendor order saved, lost or tied (savings rounded to 6 places).

    A product whose costs are all undefined counts as tied, so the three counts
    always add up to the number of products.
    """
    s = F.coalesce(F.col("savings"), F.lit(0.0))
    return product_savings(scored).agg(
        F.count_if(s > 0).cast("bigint").alias("n_better"),
        F.count_if(s < 0).cast("bigint").alias("n_worse"),
        F.count_if(s == 0).cast("bigint").alias("n_tied"),
    )


def _tier_money(grouped: DataFrame) -> list[Column]:
    savings = F.col("cost_accuracy") - F.col("cost_decision")
    return [
        F.coalesce(F.col("n_products"), F.lit(0)).cast("bigint").alias("n_products"),
        "cost_accuracy",
        "cost_decision",
        savings.alias("savings"),
        safe_pct(savings, F.col("cost_accuracy")).alias("savings_pct"),
    ]


def regret_by_tier(scored: DataFrame) -> DataFrame:
    """Costs and savings per tier in tier order; an empty tier has 0 products and null money."""
    per = scored.groupBy("tier").agg(
        F.count_distinct("stock_code").alias("n_products"),
        F.sum("cost_accuracy").alias("cost_accuracy"),
        F.sum("cost_decision").alias("cost_decision"),
    )
    joined = tier_table(scored.sparkSession).join(per, "tier", "left")
    return joined.orderBy("ordinal").select("tier", *_tier_money(joined))


def top_products(scored: DataFrame, k: int = 10) -> DataFrame:
    """The k products with the largest savings (ties by stock_code), ranked 1..k.

    Planned as a top-k; the ranking window only sees the k kept rows.
    """
    order = [F.desc_nulls_last("savings"), F.asc("stock_code")]
    top = product_savings(scored).orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "stock_code",
        "tier",
        "cost_accuracy",
        "cost_decision",
        "savings",
    )


def top_saver(scored: DataFrame) -> Column:
    """Scalar subquery: the code with the largest rounded savings, ties to the smallest code."""
    order = [F.desc_nulls_last("savings"), F.asc("stock_code")]
    return product_savings(scored).orderBy(*order).limit(1).select("stock_code").scalar()


def product_summary(scored: DataFrame, stock_code: str | None = None) -> DataFrame:
    """One product's economics, costs, savings and savings %; by default the top saver (a top-1)."""
    if stock_code is None:
        one = product_savings(scored).orderBy(F.desc_nulls_last("savings"), F.asc("stock_code")).limit(1)
    else:
        one = product_savings(scored.where(F.col("stock_code") == stock_code))
    return one.select(
        "stock_code",
        "unit_price",
        "tier",
        "chosen_q",
        "n_weeks",
        "cost_accuracy",
        "cost_decision",
        "savings",
        safe_pct(F.col("savings"), F.col("cost_accuracy")).alias("savings_pct"),
    )


def product_weeks(scored: DataFrame, stock_code: str | None = None) -> DataFrame:
    """Week-by-week actuals, forecasts, orders and costs of one product; by default the top saver."""
    if stock_code is None:
        top = product_savings(scored).orderBy(F.desc_nulls_last("savings"), F.asc("stock_code")).limit(1)
        # One row by construction, so the broadcast is bounded.
        rows = scored.join(F.broadcast(top.select("stock_code")), "stock_code", "left_semi")
    else:
        rows = scored.where(F.col("stock_code") == stock_code)
    return (
        rows
        .select(
            "stock_code",
            "week_start_date",
            "actual",
            "p33",
            "p50",
            "p67",
            "p82",
            "p90",
            "decision_order",
            "accuracy_order",
            "cost_accuracy",
            "cost_decision",
        )
        .orderBy("week_start_date")
    )


def service_levels(scored: DataFrame) -> DataFrame:
    """Per product, how often and how much each strategy's order fell short of demand.

    For each strategy: stockout weeks (order < actual), the cycle service level
    (share of weeks with no stockout) and the fill rate, 1 - shortfall units /
    demanded units (null when nothing was demanded). Weeks with a null order
    are skipped for that strategy.
    """
    a = F.col("actual").cast("double")
    cols = []
    for name, order in (("accuracy", F.col("accuracy_order")), ("decision", F.col("decision_order"))):
        short = F.greatest(a - order, F.lit(0.0))
        weeks = F.count(order)
        stockouts = F.count_if(order < a)
        demanded = F.sum(F.when(order.isNotNull(), a))
        cols += [
            stockouts.cast("bigint").alias(f"stockout_weeks_{name}"),
            F.try_divide(weeks - stockouts, weeks).cast("double").alias(f"service_level_{name}"),
            F.when(demanded > 0, F.lit(1.0) - F.sum(F.when(order.isNotNull(), short)) / demanded).alias(
                f"fill_rate_{name}"
            ),
        ]
    return scored.groupBy("stock_code").agg(
        F.max("tier").alias("tier"), F.count(F.lit(1)).cast("bigint").alias("n_weeks"), *cols
    )


def annualized_savings(scored: DataFrame, weeks_per_year: int = 52) -> DataFrame:
    """Test-window savings scaled to a year: savings * 52 / number of test weeks."""
    t = scored.agg(
        F.count_distinct("week_start_date").cast("bigint").alias("n_weeks"),
        (F.sum("cost_accuracy") - F.sum("cost_decision")).alias("savings"),
    )
    return t.withColumn("annualized", F.try_divide(F.col("savings") * weeks_per_year, F.col("n_weeks")))


def tier_summary(prices: DataFrame, costs: CostModel = DEFAULT_COSTS) -> DataFrame:
    """Per tier in order: products, margin, critical ratio, ordered level and both cuts.

    An empty tier keeps its row with 0 products and null margin, cr and level.
    """
    from shelfcast.operators.decisions import product_economics, tier_cuts

    econ = product_economics(prices, costs)
    per = econ.groupBy("tier").agg(
        F.count(F.lit(1)).alias("n_products"),
        F.max("margin").alias("margin"),
        F.max("cr").alias("cr"),
        F.max("chosen_q").alias("chosen_q"),
    )
    q_lo, q_hi = tier_cuts(prices, costs)
    joined = tier_table(prices.sparkSession).join(per, "tier", "left")
    return joined.orderBy("ordinal").select(
        F.col("ordinal").cast("int").alias("ordinal"),
        "tier",
        F.coalesce(F.col("n_products"), F.lit(0)).cast("bigint").alias("n_products"),
        "margin",
        "cr",
        "chosen_q",
        q_lo.alias("q_lo"),
        q_hi.alias("q_hi"),
    )


def quantile_mix(economics: DataFrame) -> DataFrame:
    """Products per ordered level with the range of critical ratios behind it."""
    return economics.groupBy("chosen_q").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_products"),
        F.min("cr").alias("cr_min"),
        F.max("cr").alias("cr_max"),
    )


# ---------------------------------------------------------------- cost scenarios


def scenario_tiers(scenarios: DataFrame, levels: tuple[float, ...] = DEFAULT_COSTS.levels) -> DataFrame:
    """One row per scenario and tier: holding, margin, critical ratio and ordered level."""
    levels = check_levels(levels)
    tiers = F.array(*[F.lit(t) for t in TIERS])
    exploded = scenarios.select("scenario_id", "holding", "margins", F.explode(tiers).alias("tier"))
    margin = F.col("margins")[F.col("tier")]
    cr = margin / (margin + F.col("holding"))
    return exploded.select(
        "scenario_id",
        "tier",
        "holding",
        margin.alias("margin"),
        cr.alias("cr"),
        nearest_level(cr, levels).alias("chosen_q"),
    )


def holding_grid(spark, costs: CostModel = DEFAULT_COSTS, start: int = 2, stop: int = 30) -> DataFrame:
    """Cost settings at holding k/100 for k = start..stop with the given margins."""
    margins = F.create_map(*[x for t in TIERS for x in (F.lit(t), F.lit(float(costs.margins[t])))])
    return spark.range(start, stop + 1).select(
        F.col("id").alias("scenario_id"), (F.col("id") / F.lit(100.0)).alias("holding"), margins.alias("margins")
    )


def cost_cube(forecasts: DataFrame, prices: DataFrame, costs: CostModel = DEFAULT_COSTS) -> DataFrame:
    """Per tier and level: sums of price * shortfall and price * excess of the order at that level.

    Orders are the level's forecast clipped at 0 (rounded half to even when
    set); null forecasts are skipped. The result has at most tiers x levels rows.
    """
    levels = check_levels(costs.levels)
    priced = priced_forecasts(forecasts, prices, costs)
    a = F.col("actual").cast("double")
    entries = []
    for q in levels:
        order = clipped_order(F.col(level_label(q)).cast("double"), costs.round_orders)
        present = order.isNotNull()
        entries.append(
            F.struct(
                F.lit(q).alias("level"),
                F.when(present, F.col("unit_price") * F.greatest(a - order, F.lit(0.0))).alias("short"),
                F.when(present, F.col("unit_price") * F.greatest(order - a, F.lit(0.0))).alias("excess"),
            )
        )
    long = priced.select("tier", "stock_code", F.inline(F.array(*entries)))
    # Every forecast row emits every level, so each (tier, level) group sees all of the tier's products.
    return long.groupBy("tier", "level").agg(
        F.sum("short").alias("short"),
        F.sum("excess").alias("excess"),
        F.count_distinct("stock_code").alias("n_products"),
    )


def scenario_tier_costs(
    forecasts: DataFrame, prices: DataFrame, scenarios: DataFrame, costs: CostModel = DEFAULT_COSTS
) -> DataFrame:
    """Per scenario and tier: products and both strategies' costs, from a single use of the cube."""
    cube = cost_cube(forecasts, prices, costs)
    policy = scenario_tiers(scenarios, costs.levels)
    # The cube has tiers x levels rows by construction, so broadcasting it is bounded.
    pairs = policy.join(F.broadcast(cube), "tier", "left")
    at_choice = F.col("level") == F.col("chosen_q")
    at_median = F.col("level") == F.lit(0.5)
    per = pairs.groupBy("scenario_id", "tier").agg(
        F.max("holding").alias("holding"),
        F.max("margin").alias("margin"),
        F.max("chosen_q").alias("chosen_q"),
        F.max("n_products").alias("n_products"),
        F.sum(F.when(at_median, F.col("short"))).alias("s_a"),
        F.sum(F.when(at_median, F.col("excess"))).alias("e_a"),
        F.sum(F.when(at_choice, F.col("short"))).alias("s_d"),
        F.sum(F.when(at_choice, F.col("excess"))).alias("e_d"),
    )
    return per.select(
        "scenario_id",
        "tier",
        "holding",
        "margin",
        "chosen_q",
        "n_products",
        (F.col("margin") * F.col("s_a") + F.col("holding") * F.col("e_a")).alias("cost_accuracy"),
        (F.col("margin") * F.col("s_d") + F.col("holding") * F.col("e_d")).alias("cost_decision"),
    )


def scenario_tier_savings(
    forecasts: DataFrame, prices: DataFrame, scenarios: DataFrame, costs: CostModel = DEFAULT_COSTS
) -> DataFrame:
    per = scenario_tier_costs(forecasts, prices, scenarios, costs)
    ordinal = F.create_map(*[x for i, t in enumerate(TIERS) for x in (F.lit(t), F.lit(i))])
    return per.orderBy("scenario_id", ordinal[F.col("tier")]).select("scenario_id", "tier", *_tier_money(per))


def scenario_backtest(
    forecasts: DataFrame, prices: DataFrame, scenarios: DataFrame, costs: CostModel = DEFAULT_COSTS
) -> DataFrame:
    """Total costs and savings of both strategies under every cost scenario."""
    per = scenario_tier_costs(forecasts, prices, scenarios, costs)
    totals = per.groupBy("scenario_id").agg(
        F.max("holding").alias("holding"),
        F.sum("cost_accuracy").alias("cost_accuracy"),
        F.sum("cost_decision").alias("cost_decision"),
    )
    savings = F.col("cost_accuracy") - F.col("cost_decision")
    return totals.orderBy("scenario_id").select(
        "scenario_id",
        "holding",
        "cost_accuracy",
        "cost_decision",
        savings.alias("savings"),
        safe_pct(savings, F.col("cost_accuracy")).alias("savings_pct"),
    )


def holding_sweep(forecasts: DataFrame, prices: DataFrame, costs: CostModel = DEFAULT_COSTS) -> DataFrame:
    """Savings at holding 0.02..0.30 with fixed margins; the level is re-chosen at every point."""
    grid = holding_grid(forecasts.sparkSession, costs)
    return scenario_backtest(forecasts, prices, grid, costs).select(
        "holding", "cost_accuracy", "cost_decision", "savings", "savings_pct"
    ).orderBy("holding")


def break_even_holding(sweep: DataFrame) -> DataFrame:
    """Smallest swept holding whose rounded savings are <= 0 (a grid point), and the count above 0."""
    s = rounded(F.col("savings"))
    return sweep.agg(
        F.min(F.when(s <= 0, F.col("holding"))).alias("break_even"),
        F.count_if(s > 0).cast("bigint").alias("n_positive"),
    )


def scenario_policy(scenarios: DataFrame, levels: tuple[float, ...] = DEFAULT_COSTS.levels) -> DataFrame:
    return scenario_tiers(scenarios, levels).select("scenario_id", "tier", "holding", "margin", "cr", "chosen_q")


# Equivalent DuckDB SQL, used by the tests,: scored rows as in decisions.SCORED_SQL, default costs.

REGRET_TOTALS_SQL = f"""
SELECT sum(cost_accuracy) AS cost_accuracy, sum(cost_decision) AS cost_decision,
       sum(cost_accuracy) - sum(cost_decision) AS savings,
       CASE WHEN sum(cost_accuracy) = 0 THEN 0.0
            ELSE 100.0 * (sum(cost_accuracy) - sum(cost_decision)) / sum(cost_accuracy) END AS savings_pct
FROM ({SCORED_SQL})
"""
STRATEGY_RMSE_SQL = f"""
WITH s AS (SELECT sqrt(avg(power(accuracy_order - actual, 2))) AS rmse_accuracy,
                  sqrt(avg(power(decision_order - actual, 2))) AS rmse_decision,
                  sum(cost_accuracy) AS cost_accuracy, sum(cost_decision) AS cost_decision
           FROM ({SCORED_SQL}))
SELECT *, rmse_decision >= rmse_accuracy AND cost_decision < cost_accuracy AS cheaper_not_more_accurate FROM s
"""
REGRET_BY_PRODUCT_SQL = f"""
SELECT stock_code, max(unit_price) AS unit_price, max(tier) AS tier, max(margin) AS margin, max(cu) AS cu,
       max(co) AS co, max(cr) AS cr, max(chosen_q) AS chosen_q, CAST(count(*) AS BIGINT) AS n_weeks,
       sum(cost_accuracy) AS cost_accuracy, sum(cost_decision) AS cost_decision,
       sum(cost_accuracy) - sum(cost_decision) AS savings,
       sqrt(avg(power(accuracy_order - actual, 2))) AS rmse_accuracy,
       sqrt(avg(power(decision_order - actual, 2))) AS rmse_decision
FROM ({SCORED_SQL}) GROUP BY stock_code
"""
PRODUCT_SAVINGS_SQL = f"""
SELECT stock_code, max(unit_price) AS unit_price, max(tier) AS tier, max(chosen_q) AS chosen_q,
       CAST(count(*) AS BIGINT) AS n_weeks, sum(cost_accuracy) AS cost_accuracy,
       sum(cost_decision) AS cost_decision, round(sum(cost_accuracy) - sum(cost_decision), 6) AS savings
FROM ({SCORED_SQL}) GROUP BY stock_code
"""
WIN_LOSS_SQL = f"""
SELECT CAST(count(*) FILTER (WHERE coalesce(savings, 0) > 0) AS BIGINT) AS n_better,
       CAST(count(*) FILTER (WHERE coalesce(savings, 0) < 0) AS BIGINT) AS n_worse,
       CAST(count(*) FILTER (WHERE coalesce(savings, 0) = 0) AS BIGINT) AS n_tied
FROM ({PRODUCT_SAVINGS_SQL})
"""
TIERS_SQL = "(VALUES (1, 'low'), (2, 'mid'), (3, 'premium')) tt(ordinal, tier)"
REGRET_BY_TIER_SQL = f"""
WITH g AS (SELECT tier, count(DISTINCT stock_code) AS n_products, sum(cost_accuracy) AS cost_accuracy,
                  sum(cost_decision) AS cost_decision FROM ({SCORED_SQL}) GROUP BY tier)
SELECT tt.tier, CAST(coalesce(g.n_products, 0) AS BIGINT) AS n_products, g.cost_accuracy, g.cost_decision,
       g.cost_accuracy - g.cost_decision AS savings,
       CASE WHEN g.cost_accuracy IS NULL OR g.cost_decision IS NULL THEN NULL WHEN g.cost_accuracy = 0 THEN 0.0
            ELSE 100.0 * (g.cost_accuracy - g.cost_decision) / g.cost_accuracy END AS savings_pct
FROM {TIERS_SQL} LEFT JOIN g USING (tier) ORDER BY tt.ordinal
"""
TOP_PRODUCTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY savings DESC NULLS LAST, stock_code) AS INT) AS rank, stock_code, tier,
       cost_accuracy, cost_decision, savings
FROM ({PRODUCT_SAVINGS_SQL}) ORDER BY savings DESC NULLS LAST, stock_code LIMIT 10
"""
PRODUCT_SUMMARY_SQL = f"""
SELECT stock_code, unit_price, tier, chosen_q, n_weeks, cost_accuracy, cost_decision, savings,
       CASE WHEN cost_accuracy = 0 THEN 0.0 ELSE 100.0 * savings / cost_accuracy END AS savings_pct
FROM ({PRODUCT_SAVINGS_SQL}) ORDER BY savings DESC NULLS LAST, stock_code LIMIT 1
"""
PRODUCT_WEEKS_SQL = f"""
SELECT stock_code, week_start_date, actual, p33, p50, p67, p82, p90, decision_order, accuracy_order,
       cost_accuracy, cost_decision
FROM ({SCORED_SQL})
WHERE stock_code = (SELECT stock_code FROM ({PRODUCT_SAVINGS_SQL})
                    ORDER BY savings DESC NULLS LAST, stock_code LIMIT 1)
ORDER BY week_start_date
"""
ANNUALIZED_SQL = f"""
SELECT CAST(count(DISTINCT week_start_date) AS BIGINT) AS n_weeks,
       sum(cost_accuracy) - sum(cost_decision) AS savings,
       (sum(cost_accuracy) - sum(cost_decision)) * 52 / count(DISTINCT week_start_date) AS annualized
FROM ({SCORED_SQL})
"""
TIER_SUMMARY_SQL = f"""
WITH e AS ({PRODUCT_ECONOMICS_SQL}),
g AS (SELECT tier, count(*) AS n_products, max(margin) AS margin, max(cr) AS cr, max(chosen_q) AS chosen_q
      FROM e GROUP BY tier)
SELECT CAST(tt.ordinal AS INT) AS ordinal, tt.tier, CAST(coalesce(g.n_products, 0) AS BIGINT) AS n_products,
       g.margin, g.cr, g.chosen_q, c.q_lo, c.q_hi
FROM {TIERS_SQL} LEFT JOIN g USING (tier), ({CUTS_SQL}) c ORDER BY tt.ordinal
"""
QUANTILE_MIX_SQL = f"""
SELECT chosen_q, CAST(count(*) AS BIGINT) AS n_products, min(cr) AS cr_min, max(cr) AS cr_max
FROM ({PRODUCT_ECONOMICS_SQL}) GROUP BY chosen_q
"""
SCENARIO_POLICY_SQL = f"""
WITH t AS (SELECT s.scenario_id, tt.tier, s.holding, s.margins[tt.tier] AS margin
           FROM {{scenarios}} s, {TIERS_SQL}),
c AS (SELECT *, margin / (margin + holding) AS cr FROM t)
SELECT scenario_id, tier, holding, margin, cr, CAST({NEAREST_LEVEL_SQL} AS DOUBLE) AS chosen_q FROM c
"""
# Straightforward per-row scoring of every forecast row under every scenario.
SCENARIO_ROWS_SQL = f"""
WITH sc AS ({SCORED_SQL}),
p AS (SELECT * FROM ({SCENARIO_POLICY_SQL})),
x AS (SELECT p.scenario_id, p.holding, sc.stock_code, sc.tier, sc.actual, sc.unit_price,
             p.margin * sc.unit_price AS cu, p.holding * sc.unit_price AS co,
             CASE p.chosen_q WHEN 0.333 THEN p33 WHEN 0.5 THEN p50 WHEN 0.667 THEN p67 WHEN 0.818 THEN p82
                             ELSE p90 END AS dec_f, sc.p50
      FROM sc JOIN p ON sc.tier = p.tier),
o AS (SELECT *, CASE WHEN dec_f IS NULL THEN NULL ELSE round_even(greatest(dec_f, 0.0), 0) END AS d_o,
             CASE WHEN p50 IS NULL THEN NULL ELSE round_even(greatest(p50, 0.0), 0) END AS a_o FROM x)
SELECT scenario_id, holding, stock_code, tier,
       CASE WHEN a_o IS NOT NULL THEN cu * greatest(actual - a_o, 0.0) + co * greatest(a_o - actual, 0.0) END
         AS cost_accuracy,
       CASE WHEN d_o IS NOT NULL THEN cu * greatest(actual - d_o, 0.0) + co * greatest(d_o - actual, 0.0) END
         AS cost_decision
FROM o
"""
SCENARIO_BACKTEST_SQL = f"""
WITH g AS (SELECT scenario_id, max(holding) AS holding, sum(cost_accuracy) AS cost_accuracy,
                  sum(cost_decision) AS cost_decision FROM ({SCENARIO_ROWS_SQL}) GROUP BY 1)
SELECT s.scenario_id, s.holding, g.cost_accuracy, g.cost_decision, g.cost_accuracy - g.cost_decision AS savings,
       CASE WHEN g.cost_accuracy = 0 THEN 0.0
            ELSE 100.0 * (g.cost_accuracy - g.cost_decision) / g.cost_accuracy END AS savings_pct
FROM {{scenarios}} s LEFT JOIN g USING (scenario_id)
"""
SCENARIO_TIER_SAVINGS_SQL = f"""
WITH g AS (SELECT scenario_id, tier, count(DISTINCT stock_code) AS n_products, sum(cost_accuracy) AS cost_accuracy,
                  sum(cost_decision) AS cost_decision FROM ({SCENARIO_ROWS_SQL}) GROUP BY 1, 2),
k AS (SELECT s.scenario_id, tt.tier, tt.ordinal FROM {{scenarios}} s, {TIERS_SQL})
SELECT k.scenario_id, k.tier, CAST(coalesce(g.n_products, 0) AS BIGINT) AS n_products, g.cost_accuracy,
       g.cost_decision, g.cost_accuracy - g.cost_decision AS savings,
       CASE WHEN g.cost_accuracy IS NULL OR g.cost_decision IS NULL THEN NULL WHEN g.cost_accuracy = 0 THEN 0.0
            ELSE 100.0 * (g.cost_accuracy - g.cost_decision) / g.cost_accuracy END AS savings_pct
FROM k LEFT JOIN g USING (scenario_id, tier)
"""
HOLDING_GRID_SQL = (
    "(SELECT i AS scenario_id, CAST(i AS DOUBLE) / 100.0 AS holding, "
    "MAP {'low': 0.05::DOUBLE, 'mid': 0.20::DOUBLE, 'premium': 0.45::DOUBLE} AS margins FROM range(2, 31) t(i))"
)
HOLDING_SWEEP_SQL = (
    "SELECT holding, cost_accuracy, cost_decision, savings, savings_pct FROM ("
    + SCENARIO_BACKTEST_SQL.replace("{scenarios}", HOLDING_GRID_SQL)
    + ")"
)
BREAK_EVEN_SQL = f"""
SELECT min(holding) FILTER (WHERE round(savings, 6) <= 0) AS break_even,
       CAST(count(*) FILTER (WHERE round(savings, 6) > 0) AS BIGINT) AS n_positive
FROM ({HOLDING_SWEEP_SQL})
"""
SCENARIO_POLICY_SQL = SCENARIO_POLICY_SQL.replace("{scenarios}", "cost_scenarios")
SCENARIO_BACKTEST_SQL = SCENARIO_BACKTEST_SQL.replace("{scenarios}", "cost_scenarios")
SCENARIO_TIER_SAVINGS_SQL = SCENARIO_TIER_SAVINGS_SQL.replace("{scenarios}", "cost_scenarios")
SERVICE_LEVELS_SQL = f"""
SELECT stock_code, max(tier) AS tier, CAST(count(*) AS BIGINT) AS n_weeks,
  CAST(count(*) FILTER (WHERE accuracy_order < actual) AS BIGINT) AS stockout_weeks_accuracy,
  (count(accuracy_order) - count(*) FILTER (WHERE accuracy_order < actual)) / count(accuracy_order)
    AS service_level_accuracy,
  CASE WHEN sum(CASE WHEN accuracy_order IS NOT NULL THEN actual END) > 0 THEN
    1.0 - sum(CASE WHEN accuracy_order IS NOT NULL THEN greatest(actual - accuracy_order, 0.0) END)
        / sum(CASE WHEN accuracy_order IS NOT NULL THEN actual END) END AS fill_rate_accuracy,
  CAST(count(*) FILTER (WHERE decision_order < actual) AS BIGINT) AS stockout_weeks_decision,
  (count(decision_order) - count(*) FILTER (WHERE decision_order < actual)) / count(decision_order)
    AS service_level_decision,
  CASE WHEN sum(CASE WHEN decision_order IS NOT NULL THEN actual END) > 0 THEN
    1.0 - sum(CASE WHEN decision_order IS NOT NULL THEN greatest(actual - decision_order, 0.0) END)
        / sum(CASE WHEN decision_order IS NOT NULL THEN actual END) END AS fill_rate_decision
FROM ({SCORED_SQL}) GROUP BY stock_code
"""
