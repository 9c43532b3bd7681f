"""The four stages: prepare demand, forecast quantiles, optimise orders, and the chain of all three.

Each stage publishes its tables to a :class:`StageStore` and hands the next
stage a DataFrame that reads the published table, so a later stage never
recomputes an earlier one and a rerun can pick up finished stages.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.columns import safe_pct
from shelfcast.operators import cleaning, decisions, demand, evaluation, features, reports
from shelfcast.operators.boosting import BoostParams, QuantileBooster, QuantileBoostModel
from shelfcast.params import (
    DEFAULT_CLEANING,
    DEFAULT_COSTS,
    DEFAULT_FEATURES,
    QUANTILE_LEVELS,
    CleaningRules,
    CostModel,
    FeatureSpec,
    level_label,
)
from shelfcast.sources.tables import StageStore, input_state, read_table, read_transactions, table_key


# ------------------------------------------------------------------ prepare


@dataclass
class PreparedDemand:
    demand: DataFrame
    prices: DataFrame
    sample: DataFrame
    funnel: DataFrame
    summary: DataFrame


def prepare_demand(
    spark: SparkSession,
    raw_path: str,
    store: StageStore,
    rules: CleaningRules = DEFAULT_CLEANING,
    reuse: bool = False,
) -> PreparedDemand:
    """Raw invoice lines -> weekly demand of long-lived products, unit prices, sample and summary.

    The raw lines are scanned once, into a per-(code, week, reason) summary that
    is published first; the funnel, demand, prices, sample and summary all come
    from that small table. With ``reuse``, tables that ``store`` holds for the same
    files and rules are kept, and only the missing ones are made.
    """
    lines = read_transactions(spark, raw_path)
    key = table_key(input_state(spark, raw_path), rules)

    summary = store.publish(demand.line_summary(lines, rules), "line_summary", key, reuse)
    weekly = demand.weekly_from_summary(summary)
    kept = demand.filter_min_history(weekly, rules.min_weeks, deduplicate=False)
    outputs = {
        "demand": kept,
        "prices": demand.unit_prices_from_weekly(weekly, rules.min_weeks),
        "sample": demand.demand_sample(kept, rules.sample_rows),
        "funnel": demand.funnel_from_summary(summary),
        "summary": demand.demand_summary(weekly.select(*demand.DEMAND_COLUMNS), rules.min_weeks),
    }
    return PreparedDemand(*store.publish_all(outputs, key, reuse))


def split_lines(
    spark: SparkSession, raw_path: str, store: StageStore, rules: CleaningRules = DEFAULT_CLEANING
) -> tuple[DataFrame, DataFrame]:
    """Publish the rejected lines (with the first failed rule) apart from the clean lines."""
    raw = read_table(spark, raw_path)
    rejected = store.publish(cleaning.quarantine_transactions(raw, rules), "quarantine")
    clean = cleaning.clean_transactions(read_transactions(spark, raw_path), rules)
    return rejected, store.publish(clean, "clean_lines")


# ------------------------------------------------------------------ forecast


@dataclass
class ForecastResult:
    forecasts: DataFrame
    report: DataFrame
    model: QuantileBoostModel
    rows: DataFrame


def model_rows(
    weekly: DataFrame, spec: FeatureSpec = DEFAULT_FEATURES, last_week: Column | None = None
) -> DataFrame:
    """Model features up to ``last_week`` with the chronological split; fails if no week is left to train on."""
    return features.with_split(features.feature_table(weekly, spec, last_week=last_week), spec)


def fit_quantile_model(
    weekly: DataFrame,
    spec: FeatureSpec = DEFAULT_FEATURES,
    params: BoostParams = BoostParams(),
    levels: tuple[float, ...] = QUANTILE_LEVELS,
    last_week: Column | None = None,
) -> tuple[QuantileBoostModel, DataFrame]:
    """One global model per level, trained on the train weeks and stopped on the valid weeks."""
    rows = model_rows(weekly, spec, last_week).persist()
    return quantile_booster(levels, params).fit(rows), rows


def quantile_booster(levels: tuple[float, ...] = QUANTILE_LEVELS, params: BoostParams = BoostParams()) -> QuantileBooster:
    """A booster over the columns of the feature table."""
    return QuantileBooster(levels, features.FEATURE_COLUMNS[:-1], features.PRODUCT_COLUMN, params=params)


def test_predictions(model: QuantileBoostModel, rows: DataFrame) -> DataFrame:
    """Raw (unsorted) predictions for the test weeks, one column per level."""
    test = rows.where(F.col("split") == "test").select(
        "stock_code", "week_start_date", "demand", *features.FEATURE_COLUMNS
    )
    return model.transform(test)


def predictions_long(model: QuantileBoostModel, rows: DataFrame) -> DataFrame:
    """One row per test row and level with the model's prediction before rearrangement."""
    pred = test_predictions(model, rows)
    entries = F.array(
        *[F.struct(F.lit(q).alias("level"), F.col(f"pred_{k}").alias("prediction")) for k, q in enumerate(model.levels)]
    )
    return pred.select(
        "stock_code", "week_start_date", F.col("demand").alias("actual"), F.inline(entries)
    ).select("stock_code", "week_start_date", "level", "actual", "prediction")


def forecast_table(model: QuantileBoostModel, rows: DataFrame) -> DataFrame:
    """Wide forecast table: actual and one rearranged column per level."""
    pred = test_predictions(model, rows)
    renamed = pred.select(
        "stock_code",
        "week_start_date",
        F.col("demand").cast("bigint").alias("actual"),
        *[F.col(f"pred_{k}").alias(level_label(q)) for k, q in enumerate(model.levels)],
    )
    return evaluation.rearrange_quantiles(renamed, model.levels)


def forecast_quantiles(
    weekly: DataFrame,
    store: StageStore,
    spec: FeatureSpec = DEFAULT_FEATURES,
    params: BoostParams = BoostParams(),
    levels: tuple[float, ...] = QUANTILE_LEVELS,
    key: str = "",
) -> ForecastResult:
    """Fit, predict the test weeks, rearrange, evaluate, and publish forecasts and report (under ``key``)."""
    model, rows = fit_quantile_model(weekly, spec, params, levels)
    forecasts = store.publish(forecast_table(model, rows), "forecasts", key)
    report = store.publish(evaluation.forecast_evaluation(forecasts, levels), "forecast_report", key)
    rows.unpersist()
    return ForecastResult(forecasts, report, model, rows)


# ------------------------------------------------------------------ optimise


def load_or_build_prices(
    spark: SparkSession, prices_path: str | None, raw_path: str, store: StageStore
) -> DataFrame:
    """The price table when it exists; otherwise mean raw line prices.

    These are stored, and later calls with the same raw files read them from ``store``.
    """
    if prices_path is not None:
        try:
            return read_table(spark, prices_path).select("stock_code", "unit_price")
        except FileNotFoundError:
            pass
    derived = demand.unit_prices_from_raw(read_transactions(spark, raw_path))
    return store.publish(derived, "raw_prices", table_key(input_state(spark, raw_path)), reuse=True)


@dataclass
class OptimizeResult:
    regret: DataFrame
    totals: DataFrame
    rmse: DataFrame
    tiers: DataFrame
    mix: DataFrame
    win_loss: DataFrame


def optimize_orders(
    forecasts: DataFrame,
    prices: DataFrame,
    store: StageStore,
    costs: CostModel = DEFAULT_COSTS,
    key: str = "",
    reuse: bool = False,
) -> OptimizeResult:
    """Score the forecasts, publish the per-product regret table (by savings) and the reports.

    The forecasts are scored once, into sums per product; all reports derive from that table.
    With ``reuse``, tables already stored under ``key`` are kept.
    """
    costs = decisions.with_price_stats(prices, costs)
    scored = decisions.score_orders(forecasts, prices, costs)
    sums = store.publish(reports.product_sums(scored), "product_sums", key, reuse)
    outputs = {
        "regret": reports.sorted_regret(reports.regret_from_sums(sums)),
        "regret_totals": reports.regret_totals(sums),
        "strategy_rmse": reports.rmse_from_sums(sums),
        "tier_summary": reports.tier_summary(prices, costs),
        "quantile_mix": reports.quantile_mix(decisions.product_economics(prices, costs)),
        "win_loss": reports.win_loss_counts(sums),
    }
    return OptimizeResult(*store.publish_all(outputs, key, reuse))


# ------------------------------------------------------------------ chains


def tier_savings(scored: DataFrame, prices: DataFrame, costs: CostModel = DEFAULT_COSTS) -> DataFrame:
    """Per tier in order: products priced into the tier, summed costs, savings and savings %."""
    tiers = decisions.price_tiers(prices, costs).groupBy("tier").agg(F.count(F.lit(1)).alias("n_products"))
    money = scored.groupBy("tier").agg(
        F.sum("cost_accuracy").alias("cost_accuracy"), F.sum("cost_decision").alias("cost_decision")
    )
    joined = reports.tier_table(scored.sparkSession).join(tiers, "tier", "left").join(money, "tier", "left")
    savings = F.col("cost_accuracy") - F.col("cost_decision")
    return joined.orderBy("ordinal").select(
        "tier",
        F.coalesce(F.col("n_products"), F.lit(0)).cast("bigint").alias("n_products"),
        "cost_accuracy",
        "cost_decision",
        savings.alias("savings"),
        safe_pct(savings, F.col("cost_accuracy")).alias("savings_pct"),
    )


def raw_to_forecasts(
    spark: SparkSession,
    raw_path: str,
    store: StageStore,
    rules: CleaningRules = DEFAULT_CLEANING,
    spec: FeatureSpec = DEFAULT_FEATURES,
    params: BoostParams = BoostParams(),
    levels: tuple[float, ...] = QUANTILE_LEVELS,
) -> tuple[DataFrame, DataFrame, str]:
    """Raw lines -> model forecasts of the test weeks, unit prices, and the key that they are stored under.

    Tables that ``store`` already holds for the same files and settings are used again.
    """
    prepared = prepare_demand(spark, raw_path, store, rules, reuse=True)
    key = table_key(input_state(spark, raw_path), rules, spec, params, levels)
    found = store.latest("forecasts", key)
    if found:
        forecasts = store.read_path(found)
        store.publish(evaluation.forecast_evaluation(forecasts, levels), "forecast_report", key, reuse=True)
    else:
        forecasts = forecast_quantiles(prepared.demand, store, spec, params, levels, key).forecasts
    return forecasts, prepared.prices, key


def raw_to_orders(
    spark: SparkSession,
    raw_path: str,
    store: StageStore,
    rules: CleaningRules = DEFAULT_CLEANING,
    spec: FeatureSpec = DEFAULT_FEATURES,
    params: BoostParams = BoostParams(),
    costs: CostModel = DEFAULT_COSTS,
) -> DataFrame:
    """Raw lines -> demand -> model forecasts -> newsvendor orders -> savings per price tier.

    A rerun with the same store after a stop makes only the tables that are still
    missing. Each table is stored under a key of the raw files and of every setting
    it depends on, so changed inputs or costs never meet old tables.
    """
    forecasts, prices, key = raw_to_forecasts(spark, raw_path, store, rules, spec, params, costs.levels)
    optimize_orders(forecasts, prices, store, costs, table_key(key, costs), reuse=True)
    costs = decisions.with_price_stats(prices, costs)
    return tier_savings(decisions.score_orders(forecasts, prices, costs), prices, costs)


def trailing_quantile_backtest(
    spark: SparkSession,
    raw_path: str,
    store: StageStore,
    rules: CleaningRules = DEFAULT_CLEANING,
    spec: FeatureSpec = DEFAULT_FEATURES,
    costs: CostModel = DEFAULT_COSTS,
) -> DataFrame:
    """Raw lines -> demand -> trailing 26-week empirical quantiles -> savings per price tier.

    The raw lines are scanned once into the published line summary; demand,
    prices, cut values and forecasts all derive from that small table.
    """
    lines = read_transactions(spark, raw_path)
    summary = store.publish(demand.line_summary(lines, rules), "line_summary")
    weekly = demand.weekly_from_summary(summary)
    kept = demand.filter_min_history(weekly, rules.min_weeks, deduplicate=False)
    # Stored, so that every use compares the same sums with the tier cuts.
    prices = store.publish(demand.unit_prices_from_weekly(weekly, rules.min_weeks), "prices")
    forecasts = features.trailing_quantile_forecast(kept, spec, costs.levels)
    costs = decisions.with_price_stats(prices, costs)
    return tier_savings(decisions.score_orders(forecasts, prices, costs), prices, costs)


# Equivalent DuckDB SQL, used by the tests, for the trailing-quantile chain over retail_lines.
def _trailing_backtest_sql() -> str:
    from shelfcast.operators.decisions import SCORED_SQL
    from shelfcast.operators.demand import KEPT_DEMAND_SQL, UNIT_PRICES_SQL
    from shelfcast.operators.features import TRAILING_FORECAST_SQL

    trailing = TRAILING_FORECAST_SQL.replace(
        "SELECT DISTINCT stock_code, week_start_date, demand FROM weekly_sales",
        f"SELECT stock_code, week_start_date, demand FROM ({KEPT_DEMAND_SQL}) kd",
    )
    scored = SCORED_SQL.replace("FROM price_list", f"FROM ({UNIT_PRICES_SQL}) price_list").replace(
        "FROM quantile_forecasts f", f"FROM ({trailing}) f"
    )
    tiers = (
        "SELECT p.stock_code, CASE WHEN p.unit_price <= c.q_lo THEN 'low' WHEN p.unit_price <= c.q_hi THEN 'mid' "
        "ELSE 'premium' END AS tier FROM (" + UNIT_PRICES_SQL + ") p, (SELECT quantile_cont(unit_price, 1.0 / 3.0) "
        "AS q_lo, quantile_cont(unit_price, 2.0 / 3.0) AS q_hi FROM (" + UNIT_PRICES_SQL + ")) c"
    )
    return f"""
WITH s AS ({scored}),
n AS (SELECT tier, count(*) AS n_products FROM ({tiers}) GROUP BY tier),
m AS (SELECT tier, sum(cost_accuracy) AS cost_accuracy, sum(cost_decision) AS cost_decision FROM s GROUP BY tier)
SELECT tt.tier, CAST(coalesce(n.n_products, 0) AS BIGINT) AS n_products, m.cost_accuracy, m.cost_decision,
       m.cost_accuracy - m.cost_decision AS savings,
       CASE WHEN m.cost_accuracy IS NULL OR m.cost_decision IS NULL THEN NULL WHEN m.cost_accuracy = 0 THEN 0.0
            ELSE 100.0 * (m.cost_accuracy - m.cost_decision) / m.cost_accuracy END AS savings_pct
FROM (VALUES (1, 'low'), (2, 'mid'), (3, 'premium')) tt(ordinal, tier)
LEFT JOIN n USING (tier) LEFT JOIN m USING (tier) ORDER BY tt.ordinal
"""


TRAILING_BACKTEST_SQL = _trailing_backtest_sql()
