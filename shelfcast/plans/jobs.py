"""Jobs over a folder of tables: each takes (spark, tables_dir) and returns a DataFrame.

``tables_dir`` holds the Parquet tables retail_lines, weekly_sales,
quantile_forecasts, price_list and cost_scenarios. Jobs that publish stage
tables write them under the session's shared work folder
(``spark.checkpoint.dir``), in one folder per job: a later call replaces a table
or, where a job says so, goes on from the tables that are there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import (
    artifacts,
    budget,
    cleaning,
    decisions,
    demand,
    evaluation,
    features,
    inventory,
    profile,
    reports,
    resampling,
    spellings,
)
from shelfcast.plans import backtests, lead_times, stages
from shelfcast.sources.tables import (
    StageStore,
    input_state,
    read_table,
    read_transactions,
    table_key,
    table_path,
    work_root,
)
from shelfcast.streaming import weekly as streaming


def _store(spark: SparkSession, job: str) -> StageStore:
    return StageStore(spark, f"{work_root(spark)}/shelfcast/{job}")


def _raw(spark, d):
    return read_transactions(spark, table_path(d, "retail_lines"))


def _full_raw(spark, d):
    return read_table(spark, table_path(d, "retail_lines"))


def _weekly(spark, d):
    return read_table(spark, table_path(d, "weekly_sales"))


def _forecasts(spark, d):
    return read_table(spark, table_path(d, "quantile_forecasts"))


def _prices(spark, d):
    return read_table(spark, table_path(d, "price_list"))


def _scenarios(spark, d):
    return read_table(spark, table_path(d, "cost_scenarios"))


def _scored(spark, d):
    return decisions.score_orders(_forecasts(spark, d), _prices(spark, d))


# ---------------------------------------------------------------- stages and chains


def prepare_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stages.prepare_demand(spark, table_path(tables_dir, "retail_lines"), _store(spark, "prepare_demand")).demand


def profile_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = _store(spark, "profile_demand")
    weekly = _weekly(spark, tables_dir)
    store.write(profile.demand_histogram(weekly), "histograms")
    return profile.profile_table(weekly)


def forecast_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stages.forecast_quantiles(_weekly(spark, tables_dir), _store(spark, "forecast_quantiles")).forecasts


def optimize_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = _store(spark, "optimize_orders")
    prices = stages.load_or_build_prices(
        spark, table_path(tables_dir, "price_list"), table_path(tables_dir, "retail_lines"), _store(spark, "prices")
    )
    return stages.optimize_orders(_forecasts(spark, tables_dir), prices, store).regret


def scenario_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.scenario_backtest(_forecasts(spark, tables_dir), _prices(spark, tables_dir), _scenarios(spark, tables_dir))


def raw_to_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stages.raw_to_orders(spark, table_path(tables_dir, "retail_lines"), _store(spark, "raw_to_orders"))


def trailing_quantile_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stages.trailing_quantile_backtest(
        spark, table_path(tables_dir, "retail_lines"), _store(spark, "trailing_quantile_backtest")
    )


def streaming_weekly_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streams the raw lines table through the incremental demand job and returns the table.

    A call after a stop goes on from the progress stored for the same files.
    """
    lines = table_path(tables_dir, "retail_lines")
    root = f"{work_root(spark)}/shelfcast/streaming_weekly_demand/{table_key(input_state(spark, lines))}"
    source = streaming.stream_table(spark, lines)
    query = streaming.start_weekly_demand_stream(spark, source, f"{root}/tables", f"{root}/checkpoint")
    query.awaitTermination()
    return streaming.weekly_demand(spark, f"{root}/tables")


def load_or_build_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stages.load_or_build_prices(
        spark,
        table_path(tables_dir, "price_list"),
        table_path(tables_dir, "retail_lines"),
        _store(spark, "prices"),
    )


def csv_stage_handover(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The forecast table after its way through a CSV file, as the ordering stage reads it."""
    return _store(spark, "csv_stage_handover").hand_over_csv(_forecasts(spark, tables_dir), "forecasts")


def next_week_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = _store(spark, "next_week_orders")
    prepared = stages.prepare_demand(spark, table_path(tables_dir, "retail_lines"), store)
    return store.publish(backtests.next_week_orders(prepared.demand, prepared.prices), "orders")


def walk_forward_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = _store(spark, "walk_forward_backtest")
    clean = cleaning.clean_transactions(_raw(spark, tables_dir))
    return backtests.walk_forward_backtest(store.publish(demand.weekly_lines(clean), "weekly_lines"), store)


def lead_time_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lead_times.lead_time_backtest(
        _weekly(spark, tables_dir), _prices(spark, tables_dir), _store(spark, "lead_time_backtest")
    )


def model_backtest_by_scenario(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Goes on from the forecasts that :func:`raw_to_orders` has stored for the same files."""
    store = _store(spark, "raw_to_orders")
    forecasts, prices, _ = stages.raw_to_forecasts(spark, table_path(tables_dir, "retail_lines"), store)
    return reports.scenario_backtest(forecasts, prices, _scenarios(spark, tables_dir))


# ---------------------------------------------------------------- cleaning and demand


def demand_artifacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = artifacts.distinct_lines(_full_raw(spark, tables_dir))
    return artifacts.demand_artifacts(_store(spark, "demand_artifacts").publish(lines, "distinct_lines"))


def read_transactions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _raw(spark, tables_dir)


def demand_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _store(spark, "demand_sample").publish(demand.demand_sample(_weekly(spark, tables_dir)), "sample")


def drop_missing_keys(spark, tables_dir):
    return cleaning.drop_missing_keys(_raw(spark, tables_dir))


def drop_cancellations(spark, tables_dir):
    return cleaning.drop_cancellations(_raw(spark, tables_dir))


def keep_positive_sales(spark, tables_dir):
    return cleaning.keep_positive_sales(_raw(spark, tables_dir))


def drop_non_product_codes(spark, tables_dir):
    return cleaning.drop_non_product_codes(_raw(spark, tables_dir))


def clean_transactions(spark, tables_dir):
    return cleaning.clean_transactions(_raw(spark, tables_dir))


def cleaning_funnel(spark, tables_dir):
    return cleaning.cleaning_funnel(_raw(spark, tables_dir))


def quarantine_transactions(spark, tables_dir):
    store = _store(spark, "quarantine_transactions")
    quarantined, clean = stages.split_lines(spark, table_path(tables_dir, "retail_lines"), store)
    store.write(demand.weekly_demand(clean), "demand")
    return quarantined


def weekly_demand(spark, tables_dir):
    return demand.weekly_demand(cleaning.clean_transactions(_raw(spark, tables_dir)))


def filter_min_history(spark, tables_dir):
    return demand.filter_min_history(_weekly(spark, tables_dir))


def unit_prices(spark, tables_dir):
    return demand.unit_prices(cleaning.clean_transactions(_raw(spark, tables_dir)))


def unit_prices_from_raw(spark, tables_dir):
    return demand.unit_prices_from_raw(_raw(spark, tables_dir))


def price_path_diff(spark, tables_dir):
    # The per-code table is small; checkpointing it keeps the tier cuts from rescanning the raw lines.
    work_root(spark)
    both = demand.price_paths(_raw(spark, tables_dir)).checkpoint()
    return decisions.price_path_diff(both)


def demand_summary(spark, tables_dir):
    return demand.demand_summary(demand.weekly_demand(cleaning.clean_transactions(_raw(spark, tables_dir))))


def code_spellings(spark, tables_dir):
    return spellings.code_spellings(demand.weekly_lines(cleaning.clean_transactions(_raw(spark, tables_dir))))


# ---------------------------------------------------------------- profile


def demand_moments(spark, tables_dir):
    return profile.demand_moments(_weekly(spark, tables_dir))


def demand_quantiles(spark, tables_dir):
    return profile.demand_quantiles(_weekly(spark, tables_dir))


def iqr_outliers(spark, tables_dir):
    return profile.iqr_outliers(_weekly(spark, tables_dir))


def demand_histogram(spark, tables_dir):
    return profile.demand_histogram(_weekly(spark, tables_dir))


def approx_demand_quantiles(spark, tables_dir):
    return profile.approx_demand_quantiles(_weekly(spark, tables_dir))


# ---------------------------------------------------------------- features


def _panel(spark, d):
    return features.zero_fill_panel(_weekly(spark, d))


def zero_fill_panel(spark, tables_dir):
    return _panel(spark, tables_dir)


def lag_features(spark, tables_dir):
    return features.lag_features(_panel(spark, tables_dir))


def rolling_features(spark, tables_dir):
    return features.rolling_features(_panel(spark, tables_dir))


def calendar_features(spark, tables_dir):
    return features.calendar_features(_panel(spark, tables_dir))


def encode_product(spark, tables_dir):
    return features.encode_product(_weekly(spark, tables_dir))


def drop_warmup(spark, tables_dir):
    panel = _panel(spark, tables_dir)
    _store(spark, "drop_warmup").write(features.warmup_report(panel), "warmup_report")
    return features.drop_warmup(panel)


def feature_table(spark, tables_dir):
    return features.feature_table(_weekly(spark, tables_dir))


def time_split(spark, tables_dir):
    return features.time_split(features.history_features(_weekly(spark, tables_dir)))


def split_summary(spark, tables_dir):
    return features.split_summary(features.history_features(_weekly(spark, tables_dir)))


def trailing_quantile_forecast(spark, tables_dir):
    return features.trailing_quantile_forecast(_weekly(spark, tables_dir))


# ---------------------------------------------------------------- models


def fit_quantile_model(spark, tables_dir):
    model, rows = stages.fit_quantile_model(_weekly(spark, tables_dir))
    rows.unpersist()
    return model.tree_table(spark)


def early_stopping(spark, tables_dir):
    model, rows = stages.fit_quantile_model(_weekly(spark, tables_dir))
    rows.unpersist()
    return model.history_table(spark)


def forecast_feature_importance(spark, tables_dir):
    model, rows = stages.fit_quantile_model(_weekly(spark, tables_dir))
    rows.unpersist()
    return model.importance_table(spark)


def predict_quantiles(spark, tables_dir):
    model, rows = stages.fit_quantile_model(_weekly(spark, tables_dir))
    predictions = _store(spark, "predict_quantiles").publish(stages.predictions_long(model, rows), "predictions")
    rows.unpersist()
    return predictions


# ---------------------------------------------------------------- evaluation


def rearrange_quantiles(spark, tables_dir):
    return evaluation.rearrange_quantiles(_forecasts(spark, tables_dir))


def pinball_loss(spark, tables_dir):
    return evaluation.pinball_loss(_forecasts(spark, tables_dir))


def quantile_coverage(spark, tables_dir):
    return evaluation.quantile_coverage(_forecasts(spark, tables_dir))


def quantile_crossings(spark, tables_dir):
    return evaluation.quantile_crossings(_forecasts(spark, tables_dir))


def zero_demand_share(spark, tables_dir):
    return evaluation.zero_demand_share(_forecasts(spark, tables_dir))


def forecast_evaluation(spark, tables_dir):
    return evaluation.forecast_evaluation(_forecasts(spark, tables_dir))


# ---------------------------------------------------------------- decisions


def price_tiers(spark, tables_dir):
    return decisions.price_tiers(_prices(spark, tables_dir))


def approx_price_tiers(spark, tables_dir):
    return decisions.price_tiers(_prices(spark, tables_dir), approximate=True)


def product_economics(spark, tables_dir):
    return decisions.product_economics(_prices(spark, tables_dir))


def attach_economics(spark, tables_dir):
    return decisions.attach_economics(_forecasts(spark, tables_dir), _prices(spark, tables_dir))


def impute_economics(spark, tables_dir):
    return decisions.impute_economics(_forecasts(spark, tables_dir), _prices(spark, tables_dir))


def order_quantities(spark, tables_dir):
    return decisions.order_quantities(_forecasts(spark, tables_dir), _prices(spark, tables_dir))


def realized_cost(spark, tables_dir):
    return decisions.realized_costs(_forecasts(spark, tables_dir), _prices(spark, tables_dir))


def score_orders(spark, tables_dir):
    return _scored(spark, tables_dir)


# ---------------------------------------------------------------- reports


def regret_totals(spark, tables_dir):
    return reports.regret_totals(_scored(spark, tables_dir))


def strategy_rmse(spark, tables_dir):
    return reports.strategy_rmse(_scored(spark, tables_dir))


def tier_summary(spark, tables_dir):
    return reports.tier_summary(_prices(spark, tables_dir))


def quantile_mix(spark, tables_dir):
    return reports.quantile_mix(decisions.product_economics(_prices(spark, tables_dir)))


def win_loss_counts(spark, tables_dir):
    return reports.win_loss_counts(_scored(spark, tables_dir))


def regret_by_tier(spark, tables_dir):
    return reports.regret_by_tier(_scored(spark, tables_dir))


def top_products(spark, tables_dir):
    return reports.top_products(_scored(spark, tables_dir), k=10)


def product_summary(spark, tables_dir):
    return reports.product_summary(_scored(spark, tables_dir))


def product_weeks(spark, tables_dir):
    return reports.product_weeks(_scored(spark, tables_dir))


def service_levels(spark, tables_dir):
    return reports.service_levels(_scored(spark, tables_dir))


def savings_interval(spark, tables_dir):
    return resampling.savings_interval(_scored(spark, tables_dir))


def carryover_backtest(spark, tables_dir):
    return inventory.carryover_backtest(_scored(spark, tables_dir))


def budget_orders(spark, tables_dir):
    return budget.budget_orders(_forecasts(spark, tables_dir), _prices(spark, tables_dir))


def annualized_savings(spark, tables_dir):
    return reports.annualized_savings(_scored(spark, tables_dir))


def scenario_policy(spark, tables_dir):
    return reports.scenario_policy(_scenarios(spark, tables_dir))


def holding_sweep(spark, tables_dir):
    return reports.holding_sweep(_forecasts(spark, tables_dir), _prices(spark, tables_dir))


def break_even_holding(spark, tables_dir):
    return reports.break_even_holding(reports.holding_sweep(_forecasts(spark, tables_dir), _prices(spark, tables_dir)))


def scenario_tier_savings(spark, tables_dir):
    return reports.scenario_tier_savings(
        _forecasts(spark, tables_dir), _prices(spark, tables_dir), _scenarios(spark, tables_dir)
    )
