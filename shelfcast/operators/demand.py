"""Weekly demand, history filter, unit prices and the demand summary.

Weekly demand is the gross sum of cleaned quantity per raw product code and
Monday-start week. The aggregation runs partial-then-final, so a product that
holds a large share of all lines is combined inside each map task before the
shuffle and never lands in one task as raw lines. After that step a product
has at most one row per calendar week, so per-product windows stay small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.columns import week_start
from shelfcast.operators.cleaning import (
    CLEAN_PREDICATE_SQL,
    NOT_CANCELLED_SQL,
    POSITIVE_SQL,
    RULES,
    clean_predicate,
    clean_transactions,
    not_cancelled,
    positive_sale,
    rejection_reason,
)
from shelfcast.params import DEFAULT_CLEANING, CleaningRules

DEMAND_COLUMNS = ("stock_code", "week_start_date", "demand")


def weekly_lines(clean: DataFrame) -> DataFrame:
    """Per code and week: demand (sum of Quantity), and the Price sum and line count.

    Carrying the price sum and line count lets unit prices come from this small
    table instead of a second pass over the raw lines.
    """
    return clean.groupBy(
        F.col("StockCode").alias("stock_code"),
        week_start(F.col("InvoiceDate")).alias("week_start_date"),
    ).agg(
        F.sum("Quantity").cast("bigint").alias("demand"),
        F.sum("Price").alias("price_sum"),
        F.count(F.lit(1)).alias("n_lines"),
    )


def line_summary(lines: DataFrame, rules: CleaningRules = DEFAULT_CLEANING) -> DataFrame:
    """One scan of the raw lines: per code, week and rejection reason (null = clean),
    the quantity sum, Price sum and line count.

    Clean rows give the weekly demand and prices, and the per-reason counts give the
    cleaning funnel, so the raw log is read once for all of them.
    """
    return lines.groupBy(
        F.col("StockCode").alias("stock_code"),
        week_start(F.col("InvoiceDate")).alias("week_start_date"),
        rejection_reason(rules).alias("reason"),
    ).agg(
        F.sum("Quantity").cast("bigint").alias("demand"),
        F.sum("Price").alias("price_sum"),
        F.count(F.lit(1)).alias("n_lines"),
    )


def weekly_from_summary(summary: DataFrame) -> DataFrame:
    """The :func:`weekly_lines` table from a :func:`line_summary`."""
    return summary.where(F.col("reason").isNull()).select(
        "stock_code", "week_start_date", "demand", "price_sum", "n_lines"
    )


def funnel_from_summary(summary: DataFrame) -> DataFrame:
    """The cleaning funnel (step, rule, rows_left, removed) from a :func:`line_summary`."""
    counts = summary.agg(
        F.sum("n_lines").alias("loaded"),
        *[F.sum(F.when(F.col("reason") == r, F.col("n_lines")).otherwise(0)).alias(r) for r in RULES],
    )
    rows = [F.struct(F.lit(0).alias("step"), F.lit("loaded").alias("rule"), F.col("loaded").alias("rows_left"),
                     F.lit(0).cast("bigint").alias("removed"))]
    left = F.col("loaded")
    for i, r in enumerate(RULES, start=1):
        left = left - F.col(r)
        rows.append(F.struct(F.lit(i).alias("step"), F.lit(r).alias("rule"), left.alias("rows_left"),
                             F.col(r).alias("removed")))
    return counts.select(F.inline(F.array(*rows))).select(
        F.col("step").cast("int").alias("step"),
        "rule",
        F.col("rows_left").cast("bigint").alias("rows_left"),
        F.col("removed").cast("bigint").alias("removed"),
    )


def weekly_demand(clean: DataFrame) -> DataFrame:
    """One row per raw code and week with cleaned sales; no history filter."""
    return weekly_lines(clean).select(*DEMAND_COLUMNS)


def with_week_count(demand: DataFrame) -> DataFrame:
    """Adds n_weeks, the code's number of distinct selling weeks.

    ``demand`` must hold one row per (code, week); its per-code groups are
    bounded by the number of calendar weeks.
    """
    return demand.withColumn("n_weeks", F.count(F.lit(1)).over(Window.partitionBy("stock_code")))


def filter_min_history(
    demand: DataFrame, min_weeks: int = DEFAULT_CLEANING.min_weeks, deduplicate: bool = True
) -> DataFrame:
    """Rows of codes observed in at least ``min_weeks`` distinct weeks (not a span).

    Full-row copies are counted once when ``deduplicate`` is set.
    """
    rows = demand.select(*DEMAND_COLUMNS)
    if deduplicate:
        rows = rows.dropDuplicates()
    return with_week_count(rows).where(F.col("n_weeks") >= min_weeks).select(*DEMAND_COLUMNS)


def unit_prices_from_weekly(weekly: DataFrame, min_weeks: int = DEFAULT_CLEANING.min_weeks) -> DataFrame:
    """Unweighted mean line price of the codes with at least ``min_weeks`` weeks.

    ``weekly`` is the output of :func:`weekly_lines`.
    """
    return (
        weekly.groupBy("stock_code")
        .agg(
            F.count(F.lit(1)).alias("n_weeks"),
            (F.sum("price_sum") / F.sum("n_lines")).alias("unit_price"),
        )
        .where(F.col("n_weeks") >= min_weeks)
        .select("stock_code", "unit_price")
    )


def unit_prices(clean: DataFrame, min_weeks: int = DEFAULT_CLEANING.min_weeks) -> DataFrame:
    """Mean unit price over cleaned lines for codes that pass the history filter.

    Test weeks are included, as the forecast stage later uses the same prices.
    """
    return unit_prices_from_weekly(weekly_lines(clean), min_weeks)


def unit_prices_from_raw(lines: DataFrame) -> DataFrame:
    """Fallback prices: mean Price after dropping only cancellations and non-positive lines.

    No code, date or history rule applies, so admin and short-lived codes get prices;
    a null code is not a product and drops out.
    """
    return (
        lines.where(not_cancelled() & positive_sale() & F.col("StockCode").isNotNull())
        .groupBy(F.col("StockCode").alias("stock_code"))
        .agg(F.avg("Price").alias("unit_price"))
    )


def price_paths(lines: DataFrame, rules: CleaningRules = DEFAULT_CLEANING) -> DataFrame:
    """Both price paths per code from one scan of the raw lines.

    price_clean: mean Price of cleaned lines, for codes with cleaned lines in at
    least ``min_weeks`` weeks (else null); price_raw: mean Price after dropping
    only cancellations and non-positive lines (null codes excluded).
    """
    clean = clean_predicate(rules)
    raw_ok = not_cancelled() & positive_sale() & F.col("StockCode").isNotNull()
    per_week = lines.where(F.col("StockCode").isNotNull()).groupBy(
        F.col("StockCode").alias("stock_code"), week_start(F.col("InvoiceDate")).alias("week_start_date")
    ).agg(
        F.sum(F.when(clean, F.col("Price"))).alias("clean_sum"),
        F.count_if(clean).alias("clean_n"),
        F.sum(F.when(raw_ok, F.col("Price"))).alias("raw_sum"),
        F.count_if(raw_ok).alias("raw_n"),
    )
    per_code = per_week.groupBy("stock_code").agg(
        F.count_if(F.col("clean_n") > 0).alias("clean_weeks"),
        F.try_divide(F.sum("clean_sum"), F.sum("clean_n")).alias("clean_mean"),
        F.try_divide(F.sum("raw_sum"), F.sum("raw_n")).alias("price_raw"),
    )
    return per_code.select(
        "stock_code",
        F.when(F.col("clean_weeks") >= rules.min_weeks, F.col("clean_mean")).alias("price_clean"),
        "price_raw",
    ).where(F.col("price_clean").isNotNull() | F.col("price_raw").isNotNull())


def demand_summary(weekly: DataFrame, min_weeks: int = DEFAULT_CLEANING.min_weeks) -> DataFrame:
    """One row: kept rows, products, weeks, first and last week, and codes dropped as too short.

    ``weekly`` is unfiltered weekly demand (one row per code and week).
    """
    flagged = with_week_count(weekly.select(*DEMAND_COLUMNS)).withColumn(
        "kept", F.col("n_weeks") >= min_weeks
    )
    kept_week = F.when(F.col("kept"), F.col("week_start_date"))
    return flagged.agg(
        F.count_if(F.col("kept")).cast("bigint").alias("n_rows"),
        F.count_distinct(F.when(F.col("kept"), F.col("stock_code"))).cast("bigint").alias("n_products"),
        F.count_distinct(kept_week).cast("bigint").alias("n_weeks"),
        F.min(kept_week).alias("first_week"),
        F.max(kept_week).alias("last_week"),
        F.count_distinct(F.when(~F.col("kept"), F.col("stock_code"))).cast("bigint").alias("n_dropped"),
    )


def demand_sample(demand: DataFrame, n: int = DEFAULT_CLEANING.sample_rows) -> DataFrame:
    """The first ``n`` rows by (stock_code, week_start_date), binary string order; not random.

    Planned as a top-k (TakeOrderedAndProject), so no global sort happens.
    """
    return demand.select(*DEMAND_COLUMNS).dropDuplicates().orderBy("stock_code", "week_start_date").limit(n)


# Equivalent DuckDB SQL, used by the tests, over retail_lines / weekly_sales.
WEEKLY_DEMAND_SQL = f"""
SELECT StockCode AS stock_code, CAST(date_trunc('week', InvoiceDate) AS DATE) AS week_start_date,
       CAST(sum(Quantity) AS BIGINT) AS demand
FROM retail_lines WHERE {CLEAN_PREDICATE_SQL}
GROUP BY 1, 2
"""
KEPT_DEMAND_SQL = f"""
SELECT stock_code, week_start_date, demand FROM ({WEEKLY_DEMAND_SQL}) w
WHERE stock_code IN (SELECT stock_code FROM ({WEEKLY_DEMAND_SQL}) x GROUP BY 1 HAVING count(*) >= 20)
"""
MIN_HISTORY_SQL = """
WITH d AS (SELECT DISTINCT stock_code, week_start_date, demand FROM weekly_sales)
SELECT * FROM d WHERE stock_code IN (
  SELECT stock_code FROM d GROUP BY 1 HAVING count(DISTINCT week_start_date) >= 20)
"""
UNIT_PRICES_SQL = f"""
SELECT StockCode AS stock_code, avg(Price) AS unit_price
FROM retail_lines WHERE {CLEAN_PREDICATE_SQL}
GROUP BY 1
HAVING count(DISTINCT CAST(date_trunc('week', InvoiceDate) AS DATE)) >= 20
"""
RAW_UNIT_PRICES_SQL = f"""
SELECT StockCode AS stock_code, avg(Price) AS unit_price FROM retail_lines
WHERE {NOT_CANCELLED_SQL} AND {POSITIVE_SQL} AND StockCode IS NOT NULL
GROUP BY 1
"""
DEMAND_SUMMARY_SQL = f"""
WITH w AS ({WEEKLY_DEMAND_SQL}),
n AS (SELECT stock_code, count(*) AS n_weeks FROM w GROUP BY 1),
k AS (SELECT w.*, n.n_weeks >= 20 AS kept FROM w JOIN n USING (stock_code))
SELECT CAST(count(*) FILTER (WHERE kept) AS BIGINT) AS n_rows,
       CAST(count(DISTINCT stock_code) FILTER (WHERE kept) AS BIGINT) AS n_products,
       CAST(count(DISTINCT week_start_date) FILTER (WHERE kept) AS BIGINT) AS n_weeks,
       min(week_start_date) FILTER (WHERE kept) AS first_week,
       max(week_start_date) FILTER (WHERE kept) AS last_week,
       CAST(count(DISTINCT stock_code) FILTER (WHERE NOT kept) AS BIGINT) AS n_dropped
FROM k
"""
DEMAND_SAMPLE_SQL = """
SELECT DISTINCT stock_code, week_start_date, demand FROM weekly_sales
ORDER BY stock_code, week_start_date LIMIT 1000
"""
