"""Units in weekly demand that are no genuine orders: lines sent twice and sales cancelled later.

Demand is gross, so both count in full. This audit shows per product and week how much of
it is left without them.

A cancellation undoes the latest sale of the same product, customer and quantity that is still
open, as on a stack. The running number of open sales gives each sale its place on the stack, and
a sale is undone exactly if another event at that place follows. That takes window functions
over one customer's lines of one product and quantity, and no loop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.columns import week_start
from shelfcast.operators.cleaning import clean_predicate
from shelfcast.operators.demand import with_week_count
from shelfcast.params import DEFAULT_CLEANING, CleaningRules

LINE_KEY = ("Invoice", "StockCode", "Quantity", "InvoiceDate", "Price", "CustomerID")


def is_cancellation() -> Column:
    return F.coalesce((F.col("Quantity") < 0) & F.col("Invoice").startswith("C"), F.lit(False))


def distinct_lines(lines: DataFrame, rules: CleaningRules = DEFAULT_CLEANING) -> DataFrame:
    """Clean lines and cancellations without copies; ``copies`` counts the equal lines.

    Lines are copies if they are equal in every column, nulls included. The columns beyond
    ``LINE_KEY`` (free text, mostly) are compared by 128 bits of hashes, so they need not be shuffled.
    """
    others = [c for c in lines.columns if c not in LINE_KEY]
    values = [v for c in others for v in (F.col(c).isNull(), F.col(c))]
    hashes = [F.xxhash64(F.lit(seed), *values).alias(f"others_{seed}") for seed in (1, 2)]
    is_sale = clean_predicate(rules)
    return (
        lines.where(is_sale | is_cancellation())
        .groupBy(*LINE_KEY, *hashes)
        .agg(F.count(F.lit(1)).alias("copies"))
        .select(*LINE_KEY, is_sale.alias("is_sale"), "copies")
    )


def undone_sales(lines: DataFrame) -> DataFrame:
    """The sales among :func:`distinct_lines` that a later cancellation undoes.

    Lines without customer, product or time match nothing. At equal times, sales come first.
    """
    key = ["StockCode", "CustomerID", F.abs("Quantity")]
    in_time = Window.partitionBy(*key).orderBy("InvoiceDate", F.desc("is_sale"))
    so_far = in_time.rowsBetween(Window.unboundedPreceding, 0)
    before = in_time.rowsBetween(Window.unboundedPreceding, -1)
    known = F.col("CustomerID").isNotNull() & F.col("StockCode").isNotNull() & F.col("InvoiceDate").isNotNull()
    events = lines.where(known).withColumn("balance", F.sum(F.when(F.col("is_sale"), 1).otherwise(-1)).over(so_far))
    # Cancellations that found no open sale have lowered the floor from which open sales are counted.
    events = events.withColumn("floor", F.least(F.coalesce(F.min("balance").over(before), F.lit(0)), F.lit(0)))
    events = events.where(F.col("is_sale") | (F.col("balance") >= F.col("floor")))
    place = F.col("balance") - F.col("floor") + F.when(F.col("is_sale"), 0).otherwise(1)
    at_place = Window.partitionBy(*key, "place").orderBy("InvoiceDate", F.desc("is_sale"))
    followed = events.withColumn("place", place).withColumn("undone", F.lead(F.lit(True)).over(at_place))
    return followed.where(F.col("is_sale") & F.col("undone"))


def demand_artifacts(lines: DataFrame, min_weeks: int = DEFAULT_CLEANING.min_weeks) -> DataFrame:
    """Per product and week: demand, its largest line, repeated and reversed units, and what is left.

    ``lines`` comes from :func:`distinct_lines`. Rows are those of the weekly demand of products with at least
    ``min_weeks`` selling weeks. Reversed units count in the week of the sale, once for all copies of a line.
    """
    week = [F.col("StockCode").alias("stock_code"), week_start(F.col("InvoiceDate")).alias("week_start_date")]
    quantity = F.col("Quantity")
    weekly = lines.where("is_sale").groupBy(*week).agg(
        F.sum(quantity * F.col("copies")).cast("bigint").alias("demand"),
        F.max(quantity).cast("bigint").alias("largest_line"),
        F.sum(quantity * (F.col("copies") - 1)).cast("bigint").alias("repeated_units"),
    )
    reversals = undone_sales(lines).groupBy(*week).agg(F.sum(quantity).cast("bigint").alias("reversed_units"))
    kept = with_week_count(weekly).where(F.col("n_weeks") >= min_weeks).drop("n_weeks")
    joined = kept.join(reversals, ["stock_code", "week_start_date"], "left").fillna(0, ["reversed_units"])
    return joined.withColumn("net_demand", F.col("demand") - F.col("repeated_units") - F.col("reversed_units"))
