"""Cleaning rules for raw invoice lines.

Four rules, in order: drop lines without a product code or invoice time, drop
cancelled invoices (number starting with upper-case ``C``), keep strictly
positive quantity and price, and drop admin/fee codes (blocklisted after
trimming and upper-casing, or holding no digit). Codes are normalised only for
the blocklist test; the output keeps them exactly as stored, so ``15044a`` and
``15044A`` stay two products. Demand is gross: returns are dropped, not netted.

The rules are plain predicates, so Catalyst fuses them into one filter that is
pushed to the Parquet scan where possible; the funnel counts all rules in a
single aggregate instead of four passes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.columns import has_unicode_digit, strip_unicode
from shelfcast.params import DEFAULT_CLEANING, CleaningRules

RULES: tuple[str, ...] = ("missing_keys", "cancellations", "non_positive", "non_product")


def has_keys() -> Column:
    return F.col("StockCode").isNotNull() & F.col("InvoiceDate").isNotNull()


def not_cancelled() -> Column:
    return ~F.coalesce(F.col("Invoice").startswith("C"), F.lit(False))


def sold() -> Column:
    """As a filter, the same as :func:`positive_sale`, in a form that reaches the scan."""
    return (F.col("Quantity") > 0) & (F.col("Price") > 0)


def positive_sale() -> Column:
    return F.coalesce(sold(), F.lit(False))


def is_product(rules: CleaningRules = DEFAULT_CLEANING) -> Column:
    if not rules.drop_non_products:
        return F.lit(True)
    code = F.col("StockCode")
    blocked = F.upper(strip_unicode(code)).isin(list(rules.blocklist))
    return F.coalesce(has_unicode_digit(code) & ~blocked, F.lit(False))


def rule_passes(rules: CleaningRules = DEFAULT_CLEANING) -> dict[str, Column]:
    """Each rule as a predicate that is true for the lines it keeps."""
    return {
        "missing_keys": has_keys(),
        "cancellations": not_cancelled(),
        "non_positive": positive_sale(),
        "non_product": is_product(rules),
    }


def drop_missing_keys(lines: DataFrame) -> DataFrame:
    return lines.where(has_keys())


def drop_cancellations(lines: DataFrame) -> DataFrame:
    return lines.where(not_cancelled())


def keep_positive_sales(lines: DataFrame) -> DataFrame:
    return lines.where(sold())


def drop_non_product_codes(lines: DataFrame, rules: CleaningRules = DEFAULT_CLEANING) -> DataFrame:
    return lines.where(is_product(rules))


def clean_predicate(rules: CleaningRules = DEFAULT_CLEANING) -> Column:
    keep = F.lit(True)
    for predicate in rule_passes(rules).values():
        keep = keep & predicate
    return keep


def clean_transactions(lines: DataFrame, rules: CleaningRules = DEFAULT_CLEANING) -> DataFrame:
    """Lines that pass all four rules; the result does not depend on rule order."""
    return lines.where(has_keys() & sold()).where(clean_predicate(rules))


def rejection_reason(rules: CleaningRules = DEFAULT_CLEANING) -> Column:
    """Name of the first rule a line fails, or null for a clean line."""
    reason = F.lit(None).cast("string")
    for name, predicate in reversed(list(rule_passes(rules).items())):
        reason = F.when(~predicate, F.lit(name)).otherwise(reason)
    return reason


def quarantine_transactions(lines: DataFrame, rules: CleaningRules = DEFAULT_CLEANING) -> DataFrame:
    """Every rejected line, all columns kept, with the first rule it fails as ``reason``."""
    return lines.withColumn("reason", rejection_reason(rules)).where(F.col("reason").isNotNull())


def cleaning_funnel(lines: DataFrame, rules: CleaningRules = DEFAULT_CLEANING) -> DataFrame:
    """Rows left and removed after each rule, in rule order, from one aggregate.

    Columns: step int, rule string, rows_left bigint, removed bigint.
    """
    passes = rule_passes(rules)
    survivors = []
    cumulative = F.lit(True)
    for name in RULES:
        cumulative = cumulative & passes[name]
        survivors.append(F.count_if(cumulative).alias(name))
    counts = lines.agg(F.count(F.lit(1)).alias("loaded"), *survivors)
    names = ("loaded",) + RULES
    stacked = ", ".join(f"{i}, '{name}', {name}" for i, name in enumerate(names))
    long = counts.selectExpr(f"stack({len(names)}, {stacked}) as (step, rule, rows_left)")
    previous = F.lag("rows_left", 1).over(_step_order())
    return long.select(
        F.col("step").cast("int").alias("step"),
        F.col("rule"),
        F.col("rows_left").cast("bigint").alias("rows_left"),
        F.coalesce(previous - F.col("rows_left"), F.lit(0)).cast("bigint").alias("removed"),
    )


def _step_order():
    from pyspark.sql import Window

    # Five rows from a one-row aggregate, so an unpartitioned window is cheap here.
    return Window.orderBy("step")


# Equivalent DuckDB SQL, used by the tests, for the cleaning rules over a table named retail_lines.
BLOCKLIST_SQL = ", ".join(f"'{code}'" for code in DEFAULT_CLEANING.blocklist)
UNICODE_SPACE_CLASS = r"[\t\n\x0b\f\r\x85\p{Z}]"
HAS_KEYS_SQL = "(StockCode IS NOT NULL AND InvoiceDate IS NOT NULL)"
NOT_CANCELLED_SQL = "(NOT coalesce(starts_with(Invoice, 'C'), false))"
POSITIVE_SQL = "(coalesce(Quantity > 0 AND Price > 0, false))"
IS_PRODUCT_SQL = (
    rf"(coalesce(regexp_matches(StockCode, '\p{{Nd}}') AND "
    rf"upper(regexp_replace(StockCode, '^{UNICODE_SPACE_CLASS}+|{UNICODE_SPACE_CLASS}+$', '', 'g')) "
    rf"NOT IN ({BLOCKLIST_SQL}), false))"
)
CLEAN_PREDICATE_SQL = f"({HAS_KEYS_SQL} AND {NOT_CANCELLED_SQL} AND {POSITIVE_SQL} AND {IS_PRODUCT_SQL})"
CLEANED_LINES_SQL = (
    "SELECT Invoice, StockCode, Quantity, InvoiceDate, Price FROM retail_lines "
    f"WHERE {CLEAN_PREDICATE_SQL}"
)
LINES_WITH_KEYS_SQL = (
    f"SELECT Invoice, StockCode, Quantity, InvoiceDate, Price FROM retail_lines WHERE {HAS_KEYS_SQL}"
)
UNCANCELLED_LINES_SQL = (
    f"SELECT Invoice, StockCode, Quantity, InvoiceDate, Price FROM retail_lines WHERE {NOT_CANCELLED_SQL}"
)
POSITIVE_LINES_SQL = (
    f"SELECT Invoice, StockCode, Quantity, InvoiceDate, Price FROM retail_lines WHERE {POSITIVE_SQL}"
)
PRODUCT_LINES_SQL = (
    f"SELECT Invoice, StockCode, Quantity, InvoiceDate, Price FROM retail_lines WHERE {IS_PRODUCT_SQL}"
)
CLEANING_FUNNEL_SQL = f"""
WITH c AS (
  SELECT count(*) AS loaded,
         count(*) FILTER (WHERE {HAS_KEYS_SQL}) AS r1,
         count(*) FILTER (WHERE {HAS_KEYS_SQL} AND {NOT_CANCELLED_SQL}) AS r2,
         count(*) FILTER (WHERE {HAS_KEYS_SQL} AND {NOT_CANCELLED_SQL} AND {POSITIVE_SQL}) AS r3,
         count(*) FILTER (WHERE {CLEAN_PREDICATE_SQL}) AS r4
  FROM retail_lines
)
SELECT 0::INT AS step, 'loaded' AS rule, loaded::BIGINT AS rows_left, 0::BIGINT AS removed FROM c
UNION ALL SELECT 1, 'missing_keys', r1, loaded - r1 FROM c
UNION ALL SELECT 2, 'cancellations', r2, r1 - r2 FROM c
UNION ALL SELECT 3, 'non_positive', r3, r2 - r3 FROM c
UNION ALL SELECT 4, 'non_product', r4, r3 - r4 FROM c
"""
QUARANTINED_LINES_SQL = f"""
SELECT Invoice, StockCode, Description, Quantity, InvoiceDate, Price, CustomerID, Country,
       CASE WHEN NOT {HAS_KEYS_SQL} THEN 'missing_keys'
            WHEN NOT {NOT_CANCELLED_SQL} THEN 'cancellations'
            WHEN NOT {POSITIVE_SQL} THEN 'non_positive'
            ELSE 'non_product' END AS reason
FROM retail_lines WHERE NOT {CLEAN_PREDICATE_SQL}
"""
