"""Products whose sales are split over several spellings of one code.

Demand groups by the raw code, so ``15044a``, ``15044A`` and ``15044A `` are three products. Each may be too short-lived
for the history filter although together they are not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.columns import strip_unicode
from shelfcast.operators.cleaning import CLEAN_PREDICATE_SQL, UNICODE_SPACE_CLASS
from shelfcast.params import DEFAULT_CLEANING

# The full-width forms of the printable ASCII characters, in the same order.
FULL_WIDTH = "".join(map(chr, range(0xFF01, 0xFF5F)))
ASCII = "".join(map(chr, range(0x21, 0x7F)))


def product_code(code: Column) -> Column:
    """The code without full-width characters, outer white space and lower case."""
    return F.upper(strip_unicode(F.translate(code, FULL_WIDTH, ASCII)))


def code_spellings(weekly: DataFrame, min_weeks: int = DEFAULT_CLEANING.min_weeks) -> DataFrame:
    """Every raw code that shares its product code with another, with its own and their common history.

    ``weekly`` has demand, price sum and line count per code and week (:func:`demand.weekly_lines`).
    """
    weekly = weekly.withColumn("product_code", product_code(F.col("stock_code")))
    spellings = weekly.groupBy("product_code", "stock_code").agg(
        F.sum("demand").cast("bigint").alias("demand"),
        (F.sum("price_sum") / F.sum("n_lines")).alias("unit_price"),
        F.count(F.lit(1)).alias("n_weeks"),
    )
    together = (
        weekly.groupBy("product_code", "week_start_date").agg(F.min("stock_code").alias("a"), F.max("stock_code").alias("b"))
        .groupBy("product_code")
        .agg(F.count(F.lit(1)).alias("weeks_together"), F.min("a").alias("a"), F.max("b").alias("b"))
        .where("a != b")
    )
    return spellings.join(together, "product_code").select(
        "stock_code",
        "product_code",
        "demand",
        "unit_price",
        "n_weeks",
        (F.col("n_weeks") >= min_weeks).alias("kept"),
        "weeks_together",
        (F.col("weeks_together") >= min_weeks).alias("kept_together"),
    )


# Equivalent DuckDB SQL, used by the tests, over retail_lines.
CODE_SPELLINGS_SQL = f"""
WITH l AS (
  SELECT StockCode AS stock_code, Quantity, Price, date_trunc('week', InvoiceDate) AS week,
         upper(regexp_replace(translate(StockCode, '{FULL_WIDTH}', '{ASCII.replace("'", "''")}'),
                              '^{UNICODE_SPACE_CLASS}+|{UNICODE_SPACE_CLASS}+$', '', 'g')) AS product_code
  FROM retail_lines WHERE {CLEAN_PREDICATE_SQL}),
s AS (
  SELECT stock_code, product_code, CAST(sum(Quantity) AS BIGINT) AS demand, avg(Price) AS unit_price,
         count(DISTINCT week) AS n_weeks
  FROM l GROUP BY ALL),
t AS (
  SELECT product_code, count(DISTINCT week) AS weeks_together FROM l GROUP BY 1 HAVING count(DISTINCT stock_code) > 1)
SELECT stock_code, product_code, demand, unit_price, n_weeks, n_weeks >= 20 AS kept, weeks_together,
       weeks_together >= 20 AS kept_together
FROM s JOIN t USING (product_code)
"""
