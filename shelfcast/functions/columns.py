"""Reusable column expressions.

All of these compile to JVM expressions inside whole-stage code generation;
none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_unicode(c: Column) -> Column:
    """Remove leading and trailing white space, Unicode spaces included.

    Spark's ``trim`` only strips ASCII spaces, so this uses a Java regex with
    the UNICODE_CHARACTER_CLASS flag.
    """
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def has_unicode_digit(c: Column) -> Column:
    """True when the string holds any Unicode decimal digit (full-width digits count)."""
    return c.rlike(r"\p{Nd}")


def week_start(ts: Column) -> Column:
    """Monday on or before the timestamp's date."""
    return F.trunc(F.to_date(ts), "week")


def pinball(actual: Column, pred: Column, level: float) -> Column:
    """Pinball loss max(q*d, (q-1)*d) with d = actual - pred; null when pred is null."""
    d = actual - pred
    return F.greatest(F.lit(level) * d, F.lit(level - 1.0) * d)


def nearest_level(cr: Column, levels: tuple[float, ...]) -> Column:
    """The level nearest to ``cr``; on an exact tie of distances the first listed wins.

    Distances are compared in double precision. The struct (distance, position,
    level) orders first by distance and then by list position.
    """
    candidates = [
        F.struct(F.abs(F.lit(q) - cr).alias("d"), F.lit(i).alias("i"), F.lit(q).alias("q"))
        for i, q in enumerate(levels)
    ]
    return F.when(cr.isNull(), F.lit(None).cast("double")).otherwise(
        F.array_min(F.array(*candidates)).getField("q")
    )


def clipped_order(forecast: Column, round_orders: bool = True) -> Column:
    """Order quantity from a forecast: clipped below at 0, optionally rounded half to even.

    A null forecast gives a null order (``greatest`` alone would turn it into 0).
    """
    clipped = F.greatest(forecast, F.lit(0.0))
    value = F.rint(clipped) if round_orders else clipped
    return F.when(forecast.isNull(), F.lit(None).cast("double")).otherwise(value)


def realized_cost(actual: Column, order: Column, cu: Column, co: Column) -> Column:
    """cu * shortfall + co * excess for one week; null when the order is null."""
    a = actual.cast("double")
    cost = cu * F.greatest(a - order, F.lit(0.0)) + co * F.greatest(order - a, F.lit(0.0))
    return F.when(order.isNull(), F.lit(None).cast("double")).otherwise(cost)


def safe_pct(num: Column, den: Column) -> Column:
    """100 * num / den, or 0 when den is 0 (null stays null)."""
    return F.when(den.isNull() | num.isNull(), F.lit(None).cast("double")).otherwise(
        F.coalesce(F.try_divide(F.lit(100.0) * num, den), F.lit(0.0))
    )
