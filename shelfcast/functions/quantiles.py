"""Exact quantiles of a large column, without one task that holds all of its values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


#: Up to this estimated size, all distinct values fit the buffer of one aggregate.
BUFFERED_BYTES = 32 << 20


def planned_bytes(df: DataFrame) -> int:
    """Spark's upper estimate of the size of ``df``, from its plan alone; no job runs."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def quantiles(values: DataFrame, column: str, probs: Sequence[float]) -> DataFrame:
    """One row with the interpolated quantiles ``q0``, ``q1``, ... of ``column``, in the way that suits its size."""
    if planned_bytes(values) > BUFFERED_BYTES:
        return exact_quantiles(values, column, probs)
    found = values.agg(F.percentile(column, F.array(*map(F.lit, probs))).alias("q"))
    return found.select(*[F.col("q")[i].alias(f"q{i}") for i in range(len(probs))])


def exact_quantiles(values: DataFrame, column: str, probs: Sequence[float]) -> DataFrame:
    """One row with the interpolated quantiles ``q0``, ``q1``, ... of ``column``; null without any value.

    They equal Spark's ``percentile``, whose buffer holds every distinct value. Here equal values are counted first. A
    histogram with bins of about 0.3 % then shows which bins hold the wanted ranks, and only their values are sorted.
    """
    x = F.col("x")
    counts = values.select(F.col(column).cast("double").alias("x")).where(x.isNotNull()).groupBy("x").agg(
        F.count(F.lit(1)).alias("n")
    )
    counts = counts.withColumn("bin", F.signum(x) * F.floor(F.log2(F.abs(x) + 1) * 256))
    # A few thousand rows, as the bins span the range of the values on a log scale.
    bins = counts.groupBy("bin").agg(F.sum("n").alias("held"))
    bins = bins.withColumns({
        "before": F.sum("held").over(Window.orderBy("bin")) - F.col("held"), "total": F.sum("held").over(Window.partitionBy()),
    })
    places = [(F.col("total") - 1) * F.lit(p) for p in probs]
    ranks = [f(place).cast("long") for place in places for f in (F.floor, F.ceil)]

    def holds(rank: Column, first: str, n: str) -> Column:
        return (rank >= F.col(first)) & (rank < F.col(first) + F.col(n))

    wanted = F.lit(False)
    for rank in ranks:
        wanted = wanted | holds(rank, "before", "held")
    # At most two bins per quantile, so broadcasting them is bounded.
    near = counts.join(F.broadcast(bins.where(wanted)), "bin")
    near = near.withColumn("first", F.col("before") + F.sum("n").over(Window.partitionBy("bin").orderBy("x")) - F.col("n"))
    found = near.agg(
        F.max("total").alias("total"), *[F.max(F.when(holds(r, "first", "n"), x)).alias(f"x{i}") for i, r in enumerate(ranks)]
    )
    quantiles = []
    for i, place in enumerate(places):
        low, high = F.col(f"x{2 * i}"), F.col(f"x{2 * i + 1}")
        between = (F.ceil(place) - place) * low + (place - F.floor(place)) * high
        quantiles.append(F.when(low == high, low).otherwise(between).alias(f"q{i}"))
    return found.select(*quantiles)
