"""Distribution profile of sparse weekly demand (weeks without a sale are absent, not zero).

Exact quantiles use Spark's ``percentile``, whose buffer is a map from distinct
value to count: demand is integer-valued, so partial aggregation keeps it small
on every map task. ``approx_demand_quantiles`` is the bounded-memory sketch for
columns with many distinct values. Scalars such as the IQR fence or the
histogram range reach the row-level work as scalar subqueries, so no table is
joined to a one-row aggregate by a cross join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEMAND_LEVELS: tuple[float, ...] = (0.5, 0.9, 0.95, 0.99, 0.999)
APPROX_LEVELS: tuple[float, ...] = (0.25, 0.5, 0.75, 0.9, 0.95, 0.99, 0.999)
HISTOGRAM_BINS = 100


def distinct_demand(weekly: DataFrame) -> DataFrame:
    """weekly_sales with full-row copies counted once."""
    return weekly.select("stock_code", "week_start_date", "demand").dropDuplicates()


def _levels_array(levels: tuple[float, ...]):
    return F.array(*[F.lit(q) for q in levels])


def demand_moments(weekly: DataFrame) -> DataFrame:
    """n, mean, median, sample std, min, max, population skewness and mean/median."""
    d = F.col("demand")
    stats = distinct_demand(weekly).agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.avg(d).alias("mean"),
        F.percentile(d, F.lit(0.5)).alias("median"),
        F.stddev_samp(d).alias("std"),
        F.min(d).cast("bigint").alias("min"),
        F.max(d).cast("bigint").alias("max"),
        F.skewness(d).alias("skewness"),
    )
    return stats.withColumn("mean_over_median", F.try_divide(F.col("mean"), F.col("median")))


def demand_quantiles(weekly: DataFrame, levels: tuple[float, ...] = DEMAND_LEVELS) -> DataFrame:
    """One row per level with the interpolated quantile of demand."""
    q = distinct_demand(weekly).agg(F.percentile("demand", _levels_array(levels)).alias("v"))
    return q.select(
        F.posexplode(F.arrays_zip(_levels_array(levels).alias("level"), F.col("v").alias("value")))
    ).select(F.col("col.level").alias("level"), F.col("col.value").alias("value"))


def _fence(rows: DataFrame):
    """Scalar subquery: the upper Tukey fence q3 + 1.5*(q3 - q1)."""
    q = rows.agg(F.percentile("demand", F.array(F.lit(0.25), F.lit(0.75))).alias("q"))
    return q.select(F.col("q")[1] + 1.5 * (F.col("q")[1] - F.col("q")[0])).scalar()


def iqr_outliers(weekly: DataFrame) -> DataFrame:
    """Upper Tukey fence q3 + 1.5*IQR and the rows strictly above it; nothing is capped."""
    rows = distinct_demand(weekly)
    stats = rows.agg(
        F.percentile("demand", F.array(F.lit(0.25), F.lit(0.75))).alias("q"),
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.count_if(F.col("demand") > _fence(rows)).cast("bigint").alias("n_above"),
    )
    q1, q3 = F.col("q")[0], F.col("q")[1]
    return stats.select(
        q1.alias("q1"),
        q3.alias("q3"),
        (q3 - q1).alias("iqr"),
        (q3 + 1.5 * (q3 - q1)).alias("fence"),
        "n",
        "n_above",
        F.try_divide(100.0 * F.col("n_above"), F.col("n")).alias("pct_above"),
    )


def _scaled(rows: DataFrame) -> DataFrame:
    d = F.col("demand").cast("double")
    return rows.select(
        F.explode(
            F.array(
                F.struct(F.lit("raw").alias("scale"), d.alias("x")),
                F.struct(F.lit("log1p").alias("scale"), F.log(F.lit(1.0) + d).alias("x")),
            )
        ).alias("s")
    ).select("s.scale", "s.x")


def demand_histogram(weekly: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Equal-width histograms on the raw and log(1+x) scales, empty bins kept.

    Bin b covers [lo + (b-1)w, lo + bw); the last bin also holds the maximum.
    When all values are equal the range is widened by 0.5 on each side.
    """
    scaled = _scaled(distinct_demand(weekly))
    ranges = (
        scaled.groupBy("scale")
        .agg(F.min("x").alias("mn"), F.max("x").alias("mx"))
        .select(
            "scale",
            F.when(F.col("mn") == F.col("mx"), F.col("mn") - 0.5).otherwise(F.col("mn")).alias("lo"),
            F.when(F.col("mn") == F.col("mx"), F.col("mx") + 0.5).otherwise(F.col("mx")).alias("hi"),
        )
        .withColumn("w", (F.col("hi") - F.col("lo")) / bins)
    )
    # Two rows (one per scale), so the join below is broadcast by construction.
    with_range = scaled.join(F.broadcast(ranges), "scale")
    raw_bin = F.floor((F.col("x") - F.col("lo")) / F.col("w")).cast("int") + 1
    edge_lo = F.col("lo") + (F.col("b0") - 1) * F.col("w")
    edge_hi = F.col("lo") + F.col("b0") * F.col("w")
    binned = (
        with_range.withColumn("b0", raw_bin)
        .withColumn(
            "b1",
            F.when(F.col("x") < edge_lo, F.col("b0") - 1)
            .when(F.col("x") >= edge_hi, F.col("b0") + 1)
            .otherwise(F.col("b0")),
        )
        .withColumn("bin", F.least(F.greatest(F.col("b1"), F.lit(1)), F.lit(bins)))
    )
    counts = binned.groupBy("scale", "bin").agg(F.count(F.lit(1)).alias("n"))
    grid = ranges.select("scale", "lo", "w", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return (
        grid.join(counts, ["scale", "bin"], "left")
        .select(
            "scale",
            "bin",
            (F.col("lo") + (F.col("bin") - 1) * F.col("w")).alias("bin_lo"),
            (F.col("lo") + F.col("bin") * F.col("w")).alias("bin_hi"),
            F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
        )
    )


def approx_demand_quantiles(
    weekly: DataFrame, levels: tuple[float, ...] = APPROX_LEVELS, accuracy: int = 10000
) -> DataFrame:
    """Sketch quantiles (Greenwald-Khanna); each value is an input value with rank error
    at most n/accuracy, and the sketch has bounded size on every task."""
    q = distinct_demand(weekly).agg(
        F.percentile_approx("demand", _levels_array(levels), accuracy).alias("v")
    )
    return q.select(
        F.explode(F.arrays_zip(_levels_array(levels).alias("level"), F.col("v").alias("value")))
    ).select(F.col("col.level").alias("level"), F.col("col.value").cast("bigint").alias("value"))


def profile_table(weekly: DataFrame) -> DataFrame:
    """All profile statistics as (stat, value) rows, from one aggregate plus the fence subquery."""
    rows = distinct_demand(weekly)
    d = F.col("demand")
    levels = DEMAND_LEVELS + (0.25, 0.75)
    wide = rows.agg(
        F.count(F.lit(1)).alias("count"),
        F.avg(d).alias("mean"),
        F.percentile(d, F.lit(0.5)).alias("median"),
        F.stddev_samp(d).alias("std"),
        F.min(d).alias("min"),
        F.max(d).alias("max"),
        F.skewness(d).alias("skewness"),
        F.percentile(d, _levels_array(levels)).alias("q"),
        F.count_if(d > _fence(rows)).alias("n_above"),
    )
    q = F.col("q")
    stats = [
        ("count", F.col("count")),
        ("mean", F.col("mean")),
        ("median", F.col("median")),
        ("std", F.col("std")),
        ("min", F.col("min")),
        ("max", F.col("max")),
        ("skewness", F.col("skewness")),
        ("mean_over_median", F.try_divide(F.col("mean"), F.col("median"))),
        ("p50", q[0]),
        ("p90", q[1]),
        ("p95", q[2]),
        ("p99", q[3]),
        ("p99_9", q[4]),
        ("q1", q[5]),
        ("q3", q[6]),
        ("fence", q[6] + 1.5 * (q[6] - q[5])),
        ("n_above", F.col("n_above")),
        ("pct_above", F.try_divide(100.0 * F.col("n_above"), F.col("count"))),
    ]
    rows_array = F.array(*[F.struct(F.lit(n).alias("stat"), v.cast("double").alias("value")) for n, v in stats])
    return wide.select(F.inline(rows_array))


# Equivalent DuckDB SQL, used by the tests, over weekly_sales. Skewness uses central moments, since
# DuckDB's skewness() is sample-corrected while the population form is wanted.
DISTINCT_DEMAND_SQL = "SELECT DISTINCT stock_code, week_start_date, demand FROM weekly_sales"
DEMAND_MOMENTS_SQL = f"""
WITH d AS ({DISTINCT_DEMAND_SQL}),
m AS (SELECT avg(demand) AS mu FROM d),
s AS (
  SELECT CAST(count(*) AS BIGINT) AS n, avg(demand) AS mean, quantile_cont(demand, 0.5) AS median,
         stddev_samp(demand) AS std, CAST(min(demand) AS BIGINT) AS min, CAST(max(demand) AS BIGINT) AS max,
         avg(power(demand - (SELECT mu FROM m), 3)) / power(avg(power(demand - (SELECT mu FROM m), 2)), 1.5)
           AS skewness
  FROM d)
SELECT n, mean, median, std, min, max, skewness, mean / median AS mean_over_median FROM s
"""
DEMAND_QUANTILES_SQL = f"""
WITH d AS ({DISTINCT_DEMAND_SQL}),
q AS (SELECT quantile_cont(demand, [0.5, 0.9, 0.95, 0.99, 0.999]) AS v FROM d)
SELECT CAST(l.level AS DOUBLE) AS level, q.v[l.i] AS value
FROM q, (VALUES (1, 0.5), (2, 0.9), (3, 0.95), (4, 0.99), (5, 0.999)) l(i, level)
"""
IQR_OUTLIERS_SQL = f"""
WITH d AS ({DISTINCT_DEMAND_SQL}),
q AS (SELECT quantile_cont(demand, 0.25) AS q1, quantile_cont(demand, 0.75) AS q3 FROM d),
f AS (SELECT q1, q3, q3 - q1 AS iqr, q3 + 1.5 * (q3 - q1) AS fence FROM q)
SELECT q1, q3, iqr, fence, CAST((SELECT count(*) FROM d) AS BIGINT) AS n,
       CAST((SELECT count(*) FROM d WHERE demand > f.fence) AS BIGINT) AS n_above,
       100.0 * (SELECT count(*) FROM d WHERE demand > f.fence) / (SELECT count(*) FROM d) AS pct_above
FROM f
"""
DEMAND_HISTOGRAM_SQL = f"""
WITH d AS ({DISTINCT_DEMAND_SQL}),
s AS (SELECT 'raw' AS scale, CAST(demand AS DOUBLE) AS x FROM d
      UNION ALL SELECT 'log1p', ln(1.0 + CAST(demand AS DOUBLE)) FROM d),
r0 AS (SELECT scale, min(x) AS mn, max(x) AS mx FROM s GROUP BY 1),
r AS (SELECT scale, CASE WHEN mn = mx THEN mn - 0.5 ELSE mn END AS lo,
             CASE WHEN mn = mx THEN mx + 0.5 ELSE mx END AS hi FROM r0),
rw AS (SELECT scale, lo, hi, (hi - lo) / 100 AS w FROM r),
b0 AS (SELECT s.scale, s.x, rw.lo, rw.w, CAST(floor((s.x - rw.lo) / rw.w) AS INT) + 1 AS b0
       FROM s JOIN rw USING (scale)),
b1 AS (SELECT scale, CASE WHEN x < lo + (b0 - 1) * w THEN b0 - 1 WHEN x >= lo + b0 * w THEN b0 + 1
                          ELSE b0 END AS b1 FROM b0),
c AS (SELECT scale, least(greatest(b1, 1), 100) AS bin, count(*) AS n FROM b1 GROUP BY 1, 2),
g AS (SELECT rw.scale, CAST(i AS INT) AS bin, rw.lo, rw.w FROM rw, range(1, 101) t(i))
SELECT g.scale, g.bin, g.lo + (g.bin - 1) * g.w AS bin_lo, g.lo + g.bin * g.w AS bin_hi,
       CAST(coalesce(c.n, 0) AS BIGINT) AS n
FROM g LEFT JOIN c ON g.scale = c.scale AND g.bin = c.bin
"""
PROFILE_TABLE_SQL = f"""
WITH d AS ({DISTINCT_DEMAND_SQL}),
m AS (SELECT avg(demand) AS mu FROM d),
s AS (SELECT count(*) AS n, avg(demand) AS mean, quantile_cont(demand, 0.5) AS median, stddev_samp(demand) AS std,
             min(demand) AS mn, max(demand) AS mx,
             avg(power(demand - (SELECT mu FROM m), 3)) / power(avg(power(demand - (SELECT mu FROM m), 2)), 1.5) AS sk,
             quantile_cont(demand, [0.5, 0.9, 0.95, 0.99, 0.999, 0.25, 0.75]) AS q FROM d),
f AS (SELECT q[7] + 1.5 * (q[7] - q[6]) AS fence FROM s),
a AS (SELECT count(*) AS n_above FROM d, f WHERE demand > f.fence)
SELECT stat, CAST(value AS DOUBLE) AS value FROM s, f, a, LATERAL (VALUES
  ('count', n), ('mean', mean), ('median', median), ('std', std), ('min', mn), ('max', mx), ('skewness', sk),
  ('mean_over_median', mean / median), ('p50', q[1]), ('p90', q[2]), ('p95', q[3]), ('p99', q[4]),
  ('p99_9', q[5]), ('q1', q[6]), ('q3', q[7]), ('fence', f.fence), ('n_above', a.n_above),
  ('pct_above', 100.0 * a.n_above / n)) v(stat, value)
"""
