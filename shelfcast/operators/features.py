"""Dense weekly panel, past-only features, chronological split and the trailing-quantile baseline.

Plan shape: weekly demand is grouped once by product; each group holds at most
one entry per calendar week, so the dense series is generated per product with
``sequence`` + ``explode`` instead of a products x calendar cross join. The
exploded rows keep the hash partitioning on ``stock_code``, so every window
below (lags, rolling stats, warm-up, trailing quantiles) runs without another
shuffle. Split cut-offs and the last panel week are global scalars.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.params import DEFAULT_FEATURES, QUANTILE_LEVELS, FeatureSpec, level_label
from shelfcast.sources.tables import work_root

FEATURE_COLUMNS: tuple[str, ...] = (
    "lag_1",
    "lag_2",
    "lag_3",
    "lag_4",
    "roll_mean_4",
    "roll_std_4",
    "woy",
    "month",
    "stock_code_cat",
)
# The product is the last feature: an index without order, which models test for membership in sets.
PRODUCT_COLUMN = FEATURE_COLUMNS[-1]


def by_product() -> Window:
    return Window.partitionBy("stock_code").orderBy("week_start_date")


def zero_fill_panel(weekly: DataFrame, zero_fill: bool = True, last_week: Column | None = None) -> DataFrame:
    """One row per code and Monday from the code's first week to ``last_week`` (by default the latest of all).

    Weeks without a row get demand 0, as do weeks after the latest one. Full-row copies in the input count once.
    With ``zero_fill`` off, the panel is the observed rows only.
    """
    rows = weekly.select("stock_code", "week_start_date", "demand")
    if not zero_fill:
        return rows.dropDuplicates()
    if last_week is None:
        last_week = rows.agg(F.max("week_start_date")).scalar()
    per_code = rows.groupBy("stock_code").agg(
        F.min("week_start_date").alias("first_week"),
        F.map_from_entries(F.collect_set(F.struct("week_start_date", "demand"))).alias("obs"),
    )
    weeks = F.sequence(F.col("first_week"), last_week, F.expr("INTERVAL 1 WEEK"))
    return per_code.select(
        "stock_code", "obs", F.explode(weeks).alias("week_start_date")
    ).select(
        "stock_code",
        "week_start_date",
        F.coalesce(F.element_at(F.col("obs"), F.col("week_start_date")), F.lit(0)).cast("bigint").alias("demand"),
    )


def lag_columns(spec: FeatureSpec = DEFAULT_FEATURES) -> list[Column]:
    w = by_product()
    return [F.lag("demand", k + spec.lead_time - 1).over(w).cast("double").alias(f"lag_{k}") for k in spec.lags]


def rolling_columns(spec: FeatureSpec = DEFAULT_FEATURES) -> list[Column]:
    """Mean and sample std of the latest rows that the lead time allows; null unless all exist."""
    window = spec.rolling_window
    frame = by_product().rowsBetween(-window - spec.lead_time + 1, -spec.lead_time)
    full = F.count("demand").over(frame) == window
    return [
        F.when(full, F.avg("demand").over(frame)).alias(f"roll_mean_{window}"),
        F.when(full, F.stddev_samp("demand").over(frame)).alias(f"roll_std_{window}"),
    ]


def calendar_columns() -> list[Column]:
    """ISO-8601 week number and calendar month of the week's Monday."""
    return [
        F.weekofyear("week_start_date").cast("int").alias("woy"),
        F.month("week_start_date").cast("int").alias("month"),
    ]


def lag_features(panel: DataFrame, spec: FeatureSpec = DEFAULT_FEATURES) -> DataFrame:
    return panel.select("stock_code", "week_start_date", "demand", *lag_columns(spec))


def rolling_features(panel: DataFrame, spec: FeatureSpec = DEFAULT_FEATURES) -> DataFrame:
    return panel.select("stock_code", "week_start_date", "demand", *rolling_columns(spec))


def calendar_features(panel: DataFrame) -> DataFrame:
    return panel.select("stock_code", "week_start_date", "demand", *calendar_columns())


def warmup_flag(spec: FeatureSpec = DEFAULT_FEATURES) -> Column:
    """True on rows that lack the full history of the longest lag or the rolling window."""
    need = max(max(spec.lags), spec.rolling_window)
    return F.row_number().over(by_product()) <= need


def drop_warmup(panel: DataFrame, spec: FeatureSpec = DEFAULT_FEATURES) -> DataFrame:
    """Panel rows with all previous weeks the features need (each code's first rows go)."""
    return panel.withColumn("_warm", warmup_flag(spec)).where(~F.col("_warm")).drop("_warm")


def warmup_report(panel: DataFrame, spec: FeatureSpec = DEFAULT_FEATURES) -> DataFrame:
    """One row: panel rows, dropped warm-up rows and kept rows."""
    flagged = panel.withColumn("_warm", warmup_flag(spec))
    return flagged.agg(
        F.count(F.lit(1)).cast("bigint").alias("n_panel"),
        F.count_if(F.col("_warm")).cast("bigint").alias("n_dropped"),
        F.count_if(~F.col("_warm")).cast("bigint").alias("n_kept"),
    )


def encode_product(weekly: DataFrame) -> DataFrame:
    """Dense 0-based index of each distinct code in binary (code point) order.

    Distributed: codes are range-partitioned and sorted, each row gets its
    position inside its partition, and partition offsets come from per-partition
    counts (one row per partition). The tagged codes are checkpointed so the
    range boundaries cannot change between the count and the final pass.
    """
    work_root(weekly.sparkSession)
    codes = weekly.select("stock_code").distinct()
    tagged = (
        codes.repartitionByRange("stock_code")
        .sortWithinPartitions("stock_code")
        .withColumn("_id", F.monotonically_increasing_id())
        .checkpoint()
    )
    part = F.shiftright(F.col("_id"), 33)
    local = F.col("_id").bitwiseAND(F.lit((1 << 33) - 1))
    counts = tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition, so this unpartitioned running sum is tiny.
    offsets = counts.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    return (
        tagged.withColumn("_part", part)
        .withColumn("_local", local)
        .join(F.broadcast(offsets), "_part")
        .select("stock_code", (F.col("_offset") + F.col("_local")).cast("int").alias("stock_code_cat"))
    )


def history_features(
    weekly: DataFrame, spec: FeatureSpec = DEFAULT_FEATURES, last_week: Column | None = None
) -> DataFrame:
    """Past-only features for every panel row with a full history, without the product index."""
    feats = zero_fill_panel(weekly, spec.zero_fill, last_week).select(
        "stock_code",
        "week_start_date",
        "demand",
        *lag_columns(spec),
        *rolling_columns(spec),
        *calendar_columns(),
        warmup_flag(spec).alias("_warm"),
    )
    return feats.where(~F.col("_warm")).drop("_warm")


def feature_table(
    weekly: DataFrame,
    spec: FeatureSpec = DEFAULT_FEATURES,
    codes: DataFrame | None = None,
    last_week: Column | None = None,
) -> DataFrame:
    """:func:`history_features` with the product index ``stock_code_cat``.

    ``codes`` is the index (from :func:`encode_product`); it is built from
    ``weekly`` when not given.
    """
    index = codes if codes is not None else encode_product(weekly)
    feats = history_features(weekly, spec, last_week)
    return feats.join(index, "stock_code", "left").select(*feats.columns, "stock_code_cat")


def split_cutoffs(rows: DataFrame, spec: FeatureSpec = DEFAULT_FEATURES):
    """(first test week, first valid week) from the distinct weeks of ``rows``.

    Fails when there are fewer than test + valid + 1 distinct weeks, since the
    training split would be empty.
    """
    need = spec.test_weeks + spec.valid_weeks + 1
    weeks = [
        r[0]
        for r in rows.select("week_start_date").distinct().orderBy(F.desc("week_start_date")).limit(need).collect()
    ]
    if len(weeks) < need:
        raise ValueError(
            f"the chronological split needs at least {need} distinct weeks with full feature history, "
            f"found {len(weeks)}"
        )
    return weeks[spec.test_weeks - 1], weeks[spec.test_weeks + spec.valid_weeks - 1]


def with_split(rows: DataFrame, spec: FeatureSpec = DEFAULT_FEATURES) -> DataFrame:
    """Adds ``split``: the latest test weeks 'test', the valid weeks before 'valid', the rest 'train'."""
    test_start, valid_start = split_cutoffs(rows, spec)
    week = F.col("week_start_date")
    return rows.withColumn(
        "split",
        F.when(week >= F.lit(test_start), "test").when(week >= F.lit(valid_start), "valid").otherwise("train"),
    )


def time_split(features: DataFrame, spec: FeatureSpec = DEFAULT_FEATURES) -> DataFrame:
    return with_split(features, spec).select("stock_code", "week_start_date", "split")


def split_summary(features: DataFrame, spec: FeatureSpec = DEFAULT_FEATURES) -> DataFrame:
    """Row count and week range per split, in the order train, valid, test."""
    order = F.create_map(F.lit("train"), F.lit(0), F.lit("valid"), F.lit(1), F.lit("test"), F.lit(2))
    return (
        with_split(features, spec)
        .groupBy("split")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("n_rows"),
            F.min("week_start_date").alias("first_week"),
            F.max("week_start_date").alias("last_week"),
        )
        .orderBy(order[F.col("split")])
    )


def latest_weeks_start(rows: DataFrame, n: int):
    """Scalar subquery: the earliest of the ``n`` latest distinct weeks of ``rows``."""
    latest = rows.select("week_start_date").distinct().orderBy(F.desc("week_start_date")).limit(n)
    return latest.agg(F.min("week_start_date")).scalar()


def trailing_quantile_forecast(
    weekly: DataFrame,
    spec: FeatureSpec = DEFAULT_FEATURES,
    levels: tuple[float, ...] = QUANTILE_LEVELS,
) -> DataFrame:
    """Empirical quantiles of each code's previous ``trailing_weeks`` panel rows, for the test weeks.

    The panel is built from ``weekly`` as in :func:`zero_fill_panel`. Quantiles
    are interpolated at position (n-1)*q and rounded to 6 decimals; null without
    an earlier row. Earlier test weeks count as history (one-step-ahead).
    A dense panel holds every Monday up to the last week, so the test window
    starts ``test_weeks - 1`` weeks before it; no second pass over the panel is needed.
    """
    panel = zero_fill_panel(weekly, spec.zero_fill)
    frame = by_product().rowsBetween(-spec.trailing_weeks, -1)
    levels_array = F.array(*[F.lit(q) for q in levels])
    with_q = panel.select(
        "stock_code",
        "week_start_date",
        F.col("demand").alias("actual"),
        F.percentile("demand", levels_array).over(frame).alias("_q"),
    )
    if spec.zero_fill:
        last_week = weekly.agg(F.max("week_start_date")).scalar()
        test_start = F.date_sub(last_week, 7 * (spec.test_weeks - 1))
    else:
        test_start = latest_weeks_start(panel, spec.test_weeks)
    return with_q.where(F.col("week_start_date") >= test_start).select(
        "stock_code",
        "week_start_date",
        "actual",
        *[F.round(F.col("_q")[i], 6).alias(level_label(q)) for i, q in enumerate(levels)],
    )


# Equivalent DuckDB SQL, used by the tests, over weekly_sales.
PANEL_SQL = """
WITH d AS (SELECT DISTINCT stock_code, week_start_date, demand FROM weekly_sales),
f AS (SELECT stock_code, min(week_start_date) AS first_week FROM d GROUP BY 1),
g AS (SELECT f.stock_code, CAST(w.week AS DATE) AS week_start_date
      FROM f, LATERAL (SELECT unnest(generate_series(f.first_week::TIMESTAMP,
                       (SELECT max(week_start_date) FROM d)::TIMESTAMP, INTERVAL 7 DAY)) AS week) w)
SELECT g.stock_code, g.week_start_date, CAST(coalesce(d.demand, 0) AS BIGINT) AS demand
FROM g LEFT JOIN d ON g.stock_code = d.stock_code AND g.week_start_date = d.week_start_date
"""
LAG_FEATURES_SQL = f"""
WITH p AS ({PANEL_SQL})
SELECT stock_code, week_start_date, demand,
  CAST(lag(demand, 1) OVER w AS DOUBLE) AS lag_1, CAST(lag(demand, 2) OVER w AS DOUBLE) AS lag_2,
  CAST(lag(demand, 3) OVER w AS DOUBLE) AS lag_3, CAST(lag(demand, 4) OVER w AS DOUBLE) AS lag_4
FROM p WINDOW w AS (PARTITION BY stock_code ORDER BY week_start_date)
"""
ROLLING_FEATURES_SQL = f"""
WITH p AS ({PANEL_SQL})
SELECT stock_code, week_start_date, demand,
  CASE WHEN count(demand) OVER w = 4 THEN avg(demand) OVER w END AS roll_mean_4,
  CASE WHEN count(demand) OVER w = 4 THEN stddev_samp(demand) OVER w END AS roll_std_4
FROM p WINDOW w AS (PARTITION BY stock_code ORDER BY week_start_date ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING)
"""
CALENDAR_FEATURES_SQL = f"""
WITH p AS ({PANEL_SQL})
SELECT stock_code, week_start_date, demand, CAST(weekofyear(week_start_date) AS INT) AS woy,
       CAST(month(week_start_date) AS INT) AS month
FROM p
"""
PRODUCT_INDEX_SQL = """
SELECT stock_code, CAST(row_number() OVER (ORDER BY stock_code) - 1 AS INT) AS stock_code_cat
FROM (SELECT DISTINCT stock_code FROM weekly_sales)
"""
WARM_PANEL_SQL = f"""
WITH p AS ({PANEL_SQL})
SELECT stock_code, week_start_date, demand FROM p
QUALIFY row_number() OVER (PARTITION BY stock_code ORDER BY week_start_date) > 4
"""
FEATURE_TABLE_SQL = f"""
WITH p AS ({PANEL_SQL}),
f AS (
  SELECT stock_code, week_start_date, demand,
    CAST(lag(demand, 1) OVER w AS DOUBLE) AS lag_1, CAST(lag(demand, 2) OVER w AS DOUBLE) AS lag_2,
    CAST(lag(demand, 3) OVER w AS DOUBLE) AS lag_3, CAST(lag(demand, 4) OVER w AS DOUBLE) AS lag_4,
    CASE WHEN count(demand) OVER r = 4 THEN avg(demand) OVER r END AS roll_mean_4,
    CASE WHEN count(demand) OVER r = 4 THEN stddev_samp(demand) OVER r END AS roll_std_4,
    CAST(weekofyear(week_start_date) AS INT) AS woy, CAST(month(week_start_date) AS INT) AS month,
    row_number() OVER w AS rn
  FROM p
  WINDOW w AS (PARTITION BY stock_code ORDER BY week_start_date),
         r AS (PARTITION BY stock_code ORDER BY week_start_date ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING))
SELECT f.stock_code, week_start_date, demand, lag_1, lag_2, lag_3, lag_4, roll_mean_4, roll_std_4, woy, month,
       i.stock_code_cat
FROM f JOIN ({PRODUCT_INDEX_SQL}) i USING (stock_code) WHERE rn > 4
"""
TIME_SPLIT_SQL = f"""
WITH f AS ({WARM_PANEL_SQL}),
w AS (SELECT week_start_date, row_number() OVER (ORDER BY week_start_date DESC) AS k
      FROM (SELECT DISTINCT week_start_date FROM f)),
c AS (SELECT max(week_start_date) FILTER (WHERE k = 12) AS test_start,
             max(week_start_date) FILTER (WHERE k = 20) AS valid_start FROM w)
SELECT stock_code, week_start_date,
       CASE WHEN week_start_date >= test_start THEN 'test'
            WHEN week_start_date >= valid_start THEN 'valid' ELSE 'train' END AS split
FROM f, c
"""
SPLIT_SUMMARY_SQL = f"""
SELECT split, CAST(count(*) AS BIGINT) AS n_rows, min(week_start_date) AS first_week,
       max(week_start_date) AS last_week
FROM ({TIME_SPLIT_SQL}) GROUP BY 1
"""
TRAILING_FORECAST_SQL = f"""
WITH p AS ({PANEL_SQL}),
t AS (SELECT min(week_start_date) AS test_start FROM
      (SELECT DISTINCT week_start_date FROM p ORDER BY 1 DESC LIMIT 12)),
q AS (
  SELECT stock_code, week_start_date, demand AS actual,
    quantile_cont(demand, [0.333, 0.5, 0.667, 0.818, 0.9]) OVER (PARTITION BY stock_code ORDER BY week_start_date
      ROWS BETWEEN 26 PRECEDING AND 1 PRECEDING) AS v
  FROM p)
SELECT stock_code, week_start_date, actual, round(v[1], 6) AS p33, round(v[2], 6) AS p50,
       round(v[3], 6) AS p67, round(v[4], 6) AS p82, round(v[5], 6) AS p90
FROM q, t WHERE week_start_date >= t.test_start
"""
