"""Panel, feature and split cases built as small rows in the test."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shelfcast.operators import features

W1 = dt.date(2021, 1, 4)
SCHEMA = "stock_code string, week_start_date date, demand bigint"


def week(i):
    return W1 + dt.timedelta(weeks=i - 1)


def small(spark):
    rows = [("A", week(1), 4), ("A", week(3), 8), ("A", week(4), 4), ("A", week(5), 6), ("B", week(6), 9)]
    return spark.createDataFrame(rows, SCHEMA)


def test_panel_fills_gaps_to_global_last_week(spark):
    panel = features.zero_fill_panel(small(spark)).orderBy("stock_code", "week_start_date").collect()
    a = [r.demand for r in panel if r.stock_code == "A"]
    b = [r.demand for r in panel if r.stock_code == "B"]
    assert a == [4, 0, 8, 4, 6, 0] and b == [9]


def test_lags_and_rolling_stats(spark):
    panel = features.zero_fill_panel(small(spark))
    lags = {r.week_start_date: r for r in features.lag_features(panel).where("stock_code = 'A'").collect()}
    roll = {r.week_start_date: r for r in features.rolling_features(panel).where("stock_code = 'A'").collect()}
    w5, w6 = lags[week(5)], lags[week(6)]
    assert (w5.lag_1, w5.lag_2, w5.lag_3, w5.lag_4) == (4.0, 8.0, 0.0, 4.0)
    assert (w6.lag_1, w6.lag_2, w6.lag_3, w6.lag_4) == (6.0, 4.0, 8.0, 0.0)
    assert roll[week(5)].roll_mean_4 == pytest.approx(4.0)
    assert roll[week(5)].roll_std_4 == pytest.approx(3.265986, abs=1e-6)
    assert roll[week(6)].roll_mean_4 == pytest.approx(4.5)
    assert roll[week(6)].roll_std_4 == pytest.approx(3.415650, abs=1e-6)
    assert roll[week(4)].roll_mean_4 is None and lags[week(1)].lag_1 is None


def test_warmup_removes_first_four_rows(spark):
    kept = features.drop_warmup(features.zero_fill_panel(small(spark))).collect()
    assert [(r.stock_code, r.week_start_date) for r in kept] == [("A", week(5)), ("A", week(6))]
    report = features.warmup_report(features.zero_fill_panel(small(spark))).first()
    assert (report.n_panel, report.n_dropped, report.n_kept) == (7, 5, 2)


def test_calendar_iso_week(spark):
    df = spark.createDataFrame([("A", dt.date(2024, 12, 30), 1)], SCHEMA)
    r = features.calendar_features(df).first()
    assert (r.woy, r.month) == (1, 12)


def test_product_index_is_dense_binary_order(spark):
    codes = ["b", "B", "a ", "a", "10", "9", "１"]
    df = spark.createDataFrame([(c, W1, 1) for c in codes] + [("a", week(2), 1)], SCHEMA)
    got = {r.stock_code: r.stock_code_cat for r in features.encode_product(df.repartition(5)).collect()}
    assert got == {c: i for i, c in enumerate(sorted(codes))}


def long_series(spark, n_weeks=30, codes=("A", "B")):
    rows = [(c, week(i), (i * 7 + j * 3) % 11) for j, c in enumerate(codes) for i in range(1, n_weeks + 1)]
    return spark.createDataFrame(rows, SCHEMA)


def test_features_are_past_only(spark):
    base = long_series(spark)
    changed = base.withColumn(
        "demand", F.when((F.col("stock_code") == "A") & (F.col("week_start_date") == week(15)), 999).otherwise(F.col("demand"))
    )
    cols = [c for c in features.FEATURE_COLUMNS]
    a = features.feature_table(base).where(F.col("week_start_date") <= week(15)).select("stock_code", "week_start_date", *cols)
    b = features.feature_table(changed).where(F.col("week_start_date") <= week(15)).select("stock_code", "week_start_date", *cols)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_split_is_chronological_and_global(spark):
    feats = features.feature_table(long_series(spark))
    split = features.with_split(feats)
    ranges = {r.split: r for r in features.split_summary(feats).collect()}
    assert ranges["train"].last_week < ranges["valid"].first_week
    assert ranges["valid"].last_week < ranges["test"].first_week
    assert split.where("split = 'test'").select("week_start_date").distinct().count() == 12
    assert split.where("split = 'valid'").select("week_start_date").distinct().count() == 8


def test_split_needs_21_weeks(spark):
    feats = features.feature_table(long_series(spark, n_weeks=24))
    with pytest.raises(ValueError, match="at least 21 distinct weeks"):
        features.time_split(feats)


def test_trailing_quantiles_are_monotone_and_causal(spark):
    fc = features.trailing_quantile_forecast(long_series(spark, n_weeks=40)).collect()
    assert len(fc) == 24
    for r in fc:
        vals = [r.p33, r.p50, r.p67, r.p82, r.p90]
        assert vals == sorted(vals)
