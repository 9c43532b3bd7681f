"""Quantile booster on rows built in the test and on the weekly sales."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfcast.operators import features
from shelfcast.plans import stages


def synthetic(spark, n=3000, seed=7):
    rng = np.random.default_rng(seed)
    x1 = rng.uniform(0, 10, n)
    x2 = rng.integers(0, 5, n)
    y = 5 + 2 * x1 + 3 * x2 + rng.normal(0, 1 + 0.3 * x1, n)
    split = np.where(np.arange(n) % 10 < 7, "train", np.where(np.arange(n) % 10 < 8, "valid", "test"))
    rows = [(f"k{i}", int(i), float(y[i]), float(x1[i]), int(x2[i]), str(split[i])) for i in range(n)]
    return spark.createDataFrame(rows, "stock_code string, week int, demand double, x1 double, x2 int, split string")


def pinball(y, f, q):
    d = y - f
    return np.maximum(q * d, (q - 1) * d).mean()


def test_later_weeks_do_not_change_training_features(spark, tiny):
    weekly = spark.read.parquet(f"{tiny}/weekly_sales.parquet")
    cut = "2024-06-03"
    later = F.when(F.col("week_start_date") >= cut, F.col("demand") * 1000).otherwise(F.col("demand"))
    columns = ["stock_code", "week_start_date", "demand", *features.FEATURE_COLUMNS]

    def before(table):
        rows = stages.model_rows(table).where(F.col("week_start_date") < cut)
        return sorted(rows.select(*columns).collect())

    assert before(weekly) == before(weekly.withColumn("demand", later.cast("bigint")))
