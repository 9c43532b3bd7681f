"""Incremental weekly demand: batch merges and the streaming job, on rows built in the test."""

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from shelfcast.operators import cleaning, demand
from shelfcast.sources.tables import work_root
from shelfcast.streaming import weekly

RAW_SCHEMA = (
    "Invoice string, StockCode string, Description string, Quantity bigint, "
    "InvoiceDate timestamp_ntz, Price double, CustomerID bigint, Country string"
)


def lines(spark, n=60):
    rows = []
    base = dt.datetime(2023, 1, 2, 9, 0)
    for i in range(n):
        code = ["1001", "1002", "POST", "1003a"][i % 4]
        inv = f"C{i}" if i % 13 == 0 else str(i)
        qty = -1 if i % 17 == 0 else (i % 5) + 1
        # Every seventh line arrives late: its invoice time is 40 days before its neighbours'.
        when = base + dt.timedelta(days=i) - (dt.timedelta(days=40) if i % 7 == 0 else dt.timedelta(0))
        rows.append((inv, code, "made-up item", qty, when, 1.5, None, "X"))
    rows.append(rows[5])
    return spark.createDataFrame(rows, RAW_SCHEMA)


def batch_truth(df):
    return sorted(map(tuple, demand.weekly_demand(cleaning.clean_transactions(df)).collect()))


def fresh_root(spark):
    return f"{work_root(spark)}/tests-{uuid.uuid4().hex}"


def test_merge_is_independent_of_batch_cuts_and_idempotent(spark):
    df = lines(spark).withColumn("_pos", F.monotonically_increasing_id()).checkpoint()
    positions = sorted(r._pos for r in df.select("_pos").collect())
    for cuts in ([], [positions[20]], [positions[3], positions[30], positions[50]]):
        root = fresh_root(spark)
        bounds = [-1, *cuts, positions[-1]]
        for i in range(len(bounds) - 1):
            part = df.where((F.col("_pos") > bounds[i]) & (F.col("_pos") <= bounds[i + 1])).drop("_pos")
            weekly.merge_weekly_demand(part, root, f"b{i}")
        first = df.where(F.col("_pos") <= bounds[1]).drop("_pos")
        weekly.merge_weekly_demand(first, root, "b0")
        got = sorted(map(tuple, weekly.weekly_demand(spark, root).collect()))
        assert got == batch_truth(df.drop("_pos"))


def test_stream_restart_neither_loses_nor_double_counts(spark):
    df = lines(spark)
    root = fresh_root(spark)
    landing = f"{root}/landing"
    chunks = df.withColumn("_chunk", F.monotonically_increasing_id() % 3)
    for c in range(2):
        chunks.where(F.col("_chunk") == c).drop("_chunk").write.parquet(f"{landing}/part-{c}.parquet")
    source = weekly.stream_source(spark, landing, max_files=1)
    q = weekly.start_weekly_demand_stream(spark, source, f"{root}/tables", f"{root}/ckpt")
    q.awaitTermination()
    chunks.where(F.col("_chunk") == 2).drop("_chunk").write.parquet(f"{landing}/part-2.parquet")
    source = weekly.stream_source(spark, landing, max_files=1)
    q = weekly.start_weekly_demand_stream(spark, source, f"{root}/tables", f"{root}/ckpt")
    q.awaitTermination()
    got = sorted(map(tuple, weekly.weekly_demand(spark, f"{root}/tables").collect()))
    assert got == batch_truth(df)
    rejected = {r.reason: r.n_lines for r in weekly.rejected_lines(spark, f"{root}/tables").collect()}
    expect = {r.rule: r.removed for r in cleaning.cleaning_funnel(df).collect() if r.step > 0 and r.removed > 0}
    assert rejected == expect


def test_corrected_batch_replaces_its_first_version_only(spark):
    df = lines(spark).checkpoint()
    root = fresh_root(spark)
    early, late = df.where("InvoiceDate < '2023-01-30'"), df.where("InvoiceDate >= '2023-01-30'")
    weekly.merge_weekly_demand(early, root, "0007")
    weekly.merge_weekly_demand(late.limit(3), root, "0008")
    weekly.merge_weekly_demand(late, root, "0008")
    assert sorted(map(tuple, weekly.weekly_demand(spark, root).collect())) == batch_truth(df)


def test_stream_reads_a_folder_table_and_refuses_a_second_checkpoint(spark):
    df = lines(spark).checkpoint()
    root = fresh_root(spark)
    df.repartition(3).write.parquet(f"{root}/retail_lines.parquet")
    source = weekly.stream_table(spark, f"{root}/retail_lines.parquet")
    weekly.start_weekly_demand_stream(spark, source, f"{root}/tables", f"{root}/first").awaitTermination()
    assert sorted(map(tuple, weekly.weekly_demand(spark, f"{root}/tables").collect())) == batch_truth(df)
    with pytest.raises(ValueError, match="another checkpoint"):
        weekly.start_weekly_demand_stream(spark, source, f"{root}/tables", f"{root}/second")
