"""Hand-computed cleaning and demand cases, built as small rows in the test."""

import datetime as dt

from pyspark.sql import functions as F

from shelfcast.operators import cleaning, demand
from shelfcast.params import CleaningRules
from shelfcast.sources.tables import read_table, read_transactions

RAW_SCHEMA = (
    "Invoice string, StockCode string, Description string, Quantity bigint, "
    "InvoiceDate timestamp_ntz, Price double, CustomerID bigint, Country string"
)


def ts(s):
    return dt.datetime.fromisoformat(s)


def raw_rows(spark):
    rows = [
        ("1", "700A", "x", 2, ts("2021-01-03 23:59"), 1.0, 1, "A"),
        ("2", "700A", "x", 3, ts("2021-01-04 00:00"), 2.0, 1, "A"),
        (None, "700A", "x", 4, ts("2021-01-05 10:00"), 6.0, None, "A"),
        ("c4", "700a", "x", 1, ts("2021-01-05 10:00"), 1.0, 1, "A"),
        ("5", None, "x", 1, ts("2021-01-05 10:00"), 1.0, 1, "A"),
        ("6", "700A", "x", 1, None, 1.0, 1, "A"),
        ("C7", "700A", "x", 5, ts("2021-01-05 10:00"), 1.0, 1, "A"),
        ("8", "700A", "x", -1, ts("2021-01-05 10:00"), 1.0, 1, "A"),
        ("9", "700A", "x", 1, ts("2021-01-05 10:00"), 0.0, 1, "A"),
        ("10", " post ", "x", 1, ts("2021-01-05 10:00"), 1.0, 1, "A"),
        ("11", "FEE", "x", 1, ts("2021-01-05 10:00"), 1.0, 1, "A"),
    ]
    return spark.createDataFrame(rows, RAW_SCHEMA)


def test_funnel_counts(spark):
    funnel = cleaning.cleaning_funnel(raw_rows(spark)).orderBy("step").collect()
    assert [r.rows_left for r in funnel] == [11, 9, 8, 6, 4]
    assert [r.removed for r in funnel] == [0, 2, 1, 2, 2]
    assert [r.rule for r in funnel] == ["loaded", "missing_keys", "cancellations", "non_positive", "non_product"]


def test_weekly_demand_and_prices(spark):
    clean = cleaning.clean_transactions(raw_rows(spark))
    weekly = {(r.stock_code, r.week_start_date): r.demand for r in demand.weekly_demand(clean).collect()}
    assert weekly == {
        ("700A", dt.date(2020, 12, 28)): 2,
        ("700A", dt.date(2021, 1, 4)): 7,
        ("700a", dt.date(2021, 1, 4)): 1,
    }
    prices = {r.stock_code: r.unit_price for r in demand.unit_prices(clean, min_weeks=1).collect()}
    assert prices["700A"] == 3.0 and prices["700a"] == 1.0


def test_quarantine_partitions_the_input(spark):
    raw = raw_rows(spark)
    q = cleaning.quarantine_transactions(raw)
    reasons = {r.Invoice: r.reason for r in q.collect()}
    assert reasons == {
        "5": "missing_keys",
        "6": "missing_keys",
        "C7": "cancellations",
        "8": "non_positive",
        "9": "non_positive",
        "10": "non_product",
        "11": "non_product",
    }
    assert q.count() + cleaning.clean_transactions(raw).count() == raw.count()


def test_rule_order_does_not_matter(spark):
    raw = raw_rows(spark)
    forward = raw.transform(cleaning.drop_missing_keys).transform(cleaning.drop_cancellations)
    forward = forward.transform(cleaning.keep_positive_sales).transform(cleaning.drop_non_product_codes)
    backward = raw.transform(cleaning.drop_non_product_codes).transform(cleaning.keep_positive_sales)
    backward = backward.transform(cleaning.drop_cancellations).transform(cleaning.drop_missing_keys)
    assert sorted(map(str, forward.collect())) == sorted(map(str, backward.collect()))


def test_unicode_digits_spaces_and_switch(spark):
    rows = [
        ("1", "１２３", "x", 1, ts("2021-01-05 10:00"), 1.0, 1, "A"),
        ("2", "　POST\t", "x", 1, ts("2021-01-05 10:00"), 1.0, 1, "A"),
        ("3", " C1", "x", 1, ts("2021-01-05 10:00"), 1.0, 1, "A"),
        ("4", "TEST1", "x", 1, ts("2021-01-05 10:00"), 1.0, 1, "A"),
    ]
    df = spark.createDataFrame(rows, RAW_SCHEMA)
    kept = {r.StockCode for r in cleaning.drop_non_product_codes(df).collect()}
    assert kept == {"１２３", " C1", "TEST1"}
    custom = CleaningRules(blocklist=("TEST1",))
    assert {r.StockCode for r in cleaning.drop_non_product_codes(df, custom).collect()} == {
        "１２３",
        " C1",
    }
    assert cleaning.drop_non_product_codes(df, CleaningRules(drop_non_products=False)).count() == 4
    assert cleaning.drop_cancellations(spark.createDataFrame([(" C1",)], "Invoice string")).count() == 1


def test_history_filter_counts_weeks_not_span(spark):
    start = dt.date(2021, 1, 4)
    rows = [("A19", start + dt.timedelta(weeks=2 * i), 1) for i in range(19)]
    rows += [("B20", start + dt.timedelta(weeks=i), 1) for i in range(20)]
    rows += [rows[0]]
    df = spark.createDataFrame(rows, "stock_code string, week_start_date date, demand bigint")
    kept = demand.filter_min_history(df)
    assert {r.stock_code for r in kept.collect()} == {"B20"}
    assert kept.count() == 20


def test_sample_is_first_rows_in_binary_order(spark):
    rows = [("a", dt.date(2021, 1, 4), 1), ("200001A", dt.date(2021, 1, 4), 2), ("200001", dt.date(2021, 1, 11), 3),
            ("200001", dt.date(2021, 1, 4), 4)]
    df = spark.createDataFrame(rows, "stock_code string, week_start_date date, demand bigint")
    got = [(r.stock_code, r.demand) for r in demand.demand_sample(df, 3).collect()]
    assert got == [("200001", 4), ("200001", 3), ("200001A", 2)]


def test_demand_summary_counts_dropped(spark):
    start = dt.date(2021, 1, 4)
    rows = [("K", start + dt.timedelta(weeks=i), 1) for i in range(20)] + [("S", start, 5)]
    df = spark.createDataFrame(rows, "stock_code string, week_start_date date, demand bigint")
    r = demand.demand_summary(df).first()
    assert (r.n_rows, r.n_products, r.n_weeks, r.n_dropped) == (20, 1, 20, 1)
    assert r.first_week == start and r.last_week == start + dt.timedelta(weeks=19)


def test_funnel_reason_counts_agree(spark):
    raw = raw_rows(spark)
    removed = {r.rule: r.removed for r in cleaning.cleaning_funnel(raw).collect() if r.step > 0}
    counts = {r.reason: r["count"] for r in cleaning.quarantine_transactions(raw).groupBy("reason").count().collect()}
    assert counts == removed
    assert raw.where(F.col("Invoice").isNull()).count() == 1


def test_sales_filter_reaches_the_scan(spark, tiny):
    kept = cleaning.keep_positive_sales(read_transactions(spark, f"{tiny}/retail_lines.parquet"))
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThan(Quantity,0)" in plan and "GreaterThan(Price,0.0)" in plan


def test_csv_stage_table_has_declared_types(spark, tmp_path):
    path = str(tmp_path / "demand.csv")
    spark.createDataFrame([("00123", "2024-01-01", 5)], "stock_code string, week_start_date string, demand long").write.option("header", True).csv(path)
    row = read_table(spark, path).first()
    assert (row.stock_code, str(row.week_start_date), row.demand) == ("00123", "2024-01-01", 5)
