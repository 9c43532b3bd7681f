"""Stage tables written as CSV text and read back."""

import datetime as dt
import uuid

import pytest

from shelfcast.sources.tables import StageStore, read_csv, read_table, work_root

CODES = [
    "", " ", "007", "7", "1e3", " lead", "trail ", "tab\t", "a,b", 'say "so"', '"', '""', "two\nlines", "cr\rlf\r\n", "\\", "\\N",
    "null", "NaN", "#1", "\u00e9\uff11", "'", "x" * 5000,
]


@pytest.fixture
def store(spark):
    return StageStore(spark, f"{work_root(spark)}/tests-csv-{uuid.uuid4().hex}")


def test_every_value_comes_back(spark, store):
    numbers = [0.1, 1 / 3, -0.0, 1e-300, 1.7976931348623157e308, 5e-324, None, 123456789.123456789]
    rows = [(c, dt.date(2024, 1, 1), i, numbers[i % len(numbers)]) for i, c in enumerate([*CODES, None])]
    table = spark.createDataFrame(rows, "stock_code string, week_start_date date, actual bigint, p33 double")
    back = store.hand_over_csv(table.repartition(3), "forecasts")
    assert back.schema == table.schema
    assert sorted(map(repr, back.collect())) == sorted(map(repr, table.collect()))
    assert sorted(map(repr, read_table(spark, store.latest("forecasts"), "csv").collect())) == sorted(map(repr, table.collect()))


def test_columns_are_found_by_name_and_missing_ones_reported(spark, store):
    table = spark.createDataFrame([("1", 2.5, "more")], "stock_code string, unit_price double, note string")
    path = store.write(table.select("note", "unit_price", "stock_code"), "prices", "csv")
    assert read_csv(spark, path, ("stock_code", "unit_price")).collect() == [("1", 2.5)]
    with pytest.raises(ValueError, match="week_start_date"):
        read_csv(spark, path, ("stock_code", "week_start_date"))


def test_a_csv_table_is_found_under_its_key(spark, store):
    table = spark.createDataFrame([("1", 2.5)], "stock_code string, unit_price double")
    path = store.write(table, "prices", "csv", key="abc")
    assert store.latest("prices", "abc") == path and store.latest("prices", "header") is None
