"""The audit of repeated and reversed units, on lines built in the test and against a stack kept in Python."""

import datetime as dt
import random
from collections import Counter, defaultdict

from shelfcast.operators import artifacts, cleaning

SCHEMA = (
    "Invoice string, StockCode string, Description string, Quantity bigint, "
    "InvoiceDate timestamp_ntz, Price double, CustomerID bigint, Country string"
)
MONDAY = dt.datetime(2024, 1, 1)


def audit(spark, rows, min_weeks=1):
    lines = spark.createDataFrame(rows, SCHEMA)
    table = artifacts.demand_artifacts(artifacts.distinct_lines(lines), min_weeks)
    return {
        (r.stock_code, str(r.week_start_date)): (r.demand, r.largest_line, r.repeated_units, r.reversed_units, r.net_demand)
        for r in table.collect()
    }


def line(invoice, quantity, hours, customer=1, code="1001", text="made-up item"):
    return (invoice, code, text, quantity, MONDAY + dt.timedelta(hours=hours), 2.0, customer, "X")


def test_copies_and_cancellations_by_hand(spark):
    rows = [
        line("1", 5, 0),
        line("1", 5, 0),  # sent twice
        line("2", 5, 24),
        line("C3", -5, 200),  # in the second week; undoes invoice 2, the latest open sale
        line("C3", -5, 200),  # a copy undoes nothing more
        line("4", 7, 200, customer=None),
        line("C5", -7, 201, customer=None),  # unknown customers match nothing
        line("C6", -9, 10),  # before any sale of 9
        line("7", 9, 11),
        line("8", 3, 300),
        line("C8", -3, 300),  # at the same minute, the sale comes first
        line("9", 4, 210, text=None),
        line("9", 4, 210, text=""),  # differs from its neighbour in the text only
    ]
    assert audit(spark, rows) == {
        ("1001", "2024-01-01"): (24, 9, 5, 5, 14),
        ("1001", "2024-01-08"): (18, 7, 0, 3, 15),
    }
    assert audit(spark, rows, min_weeks=3) == {}


def test_random_lines_against_a_stack(spark):
    rng = random.Random(5)
    rows = []
    for i in range(1500):
        cancelled = rng.random() < 0.45
        quantity = rng.choice([1, 2, 12])
        row = line(
            f"C{i}" if cancelled else str(i), -quantity if cancelled else quantity, rng.randrange(0, 900),
            customer=rng.choice([1, 2, None]), code=rng.choice(["1001", "1001a", "POST"]),
        )
        rows += [row] * rng.choice([1, 1, 1, 2])
    rng.shuffle(rows)
    kept = set(
        map(tuple, cleaning.clean_transactions(spark.createDataFrame(rows, SCHEMA)).select("Invoice", "StockCode").collect())
    )
    demand, repeated, undone, open_sales = Counter(), Counter(), Counter(), defaultdict(list)

    def key(row):
        day = row[4].date()
        return row[1], str(day - dt.timedelta(days=day.weekday()))

    for row, n in Counter(rows).items():
        if (row[0], row[1]) in kept:
            demand[key(row)] += n * row[3]
            repeated[key(row)] += (n - 1) * row[3]
    for row in sorted(set(rows), key=lambda r: (r[4], r[3] < 0)):
        stack = open_sales[row[1], row[6], abs(row[3])]
        if row[6] is None:
            continue
        if (row[0], row[1]) in kept:
            stack.append(row)
        elif row[3] < 0 and stack:
            undone[key(stack[-1])] += stack.pop()[3]
    got = audit(spark, rows)
    assert sum(undone.values()) > 100 and set(got) == set(demand)
    for k, (total, _, again, reversed_, net) in got.items():
        assert (total, again, reversed_) == (demand[k], repeated[k], undone[k])
        assert net == total - again - reversed_ >= 0
