"""Stage tables and the resumable raw-to-orders chain."""

import os
import uuid
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from shelfcast.params import DEFAULT_CLEANING, DEFAULT_COSTS
from shelfcast.plans import stages
from shelfcast.sources.tables import StageStore, table_key, table_path, work_root


def fresh_store(spark):
    return StageStore(spark, f"{work_root(spark)}/tests-{uuid.uuid4().hex}")


def test_new_version_replaces_without_deleting(spark):
    store = fresh_store(spark)
    first = store.write(spark.range(3), "t")
    second = store.write(spark.range(5), "t")
    assert store.read("t").count() == 5
    assert spark.read.parquet(first).count() == 3 and first != second
    assert not store.exists("missing")
    with pytest.raises(FileNotFoundError):
        store.read("missing")


def test_missing_input_fails_clearly(spark, tmp_path):
    from shelfcast.sources.tables import read_transactions

    with pytest.raises(FileNotFoundError, match="input table not found"):
        read_transactions(spark, str(tmp_path / "nothing.parquet"))


def test_prepare_stage_tables(spark, tiny):
    store = fresh_store(spark)
    prepared = stages.prepare_demand(spark, table_path(tiny, "retail_lines"), store)
    assert prepared.sample.count() == min(1000, prepared.demand.count())
    funnel = prepared.funnel.orderBy("step").collect()
    assert funnel[0].rows_left == sum(r.removed for r in funnel) + funnel[-1].rows_left
    s = prepared.summary.first()
    assert s.n_rows == prepared.demand.count() and s.n_products == prepared.prices.count()


def test_rerun_after_stop_redoes_only_unfinished_stages(spark, tiny):
    store = fresh_store(spark)
    raw = table_path(tiny, "retail_lines")
    stages.prepare_demand(spark, raw, store)
    first_demand = store.latest("demand")
    tiers = stages.raw_to_orders(spark, raw, store).collect()
    assert store.latest("demand") == first_demand
    assert [r.tier for r in tiers] == ["low", "mid", "premium"]
    for r in tiers:
        if r.cost_accuracy is not None:
            assert r.cost_accuracy >= 0 and r.cost_decision >= 0
            assert r.savings == pytest.approx(r.cost_accuracy - r.cost_decision)
    assert sum(r.n_products for r in tiers) == store.read("prices").count()
    forecasts = store.latest("forecasts")
    stages.raw_to_orders(spark, raw, store).collect()
    assert store.latest("forecasts") == forecasts
    fc = store.read("forecasts")
    crossing = fc.where((F.col("p50") < F.col("p33")) | (F.col("p90") < F.col("p82"))).count()
    assert crossing == 0
    assert os.path.basename(forecasts).startswith("v=")


def test_stop_after_any_write_is_completed_by_a_rerun(spark, tiny, monkeypatch):
    """Preparing stops after each number of writes in turn; a rerun adds only what is missing."""
    raw = table_path(tiny, "retail_lines")
    names = ("line_summary", "demand", "prices", "sample", "funnel", "summary")
    write = StageStore.write
    for done in (1, 3, 5):
        store, written = fresh_store(spark), []

        def stopping(self, df, name, *args, **kwargs):
            if len(written) == done:
                raise KeyboardInterrupt
            written.append(name)
            return write(self, df, name, *args, **kwargs)

        monkeypatch.setattr(StageStore, "write", stopping)
        with pytest.raises(KeyboardInterrupt):
            stages.prepare_demand(spark, raw, store, reuse=True)
        monkeypatch.setattr(StageStore, "write", write)
        before = {name: store.latest(name) for name in written}
        stages.prepare_demand(spark, raw, store, reuse=True)
        assert all(store.exists(name) for name in names)
        assert before == {name: store.latest(name) for name in written}


def test_changed_rules_costs_or_files_do_not_reuse_tables(spark, tiny):
    store, raw = fresh_store(spark), table_path(tiny, "retail_lines")
    first = stages.prepare_demand(spark, raw, store, reuse=True).prices.count()
    stricter = stages.prepare_demand(spark, raw, store, replace(DEFAULT_CLEANING, min_weeks=60), reuse=True)
    assert stricter.prices.count() < first
    assert stages.prepare_demand(spark, raw, store, reuse=True).prices.count() == first
    assert table_key(DEFAULT_COSTS) != table_key(replace(DEFAULT_COSTS, holding=0.3))


def test_derived_prices_are_stored_once_and_follow_the_raw_file(spark, tmp_path):
    """Made-up raw lines: mean price of uncancelled positive lines, derived anew only for new files."""
    store, raw = fresh_store(spark), tmp_path / "raw.csv"
    header = "Invoice,StockCode,Quantity,InvoiceDate,Price\n"
    lines = "1,A,1,2021-01-04 10:00:00,2.0\n2,A,5,2021-01-05 10:00:00,4.0\nC3,A,1,2021-01-05 10:00:00,90.0\n"
    raw.write_text(header + lines)

    def prices():
        found = stages.load_or_build_prices(spark, str(tmp_path / "none.parquet"), str(raw), store)
        return {r.stock_code: r.unit_price for r in found.collect()}

    assert prices() == {"A": 3.0}
    stored = store.latest("raw_prices")
    assert prices() == {"A": 3.0} and store.latest("raw_prices") == stored
    raw.write_text(header + lines + "4,B,1,2021-01-06 10:00:00,7.5\n")
    assert prices() == {"A": 3.0, "B": 7.5}


def test_raw_csv_is_read_by_column_name(spark, tmp_path):
    from shelfcast.sources.tables import read_transactions

    path = tmp_path / "raw.csv"
    # Made-up raw lines; the unused columns sit between the used ones, as in the delivered file.
    path.write_text(
        "Invoice,StockCode,Description,Quantity,InvoiceDate,Price,Customer ID,Country\n"
        "1,700A,made-up mug,2,2021-01-03 23:59:00,1.5,17,Utopia\n"
        ",700a,made-up cup,3,2021-01-04 00:00:00,2.0,,Utopia\n"
    )
    rows = read_transactions(spark, str(path)).collect()
    assert [c for c in rows[0].asDict()] == ["Invoice", "StockCode", "Quantity", "InvoiceDate", "Price"]
    assert rows[0].Quantity == 2 and rows[0].Price == 1.5 and rows[1].Invoice is None
    assert str(rows[1].InvoiceDate) == "2021-01-04 00:00:00"


def test_stage_table_csv_round_trip(spark):
    store = fresh_store(spark)
    df = spark.createDataFrame([("A", 1.25), ("B", None)], "stock_code string, unit_price double")
    store.write(df, "prices_csv", fmt="csv", header="true")
    back = store.read("prices_csv", fmt="csv", header="true", inferSchema="true")
    assert sorted((r.stock_code, r.unit_price) for r in back.collect()) == [("A", 1.25), ("B", None)]
