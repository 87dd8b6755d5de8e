"""The month-by-month brokerage load: rankings through views, restarts and rows without a date."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest

from martworks.plans import bank, brokerage, rankings, rates, trades
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def loaded(spark):
    from martworks.session import fresh_folder
    root = fresh_folder(spark, "test-brokerage")
    return root, brokerage.brokerage_full_load(spark, data_dir("sf0.001"), root).collect()


def _last(spark, source):
    found = [("bank", rankings.top_clients_bank(spark, source, view_name=None)),
             ("securities", rankings.top_clients_securities(spark, source, view_name=None))]
    return {(name, r.transaction_type, r.top, r.client_id, r.client_name, r[4], r.date) for name, df in found for r in df.collect()}


def test_the_last_month_equals_the_rankings_over_all_data(spark, loaded):
    newest = max(r.month for r in loaded[1])
    assert {tuple(r[1:]) for r in loaded[1] if r.month == newest} == _last(spark, data_dir("sf0.001"))


def test_tables_equal_the_single_loads(spark, loaded):
    source, tables = data_dir("sf0.001"), brokerage.RunTables(spark, loaded[0], brokerage.TABLES)
    for name, job in (("bank_transactions", bank.etl_bank_transactions), ("security_transactions", trades.etl_security_transactions),
                      ("rates", rates.etl_rates)):
        assert Counter(tables.current(name).collect()) == Counter(job(spark, source).collect()), name


@pytest.fixture
def source(spark, scratch):
    """Made-up inputs of two months: client 1 leads in January, client 2 after February; one row has no date."""
    def write(name, rows, mode="overwrite"):
        spark.createDataFrame(rows, brokerage.schemas.INPUTS[name]).write.mode(mode).parquet(f"{scratch}/{name}.parquet")

    def body(day, rate):
        return (f'{{"Date": "{day}T11:30:00+03:00", "Valute": {{"USD": {{"ID": "R1", "NumCode": "840", "CharCode": "USD", '
                f'"Nominal": 1, "Name": "d", "Value": {rate}, "Previous": 1.0}}}}}}')

    write("client_records", [(1, "Dr. Ann", None, None, "a"), (2, "Bob", None, None, "b")])
    write("instruments", [(100, "s", "bond", "LSE")])
    write("bank_movements", [(1, 1, "2025-01-05 10:00:00.5", "deposit", None, "USD", Decimal(10)), (2, 1, None, "deposit", None, "USD", Decimal(1))])
    write("trades", [(1, 100, "2025-01-31 23:59:59.999999", "buy", 3, "USD", Decimal(2))])
    write("rate_feed", [(1, dt.datetime(2025, 1, 3), "f1", body("2025-01-03", 90.5)), (2, dt.datetime(2025, 1, 4), "f2", "{")])
    return scratch, write, body


def test_views_defined_once_show_later_loads(spark, source):
    folder, write, body = source
    root = f"{folder}/tables"
    first = brokerage.brokerage_full_load(spark, folder, root).collect()
    assert {(r.ranking, r.top, r.client_name, float(r.total_amount)) for r in first} == {
        ("bank", 1, "Ann", 905), ("bank", 2, "Bob", 90.5), ("securities", 1, "Ann", 543)}
    view = spark.table("brokerage_top_clients_bank")
    assert [r.client_id for r in view.orderBy("top").collect()] == [1, 2]

    # a month later: client 2 overtakes, the January rate is corrected, a second row without a date arrives
    write("bank_movements", [(2, 2, "2025-02-01 00:00:00", "deposit", None, "USD", Decimal(20)),
                             (2, 1, None, "deposit", None, "USD", Decimal(1))], "append")
    write("rate_feed", [(3, dt.datetime(2025, 2, 2), "f3", body("2025-01-03", 100))], "append")
    define, brokerage.define_view = brokerage.define_view, None         # no view is defined again
    try:
        tables = brokerage.RunTables(spark, root, brokerage.TABLES)
        brokerage.load_month(tables, folder, dt.datetime(2025, 2, 1), dt.datetime(2025, 1, 1), last=True)
    finally:
        brokerage.define_view = define
    got = spark.sql("SELECT client_id, rounded_total_amount AS total FROM brokerage_top_clients_bank ORDER BY top").collect()
    assert [(r.client_id, float(r.total)) for r in got] == [(2, 2200), (1, 1000)]
    assert [r.reason for r in tables.read("rejected_rates", dt.datetime(2025, 1, 1)).collect()] == ["malformed"]

    # the load was stopped before the month was ranked: the next one makes up for it and loads nothing twice
    after = brokerage.brokerage_full_load(spark, folder, root).collect()
    assert [(r.client_id, float(r.total_amount)) for r in after if r.ranking == "bank" and r.month.month == 2 and r.top == 1] == [(2, 2200)]
    assert Counter(r for r in after if r.month.month == 1) == Counter(first)
    assert tables.current("bank_transactions").count() == 4


def test_a_bad_date_or_a_missing_input_fails_the_load(spark, source):
    folder, write, _ = source
    write("trades", [(1, 100, "31.01.2025", "buy", 3, "USD", Decimal(2))], "append")
    with pytest.raises(Exception, match="unparseable transaction_date"):
        brokerage.brokerage_full_load(spark, folder, f"{folder}/tables")
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        brokerage.brokerage_full_load(spark, f"{folder}/nowhere", f"{folder}/tables")
