"""Plan shape: native expressions only, filters and column pruning reach the Parquet scan."""

from __future__ import annotations

import datetime as dt

import pytest

from martworks.plans import bank, clients, rankings, rates, source_checks, trades, warehouse
from martworks.sources.tables import read_input
from tests.conftest import data_dir

PYTHON_OPERATORS = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    rankings.top_clients_bank, rankings.top_clients_securities, rankings.convert_bank_amounts,
    bank.daily_bank_flows, bank.client_monthly_net_flow, bank.client_activity_summary,
    bank.bank_amounts_valued_asof, bank.approx_distinct_clients_by_month, bank.approx_amount_quantiles,
    trades.security_turnover_by_market, trades.top_securities_by_turnover, clients.etl_clients,
    clients.validate_client_records, rates.etl_rates, source_checks.supplier_snapshot_changes,
])
def test_no_python_in_plans(spark, job):
    plan = _plan(job(spark, data_dir("sf0.001")))
    assert not any(op in plan for op in PYTHON_OPERATORS), plan


def test_snapshot_filter_reaches_scan(spark):
    run = dt.datetime(2025, 2, 1, 2, 0)
    df = warehouse.snapshot_at(read_input(spark, data_dir("sf0.001"), "supplier_snapshots"), run)
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(snapshot_at), EqualTo(snapshot_at" in plan


def test_scan_reads_only_needed_columns(spark):
    plan = _plan(bank.daily_bank_flows(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<transaction_date:string,transaction_type:string,currency:string,amount:decimal(15,2)>" in plan


def test_rankings_pre_aggregate_before_joining_clients(spark):
    plan = rankings.top_clients_bank(spark, data_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    # the movement-side aggregate sits below the join with the client file
    assert plan.count("Aggregate") >= 2


@pytest.mark.parametrize("job", [clients.etl_clients, trades.etl_securities, bank.etl_bank_transactions,
                                 trades.etl_security_transactions, rates.etl_rates])
def test_missing_input_fails(spark, scratch, job):
    with pytest.raises(Exception, match="PATH_NOT_FOUND|does not exist"):
        job(spark, scratch).collect()


@pytest.mark.parametrize("job", [rankings.top_clients_bank, bank.large_amount_outliers,
                                 bank.client_monthly_net_flow, source_checks.product_price_history])
def test_results_ignore_partition_count(spark, job):
    source = data_dir("sf0.001")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = sorted(job(spark, source).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        many = sorted(job(spark, source).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert few == many


def test_datetime_literals_ignore_session_time_zone(spark):
    from martworks.functions.timeparse import ntz_literal
    from martworks.operators.scd2 import OPEN_FROM, OPEN_TO

    run = dt.datetime(2025, 2, 1, 2, 0)
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        got = spark.range(1).select(ntz_literal(run), ntz_literal(OPEN_FROM), ntz_literal(OPEN_TO)).first()
        assert tuple(got) == (run, OPEN_FROM, OPEN_TO)
        snap = warehouse.snapshot_at(read_input(spark, data_dir("sf0.001"), "supplier_snapshots"), run)
        expected = read_input(spark, data_dir("sf0.001"), "supplier_snapshots").collect()
        assert snap.count() == len({tuple(r[:-1]) for r in expected if r.snapshot_at == run}) > 0
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_ranking_filters_currency_in_the_scan(spark):
    plan = _plan(rankings.top_clients_bank(spark, data_dir("sf0.001")))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "bank_movements" in line]
    assert scans and all("EqualTo(currency,USD)" in s or "In(currency" in s for s in scans), scans
    assert all("ReadSchema: struct<client_id:bigint,transaction_type:string,currency:string,amount:decimal(15,2)>"
               in s for s in scans), scans
