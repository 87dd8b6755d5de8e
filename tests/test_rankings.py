"""Rankings on small made-up inputs with hand-computed results."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from martworks import schemas
from martworks.operators.topk import top_k_per_group
from martworks.plans.rankings import bank_totals, conversion_table, rank_clients


def _clients(spark):
    rows = [(1, "Ada", None, None, "x"), (2, "Bob", None, None, "y"), (3, "Cy", None, None, "z")]
    return spark.createDataFrame(rows, schemas.CLIENT_RECORDS).withColumn("client_address_opt", F.lit(None))


def _movements(spark):
    rows = [(1, 1000, None, "deposit", None, "USD", Decimal("1.00")),
            (2, 1001, None, "deposit", None, "USD", Decimal("1.00")),
            (2, 1002, None, "deposit", None, "RUB", Decimal("500.00")),
            (3, 1003, None, "deposit", None, "RUB", Decimal("1000.00"))]
    return spark.createDataFrame(rows, schemas.BANK_MOVEMENTS)


def _rates(spark, rows):
    return spark.createDataFrame(rows, schemas.RATE_HISTORY)


def _usd(value, day):
    return ("USD", "R01235", "US Dollar", 1, "840", Decimal(value), Decimal(value), day)


D1, D2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)


@pytest.mark.parametrize("base,rates,expected", [
    (None, [_usd("80", D1), _usd("90.0005", D2)], [(1, "90.001"), (2, "90.001")]),
    ("RUB", [_usd("80", D1), _usd("90.0005", D2)], [(3, "1000.000"), (2, "590.001"), (1, "90.001")]),
    (None, [], []),
    ("RUB", [], []),
])
def test_bank_ranking(spark, base, rates, expected):
    history = _rates(spark, rates)
    latest = history.filter(F.col("rate_date") == history.select(F.max("rate_date")).scalar())
    totals = bank_totals(_clients(spark), _movements(spark), conversion_table(latest, base))
    got = rank_clients(totals, "total_amount", "rounded_total_amount").collect()
    assert [(r.client_id, str(r.rounded_total_amount)) for r in got] == expected
    assert all(r.date == D2 for r in got)
    assert [r.top for r in got] == list(range(1, len(got) + 1))


def test_repeated_client_rows_count_repeatedly(spark):
    clients = _clients(spark).unionByName(_clients(spark).filter("client_id = 1"))
    history = _rates(spark, [_usd("2", D2)])
    totals = bank_totals(clients, _movements(spark), conversion_table(history)).collect()
    assert {r.client_id: r.total_amount for r in totals}[1] == Decimal("4.000000")


def test_nominal_other_than_one_fails(spark):
    bad = [("USD", "R01235", "US Dollar", 100, "840", Decimal("1"), Decimal("1"), D2)]
    totals = bank_totals(_clients(spark), _movements(spark), conversion_table(_rates(spark, bad)))
    with pytest.raises(Exception):
        totals.collect()


def test_rounding_halves_away_from_zero(spark):
    df = spark.createDataFrame([("t", 1, "a", Decimal("0.0005")), ("t", 2, "b", Decimal("-0.0005"))],
                               "transaction_type string, client_id long, client_name string, total decimal(38,6)")
    got = rank_clients(df.withColumn("date", F.lit(D2)), "total", "r").collect()
    assert sorted(str(r.r) for r in got) == ["-0.001", "0.001"]


def test_top_k_uses_window_group_limit(spark):
    df = spark.range(1000).select((F.col("id") % 3).alias("g"), F.col("id").alias("v"))
    ranked = top_k_per_group(df, ["g"], [F.col("v").desc()], 10)
    plan = ranked._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
    assert ranked.count() == 30
