"""Realised gains and portfolio values against plain loops over the trades."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

from pyspark.sql import functions as F

from martworks.operators.ordering import running
from martworks.plans import bank, rates, trades
from tests.conftest import data_dir

TRADES = "client_id long, security_id long, ts timestamp_ntz, transaction_type string, quantity int, rub_price decimal(28,6)"


def plain_gains(rows):
    """(client, security): matched, unmatched, open, unpriced, cost, proceeds, gain, unit by unit."""
    groups = defaultdict(list)
    for client, security, ts, side, quantity, price in rows:
        groups[client, security].append((ts, side != "buy", price is not None, price or 0, quantity, price))
    found = {}
    for key, mine in groups.items():
        stock, sold, matched, unpriced, cost, proceeds = [], 0, 0, 0, Decimal(0), Decimal(0)
        for _, sale, _, _, quantity, price in sorted(mine):
            if not sale:
                stock += [price] * quantity
                continue
            sold += quantity
            for paid in stock[:quantity]:
                matched += 1
                if paid is None or price is None:
                    unpriced += 1
                else:
                    cost, proceeds = cost + paid, proceeds + price
            stock = stock[quantity:]
        if sold:
            found[key] = (matched, sold - matched, len(stock), unpriced, cost, proceeds, proceeds - cost)
    return found


def test_gains_equal_a_loop_over_units(spark):
    # made-up trades: client 1 holds most, times and prices tie, some prices are missing
    rnd = random.Random(3)
    start = dt.datetime(2025, 1, 1)
    rows = [(rnd.choice([1, 1, 1, 2, 3]), rnd.choice([5, 5, 6]), start + dt.timedelta(hours=rnd.randint(0, 150)), rnd.choice(["buy", "sell"]),
             rnd.randint(1, 9), rnd.choice([None, Decimal(3), Decimal("4.5"), Decimal(7)])) for _ in range(900)]
    rows += [(7, 5, start, "sell", 2, Decimal(1)), (8, 5, start, "buy", 2, Decimal(1)), rows[0], rows[1]]
    got = trades.first_in_first_out(spark.createDataFrame(rows, TRADES)).collect()
    assert {(r.client_id, r.security_id): tuple(r[2:]) for r in got} == plain_gains(rows)
    assert trades.first_in_first_out(spark.createDataFrame([], TRADES)).count() == 0


def test_gains_of_the_landed_trades(spark):
    source = data_dir("sf0.001")
    usd = sorted((r.rate_date, r.value) for r in rates.rate_history(spark.read.parquet(f"{source}/rate_feed.parquet"), ["USD"]).collect())

    def price(r):
        if r.currency == "RUB":
            return r.price
        rate = max(((d, v) for d, v in usd if d <= r.transaction_date.date()), default=None)
        return r.price * rate[1] if r.currency == "USD" and rate else None

    landed = trades.type_trades(spark.read.parquet(f"{source}/trades.parquet")).filter("transaction_date IS NOT NULL").collect()
    want = plain_gains([(r.client_id, r.security_id, r.transaction_date, r.transaction_type, r.quantity, price(r)) for r in landed])
    got = trades.realized_trade_gains(spark, source).collect()
    assert {(r.client_id, r.security_id): tuple(r[2:]) for r in got} == want


def test_portfolio_value(spark):
    source = data_dir("sf0.001")
    latest = rates.latest_rates(spark, source).collect()[0].value
    net, last = defaultdict(int), {}
    for r in trades.type_trades(spark.read.parquet(f"{source}/trades.parquet")).collect():
        net[r.client_id, r.security_id] += r.quantity if r.transaction_type == "buy" else -r.quantity
        price = {"RUB": r.price, "USD": r.price * latest}.get(r.currency)
        if price is not None and r.transaction_date:
            last[r.security_id] = max(last.get(r.security_id, (r.transaction_date, price)), (r.transaction_date, price))
    want = defaultdict(lambda: [0, 0, Decimal(0), Decimal(0)])
    for (client, security), quantity in net.items():
        if quantity:
            mine, price = want[client], last.get(security)
            mine[0] += 1
            mine[1] += price is None
            mine[2 if quantity > 0 else 3] += quantity * price[1] if price else 0
    got = {r.client_id: tuple(r[1:]) for r in trades.client_portfolio_value(spark, source).collect()}
    assert got == {c: (*v, v[2] + v[3]) for c, v in want.items()}


def test_running_values_across_partitions(spark):
    # one group holds most rows and is cut by several partitions; one is null
    rnd = random.Random(5)
    rows = [(rnd.choice([1, 1, 1, 1, 2, None]), i, rnd.choice([None, 1, 2, 3, -4])) for i in range(400)]
    df = spark.createDataFrame(rows, "g int, i int, v long").repartition(4)
    value = F.col("v")
    got = {r.i: (r.total, r.top, r.seen) for r in running(df, ["g"], ["i"], 9, total=("sum", value), top=("max", value), seen=("last", value)).collect()}
    for i, (g, _, _) in enumerate(rows):
        mine = [v for h, j, v in rows if h == g and j <= i and v is not None]
        assert got[i] == ((sum(mine), max(mine), mine[-1]) if mine else (None, None, None))
