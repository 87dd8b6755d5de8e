"""Monthly performance against a plain loop over movements and trades."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import Decimal

from martworks.plans import bank, performance, rates, trades
from tests.conftest import data_dir

D = dt.datetime
MOVEMENTS = ("client_id long, transaction_id long, transaction_date timestamp_ntz, transaction_type string, account_number string, "
             "currency string, amount decimal(15,2)")
TRADES = ("client_id long, security_id long, transaction_date timestamp_ntz, transaction_type string, quantity int, currency string, "
          "price decimal(15,2)")
RATES = "rate_date date, value decimal(12,4)"


def plain_performance(movements, deals, usd):
    """(client, month): the query's other columns, recounted from all rows for every month."""
    movements = [r for r in movements if r.transaction_date]
    deals = [r for r in deals if r.transaction_date]
    month_of = lambda r: r.transaction_date.date().replace(day=1)
    first = {}
    for r in [*movements, *deals]:
        first[r.client_id] = min(first.get(r.client_id, month_of(r)), month_of(r))
    month, latest = min(first.values()), max(map(month_of, [*movements, *deals]))
    cash, held, last, before, found = defaultdict(Decimal), defaultdict(int), {}, {}, {}
    while month <= latest:
        after = (month + dt.timedelta(32)).replace(day=1)
        rate = max(((d, v) for d, v in usd if d < after), default=(None, None))[1]
        paid = defaultdict(Decimal)
        for r in (r for r in movements if month_of(r) == month):
            amount = {"deposit": r.amount, "withdrawal": -r.amount}.get(r.transaction_type, 0)
            paid[r.client_id, r.currency] += amount
            cash[r.client_id, r.currency] += amount
        for r in (r for r in deals if month_of(r) == month):
            sign = 1 if r.transaction_type == "buy" else -1
            held[r.client_id, r.security_id] += sign * r.quantity
            cash[r.client_id, r.currency] -= sign * r.quantity * r.price
            if r.currency in ("RUB", "USD"):
                at, tied = last.get(r.security_id, (r.transaction_date, []))
                if r.transaction_date >= at:
                    last[r.security_id] = (r.transaction_date, [*(tied if at == r.transaction_date else []), (r.currency, r.price)])
        value = defaultdict(Decimal)
        if rate is not None:
            prices = {s: max(p * rate if c == "USD" else p for c, p in tied) for s, (_, tied) in last.items()}
            for (client, security), units in held.items():
                value[client] += units * prices.get(security, 0)
        for client in (c for c in first if first[c] <= month):
            rub, dollars = cash[client, "RUB"], cash[client, "USD"]
            row = (rub, dollars, rate, None, None, None, None)
            if rate is not None:
                total, deposits = rub + dollars * rate + value[client], paid[client, "RUB"] + paid[client, "USD"] * rate
                old = before.get(client, 0)
                row = (rub, dollars, rate, value[client], total, deposits, None if old is None else total - old - deposits)
            before[client] = row[4]
            found[client, month] = row
        month = after
    return found


def by_key(df):
    rows = df.collect()
    found = {(r.client_id, r.month): tuple(r[2:]) for r in rows}
    assert len(found) == len(rows)
    return found


def test_small_accounts(spark):
    # made-up accounts: client 1 starts before the first rate and rests in March, client 2 only trades, client 3 only transfers euros
    movements = spark.createDataFrame([
        (1, 1, D(2025, 1, 5), "deposit", None, "RUB", Decimal(1000)), (1, 2, D(2025, 2, 28, 23), "deposit", None, "USD", Decimal(10)),
        (1, 2, D(2025, 2, 28, 23), "deposit", None, "USD", Decimal(10)), (1, 3, D(2025, 4, 1), "withdrawal", None, "RUB", Decimal(50)),
        (1, 4, None, "deposit", None, "RUB", Decimal(9)), (3, 5, D(2025, 3, 3), "transfer", None, "EUR", Decimal(7))], MOVEMENTS)
    deals = spark.createDataFrame([
        (1, 5, D(2025, 1, 6), "buy", 2, "RUB", Decimal(100)), (2, 5, D(2025, 2, 1), "sell", 1, "USD", Decimal(2)),
        (2, 5, D(2025, 2, 1), "sell", 1, "RUB", Decimal(150)), (2, 6, D(2025, 4, 2), "buy", 3, "EUR", Decimal(4)),
        (1, 5, D(2025, 4, 9), "sell", 2, "USD", Decimal(3))], TRADES)
    usd = [(dt.date(2025, 2, 1), Decimal(70)), (dt.date(2025, 3, 31), Decimal(90))]
    history = spark.createDataFrame(usd, RATES)
    got = by_key(performance.monthly_performance(movements, deals, history))
    assert got == plain_performance(movements.collect(), deals.collect(), usd)
    assert got[1, dt.date(2025, 1, 1)] == (800, 0, None, None, None, None, None)
    # the instant's dearest price is the rouble one in February and the dollar one at March's rate
    assert got[1, dt.date(2025, 2, 1)] == (800, 20, 70, 300, 2500, 1400, None)
    assert got[1, dt.date(2025, 3, 1)] == (800, 20, 90, 360, 2960, 0, 460)
    assert got[3, dt.date(2025, 4, 1)] == (0, 0, 90, 0, 0, 0, 0)

    nothing = performance.monthly_performance(movements.limit(0), deals.limit(0), history)
    assert nothing.count() == 0
    assert {r[4] for r in by_key(performance.monthly_performance(movements, deals, history.limit(0))).values()} == {None}


def test_landed_accounts(spark):
    source = data_dir("sf0.001")
    read = lambda name: spark.read.parquet(f"{source}/{name}.parquet")
    usd = [(r.rate_date, r.value) for r in rates.rate_history(read("rate_feed"), ["USD"]).collect()]
    want = plain_performance(bank.type_bank_movements(read("bank_movements")).collect(), trades.type_trades(read("trades")).collect(), usd)
    assert by_key(performance.client_monthly_performance(spark, source)) == want
