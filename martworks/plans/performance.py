"""How each client's money did, month by month.

Movements and trades are summed per client and month first.  What a client held at
the end of a month follows from running sums over those few rows, so a client with
any number of movements costs no task more than a row per month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martworks.operators.skew import salted_join
from martworks.plans.bank import type_bank_movements
from martworks.plans.rates import rate_history
from martworks.plans.trades import type_trades
from martworks.sources.tables import read_input

MONEY, ROUBLES = "decimal(38,2)", "decimal(38,6)"


def _months(first: Column, following: Column, latest: Column) -> Column:
    """The months from ``first`` to the one before ``following``, or to ``latest`` where nothing follows."""
    return F.explode(F.sequence(first, F.coalesce(F.add_months(following, -1), latest), F.expr("INTERVAL 1 MONTH")))


def _so_far(*groups: str) -> Window:
    return Window.partitionBy(*groups).orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _next_month(*groups: str) -> Column:
    return F.lead("month").over(Window.partitionBy(*groups).orderBy("month"))


def month_end_rates(history: DataFrame, latest: Column) -> DataFrame:
    """The newest rate at the end of every ``month`` since the first one with a rate: one row per month."""
    known = history.groupBy(F.trunc("rate_date", "month").alias("month")).agg(F.max_by("value", "rate_date").alias("usd_rate"))
    until = F.greatest(latest, F.col("month"))
    return known.withColumn("_next", F.lead("month").over(Window.orderBy("month"))).select(
        _months(F.col("month"), F.col("_next"), until).alias("month"), "usd_rate")


def month_end_prices(trades: DataFrame, rates: DataFrame, latest: Column) -> DataFrame:
    """Per security, its last traded price in roubles at the end of each month, as a map by month.

    A dollar price counts at the month's own rate; of trades at one instant the dearest counts.
    """
    last_in = lambda code: F.max(F.when(F.col("currency") == code, F.struct("transaction_date", "price")))
    monthly = trades.filter(F.col("currency").isin("RUB", "USD")).groupBy("security_id", "month").agg(
        last_in("RUB").alias("rub"), last_in("USD").alias("usd"))
    known = monthly.select("security_id", "month", F.max("rub").over(_so_far("security_id")).alias("rub"),
                           F.max("usd").over(_so_far("security_id")).alias("usd"), _next_month("security_id").alias("_next"))
    each = known.select("security_id", _months(F.col("month"), F.col("_next"), latest).alias("month"), "rub", "usd")
    newest = F.greatest("rub.transaction_date", "usd.transaction_date")
    price = F.greatest(F.when(F.col("rub.transaction_date") == newest, F.col("rub.price").cast("decimal(28,6)")),
                       F.when(F.col("usd.transaction_date") == newest, (F.col("usd.price") * F.col("usd_rate")).cast("decimal(28,6)")))
    priced = each.join(F.broadcast(rates), "month").select("security_id", "month", price.alias("price"))    # a row per month
    return priced.groupBy("security_id").agg(F.map_from_entries(F.collect_list(F.struct("month", "price"))).alias("prices"))


def month_end_holdings(trades: DataFrame, prices: DataFrame, latest: Column) -> DataFrame:
    """Per client and month, the value of the securities held at its end; months without any have no row."""
    units = F.when(F.col("transaction_type") == "buy", F.col("quantity").cast("long")).when(
        F.col("transaction_type") == "sell", -F.col("quantity").cast("long"))
    changes = trades.groupBy("client_id", "security_id", "month").agg(F.sum(units).alias("units"))
    held = changes.select("client_id", "security_id", "month", F.sum("units").over(_so_far("client_id", "security_id")).alias("held"),
                          _next_month("client_id", "security_id").alias("_next")).filter("held != 0")
    priced = salted_join(held, prices, ["security_id"], spread=["client_id", "month"])
    each = priced.select("client_id", "held", "prices", _months(F.col("month"), F.col("_next"), latest).alias("month"))
    value = F.col("held").cast("decimal(20,0)") * F.col("prices")[F.col("month")]
    return each.groupBy("client_id", "month").agg(F.sum(value.cast(ROUBLES)).cast(ROUBLES).alias("securities_value"))


def monthly_performance(movements: DataFrame, trades: DataFrame, history: DataFrame) -> DataFrame:
    """Cash, securities and result of every client and month, from the client's first month to the latest of all.

    ``movements`` and ``trades`` are typed rows, ``history`` the stored USD rates.
    Rows without a date are left out.  The result is what the total gained since
    the month before, less what the client paid in.  Before the first known rate
    nothing has a value in roubles.
    """
    dated = lambda df: df.filter("transaction_date IS NOT NULL").withColumn("month", F.trunc("transaction_date", "month"))
    movements, trades = dated(movements), dated(trades)
    latest = movements.select("month").union(trades.select("month")).select(F.max("month")).scalar()
    rates = month_end_rates(history, latest)

    kind = F.col("transaction_type")
    paid_in = F.when(kind == "deposit", F.col("amount")).when(kind == "withdrawal", -F.col("amount"))
    value = F.col("quantity").cast("decimal(10,0)") * F.col("price")
    earned = F.when(kind == "sell", value).when(kind == "buy", -value)
    row = lambda paid, traded: ("client_id", "month", "currency", paid.cast("decimal(26,2)").alias("paid"), traded.cast("decimal(26,2)").alias("traded"))
    flows = movements.select(*row(paid_in, F.lit(None))).union(trades.select(*row(F.lit(None), earned)))
    total = lambda column, code: F.coalesce(F.sum(F.when(F.col("currency") == code, F.col(column))), F.lit(0)).cast(MONEY)
    monthly = flows.groupBy("client_id", "month").agg(
        *[total(c, code).alias(f"{c}_{code.lower()}") for c in ("paid", "traded") for code in ("RUB", "USD")])

    cash = lambda code: F.sum(F.col(f"paid_{code}") + F.col(f"traded_{code}")).over(_so_far("client_id")).cast(MONEY).alias(f"cash_{code}")
    known = monthly.select("client_id", F.col("month").alias("_from"), "paid_rub", "paid_usd", cash("rub"), cash("usd"),
                           _next_month("client_id").alias("_next"))
    each = known.select("*", _months(F.col("_from"), F.col("_next"), latest).alias("month"))
    holdings = month_end_holdings(trades, month_end_prices(trades, rates, latest), latest)
    valued = each.join(F.broadcast(rates), "month", "left").join(holdings, ["client_id", "month"], "left")     # a rate per month

    in_roubles = lambda rub, usd: F.col(rub) + (F.col(usd) * F.col("usd_rate")).cast(ROUBLES)
    priced = F.col("usd_rate").isNotNull()
    securities = F.when(priced, F.coalesce("securities_value", F.lit(0).cast(ROUBLES)))
    deposits = F.when(F.col("month") == F.col("_from"), in_roubles("paid_rub", "paid_usd")).when(priced, F.lit(0))
    totals = valued.select("client_id", "month", "cash_rub", "cash_usd", "usd_rate", securities.alias("securities_value"),
                           (in_roubles("cash_rub", "cash_usd") + securities).cast(ROUBLES).alias("total_value"),
                           deposits.cast(ROUBLES).alias("net_deposits"))
    by_month = Window.partitionBy("client_id").orderBy("month")
    before = F.when(F.row_number().over(by_month) == 1, F.lit(0).cast(ROUBLES)).otherwise(F.lag("total_value").over(by_month))
    return totals.withColumn("result", (F.col("total_value") - before - F.col("net_deposits")).cast(ROUBLES))


def client_monthly_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every client's cash, securities and gain or loss at the end of each month."""
    return monthly_performance(type_bank_movements(read_input(spark, source_dir, "bank_movements")),
                               type_trades(read_input(spark, source_dir, "trades")),
                               rate_history(read_input(spark, source_dir, "rate_feed"), ["USD"]))
