"""Securities and trades: the typed tables, positions and turnover."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martworks.functions.timeparse import parse_transaction_ts
from martworks.operators.ordering import running
from martworks.operators.topk import top_k_per_group
from martworks.plans.bank import rate_calendar
from martworks.plans.rates import latest_history_rows, rate_history
from martworks.sources.tables import append_table, read_input


def etl_securities(spark: SparkSession, source_dir: str, target_path: str | None = None) -> DataFrame:
    """Load the securities master unchanged, appending it to the securities table."""
    securities = read_input(spark, source_dir, "instruments").select(
        "security_id", "security_name", "security_type", "market")
    return append_table(securities, target_path)


def type_trades(trades: DataFrame) -> DataFrame:
    return trades.select(
        "client_id", "security_id", parse_transaction_ts("transaction_date").alias("transaction_date"),
        "transaction_type", "quantity", "currency", "price")


def etl_security_transactions(spark: SparkSession, source_dir: str, target_path: str | None = None) -> DataFrame:
    """Type trade dates and append buys and sells to the security transactions table.

    A date that fails to parse fails the write job before commit, leaving the table unchanged.
    """
    typed = type_trades(read_input(spark, source_dir, "trades"))
    return append_table(typed, target_path)


def _trade_value():
    return F.col("quantity").cast("decimal(10,0)") * F.col("price")


def net_security_positions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Net quantity per client and security from all buys and sells."""
    trades = read_input(spark, source_dir, "trades")
    side = F.col("transaction_type")
    qty = F.col("quantity").cast("long")
    agg = trades.groupBy("client_id", "security_id").agg(
        F.coalesce(F.sum(F.when(side == "buy", qty)), F.lit(0).cast("long")).alias("bought"),
        F.coalesce(F.sum(F.when(side == "sell", qty)), F.lit(0).cast("long")).alias("sold"),
        F.count(F.lit(1)).alias("n_trades"))
    return agg.select("client_id", "security_id", "bought", "sold",
                      (F.col("bought") - F.col("sold")).alias("net_quantity"), "n_trades")


def _turnover_per_security(trades: DataFrame, *keys: str) -> DataFrame:
    """Pre-aggregate trades per security and the given keys (map-side combine)."""
    return trades.groupBy("security_id", *keys).agg(
        F.count(F.lit(1)).alias("n_trades"),
        F.sum(F.col("quantity").cast("long")).alias("quantity"),
        F.sum(_trade_value()).cast("decimal(36,2)").alias("turnover"))


def security_turnover_by_market(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trade counts, volume and value per market, security type, side and currency.

    Trades are summed per security first, so the join with the securities
    master sees one row per (security, side, currency) instead of every trade.
    """
    trades = read_input(spark, source_dir, "trades")
    instruments = read_input(spark, source_dir, "instruments").select("security_id", "market", "security_type")
    per_security = _turnover_per_security(trades, "transaction_type", "currency")
    return (per_security.join(instruments, "security_id")
            .groupBy("market", "security_type", "transaction_type", "currency")
            .agg(F.sum("n_trades").alias("n_trades"), F.sum("quantity").alias("quantity"),
                 F.sum("turnover").cast("decimal(36,2)").alias("turnover")))


def top_securities_by_turnover(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most traded securities per currency by turnover; unknown securities still rank."""
    trades = read_input(spark, source_dir, "trades")
    instruments = read_input(spark, source_dir, "instruments").select("security_id", "security_name")
    per_security = trades.groupBy("currency", "security_id").agg(
        F.sum(_trade_value()).cast("decimal(36,2)").alias("turnover"))
    ranked = top_k_per_group(per_security, ["currency"],
                             [F.col("turnover").desc(), F.col("security_id").asc()], k, rank_col="rank")
    return (ranked.join(instruments, "security_id", "left")
            .select("currency", "rank", "security_id", "security_name", "turnover"))


def _rouble_price(usd_rate) -> Column:
    return (F.when(F.col("currency") == "RUB", F.col("price").cast("decimal(28,6)"))
            .when(F.col("currency") == "USD", (F.col("price") * usd_rate).cast("decimal(28,6)")))


def _exact_sum(value: Column) -> Column:
    return F.coalesce(F.sum(value.cast("decimal(38,6)")), F.lit(0)).cast("decimal(38,6)")


def first_in_first_out(trades: DataFrame) -> DataFrame:
    """Match each sale with the earliest purchases not yet sold.

    ``trades``: ``client_id``, ``security_id``, ``ts``, ``transaction_type``,
    ``quantity`` and ``rub_price``.  The units that a client buys of a security
    lie on one line in the order of buying, and those sold from stock on the
    same line in the order of selling; where a purchase and a sale overlap, that
    many units pass from one to the other.  A sale beyond the stock is not
    covered by later purchases.
    """
    group = ["client_id", "security_id"]
    none = F.lit(0).cast("long")
    buys = F.col("side") == 0
    sides = trades.select(*group, "ts", F.when(F.col("transaction_type") == "buy", 0).otherwise(1).alias("side"), "rub_price",
                          F.col("quantity").cast("long").alias("units"))
    order = ["ts", "side", "rub_price"]
    counted = running(sides, group, order, bought=("sum", F.when(buys, F.col("units")).otherwise(none)),
                      sold=("sum", F.when(buys, none).otherwise(F.col("units"))))
    # sales exceed purchases by ``over`` before the row; the largest such excess so far was never covered
    over = F.col("sold") - F.col("bought") + F.when(buys, F.col("units")).otherwise(-F.col("units"))
    known = running(counted.withColumn("over", over), group, [*order, "bought", "sold"], uncovered=("max", F.col("over")))
    taken = F.least("units", F.col("uncovered") - F.col("over"))
    start = F.when(buys, F.col("bought") - F.col("units")).otherwise(F.col("sold") - F.col("units") - F.col("uncovered"))
    lots = known.select(*group, "side", "units", "rub_price", start.alias("start"), F.when(buys, F.col("units")).otherwise(taken).alias("length"))

    lot = F.struct((F.col("start") + F.col("length")).alias("end"), F.col("rub_price").alias("price"))
    held = F.col("length") > 0
    met = running(lots, group, ["start", "side"], buy=("last", F.when(buys & held, lot)), sale=("last", F.when(~buys & held, lot)))
    # a new purchase or sale starts where the one before it ends, so what the two share reaches to the nearer end
    shared = F.when(held, F.greatest(F.least("buy.end", "sale.end") - F.col("start"), none))
    shared = F.when(F.col("buy").isNotNull() & F.col("sale").isNotNull(), shared)
    priced = F.col("buy.price").isNotNull() & F.col("sale.price").isNotNull()
    total = lambda value: F.coalesce(F.sum(value), none)
    sums = met.withColumn("shared", shared).groupBy(*group).agg(
        total(F.col("shared")).alias("matched"), total(F.when(buys, F.col("units"))).alias("bought"), F.sum(F.when(~buys, F.col("units"))).alias("sold"),
        total(F.when(~priced, F.col("shared"))).alias("unpriced"),
        _exact_sum(F.when(priced, F.col("buy.price") * F.col("shared"))).alias("cost"),
        _exact_sum(F.when(priced, F.col("sale.price") * F.col("shared"))).alias("proceeds"))
    return sums.filter("sold IS NOT NULL").select(
        *group, "matched", (F.col("sold") - F.col("matched")).alias("unmatched"), (F.col("bought") - F.col("matched")).alias("open_quantity"),
        "unpriced", "cost", "proceeds", (F.col("proceeds") - F.col("cost")).cast("decimal(38,6)").alias("gain"))


def realized_trade_gains(spark: SparkSession, source_dir: str) -> DataFrame:
    """Realised rouble gain per client and security, first in, first out, at the USD rate in force on each trade's day."""
    history = rate_history(read_input(spark, source_dir, "rate_feed"), ["USD"])
    newest = history.select(F.max("rate_date")).scalar()
    calendar = rate_calendar(history).select("day", F.col("value").alias("rate"))
    trades = type_trades(read_input(spark, source_dir, "trades")).filter("transaction_date IS NOT NULL")
    dated = trades.withColumn("day", F.least(F.to_date("transaction_date"), newest)).join(F.broadcast(calendar), "day", "left")  # a row per day
    return first_in_first_out(dated.withColumnRenamed("transaction_date", "ts").withColumn("rub_price", _rouble_price(F.col("rate"))))


def client_portfolio_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every client's holdings in roubles at each security's last traded price and the latest USD rate."""
    rate = latest_history_rows(read_input(spark, source_dir, "rate_feed")).select(F.max("value")).scalar()
    trades = type_trades(read_input(spark, source_dir, "trades")).withColumn("price", _rouble_price(rate))
    last = F.max(F.struct("transaction_date", "price"))         # at equal times the highest price
    prices = trades.filter("price IS NOT NULL AND transaction_date IS NOT NULL").groupBy("security_id").agg(last.alias("last"))
    holdings = net_security_positions(spark, source_dir).filter("net_quantity != 0")
    valued = holdings.join(prices.select("security_id", "last.price"), "security_id", "left")
    value, quantity = F.col("net_quantity").cast("decimal(20,0)") * F.col("price"), F.col("net_quantity")
    sums = valued.groupBy("client_id").agg(
        F.count(F.lit(1)).alias("n_securities"), F.count(F.when(F.col("price").isNull(), 1)).alias("n_unpriced"),
        _exact_sum(F.when(quantity > 0, value)).alias("long_value"), _exact_sum(F.when(quantity < 0, value)).alias("short_value"))
    return sums.withColumn("total_value", (F.col("long_value") + F.col("short_value")).cast("decimal(38,6)"))
