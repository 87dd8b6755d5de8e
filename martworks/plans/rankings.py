"""Client rankings valued at the latest exchange rate.

Plan shape (both rankings):

1. keep movements in a convertible currency and pre-aggregate them per
   ``(client_id, transaction_type, currency)`` -- map-side combine, so a client
   holding a third of all rows costs one partial sum per map task;
2. value the sums with the latest rates (one row per code, broadcast);
3. join the cleaned clients (shuffle or AQE broadcast, chosen at run time) and
   total per ``(client_id, client_name, transaction_type)``;
4. rank within each transaction type; the ``top <= k`` filter becomes a
   ``WindowGroupLimit`` on both sides of the shuffle.

Money stays decimal throughout, so totals are exact and independent of row
order and partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martworks.functions.money import round_money
from martworks.functions.timeparse import parse_transaction_ts
from martworks.operators.skew import salted_join
from martworks.operators.topk import top_k_per_group
from martworks.plans.bank import rate_calendar
from martworks.plans.clients import clean_clients
from martworks.plans.rates import DEFAULT_CODES, latest_history_rows, rate_history
from martworks.sources.tables import read_input

TOP_K = 10


def conversion_table(latest: DataFrame, base_currency: str | None = None) -> DataFrame:
    """Per currency: the factor to multiply amounts by and the rate date.

    Converted codes use their latest ``value``; a nominal other than 1 fails the
    job.  With ``base_currency`` that currency passes at face value (factor 1),
    provided some rate exists at all.  At most one row per code, so broadcasting
    it is always safe.
    """
    rates = latest.select(
        F.col("char_code").alias("currency"),
        F.when(F.col("nominal") == 1, F.col("value"))
         .otherwise(F.raise_error(F.concat(F.lit("rate nominal is not 1 for "), F.col("char_code"))))
         .cast("decimal(12,4)").alias("factor"),
        "rate_date",
    )
    if base_currency is None:
        return rates
    base = (latest.agg(F.max("rate_date").alias("rate_date"))
            .filter(F.col("rate_date").isNotNull())
            .select(F.lit(base_currency).alias("currency"),
                    F.lit(1).cast("decimal(12,4)").alias("factor"), "rate_date"))
    return rates.unionByName(base)


def latest_conversion(spark: SparkSession, source_dir: str, base_currency: str | None = None,
                      codes: Sequence[str] = DEFAULT_CODES) -> DataFrame:
    return conversion_table(latest_history_rows(read_input(spark, source_dir, "rate_feed"), codes), base_currency)


def _value_per_client(amounts: DataFrame, value_expr, conv: DataFrame, currencies: Sequence[str]) -> DataFrame:
    """Pre-aggregate per (client_id, transaction_type, currency), then apply the factor.

    Only currencies that can convert are read; the inner join with the
    conversion table drops them when no rate exists.
    """
    kept = amounts.filter(F.col("currency").isin(*currencies))
    partial = kept.groupBy("client_id", "transaction_type", "currency").agg(F.sum(value_expr).alias("s"))
    return (partial.join(F.broadcast(conv), "currency")
            .select("client_id", "transaction_type", (F.col("s") * F.col("factor")).alias("v"),
                    "rate_date"))


def _totals(valued: DataFrame, clients: DataFrame, total_col: str) -> DataFrame:
    named = clients.select("client_id", "client_name")
    return (valued.join(named, "client_id")
            .groupBy("client_id", "client_name", "transaction_type")
            .agg(F.sum("v").cast("decimal(38,6)").alias(total_col), F.max("rate_date").alias("date")))


def _currencies(base_currency: str | None, codes: Sequence[str] = DEFAULT_CODES) -> list[str]:
    return list(codes) + ([base_currency] if base_currency else [])


def bank_totals(clients: DataFrame, movements: DataFrame, conv: DataFrame,
                currencies: Sequence[str] = ("USD", "RUB")) -> DataFrame:
    return _totals(_value_per_client(movements, F.col("amount"), conv, currencies), clients, "total_amount")


def security_totals(clients: DataFrame, trades: DataFrame, conv: DataFrame,
                    currencies: Sequence[str] = ("USD", "RUB")) -> DataFrame:
    value = F.col("quantity").cast("decimal(10,0)") * F.col("price")
    return _totals(_value_per_client(trades, value, conv, currencies), clients, "total_value")


def rank_clients(totals: DataFrame, total_col: str, out_col: str, k: int = TOP_K) -> DataFrame:
    order = [F.col(total_col).desc_nulls_first(), F.col("client_id").asc(), F.col("client_name").asc()]
    ranked = top_k_per_group(totals, ["transaction_type"], order, k, rank_col="top")
    # at most k rows per transaction type: one task sorts the finished mart
    return (ranked.select("client_id", "client_name", "transaction_type", "top",
                          round_money(total_col, 3).alias(out_col), "date")
            .coalesce(1).sortWithinPartitions("transaction_type", "top"))


def _inputs(spark: SparkSession, source_dir: str, fact: str):
    clients = clean_clients(read_input(spark, source_dir, "client_records"))
    return clients, read_input(spark, source_dir, fact)


def client_bank_totals(spark: SparkSession, source_dir: str, base_currency: str | None = None) -> DataFrame:
    """Unranked totals per client and bank transaction type at the latest rate."""
    clients, movements = _inputs(spark, source_dir, "bank_movements")
    return bank_totals(clients, movements, latest_conversion(spark, source_dir, base_currency),
                       _currencies(base_currency))


def client_security_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unranked traded value (gross, both sides) per client and side at the latest rate."""
    clients, trades = _inputs(spark, source_dir, "trades")
    return security_totals(clients, trades, latest_conversion(spark, source_dir), _currencies(None))


def top_clients_bank(spark: SparkSession, source_dir: str, base_currency: str | None = None,
                     k: int = TOP_K, view_name: str | None = "top_clients_bank") -> DataFrame:
    """Ten largest clients per bank transaction type, published as a temporary view."""
    totals = client_bank_totals(spark, source_dir, base_currency)
    mart = rank_clients(totals, "total_amount", "rounded_total_amount", k)
    if view_name:
        mart.createOrReplaceTempView(view_name)
    return mart


def top_clients_bank_rub_base(spark: SparkSession, source_dir: str) -> DataFrame:
    """The bank ranking counting rouble movements at face value."""
    return top_clients_bank(spark, source_dir, base_currency="RUB", view_name="top_clients_bank_rub_base")


def top_clients_securities(spark: SparkSession, source_dir: str, k: int = TOP_K,
                           view_name: str | None = "top_clients_securities") -> DataFrame:
    """Ten largest clients per trade side by traded value, published as a temporary view."""
    totals = client_security_totals(spark, source_dir)
    mart = rank_clients(totals, "total_value", "securities_portfolio", k)
    if view_name:
        mart.createOrReplaceTempView(view_name)
    return mart


def convert_bank_amounts(spark: SparkSession, source_dir: str, base_currency: str | None = None) -> DataFrame:
    """Every kept bank movement with its amount valued at the latest rate (no aggregation)."""
    movements = read_input(spark, source_dir, "bank_movements")
    conv = latest_conversion(spark, source_dir, base_currency)
    return (movements.join(F.broadcast(conv), "currency")
            .select("client_id", "transaction_type", "currency", "amount",
                    (F.col("amount") * F.col("factor")).cast("decimal(28,6)").alias("converted_amount"),
                    "rate_date"))


def bank_movements_with_clients(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bank movements with the cleaned client name; unknown clients drop out.

    A row-preserving join cannot pre-aggregate, so heavy clients are split
    over salted buckets (``salted_join``).
    """
    clients, movements = _inputs(spark, source_dir, "bank_movements")
    return (salted_join(movements, clients.select("client_id", "client_name"), ["client_id"])
            .select("client_id", "client_name",
                    parse_transaction_ts("transaction_date").alias("transaction_date"),
                    "transaction_type", "currency", "amount"))


def monthly_top_clients_bank(spark: SparkSession, source_dir: str, k: int = TOP_K) -> DataFrame:
    """Ten largest clients per calendar month and bank transaction type, by USD amount valued
    at the USD rate in force on the month's last day.

    Movements are summed per (client, type, month) before anything else; the
    month-end rate comes from the broadcast day-to-rate calendar (one row per
    calendar day).  Months ending before the first stored rate have no rows.
    """
    history = rate_history(read_input(spark, source_dir, "rate_feed"), ["USD"])
    newest = history.select(F.max("rate_date")).scalar()
    calendar = F.broadcast(rate_calendar(history).select(
        F.col("day").alias("lookup_day"), F.col("rate_date"), F.col("value")))
    movements = (read_input(spark, source_dir, "bank_movements")
                 .filter(F.col("transaction_date").isNotNull() & (F.col("currency") == "USD"))
                 .withColumn("ts", parse_transaction_ts("transaction_date")))
    partial = (movements.groupBy("client_id", "transaction_type", F.trunc("ts", "month").alias("month"))
               .agg(F.sum("amount").alias("s"))
               .withColumn("lookup_day", F.least(F.last_day("month"), newest)))
    valued = partial.join(calendar, "lookup_day").select(
        "client_id", "transaction_type", "month", (F.col("s") * F.col("value")).alias("v"), "rate_date")
    clients = clean_clients(read_input(spark, source_dir, "client_records")).select("client_id", "client_name")
    totals = (valued.join(clients, "client_id")
              .groupBy("month", "client_id", "client_name", "transaction_type")
              .agg(F.sum("v").cast("decimal(38,6)").alias("total"), F.max("rate_date").alias("rate_date")))
    order = [F.col("total").desc_nulls_first(), F.col("client_id").asc(), F.col("client_name").asc()]
    ranked = top_k_per_group(totals, ["month", "transaction_type"], order, k, rank_col="top")
    return ranked.select("month", "transaction_type", "top", "client_id", "client_name",
                         round_money("total", 3).alias("rounded_total_amount"), "rate_date")
