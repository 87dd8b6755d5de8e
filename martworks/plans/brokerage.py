"""The brokerage tables loaded month by month, with both client rankings read after each load.

A run is a calendar month that has a movement, a trade or a rate document.  It
appends its month to the stored tables (``martworks.sources.run_tables``) and is
logged last, so a stopped load goes on with the month it was in.  The rankings are
views over the stored tables: they are defined once and show whatever has been
loaded when they are read.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martworks import schemas
from martworks.functions.timeparse import ntz_literal, parse_transaction_ts
from martworks.plans.bank import type_bank_movements
from martworks.plans.clients import clean_clients
from martworks.plans.rankings import TOP_K
from martworks.plans.rates import DEFAULT_CODES, rate_history, reject_reasons
from martworks.plans.trades import type_trades
from martworks.session import fresh_folder
from martworks.sources.run_tables import APPENDED, UPSERTED, RunTables, Stored, define_view
from martworks.sources.tables import read_input

RANKINGS = schemas.struct(("month", schemas.DATE), ("ranking", schemas.STR), ("transaction_type", schemas.STR), ("top", schemas.BIGINT),
                          ("client_id", schemas.BIGINT), ("client_name", schemas.STR),
                          ("total_amount", schemas.T.DecimalType(38, 3)), ("date", schemas.DATE))
TABLES = {
    "clients": Stored(schemas.CLIENTS, APPENDED),
    "securities": Stored(schemas.INSTRUMENTS, APPENDED),
    "bank_transactions": Stored(schemas.BANK_TRANSACTIONS, APPENDED),
    "security_transactions": Stored(schemas.SECURITY_TRANSACTIONS, APPENDED),
    # a document that lands later replaces the rate of its code and date
    "rates": Stored(schemas.RATE_HISTORY, UPSERTED, ("char_code", "rate_date")),
    "rejected_rates": Stored(schemas.struct(("doc_id", schemas.BIGINT), ("file_name", schemas.STR), ("reason", schemas.STR))),
    "month_rankings": Stored(RANKINGS),
}
LOADED = [t for t in TABLES if t != "month_rankings"]

# Amounts are summed per client before clients and rates are joined.
RANKING_SQL = """
    WITH latest AS (
        SELECT char_code AS currency, rate_date,
               if(nominal = 1, value, CAST(raise_error(concat('rate nominal is not 1 for ', char_code)) AS DECIMAL(12, 4))) AS factor
        FROM ({rates}) WHERE rate_date = (SELECT max(rate_date) FROM ({rates}))),
    amounts AS (
        SELECT client_id, transaction_type, currency, sum({amount}) AS amount FROM ({movements})
        WHERE currency IN ({codes}) GROUP BY client_id, transaction_type, currency),
    totals AS (
        SELECT client_id, client_name, transaction_type, CAST(sum(amount * factor) AS DECIMAL(38, 6)) AS total, max(rate_date) AS date
        FROM amounts JOIN latest USING (currency) JOIN ({clients}) USING (client_id)
        GROUP BY client_id, client_name, transaction_type)
    SELECT client_id, client_name, transaction_type, CAST(top AS BIGINT) AS top, CAST(round(total, 3) AS DECIMAL(38, 3)) AS {total}, date
    FROM (SELECT *, row_number() OVER (PARTITION BY transaction_type ORDER BY total DESC NULLS FIRST, client_id, client_name) AS top
          FROM totals)
    WHERE top <= {k}"""
# Ranking: its view, the table it ranks, what a row is worth, and the name of its total.
VIEWS = {
    "bank": ("brokerage_top_clients_bank", "bank_transactions", "amount", "rounded_total_amount"),
    "securities": ("brokerage_top_clients_securities", "security_transactions", "CAST(quantity AS DECIMAL(10, 0)) * price",
                   "securities_portfolio"),
}


def define_rankings(tables: RunTables, k: int = TOP_K) -> None:
    """Define both rankings as views over the stored tables, which need one finished run."""
    for view, movements, amount, total in VIEWS.values():
        define_view(tables.spark, view, RANKING_SQL.format(
            rates=tables.current_sql("rates"), clients=tables.current_sql("clients"), movements=tables.current_sql(movements),
            amount=amount, total=total, codes=", ".join(f"'{c}'" for c in DEFAULT_CODES), k=k))


def months_of(spark: SparkSession, source_dir: str) -> list[dt.datetime]:
    """Months with a movement, a trade or a rate document, ascending.  A date that does not parse fails the load here."""
    dated = [read_input(spark, source_dir, t).select(parse_transaction_ts("transaction_date").alias("at")) for t in ("bank_movements", "trades")]
    landed = read_input(spark, source_dir, "rate_feed").select(F.col("landed_at").alias("at"))
    month = F.date_trunc("month", "at").cast("timestamp_ntz").alias("month")
    found = dated[0].unionAll(dated[1]).unionAll(landed).select(month).filter("month IS NOT NULL").distinct()
    return sorted(r.month for r in found.collect())


def _of_month(rows: DataFrame, month: dt.datetime, stored: DataFrame, undated: bool) -> DataFrame:
    """Source rows dated in ``month``; with ``undated`` also those without a date that are not ``stored`` yet.

    Dates are text whose order is that of time, so the filter reaches the Parquet scan.
    """
    at, following = F.col("transaction_date"), (month + dt.timedelta(days=32)).replace(day=1)
    dated = rows.filter((at >= f"{month:%Y-%m}") & (at < f"{following:%Y-%m}"))
    if not undated:
        return dated
    known = stored.filter("transaction_date IS NULL").select(*[F.col(c).cast(rows.schema[c].dataType) for c in rows.columns])
    return dated.unionByName(rows.filter(at.isNull()).exceptAll(known))


def load_month(tables: RunTables, source_dir: str, month: dt.datetime, prev: dt.datetime | None, last: bool) -> None:
    """Append one month to every table; the first also loads all clients and securities, the last the rows without a date."""
    spark = tables.spark
    tables.start_run(prev)
    feed = read_input(spark, source_dir, "rate_feed").filter(F.date_trunc("month", "landed_at").cast("timestamp_ntz") == ntz_literal(month))
    rows = {"rates": rate_history(feed), "rejected_rates": reject_reasons(feed)}
    for name, source, typed in (("bank_transactions", "bank_movements", type_bank_movements), ("security_transactions", "trades", type_trades)):
        rows[name] = typed(_of_month(read_input(spark, source_dir, source), month, tables.read(name, prev), last))
    if prev is None:
        rows |= {"clients": clean_clients(read_input(spark, source_dir, "client_records")),
                 "securities": read_input(spark, source_dir, "instruments")}
    with ThreadPoolExecutor(max_workers=len(rows)) as pool:
        for done in [pool.submit(tables.write, name, df, month, prev) for name, df in rows.items()]:
            done.result()
    tables.finish_run(month, list(rows))


def rank_month(tables: RunTables, month: dt.datetime) -> None:
    """Keep what both views show now as the rankings of ``month``, the month loaded last."""
    both = [tables.spark.table(view).select(F.lit(month.date()).alias("month"), F.lit(name).alias("ranking"), "transaction_type", "top",
                                            "client_id", "client_name", F.col(total).alias("total_amount"), "date")
            for name, (view, _, _, total) in VIEWS.items()]
    tables.write("month_rankings", both[0].unionByName(both[1]), month, None)
    tables.finish_run(month, ["month_rankings"])


def load_brokerage(spark: SparkSession, source_dir: str, root: str) -> RunTables:
    """Load every month not loaded under ``root`` yet, in order, and rank the clients after each."""
    tables = RunTables(spark, root, TABLES)
    prev, months = tables.last_run(), months_of(spark, source_dir)
    if prev:
        define_rankings(tables)
        if not tables.loaded("month_rankings", prev):       # stopped between loading and ranking it
            rank_month(tables, prev)
    for month in [m for m in months if prev is None or m > prev]:
        load_month(tables, source_dir, month, prev, last=month == months[-1])
        if prev is None:
            define_rankings(tables)
        rank_month(tables, month)
        prev = month
    return tables


def brokerage_full_load(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Both rankings as they stood after each month's load.

    Without a ``root`` the tables are loaded into a fresh folder.
    """
    return load_brokerage(spark, source_dir, root or fresh_folder(spark, "brokerage")).history("month_rankings")
