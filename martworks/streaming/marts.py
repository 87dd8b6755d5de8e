"""Streaming rate history, daily flows and client rankings.

Each job runs its queries until the available input is consumed
(``availableNow``) and returns the table as published after the last batch.
Rerunning with the same ``root`` resumes from the stored progress and state.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martworks import schemas
from martworks.functions.timeparse import parse_transaction_ts
from martworks.plans.clients import clean_clients
from martworks.plans.rankings import TOP_K, conversion_table, rank_clients
from martworks.plans.rates import DEFAULT_CODES, HISTORY_COLUMNS, dedupe_rates, latest_of, rate_rows, reject_reasons
from martworks.session import fresh_folder
from martworks.sources.tables import read_input, write_table
from martworks.streaming.common import read_changes, read_version, run_available, stream_input, upsert_version, write_changes

STORED_RATES = schemas.struct(*[(f.name, f.dataType) for f in schemas.RATE_HISTORY.fields],
                              ("landed_at", schemas.TS), ("doc_id", schemas.BIGINT))
DAILY_FLOWS = schemas.struct(("day", schemas.DATE), ("transaction_type", schemas.STR), ("currency", schemas.STR),
                             ("n_rows", schemas.BIGINT), ("total_amount", schemas.T.DecimalType(25, 2)))
TOTALS = schemas.struct(("client_id", schemas.BIGINT), ("transaction_type", schemas.STR),
                        ("currency", schemas.STR), ("s", schemas.T.DecimalType(38, 2)))
TOTAL_KEYS = ["client_id", "transaction_type", "currency"]


def _root(spark: SparkSession, root: str | None, name: str) -> str:
    return root or fresh_folder(spark, name)


# ---- rate history --------------------------------------------------------------------------

def _rate_batch_writer(root: str, codes: Sequence[str]):
    def write(batch: DataFrame, batch_id: int) -> None:
        write_table(reject_reasons(batch, codes), f"{root}/rejects/batch={batch_id}")
        prev = read_version(batch.sparkSession, f"{root}/history", STORED_RATES, before=batch_id)
        merged = dedupe_rates(prev.unionByName(rate_rows(batch, codes)))
        write_table(merged.select(*STORED_RATES.fieldNames()), f"{root}/history/batch={batch_id}")
    return write


def start_rate_stream(spark: SparkSession, source_dir: str, root: str, codes: Sequence[str] = DEFAULT_CODES,
                      max_files: int | None = None):
    feed = stream_input(spark, source_dir, "rate_feed", max_files)
    return (feed.writeStream.foreachBatch(_rate_batch_writer(root, codes))
            .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start())


def stored_rate_history(spark: SparkSession, root: str) -> DataFrame:
    return read_version(spark, f"{root}/history", STORED_RATES)


def streaming_rate_ingest(spark: SparkSession, source_dir: str, codes: Sequence[str] = DEFAULT_CODES,
                          root: str | None = None) -> DataFrame:
    """Rate documents as they land, upserted into the history by code and rate date.

    The latest landed document wins, then the larger doc_id, whatever the
    arrival order; unusable documents are set aside with their file name.
    """
    root = _root(spark, root, "stream-rates")
    run_available(start_rate_stream(spark, source_dir, root, codes))
    return stored_rate_history(spark, root).select(*HISTORY_COLUMNS)


# ---- daily flows ---------------------------------------------------------------------------

def streaming_daily_flows(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Daily bank flows per type and currency, kept as streaming aggregation state.

    No watermark: back-dated rows still count in their own day.  The state
    holds one group per day, type and currency, so it stays small.
    """
    root = _root(spark, root, "stream-daily-flows")
    movements = stream_input(spark, source_dir, "bank_movements")
    flows = (movements.filter(F.col("transaction_date").isNotNull())
             .withColumn("ts", parse_transaction_ts("transaction_date"))
             .groupBy(F.to_date("ts").alias("day"), "transaction_type", "currency")
             .agg(F.count(F.lit(1)).alias("n_rows"), F.sum("amount").cast("decimal(25,2)").alias("total_amount")))
    keys = ["day", "transaction_type", "currency"]
    query = (flows.writeStream.outputMode("update")
             .foreachBatch(lambda b, i: upsert_version(b, i, f"{root}/table", keys, DAILY_FLOWS))
             .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start())
    run_available(query)
    return read_version(spark, f"{root}/table", DAILY_FLOWS)


# ---- rankings ------------------------------------------------------------------------------

def _publish(spark: SparkSession, root: str, clients: DataFrame, total_col: str, out_col: str, view: str,
             batch_id: int | None) -> DataFrame:
    totals = read_changes(spark, f"{root}/totals", TOTAL_KEYS, TOTALS)
    history = stored_rate_history(spark, f"{root}/rates").select(*HISTORY_COLUMNS)
    conv = conversion_table(latest_of(history))
    valued = (totals.join(F.broadcast(conv), "currency")
              .select("client_id", "transaction_type", (F.col("s") * F.col("factor")).alias("v"), "rate_date"))
    grouped = (valued.join(clients.select("client_id", "client_name"), "client_id")
               .groupBy("client_id", "client_name", "transaction_type")
               .agg(F.sum("v").cast("decimal(38,6)").alias(total_col), F.max("rate_date").alias("date")))
    ranking = rank_clients(grouped, total_col, out_col, TOP_K)
    name = "final" if batch_id is None else f"batch={batch_id}"
    write_table(ranking, f"{root}/ranking/{name}")
    published = spark.read.parquet(f"{root}/ranking/{name}").orderBy("transaction_type", "top")
    published.createOrReplaceTempView(view)
    return published


def _streaming_ranking(spark: SparkSession, source_dir: str, fact: str, value, total_col: str, out_col: str,
                       view: str, root: str | None, max_files: int | None = None) -> DataFrame:
    root = _root(spark, root, f"stream-{view}")
    clients = clean_clients(read_input(spark, source_dir, "client_records"))
    rate_query = start_rate_stream(spark, source_dir, f"{root}/rates", max_files=max_files)
    facts = stream_input(spark, source_dir, fact, max_files).filter(F.col("currency").isin(*DEFAULT_CODES))
    totals = facts.groupBy(*TOTAL_KEYS).agg(
        F.sum(value).cast("decimal(38,2)").alias("s"))

    def write(batch: DataFrame, batch_id: int) -> None:
        write_changes(batch, batch_id, f"{root}/totals", TOTAL_KEYS, TOTALS)
        _publish(spark, root, clients, total_col, out_col, view, batch_id)

    fact_query = None
    try:
        fact_query = (totals.writeStream.outputMode("update").foreachBatch(write)
                      .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start())
        run_available(rate_query)
        run_available(fact_query)
    finally:
        for query in (rate_query, fact_query):
            if query is not None and query.isActive:
                query.stop()
    return _publish(spark, root, clients, total_col, out_col, view, None)


def streaming_top_clients_bank(spark: SparkSession, source_dir: str, root: str | None = None,
                               max_files: int | None = None) -> DataFrame:
    """Bank top-10 kept current as movements and rates arrive.

    Running totals per (client, type, currency) are streaming aggregation
    state, and a batch writes only those that it changed; after each batch the ranking is republished from the totals, the
    newest stored USD rate and the cleaned clients.
    """
    return _streaming_ranking(spark, source_dir, "bank_movements", F.col("amount"), "total_amount",
                              "rounded_total_amount", "top_clients_bank", root, max_files)


def streaming_top_clients_securities(spark: SparkSession, source_dir: str, root: str | None = None,
                                     max_files: int | None = None) -> DataFrame:
    """Securities top-10 kept current as trades and rates arrive (gross traded value per side)."""
    value = F.col("quantity").cast("decimal(10,0)") * F.col("price")
    return _streaming_ranking(spark, source_dir, "trades", value, "total_value", "securities_portfolio",
                              "top_clients_securities", root, max_files)
