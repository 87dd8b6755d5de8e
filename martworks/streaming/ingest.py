"""Continuous typed ingest of bank movements and trades into their tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martworks import schemas
from martworks.plans.bank import type_bank_movements
from martworks.plans.trades import type_trades
from martworks.session import fresh_folder
from martworks.streaming.common import run_available, stream_input


def _ingest(spark: SparkSession, source_dir: str, name: str, typer, schema, table_path: str | None,
            checkpoint: str | None, max_files: int | None) -> DataFrame:
    base = None if table_path and checkpoint else fresh_folder(spark, f"stream-{name}")
    table_path = table_path or f"{base}/table"
    checkpoint = checkpoint or f"{base}/checkpoint"
    query = (typer(stream_input(spark, source_dir, name, max_files)).writeStream
             .format("parquet").option("path", table_path).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    run_available(query)
    return spark.read.schema(schema).parquet(table_path)


def streaming_bank_ingest(spark: SparkSession, source_dir: str, table_path: str | None = None,
                          checkpoint: str | None = None, max_files: int | None = None) -> DataFrame:
    """Append arriving bank movements, typed, to the bank transactions table.

    Runs until the available files are consumed (``availableNow``); rerun with
    the same ``checkpoint`` to pick up new files.  The Parquet sink's metadata
    log makes the table exactly-once across stops and restarts.
    """
    return _ingest(spark, source_dir, "bank_movements", type_bank_movements, schemas.BANK_TRANSACTIONS,
                   table_path, checkpoint, max_files)


def streaming_trade_ingest(spark: SparkSession, source_dir: str, table_path: str | None = None,
                           checkpoint: str | None = None, max_files: int | None = None) -> DataFrame:
    """Append arriving trades, typed, to the security transactions table (exactly-once)."""
    return _ingest(spark, source_dir, "trades", type_trades, schemas.SECURITY_TRANSACTIONS,
                   table_path, checkpoint, max_files)
