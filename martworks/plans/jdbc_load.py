"""Bank movements into a relational database table and back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martworks.plans.bank import etl_bank_transactions
from martworks.sources.jdbc import jdbc_append, jdbc_read_ranges


def jdbc_load_movements(spark: SparkSession, source_dir: str, url: str, properties: dict[str, str],
                        table: str = "bank_transactions", num_partitions: int = 8) -> DataFrame:
    """Append typed bank movements to ``table`` and read it back in client-id ranges."""
    jdbc_append(etl_bank_transactions(spark, source_dir), url, table, properties)
    return jdbc_read_ranges(spark, url, table, "client_id", num_partitions, properties)
