"""The corpus tables the jobs read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """``documents``: doc_id, text, lang, source, n_chars."""
    return spark.read.parquet(f"{source_dir}/documents.parquet")


def read_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """``pages``: page_id, url, html."""
    return spark.read.parquet(f"{source_dir}/pages.parquet")
