"""Landed exchange-rate documents stored as one JSON file each.

Each file is read whole (``wholetext``), so pretty-printed documents stay
intact; the file path and modification time come from the file source's
metadata column.  The result has the columns of the rate feed table and
feeds ``martworks.plans.rates`` directly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_rate_documents(spark: SparkSession, path: str, pattern: str = "*.json") -> DataFrame:
    """One row per landed document under ``path``: doc_id, landed_at, file_name, body.

    ``doc_id`` is a stable 64-bit hash of the file path.
    """
    docs = (spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", pattern)
            .text(path, wholetext=True)
            .select(F.col("value").alias("body"), F.col("_metadata.file_path").alias("file_name"),
                    F.col("_metadata.file_modification_time").alias("modified")))
    return docs.select(F.xxhash64("file_name").alias("doc_id"),
                       F.col("modified").cast("timestamp_ntz").alias("landed_at"), "file_name", "body")
