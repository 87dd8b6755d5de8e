"""Exact deduplication of texts.

Texts are grouped by a 128-bit content hash together with the text itself, so
only byte-equal texts fall into one group even if two texts share the hash.
Equal texts are combined in each task before the shuffle: a text with a third of
all rows costs one row per task.  Each document then finds its group by digest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martworks.llm.tables import read_documents
from martworks.operators.skew import heavy_keys, salted_join
from martworks.session import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is."""
    only_ascii = F.octet_length(text) == F.char_length(text)
    return F.when(only_ascii, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def exact_duplicates(docs: DataFrame, columns: list[str] | None = None, keep: str = "smallest") -> DataFrame:
    """Mark, among documents whose texts are equal but for the case of A-Z, the one to keep.

    Returns ``columns`` of ``docs`` (``doc_id`` by default) with ``keep_id``
    (the kept document of the group: its ``smallest`` or ``largest`` id),
    ``group_size``, ``kept`` and ``text_sha256`` (of the lower-cased text).

    A null text counts as empty.  A null ``doc_id`` is kept only where no row of
    its group has an id.  Rows that repeat both id and text share their fate.
    """
    best = {"smallest": F.min, "largest": F.max}[keep]
    text = lower_ascii(F.coalesce(F.col("text"), F.lit("")))
    groups = (docs.select("doc_id", text.alias("_text"))
              .groupBy(F.unhex(F.md5("_text")).alias("_hash"), "_text")
              .agg(best("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
              .filter(F.col("group_size") > 1)
              .select("_hash", F.sha2("_text", 256).alias("text_sha256"), "keep_id", "group_size"))
    groups = stored(groups, "equal-texts")
    carried = columns or ["doc_id"]
    rows = (docs.withColumn("_text", text)
            .select(F.struct(*carried).alias("_row"), F.col("doc_id").alias("_id"),
                    F.unhex(F.md5("_text")).alias("_hash"), F.sha2("_text", 256).alias("text_sha256")))
    keys = ["_hash", "text_sha256"]
    heavy = heavy_keys(groups, keys, groups.select(*keys, F.col("group_size").alias("_rows")))
    found = salted_join(rows, groups, keys, "left", heavy=heavy, spread=["_id"])
    repeated = F.col("group_size").isNotNull()
    keep_id = F.when(repeated, F.col("keep_id")).otherwise(F.col("_id"))
    return found.select(*[F.col("_row")[c].alias(c) for c in carried], keep_id.alias("keep_id"),
                        F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
                        F.col("_id").eqNullSafe(keep_id).alias("kept"), "text_sha256")


def exact_document_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with the newest copy of its text, which is the one that stays."""
    return exact_duplicates(read_documents(spark, source_dir), keep="largest")
