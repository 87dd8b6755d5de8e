"""Shards of near equal size in which equal texts stay together.

Longest processing time first: units sorted by size go, one after another, to
the least loaded shard.  Groups of equal texts that are large enough to matter
are units of their own; all smaller groups are hashed into a fixed number of
bundles, each a unit.  So the heap sees a bounded number of units whatever the
size of the corpus, and no group is ever split.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martworks.llm.tables import read_documents
from martworks.operators.ordering import number_within

# Bundles of small groups per shard, and how many large groups a shard may hold at most.
BUNDLES, LARGE_GROUPS = 256, 1024


def longest_first(sizes: list[tuple[str, int]], shards: int) -> list[tuple[str, int]]:
    """Give each ``(unit, size)`` a shard: largest unit first, each to the least loaded shard; ties by name."""
    heap = [(0, shard) for shard in range(shards)]
    placed = []
    for unit, size in sorted(sizes, key=lambda x: (-x[1], x[0])):
        load, shard = heapq.heappop(heap)
        placed.append((unit, shard))
        heapq.heappush(heap, (load + size, shard))
    return placed


def balanced_shards(rows: DataFrame, group: str, size: str, shards: int) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 in each shard) to ``rows``.

    Rows with the same ``group`` (a string, not null) share a shard, and the
    shards' sums of ``size`` are as even as the groups allow.
    """
    spark = rows.sparkSession
    groups = rows.groupBy(F.col(group).alias("_group")).agg(F.sum(size).alias("_size"))
    total = groups.select(F.sum("_size")).scalar()
    # at most shards * LARGE_GROUPS groups can exceed this share of the total
    large = groups.filter(F.col("_size") * (shards * LARGE_GROUPS) > total).select("_group")
    bundle = F.format_string("bundle %d", F.pmod(F.xxhash64(group), F.lit(shards * BUNDLES)))
    placed = (rows.join(F.broadcast(large), F.col(group) == F.col("_group"), "left")
              .withColumn("_unit", F.coalesce("_group", bundle)).drop("_group"))
    units = placed.groupBy("_unit").agg(F.sum(size).alias("_size"))
    plan = longest_first([(r[0], r[1]) for r in units.collect()], shards)
    plan = spark.createDataFrame(plan, "_unit string, shard int")
    return number_within(placed.join(F.broadcast(plan), "_unit").drop("_unit"), ["shard"], "slot")


def document_shards(spark: SparkSession, source_dir: str, shards: int = 16) -> DataFrame:
    """Every document's shard and its place there; documents with equal texts share a shard.

    A document's size is its text's UTF-8 bytes plus one; a null text counts as empty.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = read_documents(spark, source_dir).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.md5(text).alias("_text"))
    return balanced_shards(rows, "_text", "size", shards).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
