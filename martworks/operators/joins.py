"""Keyed upserts and joins of two large tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def shuffled_join(left: DataFrame, right: DataFrame, keys: str | list[str], how: str = "inner") -> DataFrame:
    """Join two tables that both grow with the data.

    Spark broadcasts a table whose files are small, through the driver, though its
    rows may be many times larger.  Here both sides are always shuffled.
    """
    return left.join(right.hint("merge"), keys, how)


def upsert_by_key(target: DataFrame, delta: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``target`` whose key is not in ``delta``, plus every ``delta`` row.

    The delta wins whatever its timestamps; keys present only in the target
    stay.  Written as one full outer join on the key, so both sides shuffle
    once and the result comes out hash-partitioned by key (AQE sizes the
    partitions), instead of a union whose partition count grows every load.
    ``target`` keys must be unique, as they are in any table this function wrote.
    """
    cols = target.columns
    d = delta.select(*cols, F.lit(True).alias("_in_delta"))
    joined = target.alias("t").join(d.alias("d"), keys, "full_outer")
    hit = F.col("d._in_delta").isNotNull()
    return joined.select(*[F.col(c) if c in keys else
                           F.when(hit, F.col(f"d.{c}")).otherwise(F.col(f"t.{c}")).alias(c) for c in cols])
