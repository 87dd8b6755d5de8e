"""Joins that stay balanced when one key holds a large share of the rows.

A sort-merge join sends every row of a key to one task.  When a key (a client,
a source, a group of repeated rows) holds a third of all rows, that task does a
third of the work.  ``salted_join`` finds the heavy keys of the large side and
cuts each into as many parts as its rows need; only the partner rows of a heavy
key are replicated, once per part.  Light keys join unchanged.

A key is heavy when it holds more than ``1 / PARTS_PER_TASK`` of the rows that
one shuffle partition holds on average.  There are therefore never more than
``PARTS_PER_TASK`` times as many heavy keys as shuffle partitions, whatever the
data, so their table is broadcast safely.  A row's part comes from a hash of
its values, so a retried task deals its rows out as before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martworks.operators.joins import shuffled_join

# Parts of a heavy key that fill one average shuffle partition.
PARTS_PER_TASK = 4


def heavy_keys(df: DataFrame, keys: list[str], counts: DataFrame | None = None) -> DataFrame:
    """Heavy key values of ``df`` with ``_parts``, the number of parts each needs.

    ``counts`` may supply rows per key (``keys`` and ``_rows``) when the caller
    has them already.
    """
    if counts is None:
        counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    part_rows = counts.select(F.sum("_rows")).scalar() / F.lit(float(tasks * PARTS_PER_TASK))
    return (counts.filter(F.col("_rows") > F.greatest(part_rows, F.lit(1.0)))
            .select(*keys, F.ceil(F.col("_rows") / part_rows).cast("int").alias("_parts")))


def salted_join(big: DataFrame, small: DataFrame, keys: list[str], how: str = "inner",
                heavy: DataFrame | None = None, spread: list[Column | str] | None = None, both_grow: bool = False) -> DataFrame:
    """Join ``big`` with ``small`` on ``keys`` (inner, left, left_semi or left_anti), splitting heavy keys of ``big``.

    ``heavy`` may supply the result of ``heavy_keys`` (on some of ``keys``, for
    example the client of a (client, instant) key), so that several joins of
    one table share one count.  ``spread`` names the columns whose hash deals
    a heavy key's rows over its parts; all columns by default.  With ``both_grow``
    neither table is broadcast, only the list of heavy keys.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError("salted_join supports inner, left, left_semi and left_anti joins")
    if heavy is None:
        heavy = heavy_keys(big, keys)
    hot_cols = [c for c in heavy.columns if c != "_parts"]
    hot = F.broadcast(heavy)
    tasks = int(big.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    no_key = F.greatest(*[F.col(k).isNull() for k in keys], F.lit(False))   # meets no partner: any part will do
    parts = F.when(no_key, F.lit(tasks)).otherwise(F.coalesce("_parts", F.lit(1)))
    b = (big.join(hot, hot_cols, "left")
         .withColumn("_part", F.pmod(F.xxhash64(*(spread or big.columns)), parts).cast("int")).drop("_parts"))
    s = (small.join(hot, hot_cols, "left")
         .withColumn("_part", F.explode(F.sequence(F.lit(0), F.coalesce(F.col("_parts"), F.lit(1)) - 1)))
         .drop("_parts"))
    return (shuffled_join(b, s, keys + ["_part"], how) if both_grow else b.join(s, keys + ["_part"], how)).drop("_part")


def counted_join(big: DataFrame, small: DataFrame, keys: list[str], counts: DataFrame, how: str = "inner",
                 spread: list[Column | str] | None = None) -> DataFrame:
    """``salted_join`` that looks up the heavy keys at once, from ``counts`` (``keys`` and ``_rows``), best a stored table.

    The join's plan then holds at most a short list of keys instead of the count
    that found them, and none where no key is heavy.  Use it in jobs that chain many joins.
    """
    found = heavy_keys(big, keys, counts)
    heavy = found.collect()     # at most PARTS_PER_TASK per shuffle partition
    if not heavy:
        return big.join(small, keys, how)
    return salted_join(big, small, keys, how, heavy=big.sparkSession.createDataFrame(heavy, found.schema), spread=spread)
