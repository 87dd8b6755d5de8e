"""Global order statistics without a single-task window.

A window without ``partitionBy`` pulls the whole table into one task, and one
partitioned by a frequent key pulls that key's rows together.  Here rows keep
the partitions they are in (or get range partitions, where the order matters),
are written once, and each partition's local count or sum is shifted by the
total of the partitions before it.  Only one row per partition (and group) is
ever ordered together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martworks.session import stored

_PART = "_range_part"
_OFFSET = "_range_offset"


def _num_parts(df: DataFrame, num_partitions: int | None) -> int:
    return num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def _before(order: str, *groups: str) -> Window:
    return Window.partitionBy(*groups).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)


def running_total(df: DataFrame, order_cols: list[str], weight: Column | str, out_col: str,
                  num_partitions: int | None = None) -> DataFrame:
    """Add ``out_col``: the inclusive running sum of ``weight`` in the global order of ``order_cols``.

    ``order_cols`` must identify rows uniquely, so the running sum is defined.
    Range bounds are sampled, so the ranged rows are written once and read twice.
    Without ``num_partitions`` Spark joins small neighbouring ranges, so that few rows make few files.
    """
    weight = F.col(weight) if isinstance(weight, str) else weight
    ranged = stored(df.withColumn("_range_weight", weight)
                    .repartitionByRange(*([num_partitions] if num_partitions else []), *order_cols)
                    .withColumn(_PART, F.spark_partition_id()), "ranged")
    per_part = ranged.groupBy(_PART).agg(F.sum("_range_weight").alias("_part_total"))
    offsets = per_part.select(_PART, F.coalesce(F.sum("_part_total").over(_before(_PART)), F.lit(0)).alias(_OFFSET))
    local = Window.partitionBy(_PART).orderBy(*order_cols).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return (ranged.join(F.broadcast(offsets), _PART)
            .withColumn(out_col, F.col(_OFFSET) + F.sum("_range_weight").over(local))
            .drop(_PART, _OFFSET, "_range_weight"))


_WHOLE = {"sum": F.sum, "max": F.max, "last": lambda c: F.last(c, ignorenulls=True)}


def running(df: DataFrame, groups: list[str], order_cols: list[str], num_partitions: int | None = None,
            **measures: tuple[str, Column]) -> DataFrame:
    """Add aggregates over the rows of each group up to and including the row, in the order of ``order_cols``.

    Each measure is ``("sum" | "max" | "last", column)``; ``last`` is the latest value
    that is not null.  A group of any size is spread over tasks: it is ordered
    in range partitions, and what it has gathered before a partition is added there.
    Rows that ``order_cols`` doesn't tell apart may take either order.
    """
    ranged = stored(df.select("*", *[c.alias(f"_in_{n}") for n, (_, c) in measures.items()])
                    .repartitionByRange(_num_parts(df, num_partitions), *groups, *order_cols)
                    .withColumn(_PART, F.spark_partition_id()), "ranged")
    place = F.struct(*order_cols)
    whole = {n: F.max_by(f"_in_{n}", F.when(F.col(f"_in_{n}").isNotNull(), place)) if kind == "last" else _WHOLE[kind](f"_in_{n}")
             for n, (kind, _) in measures.items()}
    earlier = Window.partitionBy(*groups).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    # only groups cut by a partition's start have anything to add: one per partition at most
    carried = (ranged.groupBy(_PART, *groups).agg(*[c.alias(f"_in_{n}") for n, c in whole.items()])
               .select(_PART, *groups, F.count(F.lit(1)).over(earlier).alias("_earlier"),
                       *[_WHOLE[kind](f"_in_{n}").over(earlier).alias(f"_before_{n}") for n, (kind, _) in measures.items()])
               .filter("_earlier > 0").drop("_earlier"))
    local = Window.partitionBy(_PART, *groups).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    here = ranged.select("*", *[_WHOLE[kind](f"_in_{n}").over(local).alias(f"_here_{n}") for n, (kind, _) in measures.items()])
    same = F.col(f"h.{_PART}") == F.col(f"c.{_PART}")
    for g in groups:
        same = same & F.col(f"h.{g}").eqNullSafe(F.col(f"c.{g}"))

    def joined(name: str, kind: str) -> Column:
        now, before = F.col(f"h._here_{name}"), F.col(f"c._before_{name}")
        if kind == "sum":
            return F.coalesce(now + before, now, before)
        return F.greatest(now, before) if kind == "max" else F.coalesce(now, before)

    return here.alias("h").join(F.broadcast(carried.alias("c")), same, "left").select(
        *[F.col(f"h.{c}") for c in df.columns], *[joined(n, kind).alias(n) for n, (kind, _) in measures.items()])


def assign_dense_ids(df: DataFrame, order_cols: list[str], id_col: str, start,
                     num_partitions: int | None = None) -> DataFrame:
    """Number rows ``start, start+1, ...`` in the order of ``order_cols`` (unique), with no gaps.

    ``start`` may be an int or a scalar Column (for example a scalar subquery
    holding the current largest id plus one).
    """
    start_col = start if isinstance(start, Column) else F.lit(start)
    numbered = running_total(df, order_cols, F.lit(1).cast("long"), "_seq", num_partitions)
    return numbered.withColumn(id_col, (start_col + F.col("_seq") - 1).cast("long")).drop("_seq")


def number_within(df: DataFrame, groups: list[str], out_col: str) -> DataFrame:
    """Number the rows of each group 0, 1, 2, ... in ``out_col``, in no particular order.

    A group may hold any share of the rows: it is numbered where its rows lie,
    one run per partition, and no task gathers more of it than one partition had.
    Null group values form a group of their own.
    """
    placed = stored(df.withColumn(_PART, F.spark_partition_id())
                    .withColumn("_row", F.monotonically_increasing_id()), "numbered")
    runs = placed.groupBy(_PART, *groups).agg(F.count(F.lit(1)).alias("_rows"))
    offsets = runs.select(_PART, *groups, F.coalesce(
        F.sum("_rows").over(_before(_PART, *groups)), F.lit(0)).alias(_OFFSET)).alias("o")
    local = F.row_number().over(Window.partitionBy(_PART, *groups).orderBy("_row"))
    ranked = placed.withColumn("_seq", local).alias("r")
    same = F.col(f"r.{_PART}") == F.col(f"o.{_PART}")
    for g in groups:
        same = same & F.col(f"r.{g}").eqNullSafe(F.col(f"o.{g}"))
    return ranked.join(offsets, same).select(
        *[F.col(f"r.{c}") for c in df.columns], (F.col(_OFFSET) + F.col("_seq") - 1).cast("long").alias(out_col))
