"""Per-group top-k by rank.

Filtering ``row_number() <= k`` right after the window lets Catalyst insert a
``WindowGroupLimit`` on both sides of the shuffle, so each map task sends at
most ``k`` rows per group instead of the whole group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, group_cols: list[str], order: list[Column], k: int,
                    rank_col: str = "top") -> DataFrame:
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w))
            .filter(F.col(rank_col) <= k)
            .withColumn(rank_col, F.col(rank_col).cast("long")))
