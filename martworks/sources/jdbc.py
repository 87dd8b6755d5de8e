"""Relational tables over JDBC: plain appends and range-partitioned reads.

The caller passes the URL and connection properties (user, password, driver).
Reads split a numeric column into ``num_partitions`` ranges between its bounds,
one query per task, so a large table loads in parallel; filters on other
columns are pushed into each range query by Spark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def jdbc_append(df: DataFrame, url: str, table: str, properties: dict[str, str],
                num_connections: int | None = None) -> None:
    """Append rows to ``table``, creating it when absent; no deduplication.

    ``num_connections`` caps concurrent inserts by repartitioning first.
    """
    if num_connections:
        df = df.coalesce(num_connections)
    df.write.jdbc(url, table, mode="append", properties=properties)


def jdbc_bounds(spark: SparkSession, url: str, table: str, column: str,
                properties: dict[str, str]) -> tuple[int | None, int | None]:
    """Smallest and largest value of a numeric column, computed by the database."""
    bounds = spark.read.jdbc(url, f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) b",
                             properties=properties).collect()[0]
    return bounds[0], bounds[1]


def jdbc_read_ranges(spark: SparkSession, url: str, table: str, column: str, num_partitions: int,
                     properties: dict[str, str], lower: int | None = None, upper: int | None = None) -> DataFrame:
    """Read ``table`` in ``num_partitions`` parallel range queries over ``column``."""
    if lower is None or upper is None:
        lo, hi = jdbc_bounds(spark, url, table, column, properties)
        lower = lo if lower is None else lower
        upper = hi if upper is None else upper
    if lower is None:
        return spark.read.jdbc(url, table, properties=properties)
    return spark.read.jdbc(url, table, column=column, lowerBound=int(lower), upperBound=int(upper) + 1,
                           numPartitions=num_partitions, properties=properties)

