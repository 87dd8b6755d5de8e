"""Parquet input tables read with declared schemas, and table writes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from martworks.session import stored
from martworks import schemas


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read raw input ``name`` from ``source_dir`` with its declared schema.

    A missing input raises at once (Spark reports the missing path), so a job
    never runs on nothing.
    """
    schema = schemas.INPUTS[name]
    return spark.read.schema(schema).parquet(table_path(source_dir, name))


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write ``df`` as Parquet.  Spark's file commit makes the write all-or-nothing."""
    df.write.mode(mode).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on the cluster file system (any Hadoop scheme)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def append_table(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Append ``rows`` to the table at ``path`` and return them; without a path, start a table in a fresh folder and read it."""
    if path is None:
        return stored(rows, "table")
    write_table(rows, path, mode="append")
    return rows
