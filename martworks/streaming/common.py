"""Stream sources and versioned upsert tables for micro-batch writers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martworks import schemas
from martworks.operators.joins import upsert_by_key
from martworks.sources.run_tables import COMPACT_EVERY
from martworks.sources.tables import table_path, write_table


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def stream_input(spark: SparkSession, source_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """Read input ``name`` as a stream of appended Parquet files with its declared schema.

    A table stored as a single file is streamed through a glob that matches
    only that file, because a file stream needs a directory as its base path.
    """
    path = table_path(source_dir, name)
    fs, hpath = _fs(spark, path)
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        path = path[:-1] + "[" + path[-1] + "]"
    reader = spark.readStream.schema(schemas.INPUTS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def version_folders(spark: SparkSession, root: str) -> list[int]:
    """Committed versions (batch ids) under ``root``, ascending."""
    fs, hpath = _fs(spark, root)
    if not fs.exists(hpath):
        return []
    out = []
    for st in fs.listStatus(hpath):
        name = st.getPath().getName()
        if name.startswith("batch=") and fs.exists(st.getPath().suffix("/_SUCCESS")):
            out.append(int(name[len("batch="):]))
    return sorted(out)


def read_version(spark: SparkSession, root: str, schema: T.StructType, before: int | None = None) -> DataFrame:
    """The newest committed version (optionally older than ``before``); empty when there is none."""
    versions = [v for v in version_folders(spark, root) if before is None or v < before]
    if not versions:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{root}/batch={versions[-1]}")


def upsert_version(batch: DataFrame, batch_id: int, root: str, keys: list[str], schema: T.StructType) -> None:
    """Write version ``batch_id``: the previous version upserted with ``batch`` by ``keys``.

    A replayed batch recomputes from the same previous version and overwrites
    its own folder, so replays are idempotent.
    """
    spark = batch.sparkSession
    prev = read_version(spark, root, schema, before=batch_id)
    write_table(upsert_by_key(prev, batch.select(*schema.fieldNames()), keys), f"{root}/batch={batch_id}")


def read_changes(spark: SparkSession, root: str, keys: list[str], schema: T.StructType, before: int | None = None,
                 compact_every: int = COMPACT_EVERY) -> DataFrame:
    """The newest row of each key that ``write_changes`` stored, optionally by batches older than ``before``."""
    versions = [v for v in version_folders(spark, root) if before is None or v < before]
    if not versions:
        return spark.createDataFrame([], schema)
    since = max((v for v in versions if v % compact_every == 0), default=versions[0])
    folders = [f"{root}/batch={v}" for v in versions if v >= since]
    rows = spark.read.schema(T.StructType([*schema.fields, T.StructField("batch", T.LongType())])).option("basePath", root).parquet(*folders)
    others = F.struct(*[c for c in schema.fieldNames() if c not in keys])
    return rows.groupBy(*keys).agg(F.max_by(others, "batch").alias("r")).select(*keys, "r.*").select(*schema.fieldNames())


def write_changes(batch: DataFrame, batch_id: int, root: str, keys: list[str], schema: T.StructType,
                  compact_every: int = COMPACT_EVERY) -> None:
    """Write the rows of ``batch``, which replace those stored before with the same ``keys``.

    Only every ``compact_every``-th batch writes the whole table, so that readers
    never look further back.  A replayed batch overwrites its own folder.
    """
    rows = batch.select(*schema.fieldNames())
    if batch_id % compact_every == 0:
        rows = upsert_by_key(read_changes(batch.sparkSession, root, keys, schema, batch_id, compact_every), rows, keys)
    write_table(rows, f"{root}/batch={batch_id}")


def run_available(query) -> None:
    """Wait for an ``availableNow`` query and surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
