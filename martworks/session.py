"""Session helpers: recommended settings and the shared folder for written intermediates.

Jobs that must cut lineage (the run-by-run warehouse load, dense id assignment,
iterative clustering) write to, or ``checkpoint()`` into, the folder the
cluster names in ``spark.checkpoint.dir``.  That folder must be on shared
storage (HDFS, object store, NFS) so that lost executors do not take
materialised intermediates with them.
"""

from __future__ import annotations

import tempfile
import uuid
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

# Settings the jobs are tuned for.  AQE coalesces small shuffle partitions and
# splits skewed join partitions at run time; NTZ timestamps make every job
# independent of the session time zone.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # shuffle partitions are sized by AQE toward this target; scan splits stay near it too,
    # so a task's working set fits executor memory whatever the input size
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "128m",
    "spark.sql.timestampType": "TIMESTAMP_NTZ",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the runtime SQL settings the jobs are tuned for on an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of this session.

    The folder comes from ``spark.checkpoint.dir`` or, failing that, from the
    SparkContext's checkpoint directory.  The configured folder is also
    registered with the SparkContext so that ``DataFrame.checkpoint()`` writes
    there.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder "
                "(HDFS, object store or NFS) before running jobs that materialise intermediates"
            )
        # A local session is its own cluster: a folder on this machine is shared by all its tasks.
        root = tempfile.mkdtemp(prefix="martworks-checkpoints-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet into a fresh shared folder and read it back.

    The result no longer depends on how ``df`` was computed: a lost executor
    costs a re-read, never a recomputation, and values drawn from row
    positions stay fixed.
    """
    folder = fresh_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def stored_with(df: DataFrame, name: str, **measures: Column) -> tuple[DataFrame, dict[str, Any]]:
    """``stored``, and aggregates over the rows taken while they are written."""
    seen = Observation()
    table = stored(df.observe(seen, *[m.alias(k) for k, m in measures.items()]), name)
    return table, seen.get
