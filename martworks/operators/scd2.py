"""Type-2 slowly changing dimension, kept as the list of its changes.

Each run compares a snapshot of the source with the dimension and adds one row for
each key that it finds new, changed or deleted:

=====================  ===============  ======================================
key in the dimension   in the snapshot  added
=====================  ===============  ======================================
absent                 yes              ``new``, from 1900-01-01
active, same digest    yes              nothing
active, other digest   yes              ``changed``, from the snapshot's change time
active                 no               ``deleted``, at the run time
closed versions only   either           nothing (a returning key stays closed)
=====================  ===============  ======================================

A repair (``martworks.plans.repair``) also adds ``returned``: a key with closed
versions only is active again.

A version lasts until the key's next change.  So closing a version rewrites
nothing, and a run on an unchanged snapshot writes no rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martworks.functions.fingerprint import row_hash
from martworks.functions.timeparse import ntz_literal

OPEN_FROM = dt.datetime(1900, 1, 1)
OPEN_TO = dt.datetime(9999, 1, 1)
VERSION_COLUMNS = ["date_effective_from", "date_effective_to", "is_active", "hash"]


def snapshot_changes(changes: DataFrame, snapshot: DataFrame, run_ts: dt.datetime, key: str, tracked: list[str],
                     hashed: list[str], changed_at: str = "last_update") -> DataFrame:
    """The changes that ``snapshot``, taken at ``run_ts``, adds to the earlier ``changes``.

    ``tracked`` are the dimension's business columns (the key first);
    ``hashed`` the snapshot columns whose change makes a new version.  Returns
    ``tracked``, ``run_at``, ``change``, ``starts_at`` and ``hash``; a deleted
    key has no business values.
    """
    # the earlier changes meet the snapshot as one narrow row per key
    last = changes.groupBy(key).agg(F.max_by(F.struct("change", "hash"), "run_at").alias("last"))
    snap = snapshot.select(*tracked, F.col(changed_at).alias("_changed_at"), row_hash(snapshot, hashed).alias("hash"),
                           F.lit(True).alias("_there"))
    joined = snap.join(last, key, "full_outer")
    active = F.col("last.change") != "deleted"
    change = (F.when(F.col("last").isNull(), "new")
              .when(active & F.col("_there").isNull(), "deleted")
              .when(active & (F.col("last.hash") != F.col("hash")), "changed"))
    run = ntz_literal(run_ts)
    starts_at = F.when(change == "new", ntz_literal(OPEN_FROM)).when(change == "deleted", run).otherwise(F.col("_changed_at"))
    return joined.select(*tracked, run.alias("run_at"), change.alias("change"), starts_at.alias("starts_at"), "hash").filter(
        "change IS NOT NULL")


def versions(changes: DataFrame, key: str, tracked: list[str]) -> DataFrame:
    """The dimension: one row per version, valid in ``[date_effective_from, date_effective_to)``."""
    following = F.lead(F.struct("starts_at")).over(Window.partitionBy(key).orderBy("run_at"))
    last = F.col("_next").isNull()
    return changes.withColumn("_next", following).filter("change != 'deleted'").select(
        *tracked, F.col("starts_at").alias("date_effective_from"),
        F.when(last, ntz_literal(OPEN_TO)).otherwise(F.col("_next.starts_at")).alias("date_effective_to"), last.alias("is_active"), "hash")


def versions_sql(changes: str, key: str, tracked: list[str]) -> str:
    """``versions`` as a query over the query ``changes``."""
    return f"""
        SELECT {", ".join(tracked)}, starts_at AS date_effective_from,
               if(next IS NULL, TIMESTAMP_NTZ'{OPEN_TO}', next.starts_at) AS date_effective_to, next IS NULL AS is_active, hash
        FROM (SELECT *, lead(struct(starts_at)) OVER (PARTITION BY {key} ORDER BY run_at) AS next FROM ({changes}))
        WHERE change != 'deleted'"""
