"""Repair of a loaded warehouse that missed changes of its source.

Incremental loads only see rows whose change time moved.  A product that changed
without it, was deleted, or waited for its supplier differs from the source for
good.  A repair compares the warehouse with the newest source snapshots and writes
its tables as one more run, just after the last: readers see all of it or nothing,
a stopped repair can start again, and later loads go on from there.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martworks import schemas
from martworks.functions.fingerprint import row_hash
from martworks.functions.timeparse import ntz_literal
from martworks.operators.joins import shuffled_join
from martworks.operators.skew import salted_join
from martworks.plans.warehouse import (DIMENSION_CHANGES, SUPPLIER_HASHED, SUPPLIER_TRACKED, Warehouse, load_warehouse, new_key_pairs,
                                       snapshot_at)
from martworks.session import fresh_folder, stored
from martworks.sources.run_tables import RunTables, Stored
from martworks.sources.tables import read_input

UNKNOWN_SUPPLIER, REMOVED = "products_of_unknown_suppliers", "removed_products"


def set_aside(wh: Warehouse) -> RunTables:
    """What repairs left out: source products of unknown suppliers, and products removed from dds (surrogate ids)."""
    return RunTables(wh.spark, f"{wh.root}/repairs", {UNKNOWN_SUPPLIER: Stored(schemas.PRODUCTS), REMOVED: Stored(schemas.PRODUCTS)})


def _newest_snapshot(spark: SparkSession, source_dir: str, table: str) -> tuple[DataFrame, dt.datetime | None]:
    """The newest snapshot's rows, exact repeats once, and its time."""
    rows = read_input(spark, source_dir, table)
    taken = rows.select(F.max("snapshot_at")).first()[0]
    return (snapshot_at(rows, taken) if taken else rows.drop("snapshot_at")), taken


def reopened_suppliers(wh: Warehouse, suppliers: DataFrame, taken: dt.datetime, run_ts: dt.datetime) -> DataFrame:
    """A new dimension version, from the snapshot's time on, for each supplier in it that has no active one."""
    keys = wh.current("supplier_key_map").withColumnRenamed("supplier_nk", "id")
    keyed = shuffled_join(suppliers, keys, "id").withColumn("id", F.col("supplier_sk")).drop("supplier_sk")
    active = wh.current(DIMENSION_CHANGES).groupBy("id").agg(F.max_by("change", "run_at").alias("last")).filter("last != 'deleted'")
    return keyed.withColumn("hash", row_hash(keyed, SUPPLIER_HASHED)).join(active, "id", "left_anti").select(
        *SUPPLIER_TRACKED, ntz_literal(run_ts).alias("run_at"), F.lit("returned").alias("change"), ntz_literal(taken).alias("starts_at"), "hash")


def repair(wh: Warehouse, source_dir: str) -> DataFrame:
    """Make dds products and active suppliers match the newest source snapshots.

    Products get the source's values under their stored surrogate ids; those the key
    map lacks get the next ones.  Products of suppliers without a surrogate id
    and products that left the source are set aside (``set_aside``).  Returns
    every dds product with ``repair``: ``added``, ``replaced`` or ``kept``; none
    where nothing was ever loaded.
    """
    prev = wh.last_run()
    if prev is None:
        return wh.read("dds_products", None).withColumn("repair", F.lit("kept"))
    run_ts = prev + dt.timedelta(microseconds=1)
    wh.start_run(prev)
    products, _ = _newest_snapshot(wh.spark, source_dir, "product_snapshots")
    wh.write("product_key_map", new_key_pairs(wh.read("product_key_map", prev), products, "product_sk", "product_nk"), run_ts, prev)

    keyed = shuffled_join(products, wh.read("product_key_map", run_ts).withColumnRenamed("product_nk", "id"), "id")
    suppliers = wh.read("supplier_key_map", prev).withColumnRenamed("supplier_nk", "supplier_id")
    keyed = stored(salted_join(keyed, suppliers, ["supplier_id"], "left", spread=["id"], both_grow=True), "keyed")
    known = keyed.filter("supplier_sk IS NOT NULL").withColumns({"id": F.col("product_sk"), "supplier_id": F.col("supplier_sk")})
    before = wh.read("dds_products", prev)
    wh.write("dds_products", known, run_ts, prev, replace=True)
    after = wh.read("dds_products", run_ts)

    aside = set_aside(wh)
    aside.write(UNKNOWN_SUPPLIER, keyed.filter("supplier_sk IS NULL"), run_ts, None)
    aside.write(REMOVED, before.join(after, "id", "left_anti"), run_ts, None)
    aside.finish_run(run_ts, [UNKNOWN_SUPPLIER, REMOVED])

    written = ["product_key_map", "dds_products"]
    snapshot, taken = _newest_snapshot(wh.spark, source_dir, "supplier_snapshots")
    if taken:
        wh.write(DIMENSION_CHANGES, reopened_suppliers(wh, snapshot, taken, run_ts), run_ts, prev)
        written.append(DIMENSION_CHANGES)
    wh.finish_run(run_ts, written)

    values = F.struct(*schemas.PRODUCT_COLUMNS)
    old = before.select("id", values.alias("_old"))
    return after.withColumn("_new", values).join(old, "id", "left").select(
        *schemas.PRODUCT_COLUMNS, F.when(F.col("_old").isNull(), "added").when(F.col("_old").eqNullSafe(F.col("_new")), "kept")
        .otherwise("replaced").alias("repair"))


def warehouse_repair(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Load what is still to load of the warehouse under ``root``, then repair it.

    Without ``root`` a warehouse of its own is loaded, so that jobs which share
    one go on reading it as the loads left it.
    """
    wh = load_warehouse(spark, source_dir, root or fresh_folder(spark, "repaired-warehouse"))
    return repair(wh, source_dir)
