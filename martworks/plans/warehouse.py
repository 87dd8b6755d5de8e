"""The supplier warehouse: source snapshots through staging, ods, key maps and
integration to the dds layer, one run per snapshot instant.

Each run ``k`` (run time = the snapshot's ``snapshot_at``) does, in order:

* staging: suppliers are a full refresh; products are the delta of rows
  changed strictly after the previous logged run time (1900-01-01 at first);
* ods: suppliers full refresh; products upserted by natural id (the delta wins);
* key maps (append-only): unseen natural ids get the next dense surrogate ids
  in natural-id order; a run writes only its new pairs;
* integration: suppliers with surrogate ids; products newer than the
  integration table's own newest ``last_update``, both keys translated,
  upserted by surrogate id -- rows whose supplier has no surrogate id yet are
  rejected and kept aside;
* dds: the type-2 supplier dimension merges the integration snapshot; products
  newer than dds's own newest ``last_update`` are upserted;
* the load log receives one row per written table with the run time, last.

Every table is kept run by run (``martworks.sources.run_tables``): a run writes the
rows that it changes, reads what earlier runs wrote, and counts as done once it is
logged.  The supplier dimension is stored as its list of changes
(``martworks.operators.scd2``).  A stopped load restarts after the last logged run
and gives the same tables.  Only scalar marks and the list of run instants reach
the Spark driver.
"""

from __future__ import annotations

import datetime as dt
import os
import threading
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import TypeVar

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from martworks import schemas
from martworks.functions.timeparse import ntz_literal
from martworks.operators.joins import shuffled_join
from martworks.operators.ordering import assign_dense_ids
from martworks.operators.scd2 import OPEN_FROM, snapshot_changes, versions
from martworks.operators.skew import heavy_keys, salted_join
from martworks.plans.source_checks import conform as conform_rows
from martworks.session import fresh_folder, stored
from martworks.sources.run_tables import APPENDED, COMPACT_EVERY, UPSERTED, RunTables, Stored, newest_rows
from martworks.sources.tables import read_input

T = TypeVar("T")
LOW_MARK = dt.datetime(1900, 1, 1)
SUPPLIER_TRACKED = schemas.SUPPLIER_COLUMNS
SUPPLIER_HASHED = schemas.SUPPLIER_COLUMNS + ["last_update"]

STAGING_PRODUCTS = schemas.struct(("run_at", schemas.TS), *[(f.name, f.dataType) for f in schemas.PRODUCTS.fields])
SUPPLIER_CHANGES = schemas.struct(*[(c, schemas.BIGINT if c == "id" else schemas.STR) for c in SUPPLIER_TRACKED], ("run_at", schemas.TS),
                                  ("change", schemas.STR), ("starts_at", schemas.TS), ("hash", schemas.STR))
DIMENSION, DIMENSION_CHANGES = "dds_suppliers", "dds_supplier_changes"
REJECTED_SOURCE = "rejected_source_rows"    # written by conforming loads only
TABLES = {
    "staging_suppliers": Stored(schemas.SUPPLIERS),
    "staging_products": Stored(STAGING_PRODUCTS),
    "ods_suppliers": Stored(schemas.SUPPLIERS),
    "ods_products": Stored(schemas.PRODUCTS, UPSERTED),
    "supplier_key_map": Stored(schemas.SUPPLIER_KEY_MAP, APPENDED),
    "product_key_map": Stored(schemas.PRODUCT_KEY_MAP, APPENDED),
    "integration_suppliers": Stored(schemas.SUPPLIERS),
    "integration_products": Stored(schemas.PRODUCTS, UPSERTED),
    "rejected_products": Stored(STAGING_PRODUCTS),
    DIMENSION_CHANGES: Stored(SUPPLIER_CHANGES, APPENDED),
    "dds_products": Stored(schemas.PRODUCTS, UPSERTED),
    REJECTED_SOURCE: Stored(schemas.struct(
        ("table_name", schemas.STR), ("snapshot_at", schemas.TS), ("id", schemas.BIGINT), ("column_name", schemas.STR),
        ("problem", schemas.STR), ("source_row", schemas.STR))),
}


class SourceKeyError(ValueError):
    """A source snapshot holds one natural id with different rows."""


class Warehouse(RunTables):
    """The warehouse tables under one root; ``dds_suppliers`` is read as versions."""

    def __init__(self, spark: SparkSession, root: str, compact_every: int = COMPACT_EVERY):
        super().__init__(spark, root, TABLES, compact_every)

    def read(self, table: str, run_ts: dt.datetime | None) -> DataFrame:
        if table == DIMENSION:
            return versions(super().read(DIMENSION_CHANGES, run_ts), "id", SUPPLIER_TRACKED)
        return super().read(table, run_ts)


def run_instants(spark: SparkSession, source_dir: str) -> list[dt.datetime]:
    """Distinct snapshot instants of both source tables, ascending (one per scheduled run)."""
    sup = read_input(spark, source_dir, "supplier_snapshots").select("snapshot_at")
    prod = read_input(spark, source_dir, "product_snapshots").select("snapshot_at")
    rows = sup.union(prod).distinct().orderBy("snapshot_at").collect()
    return [r[0] for r in rows]


def snapshot_at(df: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Rows of one snapshot (the filter reaches the Parquet scan), exact repeats once."""
    return df.filter(F.col("snapshot_at") == ntz_literal(run_ts)).drop("snapshot_at").distinct()


def check_source_keys(spark: SparkSession, source_dir: str, after: dt.datetime | None = None) -> None:
    """Fail when a snapshot holds one natural id with different rows (exact repeats are fine).

    One aggregation per source table covers every run still to load; rows are
    told apart by a hash of their values and of which are null.
    """
    def clashes(name: str) -> list[Row]:
        src = read_input(spark, source_dir, name)
        if after is not None:
            src = src.filter(F.col("snapshot_at") > ntz_literal(after))
        row = F.xxhash64(*src.columns, *[F.col(c).isNull() for c in src.columns])
        return (src.groupBy("snapshot_at", "id").agg(F.min(row).alias("a"), F.max(row).alias("b")).filter("a != b")
                .select("snapshot_at", "id").limit(1).collect())

    names = ("supplier_snapshots", "product_snapshots")
    for name, clash in zip(names, together(*[partial(clashes, n) for n in names])):
        if clash:
            raise SourceKeyError(f"{name}: id {clash[0][1]} has different rows in the snapshot of {clash[0][0]}")


def mark_of(df: DataFrame, column: str = "last_update") -> dt.datetime:
    """A table's own high-water mark: the largest ``column`` value, or 1900-01-01 when empty."""
    value = df.select(F.max(column)).first()[0]
    return value if value is not None else LOW_MARK


def new_key_pairs(key_map: DataFrame, ids: DataFrame, sk: str, nk: str) -> DataFrame:
    """Pairs for natural ids without one: the next dense surrogate ids, in natural-id order."""
    named = ids.select(F.col("id").alias(nk)).filter(F.col(nk).isNotNull()).distinct()
    unseen = shuffled_join(named, key_map.select(nk), nk, "left_anti")
    start = key_map.select(F.coalesce(F.max(sk), F.lit(0)) + 1).scalar()
    return assign_dense_ids(unseen, [nk], sk, start).select(sk, nk)


def together(*steps: Callable[[], T]) -> list[T]:
    """Run independent steps at once, so that their Spark jobs share the cluster, and return their results."""
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        return [done.result() for done in [pool.submit(step) for step in steps]]


class _KeyMapSignal:
    """Tells the product chain that the run's supplier key map is written, or that it never will be."""

    def __init__(self):
        self._event = threading.Event()
        self._failed = False

    def done(self, failed: bool = False) -> None:
        self._failed = self._failed or failed
        self._event.set()

    def wait(self) -> None:
        self._event.wait()
        if self._failed:
            raise RuntimeError("the supplier chain of this run failed")


def _supplier_chain(wh: Warehouse, sup_src: DataFrame, run_ts: dt.datetime, prev: dt.datetime | None,
                    key_map_ready: _KeyMapSignal) -> None:
    """staging -> ods -> key map -> integration -> type-2 dimension, for suppliers."""
    try:
        wh.write("staging_suppliers", sup_src, run_ts, prev)
        staging_suppliers = wh.read("staging_suppliers", run_ts)
        pairs = lambda: new_key_pairs(wh.read("supplier_key_map", prev), staging_suppliers, "supplier_sk", "supplier_nk")
        together(lambda: wh.write("ods_suppliers", staging_suppliers, run_ts, prev),
                 lambda: wh.write("supplier_key_map", pairs(), run_ts, prev))
    except BaseException:
        key_map_ready.done(failed=True)
        raise
    key_map_ready.done()
    ods_suppliers, sup_map = wh.read("ods_suppliers", run_ts), wh.read("supplier_key_map", run_ts)
    integ_sup = (shuffled_join(ods_suppliers, sup_map.withColumnRenamed("supplier_nk", "id"), "id")
                 .select(F.col("supplier_sk").alias("id"), *[c for c in schemas.SUPPLIERS.fieldNames() if c != "id"]))
    wh.write("integration_suppliers", integ_sup, run_ts, prev)
    wh.write(DIMENSION_CHANGES, snapshot_changes(wh.read(DIMENSION_CHANGES, prev), wh.read("integration_suppliers", run_ts), run_ts,
                                                 "id", SUPPLIER_TRACKED, SUPPLIER_HASHED), run_ts, prev)


def changed_after(changes: DataFrame, mark: dt.datetime) -> DataFrame:
    """The newest rows of an upserted table, from its stored ``changes``, whose ``last_update`` is after ``mark``.

    Only ids that have such a row are looked up in the rest of the table.
    """
    late = F.col("last_update") > ntz_literal(mark)
    ids = changes.filter(late).select("id").distinct()
    return newest_rows(shuffled_join(changes, ids, "id", "left_semi")).filter(late)


def _product_chain(wh: Warehouse, prod_src: DataFrame, run_ts: dt.datetime, prev: dt.datetime | None,
                   key_map_ready: _KeyMapSignal) -> None:
    """staging delta -> ods upsert -> key map -> integration upsert (after the supplier key map) -> dds."""
    ts = ntz_literal(run_ts)
    delta = prod_src.filter(F.col("last_update") > ntz_literal(prev or LOW_MARK))
    # a stored row is only replaced by a later one, so the newest of all rows ever written is the table's own mark
    integ_mark, dds_mark, _ = together(lambda: mark_of(wh.changes("integration_products", prev)), lambda: mark_of(wh.changes("dds_products", prev)),
                                       lambda: wh.write("staging_products", delta.withColumn("run_at", ts), run_ts, prev))
    staging_products = wh.read("staging_products", run_ts).drop("run_at")

    def changed_ods_rows() -> DataFrame:
        wh.write("ods_products", staging_products, run_ts, prev)
        return changed_after(wh.changes("ods_products", run_ts), integ_mark)

    def new_products() -> None:
        pairs = new_key_pairs(wh.read("product_key_map", prev), staging_products, "product_sk", "product_nk")
        wh.write("product_key_map", pairs, run_ts, prev)

    batch, _, _ = together(changed_ods_rows, new_products, key_map_ready.wait)
    translated = salted_join(shuffled_join(batch, wh.read("product_key_map", run_ts).withColumnRenamed("product_nk", "id"), "id"),
                             wh.read("supplier_key_map", run_ts).withColumnRenamed("supplier_nk", "supplier_id"), ["supplier_id"],
                             "left", heavy=heavy_keys(batch, ["supplier_id"]), spread=["id"], both_grow=True)
    translated = stored(translated, "translated")
    accepted = translated.filter("supplier_sk IS NOT NULL").select(
        F.col("product_sk").alias("id"), F.col("supplier_sk").alias("supplier_id"), "name", "price", "quantity", "last_update")

    def integrate() -> None:
        wh.write("integration_products", accepted, run_ts, prev)
        late = wh.changes("integration_products", run_ts).filter(F.col("last_update") > ntz_literal(dds_mark))
        wh.write("dds_products", newest_rows(late), run_ts, prev)

    together(integrate, lambda: wh.write("rejected_products", translated.filter("supplier_sk IS NULL").withColumn("run_at", ts), run_ts, prev))


def load_run(wh: Warehouse, source_dir: str, run_ts: dt.datetime, prev: dt.datetime | None,
             conform: bool = False) -> None:
    """Run the loads for one snapshot instant, writing every table of the run.

    The supplier chain and the product chain are independent until the
    product integration needs the supplier key map, so they are submitted
    from two threads and their Spark jobs share the cluster concurrently.
    With ``conform`` only source rows that satisfy the declared column rules
    are loaded; the others are written aside whole, once per broken rule.
    """
    spark = wh.spark
    wh.start_run(prev)
    sup_src = snapshot_at(read_input(spark, source_dir, "supplier_snapshots"), run_ts)
    prod_src = snapshot_at(read_input(spark, source_dir, "product_snapshots"), run_ts)
    if conform:
        stamp = ntz_literal(run_ts)
        sup_src, sup_bad = conform_rows(sup_src.withColumn("snapshot_at", stamp), "suppliers")
        prod_src, prod_bad = conform_rows(prod_src.withColumn("snapshot_at", stamp), "products")
        sup_src, prod_src = sup_src.drop("snapshot_at"), prod_src.drop("snapshot_at")
        wh.write(REJECTED_SOURCE, sup_bad.unionByName(prod_bad), run_ts, prev)
    key_map_ready = _KeyMapSignal()
    together(lambda: _supplier_chain(wh, sup_src, run_ts, prev, key_map_ready),
             lambda: _product_chain(wh, prod_src, run_ts, prev, key_map_ready))
    wh.finish_run(run_ts, [t for t in TABLES if conform or t != REJECTED_SOURCE])


def load_warehouse(spark: SparkSession, source_dir: str, root: str, conform: bool = False,
                   compact_every: int = COMPACT_EVERY) -> Warehouse:
    """Run every snapshot instant not yet logged under ``root``, in order; return the warehouse.

    ``conform`` loads only rows that satisfy the declared column rules and
    keeps the others, with the rule they break, in ``rejected_source_rows``.
    """
    wh = Warehouse(spark, root, compact_every)
    prev = wh.last_run()
    pending = [r for r in run_instants(spark, source_dir) if prev is None or r > prev]
    if pending:
        check_source_keys(spark, source_dir, prev)
    for run_ts in pending:
        load_run(wh, source_dir, run_ts, prev, conform)
        prev = run_ts
    return wh


_LOADED: dict[tuple[str, str], str] = {}
_LOAD_LOCK = threading.Lock()


def warehouse_for(spark: SparkSession, source_dir: str, root: str | None = None) -> Warehouse:
    """The loaded warehouse for ``source_dir``.

    Without an explicit ``root`` the warehouse lives in a fresh folder under
    the checkpoint root and is loaded once per Spark application; later marts
    and checks of the same source read its tables.
    """
    with _LOAD_LOCK:
        if root is None:
            key = (spark.sparkContext.applicationId, os.path.abspath(source_dir))
            if key not in _LOADED:
                _LOADED[key] = fresh_folder(spark, "warehouse")
            root = _LOADED[key]
        return load_warehouse(spark, source_dir, root)


# ---- queries over the loaded warehouse -------------------------------------------------------

def warehouse_full_load(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """dds products after the last run: surrogate ids as loaded."""
    return warehouse_for(spark, source_dir, root).current("dds_products")


def ods_products(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    return warehouse_for(spark, source_dir, root).current("ods_products")


def _numbered_keys(first_runs: DataFrame, sk: str, nk: str) -> DataFrame:
    """Surrogate ids 1, 2, ... for natural ids in the order of their first run, then of the ids."""
    return assign_dense_ids(first_runs.withColumnRenamed("id", nk), ["run_at", nk], sk, 1).select(sk, nk)


def supplier_key_map(spark: SparkSession, source_dir: str) -> DataFrame:
    """Surrogate ids of all suppliers, as the load assigns them run by run.

    Ids alone decide them, so the map also exists for snapshots that the load refuses.
    """
    seen = read_input(spark, source_dir, "supplier_snapshots").filter("id IS NOT NULL AND snapshot_at IS NOT NULL")
    return _numbered_keys(seen.groupBy("id").agg(F.min("snapshot_at").alias("run_at")), "supplier_sk", "supplier_nk")


def product_key_map(spark: SparkSession, source_dir: str) -> DataFrame:
    """Surrogate ids of all products ever extracted, as the load assigns them run by run.

    A run extracts the rows changed after the run before it, so a product's
    first run may come later than its first snapshot.
    """
    products = read_input(spark, source_dir, "product_snapshots").filter("id IS NOT NULL")
    runs = read_input(spark, source_dir, "supplier_snapshots").select("snapshot_at").union(
        products.select("snapshot_at")).distinct()
    mark = F.coalesce(F.lag("snapshot_at").over(Window.orderBy("snapshot_at")), ntz_literal(LOW_MARK))
    extracted = products.join(F.broadcast(runs.select("snapshot_at", mark.alias("mark"))), "snapshot_at").filter(
        F.col("last_update") > F.col("mark"))      # one row per run is broadcast
    return _numbered_keys(extracted.groupBy("id").agg(F.min("snapshot_at").alias("run_at")), "product_sk", "product_nk")


def supplier_load_changes(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Suppliers that each run found new, changed or deleted when it compared the source with the stored dimension.

    The dimension is stored as these changes, so they are read and not worked out again.
    """
    wh = warehouse_for(spark, source_dir, root)
    return shuffled_join(wh.current(DIMENSION_CHANGES), wh.current("supplier_key_map").withColumnRenamed("supplier_sk", "id"), "id").select(
        "run_at", F.col("supplier_nk").alias("natural_id"), "id", "change")


def _found(spark: SparkSession, source_dir: str, root: str | None, change: str) -> DataFrame:
    return supplier_load_changes(spark, source_dir, root).filter(F.col("change") == change).select("run_at", "id")


def new_suppliers(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Per run, surrogate ids that the dimension had no version of; a returning supplier isn't new."""
    return _found(spark, source_dir, root, "new")


def gone_suppliers(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Per run, surrogate ids active in the dimension but missing from the snapshot."""
    return _found(spark, source_dir, root, "deleted")


def changed_suppliers(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Per run, surrogate ids whose snapshot row differs from their active version."""
    return _found(spark, source_dir, root, "changed")


def supplier_change_frequency(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Versions that opened per supplier and quarter; a supplier's first load is no change."""
    wh = warehouse_for(spark, source_dir, root)
    opened = wh.current(DIMENSION).filter(F.col("date_effective_from") != ntz_literal(OPEN_FROM))
    counted = opened.groupBy("id", F.trunc("date_effective_from", "quarter").alias("quarter")).agg(F.count(F.lit(1)).alias("versions"))
    return shuffled_join(counted, wh.current("supplier_key_map").withColumnRenamed("supplier_sk", "id"), "id").select(
        F.col("supplier_nk").alias("natural_id"), "id", "quarter", "versions")


def integration_products(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    return warehouse_for(spark, source_dir, root).current("integration_products")


def integration_suppliers(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    return warehouse_for(spark, source_dir, root).current("integration_suppliers")


def scd2_supplier_dimension(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    return warehouse_for(spark, source_dir, root).current(DIMENSION)


def incremental_product_extract(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Every run's staging delta, tagged with the run time."""
    return warehouse_for(spark, source_dir, root).history("staging_products").select(
        "run_at", *schemas.PRODUCT_COLUMNS)


def rejected_orphan_products(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Product rows dropped at integration because their supplier had no surrogate id yet."""
    return warehouse_for(spark, source_dir, root).history("rejected_products").select(
        "run_at", *schemas.PRODUCT_COLUMNS)


def load_log(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """The load log: one row per table and completed run time."""
    return warehouse_for(spark, source_dir, root).load_log()


def logged_watermarks(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Per table, the latest logged load time, or 1900-01-01 if it was never loaded."""
    tables = spark.createDataFrame([(t,) for t in TABLES], "table_name string")
    return tables.join(load_log(spark, source_dir, root), "table_name", "left").groupBy("table_name").agg(
        F.coalesce(F.max("update_dt"), ntz_literal(LOW_MARK)).alias("watermark"))


def target_watermarks(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Per incrementally loaded table, its own high-water marks: newest ``last_update`` and largest id."""
    wh = warehouse_for(spark, source_dir, root)
    parts = []
    for table in ("ods_products", "integration_products", "dds_products"):
        parts.append(wh.current(table).agg(
            F.coalesce(F.max("last_update"), ntz_literal(LOW_MARK)).alias("max_last_update"),
            F.coalesce(F.max("id"), F.lit(0).cast("long")).alias("max_id"))
            .select(F.lit(table).alias("table_name"), "max_last_update", "max_id"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
