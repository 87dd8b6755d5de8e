"""Requested edits to the dds product table: adds, updates and deletes as set operations.

Edits arrive as a table, one row per request, ordered by ``edit_id``.  Applied
one by one they give the same table as these set rules, which need no loop:

* adds get ids ``start, start+1, ...`` in ``edit_id`` order (``start`` defaults
  to the largest target id plus one) and are never touched by the same batch;
* updates and deletes name products by natural id through the product key map;
  an unknown id does nothing;
* any delete of a product removes it (an update after a delete does nothing);
* otherwise the product's last update wins: name, price and quantity take the
  requested values, nulls included, and ``last_update`` the request time.

The output is written to a new folder per call, so the target is never
overwritten in place, and re-applying the same edits gives the same table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martworks import schemas
from martworks.operators.ordering import assign_dense_ids
from martworks.plans.warehouse import Warehouse, warehouse_for
from martworks.sources.tables import read_input, write_table


def _translate(edits: DataFrame, key_map: DataFrame) -> DataFrame:
    return (edits.join(key_map, edits["product_id"] == key_map["product_nk"])
            .select(F.col("product_sk").alias("id"), *[edits[c] for c in edits.columns]))


def added_rows(adds: DataFrame, supplier_map: DataFrame, start: Column | int) -> DataFrame:
    numbered = assign_dense_ids(adds, ["edit_id"], "id", start)
    joined = numbered.join(supplier_map, numbered["supplier_id"] == supplier_map["supplier_nk"], "left")
    return joined.select(
        "id", F.coalesce(F.col("supplier_sk"), numbered["supplier_id"]).alias("supplier_id"),
        F.col("product_name").alias("name"), "price", "quantity", F.col("requested_at").alias("last_update"))


def apply_updates(target: DataFrame, updates: DataFrame) -> DataFrame:
    """Overwrite name, price and quantity with each product's last requested update."""
    last = updates.groupBy("id").agg(F.max_by(
        F.struct("product_name", "price", "quantity", "requested_at"), F.col("edit_id")).alias("u"))
    joined = target.join(last, "id", "left")
    hit = F.col("u").isNotNull()
    return joined.select(
        "id", "supplier_id",
        F.when(hit, F.col("u.product_name")).otherwise(F.col("name")).alias("name"),
        F.when(hit, F.col("u.price")).otherwise(F.col("price")).alias("price"),
        F.when(hit, F.col("u.quantity")).otherwise(F.col("quantity")).alias("quantity"),
        F.when(hit, F.col("u.requested_at")).otherwise(F.col("last_update")).alias("last_update"))


def apply_deletes(target: DataFrame, deletes: DataFrame) -> DataFrame:
    return target.join(deletes.select("id").distinct(), "id", "left_anti")


def edit_products(target: DataFrame, edits: DataFrame, product_map: DataFrame, supplier_map: DataFrame,
                  actions: tuple[str, ...] = ("add", "update", "delete"), start: Column | int | None = None
                  ) -> DataFrame:
    """The product table after applying the requested ``actions`` of ``edits`` in request order."""
    out = target
    action = F.col("action")
    if "delete" in actions:
        out = apply_deletes(out, _translate(edits.filter(action == "delete"), product_map))
    if "update" in actions:
        out = apply_updates(out, _translate(edits.filter(action == "update"), product_map))
    out = out.select(*schemas.PRODUCT_COLUMNS)
    if "add" in actions:
        if start is None:
            start = target.select(F.coalesce(F.max("id"), F.lit(0)) + 1).scalar()
        out = out.unionByName(added_rows(edits.filter(action == "add"), supplier_map, start))
    return out


def _edit_job(spark: SparkSession, source_dir: str, actions: tuple[str, ...], root: str | None,
              start: int | None = None) -> DataFrame:
    wh: Warehouse = warehouse_for(spark, source_dir, root)
    edits = read_input(spark, source_dir, "product_edits")
    result = edit_products(wh.current("dds_products"), edits, wh.current("product_key_map"),
                           wh.current("supplier_key_map"), actions, start)
    out_path = f"{wh.root}/edited_products/{'-'.join(actions)}-{uuid.uuid4().hex[:12]}"
    write_table(result, out_path)
    return spark.read.schema(schemas.PRODUCTS).parquet(out_path)


def add_products(spark: SparkSession, source_dir: str, start: int | None = None, root: str | None = None) -> DataFrame:
    return _edit_job(spark, source_dir, ("add",), root, start)


def update_products(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    return _edit_job(spark, source_dir, ("update",), root)


def delete_products(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    return _edit_job(spark, source_dir, ("delete",), root)


def apply_product_edits(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    return _edit_job(spark, source_dir, ("add", "update", "delete"), root)
