"""Marts and checks over the type-2 supplier dimension."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martworks import schemas
from martworks.functions.timeparse import ntz_literal
from martworks.operators.ordering import running
from martworks.operators.scd2 import versions_sql
from martworks.operators.skew import salted_join
from martworks.plans.warehouse import DIMENSION_CHANGES, SUPPLIER_TRACKED, Warehouse, warehouse_for
from martworks.sources.run_tables import define_view

DEFAULT_AS_OF = dt.datetime(2025, 7, 1)


def define_marts(wh: Warehouse, suppliers: str | None = "suppliers_list", products: str | None = "supplier_products") -> None:
    """Define the marts as views over the stored tables; each shows whatever has been loaded when it is read."""
    active = (f"SELECT {', '.join(schemas.SUPPLIER_COLUMNS)} "
              f"FROM ({versions_sql(wh.current_sql(DIMENSION_CHANGES), 'id', SUPPLIER_TRACKED)}) WHERE is_active")
    if suppliers:
        define_view(wh.spark, suppliers, active)
    if products:
        define_view(wh.spark, products, f"""
            SELECT /*+ MERGE(s) */ p.id, p.supplier_id, s.name AS supplier_name, p.name AS product_name, p.price, p.quantity, p.last_update
            FROM ({wh.current_sql("dds_products")}) p JOIN ({active}) s ON p.supplier_id = s.id""")


def active_suppliers(dim: DataFrame) -> DataFrame:
    return dim.filter(F.col("is_active")).select(*schemas.SUPPLIER_COLUMNS)


def active_suppliers_mart(spark: SparkSession, source_dir: str, root: str | None = None,
                          view_name: str | None = "suppliers_list") -> DataFrame:
    """Current suppliers: the ten business columns of every active version, also as a view that shows later loads."""
    wh = warehouse_for(spark, source_dir, root)
    define_marts(wh, view_name, None)
    return active_suppliers(wh.current("dds_suppliers"))


def supplier_products(products: DataFrame, dim: DataFrame) -> DataFrame:
    current = dim.filter(F.col("is_active")).select(F.col("id").alias("supplier_id"), F.col("name").alias("supplier_name"))
    return (salted_join(products, current, ["supplier_id"], both_grow=True)
            .select("id", "supplier_id", "supplier_name", F.col("name").alias("product_name"),
                    "price", "quantity", "last_update"))


def supplier_products_mart(spark: SparkSession, source_dir: str, root: str | None = None,
                           view_name: str | None = "supplier_products") -> DataFrame:
    """dds products with their supplier's current name; inactive or unknown suppliers drop out.

    Also a view that shows later loads.
    """
    wh = warehouse_for(spark, source_dir, root)
    define_marts(wh, None, view_name)
    return supplier_products(wh.current("dds_products"), wh.current("dds_suppliers"))


def versions_as_of(dim: DataFrame, at: dt.datetime) -> DataFrame:
    """The version valid at ``at`` per supplier; empty or inverted intervals never match.

    If several versions still match, the latest start wins, then active before closed.
    """
    at_col = ntz_literal(at)
    valid = dim.filter((F.col("date_effective_from") <= at_col) & (at_col < F.col("date_effective_to")))
    pick = F.max_by(F.struct(*[F.col(c) for c in schemas.SUPPLIER_COLUMNS[1:]], F.col("date_effective_from")),
                    F.struct("date_effective_from", "is_active"))
    return valid.groupBy("id").agg(pick.alias("v")).select("id", "v.*")


def supplier_as_of(spark: SparkSession, source_dir: str, at: dt.datetime = DEFAULT_AS_OF,
                   root: str | None = None) -> DataFrame:
    return versions_as_of(warehouse_for(spark, source_dir, root).current("dds_suppliers"), at)


def supplier_version_lookup(spark: SparkSession, source_dir: str, ids: Sequence[int] | None = None,
                            root: str | None = None) -> DataFrame:
    """Full version history of suppliers named by natural id (default: ids ending in 17)."""
    wh = warehouse_for(spark, source_dir, root)
    key_map = wh.current("supplier_key_map")
    if ids is None:
        wanted = key_map.filter(F.pmod(F.col("supplier_nk"), F.lit(100)) == 17)
    else:
        id_table = spark.createDataFrame([(int(i),) for i in ids], "supplier_nk bigint")
        wanted = key_map.join(id_table, "supplier_nk", "left_semi")
    dim = wh.current("dds_suppliers")
    return (dim.join(wanted, dim["id"] == wanted["supplier_sk"])
            .select(F.col("supplier_nk").alias("natural_id"), "id", "name",
                    "date_effective_from", "date_effective_to", "is_active"))


def dimension_quality(dim: DataFrame) -> DataFrame:
    """Per surrogate id: versions, active versions, empty and inverted intervals, overlapping pairs.

    Overlaps are counted with a sweep over interval start and end events
    ordered by time (ends before starts at the same instant, as intervals are
    half-open): each start meets the intervals still open.  No pairs are built.
    """
    base = dim.groupBy("id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.count(F.when(F.col("is_active"), 1)).alias("active"),
        F.count(F.when(F.col("date_effective_from") == F.col("date_effective_to"), 1)).alias("empty_intervals"),
        F.count(F.when(F.col("date_effective_from") > F.col("date_effective_to"), 1)).alias("inverted_intervals"),
    )
    proper = dim.filter(F.col("date_effective_from") < F.col("date_effective_to"))
    events = proper.select("id", F.inline(F.array(
        F.struct(F.col("date_effective_from").alias("t"), F.lit(1).alias("kind"), F.lit(1).alias("delta")),
        F.struct(F.col("date_effective_to").alias("t"), F.lit(0).alias("kind"), F.lit(-1).alias("delta")),
    )))
    w = (Window.partitionBy("id").orderBy("t", "kind")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    open_before = F.sum("delta").over(w) - 1
    overlaps = (events.withColumn("open_before", open_before).filter(F.col("kind") == 1)
                .groupBy("id").agg(F.sum("open_before").alias("overlaps")))
    return (base.join(overlaps, "id", "left")
            .select("id", "versions", "active", "empty_intervals", "inverted_intervals",
                    F.coalesce(F.col("overlaps"), F.lit(0)).cast("long").alias("overlaps")))


def supplier_dimension_quality(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    return dimension_quality(warehouse_for(spark, source_dir, root).current("dds_suppliers"))


def cheapest_purchases(offers: DataFrame, need: int) -> DataFrame:
    """Buy ``need`` units of every product from its cheapest offers.

    ``offers`` has the columns of the supplier products mart.  Offers are taken
    in the order of their running quantity, so a product with any number of offers
    is spread over tasks; at most ``need`` of them are bought from.
    """
    usable = (F.col("quantity") > 0) & (F.col("price") >= 0) & ~F.isnan("price") & (F.col("price") != float("inf"))
    named = offers.filter(usable).select(F.lower(F.regexp_replace("product_name", r"^\s+|\s+$", "")).alias("product"), "id", "supplier_id",
                                         "supplier_name", "price", F.col("quantity").cast("long").alias("quantity"))
    before = F.col("offered") - F.col("quantity")
    units = F.least("quantity", F.lit(need) - before)
    bought = running(named, ["product"], ["price", "id"], offered=("sum", F.col("quantity"))).withColumn("units", units).filter("units > 0")
    shortage = F.lit(need) - F.sum("units").over(Window.partitionBy("product"))
    return bought.select("product", "id", "supplier_id", "supplier_name", "price", "units", (F.col("units") * F.col("price")).alias("cost"),
                         shortage.alias("shortage"))


def purchase_plan(spark: SparkSession, source_dir: str, need: int = 1000, root: str | None = None) -> DataFrame:
    """Which suppliers to buy ``need`` units of every product from at the lowest cost, and what they can't deliver."""
    wh = warehouse_for(spark, source_dir, root)
    return cheapest_purchases(supplier_products(wh.current("dds_products"), wh.current("dds_suppliers")), need)
