"""What every warehouse run left behind: table sizes, changes of the products mart, and differences from the source.

The stored tables know which run wrote each row, so one pass over them shows the
state after every run, and the plans don't grow with the number of runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martworks import schemas
from martworks.functions.timeparse import ntz_literal
from martworks.operators.joins import shuffled_join
from martworks.operators.skew import salted_join
from martworks.plans.warehouse import DIMENSION_CHANGES, LOW_MARK, Warehouse, snapshot_at, warehouse_for
from martworks.sources.run_tables import RunTables, Stored
from martworks.sources.tables import read_input

LAYER_TABLES = {
    "staging.suppliers": "staging_suppliers", "staging.products": "staging_products",
    "ods.suppliers": "ods_suppliers", "ods.products": "ods_products",
    "reference.suppliers": "supplier_key_map", "reference.products": "product_key_map",
    "integration.suppliers": "integration_suppliers", "integration.products": "integration_products",
    "dds.products": "dds_products",
}
SUPPLIERS, MART_SUPPLIERS, MART_PRODUCTS = "dds.suppliers", "data_mart.suppliers_list", "data_mart.supplier_products"
MART_COLUMNS = ["supplier_id", "supplier_name", "product_name", "price", "quantity", "last_update"]
FEED = schemas.struct(("run_at", schemas.TS), ("id", schemas.BIGINT), ("change", schemas.STR), ("supplier_id", schemas.BIGINT),
                      ("supplier_name", schemas.STR), ("product_name", schemas.STR), ("price", schemas.DBL), ("quantity", schemas.INT),
                      ("last_update", schemas.TS))


def active_supplier_spans(wh: Warehouse) -> DataFrame:
    """Supplier versions with the numbers of the runs after which they are active: ``from_run`` up to ``to_run``."""
    runs = wh.run_numbers()
    end = F.coalesce(F.lead("number").over(Window.partitionBy("id").orderBy("number")), runs.agg(F.max("number") + 1).scalar())
    numbered = wh.current(DIMENSION_CHANGES).join(F.broadcast(runs), "run_at")     # one row per run
    return numbered.withColumn("to_run", end).withColumnRenamed("number", "from_run").filter("change != 'deleted'")


def mart_spans(wh: Warehouse) -> DataFrame:
    """Rows of the supplier products mart with the numbers of the runs after which they are in it."""
    suppliers = active_supplier_spans(wh).select(F.col("id").alias("supplier_id"), F.col("name").alias("supplier_name"),
                                                 F.col("from_run").alias("_from"), F.col("to_run").alias("_to"))
    both = salted_join(wh.spans("dds_products").withColumnRenamed("name", "product_name"), suppliers, ["supplier_id"], spread=["id"],
                       both_grow=True)
    return both.select("id", *MART_COLUMNS, F.greatest("from_run", "_from").alias("from_run"),
                       F.least("to_run", "_to").alias("to_run")).filter("from_run < to_run")


def warehouse_load_audit(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Per run and table or mart: rows and newest change after the run, and when staging was last loaded before it."""
    wh = warehouse_for(spark, source_dir, root)
    no_date = F.lit(None).cast("timestamp_ntz").alias("last_update")
    tables = {name: wh.spans(table) for name, table in LAYER_TABLES.items()}
    active = active_supplier_spans(wh)
    # closed versions stay in the dimension
    tables |= {SUPPLIERS: active.withColumn("to_run", F.lit(len(wh.logged_runs()))), MART_SUPPLIERS: active, MART_PRODUCTS: mart_spans(wh)}
    found = None
    for name, rows in tables.items():
        dated = F.col("last_update") if "last_update" in rows.columns else no_date
        counted = rows.groupBy("from_run", "to_run").agg(F.count(F.lit(1)).alias("n"), F.max(dated).alias("newest")).select(
            F.lit(name).alias("table_name"), F.explode(F.sequence("from_run", F.col("to_run") - 1)).alias("number"), "n", "newest")
        found = counted if found is None else found.unionByName(counted)
    found = found.groupBy("table_name", "number").agg(F.sum("n").alias("n"), F.max("newest").alias("newest"))
    # one row per run and table, empty ones included
    before = F.lag("run_at").over(Window.orderBy("number"))
    grid = wh.run_numbers().withColumn("before", before).withColumn("table_name", F.explode(F.array(*[F.lit(t) for t in tables])))
    last_load = F.when(F.col("table_name").startswith("staging."), F.coalesce("before", ntz_literal(LOW_MARK)))
    return grid.join(found, ["table_name", "number"], "left").select(
        "run_at", "table_name", last_load.alias("last_load"), F.coalesce("n", F.lit(0).cast("long")).alias("n_rows"), "newest")


def mart_changes(wh: Warehouse) -> DataFrame:
    """Rows of the supplier products mart that each run added, changed or removed."""
    runs = wh.run_numbers()
    of_product = Window.partitionBy("id").orderBy("from_run")
    row = F.struct(*MART_COLUMNS)
    seen = mart_spans(wh).select("id", "from_run", "to_run", row.alias("row"), F.lag("to_run").over(of_product).alias("before"),
                                 F.lag(row).over(of_product).alias("old"), F.lead("from_run").over(of_product).alias("after"))
    begins = (F.when(F.col("before").isNull() | (F.col("before") < F.col("from_run")), "added")
              .when(~F.col("old").eqNullSafe(F.col("row")), "changed"))
    ends = F.when((F.col("to_run") <= runs.agg(F.max("number")).scalar())
                  & (F.col("after").isNull() | (F.col("after") > F.col("to_run"))), "removed")
    event = lambda number, change, values: F.struct(number.alias("number"), change.alias("change"), values.alias("row"))
    events = seen.select("id", F.inline(F.array(event(F.col("from_run"), begins, F.col("row")),
                                                event(F.col("to_run"), ends, F.when(F.lit(False), F.col("row")))))).filter("change IS NOT NULL")
    return events.join(F.broadcast(runs), "number").select("run_at", "id", "change", "row.*")


def supplier_products_feed(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """The changes of the supplier products mart, run by run, from a stored feed that each run is added to once."""
    wh = warehouse_for(spark, source_dir, root)
    feed = RunTables(spark, f"{wh.root}/supplier_products_feed", {"changes": Stored(FEED)})
    pending = [r for r in wh.logged_runs() if not feed.loaded("changes", r)]
    changes = mart_changes(wh)
    for run_ts in pending:
        feed.write("changes", changes.filter(F.col("run_at") == ntz_literal(run_ts)), run_ts, None)
        feed.finish_run(run_ts, ["changes"])
    return feed.history("changes")


def reconcile(source: DataFrame, loaded: DataFrame) -> DataFrame:
    """Products that are only in ``source``, only in ``loaded``, or different, by ``id``; equal ones give no row."""
    compared = [c for c in schemas.PRODUCT_COLUMNS if c != "id"]
    side = lambda df, name: df.select("id", F.struct(*compared).alias(name))
    both = side(source, "s").join(side(loaded, "l"), "id", "full_outer")
    differing = F.filter(F.array(*[F.when(~F.col(f"s.{c}").eqNullSafe(F.col(f"l.{c}")), F.lit(c)) for c in compared]), lambda c: c.isNotNull())
    status = (F.when(F.col("l").isNull(), "missing").when(F.col("s").isNull(), "left_over").when(F.size("differing") > 0, "different"))
    return both.withColumn("differing", differing).withColumn("status", status).filter("status IS NOT NULL").select(
        F.col("id").alias("product_id"), "status", F.when(F.col("status") == "different", F.col("differing")).alias("differing"),
        F.col("s.last_update").alias("source_last_update"), F.col("l.last_update").alias("loaded_last_update"))


def loaded_products(wh: Warehouse) -> DataFrame:
    """The dds products with the source's own product and supplier ids."""
    products = wh.current("dds_products").withColumnRenamed("id", "product_sk").withColumnRenamed("supplier_id", "supplier_sk")
    named = shuffled_join(products, wh.current("product_key_map"), "product_sk")
    return salted_join(named, wh.current("supplier_key_map"), ["supplier_sk"], spread=["product_sk"], both_grow=True).select(
        F.col("product_nk").alias("id"), F.col("supplier_nk").alias("supplier_id"), *schemas.PRODUCT_COLUMNS[2:])


def product_reconciliation(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Where the loaded products and the newest source snapshot disagree."""
    products = read_input(spark, source_dir, "product_snapshots")
    newest = products.select(F.max("snapshot_at")).first()[0]
    source = snapshot_at(products, newest) if newest else products.drop("snapshot_at")
    return reconcile(source, loaded_products(warehouse_for(spark, source_dir, root)))
