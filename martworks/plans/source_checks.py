"""Checks and change views over the source supplier and product snapshots."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martworks import schemas
from martworks.functions.fingerprint import row_hash
from martworks.operators.skew import salted_join
from martworks.session import fresh_folder
from martworks.sources.tables import read_input
from martworks.functions.timeparse import ntz_literal

DEFAULT_MARK = dt.datetime(2025, 10, 1, 2, 0)

# Declared column rules of the warehouse tables: required columns and text length limits.
REQUIRED = {
    "suppliers": ["id", "name", "last_update"],
    "products": ["id", "supplier_id", "name", "last_update"],
}
MAX_LENGTH = {
    "suppliers": {"name": 255, "contact_person": 255, "email": 255, "phone": 50},
    "products": {"name": 255},
}
SOURCES = {"suppliers": "supplier_snapshots", "products": "product_snapshots"}


def orphan_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct product rows whose supplier is missing from the supplier snapshot of the same run."""
    products = read_input(spark, source_dir, "product_snapshots").select("snapshot_at", "id", "supplier_id")
    suppliers = read_input(spark, source_dir, "supplier_snapshots").select(
        "snapshot_at", F.col("id").alias("supplier_id")).distinct()
    return salted_join(products, suppliers, ["snapshot_at", "supplier_id"], "left_anti").distinct().select(
        "snapshot_at", "id", "supplier_id")


def products_changed_since(spark: SparkSession, source_dir: str, mark: dt.datetime = DEFAULT_MARK,
                           snapshot: dt.datetime | None = None) -> DataFrame:
    """Rows of one product snapshot (default: the newest) changed strictly after ``mark``."""
    products = read_input(spark, source_dir, "product_snapshots")
    snap = ntz_literal(snapshot) if snapshot else products.select(F.max("snapshot_at")).scalar()
    return (products.filter((F.col("snapshot_at") == snap)
                            & (F.col("last_update") > ntz_literal(mark)))
            .select(*schemas.PRODUCT_COLUMNS))


def source_watermarks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per source table and snapshot: the newest change time and the row count."""
    parts = []
    for table, name in SOURCES.items():
        parts.append(read_input(spark, source_dir, name).groupBy("snapshot_at").agg(
            F.max("last_update").alias("max_last_update"), F.count(F.lit(1)).alias("n_rows"))
            .select(F.lit(table).alias("table_name"), "snapshot_at", "max_last_update", "n_rows"))
    return parts[0].unionByName(parts[1])


def rule_violations(rows: DataFrame, table: str, whole_rows: bool = False) -> DataFrame:
    """One row per source row and broken rule: a missing required value or over-long text.

    With ``whole_rows`` each carries its source row as JSON in ``source_row``.
    """
    checks = [F.when(F.col(c).isNull(), F.struct(F.lit(c).alias("column_name"), F.lit("null").alias("problem")))
              for c in REQUIRED[table]]
    checks += [F.when(F.length(c) > n, F.struct(F.lit(c).alias("column_name"), F.lit("too_long").alias("problem")))
               for c, n in MAX_LENGTH[table].items()]
    found = F.filter(F.array(*checks), lambda x: x.isNotNull())
    source_row = [F.to_json(F.struct(*rows.columns), {"ignoreNullFields": "false"}).alias("source_row")] if whole_rows else []
    return (rows.select(F.lit(table).alias("table_name"), "snapshot_at", "id", found.alias("v"), *source_row)
            .select("table_name", "snapshot_at", "id", F.inline("v"), *(["source_row"] if whole_rows else [])))


def _conforms(table: str) -> Column:
    """Whether a source row satisfies all declared rules of its table."""
    ok = F.lit(True)
    for c in REQUIRED[table]:
        ok = ok & F.col(c).isNotNull()
    for c, n in MAX_LENGTH[table].items():
        ok = ok & F.coalesce(F.length(c) <= n, F.lit(True))
    return ok


def validate_source_rows(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Load the source rows that satisfy the declared rules, keep the others aside, and list what is wrong with these.

    One pass per source writes both tables: ``<root>/<table>/conforms=true`` holds the
    loaded rows and ``conforms=false`` the rest, whole and unchanged.  ``root`` is a
    new folder; without one the tables are in a fresh folder.
    """
    root = root or fresh_folder(spark, "validated")
    parts = []
    for table, name in SOURCES.items():
        rows = read_input(spark, source_dir, name)
        rows.withColumn("conforms", _conforms(table)).write.partitionBy("conforms").parquet(f"{root}/{table}")
        schema = T.StructType([*rows.schema.fields, T.StructField("conforms", T.BooleanType())])
        parts.append(rule_violations(spark.read.schema(schema).parquet(f"{root}/{table}").filter("NOT conforms").drop("conforms"), table))
    return parts[0].unionByName(parts[1])


def conform(rows: DataFrame, table: str) -> tuple[DataFrame, DataFrame]:
    """Split rows into those that satisfy the declared rules and the rest, once per rule they break."""
    return rows.filter(_conforms(table)), rule_violations(rows, table, whole_rows=True)


def supplier_row_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """MD5 digest of each supplier source row (all columns but ``snapshot_at``, null-safe)."""
    rows = read_input(spark, source_dir, "supplier_snapshots")
    cols = schemas.SUPPLIERS.fieldNames()
    return rows.select("snapshot_at", "id", row_hash(rows, cols).alias("fingerprint"))


def _run_index(df: DataFrame) -> DataFrame:
    """Dense index of the distinct snapshot instants (one row per run, broadcast)."""
    runs = df.select("snapshot_at").distinct()
    return F.broadcast(runs.select("snapshot_at", F.dense_rank().over(Window.orderBy("snapshot_at")).alias("run")))


def supplier_snapshot_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Suppliers added, removed or changed between consecutive snapshots."""
    src = read_input(spark, source_dir, "supplier_snapshots").distinct()
    runs = _run_index(src)
    # one digest per supplier and run, also where a snapshot holds an id with different rows
    rows = (src.join(runs, "snapshot_at").select("id", "run", row_hash(src, schemas.SUPPLIERS.fieldNames()).alias("h"))
            .groupBy("id", "run").agg(F.concat_ws(",", F.array_sort(F.collect_set("h"))).alias("h")))
    later = rows.alias("b")
    earlier = rows.select("id", (F.col("run") + 1).alias("run"), "h").alias("a")
    joined = later.join(earlier, ["id", "run"], "full_outer")
    change = (F.when(F.col("a.h").isNull(), "added")
              .when(F.col("b.h").isNull(), "removed")
              .when(F.col("a.h") != F.col("b.h"), "changed"))
    last_run = runs.select(F.max("run")).scalar()
    out = joined.select("id", "run", change.alias("change")).filter(
        F.col("change").isNotNull() & (F.col("run") > 1) & (F.col("run") <= last_run))
    return out.join(runs, "run").select(F.col("snapshot_at").alias("run_at"), "id", "change")


def product_price_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per product, each distinct price and quantity state and when it began.

    Where a snapshot holds a product with different rows, the one changed last
    counts (then the larger price and quantity).  Windows are partitioned by
    product id with one row per snapshot, so no partition grows with the data.
    """
    latest = F.max(F.struct("last_update", "price", "quantity")).alias("r")
    rows = (read_input(spark, source_dir, "product_snapshots").groupBy("id", "snapshot_at").agg(latest)
            .select("id", "snapshot_at", "r.price", "r.quantity", "r.last_update"))
    w = Window.partitionBy("id").orderBy("snapshot_at")
    prev_price = F.lag("price").over(w)
    prev_qty = F.lag("quantity").over(w)
    seq = F.row_number().over(w)
    starts = (seq == 1) | ~prev_price.eqNullSafe(F.col("price")) | ~prev_qty.eqNullSafe(F.col("quantity"))
    marked = rows.withColumn("start", starts.cast("int")).withColumn("seq", seq)
    stated = marked.withColumn("state", F.sum("start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return stated.groupBy("id", "state").agg(
        F.min("snapshot_at").alias("first_seen"),
        F.min_by("price", "seq").alias("price"),
        F.min_by("quantity", "seq").alias("quantity"),
        F.min_by("last_update", "seq").alias("last_update"),
        F.countDistinct("snapshot_at").alias("n_snapshots"),
    ).drop("state")


def key_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Source keys that break the warehouse's key rules, per snapshot.

    ``duplicate_id``: one natural id with different rows in a snapshot (exact
    repeats are fine); ``unknown_supplier``: a product whose supplier id is
    not in the supplier snapshot of the same run.
    """
    parts = []
    for table, name in SOURCES.items():
        rows = read_input(spark, source_dir, name).distinct()
        parts.append(rows.groupBy("snapshot_at", "id").count().filter(F.col("count") > 1)
                     .select(F.lit(table).alias("table_name"), "snapshot_at", "id",
                             F.lit("duplicate_id").alias("problem")))
    orphans = orphan_products(spark, source_dir).select(
        F.lit("products").alias("table_name"), "snapshot_at", "id", F.lit("unknown_supplier").alias("problem"))
    return parts[0].unionByName(parts[1]).unionByName(orphans)
