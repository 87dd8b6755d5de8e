"""Audit, feed and reconciliation of the warehouse against plain readings of its tables after each run."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from martworks import schemas
from martworks.plans import load_history, repair, supplier_marts, warehouse
from tests.conftest import broadcast_keys, data_dir

RUNS = [dt.datetime(2025, m, 1, 2) for m in (2, 4, 6, 8)]
LOW = dt.datetime(1900, 1, 1)


def supplier(i, name, run, changed=RUNS[0]):
    return (i, name, *[None] * 8, changed, RUNS[run])


# made-up snapshots: supplier 7 is renamed in the third run, 17 leaves in the second and returns, 27 arrives in the third;
# product 3 waits for its supplier, 5 changes its price, 9 belongs to the supplier that leaves
SUPPLIERS = [supplier(7, "a", 0), supplier(17, "b", 0), supplier(7, "a", 1), supplier(7, "x", 2, RUNS[1]), supplier(17, "b", 2),
             supplier(27, "c", 2), supplier(7, "x", 3, RUNS[1]), supplier(17, "b", 3), supplier(27, "c", 3)]
T0, T1 = RUNS[0] - dt.timedelta(1), RUNS[1] - dt.timedelta(1)
PRODUCTS = [(3, 27, "gear", 1.0, 1, T0, RUNS[0]), (5, 7, "plug", 2.0, 2, T0, RUNS[0]), (9, 17, "nut", None, 3, T0, RUNS[0]),
            (5, 7, "plug", float("nan"), 2, T1, RUNS[1]), (5, 7, "plug", float("nan"), 2, T1, RUNS[3]), (9, 17, "NUT", None, 3, T0, RUNS[3]),
            (3, 27, "gear", 1.0, 1, T0, RUNS[3])]


@pytest.fixture
def source(spark, scratch):
    spark.createDataFrame(SUPPLIERS, schemas.SUPPLIER_SNAPSHOTS).write.parquet(f"{scratch}/supplier_snapshots.parquet")
    spark.createDataFrame(PRODUCTS, schemas.PRODUCT_SNAPSHOTS).write.parquet(f"{scratch}/product_snapshots.parquet")
    return scratch


@pytest.mark.parametrize("compact_every", [32, 2])
def test_small_warehouse(spark, source, compact_every):
    root = f"{source}/wh"
    wh = warehouse.load_warehouse(spark, source, root, compact_every=compact_every)
    audit = {(RUNS.index(r.run_at), r.table_name): (r.n_rows, r.newest, r.last_load)
             for r in load_history.warehouse_load_audit(spark, source, root).collect()}
    assert len(audit) == 12 * len(RUNS)
    by_table = {t: [audit[i, t] for i in range(4)] for _, t in audit}
    assert by_table["staging.products"] == [(3, T0, LOW), (1, T1, RUNS[0]), (0, None, RUNS[1]), (0, None, RUNS[2])]
    assert [x[2] for x in by_table["staging.suppliers"]] == [LOW, *RUNS[:3]]
    assert [x[0] for x in by_table["ods.suppliers"]] == [2, 1, 3, 3]
    assert by_table["ods.products"] == [(3, T0, None)] + [(3, T1, None)] * 3
    assert [x[0] for x in by_table["reference.suppliers"]] == [2, 2, 3, 3]
    assert by_table["reference.products"] == [(3, None, None)] * 4
    assert by_table["dds.products"] == by_table["integration.products"] == [(2, T0, None)] + [(2, T1, None)] * 3
    assert by_table["dds.suppliers"] == [(2, None, None), (2, None, None), (4, None, None), (4, None, None)]
    assert by_table["data_mart.suppliers_list"] == [(2, None, None), (1, None, None), (2, None, None), (2, None, None)]
    assert by_table["data_mart.supplier_products"] == [(2, T0, None)] + [(1, T1, None)] * 3

    feed = load_history.supplier_products_feed(spark, source, root).collect()
    assert sorted((RUNS.index(r.run_at), r.id, r.change, r.supplier_name) for r in feed) == [
        (0, 2, "added", "a"), (0, 3, "added", "b"), (1, 2, "changed", "a"), (1, 3, "removed", None), (2, 2, "changed", "x")]
    assert load_history.supplier_products_feed(spark, source, root).count() == len(feed)

    reconciled = load_history.product_reconciliation(spark, source, root)
    assert broadcast_keys(reconciled) == {"supplier_sk"}       # the few heavy suppliers
    found = reconciled.collect()
    assert sorted((r.product_id, r.status, r.differing) for r in found) == [(3, "missing", None), (9, "different", ["name"])]
    found_changes, frequency = (job(spark, source, root) for job in (warehouse.supplier_load_changes, warehouse.supplier_change_frequency))
    assert broadcast_keys(found_changes) == broadcast_keys(frequency) == set()
    changes = found_changes.collect()
    assert sorted((RUNS.index(r.run_at), r.natural_id, r.id, r.change) for r in changes) == [
        (0, 7, 1, "new"), (0, 17, 2, "new"), (1, 17, 2, "deleted"), (2, 7, 1, "changed"), (2, 27, 3, "new")]
    opened = frequency.collect()
    assert [tuple(r) for r in opened] == [(7, 1, dt.date(2025, 4, 1), 1)]
    # a run writes only what it changes, except where it writes a table in full
    written = [spark.read.parquet(wh.path("dds_products", r)).count() for r in RUNS]
    assert written == ([2, 1, 0, 0] if compact_every == 32 else [2, 1, 2, 0])


def test_mart_views_show_later_loads(spark, source, monkeypatch):
    instants = warehouse.run_instants(spark, source)
    monkeypatch.setattr(warehouse, "run_instants", lambda *_: instants[:1])
    root = f"{source}/wh"
    supplier_marts.define_marts(warehouse.load_warehouse(spark, source, root), "early_suppliers", "early_products")
    products = "SELECT id, supplier_name FROM early_products ORDER BY id"
    assert [tuple(r) for r in spark.sql(products).collect()] == [(2, "a"), (3, "b")]
    monkeypatch.undo()
    wh = warehouse.load_warehouse(spark, source, root)
    assert [tuple(r) for r in spark.sql(products).collect()] == [(2, "x")]
    assert sorted(r.name for r in spark.table("early_suppliers").collect()) == ["c", "x"]
    mart = supplier_marts.supplier_products(wh.current("dds_products"), wh.current("dds_suppliers"))
    assert list(map(str, spark.table("early_products").collect())) == list(map(str, mart.collect()))


def test_feed_and_audit_of_a_loaded_warehouse(spark):
    data = data_dir("sf0.001")
    wh = warehouse.warehouse_for(spark, data)
    copy = {}
    sizes = {(r.run_at, r.table_name): r.n_rows for r in load_history.warehouse_load_audit(spark, data).collect()}
    feed = load_history.supplier_products_feed(spark, data).collect()
    for run_ts in wh.logged_runs():
        for r in (r for r in feed if r.run_at == run_ts):
            assert (r.id in copy) == (r.change != "added")
            copy.pop(r.id, None)
            if r.change != "removed":
                copy[r.id] = (r.id, *r[3:])
        mart = supplier_marts.supplier_products(wh.read("dds_products", run_ts), wh.read("dds_suppliers", run_ts)).collect()
        assert Counter(map(str, copy.values())) == Counter(str(tuple(r)) for r in mart)
        assert sizes[run_ts, "data_mart.supplier_products"] == len(mart)


def test_repair(spark, source):
    # made-up products that incremental loads miss: 13 leaves the source, 15 has no known supplier, 21 arrives with an old change time
    missed = [(13, 7, "old", 1.0, 1, T0, RUNS[0]), (15, 99, "lost", None, None, T0, RUNS[3]), (21, 7, "late", 5.0, 5, T0, RUNS[3])]
    spark.createDataFrame(missed, schemas.PRODUCT_SNAPSHOTS).write.mode("append").parquet(f"{source}/product_snapshots.parquet")
    root = f"{source}/wh"
    found = {r.id: (r.supplier_id, r.name, r.repair) for r in repair.warehouse_repair(spark, source, root).collect()}
    assert found == {1: (3, "gear", "added"), 2: (1, "plug", "kept"), 3: (2, "NUT", "replaced"), 6: (1, "late", "added")}
    wh = warehouse.Warehouse(spark, root)
    assert {r.product_nk: r.product_sk for r in wh.current("product_key_map").collect()} == {3: 1, 5: 2, 9: 3, 13: 4, 15: 5, 21: 6}
    versions = [(r.name, r.date_effective_from, r.is_active) for r in wh.current("dds_suppliers").filter("id = 2").collect()]
    assert sorted(versions) == [("b", LOW, False), ("b", RUNS[3], True)]
    aside = repair.set_aside(wh)
    assert [r.id for r in aside.current(repair.UNKNOWN_SUPPLIER).collect()] == [15]
    assert [r.id for r in aside.current(repair.REMOVED).collect()] == [4]

    # the repair is one more run of the audit and the feed, and nothing is left to repair
    differences = load_history.product_reconciliation(spark, source, root).collect()
    assert [(r.product_id, r.status) for r in differences] == [(15, "missing")]
    last = wh.last_run()
    sizes = {r.table_name: r.n_rows for r in load_history.warehouse_load_audit(spark, source, root).collect() if r.run_at == last}
    assert (sizes["dds.products"], sizes["integration.products"], sizes["ods.suppliers"], sizes["data_mart.suppliers_list"]) == (4, 3, 3, 3)
    feed = load_history.supplier_products_feed(spark, source, root).collect()
    assert sorted((r.id, r.change) for r in feed if r.run_at == last) == [(1, "added"), (3, "added"), (4, "removed"), (6, "added")]
    assert {r.repair for r in repair.warehouse_repair(spark, source, root).collect()} == {"kept"}
    assert warehouse.Warehouse(spark, root).current("product_key_map").count() == 6


def test_repair_of_an_empty_warehouse(spark, scratch):
    spark.createDataFrame([], schemas.SUPPLIER_SNAPSHOTS).write.parquet(f"{scratch}/supplier_snapshots.parquet")
    spark.createDataFrame([], schemas.PRODUCT_SNAPSHOTS).write.parquet(f"{scratch}/product_snapshots.parquet")
    assert repair.warehouse_repair(spark, scratch, f"{scratch}/wh").count() == 0
