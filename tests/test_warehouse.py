"""The run-by-run warehouse load against a plain-Python model of the same rules."""

from __future__ import annotations

import datetime as dt
import json
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from martworks import schemas
from martworks.operators import ordering
from martworks.plans import product_edits, source_checks, supplier_marts, warehouse
from martworks.plans.warehouse import SourceKeyError, load_warehouse
from martworks.sources import run_tables
from tests.conftest import broadcast_keys, data_dir
from tests.warehouse_model import apply_edits, run_warehouse


def _bag(rows, cols):
    return Counter(tuple(r[c] for c in cols) for r in rows)


def _rows(df):
    return [r.asDict() for r in df.collect()]


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01"])
def loaded(spark, request):
    source = data_dir(request.param)
    sup = _rows(spark.read.parquet(f"{source}/supplier_snapshots.parquet"))
    prod = _rows(spark.read.parquet(f"{source}/product_snapshots.parquet"))
    wh = load_warehouse(spark, source, warehouse.fresh_folder(spark, "test-warehouse"))
    return source, wh, run_warehouse(sup, prod)


@pytest.mark.parametrize("table", ["ods_products", "supplier_key_map", "product_key_map", "integration_products",
                                   "integration_suppliers", "dds_products"])
def test_current_tables_match_model(loaded, table):
    _, wh, model = loaded
    got = _rows(wh.current(table))
    cols = list(got[0].keys()) if got else []
    assert got, table
    assert _bag(got, cols) == _bag(model[table], cols)


@pytest.mark.parametrize("table", ["staging_products", "rejected_products"])
def test_per_run_tables_match_model(loaded, table):
    _, wh, model = loaded
    got = _rows(wh.history(table))
    cols = ["run_at", "id", "supplier_id", "name", "price", "quantity", "last_update"]
    assert _bag(got, cols) == _bag(model[table], cols)


def test_dimension_matches_model(loaded):
    _, wh, model = loaded
    got = _rows(wh.current("dds_suppliers"))
    cols = [c for c in got[0] if c != "hash"]
    assert _bag(got, cols) == _bag(model["dds_suppliers"], cols)
    assert all(len(r["hash"]) == 32 for r in got)


def test_dimension_health(loaded, spark):
    source, wh, _ = loaded
    quality = supplier_marts.dimension_quality(wh.current("dds_suppliers")).collect()
    assert all(r["active"] <= 1 for r in quality)


def test_key_maps_are_dense(loaded):
    _, wh, _ = loaded
    for table, sk in [("supplier_key_map", "supplier_sk"), ("product_key_map", "product_sk")]:
        ids = sorted(r[sk] for r in wh.current(table).collect())
        assert ids == list(range(1, len(ids) + 1))


def test_rerun_changes_nothing(loaded, spark):
    source, wh, _ = loaded
    before = _rows(wh.current("dds_suppliers"))
    again = load_warehouse(spark, source, wh.root)
    assert Counter(map(lambda r: tuple(sorted(r.items())), _rows(again.current("dds_suppliers")))) == \
        Counter(map(lambda r: tuple(sorted(r.items())), before))


def test_restart_after_partial_load_gives_same_tables(loaded, spark, monkeypatch):
    source, wh, _ = loaded
    root = warehouse.fresh_folder(spark, "test-restart")
    runs = warehouse.run_instants(spark, source)
    calls = {"n": 0}
    real = warehouse.load_run

    def stop_midway(w, src, run_ts, prev, *rest):
        if calls["n"] == 3:
            raise RuntimeError("stopped")
        calls["n"] += 1
        real(w, src, run_ts, prev, *rest)

    monkeypatch.setattr(warehouse, "load_run", stop_midway)
    with pytest.raises(RuntimeError):
        load_warehouse(spark, source, root)
    monkeypatch.setattr(warehouse, "load_run", real)
    resumed = load_warehouse(spark, source, root)
    assert resumed.logged_runs() == runs
    for table in ["dds_products", "dds_suppliers", "product_key_map", "integration_products"]:
        a, b = _rows(resumed.current(table)), _rows(wh.current(table))
        assert Counter(tuple(sorted(r.items())) for r in a) == Counter(tuple(sorted(r.items())) for r in b), table


def test_conflicting_source_rows_fail_the_load(spark, scratch):
    # made-up snapshot where one supplier id has two different rows
    ts = dt.datetime(2025, 2, 1, 2, 0)
    rows = [(7, "A", None, None, None, None, None, None, None, None, ts, ts),
            (7, "B", None, None, None, None, None, None, None, None, ts, ts)]
    spark.createDataFrame(rows, schemas.SUPPLIER_SNAPSHOTS).write.parquet(f"{scratch}/supplier_snapshots.parquet")
    spark.createDataFrame([], schemas.PRODUCT_SNAPSHOTS).write.parquet(f"{scratch}/product_snapshots.parquet")
    with pytest.raises(SourceKeyError):
        load_warehouse(spark, scratch, f"{scratch}/wh")


@pytest.mark.parametrize("actions,job", [(("add", "update", "delete"), product_edits.apply_product_edits),
                                         (("add",), product_edits.add_products),
                                         (("update",), product_edits.update_products),
                                         (("delete",), product_edits.delete_products)])
def test_product_edits_match_sequential_application(loaded, spark, actions, job):
    source, wh, model = loaded
    edits = _rows(spark.read.parquet(f"{source}/product_edits.parquet"))
    pmap = {r["product_nk"]: r["product_sk"] for r in model["product_key_map"]}
    smap = {r["supplier_nk"]: r["supplier_sk"] for r in model["supplier_key_map"]}
    expected = apply_edits(model["dds_products"], edits, pmap, smap, actions)
    got = _rows(job(spark, source, root=wh.root))
    cols = ["id", "supplier_id", "name", "price", "quantity", "last_update"]
    assert _bag(got, cols) == _bag(expected, cols)


def test_conform_sets_aside_rule_breaking_rows(spark, scratch):
    # made-up snapshot: supplier 17 has a phone longer than the declared 50 characters
    ts = dt.datetime(2025, 2, 1, 2, 0)
    sup = [(7, "A", None, "555", None, None, None, None, None, None, ts, ts),
           (17, "B", None, "5" * 60, None, None, None, None, None, None, ts, ts)]
    prod = [(3, 7, "gear", 1.0, 1, ts, ts), (13, 17, "plug", 2.0, 2, ts, ts)]
    spark.createDataFrame(sup, schemas.SUPPLIER_SNAPSHOTS).write.parquet(f"{scratch}/supplier_snapshots.parquet")
    spark.createDataFrame(prod, schemas.PRODUCT_SNAPSHOTS).write.parquet(f"{scratch}/product_snapshots.parquet")
    wh = load_warehouse(spark, scratch, f"{scratch}/wh", conform=True)
    assert [r.id for r in wh.current("ods_suppliers").collect()] == [7]
    bad = wh.current("rejected_source_rows").collect()
    assert json.loads(bad[0].source_row)["phone"] == "5" * 60
    assert [(r.table_name, r.id, r.column_name, r.problem) for r in bad] == [("suppliers", 17, "phone", "too_long")]
    assert [r.supplier_id for r in wh.current("rejected_products").collect()] == [17]


def test_marts_and_dimension_queries_match_model(loaded, spark):
    source, wh, model = loaded
    dim = model["dds_suppliers"]
    biz = ["id", "name", "contact_person", "phone", "email", "postcode", "country", "region", "city", "street_address"]
    active = [d for d in dim if d["is_active"]]
    got = _rows(supplier_marts.active_suppliers_mart(spark, source, root=wh.root))
    assert _bag(got, biz) == _bag(active, biz)

    names = {d["id"]: d["name"] for d in active}
    expected = [dict(id=p["id"], supplier_id=p["supplier_id"], supplier_name=names[p["supplier_id"]],
                     product_name=p["name"], price=p["price"], quantity=p["quantity"], last_update=p["last_update"])
                for p in model["dds_products"] if p["supplier_id"] in names]
    got = _rows(supplier_marts.supplier_products_mart(spark, source, root=wh.root))
    cols = ["id", "supplier_id", "supplier_name", "product_name", "price", "quantity", "last_update"]
    assert _bag(got, cols) == _bag(expected, cols)

    at = dt.datetime(2025, 7, 1)
    valid = {}
    for d in dim:
        if d["date_effective_from"] <= at < d["date_effective_to"]:
            best = valid.get(d["id"])
            if best is None or (d["date_effective_from"], d["is_active"]) > (best["date_effective_from"], best["is_active"]):
                valid[d["id"]] = d
    got = _rows(supplier_marts.supplier_as_of(spark, source, at, root=wh.root))
    assert _bag(got, biz + ["date_effective_from"]) == _bag(list(valid.values()), biz + ["date_effective_from"])

    smap = {r["supplier_nk"]: r["supplier_sk"] for r in model["supplier_key_map"]}
    wanted = {nk: sk for nk, sk in smap.items() if nk % 100 == 17}
    expected = [dict(natural_id=nk, **{k: d[k] for k in ["id", "name", "date_effective_from", "date_effective_to",
                                                          "is_active"]})
                for nk, sk in wanted.items() for d in dim if d["id"] == sk]
    got = _rows(supplier_marts.supplier_version_lookup(spark, source, root=wh.root))
    cols = ["natural_id", "id", "name", "date_effective_from", "date_effective_to", "is_active"]
    assert _bag(got, cols) == _bag(expected, cols)

    quality = {r["id"]: r for r in _rows(supplier_marts.supplier_dimension_quality(spark, source, root=wh.root))}
    for sid in {d["id"] for d in dim}:
        versions = [d for d in dim if d["id"] == sid]
        proper = [d for d in versions if d["date_effective_from"] < d["date_effective_to"]]
        overlaps = sum(1 for i, a in enumerate(proper) for b in proper[i + 1:]
                       if a["date_effective_from"] < b["date_effective_to"] and b["date_effective_from"] < a["date_effective_to"])
        q = quality[sid]
        assert (q["versions"], q["active"], q["overlaps"]) == (len(versions), sum(d["is_active"] for d in versions), overlaps)


def test_run_versions_do_not_accumulate_files(loaded, spark):
    _, wh, _ = loaded
    limit = int(spark.conf.get("spark.sql.shuffle.partitions"))
    for table in ["ods_products", "integration_products", "dds_products", warehouse.DIMENSION_CHANGES]:
        for run in wh.logged_runs():
            path = wh.path(table, run)
            files = [f for f in os.listdir(path) if f.endswith(".parquet")]
            assert len(files) <= limit, (table, folder, len(files))


def test_failed_supplier_chain_stops_the_run(spark, scratch, monkeypatch):
    source = data_dir("sf0.001")
    real_write = run_tables.write_table

    def failing_write(df, path, mode="overwrite"):
        if "/staging_suppliers/" in path:
            raise OSError("made-up storage failure")
        real_write(df, path, mode)

    monkeypatch.setattr(run_tables, "write_table", failing_write)
    with pytest.raises(OSError):
        load_warehouse(spark, source, f"{scratch}/wh")
    monkeypatch.undo()
    assert warehouse.Warehouse(spark, f"{scratch}/wh").logged_runs() == []


def test_key_maps_from_snapshots_equal_the_loaded_ones(loaded, spark):
    source, wh, _ = loaded
    for name, job in [("supplier_key_map", warehouse.supplier_key_map), ("product_key_map", warehouse.product_key_map)]:
        assert _bag(_rows(job(spark, source)), wh.current(name).columns) == _bag(_rows(wh.current(name)), wh.current(name).columns)


RUNS = [dt.datetime(2025, m, 1, 2) for m in (2, 4, 6, 8)]


@pytest.fixture
def small_source(spark, scratch):
    """Made-up snapshots: supplier 7 stays, 17 leaves and returns, 27 arrives late; product 3 is an orphan at first."""
    def supplier(i, name, run):
        return (i, name, *[None] * 8, RUNS[0], RUNS[run])
    sup = [supplier(7, "a", 0), supplier(17, "b", 0), supplier(7, "a", 1), supplier(7, "x", 2), supplier(17, "b", 2),
           supplier(27, "c", 2), supplier(7, "x", 3), supplier(17, "b", 3), supplier(27, "c", 3)]
    prod = [(3, 27, "gear", 1.0, 1, RUNS[0], RUNS[0]), (5, 7, "plug", 2.0, 2, RUNS[1], RUNS[1])]
    spark.createDataFrame(sup, schemas.SUPPLIER_SNAPSHOTS).write.parquet(f"{scratch}/supplier_snapshots.parquet")
    spark.createDataFrame(prod, schemas.PRODUCT_SNAPSHOTS).write.parquet(f"{scratch}/product_snapshots.parquet")
    return scratch


def test_keys_are_compared_with_the_stored_dimension(spark, small_source):
    root = f"{small_source}/wh"
    keys = {job.__name__: sorted(map(tuple, job(spark, small_source, root=root).collect()))
            for job in (warehouse.new_suppliers, warehouse.gone_suppliers, warehouse.changed_suppliers)}
    assert keys["new_suppliers"] == [(RUNS[0], 1), (RUNS[0], 2), (RUNS[2], 3)]     # 17 (id 2) returned: not new
    assert keys["gone_suppliers"] == [(RUNS[1], 2)]
    assert keys["changed_suppliers"] == [(RUNS[2], 1)]


def test_load_and_mart_broadcast_no_table_that_grows(spark, small_source, monkeypatch):
    seen = set()
    for module, name in [(run_tables, "write_table"), (warehouse, "stored"), (ordering, "stored")]:
        real = getattr(module, name)
        monkeypatch.setattr(module, name, lambda df, *args, real=real, **named: seen.update(broadcast_keys(df)) or real(df, *args, **named))
    root = f"{small_source}/wh"
    mart = supplier_marts.supplier_products_mart(spark, small_source, root=root)
    seen |= broadcast_keys(mart) | broadcast_keys(spark.table("supplier_products"))
    assert sorted((r.id, r.supplier_name) for r in mart.collect()) == [(2, "x")]
    assert seen == {"_range_part", "supplier_id"}      # one row per partition, and the few heavy suppliers


def test_log_and_watermarks(spark, small_source):
    root = f"{small_source}/wh"
    logged = {r.table_name for r in warehouse.load_log(spark, small_source, root=root).collect()}
    assert "rejected_source_rows" not in logged and "dds_products" in logged
    marks = {r.table_name: r.watermark for r in warehouse.logged_watermarks(spark, small_source, root=root).collect()}
    assert marks["rejected_source_rows"] == dt.datetime(1900, 1, 1) and marks["dds_products"] == RUNS[-1]
    targets = sorted(map(tuple, warehouse.target_watermarks(spark, small_source, root=root).collect()))
    # product 3 is refused while its supplier is unknown
    assert targets == [("dds_products", RUNS[1], 2), ("integration_products", RUNS[1], 2), ("ods_products", RUNS[1], 5)]


def test_key_violations_names_both_problems(spark, small_source):
    got = [(r.table_name, r.snapshot_at, r.id, r.problem) for r in source_checks.key_violations(spark, small_source).collect()]
    assert got == [("products", RUNS[0], 3, "unknown_supplier")]


def test_a_frequent_supplier_is_spread_over_tasks(spark):
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        products = spark.range(20000).selectExpr(
            "id", "IF(id % 100 < 45, 0L, id % 997) AS supplier_id", "'n' AS name", "1.0D AS price", "1 AS quantity",
            "TIMESTAMP_NTZ'2025-02-01' AS last_update")
        dim = spark.range(997).selectExpr("id", "'s' AS name", "true AS is_active")
        parts = supplier_marts.supplier_products(products, dim).groupBy(F.spark_partition_id()).count().collect()
        rows = [r["count"] for r in parts]
        assert sum(rows) == 20000
        assert max(rows) <= 3 * 20000 / int(spark.conf.get("spark.sql.shuffle.partitions"))
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
