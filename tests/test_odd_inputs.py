"""Jobs on awkward input: ids with different rows in one snapshot, text after JSON, other white space, null marks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from martworks import schemas
from martworks.functions import cleaning
from martworks.plans import product_edits, rates, source_checks, supplier_marts
from martworks.sources.csv import read_csv, write_csv
from martworks.sources.rate_files import read_rate_documents
from tests.conftest import data_dir

RUNS = [dt.datetime(2025, m, 1, 2) for m in (2, 4, 6)]


def test_changes_and_prices_have_one_row_per_key(spark, scratch):
    # made-up snapshots: id 7 has two different rows in the second one
    sup = spark.createDataFrame([(7, "a", RUNS[0]), (7, "a", RUNS[1]), (7, "b", RUNS[1]), (7, "b", RUNS[2]), (17, "c", RUNS[2])],
                                "id long, name string, snapshot_at timestamp_ntz")
    have = set(sup.columns)
    for f in schemas.SUPPLIERS.fields:
        if f.name not in have:
            sup = sup.withColumn(f.name, F.lit(RUNS[0] if f.name == "last_update" else None).cast(f.dataType))
    sup.write.parquet(f"{scratch}/supplier_snapshots.parquet")
    got = sorted(map(tuple, source_checks.supplier_snapshot_changes(spark, scratch).select("id", "run_at", "change").collect()))
    assert got == [(7, RUNS[1], "changed"), (7, RUNS[2], "changed"), (17, RUNS[2], "added")]
    prod = spark.createDataFrame([(3, 1.0, RUNS[0], RUNS[0]), (3, 2.0, RUNS[1], RUNS[1]), (3, 9.0, RUNS[0], RUNS[1])],
                                 "id long, price double, last_update timestamp_ntz, snapshot_at timestamp_ntz").selectExpr(
        "*", "7L AS supplier_id", "'n' AS name", "5 AS quantity")
    prod.write.parquet(f"{scratch}/product_snapshots.parquet")
    got = source_checks.product_price_history(spark, scratch).select("first_seen", "price").collect()
    assert sorted(map(tuple, got)) == [(RUNS[0], 1.0), (RUNS[1], 2.0)]


def test_text_after_a_rate_document_is_malformed(spark):
    bodies = ['{"Date": "2025-03-05T00:00"}', '{"Date": "2025-03-05"} trailing', '{"a": 1}, {"b": 2}', '{"a": ', ""]
    feed = spark.createDataFrame([(i, RUNS[0], f"f{i}", b) for i, b in enumerate(bodies)],
                                 "doc_id long, landed_at timestamp_ntz, file_name string, body string")
    assert [r.malformed for r in rates.parse_documents(feed).orderBy("doc_id").collect()] == [False, True, True, True, True]


def test_null_marks_survive_csv(spark, scratch):
    rows = [("\\N",), ("\\\\N",), (None,), ("",), ("N",), ("a\\N",)]
    write_csv(spark.createDataFrame(rows, "t string"), f"{scratch}/csv")
    back = read_csv(spark, f"{scratch}/csv", schemas.struct(("t", schemas.STR))).collect()
    assert sorted(map(str, (r.t for r in back))) == sorted(map(str, (r[0] for r in rows)))


def test_mail_keys_ignore_any_white_space(spark):
    df = spark.createDataFrame([("\t A@b.c \n",)], "m string")
    assert df.select(cleaning.email_key("m")).first()[0] == "a@b.c"


def test_a_second_edit_leaves_the_first_result_readable(spark):
    sf = data_dir("sf0.001")
    first = product_edits.add_products(spark, sf, start=10**6)
    second = product_edits.add_products(spark, sf, start=2 * 10**6)
    assert first.filter("id >= 1000000 AND id < 2000000").count() == second.filter("id >= 2000000").count() > 0


def test_source_rows_are_loaded_or_kept_aside(spark, scratch):
    # made-up snapshots: one row breaks two rules, one is repeated
    ts = dt.datetime(2025, 2, 1, 2)
    suppliers = [(7, "A", *[None] * 8, ts, ts), (17, None, None, "5" * 60, *[None] * 6, ts, ts)]
    products = [(3, 7, "gear", 1.0, 1, ts, ts), (13, 7, "x" * 256, 2.0, 2, ts, ts), (13, 7, "x" * 256, 2.0, 2, ts, ts)]
    spark.createDataFrame(suppliers, schemas.SUPPLIER_SNAPSHOTS).write.parquet(f"{scratch}/supplier_snapshots.parquet")
    spark.createDataFrame(products, schemas.PRODUCT_SNAPSHOTS).write.parquet(f"{scratch}/product_snapshots.parquet")
    found = source_checks.validate_source_rows(spark, scratch, f"{scratch}/checked").collect()
    assert sorted((r.table_name, r.id, r.column_name, r.problem) for r in found) == [
        ("products", 13, "name", "too_long"), ("products", 13, "name", "too_long"),
        ("suppliers", 17, "name", "null"), ("suppliers", 17, "phone", "too_long")]
    for table, rows, kept in (("suppliers", suppliers, [7]), ("products", products, [3])):
        loaded, aside = (spark.read.parquet(f"{scratch}/checked/{table}/conforms={x}") for x in ("true", "false"))
        assert [r.id for r in loaded.collect()] == kept
        assert sorted(map(str, map(tuple, loaded.union(aside).collect()))) == sorted(map(str, rows))


def test_key_violations_name_ids_with_different_rows(spark, scratch):
    # made-up snapshots: supplier 7 has two different rows, 17 the same row twice
    ts = dt.datetime(2025, 2, 1, 2)
    suppliers = [(i, name, *[None] * 8, ts, ts) for i, name in ((7, "a"), (7, "b"), (17, "c"), (17, "c"))]
    spark.createDataFrame(suppliers, schemas.SUPPLIER_SNAPSHOTS).write.parquet(f"{scratch}/supplier_snapshots.parquet")
    spark.createDataFrame([(3, 27, "gear", 1.0, 1, ts, ts)], schemas.PRODUCT_SNAPSHOTS).write.parquet(f"{scratch}/product_snapshots.parquet")
    assert {tuple(r) for r in source_checks.key_violations(spark, scratch).collect()} == {
        ("suppliers", ts, 7, "duplicate_id"), ("products", ts, 3, "unknown_supplier")}


def test_landed_rate_files_are_read_whole(spark, scratch):
    # made-up documents: one spread over lines, one cut off
    for name, body in (("a.json", '{"Date": "2025-03-05T11:30:00",\n "Valute": {}}'), ("sub-b.json", '{"Date": "20'), ("c.txt", "{}")):
        with open(f"{scratch}/{name}", "w", encoding="utf-8") as f:
            f.write(body)
    docs = read_rate_documents(spark, scratch).orderBy("file_name").collect()
    assert [(r.file_name.rsplit("/", 1)[1], r.body.count("\n")) for r in docs] == [("a.json", 1), ("sub-b.json", 0)]
    assert all(r.landed_at is not None for r in docs) and len({r.doc_id for r in docs}) == 2
    parsed = rates.parse_documents(spark.createDataFrame(docs)).orderBy("file_name").collect()
    assert [(r.malformed, r.rate_date) for r in parsed] == [(False, dt.date(2025, 3, 5)), (True, None)]


def test_purchases_take_the_cheapest_offers(spark):
    # made-up offers: two spellings of one product, one that nobody can deliver in full, and unusable ones
    offers = [(1, 1, "a", " Gear", 2.0, 6, None), (2, 1, "a", "gear\t", 1.0, 3, None), (3, 2, "b", "GEAR", 2.0, 5, None),
              (4, 2, "b", "plug", 0.0, 4, None), (5, 2, "b", "gear", float("nan"), 9, None), (6, 2, "b", "gear", -1.0, 9, None),
              (7, 2, "b", "nut", None, 9, None), (8, 2, "b", "nut", 1.0, 0, None), (9, 2, "b", "nut", float("inf"), 1, None)]
    table = spark.createDataFrame(offers, "id long, supplier_id long, supplier_name string, product_name string, price double, quantity int, "
                                          "last_update timestamp_ntz")
    got = sorted((r.product, r.id, r.units, r.cost, r.shortage) for r in supplier_marts.cheapest_purchases(table, 10).collect())
    assert got == [("gear", 1, 6, 12.0, 0), ("gear", 2, 3, 3.0, 0), ("gear", 3, 1, 2.0, 0), ("plug", 4, 4, 0.0, 6)]
