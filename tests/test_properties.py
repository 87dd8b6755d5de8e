"""Property tests: Spark expressions and merges against plain-Python versions on random inputs."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from martworks import schemas
from martworks.functions import cleaning
from martworks.operators.scd2 import snapshot_changes, versions
from martworks.plans.warehouse import SUPPLIER_CHANGES
from tests.warehouse_model import run_warehouse

TITLES = set(cleaning.TITLE_TOKENS)
PHONE = re.compile(r"[01+]*\D?(\d{3})\D?(\d{3})\D?(\d{4})(x?\d*)", re.ASCII)
SETTINGS = settings(max_examples=25, deadline=None, suppress_health_check=list(HealthCheck))

words = st.sampled_from(["Dr.", "Miss", "Missa", "Mr.", "Mrs.", "Ms.", "DDS", "DVM", "MD", "PhD", "Jr.", "II", "Ada",
                         "Lee", "ünï", "dr."])
names = st.lists(st.tuples(words, st.sampled_from([" ", "  ", "\t", " \n "])), max_size=5).map(
    lambda parts: "".join(w + sep for w, sep in parts))
phones = st.text(alphabet="0123456789()+-. x1٢", max_size=24)
addresses = st.text(alphabet="ab \n\r", max_size=12)


def py_strip(name):
    if name is None:
        return None
    tokens = name.split()
    if not any(t in TITLES for t in tokens):
        return name
    return " ".join(t for t in tokens if t not in TITLES)


def py_phone(phone):
    return None if phone is None else PHONE.sub(lambda m: f"+1-{m[1]}-{m[2]}-{m[3]}{m[4]}", phone)


@SETTINGS
@given(st.lists(st.one_of(st.none(), names), min_size=1, max_size=20))
def test_strip_titles_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    assert [r[0] for r in df.select(cleaning.strip_titles("v")).collect()] == [py_strip(v) for v in values]


@SETTINGS
@given(st.lists(st.one_of(st.none(), phones), min_size=1, max_size=20))
def test_normalize_phone_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    assert [r[0] for r in df.select(cleaning.normalize_phone("v")).collect()] == [py_phone(v) for v in values]


@SETTINGS
@given(st.lists(addresses, min_size=1, max_size=20))
def test_address_split_rebuilds_text(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = df.select(cleaning.address_first_line("v"), cleaning.address_rest("v")).collect()
    for raw, (first, rest) in zip(values, got):
        assert (first, rest) == ((raw, None) if "\n" not in raw else tuple(raw.split("\n", 1)))


RUNS = [dt.datetime(2025, m, 1, 2, 0) for m in (2, 4, 6)]
rows_per_run = st.dictionaries(st.integers(1, 6), st.tuples(st.sampled_from(["a", "b"]), st.sampled_from([None, "", "x"]),
                                                            st.integers(0, 2)), max_size=6)


@SETTINGS
@given(st.lists(rows_per_run, min_size=1, max_size=3))
def test_supplier_versions_match_model(spark, snapshots):
    sup_rows = []
    for run, snap in zip(RUNS, snapshots):
        for sid, (name, email, day) in snap.items():
            lu = dt.datetime(2025, 1, 1) + dt.timedelta(days=day)
            sup_rows.append(dict(id=sid, name=name, contact_person=None, phone=None, email=email, postcode=None,
                                 country=None, region=None, city=None, street_address=None, last_update=lu,
                                 snapshot_at=run))
    model = run_warehouse(sup_rows, [])["dds_suppliers"]
    changes = []
    cols = schemas.SUPPLIER_COLUMNS
    for run, snap in zip(RUNS, snapshots):
        if not snap:
            continue  # a run is known only from its rows
        rows = [tuple(r[c] for c in cols + ["last_update"]) for r in sup_rows if r["snapshot_at"] == run]
        snapshot = spark.createDataFrame(rows, schemas.SUPPLIERS)
        changes += snapshot_changes(spark.createDataFrame(changes, SUPPLIER_CHANGES), snapshot, run, "id", cols,
                                    cols + ["last_update"]).collect()
    dim = versions(spark.createDataFrame(changes, SUPPLIER_CHANGES), "id", cols)
    keys = ["id", "name", "email", "date_effective_from", "date_effective_to", "is_active"]
    # natural ids double as surrogate ids here: both number suppliers from 1 in order of first appearance
    order = {}
    for r in sorted(sup_rows, key=lambda r: (r["snapshot_at"], r["id"])):
        order.setdefault(r["id"], len(order) + 1)
    got = Counter(tuple(r[k] if k != "id" else order[r["id"]] for k in keys) for r in dim.collect())
    assert got == Counter(tuple(r[k] for k in keys) for r in model)


keys_big = st.lists(st.one_of(st.just(1), st.integers(0, 8), st.none()), min_size=1, max_size=60)
keys_small = st.lists(st.one_of(st.integers(0, 9), st.none()), max_size=12)


@SETTINGS
@given(keys_big, keys_small, st.sampled_from(["inner", "left", "left_anti"]))
def test_salted_join_equals_plain_join(spark, big_keys, small_keys, how):
    from martworks.operators.skew import salted_join

    big = spark.createDataFrame([(k, i) for i, k in enumerate(big_keys)], "k long, v long")
    small = spark.createDataFrame([(k, f"s{i}") for i, k in enumerate(small_keys)], "k long, w string")
    got = Counter(tuple(r) for r in salted_join(big, small, ["k"], how).collect())
    want = Counter(tuple(r) for r in big.join(small, "k", how).collect())
    assert got == want
