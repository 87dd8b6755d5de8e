"""Relational building blocks against brute-force versions on small made-up rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

from pyspark.sql import functions as F

from martworks import schemas
from martworks.operators import ordering
from martworks.operators.components import connected_components
from martworks.operators.joins import upsert_by_key
from martworks.operators.ordering import assign_dense_ids, number_within, running_total
from martworks.operators.scd2 import OPEN_FROM, OPEN_TO, snapshot_changes, versions
from martworks.plans.bank import exact_lower_medians
from martworks.plans.supplier_marts import dimension_quality, versions_as_of
from martworks.plans.warehouse import SUPPLIER_CHANGES


def test_dense_ids_are_consecutive_in_key_order(spark):
    keys = random.Random(7).sample(range(10**9), 500)
    df = spark.createDataFrame([(k,) for k in keys], "nk long").repartition(5)
    got = assign_dense_ids(df, ["nk"], "sk", 11, num_partitions=4).collect()
    assert sorted((r.nk, r.sk) for r in got) == list(zip(sorted(keys), range(11, 511)))


def test_few_keys_are_numbered_in_few_files(spark, monkeypatch):
    written = []
    real = ordering.stored
    monkeypatch.setattr(ordering, "stored", lambda df, name: written.append(real(df, name)) or written[-1])
    got = assign_dense_ids(spark.range(0, 3000, 3, 5), ["id"], "sk", 1).collect()
    assert sorted((r.id, r.sk) for r in got) == [(3 * i, i + 1) for i in range(1000)]
    assert len(written[0].inputFiles()) < int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_running_total_across_range_partitions(spark):
    rows = [(g, v, (g * 7 + v) % 5) for g in range(3) for v in range(40)]
    df = spark.createDataFrame(rows, "g int, v int, w long")
    got = {(r.g, r.v): r.cum for r in running_total(df, ["g", "v"], "w", "cum", num_partitions=6).collect()}
    total = 0
    for g, v, w in sorted(rows):
        total += w
        assert got[(g, v)] == total


def test_numbers_within_groups_have_no_gaps(spark):
    # made-up rows: group "a" holds most rows, one group is null
    groups = ["a"] * 500 + ["b"] * 7 + [None] * 5
    df = spark.createDataFrame([(g, i) for i, g in enumerate(groups)], "g string, i int").repartition(6)
    got = number_within(df, ["g"], "n").collect()
    assert len({r.i for r in got}) == len(groups)
    for g in ("a", "b", None):
        assert sorted(r.n for r in got if r.g == g) == list(range(groups.count(g)))


def test_lower_median_is_exact(spark):
    rnd = random.Random(3)
    rows = [("A", rnd.randint(1, 50)) for _ in range(301)] + [("B", rnd.randint(1, 9)) for _ in range(40)] + [("C", 5)]
    df = spark.createDataFrame(rows, "currency string, amount long")
    got = {r.currency: r.median_amount for r in exact_lower_medians(df, "currency", "amount").collect()}
    for cur in "ABC":
        vals = sorted(v for c, v in rows if c == cur)
        expected = next(m for m in vals if 2 * sum(1 for x in vals if x <= m) >= len(vals))
        assert got[cur] == expected


def test_upsert_replaces_by_key(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "id long, v string")
    delta = spark.createDataFrame([(2, None), (4, "d")], "id long, v string")
    assert sorted(upsert_by_key(target, delta, ["id"]).collect()) == sorted(
        [(1, "a"), (2, None), (3, "c"), (4, "d")])


def _dim_rows(changes):
    dim = versions(changes, "id", schemas.SUPPLIER_COLUMNS)
    return sorted((r.id, r.name, r.date_effective_from, r.date_effective_to, r.is_active) for r in dim.collect())


def _merge(changes, snapshot, run):
    cols = schemas.SUPPLIER_COLUMNS
    return changes.unionByName(snapshot_changes(changes, snapshot, run, "id", cols, cols + ["last_update"]))


T1, T2, T3, T4 = (dt.datetime(2025, m, 1) for m in (1, 2, 3, 4))


def _snap(spark, rows):
    # made-up supplier rows: (id, name, last_update)
    full = [(i, n, None, None, None, None, None, None, None, None, lu) for i, n, lu in rows]
    return spark.createDataFrame(full, schemas.SUPPLIERS)


def test_scd2_transitions(spark):
    empty = spark.createDataFrame([], SUPPLIER_CHANGES)
    d1 = _merge(empty, _snap(spark, [(1, "a", T1), (2, "b", T1), (3, "c", T1), (4, "d", T1)]), T1)
    # 1 unchanged, 2 renamed, 3 removed, 4 touched only, 5 new
    s2 = _snap(spark, [(1, "a", T1), (2, "B", T2), (4, "d", T2), (5, "e", T2)])
    d2 = _merge(d1, s2, T2)
    assert _dim_rows(d2) == sorted([
        (1, "a", OPEN_FROM, OPEN_TO, True),
        (2, "b", OPEN_FROM, T2, False), (2, "B", T2, OPEN_TO, True),
        (3, "c", OPEN_FROM, T2, False),
        (4, "d", OPEN_FROM, T2, False), (4, "d", T2, OPEN_TO, True),
        (5, "e", OPEN_FROM, OPEN_TO, True)])
    # 3 returns: stays closed; rerun of the same snapshot changes nothing
    s3 = _snap(spark, [(1, "a", T1), (2, "B", T2), (3, "c", T3), (4, "d", T2), (5, "e", T2)])
    d3 = _merge(d2, s3, T3)
    assert _dim_rows(d3) == _dim_rows(d2)
    assert _dim_rows(_merge(d3, s3, T4)) == _dim_rows(d3)
    # empty snapshot closes every active version at the run time
    d4 = _merge(d3, _snap(spark, []), T4)
    assert not any(active for *_, active in _dim_rows(d4))
    quality = {r.id: r for r in dimension_quality(versions(d2, "id", schemas.SUPPLIER_COLUMNS)).collect()}
    assert quality[2].versions == 2 and quality[2].active == 1 and quality[2].overlaps == 0


def test_null_and_empty_email_differ(spark):
    base = [(1, "a", None, None, None, None, None, None, None, None, T1)]
    changed = [(1, "a", None, None, "", None, None, None, None, None, T1)]
    empty = spark.createDataFrame([], SUPPLIER_CHANGES)
    d1 = _merge(empty, spark.createDataFrame(base, schemas.SUPPLIERS), T1)
    d2 = _merge(d1, spark.createDataFrame(changed, schemas.SUPPLIERS), T2)
    assert d2.count() == 2


def test_overlaps_counted_without_pairs(spark):
    rows = [(1, T1, T3, False), (1, T2, T3, False), (1, T2, OPEN_TO, True), (1, T3, T1, False), (2, T1, T1, False)]
    df = spark.createDataFrame(
        [(i, "n", None, None, None, None, None, None, None, None, f, t, a, "h") for i, f, t, a in rows],
        schemas.SUPPLIER_DIMENSION)
    q = {r.id: r for r in dimension_quality(df).collect()}
    assert (q[1].versions, q[1].active, q[1].inverted_intervals, q[1].overlaps) == (4, 1, 1, 3)
    assert (q[2].empty_intervals, q[2].overlaps) == (1, 0)


def test_as_of_picks_valid_version(spark):
    rows = [(1, "old", OPEN_FROM, T2, False), (1, "new", T2, OPEN_TO, True), (2, "gone", OPEN_FROM, T1, False),
            (3, "empty", T2, T2, False)]
    df = spark.createDataFrame(
        [(i, n, None, None, None, None, None, None, None, None, f, t, a, "h") for i, n, f, t, a in rows],
        schemas.SUPPLIER_DIMENSION)
    got = {r.id: r.name for r in versions_as_of(df, T2).collect()}
    assert got == {1: "new"}


def test_connected_components_match_union_find(spark):
    rnd = random.Random(11)
    edges = [(rnd.randint(0, 60), rnd.randint(0, 60)) for _ in range(45)] + [(i, i) for i in range(61)]
    parent = list(range(61))

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        parent[max(ra, rb)] = min(ra, rb)
    expected = {}
    for n in range(61):
        expected[n] = min(m for m in range(61) if find(m) == find(n))
    got = connected_components(spark.createDataFrame(edges, "src long, dst long")).collect()
    assert {r.node: r.component for r in got} == expected


def test_salted_join_equals_plain_join(spark):
    from martworks.operators.skew import heavy_keys, salted_join

    # made-up rows: key 1 holds most of the big side, key 9 has no partner
    big = spark.createDataFrame([(1, i) for i in range(300)] + [(k, k) for k in range(2, 10)] + [(1, 5)] * 20,
                                "k long, v long")
    small = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (3, "d"), (11, "z")], "k long, w string")
    assert {r.k for r in heavy_keys(big, ["k"]).collect() if r["_parts"] > 2} == {1}
    for how in ("inner", "left", "left_semi", "left_anti"):
        got = Counter(tuple(r) for r in salted_join(big, small, ["k"], how).collect())
        want = Counter(tuple(r) for r in big.join(small, "k", how).collect())
        assert got == want, how


def test_connected_components_with_a_dominant_component(spark):
    # made-up graph: a star of 400 nodes around node 7 (chained through 3 hubs), plus small pairs
    edges = [(n, 7) for n in range(10, 410)] + [(7, 3), (3, 1), (500, 501), (600, 600)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "src long, dst long")).collect()}
    assert {n for n, c in got.items() if c == 1} == set(range(10, 410)) | {1, 3, 7}
    assert got[500] == got[501] == 500 and got[600] == 600


def test_connected_components_of_long_chains(spark):
    # made-up graph: one chain 1, 300, 299, ..., 2 and one in shuffled order
    chain = [1, *range(300, 1, -1)]
    other = random.Random(4).sample(range(1000, 1300), 300)
    edges = [*zip(chain, chain[1:]), *zip(other, other[1:])]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "src long, dst long")).collect()}
    assert got == {**{n: 1 for n in chain}, **{n: 1000 for n in other}}


def test_salted_join_splits_a_dominant_key(spark):
    # made-up products: one supplier holds 45% of the rows
    from martworks.operators.skew import salted_join

    products = spark.range(20_000).selectExpr("id", "if(id % 100 < 45, 7, id % 997 + 10) AS supplier_id")
    suppliers = spark.range(7, 1100).selectExpr("id AS supplier_id", "concat('s', id) AS name")
    before = {k: spark.conf.get(k) for k in ("spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold")}
    try:
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        sizes = [r["count"] for r in salted_join(products, suppliers, ["supplier_id"]).groupBy(
            F.spark_partition_id()).count().collect()]
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert sum(sizes) == 20_000 and max(sizes) <= 3 * 20_000 / 8
