"""Approximate aggregates within their bounds, clustering and generators against brute force."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest

from martworks.functions import cleaning
from martworks.plans import bank, clients
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def movements(spark):
    return [r.asDict() for r in spark.read.parquet(f"{data_dir('sf0.01')}/bank_movements.parquet").collect()]


def test_distinct_clients_within_bounds(spark, movements):
    exact = defaultdict(set)
    for m in movements:
        if m["transaction_date"]:
            exact[(m["transaction_date"][:7] + "-01", m["currency"])].add(m["client_id"])
    got = {(str(r.month), r.currency): r.clients
           for r in bank.approx_distinct_clients_by_month(spark, data_dir("sf0.01")).collect()}
    assert set(got) == set(exact)
    for key, ids in exact.items():
        n = len(ids)
        assert got[key] == n if n <= 100 else abs(got[key] - n) <= 0.05 * n


def test_quantiles_within_rank_bounds(spark, movements):
    groups = defaultdict(list)
    for m in movements:
        groups[(m["currency"], m["transaction_type"])].append(m["amount"])
    got = {(r.currency, r.transaction_type): r for r in bank.approx_amount_quantiles(spark, data_dir("sf0.01")).collect()}
    assert set(got) == set(groups)
    for key, values in groups.items():
        values.sort()
        n = len(values)
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            target = math.ceil(q * n)
            v = got[key][col]
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n


def test_heavy_clients_within_bounds(spark, movements):
    n = len(movements)
    counts = Counter(m["client_id"] for m in movements)
    got = {r.client_id: r.est_rows for r in bank.approx_heavy_clients(spark, data_dir("sf0.01")).collect()}
    assert {c for c, k in counts.items() if k > 0.01 * n} <= set(got)
    assert all(counts[c] >= 0.005 * n and abs(e - counts[c]) <= 0.005 * n for c, e in got.items())


def test_contact_clusters_match_union_find(spark):
    source = data_dir("sf0.01")
    records = spark.read.parquet(f"{source}/client_records.parquet")
    keyed = records.select("client_id", cleaning.email_key("client_email").alias("e"),
                           cleaning.phone_key("client_phone").alias("p")).collect()
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    owner = {}
    for r in keyed:
        find(r.client_id)
        for key in (("e", r.e), ("p", r.p)):
            if key[1] is None:
                continue
            if key in owner:
                a, b = find(owner[key]), find(r.client_id)
                parent[max(a, b)] = min(a, b)
            else:
                owner[key] = r.client_id
    members = defaultdict(set)
    for c in parent:
        members[find(c)].add(c)
    got = {r.client_id: (r.cluster_id, r.cluster_size) for r in clients.client_contact_clusters(spark, source).collect()}
    assert got == {c: (min(members[find(c)]), len(members[find(c)])) for c in parent}
