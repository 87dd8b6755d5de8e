"""SimHash groups against comparing all fingerprints, on made-up texts and fingerprints."""

from __future__ import annotations

import random

import numpy as np
import xxhash

from martworks.llm import simhash
from martworks.llm.tables import read_documents
from tests.conftest import data_dir

DOCS = "doc_id long, text string, fingerprint string, component_id string"


def plain_fingerprint(text):
    found = (text or "").encode().lower().split()
    runs = [b" ".join(found[i:i + 4]) for i in range(max(1, len(found) - 3))] if found else []
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints):
    """The smallest index that links of at most four differing bits lead to."""
    values, label = np.array(prints, np.uint64), np.arange(len(prints))
    near = np.bitwise_count(values[:, None] ^ values[None, :]) <= 4
    while True:
        lower = np.array([label[row].min() for row in near])
        if (lower == label).all():
            return label.tolist()
        label = lower


def expected(rows):
    rows = sorted(rows, key=lambda r: r[0])
    prints = [plain_fingerprint(r[1]) for r in rows]
    return sorted((r[0], f"{p:016x}", rows[c][0]) for r, p, c in zip(rows, prints, plain_components(prints)))


def test_odd_texts(spark):
    rnd = random.Random(4)
    base = " ".join(f"w{rnd.randint(0, 60)}" for _ in range(400))
    texts = [None, "", " \n", "one", "ONE", "one two three", "one  two\tthree", base, base.upper(), base + " end", "start " + base,
             "ÉA b", "Éa B", "éa b", "x " * 30_000] + [base.replace(f"w{i} ", f"v{i} ") for i in range(40)]
    rows = [(i, t, "clash", "clash") for i, t in enumerate(texts)]
    rows += [rows[0], rows[7]]
    got = simhash.similar_fingerprints(spark.createDataFrame(rows, DOCS).repartition(3)).collect()
    assert sorted(map(tuple, got)) == expected(rows)
    assert simhash.similar_fingerprints(spark.createDataFrame([], DOCS)).count() == 0


def test_documents(spark):
    rows = read_documents(spark, data_dir("sf0.001")).select("doc_id", "text").collect()
    assert sorted(map(tuple, simhash.similar_documents(spark, data_dir("sf0.001")).collect())) == expected(rows)


def test_links_of_crowded_fingerprints(spark, monkeypatch):
    # many fingerprints around few middles: keys get longer, chains run through them, and no link may be lost
    rnd = random.Random(9)
    flips = lambda x, n: x ^ sum(1 << b for b in rnd.sample(range(64), n))
    middles = [rnd.getrandbits(64) for _ in range(4)]
    prints = sorted({flips(rnd.choice(middles), rnd.randint(0, 7)) for _ in range(1500)} | {0, 1, 2**64 - 1})
    table = spark.createDataFrame([(p - 2**64 if p >= 2**63 else p,) for p in prints], "fingerprint long")
    for frequent in (3, 30, 10**6):
        monkeypatch.setattr(simhash, "FREQUENT", frequent)
        found = simhash._links(table).collect()
        root = list(range(len(prints)))
        place = {p: i for i, p in enumerate(prints)}

        def top(i):
            while root[i] != i:
                i = root[i]
            return i

        for a, b in found:
            low, high = sorted((top(place[a % 2**64]), top(place[b % 2**64])))
            root[high] = low
        assert [top(i) for i in range(len(prints))] == plain_components(prints), frequent
