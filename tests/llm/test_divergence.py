"""Differences between sources against a plain count, on made-up texts with odd rows and on a table of documents."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest

from martworks.llm import divergence
from martworks.llm.tables import read_documents
from tests.conftest import data_dir

DOCS = "doc_id long, text string, lang string, source string, term string, n long"


def plain(rows, least_texts, top):
    """The same report with one dictionary per group."""
    counts, in_texts = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        lang, source = lang or "", source or ""
        found = ["".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in t)
                 for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        counts[lang, source].update(found)
        in_texts[lang].update(set(found))
    report = set()
    for lang in {lang for lang, _ in counts}:
        kept = sorted((t for t, n in in_texts[lang].items() if n >= least_texts), key=str.encode)
        groups = {s: c for (other, s), c in counts.items() if other == lang}

        def shares(count):
            total = sum(count[t] for t in kept)
            return [1 + 1_000_000_000 * (count[t] + 5) // (total + 5 * len(kept)) for t in kept]

        share = {s: shares(c) for s, c in groups.items()}
        everywhere = shares(sum(groups.values(), Counter()))
        found = defaultdict(list)
        for a, b in permutations(groups, 2):
            found[a, "pair"].append((b, sum(abs(p - q) for p, q in zip(share[a], share[b]))))
        for s in groups:
            found[s, "term"] = [(t, p - q) for t, p, q in zip(kept, share[s], everywhere) if groups[s][t] and p > q]
        for (s, part), items in found.items():
            items.sort(key=lambda x: (-x[1], x[0].encode()))
            report |= {(lang, s, part, item, value, rank) for rank, (item, value) in enumerate(items, 1)
                       if part == "pair" or rank <= top}
    return report


@pytest.mark.parametrize("block_counts", [divergence.BLOCK_COUNTS, 7])
def test_small_texts(spark, monkeypatch, block_counts):
    rnd = random.Random(1)
    words = ["Ab", "aB", "é", "É", "x1y", "zz", "long" * 50, "日本", "q", "w", "e"]
    rows = [(i, " ".join(rnd.choices(words, range(11, 0, -1), k=rnd.randint(0, 9))), rnd.choice(["en", "fr", None]),
             rnd.choice(["a", "b", "c", None, "é"]), "x", 1) for i in range(300)]
    rows += [(1, None, "en", "silent", None, None), (2, "", "xx", "alone", None, None), (3, "!! 12", "yy", "p", None, None),
             (3, "!! 12", "yy", "q", None, None), (4, "Ab " * 20_000, "en", "a", None, None), rows[0], rows[0]]
    monkeypatch.setattr(divergence, "BLOCK_COUNTS", block_counts)
    got = divergence.source_divergence(spark.createDataFrame(rows, DOCS), least_texts=5, top=3).collect()
    assert len(got) == len(set(got))
    assert set(map(tuple, got)) == plain([r[1:4] for r in rows], 5, 3)


def test_documents(spark):
    docs = read_documents(spark, data_dir("sf0.001"))
    got = divergence.source_vocabulary_audit(spark, data_dir("sf0.001"))
    assert set(map(tuple, got.collect())) == plain(docs.select("text", "lang", "source").collect(), 30, 50)


def test_empty_table(spark):
    assert divergence.source_divergence(spark.createDataFrame([], DOCS)).count() == 0


def test_run_lengths_give_the_columns_difference():
    rnd = np.random.default_rng(3)
    for size in (0, 1, 2, 30):
        columns = rnd.integers(0, 3, (2, size))
        runs = [divergence._runs(np.flatnonzero(c), c[c > 0], 0, size) for c in columns]
        assert all(len(starts) == (np.diff(c, prepend=-1) != 0).sum() or 0 in np.diff(values)
                   for (starts, values), c in zip(runs, columns))
        assert divergence._difference(*runs, size) == np.abs(columns[0] - columns[1]).sum()
