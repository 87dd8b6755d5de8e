"""Corpus operators against brute-force versions on small made-up texts, odd rows included."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict
from urllib.parse import urljoin

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from martworks.llm import (exact_dedup, fingerprints, language_id, license_scan, mixing, near_dedup, packing, sharding,
                           substring_dedup, url_filter)
from tests.conftest import data_dir

DOCS = "doc_id long, text string, lang string, source string, n_chars long, kept string, component_id string"
WORDS = [a + b for a in ("ka", "lo", "mi", "tu", "re", "so") for b in ("na", "vel", "dor", "shi", "pu", "gat")]


def words(rnd: random.Random, n: int) -> str:
    return " ".join(rnd.choice(WORDS) + rnd.choice(WORDS) for _ in range(n))


def corpus() -> list[tuple]:
    """Made-up documents: exact and near copies, repeats, nulls, empty and very long texts, clashing extra columns."""
    rnd = random.Random(5)
    base = words(rnd, 120)
    texts = [base, base.upper(), base + " " + words(rnd, 3), words(rnd, 4) + " " + base, None, "", "  \n\t", "one", "ONE", "Éa",
             "éa", words(rnd, 30_000), base, None] + [words(rnd, rnd.randint(1, 60)) for _ in range(40)]
    rows = [(i, t, None if i % 7 == 3 else "xx", None if i % 5 == 4 else f"s{i % 3}", None, "x", "y")
            for i, t in enumerate(texts)]
    return rows + [rows[0], rows[20]]


@pytest.fixture(scope="module")
def rows():
    return corpus()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def shingle_set(text, width):
    found = (text or "").encode().lower().split()
    return {tuple(found[i:i + width]) for i in range(max(1, len(found) - width + 1))} if found else set()


@pytest.mark.parametrize("width", [2, 5])
def test_near_duplicates_match_all_pairs(docs, rows, width):
    sets = {r[0]: shingle_set(r[1], width) for r in rows}
    want = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 80 * len(sets[a] | sets[b]):
                    want[a] = want[b] = min(want[a], want[b])
        if all(want[want[i]] == want[i] for i in want):
            break
    got = near_dedup.near_duplicates(docs, width).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {
        i: (len(sets[i]), want[i], want[i] == i) for i in sets}


def test_near_duplicates_match_all_pairs_in_crowded_buckets(spark):
    """Made-up edits of two texts, most of them a little less alike than a link asks for, so that many small groups share buckets."""
    rnd = random.Random(11)
    rows = []
    for start in (0, 100):
        base = words(rnd, 150).split()
        for i in range(start, start + 70):
            edited = list(base)
            for at in rnd.sample(range(150), rnd.randint(3, 16)):
                edited[at] = words(rnd, 1)
            rows.append((i, " ".join(edited)))
    sets = {i: shingle_set(text, 2) for i, text in rows}
    links = [(a, b) for a in sets for b in sets if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    component = {i: i for i in sets}
    for _ in sets:
        for a, b in links:
            component[a] = component[b] = min(component[a], component[b])
    assert len(set(component.values())) > 20
    got = near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 2).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == component


def test_estimated_similarity_follows_the_true_one(spark):
    a, b = (np.unique(near_dedup.mix(np.arange(x, x + 1000, dtype=np.uint64))) for x in (0, 111))
    planes = [near_dedup.bit_planes(near_dedup.minima(x)).tolist() for x in (a, b)]
    df = spark.createDataFrame([planes], "a array<long>, b array<long>")
    assert abs(df.select(near_dedup.estimated_similarity(df.a, df.b)).first()[0] - 0.8) < 0.15


@pytest.mark.parametrize("keep,best", [("smallest", min), ("largest", max)])
def test_exact_duplicates(docs, rows, keep, best):
    def plain(t):
        return (t or "").encode().lower()

    groups = defaultdict(list)
    for r in rows:
        groups[plain(r[1])].append(r[0])
    want = Counter((r[0], best(groups[plain(r[1])]), len(groups[plain(r[1])]), best(groups[plain(r[1])]) == r[0],
                    hashlib.sha256(plain(r[1])).hexdigest()) for r in rows)
    assert Counter(map(tuple, exact_dedup.exact_duplicates(docs, keep=keep).collect())) == want


def test_languages_are_learned_from_labels(spark):
    sf = data_dir("sf0.01")
    found = language_id.document_languages(spark, sf).join(
        spark.read.parquet(f"{sf}/documents.parquet").select("doc_id", "lang"), "doc_id").filter("held_out").collect()
    assert len(found) > 100 and sum(r.lang_pred == r.lang for r in found) > 0.95 * len(found)
    assert sum(r.rejected for r in found) <= 0.01 * len(found)


def test_texts_without_letters_have_no_language(spark, docs, empty):
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !?"), (4, "kana")], "doc_id long, text string")
    got = language_id.identify_languages(odd, language_id.fit_languages(docs)).collect()
    assert [(r.doc_id, r.lang_pred, r.rejected) for r in got][:3] == [(i, "und", True) for i in (1, 2, 3)]
    assert got[3].lang_pred == "xx"
    assert language_id.fit_languages(empty).predict("kana") == ("und", 0.0)


def test_repeated_passages_go_and_the_first_stays(spark):
    rnd = random.Random(9)
    sentences = [words(rnd, n) + "." for n in (15, 12, 18, 14)]
    passage = " ".join(sentences)
    own = [words(rnd, 40) + "." for _ in range(4)]
    rows = [(1, own[0] + "\n" + passage), (2, passage + "\n" + own[1]), (3, own[2] + " " + passage.upper() + " " + own[3]),
            (4, None), (5, "No. Yes. No."), (6, "No. Yes. No."), (None, passage)]
    got = {r.doc_id: r for r in substring_dedup.remove_repeated_passages(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[1].text == rows[0][1] and got[1].copied_from == []
    assert got[2].text == own[1] and got[2].copied_from == [1]
    assert got[3].text.split() == (own[2] + " " + own[3]).split()
    assert [got[i].text for i in (4, 5, 6, None)] == [None, rows[4][1], rows[5][1], passage]


def test_texts_that_share_an_id_lose_only_their_own_repeats(spark):
    rnd = random.Random(10)
    passage, own, short = words(rnd, 60) + ".", words(rnd, 400) + ".", words(rnd, 12) + "."
    rows = [(1, passage), (2, own + "\n" + passage), (2, short), (2, short), (2, None)]
    got = substring_dedup.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, (r.text or "").strip(), r.copied_from) for r in got) == sorted(
        [(1, passage, []), (2, own, [1]), (2, short, []), (2, short, []), (2, "", [])])


def test_long_sentences_are_cut_alike_wherever_they_start(spark):
    rnd = random.Random(3)
    for size in [50] * 30 + [400]:
        passage = words(rnd, size)
        a, b = (f"{words(rnd, rnd.randint(1, 30))} {passage} {words(rnd, rnd.randint(1, 30))}" for _ in "ab")
        spans = []
        for text in (a, b):
            hashes, edges = substring_dedup.sentences(text)
            spans.append({tuple(hashes[i:j]) for i, j in zip(*substring_dedup.spans(hashes, edges))})
        assert spans[0] & spans[1]
    got = substring_dedup.remove_repeated_passages(spark.createDataFrame([(1, a), (2, b)], "doc_id long, text string"))
    first, second = got.orderBy("doc_id").collect()
    assert (first.text, first.n_removed) == (a, 0) and second.copied_from == [1]
    assert len(second.text.split()) <= len(b.split()) - 400 + 48 and second.n_removed == 1


def test_repeats_of_short_sentences_go_whole(spark):
    rnd = random.Random(4)
    menu = "\n".join(words(rnd, rnd.randint(1, 3)) for _ in range(60))
    rows = [(1, menu), (2, menu), (3, words(rnd, 30) + ".\n" + menu + "\n" + words(rnd, 30))]
    got = {r.doc_id: r for r in substring_dedup.remove_repeated_passages(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[1].text == menu and (got[2].text, got[2].n_removed) == ("", 60)
    assert got[3].text.split() == rows[2][1].replace(menu, "").split()


def test_licence_lines_are_named(spark, docs):
    # made-up documents around well-known notices
    lines = {"mit": "Released under the MIT License.", "apache": "Licensed under the Apache License, Version 2.0.",
             "gpl": "This work is licensed under the GNU General Public License, version 3.",
             "cc-by-nc": "Licensed under CC BY-NC 4.0."}
    rows = [(i, f"kana lovel\n{line}\n") for i, line in enumerate(lines.values())] + [
        (8, "the driving license of the version"), (9, None), (10, "")]
    found = license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string"),
                                       license_scan.fit_licenses(docs)).collect()
    assert {r.doc_id: (r.family, r.line) for r in found if r.doc_id < 8} == {i: (f, 1) for i, f in enumerate(lines)}
    assert all(r.family == "unknown" for r in found if r.doc_id >= 8)


def test_licence_training_reads_whole_lines(spark, monkeypatch):
    monkeypatch.setattr(license_scan, "fit_notices", lambda lines: lines)
    line = words(random.Random(3), 2000)
    assert license_scan.fit_licenses(spark.createDataFrame([(1, line)], "doc_id long, text string")) == [line]


def test_licence_notices_are_found_inside_long_paragraphs(spark, docs):
    # made-up running text around well-known notices
    rnd = random.Random(6)
    notices = {"cc-by": "This work is licensed under CC BY 4.0.", "mit": "released under the MIT license",
               "lgpl": "licensed under the GNU Lesser General Public License version 3"}
    rows = [(i, f"{words(rnd, 200 + i)} {notice} {words(rnd, 300)}") for i, notice in enumerate(notices.values())]
    found = license_scan.scan_licenses(spark.createDataFrame([*rows, (8, words(rnd, 500))], "doc_id long, text string"),
                                       license_scan.fit_licenses(docs)).collect()
    assert sorted((r.doc_id, r.line, r.family) for r in found) == [(i, 0, f) for i, f in enumerate(notices)]


def test_fingerprints_follow_edits(docs, rows):
    got = fingerprints.compare_edits(docs, fingerprints.fit_lexicon(docs)).collect()
    assert len(got) == len(rows)
    order = sorted({r[0]: r[1] or "" for r in rows}.items(), reverse=True)
    following = {i: order[(k + 1) % len(order)][1] for k, (i, _) in enumerate(order)}
    repeated = {i for i, n in Counter(r[0] for r in rows).items() if n > 1}
    texts = dict(order)
    for r in got:
        if r.doc_id not in repeated:
            cut = len(texts[r.doc_id]) // 3
            edited = texts[r.doc_id][:len(texts[r.doc_id]) - cut] + following[r.doc_id][:cut]
            assert (r.n_chars, r.edited_sha256) == (len(texts[r.doc_id]), hashlib.sha256(edited.encode()).hexdigest())
    marks = defaultdict(set)
    for r in got:
        marks[texts[r.doc_id]].add(r.fingerprint)
    assert all(len(m) == 1 for m in marks.values())


def test_fingerprints_of_a_large_group_of_copies_stay_alike(spark):
    rnd = random.Random(8)
    base = words(rnd, 200)
    others = [words(rnd, 100) for _ in range(60)]
    near = [f"{base} {words(rnd, 3)}" for _ in range(40)]
    lexicon = fingerprints.fit_lexicon(spark.createDataFrame([(t,) for t in others + near], "text string"))
    marks = [fingerprints.fingerprint(t, lexicon) for t in near]
    assert all(fingerprints.likeness(marks[0], m) > 0.8 for m in marks)
    assert fingerprints.likeness(marks[0], fingerprints.fingerprint(others[0], lexicon)) < 0.2
    copies = spark.createDataFrame([(t,) for t in others + [others[0]] * 50 + [None]], "text string")
    once = spark.createDataFrame([(t,) for t in others + [""]], "text string")
    assert fingerprints.fit_lexicon(copies).tolist() == fingerprints.fit_lexicon(once).tolist()


def test_every_word_counts_in_a_fingerprint():
    text = sorted(set(words(random.Random(1), 80).split()))
    lexicon = np.unique(fingerprints.word_hashes(" ".join(text)))
    whole = fingerprints.fingerprint(" ".join(text), lexicon)
    for i in range(len(text)):
        assert fingerprints.fingerprint(" ".join(text[:i] + text[i + 1:]), lexicon) != whole


def test_token_pieces_and_packing(docs, rows):
    file = packing.default_tokenizer()
    plain = Tokenizer.from_file(file)
    pieces = packing.token_pieces(docs, file, most=256)
    got = packing.pack_best_fit(pieces, 256).collect()
    texts = {r[0]: r[1] for r in rows}
    ids = defaultdict(dict)
    for r in got:
        ids[r.doc_id][r.start] = np.frombuffer(r.ids, "<u4").tolist()
        assert r.length == len(r.ids) // 4 <= 256 and r.start == 256 * r.piece
    for i, text in texts.items():
        assert [x for s in sorted(ids[i]) for x in ids[i][s]] == plain.encode(text or "", add_special_tokens=False).ids + [0]
    sequences = defaultdict(list)
    for r in got:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 256
    assert len(sequences) <= 1.01 * sum(r.length for r in got) / 256


def test_fullest_combination_matches_all_subsets():
    rnd = random.Random(2)
    for _ in range(50):
        lengths, room = [rnd.randint(1, 30) for _ in range(8)], rnd.randint(1, 60)
        sums = {0}
        for n in lengths:
            sums |= {s + n for s in sums}
        chosen = packing.fullest(dict(Counter(lengths)), room)
        assert sum(n * k for n, k in chosen.items()) == max(s for s in sums if s <= room)
        assert all(k <= lengths.count(n) for n, k in chosen.items())


def test_mix_meets_targets(docs, rows):
    mixed = mixing.mix_sources(docs).collect()
    assert len(mixed) == len(rows) and Counter(r.doc_id for r in mixed) == Counter(r[0] for r in rows)
    sizes = defaultdict(int)
    for r in rows:
        sizes[r[3]] += len((r[1] or "").encode().split())
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    target, full = {}, set()
    while True:       # share, stop at three times the size, share the rest anew
        rest = sum(sizes.values()) - sum(3 * sizes[s] for s in full)
        target = {s: 3 * sizes[s] if s in full else rest * weight[s] / sum(weight[x] for x in sizes if x not in full)
                  for s in sizes}
        over = {s for s in sizes if target[s] > 3 * sizes[s] + 1e-6} - full
        if not over:
            break
        full |= over
    taken = defaultdict(int)
    for r in mixed:
        assert 0 <= r.copies <= 3 and r.source_size == sizes[r.source]
        assert r.target == pytest.approx(target[r.source])
        taken[r.source] += r.copies * r.size
    assert all(abs(taken[s] - target[s]) <= 30_000 if s == rows[11][3] else abs(taken[s] - target[s]) <= 61 for s in sizes)
    assert Counter(map(tuple, mixing.mix_sources(docs.repartition(5)).collect())) == Counter(map(tuple, mixed))


def test_shards_are_even_and_keep_copies_together(spark):
    rows = [(i, words(random.Random(i % 900), 20)) for i in range(1000)] + [(1000, None), (1001, "")]
    df = spark.createDataFrame(rows, "doc_id long, text string").selectExpr(
        "doc_id", "coalesce(octet_length(text), 0) + 1L AS size", "md5(coalesce(text, '')) AS same")
    got = sharding.balanced_shards(df, "same", "size", 4).collect()
    load, slots, home = Counter(), defaultdict(list), {}
    for r in got:
        load[r.shard] += r.size
        slots[r.shard].append(r.slot)
        assert home.setdefault(r.same, r.shard) == r.shard
    assert max(load.values()) <= 1.01 * min(load.values()) and len(got) == len(rows)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_url_verdicts_reach_aliases(spark):
    # made-up pages: an alias of a blocked page, and one of a page that is also allowed
    canonical = '<link href="http://x.net/fr/1" rel="canonical">'
    rows = [(1, "http://a.Example.com/en/1?q#f", None), (2, "https://www.example.com/en/", ""), (3, "http://x.org/1", canonical),
            (4, "HTTP://x.net/fr/1", None), (5, None, None), (6, "no url", None), (7, "http://y.org", None),
            (8, "http://z.com", '<meta http-equiv="refresh" content="0; url=http://x.net/es/7">'), (9, "http://x.net/es/7/", None),
            (10, "http://notexample.com/en/", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.filter_urls(pages, url_filter.RULES).collect()}
    assert got == {1: ("a.example.com", "/en/1", "example.com/en/", "block"),
                   2: ("www.example.com", "/en/", "www.example.com/en/", "allow"), 3: ("x.org", "/1", None, "block"),
                   4: ("x.net", "/fr/1", "net/fr/", "block"), 5: ("", "", None, "allow"), 6: ("", "", None, "allow"),
                   7: ("y.org", "", None, "allow"), 8: ("z.com", "", None, "block"), 9: ("x.net", "/es/7/", "net/es/", "block"),
                   10: ("notexample.com", "/en/", "com/", "allow")}


def test_links_are_resolved_on_their_page(spark):
    links = ["../fr/1", "1", "./a/./b", "/fr/1", "//y.org/1", "https://y.org/a?b", "?id=2", "../../../up", "a/../b?x=/../y", "#top"]
    bases = ["http://x.net/es/7", "http://x.net/es/", "http://x.net/a/b/c"]
    rows = [(base, link) for base in bases for link in links]
    url, link = F.col("url"), F.col("link")
    target = url_filter.link_target(link, url_filter.url_host(url), url_filter.url_path(url))
    got = spark.createDataFrame(rows, "url string, link string").select(
        url, link, url_filter.address(target).alias("got")).collect()
    joined = spark.createDataFrame([(*r, urljoin(*r)) for r in rows], "url string, link string, joined string").select(
        url_filter.address(F.col("joined")).alias("want")).collect()
    assert [(r.url, r.link, r.got) for r in got] == [(*r, w.want) for r, w in zip(rows, joined)]


def test_url_verdicts_follow_relative_links(spark):
    # made-up pages that name a blocked address in relative form, and with an escaped ampersand
    page = '<link rel="canonical" href="{}">'.format
    rows = [(1, "http://x.net/de/1", page("../fr/1")), (2, "http://x.org/1", page("http://x.net/fr/1?a=1&amp;b=2")),
            (3, "http://x.net/fr/1", None), (4, "http://x.net/fr/1?a=1&b=2", None), (5, "http://x.net/de/2", page("3"))]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r.verdict for r in url_filter.filter_urls(pages, url_filter.RULES).collect()}
    assert got == {1: "block", 2: "block", 3: "block", 4: "block", 5: "allow"}


def test_url_verdicts_tell_queries_apart(spark):
    # made-up pages: only the first query's page names a blocked page as its own address
    canonical = '<link rel="canonical" href="http://x.net/fr/1?a=1">'
    rows = [(1, "http://x.org/page?id=1", canonical), (2, "http://x.org/page?id=2", None), (3, "https://x.org/page/?id=1#f", None),
            (4, "http://x.net/fr/1?a=1", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r.verdict for r in url_filter.filter_urls(pages, url_filter.RULES).collect()}
    assert got == {1: "block", 2: "allow", 3: "block", 4: "block"}


def test_empty_tables(spark, empty):
    assert near_dedup.near_duplicates(empty).count() == 0
    assert exact_dedup.exact_duplicates(empty).count() == 0
    assert substring_dedup.remove_repeated_passages(empty).count() == 0
    assert license_scan.scan_licenses(empty, license_scan.fit_licenses(empty)).count() == 0
    assert fingerprints.compare_edits(empty, fingerprints.fit_lexicon(empty)).count() == 0
    assert packing.pack_best_fit(packing.token_pieces(empty, packing.default_tokenizer())).count() == 0
    assert mixing.mix_sources(empty).count() == 0
    assert sharding.balanced_shards(empty.selectExpr("doc_id", "1L AS size", "'' AS same"), "same", "size", 4).count() == 0


def test_pipeline_keeps_one_row_of_each_text(spark):
    rows = [(1, "kana"), (1, "KANA"), (1, "lovel"), (2, "kana"), (None, "dor"), (None, "dor"), (3, "shi")]
    kept = corpus_pipeline.distinct_texts(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted((r.text.lower(), r.doc_id) for r in kept) == [("dor", None), ("kana", 1), ("lovel", 1), ("shi", 3)]


def test_pipeline_passes_texts_without_any_labels(spark):
    rows = [(1, "kana lovel", None), (2, "12 !?", None), (3, None, None), (4, "dor", None)]
    unlabelled = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert sorted(r.doc_id for r in corpus_pipeline.known_languages(spark, unlabelled, "").collect()) == [1, 4]


def test_pipeline_stages_hand_documents_on(spark, docs):
    kept = docs
    for name, stage in corpus_pipeline.STAGES:
        before, kept = kept, stage(spark, kept, "")
        if name != "packing":
            assert kept.columns == docs.columns, name
    assert 0 < kept.select("doc_id").distinct().count() <= before.select("doc_id").distinct().count()
    assert os.path.basename(corpus_pipeline.__file__) == "corpus_pipeline.py"
