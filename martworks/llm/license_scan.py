"""Licence notices in documents, by a trained paragraph classifier.

A sparse logistic regression over words and pairs of words names the licence family
of each line.  It is trained on the notices below, shortened, reworded and embedded in
other words, against lines drawn from the corpus.  A family stands only if its score
passes a limit calibrated on notices set aside and the line shares enough word pairs
with one of the family's texts; a line that looks like a notice otherwise is ``unknown``.

Long lines are also scored in overlapping windows of words, so that text around a notice
doesn't count against it; the widest window with a certain answer speaks for its line.

Only lines that share a pair of words with some notice are scored: the model has no
evidence for any other.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martworks.llm.language_id import softmax
from martworks.llm.tables import read_documents
from martworks.llm.words import U64, WordMemory, mix, small_batches

# Usual notices of each licence family.
NOTICES = {
    "agpl": ["licensed under the gnu affero general public license version 3",
             "under the terms of the gnu affero general public license as published by the free software foundation"],
    "apache": ["licensed under the apache license version 2.0", "released under the apache license 2.0",
               "you may not use this file except in compliance with the license",
               "distributed under the license is distributed on an as is basis without warranties or conditions of any kind"],
    "bsd": ["released under the bsd license", "licensed under the 3-clause bsd license",
            "redistribution and use in source and binary forms with or without modification are permitted",
            "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer"],
    "cc-by": ["licensed under cc by 4.0", "licensed under a creative commons attribution 4.0 international license"],
    "cc-by-nc": ["licensed under cc by-nc 4.0",
                 "licensed under a creative commons attribution-noncommercial 4.0 international license"],
    "cc-by-sa": ["licensed under cc by-sa 4.0",
                 "licensed under a creative commons attribution-sharealike 4.0 international license"],
    "cc0": ["dedicated to the public domain under cc0 1.0", "cc0 1.0 universal public domain dedication"],
    "gpl": ["licensed under the gnu general public license version 3", "licensed under the gnu gpl version 2 or later",
            "under the terms of the gnu general public license as published by the free software foundation",
            "you should have received a copy of the gnu general public license along with this program"],
    "isc": ["released under the isc license",
            "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"],
    "lgpl": ["licensed under the gnu lesser general public license version 3",
             "under the terms of the gnu lesser general public license as published by the free software foundation"],
    "mit": ["released under the mit license", "licensed under the mit license",
            "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files",
            "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software"],
    "mpl": ["this source code form is subject to the terms of the mozilla public license v. 2.0",
            "licensed under the mozilla public license 2.0"],
}
FRAMES = ["this work is", "this project is", "all code here is", "copyright 2020 the authors", "this text is", "", "", ""]
NONE, UNKNOWN = "none", "unknown"
# Corpus lines that training reads as examples of other text.
SAMPLE = 2000
# Share of the shorter text's word pairs that a line and a notice of its family must have in common.
LEAST_SHARED = 0.5
# Words in a window; one starts every quarter of that.
WINDOWS = (32, 16, 8)


class _Bare(WordMemory):
    def __missing__(self, word: bytes) -> int:
        value = self[word] = xxhash.xxh3_64_intdigest(word.strip(b".,;:()[]\"'"))
        return value


_BARE = _Bare()


def line_features(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words and of all pairs of neighbours, each with the number of its line."""
    lines = [line.split() for line in text.encode().lower().split(b"\n")]
    tokens = [w for line in lines for w in line]
    words = np.fromiter(map(_BARE.ready().__getitem__, tokens), U64, len(tokens))
    at = np.repeat(np.arange(len(lines)), [len(line) for line in lines])
    same = at[1:] == at[:-1]
    return words, at, mix(words[:-1] * U64(3) + words[1:])[same], at[1:][same]


def windows(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Line, begin and end of the windows of lines from ``starts`` to ``ends``: whole lines, then ever narrower ones."""
    at, begins, stops = [np.arange(len(starts))], [starts], [ends]
    for size in WINDOWS:
        step = size // 4
        count = np.maximum(0, -(-(ends - starts - size) // step) + 1) * (ends - starts > size)
        line = np.repeat(np.arange(len(starts)), count)
        nth = np.arange(len(line)) - np.repeat(np.cumsum(count) - count, count)
        begin = np.minimum(starts[line] + nth * step, ends[line] - size)
        at, begins, stops = [*at, line], [*begins, begin], [*stops, begin + size]
    return np.concatenate(at), np.concatenate(begins), np.concatenate(stops)


@dataclass
class LicenseModel:
    """Known features (sorted hashes), their weights per class, and the least score of a certain answer."""

    classes: list[str]
    features: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    least_score: float
    pairs: dict[str, list[np.ndarray]]

    def evidence(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which hashes are known features, and where those stand."""
        at = np.minimum(np.searchsorted(self.features, hashes), len(self.features) - 1)
        known = self.features[at] == hashes
        return known, at[known]

    def scan(self, text: str) -> list[tuple[int, str, float, float]]:
        """``(line, family, score, similarity)`` of each line of ``text`` that is a licence notice."""
        words, word_line, pairs, pair_line = line_features(text)
        known, pair_at = self.evidence(pairs)
        lines = np.unique(pair_line[known])
        if not len(lines):
            return []
        first = np.flatnonzero(word_line[1:] == word_line[:-1])      # of each pair's words
        line, begins, ends = windows(np.searchsorted(word_line, lines), np.searchsorted(word_line, lines, "right"))
        pair_from, pair_to = np.searchsorted(first[known], begins), np.searchsorted(first[known], ends - 1)
        # every notice has four pairs or more, so one shared pair confirms none
        chosen = (pair_to - pair_from > 1) | (np.arange(len(line)) < len(lines))
        line, begins, ends, pair_from, pair_to = (x[chosen] for x in (line, begins, ends, pair_from, pair_to))
        known_words, word_at = self.evidence(words)
        hits = np.append(0, np.cumsum(known_words))
        word_sums, pair_sums = (np.cumsum(np.vstack([0 * self.bias, self.weights[at]]), axis=0) for at in (word_at, pair_at))
        logits = self.bias + word_sums[hits[ends]] - word_sums[hits[begins]] + pair_sums[pair_to] - pair_sums[pair_from]
        # words that no notice has speak against one
        logits[:, 0] += 0.5 * (ends - begins - hits[ends] + hits[begins])
        chances, found = softmax(logits), {}
        for i in np.flatnonzero(chances.argmax(axis=1) > 0):
            best, at = int(chances[i, 1:].argmax()) + 1, int(lines[line[i]])
            own = np.unique(pairs[np.searchsorted(first, begins[i]):np.searchsorted(first, ends[i] - 1)])
            shared = max(len(np.intersect1d(own, p)) / max(1, min(len(own), len(p))) for p in self.pairs[self.classes[best]])
            sure = bool(chances[i, best] >= self.least_score and shared >= LEAST_SHARED)
            # a certain answer goes before others, then the wider window, then the higher score
            rank = (sure, int(ends[i] - begins[i]), float(chances[i, best]))
            if at not in found or rank > found[at][0]:
                found[at] = rank, (at, self.classes[best] if sure else UNKNOWN, float(chances[i, best]), float(shared))
        return [found[at][1] for at in sorted(found)]


def fit_notices(other_lines: list[str], epochs: int = 30, seed: int = 7) -> LicenseModel:
    """Train on variants of ``NOTICES`` against ``other_lines`` and calibrate on every fifth example."""
    random = np.random.default_rng(seed)
    examples = [(line, NONE) for line in other_lines]
    for words in map(str.split, other_lines):
        for size in WINDOWS:
            if len(words) > size:
                start = int(random.integers(len(words) - size))
                examples.append((" ".join(words[start:start + size]), NONE))
    for family, notices in NOTICES.items():
        for notice in notices:
            for _ in range(40):
                words = notice.split()
                start = int(random.integers(0, max(1, len(words) // 4)))
                kept = [w for w in words[start:] if random.random() > 0.05]
                frame = FRAMES[random.integers(len(FRAMES))].split()
                examples.append((" ".join(frame + (words if random.random() < 0.4 else kept)), family))
    classes = [NONE, *sorted(NOTICES)]
    known = np.unique(np.concatenate([np.concatenate(line_features(n)[::2]) for ns in NOTICES.values() for n in ns]))
    model = LicenseModel(classes, known, np.zeros((len(known), len(classes))), np.zeros(len(classes)), 0.0,
                         {f: [np.unique(line_features(n)[2]) for n in ns] for f, ns in NOTICES.items()})
    x = np.zeros((len(examples), len(known)))
    unseen = np.zeros(len(examples))
    for i, (text, _) in enumerate(examples):
        words, _, pairs, _ = line_features(text)
        for hashes in (words, pairs):
            np.add.at(x[i], model.evidence(hashes)[1], 1)
        unseen[i] = (~model.evidence(words)[0]).sum()
    truth = np.array([classes.index(c) for _, c in examples])
    target, aside = np.eye(len(classes))[truth], random.permutation(len(examples)) % 5 == 4

    def chances(rows: np.ndarray) -> np.ndarray:
        logits = x[rows] @ model.weights + model.bias
        logits[:, 0] += 0.5 * unseen[rows]
        return softmax(logits)

    learn = np.flatnonzero(~aside)
    for epoch in range(epochs):
        for batch in np.array_split(random.permutation(learn), max(1, len(learn) // 32)):
            error = (chances(batch) - target[batch]) / len(batch)
            step = 0.5 * (1 - epoch / epochs)
            model.weights -= step * (x[batch].T @ error + 1e-5 * np.sign(model.weights))
            model.bias -= step * error.sum(axis=0)
    held = np.flatnonzero(aside)
    found = chances(held)
    best = np.argsort(-found.max(axis=1))
    right = np.cumsum(found.argmax(axis=1)[best] == truth[held][best]) / np.arange(1, len(held) + 1)
    # the lowest score down to which 99 of 100 answers are right
    model.least_score = float(found.max(axis=1)[best[np.flatnonzero(right >= 0.99).max(initial=0)]]) if len(held) else 0.5
    return model


def fit_licenses(docs: DataFrame, sample: int = SAMPLE) -> LicenseModel:
    """Train with one line from each of at most ``sample`` documents, drawn by a hash of the id, as other text.

    Lines that speak of a licence or copyright are left out.
    """
    ids = docs.filter("text IS NOT NULL").select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    lines = F.split("text", "\n")
    drawn = (docs.join(F.broadcast(ids), "doc_id", "left_semi")
             .select("doc_id", lines[F.pmod(F.xxhash64("doc_id"), F.size(lines))].alias("line"))
             .filter(~F.col("line").rlike("(?i)licen[sc]e|copyright|public domain")))
    return fit_notices([r["line"] for r in sorted(drawn.collect(), key=lambda r: (str(r["doc_id"]), r["line"]))])


def _scans(model: LicenseModel) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    names = ["doc_id", "line", "family", "score", "similarity", "text"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.float64(), pa.float64(), pa.string()]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                found = model.scan(text)
                lines = text.split("\n") if found else []
                rows += [(doc_id, *f, lines[f[0]]) for f in found]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
    return scan


def scan_licenses(docs: DataFrame, model: LicenseModel) -> DataFrame:
    """Licence notices in the whole texts of ``docs``.

    One row per line that is a notice: ``doc_id``, ``line`` (from 0), ``family``
    (``unknown`` without a confirmed one), ``score``, ``similarity`` to the closest
    notice of the likeliest family, and the line's ``text``.  Documents without a
    notice, and null texts, give no rows; repeated rows give theirs again.
    """
    return docs.filter("text IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _scans(model), "doc_id long, line long, family string, score double, similarity double, text string")


def document_licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every licence notice in the corpus."""
    docs = read_documents(spark, source_dir)
    return scan_licenses(docs, fit_licenses(docs))
