"""Removal of passages that occur elsewhere, by sliding spans of sentences.

Texts are cut into sentences at full stops, exclamation and question marks and line
ends.  From every sentence on, a span reaches to the end of the third sentence, or over
``ENOUGH_WORDS`` words if those are fewer.  Inside long sentences spans also start at the
word with the smallest hash among any ``WINDOW`` neighbours: equal words are cut alike,
whatever stands before them, so any 50 words in a row hold a whole span.  Spans are
hashed, whatever their case and white space, and equal spans meet across the whole
corpus.  The first occurrence (smallest document id, then position) stays; words
covered by a later one are removed.

Spans travel as numbers, never as text, and a span shared by very many documents is
counted in each task first and split over several tasks when its documents are found.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martworks.llm.tables import read_documents
from martworks.llm.words import U64, WordMemory, mix, small_batches
from martworks.operators.skew import salted_join
from martworks.session import stored

SPAN, ENOUGH_WORDS, WINDOW = 3, 26, 25
# Shorter runs ("No. Yes. No.") occur by chance; a span runs on over further sentences until it has as many words.
LEAST_WORDS = 10
_STEP = 0x9E3779B97F4A7C15
_BACK = pow(_STEP, -1, 2**64)
_LINE_END = b"\x00"
_TOKENS = re.compile(rb"\n|[^\x20\x09-\x0D]+")


class _Marked(WordMemory):
    """Word hashes whose lowest bits tell whether the word ends a sentence (1) or is a line end (2)."""

    def __missing__(self, word: bytes) -> int:
        mark = 2 if word == _LINE_END else int(word[-1:] in b".!?")
        value = self[word] = xxhash.xxh3_64_intdigest(word) & ~3 | mark
        return value


_MARKED = _Marked()


def sentences(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words, and the number of each sentence's first word, followed by the number of words."""
    tokens = (text or "").encode().lower().replace(b"\n", b" \x00 ").split()
    marks = np.fromiter(map(_MARKED.ready().__getitem__, tokens), U64, len(tokens))
    line_end = (marks & U64(2)).astype(bool)
    words, line = marks[~line_end], np.cumsum(line_end)[~line_end]
    opens = np.ones(len(words) + 1, bool)
    opens[1:-1] = (words[:-1] & U64(1)).astype(bool) | (line[1:] != line[:-1])
    return mix(words), np.flatnonzero(opens)


def _inner_starts(words: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Words with the smallest hash among ``WINDOW`` neighbours of one sentence."""
    found = [np.zeros(0, np.int64)]
    for i in np.flatnonzero(np.diff(edges) >= WINDOW):
        windows = np.lib.stride_tricks.sliding_window_view(words[edges[i]:edges[i + 1]], WINDOW)
        found.append(edges[i] + np.unique(np.arange(len(windows)) + windows.argmin(axis=1)))
    return np.concatenate(found)


def _reach(starts: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Where spans from ``starts`` on end; past the last of ``edges`` if the text is too short."""
    ends = np.append(edges, np.full(SPAN, edges[-1] + ENOUGH_WORDS + 1))
    third = np.maximum(np.searchsorted(edges, starts, "right") + SPAN - 1, np.searchsorted(edges, starts + LEAST_WORDS))
    return np.minimum(ends[np.minimum(third, len(ends) - 1)], starts + ENOUGH_WORDS)


def spans(words: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Begin and end of every span, as numbers of words.

    Where no span ends with a sentence, one more reaches back from there: a repeated
    passage goes up to its last word.
    """
    begins = np.union1d(edges[:-1], _inner_starts(words, edges))
    ends = _reach(begins, edges)
    closes = np.setdiff1d(edges[1:], ends)
    backs = -_reach(-closes, -edges[::-1])
    begins, ends = np.append(begins, backs), np.append(ends, closes)
    whole = (begins >= 0) & (ends <= len(words))
    return begins[whole], ends[whole]


def span_hashes(words: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One hash for the words of each span.

    Words are weighted by powers of an odd number: the difference of two sums, weighed back, tells a span's words.
    """
    weights, backs = (np.cumprod(np.full(len(words) + 1, x, U64)) for x in (_STEP, _BACK))
    sums = np.append(U64(0), np.cumsum(words * weights[:-1]))
    return mix((sums[ends] - sums[begins]) * backs[begins] + (ends - begins).astype(U64)).view(np.int64)


def _spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        ids, places, hashes = [], [], []
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
            words, edges = sentences(text)
            begins, ends = spans(words, edges)
            ids.append(np.full(len(begins), doc_id, np.int64))
            places.append(np.arange(len(begins), dtype=np.int32))
            hashes.append(span_hashes(words, begins, ends))
        if ids:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in (ids, places, hashes)],
                                             ["doc_id", "place", "span"])


def cut_passages(text: str, repeats: list[int]) -> tuple[str, int]:
    """``text`` without the words that ``repeats`` cover, and how many sentences lost words.

    A repeat is the number of a span in its text, followed by the low 32 bits of the span's
    hash; those of other texts with the same id don't fit and are passed over.
    """
    words, edges = sentences(text)
    begins, ends = spans(words, edges)
    marks = np.arange(len(begins)) << 32 | span_hashes(words, begins, ends) & 0xFFFFFFFF
    repeated = np.isin(marks, repeats)
    if not repeated.any():
        return text, 0
    begins, ends = begins[repeated], ends[repeated]
    raw = text.encode()
    at = [m.start() for m in _TOKENS.finditer(raw) if m[0] not in (b"\n", _LINE_END)] + [len(raw)]
    depth = np.zeros(len(words) + 1, np.int64)
    np.add.at(depth, begins, 1)
    np.add.at(depth, ends, -1)
    covered = np.cumsum(depth)[:-1] > 0
    turns = np.flatnonzero(np.diff(covered, prepend=False, append=False)).tolist()
    kept = [raw[:at[turns[0]]]] + [raw[at[i]:at[j]] for i, j in zip(turns[1::2], [*turns[2::2], len(words)])]
    return b"".join(kept).decode(), int(np.logical_or.reduceat(covered, edges[:-1]).sum())


def _without_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        found = [cut_passages(t, r) if r and t is not None else (t, 0)
                 for t, r in zip(batch.column("text").to_pylist(), batch.column("repeats").to_pylist())]
        texts, removed = zip(*found)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string()), pa.array(removed, pa.int64()),
                                          batch.column("copied_from")], ["doc_id", "text", "n_removed", "copied_from"])


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Each document without the passages that occur earlier in the corpus or in itself.

    Returns per row of ``docs`` (``doc_id``, ``text``): ``doc_id``, ``text``,
    ``n_removed`` (sentences removed, whole or in part) and ``copied_from`` (ids of the documents
    that hold the first occurrences; empty for an untouched text).

    Null texts stay null.  Rows that repeat an id are one document: repeated rows stay as
    they are, and where their texts differ, what one of them has at an earlier place
    goes from the others.  Rows without an id are returned as they are and compared with nothing.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    spans = stored(texts.filter("doc_id IS NOT NULL").mapInArrow(_spans, "doc_id long, place int, span long"), "spans")
    repeated = stored(spans.groupBy("span").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("doc_id", "place")).alias("first")).filter("n > 1")
        .select("span", "first"), "repeated")
    repeat = F.shiftleft(F.col("place").cast("long"), 32).bitwiseOR(F.col("span").bitwiseAND(F.lit(0xFFFFFFFF)))
    later = (salted_join(spans, repeated, ["span"])
             .filter((F.col("doc_id") != F.col("first.doc_id")) | (F.col("place") != F.col("first.place")))
             .groupBy("doc_id").agg(F.collect_set(repeat).alias("repeats"), F.collect_set("first.doc_id").alias("copied_from")))
    none = F.array().cast("array<long>")
    return (texts.join(later, "doc_id", "left").select("doc_id", "text", "repeats", F.coalesce("copied_from", none).alias("copied_from"))
            .mapInArrow(_without_repeats, "doc_id long, text string, n_removed long, copied_from array<long>")
            .withColumn("copied_from", F.when(F.col("n_removed") > 0, F.col("copied_from")).otherwise(none)))


def deduplicated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document without passages that an earlier document or place already has."""
    return remove_repeated_passages(read_documents(spark, source_dir))
