"""Document fingerprints by I-Match with randomised lexicons.

Terms that are neither too rare nor too common in the corpus carry a document's
identity.  Each of ``SUBSETS`` random parts of that lexicon picks a document's terms
in it, and a hash of those terms, sorted, is one part of the fingerprint.  Where the
lexicon has none of them, as with the words that a large group of near copies shares,
all of the document's terms in that part stand in.  An edit
changes only the parts whose terms it touches, so the share of equal parts tells
how alike two texts are.

The lexicon's size is bounded: a term in it occurs in a thousandth of all distinct texts,
so there are at most a thousand times as many as a document has distinct terms.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martworks.llm.tables import read_documents
from martworks.llm.words import U64, mix, small_batches, word_hashes

# Share of all distinct texts that hold a term of the lexicon.
RAREST, COMMONEST = 0.001, 0.1
# Each subset holds one 128th of all terms.
SUBSETS, SLICE_BITS = 128, 7
_TERMS_AT_ONCE = 4_000_000
# Marks of repeated texts: 64 bits for each of so many leading bits of a text's hash.
MARK_BITS = 18


def _terms(text: str | None) -> np.ndarray:
    return np.unique(word_hashes(text))


def _frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def counted(parts: list[np.ndarray]) -> pa.RecordBatch:
        terms, counts = np.unique(np.concatenate(parts), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(terms.view(np.int64)), pa.array(counts)], ["term", "n"])

    parts, size = [], 0
    for batch in batches:
        for text in batch.column("text"):
            parts.append(_terms(text.as_py()))
            size += len(parts[-1])
            if size > _TERMS_AT_ONCE:
                yield counted(parts)
                parts, size = [], 0
    if parts:
        yield counted(parts)


def _distinct_texts(docs: DataFrame) -> tuple[DataFrame, int]:
    """Every text once, and their number.

    Only texts whose hash falls on a marked bit are compared with others; the bits of all
    texts that occur more than once are marked, so no other text has to travel.
    """
    texts = docs.select(F.coalesce("text", F.lit("")).cast("string").alias("text")).withColumn("same", F.xxhash64("text"))
    counts = texts.groupBy("same").agg(F.count(F.lit(1)).alias("n"))
    place = F.shiftrightunsigned("same", 64 - MARK_BITS).alias("place")
    marks = counts.filter("n > 1").groupBy(place).agg(F.expr("bit_or(shiftleft(1L, CAST(same & 63 AS INT)))").alias("marks"))
    marked = texts.withColumn("place", place).join(F.broadcast(marks), "place", "left").withColumn(
        "again", F.coalesce(F.getbit("marks", F.col("same").bitwiseAND(63)), F.lit(0)) == 1)
    return marked.filter("NOT again").select("text").unionAll(marked.filter("again").select("text").distinct()), counts.count()


def fit_lexicon(docs: DataFrame) -> np.ndarray:
    """Sorted hashes of the terms within the frequency band, counted over all distinct texts."""
    texts, total = _distinct_texts(docs)
    found = (texts.mapInArrow(_frequencies, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
             .filter(F.col("n").between(max(2, RAREST * total), max(2, COMMONEST * total))).select("term").toArrow())
    return np.sort(found.column("term").to_numpy().astype(np.int64).view(U64))


def fingerprint(text: str | None, lexicon: np.ndarray) -> str:
    """Four hexadecimal digits per subset, 0000 where it has none of the text's terms.

    A subset with none of the text's lexicon terms takes all of the text's terms in it.
    """
    terms = _terms(text)
    subset = (terms >> U64(64 - SLICE_BITS)).astype(np.int64)
    known = np.zeros(len(terms), bool)
    if len(lexicon):
        known = lexicon[np.minimum(np.searchsorted(lexicon, terms), len(lexicon) - 1)] == terms
    used = known | (np.bincount(subset[known], minlength=SUBSETS) == 0)[subset]
    terms, subset = terms[used], subset[used]
    parts = np.zeros(SUBSETS, ">u2")
    if len(terms):
        starts = np.flatnonzero(np.diff(subset, prepend=-1))
        parts[subset[starts]] = mix(np.add.reduceat(mix(terms), starts)) % U64(65535) + U64(1)
    return parts.tobytes().hex()


def likeness(a: str, b: str) -> float:
    """Share of equal parts among those that either fingerprint has; two empty texts are alike."""
    x, y = (np.frombuffer(bytes.fromhex(f), ">u2") for f in (a, b))
    return float(((x == y) & (x > 0)).sum() / ((x > 0) | (y > 0)).sum()) if a != b else 1.0


def fingerprints(docs: DataFrame, lexicon: np.ndarray) -> DataFrame:
    """``doc_id`` and ``fingerprint`` of each document's whole text; null counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            marks = [fingerprint(t, shared.value) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(marks, pa.string())],
                                             ["doc_id", "fingerprint"])
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, fingerprint string")


def _edited(lexicon) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Compare each row with the one after it; rows come in order, the last one only as a successor."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = None
        for batch in small_batches(batches):
            rows = []
            for doc_id, text, guest in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "guest"))):
                mark = fingerprint(text, lexicon.value)
                if before:
                    old_id, old, old_mark = before
                    cut = len(old) // 3
                    new = old[:len(old) - cut] + text[:cut]
                    new_mark = fingerprint(new, lexicon.value)
                    rows.append((old_id, len(old), hashlib.sha256(new.encode()).hexdigest(), old_mark, new_mark,
                                 likeness(old_mark, new_mark), likeness(old_mark, mark)))
                before = None if guest else (doc_id, text, mark)
            kinds = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows) if rows else [[]] * 7, kinds)],
                                             _COMPARED.replace(",", "").split()[::2])
    return run


_COMPARED = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
             "near_edited double, near_next double")


def compare_edits(docs: DataFrame, lexicon: np.ndarray) -> DataFrame:
    """How fingerprints react to edits: each text against itself with its last third taken from the next text.

    The next document has the next smaller id, after the last the largest; rows
    without an id come last.  Ids are dealt into ranges, one per task, and the first
    row of each range also ends the range before it.
    """
    spark = docs.sparkSession
    key = F.coalesce(F.col("doc_id").cast("long"), F.lit(-2**63))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"), key.alias("key"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    shares = [i / parts for i in range(1, parts)] + [1.0]
    ends = sorted(set(rows.select(F.percentile_approx("key", shares, 100 * parts)).first()[0] or [0]))
    top = rows.select(F.max("key")).first()[0]
    bounds = F.array(*[F.lit(e) for e in ends if e != top])
    place = F.size(F.filter(bounds, lambda b: b < F.col("key")))
    here = F.struct(place.alias("place"), F.lit(False).alias("guest"))
    after = F.when(F.array_contains(bounds, F.col("key")), F.struct((place + 1).alias("place"), F.lit(True).alias("guest")))
    first = F.when(F.col("key") == top, F.struct(F.lit(0).alias("place"), F.lit(True).alias("guest")))
    dealt = (rows.withColumn("to", F.explode(F.array_compact(F.array(here, after, first))))
             .select("doc_id", "text", "key", "to.place", "to.guest")
             .repartitionById(len(ends) + 1, F.col("place"))
             .sortWithinPartitions("guest", F.desc("key"), F.xxhash64("text")))
    return dealt.select("doc_id", "text", "guest").mapInArrow(_edited(spark.sparkContext.broadcast(lexicon)), _COMPARED)


def document_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's fingerprint beside that of its edited text and its likeness to that and to the next document."""
    docs = read_documents(spark, source_dir)
    return compare_edits(docs, fit_lexicon(docs))
