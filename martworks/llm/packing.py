"""Packing documents into token sequences of a fixed length.

Documents are cut only where they are longer than a sequence.  Which pieces
share a sequence depends on their lengths alone, so the search for good
combinations sees a histogram of at most one row per length, whatever the size
of the corpus.  Minimum bin slack: the longest length left opens a sequence, a
subset-sum search over the lengths left finds the fullest combination with it,
and that combination is repeated until one of its lengths runs out.

The plan gives each length runs of places.  Pieces of one length are numbered
where they lie, and a piece's number leads to its place.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import chain, filterfalse

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from martworks.llm.tables import read_documents
from martworks.llm.words import WordMemory, small_batches
from martworks.operators.ordering import number_within

SEQUENCE_TOKENS = 2048
END_ID = 0
_PIECES = "doc_id long, piece int, start long, length long, ids binary"
_PLACES = "length long, low long, high long, times long, first_sequence long, first_offset long"


class WordIds(WordMemory):
    """Token ids of words between ASCII white space, as bytes of 32-bit numbers.

    The tokenizer never joins characters across white space, ignores case and
    parts letters and digits from the marks after them, so a text's ids are those
    of its words one after another, and a word's those of its parts.
    """

    MARKS = b".,;:!?*#$%&"
    most = 1_200_000

    def __init__(self, tokenizer_file: str):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(tokenizer_file)

    def _encode(self, words: Iterable[bytes]) -> None:
        new = [w for w in words if w not in self]
        for i in range(0, len(new), 4096):
            block = new[i:i + 4096]
            encoded = self.tokenizer.encode_batch_fast([w.decode() for w in block], add_special_tokens=False)
            self.update((w, array("I", e.ids).tobytes()) for w, e in zip(block, encoded))

    def learn(self, texts: list[list[bytes]]) -> None:
        """Make sure that all words of ``texts`` are known."""
        self.ready()
        parts = {}
        for word in set(filterfalse(self.__contains__, chain.from_iterable(texts))):
            stem = word.rstrip(self.MARKS)
            parts[word] = (stem, word[len(stem):]) if stem != word and stem[-1:].isalnum() else (word,)
        self._encode({p for pair in parts.values() for p in pair})
        self.update((word, b"".join(map(self.__getitem__, pair))) for word, pair in parts.items())


@cache
def known_words(tokenizer_file: str) -> WordIds:
    """The words that this worker process knows, kept from task to task."""
    return WordIds(tokenizer_file)


def token_pieces(docs: DataFrame, tokenizer_file: str, most: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Token ids of each document and the ``end_id`` after them, in pieces of at most ``most`` tokens.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (ids of the document
    before it), ``length`` and ``ids`` (little-endian unsigned 32-bit numbers).
    All pieces but a document's last hold ``most`` tokens.  A null text counts
    as empty, which leaves the end id alone.  A repeated row gives its pieces again.
    """
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = known_words(tokenizer_file)
        for batch in small_batches(batches):
            texts = [(t or "").encode().lower().split() for t in batch.column("text").to_pylist()]
            known.learn(texts)
            rows = []
            for doc_id, words in zip(batch.column("doc_id").to_pylist(), texts):
                ids = b"".join(map(known.__getitem__, words)) + end
                rows += [(doc_id, i // (4 * most), i // 4, min(4 * most, len(ids) - i) // 4, ids[i:i + 4 * most])
                         for i in range(0, len(ids), 4 * most)]
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                             ["doc_id", "piece", "start", "length", "ids"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(cut, _PIECES)


def fullest(counts: dict[int, int], room: int) -> dict[int, int]:
    """The combination of available lengths that comes closest to ``room`` from below, longer lengths first.

    ``reach`` is a bitset of the sums that the lengths seen so far can make.
    """
    reach, steps = 1, []
    mask = (1 << (room + 1)) - 1
    for length in sorted((n for n in counts if n <= room), reverse=True):
        for _ in range(min(counts[length], room // length)):
            wider = (reach | reach << length) & mask
            if wider == reach:
                break
            steps.append((length, reach))
            reach = wider
        if reach >> room & 1:
            break
    total, chosen = reach.bit_length() - 1, {}
    for length, before in reversed(steps):
        if not before >> total & 1:
            total -= length
            chosen[length] = chosen.get(length, 0) + 1
    return chosen


def minimum_slack_plan(histogram: dict[int, int], capacity: int) -> list[tuple[int, dict[int, int]]]:
    """Sequences as ``(how many, {length: pieces of it in each})``, using every piece of ``histogram`` once."""
    left, plan = dict(histogram), []
    while left:
        longest = max(left)
        left[longest] -= 1
        combination = fullest({n: c for n, c in left.items() if c}, capacity - longest)
        left[longest] += 1
        combination[longest] = combination.get(longest, 0) + 1
        times = min(left[n] // k for n, k in combination.items())
        for n, k in combination.items():
            left[n] -= times * k
            if not left[n]:
                del left[n]
        plan.append((times, combination))
    return plan


def _places(plan: list[tuple[int, dict[int, int]]]) -> list[tuple[int, ...]]:
    """Runs of piece numbers per length, with the sequence and the offset at which each run starts."""
    rows, used, sequence = [], {}, 0
    for times, combination in plan:
        offset = 0
        for length, k in combination.items():
            low = used.get(length, 0)
            used[length] = low + times * k
            rows.append((length, low, used[length], k, sequence, offset))
            offset += length * k
        sequence += times
    return rows


def pack_best_fit(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces``, so that each sequence holds at most ``capacity``.

    Pieces need a ``length`` from 1 to ``capacity``; their other columns are
    carried along.  Offsets in a sequence are gapless from 0.
    """
    numbered = number_within(pieces, ["length"], "_number")
    histogram = {r["length"]: r["count"] for r in numbered.groupBy("length").count().collect()}
    if histogram and not 1 <= min(histogram) <= max(histogram) <= capacity:
        raise ValueError(f"piece lengths must lie between 1 and {capacity}")
    places = pieces.sparkSession.createDataFrame(_places(minimum_slack_plan(histogram, capacity)), _PLACES)
    p, n = places.alias("p"), numbered.alias("n")
    within = F.col("n._number") - F.col("p.low")
    # at most a few places per length: bounded by the capacity, not by the corpus
    return n.join(F.broadcast(p), (F.col("n.length") == F.col("p.length")) & (F.col("n._number") >= F.col("p.low"))
                  & (F.col("n._number") < F.col("p.high"))).select(
        *[F.col(f"n.{c}") for c in pieces.columns],
        (F.col("p.first_sequence") + F.floor(within / F.col("p.times"))).alias("sequence_id"),
        (F.col("p.first_offset") + within % F.col("p.times") * F.col("n.length")).alias("offset"))


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, source_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Every piece of every document with its place in a training sequence and a checksum of its ids."""
    pieces = token_pieces(read_documents(spark, source_dir), tokenizer_file or default_tokenizer())
    return pack_best_fit(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
