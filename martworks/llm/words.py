"""Words and word shingles of texts as 64-bit numbers, for use inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

U64 = np.uint64


class WordMemory(dict):
    """What a worker process remembers of the words it has met, kept from task to task.

    A process fills one memory at a time: the next operator's empties the last one's, so a
    process that serves many jobs holds no more than one of them needs.  A memory of more
    than ``most`` words starts afresh.
    """

    most = 500_000
    _filled: WordMemory | None = None

    def ready(self) -> WordMemory:
        """This memory, with room for the words of another text."""
        if WordMemory._filled is not self:
            WordMemory.forget()
            WordMemory._filled = self
        elif len(self) > self.most:
            self.clear()
        return self

    @staticmethod
    def forget() -> None:
        """Free the memory that is filled, if any."""
        if WordMemory._filled is not None:
            WordMemory._filled.clear()
            WordMemory._filled = None


class _Hashes(WordMemory):
    def __missing__(self, word: bytes) -> int:
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


_HASHES = _Hashes()


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of each 64-bit number over all of its bits."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


def word_hashes(text: str | None) -> np.ndarray:
    """Hashes of the words of ``text`` in order: runs of characters other than ASCII white space, A-Z in lower case."""
    words = (text or "").encode().lower().split()
    return np.fromiter(map(_HASHES.ready().__getitem__, words), U64, len(words))


def shingles(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``width`` words; of all words together if there are fewer."""
    words = word_hashes(text)
    if not len(words):
        return words
    run = min(width, len(words))
    total = np.full(len(words) - run + 1, run, U64)
    for i in range(run):
        total = mix(total * U64(0x9E3779B97F4A7C15) + words[i:len(words) - run + 1 + i])
    return np.unique(total)


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """The same rows in batches small enough to hold results of long texts."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
