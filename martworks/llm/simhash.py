"""Near-duplicate documents by SimHash fingerprints that differ in a few bits.

Two fingerprints that differ in at most four bits differ in at most two bits of
one of their halves.  So each half is entered in a table under every number
within one bit of it: the small balls around two such halves meet, and the two
fingerprints are found under one key.  Complete distances are then checked
between the fingerprints of a key.

Equal fingerprints are one entry.  No key holds many entries: where a half is
frequent, the keys around it are made longer by a quarter from the other half,
under every number within one bit of it, which by the same argument loses no
link.  Of a key's entries only enough links to hold linked ones together are
returned, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martworks.llm.tables import read_documents
from martworks.llm.words import small_batches
from martworks.operators.components import connected_components
from martworks.operators.skew import counted_join
from martworks.session import stored

SHINGLE_WORDS = 4
SEED = 42
DISTANCE = 4
# Fingerprints that may share a half before the keys around it are made longer.
FREQUENT = 30


def fingerprint(text: bytes | None, width: int = SHINGLE_WORDS) -> int:
    """64 bits, each set if more than half of the hashes of the text's word runs have it set; 0 without words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    line, run = b" ".join(words), min(width, len(words))
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = [0, *ends[:len(words) - run].tolist()]
    count, digest, bits = len(starts), xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for i in range(0, count, 8192):
        spans = zip(starts[i:i + 8192], (ends[run - 1 + i:run - 1 + i + 8192] - 1).tolist())
        hashes = np.fromiter((digest(line[a:b], SEED) for a, b in spans), ">u8", min(8192, count - i))
        bits += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * bits > count).tobytes(), "big")


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        found = np.array([fingerprint(t) for t in batch.column("text").to_pylist()], np.uint64)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])


def _linked_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links that hold together the fingerprints of one key that few differing bits connect."""
    for batch in batches:
        entries = batch.column("entries")
        values, bounds = entries.flatten().to_numpy().view(np.uint64), np.cumsum([0, *entries.value_lengths().to_pylist()])
        links = []
        for low, high in zip(bounds[:-1], bounds[1:]):
            group = values[low:high]
            open_ = np.arange(len(group))
            while len(open_) > 1:                      # follow links from one entry until none is left to reach
                reached, open_ = [open_[0]], open_[1:]
                root = reached[0]
                while reached and len(open_):
                    near = np.bitwise_count(group[open_] ^ group[reached.pop()]) <= DISTANCE
                    found = open_[near]
                    links += [(group[root], group[i]) for i in found]
                    reached += found.tolist()
                    open_ = open_[~near]
        a, b = np.array(links, np.uint64).reshape(-1, 2).view(np.int64).T
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])


def _ball(number: Column, bits: int) -> Column:
    """``number`` and all numbers that differ from it in one of its ``bits`` lowest bits."""
    return F.transform(F.array(*[F.lit(0).cast("long"), *[F.lit(1 << i).cast("long") for i in range(bits)]]),
                       lambda flip: number.bitwiseXOR(flip))


def _links(prints: DataFrame) -> DataFrame:
    """Pairs of fingerprints that hold together all those linked by at most ``DISTANCE`` differing bits."""
    low = F.lit(2**32 - 1).cast("long")
    tasks = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))    # each row becomes many
    halves = prints.repartition(tasks, "fingerprint").select("fingerprint", F.posexplode(F.array(
        F.shiftrightunsigned("fingerprint", 32), F.col("fingerprint").bitwiseAND(low)))).select(
        "fingerprint", F.col("pos").alias("side"), F.col("col").alias("half"))
    frequent = halves.groupBy("side", "half").count().filter(F.col("count") > FREQUENT)
    long_keys = stored(frequent.select("side", F.explode(_ball(F.col("half"), 32)).alias("key")).distinct()
                       .withColumn("long_key", F.lit(True)), "long-keys")
    entered = halves.select("fingerprint", "side", "half", F.explode(_ball(F.col("half"), 32)).alias("key")).join(
        long_keys, ["side", "key"], "left")

    # the other half's quarters: where two fingerprints differ in at most four bits, one quarter differs in at most two
    other = F.when(F.col("side") == 0, F.col("fingerprint").bitwiseAND(low)).otherwise(F.shiftrightunsigned("fingerprint", 32))
    quarter = F.lit(2**16 - 1).cast("long")
    tagged = lambda tag, number: F.transform(_ball(number, 16), lambda q: q + F.lit(tag << 16).cast("long"))
    more = F.when(F.col("long_key"), F.concat(tagged(1, F.shiftrightunsigned(other, 16)), tagged(2, other.bitwiseAND(quarter)))
                  ).otherwise(F.array(F.lit(0).cast("long")))
    keyed = entered.select("fingerprint", "side", "half", "key", F.explode(more).alias("more"))
    groups = keyed.groupBy("side", "key", "more").agg(
        F.collect_list("fingerprint").alias("entries"), F.min("half").alias("least"), F.max("half").alias("most"))
    # entries with one half meet under many keys: the half's own is enough
    telling = (F.size("entries") > 1) & ((F.col("least") != F.col("most")) | (F.col("least") == F.col("key")))
    return groups.filter(telling).select("entries").mapInArrow(_linked_entries, "a long, b long").distinct()


def similar_fingerprints(docs: DataFrame) -> DataFrame:
    """Groups of documents whose SimHash fingerprints are linked by at most ``DISTANCE`` differing bits.

    A fingerprint stands for the runs of four words of ``text`` with repeats,
    A-Z in lower case; words are parted by ASCII white space, and a shorter text is one
    run.  Returns per row of ``docs`` (``doc_id``, ``text``): ``doc_id``,
    ``fingerprint`` (16 hexadecimal digits) and ``component_id``, the smallest id
    that links lead to, its own included.

    A text that is null or has no words has fingerprint 0 and is linked like any
    other.  Repeated rows are returned each time.  A row without an id takes
    the smallest id of its group, if there is one.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    marked = stored(rows.mapInArrow(_fingerprints, "doc_id long, fingerprint long"), "fingerprints")
    prints = stored(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("leader"), F.count(F.lit(1)).alias("_rows")), "prints")
    linked = connected_components(stored(_links(prints), "links"), "a", "b").withColumnRenamed("node", "fingerprint")
    grouped = prints.join(linked, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    smallest = grouped.groupBy("component").agg(F.min("leader").alias("component_id"))
    of_print = stored(grouped.join(smallest, "component").select("fingerprint", "component_id", "_rows"), "groups")
    return counted_join(marked, of_print.drop("_rows"), ["fingerprint"], of_print.select("fingerprint", "_rows"), spread=["doc_id"]).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def similar_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and group of similar documents."""
    return similar_fingerprints(read_documents(spark, source_dir))
