"""Near-duplicate documents by b-bit MinHash.

1.  Each text becomes the set of its word shingles.  Equal sets are merged, and
    one document stands for all of them.
2.  Minima of the set under ``PERMUTATIONS`` hash functions give band keys;
    documents that share one are candidates.  Only the low bits of the minima
    are kept, as bit planes, from which the similarity of a candidate pair
    is estimated by counting bits and correcting for chance matches.
3.  Candidates that may reach the threshold are compared on their full sets,
    and links that hold are joined into components.

All pairs of a bucket are never listed.  First each document is compared with the
hub of one of its buckets (members drawn at random once for all buckets), which
joins a group of copies of any size with one comparison per document.  Then only members
that are outside their bucket's largest component meet the members of other
components, so every candidate link between components is checked.  Where such a
component is large, blocks of its members and of the documents that meet it are
compared inside tasks, which return one link per document and block: a document
needs no more than one to join the component.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martworks.llm.tables import read_documents
from martworks.llm.words import U64, mix, shingles, small_batches
from martworks.operators.components import connected_components
from martworks.operators.skew import counted_join
from martworks.session import stored

# A pair of similarity 0.8 shares no band with a chance of 5 in 100,000.
BANDS, ROWS = 25, 5
PERMUTATIONS = 128          # the last three serve the estimate only
BITS = 4                    # low bits kept of each minimum
# A pair is compared in full unless its estimate lies this many standard errors below the threshold.
ERRORS = 5
# Components of this many documents are compared in blocks of at most about so many.
LARGE, BLOCK = 8, 512
_SKETCH = "doc_id long, n_shingles long, set_hash binary, bands array<long>, planes array<long>"


def minima(hashes: np.ndarray, count: int = PERMUTATIONS) -> np.ndarray:
    """The smallest value of each of ``count`` hash functions over ``hashes``, in bounded memory."""
    odd = mix(np.arange(1, count + 1, dtype=U64)) | U64(1)
    shift = mix(np.arange(count + 1, 2 * count + 1, dtype=U64))
    least = np.full(count, 2**32 - 1, U64)
    for i in range(0, len(hashes), 4096):
        values = (hashes[None, i:i + 4096] * odd[:, None] + shift[:, None]) >> U64(32)
        np.minimum(least, values.min(axis=1), out=least)
    return least


def band_keys(least: np.ndarray) -> np.ndarray:
    keys = np.arange(BANDS, dtype=U64)
    for column in least[:BANDS * ROWS].reshape(BANDS, ROWS).T:
        keys = mix(keys * U64(0x9E3779B97F4A7C15) + column)
    return keys


def bit_planes(least: np.ndarray) -> np.ndarray:
    """The lowest ``BITS`` bits of the minima: for each bit, two numbers with the bit of 64 minima each."""
    bits = (least[None, :] >> np.arange(BITS, dtype=U64)[:, None]) & U64(1)
    return np.packbits(bits.astype(np.uint8), axis=1).view(np.int64).ravel()


def _sketches(width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            rows = []
            for text in batch.column("text").to_pylist():
                found = shingles(text, width)
                if len(found):
                    least = minima(found)
                    rows.append((len(found), xxhash.xxh3_128_digest(found.tobytes()),
                                 band_keys(least).view(np.int64), bit_planes(least)))
                else:
                    rows.append((0, None, None, None))
            kinds = (pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.int64()))
            columns = [pa.array(c, k) for c, k in zip(zip(*rows), kinds)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns],
                                             ["doc_id", "n_shingles", "set_hash", "bands", "planes"])
    return sketch


def estimated_similarity(a: Column, b: Column) -> Column:
    """Similarity from the share of minima whose low bits agree, less the agreement expected by chance."""
    agree = F.lit(PERMUTATIONS)
    for half in (0, 1):
        differ = F.lit(0).cast("long")
        for bit in range(BITS):
            differ = differ.bitwiseOR(a[2 * bit + half].bitwiseXOR(b[2 * bit + half]))
        agree = agree - F.bit_count(differ)
    chance = 0.5**BITS
    return (agree / PERMUTATIONS - chance) / (1 - chance)


def _linked(width: int, percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            keep = []
            for text_a, text_b in zip(batch.column("text_a").to_pylist(), batch.column("text_b").to_pylist()):
                a, b = shingles(text_a, width), shingles(text_b, width)
                shared = len(np.intersect1d(a, b, assume_unique=True))
                keep.append(100 * shared >= percent * (len(a) + len(b) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return check


def _confirmed(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose full shingle sets reach ``percent`` similarity."""
    # the frequent end first, while rows are short; then the end that few pairs share
    counts = pairs.groupBy("b").agg(F.count(F.lit(1)).alias("_rows"))
    with_b = counted_join(pairs, texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), ["b"], counts)
    both = with_b.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
    return both.select("a", "b", "text_a", "text_b").mapInArrow(_linked(width, percent), "a long, b long")


def _joining(width: int, percent: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """For each document of the first block a link with a member of the second, if there is one."""
    def compare(docs: pa.Table, members: pa.Table) -> pa.Table:
        sets = [shingles(t, width) for t in members.column("text").to_pylist()] if docs.num_rows else []
        sizes, links = np.array([len(x) for x in sets]), []
        if sets:
            found, member = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
            order = np.argsort(found, kind="stable")
            found, member = found[order], member[order]
            ids = members.column("doc_id").to_pylist()
            for doc_id, text in zip(docs.column("doc_id").to_pylist(), docs.column("text").to_pylist()):
                mine = shingles(text, width)
                low, high = np.searchsorted(found, mine), np.searchsorted(found, mine, "right")
                runs = high - low                       # the members that have each shingle lie together
                at = np.arange(runs.sum()) + np.repeat(low - np.cumsum(runs) + runs, runs)
                shared = np.bincount(member[at], minlength=len(sets))
                linked = np.flatnonzero(100 * shared >= percent * (len(mine) + sizes - shared))
                if len(linked):
                    links.append((doc_id, ids[linked[0]]))
        a, b = zip(*links) if links else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})
    return compare


def _links_to_large(placed: DataFrame, counts: DataFrame, large: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Links that join documents outside their bucket's largest component to the large components they meet in it."""
    others = counts.join(large, "component").select("bucket", F.col("component").alias("other"))
    meetings = stored(placed.filter("component != largest").join(others, "bucket").filter("component != other")
                      .select("doc_id", F.col("other").alias("component")).distinct(), "meetings")
    blocks = lambda rows, name: rows.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias(name))
    members = placed.select("doc_id", "component").distinct().join(large.select("component"), "component")
    shape = stored(blocks(meetings, "rows").join(blocks(members, "columns"), "component"), "blocks")
    deal = lambda n: F.pmod(F.xxhash64("doc_id"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    keys = ["component", "row", "column"]
    left = meetings.join(shape, "component").select("doc_id", "component", deal("rows").alias("row"), every("columns").alias("column"))
    right = members.join(shape, "component").select("doc_id", "component", deal("columns").alias("column"), every("rows").alias("row"))
    own = lambda rows: rows.join(texts, "doc_id").select(*[F.col(c).alias(c) for c in (*keys, "doc_id", "text")])
    return own(left).groupBy(*keys).cogroup(own(right).groupBy(*keys)).applyInArrow(
        _joining(width, percent), "a long, b long")


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents linked by shingle sets that are at least ``percent`` similar.

    ``width`` is the number of words in a shingle.  Returns per row of ``docs``
    (``doc_id``, ``text``): ``doc_id``, ``n_shingles`` (size of its set),
    ``component_id`` (the smallest id that links lead to, its own included) and
    ``kept`` (whether that is its own).

    A text without words, or null, has an empty set and no links.  Rows that
    repeat an id are one document, with the links of all of them.  A row
    without an id takes part only through rows with an equal set.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketches = stored(texts.mapInArrow(_sketches(width), _SKETCH), "sketches")

    # equal sets: the smallest id stands for all
    equal = stored(sketches.filter("set_hash IS NOT NULL").groupBy("set_hash").agg(
        F.min("doc_id").alias("leader"), F.count(F.lit(1)).alias("_rows")).filter("_rows > 1"), "equal-sets")
    led = counted_join(sketches, equal.drop("_rows"), ["set_hash"], equal.select("set_hash", "_rows"), "left", ["doc_id"]).withColumn(
        "leader", F.coalesce("leader", "doc_id"))

    # members of shared buckets
    members = led.filter("doc_id = leader").select("doc_id", "planes", F.explode("bands").alias("bucket"))
    hubs = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("_rows"),
                                         F.min_by("doc_id", F.xxhash64("doc_id")).alias("hub")).filter("_rows > 1")
    members = stored(members.join(hubs.select("bucket", "hub"), "bucket"), "members")
    suspects = members.select("doc_id").distinct()
    suspect_texts = stored(texts.join(suspects, "doc_id", "left_semi"), "suspects")
    planes = members.select("doc_id", "planes").dropDuplicates(["doc_id"])

    # each document and one hub of its buckets: of those that look similar enough, the one that most others choose too
    least = percent / 100 - ERRORS * (percent / 100 * (1 - percent / 100) / PERMUTATIONS) ** 0.5
    hub_planes = planes.select(F.col("doc_id").alias("hub"), F.col("planes").alias("hub_planes"))
    choices = stored(members.filter("doc_id != hub").select("doc_id", "hub", "planes").dropDuplicates(["doc_id", "hub"]), "choices")
    tried = counted_join(choices, hub_planes, ["hub"], choices.groupBy("hub").agg(F.count(F.lit(1)).alias("_rows"))).withColumn("likeness", estimated_similarity(F.col("planes"), F.col("hub_planes")))
    nearest = tried.filter(F.col("likeness") >= least).groupBy(F.col("doc_id").alias("a")).agg(
        F.max_by("hub", F.struct(F.least("likeness", F.lit(percent / 100 + 0.05)), -F.xxhash64("hub") / 2)).alias("b"))
    nearest = stored(nearest, "nearest")
    links = stored(_confirmed(nearest, suspect_texts, width, percent), "links")
    onward = links.select(F.col("a").alias("b"), F.col("b").alias("c"))
    groups = stored(links.join(onward, "b", "left").select(F.col("a").alias("doc_id"), F.coalesce("c", "b").alias("component")),
                    "groups")      # two links on: enough to tell most linked documents from the rest

    # members outside their bucket's largest component against those of other components
    placed = members.join(groups, "doc_id", "left").withColumn(
        "component", F.coalesce("component", "doc_id")).drop("hub")
    counts = placed.groupBy("bucket", "component").agg(F.count(F.lit(1)).alias("n"))
    mixed = counts.groupBy("bucket").agg(F.max_by("component", F.struct("n", "component")).alias("largest"),
                                         F.count(F.lit(1)).alias("components")).filter("components > 1")
    placed = stored(placed.join(mixed.drop("components"), "bucket"), "placed")
    large = stored(placed.select("doc_id", "component").distinct().groupBy("component").count()
                   .filter(F.col("count") >= LARGE).select("component", F.lit(True).alias("large")), "large")
    joining = stored(_links_to_large(placed, counts, large, suspect_texts, width, percent), "links")
    # pairs of small components: listed in the first bucket they share only
    placed = placed.join(large, "component", "left").withColumn("large", F.col("large").isNotNull())
    own = (placed.filter("NOT large OR component != largest").groupBy("doc_id", "planes", "component", "large")
           .agg(F.sort_array(F.collect_set(F.struct("bucket", "largest"))).alias("buckets"))
           .select("*", F.posexplode("buckets").alias("place", "at"))
           .select("doc_id", "planes", "component", "large", "at.*",
                   F.slice(F.col("buckets.bucket"), F.lit(1), F.col("place")).alias("earlier")))
    s, m = own.filter("component != largest").alias("s"), own.filter("NOT large").alias("m")
    across = (s.join(m, F.expr("s.bucket = m.bucket AND s.component != m.component "
                               "AND (m.component = m.largest OR s.doc_id < m.doc_id AND NOT s.large)"))
              .filter(estimated_similarity(F.col("s.planes"), F.col("m.planes")) >= least)
              .filter(~F.arrays_overlap("s.earlier", "m.earlier"))
              .select(F.col("s.doc_id").alias("a"), F.col("m.doc_id").alias("b")).distinct())
    done = nearest.unionByName(nearest.select(F.col("b").alias("a"), F.col("a").alias("b")))
    across = stored(across.join(done, ["a", "b"], "left_anti"), "across")
    more = stored(_confirmed(across, suspect_texts, width, percent), "links")
    components = connected_components(links.unionByName(joining).unionByName(more), "a", "b").select(F.col("node").alias("leader"), F.col("component").alias("component_id"))
    components = stored(components, "components")
    found = counted_join(led.select("doc_id", "n_shingles", "leader"), components, ["leader"],
                         equal.groupBy("leader").agg(F.sum("_rows").alias("_rows")), "left")
    component = F.coalesce("component_id", "leader")
    return found.select("doc_id", "n_shingles", component.alias("component_id"),
                        F.col("doc_id").eqNullSafe(component).alias("kept"))


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's group of near duplicates by pairs of words."""
    return near_duplicates(read_documents(spark, source_dir), width=2)
