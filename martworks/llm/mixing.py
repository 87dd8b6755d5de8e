"""Mixing sources to target weights.

Every source gets a target number of words; a document of a source is then
wanted ``target / source size`` times, which is rarely a whole number.  Pivotal
dependent rounding makes the counts whole without moving the source's total:
two documents with fractional counts meet, and words move at random from one to
the other, in proportion to their sizes, until one count is whole.  The other
meets the next document.

Rounding runs as a reduction tree: documents are dealt into groups of bounded
size, each group leaves at most one fractional document, and those are grouped
again until one per source is left.  Random numbers are hashes of the document
id, so a rerun takes the same documents.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martworks.llm.tables import read_documents
from martworks.operators.skew import heavy_keys, salted_join
from martworks.session import stored

# Share of a source's weight by its place in the order of names, repeating.
WEIGHTS = (5, 2, 1)
# Most copies of one document, and so most of a source's target against its size.
MOST_COPIES = 3
# Documents that one task rounds together.
GROUP_ROWS = 2_000
_ROUNDED = "doc_id long, source string, size long, place int, draw long, bucket long, copies int, part double"


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame) -> DataFrame:
    """Targets of ``sizes`` (one row per ``source`` with ``source_size`` and ``n_docs``).

    Sources share all words by weight; none gets more than ``MOST_COPIES``
    times its size, and what it can't take goes to the others by weight.  The
    level at which the others fill up follows from one pass over the sources in
    the order in which they reach their limit.
    """
    named = sizes.withColumn("place", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in WEIGHTS]),
                          F.pmod(F.col("place") - 1, F.lit(len(WEIGHTS))) + 1)
    limits = (named.withColumn("weight", weight)
              .withColumn("limit", F.col("source_size") * F.lit(float(MOST_COPIES)))
              .withColumn("full_at", F.col("limit") / F.col("weight")))
    order = Window.orderBy("full_at", "place")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onward = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
             ) / F.sum("weight").over(onward)
    levels = limits.withColumn("level", level)
    reached = F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "place", "level"))).over(everything)
    return levels.withColumn("reached", reached["level"]).select(
        "source", "place", "source_size", "n_docs",
        F.least("limit", F.col("weight") * F.coalesce("reached", F.lit(float("inf")))).alias("target"))


def round_parts(sizes: list[int], parts: list[float], draws: list[float], last: bool) -> tuple[list[float], int | None]:
    """Round ``parts`` (each between 0 and 1) to 0 or 1, keeping the sum of size times part.

    Returns them with the position of the one still open, if any; ``last``
    closes that one too, at random.
    """
    parts, held = list(parts), None
    for i, size in enumerate(sizes):
        if held is None:
            held = i
        else:
            ratio = size / sizes[held]
            rise, fall = min(1 - parts[held], ratio * parts[i]), min(parts[held], ratio * (1 - parts[i]))
            rises = draws[i] * (rise + fall) < fall
            closes = rise == 1 - parts[held] if rises else fall == parts[held]
            parts[i] += (fall if not rises else -rise) / ratio
            parts[held] += rise if rises else -fall
            closed = held if closes else i
            parts[closed] = float(parts[closed] > 0.5)
            held = i if closes else held
        if not 1e-9 < parts[held] < 1 - 1e-9:
            parts[held] = float(parts[held] > 0.5)
            held = None
    if held is not None and last:
        parts[held] = float(draws[held] < parts[held])
        held = None
    return parts, held


def _rounding(last: bool) -> Callable[[pa.Table], pa.Table]:
    return lambda rows: _round_group(rows, last)


def _round_group(rows: pa.Table, last: bool) -> pa.Table:
    # long documents first, so that the one left open is short
    rows = rows.sort_by([("size", "descending"), ("draw", "ascending"), ("doc_id", "ascending")])
    draws = [(d * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF) / 2.0**64 for d in rows["draw"].to_pylist()]
    parts, held = round_parts(rows["size"].to_pylist(), rows["part"].to_pylist(), draws, last)
    copies = [c + (i != held and int(p)) for i, (c, p) in enumerate(zip(rows["copies"].to_pylist(), parts))]
    still = [p if i == held else None for i, p in enumerate(parts)]
    for name, values, kind in (("copies", copies, pa.int32()), ("part", still, pa.float64())):
        rows = rows.set_column(rows.schema.get_field_index(name), name, pa.array(values, kind))
    return rows


def mix_sources(docs: DataFrame) -> DataFrame:
    """How many copies of each document the mix takes.

    Returns per row of ``docs`` (``doc_id``, ``text``, ``source``): ``doc_id``,
    ``source``, ``size`` in words, ``source_size``, ``target`` (words wanted of
    its source) and ``copies`` (0 to 3).  Documents without words are never
    taken.  A null source is a source of its own, a null id a document like others.
    """
    rows = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"),
                              word_count(F.col("text")).alias("size")), "sizes")
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n_docs"))
    key = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))      # joins null with null
    targets = stored(source_targets(sizes).withColumn("_source", key), "targets")
    heavy = heavy_keys(rows, ["_source"], targets.select("_source", F.col("n_docs").alias("_rows")))
    joined = salted_join(rows.withColumn("_source", key), targets.drop("source"), ["_source"], heavy=heavy)
    wanted = F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    draw = F.xxhash64("doc_id", "size")
    buckets = F.ceil(F.col("n_docs") / GROUP_ROWS)
    start = (joined.withColumn("copies", F.floor(wanted + 1e-9).cast("int"))
             .withColumn("part", wanted - F.col("copies")).withColumn("draw", draw)
             .withColumn("bucket", F.pmod(F.shiftright("draw", 20), buckets)))
    columns = [c.split()[0] for c in _ROUNDED.split(", ")]
    whole = F.col("part") <= 1e-9
    finished = [start.filter(whole).select(*columns)]
    open_rows = start.filter(~whole).select(*columns)
    width = targets.select(F.coalesce(F.max(F.ceil(F.col("n_docs") / GROUP_ROWS)), F.lit(1))).first()[0]
    while True:
        last = width <= 1
        level = stored(open_rows.groupBy("place", "bucket").applyInArrow(_rounding(last), _ROUNDED), "rounded")
        finished.append(level.filter(F.col("part").isNull()))
        if last:
            break
        open_rows = level.filter(F.col("part").isNotNull()).withColumn("bucket", F.floor(F.col("bucket") / GROUP_ROWS))
        width = -(-width // GROUP_ROWS)
    taken = reduce(DataFrame.unionByName, finished)
    return (taken.join(F.broadcast(targets.select("place", "source_size", "target")), "place")
            .select("doc_id", "source", "size", "source_size", "target", "copies"))


def document_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with its source's target and the words that the mix takes of it."""
    mixed = mix_sources(read_documents(spark, source_dir))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
