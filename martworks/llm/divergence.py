"""How far the vocabulary of each source departs from the other sources of its language.

A term's share in a group depends on its count alone, so terms with equal counts
give equal differences.  Tasks therefore hold a block of the vocabulary as one
run-length column per source: terms are ordered so that equal counts lie
together, each source keeps only the runs, and two sources are compared run by
run, each difference multiplied by the length over which both stay the same.
Sums over blocks are whole numbers, so the order of adding them doesn't matter.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martworks.llm.tables import read_documents
from martworks.session import stored

# Shares are whole billionths, plus one.
UNIT = 1_000_000_000
# Terms counted in one task before their counts are handed on.
MOST_TERMS = 300_000
# Counts of terms in one block of the vocabulary.
BLOCK_COUNTS = 200_000
# The vocabulary is put in order by this many sources, those with most terms.
LEADING_SOURCES = 8

# ASCII bytes other than letters part the terms; A-Z become a-z.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def terms(text: bytes | None) -> list[bytes]:
    """Runs of ASCII letters and non-ASCII characters of a UTF-8 text, with only A-Z lower-cased."""
    return (text or b"").translate(_TERM_BYTES).split()


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts, held = {}, 0

    def taken() -> Iterator[pa.RecordBatch]:
        for (lang, source), (found, texts) in counts.items():
            names = list(found)
            for i in range(0, len(names), 50_000):
                part = names[i:i + 50_000]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(part), pa.string()), pa.array([source] * len(part), pa.string()),
                     pa.array(part, pa.binary()).cast(pa.string()), pa.array([found[t] for t in part], pa.int64()),
                     pa.array([texts[t] for t in part], pa.int64())], ["lang", "source", "term", "n", "texts"])
        counts.clear()

    for batch in batches:
        for lang, source, text in zip(*(batch.column(c).to_pylist() for c in ("lang", "source", "text"))):
            found, texts = counts.setdefault((lang, source), (Counter(), Counter()))
            held -= len(found)
            words = terms(text)
            found.update(words)
            texts.update(set(words))
            held += len(found)
            if held > MOST_TERMS:
                yield from taken()
                held = 0
    yield from taken()


def _runs(places: np.ndarray, shares: np.ndarray, absent: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Run starts and values of a column of ``size`` terms that has ``shares`` at ``places`` (ascending), else ``absent``."""
    after = places + 1
    gap = after[:-1] != places[1:]                       # terms without a count follow
    fresh = np.concatenate(([True], gap | (shares[1:] != shares[:-1])))[:len(places)]
    ends = np.concatenate((gap, [True]))[:len(places)]
    starts = np.concatenate(([0], places[fresh], after[ends]))
    values = np.concatenate(([absent], shares[fresh], np.full(int(ends.sum()), absent)))
    order = np.argsort(starts, kind="stable")
    starts, values = starts[order], values[order]
    last = np.concatenate((starts[1:] != starts[:-1], [True])) & (starts < size)
    return starts[last], values[last]


def _difference(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray], size: int) -> int:
    """Sum of the absolute differences of two run-length columns of ``size`` terms."""
    if not size:
        return 0
    starts = np.union1d(a[0], b[0])
    lengths = np.diff(starts, append=size)
    values = [column[1][np.searchsorted(column[0], starts, "right") - 1] for column in (a, b)]
    return int((np.abs(values[0] - values[1]) * lengths).sum())


def _compare_sources(counted: pa.Table, sources: pa.Table) -> pa.Table:
    """Differences of all pairs of sources over one block of a language's vocabulary."""
    names = sources.column("source").to_pylist()
    number = {name: i for i, name in enumerate(names)}
    term = counted.column("term").combine_chunks().dictionary_encode()
    if isinstance(term, pa.ChunkedArray):
        term = term.combine_chunks()
    size = len(term.dictionary) if len(term) else 0
    term = term.indices.to_numpy(zero_copy_only=False).astype(np.int64) if size else np.empty(0, np.int64)
    source = np.array([number[s] for s in counted.column("source").to_pylist()], np.int64)
    share = counted.column("share").to_numpy().astype(np.int64)

    by_source = [np.flatnonzero(source == i) for i in range(len(names))]
    leading = sorted(range(len(names)), key=lambda i: len(by_source[i]))[-LEADING_SOURCES:]
    keys = np.zeros((len(leading), size), np.int64)
    for row, i in enumerate(leading):
        keys[row, term[by_source[i]]] = share[by_source[i]]
    place = np.empty(size, np.int64)
    place[np.lexsort(keys)] = np.arange(size)

    columns = []
    for rows, absent in zip(by_source, sources.column("absent").to_pylist()):
        at = place[term[rows]]
        order = np.argsort(at)
        columns.append(_runs(at[order], share[rows][order], absent, size))
    pairs = [(names[i], names[j], _difference(columns[i], columns[j], size))
             for i in range(len(names)) for j in range(i)]
    lang = sources.column("lang")[0].as_py() if len(names) else None
    a, b, value = zip(*pairs) if pairs else ((), (), ())
    return pa.table({"lang": pa.array([lang] * len(pairs), pa.string()), "a": pa.array(a, pa.string()),
                     "b": pa.array(b, pa.string()), "value": pa.array(value, pa.int64())})


def _share(count: Column, total: Column, vocabulary: Column, smoothing: int) -> Column:
    """1 + floor(UNIT * (count + smoothing) / (total + smoothing * vocabulary)), exactly."""
    wide = lambda c: c.cast("decimal(19,0)")
    return F.lit(1) + F.call_function("div", wide(count + smoothing) * F.lit(UNIT).cast("decimal(10,0)"),
                                      wide(total + smoothing * vocabulary))


def source_divergence(docs: DataFrame, least_texts: int = 30, smoothing: int = 5, top: int = 50) -> DataFrame:
    """Distances between the sources of each language, and the terms that mark each source.

    A language's vocabulary holds the terms that at least ``least_texts`` of its
    rows contain.  A group (``lang``, ``source``) gives each of them a share in
    billionths, smoothed by ``smoothing`` occurrences.  Returns ``lang``,
    ``source``, ``part``, ``item``, ``value`` and ``rank``:

    * part ``pair``: ``item`` is another source of the language, ``value`` the
      sum of the absolute differences of their shares;
    * part ``term``: ``item`` is a term that the source uses more than its
      language does, ``value`` the difference; the ``top`` largest.

    Ranks start at 1, largest value first, then by item.  Null texts, languages
    and sources count as empty text.  Repeated rows count each time.  A source
    without terms takes part; a language with one source has no pairs; an empty
    table gives no rows.  Other columns of ``docs`` are ignored.
    """
    rows = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")],
                       F.col("text").cast("binary").alias("text"))
    # tasks hand on one row per group and term; one shuffle then serves all sums of a term
    counted = (rows.mapInArrow(_count_terms, "lang string, source string, term string, n long, texts long")
               .repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("texts").alias("texts")))
    of_term = Window.partitionBy("lang", "term")
    kept = stored(counted.withColumn("in_texts", F.sum("texts").over(of_term)).withColumn("lang_n", F.sum("n").over(of_term))
                  .withColumn("first", (F.row_number().over(of_term.orderBy("source")) == 1).cast("long"))
                  .filter(F.col("in_texts") >= least_texts).drop("texts", "in_texts"), "vocabulary")

    langs = kept.groupBy("lang").agg(F.sum("first").alias("vocabulary"), F.sum("n").alias("lang_total"),
                                     F.count(F.lit(1)).alias("counts"))
    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    none = F.lit(0).cast("long")
    groups = stored(
        rows.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
        .select("lang", "source", *[F.coalesce(c, none).alias(c) for c in ("total", "vocabulary", "lang_total", "counts")]),
        "groups").withColumn("blocks", F.ceil((F.col("counts") + 1) / BLOCK_COUNTS).cast("int"))
    shares = kept.join(groups, ["lang", "source"]).withColumn(
        "share", _share(F.col("n"), F.col("total"), F.col("vocabulary"), smoothing))

    block = F.pmod(F.xxhash64("term"), F.col("blocks")).cast("int").alias("block")
    every_block = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block")
    absent = F.when(F.col("vocabulary") > 0, _share(none, F.col("total"), F.greatest("vocabulary", F.lit(1)), smoothing))
    compared = (shares.select("lang", block, "term", "source", "share").groupBy("lang", "block")
                .cogroup(groups.select("lang", every_block, "source", F.coalesce(absent, none).alias("absent")).groupBy("lang", "block"))
                .applyInArrow(_compare_sources, "lang string, a string, b string, value long")
                .groupBy("lang", "a", "b").agg(F.sum("value").alias("value")))
    both_ways = F.inline(F.array(F.struct(F.col("a").alias("source"), F.col("b").alias("item")),
                                 F.struct(F.col("b").alias("source"), F.col("a").alias("item"))))
    order = [F.desc("value"), F.col("item")]
    pairs = compared.select("lang", "value", both_ways).withColumn(
        "rank", F.row_number().over(Window.partitionBy("lang", "source").orderBy(*order)))

    lang_share = _share(F.col("lang_n"), F.col("lang_total"), F.col("vocabulary"), smoothing)
    marking = shares.select("lang", "source", F.col("term").alias("item"), (F.col("share") - lang_share).alias("value")).filter(
        "value > 0").withColumn("rank", F.row_number().over(Window.partitionBy("lang", "source").orderBy(*order))).filter(
        F.col("rank") <= top)
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return pairs.withColumn("part", F.lit("pair")).select(columns).unionByName(
        marking.withColumn("part", F.lit("term")).select(columns))


def source_vocabulary_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distances between all sources of each language in ``documents``, and the terms that mark each source."""
    return source_divergence(read_documents(spark, source_dir))
