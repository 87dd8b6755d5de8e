"""From raw documents to packed training sequences.

Language identification, exact and near deduplication, mixing of sources and packing,
one after another.  Each stage takes ``(spark, docs, source_dir)`` and returns what the
next one works on; ``run`` writes every stage's result as Parquet, so a failed stage
never repeats the ones before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martworks.llm import exact_dedup, language_id, mixing, near_dedup, packing
from martworks.llm.tables import read_documents
from martworks.session import stored


def _without(docs: DataFrame, decided: DataFrame) -> DataFrame:
    """``docs`` without the documents whose ids ``decided`` lists; rows without an id stay."""
    return docs.join(decided.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def known_languages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents whose language is recognised; ``lang`` stays as it was.

    Where no document has a label there is no language to recognise: every text with a letter passes.
    """
    model = language_id.fit_languages(docs)
    if not model.languages:
        return _without(docs, docs.filter(~language_id.has_letter(F.col("text"))))
    found = language_id.identify_languages(docs, model)
    return _without(docs, found.filter("rejected"))


def distinct_texts(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each text, also where several rows share its id or have none."""
    whole = docs.withColumn("_document", F.struct(*docs.columns))
    return exact_dedup.exact_duplicates(whole, ["_document"]).filter("kept").dropDuplicates(["text_sha256"]).select("_document.*")


def distinct_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return _without(docs, near_dedup.near_duplicates(docs).filter("NOT kept"))


def mixed_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents as often as the mix takes them, none to three times each."""
    copies = mixing.mix_sources(docs).groupBy("doc_id").agg(F.max("copies").alias("_copies")).withColumnRenamed("doc_id", "_id")
    taken = docs.join(copies, docs["doc_id"].eqNullSafe(F.col("_id")))
    return taken.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), F.col("_copies")))).select(*docs.columns)


def training_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token ids of every document with their place in a training sequence."""
    return packing.pack_best_fit(packing.token_pieces(docs, packing.default_tokenizer()))


STAGES = [
    ("language_id", known_languages),
    ("exact_dedup", distinct_texts),
    ("near_dedup", distinct_documents),
    ("mixing", mixed_sources),
    ("packing", training_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; the result is the last stage's."""
    docs = read_documents(spark, source_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), name)
    return docs
