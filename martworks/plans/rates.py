"""Exchange-rate documents: parsing, the deduplicated rate history and rate views.

A landed document is JSON of the form
``{"Date": "YYYY-MM-DDT..", "Valute": {CODE: {"ID", "NumCode", "CharCode",
"Nominal", "Name", "Value", "Previous"}, ...}}``.  Bodies are parsed once into a
VARIANT, which tells malformed text apart from a well-formed document that
lacks a field.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martworks import schemas
from martworks.session import fresh_folder
from martworks.sources.tables import path_exists, read_input, read_table, write_table

DEFAULT_CODES = ("USD",)
_ENTRY_TYPE = ("map<string, struct<ID: string, NumCode: string, CharCode: string, "
               "Nominal: bigint, Name: string, Value: decimal(12,4), Previous: decimal(12,4)>>")
HISTORY_COLUMNS = [f.name for f in schemas.RATE_HISTORY.fields]


def parse_documents(feed: DataFrame) -> DataFrame:
    """Per document: provenance, validity flags, the rate date and the entry map.

    ``malformed``: body is not complete JSON.  ``rate_date``: the calendar date in
    the first ten characters of a text ``Date`` (no time-zone shift), else null.
    ``entries``: ``Valute`` as a map when it is an object, else null.
    """
    # inside brackets, text after the document breaks the parse and a second document shows as a second element
    listed = F.try_parse_json(F.concat(F.lit("["), F.col("body"), F.lit("]")))
    parsed = feed.select("doc_id", "landed_at", "file_name", listed.alias("listed")).withColumn(
        "v", F.when(F.try_variant_get("listed", "$[1]", "variant").isNull(), F.try_variant_get("listed", "$[0]", "variant")))
    v = F.col("v")
    date_v = F.try_variant_get(v, "$.Date", "variant")
    date_text = F.when(F.schema_of_variant(date_v) == "STRING", F.try_variant_get(v, "$.Date", "string"))
    fields = parsed.select(
        "doc_id", "landed_at", "file_name", v.isNull().alias("malformed"),
        F.substring(date_text, 1, 10).alias("head"),
        F.try_variant_get(v, "$.Valute", "map<string, variant>").alias("valute"), "v")
    head = F.col("head")
    rate_date = F.when(head.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(head, "yyyy-MM-dd"))
    valute = F.col("valute")
    return fields.select(
        "doc_id", "landed_at", "file_name", "malformed",
        rate_date.alias("rate_date"),
        F.when(valute.isNotNull(), F.try_variant_get(v, "$.Valute", _ENTRY_TYPE)).alias("entries"),
        F.when(valute.isNotNull(), F.map_keys(valute)).alias("codes"),
    )


def rate_rows(feed: DataFrame, codes: Sequence[str] = DEFAULT_CODES) -> DataFrame:
    """One row per usable document and requested code present in it, with provenance."""
    docs = parse_documents(feed).filter(
        ~F.col("malformed") & F.col("rate_date").isNotNull() & F.col("entries").isNotNull())
    wanted = F.array(*[F.lit(c) for c in codes])
    rows = (docs.select("doc_id", "landed_at", "file_name", "rate_date",
                        F.explode(F.map_filter("entries", lambda k, _: F.array_contains(wanted, k)))
                        .alias("code", "e"))
            .filter(F.col("e").isNotNull()))
    return rows.select(
        F.col("e.CharCode").alias("char_code"), F.col("e.ID").alias("id"),
        F.col("e.Name").alias("name"), F.col("e.Nominal").alias("nominal"),
        F.col("e.NumCode").alias("num_code"), F.col("e.Previous").alias("previous"),
        F.col("e.Value").alias("value"), "rate_date", "landed_at", "doc_id",
    )


def dedupe_rates(rows: DataFrame) -> DataFrame:
    """One row per (char_code, rate_date): the latest landed document wins, then the larger doc_id.

    ``max_by`` aggregates with map-side combine; no group is collected.
    """
    payload = F.struct(*[F.col(c) for c in HISTORY_COLUMNS if c not in ("char_code", "rate_date")])
    best = F.max_by(F.struct(payload.alias("p"), F.col("landed_at"), F.col("doc_id")),
                    F.struct("landed_at", "doc_id"))
    return (rows.groupBy("char_code", "rate_date").agg(best.alias("b"))
            .select("char_code", "b.p.*", "rate_date",
                    F.col("b.landed_at").alias("landed_at"), F.col("b.doc_id").alias("doc_id")))


def rate_history(feed: DataFrame, codes: Sequence[str] = DEFAULT_CODES) -> DataFrame:
    """The rate history: one row per code and calendar date, in the history's columns."""
    return dedupe_rates(rate_rows(feed, codes)).select(*HISTORY_COLUMNS)


def reject_reasons(feed: DataFrame, codes: Sequence[str] = DEFAULT_CODES) -> DataFrame:
    """Documents that cannot feed the history, with the first failing reason."""
    docs = parse_documents(feed)
    wanted = F.array(*[F.lit(c) for c in codes])
    missing = F.size(F.array_except(wanted, F.coalesce(F.col("codes"), F.array().cast("array<string>")))) > 0
    reason = (F.when(F.col("malformed"), "malformed")
              .when(F.col("rate_date").isNull(), "no_date")
              .when(F.col("entries").isNull(), "no_rates")
              .when(missing, "missing_code"))
    return docs.select("doc_id", "file_name", reason.alias("reason")).filter(F.col("reason").isNotNull())


def append_rate_history(spark: SparkSession, rows: DataFrame, history_path: str) -> DataFrame:
    """Append history rows whose (char_code, rate_date) is not stored yet; return the appended rows."""
    new = rows.select(*HISTORY_COLUMNS)
    if path_exists(spark, history_path):
        stored = read_table(spark, history_path, schemas.RATE_HISTORY).select("char_code", "rate_date")
        new = new.join(stored, ["char_code", "rate_date"], "left_anti")
    write_table(new, history_path, mode="append")
    return new


def etl_rates(spark: SparkSession, source_dir: str, codes: Sequence[str] = DEFAULT_CODES,
              history_path: str | None = None, rejects_path: str | None = None) -> DataFrame:
    """Landed rate documents to the rate history, one row per code and rate date.

    The rows are appended to ``history_path`` without a second row for a stored
    code and date, and unusable documents are set aside at ``rejects_path`` with
    their file name and reason.  Both default to a fresh folder.
    """
    feed = read_input(spark, source_dir, "rate_feed")
    history = rate_history(feed, codes)
    write_table(reject_reasons(feed, codes), rejects_path or fresh_folder(spark, "rejected-rates"), mode="append")
    if history_path is None:
        history_path = fresh_folder(spark, "rate-history")
        append_rate_history(spark, history, history_path)
        return read_table(spark, history_path, schemas.RATE_HISTORY)
    append_rate_history(spark, history, history_path)
    return history


def latest_of(history: DataFrame) -> DataFrame:
    """History rows on the newest rate date of the whole history (uncorrelated scalar subquery)."""
    newest = history.select(F.max("rate_date")).scalar()
    return history.filter(F.col("rate_date") == newest)


def latest_history_rows(feed: DataFrame, codes: Sequence[str] = DEFAULT_CODES) -> DataFrame:
    """The history rows on the newest rate date, from the landed documents in one aggregation.

    Per code, ``max_by`` over (rate_date, landed_at, doc_id) picks the winning
    document of the code's newest date; codes whose newest date is the overall
    newest are kept.  The last step sees at most one row per code.
    """
    payload = F.struct(*[F.col(c) for c in HISTORY_COLUMNS if c != "char_code"])
    best = (rate_rows(feed, codes).groupBy("char_code")
            .agg(F.max_by(payload, F.struct("rate_date", "landed_at", "doc_id")).alias("p"))
            .select("char_code", "p.*"))
    newest = F.max("rate_date").over(Window.partitionBy())
    return best.withColumn("_newest", newest).filter(F.col("rate_date") == F.col("_newest")).select(*HISTORY_COLUMNS)


def latest_rates(spark: SparkSession, source_dir: str, codes: Sequence[str] = DEFAULT_CODES) -> DataFrame:
    return latest_history_rows(read_input(spark, source_dir, "rate_feed"), codes)


def parse_rate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every entry of every well-formed document, one row per document and currency."""
    docs = parse_documents(read_input(spark, source_dir, "rate_feed")).filter(
        ~F.col("malformed") & F.col("rate_date").isNotNull() & F.col("entries").isNotNull())
    return (docs.select("doc_id", "landed_at", "rate_date", F.explode("entries").alias("code", "e"))
            .select("doc_id", "landed_at", F.col("e.CharCode").alias("char_code"),
                    F.col("e.Nominal").alias("nominal"), F.col("e.Value").alias("value"),
                    F.col("e.Previous").alias("previous"), "rate_date"))


def bad_rate_documents(spark: SparkSession, source_dir: str,
                       codes: Sequence[str] = DEFAULT_CODES) -> DataFrame:
    return reject_reasons(read_input(spark, source_dir, "rate_feed"), codes)


def usd_rate_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Day-to-day movement of the stored USD rate and the gap since the previous rate date.

    The window is partitioned by currency code; the history holds one row per
    calendar day, so each partition stays small whatever the transaction volume.
    """
    history = rate_history(read_input(spark, source_dir, "rate_feed"), ["USD"])
    w = Window.partitionBy("char_code").orderBy("rate_date")
    prior_value = F.lag("value").over(w)
    prior_date = F.lag("rate_date").over(w)
    return history.select(
        "rate_date", "value", prior_value.alias("prior_value"),
        (F.col("value") - prior_value).cast("decimal(13,4)").alias("change"),
        F.datediff("rate_date", prior_date).alias("gap_days"),
    )
