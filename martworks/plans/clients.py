"""Client file: cleaning, the clients table and contact-data checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martworks.functions import cleaning
from martworks.operators.components import connected_components
from martworks.sources.tables import append_table, read_input


def clean_clients(records: DataFrame) -> DataFrame:
    """One cleaned row per raw client record, in a single narrow projection (no shuffle).

    Titles leave the name, phones take the ``+1-AAA-BBB-CCCC`` layout and the
    address splits at its first line feed.  Repeated rows and reloaded ids stay.
    """
    return records.select(
        "client_id",
        cleaning.strip_titles("client_name").alias("client_name"),
        "client_email",
        cleaning.normalize_phone("client_phone").alias("client_phone"),
        cleaning.address_first_line("client_address").alias("client_address"),
        cleaning.address_rest("client_address").alias("client_address_opt"),
    )


def etl_clients(spark: SparkSession, source_dir: str, target_path: str | None = None) -> DataFrame:
    """Load the raw client file, clean it, and append it to the clients table at ``target_path``."""
    clients = clean_clients(read_input(spark, source_dir, "client_records"))
    return append_table(clients, target_path)


def clean_client_names(spark: SparkSession, source_dir: str) -> DataFrame:
    records = read_input(spark, source_dir, "client_records")
    return records.select("client_id", "client_name",
                          cleaning.strip_titles("client_name").alias("clean_name"))


def normalize_client_phones(spark: SparkSession, source_dir: str) -> DataFrame:
    records = read_input(spark, source_dir, "client_records")
    return records.select("client_id", "client_phone",
                          cleaning.normalize_phone("client_phone").alias("phone"))


def split_client_addresses(spark: SparkSession, source_dir: str) -> DataFrame:
    records = read_input(spark, source_dir, "client_records")
    return records.select(
        "client_id",
        cleaning.address_first_line("client_address").alias("client_address"),
        cleaning.address_rest("client_address").alias("client_address_opt"),
    )


def validate_client_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per raw record and contact-data problem: missing or malformed e-mail,
    missing or unrecognised phone, one-line address."""
    records = read_input(spark, source_dir, "client_records")
    email, phone, addr = F.col("client_email"), F.col("client_phone"), F.col("client_address")
    email_t = cleaning.strip_space(email)
    email_missing = email.isNull() | (email_t == "")
    at_parts = F.split(email_t, "@", -1)
    email_malformed = ~email_missing & (
        (F.size(at_parts) != 2)
        | (F.get(at_parts, 0) == "") | (F.get(at_parts, 1) == "")
        | email_t.rlike(r"\s"))
    phone_missing = phone.isNull() | (cleaning.strip_space(phone) == "")
    phone_unmatched = ~phone_missing & (cleaning.normalize_phone(phone) == phone)
    one_line = addr.isNotNull() & (F.instr(addr, "\n") == 0)

    def check(flag, name, value):
        return F.when(flag, F.struct(F.lit(name).alias("problem"), value.alias("value")))

    problems = F.array(
        check(email_missing, "email_missing", F.lit(None).cast("string")),
        check(email_malformed, "email_malformed", email),
        check(phone_missing, "phone_missing", F.lit(None).cast("string")),
        check(phone_unmatched, "phone_unmatched", phone),
        check(one_line, "address_one_line", addr),
    )
    return (records.select("client_id", F.filter(problems, lambda p: p.isNotNull()).alias("p"))
            .select("client_id", F.inline("p")))


def duplicate_client_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Client ids with more than one raw row: all rows and distinct versions of each.

    Two aggregations with map-side combine; a hot id never lands whole in one task.
    """
    records = read_input(spark, source_dir, "client_records")
    versions = (records.groupBy(*records.columns).agg(F.count(F.lit(1)).alias("n"))
                .groupBy("client_id")
                .agg(F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("n_versions")))
    return versions.filter(F.col("n_rows") > 1).select(
        "client_id", F.col("n_rows").cast("long"), F.col("n_versions").cast("long"))


def contact_links(records: DataFrame) -> DataFrame:
    """Edges between client ids sharing an e-mail key or a phone key.

    Each key links its clients to the smallest client id holding it (a star),
    so a key shared by many clients yields one edge per client, never all pairs.
    """
    keyed = records.select("client_id", F.inline(F.array(
        F.struct(F.lit("e").alias("kind"), cleaning.email_key("client_email").alias("k")),
        F.struct(F.lit("p").alias("kind"), cleaning.phone_key("client_phone").alias("k")),
    ))).filter(F.col("k").isNotNull()).distinct()
    hubs = keyed.groupBy("kind", "k").agg(F.min("client_id").alias("hub"))
    return keyed.join(hubs, ["kind", "k"]).select(F.col("client_id").alias("src"), F.col("hub").alias("dst"))


def client_contact_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clusters of client ids linked, transitively, by shared e-mail or phone keys.

    Every client id appears once; ids without shared keys form clusters of one.
    """
    records = read_input(spark, source_dir, "client_records")
    ids = records.select(F.col("client_id").alias("src"), F.col("client_id").alias("dst")).distinct()
    comps = connected_components(contact_links(records).unionByName(ids))
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return comps.join(sizes, "component").select(
        F.col("node").alias("client_id"), F.col("component").alias("cluster_id"), "cluster_size")
