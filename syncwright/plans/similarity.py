"""Probable duplicates and a branch-name classifier.

Candidates are found by blocking on a normalised text key, never by comparing
all pairs: records sharing a block key form one cluster, reported one row per
member with the cluster's size, so output grows with the members, not with
their pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from syncwright import schemas
from syncwright.functions.columns import lenient_int, match_key
from syncwright.operators.lookups import checked_broadcast, lookup_table, resolve_name
from syncwright.plans.records import conformed
from syncwright.sources.tables import read_table

# Accented letters and their plain forms, for accent-insensitive keys.
ACCENTED = "áàäâãéèëêíìïîóòöôõúùüûñçÁÀÄÂÃÉÈËÊÍÌÏÎÓÒÖÔÕÚÙÜÛÑÇ"
PLAIN = "aaaaaeeeeiiiiooooouuuuncAAAAAEEEEIIIIOOOOOUUUUNC"
# Legal-form words dropped from business names before comparing them.
LEGAL_FORMS = ["sa", "sas", "ltda", "eu", "s", "a", "cia", "y"]


def plain_text(c: Column) -> Column:
    """Lower case, accents removed, punctuation to spaces, spaces collapsed."""
    t = F.lower(F.translate(c, ACCENTED, PLAIN))
    t = F.regexp_replace(t, r"[^a-z0-9 ]", " ")
    return F.trim(F.regexp_replace(t, r"\s+", " "))


def business_key(c: Column) -> Column:
    words = F.split(plain_text(c), " ")
    kept = F.filter(words, lambda w: ~w.isin(*LEGAL_FORMS) & (F.length(w) > 0))
    return F.array_join(kept, " ")


def near_duplicate_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clients of the table and of all feed records that share a business name
    under different codes or documents.

    Output: cluster (block key), origin (table|feed), client code or Id,
    document, name, members (distinct codes in the cluster, where records without
    a code count as one more), documents (distinct documents).
    """
    table = read_table(spark, tables_dir, "client_master").select(
        F.lit("table").alias("origin"), F.col("Id").cast("string").alias("code"),
        F.col("NumeroDocumento").cast("long").alias("document"), F.col("RazonSocial").alias("name"),
    )
    feed = conformed(spark, tables_dir, "clients")
    feed_rows = feed.select(
        F.lit("feed").alias("origin"), F.coalesce(lenient_int("client_code").cast("string"), F.col("client_code")).alias("code"),
        lenient_int("tax_identification").cast("long").alias("document"), F.col("business_name").alias("name"),
    )
    rows = table.unionByName(feed_rows).withColumn("cluster", business_key(F.col("name"))).where(F.length("cluster") > 0)
    rows = rows.distinct()
    stats = rows.groupBy("cluster").agg(
        F.countDistinct(F.coalesce("code", F.lit(""))).alias("members"), F.countDistinct("document").alias("documents")
    )
    out = rows.join(stats, "cluster").where((F.col("members") >= 2) | (F.col("documents") >= 2))
    return out.select("cluster", "origin", "code", "document", "name", "members", "documents")


def near_duplicate_sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Service points of one owner recorded under different codes with the same
    normalised name and address, in the table and in the latest point records."""
    sites = read_table(spark, tables_dir, "site_master").where(F.col("TipoPunto") == 0).select(
        F.lit("table").alias("origin"), "CodigoPunto", F.col("ClienteId").alias("owner"),
        F.col("NombrePunto").alias("name"), F.col("Direccion").alias("address"),
    )
    from syncwright.operators.sites import split_point_codes

    p = split_point_codes(conformed(spark, tables_dir, "points")).where(F.col("code").isNotNull())
    latest = p.groupBy(match_key("code").alias("k")).agg(
        F.max_by(F.struct("code", "owner", "name", "address"), F.struct("snapshot_id", "ord")).alias("v")
    )
    feed = latest.select(
        F.lit("feed").alias("origin"), F.col("v.code").alias("CodigoPunto"), F.col("v.owner").alias("owner"),
        F.col("v.name").alias("name"), F.col("v.address").alias("address"),
    )
    rows = sites.unionByName(feed).where(F.col("owner").isNotNull())
    rows = rows.withColumn("name_key", plain_text(F.col("name"))).withColumn("address_key", plain_text(F.col("address")))
    rows = rows.where(F.length("name_key") > 0).withColumn("code_key", match_key("CodigoPunto"))
    stats = rows.groupBy("owner", "name_key", "address_key").agg(F.countDistinct("code_key").alias("codes"))
    out = rows.join(stats, ["owner", "name_key", "address_key"]).where(F.col("codes") >= 2)
    return out.select("owner", "name_key", "address_key", "origin", "CodigoPunto", "name", "address", "codes")


def branch_text_key(c: Column) -> Column:
    return plain_text(c)


def train_branch_classifier(labelled: DataFrame) -> DataFrame:
    """From (branch text, branch id) examples, the most frequent id per normalised
    text key, with its support and share. Ties go to the lowest id."""
    counts = labelled.groupBy(branch_text_key(F.col("branch")).alias("text_key"), "label").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("text_key").orderBy(F.desc("n"), "label")
    totals = counts.groupBy("text_key").agg(F.sum("n").alias("support"))
    best = counts.withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r")
    return best.join(totals, "text_key").select(
        "text_key", F.col("label").alias("predicted_id"), "support", (F.col("n") / F.col("support")).alias("confidence")
    )


def branch_name_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict branch ids for point records whose branch text matched no branch.

    Trained on records whose branch matched exactly, plus unmatched records of
    existing sites labelled with the site's stored branch. Output one row per
    distinct unmatched text: predicted id (NULL when the key was never seen),
    support and confidence.
    """
    branches = checked_broadcast(lookup_table(read_table(spark, tables_dir, "branch_dim"), "NombreSucursal"))
    p = conformed(spark, tables_dir, "points").where(F.col("branch").isNotNull())
    p = resolve_name(p, "branch", branches, "sucursal_id", schemas.DEFAULT_BRANCH, "matched")
    exact = p.where("matched").select("branch", F.col("sucursal_id").alias("label"))
    sites = read_table(spark, tables_dir, "site_master").where(F.col("SucursalId").isNotNull() & (F.col("SucursalId") != 1)).select(
        match_key("CodigoPunto").alias("k"), F.col("SucursalId").alias("label")
    )
    from_sites = p.where(~F.col("matched")).join(sites, match_key("code") == sites["k"]).select("branch", "label")
    model = train_branch_classifier(exact.unionByName(from_sites))
    unmatched = p.where(~F.col("matched")).groupBy("branch").agg(F.count(F.lit(1)).alias("records"))
    return unmatched.join(model, branch_text_key(F.col("branch")) == model["text_key"], "left").select(
        "branch", "records", "predicted_id", F.coalesce("support", F.lit(0)).alias("support"), "confidence"
    )
