"""What changes when the target database starts to tell upper from lower case."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from syncwright import schemas
from syncwright.functions.columns import match_key
from syncwright.operators.lookups import lookup_table
from syncwright.plans.records import conformed
from syncwright.session import checkpointed
from syncwright.sources.tables import read_table


def sites_by_spelling(texts: DataFrame, sites: DataFrame) -> DataFrame:
    """For each of the codes ``texts`` (value): the sites it matches ignoring case and with case."""
    spelled = sites.where("CodigoPunto IS NOT NULL").groupBy(
        match_key("CodigoPunto").alias("key"), match_key("CodigoPunto", case_counts=True).alias("spelling")
    ).count()
    joined = texts.join(spelled, match_key("value") == F.col("key"), "left")
    same = F.col("spelling") == match_key("value", case_counts=True)
    total = lambda n: F.coalesce(F.sum(n), F.lit(0)).cast("long")
    return joined.groupBy("value").agg(total(F.col("count")).alias("ignoring_case"), total(F.when(same, F.col("count"))).alias("case_counts"))


def ids_by_spelling(texts: DataFrame, dim: DataFrame, name_col: str, default: int) -> DataFrame:
    """For each of the names ``texts`` (value): the id a lookup gives ignoring case and with case."""
    for column, exact in (("ignoring_case", False), ("case_counts", True)):
        table = lookup_table(dim, name_col, case_counts=exact).select(F.col("match_key").alias("_key"), F.col("id").alias("_id"))
        texts = texts.join(table, match_key("value", exact) == F.col("_key"), "left")
        texts = texts.withColumn(column, F.coalesce(F.col("_id"), F.lit(default)).cast("long")).drop("_key", "_id")
    return texts


def case_sensitivity_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records whose site match, branch, city or document type changes when case counts.

    Each record is judged alone against the tables as they are. Every distinct text is judged
    once; only texts whose results differ are joined back to the records that hold them.
    ``new_site`` marks records that update a site today and would insert another one.
    """
    points, atms = (checkpointed(conformed(spark, tables_dir, e)) for e in ("points", "atms"))
    clients = conformed(spark, tables_dir, "clients")

    def held(records: DataFrame, entity: str, aspect: str, text: str) -> DataFrame:
        return records.where(F.col(text).isNotNull()).select(
            F.lit(entity).alias("entity"), "snapshot_id", "ord", F.lit(aspect).alias("aspect"), F.col(text).alias("value")
        )

    def judged(records: DataFrame, judge, *args) -> DataFrame:
        results = judge(records.select("value").distinct(), *args).where("ignoring_case <> case_counts")
        return records.join(results, "value")

    codes = held(points, "points", "site", "code").unionByName(held(atms, "atms", "site", "internal_code"))
    branches, cities = (held(points, "points", aspect, "branch") for aspect in ("branch", "city"))
    kinds = held(clients, "clients", "document_type", "identification_type")
    kind = lambda exact: F.when(match_key("value", exact) == ("CC" if exact else "cc"), 2).otherwise(1).cast("long")
    found = reduce(DataFrame.unionByName, [
        judged(codes, sites_by_spelling, read_table(spark, tables_dir, "site_master")),
        judged(branches, ids_by_spelling, read_table(spark, tables_dir, "branch_dim"), "NombreSucursal", schemas.DEFAULT_BRANCH),
        judged(cities, ids_by_spelling, read_table(spark, tables_dir, "city_dim"), "NombreCiudad", schemas.DEFAULT_CITY),
        kinds.withColumn("ignoring_case", kind(False)).withColumn("case_counts", kind(True)).where("ignoring_case <> case_counts"),
    ])
    new_site: Column = (F.col("aspect") == "site") & (F.col("ignoring_case") > 0) & (F.col("case_counts") == 0)
    return found.select("entity", "snapshot_id", "ord", "aspect", "value", "ignoring_case", "case_counts", new_site.alias("new_site"))
