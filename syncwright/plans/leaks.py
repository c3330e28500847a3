"""What masking leaves readable in the sync log.

Masking replaces values behind single-quoted keys. The same values also stand in JSON
bodies, URLs and free text, which it doesn't touch; this report finds them before a
masked log is shared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncwright.functions.columns import mask_sensitive
from syncwright.operators.lookups import checked_broadcast
from syncwright.plans.records import projected
from syncwright.sources.tables import read_table

#: Digits, perhaps with a dash and a check digit, that aren't all zeros.
_TAX_ID = r"^(?=[0-]*[1-9]|[0-9]*[1-9][0-9]*(-|\z))([0-9]+)(-[0-9])?\z"
#: A quoted key client_code, a colon, any white space, then a quoted text or a bare whole number.
_CLIENT_CODE = r"""(?:'(?i:client_code)'|"(?i:client_code)"):(?U:\s)*('[^']+'|"[^"]+"|[+-]?[0-9]++(?![.][0-9]|[A-Za-z0-9_]))"""
_MASK = "***MASKED***"


def known_tax_ids(clients: DataFrame, records: DataFrame) -> DataFrame:
    """Distinct tax ids, as digits, of the client table and of client records.

    A record's text counts if it is digits only, or digits with a dash and one check digit,
    which is left off. Texts of zeros only are placeholders, not ids.
    """
    stored = clients.where("NumeroDocumento > 0").select(F.col("NumeroDocumento").cast("string").alias("value"))
    sent = records.select(F.regexp_extract(F.trim("tax_identification"), r"^([0-9]+)(-[0-9])?\z", 1).alias("value"))
    return stored.unionByName(sent.where(F.col("value").rlike("[1-9]"))).distinct()


def readable_values(log: DataFrame, tax_ids: DataFrame) -> DataFrame:
    """Tax ids and client codes that masking leaves in ``log`` (log_id, message):
    log_id, field, value and occurrences."""
    masked = log.select("log_id", mask_sensitive("message").alias("message"))

    def found(field: str, pattern: str, group: int) -> DataFrame:
        values = masked.select("log_id", F.explode(F.regexp_extract_all("message", F.lit(pattern), F.lit(group))).alias("value"))
        return values.select("log_id", F.lit(field).alias("field"), "value")

    ids = found("tax_identification", "[0-9]+", 0).join(checked_broadcast(tax_ids), "value", "left_semi")
    codes = found("client_code", _CLIENT_CODE, 1).withColumn("value", F.regexp_replace("value", r"^['\"]|['\"]\z", ""))
    leaks = ids.select("log_id", "field", "value").unionByName(codes.where(F.col("value") != _MASK))
    return leaks.groupBy("log_id", "field", "value").agg(F.count(F.lit(1)).alias("occurrences"))


def masking_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every known tax id and every client code that is still readable in the masked sync log."""
    known = known_tax_ids(read_table(spark, tables_dir, "client_master"), projected(spark, tables_dir, "clients"))
    return readable_values(read_table(spark, tables_dir, "sync_log"), known)
