"""Landed records: de-duplication, projection, width conformance, reject reasons.

A landed row holds one catalog element as JSON text. Every field the upserts
take is read as text (numbers and booleans as their JSON text, nested values as
compact JSON) and, separately, as a JSON kind, which tells an absent key from an
explicit null and flags nested values. Both come from ``from_json`` on the JVM;
no Python runs per record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from syncwright import schemas
from syncwright.functions import columns as C

# Reasons a record makes the upsert fail, in the order they are checked.
REJECT_REASONS = ("bad_record", "bad_uuid", "bad_bit", "no_owner", "code_overflow")

_DIGITS = r"^[+-]?[0-9]+\z"


def distinct_records(feed: DataFrame) -> DataFrame:
    """One landed row per (snapshot_id, ord); repeated landings are copies."""
    return feed.dropDuplicates(["snapshot_id", "ord"])


def _struct_ddl(fields, kind: str) -> str:
    return "struct<" + ", ".join(f"`{f}` {kind}" for f in fields) + ">"


def parse_records(records: DataFrame, entity: str) -> DataFrame:
    """Add ``is_object``, one text column per field and one ``<field>_kind`` column.

    Keys match exactly (case counts); other keys are ignored. Kinds are
    object, array, null, string, number, boolean, or NULL when the key is absent.
    Fields of a record that is not a JSON object are NULL.
    """
    fields = list(schemas.ENTITY_FIELDS[entity])
    text = F.from_json(C.mark_numbers("record"), _struct_ddl(fields, "string"))
    kinds = F.from_json("record", _struct_ddl(fields, "variant"))
    is_object = F.json_object_keys("record").isNotNull()
    parsed = records.withColumn("is_object", is_object)
    parsed = parsed.withColumn("_t", F.when(F.col("is_object"), text)).withColumn("_v", F.when(F.col("is_object"), kinds))
    cols = [c for c in records.columns] + ["is_object"]
    out = [F.col(c) for c in cols]
    for f in fields:
        out.append(C.unmark_numbers(F.col("_t")[f]).alias(f))
        out.append(C.json_kind(F.col("_v")[f]).alias(f + "_kind"))
    return parsed.select(*out)


def nested_field(fields) -> Column:
    """True when any of the fields holds an object or a list."""
    cond = F.lit(False)
    for f in fields:
        cond = cond | F.coalesce(F.col(f + "_kind").isin("object", "array"), F.lit(False))
    return cond


def project(parsed: DataFrame, entity: str) -> DataFrame:
    """The upsert's parameters as text, for JSON-object records only.

    For clients an absent ``is_active`` reads as 'true'; an explicit null stays NULL, and
    ``is_active_number`` tells a JSON number from text.
    """
    fields = list(schemas.ENTITY_FIELDS[entity])
    out = [F.col("snapshot_id"), F.col("ord")]
    for f in fields:
        if entity == "clients" and f == "is_active":
            out += [_active().alias(f), _is_number().alias("is_active_number")]
        else:
            out.append(F.col(f))
    return parsed.where("is_object").select(*out)


def _active() -> Column:
    return F.when(F.col("is_active_kind").isNull(), F.lit("true")).otherwise(F.col("is_active"))


def _is_number() -> Column:
    return F.coalesce(F.col("is_active_kind") == "number", F.lit(False))


def bit_value(text: Column, is_number: Column) -> Column:
    """Conversion to a bit: the text true or false in any case, else by whether a number is
    zero. Text counts as a number when it is an optional sign and digits only."""
    low = F.lower(text)
    return (
        F.when(text.isNull(), F.lit(None).cast("boolean"))
        .when(low == "true", F.lit(True))
        .when(low == "false", F.lit(False))
        .when(is_number | text.rlike(_DIGITS), text.try_cast("double") != 0)
        .otherwise(F.lit(None).cast("boolean"))
    )


def bad_bit(text: Column, is_number: Column) -> Column:
    return text.isNotNull() & bit_value(text, is_number).isNull()


def conform(projected: DataFrame, entity: str) -> DataFrame:
    """Cut strings to their declared widths; clients also get ``is_active`` as a bit.

    Cutting is idempotent: a value within its width is unchanged.
    """
    widths = schemas.ENTITY_FIELDS[entity]
    out = []
    for c in projected.columns:
        if c == "is_active_number":
            continue
        w = widths.get(c)
        if w is not None:
            out.append(C.cut(c, w).alias(c))
        elif entity == "clients" and c == "is_active":
            out.append(bit_value(F.col(c), F.col("is_active_number")).alias("is_active"))
            out.append(bad_bit(F.col(c), F.col("is_active_number")).alias("bad_bit"))
        else:
            out.append(F.col(c))
    return projected.select(*out)


def record_reason(entity: str) -> Column:
    """Reject reason that depends on the record alone, first that applies, else NULL.

    Expects the columns of ``parse_records`` and, for ATMs, the conformed codes.
    ``code_overflow`` depends on the target and is decided by the site upsert.
    """
    fields = list(schemas.ENTITY_FIELDS[entity])
    reason = F.when(~F.col("is_object") | nested_field(fields), F.lit("bad_record")).when(
        F.col("id").isNotNull() & ~C.is_uuid(F.col("id")), F.lit("bad_uuid")
    )
    if entity == "clients":
        reason = reason.when(bad_bit(_active(), _is_number()), F.lit("bad_bit"))
    if entity == "atms":
        code = C.cut("internal_code", 50)
        owner_from_code = C.lenient_int(C.cut("client_code", 50))
        reason = reason.when(
            owner_from_code.isNull() & code.isNotNull() & (F.instr(code, "-") == 0), F.lit("no_owner")
        )
    return reason.otherwise(F.lit(None).cast("string"))


def flag_rejects(parsed: DataFrame, entity: str) -> DataFrame:
    """(snapshot_id, ord, reject_reason) for every record, reason NULL when it loads."""
    return parsed.select("snapshot_id", "ord", record_reason(entity).alias("reject_reason"))


def batch_number(ord_col: Column | str = "ord", size: int = schemas.DEFAULT_BATCH_SIZE) -> Column:
    """Commit batch of a record: consecutive groups of ``size`` positions from 1."""
    o = F.col(ord_col) if isinstance(ord_col, str) else ord_col
    return (F.floor(o / F.lit(size)) + F.lit(1)).cast("long")


def prepared_records(feed: DataFrame, entity: str, batch_size: int = schemas.DEFAULT_BATCH_SIZE) -> DataFrame:
    """Distinct landed records of one catalog, parsed, conformed and flagged.

    Columns: entity, snapshot_id, ord, taken_at, source, record, batch_no,
    is_object, reason (record-local reject reason or NULL) and the conformed
    fields (clients: is_active as boolean).
    """
    fields = list(schemas.ENTITY_FIELDS[entity])
    widths = schemas.ENTITY_FIELDS[entity]
    parsed = parse_records(
        distinct_records(feed.select("snapshot_id", "ord", "taken_at", "source", "record")), entity
    )
    out = [
        F.lit(entity).alias("entity"),
        "snapshot_id",
        "ord",
        "taken_at",
        "source",
        "record",
        batch_number("ord", batch_size).alias("batch_no"),
        "is_object",
        record_reason(entity).alias("reason"),
    ]
    for f in fields:
        w = widths[f]
        if w is not None:
            out.append(C.cut(f, w).alias(f))
        elif entity == "clients" and f == "is_active":
            out.append(bit_value(_active(), _is_number()).alias("is_active"))
        else:
            out.append(F.col(f))
    return parsed.select(*out)
