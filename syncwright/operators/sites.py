"""Service points and ATMs: key parsing, folding, matching, numbering, upserts.

Both catalogs write the one site table, keyed by ``CodigoPunto`` compared
ignoring case and trailing spaces. The sequential upsert has two properties
that let it run as set-based plans over every snapshot at once:

* A site's owner and number never change once written, and keys are never
  deleted, so whether a record updates or inserts depends only on whether its
  key is in the starting table or was touched by an earlier record.
* Each insert raises its owner's highest number by exactly one, so the k-th new
  site of an owner (in snapshot, then record order) gets ``base + k``, where
  ``base`` is the owner's highest readable number in the starting table, else
  ``owner * 10000``.

Updates then reduce to "values of the last record touching the key", which is a
``max_by`` aggregate, and numbering to a rank per owner, computed in buckets so
that an owner holding a large share of sites is spread over many tasks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from syncwright import schemas
from syncwright.functions.columns import INT32_MAX, lenient_int, match_key
from syncwright.operators.lookups import resolve_name
from syncwright.operators.ranking import bucketed_row_number
from syncwright.session import checkpointed

RANK_BUCKET = 4096


# ---------------------------------------------------------------- key parsing


def split_point_codes(df: DataFrame, code_col: str = "code") -> DataFrame:
    """Add ``owner`` and ``local_code`` from a point code ``<owner>-<local>``.

    With a dash: owner is the lenient integer of the text before the first dash
    (blank gives 0, non-numeric or oversized gives NULL) and the local code is
    the text after it. Without a dash: owner 0, local code the whole code.
    """
    code = F.col(code_col)
    dash = F.instr(code, "-")
    owner = (
        F.when(code.isNull(), F.lit(0))
        .when(dash > 0, lenient_int(F.substring(code, F.lit(1), dash - 1)))
        .otherwise(F.lit(0))
    )
    local = F.when(dash > 0, F.substring(code, dash + 1, F.lit(1 << 30))).otherwise(code)
    return df.withColumn("owner", owner.cast("int")).withColumn("local_code", local)


def resolve_atm_owners(df: DataFrame, code_col: str = "internal_code", client_col: str = "client_code") -> DataFrame:
    """Add ``owner``, ``local_code`` and ``no_owner`` for ATM records.

    The owner is the lenient integer of the client code, else of the text
    before the internal code's first dash, else 0. Without a usable client code
    and without a dash the upsert fails: owner and local code are NULL and
    ``no_owner`` is true.
    """
    code = F.col(code_col)
    dash = F.instr(code, "-")
    from_client = lenient_int(F.col(client_col))
    no_owner = from_client.isNull() & code.isNotNull() & (dash == 0)
    prefix = F.when(dash > 0, lenient_int(F.substring(code, F.lit(1), dash - 1)))
    owner = F.when(no_owner, F.lit(None)).otherwise(F.coalesce(from_client, prefix, F.lit(0)))
    local = F.when(no_owner, F.lit(None)).when(dash > 0, F.substring(code, dash + 1, F.lit(1 << 30))).otherwise(code)
    return (
        df.withColumn("owner", owner.cast("int"))
        .withColumn("local_code", local.cast("string"))
        .withColumn("no_owner", F.coalesce(no_owner, F.lit(False)))
    )


# ------------------------------------------------------------ target summaries


def site_high_water(sites: DataFrame) -> DataFrame:
    """Per owner: highest readable sequence number, rows, rows with a readable number."""
    n = lenient_int("CodPuntoInterno")
    return (
        sites.where(F.col("ClienteId").isNotNull())
        .groupBy("ClienteId")
        .agg(
            F.max(n).alias("high_water"),
            F.count(F.lit(1)).alias("sites"),
            F.count(n).alias("numbered"),
        )
    )


def site_keys(sites: DataFrame) -> DataFrame:
    """Match keys present in the site table, with how many rows carry each."""
    return (
        sites.where(F.col("CodigoPunto").isNotNull())
        .groupBy(match_key("CodigoPunto").alias("match_key"))
        .agg(F.count(F.lit(1)).alias("matched_sites"))
    )


# ----------------------------------------------------------------- touches


def point_touches(points: DataFrame, branches: DataFrame, cities: DataFrame) -> DataFrame:
    """Prepared point records as site touches, with branch and city resolved.

    ``branches`` and ``cities`` are lookup tables (``lookups.lookup_table``).
    """
    p = split_point_codes(points, "code")
    p = resolve_name(p, "branch", branches, "sucursal_id", schemas.DEFAULT_BRANCH)
    p = resolve_name(p, "branch", cities, "ciudad_id", schemas.DEFAULT_CITY)
    return p.select(
        F.lit("points").alias("entity"),
        "seq",
        "snapshot_id",
        "ord",
        "batch_no",
        "reason",
        "record",
        "code",
        match_key("code").alias("match_key"),
        "owner",
        "local_code",
        "name",
        "address",
        "sucursal_id",
        "ciudad_id",
    )


def atm_touches(atms: DataFrame) -> DataFrame:
    """Prepared ATM records as site touches."""
    a = resolve_atm_owners(atms, "internal_code", "client_code")
    return a.select(
        F.lit("atms").alias("entity"),
        "seq",
        "snapshot_id",
        "ord",
        "batch_no",
        "reason",
        "record",
        F.col("internal_code").alias("code"),
        match_key("internal_code").alias("match_key"),
        "owner",
        "local_code",
        "name",
        F.lit("ATM").alias("address"),
        F.lit(schemas.DEFAULT_BRANCH).alias("sucursal_id"),
        F.lit(schemas.DEFAULT_CITY).alias("ciudad_id"),
    )


# ------------------------------------------------------------------ effects


def _pos() -> Column:
    return F.struct("seq", "ord")


def fold_touches(touches: DataFrame, scope: list[str]) -> DataFrame:
    """Net effect of all touches of each key within ``scope``.

    Insert-only values come from the first touch; names from the last;
    address, branch and city from the last point touch (NULLs included).
    """
    first = F.struct(
        "seq", "ord", "entity", "snapshot_id", "batch_no", "code", "owner", "local_code"
    )
    point_pos = F.when(F.col("entity") == "points", _pos())
    return (
        touches.where(F.col("match_key").isNotNull())
        .groupBy(*scope, "match_key")
        .agg(
            F.min_by(first, _pos()).alias("first"),
            F.max(_pos()).alias("last"),
            F.max_by(F.col("name"), _pos()).alias("last_name"),
            F.max_by(F.struct("address", "sucursal_id", "ciudad_id"), point_pos).alias("last_point"),
            F.max(F.col("entity") == "atms").alias("any_atm"),
            F.count(F.lit(1)).alias("records"),
        )
    )


def key_presence(folded: DataFrame, sites: DataFrame) -> DataFrame:
    """Add ``matched_sites`` (0 when the key is new) to folded keys."""
    keys = site_keys(sites)
    return folded.join(keys, "match_key", "left").withColumn(
        "matched_sites", F.coalesce(F.col("matched_sites"), F.lit(0)).cast("long")
    )


def new_sites(folded_present: DataFrame, touches: DataFrame, scope: list[str]) -> DataFrame:
    """One row per site the touches insert: new keys and every NULL-key record.

    Columns: scope, seq, first_ord, entity, snapshot_id, batch_no, code,
    match_key, owner, local_code, last_name, last_point, any_atm.
    """
    keyed = folded_present.where(F.col("matched_sites") == 0).select(
        *[c for c in scope if c != "snapshot_id"],
        F.col("first.seq").alias("seq"),
        F.col("first.ord").alias("first_ord"),
        F.col("first.entity").alias("entity"),
        F.col("first.snapshot_id").alias("snapshot_id"),
        F.col("first.batch_no").alias("batch_no"),
        F.col("first.code").alias("code"),
        "match_key",
        F.col("first.owner").alias("owner"),
        F.col("first.local_code").alias("local_code"),
        "last_name",
        "last_point",
        "any_atm",
    )
    unkeyed = touches.where(F.col("match_key").isNull()).select(
        *[c for c in scope if c != "snapshot_id"],
        "seq",
        F.col("ord").alias("first_ord"),
        "entity",
        "snapshot_id",
        "batch_no",
        "code",
        "match_key",
        "owner",
        "local_code",
        F.col("name").alias("last_name"),
        F.when(F.col("entity") == "points", F.struct("address", "sucursal_id", "ciudad_id")).alias("last_point"),
        (F.col("entity") == "atms").alias("any_atm"),
    )
    return keyed.unionByName(unkeyed)


def number_new_sites(new: DataFrame, sites: DataFrame, scope: list[str]) -> DataFrame:
    """Add ``number`` (64-bit) to new sites: owner's base plus rank by (seq, first_ord).

    The base is the owner's highest readable number in ``sites``, else
    ``owner * 10000``. A NULL owner gives a NULL number.
    """
    hw = site_high_water(sites).select(F.col("ClienteId").alias("owner"), "high_water")
    owned = new.where(F.col("owner").isNotNull())
    ranked = bucketed_row_number(
        owned,
        scope + ["owner"],
        ["seq", "first_ord"],
        F.struct(F.col("seq"), F.floor(F.col("first_ord") / RANK_BUCKET)),
        "rank",
    )
    numbered = ranked.join(hw, "owner", "left").withColumn(
        "number",
        F.coalesce(F.col("high_water").cast("long"), F.col("owner").cast("long") * 10000) + F.col("rank"),
    )
    numbered = numbered.drop("high_water", "rank")
    orphans = new.where(F.col("owner").isNull()).withColumn("number", F.lit(None).cast("long"))
    return numbered.unionByName(orphans)


def scarce_owners(touches: DataFrame, sites: DataFrame) -> DataFrame:
    """Owners with more touches than numbers left, and their ``room``. Others can't run out,
    whichever of their touches insert a site; mostly there are none."""
    highest = site_high_water(sites).select(F.col("ClienteId").alias("owner"), "high_water")
    base = F.coalesce(F.col("high_water").cast("long"), F.col("owner").cast("long") * 10000)
    wanted = touches.where(F.col("owner").isNotNull()).groupBy("owner").count().join(highest, "owner", "left")
    return wanted.withColumn("room", F.greatest(INT32_MAX - base, F.lit(0))).where("count > room").select("owner", "room")


def scarce_inserts(touches: DataFrame, sites: DataFrame) -> DataFrame:
    """Touches that may insert a site of an owner who could run out of numbers, with ``room``,
    how many the owner has left: seq, entity, snapshot_id, ord, batch_no, match_key, owner, room."""
    columns = ["seq", "entity", "snapshot_id", "ord", "batch_no", "match_key", "owner"]
    scarce = touches.select(*columns).join(scarce_owners(touches, sites), "owner")
    return scarce.join(site_keys(sites), "match_key", "left_anti").select(*columns, "room")


def site_effects(touches: DataFrame, sites: DataFrame, scope: list[str]):
    """Folded keys (with presence in ``sites``) and numbered new sites.

    ``scope`` is ``[]`` for touches applied one after another across all
    snapshots, or ``["snapshot_id"]`` for each snapshot applied alone.
    """
    folded = key_presence(fold_touches(touches, scope), sites)
    new = number_new_sites(new_sites(folded, touches, scope), sites, scope)
    return folded, new


def overflowing(new: DataFrame) -> DataFrame:
    return new.where(F.col("number") > INT32_MAX)


def failing_inserts(touches: DataFrame, over: DataFrame, scope: list[str]) -> DataFrame:
    """Touches that fail since their owner has no number left for the new sites ``over``.

    Of a key these are its touches up to the first that names another owner: that one
    inserts the site instead, if its owner has a number.
    """
    full = over.where(F.col("match_key").isNotNull()).select(*scope, "match_key", F.col("owner").alias("_full"))
    tried = touches.join(full, [*scope, "match_key"])
    other = F.when(~F.col("owner").eqNullSafe(F.col("_full")), _pos())
    turn = tried.groupBy(*scope, "match_key").agg(F.min(other).alias("_turn"))
    keyed = tried.join(turn, [*scope, "match_key"]).where(F.col("_turn").isNull() | (_pos() < F.col("_turn")))
    rows = over.where(F.col("match_key").isNull()).select("entity", "snapshot_id", F.col("first_ord").alias("ord"))
    unkeyed = touches.join(rows, ["entity", "snapshot_id", "ord"], "left_semi")
    return keyed.select(*touches.columns).unionByName(unkeyed)


def settled_effects(touches: DataFrame, sites: DataFrame, scope: list[str]):
    """``site_effects`` where a record whose owner has no number left fails alone.

    Returns (kept touches, folded keys, numbered new sites, failed touches, new sites
    they would have made). A later record of a failed key may name another owner and use
    up that one's numbers, so failures are looked for until nothing overflows; each time every
    overflowing key moves on to its next owner or fails for good. Only codes that an owner
    short of numbers has touched take part in the search.
    """
    record, codes = ["entity", "snapshot_id", "ord"], [*scope, "match_key"]
    short = touches.join(scarce_owners(touches, sites), "owner", "left_semi").select(*touches.columns)
    tried = touches.join(short.where("match_key IS NOT NULL").select(*codes).distinct(), codes, "left_semi").select(*touches.columns)
    tried = checkpointed(tried.unionByName(short.where("match_key IS NULL")))
    failed, refused = tried.where(F.lit(False)), None
    while not tried.isEmpty():
        new = checkpointed(site_effects(tried, sites, scope)[1])
        over = overflowing(new)
        refused = over if refused is None else refused.unionByName(over)
        if over.isEmpty():
            break
        failing = checkpointed(failing_inserts(tried, over, scope))
        tried = checkpointed(tried.join(failing.select(record), record, "left_anti"))
        failed = failed.unionByName(failing)
    if refused is not None:
        touches = touches.join(failed.select(record), record, "left_anti")
    folded, new = site_effects(touches, sites, scope)
    return touches, folded, new, failed, new.where(F.lit(False)) if refused is None else refused


# ------------------------------------------------------------- table output


def _layout_value(marker, values: dict[str, Column], run_date: dt.date) -> Column:
    if isinstance(marker, str) and marker in values:
        return values[marker]
    if marker == "run_date":
        return F.lit(run_date)
    return F.lit(marker)


def inserted_rows(new: DataFrame, run_date: dt.date, extra: list[str] | None = None) -> DataFrame:
    """New sites widened to the 61-column layout with the insert defaults."""
    lp = F.col("last_point")
    values = {
        "code": F.col("code"),
        "number": F.col("number").cast("string"),
        "owner": F.col("owner"),
        "local_code": F.col("local_code"),
        "name": F.col("last_name"),
        "address": F.when(lp.isNotNull(), lp["address"]).otherwise(F.lit("ATM")),
        "branch": F.when(lp.isNotNull(), lp["sucursal_id"]).otherwise(F.lit(schemas.DEFAULT_BRANCH)),
        "city": F.when(lp.isNotNull(), lp["ciudad_id"]).otherwise(F.lit(schemas.DEFAULT_CITY)),
        "site_type": F.when(F.col("entity") == "points", F.lit(0)).otherwise(F.lit(1)),
    }
    cols = [
        _layout_value(marker, values, run_date).cast(kind).alias(name)
        for name, kind, marker in schemas.SITE_LAYOUT
    ]
    return new.select(*(extra or []), *cols)


def updated_rows(sites: DataFrame, folded: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Site rows with the effect of the folded keys that match them.

    Points overwrite the three names, address, branch and city; ATMs overwrite
    the names and set the state to 1. Everything else is kept. Site rows with a
    NULL code never match and pass through unchanged.
    """
    hits = folded.where(F.col("matched_sites") > 0).select(
        *(extra or []), "match_key", "last_name", "last_point", "any_atm", F.col("first.ord").alias("first_ord")
    )
    keyed = sites.where(F.col("CodigoPunto").isNotNull()).withColumn("match_key", match_key("CodigoPunto"))
    j = keyed.join(hits, "match_key", "left" if not extra else "inner")
    hit = F.col("first_ord").isNotNull()
    lp = F.col("last_point")
    changes = {
        "NombrePunto": F.when(hit, F.col("last_name")).otherwise(F.col("NombrePunto")),
        "NombreCorto": F.when(hit, F.col("last_name")).otherwise(F.col("NombreCorto")),
        "PuntoFacturacion": F.when(hit, F.col("last_name")).otherwise(F.col("PuntoFacturacion")),
        "Direccion": F.when(lp.isNotNull(), lp["address"]).otherwise(F.col("Direccion")),
        "SucursalId": F.when(lp.isNotNull(), lp["sucursal_id"]).otherwise(F.col("SucursalId")),
        "CiudadId": F.when(lp.isNotNull(), lp["ciudad_id"]).otherwise(F.col("CiudadId")),
        "Estado": F.when(F.coalesce(F.col("any_atm"), F.lit(False)), F.lit(1)).otherwise(F.col("Estado")),
    }
    cols = [changes.get(name, F.col(name)).cast(kind).alias(name) for name, kind, _ in schemas.SITE_LAYOUT]
    keep = [c for c in (extra or [])] + (["first_ord"] if extra else [])
    return j.select(*keep, *cols)


def apply_sites(sites: DataFrame, folded: DataFrame, new: DataFrame, run_date: dt.date) -> DataFrame:
    """The site table after all touches: untouched, updated and inserted rows."""
    unkeyed = sites.where(F.col("CodigoPunto").isNull()).select(*schemas.SITE_COLUMNS)
    updated = updated_rows(sites, folded)
    inserted = inserted_rows(new.where(~(F.col("number") > INT32_MAX) | F.col("number").isNull()), run_date)
    return unkeyed.unionByName(updated).unionByName(inserted)


def snapshot_site_changes(sites: DataFrame, folded: DataFrame, new: DataFrame, run_date: dt.date) -> DataFrame:
    """Per snapshot applied alone: every site it updates or inserts, with values after it."""
    report = [
        "CodigoPunto",
        "CodPuntoInterno",
        "ClienteId",
        "CodPuntoCliente",
        "NombrePunto",
        "Direccion",
        "SucursalId",
        "CiudadId",
        "TipoPunto",
        "Estado",
    ]
    upd = updated_rows(sites, folded, extra=["snapshot_id"]).select(
        "snapshot_id", "first_ord", F.lit("update").alias("action"), *report
    )
    ok = new.where(F.col("number").isNull() | (F.col("number") <= INT32_MAX))
    ins = inserted_rows(ok, run_date, extra=["snapshot_id", "first_ord"]).select(
        "snapshot_id", "first_ord", F.lit("insert").alias("action"), *report
    )
    return upd.unionByName(ins)
