"""Reports over the feeds and the target tables: data-quality findings, change
histories, and summaries that explain what a sync will do or did.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from syncwright import schemas
from syncwright.functions.columns import INT32_MAX, cut, lenient_int, mask_sensitive, masked_value_count, match_key
from syncwright.operators import records as R
from syncwright.operators import sites as S
from syncwright.operators.lookups import checked_broadcast, lookup_table, resolve_name
from syncwright.plans.records import conformed, match_clients, parsed
from syncwright.session import work_dir
from syncwright.sinks.versioned import write_version
from syncwright.sources.tables import read_feed, read_table

KEY_FIELD = {"clients": "client_code", "points": "code", "atms": "internal_code"}


def feed_key(entity: str, col: Column | None = None) -> Column:
    """Match key of a record: site codes lower-cased without trailing spaces,
    client codes as lenient integers (as text)."""
    c = col if col is not None else F.col(KEY_FIELD[entity])
    if entity == "clients":
        return lenient_int(c).cast("string")
    return match_key(c)


def keyed_records(spark: SparkSession, tables_dir: str, entity: str) -> DataFrame:
    """JSON-object records of a feed with their conformed key text and match key."""
    p = R.project(parsed(spark, tables_dir, entity), entity)
    raw = cut(KEY_FIELD[entity], 50)
    fields = list(schemas.ENTITY_FIELDS[entity])
    return p.select("snapshot_id", "ord", *fields, raw.alias("raw_key"), feed_key(entity, raw).alias("key"))


def snapshot_order(spark: SparkSession, tables_dir: str, entity: str) -> DataFrame:
    """(snapshot_id, source, taken_at, idx, prev_snapshot_id, next_snapshot_id, next_taken_at, last_idx)."""
    meta = read_feed(spark, tables_dir, entity).groupBy("snapshot_id").agg(
        F.min("taken_at").alias("taken_at"), F.min("source").alias("source")
    )
    w = Window.partitionBy("source").orderBy("taken_at", "snapshot_id")
    return meta.select(
        "snapshot_id",
        "source",
        "taken_at",
        F.row_number().over(w).alias("idx"),
        F.lag("snapshot_id").over(w).alias("prev_snapshot_id"),
        F.lead("snapshot_id").over(w).alias("next_snapshot_id"),
        F.lead("taken_at").over(w).alias("next_taken_at"),
        F.count(F.lit(1)).over(Window.partitionBy("source")).alias("last_idx"),
    )


# ---------------------------------------------------------------- feed quality


def duplicate_feed_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys sent by two or more records of one snapshot."""
    out = None
    for e in schemas.ENTITIES:
        k = keyed_records(spark, tables_dir, e).where(F.col("key").isNotNull())
        d = (
            k.groupBy("snapshot_id", "key")
            .agg(
                F.count(F.lit(1)).alias("records"),
                F.countDistinct("raw_key").alias("spellings"),
                F.min("ord").alias("first_ord"),
                F.max("ord").alias("last_ord"),
            )
            .where(F.col("records") >= 2)
            .withColumn("entity", F.lit(e))
        )
        out = d if out is None else out.unionByName(d)
    return out.select("entity", "snapshot_id", "key", "records", "spellings", "first_ord", "last_ord")


def reinserted_every_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loadable records that can never match and so insert a new row on every run."""
    out = None
    for e in schemas.ENTITIES:
        p = parsed(spark, tables_dir, e)
        ok = p.where(R.record_reason(e).isNull())
        raw = cut(KEY_FIELD[e], 50)
        if e == "clients":
            cond = lenient_int(raw).isNull()
            reason = F.lit("code_not_numeric")
        else:
            cond = raw.isNull()
            reason = F.lit("null_key")
        part = ok.where(cond).select(F.lit(e).alias("entity"), "snapshot_id", "ord", reason.alias("reason"), raw.alias("raw_key"))
        out = part if out is None else out.unionByName(part)
    return out


def unmatched_branch_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Branch texts that match no branch and fall back to the default."""
    branches = checked_broadcast(lookup_table(read_table(spark, tables_dir, "branch_dim"), "NombreSucursal"))
    cities = checked_broadcast(lookup_table(read_table(spark, tables_dir, "city_dim"), "NombreCiudad"))
    p = conformed(spark, tables_dir, "points").where(F.col("branch").isNotNull())
    p = resolve_name(p, "branch", branches, "_b", schemas.DEFAULT_BRANCH, "_bm")
    p = resolve_name(p.where(~F.col("_bm")), "branch", cities, "_c", schemas.DEFAULT_CITY, "_cm")
    return p.groupBy("branch").agg(
        F.count(F.lit(1)).alias("records"),
        F.countDistinct("snapshot_id").alias("snapshots"),
        F.max("_cm").alias("city_matched"),
    )


def late_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records whose first landing came after the next snapshot was taken."""
    out = None
    for e in schemas.ENTITIES:
        first = read_feed(spark, tables_dir, e).groupBy("snapshot_id", "ord").agg(F.min("landed_at").alias("landed_at"))
        order = snapshot_order(spark, tables_dir, e).select("snapshot_id", "next_taken_at")
        j = first.join(order, "snapshot_id").where(F.col("landed_at") > F.col("next_taken_at"))
        part = j.select(
            F.lit(e).alias("entity"),
            "snapshot_id",
            "ord",
            "landed_at",
            F.floor(F.unix_micros("landed_at") / 1e6 - F.unix_micros("next_taken_at") / 1e6).cast("long").alias("lateness_seconds"),
        )
        out = part if out is None else out.unionByName(part)
    return out


def catalog_size_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records, objects and keys per snapshot, with the change against the previous one."""
    out = None
    for e in schemas.ENTITIES:
        p = parsed(spark, tables_dir, e)
        raw = cut(KEY_FIELD[e], 50)
        sizes = p.groupBy("snapshot_id").agg(
            F.count(F.lit(1)).alias("records"),
            F.count(F.when(F.col("is_object"), 1)).alias("objects"),
            F.countDistinct(F.when(F.col("is_object"), feed_key(e, raw))).alias("keys"),
        )
        order = snapshot_order(spark, tables_dir, e)
        j = sizes.join(order, "snapshot_id")
        w = Window.partitionBy("source").orderBy("taken_at", "snapshot_id")
        prev = F.lag("records").over(w)
        part = j.select(
            F.lit(e).alias("entity"),
            "snapshot_id",
            "source",
            "taken_at",
            "records",
            "objects",
            "keys",
            (F.lit(100.0) * (F.col("records") - prev) / prev).alias("change_pct"),
        )
        out = part if out is None else out.unionByName(part)
    return out


def snapshot_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys added, removed or changed between consecutive snapshots of a source."""
    out = None
    for e in schemas.ENTITIES:
        fields = list(schemas.ENTITY_FIELDS[e])
        k = keyed_records(spark, tables_dir, e).where(F.col("key").isNotNull())
        last = k.groupBy("snapshot_id", "key").agg(F.max_by(F.struct(*fields), F.col("ord")).alias("v"))
        order = snapshot_order(spark, tables_dir, e)
        cur = last.join(order.select("snapshot_id", "prev_snapshot_id"), "snapshot_id").where(
            F.col("prev_snapshot_id").isNotNull()
        ).select("snapshot_id", "prev_snapshot_id", "key", F.col("v").alias("cur"))
        prev = last.join(order.select("snapshot_id", "next_snapshot_id"), "snapshot_id").where(
            F.col("next_snapshot_id").isNotNull()
        ).select(
            F.col("next_snapshot_id").alias("snapshot_id"), F.col("snapshot_id").alias("prev_snapshot_id"), "key", F.col("v").alias("old")
        )
        j = cur.join(prev, ["snapshot_id", "prev_snapshot_id", "key"], "full")
        change = (
            F.when(F.col("old").isNull(), F.lit("added"))
            .when(F.col("cur").isNull(), F.lit("removed"))
            .when(~F.col("cur").eqNullSafe(F.col("old")), F.lit("changed"))
        )
        part = j.select(F.lit(e).alias("entity"), "snapshot_id", "key", change.alias("change"), "prev_snapshot_id").where(
            F.col("change").isNotNull()
        )
        out = part if out is None else out.unionByName(part)
    return out


def site_name_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of consecutive point snapshots in which a key kept the same name."""
    k = keyed_records(spark, tables_dir, "points").where(F.col("key").isNotNull())
    names = k.groupBy("snapshot_id", "key").agg(F.max_by(F.col("name"), F.col("ord")).alias("name"))
    order = snapshot_order(spark, tables_dir, "points")
    j = names.join(order.select("snapshot_id", "source", "taken_at", "idx", "last_idx"), "snapshot_id")
    w = Window.partitionBy("source", "key").orderBy("idx")
    starts = (F.lag("idx").over(w).isNull()) | (F.lag("idx").over(w) != F.col("idx") - 1) | (
        ~F.lag("name").over(w).eqNullSafe(F.col("name"))
    )
    j = j.withColumn("_start", starts.cast("int")).withColumn("_next_idx", F.lead("idx").over(w))
    j = j.withColumn("_run", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    runs = j.groupBy("source", "key", "_run").agg(
        F.min_by(F.col("name"), F.col("idx")).alias("name"),
        F.min("taken_at").alias("valid_from"),
        F.max("idx").alias("_end"),
        F.max_by(F.col("_next_idx"), F.col("idx")).alias("_after"),
        F.max("last_idx").alias("_last"),
    )
    taken = order.select("source", F.col("idx").alias("_ti"), F.col("taken_at").alias("_tt"))
    r = runs.join(taken, (runs["source"] == taken["source"]) & (taken["_ti"] == runs["_end"] + 1), "left").drop(taken["source"])
    continued = F.col("_after") == F.col("_end") + 1
    return r.select(
        "source",
        "key",
        "name",
        "valid_from",
        F.when(continued, F.col("_tt")).alias("valid_to"),
        (~F.coalesce(continued, F.lit(False)) & (F.col("_end") < F.col("_last"))).alias("gone"),
    )


def client_status_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshots where a client's active flag changed, per source."""
    c = conformed(spark, tables_dir, "clients").where(~F.col("bad_bit"))
    c = c.withColumn("code_int", lenient_int("client_code")).where(F.col("code_int").isNotNull())
    per = c.groupBy("snapshot_id", "code_int").agg(F.max_by(F.col("is_active"), F.col("ord")).alias("is_active"))
    order = snapshot_order(spark, tables_dir, "clients").select("snapshot_id", "source", "taken_at")
    j = per.join(order, "snapshot_id")
    w = Window.partitionBy("source", "code_int").orderBy("taken_at", "snapshot_id")
    j = j.withColumn("_n", F.row_number().over(w)).withColumn("previous", F.lag("is_active").over(w))
    first = F.col("_n") == 1
    return j.where(first | ~F.col("is_active").eqNullSafe(F.col("previous"))).select(
        "source", "code_int", "snapshot_id", "taken_at", "is_active",
        F.when(~first, F.col("previous")).alias("previous"), first.alias("first"),
    )


# ---------------------------------------------------------------- target state


def site_number_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = read_table(spark, tables_dir, "site_master").withColumn("number", lenient_int("CodPuntoInterno"))
    s = s.where(F.col("ClienteId").isNotNull() & F.col("number").isNotNull())
    return (
        s.groupBy("number")
        .agg(
            F.countDistinct("ClienteId").alias("owners"),
            F.count(F.lit(1)).alias("sites"),
            F.min("ClienteId").alias("min_owner"),
            F.max("ClienteId").alias("max_owner"),
        )
        .where(F.col("owners") >= 2)
    )


def numbering_headroom(spark: SparkSession, tables_dir: str) -> DataFrame:
    hw = S.site_high_water(read_table(spark, tables_dir, "site_master")).where(
        F.col("high_water").isNotNull() & (F.col("ClienteId") >= 0)
    )
    end = F.col("ClienteId").cast("long") * 10000 + 9999
    head = end - F.col("high_water")
    risk = (F.col("ClienteId").cast("long") * 10000 + 1 > INT32_MAX) | (F.col("high_water").cast("long") + 1 > INT32_MAX)
    return hw.select("ClienteId", "high_water", end.alias("range_end"), head.alias("headroom"), (head < 0).alias("exceeded"), risk.alias("overflow_risk"))


def sites_without_client(spark: SparkSession, tables_dir: str) -> DataFrame:
    sites = read_table(spark, tables_dir, "site_master")
    p = S.split_point_codes(conformed(spark, tables_dir, "points")).select(F.lit("points").alias("entity"), "snapshot_id", "ord", "owner")
    a = S.resolve_atm_owners(conformed(spark, tables_dir, "atms")).select(F.lit("atms").alias("entity"), "snapshot_id", "ord", "owner")
    recs = p.unionByName(a).where(F.col("owner").isNotNull() & (F.col("owner") != 0)).groupBy(
        F.col("owner").cast("long").alias("owner")
    ).agg(F.count(F.lit(1)).alias("records"))
    site_owners = sites.where(F.col("ClienteId").isNotNull() & (F.col("ClienteId") != 0)).groupBy(
        F.col("ClienteId").cast("long").alias("owner")
    ).agg(F.count(F.lit(1)).alias("sites"))
    ids = read_table(spark, tables_dir, "client_master").select(F.col("Id").alias("owner"))
    owners = site_owners.join(recs, "owner", "full").join(ids, "owner", "left_anti")
    return owners.select(
        "owner", F.coalesce("sites", F.lit(0)).cast("long").alias("sites"), F.coalesce("records", F.lit(0)).cast("long").alias("records")
    )


def shared_client_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = read_table(spark, tables_dir, "client_master").where(F.col("NumeroDocumento").isNotNull())
    return (
        c.groupBy("NumeroDocumento")
        .agg(F.count(F.lit(1)).alias("clients"), F.min("Id").alias("chosen_id"), F.max("Id").alias("max_id"))
        .where(F.col("clients") >= 2)
    )


def stale_sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Target sites no landed snapshot mentions; syncs never delete them."""
    keys = (
        conformed(spark, tables_dir, "points").select(match_key("code").alias("match_key"))
        .unionByName(conformed(spark, tables_dir, "atms").select(match_key("internal_code").alias("match_key")))
        .where(F.col("match_key").isNotNull())
        .distinct()
    )
    s = read_table(spark, tables_dir, "site_master").where(F.col("CodigoPunto").isNotNull())
    return s.withColumn("match_key", match_key("CodigoPunto")).join(keys, "match_key", "left_anti").select(
        "CodigoPunto", "ClienteId", "TipoPunto", "Estado", "FechaIngreso"
    )


def owner_site_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = read_table(spark, tables_dir, "site_master")
    agg = s.groupBy("ClienteId").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("TipoPunto") == 0, 1)).alias("points"),
        F.count(F.when(F.col("TipoPunto") == 1, 1)).alias("atms"),
        F.count(F.when(F.col("Estado") == 1, 1)).alias("active"),
        F.count("FechaRetiro").alias("retired"),
    )
    ids = read_table(spark, tables_dir, "client_master").select(F.col("Id").alias("_id")).distinct()
    j = agg.join(ids, agg["ClienteId"].cast("long") == ids["_id"], "left")
    return j.select("ClienteId", "rows", "points", "atms", "active", "retired", F.col("_id").isNotNull().alias("is_client"))


# ----------------------------------------------------------- matching hazards


def atm_point_key_clashes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ATM records whose code hits a service point, which they rename and reactivate."""
    pts = read_table(spark, tables_dir, "site_master").where((F.col("TipoPunto") == 0) & F.col("CodigoPunto").isNotNull())
    first = pts.groupBy(match_key("CodigoPunto").alias("match_key")).agg(
        F.min_by(F.struct("CodigoPunto", "NombrePunto"), F.col("CodigoPunto")).alias("p")
    )
    a = conformed(spark, tables_dir, "atms").where(F.col("internal_code").isNotNull())
    j = a.join(first, match_key("internal_code") == first["match_key"])
    return j.select("snapshot_id", "ord", F.col("p.CodigoPunto").alias("point_code"), F.col("p.NombrePunto").alias("point_name"), F.col("name").alias("atm_name"))


def lookup_fallback_overwrites(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Point updates whose failed lookup would replace a real branch or city with the fallback."""
    branches = checked_broadcast(lookup_table(read_table(spark, tables_dir, "branch_dim"), "NombreSucursal"))
    cities = checked_broadcast(lookup_table(read_table(spark, tables_dir, "city_dim"), "NombreCiudad"))
    p = conformed(spark, tables_dir, "points").where(F.col("code").isNotNull())
    p = resolve_name(p, "branch", branches, "new_sucursal", schemas.DEFAULT_BRANCH, "_bm")
    p = resolve_name(p, "branch", cities, "new_ciudad", schemas.DEFAULT_CITY, "_cm")
    p = p.where(~F.col("_bm") | ~F.col("_cm"))
    s = read_table(spark, tables_dir, "site_master").where(F.col("CodigoPunto").isNotNull()).select(
        "CodigoPunto", match_key("CodigoPunto").alias("match_key"), F.col("SucursalId").alias("old_sucursal"), F.col("CiudadId").alias("old_ciudad")
    )
    j = p.join(s, match_key("code") == s["match_key"])
    hit = (~F.col("_bm") & ~F.col("old_sucursal").eqNullSafe(F.lit(schemas.DEFAULT_BRANCH))) | (
        ~F.col("_cm") & ~F.col("old_ciudad").eqNullSafe(F.lit(schemas.DEFAULT_CITY))
    )
    return j.where(hit).select("snapshot_id", "ord", "CodigoPunto", "old_sucursal", "new_sucursal", "old_ciudad", "new_ciudad")


def client_document_erasures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Client records that would overwrite a stored document with NULL or another number."""
    from syncwright.operators.clients import normalize_clients

    n = normalize_clients(conformed(spark, tables_dir, "clients")).select("snapshot_id", "ord", "doc_int")
    m = match_clients(spark, tables_dir).where(F.col("target_id").isNotNull())
    c = read_table(spark, tables_dir, "client_master").where(F.col("NumeroDocumento").isNotNull()).select(
        F.col("Id").alias("target_id"), F.col("NumeroDocumento").alias("old_document")
    )
    j = m.join(n, ["snapshot_id", "ord"]).join(c, "target_id")
    return j.where(~F.col("doc_int").eqNullSafe(F.col("old_document"))).select(
        "snapshot_id", "ord", "target_id", "old_document", F.col("doc_int").alias("new_document"),
        F.when(F.col("doc_int").isNull(), F.lit("erased")).otherwise(F.lit("replaced")).alias("kind"),
    )


# ----------------------------------------------------------------- estimates


def approx_distinct_keys(spark: SparkSession, tables_dir: str, rsd: float = 0.005) -> DataFrame:
    """HyperLogLog++ estimate of distinct keys per snapshot (partial aggregates merge across tasks)."""
    out = None
    for e in schemas.ENTITIES:
        # Records that are no objects have no key; a snapshot of nothing else has 0.
        p = parsed(spark, tables_dir, e)
        key = feed_key(e, cut(KEY_FIELD[e], 50))
        part = p.groupBy("snapshot_id").agg(F.approx_count_distinct(key, rsd).cast("double").alias("approx_keys")).withColumn("entity", F.lit(e))
        out = part if out is None else out.unionByName(part)
    return out.select("entity", "snapshot_id", "approx_keys")


def approx_top_owners(spark: SparkSession, tables_dir: str, min_share: float = 0.01) -> DataFrame:
    """Owners holding at least ``min_share`` of their entity's records.

    Counting per owner is a map-side-combined aggregate whose output has one
    row per owner, so the shares are exact at no extra cost.
    """
    p = S.split_point_codes(conformed(spark, tables_dir, "points")).select(F.lit("points").alias("entity"), "owner")
    a = S.resolve_atm_owners(conformed(spark, tables_dir, "atms")).select(F.lit("atms").alias("entity"), "owner")
    recs = p.unionByName(a)
    totals = recs.groupBy("entity").agg(F.count(F.lit(1)).alias("_total"))
    per = recs.where(F.col("owner").isNotNull()).groupBy("entity", "owner").agg(F.count(F.lit(1)).alias("_n"))
    j = per.join(totals, "entity").withColumn("share", F.col("_n") / F.col("_total"))
    return j.where(F.col("share") >= min_share).select("entity", "owner", "share")


# ------------------------------------------------------------------------ logs


def mask_sync_log(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the sync log with client codes and tax ids masked as a new table, and read it back."""
    log = read_table(spark, tables_dir, "sync_log")
    masked = log.select("log_id", "logged_at", "level", "logger", mask_sensitive("message").alias("message"))
    path = write_version(masked, f"{work_dir(spark, out_dir)}/masked_sync_log")
    return spark.read.schema(masked.schema).parquet(path)


def log_level_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    log = read_table(spark, tables_dir, "sync_log")
    return log.groupBy(F.date_trunc("hour", "logged_at").alias("hour"), "level", "logger").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(masked_value_count("message")).cast("long").alias("masked_values"),
        F.count(F.when(F.col("message").rlike("[\\r\\n]"), 1)).alias("multiline"),
    )
