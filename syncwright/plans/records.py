"""Per-record views of the landed catalogs: what each step of the upsert sees.

Each function takes (spark, tables_dir) and returns a DataFrame; together they
expose every stage of the sync for inspection and testing: projection, width
conformance, reject reasons, key parsing, lookups, folding, numbering and
matching. Repeated landings of a record count once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from syncwright import schemas
from syncwright.functions.columns import lenient_int, match_key
from syncwright.operators import clients as CL
from syncwright.operators import records as R
from syncwright.operators import sites as S
from syncwright.operators.lookups import checked_broadcast, lookup_table, resolve_name
from syncwright.plans import sync as P
from syncwright.session import checkpointed
from syncwright.sources.tables import read_feed, read_table


def parsed(spark: SparkSession, tables_dir: str, entity: str) -> DataFrame:
    feed = read_feed(spark, tables_dir, entity).select("snapshot_id", "ord", "taken_at", "source", "record")
    return R.parse_records(R.distinct_records(feed), entity)


def projected(spark, tables_dir, entity) -> DataFrame:
    return R.project(parsed(spark, tables_dir, entity), entity)


def conformed(spark, tables_dir, entity) -> DataFrame:
    """Projected records cut to their widths. Client records holding a nested
    value are left out, since their bit conversion is undefined."""
    p = parsed(spark, tables_dir, entity)
    if entity == "clients":
        p = p.where(~R.nested_field(list(schemas.ENTITY_FIELDS[entity])))
    return R.conform(R.project(p, entity), entity)


# ------------------------------------------------------------- projections


def project_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Client upsert parameters as text; an absent is_active reads 'true'."""
    return projected(spark, tables_dir, "clients").drop("is_active_number")


def project_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return projected(spark, tables_dir, "points")


def project_atms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return projected(spark, tables_dir, "atms")


def conform_client_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Client fields cut to their widths, is_active as a bit, bad_bit flagged."""
    return conformed(spark, tables_dir, "clients")


def conform_point_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conformed(spark, tables_dir, "points")


def conform_atm_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conformed(spark, tables_dir, "atms")


def coerce_client_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Client codes and tax ids as lenient 32-bit integers."""
    c = conformed(spark, tables_dir, "clients")
    return c.select(
        "snapshot_id", "ord", lenient_int("client_code").alias("code_int"), lenient_int("tax_identification").alias("doc_int")
    )


def normalize_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    n = CL.normalize_clients(conformed(spark, tables_dir, "clients"))
    return n.select("snapshot_id", "ord", "tipo_documento", "code_int", "doc_int", "siglas", "tipo_cliente", "ciudad_defecto", "estado")


def split_point_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.split_point_codes(conformed(spark, tables_dir, "points")).select(
        "snapshot_id", "ord", "code", "owner", "local_code"
    )


def resolve_atm_owners(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.resolve_atm_owners(conformed(spark, tables_dir, "atms")).select(
        "snapshot_id", "ord", "internal_code", "owner", "local_code", "no_owner"
    )


def site_match_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct site code of feeds and target with its match key and spellings."""
    codes = (
        read_table(spark, tables_dir, "site_master").select(F.col("CodigoPunto").alias("code"))
        .unionByName(conformed(spark, tables_dir, "points").select("code"))
        .unionByName(conformed(spark, tables_dir, "atms").select(F.col("internal_code").alias("code")))
        .where(F.col("code").isNotNull())
        .distinct()
        .withColumn("match_key", match_key("code"))
    )
    spellings = codes.groupBy("match_key").agg(F.count(F.lit(1)).alias("spellings"))
    return codes.join(spellings, "match_key").select("code", "match_key", "spellings")


# ----------------------------------------------------------------- rejects


def _flags(spark, tables_dir, entity) -> DataFrame:
    return R.flag_rejects(parsed(spark, tables_dir, entity), entity)


def flag_client_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _flags(spark, tables_dir, "clients")


def _alone_site_touches(spark, tables_dir, entity) -> DataFrame:
    prepared = R.prepared_records(read_feed(spark, tables_dir, entity), entity).withColumn("seq", F.lit(0).cast("long"))
    if entity == "points":
        branches = checked_broadcast(lookup_table(read_table(spark, tables_dir, "branch_dim"), "NombreSucursal"))
        cities = checked_broadcast(lookup_table(read_table(spark, tables_dir, "city_dim"), "NombreCiudad"))
        return S.point_touches(prepared, branches, cities)
    return S.atm_touches(prepared)


def alone_effects(spark, tables_dir, entity):
    """Each snapshot applied alone to the site table, failing records skipped.

    Returns (touches, kept touches, folded keys, numbered new sites with those beyond the
    number range, overflow touches).
    """
    sites = read_table(spark, tables_dir, "site_master")
    # Parsed once; the fold, the numbering and the overflow check all reuse it.
    touches = checkpointed(_alone_site_touches(spark, tables_dir, entity))
    kept, folded, new, failed, refused = S.settled_effects(touches.where(F.col("reason").isNull()), sites, ["snapshot_id"])
    return touches, kept, folded, new.unionByName(refused), failed


def _site_flags(spark, tables_dir, entity) -> DataFrame:
    touches, _, _, _, over = alone_effects(spark, tables_dir, entity)
    o = over.select("snapshot_id", "ord", F.lit("code_overflow").alias("_over"))
    return touches.join(o, ["snapshot_id", "ord"], "left").select(
        "snapshot_id", "ord", F.coalesce(F.col("reason"), F.col("_over")).alias("reject_reason")
    )


def flag_point_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _site_flags(spark, tables_dir, "points")


def flag_atm_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _site_flags(spark, tables_dir, "atms")


def all_flags(spark, tables_dir, with_overflow: bool = True) -> DataFrame:
    """(entity, snapshot_id, ord, reject_reason) over the three feeds."""
    c = flag_client_rejects(spark, tables_dir).withColumn("entity", F.lit("clients"))
    if with_overflow:
        p = flag_point_rejects(spark, tables_dir).withColumn("entity", F.lit("points"))
        a = flag_atm_rejects(spark, tables_dir).withColumn("entity", F.lit("atms"))
    else:
        p = _flags(spark, tables_dir, "points").withColumn("entity", F.lit("points"))
        a = _flags(spark, tables_dir, "atms").withColumn("entity", F.lit("atms"))
    return c.unionByName(p).unionByName(a).select("entity", "snapshot_id", "ord", "reject_reason")


# ---------------------------------------------------------------- lookups


def branch_lookup_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One id per dimension and match key: the lowest Id among equal names."""
    b = lookup_table(read_table(spark, tables_dir, "branch_dim"), "NombreSucursal").withColumn("dimension", F.lit("branch"))
    c = lookup_table(read_table(spark, tables_dir, "city_dim"), "NombreCiudad").withColumn("dimension", F.lit("city"))
    return b.unionByName(c).select("dimension", "match_key", F.col("id").cast("int"), "names")


def lookup_branch(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = checked_broadcast(lookup_table(read_table(spark, tables_dir, "branch_dim"), "NombreSucursal"))
    p = conformed(spark, tables_dir, "points")
    return resolve_name(p, "branch", t, "sucursal_id", schemas.DEFAULT_BRANCH, "matched").select(
        "snapshot_id", "ord", "branch", "sucursal_id", "matched"
    )


def lookup_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = checked_broadcast(lookup_table(read_table(spark, tables_dir, "city_dim"), "NombreCiudad"))
    p = conformed(spark, tables_dir, "points")
    return resolve_name(p, "branch", t, "ciudad_id", schemas.DEFAULT_CITY, "matched").select(
        "snapshot_id", "ord", "branch", "ciudad_id", "matched"
    )


# ------------------------------------------------------------- site steps


def site_high_water(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.site_high_water(read_table(spark, tables_dir, "site_master"))


def _fold(spark, tables_dir, entity) -> DataFrame:
    p = parsed(spark, tables_dir, entity)
    ok = p.where(~F.coalesce(R.record_reason(entity).isin("bad_record", "bad_uuid"), F.lit(False)))
    c = R.conform(R.project(ok, entity), entity)
    code = "code" if entity == "points" else "internal_code"
    first = ["code"] if entity == "points" else ["internal_code", "client_code"]
    last = ["name", "address", "branch"] if entity == "points" else ["name"]
    pos = F.col("ord")
    agg = [
        F.min("ord").alias("first_ord"),
        F.max("ord").alias("last_ord"),
        F.count(F.lit(1)).alias("records"),
    ]
    agg += [F.min_by(F.col(f), pos).alias(f) for f in first]
    agg += [F.max_by(F.col(f), pos).alias(f) for f in last]
    return c.where(F.col(code).isNotNull()).groupBy("snapshot_id", match_key(code).alias("match_key")).agg(*agg)


def fold_point_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _fold(spark, tables_dir, "points").select(
        "snapshot_id", "match_key", "first_ord", "last_ord", "records", "code", "name", "address", "branch"
    )


def fold_atm_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _fold(spark, tables_dir, "atms").select(
        "snapshot_id", "match_key", "first_ord", "last_ord", "records", "internal_code", "name", "client_code"
    )


def allocate_site_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numbers of the new points of each snapshot applied alone; beyond 32 bits marks overflow."""
    _, _, _, new, _ = alone_effects(spark, tables_dir, "points")
    return new.select("snapshot_id", F.col("first_ord").alias("ord"), "code", "owner", "number")


def match_sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each point and ATM record hits a site of the starting table."""
    keys = S.site_keys(read_table(spark, tables_dir, "site_master"))
    p = conformed(spark, tables_dir, "points").select(F.lit("points").alias("entity"), "snapshot_id", "ord", "code")
    a = conformed(spark, tables_dir, "atms").select(F.lit("atms").alias("entity"), "snapshot_id", "ord", F.col("internal_code").alias("code"))
    recs = p.unionByName(a).withColumn("match_key", match_key("code"))
    j = recs.join(keys, "match_key", "left")
    n = F.coalesce(F.col("matched_sites"), F.lit(0)).cast("long")
    return j.select("entity", "snapshot_id", "ord", "code", n.alias("matched_sites"), (n > 0).alias("matched"))


def upsert_points(spark: SparkSession, tables_dir: str, run_date: dt.date | None = None) -> DataFrame:
    """What each point snapshot would do applied alone: sites updated or inserted, with values."""
    sites = read_table(spark, tables_dir, "site_master")
    _, _, folded, new, _ = alone_effects(spark, tables_dir, "points")
    return S.snapshot_site_changes(sites, folded, new, run_date or dt.date.today())


def upsert_atms(spark: SparkSession, tables_dir: str, run_date: dt.date | None = None) -> DataFrame:
    """What each ATM snapshot would do applied alone: sites renamed and reactivated, or ATMs inserted."""
    sites = read_table(spark, tables_dir, "site_master")
    _, _, folded, new, _ = alone_effects(spark, tables_dir, "atms")
    return S.snapshot_site_changes(sites, folded, new, run_date or dt.date.today())


# ------------------------------------------------------------ client steps


def match_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    n = CL.normalize_clients(conformed(spark, tables_dir, "clients"))
    return CL.match_clients(n, read_table(spark, tables_dir, "client_master")).select(
        "snapshot_id", "ord", "target_id", "matched_by"
    )


def _clients_touched_alone(spark, tables_dir) -> DataFrame:
    clients = read_table(spark, tables_dir, "client_master")
    prepared = R.prepared_records(read_feed(spark, tables_dir, "clients"), "clients").withColumn("seq", F.lit(0).cast("long"))
    recs = P.client_records(prepared, "snapshot")
    kept = recs.where(F.col("reason").isNull())
    touched = checkpointed(CL.apply_clients(CL.client_touches(kept, clients), clients))
    floors = P.generated_id_floors(recs, clients, "snapshot")
    return CL.assign_generated_ids(touched, floors)


def upsert_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each client snapshot would do applied alone: clients updated or inserted, with values."""
    r = _clients_touched_alone(spark, tables_dir)
    return r.select(F.col("scope_id").alias("snapshot_id"), "action", *schemas.CLIENT_COLUMNS)


def allocate_client_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Id of every client each snapshot inserts: its positive code or a fresh Id."""
    r = _clients_touched_alone(spark, tables_dir).where(F.col("action") == "insert")
    return r.select(F.col("scope_id").alias("snapshot_id"), F.col("first_ord").alias("ord"), F.col("Id").alias("new_id"), "generated")


def client_match_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per snapshot, records and clients that can affect each other's matching."""
    clients = read_table(spark, tables_dir, "client_master")
    n = CL.normalize_clients(conformed(spark, tables_dir, "clients")).withColumn("scope_id", F.col("snapshot_id"))
    linked = n.where(F.col("code_int").isNotNull() | F.col("doc_int").isNotNull())
    edges = CL.record_edges(linked)
    nodes = edges.select("scope_id", F.col("a").alias("node")).unionByName(edges.select("scope_id", F.col("b").alias("node"))).distinct()
    labels = CL.scoped_components(edges.unionByName(CL.client_edges(clients, nodes)))
    rec_node = F.coalesce((F.col("code_int").cast("long") * 2), (F.col("doc_int").cast("long") * 2 + 1))
    rec = n.withColumn("node", rec_node).join(labels, ["scope_id", "node"], "left").withColumn(
        "label", F.coalesce(F.col("label").cast("string"), F.concat(F.lit("r"), F.col("ord").cast("string")))
    )
    sizes = rec.groupBy("scope_id", "label").agg(F.min("ord").alias("component"), F.count(F.lit(1)).alias("size"))
    cl_nodes = clients.select((F.col("Id") * 2).cast("long").alias("node"))
    cl_count = cl_nodes.join(labels, "node").groupBy("scope_id", F.col("label").cast("string").alias("label")).agg(
        F.count(F.lit(1)).alias("clients")
    )
    return rec.join(sizes, ["scope_id", "label"]).join(cl_count, ["scope_id", "label"], "left").select(
        "snapshot_id", "ord", "component", "size", F.coalesce(F.col("clients"), F.lit(0)).cast("long").alias("clients")
    )


# --------------------------------------------------------- batches, commits


def _distinct_positions(spark, tables_dir) -> DataFrame:
    parts = [
        read_feed(spark, tables_dir, e).select(F.lit(e).alias("entity"), "snapshot_id", "ord")
        for e in schemas.ENTITIES
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2]).distinct()


def assign_batches(spark: SparkSession, tables_dir: str, size: int = schemas.DEFAULT_BATCH_SIZE) -> DataFrame:
    return _distinct_positions(spark, tables_dir).withColumn("batch_no", R.batch_number("ord", size))


def committed_rows(spark: SparkSession, tables_dir: str, mode: str = "abort") -> DataFrame:
    """Which records a sync keeps: abort cuts from the first failing batch, quarantine drops failures alone."""
    f = all_flags(spark, tables_dir).withColumn("batch_no", R.batch_number("ord"))
    if mode == "quarantine":
        return f.select("entity", "snapshot_id", "ord", F.col("reject_reason").isNull().alias("committed"))
    cut = f.where(F.col("reject_reason").isNotNull()).groupBy("entity", "snapshot_id").agg(F.min("batch_no").alias("cut"))
    j = f.join(cut, ["entity", "snapshot_id"], "left")
    return j.select(
        "entity", "snapshot_id", "ord", (F.col("cut").isNull() | (F.col("batch_no") < F.col("cut"))).alias("committed")
    )


def load_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per snapshot and batch: records, target-independent rejects, committed in abort mode."""
    f = all_flags(spark, tables_dir, with_overflow=False).withColumn("batch_no", R.batch_number("ord"))
    per_batch = f.groupBy("entity", "snapshot_id", "batch_no").agg(
        F.count(F.lit(1)).alias("records"), F.count("reject_reason").alias("rejected")
    )
    # The batches tell which were stopped, so the records are parsed only once.
    so_far = Window.partitionBy("entity", "snapshot_id").orderBy("batch_no")
    return per_batch.select(
        "entity", "snapshot_id", "batch_no", "records", "rejected", (F.sum("rejected").over(so_far) == 0).alias("committed")
    )


def reject_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    f = all_flags(spark, tables_dir).where(F.col("reject_reason").isNotNull())
    return f.groupBy("entity", "snapshot_id", "reject_reason").agg(
        F.count("ord").alias("records"), F.min("ord").alias("first_ord")
    )

