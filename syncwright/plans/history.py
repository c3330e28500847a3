"""What a sync run did: outcomes of every batch, and every value it changed."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from syncwright import schemas
from syncwright.functions.columns import match_key
from syncwright.operators import clients as CL
from syncwright.operators import sites as S
from syncwright.plans import sync as P
from syncwright.session import checkpointed
from syncwright.sources.tables import read_feed, read_table

CLIENT_LOGGED = [c for c in schemas.CLIENT_COLUMNS if c != "Id"]
SITE_LOGGED = ["CodPuntoInterno", "ClienteId", "NombrePunto", "Direccion", "SucursalId", "CiudadId", "TipoPunto", "Estado"]


def _prepared(spark: SparkSession, tables_dir: str, installation: str) -> dict[str, DataFrame]:
    feeds = {e: read_feed(spark, tables_dir, e, installation) for e in schemas.ENTITIES}
    return {e: checkpointed(p) for e, p in P.prepare(feeds).items()}


def _site_touches(spark: SparkSession, tables_dir: str, prepared: dict[str, DataFrame]) -> DataFrame:
    sites = {e: prepared[e] for e in ("points", "atms")}
    return checkpointed(P.site_touches(sites, *(read_table(spark, tables_dir, t) for t in ("branch_dim", "city_dim"))))


def sync_report(spark: SparkSession, tables_dir: str, installation: str = "south") -> DataFrame:
    """What a run would load, reject and commit of every batch, in abort and in quarantine mode.

    Each mode starts from the stored site table of the installation. See ``sync.load_report``
    for the columns; runs that write tables write the same report beside them.
    """
    prepared = _prepared(spark, tables_dir, installation)
    touches = _site_touches(spark, tables_dir, prepared)
    sites = read_table(spark, tables_dir, "site_master", installation)
    record = ["entity", "snapshot_id", "ord", "batch_no", "reason"]
    loaded = reduce(DataFrame.unionByName, [p.select(*record) for p in prepared.values()])
    reports = []
    for mode in P.MODES:
        _, kept_sites, failed_sites = P.sync_sites(touches, sites, dt.date.today(), mode)
        kept_clients, failed_clients = P.kept_and_failed(prepared["clients"].select(*record), mode)
        kept = kept_sites.select(*record).unionByName(kept_clients)
        reports.append(P.load_report(loaded, kept, failed_sites.select(*record).unionByName(failed_clients), mode))
    return reports[0].unionByName(reports[1])


def _changes(rows: DataFrame, columns: list[str]) -> DataFrame:
    """One row per column whose value in the struct ``before`` differs from that in ``after``."""
    text = lambda struct, c: F.col(f"{struct}.{c}").cast("string")
    values = [F.struct(F.lit(c).alias("column_name"), text("before", c).alias("old_value"), text("after", c).alias("new_value")) for c in columns]
    each = rows.withColumn("value", F.explode(F.array(*values))).where("NOT (value.old_value <=> value.new_value)")
    return each.select("entity", "snapshot_id", "row_key", F.when(F.col("made"), "insert").otherwise("update").alias("action"), "value.*")


def client_value_changes(touches: DataFrame, clients: DataFrame) -> DataFrame:
    """Values of clients that each snapshot changes; ``touches`` comes from ``client_touches``.

    A client's values after a snapshot are those of its last record there, so there is one row
    per client and snapshot to compare with the one before.
    """
    values = {
        "NombreCliente": "commercial_name", "RazonSocial": "business_name", "SiglasCliente": "siglas", "TipoDocumento": "tipo_documento",
        "NumeroDocumento": "doc_int", "TipoCliente": "tipo_cliente", "Estado": "estado",
    }
    client = ["target_id", "target_made"]
    after = F.struct(*[F.col(source).alias(name) for name, source in values.items()])
    per = touches.groupBy(*client, "seq", "snapshot_id").agg(F.max_by(after, "ord").alias("after"))
    earlier = Window.partitionBy(*client).orderBy("seq")
    per = per.withColumn("previous", F.lag("after").over(earlier))
    stored = clients.select(F.col("Id").alias("target_id"), F.struct(*CLIENT_LOGGED).alias("stored"))
    rows = per.join(stored, "target_id", "left")
    made = F.col("stored").isNull() & F.col("previous").isNull()

    def struct(of: str) -> Column:
        # The city is set when a client is made and never changes.
        city = F.coalesce("stored.CiudadId", F.when(~made | F.lit(of == "after"), schemas.DEFAULT_CITY))
        old = lambda c: F.when(F.col("previous").isNotNull(), F.col(f"previous.{c}")).otherwise(F.col(f"stored.{c}"))
        return F.struct(*[(city if c == "CiudadId" else F.col(f"after.{c}") if of == "after" else old(c)).alias(c) for c in CLIENT_LOGGED])

    rows = rows.select(F.lit("clients").alias("entity"), "snapshot_id", F.col("target_id").cast("string").alias("row_key"), made.alias("made"), struct("before").alias("before"), struct("after").alias("after"))
    return _changes(rows, CLIENT_LOGGED)


def site_value_changes(kept: DataFrame, new: DataFrame, sites: DataFrame) -> DataFrame:
    """Values of sites that each snapshot changes, for the touches that take effect and the
    numbered new sites they make.

    Touches are folded to one row per site code and snapshot first; what an earlier snapshot
    left there comes from the rows before it, and from the stored or new site where there is none.
    """
    place = F.struct("address", "sucursal_id", "ciudad_id")
    position = F.struct("seq", "ord")
    per = kept.where("match_key IS NOT NULL").groupBy("match_key", "seq", "entity", "snapshot_id").agg(
        F.struct(F.max_by("name", "ord").alias("name")).alias("name"), F.max_by(F.when(F.col("entity") == "points", place), position).alias("place")
    )
    earlier = Window.partitionBy("match_key").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    per = per.select(
        "*", F.last("name").over(earlier).alias("old_name"), F.last("place", ignorenulls=True).over(earlier).alias("old_place"),
        F.coalesce(F.max(F.col("entity") == "atms").over(earlier), F.lit(False)).alias("was_atm"),
    )
    stored = sites.where("CodigoPunto IS NOT NULL").select(
        match_key("CodigoPunto").alias("match_key"), F.col("CodigoPunto").alias("row_key"), F.struct(*SITE_LOGGED).alias("site"), F.lit(None).cast("long").alias("made_in")
    )
    # A new site as an ATM record makes it; a point record brings its own place.
    fresh = F.struct(
        F.col("number").cast("string").alias("CodPuntoInterno"), F.col("owner").alias("ClienteId"), F.lit(None).cast("string").alias("NombrePunto"),
        F.lit("ATM").alias("Direccion"), F.lit(schemas.DEFAULT_BRANCH).alias("SucursalId"), F.lit(schemas.DEFAULT_CITY).alias("CiudadId"),
        F.when(F.col("entity") == "points", 0).otherwise(1).alias("TipoPunto"), F.lit(1).alias("Estado"),
    )
    made = new.select("*", F.col("code").alias("row_key"), fresh.alias("site"), F.col("seq").alias("made_in"))
    rows = per.join(stored.unionByName(made.where("match_key IS NOT NULL").select(*stored.columns)), "match_key")
    alone = made.where("match_key IS NULL").select(
        "match_key", "seq", "entity", "snapshot_id", "row_key", "site", "made_in", F.struct(F.col("last_name").alias("name")).alias("name"), F.col("last_point").alias("place")
    )
    rows = rows.unionByName(alone, allowMissingColumns=True)
    is_new = F.coalesce(F.col("made_in") == F.col("seq"), F.lit(False))

    def state(name: Column, place: Column, is_atm: Column) -> dict[str, Column]:
        at = {"Direccion": "address", "SucursalId": "sucursal_id", "CiudadId": "ciudad_id"}
        values = {c: F.col(f"site.{c}") for c in SITE_LOGGED}
        values |= {c: F.when(place.isNotNull(), place[source]).otherwise(values[c]) for c, source in at.items()}
        values["NombrePunto"] = F.when(name.isNotNull(), name["name"]).otherwise(values["NombrePunto"])
        return values | {"Estado": F.when(is_atm, 1).otherwise(values["Estado"])}

    before = state(F.col("old_name"), F.col("old_place"), F.coalesce("was_atm", F.lit(False)))
    after = state(F.col("name"), F.coalesce("place", "old_place"), F.coalesce("was_atm", F.lit(False)) | (F.col("entity") == "atms"))
    rows = rows.select(
        "entity", "snapshot_id", "row_key", is_new.alias("made"),
        F.struct(*[F.when(~is_new, v).alias(c) for c, v in before.items()]).alias("before"), F.struct(*[v.alias(c) for c, v in after.items()]).alias("after"),
    )
    return _changes(rows, SITE_LOGGED)


def sync_audit_trail(spark: SparkSession, tables_dir: str, installation: str = "south") -> DataFrame:
    """Every value that a quarantine-mode run changes in the client and site tables.

    One row per snapshot, table row and column whose value after the snapshot differs from the
    one before: entity, snapshot_id, row_key (site code or client Id; NULL for a client whose Id
    is generated), action (insert for rows the snapshot added), column_name, old_value and new_value.
    """
    prepared = _prepared(spark, tables_dir, installation)
    clients, sites = (read_table(spark, tables_dir, t, installation) for t in ("client_master", "site_master"))
    touches = _site_touches(spark, tables_dir, prepared).where("reason IS NULL")
    kept, _, new, _, _ = S.settled_effects(touches, sites, [])
    records = P.client_records(prepared["clients"].where("reason IS NULL"), "run")
    return client_value_changes(CL.client_touches(records, clients), clients).unionByName(site_value_changes(kept, new, sites))
