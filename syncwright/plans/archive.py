"""Archive of landed catalogs: each record stored once for as long as it stays the same.

Catalogs arrive whole, so most of a snapshot repeats the one before. The archive keeps one
row for each unbroken run of snapshots that hold a record, with the record's position in
each; any snapshot can be restored from it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from syncwright import schemas
from syncwright.operators.lookups import checked_broadcast
from syncwright.operators.ranking import bucketed_row_number
from syncwright.operators.records import distinct_records
from syncwright.operators.sites import RANK_BUCKET
from syncwright.session import work_dir
from syncwright.sinks.versioned import write_version
from syncwright.sources.tables import read_feed

ARCHIVE_SCHEMA = (
    "entity string, source string, record string, copy long, first_snapshot_id long, last_snapshot_id long, ords array<long>"
)
SNAPSHOT_SCHEMA = "entity string, source string, taken_at timestamp, snapshot_id long"


def list_snapshots(feed: DataFrame, entity: str) -> DataFrame:
    """One row per snapshot of a feed: entity, source, taken_at and snapshot_id."""
    per = feed.groupBy("snapshot_id").agg(F.min("source").alias("source"), F.min("taken_at").alias("taken_at"))
    return per.select(F.lit(entity).alias("entity"), "source", "taken_at", "snapshot_id")


def numbered_snapshots(snapshots: DataFrame) -> DataFrame:
    """Add ``nth``, the place of each snapshot among those of its entity and source."""
    in_order = Window.partitionBy("entity", "source").orderBy("taken_at", "snapshot_id")
    return snapshots.withColumn("nth", F.row_number().over(in_order).cast("long"))


def archive_feed(feed: DataFrame, entity: str) -> DataFrame:
    """Rows of the archive for one feed; see ``archive_snapshots``.

    Records are compared through their SHA-256, so their texts are moved once for each
    distinct record, not once for each snapshot.
    """
    digest = F.unhex(F.sha2(F.col("record").cast("binary"), 256)).alias("digest")
    nth = checked_broadcast(numbered_snapshots(list_snapshots(feed, entity)).select("snapshot_id", F.col("source").alias("of"), "nth"))
    rows = distinct_records(feed.select("snapshot_id", "ord", digest)).join(nth, "snapshot_id")
    # Equal records of a snapshot are numbered by ord; one record may fill most of a snapshot.
    copies = bucketed_row_number(rows, ["snapshot_id", "digest"], ["ord"], F.floor(F.col("ord") / RANK_BUCKET), "copy")
    # Within an unbroken run the snapshot's place and the row's place rise together.
    held = Window.partitionBy("of", "digest", "copy").orderBy("nth")
    runs = copies.withColumn("run", F.col("nth") - F.row_number().over(held)).groupBy("of", "digest", "copy", "run").agg(
        F.min_by("snapshot_id", "nth").alias("first_snapshot_id"), F.max_by("snapshot_id", "nth").alias("last_snapshot_id"),
        F.array_sort(F.collect_list(F.struct("nth", "ord"))).alias("places"),
    )
    texts = feed.groupBy(digest).agg(F.first("record").alias("record"))
    return runs.join(texts, "digest").select(
        F.lit(entity).alias("entity"), F.col("of").alias("source"), "record", "copy", "first_snapshot_id", "last_snapshot_id",
        F.col("places.ord").alias("ords"),
    )


def restore_snapshot(archive: DataFrame, snapshots: DataFrame, entity: str, snapshot_id: int) -> DataFrame:
    """The distinct records of one snapshot, from the archive and the list of snapshots:
    snapshot_id, ord and record."""
    nth = numbered_snapshots(snapshots.where(F.col("entity") == entity))
    wanted = nth.where(F.col("snapshot_id") == snapshot_id).select(F.col("source").alias("of"), F.col("nth").alias("wanted"))
    # Places of this source's snapshots alone: one row for each.
    ends = checked_broadcast(nth.join(F.broadcast(wanted), F.col("source").eqNullSafe(F.col("of"))).select("snapshot_id", "nth", "wanted"))
    first = ends.select(F.col("snapshot_id").alias("first_snapshot_id"), F.col("nth").alias("begin"), "wanted")
    last = ends.select(F.col("snapshot_id").alias("last_snapshot_id"), F.col("nth").alias("end"))
    held = archive.where(F.col("entity") == entity).join(first, "first_snapshot_id").join(last, "last_snapshot_id")
    place = (F.col("wanted") - F.col("begin") + 1).cast("int")
    return held.where("wanted BETWEEN begin AND end").select(
        F.lit(snapshot_id).cast("long").alias("snapshot_id"), F.element_at("ords", place).alias("ord"), "record"
    )


def write_archive(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> dict[str, str]:
    """Write the archive and its list of snapshots as new tables; returns the path of each."""
    feeds = {e: read_feed(spark, tables_dir, e) for e in schemas.ENTITIES}
    tables = {"catalog_archive": archive_feed, "archived_snapshots": list_snapshots}
    return {
        name: write_version(reduce(DataFrame.unionByName, [make(f, e) for e, f in feeds.items()]), f"{work_dir(spark, out_dir)}/{name}")
        for name, make in tables.items()
    }


def archive_snapshots(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Archive all landed catalogs and read the archive back.

    One row per entity, source, record text, copy (equal records of a snapshot are numbered
    by ord) and unbroken run of consecutive snapshots that hold it: first_snapshot_id,
    last_snapshot_id and ords, its position in each snapshot of the run.
    """
    return spark.read.schema(ARCHIVE_SCHEMA).parquet(write_archive(spark, tables_dir, out_dir)["catalog_archive"])
