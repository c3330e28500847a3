"""Streaming jobs over a folder of landed feed files.

``sync_stream`` keeps the client and site tables current. Snapshots are applied whole and in
the order in which they were taken, yet some of a snapshot's rows can land after later
snapshots. So each micro-batch goes back to the newest written site table that holds no
snapshot as late as the earliest one that got new rows, and applies the snapshots from there
on. What the tables come to is the batch sync's result, whatever the micro-batch split, and
the work depends on how far back new rows reach, not on all that ever landed.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncwright import schemas
from syncwright.functions.columns import mask_sensitive
from syncwright.plans.jobs import TABLE_ENTITIES, apply_feeds, committed_tables
from syncwright.session import work_dir
from syncwright.sources.tables import read_table
from syncwright.streaming import landing as L

#: One row for each micro-batch that changed the site table: the earliest snapshot time among
#: its new rows, the latest among all rows by then, and the table it wrote.
RESTART_POINTS = "since timestamp, through timestamp, sites string"


def stream_dir(spark: SparkSession, source_dir: str, out_dir: str | None) -> str:
    """Where a stream keeps its state and results: ``out_dir``, else a folder of its own for
    each source folder, so that streams over two sources never share state."""
    source = hashlib.sha256(source_dir.rstrip("/").encode()).hexdigest()[:16]
    return work_dir(spark, out_dir) if out_dir else f"{work_dir(spark)}/streams/{source}"


def _restart_points(spark: SparkSession, location: str, batch_id: int) -> list:
    """Restart points of the micro-batches before this one, newest first."""
    if not L.path_exists(spark, location):
        return []
    points = spark.read.schema(RESTART_POINTS).parquet(location).where(F.col("batch") < batch_id)
    return points.orderBy(F.desc("batch")).collect()


def restart_point(points: list, since: dt.datetime):
    """The newest point that holds no snapshot taken at ``since`` or later, nor any that got
    rows after the point was written; None if the starting table is the only one."""
    for point in points:
        if point["through"] < since:
            return point
        since = min(since, point["since"])
    return None


def _new_since(spark: SparkSession, landing_dir: str, entity: str, batch_id: int) -> tuple:
    """Earliest and latest snapshot time among the records that this micro-batch was the first to land."""
    landed = L.read_landed(spark, landing_dir, entity)
    if "batch" not in landed.columns:
        return None, None
    new = landed.where(F.col("batch") == batch_id).select("snapshot_id", "ord", "taken_at")
    reach = new.agg(F.min("taken_at").alias("low"), F.max("taken_at").alias("high")).first()
    if reach["low"] is None:
        return None, None
    # Only snapshots as old as these can hold earlier copies of the same records.
    known = landed.where((F.col("batch") < batch_id) & F.col("taken_at").between(reach["low"], reach["high"]))
    new = new.join(known.select("snapshot_id", "ord"), ["snapshot_id", "ord"], "left_anti")
    return tuple(new.agg(F.min("taken_at"), F.max("taken_at")).first())


def sync_landed(spark: SparkSession, tables_dir: str, root: str, batch_id: int, run_date: dt.date) -> None:
    """Bring the tables under ``root`` up to date with the rows of one micro-batch.

    Site snapshots are applied from the last restart point on. Client catalogs are small, and
    the Ids they generate depend on all of them, so client rows are applied from the start;
    micro-batches without new ones leave the client table alone. Running the same micro-batch
    again gives the same tables.
    """
    landing_dir, location = f"{root}/landing", f"{root}/restart-points"
    reach = {e: _new_since(spark, landing_dir, e, batch_id) for e in schemas.ENTITIES}
    changed = [e for group in TABLE_ENTITIES.values() if any(reach[e][0] for e in group) for e in group]
    if not changed:
        return
    site_reach = [reach[e] for e in TABLE_ENTITIES["sites"] if reach[e][0]]
    start, points = None, []
    if site_reach:
        points = _restart_points(spark, location, batch_id)
        start = restart_point(points, min(low for low, _ in site_reach))

    def table_of(name: str) -> DataFrame:
        if name == "site_master" and start is not None:
            return spark.read.schema(schemas.SITE_SCHEMA).parquet(start["sites"])
        return read_table(spark, tables_dir, name)

    def feed_of(entity: str) -> DataFrame:
        landed = L.read_landed(spark, landing_dir, entity)
        return landed if entity == "clients" or start is None else landed.where(F.col("taken_at") > start["through"])

    paths = apply_feeds(spark, table_of, feed_of, root, changed, run_date, "abort")
    if site_reach:
        through = max([high for _, high in site_reach] + [p["through"] for p in points])
        point = spark.createDataFrame([(min(low for low, _ in site_reach), through, paths["sites"])], RESTART_POINTS)
        point.coalesce(1).write.mode("overwrite").parquet(f"{location}/batch={batch_id}")


def sync_stream(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    feed_dir: str | None = None,
    checkpoint: str | None = None,
    interval_seconds: int = 300,
    once: bool = True,
    run_date: dt.date | None = None,
) -> DataFrame:
    """Continuous sync from feed files landing in ``feed_dir`` (default: ``tables_dir``).

    With ``once`` the stream processes what is available and stops; otherwise
    it triggers every ``interval_seconds``. Restarting with the same
    ``out_dir`` resumes from the checkpoint. Returns the latest site table.
    """
    root = stream_dir(spark, feed_dir or tables_dir, out_dir)
    checkpoint = checkpoint or f"{root}/stream-checkpoint/sync"
    run_date = run_date or dt.date.today()

    def after_batch(batch_id: int) -> None:
        # One manifest names both tables, so readers switch to them together.
        sync_landed(spark, tables_dir, root, batch_id, run_date)

    feeds = L.feeds_stream(spark, feed_dir or tables_dir)
    q = L.start_landing(feeds, f"{root}/landing", checkpoint, after_batch, interval_seconds, once)
    if not once:
        return q
    q.awaitTermination()
    sites = committed_tables(spark, root).get("sites")
    table = spark.read.schema(schemas.SITE_SCHEMA).parquet(sites) if sites else read_table(spark, tables_dir, "site_master")
    return table.select(*schemas.SITE_REPORT_COLUMNS)


def mask_log_stream(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, checkpoint: str | None = None, once: bool = True
) -> DataFrame:
    """Mask log lines as they arrive and append them to a Parquet sink (exactly once)."""
    root = stream_dir(spark, tables_dir, out_dir)
    sink = f"{root}/masked_log"
    checkpoint = checkpoint or f"{root}/stream-checkpoint/masked_log"
    stream = (
        spark.readStream.schema(schemas.SYNC_LOG_SCHEMA)
        .option("maxBytesPerTrigger", L.MICRO_BATCH)
        .parquet(f"{tables_dir.rstrip('/')}/sync_log*")
        .select("log_id", "logged_at", "level", "logger", mask_sensitive("message").alias("message"))
    )
    writer = stream.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint)
    q = writer.trigger(availableNow=True).start() if once else writer.trigger(processingTime="60 seconds").start()
    if not once:
        return q
    q.awaitTermination()
    return spark.read.schema(schemas.SYNC_LOG_SCHEMA).parquet(sink)
