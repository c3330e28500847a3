"""Monitors over feeds that keep landing: progress of every snapshot, and failing records.

Counts are kept by Spark in the streaming query's state. A micro-batch reads new rows only
and writes the counts that it changed to a folder of its own; one that runs again after a
stop starts from the same state and writes the same folder. Counts only grow, so the
largest count of each key is the current one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from syncwright import schemas
from syncwright.operators import records as R
from syncwright.streaming import landing as L
from syncwright.streaming.jobs import stream_dir

def keep_counts(counts: DataFrame, root: str, name: str, once: bool, interval_seconds: int):
    """Start the streaming aggregate ``counts``; each micro-batch writes the rows it changed."""

    def write(changed: DataFrame, batch_id: int) -> None:
        changed.write.mode("overwrite").parquet(f"{root}/{name}/batch={batch_id}")

    writer = counts.writeStream.outputMode("update").foreachBatch(write)
    writer = writer.option("checkpointLocation", f"{root}/stream-checkpoint/{name}")
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime=f"{interval_seconds} seconds")
    return writer.start()


def landing_counts(feeds: DataFrame) -> DataFrame:
    """How often each record of a stream of landed rows came, and its first and last landing."""
    return feeds.groupBy("entity", "source", "snapshot_id", "taken_at", "ord").agg(
        F.count(F.lit(1)).alias("rows"), F.min("landed_at").alias("first_landed"), F.max("landed_at").alias("last_landed")
    )


def landing_progress(spark: SparkSession, location: str) -> DataFrame:
    """Per snapshot, from the counts at ``location``: landed rows, distinct records, repeats,
    first and last landing, and records that came after the next snapshot was taken."""
    counts = spark.read.parquet(location)
    snapshots = counts.select("entity", "source", "snapshot_id", "taken_at").distinct()
    order = Window.partitionBy("entity", "source").orderBy("taken_at", "snapshot_id")
    following = snapshots.select("entity", "snapshot_id", F.lead("taken_at").over(order).alias("next_taken_at"))
    records = counts.groupBy("entity", "snapshot_id", "ord").agg(
        F.max("rows").alias("rows"), F.min("first_landed").alias("first_landed"), F.max("last_landed").alias("last_landed")
    )
    late = F.count(F.when(F.col("first_landed") > F.col("next_taken_at"), 1))
    return records.join(F.broadcast(following), ["entity", "snapshot_id"]).groupBy("entity", "snapshot_id").agg(
        F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("records"), (F.sum("rows") - F.count(F.lit(1))).alias("repeats"),
        F.min("first_landed").alias("first_landed"), F.max("last_landed").alias("last_landed"), late.alias("late"),
    )


def landing_monitor_stream(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, once: bool = True, interval_seconds: int = 60
):
    """Follow the landing of every snapshot. With ``once`` what is there is read and the
    progress returned; else the running query, whose counts ``landing_progress`` reads."""
    root = stream_dir(spark, tables_dir, out_dir)
    query = keep_counts(landing_counts(L.feeds_stream(spark, tables_dir)), root, "landing_records", once, interval_seconds)
    if not once:
        return query
    query.awaitTermination()
    return landing_progress(spark, f"{root}/landing_records")


def reject_counts(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Failing records by snapshot and reason, of streams of landed rows. A record that lands
    again is known from the state and counts once."""
    out = None
    for entity in schemas.ENTITIES:
        parsed = R.parse_records(L.feed_stream(spark, feed_dir, entity), entity)
        failing = parsed.select("entity", "snapshot_id", "ord", R.record_reason(entity).alias("reject_reason")).where("reject_reason IS NOT NULL")
        out = failing if out is None else out.unionByName(failing)
    # Only failing records are kept in the state, to know them when they land again.
    return out.dropDuplicates(["entity", "snapshot_id", "ord"]).groupBy("entity", "snapshot_id", "reject_reason").agg(
        F.count(F.lit(1)).alias("records"), F.min("ord").alias("first_ord")
    )


def rejects_so_far(spark: SparkSession, location: str) -> DataFrame:
    counts = spark.read.parquet(location).groupBy("entity", "snapshot_id", "reject_reason")
    return counts.agg(F.max("records").alias("records"), F.min("first_ord").alias("first_ord"))


def reject_monitor_stream(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, once: bool = True, interval_seconds: int = 60
):
    """Count failing records per snapshot and reason as they land; see ``landing_monitor_stream``."""
    root = stream_dir(spark, tables_dir, out_dir)
    query = keep_counts(reject_counts(spark, tables_dir), root, "failing_records", once, interval_seconds)
    if not once:
        return query
    query.awaitTermination()
    return rejects_so_far(spark, f"{root}/failing_records")
