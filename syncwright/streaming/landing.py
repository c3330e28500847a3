"""Landing of feed rows from a stream, replay-safe.

Each micro-batch's rows go to ``<landing>/entity=<e>/batch=<id>``, overwriting
that one folder. A replayed micro-batch (same id, same rows after a restart
from the checkpoint) rewrites the same folder, so rows are never landed twice,
and the streaming checkpoint records which input files were consumed, so none
is lost. The synced tables follow from the landed rows after each micro-batch,
which makes them independent of how rows were split into micro-batches or replayed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncwright import schemas
from syncwright.sources.tables import FEED_TABLES

#: How many bytes of each feed a micro-batch reads at most. Every micro-batch has a cost of its own,
#: however few rows it brings, so a backlog of many files is read together.
MICRO_BATCH = 16 << 30
LANDED_COLUMNS = ["entity", "snapshot_id", "ord", "taken_at", "landed_at", "source", "record"]


def feed_stream(spark: SparkSession, feed_dir: str, entity: str, table: str | None = None) -> DataFrame:
    """Stream the landed rows of one feed: Parquet files, or folders of them, named after it."""
    name = table or FEED_TABLES[entity]
    return (
        spark.readStream.schema(schemas.FEED_SCHEMA)
        .option("maxBytesPerTrigger", MICRO_BATCH)
        .parquet(f"{feed_dir.rstrip('/')}/{name}*")
        .withColumn("entity", F.lit(entity))
        .select(*LANDED_COLUMNS)
    )


def feeds_stream(spark: SparkSession, feed_dir: str, entities=schemas.ENTITIES) -> DataFrame:
    out = None
    for e in entities:
        s = feed_stream(spark, feed_dir, e)
        out = s if out is None else out.unionByName(s)
    return out


def path_exists(spark: SparkSession, path: str) -> bool:
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder)


def read_landed(spark: SparkSession, landing_dir: str, entity: str) -> DataFrame:
    """All landed rows of one entity, as a feed table."""
    path = f"{landing_dir.rstrip('/')}/entity={entity}"
    try:
        return spark.read.schema(schemas.FEED_SCHEMA).parquet(path)
    except AnalysisException as error:  # nothing of this entity has landed yet
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schemas.FEED_SCHEMA)


def land_batch(batch: DataFrame, batch_id: int, landing_dir: str, entities=schemas.ENTITIES) -> None:
    for e in entities:
        rows = batch.where(F.col("entity") == e).drop("entity")
        rows.write.mode("overwrite").parquet(f"{landing_dir.rstrip('/')}/entity={e}/batch={batch_id:012d}")


def start_landing(
    stream: DataFrame,
    landing_dir: str,
    checkpoint: str,
    after_batch: Callable[[int], None] | None = None,
    interval_seconds: int | None = 300,
    once: bool = False,
    entities=schemas.ENTITIES,
):
    """Start the landing query; ``after_batch(batch_id)`` recomputes views."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        land_batch(batch, batch_id, landing_dir, entities)
        if after_batch is not None:
            after_batch(batch_id)

    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    if once:
        writer = writer.trigger(availableNow=True)
    elif interval_seconds:
        writer = writer.trigger(processingTime=f"{interval_seconds} seconds")
    return writer.start()
