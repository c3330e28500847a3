"""Session helpers: where jobs may write, and lineage cuts."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

#: Spark setting that removes the shuffle files of a query when it ends.
_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: Step tables written since the innermost ``settled`` call began; None outside of any.
_steps: ContextVar[list[str] | None] = ContextVar("steps", default=None)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for intermediate data.

    The folder the session names for checkpoints, else one inside the SQL
    warehouse, which a cluster shares as well. Never a machine-local folder.
    """
    named = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    return named or spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"


def work_dir(spark: SparkSession, out_dir: str | None = None) -> str:
    """Folder where a job writes its tables: ``out_dir``, else a folder beside
    the session's checkpoints."""
    return (out_dir or checkpoint_dir(spark) + "/syncwright-tables").rstrip("/")


def new_folder(spark: SparkSession, name: str) -> str:
    """A path for one run's own files in the shared folder; nothing exists there yet."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` as a table in the shared folder and read it back.

    Used between rounds of iterative plans, so that a lost executor recomputes
    from the table, not from the first round. The table is compressed and has
    its true size, which later joins are planned by; a checkpoint keeps the size
    estimated from all rounds before it. ``settled`` deletes such tables when they
    have served; those written outside of it stay until the folder is emptied.
    """
    path = new_folder(df.sparkSession, "step")
    if (steps := _steps.get()) is not None:
        steps.append(path)
    # The table holds all that is needed later, so the shuffles behind it can go at once.
    conf = df.sparkSession.conf
    before = conf.get(_CLEANUP)
    conf.set(_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        conf.set(_CLEANUP, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def settled(spark: SparkSession, make: Callable[[], DataFrame]) -> DataFrame:
    """Write what ``make()`` returns as a table and delete the step tables it was made from.

    Only folders that ``cut_lineage`` created during this call are deleted. The result reads
    its own table alone, so a lost executor never needs the steps again.
    """
    steps: list[str] = []
    outer = _steps.set(steps)
    try:
        result = make()
    finally:
        _steps.reset(outer)
    result = cut_lineage(result)
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    for step in steps:
        path = jvm.org.apache.hadoop.fs.Path(step)
        path.getFileSystem(conf).delete(path, True)
    return result


def checkpointed(df: DataFrame) -> DataFrame:
    """Cut the lineage with a reliable checkpoint; quicker than a table for the many
    small steps of a sync."""
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(checkpoint_dir(df.sparkSession))
    return df.checkpoint(eager=True)
