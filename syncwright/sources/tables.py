"""Read the landed feeds, the dimensions and the target tables.

Tables live in one folder as ``<folder>/<name>.parquet``. Every read passes an
explicit schema, so nothing is inferred and column pruning and filters reach
the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from syncwright import schemas

FEED_TABLES = {"clients": "client_feed", "points": "point_feed", "atms": "atm_feed"}

TABLE_SCHEMAS: dict[str, StructType] = {
    "client_feed": schemas.FEED_SCHEMA,
    "point_feed": schemas.FEED_SCHEMA,
    "atm_feed": schemas.FEED_SCHEMA,
    "endpoint_manifests": schemas.MANIFEST_SCHEMA,
    "catalog_bodies": schemas.CATALOG_BODY_SCHEMA,
    "sync_log": schemas.SYNC_LOG_SCHEMA,
    "branch_dim": schemas.BRANCH_SCHEMA,
    "city_dim": schemas.CITY_SCHEMA,
    "client_master": schemas.CLIENT_SCHEMA,
    "site_master": schemas.SITE_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


#: Lookups that all installations share.
SHARED_TABLES = ("branch_dim", "city_dim")


def read_table(spark: SparkSession, tables_dir: str, name: str, installation: str = "") -> DataFrame:
    """Read one table of the folder with its declared schema.

    Tables of a further installation are stored under its name: ``south_site_master``.
    """
    schema = TABLE_SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    own = installation and name not in SHARED_TABLES
    return reader.parquet(table_path(tables_dir, f"{installation}_{name}" if own else name))


def read_feed(spark: SparkSession, tables_dir: str, entity: str, installation: str = "") -> DataFrame:
    """Landed rows of one catalog: snapshot_id, ord, taken_at, landed_at, source, record."""
    return read_table(spark, tables_dir, FEED_TABLES[entity], installation)


def read_location(spark: SparkSession, location: str, schema: StructType) -> DataFrame:
    """Read a table written by ``syncwright.sinks`` or any Parquet folder."""
    from syncwright.sinks.versioned import current_version

    path = current_version(spark, location) or location
    return spark.read.schema(schema).parquet(path)
