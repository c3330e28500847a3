"""Branch and city lookups.

A lookup resolves a name to the lowest id whose name equals it, ignoring case
and trailing spaces, and falls back to a default when nothing matches. The
lookup table keeps one row per match key, so joining it never multiplies the
feed rows. Dimension tables are small; they are broadcast after their size is
checked, and joined by shuffle beyond that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from syncwright.functions.columns import match_key

BROADCAST_MAX_ROWS = 1_000_000


def lookup_table(dim: DataFrame, name_col: str, id_col: str = "Id", case_counts: bool = False) -> DataFrame:
    """One row per match key of the non-NULL names: key, lowest id, number of rows."""
    return (
        dim.where(F.col(name_col).isNotNull())
        .groupBy(match_key(name_col, case_counts).alias("match_key"))
        .agg(F.min(id_col).alias("id"), F.count(F.lit(1)).alias("names"))
    )


def checked_broadcast(small: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast ``small`` only when it has at most ``max_rows`` rows."""
    n = small.count()
    return F.broadcast(small) if n <= max_rows else small


def resolve_name(
    df: DataFrame,
    name_col: str,
    table: DataFrame,
    out_col: str,
    default: int,
    matched_col: str | None = None,
) -> DataFrame:
    """Add ``out_col``: the table id for ``match_key(name_col)``, else ``default``."""
    t = table.select(F.col("match_key").alias("_lk_key"), F.col("id").alias("_lk_id"))
    j = df.join(t, match_key(df[name_col]) == t["_lk_key"], "left")
    out = j.withColumn(out_col, F.coalesce(F.col("_lk_id"), F.lit(default)).cast("int"))
    if matched_col:
        out = out.withColumn(matched_col, F.col("_lk_id").isNotNull())
    return out.drop("_lk_key", "_lk_id")
