"""Exact ranks inside groups without sending a hot group to one task.

``row_number().over(Window.partitionBy(g).orderBy(o))`` puts a whole group in
one task. When a group can hold a large share of all rows (one owner holding a
tenth of all sites, say), split the ordering into buckets: count rows per
(group, bucket), turn the counts into offsets with a window over the small
count table, and rank inside each (group, bucket) only. The result equals the
plain window's.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def bucketed_row_number(
    df: DataFrame,
    group_cols: list[str],
    order_cols: list[str],
    bucket: Column,
    out_col: str = "rank",
) -> DataFrame:
    """Add ``out_col``: 1-based position of each row within its group by ``order_cols``.

    ``bucket`` must be non-decreasing in the ordering (a coarse prefix of it),
    e.g. ``(seq, floor(ord / 4096))`` as a struct. Ties in ``order_cols`` are
    broken arbitrarily, as with ``row_number``.
    """
    b = df.withColumn("_bucket", bucket)
    keys = group_cols + ["_bucket"]
    counts = b.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    w_groups = Window.partitionBy(*group_cols) if group_cols else Window.partitionBy(F.lit(0))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_n").over(w_groups.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).drop("_n")
    # A NULL group value must still meet its offsets, so join null-safely.
    cond = [b[k].eqNullSafe(offsets[k]) for k in keys]
    joined = b.join(offsets, cond, "inner").select(b["*"], offsets["_offset"])
    w = Window.partitionBy(*keys).orderBy(*order_cols)
    return joined.withColumn(out_col, (F.row_number().over(w) + F.col("_offset")).cast("long")).drop(
        "_bucket", "_offset"
    )
