"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from syncwright.session import cut_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (a, b) with the smallest node it is linked to.

    Nodes may have any sortable type; an edge from a node to itself makes it a
    component of its own. Returns (node, component), one row per node; edges
    with a NULL end are ignored.

    Edges point from the larger node, the child, to the smaller one, its parent.
    Each round links all parents of a child to the smallest of them, then moves
    every child up to the smallest parent of its parent. What remains is one star
    per component, after a number of rounds that grows with the logarithm of its
    size. The smallest parent is a partial aggregate and has one row per node, so
    a node with very many edges is spread over tasks.
    """
    given = edges.where(F.col("a").isNotNull() & F.col("b").isNotNull())
    alone = cut_lineage(given.where("a = b").select("a", "b").distinct())
    links = given.where("a <> b").select(F.greatest("a", "b").alias("child"), F.least("a", "b").alias("parent"))
    links = cut_lineage(links.distinct())
    unsettled = not links.isEmpty()
    while unsettled:
        lowest = links.groupBy("child").agg(F.min("parent").alias("low"))
        other = links.join(lowest, "child").where(F.col("parent") != F.col("low"))
        joined = lowest.select("child", F.col("low").alias("parent"), F.lit(False).alias("moved")).unionByName(
            other.select(F.col("parent").alias("child"), F.col("low").alias("parent"), F.lit(True).alias("moved"))
        )
        above = joined.groupBy(F.col("child").alias("node")).agg(F.min("parent").alias("up"))
        raised = joined.join(above, joined["parent"] == above["node"], "left").select(
            "child", F.coalesce("up", "parent").alias("parent"), (F.col("moved") | F.col("up").isNotNull()).alias("moved")
        )
        links = cut_lineage(raised.groupBy("child", "parent").agg(F.max("moved").alias("moved")))
        unsettled = not links.where("moved").isEmpty()
    labels = links.select(F.col("child").alias("node"), F.col("parent").alias("component"))
    roots = links.select(F.col("parent").alias("node"), F.col("parent").alias("component"))
    every = labels.unionByName(roots).unionByName(alone.toDF("node", "component"))
    return every.groupBy("node").agg(F.min("component").alias("component"))
