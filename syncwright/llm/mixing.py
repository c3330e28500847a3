"""Mix sources to target weights.

Each source gets a share of the words asked for in all, by weight and at most
``max_epochs`` times its own words; what a source cannot take goes to the others.
Whole epochs come first: every document is taken as often as the target holds
the whole source. The rest of the target is drawn without replacement, better
documents being likelier to come early (Efraimidis and Spirakis): each document
gets an exponential key divided by its weight, and documents are taken by
ascending key until the words run out. The last one gives the words still
missing.

Only counts are shuffled. Keys fall into a fixed number of ranges per source;
running sums over the ranges find the one where the budget ends, and only that
range is sorted. A source holding most of the rows is therefore no hot spot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from syncwright.llm.texts import count_words, read
from syncwright.operators.lookups import checked_broadcast
from syncwright.session import cut_lineage

SOURCE_WEIGHTS = (3, 1, 2)
TOTAL_EPOCHS = 1.5
MAX_EPOCHS = 2
KEY_RANGES = 65_536


def quality_weight(size: Column, text: Column) -> Column:
    """1 for text whose words have 3 to 10 characters on average, else a half."""
    mean = F.length(text) / F.greatest(size, F.lit(1))
    return F.when(mean.between(4, 11), 1.0).otherwise(0.5)


def source_targets(sizes: DataFrame, weights=SOURCE_WEIGHTS, total_epochs=TOTAL_EPOCHS, max_epochs=MAX_EPOCHS) -> DataFrame:
    """Add ``target`` to one row per source (_source, source_size).

    Sources take ``weights`` in turn, in code point order, NULL last. Sorted by
    how soon they reach their limit, the sources up to some point get the limit
    and the others share the remainder by weight. One row per source goes
    through the unpartitioned windows here, never one per document.
    """
    everything = Window.partitionBy(F.lit(0))
    turn = (F.row_number().over(everything.orderBy(F.asc_nulls_last("_source"))) - 1) % len(weights)
    w = sizes.withColumn("_weight", F.array(*map(F.lit, weights))[turn].cast("double"))
    w = w.withColumn("_limit", F.col("source_size") * float(max_epochs))
    order = everything.orderBy(F.col("_limit") / F.col("_weight"), F.asc_nulls_last("_source"))
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    words = F.sum("source_size").over(everything) * float(total_epochs)
    level = (words - F.coalesce(F.sum("_limit").over(earlier), F.lit(0.0))) / (
        F.sum("_weight").over(everything) - F.coalesce(F.sum("_weight").over(earlier), F.lit(0.0))
    )
    w = w.withColumn("_level", level)
    # Past the first source below its limit the level only falls, so the largest one is its.
    shared = F.max(F.when(F.col("_level") * F.col("_weight") < F.col("_limit"), F.col("_level"))).over(everything)
    return w.withColumn("_shared", shared).select(
        "_source", "source_size", F.least("_limit", F.coalesce(F.col("_shared") * F.col("_weight"), "_limit")).alias("target")
    )


def mix_sources(
    docs: DataFrame, weights=SOURCE_WEIGHTS, total_epochs=TOTAL_EPOCHS, max_epochs=MAX_EPOCHS, seed: int = 0
) -> DataFrame:
    """Say for each document how many of its words the mix takes.

    ``docs`` has doc_id, text and source. Returns the columns of ``docs`` in a
    struct ``row``, with size (words of the text), source_size, target (both of
    the source, in words) and taken (repeats counted, at most ``max_epochs``
    times the size). The result depends on rows only, not on their order or the
    partitioning. A NULL source is a source, a NULL text has no words, and rows
    that are the same in doc_id and text share what is left for them evenly.
    """
    size = count_words(F.col("text"))
    u = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "row.doc_id", "row.text"), 11) + 0.5) / float(2**53)
    keyed = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), size.alias("size")).select(
        "row",
        "size",
        F.col("row.source").alias("_source"),
        (-F.log(u) / quality_weight(F.col("size"), F.col("row.text"))).alias("_key"),
    )
    keyed = keyed.withColumn("_range", F.floor((1 - F.exp(-F.col("_key"))) * KEY_RANGES).cast("int"))

    by_range = cut_lineage(keyed.groupBy("_source", "_range").agg(F.sum("size").alias("_words")))
    targets = source_targets(
        by_range.groupBy("_source").agg(F.sum("_words").alias("source_size")), weights, total_epochs, max_epochs
    )
    # Whole words from here on: a target just below a full epoch may round up to it.
    targets = targets.withColumn("_want", F.round("target").cast("long"))
    targets = targets.withColumn("_epochs", F.expr("if(source_size > 0, _want div source_size, 0)"))
    targets = targets.withColumn("_rest", F.expr("_want - _epochs * source_size"))
    targets = checked_broadcast(cut_lineage(targets))

    def reached(rows: DataFrame, order: str) -> DataFrame:
        """The row of each source in which its running words pass ``_rest``; _rest then counts from that row."""
        before = Window.partitionBy("_source").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        rows = rows.withColumn("_before", F.coalesce(F.sum("_words").over(before), F.lit(0)))
        rows = rows.where("_before <= _rest AND _rest < _before + _words")
        return rows.withColumn("_rest", F.col("_rest") - F.col("_before")).drop("_before")

    def of_source(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
        right = right.withColumnRenamed("_source", "_s")
        return left.join(right, left["_source"].eqNullSafe(right["_s"]), how).drop("_s")

    last_range = reached(of_source(by_range, targets.select("_source", "_rest")), "_range")
    last_range = checked_broadcast(cut_lineage(last_range.select("_source", F.col("_range").alias("_last"), "_rest")))
    in_last = of_source(keyed.select("_source", "_range", "_key", "size"), last_range).where("_range = _last")
    by_key = in_last.groupBy("_source", "_key").agg(F.sum("size").alias("_words"), F.first("_rest").alias("_rest"))
    last_key = reached(by_key, "_key").select(
        "_source", F.col("_key").alias("_last_key"), F.col("_rest").alias("_left"), F.col("_words").alias("_tied")
    )
    plan = checked_broadcast(cut_lineage(of_source(targets, last_key, "left")))

    part = (
        F.when(F.col("_key") < F.col("_last_key"), F.col("size"))
        .when(F.col("_key") == F.col("_last_key"), F.expr("size * _left div _tied"))
        .otherwise(F.lit(0))
    )
    return of_source(keyed, plan).select(
        "row", "size", "source_size", "target", (F.col("_epochs") * F.col("size") + part).cast("long").alias("taken")
    )


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of one and a half epochs takes from each document."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text", "source")
    return mix_sources(docs).select("row.doc_id", "size", "source_size", "target", "taken", "row.source")
