"""The load report reads each catalog once and stops snapshots at their first failing batch."""

from syncwright.plans import records
from syncwright.sources.tables import FEED_TABLES


def test_batches_after_a_failure(spark, out_dir):
    # Made-up records: snapshot 1 fails in its second batch, snapshot 2 nowhere.
    rows = [(s, o, "[]" if (s, o) == (1, 1500) else "{}") for s in (1, 2) for o in (0, 999, 1000, 1500, 2000)]
    columns = "snapshot_id long, ord long, record string"
    for table in FEED_TABLES.values():
        feed = spark.createDataFrame(rows, columns).selectExpr("*", "now() AS taken_at", "now() AS landed_at", "'a' AS source")
        feed.write.parquet(f"{out_dir}/{table}.parquet")
    report = records.load_report(spark, out_dir)
    assert report._jdf.queryExecution().optimizedPlan().toString().count("Relation") == len(FEED_TABLES)
    points = sorted(tuple(r)[1:] for r in report.where("entity = 'points'").collect())
    assert points == [(1, 1, 2, 0, True), (1, 2, 2, 1, False), (1, 3, 1, 0, False), (2, 1, 2, 0, True), (2, 2, 2, 0, True), (2, 3, 1, 0, True)]
