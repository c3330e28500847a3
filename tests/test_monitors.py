"""Monitors of landing feeds equal batch counts, over several starts and repeated rows."""

import datetime as dt
from collections import Counter
from pathlib import Path

import duckdb
from pyspark.sql import functions as F

from syncwright.plans import records, reports
from syncwright.sources.tables import FEED_TABLES
from syncwright.streaming.jobs import sync_stream
from syncwright.streaming.monitors import landing_monitor_stream, reject_monitor_stream
from tests.conftest import data_dir


def test_counts_over_restarts(spark, out_dir):
    path, feeds = data_dir("odd"), f"{out_dir}/feeds"
    for part in range(3):
        for table in FEED_TABLES.values():
            rows = spark.read.parquet(f"{path}/{table}.parquet")
            # The last part brings some rows that landed before.
            some = (F.col("ord") % 3 == part) | ((F.col("ord") % 30 == 0) & F.lit(part == 2))
            rows.where(some).coalesce(1).write.parquet(f"{feeds}/{table}-{part}")
        landed = landing_monitor_stream(spark, feeds, f"{out_dir}/out").collect()
        rejects = reject_monitor_stream(spark, feeds, f"{out_dir}/out").collect()

    late = Counter((r.entity, r.snapshot_id) for r in reports.late_rows(spark, path).collect())
    expected = {}
    for entity, table in FEED_TABLES.items():
        counts = duckdb.execute(
            f"""SELECT snapshot_id, count(*) + count(*) FILTER (ord % 30 = 0), count(DISTINCT ord),
                epoch_us(min(landed_at)), epoch_us(max(landed_at)) FROM read_parquet('{path}/{table}.parquet') GROUP BY 1"""
        ).fetchall()
        expected |= {(entity, s): (n, m, n - m, low, high, late[entity, s]) for s, n, m, low, high in counts}
    micros = lambda t: round(t.timestamp() * 1e6)
    assert {(r.entity, r.snapshot_id): (r.rows, r.records, r.repeats, micros(r.first_landed), micros(r.last_landed), r.late) for r in landed} == expected
    failing = records.reject_summary(spark, path).where("reject_reason <> 'code_overflow'")
    columns = ["entity", "snapshot_id", "reject_reason", "records", "first_ord"]
    assert sorted(map(tuple, rejects)) == sorted(map(tuple, failing.select(*columns).collect()))


def test_backlog_is_read_together(spark, out_dir):
    path, feeds = data_dir("sf0.001"), f"{out_dir}/feeds"
    for table in FEED_TABLES.values():
        spark.read.parquet(f"{path}/{table}.parquet").repartition(4).write.parquet(f"{feeds}/{table}.parquet")
    landing_monitor_stream(spark, feeds, f"{out_dir}/out")
    reject_monitor_stream(spark, feeds, f"{out_dir}/out")
    sync_stream(spark, path, f"{out_dir}/out", feeds)
    for query in ("landing_records", "failing_records", "sync"):
        assert len(list(Path(f"{out_dir}/out/stream-checkpoint/{query}/commits").glob("[0-9]*"))) == 1, query


def test_first_landing_decides_what_is_late(spark, out_dir):
    # Made-up landings: the second copy of record 0 comes after the next snapshot, record 1 only then.
    day = lambda n: dt.datetime(2026, 1, n)
    rows = [(1, 0, day(1), day(5), "a", "{}"), (1, 0, day(1), day(1), "a", "{}"), (1, 1, day(1), day(5), "a", "{}"), (2, 0, day(3), day(3), "a", "{}")]
    for table in FEED_TABLES.values():
        columns = "snapshot_id long, ord long, taken_at timestamp, landed_at timestamp, source string, record string"
        spark.createDataFrame(rows, columns).coalesce(1).write.parquet(f"{out_dir}/{table}.parquet")
    found = landing_monitor_stream(spark, out_dir, f"{out_dir}/out").where("entity = 'points'")
    assert sorted((r.snapshot_id, r.rows, r.records, r.repeats, r.late) for r in found.collect()) == [(1, 3, 2, 1, 1), (2, 1, 1, 0, 0)]
