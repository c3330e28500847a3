"""The archive gives back every snapshot, and stores no record twice in a row."""

import pyarrow.parquet as pq
import pytest

from syncwright.plans import archive
from syncwright.sources.tables import FEED_TABLES
from tests.conftest import data_dir


def runs_by_hand(rows):
    """Archive rows of one feed, one snapshot after the other."""
    snapshots, held = {}, {}
    for r in rows:
        snapshots.setdefault(r["source"], set()).add((r["taken_at"], r["snapshot_id"]))
        held.setdefault(r["snapshot_id"], {})[r["ord"]] = r["record"]
    out = set()
    for source, found in snapshots.items():
        open_ = {}
        for _, snapshot in sorted(found):
            counts, now = {}, {}
            for ord_, record in sorted(held[snapshot].items()):
                counts[record] = counts.get(record, 0) + 1
                now[record, counts[record]] = ord_
            for key in set(open_) - set(now):
                out.add((source, *key, *open_.pop(key)))
            for key, ord_ in now.items():
                first, _, ords = open_.get(key, (snapshot, None, ()))
                open_[key] = (first, snapshot, (*ords, ord_))
        out |= {(source, *key, *run) for key, run in open_.items()}
    return out


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_archive_and_restore(spark, out_dir, scale):
    path = data_dir(scale)
    written = archive.write_archive(spark, path, out_dir)
    stored = spark.read.schema(archive.ARCHIVE_SCHEMA).parquet(written["catalog_archive"])
    snapshots = spark.read.schema(archive.SNAPSHOT_SCHEMA).parquet(written["archived_snapshots"])
    found = stored.collect()
    for entity, table in FEED_TABLES.items():
        rows = pq.read_table(f"{path}/{table}.parquet").to_pylist()
        mine = [(r.source, r.record, r["copy"], r.first_snapshot_id, r.last_snapshot_id, tuple(r.ords)) for r in found if r.entity == entity]
        assert len(mine) == len(set(mine)) and set(mine) == runs_by_hand(rows)
        chosen = sorted({r["snapshot_id"] for r in rows})[1]
        restored = archive.restore_snapshot(stored, snapshots, entity, chosen).collect()
        assert sorted(map(tuple, restored)) == sorted({(chosen, r["ord"], r["record"]) for r in rows if r["snapshot_id"] == chosen})
