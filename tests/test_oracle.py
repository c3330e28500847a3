"""Queries equal their reference SQL on DuckDB over the same tables."""

import math
from collections import Counter

import duckdb
import pytest

from syncwright.plans import oracle, records, reports
from tests.conftest import data_dir

QUERIES = {
    "site_high_water": records.site_high_water,
    "site_number_collisions": reports.site_number_collisions,
    "numbering_headroom": reports.numbering_headroom,
    "shared_client_documents": reports.shared_client_documents,
    "owner_site_summary": reports.owner_site_summary,
    "branch_lookup_table": records.branch_lookup_table,
    "assign_batches": records.assign_batches,
    "late_rows": reports.late_rows,
    "stale_sites": reports.stale_sites,
    "lookup_branch": records.lookup_branch,
    "duplicate_feed_keys": reports.duplicate_feed_keys,
}
TABLES = ["branch_dim", "city_dim", "client_master", "site_master", "client_feed", "point_feed", "atm_feed",
          "endpoint_manifests", "catalog_bodies", "sync_log"]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _duck(path, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}/{t}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, [tuple(_norm(v) for v in row) for row in rel.fetchall()]


def test_every_oracle_has_a_query():
    assert set(oracle.ORACLE_SQL) == set(QUERIES)


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_equals_oracle(spark, scale, name):
    path = data_dir(scale)
    cols, want = _duck(path, oracle.ORACLE_SQL[name])
    df = QUERIES[name](spark, path)
    got = [tuple(_norm(r[c]) for c in cols) for r in df.select(*cols).collect()]
    assert Counter(got) == Counter(want)
