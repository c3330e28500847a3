"""Worked examples of the upsert rules on small tables built by the test."""

import datetime as dt

from syncwright import schemas
from syncwright.operators.lookups import lookup_table

RUN = dt.date(2026, 4, 1)
TAKEN = dt.datetime(2026, 3, 1)


def _feed(spark, rows, snapshot_id=1, taken=TAKEN):
    import json

    data = [(snapshot_id, i, taken, taken, "src", json.dumps(r) if not isinstance(r, str) else r) for i, r in enumerate(rows)]
    return spark.createDataFrame(data, schemas.FEED_SCHEMA)


def _sites(spark, rows):
    full = []
    for r in rows:
        base = {name: None for name in schemas.SITE_COLUMNS}
        base.update(r)
        full.append(tuple(base[c] for c in schemas.SITE_COLUMNS))
    return spark.createDataFrame(full, schemas.SITE_SCHEMA)


def test_lookup_table_is_single_valued(spark):
    dim = spark.createDataFrame([(2, "CALI"), (9, "cali  "), (3, None)], schemas.BRANCH_SCHEMA)
    rows = lookup_table(dim, "NombreSucursal").collect()
    assert [(r.match_key, r.id, r.names) for r in rows] == [("cali", 2, 2)]
