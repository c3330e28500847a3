"""The impact of case equals plain lookups, one record at a time."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

from syncwright.plans.collation import case_sensitivity_impact
from syncwright.sources.tables import FEED_TABLES
from tests import model
from tests.conftest import data_dir


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_equals_plain_lookups(spark, scale):
    read = lambda name: pq.read_table(f"{data_dir(scale)}/{name}.parquet").to_pylist()
    exact = lambda text: text.rstrip(" ")
    codes = [r["CodigoPunto"] for r in read("site_master") if r["CodigoPunto"] is not None]
    sites = [Counter(map(f, codes)) for f in (model.key, exact)]

    def ids(table, name):
        rows = sorted((r["Id"], r[name]) for r in read(table) if r[name] is not None)
        return [{f(n): i for i, n in reversed(rows)} for f in (model.key, exact)]

    branch, city = ids("branch_dim", "NombreSucursal"), ids("city_dim", "NombreCiudad")
    expected = set()
    for entity, table in FEED_TABLES.items():
        for snapshot_id, ord_, record in {(r["snapshot_id"], r["ord"], r["record"]) for r in read(table)}:
            fields, reason = model.parse(entity, record)
            if fields is None:
                continue
            name = {"clients": "identification_type", "points": "code", "atms": "internal_code"}[entity]
            text = fields[name]
            if text is not None and entity == "clients":
                pair = [2 if text.rstrip(" ").upper() == "CC" else 1, 2 if exact(text) == "CC" else 1]
                expected.add((entity, snapshot_id, ord_, "document_type", text, *pair, False))
            elif text is not None:
                pair = [sites[0][model.key(text)], sites[1][exact(text)]]
                expected.add((entity, snapshot_id, ord_, "site", text, *pair, pair[0] > 0 and pair[1] == 0))
            if entity == "points" and (text := fields["branch"]) is not None:
                for aspect, table_of, default in (("branch", branch, 1), ("city", city, 11001)):
                    pair = [table_of[0].get(model.key(text), default), table_of[1].get(exact(text), default)]
                    expected.add((entity, snapshot_id, ord_, aspect, text, *pair, False))
    expected = {r for r in expected if r[5] != r[6]}
    found = [tuple(r) for r in case_sensitivity_impact(spark, data_dir(scale)).collect()]
    assert len(found) == len(set(found)) and expected <= set(found)
    # The model leaves out records with a nested value; their other fields are judged too.
    raw = {(e, r["snapshot_id"], r["ord"]): r["record"] for e, t in FEED_TABLES.items() for r in read(t)}
    assert all(model.parse(r[0], raw[r[:3]])[1] == "bad_record" for r in set(found) - expected)
    assert {r[3] for r in expected} >= {"site", "branch"}
