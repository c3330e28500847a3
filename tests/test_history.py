"""Reports and value changes of a run equal those of a sync of one record at a time."""

from collections import Counter, defaultdict

import pyarrow.parquet as pq

from syncwright.plans import history
from syncwright.sources.tables import FEED_TABLES
from tests import model
from tests.conftest import data_dir

LOGGED = {"clients": history.CLIENT_LOGGED, "sites": history.SITE_LOGGED}


def apply_all(path, mode, after=None):
    read = lambda name: pq.read_table(f"{path}/{name}.parquet").to_pylist()
    feeds = {e: [(r["snapshot_id"], r["ord"], r["taken_at"], r["record"]) for r in read(f"south_{t}")] for e, t in FEED_TABLES.items()}
    dims = [[tuple(r.values()) for r in read(t)] for t in ("branch_dim", "city_dim")]
    return feeds, model.run(feeds, read("south_site_master"), read("south_client_master"), *dims, mode, after)


def test_report_of_both_modes(spark):
    path, expected = data_dir("sf0.001"), {}
    for mode in ("abort", "quarantine"):
        feeds, (_, _, rejects) = apply_all(path, mode)
        failed = defaultdict(list)
        for entity, snapshot_id, ord_, reason in sorted(rejects):
            failed[entity, snapshot_id].append((ord_, reason))
        for entity, rows in feeds.items():
            for (snapshot_id, batch), n in Counter((s, o // 1000 + 1) for s, o in {r[:2] for r in rows}).items():
                fails = failed[entity, snapshot_id]
                here = [f for f in fails if f[0] // 1000 + 1 == batch]
                undone = mode == "abort" and fails and batch >= fails[0][0] // 1000 + 1
                expected[mode, entity, snapshot_id, batch] = (n, len(here), 0 if undone else n - len(here), here[0][1] if here else None)
    found = history.sync_report(spark, path).collect()
    assert {tuple(r)[:4]: tuple(r)[4:] for r in found} == expected


def test_every_changed_value_is_logged(spark):
    path, expected = data_dir("sf0.001"), Counter()
    state = {}
    text = lambda v: None if v is None else str(v).lower() if isinstance(v, bool) else str(v)

    def log(entity, snapshot_id, sites, clients):
        table = "clients" if entity == "clients" else "sites"
        rows = clients if entity == "clients" else dict(enumerate(sites))
        for key, row in rows.items():
            old = state[table].get(key)
            row_key = row["CodigoPunto"] if table == "sites" else str(key) if key <= top else None
            for c in LOGGED[table]:
                before, now = None if old is None else text(old[c]), text(row[c])
                if before != now:
                    expected[entity, snapshot_id, row_key, "insert" if old is None else "update", c, before, now] += 1
        state[table] = {k: dict(r) for k, r in rows.items()}

    stored = {n: pq.read_table(f"{path}/south_{n}_master.parquet").to_pylist() for n in ("client", "site")}
    state["clients"] = {r["Id"]: r for r in stored["client"]}
    state["sites"] = dict(enumerate(stored["site"]))
    codes = [model.lenient((model.parse("clients", r["record"])[0] or {}).get("client_code")) for r in pq.read_table(f"{path}/south_client_feed.parquet").to_pylist()]
    top = max([0, *state["clients"], *(c for c in codes if c is not None)])
    apply_all(path, "quarantine", log)
    found = Counter(tuple(r) for r in history.sync_audit_trail(spark, path).collect())
    assert found == expected, (list((found - expected).items())[:4], list((expected - found).items())[:4])
    assert {k[0] for k in expected} == {"clients", "points", "atms"}
