"""Row-at-a-time model of the sync rules, used to check the Spark plans.

It follows the rules one record at a time, in order, with plain Python data
structures: the slow, obvious version of what the plans compute set-wise.
"""

from __future__ import annotations

import json
import re

INT32_MAX = 2**31 - 1
UUID = re.compile(
    r"^(\{[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}\}"
    r"|[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12})$"
)
FIELDS = {
    "clients": ["id", "client_code", "business_name", "commercial_name", "identification_type",
                "tax_identification", "client_type", "acronym", "is_active"],
    "points": ["id", "code", "name", "address", "branch"],
    "atms": ["id", "internal_code", "client_code", "name", "brand", "model", "client_name"],
}
WIDTHS = {"client_code": 50, "business_name": 200, "commercial_name": 200, "identification_type": 20,
          "tax_identification": 50, "client_type": 50, "acronym": 50, "code": 50, "name": 150,
          "address": 200, "branch": 100, "internal_code": 50, "brand": 100, "model": 100, "client_name": 200}
ENTITY_ORDER = {"clients": 0, "points": 1, "atms": 2}


def lenient(s):
    if s is None:
        return None
    t = s.strip(" ")
    if t in ("", "+", "-"):
        return 0
    if re.fullmatch(r"[+-]?[0-9]+", t):
        v = int(t)
        return v if -(2**31) <= v <= INT32_MAX else None
    return None


def key(s):
    return None if s is None else s.rstrip(" ").lower()


def text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def bit(v):
    """Bit of a JSON value; "bad" for what doesn't convert."""
    if v is None or isinstance(v, bool):
        return v
    if isinstance(v, str):
        if v.lower() in ("true", "false"):
            return v.lower() == "true"
        if not re.fullmatch(r"[+-]?[0-9]+", v):
            return "bad"
    return float(v) != 0


def parse(entity, raw):
    """(fields dict of conformed text, reason or None)."""
    try:
        obj = json.loads(raw)
    except Exception:
        obj = None
    if not isinstance(obj, dict):
        return None, "bad_record"
    f = {}
    for name in FIELDS[entity]:
        v = obj.get(name)
        if isinstance(v, (dict, list)):
            return None, "bad_record"
        t = text(v)
        if t is not None and name in WIDTHS:
            t = t[: WIDTHS[name]]
        f[name] = t
    if entity == "clients":
        f["active"] = bit(obj.get("is_active", True))
    if f["id"] is not None and not UUID.match(f["id"]):
        return f, "bad_uuid"
    if entity == "clients" and f["active"] == "bad":
        return f, "bad_bit"
    if entity == "atms":
        code = f["internal_code"]
        if lenient(f["client_code"]) is None and code is not None and "-" not in code:
            return f, "no_owner"
    return f, None


def snapshots(feed_rows: dict):
    """feed_rows: entity -> list of (snapshot_id, ord, taken_at, record). Returns ordered snapshots."""
    snaps = {}
    for entity, rows in feed_rows.items():
        for sid, o, taken, rec in rows:
            s = snaps.setdefault((entity, sid), {"taken": taken, "recs": {}})
            s["recs"][o] = rec
    order = sorted(snaps, key=lambda k: (snaps[k]["taken"], ENTITY_ORDER[k[0]], k[1]))
    return [(e, sid, sorted(snaps[(e, sid)]["recs"].items())) for e, sid in order]


class Sites:
    def __init__(self, rows, branches, cities):
        self.rows = [dict(r) for r in rows]
        self.branch = {}
        for i, n in branches:
            if n is not None:
                k = key(n)
                self.branch[k] = min(self.branch.get(k, i), i)
        self.city = {}
        for i, n in cities:
            if n is not None:
                k = key(n)
                self.city[k] = min(self.city.get(k, i), i)
        self.rebuild()

    def rebuild(self):
        self.index = {}
        self.hw = {}
        for i, r in enumerate(self.rows):
            k = key(r["CodigoPunto"])
            if k is not None:
                self.index.setdefault(k, []).append(i)
            n = lenient(r["CodPuntoInterno"])
            if r["ClienteId"] is not None and n is not None:
                self.hw[r["ClienteId"]] = max(self.hw.get(r["ClienteId"], n), n)

    def apply(self, entity, f):
        """Apply one record; returns a failure reason or None."""
        if entity == "points":
            code = f["code"]
            if code is None:
                owner, local = 0, None
            elif "-" in code:
                d = code.index("-")
                owner, local = lenient(code[:d]), code[d + 1:]
            else:
                owner, local = 0, code
            suc = self.branch.get(key(f["branch"]), 1) if f["branch"] is not None else 1
            ciu = self.city.get(key(f["branch"]), 11001) if f["branch"] is not None else 11001
            addr = f["address"]
        else:
            code = f["internal_code"]
            owner = lenient(f["client_code"])
            if owner is None and code is not None and "-" in code:
                owner = lenient(code[: code.index("-")])
            if owner is None:
                owner = 0
            local = code[code.index("-") + 1:] if code is not None and "-" in code else code
        k = key(code)
        if k is not None and k in self.index:
            for i in self.index[k]:
                r = self.rows[i]
                r["NombrePunto"] = r["NombreCorto"] = r["PuntoFacturacion"] = f["name"]
                if entity == "points":
                    r["Direccion"], r["SucursalId"], r["CiudadId"] = addr, suc, ciu
                else:
                    r["Estado"] = 1
            return None
        number = None
        if owner is not None:
            number = self.hw.get(owner, owner * 10000) + 1
            if number > INT32_MAX:
                return "code_overflow"
            self.hw[owner] = number
        row = {
            "CodigoPunto": code, "CodPuntoInterno": None if number is None else str(number),
            "ClienteId": owner, "CodPuntoCliente": local, "NombrePunto": f["name"],
            "NombreCorto": f["name"], "PuntoFacturacion": f["name"],
            "Direccion": addr if entity == "points" else "ATM",
            "SucursalId": suc if entity == "points" else 1,
            "CiudadId": ciu if entity == "points" else 11001,
            "TipoPunto": 0 if entity == "points" else 1, "Estado": 1, "FechaIngreso": "RUN",
        }
        self.rows.append(row)
        if k is not None:
            self.index[k] = [len(self.rows) - 1]
        return None


class Clients:
    def __init__(self, rows, floor):
        self.rows = {r["Id"]: dict(r) for r in rows}
        self.next_id = floor

    def snapshot_state(self):
        return {k: dict(v) for k, v in self.rows.items()}, self.next_id

    def restore(self, st):
        self.rows, self.next_id = {k: dict(v) for k, v in st[0].items()}, st[1]

    def apply(self, f):
        code, doc = lenient(f["client_code"]), lenient(f["tax_identification"])
        target = None
        if code is not None:
            if doc is not None:
                hits = [i for i, r in self.rows.items() if r["NumeroDocumento"] == doc]
                if hits:
                    target = min(hits)
            if target is None and code in self.rows:
                target = code
        ident = (f["identification_type"] or "").rstrip(" ").upper()
        vals = {
            "NombreCliente": f["commercial_name"], "RazonSocial": f["business_name"],
            "SiglasCliente": None if f["acronym"] is None else f["acronym"][:5],
            "TipoDocumento": 2 if f["identification_type"] is not None and ident == "CC" else 1,
            "NumeroDocumento": doc, "TipoCliente": 1, "Estado": f["active"],
        }
        if target is not None:
            self.rows[target].update(vals)
        else:
            if code is not None and code > 0:
                new_id = code
            else:
                self.next_id += 1
                new_id = self.next_id
            vals.update({"Id": new_id, "CiudadId": 11001})
            self.rows[new_id] = vals


def run(feed_rows, site_rows, client_rows, branches, cities, mode="abort", after=None):
    """Sequential sync of all snapshots. Returns (site rows, client rows, rejects).

    ``after(entity, snapshot_id, site rows, clients by Id)`` is called after each snapshot.
    """
    sites = Sites(site_rows, branches, cities)
    codes = [0] + [r["Id"] for r in client_rows]
    for _, _, recs in snapshots({"clients": feed_rows.get("clients", [])}):
        for _, raw in recs:
            f, _ = parse("clients", raw)
            if f is not None and lenient(f["client_code"]) is not None:
                codes.append(lenient(f["client_code"]))
    clients = Clients(client_rows, max(codes))
    rejects = []
    import copy

    for entity, sid, recs in snapshots(feed_rows):
        batch_start = None
        current_batch = None
        for o, raw in recs:
            b = o // 1000 + 1
            if b != current_batch:
                current_batch = b
                batch_start = copy.deepcopy(sites.rows) if entity != "clients" else clients.snapshot_state()
            f, reason = parse(entity, raw)
            if reason is None:
                reason = clients.apply(f) if entity == "clients" else sites.apply(entity, f)
            if reason is not None:
                rejects.append((entity, sid, o, reason))
                if mode == "abort":
                    if entity == "clients":
                        clients.restore(batch_start)
                    else:
                        sites.rows = batch_start
                        sites.rebuild()
                    break
        if after is not None:
            after(entity, sid, sites.rows, clients.rows)
    return sites.rows, list(clients.rows.values()), rejects
