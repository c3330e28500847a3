"""Reference SQL for queries whose result plain SQL can state, used by the tests.

Each statement runs on DuckDB over the tables registered as views under their
names and must equal the Spark query's result as a multiset of rows. The
lenient integer rule is spelled out with a regular-expression guard, since
DuckDB's own TRY_CAST accepts decimals and exponents that the rule rejects.
"""


def lenient(x: str) -> str:
    t = f"trim({x}, ' ')"
    return (
        f"(CASE WHEN {x} IS NULL THEN NULL WHEN {t} IN ('', '+', '-') THEN 0 "
        f"WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN TRY_CAST({t} AS INTEGER) END)"
    )


def field(entity_field: str, width: int | None = None) -> str:
    v = f"json_extract_string(record, '$.{entity_field}')"
    return f"left({v}, {width})" if width else v


OBJECT = "json_valid(record) AND json_type(record) = 'OBJECT'"

ORACLE_SQL: dict[str, str] = {
    "site_high_water": f"""
        SELECT ClienteId, MAX(n) AS high_water, COUNT(*) AS sites, COUNT(n) AS numbered
        FROM (SELECT ClienteId, {lenient('CodPuntoInterno')} AS n FROM site_master WHERE ClienteId IS NOT NULL)
        GROUP BY ClienteId""",
    "site_number_collisions": f"""
        SELECT n AS number, COUNT(DISTINCT ClienteId) AS owners, COUNT(*) AS sites,
               MIN(ClienteId) AS min_owner, MAX(ClienteId) AS max_owner
        FROM (SELECT ClienteId, {lenient('CodPuntoInterno')} AS n FROM site_master)
        WHERE ClienteId IS NOT NULL AND n IS NOT NULL
        GROUP BY n HAVING COUNT(DISTINCT ClienteId) >= 2""",
    "numbering_headroom": f"""
        WITH hw AS (
            SELECT ClienteId, MAX({lenient('CodPuntoInterno')}) AS high_water
            FROM site_master WHERE ClienteId IS NOT NULL GROUP BY ClienteId)
        SELECT ClienteId, high_water, CAST(ClienteId AS BIGINT) * 10000 + 9999 AS range_end,
               CAST(ClienteId AS BIGINT) * 10000 + 9999 - high_water AS headroom,
               CAST(ClienteId AS BIGINT) * 10000 + 9999 - high_water < 0 AS exceeded,
               (CAST(ClienteId AS BIGINT) * 10000 + 1 > 2147483647) OR (CAST(high_water AS BIGINT) + 1 > 2147483647) AS overflow_risk
        FROM hw WHERE high_water IS NOT NULL AND ClienteId >= 0""",
    "shared_client_documents": """
        SELECT NumeroDocumento, COUNT(*) AS clients, MIN(Id) AS chosen_id, MAX(Id) AS max_id
        FROM client_master WHERE NumeroDocumento IS NOT NULL
        GROUP BY NumeroDocumento HAVING COUNT(*) >= 2""",
    "owner_site_summary": """
        SELECT s.ClienteId, COUNT(*) AS rows,
               COUNT(*) FILTER (WHERE TipoPunto = 0) AS points, COUNT(*) FILTER (WHERE TipoPunto = 1) AS atms,
               COUNT(*) FILTER (WHERE Estado = 1) AS active, COUNT(FechaRetiro) AS retired,
               bool_or(c.Id IS NOT NULL) AS is_client
        FROM site_master s LEFT JOIN (SELECT DISTINCT Id FROM client_master) c ON c.Id = s.ClienteId
        GROUP BY s.ClienteId""",
    "branch_lookup_table": """
        SELECT 'branch' AS dimension, lower(rtrim(NombreSucursal)) AS match_key, MIN(Id) AS id, COUNT(*) AS names
        FROM branch_dim WHERE NombreSucursal IS NOT NULL GROUP BY 2
        UNION ALL
        SELECT 'city', lower(rtrim(NombreCiudad)), MIN(Id), COUNT(*)
        FROM city_dim WHERE NombreCiudad IS NOT NULL GROUP BY 2""",
    "assign_batches": """
        SELECT DISTINCT entity, snapshot_id, ord, ord // 1000 + 1 AS batch_no FROM (
            SELECT 'clients' AS entity, snapshot_id, ord FROM client_feed
            UNION ALL SELECT 'points', snapshot_id, ord FROM point_feed
            UNION ALL SELECT 'atms', snapshot_id, ord FROM atm_feed)""",
    "late_rows": """
        WITH f AS (
            SELECT 'clients' AS entity, * FROM client_feed UNION ALL
            SELECT 'points', * FROM point_feed UNION ALL SELECT 'atms', * FROM atm_feed),
        snaps AS (
            SELECT entity, snapshot_id, MIN(source) AS source, MIN(taken_at) AS taken_at FROM f GROUP BY 1, 2),
        nxt AS (
            SELECT entity, snapshot_id,
                   lead(taken_at) OVER (PARTITION BY entity, source ORDER BY taken_at, snapshot_id) AS next_taken_at
            FROM snaps),
        firsts AS (SELECT entity, snapshot_id, ord, MIN(landed_at) AS landed_at FROM f GROUP BY 1, 2, 3)
        SELECT r.entity, r.snapshot_id, r.ord, r.landed_at,
               CAST(floor((epoch_us(r.landed_at) - epoch_us(n.next_taken_at)) / 1e6) AS BIGINT) AS lateness_seconds
        FROM firsts r JOIN nxt n USING (entity, snapshot_id)
        WHERE r.landed_at > n.next_taken_at""",
    "stale_sites": f"""
        WITH codes AS (
            SELECT lower(rtrim({field('code', 50)})) AS k FROM point_feed WHERE {OBJECT}
            UNION SELECT lower(rtrim({field('internal_code', 50)})) FROM atm_feed WHERE {OBJECT})
        SELECT CodigoPunto, ClienteId, TipoPunto, Estado, FechaIngreso FROM site_master
        WHERE CodigoPunto IS NOT NULL
          AND lower(rtrim(CodigoPunto)) NOT IN (SELECT k FROM codes WHERE k IS NOT NULL)""",
    "lookup_branch": f"""
        WITH p AS (
            SELECT DISTINCT snapshot_id, ord, {field('branch', 100)} AS branch FROM point_feed WHERE {OBJECT}),
        b AS (SELECT lower(rtrim(NombreSucursal)) AS k, MIN(Id) AS id FROM branch_dim
              WHERE NombreSucursal IS NOT NULL GROUP BY 1)
        SELECT snapshot_id, ord, branch, COALESCE(b.id, 1) AS sucursal_id, b.id IS NOT NULL AS matched
        FROM p LEFT JOIN b ON b.k = lower(rtrim(p.branch))""",
    "duplicate_feed_keys": f"""
        WITH r AS (
            SELECT DISTINCT 'points' AS entity, snapshot_id, ord, {field('code', 50)} AS raw,
                   lower(rtrim({field('code', 50)})) AS key FROM point_feed WHERE {OBJECT}
            UNION ALL
            SELECT DISTINCT 'atms', snapshot_id, ord, {field('internal_code', 50)},
                   lower(rtrim({field('internal_code', 50)})) FROM atm_feed WHERE {OBJECT}
            UNION ALL
            SELECT DISTINCT 'clients', snapshot_id, ord, {field('client_code', 50)},
                   CAST({lenient(field('client_code', 50))} AS VARCHAR) FROM client_feed WHERE {OBJECT})
        SELECT entity, snapshot_id, key, COUNT(*) AS records, COUNT(DISTINCT raw) AS spellings,
               MIN(ord) AS first_ord, MAX(ord) AS last_ord
        FROM r WHERE key IS NOT NULL GROUP BY 1, 2, 3 HAVING COUNT(*) >= 2""",
}
