"""Schemas of the landed feeds, the raw responses and the target tables."""

from __future__ import annotations

from pyspark.sql import types as T

FEED_SCHEMA = T.StructType(
    [
        T.StructField("snapshot_id", T.LongType()),
        T.StructField("ord", T.LongType()),
        T.StructField("taken_at", T.TimestampType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("source", T.StringType()),
        T.StructField("record", T.StringType()),
    ]
)

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("manifest_id", T.LongType()),
        T.StructField("source", T.StringType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

CATALOG_BODY_SCHEMA = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("manifest_id", T.LongType()),
        T.StructField("source", T.StringType()),
        T.StructField("entity", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

SYNC_LOG_SCHEMA = T.StructType(
    [
        T.StructField("log_id", T.LongType()),
        T.StructField("logged_at", T.TimestampType()),
        T.StructField("level", T.StringType()),
        T.StructField("logger", T.StringType()),
        T.StructField("message", T.StringType()),
    ]
)

BRANCH_SCHEMA = T.StructType([T.StructField("Id", T.IntegerType()), T.StructField("NombreSucursal", T.StringType())])
CITY_SCHEMA = T.StructType([T.StructField("Id", T.IntegerType()), T.StructField("NombreCiudad", T.StringType())])

CLIENT_SCHEMA = T.StructType(
    [
        T.StructField("Id", T.LongType()),
        T.StructField("NombreCliente", T.StringType()),
        T.StructField("RazonSocial", T.StringType()),
        T.StructField("SiglasCliente", T.StringType()),
        T.StructField("TipoDocumento", T.IntegerType()),
        T.StructField("NumeroDocumento", T.IntegerType()),
        T.StructField("CiudadId", T.IntegerType()),
        T.StructField("TipoCliente", T.IntegerType()),
        T.StructField("Estado", T.BooleanType()),
    ]
)
CLIENT_COLUMNS = [f.name for f in CLIENT_SCHEMA.fields]

# Site table layout in column order: (name, type, value given to a new site).
# The value is a constant, or one of the markers below that the upsert fills in:
#   code, number, owner, local_code, name, address, branch, city, run_date, site_type.
# Constants are the defaults the insert statements write: 0 for the counters,
# '100' for the radius, 'U' for coverage, business type 7, state 1, route 1.
SITE_LAYOUT: list[tuple[str, str, object]] = [
    ("CodigoPunto", "string", "code"),
    ("CodPuntoInterno", "string", "number"),
    ("ClienteId", "int", "owner"),
    ("CodPuntoCliente", "string", "local_code"),
    ("CodClientePrincipal", "int", 0),
    ("NombrePunto", "string", "name"),
    ("NombreCorto", "string", "name"),
    ("PuntoFacturacion", "string", "name"),
    ("Direccion", "string", "address"),
    ("Telefono", "string", None),
    ("Responsable", "string", None),
    ("CargoResponsable", "string", None),
    ("CorreoResponsable", "string", None),
    ("SucursalId", "int", "branch"),
    ("CiudadId", "int", "city"),
    ("Latitud", "string", None),
    ("Longitud", "string", None),
    ("RadioPunto", "string", "100"),
    ("BaseCambio", "int", 0),
    ("LlavesPunto", "int", 0),
    ("SobresPunto", "int", 0),
    ("ChequesPunto", "int", 0),
    ("FondoPunto", "int", 0),
    ("CodigoFondo", "string", None),
    ("TrasladoPunto", "int", 0),
    ("CoberturaPunto", "string", "U"),
    ("FechaIngreso", "date", "run_date"),
    ("FechaRetiro", "date", None),
    ("TipoPunto", "int", "site_type"),
    ("TipoNegocio", "int", 7),
    ("DocumentosPunto", "int", 0),
    ("ExistenciasPunto", "int", 0),
    ("PrediccionPunto", "int", 0),
    ("CustodiaPunto", "int", 0),
    ("OtrosValoresPunto", "int", 0),
    ("Otros", "string", None),
    ("LiberacionEfectivoPunto", "int", 0),
    ("EscalaInterurbanos", "int", 0),
    ("CodSistemaExterno", "string", None),
    ("NivelRiesgo", "string", None),
    ("CodigoRango", "string", None),
    ("InfoRangoAtencion", "string", None),
    ("Bateria", "int", 0),
    ("BateriaAtm", "string", None),
    ("LocalizacionAtm", "string", None),
    ("EmergenciaAtm", "int", 0),
    ("PrimeraProvision", "string", None),
    ("MarcaAtm", "string", None),
    ("ModalidadAtm", "string", None),
    ("SeteoId", "string", None),
    ("Divisa", "string", None),
    ("SolicitudWsAtm", "int", 0),
    ("TipoAtm", "string", None),
    ("PorcentajeAgotamiento", "string", None),
    ("CriticidadAtm", "string", None),
    ("Consignacion", "string", None),
    ("CodigoComposicion", "string", None),
    ("Estado", "int", 1),
    ("CartaInclusion", "string", None),
    ("RutaId", "int", 1),
    ("BaseCambioId", "string", None),
]

SITE_COLUMNS = [name for name, _, _ in SITE_LAYOUT]
SITE_SCHEMA = T.StructType(
    [
        T.StructField(
            name,
            {"string": T.StringType(), "int": T.IntegerType(), "date": T.DateType()}[kind],
        )
        for name, kind, _ in SITE_LAYOUT
    ]
)

# The site columns the sync reports return; the full layout is what gets written.
SITE_REPORT_COLUMNS = [
    "CodigoPunto",
    "CodPuntoInterno",
    "ClienteId",
    "CodPuntoCliente",
    "NombrePunto",
    "Direccion",
    "SucursalId",
    "CiudadId",
    "TipoPunto",
    "Estado",
    "FechaIngreso",
]

# Record fields each catalog carries, with the width the upsert cuts them to.
# ``id`` is a UUID and ``is_active`` a bit; they are not cut.
CLIENT_FIELDS = {
    "id": None,
    "client_code": 50,
    "business_name": 200,
    "commercial_name": 200,
    "identification_type": 20,
    "tax_identification": 50,
    "client_type": 50,
    "acronym": 50,
    "is_active": None,
}
POINT_FIELDS = {"id": None, "code": 50, "name": 150, "address": 200, "branch": 100}
ATM_FIELDS = {
    "id": None,
    "internal_code": 50,
    "client_code": 50,
    "name": 150,
    "brand": 100,
    "model": 100,
    "client_name": 200,
}
ENTITY_FIELDS = {"clients": CLIENT_FIELDS, "points": POINT_FIELDS, "atms": ATM_FIELDS}

# The order in which a sync cycle applies entities whose snapshots tie in time.
ENTITY_ORDER = {"clients": 0, "points": 1, "atms": 2}
ENTITIES = ("clients", "points", "atms")

DEFAULT_BRANCH = 1
DEFAULT_CITY = 11001
DEFAULT_BATCH_SIZE = 1000
