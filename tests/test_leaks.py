"""Values that masking leaves readable. All log lines, ids and codes are made up for the test."""

from syncwright.plans.leaks import known_tax_ids, readable_values


def test_known_tax_ids(spark):
    clients = spark.createDataFrame([(900123,), (0,), (-5,), (None,)], "NumeroDocumento int")
    texts = [" 800456-7 ", "0077", "000", "00-1", "12-34", "1.5", "", None, "900123"]
    records = spark.createDataFrame([(t,) for t in texts], "tax_identification string")
    assert sorted(r.value for r in known_tax_ids(clients, records).collect()) == ["0077", "800456", "900123"]


def test_readable_values(spark):
    lines = [
        "{'tax_identification': '900123', 'client_code': '17'}",
        '{"tax_identification": "900123", "client_code": "17", "Client_Code":18}',
        "GET /clients/900123?again=900123 9001234 x900123y",
        "'client_code': 12.5, 'client_code': 13, \"client_code\": \"\", 'client_code' : 14",
        "'client_code': \"a b\" 'CLIENT_CODE':\n'c'",
        "nothing",
    ]
    log = spark.createDataFrame(list(enumerate(lines)), "log_id long, message string")
    ids = spark.createDataFrame([("900123",)], "value string")
    assert sorted(map(tuple, readable_values(log, ids).collect())) == [
        (1, "client_code", "17", 1), (1, "client_code", "18", 1), (1, "tax_identification", "900123", 1),
        (2, "tax_identification", "900123", 3), (3, "client_code", "13", 1), (4, "client_code", "a b", 1), (4, "client_code", "c", 1),
    ]
