"""Column functions: lenient integers, match keys, masking, catalog classes."""

from pyspark.sql import functions as F

from syncwright.functions.columns import lenient_int, mask_sensitive, masked_value_count, match_key


def _one(spark, expr, values, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {kind}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_lenient_int_reads_signed_digits(spark):
    assert _one(spark, lenient_int, [" 12 ", "+7", "007", "-5"]) == [12, 7, 7, -5]


def test_lenient_int_blank_and_lone_sign_are_zero(spark):
    assert _one(spark, lenient_int, ["", "  ", "+", "-"]) == [0, 0, 0, 0]


def test_lenient_int_rejects_everything_else(spark):
    vals = ["1.5", "1e3", "900123456-7", "2147483648", None, "\t5", "1 2", "0x10", "1_000", "99999999999999999999"]
    assert _one(spark, lenient_int, vals) == [None] * len(vals)


def test_lenient_int_bounds(spark):
    assert _one(spark, lenient_int, ["2147483647", "-2147483648", "-2147483649"]) == [2147483647, -2147483648, None]


def test_match_key_ignores_case_and_trailing_spaces_only(spark):
    assert _one(spark, match_key, ["Cali  ", " cali", "CALÍ", None]) == ["cali", " cali", "calí", None]


def test_masking_examples(spark):
    # Made-up log lines for the test.
    src = [
        "{'client_code': '88', 'tax_identification':'900'}",
        '{"client_code": "88"}',
        "{'client_code': 88}",
        "{'client_code': ''}",
        "{'Client_Code': '88'}",
        "{'client_code':   'a\nb'}",
    ]
    want = [
        "{'client_code': '***MASKED***', 'tax_identification': '***MASKED***'}",
        '{"client_code": "88"}',
        "{'client_code': 88}",
        "{'client_code': ''}",
        "{'Client_Code': '88'}",
        "{'client_code': '***MASKED***'}",
    ]
    assert _one(spark, mask_sensitive, src) == want
    assert _one(spark, masked_value_count, src) == [2, 0, 0, 0, 0, 1]
    assert _one(spark, mask_sensitive, want) == want


def test_text_before_a_line_break_is_not_a_number(spark):
    rows = spark.createDataFrame([("12",), ("12\n",), (" 12 ",)], "v string").select(lenient_int("v").alias("n")).collect()
    assert [r.n for r in rows] == [12, None, 12]
