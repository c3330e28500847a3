"""Scalar column expressions.

Everything here builds a ``Column`` from built-in Spark functions, so it runs
inside whole-stage code generation; nothing calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT32_MAX = 2147483647
INT32_MIN = -2147483648

# Optional sign followed by ASCII digits, after surrounding spaces are removed.
_SIGNED_DIGITS = r"^[+-]?[0-9]+\z"
# Canonical UUID text: 8-4-4-4-12 hex digits, any case, optionally in braces.
_UUID = r"^(\{[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}\}|[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12})\z"

# Numbers a JSON parser may spell anew: decimals, exponents, minus zero.
_RESPELLED = r"(^|[:\[,\s])(-0|-?[0-9]+[.eE])"
# The JSON text up to the next number outside of strings, and the number. Nothing in it
# backtracks, so texts of any length need no stack.
_NEXT_NUMBER = r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)(-?[0-9][0-9.eE+-]*+)'
_MARK = "\ue000"  # a character for private use

# First letters of a variant's type and the kind they stand for; all other types are numbers.
_KINDS = {"STRI": "string", "VOID": "null", "OBJE": "object", "ARRA": "array", "BOOL": "boolean"}

# Masking of log text: a single-quoted key, any white space, then a non-empty
# single-quoted value. The replacement keeps the key and one space.
SENSITIVE_KEYS = ("tax_identification", "client_code")
MASK_TOKEN = "'***MASKED***'"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lenient_int(c: Column | str) -> Column:
    """Read text as a 32-bit integer the way the target database converts it.

    Spaces around the text are ignored. An optional sign and ASCII digits give
    the integer when it fits in 32 bits; empty or all-space text and a lone sign
    give 0; anything else (decimals, exponents, tabs, letters, overflow) and
    NULL give NULL.
    """
    s = F.trim(_col(c))
    return (
        F.when(s.isNull(), F.lit(None).cast("int"))
        .when((s == "") | (s == "+") | (s == "-"), F.lit(0))
        # try_cast yields NULL beyond 32 bits, also for digit runs too long for a long.
        .when(s.rlike(_SIGNED_DIGITS), s.try_cast("int"))
        .otherwise(F.lit(None).cast("int"))
    )


def match_key(c: Column | str, case_counts: bool = False) -> Column:
    """Key under which codes and names compare: trailing spaces removed, lower case.

    Leading spaces and accents still count. NULL stays NULL. Every character maps to one
    character, whatever stands around it; the two that ``lower`` treats otherwise go first.
    With ``case_counts`` the case is kept, as a database with a binary collation compares.
    """
    trimmed = F.rtrim(_col(c))
    return trimmed if case_counts else F.lower(F.translate(trimmed, "İΣ", "iσ"))


def cut(c: Column | str, width: int) -> Column:
    """First ``width`` characters (code points) of a string; NULL stays NULL."""
    return F.substring(_col(c), 1, width)


def is_uuid(c: Column | str) -> Column:
    return _col(c).rlike(_UUID)


def mark_numbers(json: Column | str) -> Column:
    """Turn the numbers of a JSON text into marked strings, so that parsing it to strings
    keeps them as written (``1.10``, ``1E5``); ``unmark_numbers`` takes the marks off."""
    c = _col(json)
    marked = F.regexp_replace(c, F.lit(_NEXT_NUMBER), F.lit(f'$1"{_MARK}$2"'))
    return F.when(c.rlike(_RESPELLED), marked).otherwise(c)


def unmark_numbers(text: Column) -> Column:
    plain = F.regexp_replace(text, F.lit(f'"?{_MARK}([0-9.eE+-]+)"?'), F.lit("$1"))
    return F.when(F.contains(text, F.lit(_MARK)), plain).otherwise(text)


def json_kind(variant_field: Column) -> Column:
    """Kind of a parsed JSON value: object, array, null, string, number, boolean.

    NULL when the key was absent.
    """
    t = F.schema_of_variant(variant_field)
    # A lookup instead of a chain of comparisons keeps the generated code of many fields short enough to be compiled.
    names = F.create_map(*[F.lit(x) for pair in _KINDS.items() for x in pair])
    return F.when(t.isNotNull(), F.coalesce(F.try_element_at(names, F.substring(t, 1, 4)), F.lit("number")))


def _sensitive_pattern(key: str) -> str:
    return "(?U)'" + key + r"':\s*'[^']+'"


def mask_sensitive(c: Column | str, keys: tuple[str, ...] = SENSITIVE_KEYS) -> Column:
    """Replace every non-empty single-quoted value of the given keys with a mask."""
    out = _col(c)
    for key in keys:
        out = F.regexp_replace(out, F.lit(_sensitive_pattern(key)), F.lit("'" + key + "': " + MASK_TOKEN))
    return out


def masked_value_count(c: Column | str, keys: tuple[str, ...] = SENSITIVE_KEYS) -> Column:
    """How many values ``mask_sensitive`` replaces in the text."""
    total = F.lit(0)
    for key in keys:
        total = total + F.coalesce(F.regexp_count(_col(c), F.lit(_sensitive_pattern(key))), F.lit(0))
    return total.cast("long")
