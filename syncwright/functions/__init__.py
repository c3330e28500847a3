"""Column expressions shared by the operators."""

from syncwright.functions.columns import (
    INT32_MAX,
    INT32_MIN,
    cut,
    lenient_int,
    mask_sensitive,
    masked_value_count,
    match_key,
    is_uuid,
    json_kind,
)
