"""Column expressions used by the catalogue builders and checks."""

from cohortlake.functions.text import (
    NULL_TOKENS,
    is_bool_text,
    is_int32_text,
    join_present_ids,
    null_if_token,
)

__all__ = [
    "NULL_TOKENS",
    "is_bool_text",
    "is_int32_text",
    "join_present_ids",
    "null_if_token",
]
