"""Column expressions: money rounding and formatting, safe numeric casts, key decoding."""
from claimscope.functions.numeric import (
    decimal_text,
    integer_text,
    nan_to_null,
    nan_to_zero,
    truncate_to_int,
    truncate_to_long,
)
from claimscope.functions.text import decode_object_key, decode_path_uri, ends_with_exact

__all__ = [
    "decimal_text",
    "decode_object_key",
    "decode_path_uri",
    "ends_with_exact",
    "integer_text",
    "nan_to_null",
    "nan_to_zero",
    "truncate_to_int",
    "truncate_to_long",
]
