"""Scalar column functions shared by the parsers and operators."""

from rowsmith.functions.scalar import (
    WHITESPACE,
    coerce_int,
    int_or_null,
    last_index_of,
    linear_score,
    parse_offset_timestamp,
    strip_ws,
)

__all__ = [
    "WHITESPACE",
    "coerce_int",
    "int_or_null",
    "last_index_of",
    "linear_score",
    "parse_offset_timestamp",
    "strip_ws",
]
