"""Scalar helpers built only from Spark SQL expressions, so they stay inside
whole-stage code generation and never leave the JVM."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Characters treated as surrounding white space: space, tab, line feed,
#: carriage return, vertical tab and form feed.
WHITESPACE = " \t\n\r\x0b\x0c"

_INT_TEXT = r"^[ \t\n\r\x0b\x0c]*[+-]?[0-9]+[ \t\n\r\x0b\x0c]*$"


def strip_ws(col: Column) -> Column:
    """Remove surrounding white space (see ``WHITESPACE``); inner text is kept."""
    return F.btrim(col, F.lit(WHITESPACE))


def int_or_null(col: Column, type_name: str = "bigint") -> Column:
    """Read text as an integer: optional surrounding white space, a sign and leading
    zeros are allowed (``' 007'`` is 7). Anything else, or an overflow, is NULL."""
    return F.when(col.rlike(_INT_TEXT), strip_ws(col).try_cast(type_name))


def coerce_int(col: Column, default: int = 0, type_name: str = "int") -> Column:
    """Integer value of the text, or ``default`` when it does not read as one
    (``None``, empty and ``85.5`` all give the default)."""
    return F.coalesce(int_or_null(col, type_name), F.lit(default).cast(type_name))


def parse_offset_timestamp(col: Column) -> Column:
    """Read ``yyyy-MM-dd HH:mm:ss`` directly followed by ``+HH:MM`` or ``-HH:MM`` and
    convert it to a UTC timestamp; any other text, or an impossible date, is NULL.
    The length and the sign and colon positions are checked first, so the
    parser, which also takes ``Z``, only sees text of the exact shape."""
    shape = (
        (F.length(col) == 25)
        & F.substring(col, 20, 1).isin("+", "-")
        & (F.substring(col, 23, 1) == ":")
    )
    return F.when(shape, F.try_to_timestamp(col, F.lit("yyyy-MM-dd HH:mm:ssXXX")))


def parse_log_time(line: Column) -> Column:
    """UTC time between the first ``[`` of an access-log line and the next ``]``, written as
    ``01/Mar/2014:15:43:19 +0000``; NULL for any other text or an impossible time."""
    text = F.substring(line, F.instr(line, "[") + 1, F.lit(27))
    shape = (F.instr(line, "[") > 0) & text.rlike(r"^[0-9]{2}/[A-Z][a-z]{2}/[0-9]{4}(:[0-9]{2}){3} [+-][0-9]{4}\]$")
    return F.when(shape, F.try_to_timestamp(F.substring(text, 1, 26), F.lit("dd/MMM/yyyy:HH:mm:ss Z")))


def last_index_of(col: Column, needle: str) -> Column:
    """1-based position of the last occurrence of ``needle`` in ``col``; 0 if
    absent. ``substring_index`` with a negative count searches from the end, so
    no reversed copy of the string is built."""
    after = F.substring_index(col, needle, -1)
    pos = F.length(col) - F.length(after) - F.lit(len(needle) - 1)
    return F.when(pos >= 1, pos).otherwise(F.lit(0))


def linear_score(features: Column, weights: Sequence[float]) -> Column:
    """Dot product of an ``array<double>`` with fixed weights, no intercept.

    A vector whose length differs from the weights raises an error at run time
    rather than yielding NULL or a padded product."""
    w = F.array(*[F.lit(float(x)) for x in weights])
    checked = F.when(
        F.size(features) == len(weights), features
    ).otherwise(
        F.raise_error(
            F.concat(
                F.lit(f"feature vector length differs from the {len(weights)} weights: "),
                F.size(features).cast("string"),
            )
        )
    )
    return F.aggregate(
        F.zip_with(checked, w, lambda x, y: x * y), F.lit(0.0), lambda acc, v: acc + v
    )
