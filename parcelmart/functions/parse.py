"""Loud typing of landed text.

Staging casts must fail instead of silently producing NULL.  Spark's ANSI
mode already raises on a bad cast, but a caller's session may have it off,
so each parse here uses ``try_cast`` and raises explicitly when a non-NULL
input did not parse.  The check stays a JVM expression inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import blank_to_null


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_or_fail(c: Column | str, type_name: str, what: str) -> Column:
    """Cast text to ``type_name``; NULL stays NULL, anything unparsable raises."""
    src = _col(c)
    parsed = src.try_cast(type_name)
    message = F.concat(F.lit(f"cannot parse {what} as {type_name}: '"), src, F.lit("'"))
    return F.when(src.isNotNull() & parsed.isNull(), F.raise_error(message)).otherwise(parsed)


def timestamp_or_fail(c: Column | str, what: str) -> Column:
    """``timestamp_ntz`` from 'YYYY-MM-DD HH:MM:SS' text, with no blank guard."""
    return parse_or_fail(c, "timestamp_ntz", what)


def optional_timestamp(c: Column | str, what: str) -> Column:
    """Like :func:`timestamp_or_fail`, but '' (a stage not reached yet) gives NULL."""
    src = _col(c)
    return timestamp_or_fail(F.when(src == F.lit(""), F.lit(None).cast("string")).otherwise(src), what)


def long_or_fail(c: Column | str, what: str) -> Column:
    return parse_or_fail(c, "long", what)


def money_or_fail(c: Column | str, what: str) -> Column:
    """``decimal(10,2)`` from two-decimal text such as '129.90'."""
    return parse_or_fail(c, "decimal(10,2)", what)


def optional_long(c: Column | str, what: str) -> Column:
    """Trimmed integer text; '' or NULL gives NULL, anything else must parse."""
    return long_or_fail(blank_to_null(c), what)
