"""Parsing of codes that arrive as text or as numbers of varying type."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A decimal integer, optionally signed, after surrounding white space is trimmed.
INTEGER_TEXT = r"^[+-]?[0-9]+$"


def trimmed(text: Column | str) -> Column:
    """Text without the white space around it."""
    return F.regexp_replace(F.col(text) if isinstance(text, str) else text, r"^\s+|\s+$", "")


def is_integer_text(text: Column | str) -> Column:
    """Whether a text, trimmed, is a decimal integer of any length."""
    return trimmed(text).rlike(INTEGER_TEXT)


def integer_id(text: Column | str) -> Column:
    """Read a text id as a bigint: trimmed of surrounding white space, decimal digits only.

    Anything else (``n/a``, ``1.5``, NULL, out of range) gives NULL, so a malformed lookup
    key matches nothing instead of failing the job.
    """
    c = trimmed(text)
    return F.when(c.rlike(INTEGER_TEXT), c.try_cast("bigint"))


def payment_code_text(code: Column | str, data_type: T.DataType) -> Column:
    """Payment code as the decimal text of its integer value.

    Integers print as they are; a double prints through bigint, so 1.0 gives '1'; a
    non-integral double gives NULL; text passes through.
    """
    c = F.col(code) if isinstance(code, str) else code
    if isinstance(data_type, T.StringType):
        return c
    if isinstance(data_type, (T.FloatType, T.DoubleType, T.DecimalType)):
        return F.when(c == F.floor(c), c.cast("bigint").cast("string"))
    return c.cast("bigint").cast("string")
