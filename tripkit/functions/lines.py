"""Expressions for parsing raw delimited text lines without Python workers.

The exports these jobs read are not quoted, so a line is split on its separator with
``split(..., -1)``, which keeps empty fields, and every field is checked and cast with
``try_cast``: a malformed value becomes a reason on the line instead of a failed task.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# A field of ASCII digits only, and one with an optional leading minus sign.
DIGITS = r"^[0-9]+\z"
SIGNED_DIGITS = r"^-?[0-9]+\z"


def strip_one_cr(value: Column) -> Column:
    """The line without one trailing carriage return, if it has one."""
    return F.when(value.endswith("\r"), value.substr(F.lit(1), F.length(value) - 1)).otherwise(value)


def split_fields(line: Column, sep: str) -> Column:
    """All fields of a line, empty ones included (the separator is taken literally)."""
    return F.split(line, re.escape(sep), -1)


def field(fields: Column, i: int) -> Column:
    """Field ``i`` counted from 0, null when the line is shorter."""
    return F.get(fields, i)


def trim_spaces(value: Column) -> Column:
    """Trim space characters (only U+0020) from both ends."""
    return F.trim(value)


def is_digits(value: Column) -> Column:
    return F.coalesce(value.rlike(DIGITS), F.lit(False))


def is_signed_digits(value: Column) -> Column:
    return F.coalesce(value.rlike(SIGNED_DIGITS), F.lit(False))


def cast_digits(value: Column, type_name: str) -> Column:
    """Digits cast to an integer type; null when not digits or too large for the type."""
    return F.when(is_digits(value), value.try_cast(type_name))
