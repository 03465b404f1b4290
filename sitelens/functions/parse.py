"""Parsing report text: dates and numbers, as Column expressions.

Report values arrive as text. Two number policies exist:

* lenient (page feed): digits are an integer, other text that reads as a
  decimal or exponent number is that number, anything else is NULL; an integer
  column takes NULL for a fractional value;
* strict (event and audience feeds): text with a '.' is a decimal, other text
  an integer; anything that fails, or a fraction in an integer column, is an
  error that rejects the whole payload.

Each helper returns the parsed value; the ``*_ok`` forms say whether a strict
parse succeeded, so a payload can be checked before it is loaded.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT_MIN, INT_MAX = -(2 ** 31), 2 ** 31 - 1
# Number shapes accepted from report text: optional sign, digits with an
# optional decimal point, optional exponent; surrounding spaces allowed.
DECIMAL_TEXT = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
INTEGER_TEXT = r"^\s*[+-]?[0-9]+\s*$"


def report_date(text: Column) -> Column:
    """A yyyyMMdd date, NULL when the text is not a valid date."""
    return F.try_to_date(text, "yyyyMMdd")


def _integral_int(value: Column) -> Column:
    """An integer-valued double as INT; NULL for a fraction or out of range."""
    ok = (value == F.floor(value)) & value.between(INT_MIN, INT_MAX)
    return F.when(ok, value.cast("long").cast("int"))


def lenient_number(text: Column) -> Column:
    digits = text.rlike(r"^[0-9]+$")
    return (F.when(digits, text.try_cast("long").cast("double"))
            .when(text.rlike(DECIMAL_TEXT), text.try_cast("double")))


def lenient_int(text: Column) -> Column:
    return _integral_int(lenient_number(text))


def lenient_float(text: Column) -> Column:
    return lenient_number(text).cast("float")


def strict_number(text: Column) -> Column:
    return (F.when(text.contains("."), F.when(text.rlike(DECIMAL_TEXT), text.try_cast("double")))
            .when(text.rlike(INTEGER_TEXT), text.try_cast("long").cast("double")))


def strict_int(text: Column) -> Column:
    return _integral_int(strict_number(text))


def strict_float(text: Column) -> Column:
    return strict_number(text).cast("float")


def strict_int_ok(text: Column) -> Column:
    return strict_int(text).isNotNull()


def strict_float_ok(text: Column) -> Column:
    return strict_number(text).isNotNull()


def first_session_date(text: Column, date: Column) -> Column:
    """The first-visit date, or the row's own date when it is empty, '(not set)'
    or not a valid date."""
    return F.coalesce(report_date(text), date)
