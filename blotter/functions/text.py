"""Text cleaning expressions shared by the code table, CSV rows and JSON payloads."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000 to U+0020 (spaces, tabs, line breaks and other controls):
# what a Java-style trim() removes at both ends. Spark's own trim() only removes
# spaces, so tabs in the code file would survive it.
_EDGE_CONTROL = r"^[\x00-\x20]+|[\x00-\x20]+$"
_ALL_CONTROL = r"^[\x00-\x20]*$"

# The six spellings of a boolean the CSV export accepts: lower, capitalised
# and upper case.
CSV_TRUE = ("true", "True", "TRUE")
CSV_FALSE = ("false", "False", "FALSE")

# A decimal number as a JVM double parser reads it: optional sign, digits with
# an optional fraction and exponent, or the words NaN and Infinity.
_DECIMAL = r"^[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)$"


def trim_control(c: Column | str) -> Column:
    """Remove characters up to U+0020 from both ends."""
    return F.regexp_replace(_col(c), _EDGE_CONTROL, "")


def is_blank(c: Column | str) -> Column:
    """True when the text is null or holds only characters up to U+0020."""
    col = _col(c)
    return col.isNull() | col.rlike(_ALL_CONTROL)


def normalise_code(c: Column | str) -> Column:
    """Offence code as the code table keys it.

    Trimmed; a code of ASCII digits only becomes its integer written with at
    least four digits (``110`` -> ``0110``, ``00110`` -> ``0110``); any other
    code stays as trimmed. Works on arbitrarily long digit strings, unlike a
    cast to int followed by ``%04d``.
    """
    t = trim_control(c)
    digits = F.regexp_replace(t, r"^0+(?=[0-9])", "")
    padded = F.when(F.length(digits) >= 4, digits).otherwise(F.lpad(digits, 4, "0"))
    return F.when(t.rlike(r"^[0-9]+$"), padded).otherwise(t)


def decimal_value(c: Column | str) -> Column:
    """The double value of decimal text, null when it is not a number."""
    t = trim_control(c)
    return F.when(t.rlike(_DECIMAL), t.try_cast("double"))


def is_csv_boolean(c: Column | str) -> Column:
    col = _col(c)
    return col.isin(*CSV_TRUE, *CSV_FALSE)


def csv_boolean(c: Column | str) -> Column:
    """True only for the accepted spellings of true; null and others are false."""
    return F.coalesce(_col(c).isin(*CSV_TRUE), F.lit(False))


def is_boolean_text_any_case(c: Column | str) -> Column:
    return F.lower(_col(c)).isin("true", "false")


def boolean_text_any_case(c: Column | str) -> Column:
    return F.coalesce(F.lower(_col(c)) == F.lit("true"), F.lit(False))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
