"""Column tests shared by the change log and the JSON loader."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from staffbook.schema import TEXT_COLUMNS

# A whole number written with plain digits and an optional leading minus.
WHOLE_NUMBER = r"^-?[0-9]+\z"
# A decimal number: optional sign, digits with an optional fraction, optional exponent.
DECIMAL_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# A positive whole number in plain digits (listing parameters).
POSITIVE_DIGITS = r"^0*[1-9][0-9]*\z"


def is_blank(name: str) -> Column:
    """True where a change leaves the column alone: NULL, or '' for text.

    A single space is a value. Numbers are only blank when NULL; comparing a
    double with '' would fail under ANSI mode.
    """
    c = F.col(name)
    if name in TEXT_COLUMNS:
        return c.isNull() | (c == F.lit(""))
    return c.isNull()


def is_set(name: str) -> Column:
    return ~is_blank(name)
