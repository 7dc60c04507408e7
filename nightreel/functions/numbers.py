"""Numeric string parsing.

Spark's casts accept non-standard values (`5d`, `inf`, `0x1p3`) and trim only ASCII whitespace, so
every parser here validates its input with a regex. None depends on the session's ANSI mode.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, regexp_replace, when
from pyspark.sql.types import DataType, IntegralType

from nightreel.functions.text import ColumnOrName, matches, strip

INTEGER = r"[+-]?[0-9]++"
NUMBER = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"


def number(text: ColumnOrName) -> Column:
    """Parse the text as a double, returning null if it is malformed or not finite."""
    value = strip(text).try_cast("double")
    return when(matches(text, NUMBER) & (F.abs(value) < math.inf), value)


def parse_number(text: ColumnOrName, data_type: DataType) -> Column:
    """Parse as the given numeric type, or null. Integer types reject decimals and exponents."""
    if isinstance(data_type, IntegralType):
        return when(matches(text, INTEGER), strip(text).try_cast(data_type))
    return number(text)


def parse_integer_or_zero(text: ColumnOrName, data_type: str) -> Column:
    """Parse a number and truncate toward zero. Return 0 if it is null, malformed or overflows."""
    trimmed = strip(text)
    value = when(matches(text, INTEGER), trimmed.try_cast(data_type)).when(
        matches(text, NUMBER), trimmed.try_cast("double").try_cast(data_type)
    )
    return coalesce(value, lit(0))


def digits_as_number(text: ColumnOrName) -> Column:
    """Parse a number after removing everything but digits and dots. Return null if invalid.

    `$12,345` becomes 12345. Signs and suffixes are dropped, so `$31.4M` becomes 31.4.
    """
    return number(regexp_replace(text, "[^0-9.]+", ""))
