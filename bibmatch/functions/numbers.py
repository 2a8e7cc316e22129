"""Lenient reading of numbers stored as text.

Record exports hold years and lookup ids as text such as ``2019``, ``2019.0``,
``-2019``, `` 2019 `` or ``n/a``.  These helpers read them without ever
raising under ANSI mode: anything that is not a plain signed decimal number
becomes null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain signed decimal number: optional sign, digits with an optional
# fractional part, or a bare fractional part.  No exponent, no inner spaces.
DECIMAL_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$"

# Wide enough for any year or id, with room for long fractional parts.
DECIMAL_TYPE = "decimal(38,18)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decimal_value(c: Column | str) -> Column:
    """The text, trimmed of spaces, as a decimal; null when it is not a number."""
    t = F.trim(_col(c))
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast(DECIMAL_TYPE))


def whole_number(c: Column | str) -> Column:
    """The text as a bigint when it is a whole decimal number (``812.0`` is
    812); null for fractions, non-numbers and null."""
    d = decimal_value(c)
    return F.when(d == F.floor(d), d.try_cast("bigint"))


def clean_year(c: Column | str) -> Column:
    """Absolute value rounded up: ``-2007.2`` gives 2008; unparsable gives null."""
    return F.ceil(F.abs(decimal_value(c))).try_cast("bigint")


def positive_year(c: Column | str) -> Column:
    """Absolute numeric value without rounding, as a double."""
    return F.abs(decimal_value(c)).cast("double")


def numeric_id(c: Column | str) -> Column:
    """An id text such as ``'42'`` read as a bigint (trimmed); null otherwise."""
    return F.trim(_col(c)).try_cast("bigint")
