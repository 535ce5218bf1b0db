"""Text rules applied to CSV fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An integer field: optional surrounding spaces, an optional sign, decimal digits,
# and nothing after them (``$`` would allow a line break).
INT_TEXT_PATTERN = r"^ *[+-]?[0-9]+ *\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def empty_to_null(text: Column | str) -> Column:
    """The empty string becomes NULL; everything else, spaces included, stays."""
    c = _col(text)
    return F.when(c != F.lit(""), c)


def parse_int32(text: Column | str) -> Column:
    """Text read as a 32-bit integer, or NULL.

    Accepts surrounding spaces, an optional ``+`` or ``-`` and decimal digits
    within range: ``'00'``, ``'+0'``, ``' 0'`` and ``'0 '`` give 0. ``'x'``,
    ``'1.0'``, ``'true'``, ``'1_0'`` and out-of-range values give NULL.
    """
    c = _col(text)
    # Nearly every text is one of the two flags, which need no pattern.
    flag = F.when(c == "0", 0).when(c == "1", 1)
    return flag.when(c.rlike(INT_TEXT_PATTERN), F.trim(c).try_cast("int"))


def failure_is_bad(text: Column | str) -> Column:
    """True when a present, non-empty failure text is not an integer.

    False for the empty string and for integers; NULL when the text is NULL.
    """
    c = _col(text)
    return F.when(c.isNotNull(), (c != F.lit("")) & parse_int32(c).isNull())
