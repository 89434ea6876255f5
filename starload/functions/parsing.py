"""Parsers for feed text. A value that does not parse becomes NULL, never an error.

The parsers avoid regular expressions in the per-row path: ``try_cast`` to integer
and decimal types already rejects any text that is not a plain number, and dates
and times are checked by the position of their separators before the cast.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _starts_with_date(s: Column) -> Column:
    """True when the text starts like ``yyyy-MM-dd``."""
    return (F.length(s) >= 10) & (F.substring(s, 5, 1) == "-") & (F.substring(s, 8, 1) == "-")


def parse_timestamp(c: Column | str) -> Column:
    """ISO-8601 text to a timestamp. Text without a zone is read as UTC, offsets
    (``+02``, ``+0200`` or ``+02:00``) are honoured, seconds and the whole time may be
    left out, and the result does not depend on the session time zone."""
    s = _col(c)
    # The usual form is cast as it is. The steps below repeat much text work, above all in filters.
    usual = s.endswith("Z") & (F.substring(s, 17, 1) == ":")
    rest = F.substring(s, 11, 64)
    # The clock ends where the zone begins: at a sign or at Z.
    clock = F.substring_index(F.substring_index(F.substring_index(rest, "Z", 1), "+", 1), "-", 1)
    zone = F.substring(rest, F.length(clock) + 1, F.lit(64))
    full = F.when(clock == "", "T00:00:00").when(F.length(clock) == 6, F.concat(clock, F.lit(":00"))).otherwise(clock)
    text = F.concat(F.substring(s, 1, 10), full, F.when(zone == "", "Z").otherwise(zone))
    return F.when(_starts_with_date(s), F.when(usual, s.try_cast("timestamp")).otherwise(text.try_cast("timestamp")))


def parse_date(c: Column | str) -> Column:
    """``yyyy-MM-dd`` text to a date; impossible dates and other forms are NULL."""
    s = _col(c)
    return F.when((F.length(s) == 10) & _starts_with_date(s), F.try_to_date(s, "yyyy-MM-dd"))


def parse_double(c: Column | str) -> Column:
    """Decimal text to a double; NULL unless the text is a plain number.

    The text must parse as a decimal as well, which rules out forms such as
    ``Infinity`` or ``1.5d`` that a double cast alone would accept."""
    s = _col(c)
    return F.when(s.try_cast(DecimalType(38, 6)).isNotNull(), s.try_cast("double"))


def parse_decimal(c: Column | str, precision: int, scale: int) -> Column:
    """Decimal text rounded half up to ``decimal(precision, scale)``.

    NULL when the text is not a number or does not fit after rounding."""
    return _col(c).try_cast(DecimalType(precision, scale))


def parse_integer(c: Column | str, type_name: str = "int") -> Column:
    """Whole-number text to an integer; NULL for fractions, other text or overflow."""
    return _col(c).try_cast(type_name)
