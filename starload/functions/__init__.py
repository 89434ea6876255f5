"""Column expressions used by the loader. All are built-in Spark expressions."""

from starload.functions.dates import (
    calendar_columns,
    date_from_key,
    date_key,
    iso_weekday,
    utc_date,
)
from starload.functions.keys import key_text, packed_key, surrogate_key, version_key, version_price_text
from starload.functions.parsing import (
    parse_date,
    parse_decimal,
    parse_double,
    parse_integer,
    parse_timestamp,
)

__all__ = [
    "calendar_columns",
    "date_from_key",
    "date_key",
    "iso_weekday",
    "utc_date",
    "key_text",
    "packed_key",
    "surrogate_key",
    "version_key",
    "version_price_text",
    "parse_date",
    "parse_decimal",
    "parse_double",
    "parse_integer",
    "parse_timestamp",
]
