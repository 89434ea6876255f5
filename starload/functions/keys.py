"""Deterministic surrogate keys.

A dimension row's key is a hash of its content, so reloading the same input always
produces the same keys, on any cluster and in any order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starload.functions.parsing import parse_double

# Marker hashed in place of a NULL or unparseable field.
NULL_MARK = "\\N"
# Separator between hashed fields.
FIELD_SEPARATOR = ":"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def surrogate_key(natural_key: Column | str) -> Column:
    """Lower-case hex MD5 of the key's text; NULL stays NULL."""
    return F.md5(_col(natural_key).cast("string"))


def packed_key(key: Column | str) -> Column:
    """The 16 bytes that a key's text stands for: half the size, for rows that are shuffled."""
    return F.unhex(_col(key))


def key_text(packed: Column | str) -> Column:
    """Inverse of :func:`packed_key`."""
    return F.lower(F.hex(_col(packed)))


def _escaped(c: Column) -> Column:
    # Backslash first, so the escapes added for the separator are not doubled.
    text = F.replace(F.replace(c, F.lit("\\"), F.lit("\\\\")), F.lit(FIELD_SEPARATOR), F.lit("\\" + FIELD_SEPARATOR))
    return F.coalesce(text, F.lit(NULL_MARK))


def version_price_text(price_text: Column | str) -> Column:
    """The price as it enters the version key: the parsed double's shortest
    round-trip text with at least one fractional digit, so 79 and 79.0 agree."""
    return parse_double(price_text).cast("string")


def version_key(natural_key: Column | str, price_text: Column | str, *attributes: Column | str) -> Column:
    """Content hash of one dimension version: ``id:price:attr1:attr2...``.

    Separators and backslashes inside values are escaped and NULLs are written
    as ``\\N``, so distinct rows never share a key text."""
    parts = [_col(natural_key).cast("string"), version_price_text(price_text)] + [_col(a) for a in attributes]
    return F.md5(F.concat_ws(FIELD_SEPARATOR, *[_escaped(p) for p in parts]))
