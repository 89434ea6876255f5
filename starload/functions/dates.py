"""Date keys and calendar attributes. All are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / SECONDS_PER_DAY).cast("int"))


def date_key(d: Column | str) -> Column:
    """A date as the integer yyyyMMdd."""
    d = _col(d)
    return F.date_format(d, "yyyyMMdd").cast("int")


def date_from_key(k: Column | str) -> Column:
    """Inverse of :func:`date_key`; NULL for a number that is not a date."""
    return F.try_to_date(F.lpad(_col(k).cast("string"), 8, "0"), "yyyyMMdd")


def iso_weekday(d: Column | str) -> Column:
    """ISO day of the week: Monday 1 to Sunday 7."""
    return (F.weekday(_col(d)) + 1).cast("int")


def calendar_columns(d: Column | str) -> list[Column]:
    """The calendar dimension's columns for a date column, in table order."""
    d = _col(d)
    return [
        date_key(d).alias("date_sk"),
        d.alias("date_"),
        F.year(d).cast("int").alias("year"),
        F.quarter(d).cast("int").alias("quarter"),
        F.month(d).cast("int").alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        iso_weekday(d).alias("day_of_week"),
        F.date_format(d, "EEEE").alias("day_name_of_week"),
        F.dayofmonth(d).cast("int").alias("day"),
    ]
