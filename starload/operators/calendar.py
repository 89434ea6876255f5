"""The calendar dimension: one row per day between two bounds, with no gaps."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.functions import calendar_columns, date_from_key

# The single day a calendar holds when there is no dated fact.
EMPTY_CALENDAR_KEY = 99990101


def fact_date_range(facts: DataFrame, column: str = "date_sk") -> DataFrame:
    """One row: the smallest and largest non-NULL date key (both NULL when none)."""
    return facts.agg(F.min(column).cast("int").alias("min_dt"), F.max(column).cast("int").alias("max_dt"))


def date_bounds(spark: SparkSession, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """A one-row relation of two explicit bounds."""
    return spark.range(1).select(
        F.to_date(F.lit(str(start))).alias("start_date"), F.to_date(F.lit(str(end))).alias("end_date")
    )


def date_spine(bounds: DataFrame) -> DataFrame:
    """One row per day from ``start_date`` to ``end_date``, both included."""
    days = F.sequence(F.col("start_date"), F.col("end_date"), F.expr("INTERVAL 1 DAY"))
    return bounds.select(F.explode(days).alias("date_"))


def calendar_from_dates(days: DataFrame) -> DataFrame:
    """Calendar rows for a column ``date_`` of days."""
    return days.select(*calendar_columns("date_"))


def calendar_dimension(facts: DataFrame, column: str = "date_sk") -> DataFrame:
    """The calendar covering the fact table's first to last date key.

    A fact table that is empty or holds only NULL keys gives the single day
    9999-01-01. The days are generated from a one-row range, so the calendar's size
    depends on the span of dates, not on the number of facts."""
    rng = fact_date_range(facts, column)
    bounds = rng.select(
        date_from_key(F.coalesce("min_dt", F.lit(EMPTY_CALENDAR_KEY))).alias("start_date"),
        date_from_key(F.coalesce("max_dt", F.lit(EMPTY_CALENDAR_KEY))).alias("end_date"),
    )
    return calendar_from_dates(date_spine(bounds))


def calendar_days(min_key: int | None, max_key: int | None) -> int:
    """How many days :func:`calendar_between` generates for two date keys."""
    start, end = _bounds(min_key, max_key)
    return (end - start).days + 1


def _bounds(min_key: int | None, max_key: int | None) -> tuple[dt.date, dt.date]:
    def as_date(k: int) -> dt.date:
        return dt.date(k // 10000, (k // 100) % 100, k % 100)

    if min_key is None or max_key is None:
        return as_date(EMPTY_CALENDAR_KEY), as_date(EMPTY_CALENDAR_KEY)
    return as_date(min_key), as_date(max_key)


def calendar_between(spark: SparkSession, min_key: int | None, max_key: int | None) -> DataFrame:
    """The calendar from one date key to another, generated as a distributed range
    (9999-01-01 alone when either key is None)."""
    start, end = _bounds(min_key, max_key)
    days = spark.range((end - start).days + 1).select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias("date_")
    )
    return calendar_from_dates(days)
