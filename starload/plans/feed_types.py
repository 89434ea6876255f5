"""Types of raw feed columns, inferred from what each drop holds.

A column's type is the narrowest that every value fits: int, bigint or double for numbers,
date or timestamp for times, and string for all else. A number with a needless leading zero,
like the zip code 01234, is text, because reading it as a number would change it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from starload.functions.parsing import parse_date, parse_timestamp
from starload.sources.feeds import FEED_NAMES, Feeds

# Narrow to wide. The first three hold each other, and so do the next two.
TYPES = ("int", "bigint", "double", "date", "timestamp", "string")
_DOUBLE, _DATE, _STRING = 2, 3, 5
_ADDED = ("batch_id", "file_path")  # columns that the sender's files don't have


def _narrowest(column: str, whole: bool) -> Column:
    """The place in TYPES of the narrowest type that a value fits; NULL for NULL."""
    value = F.col(column)
    integer = F.when(value.try_cast("int").isNotNull(), 0).when(value.try_cast("bigint").isNotNull(), 1)
    if whole:
        return integer
    time = F.when(parse_date(value).isNotNull(), _DATE).when(parse_timestamp(value).isNotNull(), 4)
    number = F.when(value.contains("."), _DOUBLE).otherwise(F.coalesce(integer, F.lit(_DOUBLE)))
    fits = F.when(value.rlike(r"^-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?\z"), number).when(value.rlike(r"^[0-9]\S*(?: \S+)*\z"), time)
    return F.when(value.isNotNull(), F.coalesce(fits, F.lit(_STRING)))


def _common(low: Column, high: Column) -> Column:
    """The type that all values fit whose narrowest types lie between two places."""
    place = F.when((high <= _DOUBLE) | (low >= _DATE), high).otherwise(_STRING)
    return F.element_at(F.array(*map(F.lit, TYPES)), F.coalesce(place, F.lit(_STRING)) + 1)


def _column_types(feed: DataFrame, name: str) -> DataFrame:
    """One pass over a feed: every column's figures come from the same aggregate."""
    columns = [f for f in feed.schema.fields if f.name not in _ADDED]
    fits = feed.select("batch_id", *(_narrowest(f.name, isinstance(f.dataType, LongType)).alias(f.name) for f in columns))
    figures = [
        F.struct(
            F.lit(f.name).alias("column_name"), F.min(f.name).alias("low"), F.max(f.name).alias("high"),
            F.count(f.name).alias("filled"), F.count_if(F.col(f.name) == _STRING).alias("texts"),
        ).alias(f"of_{f.name}")
        for f in columns
    ]
    per_batch = fits.groupBy("batch_id").agg(*figures)
    return per_batch.select(F.lit(name).alias("feed"), "batch_id", F.inline(F.array(*(f"of_{f.name}" for f in columns))))


def infer_types(feeds: Feeds) -> DataFrame:
    """feed, batch_id, column_name, inferred_type, filled (values that aren't NULL), texts (values
    that fit string only) and changed (the drop before had another type)."""
    found = reduce(DataFrame.unionByName, (_column_types(getattr(feeds, name), name) for name in FEED_NAMES))
    found = found.withColumn("inferred_type", _common(F.col("low"), F.col("high")))
    # A window holds one row per drop.
    before = F.lag("inferred_type").over(Window.partitionBy("feed", "column_name").orderBy("batch_id"))
    changed = F.coalesce(before != F.col("inferred_type"), F.lit(False))
    return found.select("feed", "batch_id", "column_name", "inferred_type", "filled", "texts", changed.alias("changed"))


def with_inferred_types(feeds: Feeds, types: DataFrame) -> Feeds:
    """The feeds with each column read as the type that its values have in all drops of
    ``types``, as ``infer_types`` returns them."""
    place = F.array_position(F.array(*map(F.lit, TYPES)), F.col("inferred_type")).cast("int") - 1
    widest = types.where("filled > 0").groupBy("feed", "column_name").agg(_common(F.min(place), F.max(place)).alias("type"))
    known = {(r.feed, r.column_name): r.type for r in widest.collect()}  # a row per column
    parsers = {"date": parse_date, "timestamp": parse_timestamp}

    def read(name: str) -> DataFrame:
        feed = getattr(feeds, name)
        columns = []
        for c in feed.columns:
            kind = known.get((name, c), "string")
            text = c in _ADDED or kind == "string"
            columns.append(F.col(c) if text else parsers.get(kind, lambda v, kind=kind: F.col(v).try_cast(kind))(c).alias(c))
        return feed.select(*columns)

    return Feeds(**{name: read(name) for name in FEED_NAMES})
