"""Periods in which something stayed the same, and looking up what held at a moment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def validity_periods(rows: DataFrame, key: str, attributes: list[str], label: str = "batch_id") -> DataFrame:
    """One row per key and unbroken run of equal ``attributes`` (NULL equals NULL), with
    ``valid_from``, the first label of the run, and ``valid_to``, the label that ended it.

    ``rows`` holds at most one row per key and label. A label without the key ends no run,
    and the run that still stands has no ``valid_to``. A window holds one key's labels."""
    by_key = Window.partitionBy(key).orderBy(label)
    values = F.struct(*attributes)
    changed = rows.select(key, *attributes, label, F.lag(values).over(by_key).eqNullSafe(values).alias("_same")).where("NOT _same")
    return changed.select(
        key, *attributes, F.col(label).alias("valid_from"), F.lead(label).over(by_key).alias("valid_to")
    )


def holds_at(label: F.Column, valid_from: F.Column, valid_to: F.Column) -> F.Column:
    """Whether a period holds at ``label``, for the condition of a join on the period's key."""
    return (valid_from <= label) & (valid_to.isNull() | (label < valid_to))


def latest_before(events: DataFrame, at: str, changes: DataFrame, since: str) -> DataFrame:
    """``events`` with the columns of the latest of ``changes`` at or before their time ``at``;
    NULL before the first change.

    ``changes`` holds one row per moment ``since``. Its periods are laid out by the days they
    touch, so that the lookup is an equi-join on the day; both columns are timestamps."""
    last = changes.agg(F.max(F.to_date(since))).first()[0]
    if last is None:
        return events.select("*", *(F.lit(None).cast(f.dataType).alias(f.name) for f in changes.schema))
    # Changes are few: a loader commits some times a day at most.
    ended = changes.withColumn("_until", F.lead(since).over(Window.orderBy(since)))
    days = F.sequence(F.to_date(since), F.coalesce(F.to_date("_until"), F.lit(last)))
    periods = ended.withColumn("_day", F.explode(days))
    dated = events.withColumn("_event_day", F.least(F.to_date(at), F.lit(last)))
    holds = (F.col("_event_day") == F.col("_day")) & holds_at(F.col(at), F.col(since), F.col("_until"))
    return dated.join(periods, holds, "left").drop("_day", "_event_day", "_until")
