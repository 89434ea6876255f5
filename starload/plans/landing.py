"""Which drop the next scheduled run takes, from a landing listing and a mark log.

The candidate is the smallest counted label above the loader's mark (or the
smallest label when there is no mark). It is offered only when all three feeds have
at least one counted file; a later complete label is never offered past an
incomplete candidate, and labels at or below the mark are never offered again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.operators.marks import label_key
from starload.sources.feeds import FEED_NAMES
from starload.sources.listing import DEFAULT_PREFIX, counted_files, feed_path


def label_feeds(listing: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Per counted label: files, bytes and arrival times per feed."""
    files = counted_files(listing, prefix)
    aggs = []
    for feed in FEED_NAMES:
        aggs.append(F.count(F.when(F.col("feed") == feed, F.lit(1))).alias(f"{feed}_files"))
    aggs += [
        F.sum("size_bytes").cast("long").alias("total_bytes"),
        F.min("modified_at").alias("first_arrival"),
        F.max("modified_at").alias("last_arrival"),
    ]
    per_label = files.groupBy("batch_id").agg(*aggs)
    complete = (F.col("users_files") > 0) & (F.col("products_files") > 0) & (F.col("orders_files") > 0)
    return per_label.withColumn("complete", complete)


def batch_completeness(listing: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """One row per counted label: files per feed, bytes, first and last arrival, and
    whether every feed has arrived."""
    return label_feeds(listing, prefix).select(
        "batch_id", "users_files", "products_files", "orders_files", "total_bytes",
        "first_arrival", "last_arrival", "complete",
    )


def loader_mark(marks_log: DataFrame, etl_name: str) -> F.Column:
    """The loader's mark as a scalar subquery column (NULL when it has none).

    Names match exactly; labels compare as dates."""
    return (
        marks_log.where(F.col("etl_name") == F.lit(etl_name))
        .select(F.max(label_key()).getField("label"))
        .scalar()
    )


def pending_batches(
    listing: DataFrame, marks_log: DataFrame, etl_name: str = "sales", prefix: str = DEFAULT_PREFIX
) -> DataFrame:
    """Counted labels above the mark, whether each is complete, which feeds it still
    waits on, and whether the next run takes it."""
    mark = loader_mark(marks_log, etl_name)
    labels = label_feeds(listing, prefix)
    pending = labels.where(mark.isNull() | (F.col("batch_id") > mark))
    first_pending = pending.select(F.min("batch_id")).scalar()
    waiting = F.filter(
        F.array(*[F.when(F.col(f"{feed}_files") == 0, F.lit(feed)) for feed in FEED_NAMES]), lambda x: x.isNotNull()
    )
    return pending.select(
        "batch_id",
        "complete",
        ((F.col("batch_id") == first_pending) & F.col("complete")).alias("is_next"),
        waiting.alias("waiting_on"),
    )


def pick_next_batch(
    listing: DataFrame, marks_log: DataFrame, etl_name: str = "sales", prefix: str = DEFAULT_PREFIX
) -> DataFrame:
    """The drop the next run loads, with the folder of each feed; no row when there is
    nothing to load."""
    pending = pending_batches(listing, marks_log, etl_name, prefix).where(F.col("is_next"))
    return pending.select(
        "batch_id",
        feed_path(prefix, F.col("batch_id"), "users").alias("users_path"),
        feed_path(prefix, F.col("batch_id"), "products").alias("products_path"),
        feed_path(prefix, F.col("batch_id"), "orders").alias("orders_path"),
    )
