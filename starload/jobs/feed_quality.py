"""Quality reports over the raw order feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starload.jobs.common import feeds
from starload.plans import feed_audit, feed_types
from starload.plans.backfill import classified_orders, loadable_orders
from starload.plans.batches import loadable_batches
from starload.plans.history import build_history
from starload.session import new_work_dir


def late_orders_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch: lines dated before the label or after the next label."""
    return feed_audit.late_orders_report(feeds(spark, data_dir).orders)


def repeated_order_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order ids delivered on more than one line."""
    return feed_audit.repeated_order_ids(feeds(spark, data_dir).orders)


def duplicate_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact repeated lines per orders file."""
    return feed_audit.duplicate_feed_lines(feeds(spark, data_dir).orders)


def order_feed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines with unreadable fields, written to their own table and read back."""
    out = new_work_dir(spark, "quarantine")
    feed_audit.order_quarantine(feeds(spark, data_dir).orders).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def dropped_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch and reason, order lines the fact load drops."""
    f = feeds(spark, data_dir)
    labels = loadable_batches(f)
    classified = classified_orders(build_history(f, labels), loadable_orders(f, labels))
    return feed_audit.dropped_order_counts(classified)


def infer_feed_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """The type of every feed column in each drop, and where it changed: a sign that the sender
    changed the format. ``feed_types.with_inferred_types`` reads the feeds by it."""
    return feed_types.infer_types(feeds(spark, data_dir))
