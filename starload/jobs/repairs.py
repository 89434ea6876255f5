"""Jobs for orders that came late, in vain or more than once, and for what dimensions forget."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.jobs.common import feed_files, feeds, load_marks
from starload.jobs.loading import load_warehouse
from starload.operators.calendar import calendar_dimension
from starload.plans import erasure, late_orders, order_lines
from starload.plans.backfill import Star, loadable_orders, resolved_facts, store_star
from starload.plans.batches import loadable_batches
from starload.plans.history import History, build_history
from starload.plans.loader import Loader
from starload.session import new_work_dir
from starload.sources import schemas
from starload.sources.feeds import Feeds, read_table
from starload.sources.warehouse import Warehouse


def _history(spark: SparkSession, data_dir: str) -> tuple[Feeds, History]:
    f = feeds(spark, data_dir)
    return f, build_history(f, loadable_batches(f))


def _late_lines(spark: SparkSession, data_dir: str, f: Feeds, labels: list[str]) -> DataFrame:
    late_feed = read_table(spark, f"{data_dir}/late_order_feed.parquet", schemas.LATE_ORDER_FEED)
    arrivals = late_orders.order_arrivals(f.orders, feed_files(spark, data_dir), late_feed)
    return late_orders.late_lines(arrivals, late_orders.mark_changes(load_marks(spark, data_dir), "sales", labels), labels)


def late_order_facts_by_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts of order files that came after their batch was committed, with the mark at which
    they were resolved: what a repair has to look at."""
    f, history = _history(spark, data_dir)
    facts = late_orders.late_facts(history, _late_lines(spark, data_dir, f, history.labels))
    return facts.drop("user_id", "product_id")


def repair_late_order_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a warehouse whose late files were resolved at the mark, repair it, and report what
    became of each late fact."""
    wh, history = late_warehouse(spark, data_dir)
    return late_orders.repair_late_facts(wh, history)


def late_warehouse(spark: SparkSession, data_dir: str) -> tuple[Warehouse, History]:
    """A warehouse of every loadable batch, with late files as they were picked up."""
    f, history = _history(spark, data_dir)
    wh = Warehouse(spark, new_work_dir(spark, "warehouse"))
    if history.labels:
        late = _late_lines(spark, data_dir, f, history.labels)
        lines = loadable_orders(f, history.labels, keep_file=True)
        facts = resolved_facts(history, lines.join(late.select("file_path").distinct(), "file_path", "left_anti"))
        store_star(wh, history, Star(history.user_dimension(), history.product_dimension(), facts, calendar_dimension(facts)))
        late_orders.add_late_facts(wh, late_orders.late_facts(history, late))
    return wh, history


def recover_dropped_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every batch, trying unresolved lines again after each, and return the facts that
    were recovered with the batch that made it possible."""
    wh = Warehouse(spark, new_work_dir(spark, "warehouse"))
    Loader(wh, feeds(spark, data_dir), retry_dropped=True).load_all()
    recovered = wh.recovered_upto(wh.mark()).withColumnRenamed("batch_id", "recovered_at")
    return recovered.withColumnRenamed("order_batch", "batch_id").select(*schemas.columns(schemas.FACT_ORDERS), "batch_id", "recovered_at")


def build_user_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every state that the user dimension held for a user, with the batches it was valid for,
    written to its own table. The dimension itself only keeps the last."""
    path = new_work_dir(spark, "user-history")
    periods = _history(spark, data_dir)[1].user_periods()
    # Readers want the rows in force or those of one user: group them by user.
    periods.hint("rebalance", "user_sk").sortWithinPartitions("user_sk", "valid_from").write.parquet(path)
    return read_table(spark, path, periods.schema)


def collapse_repeated_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """One fact per order. Lines of orders that contradict themselves go to a side table."""
    f, history = _history(spark, data_dir)
    labels = history.labels
    lines = f.orders.where(F.col("batch_id").between(labels[0], labels[-1]) if labels else F.lit(False))
    facts, conflicting = order_lines.collapsed_orders(history, lines)
    conflicting.hint("rebalance").write.parquet(f"{new_work_dir(spark, 'collapsed-orders')}/conflicting_orders")
    return facts


def erase_deleted_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The user dimension after the data of users deleted at source was erased from it and from
    the states of all earlier batches."""
    wh = load_warehouse(spark, data_dir)
    mark = wh.mark()
    if mark is not None:
        snapshot = feeds(spark, data_dir).for_batch(mark).users
        erasure.erase_users(wh, erasure.deleted_users(wh.users_at(mark), snapshot))
    return wh.users_at(mark)
