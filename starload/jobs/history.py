"""Per-batch change reports, dimension states as of a batch, and snapshot checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.jobs.common import feeds, history_and_star
from starload.operators.conform import conform_products, conform_users
from starload.plans import changes
from starload.plans.audits import remerge_same_snapshot as _remerge
from starload.plans.batches import loadable_batches
from starload.plans.batches import validate_snapshots as _validate
from starload.plans.history import build_history


def _history(spark: SparkSession, data_dir: str):
    f = feeds(spark, data_dir)
    return build_history(f, loadable_batches(f))


def validate_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch and snapshot feed: rows, NULL ids, repeated ids and acceptance."""
    return _validate(feeds(spark, data_dir))


def current_product_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current version of every loaded product."""
    dim = _history(spark, data_dir).product_dimension()
    return dim.where(F.col("is_current") == 1).drop("is_current")


def retained_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch: stored users its snapshot no longer holds."""
    return changes.retained_users(_history(spark, data_dir))


def new_product_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch: product versions never stored before."""
    return changes.new_product_versions(_history(spark, data_dir))


def expired_product_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch: versions that stop being current."""
    return changes.expired_product_versions(_history(spark, data_dir))


def reactivated_product_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch: versions that become current again."""
    return changes.reactivated_product_versions(_history(spark, data_dir))


def absent_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch: stored products missing from the snapshot."""
    return changes.absent_products(_history(spark, data_dir))


def user_attribute_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch and user attribute: how many stored users the snapshot overwrote."""
    return changes.user_attribute_changes(_history(spark, data_dir))


def user_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch: new, changed, unchanged and absent users."""
    return changes.user_change_log(spark, _history(spark, data_dir))


def product_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch: new, changed, reverted, unchanged and absent products."""
    return changes.product_change_log(spark, _history(spark, data_dir))


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each version's runs as the current version."""
    return changes.product_price_history(_history(spark, data_dir))


def product_version_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product: versions, current runs, first and last batch and missed batches."""
    return changes.product_version_counts(_history(spark, data_dir))


def price_change_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch: products compared with the previous snapshot and their repricing."""
    return changes.price_change_summary(spark, _history(spark, data_dir))


def _as_of(spark: SparkSession, data_dir: str, batch_id: str):
    f = feeds(spark, data_dir)
    return build_history(f, [b for b in loadable_batches(f) if b <= batch_id])


def product_dimension_as_of(spark: SparkSession, data_dir: str, batch_id: str = "2024-10-01") -> DataFrame:
    """The product dimension as it stood after ``batch_id`` (or the last batch before it)."""
    return _as_of(spark, data_dir, batch_id).product_dimension()


def user_dimension_as_of(spark: SparkSession, data_dir: str, batch_id: str = "2024-10-01") -> DataFrame:
    """The user dimension as it stood after ``batch_id`` (or the last batch before it)."""
    return _as_of(spark, data_dir, batch_id).user_dimension()


def remerge_same_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that change when the last loaded snapshots are merged a second time."""
    history, star = history_and_star(spark, data_dir)
    f = feeds(spark, data_dir)
    if not history.labels:
        last = f.for_batch("")
    else:
        last = f.for_batch(history.labels[-1])
    return _remerge(star, conform_users(last.users, keep_batch=False), conform_products(last.products, keep_batch=False))
