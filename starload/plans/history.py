"""Dimension history in closed form.

Folding snapshots batch by batch is what the incremental loader does. The same
states can be derived for every batch at once from the snapshot history, because
every rule of both merges depends only on *where a member last appeared*:

* a user's stored row after batch ``b`` is its row in the latest snapshot at or
  before ``b`` that contains it;
* a product's current version after ``b`` is its ``product_sk`` in the latest
  snapshot at or before ``b`` that contains it, and a version's attributes are those
  of the batch in which its ``product_sk`` first appeared.

Each member's appearances are ordered with windows partitioned by natural key. A
partition holds at most one row per batch, so no key can grow a task beyond the
number of drops. Batches are numbered 1..n by their position in the list of
loadable labels; gaps between appearances are expanded with ``sequence``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from starload.operators.conform import conform_products, conform_users
from starload.operators.periods import validity_periods
from starload.plans.batches import label_at, label_table
from starload.sources.feeds import Feeds
from starload.sources.schemas import DIM_USERS, PRICE_TYPE, columns

USER_ATTRIBUTES = [c for c in columns(DIM_USERS) if c not in ("user_sk", "user_id")]
PRODUCT_ATTRIBUTES = ["price", "title", "category", "vendor", "created_at"]


@dataclass(frozen=True)
class History:
    """Snapshot history of the loadable batches ``labels`` (ascending)."""

    labels: list[str]
    users: DataFrame  # conformed user snapshot rows with ``idx``
    products: DataFrame  # conformed product snapshot rows with ``idx`` and ``price_value``

    @property
    def size(self) -> int:
        return len(self.labels)

    def label(self, index: F.Column) -> F.Column:
        return label_at(self.labels, index)

    # ---- users -------------------------------------------------------------

    def user_appearances(self) -> DataFrame:
        """User snapshot rows with the previous appearance's row and index and the
        next appearance's index (``n + 1`` when none)."""
        w = Window.partitionBy("user_id").orderBy("idx")
        attrs = F.struct(*USER_ATTRIBUTES)
        return self.users.select(
            "*",
            attrs.alias("attrs"),
            F.lag(attrs).over(w).alias("prev_attrs"),
            F.lag("idx").over(w).alias("prev_idx"),
            F.coalesce(F.lead("idx").over(w), F.lit(self.size + 1)).alias("next_idx"),
            F.min("idx").over(Window.partitionBy("user_id")).alias("first_idx"),
        )

    def user_dimension(self) -> DataFrame:
        """The type 1 user dimension after the last batch: each user's row from the
        latest snapshot that contains it."""
        latest = self.users.groupBy("user_id").agg(
            F.max_by(F.struct("user_sk", *USER_ATTRIBUTES), "idx").alias("row")
        )
        return latest.select(F.col("row.user_sk"), "user_id", *[F.col(f"row.{c}") for c in USER_ATTRIBUTES])

    def user_first_batch(self) -> DataFrame:
        """Per user id, the first batch whose snapshot holds it."""
        return self.users.groupBy("user_id").agg(F.min("idx").alias("first_idx"))

    # ---- products ----------------------------------------------------------

    def product_appearances(self) -> DataFrame:
        """Product snapshot rows with their neighbours in the product's history.

        ``prev_sk``/``prev_idx``: the previous appearance; ``next_idx``: the next
        appearance (``n + 1`` when none); ``sk_first_idx``: the first batch holding this
        version; ``first_idx``: the product's first batch; ``versions_upto``: versions
        stored for the product after this batch; ``prev_price_value``: the previous
        appearance's parsed price."""
        by_product = Window.partitionBy("product_id").orderBy("idx")
        rows = self.products.select(
            "*",
            F.lag("product_sk").over(by_product).alias("prev_sk"),
            F.lag("idx").over(by_product).alias("prev_idx"),
            F.lag("price_value").over(by_product).alias("prev_price_value"),
            F.coalesce(F.lead("idx").over(by_product), F.lit(self.size + 1)).alias("next_idx"),
            F.min("idx").over(Window.partitionBy("product_id")).alias("first_idx"),
            F.min("idx").over(Window.partitionBy("product_id", "product_sk")).alias("sk_first_idx"),
        )
        new_version = (F.col("sk_first_idx") == F.col("idx")).cast("long")
        running = Window.partitionBy("product_id").orderBy("idx").rowsBetween(Window.unboundedPreceding, 0)
        return rows.withColumn("versions_upto", F.sum(new_version).over(running))

    def product_versions(self) -> DataFrame:
        """One row per ``product_sk`` with the attributes of its first appearance."""
        return self.products.groupBy("product_sk").agg(
            F.min_by(F.struct("product_id", *PRODUCT_ATTRIBUTES), "idx").alias("row"),
            F.min("idx").alias("first_idx"),
        ).select("product_sk", F.col("row.product_id"), *[F.col(f"row.{c}") for c in PRODUCT_ATTRIBUTES], "first_idx")

    def product_current(self) -> DataFrame:
        """Per product id, the ``product_sk`` of its latest appearance."""
        return self.products.groupBy("product_id").agg(F.max_by("product_sk", "idx").alias("current_sk"))

    def product_dimension(self) -> DataFrame:
        """The type 2 product dimension after the last batch."""
        versions = self.product_versions()
        current = self.product_current()
        joined = versions.join(current, "product_id", "left")
        return joined.select(
            "product_sk", "product_id", *PRODUCT_ATTRIBUTES,
            F.when(F.col("product_sk") == F.col("current_sk"), 1).otherwise(0).cast("int").alias("is_current"),
        )

    def product_periods(self) -> DataFrame:
        """Per product, the version current from ``valid_from`` until ``valid_to``."""
        return validity_periods(self.products, "product_id", ["product_sk"])

    def user_periods(self) -> DataFrame:
        """The rows that the user dimension held for each user, one after another. Those
        without ``valid_to`` are the dimension as it stands."""
        periods = validity_periods(self.users, "user_id", ["user_sk", *USER_ATTRIBUTES])
        return periods.select("user_sk", "valid_from", "valid_to", "user_id", *USER_ATTRIBUTES)


def build_history(feeds: Feeds, labels: list[str], price_type: DecimalType = PRICE_TYPE) -> History:
    """Conformed snapshot rows of the batches ``labels`` (ascending), indexed 1..n, with prices
    kept to ``price_type``."""
    if labels:
        users = feeds.users.where((F.col("batch_id") >= labels[0]) & (F.col("batch_id") <= labels[-1]))
        products = feeds.products.where((F.col("batch_id") >= labels[0]) & (F.col("batch_id") <= labels[-1]))
    else:
        users = feeds.users.where(F.lit(False))
        products = feeds.products.where(F.lit(False))
    index = label_table(feeds.users.sparkSession, labels)
    users = conform_users(users).join(index, "batch_id", "inner")
    products = conform_products(products, keep_price_value=True, price_type=price_type).join(index, "batch_id", "inner")
    return History(labels, users, products)
