"""Resolve order lines against the dimensions.

Orders carry natural keys; the fact table carries surrogate keys. A line whose user
or product does not resolve is dropped from the facts and reported with a reason.
Both lookups are equi-joins on the natural key: Spark broadcasts a key map only when
its measured size is below the broadcast threshold, and otherwise shuffles with
adaptive skew splitting, so one very busy user or product cannot stall one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.functions import surrogate_key
from starload.sources.schemas import FACT_ORDERS, columns

# Reasons a line is dropped, in the order they are tested.
DROP_REASONS = ("null_user", "unknown_user", "null_product", "unknown_product")


def current_versions(products: DataFrame) -> DataFrame:
    """Rows of a type 2 dimension that are current."""
    return products.where(F.col("is_current") == 1)


def key_map(dim: DataFrame, surrogate: str, natural: str) -> DataFrame:
    """A dimension narrowed to its surrogate and natural key."""
    return dim.select(surrogate, natural)


def lookup_keys(orders: DataFrame, user_keys: DataFrame, product_keys: DataFrame) -> DataFrame:
    """Conformed orders joined to both key maps; unresolved lines are dropped.

    ``user_keys`` holds (user_id, user_sk) and ``product_keys`` (product_id,
    product_sk), one row per natural key."""
    joined = orders.join(user_keys, "user_id", "inner").join(product_keys, "product_id", "inner")
    return joined


def fact_rows(resolved: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The fact table's columns, in table order, plus any ``keep`` columns."""
    return resolved.select(*columns(FACT_ORDERS), *keep)


def drop_reason() -> F.Column:
    """Why a looked-up order line does not resolve (NULL when it does), from its
    ``user_id`` and ``product_id`` and the ``_user_found`` / ``_product_found`` flags
    of the two lookups. The first failing test wins."""
    null_user, unknown_user, null_product, unknown_product = DROP_REASONS
    return (
        F.when(F.col("user_id").isNull(), F.lit(null_user))
        .when(F.col("_user_found").isNull(), F.lit(unknown_user))
        .when(F.col("product_id").isNull(), F.lit(null_product))
        .when(F.col("_product_found").isNull(), F.lit(unknown_product))
    )


def classify_orders(orders: DataFrame, user_keys: DataFrame, product_keys: DataFrame) -> DataFrame:
    """Every conformed order line with its keys and ``reason`` (NULL when it resolves).

    The first failing test names the reason: NULL user, unknown user, NULL product,
    unknown product."""
    return made_keys(looked_up_orders(orders, user_keys, product_keys))


def looked_up_orders(orders: DataFrame, user_keys: DataFrame, product_keys: DataFrame) -> DataFrame:
    """:func:`classify_orders` without the keys that :func:`made_keys` adds. They are most of what
    a line takes, so lines are shuffled and stored without them."""
    users = user_keys.select("user_id", F.lit(True).alias("_user_found"))
    products = product_keys.select("product_id", "product_sk", F.lit(True).alias("_product_found"))
    joined = orders.drop("order_sk").join(users, "user_id", "left").join(products, "product_id", "left")
    return joined.withColumn("reason", drop_reason()).drop("_user_found", "_product_found")


def made_keys(looked_up: DataFrame) -> DataFrame:
    """Looked-up lines with ``order_sk`` and ``user_sk``, the hashes of their ids. A line without
    a known user has no ``user_sk``."""
    no_user = F.coalesce(F.col("reason").isin(*DROP_REASONS[:2]), F.lit(False))
    return looked_up.withColumns({"order_sk": surrogate_key("order_id"), "user_sk": F.when(~no_user, surrogate_key("user_id"))})
