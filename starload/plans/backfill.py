"""The whole star in one pass over the snapshot history.

Used to rebuild a warehouse from scratch or repair it, and by reports that need the
star as it stands after every loadable batch. The result equals folding the batches
one by one with the incremental loader (see :mod:`starload.plans.history` for why).

Fact lookups use the state after each order's own batch:

* a user resolves when its id appeared in a snapshot at or before the order's batch
  (an equi-join on ``user_id`` with a range condition on the first batch);
* a product resolves to the version current after the order's batch (an equi-join on
  ``product_id`` with a range condition on the version's period). Products have one row
  per change, however many batches there are.

Both can also be looked up as of another batch than the order's own, for order files that
were picked up late.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.functions import surrogate_key
from starload.operators.calendar import calendar_between, calendar_days, calendar_dimension
from starload.operators.conform import conform_orders
from starload.operators.facts import drop_reason, fact_rows
from starload.operators.periods import holds_at
from starload.plans.batches import loadable_batches
from starload.plans.history import History, build_history
from starload.sources.feeds import Feeds
from starload.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Star:
    """The four star tables. ``facts`` also carries the ``batch_id`` that loaded each row."""

    users: DataFrame
    products: DataFrame
    facts: DataFrame
    calendar: DataFrame


def loadable_orders(feeds: Feeds, labels: list[str], keep_file: bool = False) -> DataFrame:
    """Conformed order lines of the batches ``labels``."""
    if not labels:
        return conform_orders(feeds.orders.where(F.lit(False)), keep_file=keep_file)
    # The loadable batches are every label from the first to the last one, so a range
    # filter selects exactly their rows and reaches the scan.
    orders = feeds.orders.where((F.col("batch_id") >= labels[0]) & (F.col("batch_id") <= labels[-1]))
    return conform_orders(orders, keep_file=keep_file)


def _user_lookup(history: History) -> DataFrame:
    # Labels sort as dates, so "first seen at or before the order's batch" compares labels.
    return history.users.groupBy("user_id").agg(F.min("batch_id").alias("_user_first")).select(
        F.col("user_id").alias("_uid"), "_user_first", F.lit(True).alias("_user_found")
    )


def _looked_up(history: History, orders: DataFrame, at: str, how: str) -> DataFrame:
    """``orders`` joined to the user and product rows in force at the batch in column ``at``.

    The order key is made from the id after the joins, as its 32 characters are more than half of
    what a line takes in a shuffle."""
    users = _user_lookup(history)
    products = history.product_periods().select(
        F.col("product_id").alias("_pid"), "product_sk", "valid_from", "valid_to", F.lit(True).alias("_product_found")
    )
    known = (orders.user_id == users._uid) & (users._user_first <= orders[at])
    current = (orders.product_id == products._pid) & holds_at(orders[at], products.valid_from, products.valid_to)
    return orders.drop("order_sk").join(users, known, how).join(products, current, how).withColumn("order_sk", surrogate_key("order_id"))


def classified_orders(history: History, orders: DataFrame, at: str = "batch_id") -> DataFrame:
    """Every order line of the loadable batches with its surrogate keys and the
    reason it does not resolve (NULL when it does), as of its own batch or the one in ``at``."""
    return _looked_up(history, orders, at, "left").select(
        *orders.columns, surrogate_key("user_id").alias("user_sk"), "product_sk", drop_reason().alias("reason")
    )


def resolved_facts(
    history: History, orders: DataFrame, at: str = "batch_id", keep: tuple[str, ...] = ("batch_id",)
) -> DataFrame:
    """Fact rows, with the columns ``keep``, of order lines whose keys resolve as of their
    batch or the one in ``at``."""
    found = _looked_up(history, orders, at, "inner")
    return fact_rows(found.withColumn("user_sk", surrogate_key("user_id")), keep=keep)


def backfill_star(
    feeds: Feeds, labels: list[str] | None = None, keep: tuple[str, ...] = ("batch_id",)
) -> tuple[History, Star]:
    """History and star of the loadable batches (or of ``labels``, ascending).

    ``keep`` names the columns of the order lines that the facts have besides their own."""
    if labels is None:
        labels = loadable_batches(feeds)
    history = build_history(feeds, labels)
    facts = resolved_facts(history, loadable_orders(feeds, labels), keep=keep)
    star = Star(
        users=history.user_dimension(),
        products=history.product_dimension(),
        facts=facts,
        calendar=calendar_dimension(facts),
    )
    return history, star


def store_star(warehouse: Warehouse, history: History, star: Star) -> None:
    """Write a rebuilt star into a new warehouse, as if its batches had been loaded one by one,
    and commit the last of them. Only the dimension states of that batch are kept.

    Facts that also have their ``user_id`` are stored with less to shuffle."""
    last = history.labels[-1]
    warehouse.write_users(star.users, last)
    warehouse.write_products(star.products, last)
    warehouse.write_fact_history(star.facts)
    facts = warehouse.facts_upto(last)
    report = facts.agg(F.count("*").alias("fact_rows"), F.min("date_sk").alias("min_dt"), F.max("date_sk").alias("max_dt")).first().asDict()
    low, high = report["min_dt"], report["max_dt"]
    warehouse.write_calendar(calendar_between(warehouse.spark, low, high), last)
    sizes = {"user_rows": warehouse.users_at(last).count(), "product_rows": warehouse.products_at(last).count()}
    warehouse.write_log({**report, **sizes, "calendar_days": calendar_days(low, high)}, last)
    warehouse.commit(last)
