"""Which drops may load, and in what order.

A label is a drop's ``batch_id``. Drops load in ascending label order. Loading stops
before the first label that lacks one of the three feeds or whose user or product
snapshot has a NULL or repeated id; that drop and every later one wait. The drops
before it are the *loadable* batches.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.sources.feeds import Feeds


def snapshot_checks(snapshot: DataFrame, feed: str) -> DataFrame:
    """Per drop of one snapshot feed: rows, NULL ids, ids held by several rows, and
    whether the snapshot is accepted.

    Counting runs in two aggregations (per id, then per drop), both combined map-side,
    so a drop with a very large snapshot is never gathered in one task."""
    per_id = snapshot.groupBy("batch_id", "id").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_id.groupBy("batch_id")
        .agg(
            F.sum("n").alias("snapshot_rows"),
            F.coalesce(F.sum(F.when(F.col("id").isNull(), F.col("n"))), F.lit(0)).alias("null_ids"),
            F.count(F.when(F.col("id").isNotNull() & (F.col("n") > 1), F.lit(1))).alias("repeated_ids"),
        )
        .select(
            "batch_id",
            F.lit(feed).alias("feed"),
            F.col("snapshot_rows").cast("long"),
            F.col("null_ids").cast("long"),
            F.col("repeated_ids").cast("long"),
            ((F.col("null_ids") == 0) & (F.col("repeated_ids") == 0)).alias("accepted"),
        )
    )


def validate_snapshots(feeds: Feeds) -> DataFrame:
    """Snapshot checks of both dimension feeds, one row per drop and feed."""
    return snapshot_checks(feeds.users, "users").unionByName(snapshot_checks(feeds.products, "products"))


def batch_plan(feeds: Feeds) -> DataFrame:
    """One row per label in any feed: which feeds it has and whether its snapshots
    are accepted. ``ready`` means the drop could load once its predecessors have."""
    checks = validate_snapshots(feeds)
    snap = checks.groupBy("batch_id").agg(
        F.max(F.when(F.col("feed") == "users", F.lit(True))).alias("has_users"),
        F.max(F.when(F.col("feed") == "products", F.lit(True))).alias("has_products"),
        F.bool_and("accepted").alias("accepted"),
    )
    orders = feeds.orders.select("batch_id").distinct().withColumn("has_orders", F.lit(True))
    plan = snap.join(orders, "batch_id", "full")
    flags = [F.coalesce(F.col(c), F.lit(False)).alias(c) for c in ("has_users", "has_products", "has_orders")]
    plan = plan.select("batch_id", *flags, F.coalesce(F.col("accepted"), F.lit(True)).alias("accepted"))
    ready = reduce(lambda a, b: a & b, [F.col(c) for c in ("has_users", "has_products", "has_orders", "accepted")])
    return plan.withColumn("ready", ready).where(F.col("batch_id").isNotNull())


def loadable_batches(feeds: Feeds) -> list[str]:
    """Labels of the loadable batches, in load order.

    The plan has one row per drop, so it is small enough to bring to the driver."""
    rows = sorted(batch_plan(feeds).select("batch_id", "ready").collect(), key=lambda r: r.batch_id)
    labels: list[str] = []
    for row in rows:
        if not row.ready:
            break
        labels.append(row.batch_id)
    return labels


def label_table(spark, labels: list[str]) -> DataFrame:
    """The batches as a small table ``(batch_id, idx)`` with 1-based positions.

    Joined on ``batch_id`` it numbers rows with one hash lookup each. It has one row per
    drop and is written into the plan, so Spark knows its size and broadcasts it instead
    of shuffling the other side."""
    if not labels:
        return spark.createDataFrame([], "batch_id string, idx int")
    rows = ", ".join("('{}', {})".format(label.replace("\\", "\\\\").replace("'", "\\'"), i + 1) for i, label in enumerate(labels))
    return spark.sql(f"SELECT * FROM VALUES {rows} AS labels(batch_id, idx)")


def label_at(labels: list[str], index: F.Column) -> F.Column:
    """The label at a 1-based position of ``labels``."""
    if not labels:
        return F.lit(None).cast("string")
    return F.element_at(F.array(*[F.lit(x) for x in labels]), index)
