"""Loading on when a snapshot has missing or repeated ids.

Instead of rejecting the drop, its faulty rows are set aside. An id set aside counts as absent
from that snapshot, so the dimension keeps what it has for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.plans.batches import batch_plan
from starload.sources.feeds import Feeds


def split_snapshot(snapshot: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Snapshot rows with an id of their own, and the others with the ``reason``: null_id or
    repeated_id. Rows that are equal in every column count as one.

    Rows of one drop and id are counted while they are combined, so an id with very many rows
    isn't gathered anywhere."""
    rows = snapshot.distinct()
    per_id = rows.where("id IS NOT NULL").groupBy("batch_id", "id").agg(F.count("*").alias("n"), F.min(F.struct(*rows.columns)).alias("row"))
    repeated = per_id.where("n > 1").select("batch_id", "id")
    faulty = rows.where("id IS NULL").withColumn("reason", F.lit("null_id")).unionByName(
        rows.join(repeated, ["batch_id", "id"], "left_semi").withColumn("reason", F.lit("repeated_id"))
    )
    return per_id.where("n = 1").select("row.*"), faulty


def complete_batches(feeds: Feeds) -> list[str]:
    """Labels of the drops before the first that lacks one of the three feeds, in order."""
    labels = []
    # One row per drop.
    for row in sorted(batch_plan(feeds).collect(), key=lambda r: r.batch_id):
        if not (row.has_users and row.has_products and row.has_orders):
            break
        labels.append(row.batch_id)
    return labels
