"""Erasing the personal data of users from every stored state of the user dimension.

Each batch keeps a full state, so an erased user must go from all of them. The erased states are
first written beside the warehouse's own, and a log says when that copy is whole. Only then are
the stored states replaced from it, one by one. A run that stops before the log entry has changed
nothing; after one that stops later, the next run finishes from the copy.

An erased user keeps ``user_sk`` and ``user_id``, so that orders still have their dimension row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.operators.scd import retained_rows
from starload.plans.loader import StoppedRun
from starload.sources import schemas
from starload.sources.warehouse import Warehouse

_KEPT = ("user_sk", "user_id")


def deleted_users(users: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Ids of stored users that the latest snapshot (``id``) no longer has."""
    return retained_rows(users, snapshot.withColumnRenamed("id", "user_id"), "user_id").select("user_id")


def erased(users: DataFrame, deleted: DataFrame) -> DataFrame:
    """User rows with nothing but their keys where the user is among ``deleted`` ids."""
    gone = deleted.select("user_id", F.lit(True).alias("_gone")).distinct()
    personal = [F.when(F.col("_gone").isNull(), F.col(c)).alias(c) if c not in (*_KEPT, "batch_id") else F.col(c) for c in users.columns]
    return users.join(gone, "user_id", "left").select(*personal)


def erase_users(warehouse: Warehouse, deleted: DataFrame, stop_after: int | None = None) -> None:
    """Erase the users with ``deleted`` ids from the states of all committed batches.

    ``stop_after`` stops the run after replacing so many states (for recovery drills)."""
    finish_erasure(warehouse)
    batches = [r.batch_id for r in warehouse.load_log(warehouse.mark()).select("batch_id").collect()]
    if not batches:
        return
    states = warehouse.user_states(batches)
    erased(states, deleted).write.mode("overwrite").partitionBy("batch_id").parquet(warehouse.path("erased_users"))
    warehouse.log_erasure(batches, finished=False)
    finish_erasure(warehouse, stop_after)


def finish_erasure(warehouse: Warehouse, stop_after: int | None = None) -> None:
    """Replace the stored states by the erased copy, if there is one that isn't in force yet."""
    batches = warehouse.open_erasure()
    copy = warehouse.spark.read.schema(schemas.USER_STATES)
    for done, batch_id in enumerate(batches):
        if done == stop_after:
            raise StoppedRun(f"stopped after {done} states")
        warehouse.write_users(copy.parquet(warehouse.path("erased_users")).where(F.col("batch_id") == batch_id), batch_id)
    if batches:
        warehouse.log_erasure(batches, finished=True)
        # The copy holds the data of users who may be erased later.
        warehouse.spark.createDataFrame([], schemas.USER_STATES).write.mode("overwrite").parquet(warehouse.path("erased_users"))
