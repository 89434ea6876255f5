"""One fact per order, although order lines are delivered again and corrected."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.operators.conform import conform_orders
from starload.plans.backfill import resolved_facts
from starload.plans.feed_audit import ORDER_CONTENT, repeated_lines
from starload.plans.history import History
from starload.session import new_work_dir
from starload.sources.feeds import read_table
from starload.sources.schemas import FACT_ORDERS, columns


def valid_forms(lines: DataFrame) -> DataFrame:
    """Per order id its ``lines``, and whether its latest batch holds one ``form`` only: the
    fields of a line as delivered. Then that form is valid, otherwise nothing tells which is.

    Lines are counted by id and batch first, which is combined before the shuffle, so an id
    that comes very often isn't gathered."""
    form = F.struct(*ORDER_CONTENT)
    per_batch = lines.groupBy("id", "batch_id").agg(F.min(form).alias("form"), F.max(form).alias("other"), F.count("*").alias("n"))
    latest = per_batch.groupBy("id").agg(F.max_by(F.struct("form", "other"), "batch_id").alias("last"), F.sum("n").alias("lines"))
    return latest.select("id", "lines", F.col("last.form").alias("form"), F.col("last.form").eqNullSafe(F.col("last.other")).alias("clear"))


def collapsed_orders(history: History, lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One fact per order with a valid form that resolves, and the raw lines of orders set aside
    because their latest batch contradicts itself.

    The fact is that of the first batch where a line of the valid form resolves. A later
    delivery of the same line thus never changes the product version. ``lines`` holds raw order
    lines of the loaded batches.

    Most ids come on one line, which needs no comparison. The lines of the others are stored
    first, as they are read several times."""
    path = new_work_dir(lines.sparkSession, "repeated-lines")
    repeated_lines(lines).write.parquet(path)
    repeated = read_table(lines.sparkSession, path, lines.schema)
    once = conform_orders(lines.where("id IS NOT NULL")).join(repeated.select(F.col("id").alias("order_id")), "order_id", "left_anti")
    single = resolved_facts(history, once.withColumn("lines", F.lit(1).cast("long")), keep=("batch_id", "lines"))
    forms = valid_forms(repeated).withColumnRenamed("id", "_id")
    known = repeated.join(forms, F.col("id") == F.col("_id"))
    valid = known.where(F.col("clear") & F.struct(*ORDER_CONTENT).eqNullSafe(F.col("form")))
    facts = resolved_facts(history, conform_orders(valid, keep=("lines",)), keep=("batch_id", "lines"))
    names = columns(FACT_ORDERS)
    first = facts.groupBy("order_id").agg(F.min_by(F.struct(*names, "batch_id", "lines"), "batch_id").alias("fact"))
    collapsed = first.select(*(f"fact.{c}" for c in (*names, "batch_id", "lines")))
    return single.unionByName(collapsed), known.where("NOT clear").select(*lines.columns)
