"""Order files that reach a drop's folder after the drop was committed.

Such a file is resolved against the dimensions as they stand at the loader's mark when it is
picked up, because that is what is stored by then. Its facts may therefore name product
versions that did not exist at its own batch. A repair resolves them again, as of that batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starload.operators.calendar import calendar_between, calendar_days
from starload.operators.conform import conform_orders
from starload.operators.marks import label_key
from starload.operators.periods import latest_before
from starload.plans.backfill import classified_orders, resolved_facts
from starload.plans.history import History
from starload.session import new_work_dir
from starload.sources.schemas import LATE_FACTS, columns
from starload.sources.warehouse import Warehouse


def mark_changes(log: DataFrame, etl_name: str, labels: list[str]) -> DataFrame:
    """Each moment at which a loader committed something (``marked_at``), with its mark from
    then on and ``state_batch``, the last of ``labels`` at or below the mark."""
    # One loader's commits, a few for each drop.
    until_now = Window.orderBy(F.unix_micros("committed_at")).rangeBetween(Window.unboundedPreceding, 0)
    mark = F.max(label_key()).over(until_now).getField("label")
    commits = log.where((F.col("etl_name") == etl_name) & F.col("committed_at").isNotNull())
    marks = commits.select(F.col("committed_at").alias("marked_at"), mark.alias("mark")).distinct().where("mark IS NOT NULL")
    loaded = F.filter(F.array(*map(F.lit, labels)).cast("array<string>"), lambda label: label <= F.col("mark"))
    return marks.withColumn("state_batch", F.array_max(loaded))


def order_arrivals(orders: DataFrame, listing: DataFrame, late_feed: DataFrame) -> DataFrame:
    """Raw order lines with the time ``arrived_at`` at which their file came. Lines of files
    that the listing of the landing folder doesn't name are left out."""
    files = listing.select(F.col("path").alias("file_path"), F.col("modified_at").alias("arrived_at"))
    return orders.join(files, "file_path").unionByName(late_feed)


def late_lines(arrivals: DataFrame, changes: DataFrame, labels: list[str]) -> DataFrame:
    """Conformed order lines of loaded batches whose file came after the mark had reached their
    batch, with ``mark`` and ``state_batch`` as of its arrival."""
    if not labels:
        arrivals = arrivals.where("false")
    known = latest_before(arrivals, "arrived_at", changes, "marked_at")
    late = known.where((F.col("batch_id") <= F.col("mark")) & F.col("batch_id").isin(labels))
    return conform_orders(late, keep_file=True, keep=("mark", "state_batch"))


def late_facts(history: History, late: DataFrame) -> DataFrame:
    """The facts that late lines gave when they were picked up."""
    found = resolved_facts(
        history, late.withColumnRenamed("mark", "resolved_at_mark"), at="state_batch",
        keep=("user_id", "product_id", "batch_id", "file_path", "resolved_at_mark"),
    )
    return found.select(*columns(LATE_FACTS))


def add_late_facts(warehouse: Warehouse, facts: DataFrame) -> None:
    """Add the facts of late files to the fact table. Files already in it are left out, so a
    repeated pickup adds nothing."""
    stored = warehouse.late_facts(warehouse.mark())
    new = facts.join(stored.select("file_path").distinct(), "file_path", "left_anti").select(*columns(LATE_FACTS))
    batches = [r.batch_id for r in new.select("batch_id").distinct().collect()]
    if batches:
        warehouse.write_late_facts(stored.where(F.col("batch_id").isin(batches)).unionByName(new), batches)
    _widen_calendar(warehouse)


def _widen_calendar(warehouse: Warehouse) -> None:
    """Let the calendar cover the dates of late facts. The report is written last, so that a
    run that stops half-way is made good by the next."""
    report = warehouse.last_report(warehouse.mark())
    dates = warehouse.late_facts(warehouse.mark()).agg(F.min("date_sk"), F.max("date_sk")).first()
    if not report or dates[0] is None:
        return
    low = min(d for d in (report["min_dt"], dates[0]) if d is not None)
    high = max(d for d in (report["max_dt"], dates[1]) if d is not None)
    if (low, high) != (report["min_dt"], report["max_dt"]):
        warehouse.write_calendar(calendar_between(warehouse.spark, low, high), report["batch_id"])
        changed = {"min_dt": low, "max_dt": high, "calendar_days": calendar_days(low, high)}
        warehouse.write_log({**report, **changed}, report["batch_id"])


def repair_late_facts(warehouse: Warehouse, history: History) -> DataFrame:
    """Resolve the stored late facts again at their own batch, and report each of them with the
    product version before and after. Facts whose user or product wasn't known then are removed.

    Only batches with a change get a new revision. All other facts stay as they are, and a
    second repair finds nothing to change."""
    spark, stored = warehouse.spark, warehouse.late_facts(warehouse.mark())
    before = stored.withColumnRenamed("product_sk", "product_sk_before").drop("user_sk")
    again = classified_orders(history, before)
    resolved = F.col("reason").isNull()
    action = (
        F.when(~resolved, "removed").when(F.col("product_sk") != F.col("product_sk_before"), "rekeyed").otherwise("kept")
    )
    path = new_work_dir(spark, "late-repair")
    again.withColumn("product_sk", F.when(resolved, F.col("product_sk"))).withColumn("action", action).write.parquet(path)
    repaired = spark.read.parquet(path)
    changed = [r.batch_id for r in repaired.where("action != 'kept'").select("batch_id").distinct().collect()]
    if changed:
        right = repaired.where(F.col("batch_id").isin(changed) & (F.col("action") != "removed"))
        warehouse.write_late_facts(right.withColumn("resolved_at_mark", F.col("batch_id")), changed)
    return repaired.select("order_id", "batch_id", "file_path", "product_sk_before", "product_sk", "action")
