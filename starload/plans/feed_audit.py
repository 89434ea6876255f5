"""Quality reports over the raw order feed, before and during loading."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starload.functions import parse_timestamp, utc_date
from starload.operators.conform import order_problems

ORDER_CONTENT = ("created_at", "user_id", "product_id", "discount", "quantity")


def late_orders_report(orders: DataFrame) -> DataFrame:
    """Per batch: lines dated on time, before the batch label, or on or after the next
    label, with the earliest early date, and lines whose time does not parse."""
    labels = orders.select("batch_id").distinct()
    # One row per drop; ordering them in one window is bounded by the number of drops.
    nxt = labels.select("batch_id", F.lead("batch_id").over(Window.orderBy("batch_id")).alias("next_label"))
    day = utc_date(parse_timestamp("created_at"))
    # Lines are counted by batch and day first; only these counts meet the labels.
    days = orders.groupBy("batch_id", day.alias("day")).agg(F.count("*").alias("n"))
    rows = days.join(nxt, "batch_id", "left")
    label_day = F.try_to_date(F.col("batch_id"), "yyyy-MM-dd")
    next_day = F.try_to_date(F.col("next_label"), "yyyy-MM-dd")
    parsed = F.col("day").isNotNull()
    before = parsed & (F.col("day") < label_day)
    after = parsed & ~before & next_day.isNotNull() & (F.col("day") >= next_day)

    def lines(condition):
        return F.sum(F.when(condition, F.col("n")).otherwise(0))

    return rows.groupBy("batch_id").agg(
        lines(parsed & ~before & ~after).alias("on_time"),
        lines(before).alias("before_label"),
        F.min(F.when(before, F.col("day"))).alias("earliest_date"),
        lines(after).alias("after_next"),
        lines(~parsed).alias("unparsed"),
    )


def repeated_lines(orders: DataFrame) -> DataFrame:
    """The lines of order ids that come on several lines.

    Most ids come once. Counting bare ids first takes little memory, where grouping whole lines
    would hold nearly every line of a task at once."""
    again = orders.groupBy("id").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select(F.col("id").alias("_id"))
    return orders.join(again, F.col("id").eqNullSafe(F.col("_id")), "left_semi")


def repeated_order_ids(orders: DataFrame) -> DataFrame:
    """Order ids delivered on several lines: lines, batches and distinct contents.

    Contents compare exactly, with NULL equal to NULL (a struct of the fields)."""
    content = F.struct(*ORDER_CONTENT)
    return (
        repeated_lines(orders).groupBy("id")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.countDistinct("batch_id").alias("batches"),
            F.countDistinct(content).alias("variants"),
        )
        .select(F.col("id").alias("order_id"), "lines", "batches", "variants")
    )


def duplicate_feed_lines(orders: DataFrame) -> DataFrame:
    """Per orders file with exact repeats: its lines and the copies a deduplicating
    reader would drop. Only lines whose id comes again are compared whole. All steps
    aggregate map-side, so a huge file is never gathered in one task."""
    copies = repeated_lines(orders).groupBy(*orders.columns).agg((F.count(F.lit(1)) - 1).alias("extra")).where("extra > 0")
    extra = copies.groupBy(F.col("file_path").alias("_file")).agg(F.sum("extra").cast("long").alias("extra_copies"))
    per_file = orders.groupBy("file_path").agg(F.count(F.lit(1)).alias("lines"))
    return per_file.join(extra, F.col("file_path").eqNullSafe(F.col("_file"))).select("file_path", "lines", "extra_copies")


def order_quarantine(orders: DataFrame) -> DataFrame:
    """Order lines with present but unreadable fields, naming the fields."""
    return order_problems(orders)


def dropped_order_counts(classified: DataFrame) -> DataFrame:
    """Per batch and reason, the order lines that did not resolve."""
    return (
        classified.where(F.col("reason").isNotNull())
        .groupBy("batch_id", "reason")
        .agg(F.count(F.lit(1)).alias("orders"))
    )
