"""Running order and unit totals per UTC order day, over arriving order lines.

A stateful aggregation in update mode, with no watermark: a late line, whatever its
date, updates its own day. State holds one row per day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from starload.operators.conform import conform_orders
from starload.streaming.changelog import changelog_writer

DAILY_TOTALS = StructType(
    [
        StructField("date_sk", IntegerType()),
        StructField("lines", LongType()),
        StructField("units", LongType()),
        StructField("lines_with_discount", LongType()),
    ]
)


def daily_totals(orders: DataFrame) -> DataFrame:
    """Per UTC order day (NULL as its own day): lines, units and discounted lines."""
    conformed = conform_orders(orders)
    return conformed.groupBy("date_sk").agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("units"),
        F.count("discount").alias("lines_with_discount"),
    )


def start_daily_totals(orders: DataFrame, sink_dir: str, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Run :func:`daily_totals` into a changelog sink."""
    writer = (
        daily_totals(orders)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(changelog_writer(sink_dir))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
