"""Streaming fact load: resolve arriving order lines against the dimensions and
append facts, and the lines that do not resolve, to their own sinks.

The dimensions are static DataFrames given at start (stream-static joins), so a run
resolves keys against the state the loader committed before it. Run the stream with
``availableNow`` once per loaded batch; restarting from the checkpoint neither
repeats nor skips a file. No watermark is needed: an order's date does not decide
whether it loads.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starload.operators.conform import conform_orders
from starload.operators.facts import classify_orders, fact_rows

DROPPED_COLUMNS = ("order_id", "user_id", "product_id", "batch_id", "file_path", "reason")


def classified_stream(orders: DataFrame, user_keys: DataFrame, product_keys: DataFrame) -> DataFrame:
    """Conformed order lines with their keys and drop reason (NULL when resolved)."""
    return classify_orders(conform_orders(orders, keep_file=True), user_keys, product_keys)


def _start(df: DataFrame, sink_dir: str, checkpoint_dir: str, available_now: bool, name: str | None) -> StreamingQuery:
    writer = df.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint_dir)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(sink_dir)


def start_fact_stream(
    orders: DataFrame,
    user_keys: DataFrame,
    product_keys: DataFrame,
    sink_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    extra: dict[str, Column] | None = None,
) -> StreamingQuery:
    """Append resolved fact rows (plus ``batch_id`` and any ``extra`` columns) to a
    Parquet file sink with its own commit log."""
    classified = classified_stream(orders, user_keys, product_keys)
    keep = ["batch_id", *(extra or {})]
    resolved = classified.where(F.col("reason").isNull())
    for name, value in (extra or {}).items():
        resolved = resolved.withColumn(name, value)
    return _start(fact_rows(resolved, keep=tuple(keep)), sink_dir, checkpoint_dir, available_now, None)


def start_dropped_stream(
    orders: DataFrame,
    user_keys: DataFrame,
    product_keys: DataFrame,
    sink_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Append order lines that do not resolve, with their reason, to their own sink."""
    classified = classified_stream(orders, user_keys, product_keys)
    dropped = classified.where(F.col("reason").isNotNull()).select(*DROPPED_COLUMNS)
    return _start(dropped, sink_dir, checkpoint_dir, available_now, None)
