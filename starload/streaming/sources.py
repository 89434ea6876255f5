"""Streaming sources with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from starload.sources import schemas
from starload.sources.feeds import csv_layouts, header_columns, with_label


def order_file_stream(spark: SparkSession, path: str, fmt: str = "parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """New order files under ``path`` as a stream of order-feed rows; each file is read once.

    ``fmt="csv"`` reads raw CSV drops (``<label>/orders/*.csv``) and derives
    ``batch_id`` and ``file_path`` from the file's location; ``fmt="parquet"`` reads
    files that already carry the order-feed columns. CSV columns are found by the names in
    the header of the files that are there at the start. A file with another header stops the
    stream instead of loading into the wrong columns; ``start_order_pickup`` takes mixed ones."""
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fmt == "csv":
        layouts = csv_layouts(spark, path)
        if len(layouts) > 1:
            raise ValueError(f"order files under {path} have different headers")
        header, files = next(iter(layouts.items()), (",".join(schemas.columns(schemas.ORDERS_CSV)), []))
        found = StructType([StructField(name, StringType()) for name in header_columns(header, schemas.ORDERS_CSV, files)])
        # The schema is checked against each file's header.
        raw = reader.schema(found).options(header=True, enforceSchema=False, escape='"').csv(path)
        typed = [F.col(f"`{f.name}`").try_cast(f.dataType).alias(f.name) for f in schemas.ORDERS_CSV.fields]
        return with_label(raw.select(*typed, "_metadata.file_path")).select(*schemas.columns(schemas.ORDER_FEED))
    return reader.schema(schemas.ORDER_FEED).parquet(path).select(*schemas.columns(schemas.ORDER_FEED))


def listing_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = 1) -> DataFrame:
    """Listing rows (path, modified_at, size_bytes) as they are appended under ``path``.

    With one file per trigger, files are processed in the order they were added."""
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.schema(schemas.FEED_FILES).parquet(path)
