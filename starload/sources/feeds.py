"""Readers for the three sales feeds.

Two layouts hold the same rows:

* feed tables: ``order_feed``, ``user_snapshots`` and ``product_snapshots``, each with
  a ``batch_id`` column (and ``file_path`` for orders), as Parquet;
* a raw landing folder of CSV drops, ``<root>/<label>/<users|products|orders>.csv`` or
  ``<root>/<label>/<users|products|orders>/*.csv``.

Either way a :class:`Feeds` gives three DataFrames with the feed-table columns, so
every plan works on both.
"""

from __future__ import annotations

import csv
from dataclasses import dataclass
from functools import reduce
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from starload.sources import schemas

FEED_NAMES = ("users", "products", "orders")


@dataclass(frozen=True)
class Feeds:
    """The three raw feeds, with every drop's rows tagged by ``batch_id``."""

    users: DataFrame
    products: DataFrame
    orders: DataFrame

    def for_batch(self, batch_id: str) -> "Feeds":
        """The rows of one drop; the filter reaches the scan."""
        pick = F.col("batch_id") == F.lit(batch_id)
        return Feeds(self.users.where(pick), self.products.where(pick), self.orders.where(pick))

    def above(self, batch_id: str) -> "Feeds":
        """The rows of every drop labelled above ``batch_id``."""
        pick = F.col("batch_id") > F.lit(batch_id)
        return Feeds(self.users.where(pick), self.products.where(pick), self.orders.where(pick))

    def up_to(self, batch_id: str) -> "Feeds":
        """The rows of every drop labelled at or below ``batch_id``."""
        pick = F.col("batch_id") <= F.lit(batch_id)
        return Feeds(self.users.where(pick), self.products.where(pick), self.orders.where(pick))


def read_table(spark: SparkSession, path: str, schema) -> DataFrame:
    """A Parquet table read with a declared schema, in schema order."""
    return spark.read.schema(schema).parquet(path).select(*schemas.columns(schema))


def feed_tables(spark: SparkSession, data_dir: str) -> Feeds:
    """Feeds from the Parquet feed tables in ``data_dir``."""
    return Feeds(
        users=read_table(spark, f"{data_dir}/user_snapshots.parquet", schemas.USER_FEED),
        products=read_table(spark, f"{data_dir}/product_snapshots.parquet", schemas.PRODUCT_FEED),
        orders=read_table(spark, f"{data_dir}/order_feed.parquet", schemas.ORDER_FEED),
    )


def _missing_path(error: Exception) -> bool:
    return "PATH_NOT_FOUND" in str(error) or "does not exist" in str(error)


def csv_layouts(spark: SparkSession, *paths: str) -> dict[str, list[str]]:
    """The CSV files under ``paths`` by their header line. Files without any line are left out.

    Only the first part of a large file is looked at."""
    try:
        lines = spark.read.text(list(paths)).select("value", "_metadata.file_path", "_metadata.file_block_start")
    except AnalysisException as exc:
        if _missing_path(exc):
            return {}
        raise
    # One row per file. A task reads a file's first part from its start.
    heads = lines.where("file_block_start = 0").groupBy("file_path").agg(F.first("value").alias("header")).collect()
    layouts: dict[str, list[str]] = {}
    for row in sorted(heads):
        layouts.setdefault(row.header.removeprefix("\ufeff"), []).append(unquote(row.file_path))
    return layouts


def header_columns(header: str, schema, files: list[str]) -> list[str]:
    """The column names in a header line. Raises an error if one of ``schema`` is missing."""
    names = next(csv.reader([header]))
    missing = [f.name for f in schema.fields if f.name not in names]
    if missing:
        raise ValueError(f"{', '.join(files[:3])}: no column {', '.join(missing)}")
    return names


def read_csv_feed(spark: SparkSession, *paths: str, schema, multi_line: bool = False) -> DataFrame:
    """CSV files with a header each, typed by a declared schema, with their ``file_path``.

    Columns are found by their names in each file's header, so their order may differ from
    file to file and further ones are ignored. A missing one raises an error before any row
    is read. Quoted fields keep their commas and outer spaces, and an empty field is NULL.
    ``multi_line`` also allows line breaks in quoted fields, at the price of one task per
    file. No file gives no rows."""
    found = []
    for header, files in csv_layouts(spark, *paths).items():
        names = header_columns(header, schema, files)
        by_place = StructType([StructField(f"_{i}", StringType()) for i in range(len(names))])
        rows = spark.read.schema(by_place).options(header=True, escape='"', multiLine=multi_line).csv(files)
        fields = []
        for f in schema.fields:
            text = F.col(f"_{names.index(f.name)}")
            fields.append(F.when(text != "", text).try_cast(f.dataType).alias(f.name))
        found.append(rows.select(*fields, "_metadata.file_path"))
    if not found:
        return spark.createDataFrame([], StructType([*schema.fields, StructField("file_path", StringType())]))
    return reduce(DataFrame.unionByName, found)


_PLACE = r"/([^/]+)/(users|products|orders)(\.csv$|/[^/]+$)"


def with_label(rows: DataFrame) -> DataFrame:
    """Rows with ``batch_id``, the folder that holds their feed's file or folder."""
    return rows.withColumn("batch_id", F.regexp_extract("file_path", _PLACE, 1))


def landing_feeds(spark: SparkSession, root: str, labels: list[str] | None = None, multi_line: bool = False) -> Feeds:
    """Feeds from a raw landing folder that holds each drop as ``<root>/<label>/<feed>.csv`` or
    ``<root>/<label>/<feed>/*.csv``.

    ``labels`` restricts the read to those drops; files whose names start with an
    underscore or a dot (markers, checksums) are never read. All headers are checked first, as
    in ``read_csv_feed``, so a drop that lacks a column is refused before anything is loaded."""
    pattern = "{" + ",".join(labels) + "}" if labels else "*"

    def read(feed: str, schema, columns) -> DataFrame:
        files = f"{root.rstrip('/')}/{pattern}/{{{feed}.csv,{feed}/[!_.]*.csv}}"
        return with_label(read_csv_feed(spark, files, schema=schema, multi_line=multi_line)).select(*schemas.columns(columns))

    return Feeds(
        users=read("users", schemas.USERS_CSV, schemas.USER_FEED),
        products=read("products", schemas.PRODUCTS_CSV, schemas.PRODUCT_FEED),
        orders=read("orders", schemas.ORDERS_CSV, schemas.ORDER_FEED),
    )
