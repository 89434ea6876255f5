"""Conformed feed rows, as the warehouse stores them, before any merge."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starload.jobs.common import feeds
from starload.operators import conform


def conform_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user snapshot row typed and keyed, with its batch."""
    return conform.conform_users(feeds(spark, data_dir).users)


def conform_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every product snapshot row typed, with its content version key and batch."""
    return conform.conform_products(feeds(spark, data_dir).products)


def conform_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order line typed, with its order key and UTC date key."""
    return conform.conform_orders(feeds(spark, data_dir).orders)
