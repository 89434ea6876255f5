"""A published table of daily sales that later drops restate.

Each batch adds a folder that holds only the days it brought facts for, with their figures
before and after. A day's figures are those of the last batch that touched it. A batch that
runs again overwrites its own folder, so nothing is counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegerType, LongType, StringType, StructField, StructType

_FIGURES = {"orders": LongType(), "units": LongType(), "amount": DecimalType(38, 0)}
SCHEMA = StructType(
    [StructField("batch_id", StringType()), StructField("date_sk", IntegerType())]
    + [StructField(f"{name}_{when}", kind) for name, kind in _FIGURES.items() for when in ("before", "after")]
)


def restatements(spark: SparkSession, path: str, batches: list[str]) -> DataFrame:
    """What each of ``batches`` published, with empty ``_before`` figures for new days."""
    if not batches:
        return spark.createDataFrame([], SCHEMA)
    folders = [f"{path}/batch_id={batch_id}" for batch_id in batches]
    # Labels may look like dates; the declared schema keeps them text.
    return spark.read.schema(SCHEMA).option("basePath", path).parquet(*folders).select(*SCHEMA.names)


def daily_sales(spark: SparkSession, path: str, batches: list[str]) -> DataFrame:
    """date_sk, orders, units and amount of every day after the last of ``batches``."""
    last = F.max_by(F.struct(*(F.col(f"{name}_after").alias(name) for name in _FIGURES)), "batch_id")
    return restatements(spark, path, batches).groupBy("date_sk").agg(last.alias("last")).select("date_sk", "last.*")


def publish(added: DataFrame, path: str, batch_id: str, earlier: list[str]) -> None:
    """Publish the days that a batch adds facts to. ``added`` has a row for each: date_sk, and
    the orders, units and amount that the batch adds. ``earlier`` batches are published."""
    before = daily_sales(added.sparkSession, path, earlier).select("date_sk", *(F.col(n).alias(f"{n}_before") for n in _FIGURES))
    after = [(F.coalesce(f"{n}_before", F.lit(0)) + F.col(n)).cast(kind).alias(f"{n}_after") for n, kind in _FIGURES.items()]
    days = added.join(before, "date_sk", "left").select("date_sk", *before.columns[1:], *after)
    days.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
