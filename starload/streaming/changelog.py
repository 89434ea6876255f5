"""Changelog sinks for stateful streams in update mode."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType


def changelog_writer(sink_dir: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each micro-batch to ``<sink>/epoch=<id>``.

    A replayed micro-batch has the same id and the same rows, so rewriting its folder
    keeps the sink exactly-once."""

    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink_dir}/epoch={epoch_id}")

    return write


def read_changelog(spark: SparkSession, sink_dir: str, schema: StructType, key: list[str]) -> DataFrame:
    """Each key's row from the latest epoch that updated it.

    Grouping is a map-side combined aggregation, so long changelogs stay cheap."""
    with_epoch = StructType(list(schema.fields) + [StructField("epoch", LongType())])
    df = spark.read.schema(with_epoch).option("basePath", sink_dir).parquet(f"{sink_dir}/epoch=*")
    values = [f.name for f in schema.fields if f.name not in key]
    latest = df.groupBy(*key).agg(F.max_by(F.struct(*values), "epoch").alias("_row"))
    return latest.select(*key, *[F.col(f"_row.{v}").alias(v) for v in values]).select(*[f.name for f in schema.fields])
