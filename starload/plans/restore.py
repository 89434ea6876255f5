"""Restoring product versions that a stored dimension has lost."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.session import new_work_dir
from starload.sources.warehouse import Warehouse


def restore_product_versions(warehouse: Warehouse, rebuilt: DataFrame) -> DataFrame:
    """Replace the product dimension at the mark by ``rebuilt``, the dimension that the snapshots
    give, and report the versions that were missing with the number of their ``facts``.

    The report is written before the dimension, so it isn't lost with a run that stops. Such a
    run can be repeated, as the new state doesn't derive from the stored one."""
    spark, batch_id = warehouse.spark, warehouse.last_report(warehouse.mark())["batch_id"]
    lost = rebuilt.join(warehouse.products_at(batch_id).select("product_sk"), "product_sk", "left_anti")
    sold = warehouse.facts_upto(batch_id).groupBy("product_sk").agg(F.count("*").alias("facts"))
    report = lost.join(sold, "product_sk", "left").withColumn("facts", F.coalesce("facts", F.lit(0)))
    path = new_work_dir(spark, "lost-versions")
    report.select(*rebuilt.columns, "facts").write.parquet(path)
    warehouse.write_products(rebuilt, batch_id)
    return spark.read.parquet(path)
