"""One long-running stream that loads order files while batches are being committed.

Every micro-batch takes the mark of its moment and the dimensions stored with it. A file may
come before its batch is committed; its lines then wait in the sink until they are due. The
stream also follows the commit log, so a commit releases waiting lines without any new file.

Each micro-batch writes its own folders, ``facts/epoch=<n>``, ``dropped/epoch=<n>`` and
``waiting/epoch=<n>``, and takes up the lines that its predecessor left waiting. After a stop it
is repeated as a whole and replaces what it had written, so no line is lost or loaded twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from starload.operators.conform import conform_orders
from starload.operators.facts import current_versions, fact_rows, key_map, looked_up_orders, made_keys
from starload.sources import schemas
from starload.sources.feeds import read_csv_feed, with_label
from starload.sources.warehouse import Warehouse
from starload.streaming.facts import DROPPED_COLUMNS

PICKED_UP = StructType(
    [*schemas.FACT_ORDERS.fields, *(StructField(c, StringType()) for c in ("batch_id", "file_path", "resolved_at_mark"))]
)

# Lines as they wait in the sink: without the order's key, which is made from its id once they load.
WAITING = StructType([f for f in schemas.ORDER_LINES.fields if f.name != "order_sk"])


def read_csv_orders(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Raw order lines of CSV files, by the names in each header."""
    return with_label(read_csv_feed(spark, *paths, schema=schemas.ORDERS_CSV)).select(*schemas.columns(schemas.ORDER_FEED))


def start_order_pickup(
    warehouse: Warehouse,
    files: str,
    sink_dir: str,
    checkpoint_dir: str,
    read_orders: Callable[[SparkSession, list[str]], DataFrame] = read_csv_orders,
    available_now: bool = False,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Load the order files that match ``files`` into ``sink_dir``, now and as they arrive.

    ``read_orders`` turns new files into raw order lines. The warehouse must have a commit."""
    spark = warehouse.spark
    found = spark.readStream.schema("path string, modificationTime timestamp, length long, content binary").format("binaryFile")
    commits = spark.readStream.schema(schemas.LOAD_MARKS).parquet(warehouse.path("load_marks"))
    events = found.load(files).select("path").unionByName(commits.select(F.lit(None).cast("string").alias("path")))

    def load(batch: DataFrame, epoch: int) -> None:
        paths = [r.path for r in batch.where("path IS NOT NULL").distinct().collect()]
        lines = [conform_orders(read_orders(spark, paths), keep_file=True).drop("order_sk")] if paths else []
        if epoch:
            lines.append(spark.read.schema(WAITING).parquet(f"{sink_dir}/waiting/epoch={epoch - 1}"))
        if not lines:
            lines = [spark.createDataFrame([], WAITING)]
        _load_lines(warehouse, lines[0] if len(lines) == 1 else lines[0].unionByName(lines[1]), sink_dir, epoch)

    writer = events.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint_dir)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)).start()


def _load_lines(warehouse: Warehouse, lines: DataFrame, sink_dir: str, epoch: int) -> None:
    mark = warehouse.mark()
    loaded = [r.batch_id for r in warehouse.load_log(mark).select("batch_id").collect()]
    last = max(loaded, default=None)
    due = F.col("batch_id").isin(loaded)
    # Lines that are due and lines that wait are each taken once, so only the former are kept.
    looked_up = looked_up_orders(
        lines.where(due),
        key_map(warehouse.users_at(last), "user_sk", "user_id"),
        key_map(current_versions(warehouse.products_at(last)), "product_sk", "product_id"),
    ).persist(StorageLevel.MEMORY_AND_DISK)
    classified = made_keys(looked_up).withColumn("resolved_at_mark", F.lit(mark).cast("string"))
    try:
        facts = fact_rows(classified.where("reason IS NULL"), keep=("batch_id", "file_path", "resolved_at_mark"))
        facts.write.mode("overwrite").parquet(f"{sink_dir}/facts/epoch={epoch}")
        dropped = classified.where("reason IS NOT NULL").select(*DROPPED_COLUMNS)
        dropped.write.mode("overwrite").parquet(f"{sink_dir}/dropped/epoch={epoch}")
        waiting = lines.where(~due).select(*schemas.columns(WAITING))
        waiting.write.mode("overwrite").parquet(f"{sink_dir}/waiting/epoch={epoch}")
    finally:
        looked_up.unpersist()


def read_pickups(spark: SparkSession, sink_dir: str) -> DataFrame:
    """The facts that the stream has loaded, with their batch, file and the mark at that moment."""
    return spark.read.schema(PICKED_UP).parquet(f"{sink_dir}/facts").select(*schemas.columns(PICKED_UP))
