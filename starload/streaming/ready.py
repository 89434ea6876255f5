"""When each drop became complete, from a stream of landing-listing rows.

The stream counts each label's files by feed and arrival time, as a running aggregation.
A label is ready at the latest of its feeds' earliest arrivals, and ``files_at_ready``
counts its files that had arrived by then. Both follow from those counts whatever the
order in which listing rows come in, and files that arrive later change neither.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from starload.sources.feeds import FEED_NAMES
from starload.sources.listing import DEFAULT_PREFIX, counted_files
from starload.streaming.changelog import changelog_writer, read_changelog

ARRIVALS = StructType(
    [StructField("batch_id", StringType()), StructField("modified_at", TimestampType())]
    + [StructField(feed, LongType()) for feed in FEED_NAMES]
)


def arrivals(listing: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Per label and arrival time: how many files of each feed arrived."""
    counts = [F.count_if(F.col("feed") == feed).alias(feed) for feed in FEED_NAMES]
    return counted_files(listing, prefix).groupBy("batch_id", "modified_at").agg(*counts)


def ready_times(arrived: DataFrame) -> DataFrame:
    """batch_id, ready_at and files_at_ready of every label that has files of all feeds."""
    firsts = [F.min(F.when(F.col(feed) > 0, F.col("modified_at"))).alias(feed) for feed in FEED_NAMES]
    ready = arrived.groupBy("batch_id").agg(*firsts).dropna().select("batch_id", F.greatest(*FEED_NAMES).alias("ready_at"))
    files = sum((F.col(feed) for feed in FEED_NAMES), F.lit(0))
    in_time = arrived.join(ready, "batch_id").where(F.col("modified_at") <= F.col("ready_at"))
    return in_time.groupBy("batch_id", "ready_at").agg(F.sum(files).alias("files_at_ready"))


def start_ready_times(listing: DataFrame, sink_dir: str, checkpoint_dir: str, prefix: str = DEFAULT_PREFIX) -> StreamingQuery:
    """Run :func:`arrivals` into a changelog sink until the listing is consumed."""
    return (
        arrivals(listing, prefix)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(changelog_writer(sink_dir))
        .trigger(availableNow=True)
        .start()
    )


def read_ready_times(spark: SparkSession, sink_dir: str) -> DataFrame:
    """:func:`ready_times` of all listing rows that the stream has taken in."""
    return ready_times(read_changelog(spark, sink_dir, ARRIVALS, ["batch_id", "modified_at"]))
