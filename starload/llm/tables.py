"""Reading document tables and keeping intermediate ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.session import new_work_dir


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """The same rows, written once to a fresh folder under the session's checkpoint
    folder and read back: later steps neither repeat the work nor depend on executors
    that may be lost."""
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fold(doc_id: str, folds: int) -> Column:
    """A stable fold, 0 to ``folds - 1``, from the doc_id's decimal text; 0 for null."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % folds, F.lit(0))
