"""Shared inputs of the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starload.operators.calendar import calendar_dimension
from starload.plans.backfill import Star, backfill_star
from starload.plans.history import History
from starload.session import new_work_dir
from starload.sources import schemas
from starload.sources.feeds import Feeds, feed_tables, read_table
from starload.sources.warehouse import KEY_COMPRESSION


FACTS_WITH_BATCH = schemas.StructType(
    list(schemas.FACT_ORDERS.fields) + [schemas.StructField("batch_id", schemas.StringType())]
)


def feeds(spark: SparkSession, data_dir: str) -> Feeds:
    return feed_tables(spark, data_dir)


def star(spark: SparkSession, data_dir: str, materialize: bool = False, fact_columns: tuple[str, ...] = ()) -> Star:
    """The star after every loadable batch, rebuilt in one pass."""
    return history_and_star(spark, data_dir, materialize, fact_columns)[1]


def history_and_star(
    spark: SparkSession, data_dir: str, materialize: bool = False, fact_columns: tuple[str, ...] = ()
) -> tuple[History, Star]:
    """History and star after every loadable batch.

    With ``materialize`` the fact table is written once to a fresh folder under the
    session's checkpoint folder and read back, for reports that read it several times
    (or join it to the calendar built from it): they compute it once and their
    lineage starts at that table. Only ``fact_columns`` are written, if given: keys that a report
    doesn't read would be most of the table. Reports that read the facts once stay one plan."""
    history, s = backfill_star(feed_tables(spark, data_dir))
    if not materialize:
        return history, s
    path = new_work_dir(spark, "star-facts")
    schema = schemas.StructType([f for f in FACTS_WITH_BATCH if not fact_columns or f.name in fact_columns])
    s.facts.select(*schemas.columns(schema)).write.mode("overwrite").option("compression", KEY_COMPRESSION).parquet(path)
    facts = read_table(spark, path, schema)
    return history, Star(users=s.users, products=s.products, facts=facts, calendar=calendar_dimension(facts))


def feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, f"{data_dir}/feed_files.parquet", schemas.FEED_FILES)


def load_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, f"{data_dir}/load_marks.parquet", schemas.LOAD_MARKS)
