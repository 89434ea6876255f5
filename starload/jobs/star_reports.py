"""Reports and checks over the star after every loadable batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from starload.jobs.common import feeds, history_and_star, star
from starload.operators.calendar import fact_date_range as _fact_date_range
from starload.plans import audits, daily_sales, reports
from starload.plans.changes import user_cohorts
from starload.plans.history import build_history
from starload.session import new_work_dir
from starload.sources.feeds import read_table


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, units and gross amount per order day."""
    return reports.daily_revenue(star(spark, data_dir))


def restate_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish daily sales batch by batch, and report the published days that a later batch
    changed, with their figures before and after."""
    history, s = history_and_star(spark, data_dir)
    work, added = new_work_dir(spark, "daily-sales"), reports.revenue_added(s).withColumnRenamed("gross_amount", "amount")
    added.write.parquet(f"{work}/added")
    added = read_table(spark, f"{work}/added", added.schema)
    for i, batch_id in enumerate(history.labels):
        daily_sales.publish(added.where(F.col("batch_id") == batch_id).drop("batch_id"), f"{work}/published", batch_id, history.labels[:i])
    return daily_sales.restatements(spark, f"{work}/published", history.labels).where("orders_before IS NOT NULL")


def daily_revenue_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gross amount on every calendar day, zero-filled, with a running total."""
    return reports.daily_revenue_filled(star(spark, data_dir, materialize=True, fact_columns=("date_sk", "product_sk", "quantity")))


def monthly_revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, units and gross amount per month and product category."""
    return reports.monthly_revenue_by_category(star(spark, data_dir))


def monthly_revenue_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, units, gross amount and buyers per month and user state."""
    return reports.monthly_revenue_by_state(star(spark, data_dir))


def top_products_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten products with the largest gross amount."""
    return reports.top_products_by_revenue(star(spark, data_dir))


def weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and units per ISO weekday."""
    return reports.weekday_profile(star(spark, data_dir, materialize=True, fact_columns=("date_sk", "quantity")))


def buyer_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per buying user: orders, units, distinct products and first and last order day."""
    return reports.buyer_activity(star(spark, data_dir))


def daily_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct buyers per order day."""
    return reports.daily_distinct_buyers(star(spark, data_dir))


def approx_distinct_buyers_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct buyers per calendar month."""
    return reports.approx_distinct_buyers_by_month(star(spark, data_dir))


def approx_quantity_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quantity percentiles per product category."""
    return reports.approx_quantity_percentiles(star(spark, data_dir))


def user_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users and buyers per state and city."""
    return reports.user_geography(star(spark, data_dir))


def wide_order_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each fact row with user, product version and calendar attributes."""
    columns = ("date_sk", "user_sk", "product_sk", "order_id", "discount", "quantity")
    return reports.wide_order_view(star(spark, data_dir, materialize=True, fact_columns=columns))


def users_without_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dimension users without a loaded order."""
    return reports.users_without_orders(star(spark, data_dir))


def quantity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact lines per loading batch and quantity band."""
    return reports.quantity_histogram(star(spark, data_dir))


def facts_per_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows per batch folder and date_sk folder of a freshly loaded warehouse."""
    from starload.jobs.loading import load_warehouse

    return reports.facts_per_partition(load_warehouse(spark, data_dir).star())


def product_rank_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products ranked by units per quarter with the previous quarter's rank."""
    return reports.product_rank_by_quarter(star(spark, data_dir))


def top_buyers_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three users with the most units per state."""
    return reports.top_buyers_per_state(star(spark, data_dir))


def category_share_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each category's share of a quarter's units."""
    return reports.category_share_by_quarter(star(spark, data_dir))


def discount_usage_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discounted orders and mean discount per month."""
    return reports.discount_usage_by_month(star(spark, data_dir))


def product_revenue_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and gross amount under each product version."""
    return reports.product_revenue_by_version(star(spark, data_dir))


def user_cohort_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyers per first-seen cohort and calendar quarter."""
    history, s = history_and_star(spark, data_dir)
    return reports.user_cohort_activity(s, user_cohorts(history))


def fact_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first and last order date key in the fact table."""
    return _fact_date_range(star(spark, data_dir).facts)


def orphan_fact_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows whose references have no dimension row."""
    return audits.orphan_fact_check(star(spark, data_dir, materialize=True))


def dimension_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surrogate-key uniqueness and one current version per product."""
    return audits.dimension_key_check(star(spark, data_dir))


def calendar_gap_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing calendar days and uncovered fact dates."""
    return audits.calendar_gap_check(star(spark, data_dir, materialize=True, fact_columns=("date_sk",)))


def product_versions_as_of_order_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each fact with the product version that was current on its order date, beside the
    one it was loaded with."""
    return reports.product_versions_as_of_order_date(*history_and_star(spark, data_dir))


def revenue_at_full_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue with prices kept to three decimals, and how far whole-number prices are off."""
    history, s = history_and_star(spark, data_dir)
    exact = build_history(feeds(spark, data_dir), history.labels, DecimalType(12, 3)).product_versions()
    return reports.revenue_at_full_price(s, exact.select("product_sk", F.col("price").alias("full_price")))
