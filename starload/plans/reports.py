"""Reports over the star: revenue, buyers, products and calendar profiles.

Every function takes a :class:`~starload.plans.backfill.Star` (from a backfill or
from a warehouse at its mark) and returns a DataFrame. Amounts are quantity times
the price of the product *version* an order was loaded with; discounts are not
applied because their unit is not documented.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from starload.functions.dates import date_key
from starload.functions.keys import packed_key
from starload.operators.periods import holds_at
from starload.operators.topk import top_k, top_k_per_group
from starload.plans.backfill import Star
from starload.plans.batches import label_table
from starload.plans.history import History

AMOUNT_TYPE = DecimalType(38, 0)


def _year(c: str = "date_sk") -> Column:
    return (F.col(c) / 10000).cast("int")


def _month(c: str = "date_sk") -> Column:
    return ((F.col(c) / 100).cast("int") % 100).cast("int")


def _quarter(c: str = "date_sk") -> Column:
    return (((_month(c) - 1) / 3).cast("int") + 1).cast("int")


def priced_facts(star: Star, columns: tuple[str, ...] = ("product_id", "price")) -> DataFrame:
    """Facts with attributes of the product version they were loaded with."""
    products = star.products.select("product_sk", *columns)
    return star.facts.join(products, "product_sk", "left")


def _measures() -> list[Column]:
    amount = F.col("quantity") * F.col("price")
    return [
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("units"),
        F.coalesce(F.sum(amount), F.lit(0)).cast(AMOUNT_TYPE).alias("gross_amount"),
    ]


def daily_revenue(star: Star) -> DataFrame:
    """Per order day: orders, units and gross amount."""
    return (
        priced_facts(star).where(F.col("date_sk").isNotNull()).groupBy("date_sk").agg(*_measures())
    )


def revenue_added(star: Star) -> DataFrame:
    """The same figures per batch and order day, over the facts that the batch loaded."""
    return priced_facts(star).where(F.col("date_sk").isNotNull()).groupBy("batch_id", "date_sk").agg(*_measures())


def revenue_at_full_price(star: Star, full_prices: DataFrame) -> DataFrame:
    """Per month: units, the gross amount at ``full_prices`` (``product_sk``, ``full_price``) and at
    the prices that the star stores, and how far those are off.

    Units are added up per product version first, so that prices meet few rows."""
    sold = star.facts.where("date_sk IS NOT NULL").groupBy(_year().alias("year"), _month().alias("month"), "product_sk").agg(
        F.sum("quantity").alias("units")
    )
    priced = sold.join(star.products.select("product_sk", "price"), "product_sk", "left").join(full_prices, "product_sk", "left")

    def gross(price: str, scale: int) -> Column:
        return F.coalesce(F.sum(F.col("units") * F.col(price)), F.lit(0)).cast(DecimalType(38, scale))

    months = priced.groupBy("year", "month").agg(
        F.coalesce(F.sum("units"), F.lit(0)).alias("units"), gross("full_price", 3).alias("gross_full"), gross("price", 0).alias("gross_stored")
    )
    return months.withColumn("difference", (F.col("gross_stored") - F.col("gross_full")).cast(DecimalType(38, 3)))


def daily_revenue_filled(star: Star) -> DataFrame:
    """Every calendar day with its orders, units and gross amount (0 when none) and
    the running gross amount.

    The running total is a prefix sum within each year plus the totals of all earlier
    years, so no window ever sees more than one year of days at once."""
    daily = daily_revenue(star)
    days = star.calendar.select("date_", "date_sk", "year").join(daily, "date_sk", "left").select(
        "date_", "date_sk", "year",
        F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
        F.coalesce("units", F.lit(0)).cast("long").alias("units"),
        F.coalesce("gross_amount", F.lit(0)).cast(AMOUNT_TYPE).alias("gross_amount"),
    )
    within_year = Window.partitionBy("year").orderBy("date_sk").rowsBetween(Window.unboundedPreceding, 0)
    yearly = days.groupBy("year").agg(F.sum("gross_amount").alias("year_amount"))
    before = yearly.withColumn(
        "before_year",
        F.coalesce(
            F.sum("year_amount").over(Window.orderBy("year").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ),
    ).select("year", "before_year")
    running = days.withColumn("_in_year", F.sum("gross_amount").over(within_year)).join(before, "year", "left")
    return running.select(
        "date_", "date_sk", "orders", "units", "gross_amount",
        (F.col("_in_year") + F.col("before_year")).cast(AMOUNT_TYPE).alias("running_amount"),
    )


def monthly_revenue_by_category(star: Star) -> DataFrame:
    """Per calendar month and exact category text: orders, units and gross amount."""
    facts = priced_facts(star, ("price", "category")).where(F.col("date_sk").isNotNull())
    return facts.groupBy(_year().alias("year"), _month().alias("month"), "category").agg(*_measures())


def monthly_revenue_by_state(star: Star) -> DataFrame:
    """Per calendar month and the buyer's exact state text: orders, units, gross
    amount and distinct buyers."""
    facts = priced_facts(star).where(F.col("date_sk").isNotNull()).join(
        star.users.select("user_sk", "state"), "user_sk", "inner"
    )
    return facts.groupBy(_year().alias("year"), _month().alias("month"), "state").agg(
        *_measures(), F.countDistinct("user_sk").alias("buyers")
    )


def top_products_by_revenue(star: Star, k: int = 10) -> DataFrame:
    """The ``k`` products with the largest gross amount over all their versions."""
    per_product = priced_facts(star).groupBy("product_id").agg(*_measures())
    ranked = top_k(per_product, [F.col("gross_amount").desc(), F.col("product_id").asc()], k, "product_rank")
    return ranked.select("product_rank", "product_id", "gross_amount", "units")


def weekday_profile(star: Star) -> DataFrame:
    """Orders and units per ISO weekday, through the calendar."""
    facts = star.facts.where(F.col("date_sk").isNotNull()).join(
        star.calendar.select("date_sk", "day_of_week", "day_name_of_week"), "date_sk", "inner"
    )
    return facts.groupBy("day_of_week", "day_name_of_week").agg(
        F.count(F.lit(1)).alias("orders"), F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("units")
    )


def _facts_with_users(star: Star, columns: tuple[str, ...] = ("user_id",)) -> DataFrame:
    return star.facts.join(star.users.select("user_sk", *columns), "user_sk", "inner")


def buyer_activity(star: Star) -> DataFrame:
    """Per buying user: orders, units, distinct products, first and last order day."""
    facts = _facts_with_users(star).join(star.products.select("product_sk", "product_id"), "product_sk", "inner")
    return facts.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("units"),
        F.countDistinct("product_id").alias("distinct_products"),
        F.min("date_sk").alias("first_date_sk"),
        F.max("date_sk").alias("last_date_sk"),
    )


def daily_distinct_buyers(star: Star) -> DataFrame:
    """Exact distinct buying users per order day."""
    return star.facts.where(F.col("date_sk").isNotNull()).groupBy("date_sk").agg(
        F.countDistinct("user_sk").alias("buyers")
    )


def approx_distinct_buyers_by_month(star: Star, relative_sd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct buying users per calendar month."""
    facts = star.facts.where(F.col("date_sk").isNotNull())
    return facts.groupBy(_year().alias("year"), _month().alias("month")).agg(
        F.approx_count_distinct("user_sk", rsd=relative_sd).cast("double").alias("buyers_estimate")
    )


def approx_quantity_percentiles(star: Star, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of quantity per exact category."""
    facts = priced_facts(star, ("category",)).where(F.col("quantity").isNotNull())
    q = F.percentile_approx("quantity", [0.5, 0.9, 0.99], accuracy)
    return facts.groupBy("category").agg(q.alias("q")).select(
        "category",
        F.col("q")[0].cast("int").alias("p50"),
        F.col("q")[1].cast("int").alias("p90"),
        F.col("q")[2].cast("int").alias("p99"),
    )


def _buyer_flags(star: Star) -> DataFrame:
    return star.facts.select("user_sk").distinct().withColumn("_bought", F.lit(True))


def user_geography(star: Star) -> DataFrame:
    """Users and buying users per exact state and city."""
    users = star.users.join(_buyer_flags(star), "user_sk", "left")
    return users.groupBy("state", "city").agg(
        F.count(F.lit(1)).alias("users"), F.count("_bought").alias("buyers")
    )


def users_without_orders(star: Star) -> DataFrame:
    """Dimension users with no loaded order."""
    return star.users.join(star.facts.select("user_sk"), "user_sk", "left_anti").select(
        "user_id", "email", "created_at"
    )


def wide_order_view(star: Star) -> DataFrame:
    """Each fact row with its user's, product version's and day's attributes."""
    # All facts are shuffled twice here, with keys of half the size.
    facts, users, products = (
        df.withColumns({key: packed_key(key) for key in ("user_sk", "product_sk") if key in df.columns})
        for df in (
            star.facts, star.users.select("user_sk", "user_id", "city", "state"),
            star.products.select("product_sk", "product_id", "title", "category", "vendor", "price"),
        )
    )
    days = star.calendar.select("date_sk", "date_", "year", "month", "day_of_week")
    wide = facts.join(users, "user_sk", "left").join(products, "product_sk", "left").join(days, "date_sk", "left")
    return wide.select(
        "order_id", "date_", "year", "month", "day_of_week", "user_id", "city", "state", "product_id", "title",
        "category", "vendor", "price", "quantity", "discount",
        (F.col("quantity") * F.col("price")).cast(DecimalType(21, 0)).alias("amount"),
    )


QUANTITY_BANDS = [(1, 1, "1"), (2, 3, "2-3"), (4, 7, "4-7"), (8, 15, "8-15")]


def quantity_band(c: str = "quantity") -> Column:
    """Band of a quantity: 1, 2-3, 4-7, 8-15, 16 and more, other (zero or less), unknown (NULL)."""
    q = F.col(c)
    band = F.when(q.isNull(), F.lit("unknown")).when(q <= 0, F.lit("other"))
    for low, high, name in QUANTITY_BANDS:
        band = band.when(q.between(low, high), F.lit(name))
    return band.otherwise(F.lit("16 and more"))


def quantity_histogram(star: Star) -> DataFrame:
    """Fact lines per loading batch and quantity band."""
    return star.facts.groupBy("batch_id", quantity_band().alias("band")).agg(F.count(F.lit(1)).alias("lines"))


def facts_per_partition(star: Star) -> DataFrame:
    """Fact rows per loading batch and date key (the fact table's folders)."""
    return star.facts.groupBy("batch_id", "date_sk").agg(F.count(F.lit(1)).alias("fact_rows"))


def product_rank_by_quarter(star: Star) -> DataFrame:
    """Products ranked by units within each calendar quarter, with last quarter's rank.

    Two windows over the per-quarter totals: a dense rank within each quarter, then
    each product's previous row (a product has at most one row per quarter)."""
    facts = priced_facts(star, ("product_id",)).where(F.col("date_sk").isNotNull())
    per_quarter = facts.groupBy(_year().alias("year"), _quarter().alias("quarter"), "product_id").agg(
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("units")
    )
    by_quarter = Window.partitionBy("year", "quarter").orderBy(F.col("units").desc())
    ranked = per_quarter.withColumn("units_rank", F.dense_rank().over(by_quarter).cast("int")).withColumn(
        "_q", F.col("year") * 4 + F.col("quarter") - 1
    )
    previous = F.lag(F.struct("_q", "units_rank")).over(Window.partitionBy("product_id").orderBy("_q"))
    with_prev = ranked.withColumn("_prev", previous)
    prev_rank = F.when(F.col("_prev._q") == F.col("_q") - 1, F.col("_prev.units_rank"))
    return with_prev.select("year", "quarter", "product_id", "units", "units_rank", prev_rank.alias("prev_rank"))


def top_buyers_per_state(star: Star, k: int = 3) -> DataFrame:
    """The ``k`` users with the most units in each exact state."""
    per_user = _facts_with_users(star, ("user_id", "state")).groupBy("state", "user_id").agg(
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("units")
    )
    top = top_k_per_group(
        per_user, ["state"], [F.col("units").desc(), F.col("user_id").asc()], k, "buyer_rank",
        salt_of=F.col("user_id"),
    )
    return top.select("state", "buyer_rank", "user_id", "units")


def category_share_by_quarter(star: Star) -> DataFrame:
    """Each category's share of the units sold in each calendar quarter."""
    facts = priced_facts(star, ("category",)).where(F.col("date_sk").isNotNull() & F.col("quantity").isNotNull())
    per_cat = facts.groupBy(_year().alias("year"), _quarter().alias("quarter"), "category").agg(
        F.sum("quantity").cast("long").alias("units")
    ).where(F.col("units") > 0)
    totals = per_cat.groupBy("year", "quarter").agg(F.sum("units").alias("_total"))
    return per_cat.join(totals, ["year", "quarter"]).select(
        "year", "quarter", "category", "units", (F.col("units") / F.col("_total")).cast("double").alias("share")
    )


def discount_usage_by_month(star: Star) -> DataFrame:
    """Per calendar month: orders, discounted orders and the mean discount."""
    facts = star.facts.where(F.col("date_sk").isNotNull())
    return facts.groupBy(_year().alias("year"), _month().alias("month")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count("discount").alias("discounted"),
        F.avg(F.col("discount").cast("double")).alias("avg_discount"),
    )


def product_revenue_by_version(star: Star) -> DataFrame:
    """Orders and gross amount earned under each product version, including versions
    that never sold. A version has one price, so its amount is price times units."""
    per_version = star.facts.groupBy("product_sk").agg(
        F.count(F.lit(1)).alias("_orders"), F.sum("quantity").alias("_units")
    )
    joined = star.products.join(per_version, "product_sk", "left")
    return joined.select(
        "product_sk", "product_id", "price", "is_current",
        F.coalesce("_orders", F.lit(0)).cast("long").alias("orders"),
        F.coalesce(F.col("_units") * F.col("price"), F.lit(0)).cast(AMOUNT_TYPE).alias("gross_amount"),
    )


def user_cohort_activity(star: Star, first_batch: DataFrame) -> DataFrame:
    """Buyers per cohort and calendar quarter, with the cohort's size.

    ``first_batch`` maps ``user_id`` to ``cohort``, the first batch holding the user."""
    buyers = _facts_with_users(star).where(F.col("date_sk").isNotNull()).join(first_batch, "user_id", "inner")
    active = buyers.groupBy("cohort", _year().alias("year"), _quarter().alias("quarter")).agg(
        F.countDistinct("user_id").alias("buyers")
    )
    sizes = first_batch.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    return active.join(sizes, "cohort", "left").select("cohort", "year", "quarter", "buyers", "cohort_size")


def product_versions_as_of_order_date(history: History, star: Star) -> DataFrame:
    """Each fact with the version of its product that was current on the order date.

    A version applies from its drop's date on; the last one applies to all later dates.
    Orders without a date, or from before the product's first drop, get none."""
    columns = ["order_id", "date_sk", "quantity", "product_id", "loaded_product_sk", "product_sk", "price", "amount"]
    versions = star.products.select("product_sk", "product_id", "price")
    loaded = star.facts.join(versions.drop("price"), "product_sk").withColumnRenamed("product_sk", "loaded_product_sk")
    if not history.labels:
        return loaded.select(*columns[:5], *(F.lit(None).cast(t).alias(c) for c, t in zip(columns[5:], ("string", "decimal(10,0)", "decimal(21,0)"), strict=True)))
    last = history.labels[-1]
    # The drop in force on each day before the last drop's.
    drops = label_table(star.facts.sparkSession, history.labels).where(F.col("idx") < history.size)
    until = F.date_sub(F.to_date(history.label(F.col("idx") + 1)), 1)
    days = drops.select("batch_id", F.explode(F.sequence(F.to_date("batch_id"), until)).alias("day"))
    days = days.select(date_key(F.col("day")).alias("date_sk"), F.col("batch_id").alias("_drop"))
    in_force = F.when(F.col("date_sk") >= int(last.replace("-", "")), F.lit(last)).otherwise(F.col("_drop"))
    dated = loaded.join(days, "date_sk", "left").withColumn("batch_id", in_force)
    current = history.product_periods().join(versions.select("product_sk", "price"), "product_sk").withColumnRenamed("product_id", "_pid")
    in_period = (F.col("product_id") == F.col("_pid")) & holds_at(F.col("batch_id"), F.col("valid_from"), F.col("valid_to"))
    priced = dated.select(*columns[:5], "batch_id").join(current, in_period, "left")
    return priced.withColumn("amount", (F.col("quantity") * F.col("price")).cast("decimal(21,0)")).select(*columns)
